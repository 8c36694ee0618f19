"""License detection using a positional index of each template's rarest words.

Each template is indexed by the words in its first key phrase with the highest inverse document
frequency (IDF) across templates. Each occurrence of an indexed word implies a template start
position, and positions on which all of a template's postings agree become candidates. Every key
phrase must then match exactly, and the remaining words determine the score. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.execution import Columns, map_slices
from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.llm.words import LOWER_ALPHANUMERIC_TABLE, Words

_POSTINGS_PER_TEMPLATE = 3
# Maximum number of words inserted or deleted between the first key phrase and any other word.
_ALIGNMENT_SLACK = 4
_CANDIDATE_BATCH_SIZE = 4096
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "matches array<struct<label string, kind string, first_word bigint, score double>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.4
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and license ``matches``, ordered by position.

    A match has its template's ``label`` and ``kind``, ``first_word`` (the zero-based position of
    the first key phrase) and a ``score`` from ``min_score`` to 1: the IDF-weighted fraction of
    template words found. Words are runs of letters and digits, ignoring ASCII case.

    Null and empty texts have no words and no matches. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    return map_slices(
        select_texts(docs),
        partial(_TemplateIndex(templates).scan, min_score),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as token ids, with their weights and the positions of its key phrases."""

    template: Template
    words: np.ndarray
    weights: np.ndarray
    phrases: list[range]

    @property
    def posted_places(self) -> list[int]:
        rarest_first = sorted(
            self.phrases[0], key=lambda position: -self.weights[position]
        )
        return rarest_first[:_POSTINGS_PER_TEMPLATE]

    def scores(self, contexts: np.ndarray) -> np.ndarray:
        """Score candidates padded with ``_ALIGNMENT_SLACK`` tokens per side. 0 means no match."""
        is_match = sliding_window_view(contexts, len(self.words), axis=1) == self.words
        has_phrases = is_match[:, _ALIGNMENT_SLACK, self.phrases[0]].all(axis=1)
        for phrase in self.phrases[1:]:
            has_phrases &= is_match[:, :, phrase].all(axis=2).any(axis=1)
        missing_fraction = ~is_match.any(axis=1) @ self.weights / self.weights.sum()
        return has_phrases * (1 - missing_fraction).round(6)


class _TemplateIndex:
    def __init__(self, templates: Sequence[Template]) -> None:
        tokenized = [_tokenize_template(template) for template in templates]
        self._vocabulary = pa.concat_arrays([words for words, _ in tokenized]).unique()
        encoded = [self._numbers(words) for words, _ in tokenized]
        doc_freq = np.bincount(
            np.concatenate([np.unique(token_ids) for token_ids in encoded])
        )
        idf = np.log(1 + len(templates) / doc_freq)
        self._wordings = [
            _EncodedTemplate(template, token_ids, idf[token_ids], phrases)
            for template, token_ids, (_, phrases) in zip(templates, encoded, tokenized)
        ]
        self._is_posted = np.zeros(len(self._vocabulary) + 1, bool)
        for entry in self._wordings:
            self._is_posted[entry.words[entry.posted_places]] = True

    def scan(self, min_score: float, batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], LOWER_ALPHANUMERIC_TABLE)
        matches = [[] for _ in range(len(batch))]
        for doc_index, first_word, template, score in sorted(self._matches(words)):
            if score >= min_score:
                matches[doc_index].append(
                    (template.label, template.kind, first_word, score)
                )
        return {"doc_id": batch["doc_id"], "n_words": words.counts, "matches": matches}

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Map words to token ids in the template vocabulary, using -1 for unknown words."""
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()

    def _matches(self, words: Words) -> Iterator[tuple[int, int, Template, float]]:
        token_ids = self._numbers(words.column())
        positions = np.flatnonzero(self._is_posted[token_ids])
        indexed_ids = token_ids[positions]
        for entry in self._wordings:
            implied_starts = (
                positions[indexed_ids == entry.words[i]] - i
                for i in entry.posted_places
            )
            candidates = reduce(
                partial(np.intersect1d, assume_unique=True), implied_starts
            )
            for batch_start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
                starts = candidates[batch_start : batch_start + _CANDIDATE_BATCH_SIZE]
                phrase_starts = starts + entry.phrases[0].start
                doc_indices = np.searchsorted(
                    words.bounds[1:-1], phrase_starts, side="right"
                )
                doc_starts = words.bounds[doc_indices]
                doc_ends = words.bounds[doc_indices + 1]
                spans = starts[:, None] + np.arange(
                    -_ALIGNMENT_SLACK, len(entry.words) + _ALIGNMENT_SLACK
                )
                in_bounds = (spans >= doc_starts[:, None]) & (spans < doc_ends[:, None])
                scores = entry.scores(
                    np.where(in_bounds, token_ids.take(spans, mode="clip"), -1)
                )
                for doc_index, first_word, score in zip(
                    doc_indices, phrase_starts - doc_starts, scores
                ):
                    if score:
                        yield int(doc_index), int(first_word), entry.template, float(
                            score
                        )


def _tokenize_template(template: Template) -> tuple[pa.Array, list[range]]:
    words = Words.split(
        pa.array(re.split("[{}]", template.wording)), LOWER_ALPHANUMERIC_TABLE
    )
    phrases = [range(*bounds) for bounds in zip(words.bounds[1::2], words.bounds[2::2])]
    if not phrases or not all(phrases):
        raise ValueError(
            f"a template needs a key phrase in braces: {template.wording!r}"
        )
    return words.column(), phrases
