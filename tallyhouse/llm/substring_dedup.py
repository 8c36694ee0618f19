"""Exact substring deduplication by seed-and-extend, keeping the copy with the lowest document id.

1. Winnowing selects one anchor for each window of ``min_words`` words: the n-gram with the minimum
   hash (Schleimer, Wilkerson and Aiken, 2003). Identical windows get identical anchors.
2. Each occurrence of an anchor is joined only to its first occurrence, so the number of seeds is
   linear rather than quadratic in the number of duplicates. Adjacent seeds are chained.
3. Each chain is extended in both directions by comparing the two texts, keeping maximal matches.
4. A window that does not match the first occurrence may still match a later one. In that case both
   are unmatched, so the few unmatched windows are deduplicated against each other.

Byte offsets refer to the *normalized* text, in which every word is surrounded by single spaces.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    lit,
    regexp_replace,
    struct,
)

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    get_byte_buffers,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.execution import Columns, map_slices, stored_result
from tallyhouse.llm.words import CASE_SENSITIVE_TABLE, Words, hash_ngrams
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


@stored_result
def find_repeats(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur in a document with a lower id.

    Returns ``doc_id``, ``first_word`` (zero-based), ``n_words`` and ``source_id``, the id of the
    other document. Spans may overlap, and their union covers exactly the duplicate windows. Words
    are split on ASCII whitespace and compared exactly. Duplicates within a document are ignored.
    ``anchor_words`` only affects performance: a higher value produces more anchors but fewer
    spurious matches.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("need 1 <= anchor_words <= min_words")
    texts = select_texts(docs)
    extended = materialize(
        map_slices(
            _with_passages(_build_seed_chains(texts, min_words, anchor_words), texts),
            partial(_extend_matches, min_words=min_words),
            "doc_id bigint, first_word int, n_words int, source_id bigint, leftover binary",
        )
    )
    unmatched = extended.filter("leftover IS NOT NULL").drop("source_id")
    first_occurrences = materialize(
        unmatched.groupBy("leftover")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter("source_id < last_id")
        .drop("last_id")
    )
    return (
        extended.filter("leftover IS NULL")
        .unionByName(lookup(unmatched, first_occurrences, ["leftover"], "inner"))
        .filter("source_id < doc_id")
        .drop("leftover")
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove the duplicate spans that ``find_repeats`` detects in the original input.

    The output is not checked again. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``
    (the remaining words joined by single spaces) for each document. Null and empty texts have no
    words. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    duplicate_spans = (
        find_repeats(docs, min_words, anchor_words)
        .groupBy("doc_id")
        .agg(collect_list(struct("first_word", "n_words")).alias("stretches"))
    )
    return map_slices(
        select_texts(docs).join(duplicate_spans, "doc_id", "left"),
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


@stored_result
def _build_seed_chains(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Chain overlapping seeds into candidate matches.

    Bytes ``start`` to ``end`` of a document may match that range, offset by ``shift``, in a source.
    """
    anchors = materialize(
        map_slices(
            texts,
            partial(_winnow, min_words=min_words, anchor_words=anchor_words),
            "anchor bigint, doc_id bigint, at int, before int, after int, first_word int",
        )
    )
    sources = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.min(struct("doc_id", "at")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("first.doc_id < last_id")
        .selectExpr("anchor", "first.doc_id AS source_id", "first.at AS source_at")
    )
    seeds = (
        lookup(anchors, sources, ["anchor"], "inner")
        .filter("doc_id != source_id OR at != source_at")
        .selectExpr(
            "doc_id",
            "source_id",
            "source_at - at AS shift",
            "at - before AS start",
            "at + after AS end",
            "first_word",
        )
    )
    diagonal_window = Window.partitionBy("doc_id", "source_id", "shift").orderBy(
        "start"
    )
    return (
        seeds.withColumn("after_gap", col("start") > lag("end").over(diagonal_window))
        .withColumn("chain", count_if("after_gap").over(diagonal_window))
        .groupBy("doc_id", "source_id", "shift", "chain")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("first_word").alias("first_word"),
        )
        .drop("chain")
    )


def _with_passages(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each chain's document and source bytes, padding the source with 0xFF (invalid UTF-8)."""
    padded = concat(lit(" "), "text", lit(" "))
    normalized = texts.select(
        "doc_id",
        regexp_replace(padded, _IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary"),
    )
    start_sql = "greatest(start + shift, 0)"
    slice_sql = f"substring(source, {start_sql} + 1, end + shift - {start_sql})"
    aligned_sql = (
        f"lpad(rpad({slice_sql}, end + shift - {start_sql}, X'FF'), end - start, X'FF')"
    )
    with_source = materialize(
        lookup(chains, normalized.toDF("source_id", "source"), ["source_id"], "inner")
        .withColumn("source", expr(aligned_sql))
        .drop("shift")
    )
    return with_source.join(normalized.toDF("doc_id", "own"), "doc_id").selectExpr(
        "doc_id",
        "first_word",
        "source_id",
        "source",
        "substring(own, start + 1, end - start) own",
    )


def _find_window_starts(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the text index of each sliding window."""
    counts = np.maximum(words.counts - min_words + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), parent_indices(
        counts_to_offsets(counts)
    )


def _winnow(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> Columns:
    """Select anchors, returning each one's byte offset and its windows' extent on either side."""
    words = Words.split(batch["text"], CASE_SENSITIVE_TABLE)
    ngram_hashes = hash_ngrams(words.hashes(), anchor_words)
    windows, text_idx = _find_window_starts(words, min_words)

    count = max(len(words.starts) - min_words + 1, 0)
    min_hashes = ngram_hashes[:count].copy()
    min_offsets = np.zeros(count, np.int32)
    for offset in range(1, min_words - anchor_words + 1):
        candidates = ngram_hashes[offset : offset + count]
        np.maximum(
            min_offsets, (candidates < min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    window_anchors = windows + min_offsets[windows]

    first_idx = find_run_starts(window_anchors)
    last_idx = np.append(first_idx, len(window_anchors))[1:] - 1
    anchor_idx = window_anchors[first_idx]
    text_idx = text_idx[first_idx]
    space_offsets = counts_to_offsets(words.lengths + 1)
    return {
        "anchor": ngram_hashes[anchor_idx].view(np.int64),
        "doc_id": batch["doc_id"].take(text_idx),
        "at": space_offsets[anchor_idx] - space_offsets[words.bounds[text_idx]],
        "before": space_offsets[anchor_idx] - space_offsets[windows[first_idx]],
        "after": space_offsets[windows[last_idx] + min_words]
        + 1
        - space_offsets[anchor_idx],
        "first_word": windows[first_idx] - words.bounds[text_idx],
    }


def _extend_matches(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Return each passage's maximal matches with its source, then digests of unmatched windows."""
    doc_bytes, _ = get_byte_buffers(batch["own"])
    source_bytes, _ = get_byte_buffers(batch["source"])
    cumulative_mismatches = counts_to_offsets(doc_bytes != source_bytes)
    words = Words.split(batch["own"], CASE_SENSITIVE_TABLE)
    windows, passage_idx = _find_window_starts(words, min_words)
    # Adding the passage index accounts for the trailing space of each preceding passage.
    offsets = counts_to_offsets(words.lengths + 1)
    starts = offsets[windows] + passage_idx
    ends = offsets[windows + min_words] + passage_idx + 1
    is_match = cumulative_mismatches[starts] == cumulative_mismatches[ends]

    matched = np.flatnonzero(is_match)
    unmatched = np.flatnonzero(~is_match)
    runs = find_run_starts((windows + passage_idx)[matched] - np.arange(len(matched)))
    window_counts = np.append(
        np.diff(runs, append=len(matched)), np.ones(len(unmatched), int)
    )
    content = doc_bytes.tobytes()
    spans = zip(starts[unmatched].tolist(), ends[unmatched].tolist())
    digests = [xxhash.xxh3_128_digest(content[start:end]) for start, end in spans]

    output_idx = np.append(matched[runs], unmatched)
    row = passage_idx[output_idx]
    return {
        "doc_id": batch["doc_id"].take(row),
        "first_word": batch["first_word"].to_numpy()[row]
        + windows[output_idx]
        - words.bounds[row],
        "n_words": window_counts + min_words - 1,
        "source_id": batch["source_id"].take(row),
        "leftover": [None] * len(runs) + digests,
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"], CASE_SENSITIVE_TABLE)
    first_words, lengths = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    n_spans = batch["stretches"].value_lengths().fill_null(0).to_numpy()
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[
        concat_ranges(np.repeat(words.bounds[:-1], n_spans) + first_words, lengths)
    ] = False
    output_offsets = counts_to_offsets(keep_mask)[words.bounds]
    output_words = pa.LargeListArray.from_arrays(
        output_offsets, words.column().filter(keep_mask)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(output_offsets),
        "text": pc.binary_join(output_words, pa.scalar(b" ", pa.large_binary())),
    }
