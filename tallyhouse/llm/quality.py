"""Score document quality with a k-nearest-neighbours classifier.

A text's features are its hashed words, its byte-class trigrams (uppercase, digit, symbol...), and
the distances between repeated words and n-grams. Latent semantic analysis projects the TF-IDF
vector onto the top singular vectors of the labelled examples. The example vectors are broadcast,
and documents are compared with all of them by brute force, one block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from tallyhouse.llm.arrays import to_binary_array, get_byte_buffers, parent_indices
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.execution import Columns, map_slices
from tallyhouse.llm.words import LOWERCASE_TABLE, Words

# ASCII byte classes. Two more classes cover the remaining ASCII bytes and all non-ASCII bytes.
_BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t", "\r\n", ".,;:'")
_BYTE_CLASS_TABLE = bytes(
    next(
        (i for i, chars in enumerate(_BYTE_CLASSES) if chr(code) in chars),
        6 + code // 128,
    )
    for code in range(256)
)
_NUM_SHAPE_FEATURES = 8**3
_NUM_WORD_FEATURES = 256
_NUM_DISTANCE_FEATURES = 16
_NGRAM_SIZES = (1, 3)
_NUM_FEATURES = (
    _NUM_SHAPE_FEATURES
    + _NUM_WORD_FEATURES
    + _NUM_DISTANCE_FEATURES * len(_NGRAM_SIZES)
)

_DOCUMENTS_PER_BLOCK = 64
# Treat similarities this close as ties, so floating-point summation order does not matter.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A ``projection`` from features to latent space, and the examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, features: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each row's nearest examples, weighted by cosine similarity."""
        if not len(self.labels):
            return np.ones(len(features))
        similarity = _l2_normalize_rows(features @ self.projection) @ self.examples.T
        kth = max(len(self.labels) - neighbours, 0)
        cutoff = np.partition(similarity, kth, axis=1)[:, [kth]]
        row, example = np.nonzero(
            similarity > np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        weights = similarity[row, example]
        total_weight = np.bincount(row, weights, len(features))
        weighted_sum = np.bincount(row, weights * self.labels[example], len(features))
        prior = np.full(len(features), self.labels.mean())
        return np.divide(
            weighted_sum, total_weight, out=prior, where=total_weight > 0
        ).round(6)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4096, dimensions: int = 48
) -> QualityModel:
    """Fit a model on at most ``max_examples`` of the ``labels`` (doc_id, quality 0 or 1).

    Examples are sampled by a hash of their id. The sample size bounds the data collected and
    broadcast: 3 kB per example while fitting, and 8 bytes per dimension afterwards. Null labels,
    labels of unknown documents and texts without words are ignored. Multiple labels for the same
    document are averaged.
    """
    texts = select_texts(docs)
    valid_labels = (
        labels.select("doc_id", col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    # Pre-filter to an oversized sample so the top-N stays small when labels have many partitions.
    bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sample = (
        valid_labels.filter(bucket < 2 * max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    featurized = map_slices(
        texts.join(broadcast(sample), "doc_id"),
        _featurize_examples,
        "doc_id bigint, label double, terms binary",
    )
    rows = sorted(featurized.collect())
    features = np.frombuffer(b"".join(row.terms for row in rows), np.float32).reshape(
        -1, _NUM_FEATURES
    )
    has_words = features.any(axis=1)
    features = features[has_words]
    targets = np.array([row.label for row in rows])[has_words]

    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    tfidf = _l2_normalize_rows(features * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = (
        idf[:, None] * eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -dimensions:]
    )
    return QualityModel(projection, _l2_normalize_rows(features @ projection), targets)


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 to 1 based only on its text.

    All examples tied with the farthest of the ``neighbours`` are included in the vote. A text that
    is null or has no words scores 0, and one with no similar example gets the mean label. A model
    without examples scores every text with words as 1. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_batch = partial(_score_batch, broadcast_model, neighbours)
    return map_slices(select_texts(docs), score_batch, "doc_id bigint, score double")


def _featurize_examples(batch: pa.RecordBatch) -> Columns:
    features = to_binary_array(
        _extract_features(batch["text"]).ravel(),
        np.arange(len(batch) + 1) * _NUM_FEATURES,
    )
    return {"doc_id": batch["doc_id"], "label": batch["label"], "terms": features}


def _score_batch(model: Broadcast, neighbours: int, batch: pa.RecordBatch) -> Columns:
    features = _extract_features(batch["text"])
    blocks = np.split(
        features, range(_DOCUMENTS_PER_BLOCK, len(features), _DOCUMENTS_PER_BLOCK)
    )
    scores = np.concatenate([model.value.vote(block, neighbours) for block in blocks])
    return {"doc_id": batch["doc_id"], "score": scores * features.any(axis=1)}


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a row of ``_NUM_FEATURES`` values per text.

    Each feature group is L2-normalised. A text without words gets all zeros.
    """
    words = Words.split(texts, LOWERCASE_TABLE)
    ngrams = [words.shingle_hashes(size) for size in _NGRAM_SIZES]
    word_buckets = ngrams[0][0].view(np.int64) & _NUM_WORD_FEATURES - 1
    feature_groups = [
        _count_shape_trigrams(texts),
        _compute_histograms(word_buckets, words.bounds, _NUM_WORD_FEATURES),
        *(
            _compute_histograms(
                _bucket_repeat_distances(*ngram), ngram[1], _NUM_DISTANCE_FEATURES
            )
            for ngram in ngrams
        ),
    ]
    features = np.hstack(
        [_l2_normalize_rows(np.sqrt(counts)) for counts in feature_groups]
    )
    return (features * (words.counts > 0)[:, None]).astype(np.float32)


def _count_shape_trigrams(texts: pa.Array) -> np.ndarray:
    data, offsets = get_byte_buffers(texts)
    classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    ).astype(np.uint16)
    trigrams = classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:]
    spans = zip(offsets[:-1], np.maximum(offsets[1:] - 2, 0))
    return np.array(
        [
            np.bincount(trigrams[start:end], None, _NUM_SHAPE_FEATURES)
            for start, end in spans
        ]
    )


def _bucket_repeat_distances(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket each hash by the bit length of the distance to its previous occurrence.

    The first occurrence within a text goes in bucket 0.
    """
    by_hash = np.sort(hashes.view(np.int64) << 32 | np.arange(len(hashes)))
    positions = by_hash & 2**32 - 1
    is_repeat = (np.diff(by_hash >> 32) == 0) & (
        np.diff(parent_indices(offsets)[positions]) == 0
    )
    distances = np.zeros(len(hashes), np.float32)
    distances[positions[1:]] = np.diff(positions) * is_repeat
    return np.minimum(np.frexp(distances)[1], _NUM_DISTANCE_FEATURES - 1)


def _compute_histograms(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    flat_bins = parent_indices(offsets) * num_bins + values
    return np.bincount(flat_bins, minlength=(len(offsets) - 1) * num_bins).reshape(
        -1, num_bins
    )


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
