"""Compute global shingle orderings and per-document prefixes for prefix filtering.

Every ordering puts frequent shingles last and breaks ties with its own hash. Frequencies are
estimated over all documents with a fixed number of counters. Counter collisions overestimate
frequencies, which can add candidate pairs but never drops a match: any global ordering is valid.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import sorted_distinct
from tallyhouse.llm.execution import Columns, map_partitions, map_slices, slice_batches
from tallyhouse.llm.words import LOWERCASE_TABLE, Words
from tallyhouse.session import shuffle_partitions

BITMAP_WORDS = 8
# The prefix length and the required overlap both grow by one per this many shingles in the set.
SHINGLES_PER_EXTRA_TOKEN = 256

_BITMAP_BITS = 64 * BITMAP_WORDS
# A shard needs enough counters to estimate a baseline count, but few enough for 16-bit indices.
_LEAST_SHARD, _MOST_SHARD = 2**9, 2**16
_TIE_BREAK_BITS = np.uint64(58)
_PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, set_digest binary, originality float, bitmap array<bigint>, "
    "prefix array<bigint>, other_prefixes array<array<int>>"
)


@dataclass(frozen=True)
class ShingleConfig:
    """Similarity criteria and the resource budget for pruning candidate pairs."""

    words: int
    threshold: Fraction
    orders: int
    counters: int


def profile_documents(texts: DataFrame, shingling: ShingleConfig) -> DataFrame:
    """Summarise each document's shingle set for the candidate filters.

    ``prefix`` holds the leading shingles under the first ordering, and ``other_prefixes`` holds
    those under the other orderings, truncated to 32 bits. Each shingle toggles one bit of
    ``bitmap``, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference. ``originality`` is low if even the rarest shingles are frequent.
    ``set_digest`` is null for an empty set.
    """
    frequency_classes = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_classes(texts, shingling)
    )
    return map_slices(
        texts, partial(_profile_batch, shingling, frequency_classes), _PROFILE_SCHEMA
    )


def _estimate_frequency_classes(
    texts: DataFrame, shingling: ShingleConfig
) -> np.ndarray:
    """Return a frequency class from 0 to 31 for each counter."""
    counters_per_task = shingling.counters // shuffle_partitions(texts.sparkSession)
    shard_size = min(max(counters_per_task, _LEAST_SHARD), _MOST_SHARD)
    counts = map_partitions(
        texts.select("text"),
        partial(_count_shingles, shingling, shard_size),
        "shard int, cells binary, counts binary",
    )
    shard_classes = map_partitions(
        counts.repartition("shard"),
        partial(_classify_counts, shard_size),
        "shard int, classes binary",
    )
    classes = np.zeros((ceil(shingling.counters / shard_size), shard_size), np.uint8)
    for shard, class_bytes in shard_classes.collect():
        classes[shard] = np.frombuffer(class_bytes, np.uint8)
    return classes.ravel()


def _counter_indices(hashes: np.ndarray, shingling: ShingleConfig) -> np.ndarray:
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(shingling.counters) >> shift).view(np.int64)


def _count_shingles(
    shingling: ShingleConfig, shard_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(shingling.counters, np.uint32)
    for batch in slice_batches(batches):
        hashes, _ = Words.split(batch["text"], LOWERCASE_TABLE).shingle_hashes(
            shingling.words
        )
        np.add.at(counts, _counter_indices(hashes, shingling), np.uint32(1))
    for shard, start in enumerate(range(0, len(counts), shard_size)):
        indices = np.flatnonzero(counts[start : start + shard_size] > 0)
        if len(indices):
            yield {
                "shard": [shard],
                "cells": [indices.astype(np.uint16).tobytes()],
                "counts": [counts[start + indices].tobytes()],
            }


def _classify_counts(
    shard_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Sum the per-task counts and classify them by how far they exceed the shard's median."""
    totals = defaultdict(lambda: np.zeros(shard_size, np.int64))
    for batch in slice_batches(batches):
        for row in batch.to_pylist():
            indices = np.frombuffer(row["cells"], np.uint16)
            totals[row["shard"]][indices] += np.frombuffer(row["counts"], np.uint32)
    for shard, counts in totals.items():
        median, p90 = np.quantile(counts, [0.5, 0.9])
        excess = np.maximum((counts - median) / (p90 - median + 1), 1)
        yield {
            "shard": [shard],
            "classes": [np.log2(excess).clip(0, 31).astype("u1").tobytes()],
        }


def _profile_batch(
    shingling: ShingleConfig, frequency_classes: Broadcast, batch: pa.RecordBatch
) -> Columns:
    hashes, offsets = Words.split(batch["text"], LOWERCASE_TABLE).shingle_hashes(
        shingling.words
    )
    multipliers = [
        [xxhash.xxh64_intdigest(b"", seed) | 1] for seed in range(shingling.orders)
    ]
    multipliers = np.array(multipliers, np.uint64)
    columns = defaultdict(list, doc_id=batch["doc_id"])
    for start, end in pairwise(offsets.tolist()):
        shingles = sorted_distinct(hashes[start:end])
        size = len(shingles)
        prefix_len = (
            size
            - ceil(size * shingling.threshold)
            + 1
            + size // SHINGLES_PER_EXTRA_TOKEN
        )
        classes = frequency_classes.value[_counter_indices(shingles, shingling)].astype(
            np.uint64
        )
        ranks = classes << _TIE_BREAK_BITS | shingles * multipliers >> (
            np.uint64(64) - _TIE_BREAK_BITS
        )
        prefix, *other_prefixes = np.sort(ranks)[:, :prefix_len]
        flips = np.bincount(
            shingles.view(np.int64) & (_BITMAP_BITS - 1), minlength=_BITMAP_BITS
        )
        columns["size"].append(size)
        columns["set_digest"].append(xxhash.xxh3_128_digest(shingles) if size else None)
        columns["originality"].append(
            -int((prefix >> _TIE_BREAK_BITS).sum()) / prefix_len
        )
        columns["bitmap"].append(np.packbits(flips & 1).view(np.int64))
        columns["prefix"].append(prefix.view(np.int64))
        columns["other_prefixes"].append(
            [other.astype(np.int32) for other in other_prefixes]
        )
    return columns
