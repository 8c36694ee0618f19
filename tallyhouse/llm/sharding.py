"""Partition a corpus into shards, minimising the size of the largest shard.

Documents with identical texts form a group that is never split. Groups are sorted by digest, which
also randomises the corpus order, and each shard is a contiguous digest range. A binary search finds
the smallest capacity at which greedy packing fits all groups.

The search avoids collecting every group. It starts from the sizes of 256 digest-prefix blocks,
assumes a block can be split anywhere, and uses Spark to refine only the blocks near a boundary.
This relaxation can only lower the capacity, so the boundaries are optimal once they all fall
between groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    get,
    octet_length,
    sha2,
    substring,
    when,
)

from tallyhouse.llm.corpus import constant_array, range_partition_id, select_texts
from tallyhouse.llm.execution import stored_result
from tallyhouse.operators.numbering import number_rows
from tallyhouse.scratch import materialize

_DIGITS_PER_LEVEL = 2
_PARTS_PER_BLOCK = 16**_DIGITS_PER_LEVEL


class _PrefixBlock(NamedTuple):
    """Aggregate statistics for the documents whose digest starts with ``prefix``."""

    prefix: str
    size: int
    rows: int
    is_one_group: bool


@stored_result
def assign_shards(docs: DataFrame, shards: int, overhead_bytes: int = 8) -> DataFrame:
    """Assign each document a ``shard`` below ``shards`` and a consecutive 0-based ``slot`` in it.

    Also returns ``doc_id``, ``size`` (UTF-8 bytes plus ``overhead_bytes``) and ``text_crc32``, so
    readers can validate a shard. A group larger than the capacity gets its own shard and does not
    inflate the others. Shards are empty only if there are fewer groups than shards.

    Null texts are treated as empty. Rows with a null id are dropped, and the rest are deduplicated
    by id.
    """
    if shards < 1 or overhead_bytes < 1:
        raise ValueError("shards and overhead_bytes must be at least 1")
    doc_stats = materialize(
        select_texts(docs).select(
            "doc_id",
            (octet_length("text").cast("bigint") + overhead_bytes).alias("size"),
            crc32("text").alias("text_crc32"),
            sha2("text", 256).alias("digest"),
        )
    )
    blocks, boundaries = _find_minimax_boundaries(doc_stats, shards)
    row_offsets = list(accumulate((block.rows for block in blocks), initial=0))
    shard_starts = constant_array([row_offsets[i] for i in (0, *boundaries)], "bigint")
    return (
        number_rows(doc_stats, ["digest", "doc_id"], "place", first=0)
        .withColumn(
            "shard",
            range_partition_id(col("digest"), [blocks[i].prefix for i in boundaries]),
        )
        .withColumn("slot", col("place") - get(shard_starts, col("shard")))
        .drop("digest", "place")
    )


def _find_minimax_boundaries(
    doc_stats: DataFrame, shards: int
) -> tuple[list[_PrefixBlock], list[int]]:
    """Return the sorted blocks and the starting block index of each shard after the first."""
    blocks, prefixes_to_split = [], {""}
    while prefixes_to_split:
        blocks = [block for block in blocks if block.prefix not in prefixes_to_split]
        blocks = sorted(blocks + _split_blocks(doc_stats, prefixes_to_split))
        offsets = list(accumulate((block.size for block in blocks), initial=0))
        shard_ends = _pack_at_min_capacity(blocks, offsets, shards)
        boundaries = [bisect_right(offsets, end) - 1 for end in shard_ends[:-1]]
        unaligned = [i for i, end in zip(boundaries, shard_ends) if offsets[i] != end]
        candidates = (
            blocks if len(blocks) < shards else _find_boundary_blocks(blocks, unaligned)
        )
        prefixes_to_split = {
            block.prefix for block in candidates if not block.is_one_group
        }
    return blocks, _split_largest_shards(boundaries, offsets, shards)


def _split_blocks(
    doc_stats: DataFrame, prefixes: Collection[str]
) -> list[_PrefixBlock]:
    """Split each given block into at most 256 sub-blocks, regardless of corpus size."""
    child_prefixes = [
        when(
            substring("digest", 1, length).isin(*prefix_group),
            substring("digest", 1, length + _DIGITS_PER_LEVEL),
        )
        for length, prefix_group in groupby(sorted(prefixes, key=len), key=len)
    ]
    sub_blocks = (
        doc_stats.withColumn("prefix", coalesce(*child_prefixes))
        .filter("prefix IS NOT NULL")
        .groupBy("prefix")
        .agg(F.sum("size"), count("*"), F.min("digest") == F.max("digest"))
    )
    return [_PrefixBlock(*row) for row in sub_blocks.collect()]


def _pack_at_min_capacity(
    blocks: Sequence[_PrefixBlock], offsets: Sequence[int], shards: int
) -> list[int]:
    """Return each shard's end offset in bytes, at the smallest capacity that fits all blocks."""
    total = offsets[-1]

    def pack(capacity: int) -> list[int]:
        shard_ends = [0]
        while shard_ends[-1] < total and len(shard_ends) <= shards:
            end = min(shard_ends[-1] + capacity, total)
            index = bisect_right(offsets, end) - 1
            if end < total and blocks[index].is_one_group:
                end = (
                    offsets[index]
                    if offsets[index] > shard_ends[-1]
                    else offsets[index + 1]
                )
            shard_ends.append(end)
        return shard_ends

    return pack(
        bisect_left(range(total), total, lo=1, key=lambda size: pack(size)[-1])
    )[1:]


def _find_boundary_blocks(
    blocks: Sequence[_PrefixBlock], boundaries: Sequence[int]
) -> Iterator[_PrefixBlock]:
    """Yield each boundary's block and the small adjacent blocks it is likely to move into next."""
    for boundary in boundaries:
        yield blocks[boundary]
        for side in (range(boundary - 1, -1, -1), range(boundary + 1, len(blocks))):
            for index, cumulative_rows in zip(
                side, accumulate(blocks[i].rows for i in side)
            ):
                if cumulative_rows > _PARTS_PER_BLOCK:
                    break
                yield blocks[index]


def _split_largest_shards(
    boundaries: list[int], offsets: Sequence[int], shards: int
) -> list[int]:
    """Repeatedly halve the largest splittable shard to use any shards greedy packing left empty."""
    num_blocks = len(offsets) - 1
    while len(boundaries) + 1 < min(shards, num_blocks):
        splittable = [
            (start, end)
            for start, end in pairwise([0, *boundaries, num_blocks])
            if end - start > 1
        ]
        start, end = max(
            splittable, key=lambda shard: offsets[shard[1]] - offsets[shard[0]]
        )
        insort(
            boundaries,
            bisect_left(
                offsets, (offsets[start] + offsets[end]) / 2, start + 1, end - 1
            ),
        )
    return boundaries
