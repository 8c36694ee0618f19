"""Test that sharding minimizes the largest shard without splitting groups of identical texts."""

from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from random import Random

import pytest

from tallyhouse.llm.sharding import assign_shards
from tests.comparison import collect_sorted
from tests.llm.samples import create_documents_df


def get_text_group_sizes(texts: list[str]) -> list[int]:
    text_counts = Counter(texts)
    sorted_texts = sorted(text_counts, key=lambda text: sha256(text.encode()).digest())
    return [text_counts[text] * (len(text) + 8) for text in sorted_texts]


def get_shard_sizes(spark, texts: list[str], num_shards: int) -> list[int]:
    sizes_df = (
        assign_shards(create_documents_df(spark, texts), num_shards)
        .groupBy("shard")
        .sum("size")
    )
    return [size for _, size in collect_sorted(sizes_df)]


@pytest.mark.parametrize("shards", [1, 7])
def test_shard_boundaries_minimize_max_shard_size(spark, shards):
    rng = Random(shards)
    texts = [f"{n}" * rng.randrange(1, 60) for n in range(400)]
    offsets = list(accumulate(get_text_group_sizes(texts), initial=0))

    @cache
    def get_min_capacity(end: int, num_shards: int) -> int:
        if num_shards == 1:
            return offsets[end]
        return min(
            max(get_min_capacity(split, num_shards - 1), offsets[end] - offsets[split])
            for split in range(end + 1)
        )

    assert max(get_shard_sizes(spark, texts, shards)) == get_min_capacity(
        len(offsets) - 1, shards
    )


def test_shard_capacity_is_minimal_when_blocks_are_subdivided_twice(spark):
    texts = [f"{n}" * (n % 13 + 1) for n in range(60_000)]
    capacity = max(get_shard_sizes(spark, texts, 24)) - 1
    num_shards = 1
    shard_size = 0
    for size in get_text_group_sizes(texts):
        num_shards, shard_size = (
            (num_shards + 1, size)
            if shard_size + size > capacity
            else (num_shards, shard_size + size)
        )
    assert num_shards > 24


def test_oversized_group_gets_own_shard_and_others_stay_balanced(spark):
    texts = ["hot!"] * 1000 + [*map(str, range(1000, 3000))]
    *other_sizes, max_size = sorted(get_shard_sizes(spark, texts, 11))
    assert (
        max_size == 12_000
        and len(other_sizes) == 10
        and max(other_sizes) <= 24_000 / 9 + 12
    )


@pytest.mark.parametrize("groups, expected", [(5, [9, 9, 9, 18]), (2, [9, 9])])
def test_equal_sized_groups_use_as_many_shards_as_possible(spark, groups, expected):
    assert sorted(get_shard_sizes(spark, list("abcde"[:groups]), 4)) == expected
