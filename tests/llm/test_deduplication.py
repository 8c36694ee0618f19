"""Test the four deduplication methods against brute-force results on adversarial synthetic texts."""

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm import corpus, exact_dedup, near_duplicates
from tallyhouse.llm.exact_dedup import find_exact_copies
from tallyhouse.llm.line_dedup import LineIndex, drop_seen_lines
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.substring_dedup import find_repeats, remove_repeats
from tests.comparison import largest_partition_fraction, get_query_plan, collect_sorted
from tests.llm.samples import create_documents_df, apply_random_edits, generate_text


def test_large_duplicate_group_does_not_skew_range_partitions(spark):
    texts = ["Same" if n % 3 else f"other {n}" for n in range(3000)]
    with patch.object(
        exact_dedup, "materialize", wraps=exact_dedup.materialize
    ) as materialize_spy:
        result_df = find_exact_copies(create_documents_df(spark, texts))
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size") == [
        (n, 1, 2000) if n % 3 else (n, n, 1) for n in range(3000)
    ]
    (runs_df,) = materialize_spy.call_args.args
    assert get_query_plan(runs_df).count(
        ") Exchange"
    ) == 1 and "Python" not in get_query_plan(runs_df)
    assert largest_partition_fraction(runs_df) < 0.2


def test_exact_dedup_compares_full_text_on_hash_collision(spark):
    texts = [f"{'the same opening ' * 9}{n % 4}" for n in range(200)]
    with patch.object(F, "sha2", lambda *_: lit("0")):
        result_df = find_exact_copies(create_documents_df(spark, texts))
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size") == [
        (n, n % 4, 50) for n in range(200)
    ]


def test_line_index_compacts_runs_by_level_and_batches_are_idempotent(spark, tmp_path):
    def process_batch(batch_id: int) -> list[tuple]:
        index = LineIndex(spark, f"{tmp_path}/line index", buckets=2, runs_per_level=2)
        text = f"numbered {batch_id}\nok\n NUMBERED {batch_id - 1}\t\nnumbered {batch_id}\nnumbered 0"
        return collect_sorted(
            drop_seen_lines(
                create_documents_df(spark, {-batch_id: text}), index, batch_id
            )
        )

    results = [process_batch(batch_id) for batch_id in range(5)]
    assert results[0][0][:3] == (0, 5, 0)
    assert results[1:] == [
        [(-n, 5, 2, f"numbered {n}\nok\nnumbered {n}")] for n in (1, 2, 3, 4)
    ]
    assert process_batch(2) == results[2]
    runs = LineIndex(spark, f"{tmp_path}/line index", buckets=2).runs()
    assert [run.batches for run in runs] == [range(4), range(4, 5)]
    with pytest.raises(ValueError, match="the next batch is 5"):
        process_batch(6)


def test_batch_join_does_not_shuffle_existing_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=8)
    with patch.object(
        LineIndex, "_write", autospec=True, side_effect=LineIndex._write
    ) as write_spy:
        for batch_id in range(3):
            drop_seen_lines(
                create_documents_df(spark, {batch_id: f"line number {batch_id}"}),
                index,
                batch_id,
            )
    plan = get_query_plan(write_spy.call_args.args[1])
    assert plan.count(") SortMergeJoin") == 2 and plan.count(") Exchange") == 1


def components_by_brute_force(
    texts: list[str], width: int, threshold: float
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in map(str.split, texts)
    ]
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (n, len(shingles), component_ids[n]) for n, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(
    "width, threshold, settings",
    [
        (5, 0.8, {"tile_rows": 3}),
        (1, 0.75, {"orders": 5, "counters": 16}),
        (2, 0.9, {"orders": 1}),
    ],
)
def test_no_false_negatives_near_similarity_threshold(
    spark, width, threshold, settings
):
    rng, texts = Random(width), []
    for length in (8, 30, 60, 150, 600, 3000):
        base_text, edit_budget = (
            generate_text(rng, length),
            length * (1 - threshold) / width,
        )
        texts += [
            apply_random_edits(
                rng, base_text, round(edit_budget * rng.uniform(0.3, 1.5))
            )
            for _ in range(20)
        ]
    source_words = generate_text(rng, 400).split()
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 150, 5)]
    texts += [
        " ".join(rng.choices("abcdefghijklmn", k=rng.randrange(7))) for _ in range(150)
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), width, threshold, **settings
    )
    assert collect_sorted(result_df) == components_by_brute_force(
        texts, width, threshold
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_clusters_long_near_duplicates_at_exact_threshold(spark, width, threshold):
    # The shortest copy is in only some of the buckets that the two longer texts share, so those
    # buckets have different hub nodes and different largest star subgraphs.
    texts = []
    for group_id, num_shingles in enumerate([400, 700, 1000, 2000] * 6):
        words = [f"w{group_id}_{n}" for n in range(num_shingles + width - 1)]
        copies = [
            words[: round(num_shingles * threshold**exponent) + width - 1]
            for exponent in (2, 1, 0)
        ]
        if group_id % 3 == 0:
            copies.append(["edited", *words[1 : len(copies[1])]])
        texts += map(" ".join, copies)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), width, threshold
    )
    assert collect_sorted(result_df) == components_by_brute_force(
        texts, width, threshold
    )


def test_low_threshold_matches_long_texts_with_few_shared_shingles(spark):
    texts = [
        " ".join([prefix, *(f"w{n}_{i}" for i in range(998))])
        for n, prefix in enumerate(["one two", "one two", "one"])
    ]
    result_df = find_near_duplicates(create_documents_df(spark, texts), 1, 0.001)
    assert collect_sorted(result_df) == [(0, 1000, 0), (1, 1000, 0), (2, 999, 2)]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    base_text = generate_text(Random(2), 200)
    original_verify = near_duplicates._verified
    pair_counts = []

    def count_and_verify(pairs_df, **tables):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, **tables)

    with (
        patch.object(near_duplicates, "_verified", count_and_verify),
        patch.object(corpus, "MOST_BROADCAST_IDS", 0),
    ):
        result_df = find_near_duplicates(
            create_documents_df(spark, (f"{base_text} no. {n}" for n in range(2000)))
        )
    assert (
        collect_sorted(result_df.select("component_id").distinct()) == [(0,)]
        and sum(pair_counts) < 2000
    )


@pytest.mark.parametrize("min_words, anchor_words", [(13, 6), (9, 2), (8, 8)])
def test_repeats_cover_exactly_the_repeated_windows(spark, min_words, anchor_words):
    # With a two-word vocabulary, every anchor recurs in many contexts, even within one document.
    rng = Random(min_words)
    doc_words = [rng.choices(["a", "aé"], k=rng.randrange(70)) for _ in range(120)]
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t "]) for word in words)
        for words in doc_words
    ]
    first_doc_by_window, expected = {}, set()
    for doc_id, words in enumerate(doc_words):
        for offset in range(len(words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[offset : offset + min_words]), doc_id
                )
                < doc_id
            ):
                expected.add((doc_id, offset))

    actual = set()
    for doc_id, start, length, source_id in collect_sorted(
        find_repeats(create_documents_df(spark, texts), min_words, anchor_words)
    ):
        span_text = " ".join(doc_words[doc_id][start : start + length])
        assert (
            source_id < doc_id
            and f" {span_text} " in f" {' '.join(doc_words[source_id])} "
        )
        actual |= {
            (doc_id, offset) for offset in range(start, start + length - min_words + 1)
        }
    assert actual == expected and expected


def test_shared_passage_yields_one_maximal_repeat(spark):
    passage = " ".join(f"w{n}" for n in range(300))
    docs_df = create_documents_df(
        spark, {7: f"x {passage} y", 9: f"before it {passage}\nafter", 8: passage[:9]}
    )
    assert collect_sorted(find_repeats(docs_df)) == [(9, 2, 300, 7)]
    assert collect_sorted(remove_repeats(docs_df))[-1] == (
        9,
        303,
        300,
        "before it after",
    )
