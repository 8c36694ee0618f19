"""Test license scanning, quality scoring and decontamination on synthetic texts and exported labels."""

from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tests.comparison import collect_sorted
from tests.llm.samples import create_benchmark_df, create_documents_df, generate_text


def collect_matches(spark, texts, *templates) -> list[list[tuple]]:
    scanned_df = scan_licenses(
        create_documents_df(spark, texts).coalesce(1), templates or TEMPLATES
    )
    return [list(map(tuple, matches)) for *_, matches in collect_sorted(scanned_df)]


def labels(spark, *rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def test_every_template_matches_its_own_text(spark):
    texts = [f"Some words first. {template.wording.upper()}" for template in TEMPLATES]
    for template, matches in zip(TEMPLATES, collect_matches(spark, texts)):
        assert (template.label, template.kind, 1) in [
            (*match[:2], match[3]) for match in matches
        ]


def test_key_phrases_are_required_and_other_words_determine_score(spark):
    template = Template(
        "own", "notice", "You {may copy} this fine work {without any fee}"
    )
    texts = [
        "you may copy this very fine work without any fee",
        "may copy that fine work without any fee",
        "you may copy this fine work for a fee",
        "you may not copy this fine work without any fee",
        "you may copy this fine work",
        "without any fee",
    ]
    assert collect_matches(spark, texts, template) == [
        [("own", "notice", 1, 1)],
        [("own", "notice", 0, pytest.approx(7 / 9))],
        *[[]] * 4,
    ]


def test_finds_all_whole_word_license_names_within_document_boundaries(spark):
    texts = [
        "submit license",
        "the MIT",
        "license",
        "mit licenses",
        "MIT-License, " * 9000,
    ]
    *negative_results, repeated_matches = collect_matches(spark, texts)
    assert negative_results == [[]] * 4 and [
        match[2] for match in repeated_matches
    ] == list(range(0, 18_000, 2))


def test_classifier_is_accurate_on_held_out_documents(spark, exports):
    data_dir = f"{exports}/sf0.1"
    scored_df = queries.quality_classifier(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    acceptance_rates = dict(labeled_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.03


def test_held_out_labels_are_excluded_from_training(spark, exports):
    data_dir = f"{exports}/sf0.001"
    held_out_df = queries.quality_classifier(spark, data_dir).filter("held_out")
    assert held_out_df.join(
        queries.read_training_labels(spark, data_dir), "doc_id"
    ).isEmpty()


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    rng = Random(3)
    docs_df = create_documents_df(spark, [generate_text(rng, 30) for _ in range(200)])
    labels_df = labels(spark, *((n, n % 2) for n in range(2000)))
    model, repartitioned_model = (
        fit_quality_model(df, labels_df, 50) for df in (docs_df, docs_df.repartition(7))
    )
    assert (
        len(model.labels) == 50
        and (model.examples == repartitioned_model.examples).all()
    )


def test_tied_neighbours_all_vote_and_empty_model_accepts_text(spark):
    docs_df = create_documents_df(spark, ["The same text."] * 4 + [None])
    tied_model = fit_quality_model(
        docs_df, labels(spark, (0, 1), (1, 1), (2, 1), (3, 0), (4, 0))
    )
    assert (
        collect_sorted(score_quality(docs_df, tied_model, neighbours=1), "score")
        == [(0,)] + [(0.75,)] * 4
    )
    empty_model = fit_quality_model(docs_df, labels(spark, (0, None)))
    assert (
        collect_sorted(score_quality(docs_df, empty_model), "score")
        == [(0,)] + [(1,)] * 4
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_contamination_requires_full_window_match(spark, as_if_large, broadcast_bytes):
    benchmark_df = create_benchmark_df(
        spark, {2: "a b c d e f g h i j k", 10: "B c d e f g h i j k"}.items()
    )
    benchmark_df = benchmark_df.union(create_benchmark_df(spark, [(5, "x y")]))
    texts = [
        "z A, b c d e f g h i j z",
        "b c d e f g h i j k x y",
        "c d e f g h i j k",
        "a b c d e f g h i z b c d e f g h i j",
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted(result_df) == [
        (0, 12, list(range(1, 11)), ["2"]),
        (1, 12, list(range(12)), ["10", "2", "5"]),
        (2, 9, [], []),
        (3, 19, [], []),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_detects_contamination_at_any_offset_in_long_text(spark, broadcast_bytes):
    benchmark_df = create_benchmark_df(
        spark, [(1, "a b c d e f g h i j"), (2, "x y"), (3, "x y z")]
    )
    texts = [f"{'w ' * offset}a b c d e f g h i j w x y" for offset in range(300)]
    result_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted(result_df) == [
        (n, n + 13, [*range(n, n + 10), n + 11, n + 12], ["1", "2"]) for n in range(300)
    ]


def test_partial_containment_matches_brute_force(spark):
    rng = Random(4)
    texts, benchmark_items = (
        [rng.choices("abc", k=rng.randrange(8, length_limit)) for _ in range(count)]
        for length_limit, count in ((40, 80), (11, 3))
    )
    windows = [
        item[start : start + 8]
        for item in benchmark_items
        for start in range(len(item) - 7)
    ]

    def get_expected_hit_positions(words: list[str]) -> list[int]:
        starts = [
            start
            for start in range(len(words) - 7)
            for window in windows
            if sum(
                words[start + n : start + n + 2] == window[n : n + 2] for n in range(7)
            )
            >= 5
        ]
        return sorted({start + n for start in starts for n in range(8)})

    docs_df = create_documents_df(spark, map(" ".join, texts))
    result_df = find_contamination(
        docs_df,
        create_benchmark_df(spark, enumerate(map(" ".join, benchmark_items))),
        8,
        2,
        0.7,
    )
    assert collect_sorted(result_df, "doc_id", "hit_words") == list(
        enumerate(map(get_expected_hit_positions, texts))
    )


def test_empty_benchmark_yields_no_matches(spark):
    result_df = find_contamination(
        create_documents_df(spark, ["two words", None]), create_benchmark_df(spark, [])
    )
    assert collect_sorted(result_df) == [(0, 2, [], []), (1, 0, [], [])]
