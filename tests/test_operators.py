"""Tests for the generic operators, covering correctness and handling of data skew."""

from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tallyhouse.layout import Layout, LayoutError
from tallyhouse.operators.cleaning import RepairRule, normalize_headers
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup, prefilter_by_keys
from tallyhouse.operators.keyed import filter_new_rows, first_per_key, last_per_key
from tallyhouse.operators.numbering import KeyRanges, number_rows
from tallyhouse.operators.validation import (
    filter_invalid_rows,
    conform,
    filter_valid_rows,
)
from tallyhouse.schemas import ORDERS, PEOPLE
from tests.comparison import largest_partition_fraction, collect_sorted
from tests.samples import make_batch_df, line


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    rng = Random(3)
    amounts = [
        None,
        Decimal(0),
        Decimal(0),
        Decimal("-0.0001"),
        Decimal("1" * 20 + ".0001"),
    ]
    data = [(f"n{n:04}", rng.choice(amounts)) for n in range(2000)]
    df = spark.createDataFrame(data, "name string, amount decimal(38,4)").repartition(
        partitions
    )

    numbered_df = number_rows(
        df, [desc("amount"), "name"], "place", 5, {"so_far": "amount"}
    )

    sorted_rows = sorted(data, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    running_totals = accumulate(amount or 0 for _, amount in sorted_rows)
    expected = [
        (n, name, total)
        for n, ((name, _), total) in enumerate(zip(sorted_rows, running_totals), 5)
    ]
    assert collect_sorted(numbered_df, "place", "name", "so_far") == expected


def test_key_ranges_balance_partitions_for_clustered_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN id - 9223372036854775807 WHEN 1 THEN id ELSE id * id * id END"
    df = spark.range(90_000, numPartitions=5).selectExpr(f"{key_expr} AS key")
    numbered_df = KeyRanges.measure(df, "key").number(df, "number")
    assert [number for _, number in sorted(numbered_df.collect())] == list(
        range(101, 90_101)
    )
    assert largest_partition_fraction(numbered_df) < 0.15


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_null_safe_join(spark, as_if_large, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id DIV 4 END AS key"
    df = spark.range(400, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 100, 2).selectExpr("nullif(id, 0) AS key", "id AS value")
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert collect_sorted(lookup(df, lookup_df, ["key"], how)) == collect_sorted(
        expected_df
    )


def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(24_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(24_000).selectExpr("id AS key", "id AS value")
    assert largest_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.5
    assert largest_partition_fraction(lookup(skewed_df, lookup_df, ["key"])) < 0.3


def test_small_batch_filters_large_table_without_shuffle(spark):
    existing_df = spark.range(5_000_000)
    batch_df = spark.range(4_999_998, 5_000_002)
    assert collect_sorted(prefilter_by_keys(existing_df, batch_df, ["id"])) == [
        (4_999_998,),
        (4_999_999,),
    ]
    assert collect_sorted(filter_new_rows(batch_df, existing_df, "id")) == [
        (5_000_000,),
        (5_000_001,),
    ]


@pytest.mark.parametrize("key", ["id * id * id - 5000", "concat('K-', nullif(id, 0))"])
def test_large_batch_prefilter_prunes_rows_without_false_negatives(
    spark, beyond_threshold, key
):
    existing_df, batch_df = (
        spark.range(0, 50_000, step).selectExpr(f"{key} AS key") for step in (1, 10)
    )
    candidates_df = prefilter_by_keys(existing_df, batch_df, ["key"])
    assert batch_df.subtract(candidates_df).isEmpty() and candidates_df.count() < 7_500


def test_large_batch_prefilter_keeps_matches_with_narrower_key_type(
    spark, beyond_threshold
):
    existing_df = spark.range(5_000)
    batch_df = spark.range(500).selectExpr("int(id) AS id")
    assert (
        prefilter_by_keys(existing_df, batch_df, ["id"]).filter("id < 500").count()
        == 500
    )


def test_packed_keys_are_matched_exactly(spark, as_if_large):
    rng = Random(8)
    boundary_keys = [-(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1]
    batch_keys = [*range(-200, 200), *boundary_keys]
    existing_keys = {*rng.sample(batch_keys[:-4], 200), *boundary_keys[::2]}
    batch_df, existing_df = (
        spark.createDataFrame(zip(keys), "id bigint")
        for keys in (batch_keys, existing_keys)
    )
    assert collect_sorted(filter_new_rows(batch_df, existing_df, "id")) == sorted(
        zip(set(batch_keys) - existing_keys)
    )


def test_deduplication_by_key_keeps_rows_intact(spark):
    df = spark.createDataFrame(
        [(None, 1, 1), ("b", 1, 2), ("c", 2, 3)], "value string, key int, at int"
    )
    assert collect_sorted(first_per_key(df, ["key"], ["at"])) == [
        (None, 1, 1),
        ("c", 2, 3),
    ]
    assert collect_sorted(last_per_key(df, ["key"], ["at"])) == [
        ("b", 1, 2),
        ("c", 2, 3),
    ]


def test_connected_components_of_chain_hub_and_cycle(spark):
    chain = [(n, n + 1) for n in range(150)]
    hub = [(1000, 1001 + n) for n in range(80)]
    edges = [
        *chain,
        *hub,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("node")
    )
    assert collect_sorted(summary_df.drop("component")) == [
        (0, 150, 151),
        (1000, 1080, 81),
        (2000, 2002, 3),
    ]


def test_lists_all_validation_errors_in_column_order(spark):
    batch_df = make_batch_df(
        spark,
        line(1, customer_name="   ", postal_code=float("nan")),
        line(None, order_id="", city="c" * 18, sales=float("inf"), profit=float("nan")),
    )
    assert collect_sorted(
        filter_valid_rows(batch_df, ORDERS, ["arrival_id"]), "arrival_id"
    ) == [(1,)]
    assert collect_sorted(
        filter_invalid_rows(batch_df, ORDERS), "arrival_id", "faults"
    ) == [
        (
            2,
            "row_id:missing,order_id:missing,city:too_long,sales:out_of_range,profit:missing",
        ),
    ]


def test_type_mismatch_is_a_validation_error(spark):
    layout = Layout.of(
        {"text": "string", "day": "date", "number": "int", "small": "int"}
    )
    df = spark.sql(
        "SELECT 5 AS text, 45000 AS day, DATE '2024-01-01' AS number, 3e9 AS small"
    )
    expected_errors = (
        "text:wrong_type,day:wrong_type,number:wrong_type,small:out_of_range"
    )
    assert collect_sorted(conform(df, layout)) == [(None, None, None, None)]
    assert collect_sorted(filter_invalid_rows(df, layout), "faults") == [
        (expected_errors,)
    ]


@pytest.mark.parametrize("extra", ["note", "region"])
def test_unknown_or_duplicate_column_fails_the_batch(spark, extra):
    with pytest.raises(LayoutError, match=extra):
        conform(
            spark.sql(f"SELECT 'Ann' AS person, 'North' AS region, 'x' AS {extra}"),
            PEOPLE,
        )


def test_repair_rule_accepts_custom_column_condition_and_value(spark):
    data = [("Air", ""), ("Air", "South"), ("Sea", None), (None, None)]
    df = normalize_headers(spark.createDataFrame(data, ["Ship Mode", "Region"]))
    repaired_df = RepairRule("region", "ship_mode = 'Air'", "Isles").apply(df)
    assert collect_sorted(repaired_df) == [
        (None, None),
        ("Air", "Isles"),
        ("Air", "South"),
        ("Sea", None),
    ]
