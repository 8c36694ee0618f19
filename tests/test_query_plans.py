"""Verify that queries produce physical plans that scale to large tables."""

import re
from unittest.mock import patch

import pytest

from tallyhouse.queries import estimates, files, loads, runs, sales, star, steps
from tallyhouse.sources.tables import Table
from tests.comparison import get_query_plan


@pytest.mark.parametrize(
    "query, columns",
    [
        (sales.profit_by_segment, {"segment", "profit"}),
        (sales.margin_by_order, {"order_id", "sales", "profit"}),
        (sales.monthly_sales_by_product, {"order_date", "product_name", "sales"}),
        (sales.customer_sales_profit, {"customer_name", "sales", "profit"}),
    ],
)
def test_report_uses_one_pruned_scan_and_one_shuffle(
    spark, awkward_dir, query, columns
):
    plan = get_query_plan(query(spark, awkward_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_" in plan


@pytest.mark.parametrize(
    "query",
    [
        sales.customer_ranking,
        sales.return_rate_by_category,
        sales.top_products_by_month,
        star.surrogate_keys,
        steps.join_product,
        files.csv_scan,
        loads.snapshot_changes,
        runs.step_time_profile,
        runs.rows_added_per_run,
        runs.job_failure_streaks,
    ],
)
def test_plan_avoids_single_partition_forced_broadcast_and_python_udfs(
    spark, exports, as_if_large, query
):
    plan = get_query_plan(query(spark, f"{exports}/sf0.1"))
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python|Arrow", plan)
    assert not re.search(
        r"windowspecdefinition\((job_id|step|row_id|customer_name)#", plan
    )


def test_sketches_use_one_pruned_scan_and_two_level_merge(spark, awkward_dir):
    plan = get_query_plan(estimates.approx_frequent_keys(spark, awkward_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "customer_id:string,product_id:string"
    ]
    assert len(re.findall(r"\) Exchange", plan)) == 2
    assert (
        "partial_approx_top_k_accumulate" in plan
        and "partial_approx_top_k_combine" in plan
    )


def test_top_products_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(sales.top_products_by_month(spark, awkward_dir)),
    )


def test_returns_filter_is_pushed_down_to_scan(spark, awkward_dir):
    assert "EqualTo(returned,Yes)" in get_query_plan(
        sales.return_rate_by_category(spark, awkward_dir)
    )


def test_star_build_prunes_columns_and_assigns_fact_keys_without_shuffle(
    spark, exports
):
    written_dfs, original_write = {}, Table.write

    def capture_write(table, df):
        written_dfs[table.name] = df
        return original_write(table, df)

    with patch.object(Table, "write", capture_write):
        star.sales_fact(spark, f"{exports}/sf0.001")
    fact_plan, rejects_plan = (
        get_query_plan(written_dfs[f"sales_fact{suffix}_releases"])
        for suffix in ("", "_rejects")
    )
    assert not re.search(r"\) (Exchange|Sort)|persone", fact_plan)
    assert (
        "customer_name" not in rejects_plan
        and "GreaterThanOrEqual(sales," in rejects_plan
    )
