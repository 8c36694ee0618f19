"""Corrections, compaction and retention update tables atomically and touch only what is needed."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.layout import LayoutError
from tallyhouse.plans.daily import propagate_corrections
from tallyhouse.plans.orders_job import get_extract_table
from tallyhouse.plans.publishing import publish_reports, refresh_monthly_sales
from tallyhouse.plans.retention import retire_old_releases
from tallyhouse.plans.star import Star, run_star_job
from tallyhouse.sources.tables import LoadTable, Table
from tests.comparison import get_input_files, collect_sorted
from tests.samples import make_batch_df, line, make_staged_orders_df
from tests.stops import InjectedFailure, after_each_catalog_change, stop_at


def read_and_verify_sales(table) -> list[tuple]:
    """Return the (row_id, sales) rows, asserting that Spark SQL and `table.read()` agree."""
    rows = collect_sorted(table.spark.table(table.sql_name), "row_id", "sales")
    assert rows == collect_sorted(table.read(), "row_id", "sales")
    return rows


@pytest.fixture
def history(spark, orders, tmp_path) -> Path:
    history_dir = tmp_path / "it's history"
    make_staged_orders_df(spark, *map(line, range(1, 6))).coalesce(1).write.parquet(
        str(history_dir)
    )
    orders.adopt(str(history_dir))
    return history_dir


@pytest.mark.parametrize("shape", ["file", "partitioned"])
def test_adopts_single_file_or_partitioned_data_without_copying(
    spark, orders, tmp_path, shape
):
    df = (
        make_staged_orders_df(spark, line(1), line(2, region="South"))
        .drop("persone")
        .coalesce(1)
    )
    df.write.partitionBy(["region"] * (shape == "partitioned")).parquet(
        f"{tmp_path}/old"
    )
    files = set(tmp_path.rglob("*.parquet"))
    orders.adopt(str(min(files) if shape == "file" else tmp_path / "old"))
    assert get_input_files(orders.read()) == files and read_and_verify_sales(
        orders
    ) == [(1, 100), (2, 100)]
    assert collect_sorted(orders.read(), "region", "persone") == [
        ("North", None),
        ("South", None),
    ]
    with pytest.raises(LayoutError, match="already has rows"):
        orders.adopt(f"{tmp_path}/old")


def test_corrections_propagate_atomically_to_star_schema_and_report(
    spark, warehouse, orders
):
    def read_star_rows() -> list[tuple]:
        return collect_sorted(spark.sql(f"""SELECT row_id, sales_id, customer_id, sales
                FROM {warehouse.mart}.sales_fact
                LEFT JOIN {warehouse.core}.customer_dim USING (cust_id)"""))

    orders.append(
        make_staged_orders_df(spark, line(1), line(2), line(3, sales=10**6)).coalesce(1)
    )
    run_star_job(warehouse)
    refresh_monthly_sales(warehouse)
    original_rows = read_star_rows()
    date_override = {"order_date": date(2023, 3, 1)}
    corrections = [
        line(1, customer_id="B", **date_override),
        line(2, sales=10**6, **date_override),
        line(3, **date_override),
    ]

    with pytest.raises(InjectedFailure), stop_at(
        LoadTable, "attach", "sales_fact_releases"
    ):
        propagate_corrections(
            warehouse, make_batch_df(spark, *corrections), "arrival_id"
        )
    assert (
        read_star_rows()
        == original_rows
        == [(1, 101, "C-1", 100), (2, 102, "C-1", 100)]
    )

    for _ in range(2):
        propagate_corrections(
            warehouse, make_batch_df(spark, *corrections), "arrival_id"
        )
        assert read_star_rows() == [(1, 101, "B", 100), (3, 103, "C-1", 100)]
    assert collect_sorted(Star.current(warehouse).read().rejects, "row_id") == [(2,)]
    report_df = spark.table(f"{warehouse.mart}.monthly_product_sales")
    assert collect_sorted(report_df, "month", "sales") == [("2023-03", 10**6 + 200)]


def test_small_batch_assigns_surrogate_keys_in_row_id_order(spark, warehouse, orders):
    orders.append(make_staged_orders_df(spark, line(1)))
    run_star_job(warehouse)
    propagate_corrections(
        warehouse, make_batch_df(spark, *map(line, [9, 7, 8, 7])), "arrival_id"
    )
    fact_df = Star.current(warehouse).read().fact
    assert collect_sorted(fact_df, "row_id", "sales_id") == [
        (1, 101),
        (7, 102),
        (8, 103),
        (9, 104),
    ]


def test_retention_keeps_latest_releases_and_deletes_only_owned_directories(
    spark, warehouse, orders
):
    def count_fact_rows() -> int:
        return spark.table(f"{warehouse.mart}.sales_fact").count()

    builds = []
    for row_id in range(3):
        orders.append(make_staged_orders_df(spark, line(row_id)))
        builds.append(run_star_job(warehouse))
        get_extract_table(warehouse).replace(orders.read())
    with pytest.raises(InjectedFailure), stop_at(
        LoadTable, "attach", "sales_by_region_releases"
    ):
        publish_reports(warehouse)
    oldest_files = get_input_files(builds[0].read().fact)
    orphan_dir = min(oldest_files).parents[1] / ("0" * 32)
    orphan_dir.mkdir()

    with after_each_catalog_change(count_fact_rows) as row_counts:
        result = retire_old_releases(warehouse, keep=2)
    states = [result.states[star.release.release_id] for star in builds]
    assert (
        states == ["retired", "kept", "current"] and "failed" in result.states.values()
    )
    assert set(row_counts) == {3} and [star.read().fact.count() for star in builds] == [
        0,
        2,
        3,
    ]
    assert not any(file.exists() for file in oldest_files)
    assert sum("orders_extract" in directory for directory in result.freed) == 2
    assert orders.read().count() == get_extract_table(warehouse).read().count() == 3
    unused_dirs = collect_sorted(spark.table(f"{warehouse.audit}.unused_folders"))
    assert unused_dirs == [(f"file:{orphan_dir}",)] and orphan_dir.exists()

    rerun_result = retire_old_releases(warehouse, keep=2)
    assert not rerun_result.freed and set(rerun_result.states.values()) == {
        "current",
        "kept",
    }
