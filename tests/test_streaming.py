"""Verify that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.dimensions import DIMENSIONS
from tallyhouse.plans.audit import job_log
from tallyhouse.plans.staging import get_staging_table
from tallyhouse.plans.star import Star
from tallyhouse.queries import loads as load_queries
from tallyhouse.queries import runs, star, streams
from tallyhouse.queries.common import create_staged_warehouse
from tallyhouse.reports.mart import denormalize_fact
from tallyhouse.sources.datasets import dataset_path, stream_dataset
from tallyhouse.streaming import batches, loads, summaries
from tallyhouse.streaming.batches import Schedule
from tests import plain_loader as plain
from tests.comparison import assert_matches_sql, collect_sorted
from tests.samples import make_arrow_table, write_orders_workbook, line
from tests.stops import stop_after_batch


@pytest.fixture
def schedule(tmp_path) -> Schedule:
    return Schedule(str(tmp_path / "progress"))


def split_into_thirds(rows: list) -> list[list]:
    return [rows[n * len(rows) // 3 : (n + 1) * len(rows) // 3] for n in range(3)]


def ingest_with_restarts(
    source_dir: Path, chunks_by_dataset: dict[str, list[list]], start_query: Callable
) -> None:
    """Write three chunks, restarting the query after each. An injected failure replays the second batch."""
    for chunk_index in range(3):
        for name, chunks in chunks_by_dataset.items():
            dataset_dir = Path(dataset_path(str(source_dir), name))
            dataset_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, chunks[chunk_index]),
                dataset_dir / f"{chunk_index}.parquet",
            )
        if chunk_index == 1:
            with pytest.raises(Exception, match="made-up stop"), stop_after_batch():
                start_query().awaitTermination()
        start_query().awaitTermination()


def test_segment_months_stream_matches_sql_after_restarts(
    spark, warehouse, awkward_dir, tmp_path, schedule
):
    def start_query():
        lines_df = stream_dataset(spark, str(tmp_path), "staged_orders")
        return summaries.track_segment_months(warehouse, lines_df, schedule)

    ingest_with_restarts(
        tmp_path,
        {"staged_orders": split_into_thirds(plain.table(awkward_dir, "staged_orders"))},
        start_query,
    )
    stored_df = summaries.get_segment_months_table(warehouse).read()
    assert_matches_sql(stored_df, streams.SEGMENT_MONTHS_SQL, awkward_dir)


def test_returned_orders_stream_matches_sql_after_restarts(
    spark, warehouse, awkward_dir, tmp_path, schedule
):
    dataset_names = ("staged_orders", "return_sheet")

    def start_query():
        source_dfs = (
            stream_dataset(spark, str(tmp_path), name) for name in dataset_names
        )
        return summaries.track_returned_orders(warehouse, *source_dfs, schedule)

    ingest_with_restarts(
        tmp_path,
        {
            name: split_into_thirds(plain.table(awkward_dir, name))
            for name in dataset_names
        },
        start_query,
    )
    stored_df = summaries.get_returned_orders_table(warehouse).read()
    assert_matches_sql(stored_df, streams.RETURNED_ORDERS_SQL, awkward_dir)
    assert all(
        spark.conf.get(conf_key, None) is None
        for conf_key in batches.ROCKSDB_STATE_SETTINGS
    )


def test_latest_runs_stream_matches_sql_after_restarts(
    spark, warehouse, awkward_dir, tmp_path, schedule
):
    def start_query():
        job_runs_df = stream_dataset(spark, str(tmp_path), "job_runs")
        return summaries.track_latest_runs(warehouse, job_runs_df, schedule)

    ingest_with_restarts(
        tmp_path,
        {"job_runs": split_into_thirds(plain.table(awkward_dir, "job_runs"))},
        start_query,
    )
    assert_matches_sql(
        summaries.get_latest_runs_table(warehouse).read(),
        runs.LATEST_RUNS_SQL,
        awkward_dir,
    )


def test_row_stream_matches_sql_after_restarts(spark, awkward_dir, tmp_path, schedule):
    orders = get_staging_table(create_staged_warehouse(spark, awkward_dir))

    def start_query():
        source_df = stream_dataset(spark, str(tmp_path), "order_sheet").drop(
            "extract_id", "received_at"
        )
        return loads.load_row_stream(orders, source_df, "arrival_id", schedule)

    source_rows = sorted(
        plain.table(awkward_dir, "order_sheet"), key=lambda row: row["arrival_id"]
    )
    ingest_with_restarts(
        tmp_path, {"order_sheet": split_into_thirds(source_rows)}, start_query
    )
    assert_matches_sql(
        orders.read(), load_queries.STAGING_AFTER_INSERT_SQL, awkward_dir
    )
    rejects_df = orders.rejects.read().selectExpr("source_row AS arrival_id", "faults")
    expected_sql = (
        f"SELECT arrival_id, faults FROM ({load_queries.QUARANTINED_ROWS_SQL})"
    )
    assert_matches_sql(rejects_df, expected_sql, awkward_dir)


def test_star_stream_preserves_surrogate_keys(
    spark, warehouse, awkward_dir, tmp_path, schedule
):
    seen_rows = set()

    def start_query():
        seen_rows.update(denormalize_fact(Star.current(warehouse).read()).collect())
        return loads.stream_lines_to_star(
            warehouse, stream_dataset(spark, str(tmp_path), "staged_orders"), schedule
        )

    ingest_with_restarts(
        tmp_path,
        {"staged_orders": split_into_thirds(plain.table(awkward_dir, "staged_orders"))},
        start_query,
    )
    star_tables = Star.current(warehouse).read()
    fact_df = denormalize_fact(star_tables)
    key_columns = ["sales_id", *(dimension.key for dimension in DIMENSIONS)]
    expected_sql = f"SELECT * EXCLUDE ({', '.join(key_columns[1:])}) FROM ({star.DENORMALIZED_FACT_SQL})"
    assert_matches_sql(fact_df.drop(*key_columns), expected_sql, awkward_dir)
    assert seen_rows and seen_rows < set(fact_df.collect())
    for key, df in zip(key_columns, [star_tables.fact, *star_tables.members.values()]):
        assert collect_sorted(df, key) == [
            (101 + n,) for n in range(df.drop(key).distinct().count())
        ]
    assert star_tables.fact.count() + star_tables.rejects.count() == len(
        plain.table(awkward_dir, "staged_orders")
    )


def test_watch_workbooks_loads_files_on_arrival(warehouse, orders, tmp_path):
    inbox = tmp_path / "inbox"
    write_orders_workbook(
        inbox, "1.xlsx", line(1), line(2, city="Burlington", postal_code=None)
    )
    write_orders_workbook(tmp_path, "2.xlsx", line(3), line(4, order_id=None))
    write_orders_workbook(tmp_path, "4.xlsx", line(2), line(3))
    os.utime(tmp_path / "4.xlsx", (1_000_000, 1_000_000))

    query = loads.watch_workbooks(
        warehouse, str(inbox), Schedule(f"{tmp_path}/progress", "0 seconds")
    )
    try:
        query.processAllAvailable()
        assert orders.read().count() == 2
        (inbox / "3.xlsx").write_bytes(b"")
        for name in ("2.xlsx", "4.xlsx"):
            (tmp_path / name).rename(inbox / name)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    added_rows = collect_sorted(
        orders.added_rows(), "row_id", "postal_code", "source_file_id"
    )
    assert added_rows == [(1, 97301, 1), (2, 5401, 1), (3, 97301, 4)]
    outcomes = collect_sorted(orders.deliveries.read(), "file_id", "outcome")
    assert outcomes == [(1, "loaded"), (2, "bad_row"), (3, "unreadable"), (4, "loaded")]
    assert collect_sorted(job_log(warehouse).read(), "job_id", "rows_count") == [
        (1001, 3)
    ]


def test_row_backlog_is_loaded_in_chunks_by_arrival_order(spark, awkward_dir, schedule):
    orders = get_staging_table(create_staged_warehouse(spark, awkward_dir))
    source_df = stream_dataset(spark, awkward_dir, "order_sheet").drop(
        "extract_id", "received_at"
    )
    rows_per_load = len(plain.table(awkward_dir, "order_sheet")) // 3 + 1
    loads.load_row_stream(
        orders, source_df, "arrival_id", schedule, rows_per_load
    ).awaitTermination()
    assert len(orders.journal.load_ids()) == 3
    assert_matches_sql(
        orders.read(), load_queries.STAGING_AFTER_INSERT_SQL, awkward_dir
    )


def test_workbook_backlog_is_loaded_in_chunks_by_file_name(
    warehouse, orders, tmp_path, schedule
):
    inbox = tmp_path / "inbox"
    for file_id in (10, 9, 2):
        write_orders_workbook(inbox, f"{file_id} [new].xlsx", line(0), line(file_id))
    loads.watch_workbooks(
        warehouse, str(inbox), schedule, files_per_load=2
    ).awaitTermination()
    added_rows = collect_sorted(orders.added_rows(), "row_id", "source_file_id")
    assert (
        added_rows == [(0, 2), (2, 2), (9, 9), (10, 10)]
        and len(orders.journal.load_ids()) == 2
    )
