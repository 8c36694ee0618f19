"""Streaming jobs, each run until all available data in the exported tables is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.staging import get_staging_table
from tallyhouse.plans.star import Star
from tallyhouse.queries.common import (
    MONTH_SQL,
    SHEET_ROWS_SQL,
    create_staged_warehouse,
    unpack_workbooks,
)
from tallyhouse.reports.mart import denormalize_fact
from tallyhouse.schemas import ORDER_SHEET, ORDERS
from tallyhouse.sources.datasets import stream_dataset
from tallyhouse.streaming import loads, summaries
from tallyhouse.streaming.batches import Schedule
from tallyhouse.warehouse import Warehouse


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the workbook folder into staging and return the new lines with their file IDs."""
    warehouse = create_staged_warehouse(spark, data_dir)
    workbook_dir = unpack_workbooks(spark, data_dir)
    loads.watch_workbooks(
        warehouse, workbook_dir, _available_now_schedule(warehouse)
    ).awaitTermination()
    new_lines = get_staging_table(warehouse).added_rows()
    return new_lines.selectExpr(*ORDERS.names, "source_file_id AS file_id")


ADDED_LINES_SQL = f"{SHEET_ROWS_SQL} SELECT * FROM first_new"


def stream_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming rows into staging and return the new lines with their arrival IDs."""
    warehouse = create_staged_warehouse(spark, data_dir)
    orders = get_staging_table(warehouse)
    rows = stream_dataset(spark, data_dir, "order_sheet").drop(
        "extract_id", "received_at"
    )
    loads.load_row_stream(
        orders, rows, "arrival_id", _available_now_schedule(warehouse)
    ).awaitTermination()
    return orders.added_rows().selectExpr(
        *ORDER_SHEET.names, "source_row AS arrival_id"
    )


def stream_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged lines into an empty star schema and return the denormalized fact table."""
    warehouse = Warehouse.temporary(spark)
    lines = stream_dataset(spark, data_dir, "staged_orders")
    loads.stream_lines_to_star(
        warehouse, lines, _available_now_schedule(warehouse)
    ).awaitTermination()
    return denormalize_fact(Star.current(warehouse).read())


SEGMENT_MONTHS_SQL = f"""
SELECT {MONTH_SQL} AS month, segment, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit
FROM staged_orders GROUP BY ALL"""


def stream_monthly_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly segment report from a stream of staged lines and return the table."""
    warehouse = Warehouse.temporary(spark)
    lines = stream_dataset(spark, data_dir, "staged_orders")
    summaries.track_segment_months(
        warehouse, lines, _available_now_schedule(warehouse)
    ).awaitTermination()
    return summaries.get_segment_months_table(warehouse).read()


RETURNED_ORDERS_SQL = """
SELECT * FROM (
    SELECT order_id, min(received_at) AS first_returned_at, count(*) AS reports
    FROM return_sheet WHERE returned = 'Yes' GROUP BY ALL
) JOIN (
    SELECT order_id, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit
    FROM staged_orders GROUP BY ALL
) USING (order_id)"""


def stream_returned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the returned orders table from the line and return streams, then read it back."""
    warehouse = Warehouse.temporary(spark)
    streams = (
        stream_dataset(spark, data_dir, name)
        for name in ("staged_orders", "return_sheet")
    )
    summaries.track_returned_orders(
        warehouse, *streams, _available_now_schedule(warehouse)
    ).awaitTermination()
    return summaries.get_returned_orders_table(warehouse).read()


def stream_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each job's latest run from a stream with late and duplicate events."""
    warehouse = Warehouse.temporary(spark)
    runs = stream_dataset(spark, data_dir, "job_runs")
    summaries.track_latest_runs(
        warehouse, runs, _available_now_schedule(warehouse)
    ).awaitTermination()
    return summaries.get_latest_runs_table(warehouse).read()


def _available_now_schedule(warehouse: Warehouse) -> Schedule:
    return Schedule(f"{warehouse.root}/stream_progress")
