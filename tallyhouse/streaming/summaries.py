"""Summary tables maintained by streaming queries. Each batch upserts only the keys it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import sum_amounts
from tallyhouse.layout import Layout
from tallyhouse.reports.runs import latest_runs, with_run_outcomes
from tallyhouse.reports.side_sheets import VALID_RETURN_CONDITION
from tallyhouse.sources.tables import UpsertTable
from tallyhouse.streaming.batches import ROCKSDB_STATE_SETTINGS, Schedule, start
from tallyhouse.warehouse import Warehouse


def get_segment_months_table(warehouse: Warehouse) -> UpsertTable:
    return warehouse.table(
        UpsertTable, warehouse.mart, "segment_months", key=["month", "segment"]
    )


def get_returned_orders_table(warehouse: Warehouse) -> UpsertTable:
    return warehouse.table(
        UpsertTable, warehouse.mart, "returned_orders", key=["order_id"]
    )


def get_latest_runs_table(warehouse: Warehouse) -> UpsertTable:
    return warehouse.table(UpsertTable, warehouse.audit, "latest_runs", key=["job_id"])


def track_segment_months(
    warehouse: Warehouse, lines_df: DataFrame, config: Schedule
) -> StreamingQuery:
    """Maintain line count, sales and profit per month and segment. Late data is never dropped."""
    monthly_df = lines_df.groupBy(
        trunc("order_date", "month").alias("month"), "segment"
    ).agg(expr("count(*) AS lines"), *sum_amounts("sales", "profit"))
    labelled_df = monthly_df.withColumn("month", month_label("month"))
    return start(
        labelled_df,
        _ensure_table(get_segment_months_table(warehouse), labelled_df).upsert,
        config,
    )


def track_returned_orders(
    warehouse: Warehouse, lines_df: DataFrame, returns_df: DataFrame, config: Schedule
) -> StreamingQuery:
    """Maintain lost sales per returned order, whether its lines or its return arrive first.

    A stream-stream join would keep every row in state and match each line to each return record.
    Aggregating the union of the streams instead needs only one small state row per order.
    """
    sales_df = lines_df.selectExpr("order_id", "true AS is_line", "sales", "profit")
    valid_returns_df = returns_df.filter(VALID_RETURN_CONDITION).selectExpr(
        "order_id", "false AS is_line", "received_at"
    )
    returned_orders_df = (
        sales_df.unionByName(valid_returns_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            expr("min(received_at) AS first_returned_at"),
            expr("count_if(NOT is_line) AS reports"),
            expr("count_if(is_line) AS lines"),
            *sum_amounts("sales", "profit"),
        )
        .filter("reports > 0 AND lines > 0")
    )
    table = _ensure_table(get_returned_orders_table(warehouse), returned_orders_df)
    return start(returned_orders_df, table.upsert, config, ROCKSDB_STATE_SETTINGS)


def track_latest_runs(
    warehouse: Warehouse, runs_df: DataFrame, config: Schedule
) -> StreamingQuery:
    """Maintain the latest run per job. A late-arriving older run never overwrites a newer one."""
    outcomes_df = with_run_outcomes(runs_df).select(
        "job_id", "run_id", "finished_at", "command", "rows_count", "errore"
    )
    table = _ensure_table(get_latest_runs_table(warehouse), outcomes_df)

    def upsert_batch(batch_df: DataFrame) -> None:
        existing_df = table.read().join(batch_df.select("job_id").distinct(), "job_id")
        table.upsert(latest_runs(batch_df.unionByName(existing_df)))

    return start(outcomes_df, upsert_batch, config)


def _ensure_table(table: UpsertTable, df: DataFrame) -> UpsertTable:
    """Create the table before the first batch so that readers can query it immediately."""
    table.create(Layout.from_schema(df.schema))
    return table
