"""Entry points for pipelines that span multiple warehouse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans.orders_job import run_orders_job
from tallyhouse.plans.publishing import refresh_monthly_sales
from tallyhouse.plans.row_loads import merge_rows
from tallyhouse.plans.staging import create_staging_tables, get_staging_table
from tallyhouse.plans.star import run_star_job, update_star
from tallyhouse.warehouse import Warehouse


def run_daily(warehouse: Warehouse, folder: str, sheet: str = "Orders") -> None:
    """Load and commit a folder's workbooks (job 1001), then rebuild the star schema (job 1002).

    Missing tables are created. A failed job logs its error, and downstream jobs do not run.
    """
    create_staging_tables(warehouse)
    run_orders_job(warehouse, folder, sheet)
    run_star_job(warehouse)


def propagate_corrections(
    warehouse: Warehouse,
    batch: DataFrame,
    position_column: str,
    table_name: str = "orders",
) -> None:
    """Merge corrected order lines into staging, then update the star schema and monthly report.

    Published keys are preserved. Each of the three updates is atomic, and an interrupted call can
    safely be retried.
    """
    merge_rows(get_staging_table(warehouse, table_name), batch, position_column)
    update_star(warehouse, table_name)
    refresh_monthly_sales(warehouse, table_name)
