"""Queries that read and load incoming workbooks and CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.audit import job_log
from tallyhouse.plans.csv_import import import_csv, unpivot_to_cells
from tallyhouse.plans.daily import run_daily
from tallyhouse.plans.file_loads import load_sheet, scan_csv, scan_sheet
from tallyhouse.plans.orders_job import (
    get_extract_table,
    write_extract,
    run_csv_load,
    run_orders_job,
)
from tallyhouse.plans.staging import (
    StagingTable,
    create_staging_tables,
    get_staging_table,
)
from tallyhouse.queries.common import (
    unpack_csv_extracts,
    read_order_batch,
    create_staged_warehouse,
    unpack_workbooks,
)
from tallyhouse.schemas import ORDER_SHEET, ORDERS, PEOPLE, RETURNS
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.sheets import infer_column_types, header_bindings
from tallyhouse.sources.tables import RefreshTable
from tallyhouse.sources.xlsx import decode_workbook_blocks
from tallyhouse.warehouse import Warehouse


def xlsx_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Orders sheet data rows, typed but not validated, with file ID and row number."""
    warehouse = Warehouse.temporary(spark)
    skipped_table = warehouse.table(RefreshTable, warehouse.audit, "skipped_workbooks")
    orders_df = scan_sheet(
        unpack_workbooks(spark, data_dir), "Orders", ORDER_SHEET, skipped_table
    )
    return orders_df.selectExpr(
        "file_id", "int(row_no) AS sheet_row", *ORDER_SHEET.names
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV extract into typed records using its own header, flagging malformed records."""
    warehouse = Warehouse.temporary(spark)
    skipped_table = warehouse.table(RefreshTable, warehouse.audit, "skipped_extracts")
    records_df = scan_csv(
        unpack_csv_extracts(spark, data_dir), ORDER_SHEET, skipped_table
    )
    return records_df.selectExpr(
        "file_id", "row_no AS record_no", "malformed", *ORDER_SHEET.names
    )


def import_unknown_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV extracts without a predefined schema and return one row per non-empty cell."""
    warehouse = Warehouse.temporary(spark)
    table = warehouse.table(RefreshTable, warehouse.staging, "imported")
    import_csv(unpack_csv_extracts(spark, data_dir), table)
    return unpivot_to_cells(table.read())


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet's headers to staging columns, reporting unmatched headers and missing columns."""
    target_layouts = {"Orders": ORDERS, "People": PEOPLE, "Returns": RETURNS}
    workbooks_df = _read_archived_workbooks(spark, data_dir)
    return header_bindings(
        decode_workbook_blocks(workbooks_df, list(target_layouts), headers_only=True),
        target_layouts,
    )


def infer_sheet_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each sheet from all of its cells."""
    workbooks_df = _read_archived_workbooks(spark, data_dir)
    return infer_column_types(
        decode_workbook_blocks(workbooks_df), ["file_id", "sheet_name"]
    )


def load_orders_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks' Orders sheets as is and return the staging table."""
    return _load_orders_sheets(spark, data_dir).read()


def workbook_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome of each workbook's Orders sheet, including any failure reason."""
    deliveries_df = _load_orders_sheets(spark, data_dir).deliveries.read()
    return deliveries_df.select(
        "file_id", "outcome", "reason", "rows_read", "rows_added"
    )


def load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks' People sheets and return the people table."""
    return _load_lookup_table(spark, data_dir, "People", "people")


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks' Returns sheets and return the returns table."""
    return _load_lookup_table(spark, data_dir, "Returns", "returns")


def etl_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run job 1001 to clean, land and load the workbooks, and return the staging table."""
    warehouse = create_staged_warehouse(spark, data_dir)
    run_orders_job(warehouse, unpack_workbooks(spark, data_dir))
    return get_staging_table(warehouse).read()


def load_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending CSV extracts and return the staging table."""
    warehouse = create_staged_warehouse(spark, data_dir)
    run_csv_load(warehouse, unpack_csv_extracts(spark, data_dir))
    return get_staging_table(warehouse).read()


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from workbooks to star schema and return the audit log."""
    warehouse = create_staged_warehouse(spark, data_dir)
    run_daily(warehouse, unpack_workbooks(spark, data_dir))
    return job_log(warehouse).read()


_CLEANED_SQL = {
    "bigint": "{0}",
    "string": "nullif({0}, '') AS {0}",
    "date": "strftime({0}, '%Y-%m-%d') AS {0}",
    "decimal(20,4)": "if(isnan({0}), NULL, {0}) AS {0}",
}
ORDERS_EXTRACT_SQL = f"""
SELECT * REPLACE (coalesce(postal_code, if(city = 'Burlington', 5401, NULL)) AS postal_code)
FROM (
    SELECT arrival_id, {", ".join(_CLEANED_SQL[f.value_type].format(f.name) for f in ORDER_SHEET)}
    FROM order_sheet
)"""


def extract_orders_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the incoming order rows, write them as a CSV extract and read it back."""
    extract_table = get_extract_table(Warehouse.temporary(spark))
    write_extract(extract_table, read_order_batch(spark, data_dir))
    return extract_table.read()


def _read_archived_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived workbooks and repartition them by file ID.

    A single Parquet row group holds far more workbooks than one task should decode.
    """
    workbooks_df = read_dataset(spark, data_dir, "workbooks").select(
        "file_id", "content"
    )
    return workbooks_df.repartition(shuffle_partitions(spark), "file_id")


def _load_orders_sheets(spark: SparkSession, data_dir: str) -> StagingTable:
    orders = get_staging_table(create_staged_warehouse(spark, data_dir))
    load_sheet(orders, unpack_workbooks(spark, data_dir), "Orders")
    return orders


def _load_lookup_table(
    spark: SparkSession, data_dir: str, sheet_name: str, table_name: str
) -> DataFrame:
    (table,) = create_staging_tables(Warehouse.temporary(spark), [table_name])
    load_sheet(table, unpack_workbooks(spark, data_dir), sheet_name)
    return table.read()
