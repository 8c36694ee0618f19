"""Job 1001: clean incoming Orders sheets, land them as CSV and insert rows with new keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.layout import Layout
from tallyhouse.operators.cleaning import (
    BURLINGTON_POSTAL_CODE,
    blanks_to_null,
    dates_to_iso,
)
from tallyhouse.plans.audit import Job, Run, logged_run
from tallyhouse.plans.file_loads import (
    CSV_FILES,
    WORKBOOKS,
    DecodedFiles,
    commit_file_load,
    filter_unprocessed_files,
)
from tallyhouse.plans.staging import LINEAGE_LAYOUT, get_staging_table
from tallyhouse.scratch import scratch_scope
from tallyhouse.sources.csv_files import CsvTable
from tallyhouse.sources.files import read_files
from tallyhouse.warehouse import Warehouse

# The job's ID, name and step names as recorded in the audit log.
ORDERS_JOB = Job(
    1001, "1001_ETL_orders", ("check_pk", "extracting_data", "read_csv", "insert_data")
)


def run_orders_job(
    warehouse: Warehouse, folder: str, sheet: str = "Orders", table_name: str = "orders"
) -> None:
    """Load a folder's unprocessed workbooks and log the run.

    A run commits all of its workbooks or none, so an interrupted run can safely be retried.
    """
    with logged_run(warehouse, ORDERS_JOB) as run:
        files = read_files(warehouse.spark, folder, WORKBOOKS)
        load_workbooks(run, warehouse, files, sheet, table_name)


def load_workbooks(
    run: Run, warehouse: Warehouse, files: DataFrame, sheet: str, table_name: str
) -> None:
    """Run the job's four steps on the files from a folder or a single micro-batch."""
    table = get_staging_table(warehouse, table_name)
    extract = get_extract_table(warehouse, table_name)
    with scratch_scope(warehouse.spark):
        with run.step("check_pk"):
            layout = table.layout()
            key = layout.key()
        with run.step("extracting_data"):
            decoded = DecodedFiles.from_workbooks(
                filter_unprocessed_files(table, files, sheet), sheet, layout
            )
            write_extract(extract, decoded.accepted_rows(), LINEAGE_LAYOUT + layout)
        with run.step("read_csv"):
            load = table.prepare(extract.read(), layout, key, keys_from=decoded.decoded)
        with run.step("insert_data"):
            commit_file_load(table, load, decoded)
    run.rows_count = table.part().row_count()


def run_csv_load(warehouse: Warehouse, folder: str, table_name: str = "orders") -> None:
    """Load CSV files that were cleaned and landed upstream, skipping the job's extract step."""
    table = get_staging_table(warehouse, table_name)
    with logged_run(warehouse, ORDERS_JOB) as run, scratch_scope(warehouse.spark):
        with run.step("check_pk"):
            layout = table.layout()
            key = layout.key()
        with run.step("read_csv"):
            files = filter_unprocessed_files(
                table, read_files(warehouse.spark, folder, CSV_FILES)
            )
            decoded = DecodedFiles.from_csv(files, folder, layout)
        with run.step("insert_data"):
            load = table.prepare(
                decoded.accepted_rows(), layout, key, keys_from=decoded.decoded
            )
            commit_file_load(table, load, decoded)
        run.rows_count = table.part().row_count()


def get_extract_table(warehouse: Warehouse, table_name: str = "orders") -> CsvTable:
    """Return the CSV table that holds a staging table's latest extract."""
    return warehouse.table(CsvTable, warehouse.staging, f"{table_name}_extract")


def write_extract(
    extract: CsvTable, df: DataFrame, layout: Layout | None = None
) -> None:
    """Fix postal codes, format dates as ISO strings and overwrite the previous extract.

    ``layout`` declares the schema for reading the files back. By default, dates remain strings.
    """
    extract.replace(
        dates_to_iso(BURLINGTON_POSTAL_CODE.apply(blanks_to_null(df))), layout
    )
