"""Ingest source files. Each file is loaded atomically and gets an audit record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.sql_text import identifier, literal
from tallyhouse.layout import KEY_TAG, Layout
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import number_rows
from tallyhouse.plans.staging import PendingLoad, StagingTable, get_staging_table
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.csv_files import read_csv_blocks
from tallyhouse.sources.files import (
    FILE_COLUMNS,
    filter_new_or_modified_files,
    read_files,
    splits_for_decoding,
)
from tallyhouse.sources.sheets import parse_sheet_rows
from tallyhouse.sources.tables import RefreshTable
from tallyhouse.sources.xlsx import decode_workbook_blocks
from tallyhouse.warehouse import Warehouse

WORKBOOKS = "*.{xlsx,XLSX}"
CSV_FILES = "*.{csv,CSV}"


@dataclass(frozen=True)
class DecodedFiles:
    """Materialized ``parse_sheet_rows`` output for a set of files. ``sheet`` is empty for CSV."""

    sheet: str
    layout: Layout
    decoded: DataFrame

    @classmethod
    def from_workbooks(
        cls, files: DataFrame, sheet: str, layout: Layout
    ) -> DecodedFiles:
        blocks = decode_workbook_blocks(files, [sheet]).drop("sheet_name")
        with splits_for_decoding(files.sparkSession):
            return cls(
                sheet, layout, materialize(parse_sheet_rows(blocks, layout, check=True))
            )

    @classmethod
    def from_csv(cls, files: DataFrame, folder: str, layout: Layout) -> DecodedFiles:
        blocks = read_csv_blocks(files.sparkSession, folder, CSV_FILES, files)
        return cls(
            "", layout, materialize(parse_sheet_rows(blocks, layout, check=True))
        )

    def verdicts(self) -> DataFrame:
        """Return each file's validation ``outcome``, failure ``reason`` and ``rows_read``.

        The outcome is ``unreadable``, ``no_sheet``, ``bad_header``, ``bad_row`` or ``loaded``.
        """
        error_sql = "IF(malformed, 'malformed', nullif(faults, ''))"
        file_stats = self.decoded.groupBy(
            *FILE_COLUMNS, "problem", "refused_headers"
        ).agg(
            expr("count(row_no) AS rows_read"),
            expr(
                f"min_by({error_sql}, IF({error_sql} IS NULL, NULL, row_no)) AS first_fault"
            ),
            expr(f"min(IF({error_sql} IS NULL, NULL, row_no)) AS first_bad_row"),
        )
        return file_stats.selectExpr(
            *FILE_COLUMNS,
            f"{literal(self.sheet)} AS sheet",
            """CASE WHEN problem IS NOT NULL THEN problem
                WHEN size(refused_headers) > 0 THEN 'bad_header'
                WHEN first_bad_row IS NOT NULL THEN 'bad_row' ELSE 'loaded' END AS outcome""",
            """CASE WHEN problem IS NOT NULL THEN replace(problem, '_', ' ')
                WHEN size(refused_headers) > 0
                    THEN 'unknown or repeated: ' || array_join(refused_headers, ', ')
                ELSE 'row ' || first_bad_row || ': ' || first_fault END AS reason""",
            "rows_read",
        )

    def accepted_rows(self) -> DataFrame:
        """Return the rows from files with no validation errors, including lineage columns."""
        rows = self.decoded.filter("row_no IS NOT NULL")
        invalid_rows = rows.filter(
            "size(refused_headers) > 0 OR malformed OR faults != ''"
        )
        return lookup(
            rows, invalid_rows.select("path").distinct(), ["path"], "left_anti"
        ).selectExpr(
            "file_id AS source_file_id",
            "path AS source_path",
            "row_no AS source_row",
            *map(identifier, self.layout.names),
        )


def scan_sheet(
    folder: str, sheet: str, layout: Layout, skipped_files: RefreshTable
) -> DataFrame:
    """Read one sheet of a folder's workbooks without loading it. No rows are dropped or cleaned.

    Workbooks that are unreadable or lack the sheet are listed in ``skipped_files``.
    """
    files = read_files(skipped_files.spark, folder, WORKBOOKS)
    with splits_for_decoding(skipped_files.spark):
        blocks = materialize(decode_workbook_blocks(files, [sheet]))
    return _scan_blocks(blocks, layout, skipped_files)


def scan_csv(folder: str, layout: Layout, skipped_files: RefreshTable) -> DataFrame:
    """Read a folder's CSV files like ``scan_sheet``, flagging malformed records."""
    return _scan_blocks(
        read_csv_blocks(skipped_files.spark, folder, CSV_FILES), layout, skipped_files
    )


def load_sheet(
    table: StagingTable, folder: str, sheet: str, key_tag: str = KEY_TAG
) -> int:
    """Load one sheet of a folder's workbooks as is, skipping existing keys, and return the load ID.

    Duplicate keys resolve to the first row of the first file. ``table.deliveries`` records which
    workbooks failed and why.
    """
    layout = table.layout()
    key = layout.key(key_tag)
    with scratch_scope(table.spark):
        files = filter_unprocessed_files(
            table, read_files(table.spark, folder, WORKBOOKS), sheet
        )
        decoded = DecodedFiles.from_workbooks(files, sheet, layout)
        load = table.prepare(
            decoded.accepted_rows(), layout, key, keys_from=decoded.decoded
        )
        return commit_file_load(table, load, decoded)


def filter_unprocessed_files(
    table: StagingTable, files: DataFrame, sheet: str = ""
) -> DataFrame:
    """Exclude files that are unchanged since a committed load processed them."""
    if not table.deliveries.exists():
        return files
    return filter_new_or_modified_files(
        files, table.committed(table.deliveries).filter(col("sheet") == sheet)
    )


def commit_file_load(
    table: StagingTable, load: PendingLoad, files: DecodedFiles
) -> int:
    """Commit a load together with the audit records for its source files."""
    added_counts = load.rows.groupBy(col("source_path").alias("path")).count()
    audit_records = files.verdicts().join(added_counts, "path", "left")
    return table.commit(
        load,
        audit_records.withColumnRenamed("count", "rows_added").fillna(0, "rows_added"),
    )


def store_delivery_audit(warehouse: Warehouse, table_name: str = "orders") -> DataFrame:
    """Write and return the delivery audit with ``staging_rows``, the row count after each file.

    Rows that did not come from a file are included in the starting count.
    """
    table = get_staging_table(warehouse, table_name)
    audit_table = warehouse.table(
        RefreshTable, warehouse.audit, f"{table_name}_account"
    )
    deliveries = table.committed(table.deliveries)
    (file_row_count,) = deliveries.selectExpr("coalesce(sum(rows_added), 0)").first()
    baseline_row_count = table.part().row_count() - file_row_count
    running_totals = number_rows(
        deliveries,
        ["load_id", "file_id", "path"],
        "file_no",
        running={"so_far": "rows_added"},
    )
    staging_rows_sql = f"{baseline_row_count} + so_far AS staging_rows"
    audit_table.replace(
        running_totals.selectExpr(*deliveries.columns, staging_rows_sql)
    )
    return audit_table.read()


def _scan_blocks(
    blocks: DataFrame, layout: Layout, skipped_files: RefreshTable
) -> DataFrame:
    skipped_files.replace(
        blocks.filter("problem IS NOT NULL").select(*FILE_COLUMNS, "problem")
    )
    return parse_sheet_rows(blocks, layout).filter("row_no IS NOT NULL")
