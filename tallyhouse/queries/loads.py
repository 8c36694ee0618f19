"""Queries that create staging tables, load decoded rows, and validate and backfill staged data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql_text import literal
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans import backfills, staging
from tallyhouse.plans.row_loads import load_rows, merge_rows, quarantine_rows
from tallyhouse.queries.common import (
    VIOLATIONS_SQL,
    IS_RETURNED_SQL,
    MANAGERS_SQL,
    SHEET_ROWS_SQL,
    read_order_batch,
    rule_sql,
    read_staged_lines,
    create_staged_warehouse,
)
from tallyhouse.reports import quality
from tallyhouse.schemas import (
    ORDER_SHEET,
    PEOPLE,
    RETURNS,
    STAGING_KEYS,
    STAGING_LAYOUTS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import dataset_path, read_dataset
from tallyhouse.sources.tables import RefreshTable
from tallyhouse.warehouse import Warehouse


def create_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete a staging layer that has only an untagged orders table, and describe its columns."""
    warehouse = Warehouse.temporary(spark)
    orders = staging.get_staging_table(warehouse)
    orders.create(STAGING_LAYOUTS["orders"])
    orders.adopt(dataset_path(data_dir, "staged_orders"))
    return staging.describe_tables(staging.create_staging_tables(warehouse))


STAGING_AFTER_INSERT_SQL = f"""{SHEET_ROWS_SQL}
SELECT * FROM staged_orders UNION ALL BY NAME SELECT * EXCLUDE (arrival_id) FROM first_new"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming rows with new keys and return the staging table."""
    orders = staging.get_staging_table(create_staged_warehouse(spark, data_dir))
    load_rows(orders, read_order_batch(spark, data_dir), "arrival_id")
    return orders.read()


STAGING_AFTER_MERGE_SQL = f"""{SHEET_ROWS_SQL}
SELECT * FROM staged_orders WHERE row_id NOT IN (SELECT row_id FROM latest)
UNION ALL
SELECT latest.* EXCLUDE (arrival_id), persone, returned
FROM latest LEFT JOIN staged_orders USING (row_id)"""


def merge_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest incoming version of each order line and return the staging table."""
    orders = staging.get_staging_table(create_staged_warehouse(spark, data_dir))
    merge_rows(orders, read_order_batch(spark, data_dir), "arrival_id")
    return orders.read()


ADDED_KEYS_SQL = f"""{SHEET_ROWS_SQL}
SELECT 'orders' AS table_name, 'row_id' AS key_column, row_id::VARCHAR AS key_value,
    arrival_id AS source_position
FROM first_new
UNION ALL SELECT 'people', 'person', person, sheet_row FROM {MANAGERS_SQL}
UNION ALL SELECT 'returns', 'order_id', order_id, min(arrival_id) FROM return_sheet
WHERE length(returned) BETWEEN 1 AND 3 AND length(order_id) BETWEEN 1 AND 14 GROUP BY order_id"""


def load_by_key_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three staging tables with one metadata-driven loader and return the inserted keys."""
    batches = _read_decoded_sheets(spark, data_dir)

    def load_table(table: staging.StagingTable) -> DataFrame:
        load_id = load_rows(table, batches[table.name], "position")
        key = table.layout().key()
        return table.journal.read(load_id).selectExpr(
            f"{literal(key)} AS key_column",
            f"string({key}) AS key_value",
            "source_row AS source_position",
        )

    tables = staging.create_staging_tables(create_staged_warehouse(spark, data_dir))
    inserted_dfs = run_concurrently(
        spark, *(partial(load_table, table) for table in tables)
    )
    return union_with_label(
        {table.name: df for table, df in zip(tables, inserted_dfs)}, "table_name"
    )


_SHEETS = {
    "orders": ("order_sheet", ORDER_SHEET),
    "people": ("people_sheet", PEOPLE),
    "returns": ("return_sheet", RETURNS),
}
CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        """SELECT 'orders' AS table_name, 'row_id' AS column_name, 'stored_key' AS rule,
            count(*) AS violations FROM order_sheet JOIN staged_orders USING (row_id)""",
        *(
            f"""SELECT '{table}', '{key}', 'repeated_key', count({key}) - count(DISTINCT {key})
            FROM {_SHEETS[table][0]} WHERE {key}::VARCHAR != ''"""
            for table, key in STAGING_KEYS.items()
        ),
        *(
            f"SELECT '{table}', '{field.name}', '{rule}', count(*) FROM {sheet} WHERE {predicate}"
            for table, (sheet, layout) in _SHEETS.items()
            for field in layout
            for rule, predicate in rule_sql(field).items()
        ),
    ]
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each staging constraint in the incoming sheets before any write."""
    existing_by_table = {"orders": read_staged_lines(spark, data_dir)}
    violation_counts = {
        name: quality.constraint_violations(
            df.drop("position"),
            STAGING_LAYOUTS[name],
            STAGING_KEYS[name],
            existing_by_table.get(name),
        )
        for name, df in _read_decoded_sheets(spark, data_dir).items()
    }
    return union_with_label(violation_counts, "table_name")


QUARANTINED_ROWS_SQL = f"""
SELECT arrival_id, extract_id, row_id, len(split(faults, ','))::INT AS fault_count, faults
FROM (SELECT *, {VIOLATIONS_SQL} AS faults FROM order_sheet) WHERE faults != ''"""


def quarantine_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incoming rows that fail validation and return each with all of its violations."""
    warehouse = Warehouse.temporary(spark)
    quarantine = warehouse.table(RefreshTable, warehouse.staging, "orders_quarantine")
    quarantine_rows(
        quarantine, read_dataset(spark, data_dir, "order_sheet"), ORDER_SHEET
    )
    return quarantine.read().selectExpr(
        "arrival_id",
        "extract_id",
        "row_id",
        "size(split(faults, ',')) AS fault_count",
        "faults",
    )


LOAD_OUTCOMES_SQL = f"""{SHEET_ROWS_SQL}, outcomes AS (
    SELECT extract_id, received_at, first_new.sales, first_new.order_date,
        CASE WHEN good.row_id IS NULL THEN 'rejected'
            WHEN good.row_id IN (SELECT row_id FROM staged_orders) THEN 'stored'
            WHEN first_new.row_id IS NULL THEN 'repeated' ELSE 'added' END AS outcome
    FROM order_sheet LEFT JOIN good USING (arrival_id) LEFT JOIN first_new USING (arrival_id)
)
SELECT extract_id, min(received_at) AS received_at, count(*) AS rows_read,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'stored') AS stored,
    count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'added') AS added,
    coalesce(sum(sales), 0) AS added_sales,
    count(*) FILTER (order_date < date_trunc('month', received_at)) AS late_added
FROM outcomes GROUP BY extract_id"""


def load_outcomes_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, already staged, duplicate and inserted rows for each extract."""
    sheet_df = read_dataset(spark, data_dir, "order_sheet")
    return quality.load_outcomes(sheet_df, read_staged_lines(spark, data_dir))


_CHANGE_CASES = (
    f"CASE WHEN latest.{name} IS DISTINCT FROM kept.{name} THEN '{name}' END"
    for name in ORDER_SHEET.names
)
SNAPSHOT_CHANGES_SQL = f"""{SHEET_ROWS_SQL}
SELECT row_id, arrival_id, concat_ws(',', {", ".join(_CHANGE_CASES)}) AS changed_columns,
    (latest.sales - kept.sales)::DECIMAL(38,4) AS sales_change,
    (latest.profit - kept.profit)::DECIMAL(38,4) AS profit_change
FROM latest JOIN staged_orders kept USING (row_id) WHERE changed_columns != ''"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source updates to staged lines, which an insert-only load skips."""
    sheet_df = read_dataset(spark, data_dir, "order_sheet")
    return quality.snapshot_changes(sheet_df, read_staged_lines(spark, data_dir))


DIMENSION_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS value,
        count(DISTINCT ({attributes})) AS variants, count(*) AS lines, sum(sales) AS sales
    FROM staged_orders GROUP BY {column} HAVING variants > 1"""
    for column, attributes in {
        "customer_id": "customer_name",
        "customer_name": "customer_id",
        "product_id": "product_name, category, subcategory",
        "product_name": "product_id",
        "order_id": "customer_id",
    }.items()
)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with conflicting attributes and names that map to multiple IDs."""
    return quality.dimension_conflicts(read_staged_lines(spark, data_dir))


IMPUTED_POSTAL_CODES_SQL = """
SELECT row_id, city, state, if(repaired, 5401, postal_code) AS postal_code, repaired
FROM (SELECT *, city = 'Burlington' AND postal_code IS NULL AS repaired FROM staged_orders)"""


def impute_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the known missing postal code and return each staged line's location."""
    orders = staging.get_staging_table(create_staged_warehouse(spark, data_dir))
    repaired_df = backfills.backfill(orders).selectExpr("row_id", "true AS repaired")
    locations_df = orders.read().select("row_id", "city", "state", "postal_code")
    return locations_df.join(repaired_df, "row_id", "left").fillna(False, "repaired")


FILLED_LINES_SQL = f"""
SELECT row_id, order_id, region, coalesce(persone, manager) AS persone,
    coalesce(returned, if({IS_RETURNED_SQL}, 'Yes', NULL)) AS returned
FROM staged_orders LEFT JOIN (
    SELECT region, arg_min(person, sheet_row) AS manager FROM {MANAGERS_SQL} GROUP BY region
) USING (region)"""


def fill_manager_and_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the manager and return flag from their sheets and return both for each staged line."""
    orders = staging.get_staging_table(create_staged_warehouse(spark, data_dir))
    sheet_dfs = (
        read_dataset(spark, data_dir, name) for name in ("people_sheet", "return_sheet")
    )
    backfills.fill_manager_and_returned(orders, *sheet_dfs)
    return orders.read().select("row_id", "order_id", "region", "persone", "returned")


def _read_decoded_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each staging table's source sheet columns, with the read order as ``position``."""
    batches = {
        "orders": read_order_batch(spark, data_dir),
        "people": read_dataset(spark, data_dir, "people_sheet"),
        "returns": read_dataset(spark, data_dir, "return_sheet").drop("received_at"),
    }
    column_renames = {"arrival_id": "position", "sheet_row": "position"}
    return {name: df.withColumnsRenamed(column_renames) for name, df in batches.items()}
