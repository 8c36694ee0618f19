"""Input helpers and SQL fragments shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layout import Field
from tallyhouse.plans.staging import create_staging_tables
from tallyhouse.schemas import ORDER_SHEET
from tallyhouse.sources.datasets import dataset_path, read_dataset
from tallyhouse.sources.files import unpack_archive
from tallyhouse.warehouse import Warehouse


def read_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staged_orders")


def create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with its orders table seeded from the exported order lines."""
    warehouse = Warehouse.temporary(spark)
    (orders,) = create_staging_tables(warehouse, ["orders"])
    orders.adopt(dataset_path(data_dir, "staged_orders"))
    return warehouse


def read_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming order rows, keeping ``arrival_id`` and the source sheet columns."""
    return read_dataset(spark, data_dir, "order_sheet").drop(
        "extract_id", "received_at"
    )


def unpack_workbooks(spark: SparkSession, data_dir: str) -> str:
    return unpack_archive(read_dataset(spark, data_dir, "workbooks"), ".xlsx")


def unpack_csv_extracts(spark: SparkSession, data_dir: str) -> str:
    return unpack_archive(read_dataset(spark, data_dir, "csv_extracts"), ".csv")


def percent_sql(part: str, total: str) -> str:
    """Build SQL for 100 * part / total, rounded to two decimal places using integer arithmetic."""
    num, denom = (
        f"(({expr})::DECIMAL(38,4) * 10000)::HUGEINT" for expr in (part, total)
    )
    hundredths = f"(abs({num}) * 20000 + abs({denom})) // nullif(2 * abs({denom}), 0)"
    return f"((sign({num}) * sign({denom}) * ({hundredths}))::DECIMAL(36,0) * 0.01)::DECIMAL(38,2)"


def _value_sql(field: Field) -> str:
    if field.sql_type.startswith("decimal"):
        return f"try_cast({field.name}::VARCHAR AS {field.sql_type})"
    return (
        f"nullif({field.name}, '')"
        if field.width
        else f"{field.name}::{field.sql_type}"
    )


def rule_sql(field: Field) -> dict[str, str]:
    """Map each of the field's validation rules to a SQL predicate matching invalid decoded values."""
    name, rules = field.name, {"missing": f"{field.name} IS NULL"}
    if field.width:
        rules = {
            "missing": f"coalesce({name}, '') = ''",
            "too_long": f"length({name}) > {field.width}",
        }
    elif field.sql_type.startswith("decimal"):
        rules = {
            "missing": f"({name} IS NULL OR isnan({name}))",
            "out_of_range": f"(abs({name}) >= 1e16 AND NOT isnan({name}))",
        }
    return {
        rule: sql for rule, sql in rules.items() if field.required or rule != "missing"
    }


_VIOLATION_CASES = (
    f"CASE WHEN {sql} THEN '{field.name}:{rule}' END"
    for field in ORDER_SHEET
    for rule, sql in rule_sql(field).items()
)
VIOLATIONS_SQL = f"concat_ws(',', {', '.join(_VIOLATION_CASES)})"

# CTEs: ``good`` (valid rows), ``first_new`` (rows to insert) and ``latest`` (latest row per key).
SHEET_ROWS_SQL = f"""
WITH good AS (
    SELECT {", ".join(f"{_value_sql(field)} AS {field.name}" for field in ORDER_SHEET)}, arrival_id
    FROM (SELECT * FROM order_sheet WHERE {VIOLATIONS_SQL} = '')
), first_new AS (
    SELECT * FROM good WHERE row_id NOT IN (SELECT row_id FROM staged_orders)
    QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY row_id)
), latest AS (
    SELECT * FROM good QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY row_id)
)"""

MANAGERS_SQL = """(
    SELECT * FROM people_sheet
    WHERE length(person) BETWEEN 1 AND 17 AND length(region) BETWEEN 1 AND 7
    QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY person)
)"""

IS_RETURNED_SQL = """order_id IN (
    SELECT order_id FROM return_sheet WHERE returned = 'Yes' AND order_id IS NOT NULL
)"""

MONTH_SQL = "strftime(order_date, '%Y-%m')"
