"""Queries that build the star schema from the staged order lines and report on it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    GEO,
    PRODUCT,
    SHIPPING,
    Dimension,
    StarTables,
    build_covering_calendar,
)
from tallyhouse.operators.numbering import KeyRanges
from tallyhouse.plans import daily
from tallyhouse.plans.publishing import refresh_monthly_sales
from tallyhouse.plans.row_loads import load_rows
from tallyhouse.plans.staging import get_staging_table
from tallyhouse.plans.star import (
    FACT_TABLE,
    Star,
    refresh_dimension,
    run_star_job,
    update_star,
)
from tallyhouse.queries.common import (
    MONTH_SQL,
    SHEET_ROWS_SQL,
    read_order_batch,
    read_staged_lines,
    create_staged_warehouse,
)
from tallyhouse.reports import mart
from tallyhouse.sources.tables import RefreshTable
from tallyhouse.warehouse import Warehouse

_LINE_ATTRIBUTES_SQL = """(
    SELECT * REPLACE (postal_code::VARCHAR AS postal_code),
        ship_mode AS shipping_mode, subcategory AS sub_category
    FROM {lines}
)"""
_MEASURES_IN_RANGE_SQL = """(abs(sales) < 100000 AND abs(profit) < 100000 AND abs(discount) < 99.995
    AND round(quantity) BETWEEN -2147483648 AND 2147483647)"""
_IN_CALENDAR_SQL = "{} BETWEEN DATE '2000-01-01' AND DATE '2030-01-01'"
_BOTH_IN_CALENDAR_SQL = " AND ".join(
    map(_IN_CALENDAR_SQL.format, ("order_date", "ship_date"))
)
# sales_id assignment depends on how the input files are split, so the SQL omits it.
_FACT_COLUMNS_SQL = """cust_id,
    strftime(order_date, '%Y%m%d')::INT AS order_date_id,
    strftime(ship_date, '%Y%m%d')::INT AS ship_date_id, prod_id, ship_id, geo_id, order_id,
    sales::DECIMAL(9,4) AS sales, profit::DECIMAL(21,16) AS profit,
    round(quantity)::INT AS quantity, round(discount, 2)::DECIMAL(4,2) AS discount"""


def _attributes_sql(*dimensions: Dimension) -> str:
    return ", ".join(name for dim in dimensions for name in dim.attributes.names)


def _surrogate_key_sql(dimension: Dimension, order_prefix: str = "") -> str:
    order_by = f"{order_prefix}{_attributes_sql(dimension)}"
    return f"100 + dense_rank() OVER (ORDER BY {order_by}) AS {dimension.key}"


KEYED_LINES_SQL = f"""(
    SELECT *, {", ".join(map(_surrogate_key_sql, DIMENSIONS))}
    FROM {_LINE_ATTRIBUTES_SQL.format(lines="staged_orders")}
)"""
_FACT_LINES_SQL = f"(FROM {KEYED_LINES_SQL} WHERE {_MEASURES_IN_RANGE_SQL})"

CUSTOMER_DIM_SQL = (
    f"SELECT DISTINCT cust_id, {_attributes_sql(CUSTOMER)} FROM {KEYED_LINES_SQL}"
)


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per customer ID and name."""
    return _build_dimension_table(spark, data_dir, CUSTOMER)


SHIPPING_DIM_SQL = f"SELECT DISTINCT ship_id, shipping_mode FROM {KEYED_LINES_SQL}"


def shipping_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping dimension: one row per distinct spelling of a ship mode."""
    return _build_dimension_table(spark, data_dir, SHIPPING)


GEO_DIM_SQL = f"SELECT DISTINCT geo_id, {_attributes_sql(GEO)} FROM {KEYED_LINES_SQL}"


def geo_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension: one row per location, with or without a postal code."""
    return _build_dimension_table(spark, data_dir, GEO)


PRODUCT_DIM_SQL = (
    f"SELECT DISTINCT prod_id, {_attributes_sql(PRODUCT)} FROM {KEYED_LINES_SQL}"
)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per product description and purchasing segment."""
    return _build_dimension_table(spark, data_dir, PRODUCT)


CALENDAR_DIM_SQL = """
SELECT strftime(date, '%Y%m%d')::INT AS dateid, year(date)::INT AS year,
    quarter(date)::INT AS quarter, month(date)::INT AS month, week(date)::INT AS week, date,
    lower(strftime(date, '%a')) AS week_day,
    (day(date + INTERVAL 2 MONTH - INTERVAL 1 DAY) = 29)::VARCHAR AS leap
FROM (
    SELECT unnest(generate_series(
        least(DATE '2000-01-01', min(order_date), min(ship_date)),
        greatest(DATE '2030-01-01', max(order_date), max(ship_date)), INTERVAL 1 DAY))::DATE AS date
    FROM staged_orders
)"""


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard calendar dimension, extended to cover all staged order and ship dates."""
    return build_covering_calendar(read_staged_lines(spark, data_dir))


SURROGATE_KEYS_SQL = """
SELECT row_id, order_id, 100 + rank() OVER (ORDER BY row_id) AS sales_id FROM staged_orders"""


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys from 101 to the staged lines, in ``row_id`` order."""
    lines = read_staged_lines(spark, data_dir).select("row_id", "order_id")
    return KeyRanges.measure(lines, "row_id").number(lines, "sales_id")


SALES_FACT_SQL = f"SELECT row_id, {_FACT_COLUMNS_SQL} FROM {_FACT_LINES_SQL}"


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: lines with in-range measures, plus their dimension and date keys."""
    return _rebuild_star(spark, data_dir).fact


DENORMALIZED_FACT_SQL = f"""
SELECT row_id, {_FACT_COLUMNS_SQL}, {_attributes_sql(*DIMENSIONS)} FROM {_FACT_LINES_SQL}"""
REBUILT_STAR_SQL = f"SELECT * EXCLUDE (row_id) FROM ({DENORMALIZED_FACT_SQL})"


def etl_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema (job 1002) and return the denormalized fact table."""
    return mart.denormalize_fact(_rebuild_star(spark, data_dir)).drop("row_id")


_NEW_FLAGS = tuple(
    f"bool_and(arrival_id IS NOT NULL) OVER (PARTITION BY {_attributes_sql(dim)}) "
    f"AS new_{dim.name}"
    for dim in DIMENSIONS
)
ADDED_FACT_ROWS_SQL = f"""{SHEET_ROWS_SQL}, flagged AS (
    SELECT *, {", ".join(_NEW_FLAGS)}
    FROM {_LINE_ATTRIBUTES_SQL.format(lines="(FROM staged_orders UNION ALL BY NAME FROM first_new)")}
), keyed AS (
    SELECT *, {", ".join(_surrogate_key_sql(dim, f"new_{dim.name}, ") for dim in DIMENSIONS)} FROM flagged
)
SELECT row_id, {_FACT_COLUMNS_SQL}, new_customer, new_shipping, new_geo, new_product
FROM keyed WHERE arrival_id IS NOT NULL AND {_MEASURES_IN_RANGE_SQL}"""


def star_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, load the incoming batch incrementally, and return new fact rows."""
    warehouse = create_staged_warehouse(spark, data_dir)
    run_star_job(warehouse)
    load_rows(
        get_staging_table(warehouse), read_order_batch(spark, data_dir), "arrival_id"
    )
    return update_star(warehouse)


_CORRECTED_LINES_SQL = """(
    SELECT *, row_id IN (SELECT row_id FROM latest) AS replaced FROM staged_orders
    UNION ALL BY NAME SELECT *, false AS replaced FROM latest
)"""
CORRECTED_FACT_SQL = f"""{SHEET_ROWS_SQL}, flagged AS (
    SELECT *, {", ".join(_NEW_FLAGS)} FROM {_LINE_ATTRIBUTES_SQL.format(lines=_CORRECTED_LINES_SQL)}
), keyed AS (
    SELECT *, {", ".join(_surrogate_key_sql(dim, f"new_{dim.name}, ") for dim in DIMENSIONS)} FROM flagged
)
SELECT row_id, {_FACT_COLUMNS_SQL}, customer_id, customer_name, ship_mode, country, city, state,
    postal_code, product_id, product_name, category, subcategory, segment
FROM keyed WHERE NOT replaced AND {_MEASURES_IN_RANGE_SQL}"""


def propagate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming corrections and return denormalized fact rows with their previous keys."""
    warehouse = create_staged_warehouse(spark, data_dir)
    fact_snapshot = run_star_job(warehouse).table(FACT_TABLE).snapshot()
    refresh_monthly_sales(warehouse)
    daily.propagate_corrections(
        warehouse, read_order_batch(spark, data_dir), "arrival_id"
    )
    star = Star.current(warehouse)
    tables = replace(star.read(), fact=star.fact_with_old_keys(fact_snapshot))
    corrected_fact = mart.denormalize_fact(tables).withColumnsRenamed(
        {"shipping_mode": "ship_mode", "sub_category": "subcategory"}
    )
    key_cols = ["row_id", "sales_id", "old_sales_id"]
    return corrected_fact.select(*key_cols, *corrected_fact.drop(*key_cols).columns)


STAR_RECONCILIATION_SQL = f"""
SELECT {MONTH_SQL} AS month, count(*) AS staged_lines, count(*) FILTER (fits) AS fact_lines,
    count(*) FILTER (NOT fits) AS rejected_lines,
    sum(sales) AS staged_sales, sum(if(fits, sales, 0)) AS fact_sales,
    sum(profit) AS staged_profit, sum(if(fits, profit, 0)) AS fact_profit,
    count(*) FILTER (fits AND NOT ({_BOTH_IN_CALENDAR_SQL})) AS off_calendar_lines,
    count(*) FILTER (fits AND postal_code IS NULL) AS no_postal_lines
FROM (SELECT *, {_MEASURES_IN_RANGE_SQL} AS fits FROM staged_orders) GROUP BY 1"""


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema and reconcile fact and rejected rows against staging by month."""
    return mart.reconcile_with_staging(
        _rebuild_star(spark, data_dir), read_staged_lines(spark, data_dir)
    )


QUARTERLY_SALES_SQL = f"""
SELECT year(day)::INT AS year, quarter(day)::INT AS quarter, category, segment, count(*) AS lines,
    count(DISTINCT order_id) AS orders, count(DISTINCT (customer_id, customer_name)) AS customers,
    sum(round(quantity))::BIGINT AS units, sum(sales) AS sales, sum(profit) AS profit
FROM (
    SELECT *, if({_IN_CALENDAR_SQL.format("order_date")}, order_date, NULL) AS day
    FROM staged_orders
)
WHERE {_MEASURES_IN_RANGE_SQL} GROUP BY ALL"""


def star_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for quarterly sales, profit and customers by category and segment."""
    return mart.quarterly_sales(_rebuild_star(spark, data_dir))


SHIPPING_BY_STATE_SQL = f"""
SELECT country, state, ship_mode AS shipping_mode, count(*) AS lines, sum(sales) AS sales,
    count(*) FILTER (delay < 0) AS early_lines, avg(delay) FILTER (delay >= 0) AS mean_days,
    (max(delay) FILTER (delay >= 0))::INT AS max_days
FROM (SELECT *, ship_date - order_date AS delay FROM staged_orders)
WHERE {_MEASURES_IN_RANGE_SQL} AND {_BOTH_IN_CALENDAR_SQL} GROUP BY ALL"""


def star_shipping_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for shipping delays per destination state and ship mode."""
    return mart.shipping_by_state(_rebuild_star(spark, data_dir))


DAILY_SALES_SQL = f"""
SELECT dateid, count(row_id) AS lines, coalesce(sum(sales), 0) AS sales,
    coalesce(sum(profit), 0) AS profit,
    sum(coalesce(sum(sales), 0)) OVER (PARTITION BY year ORDER BY dateid) AS sales_ytd
FROM ({CALENDAR_DIM_SQL}) LEFT JOIN staged_orders ON date = order_date AND {_MEASURES_IN_RANGE_SQL}
WHERE {_IN_CALENDAR_SQL.format("date")} GROUP BY year, dateid"""


def star_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for sales on every calendar day, with year-to-date totals."""
    return mart.daily_sales(_rebuild_star(spark, data_dir))


def _rebuild_star(spark: SparkSession, data_dir: str) -> StarTables:
    return run_star_job(create_staged_warehouse(spark, data_dir)).read()


def _build_dimension_table(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    table = warehouse.table(RefreshTable, warehouse.core, dimension.table_name)
    refresh_dimension(table, dimension, read_staged_lines(spark, data_dir))
    return table.read()
