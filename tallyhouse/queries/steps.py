"""Individual job steps, each run in isolation over a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth

from tallyhouse.functions import dates, money
from tallyhouse.operators import cleaning
from tallyhouse.operators.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    GEO,
    PRODUCT,
    SHIPPING,
    Dimension,
    with_dimension_attributes,
    with_dimension_keys,
    with_fact_measures,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.keyed import filter_new_rows
from tallyhouse.operators.validation import filter_valid_rows
from tallyhouse.queries.common import (
    MONTH_SQL,
    SHEET_ROWS_SQL,
    read_order_batch,
    percent_sql,
    read_staged_lines,
    create_staged_warehouse,
)
from tallyhouse.queries.runs import ELAPSED_TIME_SQL, VALID_TIMINGS_SQL
from tallyhouse.queries.star import KEYED_LINES_SQL
from tallyhouse.reports import runs
from tallyhouse.reports.quality import row_counts
from tallyhouse.schemas import ORDERS
from tallyhouse.sources.csv_files import CsvTable
from tallyhouse.sources.datasets import SCHEMAS, read_dataset
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse import Warehouse

LINE_AMOUNTS_SQL = (
    "SELECT row_id, order_id, ship_mode AS shipping_mode, sales FROM staged_orders"
)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a subset of the orders table's columns through the catalog."""
    warehouse = create_staged_warehouse(spark, data_dir)
    orders = warehouse.table(Table, warehouse.staging, "orders").read()
    return orders.selectExpr(
        "row_id", "order_id", "ship_mode AS shipping_mode", "sales"
    )


CSV_ROUND_TRIP_SQL = """
SELECT * REPLACE (nullif(persone, '') AS persone, nullif(returned, '') AS returned)
FROM staged_orders"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged lines to CSV and read them back."""
    warehouse = Warehouse.temporary(spark)
    export_table = warehouse.table(CsvTable, warehouse.staging, "orders_export")
    export_table.replace(read_staged_lines(spark, data_dir))
    return export_table.read()


ISO_DATES_SQL = """
SELECT arrival_id, strftime(received_at, '%Y-%m-%d') AS received_at,
    strftime(order_date, '%Y-%m-%d') AS order_date, strftime(ship_date, '%Y-%m-%d') AS ship_date
FROM order_sheet"""


def dates_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the incoming rows' timestamps as ``yyyy-MM-dd`` strings."""
    sheet = cleaning.dates_to_iso(read_dataset(spark, data_dir, "order_sheet"))
    return sheet.select("arrival_id", "received_at", "order_date", "ship_date")


CONFORMED_ROWS_SQL = f"""{SHEET_ROWS_SQL}
SELECT arrival_id, * EXCLUDE (arrival_id), NULL::VARCHAR AS persone, NULL::VARCHAR AS returned
FROM good"""


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform valid incoming rows to the staging schema, keeping duplicates."""
    return filter_valid_rows(read_order_batch(spark, data_dir), ORDERS, ["arrival_id"])


NEW_KEYS_SQL = """
SELECT row_id, min(arrival_id) AS arrival_id FROM order_sheet
WHERE row_id IS NOT NULL AND row_id NOT IN (SELECT row_id FROM staged_orders) GROUP BY row_id"""


def anti_join_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming keys not yet in staging, each with its earliest ``arrival_id``."""
    incoming_keys = (
        read_order_batch(spark, data_dir).select("row_id", "arrival_id").dropna()
    )
    return filter_new_rows(
        incoming_keys, read_staged_lines(spark, data_dir), "row_id", ["arrival_id"]
    )


REPORTING_JOBS_SQL = (
    "SELECT * FROM job_log WHERE job_id IN (SELECT job_id FROM job_runs)"
)


def filter_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows for jobs with a reported run, i.e. the rows an upsert would overwrite."""
    job_ids = read_dataset(spark, data_dir, "job_runs").select("job_id").distinct()
    return lookup(
        read_dataset(spark, data_dir, "job_log"), job_ids, ["job_id"], "left_semi"
    )


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS table_rows FROM {name}"
    for name in SCHEMAS
)


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each exported table."""
    return row_counts({name: read_dataset(spark, data_dir, name) for name in SCHEMAS})


MEMBER_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{dim.table_name}' AS table_name, count(DISTINCT {dim.key}) AS table_rows
    FROM {KEYED_LINES_SQL}""" for dim in DIMENSIONS
)


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct member count of each dimension in the staged lines."""
    lines = read_staged_lines(spark, data_dir)
    return row_counts({dim.table_name: dim.members(lines) for dim in DIMENSIONS})


LINE_SHIPPING_KEYS_SQL = f"SELECT row_id, ship_id FROM {KEYED_LINES_SQL}"


def join_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged line's shipping key."""
    return _lookup_dimension_keys(read_staged_lines(spark, data_dir), SHIPPING)


LINE_GEO_KEYS_SQL = f"SELECT row_id, geo_id FROM {KEYED_LINES_SQL}"


def join_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged line's geography key. Lines with a null postal code also match."""
    return _lookup_dimension_keys(read_staged_lines(spark, data_dir), GEO)


LINE_PRODUCT_KEYS_SQL = f"SELECT row_id, prod_id FROM {KEYED_LINES_SQL}"


def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged line's product key."""
    return _lookup_dimension_keys(read_staged_lines(spark, data_dir), PRODUCT)


LINE_CUSTOMER_KEYS_SQL = f"SELECT row_id, cust_id FROM {KEYED_LINES_SQL}"


def join_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged line's customer key."""
    return _lookup_dimension_keys(read_staged_lines(spark, data_dir), CUSTOMER)


ORDER_MONTHS_SQL = f"SELECT row_id, {MONTH_SQL} AS month FROM staged_orders"


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's reporting month."""
    month = dates.month_label("order_date").alias("month")
    return read_staged_lines(spark, data_dir).select("row_id", month)


DATE_KEYS_SQL = """
SELECT row_id, strftime(order_date, '%Y%m%d')::INT AS order_date_id,
    strftime(ship_date, '%Y%m%d')::INT AS ship_date_id
FROM staged_orders"""


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's order date and ship date keys."""
    key_cols = (
        dates.date_key(date_col).alias(f"{date_col}_id")
        for date_col in ("order_date", "ship_date")
    )
    return read_staged_lines(spark, data_dir).select("row_id", *key_cols)


DATE_PARTS_SQL = """
SELECT row_id, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
    month(order_date)::INT AS month, week(order_date)::INT AS week, day(order_date)::INT AS day
FROM staged_orders"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, quarter, month, ISO week and day from each line's order date."""
    parts = (*dates.date_parts("order_date"), dayofmonth("order_date").alias("day"))
    return read_staged_lines(spark, data_dir).select("row_id", *parts)


WEEKDAY_SALES_SQL = """
SELECT lower(strftime(order_date, '%a')) AS week_day, sum(sales) AS sales
FROM staged_orders GROUP BY ALL"""


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per day of the week."""
    week_day = dates.weekday_name("order_date").alias("week_day")
    return (
        read_staged_lines(spark, data_dir)
        .groupBy(week_day)
        .agg(*money.sum_amounts("sales"))
    )


LEAP_FLAGS_SQL = """
SELECT row_id, day(order_date + INTERVAL 2 MONTH - INTERVAL 1 DAY) = 29 AS leap,
    dayofyear(make_date(year(order_date), 12, 31)) = 366 AS in_leap_year
FROM staged_orders"""


def leap_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order date's calendar ``leap`` flag and whether it falls in a leap year."""
    return read_staged_lines(spark, data_dir).select(
        "row_id",
        dates.leap_flag("order_date").alias("leap"),
        dates.in_leap_year("order_date").alias("in_leap_year"),
    )


OPEN_LINES_SQL = """
SELECT day::DATE AS day, count(*) AS open_lines
FROM (
    SELECT unnest(generate_series(order_date, ship_date, INTERVAL 1 DAY)) AS day FROM staged_orders
)
GROUP BY ALL"""


def date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open lines per day. A line is open from its order date through its ship date."""
    date_ranges = (
        read_staged_lines(spark, data_dir).groupBy("order_date", "ship_date").count()
    )
    days = date_ranges.select(
        dates.date_series("order_date", "ship_date").alias("day"), "count"
    )
    return days.groupBy("day").agg(F.sum("count").alias("open_lines"))


ROUNDED_AMOUNTS_SQL = """
SELECT row_id, round(sales)::DECIMAL(38,0) AS sales, round(profit, 2)::DECIMAL(38,2) AS profit
FROM staged_orders"""


def round_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each line's sales to whole currency units and its profit to two decimal places."""
    return read_staged_lines(spark, data_dir).select(
        "row_id",
        money.round_decimal("sales").alias("sales"),
        money.round_decimal("profit", 2).alias("profit"),
    )


LINE_MARGINS_SQL = f"""
SELECT row_id, {percent_sql("profit", "sales")} AS margin_pct FROM staged_orders"""


def percent_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's profit as a percentage of its sales."""
    margin = money.percent_ratio("profit", "sales").alias("margin_pct")
    return read_staged_lines(spark, data_dir).select("row_id", margin)


NARROWED_VALUES_SQL = """
SELECT row_id, postal_code::VARCHAR AS postal_code, try_cast(sales AS DECIMAL(9,4)) AS sales,
    try_cast(profit AS DECIMAL(21,16)) AS profit, try_cast(round(quantity) AS INT) AS quantity,
    try_cast(round(discount, 2) AS DECIMAL(4,2)) AS discount
FROM staged_orders"""


def value_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast postal codes and measures to the star schema's types, yielding null on overflow."""
    typed_lines = with_fact_measures(
        with_dimension_attributes(read_staged_lines(spark, data_dir))
    )
    return typed_lines.select(
        "row_id", "postal_code", "sales", "profit", "quantity", "discount"
    )


STEP_ELAPSED_TIMES_SQL = (
    f"SELECT timing_id, {ELAPSED_TIME_SQL} AS elapsed FROM {VALID_TIMINGS_SQL}"
)


def elapsed_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid step duration as it appears in the job log."""
    timings = runs.filter_valid_timings(read_dataset(spark, data_dir, "step_timings"))
    return timings.select(
        "timing_id", dates.format_duration("seconds").alias("elapsed")
    )


def _lookup_dimension_keys(lines: DataFrame, dimension: Dimension) -> DataFrame:
    keyed_lines = with_dimension_keys(lines, {dimension: dimension.build(lines)})
    return keyed_lines.select("row_id", dimension.key)
