"""Sales and profit reports over the staged order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import MONEY
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans import publishing
from tallyhouse.plans.row_loads import load_rows
from tallyhouse.plans.staging import get_staging_table
from tallyhouse.queries.common import (
    IS_RETURNED_SQL,
    MANAGERS_SQL,
    MONTH_SQL,
    SHEET_ROWS_SQL,
    read_order_batch,
    percent_sql,
    read_staged_lines,
    create_staged_warehouse,
)
from tallyhouse.reports import customers, sales, side_sheets, trends
from tallyhouse.sources.datasets import read_dataset

_MARGIN_SQL = percent_sql("sum(profit)", "sum(sales)")

PROFIT_BY_SEGMENT_SQL = (
    "SELECT segment, sum(profit) AS profit FROM staged_orders GROUP BY ALL"
)


def profit_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per customer segment."""
    return sales.profit_by_segment(read_staged_lines(spark, data_dir))


MARGIN_BY_SEGMENT_SQL = (
    f"SELECT segment, {_MARGIN_SQL} AS margin_pct FROM staged_orders GROUP BY 1"
)


def margin_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit as a percentage of sales per customer segment."""
    return sales.margin_by_segment(read_staged_lines(spark, data_dir))


MARGIN_BY_ORDER_SQL = (
    f"SELECT order_id, {_MARGIN_SQL} AS margin_pct FROM staged_orders GROUP BY 1"
)


def margin_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit as a percentage of sales per order."""
    return sales.margin_by_order(read_staged_lines(spark, data_dir))


SALES_BY_CUSTOMER_SQL = (
    "SELECT customer_name, sum(sales) AS sales FROM staged_orders GROUP BY ALL"
)


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer name."""
    return sales.sales_by_customer(read_staged_lines(spark, data_dir))


MONTHLY_SALES_BY_SEGMENT_SQL = f"""
SELECT {MONTH_SQL} AS month, segment, sum(sales) AS sales FROM staged_orders GROUP BY ALL"""


def monthly_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per order month and customer segment."""
    return sales.monthly_sales_by_segment(read_staged_lines(spark, data_dir))


MONTHLY_SALES_BY_PRODUCT_SQL = f"""
SELECT {MONTH_SQL} AS month, product_name, sum(sales) AS sales FROM staged_orders GROUP BY ALL"""


def monthly_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per order month and product name."""
    return sales.monthly_sales_by_product(read_staged_lines(spark, data_dir))


SALES_BY_CATEGORY_SQL = """
SELECT category, round(sum(sales)) AS sales FROM staged_orders GROUP BY ALL"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product category, rounded to whole currency units."""
    return sales.sales_by_category(read_staged_lines(spark, data_dir))


SALES_BY_REGION_SQL = (
    "SELECT region, round(sum(sales)) AS sales FROM staged_orders GROUP BY ALL"
)


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per region, rounded to whole currency units."""
    return sales.sales_by_region(read_staged_lines(spark, data_dir))


CUSTOMER_SALES_PROFIT_SQL = """
SELECT customer_name, round(sum(sales)) AS sales, round(sum(profit)) AS profit
FROM staged_orders GROUP BY ALL"""


def customer_sales_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per customer name, rounded to whole currency units."""
    return sales.customer_sales_profit(read_staged_lines(spark, data_dir))


CUSTOMER_RANKING_SQL = f"""
SELECT *,
    rank() OVER (ORDER BY sales DESC, customer_name) AS sales_rank,
    rank() OVER (ORDER BY profit DESC, customer_name) AS profit_rank
FROM ({CUSTOMER_SALES_PROFIT_SQL})"""


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by rounded sales and by rounded profit."""
    return sales.customer_ranking(read_staged_lines(spark, data_dir))


def _report_union_branch_sql(report_name: str, label_col: str, query: str) -> str:
    amount_cols = (
        "COLUMNS('^(sales|profit)$')::DECIMAL(38,4), "
        if "margin" not in report_name
        else ""
    )
    other_cols = f"COLUMNS(lambda c: c NOT IN ('{label_col}', 'sales', 'profit'))"
    labelled_sql = (
        f"SELECT '{report_name}' AS report, {label_col} AS label, * FROM ({query})"
    )
    return f"SELECT {amount_cols}{other_cols} FROM ({labelled_sql})"


PUBLISHED_REPORTS_SQL = "SELECT {} FROM ({})".format(
    "report, label, month, sales, profit, margin_pct, sales_rank, profit_rank",
    " UNION ALL BY NAME ".join(
        [
            _report_union_branch_sql(
                "profit_by_segment", "segment", PROFIT_BY_SEGMENT_SQL
            ),
            _report_union_branch_sql(
                "margin_by_segment", "segment", MARGIN_BY_SEGMENT_SQL
            ),
            _report_union_branch_sql(
                "margin_by_order", "order_id", MARGIN_BY_ORDER_SQL
            ),
            _report_union_branch_sql(
                "sales_by_customer", "customer_name", SALES_BY_CUSTOMER_SQL
            ),
            _report_union_branch_sql(
                "monthly_sales_by_segment", "segment", MONTHLY_SALES_BY_SEGMENT_SQL
            ),
            _report_union_branch_sql(
                "monthly_sales_by_product", "product_name", MONTHLY_SALES_BY_PRODUCT_SQL
            ),
            _report_union_branch_sql(
                "sales_by_category", "category", SALES_BY_CATEGORY_SQL
            ),
            _report_union_branch_sql("sales_by_region", "region", SALES_BY_REGION_SQL),
            _report_union_branch_sql(
                "customer_sales_profit", "customer_name", CUSTOMER_SALES_PROFIT_SQL
            ),
            _report_union_branch_sql(
                "customer_ranking", "customer_name", CUSTOMER_RANKING_SQL
            ),
        ]
    ),
)


def publish_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten standard reports and return the union of the stored tables."""
    column_types = {
        "month": "string",
        "sales": MONEY,
        "profit": MONEY,
        "margin_pct": "decimal(38,2)",
        "sales_rank": "bigint",
        "profit_rank": "bigint",
    }

    def normalize_schema(report: DataFrame) -> DataFrame:
        return report.selectExpr(
            *(
                (
                    f"CAST({name} AS {column_types[name]})"
                    if name in column_types
                    else f"{name} AS label"
                )
                for name in report.columns
            )
        )

    reports = publishing.publish_reports(create_staged_warehouse(spark, data_dir))
    combined = union_with_label(
        {name: normalize_schema(report) for name, report in reports.items()}, "report"
    )
    return combined.select("report", "label", *column_types)


REFRESHED_MONTHLY_SALES_SQL = f"""{SHEET_ROWS_SQL}
SELECT {MONTH_SQL} AS month, product_name, sum(sales) AS sales,
    CASE count(arrival_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'new' ELSE 'updated' END AS status
FROM (FROM staged_orders UNION ALL BY NAME FROM first_new) GROUP BY ALL"""


def refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly product report, load the incoming batch, and merge it into the report."""
    warehouse = create_staged_warehouse(spark, data_dir)
    publishing.refresh_monthly_sales(warehouse)
    load_rows(
        get_staging_table(warehouse), read_order_batch(spark, data_dir), "arrival_id"
    )
    return publishing.refresh_monthly_sales(warehouse)


SALES_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(region, category, subcategory)))::INT AS depth,
    region, category, subcategory, count(DISTINCT order_id) AS orders,
    coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit,
    {_MARGIN_SQL} AS margin_pct
FROM staged_orders GROUP BY ROLLUP (region, category, subcategory)"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, profit and margin by region, category and subcategory, with a grand total."""
    return trends.sales_rollup(read_staged_lines(spark, data_dir))


TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT month, rank() OVER (PARTITION BY month ORDER BY sales DESC, product_name)::INT AS sales_rank,
    product_name, sales, {percent_sql("sales", "sum(sales) OVER (PARTITION BY month)")} AS share_pct
FROM ({MONTHLY_SALES_BY_PRODUCT_SQL}) QUALIFY sales_rank <= 10"""


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by sales, with their share of the monthly total."""
    return trends.top_products_by_month(read_staged_lines(spark, data_dir))


MONTHLY_GROWTH_BY_SEGMENT_SQL = f"""
WITH months AS (SELECT *, (month || '-01')::DATE AS day FROM ({MONTHLY_SALES_BY_SEGMENT_SQL}))
SELECT now.month, now.segment, now.sales, m.sales AS prior_month_sales, y.sales AS prior_year_sales,
    {percent_sql("now.sales - m.sales", "abs(m.sales)")} AS month_growth_pct,
    {percent_sql("now.sales - y.sales", "abs(y.sales)")} AS year_growth_pct
FROM months now
LEFT JOIN months m ON m.segment = now.segment AND m.day + INTERVAL 1 MONTH = now.day
LEFT JOIN months y ON y.segment = now.segment AND y.day + INTERVAL 1 YEAR = now.day"""


def monthly_growth_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per segment with month-over-month and year-over-year growth."""
    return trends.monthly_growth_by_segment(read_staged_lines(spark, data_dir))


CUSTOMER_SALES_CONCENTRATION_SQL = f"""
SELECT *, rank() OVER best_first AS sales_rank, sum(sales) OVER best_first AS running_sales,
    {percent_sql("sum(sales) OVER best_first", "sum(sales) OVER ()")} AS running_pct
FROM ({SALES_BY_CUSTOMER_SQL}) WINDOW best_first AS (ORDER BY sales DESC, customer_name)"""


def customer_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by descending sales and compute their cumulative share of the total."""
    return customers.sales_concentration(read_staged_lines(spark, data_dir))


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE pairs AS (SELECT DISTINCT customer_id, customer_name FROM staged_orders),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM pairs
    UNION
    SELECT reached.customer_id, namesake.customer_id
    FROM reached JOIN pairs ON pairs.customer_id = reached.other_id
    JOIN pairs namesake USING (customer_name)
), placed AS (SELECT customer_id, min(other_id) AS group_id FROM reached GROUP BY ALL)
SELECT * FROM placed JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_ids,
        count(DISTINCT customer_name) AS group_names, sum(sales) AS group_sales
    FROM placed JOIN staged_orders USING (customer_id) GROUP BY ALL
) USING (group_id)"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are transitively linked by shared names."""
    return customers.identity_groups(read_staged_lines(spark, data_dir))


RETURN_RATE_BY_CATEGORY_SQL = f"""
SELECT category, subcategory, count(*) AS lines, sum(sales) AS sales,
    count(*) FILTER (came_back) AS returned_lines,
    sum(if(came_back, sales, 0)) AS returned_sales, sum(if(came_back, 0, profit)) AS kept_profit,
    {percent_sql("count(*) FILTER (came_back)", "count(*)")} AS return_pct
FROM (SELECT *, {IS_RETURNED_SQL} AS came_back FROM staged_orders) GROUP BY 1, 2"""


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate, returned sales and profit net of returns per subcategory."""
    returns = read_dataset(spark, data_dir, "return_sheet")
    return side_sheets.return_rate_by_category(
        read_staged_lines(spark, data_dir), returns
    )


SALES_BY_MANAGER_SQL = f"""
SELECT region, person, count(row_id) AS lines, count(DISTINCT order_id) AS orders,
    coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
FROM staged_orders FULL JOIN {MANAGERS_SQL} USING (region) GROUP BY ALL"""


def sales_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per regional manager, including regions without a manager."""
    people = read_dataset(spark, data_dir, "people_sheet")
    return side_sheets.sales_by_manager(read_staged_lines(spark, data_dir), people)


CUSTOMER_VERSIONS_SQL = """
WITH days AS (
    SELECT customer_id, order_date, arg_max(customer_name, row_id) AS customer_name,
        arg_max(segment, row_id) AS segment
    FROM staged_orders GROUP BY ALL
), starts AS (
    SELECT * FROM days QUALIFY [customer_name, segment] IS DISTINCT FROM
        lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY order_date)
), versions AS (
    SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, customer_name, segment,
        order_date AS valid_from, lead(order_date) OVER in_time AS valid_to
    FROM starts WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT versions.*, count(*) AS lines, sum(sales) AS sales
FROM versions JOIN staged_orders line ON line.customer_id = versions.customer_id
    AND order_date >= valid_from AND order_date < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of customer names and segments, with sales."""
    return publishing.store_report(
        create_staged_warehouse(spark, data_dir), "customer_history"
    )
