"""The ten standard sales and profit reports over staged order lines.

Each report is a single aggregation, so skewed keys are partially aggregated before the shuffle.
Customers and products are grouped by exact name: IDs that share a name are merged, and an ID with
two names is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, trunc

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import percent_ratio, round_decimal, sum_amounts
from tallyhouse.operators.numbering import number_rows


def profit_by_segment(lines: DataFrame) -> DataFrame:
    return lines.groupBy("segment").agg(*sum_amounts("profit"))


def margin_by_segment(lines: DataFrame) -> DataFrame:
    return margins(lines, "segment")


def margin_by_order(lines: DataFrame) -> DataFrame:
    return margins(lines, "order_id")


def sales_by_customer(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_name").agg(*sum_amounts("sales"))


def monthly_sales_by_segment(lines: DataFrame) -> DataFrame:
    return monthly_sales(lines, "segment").withColumn("month", month_label("month"))


def monthly_sales_by_product(lines: DataFrame) -> DataFrame:
    return monthly_sales(lines, "product_name").withColumn(
        "month", month_label("month")
    )


def sales_by_category(lines: DataFrame) -> DataFrame:
    return _sum_and_round(lines, "category", "sales")


def sales_by_region(lines: DataFrame) -> DataFrame:
    return _sum_and_round(lines, "region", "sales")


def customer_sales_profit(lines: DataFrame) -> DataFrame:
    return _sum_and_round(lines, "customer_name", "sales", "profit")


def customer_ranking(lines: DataFrame) -> DataFrame:
    """Rank all customers by rounded sales and by rounded profit, breaking ties by name."""
    ranked = customer_sales_profit(lines)
    for measure in ("sales", "profit"):
        ranked = number_rows(
            ranked, [desc(measure), "customer_name"], f"{measure}_rank"
        )
    return ranked


STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        profit_by_segment,
        margin_by_segment,
        margin_by_order,
        sales_by_customer,
        monthly_sales_by_segment,
        monthly_sales_by_product,
        sales_by_category,
        customer_sales_profit,
        customer_ranking,
        sales_by_region,
    )
}


def margins(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return total profit as a percentage of total sales per group, or null if sales are zero."""
    return lines.groupBy(*group_cols).agg(
        percent_ratio("sum(profit)", "sum(sales)").alias("margin_pct")
    )


def monthly_sales(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Sum sales by group and ``month``, the order date truncated to the first of the month."""
    return lines.groupBy(trunc("order_date", "month").alias("month"), *group_cols).agg(
        *sum_amounts("sales")
    )


def _sum_and_round(lines: DataFrame, group_col: str, *measures: str) -> DataFrame:
    return lines.groupBy(group_col).agg(
        *(round_decimal(F.sum(col)).alias(col) for col in measures)
    )
