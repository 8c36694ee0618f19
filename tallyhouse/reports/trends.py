"""Sales trend reports: rollups, top products and period-over-period growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from tallyhouse.functions.dates import month_label, month_number
from tallyhouse.functions.money import percent_ratio, sum_amount, sum_amounts
from tallyhouse.reports.sales import monthly_sales


def sales_rollup(
    lines: DataFrame, levels: Sequence[str] = ("region", "category", "subcategory")
) -> DataFrame:
    """Roll up orders, sales, profit and margin over ``levels``, with the grand total at depth 0.

    A rollup with a distinct count would shuffle every line once per depth. Instead, each order is
    flagged on its first row in a group at each depth, which makes the order counts additive.
    """
    count_cols = [f"orders_{depth}" for depth in range(len(levels) + 1)]
    order_window = f"(PARTITION BY order_id ORDER BY {', '.join(levels)})"

    def flag_first_row(depth: int) -> Column:
        group_key = f"struct({', '.join(['order_id', *levels[:depth]])})"
        return expr(
            f"int({group_key} IS DISTINCT FROM lag({group_key}) OVER {order_window})"
        )

    summed_counts = [F.sum(name).alias(name) for name in count_cols]
    # After deduplication, even the largest order has at most one row per report row.
    order_counts = (
        lines.select("order_id", *levels)
        .distinct()
        .withColumns(
            {name: flag_first_row(depth) for depth, name in enumerate(count_cols)}
        )
        .groupBy(*levels)
        .agg(*summed_counts)
    )
    amounts = lines.groupBy(*levels).agg(*sum_amounts("sales", "profit"))
    depth = expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    rolled_up = (
        order_counts.unionByName(amounts, allowMissingColumns=True)
        .rollup(*levels)
        .agg(depth, *summed_counts, *sum_amounts("sales", "profit"))
    )
    # A rollup of empty input returns no rows, but the report must always include a grand total.
    grand_total = lines.sparkSession.sql("SELECT 0 AS depth")
    return (
        rolled_up.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("depth", *levels)
        .agg(
            expr(f"coalesce(sum(array({', '.join(count_cols)})[depth]), 0) AS orders"),
            *sum_amounts("sales", "profit"),
        )
        .withColumn("margin_pct", percent_ratio("profit", "sales"))
    )


def top_products_by_month(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top product names and their share of its sales, breaking ties by name.

    Spark applies the rank filter in every task before the shuffle, so the final sort for a month
    sees only each task's top rows rather than all of the month's products.
    """
    product_sales = monthly_sales(lines, "product_name")
    rank = row_number().over(
        Window.partitionBy("month").orderBy(desc("sales"), "product_name")
    )
    top_products = product_sales.withColumn("sales_rank", rank).filter(
        f"sales_rank <= {top_n}"
    )
    monthly_totals = product_sales.groupBy("month").agg(
        sum_amount("sales").alias("month_sales")
    )
    return top_products.join(monthly_totals, "month").select(
        month_label("month").alias("month"),
        "sales_rank",
        "product_name",
        "sales",
        percent_ratio("sales", "month_sales").alias("share_pct"),
    )


def monthly_growth_by_segment(lines: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth per segment and calendar month."""
    window = Window.partitionBy("segment").orderBy(month_number("month"))
    periods = {"month": 1, "year": 12}
    prior_sales_cols = {
        f"prior_{period}_sales": F.max("sales").over(
            window.rangeBetween(-offset, -offset)
        )
        for period, offset in periods.items()
    }
    growth_cols = {
        f"{period}_growth_pct": percent_ratio(
            f"sales - {prior_col}", f"abs({prior_col})"
        )
        for period, prior_col in zip(periods, prior_sales_cols)
    }
    monthly_totals = monthly_sales(lines, "segment").withColumns(prior_sales_cols)
    return monthly_totals.withColumns({**growth_cols, "month": month_label("month")})
