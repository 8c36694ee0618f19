"""Customer reports: sales concentration, identity resolution and attribute history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lag, lead

from tallyhouse.functions.money import MONEY, percent_ratio, sum_amount, sum_amounts
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import number_rows
from tallyhouse.reports.sales import sales_by_customer
from tallyhouse.scratch import materialize


def sales_concentration(lines: DataFrame) -> DataFrame:
    """Rank customer names by descending sales, with a running total and cumulative share."""
    ranked = number_rows(
        sales_by_customer(lines),
        [desc("sales"), "customer_name"],
        "sales_rank",
        running={"running_sales": "sales"},
    )
    return ranked.withColumn(
        "all_sales", ranked.agg(sum_amount("sales")).scalar()
    ).select(
        "customer_name",
        "sales",
        "sales_rank",
        col("running_sales").cast(MONEY),
        percent_ratio("running_sales", "all_sales").alias("running_pct"),
    )


def identity_groups(lines: DataFrame) -> DataFrame:
    """Group customer IDs transitively linked by shared names, using connected components.

    Each ID is linked only to the smallest ID for each of its names, rather than pairwise, so a name
    with n IDs produces n edges. ``group_id`` is the group's smallest ID.
    """
    id_name_sales = materialize(
        lines.groupBy("customer_id", "customer_name").agg(*sum_amounts("sales"))
    )
    min_id_by_name = id_name_sales.groupBy("customer_name").agg(
        F.min("customer_id").alias("owner")
    )
    edges = lookup(id_name_sales, min_id_by_name, ["customer_name"])
    components = connected_components(
        edges.selectExpr("customer_id AS a", "owner AS b")
    )

    # Count each name only under its smallest ID to avoid double counting within a group.
    customer_totals = edges.groupBy("customer_id").agg(
        expr("count_if(owner = customer_id) AS names"), *sum_amounts("sales")
    )
    group_members = materialize(
        lookup(
            customer_totals,
            components.toDF("customer_id", "component"),
            ["customer_id"],
        ).withColumn("component", coalesce("component", "customer_id"))
    )
    group_totals = group_members.groupBy("component").agg(
        expr("min(customer_id) AS group_id"),
        expr("count(*) AS group_ids"),
        expr("sum(names) AS group_names"),
        sum_amount("sales").alias("group_sales"),
    )
    return lookup(
        group_members.select("customer_id", "component"), group_totals, ["component"]
    ).drop("component")


def customer_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer ID's name and segment, with sales per version.

    The line with the highest ``row_id`` determines each day's attributes. A change starts a new
    version, valid until the next one starts. Lines are pre-aggregated by day to limit skew, so each
    customer's window partition has at most one row per day.
    """
    daily_totals = lines.groupBy("customer_id", "order_date").agg(
        expr("max_by(struct(customer_name, segment), row_id) AS state"),
        expr("count(*) AS lines"),
        *sum_amounts("sales"),
    )
    customer_window = Window.partitionBy("customer_id")
    date_window = customer_window.orderBy("order_date")
    versions = (
        daily_totals.withColumn(
            "changed", ~col("state").eqNullSafe(lag("state").over(date_window))
        )
        .withColumn("version_no", count_if("changed").over(date_window).cast("int"))
        .groupBy("customer_id", "version_no", "state.customer_name", "state.segment")
        .agg(
            expr("min(order_date) AS valid_from"),
            expr("sum(lines) AS lines"),
            *sum_amounts("sales"),
        )
    )
    valid_to = (
        lead("valid_from").over(customer_window.orderBy("version_no")).alias("valid_to")
    )
    return versions.select(*versions.columns[:-2], valid_to, "lines", "sales")
