"""Sales seen through the People and Returns sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.money import MONEY, percent_ratio, sum_amount, sum_amounts
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.operators.validation import filter_valid_rows
from tallyhouse.schemas import PEOPLE

VALID_RETURN_CONDITION = "returned = 'Yes' AND order_id IS NOT NULL"


def get_managers(people: DataFrame) -> DataFrame:
    """Each person's first good row of the People sheet."""
    return first_per_key(
        filter_valid_rows(people, PEOPLE, ["sheet_row"]), ["person"], ["sheet_row"]
    )


def returned_orders(returns: DataFrame) -> DataFrame:
    """The orders that the Returns sheet reports, once each."""
    return returns.filter(VALID_RETURN_CONDITION).select("order_id").distinct()


def return_rate_by_category(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """How much of each subcategory comes back. All lines of a returned order count."""
    came_back = returned_orders(returns).selectExpr("order_id", "true AS came_back")
    return (
        lookup(lines, came_back, ["order_id"])
        .groupBy("category", "subcategory")
        .agg(
            expr("count(*) AS lines"),
            *sum_amounts("sales"),
            expr("count(came_back) AS returned_lines"),
            sum_amount("sales", where="came_back").alias("returned_sales"),
            sum_amount("profit", where="came_back IS NULL").alias("kept_profit"),
        )
        .withColumn("return_pct", percent_ratio("returned_lines", "lines"))
    )


def sales_by_manager(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Each manager with the full figures of their region, and each region that has no manager."""
    regions = lines.groupBy("region").agg(
        expr("count(*) AS lines"),
        expr("count(DISTINCT order_id) AS orders"),
        *sum_amounts("sales", "profit"),
    )
    return regions.join(get_managers(people), "region", "full").selectExpr(
        "region",
        "person",
        *(f"coalesce({count}, 0) AS {count}" for count in ("lines", "orders")),
        *(
            f"CAST(coalesce({amount}, 0) AS {MONEY}) AS {amount}"
            for amount in ("sales", "profit")
        ),
    )
