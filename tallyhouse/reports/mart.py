"""Reports over the stored star schema, and its reconciliation against staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, datediff, expr

from tallyhouse.functions.money import MONEY, sum_amount, sum_amounts
from tallyhouse.operators.dimensions import (
    GEO,
    PRODUCT,
    SHIPPING,
    Dimension,
    StarTables,
)
from tallyhouse.operators.joins import fits_memory, lookup
from tallyhouse.operators.stacking import union_with_label


class ReferentialIntegrityError(RuntimeError):
    """A foreign key in the fact table does not match exactly one dimension row."""


def quarterly_sales(star: StarTables) -> DataFrame:
    """Aggregate by quarter, category and segment. Dates not in the calendar get a null quarter."""
    return (
        join_dimensions(star, {PRODUCT: ["category", "segment"]})
        .join(
            _calendar_lookup(star, "order_date_id", "year", "quarter"),
            "order_date_id",
            "left",
        )
        .groupBy("year", "quarter", "category", "segment")
        .agg(
            expr("count(*) AS lines"),
            expr("count(DISTINCT order_id) AS orders"),
            expr("count(DISTINCT cust_id) AS customers"),
            expr("sum(quantity) AS units"),
            *sum_amounts("sales", "profit"),
        )
    )


def shipping_by_state(star: StarTables) -> DataFrame:
    """Summarize days from order to shipment by state and shipping mode.

    Only lines with both dates in the calendar are included. Lines shipped before their order date
    are counted, but excluded from the mean and maximum.
    """
    lines = join_dimensions(
        star, {SHIPPING: ["shipping_mode"], GEO: ["country", "state"]}
    )
    return (
        _with_dates(star, lines)
        .withColumn("delay", datediff("ship_date", "order_date"))
        .filter("delay IS NOT NULL")
        .groupBy("country", "state", "shipping_mode")
        .agg(
            expr("count(*) AS lines"),
            *sum_amounts("sales"),
            expr("count_if(delay < 0) AS early_lines"),
            expr("avg(delay) FILTER (WHERE delay >= 0) AS mean_days"),
            expr("max(delay) FILTER (WHERE delay >= 0) AS max_days"),
        )
    )


def daily_sales(star: StarTables) -> DataFrame:
    """Return totals and year-to-date sales for every calendar day, including days with no sales."""
    daily_totals = star.fact.groupBy(F.col("order_date_id").alias("dateid")).agg(
        expr("count(*) AS lines"), *sum_amounts("sales", "profit")
    )
    all_days = star.calendar.join(daily_totals, "dateid", "left").selectExpr(
        "year",
        "dateid",
        "coalesce(lines, 0) AS lines",
        *(
            f"CAST(coalesce({amount}, 0) AS {MONEY}) AS {amount}"
            for amount in ("sales", "profit")
        ),
    )
    sales_ytd = F.sum("sales").over(Window.partitionBy("year").orderBy("dateid"))
    return all_days.withColumn("sales_ytd", sales_ytd).drop("year")


def reconcile_with_staging(star: StarTables, lines: DataFrame) -> DataFrame:
    """Reconcile staging with the fact table and rejects by month. Raise on invalid foreign keys."""
    check_foreign_keys(star)
    fact = _with_dates(star, join_dimensions(star, {GEO: ["postal_code"]}))
    month_id_expr = "year(order_date) * 100 + month(order_date) AS month_id"
    sides = {
        "staged": lines.selectExpr(month_id_expr, "sales", "profit"),
        "rejected": star.rejects.selectExpr(month_id_expr),
        "fact": fact.selectExpr(
            "int(order_date_id DIV 100) AS month_id",
            "sales",
            "CAST(profit AS DECIMAL(20,4)) AS profit",
            "order_date IS NULL OR ship_date IS NULL AS off_calendar",
            "postal_code IS NULL AS no_postal",
        ),
    }
    monthly_totals = (
        union_with_label(sides, "side")
        .groupBy("month_id")
        .agg(
            *(
                expr(f"count_if(side = '{s}') AS {s}_lines")
                for s in ("staged", "fact", "rejected")
            ),
            *(
                sum_amount(amount, where=f"side = '{side}'").alias(f"{side}_{amount}")
                for amount in ("sales", "profit")
                for side in ("staged", "fact")
            ),
            expr("count_if(off_calendar) AS off_calendar_lines"),
            expr("count_if(no_postal) AS no_postal_lines"),
        )
    )
    month_expr = "format_string('%04d-%02d', month_id DIV 100, month_id % 100) AS month"
    return monthly_totals.selectExpr(month_expr, "* EXCEPT (month_id)")


def check_foreign_keys(star: StarTables) -> None:
    """Raise ``ReferentialIntegrityError`` unless each key matches exactly one dimension row."""
    fact_keys = star.fact.unpivot([], [dim.key for dim in star.members], "key", "value")
    dimension_keys = union_with_label(
        {
            dim.key: df.selectExpr(f"{dim.key} AS value")
            for dim, df in star.members.items()
        },
        "key",
    )
    violations = (
        union_with_label({"use": fact_keys, "member": dimension_keys}, "role")
        .groupBy("key", "value")
        .agg(expr("any(role = 'use') AND count_if(role = 'member') != 1 AS broken"))
        .filter("broken")
        .groupBy("key")
        .agg(count("value"), F.min("value"))
        .collect()
    )
    if violations:
        details = "; ".join(
            f"{n} values of {key}, such as {value}"
            for key, n, value in sorted(violations)
        )
        raise ReferentialIntegrityError(
            f"fact keys without exactly one member: {details}"
        )


def table_sizes(star: StarTables) -> DataFrame:
    """Return the row count of each star schema table, and total sales for the fact table."""
    dimensions = {dim.table_name: df for dim, df in star.members.items()}
    row_count = expr("count(*) AS row_count")
    sizes = {name: df.agg(row_count) for name, df in dimensions.items()}
    sizes["calendar_dim"] = star.calendar.agg(row_count)
    sizes["sales_fact"] = star.fact.agg(row_count, *sum_amounts("sales"))
    return union_with_label(sizes, "table_name")


def denormalize_fact(star: StarTables) -> DataFrame:
    """Join all dimension attributes onto the fact table."""
    return join_dimensions(star, {dim: dim.attributes.names for dim in star.members})


def join_dimensions(
    star: StarTables, dim_cols: dict[Dimension, list[str]]
) -> DataFrame:
    """Join the requested dimension attributes onto the fact table.

    Shuffle joins run before broadcast joins, narrowest dimension first, to shuffle less text.
    """
    tables = {
        dim.key: star.members[dim].select(dim.key, *dim_cols[dim]) for dim in dim_cols
    }
    broadcast_keys = [key for key, df in tables.items() if fits_memory(df)]
    shuffle_keys = [key for key in tables if key not in broadcast_keys]
    joined = star.fact
    for key in sorted(shuffle_keys, key=lambda key: len(tables[key].columns)):
        joined = lookup(joined, tables[key], [key], keys_from=star.fact)
    for key in broadcast_keys:
        joined = joined.join(broadcast(tables[key]), key, "left")
    return joined.select(
        *star.fact.columns, *(col for cols in dim_cols.values() for col in cols)
    )


def _with_dates(star: StarTables, lines: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``ship_date``, using null for dates not in the calendar."""
    for role in ("order_date", "ship_date"):
        lines = lines.join(
            _calendar_lookup(star, f"{role}_id", f"date AS {role}"),
            f"{role}_id",
            "left",
        )
    return lines


def _calendar_lookup(star: StarTables, join_key: str, *columns: str) -> DataFrame:
    """Return a calendar lookup. Its fixed thirty-year range is always safe to broadcast."""
    return broadcast(star.calendar.selectExpr(f"dateid AS {join_key}", *columns))
