"""Data quality reports for incoming and stored rows, including dry-run load outcomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, substring_index

from tallyhouse.functions.money import MONEY, sum_amounts
from tallyhouse.functions.sql_text import identifier, literal
from tallyhouse.layout import Layout
from tallyhouse.operators.joins import lookup, prefilter_by_keys
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.operators.validation import (
    filter_invalid_rows,
    conform,
    filter_valid_rows,
    is_valid_row,
    get_validation_rules,
)
from tallyhouse.schemas import ORDER_SHEET
from tallyhouse.scratch import materialize

_CUSTOMER_COLUMNS = ("customer_id", "customer_name")
_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "subcategory")

# Maps each column to its pre-aggregation grain and the expression that counts its variants.
# Columns with the same grain share one scan and one shuffle.
_CONFLICT_CHECKS = {
    "customer_id": (_CUSTOMER_COLUMNS, "count(*)"),
    "customer_name": (_CUSTOMER_COLUMNS, "count(*)"),
    "product_id": (_PRODUCT_COLUMNS, "count(*)"),
    "product_name": (_PRODUCT_COLUMNS, "count(DISTINCT product_id)"),
    "order_id": (("order_id", "customer_id"), "count(*)"),
}

_ARRIVAL_COLUMNS = ("arrival_id", "extract_id", "received_at")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = {
        name: df.selectExpr("count(*) AS table_rows") for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def constraint_violations(
    batch: DataFrame, layout: Layout, key: str, existing: DataFrame | None = None
) -> DataFrame:
    """Count violations per column and rule, including rules with no violations.

    Covers the value rules, ``repeated_key`` and, if ``existing`` is given, ``stored_key``.
    """
    batch_keys = conform(batch, layout).select(key).dropna()
    key_counts = batch_keys.groupBy(key).agg(expr("count(*) AS n"))
    key_violations = {f"{key}:repeated_key": key_counts.selectExpr("n - 1 AS n")}
    if existing is not None:
        existing_keys = prefilter_by_keys(existing.select(key), batch_keys, [key])
        key_violations[f"{key}:stored_key"] = key_counts.join(
            existing_keys, key, "left_semi"
        ).select("n")

    rules = [
        *(
            f"{field.name}:{rule}"
            for field in layout
            for rule in get_validation_rules(field)
        ),
        *key_violations,
    ]
    counts = (
        union_with_label(key_violations, "fault")
        .union(
            filter_invalid_rows(batch, layout).selectExpr(
                "explode(split(faults, ','))", "1"
            )
        )
        .union(
            batch.sparkSession.sql(
                f"SELECT explode(array({', '.join(map(literal, rules))})), 0"
            )
        )
    )
    return counts.groupBy(
        substring_index("fault", ":", 1).alias("column_name"),
        substring_index("fault", ":", -1).alias("rule"),
    ).agg(expr("sum(n) AS violations"))


def load_outcomes(sheet: DataFrame, existing: DataFrame) -> DataFrame:
    """Count the rows per extract that a load would reject, insert or skip as stored or duplicate.

    Rows are first reduced to one per extract and key. An aggregate then picks the row to insert for
    each key and the remainder count as duplicates, which avoids a window sort over a skewed key.
    """
    flagged = sheet.withColumn("good", is_valid_row(sheet, ORDER_SHEET))
    conformed = conform(flagged, ORDER_SHEET, [*_ARRIVAL_COLUMNS, "good"]).selectExpr(
        "extract_id",
        "received_at",
        "IF(good, row_id, NULL) AS row_id",
        """struct(arrival_id, extract_id, sales,
            order_date < trunc(date(received_at), 'month') AS late) AS arrival""",
    )
    incoming = conformed.groupBy("extract_id", "row_id").agg(
        *map(
            expr,
            (
                "count(*) AS n",
                "min(received_at) AS received_at",
                "min(arrival) AS first",
            ),
        )
    )
    existing_keys = prefilter_by_keys(existing.select("row_id"), sheet, ["row_id"])
    incoming = materialize(
        lookup(
            incoming,
            existing_keys.selectExpr("row_id", "true AS is_stored"),
            ["row_id"],
            keys_from=sheet,
        )
    )
    read_stats = incoming.groupBy("extract_id").agg(
        expr("min(received_at) AS received_at"),
        expr("sum(n) AS rows_read"),
        expr("sum(IF(row_id IS NULL, n, 0)) AS rejected"),
        expr("sum(IF(is_stored, n, 0)) AS stored"),
    )
    insert_stats = (
        incoming.filter("row_id IS NOT NULL AND is_stored IS NULL")
        .groupBy("row_id")
        .agg(expr("min(first) AS first"))
        .select("first.*")
        .groupBy("extract_id")
        .agg(
            expr("count(*) AS added"),
            expr("count_if(late) AS late_added"),
            *sum_amounts("sales"),
        )
    )
    return read_stats.join(insert_stats, "extract_id", "left").selectExpr(
        *read_stats.columns,
        "rows_read - rejected - stored - coalesce(added, 0) AS repeated",
        "coalesce(added, 0) AS added",
        f"CAST(coalesce(sales, 0) AS {MONEY}) AS added_sales",
        "coalesce(late_added, 0) AS late_added",
    )


def snapshot_changes(sheet: DataFrame, existing: DataFrame) -> DataFrame:
    """Diff stored lines against their latest valid incoming version. Loads skip these updates."""
    latest = last_per_key(
        filter_valid_rows(sheet, ORDER_SHEET, _ARRIVAL_COLUMNS),
        ["row_id"],
        ["arrival_id"],
    )
    candidates = prefilter_by_keys(existing, sheet, ["row_id"])
    diff_exprs = ", ".join(
        f"IF(sent.{identifier(name)} <=> kept.{identifier(name)}, NULL, {literal(name)})"
        for name in ORDER_SHEET.without("row_id").names
    )
    return (
        latest.alias("sent")
        .join(candidates.alias("kept"), "row_id")
        .selectExpr(
            "row_id",
            "arrival_id",
            f"concat_ws(',', {diff_exprs}) AS changed_columns",
            f"CAST(sent.sales - kept.sales AS {MONEY}) AS sales_change",
            f"CAST(sent.profit - kept.profit AS {MONEY}) AS profit_change",
        )
        .filter("changed_columns != ''")
    )


def dimension_conflicts(lines: DataFrame) -> DataFrame:
    """Report lines and sales for IDs with conflicting attributes and names with multiple IDs."""

    def find_conflicts(column: str, grain: Sequence[str], count_expr: str) -> DataFrame:
        return (
            lines.groupBy(*grain)
            .agg(expr("count(*) AS lines"), expr("sum(sales) AS sales"))
            .groupBy(col(column).alias("value"))
            .agg(
                expr(f"{count_expr} AS variants"),
                expr("sum(lines) AS lines"),
                *sum_amounts("sales"),
            )
            .filter("variants > 1")
        )

    return union_with_label(
        {
            name: find_conflicts(name, *check)
            for name, check in _CONFLICT_CHECKS.items()
        },
        "column_name",
    )
