"""Exact decimal arithmetic. Every result is rounded once, with ties away from zero (HALF_UP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"


def sum_amount(column: str, where: str | None = None) -> Column:
    """Return the exact sum of a column, optionally filtered by ``where``; 0 if no rows match."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"CAST(coalesce(sum({column}){filter_clause}, 0) AS {MONEY})")


def sum_amounts(*columns: str) -> list[Column]:
    """Apply ``sum_amount`` to each column, aliasing the result to the column's name."""
    return [sum_amount(column).alias(column) for column in columns]


def round_decimal(amount: Column | str, scale: int = 0) -> Column:
    return F.round(amount, scale).cast(f"decimal(38,{scale})")


def percent_ratio(numerator: str, denominator: str) -> Column:
    """Return 100 * numerator / denominator to two decimal places, or null on division by zero.

    Both arguments are SQL expressions with at most four decimal places. Spark rounds a decimal
    quotient before ``round`` is applied, so double rounding would turn 12.3449996 into 12.35. The
    result is checked by exact multiplication and corrected by 0.01 if it was wrongly rounded up.
    """
    abs_num, abs_denom = (
        f"abs(CAST({expr} AS DECIMAL(32,4)))" for expr in (numerator, denominator)
    )
    basis_points = f"round({abs_num} * 10000 / nullif({abs_denom}, 0))"
    is_too_high = f"(2 * {basis_points} - 1) * {abs_denom} > 20000 * {abs_num}"
    signed_unit = f"IF((({numerator}) < 0) = (({denominator}) < 0), 0.01, -0.01)"
    return F.expr(
        f"CAST(({basis_points} - IF({is_too_high}, 1, 0)) * {signed_unit} AS DECIMAL(38,2))"
    )
