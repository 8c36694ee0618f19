"""Conform input rows to a declared layout and report validation errors.

The ``faults`` column lists a row's errors in layout column order, for example
``order_id:missing,city:too_long``. The other error types are ``out_of_range`` and ``wrong_type``.

Predicates that span all columns are wrapped in an explode of at most one row to block predicate
pushdown. If they were pushed down, any later join would infer a constraint for every subset of the
renamed or cast columns, and query planning would never finish.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, when

from tallyhouse.functions.sql_text import identifier, literal
from tallyhouse.functions.values import RawValue, is_numeric_type
from tallyhouse.layout import Field, Layout, LayoutError

_NULL_VALUE = RawValue("CAST(NULL AS STRING)", "string")


def conform(rows: DataFrame, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
    """Match columns to the layout by name and cast them. The ``keep`` columns come first.

    Absent columns, missing values and failed casts yield null; strings are never truncated. A
    duplicate column, or one in neither the layout nor ``keep``, fails the whole batch to prevent
    silent data loss.
    """
    if unknown := [name for name in rows.columns if name not in (*layout.names, *keep)]:
        raise LayoutError(f"unknown columns: {', '.join(unknown)}")
    return convert(rows, layout, _bind_columns(rows, layout), keep)


def is_valid_row(rows: DataFrame, layout: Layout) -> Column:
    """Return a predicate that is true for valid rows and false or null for invalid ones."""

    def build_check(field: Field, raw: RawValue) -> str:
        if field.width and raw.sql_type == "string":
            is_valid = f"{raw.sql} != '' AND length({raw.sql}) <= {field.width}"
        else:
            is_valid = (
                raw.fits(field.value_type) or f"{raw.to(field.value_type)} IS NOT NULL"
            )
        return is_valid if field.required else f"({raw.missing} OR {is_valid})"

    checks = map(build_check, layout, _bind_columns(rows, layout).values())
    return expr(" AND ".join(checks))


def filter_valid_rows(
    rows: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows, conformed to the layout."""
    return conform(rows.filter(is_valid_row(rows, layout)), layout, keep)


def filter_invalid_rows(rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the invalid rows with their raw values and ``faults``, in rebalanced partitions."""
    raw = _bind_columns(rows, layout)
    errors = [
        _validation_error_sql(f, raw[f.name], raw[f.name].to(f.value_type))
        for f in layout
    ]
    invalid_marker = when(is_valid_row(rows, layout), None).otherwise(array(lit(1)))
    invalid_df = rows.withColumn("_bad", explode(invalid_marker)).drop("_bad")
    return invalid_df.hint("rebalance").selectExpr(
        "*", f"{_concat_errors_sql(errors)} AS faults"
    )


def convert(
    rows: DataFrame,
    layout: Layout,
    raw: Mapping[str, RawValue],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, followed by each layout column cast from its ``raw`` value."""
    return rows.selectExpr(*map(identifier, keep), *_cast_exprs(layout, raw))


def convert_and_check(
    rows: DataFrame,
    layout: Layout,
    raw: Mapping[str, RawValue],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast columns as in ``convert`` and add a ``faults`` column, which is empty for valid rows.

    Use for strings that must be parsed to be validated: each value is parsed once for both steps.
    """
    keep_cols = [identifier(name) for name in keep]
    raw_exprs = []
    errors = []
    for i, field in enumerate(layout):
        source = raw[field.name]
        aliased = RawValue(f"_raw_{i}", source.sql_type, f"_usable_{i}")
        raw_exprs += [
            f"{source.sql} AS {aliased.sql}",
            f"{source.usable} AS {aliased.usable}",
        ]
        errors.append(_validation_error_sql(field, aliased, identifier(field.name)))
    converted = rows.selectExpr(*keep_cols, *_cast_exprs(layout, raw), *raw_exprs)
    errors_sql = f"explode(array({_concat_errors_sql(errors)})) AS faults"
    return converted.selectExpr(*keep_cols, *map(identifier, layout.names), errors_sql)


def get_validation_rules(field: Field) -> list[str]:
    """Return the validation rules that apply to a correctly typed value of this field."""
    applies = {
        "missing": field.required,
        "too_long": field.width is not None,
        "out_of_range": field.sql_type.startswith("decimal"),
    }
    return [rule for rule in applies if applies[rule]]


def _bind_columns(rows: DataFrame, layout: Layout) -> dict[str, RawValue]:
    if duplicates := [
        name for name, count in Counter(rows.columns).items() if count > 1
    ]:
        raise LayoutError(f"repeated columns: {', '.join(duplicates)}")
    input_cols = {
        name: RawValue(identifier(name), sql_type) for name, sql_type in rows.dtypes
    }
    return {name: input_cols.get(name, _NULL_VALUE) for name in layout.names}


def _cast_exprs(layout: Layout, raw: Mapping[str, RawValue]) -> list[str]:
    return [f"{raw[f.name].to(f.value_type)} AS {identifier(f.name)}" for f in layout]


def _concat_errors_sql(errors: Sequence[str]) -> str:
    return f"concat_ws(',', {', '.join(errors)})"


def _validation_error_sql(field: Field, raw: RawValue, cast_sql: str) -> str:
    """Build SQL that yields the value's validation error, or null if it is valid."""

    def format_error(rule: str) -> str:
        return literal(f"{field.name}:{rule}")

    is_castable = raw.fits(field.value_type) or f"{cast_sql} IS NOT NULL"
    cast_error = format_error("wrong_type")
    if is_numeric_type(field.sql_type):
        cast_error = f"IF({raw.numeric}, {format_error('out_of_range')}, {cast_error})"
    cases = [
        f"WHEN {raw.missing} THEN {format_error('missing') if field.required else 'NULL'}",
        f"WHEN NOT ({is_castable}) THEN {cast_error}",
    ]
    if field.width:
        cases.append(
            f"WHEN length({raw.sql}) > {field.width} THEN {format_error('too_long')}"
        )
    return f"CASE {' '.join(cases)} END"
