"""Parse raw cells from workbooks and CSV files into typed rows.

Both decoders produce *blocks*: rows that hold either a file's ``headers`` and up to
``ROWS_PER_BLOCK`` of its ``records``, or a ``problem``. A record has a ``row_no``, its ``cells`` as
text (null if malformed) and a one-letter type code per cell in ``kinds``. Headers vary by file, so
they are mapped to columns once per block, before the records are exploded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, transform

from tallyhouse.functions.sql_text import literal
from tallyhouse.functions.text import header_name
from tallyhouse.functions.values import RawValue, is_numeric_type, is_temporal_type
from tallyhouse.layout import Field, Layout
from tallyhouse.operators.validation import convert, convert_and_check

ROWS_PER_BLOCK = 2000

TEXT, NUMBER, DATE, OTHER = "t", "n", "d", "x"
UNREADABLE, NO_SHEET = "unreadable", "no_sheet"


def parse_sheet_rows(
    blocks_df: DataFrame, layout: Layout, check: bool = False
) -> DataFrame:
    """Return one row per record with the layout's columns, plus ``faults`` if ``check`` is set.

    For duplicate headers the leftmost is used; ``refused_headers`` lists unknown and duplicate
    ones. An empty block produces one row with a null ``row_no``, so every file is represented.
    """
    columns_sql = _string_array_sql(layout.names)
    passthrough_columns = [
        name for name in blocks_df.columns if name not in ("headers", "records")
    ]
    mapped_df = _with_normalized_headers(blocks_df).selectExpr(
        *passthrough_columns,
        f"transform({columns_sql}, name -> int(nullif(array_position(names, name), 0))) AS places",
        f"filter(headers, (header, i) -> {_header_status_sql(columns_sql)} != 'bound') AS refused_headers",
        "records",
    )
    cell_exprs, raw_values = [], {}
    for index, field in enumerate(layout):
        text_sql, type_check_sql = _cell_sql(field, f"places[{index}]")
        cell_exprs += [
            f"{text_sql} AS _text_{index}",
            f"{type_check_sql} AS _suits_{index}",
        ]
        raw_values[field.name] = RawValue(f"_text_{index}", "string", f"_suits_{index}")

    metadata_columns = [*passthrough_columns, "refused_headers", "row_no"]
    records_df = mapped_df.selectExpr("*", "inline_outer(records)").selectExpr(
        *metadata_columns,
        "row_no IS NOT NULL AND cells IS NULL AS malformed",
        *cell_exprs,
    )
    return (convert_and_check if check else convert)(
        records_df, layout, raw_values, [*metadata_columns, "malformed"]
    )


def header_bindings(blocks_df: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Match each header against its sheet's layout in ``layouts``.

    ``status`` is ``bound``, ``repeated`` or ``unknown``. Each required column missing from the
    headers adds a row with the status ``absent``. Pass one block per sheet.
    """

    def sheet_columns_sql(required_only: bool) -> str:
        cases = (
            f"WHEN {literal(sheet)} THEN "
            + _string_array_sql(
                [field.name for field in layout if field.required or not required_only]
            )
            for sheet, layout in layouts.items()
        )
        return f"CASE sheet_name {' '.join(cases)} END"

    present_sql = f"""filter(
        transform(headers, (header, i) -> struct(
            names[i] AS column_name, i + 1 AS column_no, header AS header,
            {_header_status_sql(sheet_columns_sql(required_only=False))} AS status)),
        each -> each.header IS NOT NULL)"""
    absent_sql = f"""transform(array_except({sheet_columns_sql(required_only=True)}, names), name -> struct(
        name AS column_name, int(NULL) AS column_no, string(NULL) AS header, 'absent' AS status))"""
    return (
        _with_normalized_headers(blocks_df.filter("problem IS NULL"))
        .selectExpr("*", f"inline(concat({present_sql}, {absent_sql}))")
        .drop("problem", "headers", "names", "records")
    )


def infer_column_types(blocks_df: DataFrame, sheet_key: Sequence[str]) -> DataFrame:
    """Infer each column's type from its cells, and count its filled and blank cells."""
    return _infer_types(_explode_cells(blocks_df), [*sheet_key, "column_no", "header"])


def _cell_sql(field: Field, position: str) -> tuple[str, str]:
    """Build SQL for a cell's text and its type check. Text cells pass for any column type."""
    text_sql = f"try_element_at(cells, {position})"
    kind_sql = f"substr(kinds, {position}, 1)"
    if is_numeric_type(field.sql_type):
        return text_sql, f"{kind_sql} IN ('{TEXT}', '{NUMBER}')"
    if field.sql_type == "date":
        text_sql = f"IF({kind_sql} = '{DATE}', left({text_sql}, 10), {text_sql})"
    if is_temporal_type(field.sql_type):
        return text_sql, f"{kind_sql} IN ('{TEXT}', '{DATE}')"
    return text_sql, f"{kind_sql} = '{TEXT}'"


def _explode_cells(blocks_df: DataFrame) -> DataFrame:
    """Explode to one row per cell. An empty block gives one row per header with a null ``kind``."""
    cell_sql = "struct(nullif(get(each.cells, i), '') AS text, substr(each.kinds, i + 1, 1) AS kind)"
    cells_sql = f"transform(records, each -> {cell_sql})"
    column_sql = f"struct(i + 1 AS column_no, header AS header, {cells_sql} AS cells)"
    return (
        blocks_df.selectExpr(
            "*", f"inline(transform(headers, (header, i) -> {column_sql}))"
        )
        .filter("header IS NOT NULL")
        .selectExpr("*", "inline_outer(cells)")
    )


def _infer_types(cells_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    is_integer_sql = """try_cast(text AS BIGINT) IS NOT NULL OR (
        try_cast(text AS DOUBLE) % 1 = 0
        AND try_cast(text AS DOUBLE) >= -pow(2, 63) AND try_cast(text AS DOUBLE) < pow(2, 63))"""

    def every_non_null_sql(condition: str) -> str:
        return f"every({condition}) FILTER (WHERE text IS NOT NULL)"

    inferred_type_sql = f"""CASE
        WHEN count(text) = 0 THEN 'empty'
        WHEN {every_non_null_sql(f"kind = '{DATE}'")} THEN 'timestamp'
        WHEN {every_non_null_sql(f"kind = '{NUMBER}' AND ({is_integer_sql})")} AND count(text) = count(kind)
            THEN 'bigint'
        WHEN {every_non_null_sql(f"kind = '{NUMBER}'")} THEN 'double'
        WHEN {every_non_null_sql(f"kind = '{TEXT}'")} THEN 'string'
        ELSE 'mixed' END AS inferred_type"""
    count_exprs = (
        "count(text) AS filled_cells",
        "count(kind) - count(text) AS blank_cells",
    )
    return cells_df.groupBy(*group_columns).agg(
        *map(expr, (*count_exprs, inferred_type_sql))
    )


def _with_normalized_headers(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.withColumn("names", transform("headers", header_name))


def _header_status_sql(columns_sql: str) -> str:
    """Build SQL for the status of header ``i``, which is null if the header cell is empty."""
    return f"""CASE WHEN names[i] IS NULL THEN NULL
        WHEN NOT array_contains({columns_sql}, names[i]) THEN 'unknown'
        WHEN array_position(names, names[i]) <= i THEN 'repeated' ELSE 'bound' END"""


def _string_array_sql(texts: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, texts))})"
