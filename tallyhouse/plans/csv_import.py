"""Import CSV files into a dedicated table with an inferred schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, transform

from tallyhouse.functions.sql_text import identifier, literal
from tallyhouse.functions.text import header_name
from tallyhouse.functions.values import RawValue
from tallyhouse.plans.file_loads import CSV_FILES
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.csv_files import read_csv_blocks
from tallyhouse.sources.tables import RefreshTable

_TEXT = RawValue("text", "string")

# Candidate column types, narrowest first, each with the predicate that every value must satisfy.
_TYPE_CHECKS = {
    "bigint": r"text RLIKE r'^[+-]?[0-9]++\z' AND try_cast(text AS BIGINT) IS NOT NULL",
    "double": f"{_TEXT.to('double')} IS NOT NULL",
    "date": f"{_TEXT.to('date')} IS NOT NULL",
    "string": "true",
}


def import_csv(folder: str, table: RefreshTable) -> None:
    """Create or replace ``table`` with one row per valid record in a folder's CSV files.

    The lineage columns ``file_id``, ``path`` and ``record_no`` come first, prefixed with
    underscores if they collide with a header, followed by the union of all header columns. Each
    column's type is the first of bigint, double, date and string that fits its values across all
    files. bigint is only inferred for columns with no missing values.

    Malformed records and unreadable files are listed in ``<table>_rejects``.
    """
    with scratch_scope(table.spark):
        blocks = read_csv_blocks(table.spark, folder, CSV_FILES)
        blocks = materialize(
            blocks.withColumn("names", transform("headers", header_name))
        )
        column_types = _collect_column_types(blocks)

        indices_sql = ", ".join(
            f"int(array_position(names, {literal(name)})) - 1" for name in column_types
        )
        records = blocks.withColumn("places", expr(f"array({indices_sql})")).selectExpr(
            "file_id", "path", "problem", "places", "inline_outer(records)"
        )
        records = records.withColumnRenamed("row_no", "record_no")
        lineage_columns = ("file_id", "path", "record_no")
        rejects = records.filter(
            "problem IS NOT NULL OR record_no IS NOT NULL AND cells IS NULL"
        )
        replace(table, name=f"{table.name}_rejects").replace(
            rejects.selectExpr(
                *lineage_columns, "coalesce(problem, 'malformed') AS problem"
            )
        )

        value_exprs = (
            f"CAST(nullif(get(cells, places[{index}]), '') AS {sql_type}) AS {identifier(name)}"
            for index, (name, sql_type) in enumerate(column_types.items())
        )
        lineage_exprs = (
            f"{name} AS {_make_unique_name(name, column_types)}"
            for name in lineage_columns
        )
        table.recreate(
            records.filter("cells IS NOT NULL").selectExpr(*lineage_exprs, *value_exprs)
        )


def unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot an imported table to one row per non-null cell, with a value column per data type."""
    (file_id, _), _, (record_no, _), *columns = df.dtypes

    def build_cell_sql(name: str, sql_type: str) -> str:
        value_exprs = (
            f"CAST({identifier(name) if dtype == sql_type else 'NULL'} AS {dtype}) AS {dtype}_value"
            for dtype in _TYPE_CHECKS
        )
        metadata_sql = f"{literal(name)} AS column_name, '{sql_type}' AS data_type"
        return f"struct({metadata_sql}, {', '.join(value_exprs)})"

    cells_sql = ", ".join(build_cell_sql(*column) for column in columns or [("", "")])
    return df.selectExpr(
        f"{file_id} AS file_id",
        f"{record_no} AS record_no",
        f"inline(array({cells_sql}))",
    ).dropna("all", subset=[f"{dtype}_value" for dtype in _TYPE_CHECKS])


def _collect_column_types(blocks: DataFrame) -> dict[str, str]:
    """Infer each column's type, in header order. Collects one row per column to the driver."""
    valid_blocks = blocks.selectExpr("names", "array_compact(records.cells) AS records")
    (record_count,) = valid_blocks.selectExpr(
        "coalesce(sum(array_size(records)), 0)"
    ).first()
    column_sql = "struct(name, i AS place, transform(records, cells -> nullif(cells[i], '')) AS texts)"
    cells = (
        valid_blocks.selectExpr(
            "names", f"inline(transform(names, (name, i) -> {column_sql}))"
        )
        .filter("name != '' AND array_position(names, name) = place + 1")
        .selectExpr("name", "place", "explode_outer(texts) AS text")
    )
    type_checks = (
        expr(f"every(text IS NULL OR {sql}) AS `{dtype}`")
        for dtype, sql in _TYPE_CHECKS.items()
    )
    column_stats = (
        cells.groupBy("name")
        .agg(F.min("place").alias("place"), count("text").alias("filled"), *type_checks)
        .withColumn("bigint", col("bigint") & (col("filled") == record_count))
    )
    return {
        column.name: next(dtype for dtype in _TYPE_CHECKS if column[dtype])
        for column in sorted(
            column_stats.collect(), key=lambda column: (column.place, column.name)
        )
    }


def _make_unique_name(name: str, existing_columns: dict[str, str]) -> str:
    return (
        _make_unique_name(f"_{name}", existing_columns)
        if name in existing_columns
        else name
    )
