"""CSV reading and writing for warehouse extracts and externally delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    struct,
    timestamp_micros,
    when,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import FILE_COLUMNS, read_files, read_lines
from tallyhouse.sources.sheets import ROWS_PER_BLOCK, TEXT, UNREADABLE
from tallyhouse.sources.tables import RefreshTable

# A field is quoted only if it starts with a quote. Possessive quantifiers keep matching linear and
# avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'

# Whether a file split starts inside quotes is unknown until the preceding splits are read.
_INITIAL_QUOTE_STATES = {"if_outside": "false", "if_inside": "true"}

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "mode": "FAILFAST",
}


class CsvTable(RefreshTable):
    """A table of CSV files with headers. Strings round-trip, except that empty ones become null.

    Values may contain line breaks, so files are not splittable and are therefore kept small.
    """

    file_format = "csv"
    # Set lineSep explicitly: auto-detection would also normalize line endings in quoted fields.
    options = {
        **_DIALECT,
        "multiLine": "true",
        "lineSep": "\n",
        "maxRecordsPerFile": "100000",
    }


def read_csv_blocks(
    spark: SparkSession, folder: str, pattern: str, files: DataFrame | None = None
) -> DataFrame:
    """Read a folder's UTF-8 CSV files, or only the given ``files``, as blocks (see ``sheets``).

    Spark's CSV reader applies one header to all files, does not number records, hides unclosed
    quotes and cannot split multiline files. The text reader is used instead, and each split's
    record boundaries are computed for both possible initial quote states. One summary row per split
    then resolves the actual initial state and record offset.

    A file that is not valid UTF-8 or lacks a complete header is marked ``unreadable``.
    """
    lines = read_lines(spark, folder, pattern)
    if files is None:
        files = read_files(spark, folder, pattern)
    else:
        (min_micros,) = (
            files.filter("size > 0").selectExpr("min(unix_micros(modified_at))").first()
        )
        min_modified_at = timestamp_micros(lit(min_micros).cast("bigint"))
        lines = lines.filter(col("modified_at") >= min_modified_at)
    lines = materialize(_with_quote_states(lines))
    splits = materialize(_resolve_split_states(lines))
    numbered = _assign_record_numbers(lines, splits)

    headers = _parse_records(numbered.filter("row_no = 0")).selectExpr(
        "path", "cells AS headers"
    )
    data = numbered.filter("row_no > 0").withColumn(
        "block", expr(f"row_no div {ROWS_PER_BLOCK}")
    )
    blocks = (
        _parse_records(
            data.repartition(shuffle_partitions(spark), "path", "block"), "block"
        )
        .groupBy("path", "block")
        .agg(collect_list(struct("row_no", "cells")).alias("records"))
    )
    # Emit an extra block with no records per file so that every file appears in the output.
    file_metadata = materialize(
        files.select(*FILE_COLUMNS).join(headers, "path", "left")
    )
    problem = when(col("headers").isNull(), UNREADABLE)
    return (
        lookup(
            blocks,
            file_metadata.dropna(subset="headers"),
            ["path"],
            "inner",
            keys_from=splits,
        )
        .unionByName(
            file_metadata.withColumn("problem", problem), allowMissingColumns=True
        )
        .selectExpr(
            *FILE_COLUMNS,
            "problem",
            "headers",
            f"""transform(records, each -> struct(
                each.row_no AS row_no,
                IF(size(each.cells) = size(headers), each.cells, NULL) AS cells,
                repeat('{TEXT}', size(headers)) AS kinds)) AS records""",
        )
    )


def _accumulate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Compose per-row quote state transitions into a running state over ``window``.

    A transition preserves the state, toggles it or resets it to a fixed value. The running state is
    the last reset value (or the initial state) with all later toggles applied.
    """
    last_reset = f"last(IF(if_outside = if_inside, if_outside != flipped, NULL), true) OVER {window}"
    flipped = expr(f"count_if(if_outside AND NOT if_inside) OVER {window} % 2 = 1")
    return transitions.withColumn("flipped", flipped).withColumns(
        {
            name: expr(
                f"coalesce({last_reset}, {_INITIAL_QUOTE_STATES[name]}) != flipped"
            )
            for name in _INITIAL_QUOTE_STATES
        }
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add the quote state and record count after each line, for both initial split states."""
    window_spec = "PARTITION BY path, piece ORDER BY place"
    running_window = f"({window_spec} ROWS UNBOUNDED PRECEDING)"
    transitions = lines.selectExpr(
        "path",
        "piece",
        "monotonically_increasing_id() AS place",
        "line",
        f"""contains(line, '"') AND line NOT RLIKE r'{_COMPLETE_RECORD_PATTERN}' AS if_outside""",
        f"""NOT contains(line, '"') OR '"' || line NOT RLIKE r'{_COMPLETE_RECORD_PATTERN}' AS if_inside""",
    )
    return _accumulate_quote_state(transitions, running_window).selectExpr(
        "* EXCEPT (flipped)",
        *(
            f"count_if(NOT {state} AND line NOT IN ('', '\\r')) OVER {running_window} AS ended_{state}"
            for state in _INITIAL_QUOTE_STATES
        ),
        f"every(is_valid_utf8(line)) OVER {running_window} AS is_text",
        f"lead(place) OVER ({window_spec}) IS NULL AS ends_piece",
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve the initial quote state and record offset of each split in a readable file.

    ``unclosed_no`` is the number of the file's unterminated record, if it has one.
    """
    window_spec = "PARTITION BY path ORDER BY piece"
    file_window = "(PARTITION BY path)"
    splits = _accumulate_quote_state(
        lines.filter("ends_piece"), f"({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    return (
        splits.withColumn(
            "inside", expr(f"lag(if_outside, 1, false) OVER ({window_spec})")
        )
        .withColumn("ended", expr("IF(inside, ended_if_inside, ended_if_outside)"))
        .selectExpr(
            "path",
            "piece",
            "inside",
            f"sum(ended) OVER ({window_spec}) - ended AS records_before",
            f"sum(ended) OVER {file_window} AS unclosed_no",
            f"every(is_text) OVER {file_window} AS readable",
        )
        .filter("readable")
    )


def _assign_record_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each line its record's ``row_no`` (0 for the header) and strip record terminators.

    An unclosed quote extends to the end of the file, so that record's text is not collected.
    """
    completed_records = "records_before + IF(inside, ended_if_inside, ended_if_outside)"
    stripped_line = (
        "IF(NOT open AND endswith(line, '\\r'), left(line, length(line) - 1), line)"
    )
    return (
        lines.join(splits, ["path", "piece"])
        .withColumn("open", expr("IF(inside, if_inside, if_outside)"))
        .filter("open OR line NOT IN ('', '\\r')")
        .withColumn("row_no", expr(f"{completed_records} - int(NOT open)"))
        .filter("row_no < unclosed_no OR ends_piece")
        .withColumn("line", expr(f"IF(row_no < unclosed_no, {stripped_line}, NULL)"))
        .select("path", "row_no", "piece", "place", "line")
    )


def _parse_records(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Parse each record into ``cells``, or null if the record has an unclosed quote."""
    content, suffix = (
        f"regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', {group})"
        for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), replace({content}, '""', '"') || {suffix}, field)"""
    cells = f"""CASE
        WHEN contains(text, '"')
            THEN transform(regexp_extract_all(text || ',', r'({_FIELD_PATTERN}),'), field -> {unquoted})
        WHEN text != '' THEN split(text, ',') END"""
    record_text = (
        "array_join(sort_array(collect_list(struct(piece, place, line))).line, '\\n')"
    )
    records = lines.groupBy("path", *group_cols, "row_no").agg(
        expr(f"{record_text} AS text")
    )
    return records.selectExpr("path", *group_cols, "row_no", f"{cells} AS cells")
