"""String expressions for normalizing sheet headers and handling the audit log's JSON format."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    size,
    translate,
    when,
)

from tallyhouse.functions.sql_text import literal

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def column_name(header: str) -> str:
    """Normalize a header: lowercase it, replace spaces with underscores and remove hyphens."""
    return header.lower().translate(str.maketrans(" ", "_", "-"))


def header_name(header: Column) -> Column:
    """Apply the ``column_name`` normalization to a column of header values."""
    return translate(lower(header), " -", "_")


def to_json_string(expr: str) -> Column:
    """Serialize a string column as a quoted JSON string, escaped like Python's ``json`` module.

    Spark's ``to_json`` writes upper-case hex escapes, which would not match the stored log rows.
    """
    for character in ("\\", '"', *map(chr, range(0x20))):
        escape = json.dumps(character)[1:-1]
        expr = f"replace({expr}, chr({ord(character)}), {literal(escape)})"
    return F.expr(f"""concat('"', {expr}, '"')""")


def parse_json_entries(column: str) -> Column:
    """Parse a string column into (key, value) entries; null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the string is
    parsed wrapped in both an array and an object, since no trailing content is valid in both.
    """

    def parse_wrapped(prefix: str, suffix: str, schema: str) -> Column:
        return from_json(
            concat(lit(prefix), column, lit(suffix)), schema, _STRICT_JSON_OPTIONS
        )

    parsed_array = parse_wrapped("[", "]", "array<map<string,string>>")
    parsed_map = parse_wrapped('{"value":', "}", "map<string,map<string,string>>")
    is_single_object = (size(parsed_array) == 1) & (size(parsed_map) == 1)
    return when(is_single_object, map_entries(get(parsed_array, 0)))
