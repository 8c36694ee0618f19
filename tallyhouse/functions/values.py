"""Rules for casting raw values to declared column types.

The rules apply to every column of a layout, so they are written as SQL strings, which lets a
single ``selectExpr`` build the whole projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_NUMBER_PATTERN = r"^[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_ISO_DATE_FRAGMENT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = rf"^{_ISO_DATE_FRAGMENT}\z"
_TIMESTAMP_PATTERN = rf"^{_ISO_DATE_FRAGMENT}([ T][0-9:.]++)?\z"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOAT_TYPES = ("float", "double")
_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")


def is_numeric_type(sql_type: str) -> bool:
    return sql_type in _INTEGER_TYPES + _FLOAT_TYPES or sql_type.startswith("decimal")


def is_temporal_type(sql_type: str) -> bool:
    return sql_type in _TEMPORAL_TYPES


@dataclass(frozen=True)
class RawValue:
    """A source value, represented by a SQL expression and its type.

    ``usable`` is an extra SQL predicate that must hold for any cast to succeed. Sheet loads use
    it, for example, to reject a date cell in a numeric column.
    """

    sql: str
    sql_type: str
    usable: str = "true"

    @property
    def missing(self) -> str:
        """A SQL predicate that matches nulls, empty strings and NaN."""
        if self.sql_type == "string":
            return f"({self.sql} IS NULL OR {self.sql} = '')"
        if self.sql_type in _FLOAT_TYPES:
            return f"({self.sql} IS NULL OR isnan({self.sql}))"
        return f"({self.sql} IS NULL)"

    @property
    def numeric(self) -> str:
        """A SQL predicate that matches numbers and numeric strings of any magnitude."""
        if self.sql_type == "string":
            return f"({self.usable} AND {self.sql} RLIKE r'{_NUMBER_PATTERN}')"
        return self.usable if is_numeric_type(self.sql_type) else "false"

    def fits(self, target: str) -> str | None:
        """Return a SQL predicate for whether ``to`` succeeds, or None if checking needs a cast."""
        if (
            self.sql_type == target
            or is_temporal_type(self.sql_type)
            and is_temporal_type(target)
        ):
            return f"({self.usable} AND NOT {self.missing})"
        decimal_match = re.fullmatch(r"decimal\((\d+),(\d+)\)", target)
        if self.sql_type == "double" and decimal_match:
            precision, scale = map(int, decimal_match.groups())
            overflow_threshold = f"{'9' * precision}.5e-{scale}D"
            return f"({self.usable} AND abs({self.sql}) < {overflow_threshold})"
        return None

    def to(self, target: str) -> str:
        """Return SQL that casts to the target type, yielding null for missing or invalid values.

        Strings are never trimmed. Casting a timestamp to a date drops the time. Numbers are rounded
        HALF_UP, and integer types accept only values that are integral at four decimal places.
        """
        if (
            self.sql_type == target
            or self.sql_type in _FLOAT_TYPES
            and target in _FLOAT_TYPES
        ):
            value = f"IF({self.missing}, NULL, {self.sql})"
        elif target in _INTEGER_TYPES:
            decimal_expr = self._number("decimal(38,4)")
            value = f"IF({decimal_expr} = floor({decimal_expr}), try_cast({decimal_expr} AS {target}), NULL)"
        elif is_numeric_type(target):
            value = self._number(target)
        elif is_temporal_type(target):
            value = self._time(target)
        else:
            value = "NULL"
        return f"CAST(IF({self.usable}, {value}, NULL) AS {target})"

    def _number(self, target: str) -> str:
        cast_expr = f"try_cast({self.sql} AS {target})"
        if is_numeric_type(self.sql_type):
            return cast_expr
        if self.sql_type != "string":
            return f"CAST(NULL AS {target})"
        # Check the magnitude as a double: a decimal cast would expand exponents like 1e-999999999.
        magnitude = f"abs(try_cast({self.sql} AS DOUBLE))"
        limit = "1e38" if target.startswith("decimal") else "double('inf')"
        return (
            f"CASE WHEN NOT {self.numeric} THEN NULL WHEN {magnitude} = 0 THEN CAST(0 AS {target}) "
            f"WHEN {magnitude} < {limit} THEN {cast_expr} END"
        )

    def _time(self, target: str) -> str:
        cast_expr = f"try_cast({self.sql} AS {target})"
        if self.sql_type == "string":
            pattern = _DATE_PATTERN if target == "date" else _TIMESTAMP_PATTERN
            return f"IF({self.sql} RLIKE r'{pattern}', {cast_expr}, NULL)"
        return cast_expr if is_temporal_type(self.sql_type) else "NULL"
