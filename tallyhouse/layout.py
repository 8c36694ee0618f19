"""Table schema definitions: column types, length limits, nullability and the key column tag."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from tallyhouse.functions.sql_text import identifier

# The column comment that marks a table's key. It is Russian for "key".
KEY_TAG = "Ключ"


class LayoutError(ValueError):
    """Raised when a table or batch does not have the columns that a job requires."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``sql_type`` is a Spark DDL type, such as ``varchar(14)``."""

    name: str
    sql_type: str
    required: bool = True
    comment: str | None = None

    @property
    def width(self) -> int | None:
        """The maximum length in characters, or None if the column is not a varchar."""
        match = re.fullmatch(r"varchar\((\d+)\)", self.sql_type)
        return int(match[1]) if match else None

    @property
    def value_type(self) -> str:
        """The column's DataFrame type, with varchar mapped to ``string``."""
        return "string" if self.width else self.sql_type


@dataclass(frozen=True)
class Layout:
    """The ordered column definitions of a table."""

    fields: tuple[Field, ...]

    @classmethod
    def of(cls, types: dict[str, str], optional: Collection[str] = ()) -> Layout:
        """Build a layout from column names and types. Columns not in ``optional`` are required."""
        return cls(
            tuple(
                Field(name, dtype, name not in optional)
                for name, dtype in types.items()
            )
        )

    @classmethod
    def from_schema(cls, schema: StructType) -> Layout:
        """Build a layout from a DataFrame schema, with no length limits or required columns."""
        return cls.of(
            {f.name: f.dataType.simpleString() for f in schema}, optional=schema.names
        )

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def __add__(self, other: Layout) -> Layout:
        return Layout(self.fields + other.fields)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self]

    @property
    def schema(self) -> str:
        """The layout as a DDL schema string for Spark readers."""
        return ", ".join(
            f"{identifier(field.name)} {field.value_type}" for field in self
        )

    def without(self, *names: str) -> Layout:
        return Layout(tuple(field for field in self if field.name not in names))

    def tagged(self, name: str, tag: str = KEY_TAG) -> Layout:
        """Return a copy with the comment on column ``name`` set to ``tag``."""
        return Layout(
            tuple(replace(f, comment=tag) if f.name == name else f for f in self)
        )

    def key(self, tag: str = KEY_TAG) -> str:
        """Return the name of the column whose comment is ``tag``. Exactly one must match."""
        key_columns = [field.name for field in self if field.comment == tag]
        if len(key_columns) != 1:
            found = ", ".join(key_columns) or "none"
            raise LayoutError(
                f"exactly one column must carry the comment {tag!r}; found {found}"
            )
        return key_columns[0]
