"""Publish multiple changes atomically, so readers never see a partial update.

Each table ``<name>`` is a view over one release's partitions of ``<name>_releases``. All views in a
group read the release ID from the same single-row pointer view, so replacing the pointer switches
them together. Releases can share folders, so a new release only writes its new data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

from tallyhouse.functions.sql_text import literal
from tallyhouse.sources.tables import NO_LOAD, LoadTable, Table

Part = TypeVar("Part", bound=LoadTable)


@dataclass(frozen=True)
class Release:
    """One version of a group of tables, built from the staging loads up to ``through_load``.

    ``complete`` lists the group's published releases that are not yet retired, newest first.
    ``adopted`` is the path of any existing Parquet data that the release reads in place.
    """

    pointer: Table
    release_id: str
    through_load: int = NO_LOAD
    complete: Sequence[str] = ()
    adopted: str = ""

    @classmethod
    def current(cls, pointer: Table) -> Release:
        """Return the currently published release, or an empty one if none has been published."""
        if not pointer.exists():
            return cls(pointer, _new_release_id())
        return cls(pointer, *pointer.spark.table(pointer.sql_name).first())

    @classmethod
    def begin(cls, pointer: Table) -> Release:
        """Create an empty, unpublished release."""
        return cls(pointer, _new_release_id(), complete=cls.current(pointer).complete)

    def successor(self, *tables: LoadTable) -> Release:
        """Create an unpublished release that inherits the given tables' current loads."""
        release = replace(self, release_id=_new_release_id())
        for table in tables:
            table.share_with(release.release_id)
        return release

    def part(self, view: Table, table_cls: type[Part] = LoadTable, **kwargs) -> Part:
        """Return the backing table of ``view``, scoped to this release."""
        name = f"{view.name}_releases"
        table_args = (view.spark, view.database, name, view.database_folder)
        return table_cls(*table_args, self.release_id, **kwargs)

    def publish(self, through_load: int) -> None:
        """Switch the group's views to this release, with ``through_load`` as its high-water mark."""
        release_ids_sql = ", ".join(
            map(literal, dict.fromkeys([self.release_id, *self.complete]))
        )
        self.pointer.define_view(f"""VALUES (
                {literal(self.release_id)}, {through_load}L,
                array({release_ids_sql}), {literal(self.adopted)}
            ) AS published(release_id, through_load, complete, adopted)""")

    def define(self, view: Table, backing_table: LoadTable) -> None:
        """Define ``view`` to read whichever release of ``backing_table`` is published."""
        view.define_view(backing_table.select_sql(self.pointer.sql_name))


def _new_release_id() -> str:
    return f"r{uuid.uuid4().hex}"
