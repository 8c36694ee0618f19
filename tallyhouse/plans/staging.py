"""The staging layer's three tables and their insert and update operations."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.jvm import resolve_hadoop_path
from tallyhouse.layout import KEY_TAG, Layout, LayoutError
from tallyhouse.operators.keyed import filter_new_rows
from tallyhouse.reports.quality import row_counts
from tallyhouse.schemas import STAGING_KEYS, STAGING_LAYOUTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.keyed_tables import (
    LOADED_IN,
    STORED_IN,
    KeyedTable,
    Load,
    Snapshot,
)
from tallyhouse.sources.releases import Release
from tallyhouse.sources.tables import NO_LOAD, LoadTable, Table
from tallyhouse.warehouse import Warehouse

_LINEAGE_TYPES = {
    "source_file_id": "bigint",
    "source_path": "string",
    "source_row": "bigint",
}

# Source lineage columns. Deduplication keeps the first row per key, ordered by these columns.
LINEAGE_LAYOUT = Layout.of(_LINEAGE_TYPES, optional=_LINEAGE_TYPES)

_REPLACES_COLUMN = "_replaces"


@dataclass(frozen=True)
class PendingLoad:
    """New rows that have been written but not yet committed to the table."""

    layout: Layout
    load: Load
    rows: DataFrame


class StagingTable(Table):
    """A table with unique keys and three companion audit tables.

    It is a view over the published release of a ``KeyedTable``. Loads append to that release, while
    corrections and compactions create a new one. ``through_load`` is the load ID of the latest
    correction. Concurrent writers are not supported.
    """

    @property
    def pointer(self) -> Table:
        return Table(
            self.spark, self.database, f"{self.name}_release", self.database_folder
        )

    @property
    def journal(self) -> LoadTable:
        """Every inserted row with its lineage, backed by the loads' own data files."""
        return self._beside("journal")

    @property
    def deliveries(self) -> LoadTable:
        """One row per processed file, with its outcome, failure reason and row counts."""
        return self._beside("deliveries")

    @property
    def rejects(self) -> LoadTable:
        """Individually rejected rows with their validation errors."""
        return self._beside("rejects")

    def release(self) -> Release:
        return Release.current(self.pointer)

    def part(self, release: Release | None = None) -> KeyedTable:
        """Return the backing table for ``release``, defaulting to the published release."""
        release = release or self.release()
        return release.part(self, KeyedTable, adopted=release.adopted)

    def create(self, layout: Layout, folder: str | None = None) -> None:
        if not self.exists():
            release = self.release()
            self.part(release).create(layout, folder)
            release.publish(release.through_load)
            release.define(self, self.part(release))

    def layout(self) -> Layout:
        return self.part().layout()

    def set_comment(self, column: str, comment: str) -> None:
        release = self.release()
        self.part(release).set_comment(column, comment)
        release.define(self, self.part(release))

    def read(self) -> DataFrame:
        return self.part().read()

    def snapshot(self, after: int = NO_LOAD) -> Snapshot:
        """Return an isolated snapshot of all rows, or those added or corrected ``after`` a load."""
        return self.part().snapshot(after)

    def corrected_since(self, load_id: int) -> bool:
        return self.release().through_load > load_id

    def added_rows(self) -> DataFrame:
        """Return the rows inserted by committed loads, with their original values and lineage."""
        self.journal.create(self.layout() + LINEAGE_LAYOUT)
        return self.committed(self.journal).drop("load_id")

    def committed(self, audit_table: LoadTable) -> DataFrame:
        """Read the journal or deliveries table, excluding uncommitted loads."""
        return audit_table.read_loads().filter(
            ~col("load_id").isin(self._unfinished(self.part()))
        )

    def adopt(self, location: str) -> None:
        """Initialize an empty table from existing Parquet data that conforms to its layout.

        The data can be a file or any directory tree. It is read in place and must not change.
        """
        current, layout = self.release(), self.layout()
        if self.part(current).loads():
            raise LayoutError(f"{self.sql_name} already has rows")
        adopted_path = resolve_hadoop_path(self.spark, location)[1].toString()
        next_release = replace(current.successor(), adopted=adopted_path)
        key = next((field.name for field in layout if field.comment), layout.names[0])
        table = self.part(next_release)
        run_concurrently(
            self.spark,
            lambda: table.add_adopted(layout, key),
            lambda: next_release.define(self, table),
        )
        next_release.publish(NO_LOAD)

    def append(self, df: DataFrame) -> None:
        """Append rows without audit records. They must conform to the layout and have new keys."""
        table, layout = self.part(), self.layout()
        if df.dtypes != [(field.name, field.value_type) for field in layout]:
            raise LayoutError(f"{self.sql_name} has the columns {layout.schema}")
        self.withdraw_unfinished(table)
        table.add(table.write_load(df, layout.key(), table.next_load_id()))

    def prepare(
        self,
        df: DataFrame,
        layout: Layout,
        key: str,
        keys_from: DataFrame | None = None,
        assume_unique: bool = False,
    ) -> PendingLoad:
        """Write the first row per new key. ``df`` must conform to the layout and include lineage.

        ``keys_from`` can supply a superset of its keys from a source that is cheaper to scan. Set
        ``assume_unique`` to skip deduplication within ``df`` when its keys are known to be unique.
        """
        table = self.part()
        lineage_columns = [name for name in LINEAGE_LAYOUT.names if name in df.columns]
        existing_rows = table.near(df if keys_from is None else keys_from, key)
        new_rows = filter_new_rows(
            df, existing_rows, key, () if assume_unique else lineage_columns
        )
        load = table.write_load(new_rows, key, table.next_load_id())
        written_rows = self.spark.read.schema(new_rows.schema).parquet(load.folder)
        return PendingLoad(layout, load, written_rows)

    def commit(self, pending: PendingLoad, deliveries: DataFrame | None = None) -> int:
        """Commit a load and return its ID. An empty load records only its deliveries.

        The backing table is updated last, which is the commit point.
        """
        table = self.part()
        self._record(table, pending)
        if deliveries is not None:
            self.deliveries.create(Layout.from_schema(deliveries.schema))
            is_empty_load = not pending.load.summary.load_rows
            self.deliveries.append(
                deliveries, pending.load.load_id, skip_empty=is_empty_load
            )
        table.add(pending.load)
        return pending.load.load_id

    def correct(
        self, updates: DataFrame, key: str, inserts: PendingLoad | None = None
    ) -> None:
        """Atomically publish ``updates``, which must include load metadata, and any ``inserts``."""
        current = self.release()
        table = self.part(current)
        load_id = max(table.next_load_id(), inserts.load.load_id + 1 if inserts else 0)
        new_versions = updates.drop(LOADED_IN).withColumnRenamed(
            STORED_IN, _REPLACES_COLUMN
        )
        correction_load = table.write_load(new_versions, key, load_id)
        if not correction_load.summary.load_rows:
            if inserts:
                self.commit(inserts)
            return

        next_release = current.successor(table)
        corrected = self.part(next_release)
        written_rows = self.spark.read.schema(new_versions.schema).parquet(
            correction_load.folder
        )
        corrected.mark_replaced(
            written_rows.withColumnRenamed(_REPLACES_COLUMN, STORED_IN), key
        )
        corrected.add(correction_load)
        self._record(table, inserts)
        if inserts:
            corrected.add(inserts.load)
        next_release.define(self, corrected)
        next_release.publish(load_id)

    def withdraw_unfinished(self, table: KeyedTable) -> None:
        """Roll back audit records of aborted loads before a later load makes them look committed."""
        if uncommitted_ids := self._unfinished(table):
            for audit_table in filter(Table.exists, (self.deliveries, self.journal)):
                audit_table.detach(uncommitted_ids)

    def _record(self, table: KeyedTable, pending: PendingLoad | None) -> None:
        self.withdraw_unfinished(table)
        if pending:
            self.journal.create(pending.layout + LINEAGE_LAYOUT)
            if pending.load.summary.load_rows:
                self.journal.attach(pending.load.folder, pending.load.load_id)

    def _unfinished(self, table: KeyedTable) -> list[int]:
        if not self.journal.exists():
            return []
        last_load = table.last_load()
        return [load_id for load_id in self.journal.load_ids() if load_id > last_load]

    def _beside(self, suffix: str) -> LoadTable:
        return LoadTable(
            self.spark, self.database, f"{self.name}_{suffix}", self.database_folder
        )


def get_staging_table(warehouse: Warehouse, name: str = "orders") -> StagingTable:
    return warehouse.table(StagingTable, warehouse.staging, name)


def create_staging_tables(
    warehouse: Warehouse,
    names: Collection[str] = tuple(STAGING_LAYOUTS),
    key_tag: str = KEY_TAG,
) -> list[StagingTable]:
    """Create any missing staging tables and tag every key column, preserving existing rows."""
    tables = [get_staging_table(warehouse, name) for name in names]
    for table in tables:
        if table.exists():
            table.set_comment(STAGING_KEYS[table.name], key_tag)
        else:
            table.create(
                STAGING_LAYOUTS[table.name].tagged(STAGING_KEYS[table.name], key_tag)
            )
    return tables


def describe_tables(tables: Sequence[Table]) -> DataFrame:
    """Return one row per column, with its constraints and its table's row count."""
    column_metadata = pa.Table.from_pylist(
        [
            {
                "table_name": table.name,
                "column_name": field.name,
                "column_no": ordinal,
                "key_comment": field.comment,
                "required": field.required,
                "max_length": field.width,
            }
            for table in tables
            for ordinal, field in enumerate(table.layout(), 1)
        ]
    )
    metadata_df = tables[0].spark.createDataFrame(
        column_metadata,
        "table_name string, column_name string, column_no int, key_comment string, "
        "required boolean, max_length int",
    )
    return metadata_df.join(
        row_counts({table.name: table.read() for table in tables}), "table_name"
    )
