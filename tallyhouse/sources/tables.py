"""Catalog tables that use a write-then-publish commit protocol.

Every write goes to a new folder, and a single catalog statement then points the table, or one of
its partitions, at that folder. Failed writes therefore have no effect, readers never see partial
writes, and no atomic rename is required. Data files are immutable.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql_text import identifier, literal
from tallyhouse.jvm import resolve_hadoop_path, list_partition_locations
from tallyhouse.layout import Field, Layout, LayoutError

# Spark does not persist NOT NULL on file-based tables, so a table property lists required columns.
_REQUIRED_PROPERTY = "tallyhouse.required"

NO_LOAD, FIRST_LOAD = -1, 0

# Table folders created by this process. These are the only folders it may delete.
_created_folders: set[str] = set()


@dataclass(frozen=True)
class Table:
    """An external table ``database.name`` that stores its files under ``database_folder``."""

    spark: SparkSession
    database: str
    name: str
    database_folder: str

    file_format: ClassVar[str] = "parquet"
    options: ClassVar[dict[str, str]] = {}

    @property
    def sql_name(self) -> str:
        return f"{identifier(self.database)}.{identifier(self.name)}"

    @property
    def partition_types(self) -> dict[str, str]:
        return {}

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def create_database(self) -> None:
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)} "
                f"LOCATION {literal(self.database_folder)}"
            )

    def create(self, layout: Layout, folder: str | None = None) -> None:
        """Create the table and its database if they do not exist."""
        if self.exists():
            return
        self.create_database()
        columns = ", ".join(
            f"{identifier(field.name)} {field.sql_type}"
            + (f" COMMENT {literal(field.comment)}" if field.comment else "")
            for field in layout + Layout.of(self.partition_types)
        )
        options = {**self.options, "path": folder or self._new_folder()}
        required_columns = ",".join(field.name for field in layout if field.required)
        partition_columns = ", ".join(self.partition_types)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({columns}) USING {self.file_format} "
            f"OPTIONS ({', '.join(f'{name} {literal(v)}' for name, v in options.items())}) "
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + f"TBLPROPERTIES ({literal(_REQUIRED_PROPERTY)} = {literal(required_columns)})"
        )

    def layout(self) -> Layout:
        """Read the table's layout from the catalog, excluding partition columns."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name}").collect()
        )
        required_columns = properties.get(_REQUIRED_PROPERTY, "").split(",")
        return Layout(
            tuple(
                Field(name, sql_type, name in required_columns, comment)
                for name, sql_type, comment in self.spark.sql(
                    f"DESCRIBE {self.sql_name}"
                ).collect()
                if not name.startswith("# ") and name not in self.partition_types
            )
        )

    def define_view(self, query: str) -> None:
        """Create a view over ``query``, or atomically redefine the existing view."""
        self.create_database()
        self.spark.sql(
            f"{'ALTER' if self.exists() else 'CREATE'} VIEW {self.sql_name} AS {query}"
        )

    def set_comment(self, column: str, comment: str) -> None:
        self._alter(f"ALTER COLUMN {identifier(column)} COMMENT {literal(comment)}")

    def read(self) -> DataFrame:
        """Read all published rows, including those published by other sessions."""
        self.spark.catalog.refreshTable(self.sql_name)
        return self.spark.table(self.sql_name)

    def write(self, df: DataFrame) -> str:
        """Write ``df`` to a new, unpublished folder and return its path."""
        folder = self._new_folder()
        df.write.format(self.file_format).options(**self.options).save(folder)
        return folder

    def _require_columns(self, layout: Layout) -> None:
        """Validate ``layout`` against the table schema, which Spark does not do on publish."""
        table_types = dict(self.spark.table(self.sql_name).dtypes)
        if (
            table_types
            != {field.name: field.value_type for field in layout} | self.partition_types
        ):
            raise LayoutError(
                f"{self.sql_name} does not have the columns {layout.schema}"
            )

    def _new_folder(self) -> str:
        folder = f"{self.database_folder}/{self.name}/{uuid.uuid4().hex}"
        _created_folders.add(folder)
        return folder

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {clause}")


class RefreshTable(Table):
    """A table that is fully overwritten on each refresh."""

    def replace(self, df: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the table with ``df``, creating it with ``layout`` if it does not exist."""
        layout = layout or Layout.from_schema(df.schema)
        if not self.exists():
            self.create(
                layout, self.write(df.selectExpr(*map(identifier, layout.names)))
            )
            return
        self._require_columns(layout)
        aligned_df = df.selectExpr(*map(identifier, self.read().columns))
        self._alter(f"SET LOCATION {literal(self.write(aligned_df))}")

    def recreate(self, df: DataFrame) -> None:
        """Like ``replace``, but allow schema changes, during which the table is briefly dropped."""
        if not self.exists() or self.read().dtypes == df.dtypes:
            self.replace(df)
            return
        # Dropping a non-external table would delete its files.
        if self.spark.catalog.getTable(self.sql_name).tableType != "EXTERNAL":
            raise LayoutError(
                f"{self.sql_name} has other columns, and is not the warehouse's own"
            )
        folder = self.write(df)
        self.spark.sql(f"DROP TABLE {self.sql_name}")
        self.create(Layout.from_schema(df.schema), folder)


@dataclass(frozen=True)
class LoadTable(Table):
    """A table that appends each load as its own partition, under an increasing ``load_id``.

    If ``release_id`` is set, the table stores multiple releases and this object is scoped to one.
    """

    release_id: str | None = None

    @property
    def partition_types(self) -> dict[str, str]:
        release_types = {"release_id": "string"} if self.release_id else {}
        return {**release_types, "load_id": "bigint"}

    def partitions(self) -> dict[tuple[str, ...], str]:
        """Return each load's folder, keyed by its partition values."""
        return {
            tuple(spec[name] for name in self.partition_types): folder
            for spec, folder in list_partition_locations(self.spark, self.sql_name)
            if spec.get("release_id") == self.release_id
        }

    def load_ids(self) -> list[int]:
        """Return the published load IDs, oldest first."""
        load_id_index = list(self.partition_types).index("load_id")
        return sorted(int(values[load_id_index]) for values in self.partitions())

    def last_load(self) -> int:
        return max(self.load_ids(), default=NO_LOAD)

    def next_load_id(self) -> int:
        """Generate an ID from the time in microseconds, so aborted loads' IDs are not reused."""
        return max(self.last_load() + 1, time.time_ns() // 1000)

    def read_loads(
        self, min_load_id: int = FIRST_LOAD, max_load_id: int = 2**63 - 1
    ) -> DataFrame:
        """Read the loads in the inclusive ID range, keeping the ``load_id`` column."""
        df = super().read().filter(f"load_id BETWEEN {min_load_id} AND {max_load_id}")
        if self.release_id:
            return df.filter(f"release_id = {literal(self.release_id)}").drop(
                "release_id"
            )
        return df

    def read(self, load_id: int | None = None) -> DataFrame:
        """Read all rows, or only those of the given load."""
        df = self.read_loads() if load_id is None else self.read_loads(load_id, load_id)
        return df.drop("load_id")

    def attach(
        self, folder: str, load_id: int, *extra_partition_values: object
    ) -> None:
        """Publish a written folder as a load. Fails if the partition already exists."""
        release_values = [self.release_id] if self.release_id else []
        self._add_partitions(
            {(*release_values, load_id, *extra_partition_values): folder}
        )

    def append(
        self, df: DataFrame, load_id: int | None = None, skip_empty: bool = False
    ) -> int:
        """Write and publish ``df`` as a single load, and return the load ID."""
        self._require_columns(Layout.from_schema(df.schema))
        folder = self.write(df)
        load_id = self.next_load_id() if load_id is None else load_id
        if not (
            skip_empty and self.spark.read.schema(df.schema).parquet(folder).isEmpty()
        ):
            self.attach(folder, load_id)
        return load_id

    def repoint(self, load_id: int, folder: str) -> None:
        """Set an existing load's partition location to ``folder``."""
        self._alter(
            f"{_partition_spec_sql({'load_id': load_id})} SET LOCATION {literal(folder)}"
        )

    def detach(self, load_ids: Collection[int]) -> None:
        """Drop the loads' partitions from the catalog without deleting their files."""
        self._drop_partitions([{"load_id": load_id} for load_id in load_ids])

    def share_with(self, release_id: str) -> None:
        """Register all of this release's loads under another release, without copying files."""
        loads = self.partitions().items()
        self._add_partitions(
            {(release_id, *values[1:]): folder for values, folder in loads}
        )

    def keep_releases(self, release_ids: Collection[str]) -> set[str]:
        """Drop all other releases' partitions, and return every release ID present beforehand."""
        specs = [
            spec for spec, _ in list_partition_locations(self.spark, self.sql_name)
        ]
        self._drop_partitions(
            [spec for spec in specs if spec["release_id"] not in release_ids]
        )
        return {spec["release_id"] for spec in specs}

    def select_sql(self, pointer: str) -> str:
        """Build a query for the rows of the release referenced by the ``pointer`` view."""
        return f"""SELECT * EXCEPT ({", ".join(self.partition_types)}) FROM {self.sql_name}
            WHERE release_id = (SELECT release_id FROM {pointer})"""

    def _add_partitions(self, folders: Mapping[tuple, str]) -> None:
        clauses = [
            f"{_partition_spec_sql(dict(zip(self.partition_types, values)))} LOCATION {literal(folder)}"
            for values, folder in folders.items()
        ]
        if clauses:
            self._alter(f"ADD {' '.join(clauses)}")

    def _drop_partitions(self, partitions: Sequence[Mapping[str, object]]) -> None:
        if partitions:
            self._alter(
                f"DROP IF EXISTS {', '.join(map(_partition_spec_sql, partitions))}"
            )


@dataclass(frozen=True)
class UpsertTable(Table):
    """A merge-on-read table in which new rows replace all existing rows with the same key.

    An upsert only appends its own rows to ``<name>_changes``, and ``<name>`` is a view of the
    latest load per key. The changes are compacted once the load count reaches ``most_loads``.
    """

    key: Sequence[str] = ()
    most_loads: int = 64

    @property
    def changes(self) -> LoadTable:
        return LoadTable(
            self.spark, self.database, f"{self.name}_changes", self.database_folder
        )

    def create(self, layout: Layout, folder: str | None = None) -> None:
        if not self.exists():
            self.changes.create(layout, folder)
            view_sql = self._current_rows(FIRST_LOAD)
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.sql_name} AS {view_sql}")

    def read_loads(self) -> DataFrame:
        """Read the current rows, each with the ``load_id`` that last wrote it."""
        self.spark.catalog.refreshTable(self.changes.sql_name)
        return self.spark.table(self.sql_name)

    def read(self) -> DataFrame:
        return self.read_loads().drop("load_id")

    def upsert(self, df: DataFrame, load_id: int | None = None) -> None:
        """Upsert ``df`` atomically."""
        existing_ids = self.changes.load_ids()
        if len(existing_ids) >= self.most_loads:
            self.replace(self.read(), existing_ids[-1])
        self.changes.append(df, load_id)

    def replace(self, df: DataFrame, load_id: int) -> None:
        """Publish ``df`` under ``load_id``, replacing that load and all earlier ones."""
        existing_ids = self.changes.load_ids()
        if load_id in existing_ids:
            self.changes.repoint(load_id, self.changes.write(df))
        else:
            self.changes.append(df, load_id)
        self.changes.detach(
            [existing_id for existing_id in existing_ids if existing_id < load_id]
        )
        self.spark.sql(f"ALTER VIEW {self.sql_name} AS {self._current_rows(load_id)}")

    def _current_rows(self, base_load_id: int) -> str:
        """Build a query for the latest rows per key.

        The base load holds most rows and overrides none, so only the join's left side reads it.
        """
        join_keys = [identifier(name) for name in self.key]
        join_condition = " AND ".join(
            f"stored.{name} <=> later.{name}" for name in join_keys
        )
        return f"""SELECT stored.* FROM {self.changes.sql_name} stored
            LEFT ANTI JOIN (
                SELECT {", ".join(join_keys)}, max(load_id) AS load_id FROM {self.changes.sql_name}
                WHERE load_id > {base_load_id} GROUP BY ALL
            ) later ON {join_condition} AND stored.load_id < later.load_id"""


def delete_unused_owned_folders(
    spark: SparkSession, unused_folders: Collection[str]
) -> list[str]:
    """Delete the ``unused_folders`` that this process created, and return the deleted paths."""
    to_delete = sorted(
        folder for folder in _created_folders.copy() if folder in unused_folders
    )
    for folder in to_delete:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        _created_folders.discard(folder)
    return to_delete


def _partition_spec_sql(spec: Mapping[str, object]) -> str:
    return f"PARTITION ({', '.join(f'{name} = {literal(str(v))}' for name, v in spec.items())})"
