"""Tables with a unique key that support row-level updates without rewriting existing files.

Each load's row count and key range are stored as partition values. They are therefore published
with the load, and a batch is compared only against loads with an overlapping key range.

An update is written as a new load plus tombstones for the rows it replaces. Both belong to a new
release (see ``releases``) and take effect when that release is published.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallyhouse.functions.sql_text import identifier
from tallyhouse.layout import Layout
from tallyhouse.operators.joins import broadcast_if_fits
from tallyhouse.sources.tables import FIRST_LOAD, NO_LOAD, LoadTable

# The load that ingested a row and the load that now stores it. They differ after compaction.
LOADED_IN, STORED_IN = "_loaded_in", "_stored_in"

_LOAD_METADATA_LAYOUT = Layout.of({LOADED_IN: "bigint", STORED_IN: "bigint"})
_FULL_KEY_RANGE = (-(2**63), 2**63 - 1)


class KeyStats(NamedTuple):
    """Row count and min/max key statistics. Non-integer keys use the full key range."""

    load_rows: int
    lowest_key: int
    highest_key: int
    key_column: str

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyStats:
        if not isinstance(df.schema[key].dataType, IntegralType):
            return cls(df.count(), *_FULL_KEY_RANGE, key)
        bounds = (
            f"coalesce(min({identifier(key)}), 0)",
            f"coalesce(max({identifier(key)}), -1)",
        )
        return cls(*df.selectExpr("count(*)", *bounds).first(), key)

    def may_share_keys(self, other: KeyStats) -> bool:
        overlap = max(self.lowest_key, other.lowest_key) <= min(
            self.highest_key, other.highest_key
        )
        return overlap or self.key_column != other.key_column


class Load(NamedTuple):
    load_id: int
    folder: str
    summary: KeyStats


class Snapshot(NamedTuple):
    """A table's point-in-time rows and latest load ID. ``is_scan`` marks a plain file scan."""

    rows: DataFrame
    last_load: int
    is_scan: bool = False


@dataclass(frozen=True)
class KeyedTable(LoadTable):
    """One release of a keyed table. Its first load may reference Parquet data at ``adopted``.

    Reads are pinned to explicit folders, so later loads, updates and compactions do not change
    the result.
    """

    adopted: str | None = None

    @property
    def partition_types(self) -> dict[str, str]:
        stats_types = dict.fromkeys(KeyStats._fields, "bigint") | {
            "key_column": "string"
        }
        return super().partition_types | stats_types

    @property
    def replaced(self) -> LoadTable:
        """The tombstone table, holding the key and ``STORED_IN`` of every superseded row."""
        name = f"{self.name}_replaced"
        return LoadTable(
            self.spark, self.database, name, self.database_folder, self.release_id
        )

    def create(self, layout: Layout, folder: str | None = None) -> None:
        super().create(layout + _LOAD_METADATA_LAYOUT, folder)

    def layout(self) -> Layout:
        return super().layout().without(*_LOAD_METADATA_LAYOUT.names)

    def loads(self) -> list[Load]:
        return sorted(
            Load(int(load_id), folder, KeyStats(*map(int, stats), key))
            for (_, load_id, *stats, key), folder in self.partitions().items()
        )

    def row_count(self) -> int:
        tombstones_df = self.replaced_rows()
        stored_count = sum(load.summary.load_rows for load in self.loads())
        return (
            stored_count
            if tombstones_df is None
            else stored_count - tombstones_df.count()
        )

    def read(self) -> DataFrame:
        return self.snapshot().rows

    def snapshot(self, after: int = NO_LOAD) -> Snapshot:
        """Return a snapshot of all rows, or only those inserted or updated ``after`` a load."""
        loads = self.loads()
        df = self.stamped_rows([load for load in loads if load.load_id > after])
        if after != NO_LOAD:
            df = df.filter(f"{LOADED_IN} > {after}")
        last_load = loads[-1].load_id if loads else NO_LOAD
        return Snapshot(
            df.drop(*_LOAD_METADATA_LAYOUT.names),
            last_load,
            self.replaced_rows() is None,
        )

    def near(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Read candidate matches for ``batch_df`` with load metadata, pruning loads by key range."""
        loads = self.loads()
        if not loads or not isinstance(batch_df.schema[key].dataType, IntegralType):
            return self.stamped_rows(loads)
        stats = KeyStats.of(batch_df, key)
        df = self.stamped_rows(
            [load for load in loads if stats.may_share_keys(load.summary)]
        )
        return df.filter(
            df[identifier(key)].between(stats.lowest_key, stats.highest_key)
        )

    def stamped_rows(self, loads: Sequence[Load]) -> DataFrame:
        """Read the live rows of the given loads, including ``LOADED_IN`` and ``STORED_IN``."""
        empty_df = self.spark.table(self.sql_name).drop(*self.partition_types).limit(0)
        folders = [
            load.folder
            for load in loads
            if load.load_id != FIRST_LOAD or not self.adopted
        ]
        # recursiveFileLookup disables partition discovery from folder names.
        reader = self.spark.read.schema(empty_df.schema).option(
            "recursiveFileLookup", "true"
        )
        dfs = [reader.parquet(*folders)] if folders else []
        if len(folders) < len(loads):
            adopted_reader = self.spark.read.schema(
                empty_df.drop(*_LOAD_METADATA_LAYOUT.names).schema
            )
            dfs.append(
                _with_load_metadata(adopted_reader.parquet(self.adopted), FIRST_LOAD)
            )
        df = reduce(DataFrame.unionByName, dfs, empty_df)
        tombstones_df = self.replaced_rows()
        if tombstones_df is None:
            return df
        live_df = df.join(
            broadcast_if_fits(tombstones_df), tombstones_df.columns, "anti"
        )
        return live_df.select(*map(identifier, df.columns))

    def replaced_rows(self) -> DataFrame | None:
        if not self.replaced.exists() or not (
            folders := self.replaced.partitions().values()
        ):
            return None
        reader = self.spark.read.schema(self.replaced.read().schema)
        return reader.parquet(*folders, recursiveFileLookup=True)

    def write_load(self, df: DataFrame, key: str, load_id: int) -> Load:
        """Write a load that stays invisible to readers until it is passed to ``add``."""
        folder = self.write(_with_load_metadata(df, load_id))
        written_df = self.spark.read.schema(df.schema).parquet(folder)
        return Load(load_id, folder, KeyStats.of(written_df, key))

    def add(self, load: Load) -> None:
        """Add a written load to this release, unless it is empty."""
        if load.summary.load_rows:
            self.attach(load.folder, load.load_id, *load.summary)

    def add_adopted(self, layout: Layout, key: str) -> None:
        """Register the adopted data as the first load. Its partition folder stays empty."""
        df = self.spark.read.schema(layout.schema).parquet(self.adopted)
        self.add(Load(FIRST_LOAD, self._new_folder(), KeyStats.of(df, key)))

    def mark_replaced(self, superseded_df: DataFrame, key: str) -> None:
        """Write tombstones for stored rows in this release, leaving their data files unchanged."""
        tombstones_df = superseded_df.select(identifier(key), STORED_IN)
        self.replaced.create(Layout.from_schema(tombstones_df.schema))
        self.replaced.append(tombstones_df.hint("rebalance"), skip_empty=True)

    def share_with(self, release_id: str) -> None:
        super().share_with(release_id)
        if self.replaced.exists():
            self.replaced.share_with(release_id)

    def select_sql(self, pointer: str) -> str:
        types = dict(self.spark.table(self.sql_name).drop(*self.partition_types).dtypes)
        names = [name for name in types if name not in _LOAD_METADATA_LAYOUT.names]
        columns = ", ".join(map(identifier, names))
        query = f"SELECT {columns}, {STORED_IN} FROM ({super().select_sql(pointer)})"
        if self.adopted:
            adopted_columns = self.spark.read.parquet(self.adopted).columns
            cast_exprs = (
                f"CAST({identifier(name) if name in adopted_columns else 'NULL'} AS {types[name]})"
                for name in names
            )
            query += f""" UNION ALL SELECT {", ".join(cast_exprs)}, {FIRST_LOAD}L
                FROM parquet.{identifier(self.adopted)}
                WHERE (SELECT adopted FROM {pointer}) != ''"""
        if not self.replaced.exists():
            return f"SELECT {columns} FROM ({query})"
        join_keys = ", ".join(map(identifier, self.replaced.read().columns))
        return f"""SELECT {columns} FROM ({query})
            ANTI JOIN ({self.replaced.select_sql(pointer)}) USING ({join_keys})"""


def _with_load_metadata(df: DataFrame, load_id: int) -> DataFrame:
    """Add load metadata columns, preserving ``LOADED_IN`` for rows that are only being moved."""
    metadata_columns = (
        [STORED_IN] if LOADED_IN in df.columns else _LOAD_METADATA_LAYOUT.names
    )
    return df.drop(STORED_IN).selectExpr(
        "*", *(f"{load_id}L AS {name}" for name in metadata_columns)
    )
