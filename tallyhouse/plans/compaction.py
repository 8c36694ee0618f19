"""Compact the small files in a staging table and purge rows superseded by corrections."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.sql_text import identifier
from tallyhouse.layout import KEY_TAG
from tallyhouse.plans.staging import StagingTable
from tallyhouse.sources.keyed_tables import STORED_IN, KeyedTable, Load
from tallyhouse.sources.tables import FIRST_LOAD

TARGET_FILE_BYTES = 128 * 2**20

# Files below this fraction of the target size are considered small.
SMALL_FILE_RATIO = 0.25
# Above this fraction of superseded rows, rewriting a load is cheaper than continuing to scan it.
_SUPERSEDED_ROW_RATIO = 0.25


def compact(
    table: StagingTable, target_bytes: int = TARGET_FILE_BYTES, key_tag: str = KEY_TAG
) -> None:
    """Rewrite loads with small files or many superseded rows into a single load.

    Other files are left in place. The new files are range-partitioned by key so that later batches
    can skip most of them. Readers switch over atomically, and the table's contents are unchanged.
    """
    release = table.release()
    current = table.part(release)
    key = table.layout().key(key_tag)
    loads = current.loads()
    superseded = current.replaced_rows()
    file_stats = (
        list_data_files(current)
        .groupBy("load_id")
        .agg(F.sum("size"), count("*"))
        .collect()
    )
    superseded_counts = (
        {}
        if superseded is None
        else dict(superseded.groupBy(STORED_IN).count().collect())
    )

    load_ids_to_purge = {
        load.load_id
        for load in loads
        if superseded_counts.get(load.load_id, 0)
        > _SUPERSEDED_ROW_RATIO * load.summary.load_rows
    }
    loads_to_compact = {
        load_id: (size_bytes, file_count)
        for load_id, size_bytes, file_count in file_stats
        if load_id in load_ids_to_purge
        or size_bytes < file_count * SMALL_FILE_RATIO * target_bytes
    }
    target_file_count = math.ceil(
        sum(size_bytes for size_bytes, _ in loads_to_compact.values()) / target_bytes
    )
    if not load_ids_to_purge and target_file_count >= sum(
        file_count for _, file_count in loads_to_compact.values()
    ):
        return

    adopted_path = "" if FIRST_LOAD in loads_to_compact else release.adopted
    next_release = replace(release.successor(), adopted=adopted_path)
    compacted = table.part(next_release)
    rows = current.stamped_rows(
        [load for load in loads if load.load_id in loads_to_compact]
    )
    range_partitioned = rows.repartitionByRange(target_file_count, identifier(key))
    compacted_load = compacted.write_load(
        range_partitioned.sortWithinPartitions(identifier(key)),
        key,
        current.next_load_id(),
    )
    for load in [
        *(load for load in loads if load.load_id not in loads_to_compact),
        compacted_load,
    ]:
        compacted.add(load)
    if superseded is not None:
        compacted.mark_replaced(
            superseded.filter(~col(STORED_IN).isin(*loads_to_compact)), key
        )
    table.withdraw_unfinished(current)
    next_release.publish(release.through_load)
    next_release.define(table, compacted)


def list_data_files(table: KeyedTable) -> DataFrame:
    """Return the ``load_id`` and ``size`` of each of the table's data files."""
    loads = table.loads()
    managed_loads = [
        load for load in loads if load.load_id != FIRST_LOAD or not table.adopted
    ]
    files = _read_file_sizes(
        table,
        [load.folder for load in managed_loads],
        _load_id_from_path_sql(managed_loads),
    )
    if len(managed_loads) < len(loads):
        return files.union(_read_file_sizes(table, [table.adopted], f"{FIRST_LOAD}L"))
    return files


def _load_id_from_path_sql(loads: Sequence[Load]) -> str:
    map_entries = ",".join(
        f"{load.folder.rpartition('/')[2]}:{load.load_id}" for load in loads
    )
    return f"bigint(str_to_map('{map_entries}')[split_part(path, '/', -2)])"


def _read_file_sizes(
    table: KeyedTable, paths: Sequence[str], load_id_sql: str
) -> DataFrame:
    files = table.spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return files.selectExpr(f"{load_id_sql} AS load_id", "length AS size")
