"""Clean up superseded and failed builds to limit warehouse storage growth.

Retention is a write operation. Run it between jobs: an in-progress build looks like a failed one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa

from tallyhouse.functions.sql_text import identifier
from tallyhouse.jvm import list_table_locations, glob_paths
from tallyhouse.plans.publishing import get_report_views, get_reports_pointer
from tallyhouse.plans.staging import get_staging_table
from tallyhouse.plans.star import get_star_pointer, get_star_views
from tallyhouse.sources.keyed_tables import KeyedTable
from tallyhouse.sources.releases import Release
from tallyhouse.sources.tables import RefreshTable, Table, delete_unused_owned_folders
from tallyhouse.warehouse import Warehouse

_FOLDER_NAME_GLOB = "[0-9a-f]" * 32


@dataclass(frozen=True)
class RetentionResult:
    """The state of each release by ID (``current``, ``kept``, ``retired`` or ``failed``), the
    deleted folders (``freed``) and the orphaned folders that need external cleanup (``left``).
    """

    states: dict[str, str]
    freed: list[str]
    left: list[str]


def retire_old_releases(warehouse: Warehouse, keep: int = 2) -> RetentionResult:
    """Retain the latest ``keep`` complete releases of the star schema, reports and staging tables.

    All other releases are dropped from the catalog. This leaves orphaned folders, as does
    overwriting a report or extract. Only those written by the current process are deleted. Folders
    found solely by listing storage are recorded in the audit layer's ``unused_folders`` instead.

    Queries started before the last publish still read the previous release, so retain two if any
    may be running.
    """
    if keep < 1:
        raise ValueError("at least the current release must be kept")
    staging_tables = [
        get_staging_table(warehouse, name.removesuffix("_release"))
        for name in _list_table_names(warehouse, warehouse.staging)
        if name.endswith("_release")
    ]
    release_groups = [
        (get_star_pointer(warehouse), get_star_views(warehouse)),
        (get_reports_pointer(warehouse), get_report_views(warehouse)),
        *((table.pointer, [table]) for table in staging_tables),
    ]
    states = {}
    for pointer, views in release_groups:
        states |= _retire_releases(Release.current(pointer), views, keep)

    orphaned = _find_unreferenced_folders(warehouse)
    deleted = delete_unused_owned_folders(warehouse.spark, orphaned)
    remaining = sorted(orphaned - set(deleted))
    remaining_df = warehouse.spark.createDataFrame(
        pa.table({"folder": pa.array(remaining, pa.string())})
    )
    warehouse.table(RefreshTable, warehouse.audit, "unused_folders").replace(
        remaining_df
    )
    return RetentionResult(states, deleted, remaining)


def _retire_releases(
    current: Release, views: Sequence[Table], keep: int
) -> dict[str, str]:
    complete_ids = list(dict.fromkeys([current.release_id, *current.complete]))
    states = dict.fromkeys(complete_ids, "retired") | dict.fromkeys(
        complete_ids[:keep], "kept"
    )
    states[current.release_id] = "current"
    keyed_tables = [current.part(view, KeyedTable) for view in views]
    found_ids = set()
    for table in filter(
        Table.exists,
        [*keyed_tables, *(keyed_table.replaced for keyed_table in keyed_tables)],
    ):
        found_ids |= table.keep_releases(complete_ids[:keep])
    if len(complete_ids) > keep:
        replace(current, complete=complete_ids[:keep]).publish(current.through_load)
    return {release_id: states.get(release_id, "failed") for release_id in found_ids}


def _find_unreferenced_folders(warehouse: Warehouse) -> set[str]:
    spark = warehouse.spark
    data_folders = set()
    referenced_folders = set()
    for layer in (warehouse.staging, warehouse.core, warehouse.mart, warehouse.audit):
        for name in _list_table_names(warehouse, layer):
            table = warehouse.table(Table, layer, name)
            data_folders.update(
                glob_paths(spark, f"{table.database_folder}/{name}", _FOLDER_NAME_GLOB)
            )
            referenced_folders.update(list_table_locations(spark, table.sql_name))
    return data_folders - referenced_folders


def _list_table_names(warehouse: Warehouse, layer: str) -> list[str]:
    if not warehouse.spark.catalog.databaseExists(layer):
        return []
    tables = warehouse.spark.sql(f"SHOW TABLES IN {identifier(layer)}").collect()
    return [table.tableName for table in tables if not table.isTemporary]
