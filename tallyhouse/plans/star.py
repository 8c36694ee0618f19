"""The persisted star schema: full rebuilds (job 1002) and incremental updates."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.dimensions import (
    CALENDAR,
    DIMENSIONS,
    FACT,
    FACT_REJECTS,
    MEASURES_IN_RANGE,
    Dimension,
    StarTables,
    calendar,
    build_fact_rows,
    find_rejected_lines,
)
from tallyhouse.operators.joins import (
    broadcast_if_fits,
    prefilter_join_sides,
    prefilter_by_keys,
)
from tallyhouse.operators.keyed import filter_new_rows
from tallyhouse.operators.numbering import (
    FIRST_SURROGATE_KEY,
    SplitCounts,
    steady_splits,
)
from tallyhouse.plans.audit import Job, Run, logged_run
from tallyhouse.plans.staging import get_staging_table
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.keyed_tables import STORED_IN, KeyedTable, Snapshot
from tallyhouse.sources.releases import Release
from tallyhouse.sources.tables import LoadTable, RefreshTable, Table
from tallyhouse.warehouse import Warehouse

# The job ID, job name and step names recorded in the audit log.
STAR_JOB = Job(
    1002,
    "1002_ETL_sales_fact",
    (
        "create_customer_dim",
        "create_shipping_dim",
        "create_calendar_dim",
        "create_geo_dim",
        "create_product_dim",
        "create_sales_fact",
    ),
)

CALENDAR_TABLE = "calendar_dim"
FACT_TABLE = "sales_fact"
REJECTS_TABLE = "sales_fact_rejects"

_CORE_LAYOUTS = {
    CALENDAR_TABLE: CALENDAR,
    **{dim.table_name: dim.layout for dim in DIMENSIONS},
}
_MART_LAYOUTS = {FACT_TABLE: FACT, REJECTS_TABLE: FACT_REJECTS}
_LAYOUTS = _CORE_LAYOUTS | _MART_LAYOUTS


@dataclass(frozen=True)
class Star:
    """One release of the dimension, fact and rejects tables. Requires a single writer."""

    warehouse: Warehouse
    release: Release

    @classmethod
    def begin(cls, warehouse: Warehouse) -> Star:
        """Start an empty release that is hidden from readers until it is published."""
        return cls(warehouse, Release.begin(get_star_pointer(warehouse)))

    @classmethod
    def current(cls, warehouse: Warehouse) -> Star:
        """Return the published release, or an empty one if none has been published."""
        return cls(warehouse, Release.current(get_star_pointer(warehouse)))

    def successor(self) -> Star:
        """Start an unpublished release that inherits all rows from this one."""
        return Star(self.warehouse, self.release.successor(*map(self.table, _LAYOUTS)))

    def table(self, name: str) -> LoadTable:
        """Return this release's part of the named table, creating it if needed."""
        table_cls = KeyedTable if name in _MART_LAYOUTS else LoadTable
        table = self.release.part(_get_view(self.warehouse, name), table_cls)
        table.create(_LAYOUTS[name])
        return table

    def read(self) -> StarTables:
        fact_df, calendar_df, rejects_df = (
            self.table(name).read()
            for name in (FACT_TABLE, CALENDAR_TABLE, REJECTS_TABLE)
        )
        return StarTables(fact_df, self._members(), calendar_df, rejects_df)

    def add_lines(self, staged: Snapshot, run: Run, upsert: bool = False) -> None:
        """Insert new staged lines and publish the release. Existing surrogate keys never change.

        Dimension members are written before the fact rows that reference them, and each table
        inserts only missing rows, so an interrupted call is safe to retry. With ``upsert``, which
        is intended for a ``successor`` release, the lines also replace their existing versions.
        """
        spark = self.warehouse.spark
        fact = self.table(FACT_TABLE)
        used_key_count = sum(load.summary.load_rows for load in fact.loads())
        with scratch_scope(spark), steady_splits(staged.rows.sparkSession):
            lines_df = new_df = (
                staged.rows if staged.is_scan else materialize(staged.rows)
            )
            if used_key_count:
                new_df = materialize(
                    filter_new_rows(lines_df, fact.near(lines_df, "row_id"), "row_id")
                )
            matched_df = self._withdraw(lines_df) if upsert else None
            staged = staged._replace(rows=lines_df if upsert else new_df)
            splits, _, _, *member_counts = run_concurrently(
                spark,
                partial(SplitCounts.measure, new_df, MEASURES_IN_RANGE),
                partial(self._add_rejects, staged),
                partial(self._add_calendar, run),
                *(partial(self._add_members, dim, staged, run) for dim in DIMENSIONS),
            )
            with run.step(f"create_{FACT_TABLE}"):
                keyed_df = splits.number(
                    new_df, "sales_id", FIRST_SURROGATE_KEY + used_key_count
                )
                if upsert:
                    keyed_df = keyed_df.unionByName(
                        matched_df.filter(MEASURES_IN_RANGE)
                    )
                fact_df = build_fact_rows(
                    keyed_df, self._members(), dict(zip(DIMENSIONS, member_counts))
                )
                fact.add(
                    fact.write_load(fact_df, "row_id", _resolve_load_id(fact, staged))
                )
        self._publish(staged.last_load, upsert)
        run.rows_count = fact.row_count()

    def added_after(self, staging_load_id: int) -> DataFrame:
        """Return the fact rows from loads after ``staging_load_id``. The flags ``new_customer``,
        ``new_geo``, etc. mark which of a row's dimension members were also added by those loads.
        """

        def is_new_member(dimension: Dimension) -> Column:
            added_df = self.table(dimension.table_name).read_loads(staging_load_id + 1)
            first_new_key = added_df.agg(F.min(dimension.key)).scalar()
            return coalesce(col(dimension.key) >= first_new_key, lit(False))

        fact_df = self.table(FACT_TABLE).snapshot(after=staging_load_id).rows
        return fact_df.withColumns(
            {f"new_{dim.name}": is_new_member(dim) for dim in DIMENSIONS}
        )

    def fact_with_old_keys(self, baseline: Snapshot) -> DataFrame:
        """Return the fact rows, each with its key in ``baseline`` as ``old_sales_id``.

        ``baseline`` must be a snapshot that the fact table was updated from. Loads up to that
        snapshot share its rows, so only later loads need to be joined to it.
        """
        fact = self.table(FACT_TABLE)
        old_key_expr = "sales_id AS old_sales_id"
        shared_loads = [
            load for load in fact.loads() if load.load_id <= baseline.last_load
        ]
        unchanged_df = fact.stamped_rows(shared_loads).selectExpr(
            *FACT.names, old_key_expr
        )
        changed_df = fact.snapshot(after=baseline.last_load).rows
        old_keys_df = prefilter_by_keys(
            baseline.rows.selectExpr("row_id", old_key_expr), changed_df, ["row_id"]
        )
        return unchanged_df.unionByName(
            changed_df.join(broadcast_if_fits(old_keys_df), "row_id", "left")
        )

    def _withdraw(self, lines_df: DataFrame) -> DataFrame:
        """Mark existing versions as replaced; return lines that had a fact row, with its ``sales_id``."""
        fact = self.table(FACT_TABLE)
        rejects = self.table(REJECTS_TABLE)
        rejects.mark_replaced(
            rejects.near(lines_df, "row_id").join(lines_df, "row_id", "semi"), "row_id"
        )
        existing_df = fact.near(lines_df, "row_id").select(
            "row_id", "sales_id", STORED_IN
        )
        existing_df, incoming_df = prefilter_join_sides(
            existing_df, lines_df, ["row_id"]
        )
        matched_df = materialize(incoming_df.join(existing_df, "row_id"))
        fact.mark_replaced(matched_df, "row_id")
        return matched_df.drop(STORED_IN)

    def _add_members(
        self, dimension: Dimension, staged: Snapshot, run: Run
    ) -> DataFrame:
        """Insert new dimension members and return the staged line count per member, new or existing."""
        with run.step(f"create_{dimension.table_name}"):
            table = self.table(dimension.table_name)
            counts_df = dimension.counted_members(staged.rows)
            if is_incremental := bool(table.load_ids()):
                counts_df = materialize(counts_df)
                new_members_df = dimension.new_members(counts_df, table.read())
                keyed_df = dimension.with_keys(
                    new_members_df, _next_surrogate_key(table, dimension.key)
                )
            else:
                counts_df = keyed_df = dimension.with_keys(counts_df)
            table.append(
                keyed_df.select(*dimension.layout.names),
                _resolve_load_id(table, staged),
                is_incremental,
            )
        return counts_df

    def _add_calendar(self, run: Run) -> None:
        with run.step(f"create_{CALENDAR_TABLE}"):
            table = self.table(CALENDAR_TABLE)
            if not table.load_ids():
                table.append(calendar(self.warehouse.spark))

    def _add_rejects(self, staged: Snapshot) -> None:
        table = self.table(REJECTS_TABLE)
        rejects_df = find_rejected_lines(staged.rows).hint("rebalance")
        if table.load_ids():
            rejects_df = filter_new_rows(rejects_df, table.read(), "row_id")
        table.add(
            table.write_load(rejects_df, "row_id", _resolve_load_id(table, staged))
        )

    def _members(self) -> dict[Dimension, DataFrame]:
        return {dim: self.table(dim.table_name).read() for dim in DIMENSIONS}

    def _publish(self, through_load: int, upsert: bool) -> None:
        views = get_star_views(self.warehouse)
        missing_views = [view for view in views if not view.exists()]
        # Views must account for replaced rows before a release containing any is published.
        for view in views:
            if upsert and view.name in _MART_LAYOUTS and view not in missing_views:
                self.release.define(view, self.table(view.name))
        self.release.publish(through_load)
        for view in missing_views:
            self.release.define(view, self.table(view.name))


def run_star_job(warehouse: Warehouse, table_name: str = "orders") -> Star:
    """Rebuild the star schema from staging and log the run.

    Readers see the previous release until the rebuild is complete.
    """
    with logged_run(warehouse, STAR_JOB) as run:
        star = Star.begin(warehouse)
        star.add_lines(get_staging_table(warehouse, table_name).snapshot(), run)
    return star


def update_star(warehouse: Warehouse, table_name: str = "orders") -> DataFrame:
    """Incrementally update the published star schema from staging and log the run.

    Preserves existing keys and returns the fact rows written. If staged lines were corrected,
    fact rows may be updated or deleted, and the update is then published atomically.
    """
    with logged_run(warehouse, STAR_JOB) as run:
        star, staging = Star.current(warehouse), get_staging_table(
            warehouse, table_name
        )
        high_water_mark = star.release.through_load
        staged = staging.snapshot(after=high_water_mark)
        if has_corrections := staging.corrected_since(high_water_mark):
            star = star.successor()
        star.add_lines(staged, run, has_corrections)
    return star.added_after(high_water_mark)


def refresh_dimension(
    table: RefreshTable, dimension: Dimension, lines_df: DataFrame
) -> None:
    """Rebuild one dimension as a standalone table, outside any star schema release."""
    with scratch_scope(table.spark):
        table.replace(dimension.build(lines_df), dimension.layout)


def get_star_pointer(warehouse: Warehouse) -> Table:
    return warehouse.table(Table, warehouse.mart, "star_release")


def get_star_views(warehouse: Warehouse) -> list[Table]:
    return [_get_view(warehouse, name) for name in _LAYOUTS]


def _get_view(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(
        Table, warehouse.core if name in _CORE_LAYOUTS else warehouse.mart, name
    )


def _resolve_load_id(table: LoadTable, staged: Snapshot) -> int:
    """Return the snapshot's last staging load ID, or the table's next load ID if that is higher."""
    return max(staged.last_load, table.last_load() + 1)


def _next_surrogate_key(table: LoadTable, key_column: str) -> int:
    """Return the next surrogate key.

    Keys increase across loads, so only the latest non-empty load needs to be read.
    """
    for load_id in reversed(table.load_ids()):
        (max_key,) = table.read(load_id).agg(F.max(key_column)).first()
        if max_key is not None:
            return max_key + 1
    return FIRST_SURROGATE_KEY
