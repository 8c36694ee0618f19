"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.cleaning import normalize_headers
from tallyhouse.plans import backfills, publishing
from tallyhouse.plans.audit import apply_run_reports, job_log, get_job_log_entry
from tallyhouse.plans.compaction import TARGET_FILE_BYTES, compact
from tallyhouse.plans.csv_import import import_csv
from tallyhouse.plans.daily import propagate_corrections, run_daily
from tallyhouse.plans.file_loads import load_sheet, store_delivery_audit
from tallyhouse.plans.orders_job import run_csv_load, run_orders_job
from tallyhouse.plans.retention import retire_old_releases
from tallyhouse.plans.row_loads import load_rows, merge_rows
from tallyhouse.plans.staging import create_staging_tables, get_staging_table
from tallyhouse.plans.star import Star, run_star_job, update_star
from tallyhouse.reports.mart import reconcile_with_staging
from tallyhouse.session import build_session
from tallyhouse.sources.datasets import read_dataset, stream_dataset
from tallyhouse.sources.tables import RefreshTable
from tallyhouse.streaming import loads, summaries
from tallyhouse.streaming.batches import Schedule
from tallyhouse.warehouse import Warehouse

_LAYERS = ("staging", "core", "mart", "audit")
_MAX_DISPLAY_ROWS = 1000

_ARGUMENTS = {
    "folder": {"help": "the folder that holds the input"},
    "exports": {"help": "the folder of exported tables, each as <name>.parquet"},
    "name": {"choices": [*publishing.LINE_REPORTS, *publishing.STAR_REPORTS]},
    "target": {
        "help": "the name of the table to create or replace in the staging layer"
    },
    "statement": {"help": "one Spark SQL statement"},
    "--table": {"default": "orders", "help": "the staging table (default: orders)"},
    "--sheet": {"default": "Orders", "help": "the sheet to read (default: Orders)"},
    "--position": {"default": "arrival_id", "help": "the column that orders the rows"},
    "--ignore": {
        "nargs": "+",
        "default": [],
        "help": "columns of the input to leave out",
    },
    "--checkpoint": {
        "required": True,
        "help": "a shared folder for the stream's progress",
    },
    "--interval": {"help": "such as '1 minute'; without it, stop after the backlog"},
    "--from-scratch": {"action": "store_true", "help": "recompute instead of merging"},
    "--keep": {
        "type": int,
        "default": 2,
        "help": "complete releases to keep (default: 2)",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "(default: 128 MiB)",
    },
    "--job-id": {"type": int, "help": "show this job only"},
}

Command = Callable[[Warehouse, argparse.Namespace], None]

_commands: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with its docstring as the help text."""

    def register(handler: Command) -> Command:
        _commands[handler] = arguments
        return handler

    return register


@_register_command()
def _init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create any missing staging tables and tag their key columns."""
    create_staging_tables(warehouse)


@_register_command("folder", "--table")
def _adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Register existing Parquet data in place as a staging table's initial load."""
    get_staging_table(warehouse, args.table).adopt(args.folder)


@_register_command("folder", "--sheet")
def _daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run job 1001 and then job 1002."""
    run_daily(warehouse, args.folder, args.sheet)


@_register_command("folder", "--sheet", "--table")
def _orders_job(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Job 1001: clean workbook orders, land them as CSV and insert rows with new keys."""
    run_orders_job(warehouse, args.folder, args.sheet, args.table)


@_register_command("--table")
def _star_job(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Job 1002: rebuild the dimension and fact tables."""
    run_star_job(warehouse, args.table)


@_register_command("--table")
def _update_star(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Apply new and corrected order lines to the star schema, preserving existing keys."""
    update_star(warehouse, args.table)


@_register_command("folder", "--sheet", "--table")
def _load_sheet(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a sheet into any table with a tagged key column, without cleaning or logging."""
    load_sheet(get_staging_table(warehouse, args.table), args.folder, args.sheet)


@_register_command("folder", "--table")
def _load_csv(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load previously landed CSV extracts."""
    run_csv_load(warehouse, args.folder, args.table)


@_register_command("folder", "--table", "--position", "--ignore")
def _load_rows(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Insert rows with new keys from a Parquet batch of decoded rows."""
    load_rows(
        get_staging_table(warehouse, args.table),
        _read_batch(warehouse, args),
        args.position,
    )


@_register_command("folder", "--table", "--position", "--ignore")
def _merge_rows(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert the latest row for each key from a Parquet batch."""
    merge_rows(
        get_staging_table(warehouse, args.table),
        _read_batch(warehouse, args),
        args.position,
    )


@_register_command("folder", "--table", "--position", "--ignore")
def _propagate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert a Parquet batch of corrections, then update the star schema and monthly report."""
    propagate_corrections(
        warehouse, _read_batch(warehouse, args), args.position, args.table
    )


@_register_command("folder", "target")
def _import_csv(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load CSV files into a new table, inferring the schema from the data."""
    import_csv(
        args.folder, warehouse.table(RefreshTable, warehouse.staging, args.target)
    )


@_register_command("--table", "--file-bytes")
def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact a staging table's small files and merge in its corrections."""
    compact(get_staging_table(warehouse, args.table), args.file_bytes)


@_register_command("--keep")
def _retire(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Drop old and failed releases from the catalog and list the unreferenced folders."""
    unused_folders = retire_old_releases(warehouse, args.keep).left
    print(
        f"{len(unused_folders)} folders can be deleted; see {warehouse.audit}.unused_folders"
    )


@_register_command("--table")
def _repair_postal_codes(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill the known missing postal code on staged order lines."""
    backfills.backfill(get_staging_table(warehouse, args.table))


@_register_command("exports", "--table")
def _fill_from_sheets(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill manager and return flag on staged order lines from people_sheet and return_sheet."""
    sheets = (
        _read_export(warehouse, args, name) for name in ("people_sheet", "return_sheet")
    )
    backfills.fill_manager_and_returned(
        get_staging_table(warehouse, args.table), *sheets
    )


@_register_command("exports")
def _log_runs(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update the audit log with the runs that other jobs reported in job_runs and step_timings."""
    reports = (
        _read_export(warehouse, args, name) for name in ("job_runs", "step_timings")
    )
    apply_run_reports(job_log(warehouse), *reports)


@_register_command("folder", "--checkpoint", "--interval", "--sheet", "--table")
def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run job 1001 on workbooks as they land."""
    query = loads.watch_workbooks(
        warehouse, args.folder, _build_schedule(args), args.sheet, args.table
    )
    query.awaitTermination()


@_register_command("exports", "--checkpoint", "--interval", "--table")
def _stream_rows(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream rows from order_sheet into a staging table."""
    stream_df = _read_export_stream(warehouse, args, "order_sheet").drop(
        "extract_id", "received_at"
    )
    table = get_staging_table(warehouse, args.table)
    loads.load_row_stream(
        table, stream_df, "arrival_id", _build_schedule(args)
    ).awaitTermination()


@_register_command("exports", "--checkpoint", "--interval")
def _stream_star(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream order lines from staged_orders into the star schema."""
    order_lines = _read_export_stream(warehouse, args, "staged_orders")
    loads.stream_lines_to_star(
        warehouse, order_lines, _build_schedule(args)
    ).awaitTermination()


@_register_command("exports", "--checkpoint", "--interval")
def _stream_segments(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update the monthly segment report from the staged_orders stream."""
    order_lines = _read_export_stream(warehouse, args, "staged_orders")
    summaries.track_segment_months(
        warehouse, order_lines, _build_schedule(args)
    ).awaitTermination()


@_register_command("exports", "--checkpoint", "--interval")
def _stream_returns(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update the returned orders table from the staged_orders and return_sheet streams."""
    streams = (
        _read_export_stream(warehouse, args, name)
        for name in ("staged_orders", "return_sheet")
    )
    summaries.track_returned_orders(
        warehouse, *streams, _build_schedule(args)
    ).awaitTermination()


@_register_command("exports", "--checkpoint", "--interval")
def _stream_runs(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Track each job's latest run from the job_runs stream."""
    runs = _read_export_stream(warehouse, args, "job_runs")
    summaries.track_latest_runs(
        warehouse, runs, _build_schedule(args)
    ).awaitTermination()


@_register_command("--table")
def _publish_reports(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the ten standard reports to the mart."""
    publishing.publish_reports(warehouse, args.table)


@_register_command("name", "--table")
def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish an additional report or model result to a mart table of the same name."""
    publishing.store_report(warehouse, args.name, args.table)


@_register_command("--table", "--from-scratch")
def _refresh_monthly(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the latest loads into the stored monthly product report."""
    publishing.refresh_monthly_sales(warehouse, args.table, args.from_scratch)


@_register_command("--table")
def _account(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write an audit record for every delivered file and show the latest failures."""
    failed_files = store_delivery_audit(warehouse, args.table).filter(
        "outcome != 'loaded'"
    )
    _show(
        failed_files.orderBy("load_id", ascending=False).select(
            "path", "outcome", "reason"
        )
    )


@_register_command("--table")
def _reconcile(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Reconcile the star schema with staging by month; fail if a fact table key is invalid."""
    order_lines = get_staging_table(warehouse, args.table).read()
    _show(
        reconcile_with_staging(Star.current(warehouse).read(), order_lines).orderBy(
            "month"
        )
    )


@_register_command("--job-id")
def _log(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the audit log."""
    log = job_log(warehouse)
    _show(
        log.read().orderBy("job_id")
        if args.job_id is None
        else get_job_log_entry(log, args.job_id)
    )


@_register_command("statement")
def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse and show the first rows of the result."""
    _show(warehouse.spark.sql(args.statement))


def _read_batch(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return normalize_headers(warehouse.spark.read.parquet(args.folder)).drop(
        *args.ignore
    )


def _read_export(
    warehouse: Warehouse, args: argparse.Namespace, name: str
) -> DataFrame:
    return read_dataset(warehouse.spark, args.exports, name)


def _read_export_stream(
    warehouse: Warehouse, args: argparse.Namespace, name: str
) -> DataFrame:
    return stream_dataset(warehouse.spark, args.exports, name)


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.interval)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Run the sales warehouse's jobs."
    )
    parser.add_argument(
        "--root", required=True, help="the shared folder that holds the tables"
    )
    for layer in _LAYERS:
        default = getattr(Warehouse, layer)
        parser.add_argument(
            f"--{layer}", default=default, help=f"its database (default: {default})"
        )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _commands.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subcommand.set_defaults(run=handler)
        for argument in arguments:
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    layers = {layer: getattr(args, layer) for layer in _LAYERS}
    args.run(Warehouse(build_session(), args.root, **layers), args)
