"""Streaming loads into the staging layer and the star schema.

Rows are deduplicated against the keys already in the target tables, so there is no watermark or
growing streaming state, and duplicates are skipped however late they arrive. A backlog is loaded
in bounded chunks, each of which reads only the existing loads whose keys may overlap its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.audit import logged_run
from tallyhouse.plans.file_loads import WORKBOOKS
from tallyhouse.plans.orders_job import ORDERS_JOB, load_workbooks
from tallyhouse.plans.row_loads import load_rows
from tallyhouse.plans.staging import StagingTable
from tallyhouse.plans.star import STAR_JOB, Star
from tallyhouse.sources.files import list_empty_files, stream_files
from tallyhouse.sources.keyed_tables import Snapshot
from tallyhouse.streaming.batches import (
    Schedule,
    split_file_batch,
    split_row_batch,
    start,
)
from tallyhouse.warehouse import Warehouse


def watch_workbooks(
    warehouse: Warehouse,
    input_dir: str,
    config: Schedule,
    sheet_name: str = "Orders",
    table_name: str = "orders",
    files_per_load: int = 20_000,
) -> StreamingQuery:
    """Run job 1001 on workbooks arriving in ``input_dir``. Move files in only once fully written."""

    def load_batch(batch_df: DataFrame) -> None:
        for chunk_df in split_file_batch(batch_df, files_per_load):
            with logged_run(warehouse, ORDERS_JOB) as run:
                files_df = chunk_df.unionByName(
                    list_empty_files(warehouse.spark, input_dir, WORKBOOKS)
                )
                load_workbooks(run, warehouse, files_df, sheet_name, table_name)

    # Cap listing parallelism: by default Spark starts one task per file just to look up its size.
    listing_parallelism = str(warehouse.spark.sparkContext.defaultParallelism)
    default_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    listing_df = stream_files(warehouse.spark, input_dir, WORKBOOKS).drop("content")
    return start(listing_df, load_batch, config, default_conf)


def load_row_stream(
    table: StagingTable,
    stream_df: DataFrame,
    position_col: str,
    config: Schedule,
    rows_per_load: int = 500_000_000,
) -> StreamingQuery:
    """Append decoded rows, deduplicated by key. Rows must arrive in ``position_col`` order."""

    def load_batch(batch_df: DataFrame) -> None:
        for chunk_df in split_row_batch(batch_df, position_col, rows_per_load):
            load_rows(table, chunk_df, position_col)

    return start(stream_df, load_batch, config)


def stream_lines_to_star(
    warehouse: Warehouse, lines_df: DataFrame, config: Schedule
) -> StreamingQuery:
    """Stream staged lines into the star schema, keeping each dimension member's first version."""

    def load_batch(batch_df: DataFrame) -> None:
        with logged_run(warehouse, STAR_JOB) as run:
            star = Star.current(warehouse)
            star.add_lines(Snapshot(batch_df, star.release.through_load), run)

    return start(lines_df, load_batch, config)
