"""Helpers for starting ``foreachBatch`` streaming queries and splitting their micro-batches.

Spark tracks progress in the checkpoint directory and replays an uncommitted batch after a restart.
Every batch handler in this package is idempotent, so a replay produces the same tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql_text import identifier
from tallyhouse.operators.numbering import number_rows
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.files import read_paths

# For unbounded state: RocksDB stores it on executor disks and checkpoints only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location (on shared storage) and trigger interval for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def start(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    config: Schedule,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``batch_handler``.

    ``default_conf`` applies to this query only and does not override existing session settings.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(batch_df)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    missing_conf = {
        key: v
        for key, v in (default_conf or {}).items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        return writer.start(checkpointLocation=config.checkpoint)
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def split_row_batch(
    batch_df: DataFrame, position: str, max_rows: int
) -> Iterator[DataFrame]:
    """Split a batch into consecutive ``position`` ranges of up to roughly ``max_rows`` rows.

    Spark's rate limits split a backlog by file timestamp, which may not match the row order.
    """
    df = materialize(batch_df)
    num_chunks = math.ceil(df.count() / max_rows)
    position_col = col(identifier(position))
    bounds = []
    if num_chunks > 1:
        quantiles = [i / num_chunks for i in range(1, num_chunks)]
        (bounds,) = df.agg(
            percentile_approx(position_col, quantiles, 100 * num_chunks)
        ).first()
    remaining_df = df
    for bound in sorted(set(bounds or ())):
        yield remaining_df.filter(position_col <= bound)
        remaining_df = df.filter(position_col.isNull() | (position_col > bound))
    yield remaining_df


def split_file_batch(batch_df: DataFrame, max_files: int) -> Iterator[DataFrame]:
    """Yield chunks of up to ``max_files`` files in load order. Only paths are collected."""
    # Deduplicate: Spark repeats a batch's files when names look like globs, such as "a [1].xlsx".
    files_df = batch_df.select("file_id", "path").distinct()
    numbered_df = number_rows(files_df, ["file_id", "path"], "place", first=0)
    for offset in range(0, max(numbered_df.count(), 1), max_files):
        file_rows = numbered_df.filter(
            col("place").between(offset, offset + max_files - 1)
        ).collect()
        yield read_paths(batch_df.sparkSession, [row.path for row in file_rows])
