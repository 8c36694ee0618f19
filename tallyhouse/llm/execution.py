"""Execution helpers that bound Python worker memory and clean up intermediate files."""

from __future__ import annotations

import functools
import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.jvm import write_file
from tallyhouse.scratch import (
    materialize,
    create_scratch_folder,
    scratch_path,
    scratch_scope,
)
from tallyhouse.session import setting

Columns = Mapping[str, Any]

# Working arrays are about 30x the text size; at this slice size they mostly fit in the CPU cache.
SLICE_BYTES = 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each vectored read thread buffers a whole column chunk off-heap, and text column chunks are large.
_VECTORED_IO_CONF = "parquet.hadoop.vectored.io.enabled"

_contexts_with_library: WeakSet = WeakSet()
_cache_clearers: list[Callable[[], None]] = []
_current_step: uuid.UUID | None = None


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to record batch slices of about ``SLICE_BYTES`` of text each."""
    return map_partitions(df, lambda batches: map(func, slice_batches(batches)), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this library that yields name-to-column mappings."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    step_id = uuid.uuid4()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _clear_stale_caches(step_id)
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def cached_for_step(func: Callable) -> Callable:
    """Cache ``func``'s latest result per Python worker across the tasks of one ``map_partitions``.

    Spark reuses its workers, so an unscoped cache would keep holding memory in later jobs.
    """
    cached = functools.lru_cache(maxsize=1)(func)
    _cache_clearers.append(cached.cache_clear)
    return cached


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. A slice exceeds ``size`` bytes by at most its last row."""
    for batch in filter(len, batches):
        row_bytes = np.full(len(batch), 256)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(row_bytes) - row_bytes) // size
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result in shared storage and clean up intermediate data.

    Shuffle files are deleted as soon as each step is written rather than at a later garbage
    collection, so peak disk usage is that of the largest step instead of the sum of all steps.
    Python tasks receive small Arrow batches. The job's first argument must be a DataFrame.
    """

    @functools.wraps(job)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        result_path = scratch_path(spark)
        with (
            scratch_scope(spark),
            setting(spark, _SHUFFLE_CLEANUP_CONF, "true"),
            setting(spark, _ARROW_BATCH_BYTES_CONF, str(4 * SLICE_BYTES)),
            setting(
                spark, _VECTORED_IO_CONF, spark.conf.get(_VECTORED_IO_CONF, "false")
            ),
        ):
            return materialize(job(df, *args, **kwargs), result_path)

    return wrapper


def _clear_stale_caches(step_id: uuid.UUID) -> None:
    """Clear this worker's caches unless its previous task belonged to the same step."""
    global _current_step
    if step_id != _current_step and _cache_clearers:
        for clear in _cache_clearers:
            clear()
        gc.collect()
    _current_step = step_id


def _release_unused_memory() -> None:
    """Release memory so idle workers do not stay at peak usage. NumPy uses the system allocator."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library as a zip so executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).parents[1]
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{create_scratch_folder(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    spark.sparkContext.addPyFile(write_file(spark, zip_path, buffer.getvalue()))
    _contexts_with_library.add(spark.sparkContext)
