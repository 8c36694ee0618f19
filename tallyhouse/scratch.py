"""Scratch folders on shared storage for intermediate results that must survive executor loss.

Each folder is created with a random name under ``spark.checkpoint.dir``. Only folders created by
this module are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jvm import resolve_hadoop_path

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    file_system, path = resolve_hadoop_path(
        spark, f"{_shared_root(spark)}/tallyhouse-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return path.toString()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete any scratch data materialized inside the block when it exits.

    Jobs and micro-batches use this to keep files from accumulating in a long-running application.
    """
    folder = create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up on scope exit or, outside a scope, on application exit."""
    return f"{_scope_folder.get() or create_scratch_folder(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute ``rows`` once, write them to shared storage and return a scan of the files.

    Unlike caching, this truncates the lineage, survives executor loss, allows downstream column
    pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or scratch_path(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
