"""Read source files as rows of ``file_id``, ``path``, ``size``, ``modified_at`` and ``content``.

``file_id`` is the numeric prefix of the file name, if any. Files are loaded in order of
``file_id``, then path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jvm import list_input_files, literal_path
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.session import setting

FILE_COLUMNS = ("file_id", "path", "size", "modified_at")

# By default, a file stream ignores files modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the files in a folder whose names match a glob pattern such as ``*.xlsx``."""
    binary_df = spark.read.format("binaryFile").load(folder, pathGlobFilter=pattern)
    return _select_file_columns(binary_df).unionByName(
        _build_empty_file_rows(binary_df)
    )


def read_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files at the given paths. The files must not be empty."""
    return _select_file_columns(
        spark.read.format("binaryFile").load(list(map(literal_path, paths)))
    )


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read text files of any size as one row per ``line``, with ``path`` and ``modified_at``.

    Spark preserves line order within each file split. ``piece`` is the split's start byte offset.
    """
    text_df = spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern)
    return text_df.selectExpr(
        f"{_path('_metadata.file_path')} AS path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS piece",
        "value AS line",
    )


def list_empty_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the zero-byte files, which ``stream_files`` cannot emit."""
    return _build_empty_file_rows(
        spark.read.format("binaryFile").load(folder, pathGlobFilter=pattern)
    )


def stream_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream files from a folder as they arrive.

    All pending files go into one micro-batch so they can be ordered by name, not modification time.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _select_file_columns(
        reader.load(folder, pathGlobFilter=pattern, maxFileAge=MAX_FILE_AGE)
    )


def filter_new_or_modified_files(files_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the files that are new or modified relative to ``known_df``.

    A metadata-only pass finds their earliest modification time. Spark pushes that filter down to
    the scan, so older files are never opened.
    """
    changed_df = files_df.join(known_df, ["path", "size", "modified_at"], "left_anti")
    (min_mtime,) = (
        changed_df.filter("size > 0")
        .selectExpr("min(unix_micros(modified_at))")
        .first()
    )
    mtime_filter = (
        "false"
        if min_mtime is None
        else f"modified_at >= timestamp_micros({min_mtime})"
    )
    return changed_df.filter(f"size < 1 OR {mtime_filter}")


@contextmanager
def splits_for_decoding(spark: SparkSession) -> Iterator[None]:
    """Use small input partitions, packed by file size alone, because decoding is slow."""
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "16m"),
        setting(spark, "spark.sql.files.openCostInBytes", "1k"),
    ):
        yield


def unpack_archive(archive_df: DataFrame, suffix: str) -> str:
    """Write each row's ``content`` as ``<file_id><suffix>`` in a new shared folder; return its path.

    Files are written on the executors. Task retries are idempotent: same names, same bytes.
    """
    folder = create_scratch_folder(archive_df.sparkSession)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if folder.startswith("file:"):
            file_system = fs.LocalFileSystem()
            root = folder.removeprefix("file:")
        else:
            file_system, root = fs.FileSystem.from_uri(
                folder.replace("s3a://", "s3://", 1)
            )
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                with file_system.open_output_stream(
                    f"{root}/{file_id}{suffix}"
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_id"])

    content_df = archive_df.selectExpr("file_id", "CAST(content AS BINARY) AS content")
    content_df.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
    return folder


def _select_file_columns(binary_df: DataFrame) -> DataFrame:
    stat_exprs = ("length AS size", "modificationTime AS modified_at")
    return binary_df.selectExpr(
        *_file_identity_exprs("_metadata.file_path"), *stat_exprs, "content"
    )


def _build_empty_file_rows(binary_df: DataFrame) -> DataFrame:
    """Build rows so empty files can be reported as failed. Spark lists but never scans them."""
    listed_df = list_input_files(binary_df).selectExpr(*_file_identity_exprs("uri"))
    return listed_df.join(
        _select_file_columns(binary_df).select("path"), "path", "left_anti"
    ).selectExpr(
        "file_id",
        "path",
        "0L AS size",
        "timestamp_micros(0) AS modified_at",
        "X'' AS content",
    )


def _file_identity_exprs(uri_col: str) -> list[str]:
    file_id_sql = f"try_cast(regexp_extract({uri_col}, '/(-?[0-9]+)[^/]*$') AS BIGINT)"
    return [f"{file_id_sql} AS file_id", f"{_path(uri_col)} AS path"]


def _path(uri_col: str) -> str:
    return f"url_decode(replace(replace({uri_col}, ':///', ':/'), '+', '%2B'))"
