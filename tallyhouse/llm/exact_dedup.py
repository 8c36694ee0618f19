"""Sort-based exact deduplication on full document content.

Normalised texts are range-partitioned using sampled boundaries. Spark's external sort makes
duplicates adjacent, and each text is compared in full with the previous one. Equality never relies
on a hash.

A boundary may split a duplicate group, which keeps partitions balanced even when one group makes up
most of the corpus. Split groups are merged afterwards, again by comparing their full texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    length,
    lit,
    pmod,
    row_number,
    sha2,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import lower_ascii, range_partition_id, select_texts
from tallyhouse.llm.execution import stored_result
from tallyhouse.scratch import materialize
from tallyhouse.session import shuffle_partitions

_SAMPLES_PER_RANGE = 60
_MAX_SAMPLE_SIZE = 1_000_000
_BOUNDARY_PREFIX_BYTES = 24
_ROW_OVERHEAD_BYTES = 128


@stored_result
def find_exact_copies(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group documents with identical normalised text and select one to keep per group.

    Returns one row per document with ``doc_id``, ``keep_id`` (the group's smallest or largest id),
    ``group_size`` and ``text_sha256`` of the normalised text. Null and empty texts form one group.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    contents = (
        select_texts(docs)
        .select("doc_id", normalize(col("text")).cast("binary").alias("content"))
        .withColumn("text_sha256", sha2("content", 256))
    )
    runs = materialize(
        _find_duplicate_runs(contents, _sample_range_boundaries(contents), keep_agg)
    )

    # Each boundary splits at most one group, so this yields at most two rows per boundary.
    by_content = Window.partitionBy("cut_content")
    merged_runs = runs.filter(col("cut_content").isNotNull()).select(
        "run_keep_id",
        keep_agg("run_keep_id").over(by_content).alias("keep_id"),
        F.sum("run_size").over(by_content).alias("group_size"),
    )
    return runs.join(broadcast(merged_runs), "run_keep_id", "left").select(
        "doc_id",
        coalesce("keep_id", "run_keep_id").alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        "text_sha256",
    )


def _range_key(tie_breaker: Column) -> Column:
    """Build a compact partition key. The digest avoids skew from texts with a common prefix."""
    prefix = F.hex(substring("content", 1, _BOUNDARY_PREFIX_BYTES))
    return concat_ws("-", prefix, "text_sha256", tie_breaker)


def _row_key() -> Column:
    return _range_key(F.hex(xxhash64("doc_id")))


def _sample_range_boundaries(contents: DataFrame) -> list[str]:
    """Sample boundaries that roughly balance partitions by bytes. They do not affect the result."""
    num_partitions = shuffle_partitions(contents.sparkSession)
    sample_size = min(num_partitions * _SAMPLES_PER_RANGE, _MAX_SAMPLE_SIZE)
    bucket = pmod(xxhash64(lit("sample"), "doc_id"), lit(max(contents.count(), 1)))
    row_bytes = length("content") + _ROW_OVERHEAD_BYTES
    sample = sorted(
        contents.filter(bucket < sample_size).select(_row_key(), row_bytes).collect()
    )
    if not sample:
        return []
    cumulative_bytes = list(accumulate(size for _, size in sample))
    offsets = (
        cumulative_bytes[-1] * i / num_partitions for i in range(1, num_partitions)
    )
    return sorted(
        {sample[bisect_left(cumulative_bytes, offset)][0] for offset in offsets}
    )


def _find_duplicate_runs(
    contents: DataFrame, boundaries: list[str], keep_agg: Callable[[str], Column]
) -> DataFrame:
    """Group adjacent duplicates into runs. A run that may be split keeps its text on one row."""
    by_content = Window.partitionBy("range").orderBy("content", "doc_id")
    starts_run = ~col("content").eqNullSafe(lag("content").over(by_content))
    min_range, max_range = (
        range_partition_id(_range_key(lit(end)), boundaries) for end in ("", "~")
    )
    flagged = (
        contents.withColumn("range", range_partition_id(_row_key(), boundaries))
        .repartitionById(len(boundaries) + 1, "range")
        .withColumns({"starts_run": starts_run, "place": row_number().over(by_content)})
        .withColumn(
            "cut_content",
            when(col("starts_run") & (min_range < max_range), col("content")),
        )
        .drop("content")
    )
    run_number = count_if("starts_run").over(
        Window.partitionBy("range").orderBy("place")
    )
    by_run = Window.partitionBy("range", "run")
    return flagged.withColumn("run", run_number).select(
        "doc_id",
        "text_sha256",
        "cut_content",
        keep_agg("doc_id").over(by_run).alias("run_keep_id"),
        count("*").over(by_run).alias("run_size"),
    )
