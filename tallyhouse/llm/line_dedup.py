"""Incremental line-level deduplication across documents.

Previously seen lines are stored LSM-style, as levels of sorted runs of (hash, first document). Each
batch anti-joins its hashes against the runs with a sort-merge join and writes the remainder as a
new run. A full level is compacted into one run on the next level, so each batch probes a
logarithmic number of runs. All runs share the same bucketing, so probing does not shuffle them.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
)

from tallyhouse.functions.sql_text import literal
from tallyhouse.jvm import glob_paths
from tallyhouse.llm.corpus import lower_ascii, select_texts
from tallyhouse.llm.execution import stored_result
from tallyhouse.scratch import materialize, scratch_path
from tallyhouse.session import shuffle_partitions

_RUN_PATH_PATTERN = re.compile(r"(.*/batches-(\d+)-(\d+)-buckets-(\d+)-\w+)/_SUCCESS")
_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Run:
    """A sorted run on disk, containing the hashes of lines first seen in ``batches``."""

    folder: str
    batches: range
    buckets: int


@dataclass(frozen=True)
class LineIndex:
    """A single-writer index of sorted runs, persisted across sessions in a shared ``folder``.

    Runs are immutable and become visible only once fully written, so an interrupted job can retry
    its batch idempotently.
    """

    spark: SparkSession
    folder: str
    buckets: int
    runs_per_level: int = 4

    def __post_init__(self) -> None:
        if self.runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")

    def runs(self) -> list[Run]:
        """List active runs, oldest first, skipping superseded runs and incomplete writes."""
        committed = []
        for path in glob_paths(self.spark, self.folder, "batches-*/_SUCCESS"):
            folder, start, stop, buckets = _RUN_PATH_PATTERN.fullmatch(path).groups()
            committed.append(Run(folder, range(int(start), int(stop)), int(buckets)))
        active = []
        for run in sorted(
            committed, key=lambda run: (run.batches.start, -run.batches.stop)
        ):
            if not active or run.batches.start >= active[-1].batches.stop:
                active.append(run)
        return active

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of (line_hash, doc_id) and return the run containing its first occurrences.

        The run may also contain rows from other batches. Batch ids are consecutive from 0, and
        adding a batch again leaves the indexed lines unchanged.
        """
        runs = self.runs()
        next_batch_id = runs[-1].batches.stop if runs else 0
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(f"the next batch is {next_batch_id}, not {batch_id}")
        if batch_id == next_batch_id:
            unseen = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
            unseen = unseen.repartition(self.buckets, "line_hash")
            for run in runs:
                unseen = unseen.join(
                    self._read(run).hint("merge"), "line_hash", "left_anti"
                )
            runs.append(self._write(unseen, range(batch_id, batch_id + 1)))
        self._compact(runs)
        return self._read(next(run for run in runs if batch_id in run.batches))

    def _compact(self, runs: list[Run]) -> None:
        while len(runs) >= self.runs_per_level:
            older = runs[: -self.runs_per_level]
            level = runs[-self.runs_per_level :]
            if len(level[0].batches) > len(level[-1].batches):
                return
            merged = reduce(DataFrame.union, map(self._read, level))
            batches = range(level[0].batches.start, level[-1].batches.stop)
            runs = [
                *older,
                self._write(merged.repartition(self.buckets, "line_hash"), batches),
            ]

    def _write(self, df: DataFrame, batches: range) -> Run:
        name = f"batches-{batches.start}-{batches.stop}-buckets-{self.buckets}-{uuid.uuid4().hex}"
        run = Run(f"{self.folder}/{name}", batches, self.buckets)
        with self._table_name() as table:
            writer = df.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table, format="parquet", path=run.folder)
        return run

    def _read(self, run: Run) -> DataFrame:
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line_hash BINARY, doc_id BIGINT) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS "
                f"LOCATION {literal(run.folder)}"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a temporary external table, since bucketing requires a catalog entry."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_seen_lines(
    docs: DataFrame, index: LineIndex, batch_id: int, min_chars: int = 10
) -> DataFrame:
    """Add a batch to the index and drop lines first seen in another document.

    Earlier batches take precedence, then the smallest ``doc_id`` within a batch. Lines are compared
    after trimming whitespace, ignoring ASCII case. Lines shorter than ``min_chars`` after trimming
    are always kept, as are repeats of a line within the document where it first appeared.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text``. A null or empty text
    counts as one empty line. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = select_texts(docs)
    return _remove_lines(texts, _find_seen_lines(texts, index, batch_id, min_chars))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, num_batches: int = 5
) -> DataFrame:
    """Deduplicate lines across a corpus, keeping each in the smallest ``doc_id`` that contains it.

    Equivalent to ``drop_seen_lines`` with a new index over ``num_batches`` ascending id ranges.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    index = LineIndex(spark, scratch_path(spark), shuffle_partitions(spark))
    duplicates = [
        _find_seen_lines(texts.filter(in_range), index, batch_id, min_chars)
        for batch_id, in_range in enumerate(_build_id_range_filters(texts, num_batches))
    ]
    return _remove_lines(texts, reduce(DataFrame.union, duplicates))


def _build_id_range_filters(texts: DataFrame, num_ranges: int) -> list[Column]:
    probabilities = [i / num_ranges for i in range(num_ranges)]
    (quantiles,) = texts.agg(percentile_approx("doc_id", probabilities)).first()
    bounds = [_LOWEST_ID, *sorted(set(quantiles or ()))[1:], _HIGHEST_ID + 1]
    return [col("doc_id").between(start, stop - 1) for start, stop in pairwise(bounds)]


@stored_result
def _find_seen_lines(
    texts: DataFrame, index: LineIndex, batch_id: int, min_chars: int
) -> DataFrame:
    """Index the batch and return the line numbers to drop for each affected document."""
    lines = materialize(
        texts.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", btrim("line", lit(string.whitespace)))
        .filter(length("line") >= min_chars)
        .withColumn("digest", sha2(lower_ascii(col("line")), 256))
        .select(
            unhex(substring("digest", 1, 32)).alias("line_hash"), "doc_id", "line_no"
        )
    )
    # Including doc_id in the join key prevents very common lines from becoming hot keys.
    duplicates = lines.join(
        index.add(lines, batch_id), ["line_hash", "doc_id"], "left_anti"
    )
    return duplicates.groupBy("doc_id").agg(collect_list("line_no").alias("dropped"))


def _remove_lines(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    keep_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    # Force a sort-merge join: the arrays grow with the corpus and are 10x larger than Spark
    # estimates from their file size.
    return (
        texts.join(duplicates.hint("merge"), "doc_id", "left")
        .withColumns(
            {"lines": split("text", "\n"), "dropped": coalesce("dropped", array())}
        )
        .select(
            "doc_id",
            size("lines").cast("bigint").alias("n_lines"),
            size("dropped").cast("bigint").alias("n_dropped"),
            concat_ws("\n", transform(keep_indices, lambda i: get("lines", i))).alias(
                "text"
            ),
        )
    )
