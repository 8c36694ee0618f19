"""Gap-free row numbers and running totals over a whole table, without a single-partition window.

Rows are range-partitioned, numbered within each range and offset by the row counts of the preceding
ranges. Only one summary row per range is collected, and there are at most as many ranges as shuffle
partitions.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, spark_partition_id

from tallyhouse.functions.sql_text import identifier
from tallyhouse.scratch import materialize
from tallyhouse.session import setting, shuffle_partitions

FIRST_SURROGATE_KEY = 101

# Prevents a small batch from being split into as many files as a full table.
_MIN_ROWS_PER_RANGE = 10_000
_KEYS_SAMPLED_PER_RANGE = 1000
_MAX_SAMPLED_KEYS = 10_000_000

# The lower 33 bits are the zero-based row index within a partition. This avoids window buffering.
_PARTITION_ROW_INDEX = f"(monotonically_increasing_id() & {2**33 - 1})"


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    first: int = 1,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Assign row numbers starting at ``first``, sorted by ``order_by``, which should have no ties.

    ``running`` maps each new running total column to its source column; nulls count as 0.
    The sorted rows are materialised because Spark resamples the range bounds each time a sort
    runs, and the offsets are only valid for one set of bounds.
    """
    running = running or {}
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range", f"{_PARTITION_ROW_INDEX} AS _place"
        )
    )
    summary = sorted_df.groupBy("_range").agg(
        expr("count(*) AS _size"),
        *(F.sum(source).alias(target) for target, source in running.items()),
    )
    range_stats = {row["_range"]: row for row in summary.collect()}

    def get_totals(column: str) -> list:
        range_ids = range(max(range_stats, default=0) + 1)
        return [
            (range_stats[i][column] or 0) if i in range_stats else 0 for i in range_ids
        ]

    starts = [first + offset for offset in _exclusive_prefix_sums(get_totals("_size"))]
    new_cols = {output_col: expr(f"{_array_literal_sql(starts)}[_range] + _place")}
    for target, source in running.items():
        offsets = _array_literal_sql(
            _exclusive_prefix_sums(get_totals(target)), dict(summary.dtypes)[target]
        )
        new_cols[target] = expr(
            f"{offsets}[_range] + sum(coalesce({identifier(source)}, 0)) "
            "OVER (PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING)"
        )
    return sorted_df.withColumns(new_cols).drop("_range", "_place")


@dataclass(frozen=True)
class KeyRanges:
    """Balanced ranges of a unique integer key, with the exact row count of each range.

    Used to number the largest tables in key order. ``measure`` reads little more than the key
    column and fixes the bounds, so the rows are shuffled once with no intermediate write.
    """

    key: str
    upper_bounds: Sequence[int]
    sizes: Sequence[int]

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> KeyRanges:
        count, bounds = df.count(), []
        num_ranges = min(
            shuffle_partitions(df.sparkSession), math.ceil(count / _MIN_ROWS_PER_RANGE)
        )
        if num_ranges > 1:
            # Pick bounds from a sample, as Spark's sort does. They do not affect the row numbers.
            sample_size = min(num_ranges * _KEYS_SAMPLED_PER_RANGE, _MAX_SAMPLED_KEYS)
            sample = df.select(key).sample(sample_size / count, seed=0)
            fractions = _array_literal_sql(
                [i / num_ranges for i in range(1, num_ranges)], "double"
            )
            (quantiles,) = sample.agg(
                percentile_approx(key, expr(fractions), 100 * num_ranges)
            ).first()
            bounds = sorted(set(quantiles))
        sizes = dict(df.groupBy(_range_partition_id(key, bounds)).count().collect())
        return cls(key, bounds, [sizes.get(i, 0) for i in range(len(bounds) + 1)])

    @property
    def row_count(self) -> int:
        return sum(self.sizes)

    def number(
        self, df: DataFrame, output_col: str, first: int = FIRST_SURROGATE_KEY
    ) -> DataFrame:
        """Assign row numbers in key order. ``df`` must have exactly the keys seen by ``measure``."""
        starts = [first + offset for offset in _exclusive_prefix_sums(self.sizes)]
        return (
            df.withColumn("_range", _range_partition_id(self.key, self.upper_bounds))
            .repartitionById(len(self.sizes), "_range")
            .sortWithinPartitions(self.key)
            .withColumn(
                output_col,
                expr(f"{_array_literal_sql(starts)}[_range] + {_PARTITION_ROW_INDEX}"),
            )
            .drop("_range")
        )


@dataclass(frozen=True)
class SplitCounts:
    """The number of rows matching ``where`` in each input split of a file scan.

    Used to number rows at scan time, in no particular order and without a shuffle. A retried task
    rereads its split and produces the same numbers. Use inside a ``steady_splits`` block.
    """

    where: str
    sizes: Sequence[int]

    @classmethod
    def measure(cls, scan: DataFrame, where: str) -> SplitCounts:
        sizes = dict(scan.filter(where).groupBy(spark_partition_id()).count().collect())
        return cls(
            where, [sizes.get(split, 0) for split in range(max(sizes, default=0) + 1)]
        )

    def number(
        self, scan: DataFrame, output_col: str, first: int = FIRST_SURROGATE_KEY
    ) -> DataFrame:
        """Number the rows matching ``where``. Fails if the splits changed since ``measure``."""
        starts = [first + offset for offset in _exclusive_prefix_sums(self.sizes)]
        in_bounds = f"_place < get({_array_literal_sql(self.sizes)}, _split)"
        row_number = f"""IF({in_bounds}, {_array_literal_sql(starts)}[_split] + _place,
            raise_error('the rows are no longer split as they were counted'))"""
        return (
            scan.filter(self.where)
            .selectExpr(
                "*",
                "spark_partition_id() AS _split",
                f"{_PARTITION_ROW_INDEX} AS _place",
            )
            .withColumn(output_col, expr(row_number))
            .drop("_split", "_place")
        )


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits stable within the block, even if executors are added or removed."""
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = (
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    with setting(spark, conf_key, str(min_partitions)):
        yield


def _range_partition_id(key: str, bounds: Sequence[int]) -> Column:
    """Return the key's range index (the number of bounds below it) using binary search."""
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]
    above_bound = (
        f"{identifier(key)} > get({_array_literal_sql(bounds)}, _below + _step - 1)"
    )
    return expr(
        f"aggregate({_array_literal_sql(steps, 'int')}, 0, (_below, _step) -> _below + IF({above_bound}, _step, 0))"
    )


def _exclusive_prefix_sums(values: Sequence) -> list:
    with decimal.localcontext(prec=38):
        return list(accumulate(values[:-1], initial=0))


def _array_literal_sql(values: Sequence, sql_type: str = "bigint") -> str:
    """Build SQL for a constant array, encoded as a single literal to keep the query plan small."""
    elements = f"split('{','.join(map(str, values))}', ',')" if values else "array()"
    return f"CAST({elements} AS ARRAY<{sql_type}>)"
