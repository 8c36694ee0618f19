"""Low-cost approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
    year,
)

from tallyhouse.functions.sketches import merge_bucket
from tallyhouse.operators.dimensions import DIMENSIONS, with_dimension_attributes
from tallyhouse.reports.sales import margins
from tallyhouse.scratch import materialize

# 2^14 registers give a standard error of 0.8%, so a 5% tolerance is about six standard errors.
_SKETCH_BITS = 14
# Below this magnitude, decimals with two places round-trip through a double without loss.
_EXACT_DOUBLE_LIMIT = 10**13


def dimension_sizes(lines: DataFrame) -> DataFrame:
    """Estimate dimension cardinalities and distinct orders, per year and overall (``all``).

    The input is scanned once: overall estimates come from merging the yearly HyperLogLog sketches.
    """
    cols_by_dim = {
        **{dim.name: dim.attributes.names for dim in DIMENSIONS},
        "order": ["order_id"],
    }
    sketches = (
        hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
        for name, columns in cols_by_dim.items()
    )
    yearly_groups = with_dimension_attributes(lines).groupBy(
        year("order_date").alias("year"), merge_bucket()
    )
    period_sketches = yearly_groups.agg(
        expr("count(*) AS lines"), *sketches
    ).withColumn("period", expr("explode(array(format_string('%04d', year), 'all'))"))
    default_total = lines.sparkSession.sql("SELECT 'all' AS period, 0L AS lines")
    return (
        period_sketches.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            expr("sum(lines) AS lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in cols_by_dim
            ),
        )
        .unpivot(["period", "lines"], list(cols_by_dim), "dimension", "members")
        .select("period", "dimension", "lines", "members")
    )


def frequent_keys(
    lines: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id"),
    min_support: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``min_support``, in one scan.

    Values up to ``tolerance`` below the threshold may also be returned. A frequent-items sketch
    tracking m items has an error of at most 3.5 / m of the row count; m is chosen to keep this
    under half the tolerance.
    """
    max_items_tracked = int(7 / tolerance) + 1
    top_k = int(1 / (min_support - tolerance)) + 1
    sketches = (
        f"approx_top_k_accumulate(string({name}), {max_items_tracked}) AS {name}"
        for name in columns
    )
    estimates = (
        f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k}) AS {name}"
        for name in columns
    )
    return (
        lines.groupBy(merge_bucket())
        .agg(expr("count(*) AS lines"), *map(expr, sketches))
        .groupBy(lit("all lanes"))
        .agg(expr("sum(lines) AS total_lines"), *map(expr, estimates))
        .unpivot(["total_lines"], list(columns), "column_name", "frequent")
        .selectExpr("column_name", "inline(frequent) AS (value, lines)", "total_lines")
        .filter(f"lines >= {min_support - tolerance / 2}D * total_lines")
    )


def order_margin_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles per segment, returning actual order margins within 0.1% rank error."""
    order_margins = margins(lines, "segment", "order_id")
    probabilities_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    segment_stats = order_margins.groupBy("segment").agg(
        expr("count(margin_pct) AS orders"),
        expr(
            f"percentile_approx(double(margin_pct), array({probabilities_sql}), 1000) AS near"
        ),
    )
    percentile_pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), "near")
    quantiles = materialize(
        segment_stats.select("segment", "orders", inline(percentile_pairs))
    )
    margin = col("near").cast("decimal(38,2)")

    # The sketch uses doubles, which lose precision on large margins, so look up the exact decimals.
    if not quantiles.filter(f"abs(near) >= {_EXACT_DOUBLE_LIMIT}").isEmpty():
        large_margins = (
            order_margins.filter(f"abs(margin_pct) >= {_EXACT_DOUBLE_LIMIT}")
            .groupBy("segment", expr("double(margin_pct) AS near"))
            .agg(expr("min(margin_pct) AS exact"))
        )
        quantiles = quantiles.join(large_margins, ["segment", "near"], "left")
        margin = coalesce("exact", margin)
    return quantiles.select(
        "segment", "percentile", "orders", margin.alias("margin_pct")
    )
