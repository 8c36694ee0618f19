"""Customer segmentation by order frequency, sales volume and margin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.money import sum_amounts
from tallyhouse.operators.clustering import fit_centres, nearest_centre
from tallyhouse.scratch import materialize

# Log transforms keep a few very large accounts from dominating the distance metric.
_FEATURES = {
    "frequency": "ln(1 + orders)",
    "volume": "ln(1 + greatest(double(sales), 0))",
    "margin": "IF(sales > 0, least(1, greatest(-1, double(profit) / double(sales))), 0)",
}
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_EPSILON = 1e-12


def value_segments(lines: DataFrame, segments: int = 5) -> DataFrame:
    """Return the order count, sales, profit and k-means ``cluster`` for each customer id."""
    customers = materialize(
        lines.groupBy("customer_id").agg(
            expr("count(DISTINCT order_id) AS orders"), *sum_amounts("sales", "profit")
        )
    )
    feature_stats = customers.selectExpr(
        *(f"struct(avg({sql}), stddev_pop({sql}))" for sql in _FEATURES.values())
    ).first()
    scaled = customers.withColumns(
        {
            name: (expr(sql) - mean) / stddev if (stddev or 0) > _EPSILON else lit(0.0)
            for (name, sql), (mean, stddev) in zip(_FEATURES.items(), feature_stats)
        }
    )
    centres = fit_centres(scaled, list(_FEATURES), segments)
    return scaled.select(
        *customers.columns, nearest_centre(list(_FEATURES), centres).alias("cluster")
    )
