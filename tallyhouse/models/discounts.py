"""Linear regression of profit margin on discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# The break-even discount is only meaningful for slopes below this threshold.
_NEGATIVE_SLOPE_THRESHOLD = -0.000001


def discount_margin_fit(lines: DataFrame) -> DataFrame:
    """Fit margin on discount by least squares per subcategory, and find the break-even discount.

    Only order lines with positive sales are used. The coefficients are null for a subcategory with
    only one distinct discount.
    """
    margins = lines.filter("sales > 0").selectExpr(
        "*", "double(profit) / double(sales) AS margin"
    )
    # Compare the decimals, since the variance of identical doubles may not be exactly zero.
    discount_varies = "min(discount) < max(discount)"
    fits = margins.groupBy("category", "subcategory").agg(
        expr("count(*) AS lines"),
        expr(
            f"IF({discount_varies}, regr_intercept(margin, discount), NULL) AS intercept"
        ),
        expr(f"IF({discount_varies}, regr_slope(margin, discount), NULL) AS slope"),
    )
    return fits.withColumn(
        "break_even_discount",
        expr(f"IF(slope < {_NEGATIVE_SLOPE_THRESHOLD}, -intercept / slope, NULL)"),
    )
