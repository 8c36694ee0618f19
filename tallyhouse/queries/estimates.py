"""Sketch-based approximations and models over the staged order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import discounts, forecast
from tallyhouse.models.return_risk import score_orders_from_cutoff
from tallyhouse.models.segments import value_segments
from tallyhouse.queries.common import read_staged_lines
from tallyhouse.reports import estimates
from tallyhouse.sources.datasets import read_dataset

RISK_CUTOFF = date(2024, 1, 1)


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each dimension, per order year and overall."""
    return estimates.dimension_sizes(read_staged_lines(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers and products appear in at least 0.5% of order lines."""
    return estimates.frequent_keys(read_staged_lines(spark, data_dir))


def approx_order_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of order margin for each segment."""
    return estimates.order_margin_quantiles(read_staged_lines(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of up to five clusters of similar customers."""
    return value_segments(read_staged_lines(spark, data_dir))


DISCOUNT_MARGIN_FIT_SQL = """
SELECT category, subcategory, count(*) AS lines,
    if(count(DISTINCT discount) > 1, regr_intercept(profit / sales, discount), NULL) AS intercept,
    if(count(DISTINCT discount) > 1, regr_slope(profit / sales, discount), NULL) AS slope,
    if(slope < -0.000001, -intercept / slope, NULL) AS break_even_discount
FROM staged_orders WHERE sales > 0 GROUP BY category, subcategory"""


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount for each subcategory and compute the break-even discount."""
    return discounts.discount_margin_fit(read_staged_lines(spark, data_dir))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the return risk of orders from 2024 onward with a model trained on earlier orders."""
    returns_df = read_dataset(spark, data_dir, "return_sheet")
    return score_orders_from_cutoff(
        read_staged_lines(spark, data_dir), returns_df, RISK_CUTOFF
    )


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next six months of sales per segment and per product, with prediction intervals."""
    return forecast.forecast_sales(read_staged_lines(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the sales forecast on the last six months."""
    return forecast.backtest(read_staged_lines(spark, data_dir))
