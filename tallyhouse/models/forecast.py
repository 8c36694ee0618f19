"""Monthly sales forecasts per segment and per product.

Most product series are too sparse to estimate seasonality, so company-wide seasonal factors are
used. Each series' level and trend are fitted by weighted least squares over its full history, with
exponentially decaying weights. Noisy trend estimates are shrunk towards the company trend.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit, posexplode

from tallyhouse.functions.dates import month_number
from tallyhouse.scratch import materialize

LEVELS = ("segment", "product_name")

_HALF_LIFE_MONTHS = 18
# A month below this fraction of the typical line count may contain only mistyped dates.
_OUTLIER_FRACTION = 0.02
# Prior strength, in years of non-seasonal data, for shrinking each seasonal factor towards 1.
_SEASON_PRIOR_YEARS = 0.1
# Prior standard deviation of a series' monthly growth rate around the company's.
_GROWTH_PRIOR_STDDEV = 0.01
_FIT_ITERATIONS = 8
# The 90th percentile of the normal distribution, for an 80% interval.
_Z_80 = 1.2816


@dataclass(frozen=True)
class _CompanyModel:
    """Company-wide seasonality and trend.

    ``months`` holds the months before ``start`` that have order lines, and their ``weights`` sum to
    1. ``season`` holds one factor per calendar month, and ``growth`` is the monthly trend as a
    fraction of the mean level. Months with no lines are treated as trading gaps, not zero demand.
    """

    start: int
    months: np.ndarray
    weights: np.ndarray
    season: np.ndarray
    growth: float

    @classmethod
    def fit(cls, totals: Mapping[int, Row], start: int) -> _CompanyModel:
        months = np.array(sorted(month for month in totals if month < start), np.int32)
        season, growth = np.ones(12), 0.0
        if not len(months):
            return cls(start, months, np.zeros(0), season, growth)
        sales = np.array([totals[month].sales for month in months])
        weights = 0.5 ** ((months[-1] - months) / _HALF_LIFE_MONTHS)
        # Separating seasonality from trend requires at least two years of data.
        for _ in range(_FIT_ITERATIONS if len(months) >= 24 else 0):
            factors = season[months % 12]
            time = months - np.average(months, weights=weights * factors**2)
            design = (
                np.column_stack([factors, factors * time]) * np.sqrt(weights)[:, None]
            )
            level, slope = np.linalg.lstsq(
                design, sales * np.sqrt(weights), rcond=None
            )[0]
            if level <= 0:
                break
            trend, prior = (
                np.maximum(level + slope * time, 0),
                _SEASON_PRIOR_YEARS * level,
            )
            actual, expected = (
                np.bincount(months % 12, weights * x, 12) for x in (sales, trend)
            )
            season = (np.maximum(actual, 0) + prior) / (expected + prior)
            growth = float(slope / level)
        return cls(start, months, weights / weights.sum(), season, growth)

    def regressors(self, months: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the level and trend regressors for ``months``, centred to be orthogonal."""
        weights = self.weights * self.season[self.months % 12] ** 2
        centre = (
            np.average(self.months, weights=weights) if len(weights) else self.start
        )
        return self.season[months % 12], self.season[months % 12] * (months - centre)


def forecast_sales(
    lines: DataFrame, months_ahead: int = 6, start: date | None = None
) -> DataFrame:
    """Forecast monthly sales per segment and product name, beginning with the month of ``start``.

    The default start is the month after the last active month. ``low_sales`` and ``high_sales``
    bound an approximate 80% prediction interval, estimated from each series' residuals.
    """
    series = _aggregate_monthly_series(lines)
    totals = _collect_company_totals(series)
    start_month = (
        start.year * 12 + start.month - 1
        if start
        else _find_last_active_month(totals) + 1
    )
    return _format_months(
        _forecast_series(series, _CompanyModel.fit(totals, start_month), months_ahead)
    )


def backtest(lines: DataFrame, months_ahead: int = 6) -> DataFrame:
    """Hold out the last active months and evaluate their forecasts per level and month.

    ``error_pct`` is total absolute error over total absolute sales (WAPE). ``naive_error_pct`` is
    the same metric for a seasonal naive baseline that repeats the previous year, and
    ``covered_pct`` is the prediction interval coverage.
    """
    series = _aggregate_monthly_series(lines)
    totals = _collect_company_totals(series)
    last_month = _find_last_active_month(totals)
    model = _CompanyModel.fit(totals, last_month - months_ahead + 1)
    join_keys = ["level", "label", "month_no"]
    prior_year = series.selectExpr(
        "level", "label", "month_no + 12 AS month_no", "sales AS naive"
    )
    holdout_filter = f"month_no BETWEEN {model.start} AND {last_month}"
    comparison = (
        _forecast_series(series, model, months_ahead)
        .join(series.filter(holdout_filter), join_keys, "left")
        .join(prior_year.filter(holdout_filter), join_keys, "left")
        .fillna(0)
    )

    def build_wape_sql(forecast_col: str) -> str:
        return f"100 * try_divide(sum(abs({forecast_col} - sales)), sum(abs(sales)))"

    return _format_months(
        comparison.groupBy("level", "month_no").agg(
            expr("count(*) AS series"),
            expr("sum(sales) AS actual_sales"),
            expr("sum(forecast_sales) AS forecast_sales"),
            expr(f"{build_wape_sql('forecast_sales')} AS error_pct"),
            expr(f"{build_wape_sql('naive')} AS naive_error_pct"),
            expr(
                "100 * avg(int(sales BETWEEN low_sales AND high_sales)) AS covered_pct"
            ),
        )
    )


def _aggregate_monthly_series(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and sales by level, label and month in a single scan."""
    with_month = lines.withColumn("month_no", month_number("order_date"))
    return materialize(
        with_month.unpivot(["month_no", "sales"], list(LEVELS), "level", "label")
        .groupBy("level", "label", "month_no")
        .agg(expr("count(*) AS lines"), expr("double(sum(sales)) AS sales"))
    )


def _collect_company_totals(series: DataFrame) -> dict[int, Row]:
    """Collect company-wide ``lines`` and ``sales`` to the driver, one row per month."""
    by_month = series.filter(col("level") == LEVELS[0]).groupBy("month_no")
    totals = by_month.agg(expr("sum(lines) AS lines"), expr("sum(sales) AS sales"))
    return {row.month_no: row for row in totals.collect()}


def _find_last_active_month(totals: Mapping[int, Row]) -> int:
    """Return the latest active month that follows another or has over half the typical volume."""
    if not totals:
        return 0
    line_counts = np.sort([row.lines for row in totals.values()])
    typical = line_counts[np.searchsorted(line_counts.cumsum(), line_counts.sum() / 2)]
    active = {
        month
        for month, row in totals.items()
        if row.lines >= _OUTLIER_FRACTION * typical
    }
    return max(
        month
        for month in active
        if month - 1 in active or totals[month].lines > typical / 2
    )


def _fit_series(series: DataFrame, model: _CompanyModel) -> DataFrame:
    """Fit each series' ``base`` level, ``slope`` and residual ``variance`` from three weighted sums.

    Months with zero sales contribute nothing to the sums, so the series need no gap filling.
    """
    weights, (level_x, trend_x) = model.weights, model.regressors(model.months)
    design = pa.table(
        {
            "month_no": model.months,
            "weight": weights,
            "flat": level_x,
            "rising": trend_x,
        }
    )
    # The design matrix has one row per month, so it is small enough to broadcast.
    design_df = broadcast(series.sparkSession.createDataFrame(design))
    level_norm, trend_norm = (
        f"{float(weights @ x**2) or 1.0!r}D" for x in (level_x, trend_x)
    )
    slope_var = f"variance * {float(weights**2 @ trend_x**2)!r}D / pow({trend_norm}, 2)"
    prior_var = f"pow({_GROWTH_PRIOR_STDDEV} * base, 2)"
    prior_slope = f"base * {model.growth!r}D"
    residual_var = (
        f"squares - base * base * {level_norm} - own_slope * own_slope * {trend_norm}"
    )
    # Use only the prior slope for very short histories, where a linear trend would overfit.
    data_weight = (
        "0"
        if len(weights) < 4
        else f"try_divide({prior_var}, {prior_var} + {slope_var})"
    )
    return (
        series.join(design_df, "month_no", "left")
        .groupBy("level", "label")
        .agg(
            expr(f"sum(weight * flat * sales) / {level_norm} AS base"),
            expr(f"sum(weight * rising * sales) / {trend_norm} AS own_slope"),
            expr("sum(weight * sales * sales) AS squares"),
        )
        .fillna(0)
        .withColumn("variance", expr(f"greatest({residual_var}, 0)"))
        .withColumn(
            "slope",
            expr(
                f"{prior_slope} + coalesce({data_weight}, 0) * (own_slope - {prior_slope})"
            ),
        )
    )


def _forecast_series(
    series: DataFrame, model: _CompanyModel, months_ahead: int
) -> DataFrame:
    level_x, trend_x = model.regressors(model.start + np.arange(months_ahead))
    # In-sample residuals understate forecast error, more so with more parameters.
    # Correct for this with Akaike's final prediction error.
    n_params = 13 if model.season.std() else 2
    param_ratio = min(n_params * float(model.weights @ model.weights), 0.5)
    return (
        _fit_series(series, model)
        .select("*", posexplode(lit(level_x.tolist())).alias("step", "flat"))
        .withColumn("rising", lit(trend_x.tolist())[col("step")])
        .selectExpr(
            "*",
            "greatest(base * flat + slope * rising, least(base * flat, 0)) AS sales",
            f"{_Z_80} * sqrt(variance * flat * {(1 + param_ratio) / (1 - param_ratio)}) AS reach",
        )
        .selectExpr(
            "level",
            "label",
            f"{model.start} + step AS month_no",
            "step + 1 AS months_ahead",
            "round(sales, 4) AS forecast_sales",
            "round(greatest(sales - reach, least(sales, 0)), 4) AS low_sales",
            "round(sales + reach, 4) AS high_sales",
        )
    )


def _format_months(df: DataFrame) -> DataFrame:
    label = expr("format_string('%04d-%02d', month_no DIV 12, month_no % 12 + 1)")
    return df.withColumn("month_no", label).withColumnRenamed("month_no", "month")
