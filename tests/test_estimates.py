"""Sketches stay within their error bounds, and models beat simple baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tallyhouse.models.discounts import discount_margin_fit
from tallyhouse.models.forecast import backtest, forecast_sales
from tallyhouse.models.return_risk import score_orders_from_cutoff
from tallyhouse.models.segments import value_segments
from tallyhouse.operators.clustering import fit_centres
from tallyhouse.queries import estimates
from tallyhouse.queries.common import percent_sql, read_staged_lines
from tallyhouse.reports.estimates import frequent_keys
from tallyhouse.sources.datasets import read_dataset
from tests import plain_loader as plain
from tests.comparison import assert_same_rows, connect_duckdb, collect_sorted
from tests.samples import make_df, line, make_staged_orders_df

DIMENSION_COLUMNS = {
    "customer": ("customer_id", "customer_name"),
    "shipping": ("ship_mode",),
    "geo": ("country", "city", "state", "postal_code"),
    "product": ("product_id", "product_name", "category", "subcategory", "segment"),
    "order": ("order_id",),
}


@pytest.fixture(params=["exported", "awkward", "empty"])
def data_dir(request, exports, awkward_dir, empty_dir) -> str:
    return {
        "exported": f"{exports}/sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_dimension_sizes(spark, data_dir):
    rows_by_period = defaultdict(list, all=plain.table(data_dir, "staged_orders"))
    for row in rows_by_period["all"]:
        rows_by_period[str(row["order_date"].year)].append(row)
    actual = estimates.approx_dimension_sizes(spark, data_dir).collect()
    assert len(actual) == len(rows_by_period) * len(DIMENSION_COLUMNS)
    for period, dimension, line_count, approx_distinct in actual:
        exact_distinct = len(
            {
                tuple(row[name] for name in DIMENSION_COLUMNS[dimension])
                for row in rows_by_period[period]
            }
        )
        assert (line_count, approx_distinct) == (
            len(rows_by_period[period]),
            pytest.approx(exact_distinct, rel=0.05, abs=2),
        )


def test_frequent_keys(spark, data_dir):
    lines = plain.table(data_dir, "staged_orders")
    exact_counts = Counter(
        (name, row[name]) for row in lines for name in ("customer_id", "product_id")
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_frequent_keys(spark, data_dir).collect()
    }
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.005 * len(lines)
    }
    for key, row in actual.items():
        assert exact_counts[key] >= 0.004 * len(lines) and row.total_lines == len(lines)
        assert abs(row.lines - exact_counts[key]) <= 0.001 * len(lines)


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 256 = 1 THEN 'out' ELSE string(id) END AS key"
    (actual,) = frequent_keys(
        spark.range(1_000_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert (actual.value, actual.lines) == ("in", pytest.approx(5000, abs=1000))


def test_margin_quantiles(spark, data_dir):
    margin_expr = percent_sql("sum(profit)", "sum(sales)")
    per_order_sql = f"SELECT segment, {margin_expr} AS margin FROM staged_orders GROUP BY segment, order_id"
    sql = f"SELECT segment, list(margin) FROM ({per_order_sql}) WHERE margin IS NOT NULL GROUP BY 1"
    margins_by_segment = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    actual = estimates.approx_order_margin_quantiles(spark, data_dir).collect()
    assert len(actual) == 7 * len(margins_by_segment)
    for segment, percentile, order_count, value in actual:
        margins, quantile = margins_by_segment[segment], percentile / 100
        assert order_count == len(margins) and value in margins
        assert (
            sum(margin < value for margin in margins)
            <= (quantile + 0.005) * order_count
        )
        assert (
            sum(margin <= value for margin in margins)
            >= (quantile - 0.005) * order_count
        )


def test_value_segments_are_near_optimal_and_deterministic(spark, exports):
    lines_df = read_staged_lines(spark, f"{exports}/sf0.01")
    actual = collect_sorted(value_segments(lines_df))
    assert actual == collect_sorted(value_segments(lines_df.repartition(5)))

    orders, sales, profit, cluster = np.array(
        [row[1:] for row in actual], dtype=float
    ).T
    margin = np.divide(profit, sales, out=np.zeros_like(sales), where=sales > 0).clip(
        -1, 1
    )
    features = np.column_stack([np.log1p(orders), np.log1p(sales.clip(0)), margin])
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def run_kmeans_step(labels: np.ndarray) -> tuple[np.ndarray, float]:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances.argmin(axis=1), squared_distances.min(axis=1).sum()

    def compute_kmeans_cost(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(5, size=len(features))
        for _ in range(60):
            labels, cost = run_kmeans_step(labels)
        return cost

    nearest_cluster, cost = run_kmeans_step(cluster)
    assert (nearest_cluster == cluster).mean() >= 0.99
    assert cost <= 1.03 * min(map(compute_kmeans_cost, range(30)))


def test_single_outlier_gets_its_own_centroid(spark):
    points_df = spark.range(90_000).selectExpr(
        "id", "IF(id = 7, 300D, -1 / 300D) AS x", "id % 2 * 2D - 1 AS y"
    )
    centroids = fit_centres(points_df, ["x", "y"], 3)
    assert sorted(centroids.round().tolist()) == [[0, -1], [0, 1], [300, 1]]


def test_identical_customers_share_one_segment(spark):
    lines_df = make_staged_orders_df(
        spark, *(line(n, customer_id=f"C-{n}", sales=-3) for n in range(7))
    )
    assert collect_sorted(value_segments(lines_df), "cluster") == [(0,)] * 7


def test_return_risk_beats_base_rate_and_line_count_baselines(spark, exports):
    data_dir = f"{exports}/sf0.01"
    dates_by_order = (
        pd.DataFrame(plain.table(data_dir, "staged_orders"))
        .groupby("order_id")
        .order_date
    )
    returned_ids = {
        row["order_id"]
        for row in plain.table(data_dir, "return_sheet")
        if row["returned"] == "Yes"
    }
    is_train = dates_by_order.min() < estimates.RISK_CUTOFF
    scored_pdf = (
        estimates.return_risk_model(spark, data_dir).toPandas().set_index("order_id")
    )
    label = scored_pdf.was_returned
    assert sorted(scored_pdf.index) == sorted(is_train.index[~is_train])
    assert (label == scored_pdf.index.isin(returned_ids)).all()

    def log_loss(risk) -> float:
        return -np.log(np.where(label, risk, 1 - risk)).mean()

    assert log_loss(scored_pdf.risk) < log_loss(
        is_train.index[is_train].isin(returned_ids).mean()
    )
    assert (
        scored_pdf.risk.rank()[label].mean()
        > dates_by_order.size()[scored_pdf.index].rank()[label].mean()
    )


def test_return_risk_does_not_leak_holdout_labels(spark, exports):
    lines_df = read_staged_lines(spark, f"{exports}/sf0.001")
    returns_df = read_dataset(spark, f"{exports}/sf0.001", "return_sheet")
    scored_df = score_orders_from_cutoff(lines_df, returns_df, estimates.RISK_CUTOFF)
    scored_without_labels_df = score_orders_from_cutoff(
        lines_df,
        returns_df.join(scored_df, "order_id", "left_anti"),
        estimates.RISK_CUTOFF,
    )
    assert_same_rows(
        collect_sorted(scored_without_labels_df, "order_id", "risk"),
        collect_sorted(scored_df, "order_id", "risk"),
    )


def test_return_risk_is_a_probability_for_edge_cases_and_empty_history(
    spark, awkward_dir
):
    no_history_df = score_orders_from_cutoff(
        make_staged_orders_df(spark, line(1)),
        make_df(spark, "return_sheet", []),
        date(2020, 1, 1),
    )
    risks = collect_sorted(
        no_history_df.union(estimates.return_risk_model(spark, awkward_dir)), "risk"
    )
    assert len(risks) > 1 and all(0 < risk < 1 for (risk,) in risks)


def test_forecast_beats_seasonal_naive_baseline(spark, exports):
    scores_pdf = estimates.forecast_backtest(spark, f"{exports}/sf0.1").toPandas()
    means_pdf = scores_pdf.groupby("level").mean(numeric_only=True)
    assert sorted(set(scores_pdf.month)) == [
        f"2024-{month:02}" for month in range(7, 13)
    ]
    assert (means_pdf.error_pct < means_pdf.naive_error_pct).all()
    assert (means_pdf.covered_pct > 65).all()


def test_forecast_captures_trend_and_seasonality_and_ignores_outlier_dates(spark):
    def monthly_sales(month_no: int) -> float:
        return (1000 + 10 * month_no) * (1.5 if month_no % 12 == 1 else 1)

    history = [
        line(
            n,
            order_date=date(2021 + n // 12, n % 12 + 1, 9),
            product_name=name,
            sales=share * monthly_sales(n),
        )
        for n in range(48)
        for name, share in (("Bench", 0.25), ("Hose", 0.75))
    ]
    outliers = [
        line(-1, order_date=date(1999, 12, 31)),
        line(-2, order_date=date(2031, 1, 1)),
    ]
    forecast_df = forecast_sales(
        make_staged_orders_df(spark, *history, *outliers), months_ahead=2
    )
    assert collect_sorted(forecast_df, "label", "month", "forecast_sales") == [
        (
            label,
            f"2025-0{n + 1}",
            pytest.approx(share * monthly_sales(48 + n), rel=0.04),
        )
        for label, share in (("Bench", 0.25), ("Hose", 0.75), ("Trade", 1))
        for n in range(2)
    ]


def test_forecast_starts_after_last_active_month_by_default(spark, exports):
    lines_df = read_staged_lines(spark, f"{exports}/sf0.01")
    shifted_date = expr(
        "IF(year(order_date) = 2024, add_months(order_date, 13), order_date)"
    )
    with_gap_df = lines_df.withColumn("order_date", shifted_date)
    low_volume_df = lines_df.where("year(order_date) < 2024 OR row_id % 10 = 0")

    def collect_months(df) -> list[tuple]:
        return collect_sorted(df.select("month").distinct())

    assert collect_months(forecast_sales(with_gap_df, 1)) == [("2026-02",)]
    assert collect_months(backtest(with_gap_df, 1)) == [("2026-01",)]
    assert collect_months(forecast_sales(low_volume_df, 1)) == [("2025-01",)]
    assert collect_months(forecast_sales(lines_df, 1, start=date(2023, 7, 15))) == [
        ("2023-07",)
    ]


def test_forecast_fits_a_separate_trend_per_series(spark):
    history = [
        line(
            n,
            order_date=date(2021 + n // 12, n % 12 + 1, 9),
            product_name=name,
            sales=sales,
        )
        for n in range(48)
        for name, sales in (("Falling", 1000 - 20 * n), ("Rising", 20 + 20 * n))
    ]
    discontinued_line = line(-1, order_date=date(2010, 1, 1), product_name="Gone")
    forecast_df = forecast_sales(
        make_staged_orders_df(spark, *history, discontinued_line), months_ahead=3
    )
    expected = {"Falling": (40, 20, 0), "Gone": (0, 0, 0), "Rising": (980, 1000, 1020)}
    products_df = forecast_df.where("level = 'product_name'")
    assert collect_sorted(products_df, "label", "months_ahead", "forecast_sales") == [
        (label, horizon, pytest.approx(sales, abs=10))
        for label, expected_sales in expected.items()
        for horizon, sales in enumerate(expected_sales, 1)
    ]


def test_return_risk_learns_from_a_rare_category(spark):
    modes = [f"Mode {n % 50}" for n in range(2000)] + ["Rare"] * 25
    train_lines = [
        line(n, order_id=f"O-{n}", ship_mode=mode) for n, mode in enumerate(modes)
    ]
    holdout_lines = [
        line(0, order_id=mode, ship_mode=mode, order_date=date(2024, 5, 1))
        for mode in ("Mode 1", "Rare", "Unseen")
    ]
    returned_ids = [*range(0, 2000, 23), *range(2000, 2025)]
    return_rows = ({"order_id": f"O-{n}", "returned": "Yes"} for n in returned_ids)
    lines_df = make_staged_orders_df(spark, *train_lines, *holdout_lines)
    returns_df = make_df(spark, "return_sheet", return_rows)
    scored_df = score_orders_from_cutoff(lines_df, returns_df, estimates.RISK_CUTOFF)
    risk = dict(collect_sorted(scored_df, "order_id", "risk"))
    assert risk["Rare"] > 0.5 > 0.2 > max(risk["Mode 1"], risk["Unseen"])


def test_constant_discount_yields_null_regression_across_partitions(spark):
    lines_df = spark.range(60_011, numPartitions=7).selectExpr(
        "'Any' AS category",
        "string(pmod(hash(id), 20)) AS subcategory",
        "CAST(IF(pmod(hash(id), 2) = 0, 0.1, 0.2) AS DECIMAL(20,4)) AS discount",
        "100 AS sales",
        "id % 37 AS profit",
    )
    fits_df = discount_margin_fit(lines_df)
    assert (
        collect_sorted(fits_df, "intercept", "slope", "break_even_discount")
        == [(None,) * 3] * 20
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.customer_value_segments,
        estimates.return_risk_model,
        estimates.monthly_sales_forecast,
        estimates.forecast_backtest,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
