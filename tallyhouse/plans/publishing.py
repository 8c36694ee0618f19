"""Publish reports to the mart layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.money import MONEY, sum_amounts
from tallyhouse.layout import Layout
from tallyhouse.models import discounts, forecast, segments
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.plans.staging import get_staging_table
from tallyhouse.plans.star import Star
from tallyhouse.reports import customers, estimates, mart, quality, trends
from tallyhouse.reports.sales import STANDARD_REPORTS, monthly_sales_by_product
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.releases import Release
from tallyhouse.sources.tables import NO_LOAD, RefreshTable, Table, UpsertTable
from tallyhouse.warehouse import Warehouse

LINE_REPORTS = {
    "sales_rollup": trends.sales_rollup,
    "top_products_by_month": trends.top_products_by_month,
    "monthly_growth_by_segment": trends.monthly_growth_by_segment,
    "customer_sales_concentration": customers.sales_concentration,
    "customer_history": customers.customer_history,
    "customer_identity_groups": customers.identity_groups,
    "dimension_conflicts": quality.dimension_conflicts,
    "dimension_sizes": estimates.dimension_sizes,
    "frequent_keys": estimates.frequent_keys,
    "order_margin_quantiles": estimates.order_margin_quantiles,
    "customer_value_segments": segments.value_segments,
    "discount_margin_fit": discounts.discount_margin_fit,
    "sales_forecast": forecast.forecast_sales,
    "forecast_backtest": forecast.backtest,
}
STAR_REPORTS = {
    "quarterly_sales": mart.quarterly_sales,
    "shipping_by_state": mart.shipping_by_state,
    "daily_sales": mart.daily_sales,
}

# Pre-aggregation grains, each mapped to the reports that share it instead of scanning order lines.
_GRAINS = {
    ("customer_name",): (
        "sales_by_customer",
        "customer_sales_profit",
        "customer_ranking",
    ),
    ("trunc(order_date, 'month') AS order_date", "segment", "category", "region"): (
        "profit_by_segment",
        "margin_by_segment",
        "monthly_sales_by_segment",
        "sales_by_category",
        "sales_by_region",
    ),
}

_MONTHLY_KEY = ["month", "product_name"]
_MONTHLY_LAYOUT = Layout.of(
    {"month": "string", "product_name": "string", "sales": MONEY, "status": "string"}
)


def publish_reports(
    warehouse: Warehouse, table_name: str = "orders"
) -> dict[str, DataFrame]:
    """Publish the ten standard reports as mart tables of the same names and return them.

    All are computed from one staging snapshot and atomically replace the previous release.
    """
    snapshot = get_staging_table(warehouse, table_name).snapshot()
    release = Release.begin(get_reports_pointer(warehouse))
    views = get_report_views(warehouse)

    def write_report(view: Table, source: DataFrame) -> DataFrame:
        report = STANDARD_REPORTS[view.name](source)
        table = release.part(view)
        table.create(Layout.from_schema(report.schema))
        table.append(report)
        return table.read()

    def preaggregate(*grain: str) -> DataFrame:
        return materialize(
            snapshot.rows.groupBy(*map(expr, grain)).agg(
                *sum_amounts("sales", "profit")
            )
        )

    with scratch_scope(warehouse.spark):
        aggregates = run_concurrently(
            warehouse.spark, *(partial(preaggregate, *grain) for grain in _GRAINS)
        )
        sources = {
            name: df
            for names, df in zip(_GRAINS.values(), aggregates)
            for name in names
        }
        actions = (
            partial(write_report, view, sources.get(view.name, snapshot.rows))
            for view in views
        )
        reports = run_concurrently(warehouse.spark, *actions)
    release.publish(snapshot.last_load)
    for view in views:
        if not view.exists():
            release.define(view, release.part(view))
    return dict(zip(STANDARD_REPORTS, reports))


def get_reports_pointer(warehouse: Warehouse) -> Table:
    return warehouse.table(Table, warehouse.mart, "reports_release")


def get_report_views(warehouse: Warehouse) -> list[Table]:
    return [warehouse.table(Table, warehouse.mart, name) for name in STANDARD_REPORTS]


def store_report(
    warehouse: Warehouse, name: str, table_name: str = "orders"
) -> DataFrame:
    """Write a ``STAR_REPORTS`` or ``LINE_REPORTS`` report to mart table ``name`` and return it."""
    if name in STAR_REPORTS:
        build_report = STAR_REPORTS[name]
        source = Star.current(warehouse).read()
    else:
        build_report = LINE_REPORTS[name]
        source = get_staging_table(warehouse, table_name).snapshot().rows
    table = warehouse.table(RefreshTable, warehouse.mart, name)
    with scratch_scope(warehouse.spark):
        table.replace(build_report(source))
    return table.read()


def refresh_monthly_sales(
    warehouse: Warehouse, table_name: str = "orders", full_refresh: bool = False
) -> DataFrame:
    """Incrementally merge new staging loads into the monthly product report and return it.

    Only groups with new order lines are upserted, including late arrivals for any past month. They
    are written under the ID of the last staging load they include, so no line is counted twice.
    ``status`` shows how the latest merge affected each group: ``new``, ``updated`` or ``kept``.

    The report is rebuilt if staging was corrected since the last merge or ``full_refresh`` is set.
    """
    staging = get_staging_table(warehouse, table_name)
    report = warehouse.table(
        UpsertTable, warehouse.mart, "monthly_product_sales", key=_MONTHLY_KEY
    )
    report.create(_MONTHLY_LAYOUT)
    last_merged_load = report.changes.last_load()
    new_lines, last_load, _ = staging.snapshot(after=last_merged_load)

    if (
        full_refresh
        or last_merged_load == NO_LOAD
        or staging.corrected_since(last_merged_load)
    ):
        all_lines, last_load, _ = staging.snapshot()
        monthly_sales = monthly_sales_by_product(all_lines)
        report.replace(monthly_sales.selectExpr("*", "'new' AS status"), last_load)
    elif last_merged_load < last_load:
        incremental_sales = monthly_sales_by_product(new_lines)
        existing_rows = prefilter_by_keys(
            report.read(), incremental_sales, _MONTHLY_KEY
        )
        previous_sales = existing_rows.selectExpr(*_MONTHLY_KEY, "sales AS earlier")
        report.upsert(
            incremental_sales.join(previous_sales, _MONTHLY_KEY, "left").selectExpr(
                *_MONTHLY_KEY,
                f"CAST(sales + coalesce(earlier, 0) AS {MONEY}) AS sales",
                "IF(earlier IS NULL, 'new', 'updated') AS status",
            ),
            last_load,
        )
    return report.read_loads().selectExpr(
        *_MONTHLY_KEY, "sales", f"IF(load_id = {last_load}, status, 'kept') AS status"
    )
