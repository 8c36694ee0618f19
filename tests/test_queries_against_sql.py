"""Verify that each query with a SQL equivalent matches DuckDB's columns, types and rows."""

import pytest

from tallyhouse.queries import (
    estimates,
    files,
    loads,
    runs,
    sales,
    star,
    steps,
    streams,
)
from tests.comparison import assert_consecutive_keys, assert_matches_sql, connect_duckdb

SQL_EQUIVALENTS = {
    sales.profit_by_segment: sales.PROFIT_BY_SEGMENT_SQL,
    sales.margin_by_segment: sales.MARGIN_BY_SEGMENT_SQL,
    sales.margin_by_order: sales.MARGIN_BY_ORDER_SQL,
    sales.sales_by_customer: sales.SALES_BY_CUSTOMER_SQL,
    sales.monthly_sales_by_segment: sales.MONTHLY_SALES_BY_SEGMENT_SQL,
    sales.monthly_sales_by_product: sales.MONTHLY_SALES_BY_PRODUCT_SQL,
    sales.sales_by_category: sales.SALES_BY_CATEGORY_SQL,
    sales.sales_by_region: sales.SALES_BY_REGION_SQL,
    sales.customer_sales_profit: sales.CUSTOMER_SALES_PROFIT_SQL,
    sales.customer_ranking: sales.CUSTOMER_RANKING_SQL,
    sales.publish_sales_reports: sales.PUBLISHED_REPORTS_SQL,
    sales.refresh_monthly_sales: sales.REFRESHED_MONTHLY_SALES_SQL,
    sales.sales_rollup: sales.SALES_ROLLUP_SQL,
    sales.top_products_by_month: sales.TOP_PRODUCTS_BY_MONTH_SQL,
    sales.monthly_growth_by_segment: sales.MONTHLY_GROWTH_BY_SEGMENT_SQL,
    sales.customer_sales_concentration: sales.CUSTOMER_SALES_CONCENTRATION_SQL,
    sales.customer_identity_groups: sales.CUSTOMER_IDENTITY_GROUPS_SQL,
    sales.return_rate_by_category: sales.RETURN_RATE_BY_CATEGORY_SQL,
    sales.customer_history: sales.CUSTOMER_VERSIONS_SQL,
    sales.sales_by_manager: sales.SALES_BY_MANAGER_SQL,
    files.extract_orders_to_csv: files.ORDERS_EXTRACT_SQL,
    loads.insert_if_absent: loads.STAGING_AFTER_INSERT_SQL,
    loads.merge_order_corrections: loads.STAGING_AFTER_MERGE_SQL,
    loads.load_by_key_comment: loads.ADDED_KEYS_SQL,
    loads.check_constraints: loads.CONSTRAINT_VIOLATIONS_SQL,
    loads.quarantine_order_rows: loads.QUARANTINED_ROWS_SQL,
    loads.load_outcomes_by_extract: loads.LOAD_OUTCOMES_SQL,
    loads.snapshot_changes: loads.SNAPSHOT_CHANGES_SQL,
    loads.dimension_conflicts: loads.DIMENSION_CONFLICTS_SQL,
    loads.impute_postal_code: loads.IMPUTED_POSTAL_CODES_SQL,
    loads.fill_manager_and_returned: loads.FILLED_LINES_SQL,
    star.customer_dim: star.CUSTOMER_DIM_SQL,
    star.shipping_dim: star.SHIPPING_DIM_SQL,
    star.geo_dim: star.GEO_DIM_SQL,
    star.product_dim: star.PRODUCT_DIM_SQL,
    star.calendar_dim: star.CALENDAR_DIM_SQL,
    star.surrogate_keys: star.SURROGATE_KEYS_SQL,
    star.star_reconciliation: star.STAR_RECONCILIATION_SQL,
    star.star_quarterly_sales: star.QUARTERLY_SALES_SQL,
    star.star_shipping_by_state: star.SHIPPING_BY_STATE_SQL,
    star.star_daily_sales: star.DAILY_SALES_SQL,
    runs.run_status_json: runs.RUN_STATUS_SQL,
    runs.run_error_event: runs.ERROR_EVENTS_SQL,
    runs.run_log_upsert: runs.UPSERTED_LOG_SQL,
    runs.logged_step_times: runs.LOGGED_STEP_TIMES_SQL,
    runs.step_time_profile: runs.STEP_TIME_PROFILE_SQL,
    runs.rows_added_per_run: runs.ROWS_ADDED_PER_RUN_SQL,
    runs.job_failure_streaks: runs.FAILURE_STREAKS_SQL,
    streams.stream_insert_if_absent: streams.ADDED_LINES_SQL,
    streams.stream_monthly_sales_by_segment: streams.SEGMENT_MONTHS_SQL,
    streams.stream_returned_orders: streams.RETURNED_ORDERS_SQL,
    streams.stream_run_log: runs.LATEST_RUNS_SQL,
    estimates.discount_margin_fit: estimates.DISCOUNT_MARGIN_FIT_SQL,
    steps.table_scan: steps.LINE_AMOUNTS_SQL,
    steps.csv_sink: steps.CSV_ROUND_TRIP_SQL,
    steps.dates_to_iso: steps.ISO_DATES_SQL,
    steps.conform_to_schema: steps.CONFORMED_ROWS_SQL,
    steps.anti_join_new_keys: steps.NEW_KEYS_SQL,
    steps.filter_by_key: steps.REPORTING_JOBS_SQL,
    steps.table_row_count: steps.ROW_COUNTS_SQL,
    steps.distinct_members: steps.MEMBER_COUNTS_SQL,
    steps.join_shipping: steps.LINE_SHIPPING_KEYS_SQL,
    steps.join_geo: steps.LINE_GEO_KEYS_SQL,
    steps.join_product: steps.LINE_PRODUCT_KEYS_SQL,
    steps.join_customer: steps.LINE_CUSTOMER_KEYS_SQL,
    steps.month_label: steps.ORDER_MONTHS_SQL,
    steps.date_key: steps.DATE_KEYS_SQL,
    steps.date_parts: steps.DATE_PARTS_SQL,
    steps.weekday_name: steps.WEEKDAY_SALES_SQL,
    steps.leap_flag: steps.LEAP_FLAGS_SQL,
    steps.date_series: steps.OPEN_LINES_SQL,
    steps.round_decimal: steps.ROUNDED_AMOUNTS_SQL,
    steps.percent_ratio: steps.LINE_MARGINS_SQL,
    steps.value_casts: steps.NARROWED_VALUES_SQL,
    steps.elapsed_label: steps.STEP_ELAPSED_TIMES_SQL,
}

# Queries that go beyond a simple aggregation or must return rows even for empty input.
EMPTY_INPUT_QUERIES = [
    sales.sales_rollup,
    sales.customer_sales_concentration,
    sales.customer_identity_groups,
    sales.refresh_monthly_sales,
    loads.check_constraints,
    loads.merge_order_corrections,
    files.extract_orders_to_csv,
    star.star_daily_sales,
    runs.run_log_upsert,
    runs.job_failure_streaks,
]


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_matches_sql_on_exported_tables(spark, exports, query):
    data_dir = f"{exports}/sf0.001"
    assert_matches_sql(query(spark, data_dir), SQL_EQUIVALENTS[query], data_dir)


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_matches_sql_on_edge_case_tables_treated_as_large(
    spark, awkward_dir, as_if_large, query
):
    assert_matches_sql(query(spark, awkward_dir), SQL_EQUIVALENTS[query], awkward_dir)


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_EQUIVALENTS[query], empty_dir)


@pytest.fixture(params=["exported", "awkward and taken as large"])
def data_dir(request, exports, awkward_dir) -> str:
    if request.param == "exported":
        return f"{exports}/sf0.001"
    request.getfixturevalue("as_if_large")
    return awkward_dir


def get_first_unused_key(data_dir: str) -> int:
    return 101 + len(connect_duckdb(data_dir).execute(star.SALES_FACT_SQL).fetchall())


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(star.sales_fact, star.SALES_FACT_SQL, id="fact"),
        pytest.param(star.etl_star_schema, star.REBUILT_STAR_SQL, id="rebuild"),
        pytest.param(
            streams.stream_sales_fact, star.DENORMALIZED_FACT_SQL, id="stream"
        ),
    ],
)
def test_new_fact_table_surrogate_keys_start_at_101(spark, data_dir, query, sql):
    fact_df = query(spark, data_dir)
    assert_matches_sql(fact_df.drop("sales_id"), sql, data_dir)
    assert_consecutive_keys(fact_df, "sales_id")


def test_incremental_fact_rows_continue_surrogate_key_sequence(spark, data_dir):
    added_df = star.star_incremental_update(spark, data_dir)
    assert_matches_sql(added_df.drop("sales_id"), star.ADDED_FACT_ROWS_SQL, data_dir)
    assert_consecutive_keys(added_df, "sales_id", get_first_unused_key(data_dir))


def test_corrected_fact_rows_preserve_surrogate_keys(spark, data_dir):
    fact_df = star.propagate_corrections(spark, data_dir)
    assert_matches_sql(
        fact_df.drop("sales_id", "old_sales_id"), star.CORRECTED_FACT_SQL, data_dir
    )
    assert fact_df.filter("sales_id != old_sales_id").isEmpty()
    assert_consecutive_keys(
        fact_df.filter("old_sales_id IS NULL"),
        "sales_id",
        get_first_unused_key(data_dir),
    )
