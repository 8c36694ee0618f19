"""Verify that the star schema and reports are published atomically, with stable surrogate keys."""

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.operators.dimensions import (
    CUSTOMER,
    MEASURES_IN_RANGE,
    GEO,
    with_dimension_keys,
)
from tallyhouse.plans.audit import Run, job_log
from tallyhouse.plans.publishing import publish_reports, refresh_monthly_sales
from tallyhouse.plans.star import STAR_JOB, Star, run_star_job, update_star
from tallyhouse.queries.common import read_staged_lines
from tallyhouse.queries.star import (
    CORRECTED_FACT_SQL,
    DENORMALIZED_FACT_SQL,
    propagate_corrections,
)
from tallyhouse.reports.mart import (
    ReferentialIntegrityError,
    check_foreign_keys,
    denormalize_fact,
)
from tallyhouse.sources.keyed_tables import Snapshot
from tallyhouse.sources.tables import LoadTable
from tests.comparison import (
    assert_consecutive_keys,
    assert_matches_sql,
    get_query_plan,
    collect_sorted,
)
from tests.samples import line, make_staged_orders_df
from tests.stops import InjectedFailure, stop_at


def read_and_verify_customer_keys(warehouse) -> list[tuple]:
    """Assert that fact keys are consecutive and return each line's customer surrogate key and ID."""
    joined_df = warehouse.spark.sql(f"""SELECT * FROM {warehouse.mart}.sales_fact
        FULL JOIN {warehouse.core}.customer_dim USING (cust_id)""")
    assert_consecutive_keys(joined_df, "sales_id")
    return collect_sorted(joined_df, "row_id", "cust_id", "customer_id")


def test_failed_rebuild_keeps_previous_star_readable(spark, warehouse, orders):
    orders.append(make_staged_orders_df(spark, line(5, customer_id="B")))
    run_star_job(warehouse)
    orders.append(make_staged_orders_df(spark, line(1, customer_id="A")))

    with pytest.raises(InjectedFailure), stop_at(
        LoadTable, "attach", "sales_fact_releases"
    ):
        run_star_job(warehouse)
    assert read_and_verify_customer_keys(warehouse) == [(5, 101, "B")]
    assert collect_sorted(
        job_log(warehouse).read(), "job_id", "rows_count", "errore"
    ) == [(1002, 0, "made-up stop")]

    run_star_job(warehouse)
    assert read_and_verify_customer_keys(warehouse) == [(1, 101, "A"), (5, 102, "B")]
    assert collect_sorted(
        job_log(warehouse).read(), "job_id", "rows_count", "errore"
    ) == [(1002, 2, " ")]


def test_incremental_update_preserves_keys_and_recovers_from_failure(
    spark, warehouse, orders
):
    orders.append(
        make_staged_orders_df(spark, line(5, customer_id="B", postal_code=None))
    )
    run_star_job(warehouse)
    orders.append(
        make_staged_orders_df(
            spark, line(1, customer_id="A"), line(2, customer_id="B", sales=100000)
        )
    )
    with pytest.raises(InjectedFailure), stop_at(
        LoadTable, "attach", "sales_fact_releases"
    ):
        update_star(warehouse)
    orders.append(
        make_staged_orders_df(
            spark,
            line(3, customer_id="B", postal_code=None, quantity=2.5, discount=0.125),
        )
    )

    added_df = update_star(warehouse)
    assert collect_sorted(
        added_df, "row_id", "new_customer", "new_geo", "quantity", "discount"
    ) == [
        (1, True, True, 2, 0),
        (3, False, False, 3, Decimal("0.13")),
    ]
    assert update_star(warehouse).count() == 0
    assert read_and_verify_customer_keys(warehouse) == [
        (1, 102, "A"),
        (3, 101, "B"),
        (5, 101, "B"),
    ]
    assert_consecutive_keys(added_df, "sales_id", 102)
    rejects_df = Star.current(warehouse).read().rejects
    assert collect_sorted(rejects_df, "row_id", "faults") == [(2, "sales:out_of_range")]


def test_missing_and_duplicate_dimension_members_fail_foreign_key_check(
    spark, warehouse, orders
):
    orders.append(make_staged_orders_df(spark, line(1)))
    star = run_star_job(warehouse).read()
    check_foreign_keys(star)
    geo_df = star.members[GEO]
    customer_df = star.members[CUSTOMER]
    invalid_members = {
        **star.members,
        GEO: geo_df.limit(0),
        CUSTOMER: customer_df.union(customer_df),
    }
    with pytest.raises(ReferentialIntegrityError, match="cust_id.*geo_id"):
        check_foreign_keys(replace(star, members=invalid_members))


def test_task_retries_do_not_change_star_output(
    spark, warehouse, awkward_dir, as_if_large
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    lines_df = read_staged_lines(spark, awkward_dir)
    star = Star.begin(warehouse)
    star.add_lines(
        Snapshot(lines_df.mapInArrow(fail_on_first_attempt, lines_df.schema), 0, True),
        Run(STAR_JOB),
    )
    fact_df = denormalize_fact(star.read())
    assert_matches_sql(fact_df.drop("sales_id"), DENORMALIZED_FACT_SQL, awkward_dir)
    assert_consecutive_keys(fact_df, "sales_id")


def test_reports_are_published_atomically(spark, warehouse, orders):
    def get_sales_totals() -> list:
        report_names = ("sales_by_region", "customer_ranking")
        return [
            spark.sql(f"SELECT sum(sales) FROM {warehouse.mart}.{name}").first()[0]
            for name in report_names
        ]

    orders.append(make_staged_orders_df(spark, line(1)))
    publish_reports(warehouse)
    orders.append(make_staged_orders_df(spark, line(2)))
    with pytest.raises(InjectedFailure), stop_at(
        LoadTable, "write", "customer_ranking_releases"
    ):
        publish_reports(warehouse)
    assert get_sales_totals() == [100, 100]
    publish_reports(warehouse)
    assert get_sales_totals() == [200, 200]


def get_shuffled_columns(df) -> set[str]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_dimension_key_lookup_does_not_shuffle_text_columns(spark, as_if_large):
    lines_df = make_staged_orders_df(spark, line(1), line(2, customer_id="B"), line(3))
    keyed_df = with_dimension_keys(lines_df, {CUSTOMER: CUSTOMER.build(lines_df)})
    shuffled_columns = get_shuffled_columns(keyed_df)
    assert "row_id" in shuffled_columns and "customer_name" not in shuffled_columns
    assert collect_sorted(keyed_df, "row_id", "cust_id") == [
        (1, 102),
        (2, 101),
        (3, 102),
    ]


def test_dimension_key_lookup_handles_hash_collisions(spark, as_if_large):
    lines_df = make_staged_orders_df(spark, line(1), line(2, customer_id="B"))
    with patch.object(F, "xxhash64", lambda *cols: lit(0)):
        keyed_df = with_dimension_keys(lines_df, {CUSTOMER: CUSTOMER.build(lines_df)})
    assert collect_sorted(keyed_df, "row_id", "cust_id") == [(1, 102), (2, 101)]


def test_corrected_fact_is_denormalized_without_shuffling_fact_rows(
    spark, awkward_dir, beyond_threshold
):
    fact_df = propagate_corrections(spark, awkward_dir)
    assert "order_id" not in get_shuffled_columns(fact_df)
    assert_matches_sql(
        fact_df.drop("sales_id", "old_sales_id"), CORRECTED_FACT_SQL, awkward_dir
    )
    previously_loaded_df = read_staged_lines(spark, awkward_dir).filter(
        MEASURES_IN_RANGE
    )
    unchanged_key_df = fact_df.filter("sales_id = old_sales_id")
    assert collect_sorted(unchanged_key_df) == collect_sorted(
        fact_df.join(previously_loaded_df, "row_id", "semi")
    )
