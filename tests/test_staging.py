"""Verify that staging loads are idempotent and recover from failures without lost or duplicate rows."""

import json
from pathlib import Path

import pytest

from tallyhouse.layout import KEY_TAG
from tallyhouse.operators.cleaning import normalize_headers
from tallyhouse.plans.audit import job_log, get_job_log_entry
from tallyhouse.plans.backfills import backfill
from tallyhouse.plans.daily import run_daily
from tallyhouse.plans.file_loads import load_sheet, scan_sheet, store_delivery_audit
from tallyhouse.plans.orders_job import get_extract_table, run_orders_job
from tallyhouse.plans.staging import create_staging_tables, get_staging_table
from tallyhouse.queries import loads
from tallyhouse.schemas import ORDER_SHEET
from tallyhouse.sources.tables import LoadTable, RefreshTable
from tests.comparison import collect_sorted
from tests.samples import write_orders_workbook, line, make_orders_sheet, make_workbook
from tests.stops import InjectedFailure, stop_at


def test_staging_metadata_matches_stored_tables(spark, exports):
    metadata_df = loads.create_staging_tables(spark, f"{exports}/sf0.001")
    table_sizes_df = metadata_df.groupBy("table_name", "table_rows").count()
    assert collect_sorted(table_sizes_df) == [
        ("orders", 1500, 23),
        ("people", 0, 2),
        ("returns", 0, 2),
    ]
    assert collect_sorted(
        metadata_df.dropna(subset="key_comment").drop("table_rows")
    ) == [
        ("orders", "row_id", 1, KEY_TAG, True, None),
        ("people", "person", 1, KEY_TAG, True, 17),
        ("returns", "order_id", 2, KEY_TAG, True, 14),
    ]
    nullable_columns = collect_sorted(metadata_df.filter("NOT required"), "column_name")
    assert nullable_columns == [("persone",), ("postal_code",), ("returned",)]


@pytest.fixture
def inbox(tmp_path) -> Path:
    write_orders_workbook(
        tmp_path, "1.xlsx", line(1), line(2, city="Burlington", postal_code=None)
    )
    write_orders_workbook(
        tmp_path,
        "2.xlsx",
        line(3),
        line(4, sales="lots", region="too wide"),
        line(None),
    )
    write_orders_workbook(tmp_path, "10.xlsx", line(2), line(3, sales=7))
    (tmp_path / "11.xlsx").write_bytes(
        make_workbook({"Old": make_orders_sheet(line(9))})
    )
    (tmp_path / "12.xlsx").write_bytes(b"")
    return tmp_path


@pytest.mark.parametrize(
    "stopped_table", ["orders_deliveries", "orders_releases", "logs_changes"]
)
def test_orders_job_resumes_after_failure(warehouse, orders, inbox, stopped_table):
    with pytest.raises(InjectedFailure), stop_at(LoadTable, "attach", stopped_table):
        run_orders_job(warehouse, str(inbox))
    if stopped_table != "logs_changes":
        assert orders.read().count() == 0
        failure_entry = (
            1001,
            "1001_ETL_orders",
            0,
            "made-up stop",
            '{"error": "made-up stop"}',
        )
        assert collect_sorted(job_log(warehouse).read()) == [failure_entry]

    run_orders_job(warehouse, str(inbox))
    stored_rows = collect_sorted(orders.read(), "row_id", "postal_code", "sales")
    assert stored_rows == [(1, 97301, 100), (2, 5401, 100), (3, 97301, 7)]
    assert orders.added_rows().count() == 3
    assert collect_sorted(
        get_job_log_entry(job_log(warehouse), 1001), "rows_count", "errore"
    ) == [(3, " ")]
    audit_df = store_delivery_audit(warehouse)
    assert collect_sorted(
        audit_df,
        "file_id",
        "outcome",
        "reason",
        "rows_read",
        "rows_added",
        "staging_rows",
    ) == [
        (1, "loaded", None, 2, 2, 2),
        (2, "bad_row", "row 3: region:too_long,sales:wrong_type", 3, 0, 2),
        (10, "loaded", None, 2, 1, 3),
        (11, "no_sheet", "no sheet", 0, 0, 3),
        (12, "unreadable", "unreadable", 0, 0, 3),
    ]


def test_rerun_extracts_only_new_and_replaced_files(warehouse, orders, inbox):
    run_orders_job(warehouse, str(inbox))
    write_orders_workbook(inbox, "2.xlsx", line(3), line(4))
    run_orders_job(warehouse, str(inbox))
    assert collect_sorted(
        get_extract_table(warehouse).read(), "source_file_id", "row_id"
    ) == [(2, 3), (2, 4)]

    load_sheet(orders, str(inbox), "Old")
    assert collect_sorted(orders.read(), "row_id", "sales") == [
        (1, 100),
        (2, 100),
        (3, 7),
        (4, 100),
        (9, 100),
    ]


def test_scan_sheet_reports_skipped_workbooks(warehouse, inbox):
    skipped_table = warehouse.table(RefreshTable, warehouse.audit, "skipped")
    assert scan_sheet(str(inbox), "Orders", ORDER_SHEET, skipped_table).count() == 7
    assert collect_sorted(skipped_table.read(), "file_id", "problem") == [
        (11, "no_sheet"),
        (12, "unreadable"),
    ]


def test_daily_run_aborts_on_first_failed_job(warehouse, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_daily(warehouse, f"{tmp_path}/nowhere")
    (log_entry,) = job_log(warehouse).read().collect()
    assert (log_entry.job_id, json.loads(log_entry.etl_status)) == (
        1001,
        {"error": log_entry.errore},
    )
