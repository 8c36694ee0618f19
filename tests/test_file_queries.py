"""The workbook and CSV queries match a pure-Python reference loader."""

import json
import math
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime

import pytest

from tallyhouse.queries import files, streams
from tallyhouse.schemas import ORDER_SHEET, ORDERS, PEOPLE, RETURNS
from tests import plain_loader as plain
from tests.comparison import assert_same_rows


@pytest.fixture(params=["exported", "awkward"])
def data_dir(request, exports, awkward_dir) -> str:
    return f"{exports}/sf0.01" if request.param == "exported" else awkward_dir


def load_orders(data_dir, workbooks, repair=False):
    return plain.load(
        workbooks,
        "Orders",
        ORDERS,
        "row_id",
        plain.table(data_dir, "staged_orders"),
        repair,
    )


def test_sheet_scan(spark, data_dir):
    sheets = {
        file_id: workbook["Orders"]
        for file_id, workbook in plain.workbooks(data_dir).items()
        if "Orders" in (workbook or {})
    }
    expected = [
        (file_id, row_no, *sheet.typed(row, ORDER_SHEET).values())
        for file_id, sheet in sheets.items()
        for row_no, row in sheet.rows.items()
    ]
    assert_same_rows(files.xlsx_sheet_scan(spark, data_dir).collect(), expected)


def test_csv_scan(spark, data_dir):
    expected = [
        (
            file_id,
            record_no,
            row is None,
            *extract["Orders"].typed(row, ORDER_SHEET).values(),
        )
        for file_id, extract in plain.csv_extracts(data_dir).items()
        for record_no, row in (extract["Orders"].rows.items() if extract else ())
    ]
    assert_same_rows(files.csv_scan(spark, data_dir).collect(), expected)


def parse_column(texts: list[str], has_nulls: bool) -> tuple[str, list]:
    candidate_types = [
        (
            "bigint",
            r"[+-]?\d+",
            int,
            lambda value: not has_nulls and -(2**63) <= value < 2**63,
        ),
        ("double", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float, math.isfinite),
        ("date", r"\d{4}-\d\d-\d\d", date.fromisoformat, bool),
    ]
    for sql_type, pattern, parse, is_valid in candidate_types:
        with suppress(ValueError):
            if all(
                re.fullmatch(pattern, text, re.ASCII) and is_valid(parse(text))
                for text in texts
            ):
                return sql_type, list(map(parse, texts))
    return "string", texts


def test_csv_import_with_inferred_schema(spark, data_dir):
    columns, record_count = defaultdict(dict), 0
    for file_id, extract in plain.csv_extracts(data_dir).items():
        sheet = extract["Orders"] if extract else plain.Sheet({}, {})
        first_column_by_name = {
            name: column_no for column_no, name in reversed(sheet.names.items()) if name
        }
        for record_no, row in sheet.rows.items():
            record_count += row is not None
            for name, column_no in first_column_by_name.items():
                if column_no in (row or ()):
                    columns[name][file_id, record_no] = row[column_no]
    expected = []
    sql_types = ("bigint", "double", "date", "string")
    for name, cells in columns.items():
        sql_type, values = parse_column(list(cells.values()), len(cells) < record_count)
        for record_key, value in zip(cells, values):
            expected.append(
                (
                    *record_key,
                    name,
                    sql_type,
                    *(value if t == sql_type else None for t in sql_types),
                )
            )
    assert_same_rows(files.import_unknown_csv(spark, data_dir).collect(), expected)


def test_header_bindings(spark, data_dir):
    expected = []
    for file_id, workbook in plain.workbooks(data_dir).items():
        for sheet_name, layout in {
            "Orders": ORDERS,
            "People": PEOPLE,
            "Returns": RETURNS,
        }.items():
            if sheet_name not in (workbook or {}):
                continue
            seen = set()
            for column_no, name in workbook[sheet_name].names.items():
                match_status = "repeated" if name in seen else "bound"
                status = match_status if name in layout.names else "unknown"
                expected.append(
                    (
                        file_id,
                        sheet_name,
                        name,
                        column_no,
                        workbook[sheet_name].headers[column_no],
                        status,
                    )
                )
                seen.add(name)
            missing_columns = [
                field.name
                for field in layout
                if field.required and field.name not in seen
            ]
            expected += [
                (file_id, sheet_name, name, None, None, "absent")
                for name in missing_columns
            ]
    assert_same_rows(files.normalize_headers(spark, data_dir).collect(), expected)


def infer_column_type(values: list, null_count: int) -> str:
    value_types = {type(value) for value in values}
    if value_types and value_types <= {int, float}:
        fits_bigint = all(
            value == int(value) and -(2**63) <= value < 2**63 for value in values
        )
        return "bigint" if fits_bigint and not null_count else "double"
    return {(): "empty", (datetime,): "timestamp", (str,): "string"}.get(
        tuple(value_types), "mixed"
    )


def test_inferred_types(spark, data_dir):
    expected = []
    for file_id, workbook in plain.workbooks(data_dir).items():
        for sheet_name, sheet in (workbook or {}).items():
            for column_no, header in sheet.headers.items():
                values = [
                    row[column_no] for row in sheet.rows.values() if column_no in row
                ]
                null_count = len(sheet.rows) - len(values)
                expected.append(
                    (
                        file_id,
                        sheet_name,
                        column_no,
                        header,
                        len(values),
                        null_count,
                        infer_column_type(values, null_count),
                    )
                )
    assert_same_rows(files.infer_sheet_types(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "query, read, repair",
    [
        (files.load_orders_sheet, plain.workbooks, False),
        (files.etl_orders, plain.workbooks, True),
        (files.load_csv_extracts, plain.csv_extracts, False),
    ],
)
def test_order_loads(spark, data_dir, query, read, repair):
    rows, _ = load_orders(data_dir, read(data_dir), repair)
    assert_same_rows(query(spark, data_dir).collect(), [row[:-1] for row in rows])


@pytest.mark.parametrize(
    "query, sheet, layout, key",
    [
        (files.load_people, "People", PEOPLE, "person"),
        (files.load_returns, "Returns", RETURNS, "order_id"),
    ],
)
def test_lookup_table_loads(spark, data_dir, query, sheet, layout, key):
    rows, _ = plain.load(plain.workbooks(data_dir), sheet, layout, key)
    assert_same_rows(query(spark, data_dir).collect(), [row[:-1] for row in rows])


def test_reports_load_outcome_for_every_workbook(spark, data_dir):
    _, expected_outcomes = load_orders(data_dir, plain.workbooks(data_dir))
    outcomes_df = files.workbook_outcomes(spark, data_dir)
    assert_same_rows(
        outcomes_df.drop("reason").collect(),
        [outcome[:-1] for outcome in expected_outcomes],
    )
    assert all(
        (row.reason is None) == (row.outcome == "loaded")
        for row in outcomes_df.collect()
    )


def test_streaming_workbook_load(spark, data_dir):
    rows, _ = load_orders(data_dir, plain.workbooks(data_dir), repair=True)
    inserted_rows = [row for row in rows if row[-1] is not None]
    assert_same_rows(
        streams.stream_workbook_load(spark, data_dir).collect(), inserted_rows
    )


def test_daily_run_logs_both_jobs(spark, exports):
    data_dir = f"{exports}/sf0.001"
    rows, _ = load_orders(data_dir, plain.workbooks(data_dir))
    lines = [dict(zip(ORDERS.names, row)) for row in rows]
    in_range_lines = [
        line for line in lines if max(abs(line["sales"]), abs(line["profit"])) < 100000
    ]

    log = sorted(files.daily_warehouse_run(spark, data_dir).collect())
    assert [row[:4] for row in log] == [
        (1001, "1001_ETL_orders", len(lines), " "),
        (1002, "1002_ETL_sales_fact", len(in_range_lines), " "),
    ]
    steps_per_job = [json.loads(row.etl_status) for row in log]
    assert [len(steps) for steps in steps_per_job] == [4, 6]
    assert all(
        re.fullmatch(r"\d\d:\d\d:\d\d", duration)
        for steps in steps_per_job
        for duration in steps.values()
    )


@pytest.mark.parametrize(
    "query",
    [
        files.etl_orders,
        files.csv_scan,
        files.import_unknown_csv,
        streams.stream_workbook_load,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
