"""Tests for workbook and CSV decoding, using synthetic files, some deliberately corrupted."""

import os
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import DataFrame

from tallyhouse.layout import Layout
from tallyhouse.plans.csv_import import import_csv
from tallyhouse.plans.file_loads import scan_csv
from tallyhouse.schemas import ORDER_SHEET
from tallyhouse.scratch import materialize
from tallyhouse.session import setting
from tallyhouse.sources.csv_files import read_csv_blocks
from tallyhouse.sources.files import filter_new_or_modified_files, read_files
from tallyhouse.sources.sheets import ROWS_PER_BLOCK, parse_sheet_rows
from tallyhouse.sources.tables import RefreshTable
from tallyhouse.sources.xlsx import decode_workbook_blocks
from tests import plain_loader as plain
from tests.comparison import collect_sorted
from tests.samples import RawCell, make_csv_text, line, make_orders_sheet, make_workbook

CSV_FRAGMENTS = ["a", "é", ",", ",", '"', '"', '""', "\n", "\r\n", " ", "\\"]
TWO_STRING_LAYOUT = Layout.of({"x": "string", "y": "string"})
RECORD_COLUMNS = ("file_id", "row_no", "malformed", "x", "y")


def make_files_df(spark, *contents: bytes) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, content binary"
    )


@pytest.fixture
def csv_of(spark, tmp_path):
    """Return a helper that writes numbered CSV files and reads them back as blocks."""

    def write_and_read_blocks(*contents: bytes) -> DataFrame:
        for file_id, content in enumerate(contents):
            (tmp_path / f"{file_id}.csv").write_bytes(content)
        return read_csv_blocks(spark, str(tmp_path), "*.csv")

    return write_and_read_blocks


def parse_with_csv_module(contents: list[str], layout: Layout) -> list[tuple]:
    return [
        (file_id, row_no, row is None, *sheet.typed(row, layout).values())
        for file_id, sheet in enumerate(map(plain.read_csv, contents))
        for row_no, row in sheet.rows.items()
    ]


def test_decodes_escapes_in_formula_and_inline_string_cells(spark):
    text = "a_x000D__x2028__xD83C__xDF3F__x005F_x0041__xD83C_"
    cells = [f't="str"><f>A1</f><v>{text}</v>', f't="inlineStr"><is><t>{text}</t></is>']
    sheet = [["X"], *([RawCell(cell)] for cell in cells)]
    blocks_df = decode_workbook_blocks(
        make_files_df(spark, make_workbook({"S": sheet}))
    )
    decoded = collect_sorted(
        parse_sheet_rows(blocks_df, Layout.of({"x": "string"})), "x"
    )
    assert decoded == [("a\r\u2028\U0001f33f_x0041_\ufffd",)] * 2


def test_decoding_is_independent_of_string_storage_and_date_system(spark):
    source_row = line(
        1,
        order_date=datetime(2023, 1, 30, 18),
        product_name=" A <long> name\r\n",
        sales=1.00005,
    )
    variants = [
        make_workbook(
            {"Other": [["x"]], "Orders": make_orders_sheet(source_row)},
            shared_strings,
            date_1904,
        )
        for shared_strings in (True, False)
        for date_1904 in (True, False)
    ]
    df = parse_sheet_rows(
        decode_workbook_blocks(make_files_df(spark, *variants), ["Orders"]), ORDER_SHEET
    )
    expected = {
        **source_row,
        "order_date": date(2023, 1, 30),
        "sales": Decimal("1.0001"),
    }
    assert collect_sorted(df, *expected) == [tuple(expected.values())] * 4


@pytest.mark.parametrize("records", [ROWS_PER_BLOCK, 2 * ROWS_PER_BLOCK + 1])
def test_reads_all_rows_across_block_boundaries(spark, csv_of, records):
    layout = Layout.of({"n": "int"})
    sheet = [["N"], *([n] for n in range(1, records + 1))]
    csv_df = parse_sheet_rows(csv_of(make_csv_text(sheet).encode()), layout).dropna(
        subset="row_no"
    )
    xlsx_df = parse_sheet_rows(
        decode_workbook_blocks(make_files_df(spark, make_workbook({"S": sheet}))),
        layout,
    )
    assert collect_sorted(csv_df, "row_no", "n") == [(n, n) for (n,) in sheet[1:]]
    assert collect_sorted(xlsx_df, "row_no", "n") == [(n + 1, n) for (n,) in sheet[1:]]


def test_corrupt_last_row_rejects_entire_sheet(spark):
    sheet = [["N"], *([n] for n in range(ROWS_PER_BLOCK + 5)), [RawCell("><v>1")]]
    blocks_df = decode_workbook_blocks(
        make_files_df(spark, make_workbook({"Good": [["N"], [1]], "Broken": sheet})),
        ["Broken"],
    )
    assert collect_sorted(blocks_df.selectExpr("problem", "size(records)")) == [
        ("unreadable", 0)
    ]


def test_corrupt_workbooks_do_not_fail_the_job(spark):
    rng = Random(5)
    workbook = make_workbook({"Orders": make_orders_sheet(line(1))})
    offsets = [rng.randrange(len(workbook)) for _ in range(3000)]
    corrupted = [
        workbook[:offset] + bytes([rng.randrange(256)]) + workbook[offset + 1 :]
        for offset in offsets
    ]
    assert decode_workbook_blocks(
        make_files_df(spark, *corrupted), ["Orders"]
    ).count() == len(corrupted)


def test_csv_parsing_matches_stdlib_csv_module(csv_of):
    rng = Random(6)
    contents = [
        "x,y\n" + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(16)))
        for _ in range(3000)
    ]
    df = parse_sheet_rows(csv_of(*map(str.encode, contents)), TWO_STRING_LAYOUT).dropna(
        subset="row_no"
    )
    assert collect_sorted(df, *RECORD_COLUMNS) == parse_with_csv_module(
        contents, TWO_STRING_LAYOUT
    )


def test_csv_scan_reads_across_splits_and_reports_unreadable_files(
    spark, warehouse, tmp_path
):
    rng = Random(7)
    contents = [
        "\r\n\nx,y\n" + "".join(rng.choices(CSV_FRAGMENTS, k=6000)),
        make_csv_text(
            [["x", "y", "long\n" * 100], [1, "over\r\n\n" * 200, 2], [3, 4, 5]], "\r\n"
        ),
        'x,y\n1,2\n3,"never closed\n' + "4,5\n" * 300,
    ]
    for file_id, content in enumerate(
        [*map(str.encode, contents), b"x\n" * 500 + b"\xff", b""]
    ):
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    skipped_table = warehouse.table(RefreshTable, warehouse.audit, "skipped")
    with (
        setting(spark, "spark.sql.sources.binaryFile.maxLength", "100"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "211"),
    ):
        rows = collect_sorted(
            scan_csv(str(tmp_path), TWO_STRING_LAYOUT, skipped_table), *RECORD_COLUMNS
        )
    assert rows == parse_with_csv_module(contents, TWO_STRING_LAYOUT)
    assert collect_sorted(skipped_table.read(), "file_id", "problem") == [
        (3, "unreadable"),
        (4, "unreadable"),
    ]


def test_csv_handles_bom_and_large_fields_and_rejects_non_utf8(csv_of):
    large_field = 'a"\n,' * 200_000
    contents = [
        make_csv_text([["x"], [large_field]]).encode("utf-8-sig"),
        "x\nКлюч".encode("cp1251"),
    ]
    df = parse_sheet_rows(csv_of(*contents), Layout.of({"x": "string"})).select(
        "problem", "x"
    )
    assert collect_sorted(df.dropna("all")) == [
        (None, large_field),
        ("unreadable", None),
    ]


def test_csv_import_infers_narrowest_types_across_files(spark, warehouse, tmp_path):
    table = warehouse.table(RefreshTable, warehouse.staging, "imported")
    table.replace(spark.range(1))
    (tmp_path / "1.csv").write_text(
        "No,Gap,Day,Path,,NO,a.b\n+1,1,2024-02-29,1e999,x,y,\nshort\n"
    )
    (tmp_path / "2.csv").write_text('day,no,path,Big\n,-02,"2\n",9223372036854775808\n')
    (tmp_path / "3.csv").write_text("")
    import_csv(str(tmp_path), table)

    imported_df = table.read().drop("_path")
    assert dict(imported_df.dtypes[2:]) == {
        "day": "date",
        "no": "bigint",
        "gap": "double",
        "path": "string",
        "big": "double",
        "a.b": "double",
    }
    assert collect_sorted(imported_df) == [
        (1, 1, date(2024, 2, 29), 1, 1.0, "1e999", None, None),
        (2, 1, None, -2, None, "2\n", 2.0**63, None),
    ]
    rejects_df = spark.table(f"{warehouse.staging}.imported_rejects").drop("path")
    assert collect_sorted(rejects_df) == [(1, 2, "malformed"), (3, None, "unreadable")]


def test_validated_rows_can_be_filtered_on_errors_and_joined(spark, csv_of):
    content = make_csv_text(
        make_orders_sheet(line(1), line(2, sales="lots"), line(3))
    ).encode()
    validated_df = parse_sheet_rows(csv_of(content), ORDER_SHEET, check=True)
    joined_df = validated_df.filter("faults = ''").join(
        spark.range(3).toDF("row_id"), "row_id"
    )
    assert collect_sorted(joined_df, *ORDER_SHEET.names) == [tuple(line(1).values())]


def test_reads_each_matching_file_exactly_once(spark, tmp_path):
    contents = {
        "010 a+b%.xlsx": b"x",
        "9_филиал.xlsx": b"",
        "plain.xlsx": b"y",
        "notes.txt": b"z",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert collect_sorted(
        read_files(spark, str(tmp_path), "*.xlsx"), "file_id", "path", "content"
    ) == [
        (None, f"file:{tmp_path}/plain.xlsx", b"y"),
        (9, f"file:{tmp_path}/9_филиал.xlsx", b""),
        (10, f"file:{tmp_path}/010 a+b%.xlsx", b"x"),
    ]


def test_old_known_files_are_not_reopened(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b"longer than the limit below")
    os.utime(tmp_path / "1.csv", (1_000_000, 1_000_000))
    known_files_df = materialize(read_files(spark, str(tmp_path), "*.csv"))
    (tmp_path / "2.csv").write_bytes(b"new")
    (tmp_path / "3.csv").write_bytes(b"")
    with setting(spark, "spark.sql.sources.binaryFile.maxLength", "10"):
        new_files_df = filter_new_or_modified_files(
            read_files(spark, str(tmp_path), "*.csv"), known_files_df
        )
        assert collect_sorted(new_files_df, "file_id", "content") == [
            (2, b"new"),
            (3, b""),
        ]
