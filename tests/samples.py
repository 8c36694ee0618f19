"""Builders for synthetic test data: order lines, workbooks and data directories."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import ORDER_SHEET
from tallyhouse.sources.datasets import SCHEMAS, dataset_path

HEADERS = [
    name.replace("_", " ").replace("subcategory", "sub-category").title()
    for name in ORDER_SHEET.names
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,4)": pa.decimal128(20, 4),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def line(row_id, **overrides) -> dict:
    """Return an order line with valid defaults for every sheet column, applying any overrides."""
    return {
        "row_id": row_id,
        "order_id": "O-1",
        "order_date": date(2023, 1, 30),
        "ship_date": date(2023, 2, 2),
        "ship_mode": "Ground",
        "customer_id": "C-1",
        "customer_name": "Ann Lee",
        "segment": "Trade",
        "country": "Varrowland",
        "city": "Salem",
        "state": "Reach",
        "postal_code": 97301,
        "region": "North",
        "product_id": "P-1",
        "category": "Workshop",
        "subcategory": "Benches",
        "product_name": "Bench",
        "sales": 100,
        "quantity": 2,
        "discount": 0,
        "profit": 10,
        **overrides,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named export's schema. Missing columns are null."""

    def cast_value(value, sql_type: str):
        if value is None:
            return None
        if sql_type == "timestamp_ntz" and type(value) is date:
            return datetime.combine(value, datetime.min.time())
        if sql_type.startswith("decimal"):
            return Decimal(str(value))
        return float(value) if sql_type == "double" else value

    rows = list(rows)
    column_types = dict(
        field_ddl.replace("`", "").split(" ") for field_ddl in SCHEMAS[name].split(", ")
    )
    return pa.table(
        {
            column: pa.array(
                [cast_value(row.get(column), sql_type) for row in rows],
                _ARROW_TYPES[sql_type],
            )
            for column, sql_type in column_types.items()
        }
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_staged_orders_df(spark: SparkSession, *lines: Mapping) -> DataFrame:
    return make_df(spark, "staged_orders", lines)


def make_batch_df(spark: SparkSession, *lines: Mapping) -> DataFrame:
    """Build a DataFrame of decoded sheet rows, assigning ``arrival_id`` in argument order."""
    rows = (
        {"arrival_id": arrival_id, **order_line}
        for arrival_id, order_line in enumerate(lines, 1)
    )
    return make_df(spark, "order_sheet", rows).drop("extract_id", "received_at")


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write each table to ``data_dir`` as a single Parquet file or a directory of part files."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        path = Path(dataset_path(str(data_dir), name))
        if files == 1:
            pq.write_table(make_arrow_table(name, rows), path)
            continue
        path.mkdir()
        for part in range(files):
            pq.write_table(
                make_arrow_table(name, rows[part::files]), path / f"{part}.parquet"
            )
    return str(data_dir)


def make_orders_sheet(*lines: Mapping) -> list[list]:
    return [
        HEADERS,
        *([order_line[name] for name in ORDER_SHEET.names] for order_line in lines),
    ]


def make_csv_text(rows: Iterable[Sequence], line_terminator: str = "\n") -> str:
    def format_record(row: Sequence) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    return "".join(map(format_record, rows))


class RawCell(str):
    """Raw cell XML, starting at the attributes, for cells that Python values cannot represent."""


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    shared: bool = True,
    from_1904: bool = False,
) -> bytes:
    """Build an .xlsx file, omitting ``None`` cells and storing long shared strings as rich text."""
    shared_strings: dict[str, int] = {}

    def render_text(text: str) -> str:
        return f'<t xml:space="preserve">{escape(text).replace(chr(13), "_x000D_")}</t>'

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str) and shared:
            return (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        if isinstance(value, str):
            return f't="inlineStr"><is>{render_text(value)}</is>'
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if isinstance(value, date):
            timestamp = (
                value
                if isinstance(value, datetime)
                else datetime(*value.timetuple()[:3])
            )
            epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
            return (
                f's="{1 + value.day % 2}"><v>{(timestamp - epoch) / timedelta(1)}</v>'
            )
        return (
            f's="3"><v>{value:.17g}</v>'
            if isinstance(value, float)
            else f"><v>{value}</v>"
        )

    def render_row(row_no: int, row: Sequence) -> str:
        letters = [a + b for a in ("", "A") for b in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
        cells = (
            f'<c r="{letter}{row_no}" {render_cell(value)}</c>'
            for letter, value in zip(letters, row)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def render_shared_string(text: str) -> str:
        if len(text) < 10:
            return f"<si>{render_text(text)}</si>"
        runs = f"<r>{render_text(text[:4])}</r><r><rPr><b/></rPr>{render_text(text[4:])}</r>"
        return f"<si>{runs}<rPh><t>reading aid</t></rPh></si>"

    parts = {
        f"sheet{sheet_no}.xml": (
            "worksheet",
            f"<sheetData>{''.join(render_row(*numbered_row) for numbered_row in enumerate(rows, 1))}</sheetData>",
        )
        for sheet_no, rows in enumerate(sheets.values())
    }
    parts["texts.xml"] = (
        "sharedStrings",
        "".join(map(render_shared_string, shared_strings)),
    )
    parts["styles.xml"] = (
        "styles",
        r'<numFmts><numFmt numFmtId="164" formatCode="yyyy\-mm\-dd"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>',
    )
    sheet_elements = (
        f'<sheet name={quoteattr(name)} r:id="sheet{n}.xml"/>'
        for n, name in enumerate(sheets)
    )
    relationships = (
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{name}"/>'
        for name, (part_type, _) in parts.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{int(from_1904)}"/>'
            f"<sheets>{''.join(sheet_elements)}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        )
        for name, (part_type, body) in parts.items():
            archive.writestr(
                f"xl/{name}",
                f'<{part_type} xmlns="{_SPREADSHEET_NS}">{body}</{part_type}>',
            )
    return buffer.getvalue()


def write_orders_workbook(output_dir: Path, name: str, *lines: Mapping) -> None:
    output_dir.mkdir(exist_ok=True)
    (output_dir / name).write_bytes(
        make_workbook({"Orders": make_orders_sheet(*lines)})
    )
