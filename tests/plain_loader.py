"""Plain Python reference implementation of the loading rules, used to verify the Spark jobs.

Parsing is independent of the library: workbooks are read through the DOM and CSV with ``csv``.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.dom import minidom

import pyarrow.parquet as pq

from tallyhouse.layout import Field, Layout
from tallyhouse.sources.datasets import dataset_path


@dataclass
class Sheet:
    """Headers keyed by column number and rows keyed by row number. Malformed rows are None."""

    headers: dict[int, str]
    rows: dict[int, dict[int, object] | None]

    @property
    def names(self) -> dict[int, str]:
        return {
            n: re.sub("-", "", re.sub(" ", "_", h.lower()))
            for n, h in self.headers.items()
        }

    def raw(self, row: dict | None, name: str):
        columns = [
            column_no
            for column_no, column_name in self.names.items()
            if column_name == name
        ]
        return row.get(min(columns)) if row and columns else None

    def typed(self, row: dict | None, layout: Layout) -> dict:
        return {
            field.name: cast_value(self.raw(row, field.name), field) for field in layout
        }

    def outcome(self, layout: Layout) -> str:
        names = list(self.names.values())
        if set(names) - set(layout.names) or len(set(names)) < len(names):
            return "bad_header"
        rows = self.rows.values()
        all_valid = all(
            row is not None and fits(self.raw(row, f.name), f)
            for row in rows
            for f in layout
        )
        return "loaded" if all_valid else "bad_row"


def cast_value(raw, field: Field):
    if field.value_type == "string":
        return raw if isinstance(raw, str) else None
    if field.value_type == "date":
        if isinstance(raw, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", raw, re.ASCII):
            try:
                return date.fromisoformat(raw)
            except ValueError:
                return None
        return raw.date() if isinstance(raw, datetime) else None
    text = raw if isinstance(raw, str) else repr(raw)
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.ASCII | re.IGNORECASE
    ):
        return None
    if abs(float(text)) > 1e30:
        return None
    number = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=60))
    if field.value_type == "bigint":
        return (
            int(number)
            if number == int(number) and -(2**63) <= number < 2**63
            else None
        )
    return number if abs(number) < 10**16 else None


def fits(raw, field: Field) -> bool:
    if raw is None:
        return not field.required
    value = cast_value(raw, field)
    return value is not None and not (field.width and len(value) > field.width)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()


def workbooks(data_dir: str) -> dict[int, dict[str, Sheet] | None]:
    """Map each file ID, in load order, to its sheets, or to None if the file is unreadable."""
    files = sorted(table(data_dir, "workbooks"), key=lambda file: file["file_id"])
    return {file["file_id"]: _read_workbook(file["content"]) for file in files}


def csv_extracts(data_dir: str) -> dict[int, dict[str, Sheet] | None]:
    """Parse each CSV file as a workbook with a single Orders sheet."""
    files = sorted(table(data_dir, "csv_extracts"), key=lambda file: file["file_id"])
    sheets = {file["file_id"]: read_csv(file["content"]) for file in files}
    return {file_id: sheet and {"Orders": sheet} for file_id, sheet in sheets.items()}


def load(
    files: dict,
    sheet_name: str,
    layout: Layout,
    key_column: str,
    existing_rows: Iterable[dict] = (),
    repair: bool = False,
) -> tuple[list[tuple], list[tuple]]:
    """Return the final table rows, each with its file ID appended, and a per-file load summary."""
    rows = {row[key_column]: (*row.values(), None) for row in existing_rows}
    load_summary = []
    for file_id, workbook in files.items():
        count_before = len(rows)
        sheet = (workbook or {}).get(sheet_name)
        outcome = (
            sheet.outcome(layout) if sheet else "no_sheet" if workbook else "unreadable"
        )
        for raw_row in sheet.rows.values() if outcome == "loaded" else ():
            row = sheet.typed(raw_row, layout)
            if repair and row["city"] == "Burlington" and row["postal_code"] is None:
                row["postal_code"] = Decimal(5401)
            rows.setdefault(row[key_column], (*row.values(), file_id))
        load_summary.append(
            (
                file_id,
                outcome,
                len(sheet.rows) if sheet else 0,
                len(rows) - count_before,
                len(rows),
            )
        )
    return list(rows.values()), load_summary


def read_csv(content: str) -> Sheet | None:
    # Append a sentinel record to detect an unclosed quote, which would absorb it into a field.
    sentinel = "end of file"
    records = [
        record
        for record in csv.reader(io.StringIO(f"{content}\n{sentinel}", newline="\n"))
        if record
    ]
    has_unclosed_quote = records[-1] != [sentinel]
    if not has_unclosed_quote:
        records.pop()
    if not records:
        return None
    header, *data = records
    rows = {
        row_no: (
            {n: text for n, text in enumerate(record, 1) if text}
            if len(record) == len(header)
            and not (has_unclosed_quote and row_no == len(data))
            else None
        )
        for row_no, record in enumerate(data, 1)
    }
    return Sheet(dict(enumerate(header, 1)), rows)


def _read_workbook(content: bytes) -> dict[str, Sheet] | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str | None, tag: str) -> list:
        return (
            minidom.parse(archive.open(f"xl/{part}")).getElementsByTagName(tag)
            if part
            else []
        )

    def extract_text(node, tag: str) -> str:
        elements = (
            element
            for element in node.getElementsByTagName(tag)
            if element.parentNode.tagName != "rPh"
        )
        return "".join(
            child.data for element in elements for child in element.childNodes
        ).replace("_x000D_", "\r")

    parts = {
        name: relationship.getAttribute("Target")
        for relationship in find_elements("_rels/workbook.xml.rels", "Relationship")
        for name in (
            relationship.getAttribute("Id"),
            relationship.getAttribute("Type").split("/")[-1],
        )
    }
    shared_strings = [
        extract_text(item, "t")
        for item in find_elements(parts.get("sharedStrings"), "si")
    ]
    styles = find_elements(parts["styles"], "cellXfs")[0].childNodes
    uses_1904_epoch = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw = extract_text(cell, "v")
        if cell_type in ("inlineStr", "str") or not raw:
            return extract_text(cell, "t") or raw
        if cell_type in ("s", "b"):
            return shared_strings[int(raw)] if cell_type == "s" else raw == "1"
        if styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId") in (
            "14",
            "164",
        ):
            return datetime(1899, 12, 30) + timedelta(
                float(raw) + 1462 * uses_1904_epoch
            )
        return int(raw) if re.fullmatch(r"-?\d+", raw) else float(raw)

    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        rows = {}
        for cell in find_elements(parts[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            column_no = sum(
                (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
            )
            if parse_cell(cell) != "":
                rows.setdefault(int(row_no), {})[column_no] = parse_cell(cell)
        headers = {
            column_no: str(value) for column_no, value in rows.pop(1, {}).items()
        }
        sheets[sheet.getAttribute("name")] = Sheet(headers, rows)
    return sheets
