"""Decode XLSX workbooks into blocks of raw cells (see ``sheets``) on the executors.

Python only unzips each file and reads its cells as text. Spark handles header mapping, casting and
validation. Workbooks are not splittable, but the format limits a sheet to 1,048,576 rows.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.sheets import (
    DATE,
    NO_SHEET,
    NUMBER,
    OTHER,
    ROWS_PER_BLOCK,
    TEXT,
    UNREADABLE,
)

# Pickle this module by value so the executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_LIST_TYPE = pa.list_(pa.string())
_RECORD_TYPE = pa.struct(
    {"row_no": pa.int64(), "cells": _STRING_LIST_TYPE, "kinds": pa.string()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "sheet_name": pa.string(),
        "problem": pa.string(),
        "headers": _STRING_LIST_TYPE,
        "records": pa.list_(_RECORD_TYPE),
    }
)

# IDs of the built-in ECMA-376 date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_MAX_COLUMNS = 16384

# Errors the zip and XML readers raise for truncated, encrypted or non-workbook files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
)

Record = tuple[int, list[str | None], str]


def decode_workbook_blocks(
    files_df: DataFrame,
    sheets: Collection[str] | None = None,
    headers_only: bool = False,
) -> DataFrame:
    """Decode ``sheets`` (default: all) from each row's ``content``, passing other columns through.

    A corrupt file or a missing sheet produces a single block with ``problem`` set.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(["content"])
            for index, content in enumerate(batch["content"]):
                try:
                    blocks = list(
                        _iter_blocks(_Workbook(content.as_py()), sheets, headers_only)
                    )
                except _CORRUPT_FILE_ERRORS:
                    blocks = [_build_block(None, problem=UNREADABLE)]
                for block in blocks:
                    yield pa.record_batch(
                        passthrough.slice(index, 1).columns + block.columns,
                        names=passthrough.schema.names + _BLOCK_SCHEMA.names,
                    )

    passthrough_schema = files_df.drop("content").schema
    return files_df.mapInArrow(
        decode_batches,
        StructType([*passthrough_schema, *from_arrow_schema(_BLOCK_SCHEMA)]),
    )


def _build_block(
    sheet: str | None, problem=None, headers=(), records=()
) -> pa.RecordBatch:
    return pa.record_batch(
        [[sheet], [problem], [headers], [records]], schema=_BLOCK_SCHEMA
    )


def _iter_blocks(
    workbook: _Workbook, sheets: Collection[str] | None, headers_only: bool
) -> Iterator[pa.RecordBatch]:
    for sheet in workbook.sheet_parts if sheets is None else sheets:
        if sheet not in workbook.sheet_parts:
            yield _build_block(sheet, problem=NO_SHEET)
            continue
        rows = workbook.rows(sheet)
        head = list(islice(rows, 1))
        headers = head.pop()[1] if head and head[0][0] == 1 else []
        data_rows = iter(()) if headers_only else chain(head, rows)
        yield _build_block(
            sheet, None, headers, list(islice(data_rows, ROWS_PER_BLOCK))
        )
        while records := list(islice(data_rows, ROWS_PER_BLOCK)):
            yield _build_block(sheet, None, headers, records)


class _Workbook:
    """A minimal XLSX reader that parses only the parts needed to read cell values."""

    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        root = self._parse("xl/workbook.xml")
        self.namespace = root.tag.removesuffix("workbook")
        parts = {}
        for rel in self._parse("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = (
                part
            )

        self.sheet_parts = {
            sheet.attrib["name"]: parts[rel_id]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )
        shared_strings = (
            self._parse(parts["sharedStrings"]) if "sharedStrings" in parts else ()
        )
        self.shared_texts = [self._text(element) for element in shared_strings]
        self.date_styles = (
            _find_date_styles(self._parse(parts["styles"])) if "styles" in parts else ()
        )

    def rows(self, sheet: str) -> Iterator[Record]:
        """Yield each non-empty row as (row number, cell texts, cell type codes)."""
        row_tag, row_no = f"{self.namespace}row", 0
        with self.archive.open(self.sheet_parts[sheet]) as part:
            for _, row in ElementTree.iterparse(part):
                if row.tag != row_tag:
                    continue
                row_no = int(row.get("r", row_no + 1))
                cells_by_column, column_no = {}, 0
                for cell in row:
                    column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                    kind, text = self._value(cell)
                    if text:
                        cells_by_column[column_no] = kind, text
                row.clear()
                if cells_by_column:
                    cells = (
                        cells_by_column.get(i, (TEXT, None))
                        for i in range(1, max(cells_by_column) + 1)
                    )
                    kinds, texts = zip(*cells)
                    yield row_no, list(texts), "".join(kinds)

    def _value(self, cell: ElementTree.Element) -> tuple[str, str | None]:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return TEXT, "".join(map(self._text, cell.findall(f"{self.namespace}is")))
        value = cell.findtext(f"{self.namespace}v")
        if not value or cell_type == "str":
            return TEXT, _unescape(value or "")
        if cell_type == "s":
            return TEXT, self.shared_texts[int(value)]
        if cell_type != "n":
            return (DATE if cell_type == "d" else OTHER), value
        if cell.get("s", "0") in self.date_styles:
            return DATE, self._moment(float(value))
        return NUMBER, value if value.lstrip("-").isdigit() else repr(float(value))

    def _moment(self, serial: float) -> str:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = datetime(1899, 12, 31 if serial < 60 else 30)
        try:
            return str(
                (datetime(1904, 1, 1) if self.from_1904 else epoch) + timedelta(serial)
            )
        except (OverflowError, ValueError):
            return repr(serial)

    def _text(self, element: ElementTree.Element) -> str:
        """Extract plain or rich text, excluding phonetic guides."""
        runs = (element, *element.findall(f"{self.namespace}r"))
        return "".join(
            _unescape(run.findtext(f"{self.namespace}t", "")) for run in runs
        )

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part))


def _unescape(text: str) -> str:
    """Decode ``_xHHHH_`` escapes as UTF-16 code units. Unpaired surrogates become U+FFFD."""
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", num_fmt.attrib["formatCode"])
        is_date_format[int(num_fmt.attrib["numFmtId"])] = bool(
            re.search("[dmyhs]", code, re.IGNORECASE)
        )
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _parse_column_number(address: str) -> int:
    """Return a cell's column number: 1 for ``A7``, 27 for ``AA7``, or 0 for an empty address."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    if number > _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return number
