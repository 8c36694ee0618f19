"""A small dataset of edge cases that commonly break loads and reports.

All data is synthetic, including the corrupt files and malformed JSON.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.samples import (
    HEADERS,
    RawCell,
    make_csv_text,
    line,
    make_orders_sheet,
    make_workbook,
)

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    *(
        "Ann Lee",
        "ann lee",
        "Ann Lee ",
        " ",
        "Ren\u00e9",
        "Rene\u0301",
        "Ключ",
        "NULL",
        "NaN",
        "#1",
    ),
    *(
        'a,"b"',
        '""',
        '"',
        "back\\slash\\",
        "it's",
        "two\nlines",
        "cr\rlf\r\n",
        "tail\r",
        "\tt",
    ),
    *("\uff21", "\U0001f33f" * 7),
]
AMOUNTS = [
    "0",
    "0.5",
    "-0.5",
    "2.5",
    "-2.5",
    "100",
    "-100",
    "0.0001",
    "12344.9996",
    "99999.9999",
]
HUGE_AMOUNTS = ["100000", "-100000", "9999999999999999.9999", "-9999999999999999.9999"]
DATES = [
    *(
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2022, 2, 28),
        date(2023, 1, 31),
        date(2023, 2, 1),
    ),
    *(
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2030, 1, 1),
        date(2030, 1, 2),
    ),
]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e16,
    1e16 - 2,
    1.00005,
    -1.00005,
    0.1 + 0.2,
    -0.0,
]
ERRORS = [
    "",
    "disk full",
    'a "b" \\u001F \\',
    "".join(map(chr, range(40))),
    "нет\u2028\x7f\U0001f33f",
]
STATUSES = [
    *(
        None,
        "",
        "{}",
        "[]",
        '"00:00:01"',
        '{"a": "00:00:01"',
        "{'a': '00:00:01'}",
        "null",
    ),
    *(
        '{"a": "00:00:01"} x',
        '{"a": "00:00:01"}]',
        '{"a": "00:00:01"}}',
        '{"a": "00:00:01"}, {}',
    ),
    '[{"a": "00:00:01"}]',
    ' {"a": "00:00:09", "b": "00:00:02", "a": "00:00:02", "error": "09:00:00"}\n',
    '{"a": "00:00:01", "a": 7, "b": {"c": "00:00:03"}, "d": null, "e": "23:59:59"}',
    '{"a": "24:00:00", "b": "0:00:01", "c": "00:00:01\\n", "d": "00:60:00", "": "00:00:00"}',
    json.dumps({'say "\u00e9"\n': "01:01:01", "x": "٠٠:٠٠:٠١"}),
]
RECEIVED_AT = datetime(2025, 3, 30, 2, 30, 0, 123456)


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    staged_lines = _build_staged_lines(rng)
    return {
        "staged_orders": staged_lines,
        "order_sheet": _build_sheet_rows(rng, staged_lines),
        "people_sheet": [
            {
                "sheet_row": 40 - n,
                "person": person,
                "region": rng.choice(_REGIONS + [None, "", "x" * 8]),
            }
            for n, person in enumerate(
                rng.choices([*EDGE_CASE_STRINGS[:9], None, "", "p" * 18], k=30)
            )
        ],
        "return_sheet": [
            {
                "arrival_id": arrival_id,
                "received_at": RECEIVED_AT - timedelta(rng.randrange(900)),
                "returned": rng.choice(["Yes", "Yes", "yes", "No", "", None, "Yes "]),
                "order_id": rng.choice(
                    [*(f"O-{n}" for n in range(0, 140, 3)), None, "", "o" * 15]
                ),
            }
            for arrival_id in range(150)
        ],
        "workbooks": _build_deliveries(_build_workbooks()),
        "csv_extracts": _build_deliveries(_build_csv_extracts()),
        **_build_run_tables(rng),
    }


_REGIONS = ["North", "north", "South", "Isles"]


def _build_staged_lines(rng: Random) -> list[dict]:
    def sample_amount() -> str:
        return rng.choice(HUGE_AMOUNTS if rng.random() < 0.04 else AMOUNTS)

    def build_line(row_id: int) -> dict:
        is_hot_key = rng.random() < 1 / 3
        return line(
            row_id,
            order_id="O-0" if is_hot_key else f"O-{rng.randrange(120)}",
            order_date=rng.choice(DATES),
            ship_date=rng.choice(DATES),
            ship_mode=rng.choice(["Ground", "ground", "Air "]),
            customer_id="C-0" if is_hot_key else f"C-{rng.randrange(150)}",
            customer_name=(
                rng.choice(EDGE_CASE_STRINGS)
                if row_id % 8 == 0
                else f"N{rng.randrange(400)}"
            ),
            segment=rng.choice(["Trade", "trade", "Household"]),
            city=rng.choice(["Burlington", "burlington", "Burlington ", "Salem"]),
            state=rng.choice(["Reach", "Mark"]),
            postal_code=rng.choice([None, 0, 5401, "-0.5", "9999999999999999.9999"]),
            region=rng.choice([*_REGIONS[:3], "Nowhere"]),
            product_id=f"P-{rng.randrange(12)}",
            category=rng.choice(["Workshop", "Garden"]),
            subcategory=rng.choice(["Benches", "Hoses"]),
            product_name=rng.choice([*EDGE_CASE_STRINGS, "\U0001f33f" * 127]),
            sales=sample_amount(),
            quantity=rng.choice(
                [*AMOUNTS * 4, "2147483647.4999", "2147483647.5", "-2147483648.4"]
            ),
            discount=rng.choice(
                [*["0", "0.125", "-0.125", "0.2"] * 8, "99.9949", "99.995"]
            ),
            profit=sample_amount(),
            persone=rng.choice([None, None, None, "Kept " * 500]),
            returned=rng.choice([None, None, None, "No"]),
        )

    return [
        *map(build_line, [-(2**63), 2**63 - 1, 2**53 + 1, *range(-20, 600, 2)]),
        line(
            1001,
            order_id="Z",
            segment="Zero",
            subcategory="Flat",
            sales=5,
            discount="0.1",
        ),
        line(
            1002,
            order_id="Z",
            segment="Zero",
            subcategory="Flat",
            sales=2,
            discount="0.1",
        ),
        line(1003, order_id="Z", segment="Zero", sales=-7),
        line(
            1004,
            order_id="H",
            segment="Huge",
            sales="-0.0003",
            profit="9999999999999999.9998",
        ),
    ]


def _build_sheet_rows(rng: Random, staged_lines: list[dict]) -> list[dict]:
    def build_row(arrival_id: int) -> dict:
        row = dict(rng.choice(staged_lines))
        row["row_id"] = rng.choice([row["row_id"], 7, rng.randrange(560, 700)])
        for column in rng.sample(sorted(line(0)), rng.choice([0, 0, 0, 1, 1, 4])):
            if column.endswith("_date"):
                row[column] = rng.choice(
                    [None, datetime(2025, 2, 28, 23, 59, 59, 999999), RECEIVED_AT]
                )
            elif isinstance(line(0)[column], str):
                row[column] = rng.choice(
                    [None, "", "x" * 17000, "Burlington", *EDGE_CASE_STRINGS]
                )
            else:
                row[column] = None if column == "row_id" else rng.choice(DOUBLES)
        return {**row, "arrival_id": arrival_id}

    rows = [*map(build_row, rng.sample(range(-50, 900), 400)), {"arrival_id": 901}]
    return [
        {**row, "extract_id": n % 5, "received_at": RECEIVED_AT - timedelta(n % 40)}
        for n, row in enumerate(rows)
    ]


_NUMERIC_STRINGS = [
    "05401",
    "5401.0",
    "4e+16",
    "1E3",
    ".5",
    "+1.00005",
    "1e-999999999",
    "0e99",
    "1e999",
]
_INVALID_NUMBERS = [
    " 1",
    "1 ",
    "1\n",
    "1,5",
    "NaN",
    "inf",
    "0x1",
    "1d",
    "1_0",
    "٣",
    "-",
]
_INVALID_DATES = [
    "2023-02-30",
    "2023-2-3",
    "2023-02-03 10:00:00",
    "0000-01-01",
    "03.02.2023",
    "2023-02-03\n",
]
_EDGE_CASE_KEYS = [
    "7.0",
    "7.5",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "7e2",
]


def _build_edge_case_rows() -> list[dict]:
    return [
        *(line(800, sales=text) for text in _NUMERIC_STRINGS + _INVALID_NUMBERS),
        *(line(801, order_date=text) for text in _INVALID_DATES),
        *map(line, _EDGE_CASE_KEYS),
        line(802, city="c" * 18, product_name="p" * 17000),
    ]


def _build_common_sheets() -> list[list[list]]:
    """Build Orders sheets that can be written in both workbook and CSV format."""

    def make_sheet_with_columns(row_id: int, **extra_columns) -> list[list]:
        headers, row = make_orders_sheet(line(row_id))
        return [[*headers, *extra_columns], [*row, *extra_columns.values()]]

    string_rows = [
        line(2000 + n, customer_name=text, product_name=text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    no_postal_code = {"city": "Burlington", "postal_code": None}
    return [
        make_orders_sheet(
            *string_rows, line(0, sales=1), line(2100, sales=1), line(2100, sales=2)
        ),
        make_orders_sheet(
            line(2100, sales=3),
            line(2101, **no_postal_code),
            line(2102, postal_code=None),
        ),
        make_orders_sheet(
            line("2103.0", sales=1.00005, postal_code="05401", order_date="2024-02-29")
        ),
        [
            [header.upper() for header in HEADERS[::-1]],
            make_orders_sheet(line(2104))[1][::-1],
        ],
        [
            row[:11] + row[12:]
            for row in make_orders_sheet(line(2105, **no_postal_code))
        ],
        make_sheet_with_columns(2106, Persone="P" * 9000, Returned="r\r"),
        make_sheet_with_columns(2107, Note="n"),
        make_sheet_with_columns(2108, SALES=5),
        [row[:-1] for row in make_orders_sheet(line(2109))],
        make_orders_sheet(line(2110), line(0, region="too wide")),
        make_orders_sheet(line(2111, city="Burlington", postal_code="unknown")),
        make_orders_sheet(line(2110, sales=4)),
        make_orders_sheet(*_build_edge_case_rows()),
        [HEADERS[:5]],
        [],
    ]


def _build_workbooks() -> list[bytes]:
    people = [
        ["Person", "Region"],
        ["Ann", "North"],
        ["ann", "South"],
        ["Ann", "Isles"],
    ]
    returns = [["Order ID", "Returned"], ["O-1", "No"], ["O-1", "Yes"], ["O-2 ", "Yes"]]
    formula = RawCell("><f>1+1</f><v>2</v>")
    styled_blank = RawCell('s="3">')
    special_cell_rows = [
        line(
            2200,
            sales=formula,
            postal_code=styled_blank,
            city=RawCell('t="str"><f>A1</f><v>Ore</v>'),
        ),
        line(2201, order_date=datetime(2024, 2, 29, 23, 59, 59), postal_code=""),
    ]
    blank_rows_sheet = [*make_orders_sheet(*special_cell_rows), [styled_blank], []]
    wrong_types_sheet = make_orders_sheet(
        line(2202, order_id=5, order_date=45000, sales=date(2024, 1, 1), city=True)
    )
    mixed_types_sheet = [
        ["a", None, "b", 7, "c", "d"],
        [1, "x", 1.5, date(2024, 1, 1), 1e19],
        [2.0, None, None, 3, 1],
    ]
    valid_workbook = make_workbook(
        {"Orders": make_orders_sheet(line(2300)), "People": people}
    )
    return [
        *(
            make_workbook({"Orders": sheet}, shared=n % 2 == 0, from_1904=n % 3 == 0)
            for n, sheet in enumerate(_build_common_sheets())
        ),
        make_workbook(
            {"Returns": returns, "People": people, "Orders": blank_rows_sheet}
        ),
        make_workbook(
            {
                "Orders": wrong_types_sheet,
                "People": [*people, ["Bo", None]],
                "Other": mixed_types_sheet,
            }
        ),
        make_workbook(
            {
                "Orders": [[], *make_orders_sheet(line(2203))],
                "People": [people[0], ["Cy", "North"]],
            }
        ),
        make_workbook(
            {
                "orders": make_orders_sheet(line(2204)),
                "Returns": [*returns, ["O-3", "Maybe"]],
            }
        ),
        *(valid_workbook[: len(valid_workbook) // 2], b"", b"not a workbook"),
    ]


def _build_csv_extracts() -> list[str]:
    header, first_row, second_row = (
        make_csv_text([row], "") for row in make_orders_sheet(line(2400), line(2401))
    )
    return [
        *(
            make_csv_text(sheet, ("\n", "\r\n")[n % 2])
            for n, sheet in enumerate(_build_common_sheets())
        ),
        f"{header}\n{first_row},extra\n{second_row}\n \n\"\"\n{',' * 20}\n",
        f'{header}\n{first_row}\n{second_row[:-2]}"10\n{first_row}\n',
        f"\n{header}\r\n\r\n"
        + first_row.replace("Bench,", '18" Bench,')
        + f"\n\n{second_row}",
        f'"{header}\n{first_row}\n',
        "\r\n\n",
    ]


def _build_deliveries(contents: list) -> list[dict]:
    """Build file records with IDs spanning zero and ten, so string and numeric order differ."""
    return [
        {
            "file_id": 3 * n - 4,
            "file_name": "same: name/x",
            "received_at": RECEIVED_AT,
            "content": content,
        }
        for n, content in enumerate(contents)
    ]


def _build_run_tables(rng: Random) -> dict[str, list[dict]]:
    runs = [
        {
            "run_id": run_id,
            "job_id": (
                rng.choice([1, 1, 1, 1, *range(2, 9)])
                if run_id > 8
                else 20 + run_id // 2
            ),
            "command": rng.choice(["load", "load_v2"]),
            "finished_at": RECEIVED_AT + timedelta(hours=rng.randrange(9)),
            "rows_count": rng.choice([None, 0, 5, 10**12]),
            "error_text": rng.choice([None] * 4 + ERRORS),
        }
        for run_id in range(200)
    ]
    durations = [
        None,
        -1,
        math.nan,
        math.inf,
        0,
        0.9,
        59.999,
        3661,
        86399.9,
        86401,
        1e15,
    ]
    return {
        "job_runs": runs + rng.choices(runs, k=60),
        "step_timings": [
            {
                "timing_id": timing_id,
                "run_id": rng.choice([3, rng.randrange(220), rng.randrange(220)]),
                "step_no": rng.randrange(3),
                "step": rng.choice(["load", "load", "Load", *ERRORS]),
                "seconds": rng.choice(
                    [*durations, *(rng.random() * 99 for _ in durations)]
                ),
            }
            for timing_id in range(700)
        ],
        "job_log": [
            {
                "job_id": 6 + n % 9,
                "command": "old",
                "rows_count": n % 9,
                "errore": " ",
                "etl_status": status,
            }
            for n, status in enumerate([*STATUSES, None, *STATUSES])
        ],
    }
