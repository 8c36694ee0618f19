"""Tests for column expressions, checked against exact arithmetic and the standard library."""

import json
import math
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions import dates, money, text
from tallyhouse.functions.sql_text import identifier, literal
from tallyhouse.functions.values import RawValue
from tallyhouse.operators.dimensions import calendar, build_calendar_rows
from tallyhouse.reports.runs import logged_step_times
from tallyhouse.session import setting
from tests.comparison import collect_sorted
from tests.samples import make_df


def test_percent_ratio_avoids_double_rounding(spark):
    rng = Random(1)

    def random_amount() -> Decimal:
        return Decimal(
            f"{rng.randrange(-(limit := 10 ** rng.randint(1, 26)), limit)}e-4"
        )

    edge_cases = [
        ("12344.9996", "100000"),
        ("12345", "100000"),
        ("-12345", "100000"),
        ("1", "0"),
    ]
    pairs = [(Decimal(a), Decimal(b)) for a, b in edge_cases]
    pairs += [(random_amount(), random_amount()) for _ in range(3000)]
    pairs += [
        (Decimal(f"{12345 * 10**n - 1}e-4"), Decimal(f"1e{n + 1}")) for n in range(22)
    ]
    df = spark.createDataFrame(pairs, "part decimal(38,4), whole decimal(38,4)")

    for numerator, denominator, percent in df.select(
        "*", money.percent_ratio("part", "whole")
    ).collect():
        if denominator == 0:
            assert percent is None
            continue
        exact_bps = Fraction(numerator) / Fraction(denominator) * 10000
        assert Fraction(percent) * 100 == math.floor(
            abs(exact_bps) + Fraction(1, 2)
        ) * (1 if exact_bps > 0 else -1)


def test_rounds_half_away_from_zero(spark):
    df = spark.sql("SELECT explode(array(2.5, -2.5, 3.5, 0.4999)) AS amount")
    assert collect_sorted(df.select(money.round_decimal("amount"))) == [
        (-3,),
        (0,),
        (3,),
        (4,),
    ]


def test_double_to_decimal_cast_uses_shortest_representation(spark):
    rng = Random(2)
    rounding_ties = [
        float(f"{rng.randrange(10 ** rng.randint(1, 20))}5e-5") for _ in range(20000)
    ]
    data = [(x,) for x in rounding_ties + [2.0**n for n in range(-20, 54)]]
    cast_expr = RawValue("value", "double").to("decimal(20,4)")
    df = spark.createDataFrame(data, "value double")
    for value, actual in df.selectExpr("*", cast_expr).collect():
        expected = Decimal(repr(value)).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=40)
        )
        assert actual == (expected if expected < 10**16 else None)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_calendar(spark, zone):
    with setting(spark, "spark.sql.session.timeZone", zone):
        days = {row.dateid: row for row in calendar(spark).collect()}
    assert (len(days), min(days), max(days)) == (10959, 20000101, 20300101)
    assert all(row.week == row.date.isocalendar().week for row in days.values())
    assert days[20181231][1:] == (2018, 4, 12, 1, date(2018, 12, 31), "mon", "false")
    assert sum(row.leap == "true" for row in days.values()) == 338
    assert [days[key].leap for key in (20000101, 20000229, 20010130)] == [
        "true",
        "false",
        "true",
    ]


def test_calendar_can_flag_whole_leap_years(spark):
    leap_year_df = build_calendar_rows(calendar(spark), whole_leap_years=True).filter(
        "leap = 'true'"
    )
    assert collect_sorted(leap_year_df.groupBy("year").count()) == [
        (year, 366) for year in range(2000, 2030, 4)
    ]


def test_format_duration_truncates_fractional_seconds_and_wraps_at_24_hours(spark):
    df = spark.sql("SELECT explode(array(0.9D, 3661, 86401, 1e300)) AS seconds")
    durations = [
        duration
        for (duration,) in df.select(dates.format_duration("seconds")).collect()
    ]
    wrapped_seconds = int(1e300) % 86400
    assert durations == [
        "00:00:00",
        "01:01:01",
        "00:00:01",
        f"{wrapped_seconds // 3600:02}:{wrapped_seconds // 60 % 60:02}:{wrapped_seconds % 60:02}",
    ]


def test_to_json_string_matches_json_dumps(spark):
    strings = ["", '\\"', "\\u001F", "Ключ \U0001f33f", *map(chr, range(200))]
    df = spark.createDataFrame([(s,) for s in strings], "value string")
    for value, quoted in df.select("value", text.to_json_string("value")).collect():
        assert quoted == json.dumps(value, ensure_ascii=False)


def test_parses_all_steps_from_large_status_json(spark):
    status = json.dumps({f"step {n}": f"00:00:{n % 60:02}" for n in range(60_000)})
    steps_df = logged_step_times(
        make_df(spark, "job_log", [{"job_id": 1, "etl_status": status}]).repartition(2)
    )
    assert collect_sorted(steps_df.groupBy("slowest").count()) == [
        (False, 59_000),
        (True, 1000),
    ]


@pytest.mark.parametrize(
    "header, name",
    [("Sub-Category", "subcategory"), (" Row  ID", "_row__id"), ("ИТОГ-2", "итог2")],
)
def test_normalizes_headers_to_column_names(spark, header, name):
    assert text.column_name(header) == name
    assert spark.range(1).select(text.header_name(lit(header))).first()[0] == name


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    special_chars = 'it\'s `a` \\ \n "b"'
    assert spark.sql(
        f"SELECT {literal(special_chars)} AS {identifier(special_chars)}"
    ).first().asDict() == {special_chars: special_chars}
