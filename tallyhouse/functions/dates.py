"""Calendar expressions for date columns, and formatting for step durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    floor,
    format_string,
    get,
    lit,
    month,
    pmod,
    quarter,
    sequence,
    split,
    substring_index,
    to_date,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

SECONDS_PER_DAY = 86400


def month_label(day: Column | str) -> Column:
    """Format a date as a year-month string, such as ``2023-01``."""
    return substring_index(to_date(day).cast("string"), "-", 2)


def month_number(day: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def date_key(day: Column | str) -> Column:
    """Return an integer date key, such as 20230130."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_parts(day: Column | str) -> list[Column]:
    """Return the calendar year (not the ISO year), quarter, month and ISO week."""
    return [
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        weekofyear(day).alias("week"),
    ]


def weekday_name(day: Column | str) -> Column:
    return get(split(lit("mon tue wed thu fri sat sun"), " "), weekday(day))


def leap_flag(day: Column | str) -> Column:
    """Return the calendar table's ``leap`` flag: whether ``day`` + 2 months - 1 day is a 29th.

    This identifies leap years only on 1 January. Use ``in_leap_year`` for any other date.
    """
    return dayofmonth(date_sub(add_months(day, 2), 1)) == 29


def in_leap_year(day: Column | str) -> Column:
    return leap_flag(trunc(day, "year"))


def date_series(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive; none if ``end`` is earlier."""
    return explode(when(datediff(end, start) >= 0, sequence(start, end)))


def format_duration(seconds: Column | str) -> Column:
    """Format a duration as ``HH:MM:SS``, dropping fractional seconds and wrapping at 24 hours."""
    day_seconds = floor(pmod(seconds, SECONDS_PER_DAY))
    return format_string(
        "%02d:%02d:%02d",
        floor(day_seconds / 3600),
        floor(day_seconds % 3600 / 60),
        day_seconds % 60,
    )
