"""Date and timestamp helpers. Timestamps use ``timestamp_ntz`` to be time zone independent."""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, rpad, unix_date, when

EPOCH = date(1970, 1, 1)

_MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_day(column: str) -> Column:
    """Convert a date or timestamp column to days since 1970-01-01."""
    return unix_date(col(column).cast("date"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two timestamps, negative if ``end`` is earlier."""
    micros = ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")
    return micros / _MICROS_PER_HOUR


def format_timestamp(column: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    ``date_format`` applies the session time zone and shifts times that fall in a daylight saving
    gap, so this casts to string and pads the result instead.
    """
    text = column.cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )


def get_month_ends(start: date, end: date, every: int = 1) -> list[date]:
    """Return month-end dates, ``every`` months apart, from ``start``'s month through ``end``'s."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month, every)
    periods = [(month // 12, month % 12 + 1) for month in months]
    return [
        date(year, month, calendar.monthrange(year, month)[1])
        for year, month in periods
    ]


def get_quarter_ends(start: date, end: date) -> list[date]:
    """Return quarter-end dates from ``start``'s quarter through ``end``'s month."""
    return get_month_ends(date(start.year, (start.month + 2) // 3 * 3, 1), end, every=3)
