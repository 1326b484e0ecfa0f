"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    when,
)

from rillworks.functions.numbers import floor_divide

# Durations in microseconds, the resolution of Spark's timestamps.
MILLISECOND = 1_000
MINUTE = 60_000 * MILLISECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A timestamp with milliseconds and a numeric UTC offset, such as 1990-05-17T08:30:00.250+0530.
OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
_OFFSET_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}\z"
)


def parse_duration_micros(text: str) -> Column:
    """Convert a duration such as ``30 minutes`` or ``1 day`` to microseconds."""
    seconds = expr(f"INTERVAL {text}").cast("interval second").cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("long")


def period_start(instant: Column, period_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``period_micros`` since the epoch (midnight UTC)."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def utc_date(instant: Column) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(floor_divide(unix_micros(instant), DAY).cast("int"))


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed milliseconds, rounded down; negative if ``end`` precedes ``start``."""
    return floor_divide(unix_micros(end) - unix_micros(start), MILLISECOND)


def parse_offset_timestamp(text: Column) -> Column:
    """Parse text in ``OFFSET_TIMESTAMP_FORMAT``; return null for other formats or invalid dates.

    A regex check is needed because Spark also accepts shorter fractions and a lowercase "t".
    """
    parsed = try_to_timestamp(text, lit(OFFSET_TIMESTAMP_FORMAT))
    return when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), parsed)
