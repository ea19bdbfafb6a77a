"""Timestamp arithmetic in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    return floor_div(micros_between(start, end), SECOND)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MINUTE


def period_index(timestamp: Column | str, period_micros: Column | int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate the timestamp to the start of its hour, day or other fixed-length period."""
    return timestamp_micros(period_index(timestamp, period_micros) * period_micros)


def month_start(timestamp: Column | str) -> Column:
    return trunc(date_from_unix_date(period_index(timestamp, DAY).cast("int")), "month")


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(period_index(timestamp, HOUR), lit(24))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp like ``2024-01-31 07:05:00``, without fractional seconds."""
    return _to_utc_string(period_start(timestamp, SECOND))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp as ISO 8601, e.g. ``2024-01-31T07:05:00.25Z``."""
    return concat(translate(_to_utc_string(timestamp), " ", "T"), lit("Z"))


def _to_utc_string(timestamp: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")
