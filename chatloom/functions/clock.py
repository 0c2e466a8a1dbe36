"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel later than any real timestamp, with headroom to add an offset without overflow.
MAX_TIME_MICROS = 2**62


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the exact integer floor division; ``/`` would convert to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def micros_to_timestamp(micros: int) -> Column:
    """Convert epoch microseconds to a timestamp literal."""
    return timestamp_micros(lit(micros))


def coalesce_end_time(timestamp: Column | str) -> Column:
    """Replace a null (open-ended) end time with the ``MAX_TIME_MICROS`` sentinel."""
    return coalesce(timestamp, micros_to_timestamp(MAX_TIME_MICROS))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def window_start(timestamp: Column | str, width: int) -> Column:
    """Floor ``timestamp`` to its epoch-aligned tumbling window of ``width`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(width)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return trunc(utc_day(timestamp), "week")


def utc_day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_micros(unix_date(day).cast("long") * DAY)
