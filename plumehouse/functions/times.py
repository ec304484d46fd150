"""Exact UTC timestamp arithmetic using integer microseconds."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC regardless of the system time zone."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_literal(dt: datetime) -> Column:
    return timestamp_micros(lit((as_utc(dt) - EPOCH) // MICROSECOND))


def floor_divide(number: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to double."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def period_index(time: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``time``."""
    return floor_divide(unix_micros(time), period // MICROSECOND)


def period_start(time: Column | str, period: timedelta) -> Column:
    """Truncate ``time`` to the start of its period, like ``date_trunc`` but without calendar conversion."""
    return timestamp_micros(period_index(time, period) * (period // MICROSECOND))


def hour_start(time: Column | str) -> Column:
    return period_start(time, HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / (HOUR // MICROSECOND)


def plus_hours(time: Column, hours: Column) -> Column:
    return timestamp_micros(
        unix_micros(time) + hours.cast("bigint") * (HOUR // MICROSECOND)
    )


def cycle_start(cycle_date: Column, cycle_hour: Column) -> Column:
    """Return the start timestamp of a forecast cycle."""
    return plus_hours(cycle_date.cast("timestamp"), cycle_hour)
