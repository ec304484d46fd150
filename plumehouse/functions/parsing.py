"""Strict parsers for numbers, dates and timestamps. Invalid input returns null instead of raising.

Spark's casts are more permissive than the feed formats: they accept '2026' as a timestamp and '1d' as a number. Each
parser validates the format first, which also avoids the cost of an exception in the cast for every malformed value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, overlay, substring, when

_DATE = r"\d{4}-\d\d-\d\d"
_UP_TO_MINUTES = _DATE + r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_DECIMAL = r" *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *"
_INTEGER = r" *[+-]?\d++ *"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    # String comparisons handle most inputs much faster than the regex. Letters sort after ':', so a leading letter is
    # rejected. Given a leading sign or digit and a trailing digit, hex is the only unwanted format the cast accepts.
    is_simple = (
        (text >= "+")
        & substring(text, -1, 1).between("0", "9")
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return when(
        (text < ":") & (is_simple | _matches_fully(text, _DECIMAL)),
        finite_or_null(text.try_cast("double")),
    )


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    return when(_matches_fully(text, _INTEGER), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return when(_matches_fully(text, _DATE), text.try_cast("date"))


def parse_instant(text: Column, zone_required: bool = False) -> Column:
    """Parse an ISO-8601 timestamp. Without a time zone, assume UTC, or return null if ``zone_required`` is set."""
    zone_pattern = _ZONE if zone_required else _ZONE + "?"
    with_seconds = overlay(text, lit(":00"), len("yyyy-MM-ddTHH:mm") + 1, 0)
    return (
        when(_matches_fully(text, _UP_TO_MINUTES + _SECONDS + zone_pattern), text)
        .when(_matches_fully(text, _UP_TO_MINUTES + zone_pattern), with_seconds)
        .try_cast("timestamp")
    )
