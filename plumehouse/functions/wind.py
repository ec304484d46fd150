"""Wind speed and direction, derived from eastward (u) and northward (v) components in metres per second."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, sqrt, when

from plumehouse.functions.geo import compass_degrees

# Below this speed, in metres per second, the wind has no usable direction.
CALM_SPEED_THRESHOLD = 0.5
KMH_PER_METRE_PER_SECOND = 3.6
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def speed(u: Column, v: Column) -> Column:
    return sqrt(u * u + v * v)


def heading_degrees(u: Column, v: Column) -> Column:
    """Return the compass direction the wind blows towards, or null at zero wind speed."""
    return compass_degrees(u, v)


def origin_degrees(u: Column, v: Column) -> Column:
    """Return the compass direction the wind comes from, or null at zero wind speed."""
    return compass_degrees(-u, -v)


def sector(u: Column, v: Column) -> Column:
    """Return the 8-point compass sector the wind comes from, or 'calm'. Sector lower bounds are inclusive."""
    width = 360 / len(SECTORS)
    index = floor((origin_degrees(u, v) + width / 2) / width) % len(SECTORS)
    return when(speed(u, v) < CALM_SPEED_THRESHOLD, "calm").otherwise(
        get(lit(SECTORS), index.cast("int"))
    )
