"""Geospatial expressions for distances, bearings and regions. Coordinates are in degrees."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    ceil,
    coalesce,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.195

# Region bounding boxes as (south, north, west, east). Bounds are exclusive, and the first match takes precedence.
REGION_BOXES = {
    "north_america": (25, 72, -130, -60),
    "europe": (35, 72, -10, 40),
    "asia": (-10, 55, 60, 150),
    "africa": (-40, 15, -20, 55),
    "south_america": (-55, 10, -80, -35),
    "oceania": (-50, -10, 110, 180),
}


def region(lat: Column, lon: Column) -> Column:
    """Return the region name, 'other' if no bounding box matches, or 'unknown' if either coordinate is null."""
    name = when(lat.isNull() | lon.isNull(), "unknown")
    for label, (south, north, west, east) in REGION_BOXES.items():
        name = name.when(
            (lat > south) & (lat < north) & (lon > west) & (lon < east), label
        )
    return name.otherwise("other")


def signed_longitude(lon: Column) -> Column:
    """Convert a longitude from [0, 360] to (-180, 180]. A value of 180 is unchanged."""
    return when(lon > 180, lon - 360).otherwise(lon)


def wrap_longitude(lon: Column) -> Column:
    """Normalize any longitude to (-180, 180], preserving in-range values exactly."""
    return lon - ceil((lon - 180) / 360) * 360.0


def planar_degrees(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, wrap: bool = False
) -> Column:
    """Return the planar distance in degrees. With ``wrap``, cross the antimeridian when that is shorter."""
    dlat, dlon = lat1 - lat2, lon1 - lon2
    if wrap:
        dlon = F.abs(dlon) % 360
        dlon = least(dlon, 360 - dlon)
    return sqrt(dlat * dlat + dlon * dlon)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in kilometres."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    hav_angle = haversine(lat2 - lat1) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * haversine(lon2 - lon1)
    # Floating-point error can push the term just outside [0, 1], e.g. for antipodal points.
    return atan2(sqrt(F.abs(hav_angle)), sqrt(F.abs(1 - hav_angle))) * (
        2 * EARTH_RADIUS_KM
    )


def inverse_square_weight(distance_km: Column) -> Column:
    """Return the inverse-distance interpolation weight 1/d^2, or 1 at zero distance."""
    return coalesce(try_divide(lit(1.0), distance_km * distance_km), lit(1.0))


def compass_degrees(east: Column, north: Column) -> Column:
    """Return a vector's bearing in [0, 360), clockwise from north, or null for the zero vector."""
    return when((east != 0) | (north != 0), (F.degrees(atan2(east, north)) + 360) % 360)


def sector_depth(
    offset: Sequence[Column], direction: Sequence[Column], half_angle: float
) -> Column:
    """Return how far an (east, north) ``offset`` is inside the sector around ``direction``, scaled by ``|direction|``.

    The result is positive if and only if the vectors are at most ``half_angle`` degrees apart. A zero vector gives 0.
    """
    dot_product = offset[0] * direction[0] + offset[1] * direction[1]
    cross_magnitude = F.abs(offset[0] * direction[1] - offset[1] * direction[0])
    # The boundary is inclusive, so add a tolerance for floating-point error.
    boundary_angle = math.radians(half_angle) + 1e-11
    return dot_product * math.sin(boundary_angle) - cross_magnitude * math.cos(
        boundary_angle
    )


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Convert a position to (x, y, z) on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return [cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)]


def initial_bearing_vector(
    start: Sequence[Column], end: Sequence[Column]
) -> tuple[Column, Column]:
    """Return the initial great-circle bearing between two unit vectors as an unnormalized (east, north) vector.

    Avoids trigonometric functions, which are expensive when evaluated for every pair of locations.
    """
    x, y, z = start
    dx, dy, dz = (end_coord - start_coord for start_coord, end_coord in zip(start, end))
    return x * dy - y * dx, (x * x + y * y) * dz - z * (x * dx + y * dy)


def euclidean_distance(start: Sequence[Column], end: Sequence[Column]) -> Column:
    """Return the distance between two vectors. Compare with ``chord_length`` to test a radius without trigonometry."""
    deltas = [end_coord - start_coord for start_coord, end_coord in zip(start, end)]
    return sqrt(sum(delta * delta for delta in deltas))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in kilometres to the chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
