"""Radius and nearest-neighbour joins. A tile join generates candidate pairs, which are filtered by exact distance.

``point_coords`` and ``target_coords`` name each side's latitude and longitude columns. Apart from the ``within``
columns, which are additional equi-join keys, the two sides must not share column names.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    transform,
)

from plumehouse.functions.geo import (
    chord_length,
    initial_bearing_vector,
    haversine_km,
    inverse_square_weight,
    planar_degrees,
)
from plumehouse.operators import tiles
from plumehouse.operators.columns import to_columns
from plumehouse.operators.ranking import top_per_group

# Latitude and longitude bound columns of the box containing every point that a target can match.
_BBOX_BOUNDS = [("_south", "_north"), ("_west", "_east")]

# Within this many degrees of a midpoint, rounding may decide which of two targets is nearer.
_TIE_TOLERANCE = 1e-6


def join_within_degrees(
    points: DataFrame,
    point_coords: Sequence[str],
    targets: DataFrame,
    target_coords: Sequence[str],
    radius: float,
    wrap: bool = False,
) -> DataFrame:
    """Return pairs whose planar distance ``dist_deg`` is at most ``radius``; ``wrap`` matches across the date line."""
    return _join_bounding_boxes(
        points,
        point_coords,
        _with_bounding_box(targets, target_coords, radius),
        target_coords,
        radius,
        wrap,
    )


def nearest(
    points: DataFrame,
    point_coords: Sequence[str],
    targets: DataFrame,
    target_coords: Sequence[str],
    count: int,
    radius: float,
    wrap: bool = False,
) -> DataFrame:
    """Return each point's ``count`` nearest targets within ``radius`` planar degrees, with interpolation weights.

    ``rank`` orders them by ``dist_deg``, then by the target's coordinates. Positions must be unique on each side.

    Gridded targets allow pruning: beyond the midpoint to the ``count``-th next target in the same row or column, all
    ``count`` of those are nearer. On a complete grid, this leaves ``count`` squared candidates per point at any radius.
    """
    lat, lon = target_coords
    target_boxes = _narrow_bounding_box(
        _with_bounding_box(targets, target_coords, radius),
        _BBOX_BOUNDS[0],
        count,
        along=lat,
        line=lon,
    )
    # With wraparound, longitudes have no west-to-east order to prune by.
    if not wrap:
        target_boxes = _narrow_bounding_box(
            target_boxes, _BBOX_BOUNDS[1], count, along=lon, line=lat
        )
    candidates = _join_bounding_boxes(
        points, point_coords, target_boxes, target_coords, radius, wrap
    )
    ranked_df = top_per_group(
        candidates,
        [*point_coords, *tiles.TILE_JOIN_KEYS],
        ["dist_deg", *target_coords],
        count,
    )
    return with_idw_weights(
        ranked_df.drop(*tiles.TILE_JOIN_KEYS), point_coords, target_coords
    )


def with_idw_weights(
    pairs: DataFrame, point_coords: Sequence[str], target_coords: Sequence[str]
) -> DataFrame:
    """Add each pair's great-circle ``distance_km`` and its inverse-square interpolation ``weight``."""
    distances_df = pairs.withColumn(
        "distance_km", haversine_km(*map(col, [*point_coords, *target_coords]))
    )
    return distances_df.withColumn("weight", inverse_square_weight(col("distance_km")))


def join_within_km(
    points: DataFrame,
    point_coords: Sequence[str],
    targets: DataFrame,
    target_coords: Sequence[str],
    radius_km: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return pairs whose great-circle ``distance_km`` is at most ``radius_km``, anywhere on the globe.

    ``course_east`` and ``course_north`` give the initial bearing vector from the point to the target.
    """
    chord_radius = chord_length(radius_km)
    point_vectors = tiles.with_unit_vector(points, point_coords, tiles.HERE)
    target_vectors = tiles.with_unit_vector(targets, target_coords, tiles.THERE)
    # Filter on chord distance; only pairs right at the boundary need the haversine check.
    maybe_inside, definitely_inside = (
        tiles.chord_distance() <= chord_radius * factor
        for factor in (tiles.RADIUS_PADDING_FACTOR, 1 / tiles.RADIUS_PADDING_FACTOR)
    )
    distance = haversine_km(*to_columns([*point_coords, *target_coords]))
    east, north = initial_bearing_vector(
        to_columns(tiles.HERE), to_columns(tiles.THERE)
    )
    return (
        tiles.join_cubes(point_vectors, target_vectors, chord_radius, within)
        .filter(maybe_inside & (definitely_inside | (distance <= radius_km)))
        .withColumns(
            {"distance_km": distance, "course_east": east, "course_north": north}
        )
        .drop(*tiles.HERE, *tiles.THERE)
    )


def _with_bounding_box(
    targets: DataFrame, target_coords: Sequence[str], radius: float
) -> DataFrame:
    padded_radius = radius * tiles.RADIUS_PADDING_FACTOR
    bounds = {}
    for axis, (lower, upper) in zip(target_coords, _BBOX_BOUNDS):
        bounds |= {lower: col(axis) - padded_radius, upper: col(axis) + padded_radius}
    return targets.withColumns(bounds)


def _narrow_bounding_box(
    targets: DataFrame, edges: tuple[str, str], count: int, along: str, line: str
) -> DataFrame:
    (lower, upper), line_window = edges, Window.partitionBy(line).orderBy(along)
    prev_midpoint, next_midpoint = (
        (col(along) + offset_fn(along, count).over(line_window)) / 2
        for offset_fn in (lag, lead)
    )
    return targets.withColumns(
        {
            lower: greatest(lower, prev_midpoint - _TIE_TOLERANCE),
            upper: least(upper, next_midpoint + _TIE_TOLERANCE),
        }
    )


def _join_bounding_boxes(
    points: DataFrame,
    point_coords: Sequence[str],
    target_boxes: DataFrame,
    target_coords: Sequence[str],
    radius: float,
    wrap: bool,
) -> DataFrame:
    lat, lon, target_lat, target_lon = map(col, [*point_coords, *target_coords])
    bbox_cols = [name for axis in _BBOX_BOUNDS for name in axis]
    south, north, west, east = map(col, bbox_cols)
    num_lon_tiles = max(1, math.floor(360 / radius))
    tile_width = 360 / num_lon_tiles

    point_lon_tile = floor(lon / tile_width)
    target_lon_tiles = tiles.tiles_between(west, east, tile_width)
    in_bbox = lat.between(south, north)
    if wrap:
        point_lon_tile = pmod(point_lon_tile, lit(num_lon_tiles))
        target_lon_tiles = array_distinct(
            transform(target_lon_tiles, lambda tile: pmod(tile, lit(num_lon_tiles)))
        )
    else:
        in_bbox &= lon.between(west, east)
    pairs = tiles.join_tiles(
        tiles.with_tile_id(points, [floor(lat / tile_width), point_lon_tile]),
        tiles.explode_to_tiles(
            target_boxes,
            [tiles.tiles_between(south, north, tile_width), target_lon_tiles],
        ),
    )
    distances_df = pairs.withColumn(
        "dist_deg", planar_degrees(lat, lon, target_lat, target_lon, wrap)
    )
    return distances_df.filter(in_bbox & (col("dist_deg") <= radius)).drop(*bbox_cols)
