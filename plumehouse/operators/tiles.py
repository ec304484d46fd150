"""Equi-joins on spatial tiles, used by all distance joins.

Each point is assigned to one tile. Each target is replicated to the few tiles that its radius overlaps, so a point is
compared only with nearby targets, all within one task. Tiles with many points are salted to mitigate skew, so a dense
city is spread across many tasks instead of creating a straggler.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from plumehouse.functions.geo import euclidean_distance, unit_vector
from plumehouse.operators.columns import to_columns
from plumehouse.session import get_shuffle_partitions

# The join output is partitioned by these columns, which are constant for a point. Adding them to a per-point
# groupBy gives the same groups without another shuffle.
TILE_JOIN_KEYS = ["_tile", "_part"]

# Unit vector columns used by spherical joins: HERE for the point, THERE for the target.
HERE = ["_x", "_y", "_z"]
THERE = ["_target_x", "_target_y", "_target_z"]

POINTS_PER_PART = 250

# Maximum number of tiles to salt, largest first. This keeps the broadcast list of skewed tiles under a megabyte.
# The remaining tiles are joined unsalted, but each holds too small a share of the points to delay the job.
SPLIT_TILES = 10_000

# Up to three tile indices are packed into a 64-bit ID. IDs collide for tiles this far apart, which only adds
# candidate pairs.
TILES_PER_AXIS = 2**21

# Pad the radius slightly so that floating-point error can't exclude a target exactly on the boundary.
RADIUS_PADDING_FACTOR = 1 + 1e-6


def tile_id(indices: Sequence[Column]) -> Column:
    digits = [pmod(index, lit(TILES_PER_AXIS)) for index in indices]
    return reduce(lambda acc, digit: acc * TILES_PER_AXIS + digit, digits)


def tiles_between(low: Column, high: Column, width: float) -> Column:
    """Return the indices of the tiles that overlap a coordinate range along one axis."""
    return sequence(floor(low / width), floor(high / width))


def with_tile_id(rows: DataFrame, indices: Sequence[Column]) -> DataFrame:
    """Add a ``_tile`` ID column computed from one tile index per axis."""
    return rows.withColumn("_tile", tile_id(indices))


def explode_to_tiles(rows: DataFrame, index_arrays: Sequence[Column]) -> DataFrame:
    """Explode each row into one row per ``_tile`` in the Cartesian product of the per-axis index arrays."""
    exploded, axes = _explode_combinations(rows, index_arrays)
    return exploded.select(*rows.columns, tile_id(axes).alias("_tile"))


def with_unit_vector(
    rows: DataFrame, position_cols: Sequence[str], vector_cols: Sequence[str]
) -> DataFrame:
    """Add the unit vector of the latitude and longitude in ``position_cols`` as the three ``vector_cols``."""
    return rows.withColumns(
        dict(zip(vector_cols, unit_vector(*to_columns(position_cols))))
    )


def chord_distance() -> Column:
    """Return the Euclidean distance between the point (``HERE``) and target (``THERE``) unit vectors."""
    return euclidean_distance(to_columns(HERE), to_columns(THERE))


def cube_id(vector_cols: Sequence[str], width: float) -> Column:
    """Return the ID of the cubic tile containing a vector. Cubes are the same size at the poles and the equator."""
    return tile_id([floor(axis / width) for axis in to_columns(vector_cols)])


def require_unique_cube_ids(width: float) -> None:
    """Raise ``ValueError`` if cube IDs could collide at this width, for callers that rely on unique IDs."""
    if 2 / width + 8 >= TILES_PER_AXIS:
        raise ValueError(
            "the radius is too small: it needs tiles finer than their resolution of about six metres"
        )


def explode_to_cubes(
    rows: DataFrame, vector_cols: Sequence[str], reach: float, width: float
) -> DataFrame:
    """Replicate each row to the cubes that are within ``reach`` of its unit vector and intersect the unit sphere."""
    reach *= RADIUS_PADDING_FACTOR
    index_arrays = [
        tiles_between(axis - reach, axis + reach, width)
        for axis in to_columns(vector_cols)
    ]
    exploded, axes = _explode_combinations(rows, index_arrays)
    centre = [F.abs(axis + 0.5) for axis in axes]
    min_norm_sq, max_norm_sq = (
        sum(F.pow((axis + offset) * width, 2) for axis in centre)
        for offset in (-0.5, 0.5)
    )
    intersects_sphere = (min_norm_sq <= RADIUS_PADDING_FACTOR) & (
        max_norm_sq >= 1 / RADIUS_PADDING_FACTOR
    )
    return exploded.filter(intersects_sphere).select(
        *rows.columns, tile_id(axes).alias("_tile")
    )


def join_tiles(
    points: DataFrame,
    targets: DataFrame,
    within: Sequence[str] = (),
    any_target: Column | None = None,
    weight: Column | int = 1,
) -> DataFrame:
    """Join on ``within`` and ``_tile``, salting skewed tiles into buckets of about ``POINTS_PER_PART`` points.

    If ``any_target`` is given, perform a left semi join that returns only the points with a target in their tile
    satisfying that condition. The partition count is fixed because the cost depends on the number of pairs compared,
    not on the byte sizes that adaptive query execution uses. ``points`` is read a second time to measure skew, so it
    should be materialized or cheap to compute. ``weight`` is the number of points that each row represents.
    """
    tile_keys = [*within, "_tile"]
    join_keys = [*within, *TILE_JOIN_KEYS]
    sizes = points.groupBy(*tile_keys).agg(
        ceil(F.sum(lit(weight)) / POINTS_PER_PART).alias("_parts")
    )
    skewed = broadcast(
        sizes.filter(col("_parts") > 1)
        .orderBy(desc("_parts"), *tile_keys)
        .limit(SPLIT_TILES)
    )
    num_salts = coalesce("_parts", lit(1))
    num_partitions = get_shuffle_partitions(points.sparkSession)

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        salted = (
            rows.join(skewed, tile_keys, "left")
            .withColumn("_part", salt)
            .drop("_parts")
        )
        return salted.repartition(num_partitions, *join_keys)

    left = salt_and_repartition(points, pmod(xxhash64(*points.columns), num_salts))
    right = salt_and_repartition(
        targets, explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    if any_target is None:
        return left.join(right, join_keys)
    right = right.withColumnsRenamed({key: f"_target_{key}" for key in join_keys})
    return left.join(
        right,
        [*[col(key) == col(f"_target_{key}") for key in join_keys], any_target],
        "left_semi",
    )


def join_cubes(
    points: DataFrame,
    targets: DataFrame,
    reach: float,
    within: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Join points (``HERE``) to targets (``THERE``) by cube, returning a superset of the pairs within ``reach``."""
    tiled_points = points.withColumn("_tile", cube_id(HERE, 2 * reach))
    return join_tiles(
        tiled_points,
        explode_to_cubes(targets, THERE, reach, 2 * reach),
        within,
        weight=weight,
    )


def _explode_combinations(
    rows: DataFrame, index_arrays: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Explode each row over the Cartesian product of the arrays and return the result and its index columns."""
    axis_cols = [f"_axis_{i}" for i in range(len(index_arrays))]
    for name, indices in zip(axis_cols, index_arrays):
        rows = rows.withColumn(name, explode(indices))
    return rows, to_columns(axis_cols)
