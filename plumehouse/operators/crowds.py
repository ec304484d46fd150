"""Exact sums and medians over each point's neighbourhood, without an all-pairs join in dense areas.

Nearby points are grouped into cells. One comparison includes or excludes a whole cell, unless the neighbourhood
boundary crosses it; only then are its members checked individually. In sparse areas each point is its own cell, and
this reduces to an ordinary radius join.

Both sides must have the columns ``latitude`` and ``longitude``. The ``within`` columns are additional equi-join keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cbrt,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    greatest,
    hypot,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from plumehouse.functions.geo import chord_length, initial_bearing_vector, sector_depth
from plumehouse.operators import tiles
from plumehouse.operators.columns import to_columns
from plumehouse.operators.tiles import HERE, THERE
from plumehouse.schemas import POSITION
from plumehouse.session import get_shuffle_partitions

# All members of a cell lie in one cube, whose side length is this fraction of the radius.
CELL_WIDTH = 1 / 16
# Cell size is capped at this factor times the cube root of the cube's point count. This balances per-cell checks
# against per-member checks, so a dense area of n points costs O(n^(5/3)) rather than O(n^2).
BUNDLE_FACTOR = 8

# Distances are measured to the cell centre, so the search radius is extended by half of the cube's diagonal.
_CELL_RADIUS_FACTOR = 1 + CELL_WIDTH * math.sqrt(3) / 2
_CELL_KEY = ["_cube", "_bundle"]


def sum_in_sector(
    points: DataFrame,
    targets: DataFrame,
    sums: dict[str, Column],
    radius_km: float,
    direction: Sequence[Column],
    half_angle: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the named ``sums`` over the targets in each point's sector, dropping points whose sector is empty.

    The sector has radius ``radius_km`` and spans ``half_angle`` degrees either side of the (east, north) ``direction``.
    It includes its boundary but excludes the point's own position. ``points`` must not contain duplicates.
    """
    chord_radius = chord_length(radius_km)
    cell_radius = col("_spread")
    position_sums = targets.groupBy(*within, *POSITION).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    cells = _group_into_cells(
        tiles.with_unit_vector(position_sums, POSITION, THERE).drop(*POSITION),
        THERE,
        chord_radius,
        within,
        list(sums),
    )
    # Single-member cells never need to be exploded.
    cells = cells.withColumn("_members", when(cell_radius > 0, col("_members")))

    # Scale the direction so that ``sector_depth`` returns a true distance.
    scale = hypot(*direction) * hypot(*HERE[:2])
    direction_cols = {
        name: try_divide(component, scale)
        for name, component in zip(["_east", "_north"], direction)
    }
    probes = (
        tiles.with_unit_vector(points, POSITION, HERE)
        .withColumns(direction_cols)
        .filter(col("_east").isNotNull())
    )
    lateral_depth = sector_depth(
        initial_bearing_vector(to_columns(HERE), to_columns(THERE)),
        to_columns(direction_cols),
        half_angle,
    )
    depth = least(chord_radius - tiles.chord_distance(), lateral_depth)

    cell_totals = array(struct(*sums, *THERE))
    group_keys = [*points.columns, *tiles.TILE_JOIN_KEYS]
    return (
        tiles.join_cubes(probes, cells, chord_radius * _CELL_RADIUS_FACTOR, within)
        .filter(depth > -cell_radius)
        .select(
            *group_keys,
            *HERE,
            *direction_cols,
            inline(when(depth > cell_radius, cell_totals).otherwise(col("_members"))),
        )
        .filter(depth > 0)
        .groupBy(*group_keys)
        .agg(*[F.sum(name).alias(name) for name in sums])
        .drop(*tiles.TILE_JOIN_KEYS)
    )


def with_neighbour_median(
    rows: DataFrame, value: str, radius_km: float, within: Sequence[str] = ()
) -> DataFrame:
    """Add the count (``others``) and ``median`` value of neighbours within ``radius_km``; drop rows that have none.

    Rows at the same position share a neighbourhood, so it is sorted once per position, including those rows. Excluding
    a row's own value shifts the median by at most one rank, so three middle values cover every leave-one-out median.
    ``rows`` is read several times, so it should be materialized.
    """
    position_keys = [*within, *POSITION]
    neighbour_window = Window.partitionBy(*position_keys, *_CELL_KEY).orderBy(value)
    neighbour_count = (
        count("*").over(_with_unbounded_frame(neighbour_window))
        - 1
        + 2 * col("_trimmed")
    )
    middle_values = (
        _collect_median_candidates(rows, value, chord_length(radius_km), within)
        .withColumns(
            {
                "_rank": row_number().over(neighbour_window) + col("_trimmed"),
                "others": neighbour_count,
            }
        )
        .filter(
            (col("_rank") - ceil(col("others") / 2)).between(0, 2) & (col("others") > 0)
        )
        .groupBy(*position_keys, *_CELL_KEY, "others")
        .agg(sort_array(collect_list(value)).alias("_middle"))
    )

    def get_excluding_self(index: int) -> Column:
        candidate = get("_middle", index)
        return when(candidate < col(value), candidate).otherwise(
            get("_middle", index + 1)
        )

    median = when(col("others") % 2 == 1, get_excluding_self(0)).otherwise(
        (get_excluding_self(0) + get_excluding_self(1)) / 2
    )
    return rows.join(middle_values, position_keys).select(
        *rows.columns, "others", median.alias("median")
    )


def _collect_median_candidates(
    rows: DataFrame, value: str, chord_radius: float, within: Sequence[str]
) -> DataFrame:
    """Return each position's neighbourhood values, less ``_trimmed`` values at each end that can't be the median.

    Most values are within the radius of every member of a cell. The remaining boundary values can shift a member's
    median only by a bounded number of ranks among these shared values, so shared values outside that range are counted
    instead of joined to every member.
    """
    positions = tiles.with_unit_vector(
        rows.select(*within, *POSITION).distinct(), POSITION, HERE
    )
    cell_keys = [*within, *_CELL_KEY]
    cells = _group_into_cells(positions, HERE, chord_radius, within)
    targets = tiles.with_unit_vector(rows, POSITION, THERE).select(
        *within, value, *THERE
    )
    pairs = tiles.join_cubes(
        cells.drop("_members"),
        targets,
        chord_radius * _CELL_RADIUS_FACTOR,
        within,
        weight=col("_size"),
    )

    depth = chord_radius - tiles.chord_distance()
    is_shared = col("_shared")
    rank = col("_rank")
    cell_window = Window.partitionBy(*cell_keys, *tiles.TILE_JOIN_KEYS).orderBy(value)
    count_cols = {
        "_rank": count_if(is_shared).over(
            cell_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_sure": count_if(is_shared).over(_with_unbounded_frame(cell_window)),
        "_doubtful": count_if(~is_shared).over(_with_unbounded_frame(cell_window)),
    }
    return (
        pairs.filter(depth >= -col("_spread"))
        .withColumn("_shared", depth >= col("_spread"))
        .withColumns(count_cols)
        .withColumn(
            "_trimmed",
            greatest(lit(0), floor((col("_sure") - col("_doubtful")) / 2) - 2),
        )
        .filter(
            ~is_shared
            | ((rank > col("_trimmed")) & (rank <= col("_sure") - col("_trimmed")))
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), *cell_keys)
        .select(*cell_keys, value, "_trimmed", "_shared", *THERE)
        .join(cells.select(*cell_keys, inline("_members")), cell_keys)
        .filter(is_shared | (depth >= 0))
    )


def _group_into_cells(
    rows: DataFrame,
    axes: Sequence[str],
    chord_radius: float,
    within: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per cell, with its centre in ``axes``, its ``_members`` and its bounding radius ``_spread``."""
    tiles.require_unique_cube_ids(chord_radius * CELL_WIDTH)
    cube_id, *subcube_ids = (
        tiles.cube_id(axes, chord_radius * CELL_WIDTH / 2**level) for level in range(5)
    )
    # Sort by progressively finer subcubes so that the cells of a dense cube stay spatially compact.
    cube_window = Window.partitionBy(*within, "_cube").orderBy(*subcube_ids, *axes)
    max_members = ceil(
        BUNDLE_FACTOR * cbrt(count("*").over(_with_unbounded_frame(cube_window)))
    )
    diagonal = sqrt(sum(F.pow(F.max(axis) - F.min(axis), 2) for axis in axes))
    return (
        rows.withColumn("_cube", cube_id)
        .withColumn("_bundle", ceil(row_number().over(cube_window) / max_members))
        .groupBy(*within, *_CELL_KEY)
        .agg(
            *[((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in axes],
            count("*").alias("_size"),
            (diagonal / 2 * tiles.RADIUS_PADDING_FACTOR).alias("_spread"),
            sort_array(collect_list(struct(*rows.drop(*within).columns))).alias(
                "_members"
            ),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
