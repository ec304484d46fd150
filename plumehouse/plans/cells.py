"""Match sensor positions to nearby forecast grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plumehouse.functions.geo import region
from plumehouse.operators import spatial
from plumehouse.operators.lookup import join_summary
from plumehouse.plans.readings import distinct_positions
from plumehouse.schemas import CELL, POSITION
from plumehouse.sources.scratch import materialize, materialize_all

# Maximum number of cells used to interpolate a position, and their search radius in planar degrees.
CELLS_PER_POSITION = 4
SEARCH_RADIUS_DEGREES = 2.0


def cells_within_radius(
    positions: DataFrame, cells: DataFrame, radius: float = SEARCH_RADIUS_DEGREES
) -> DataFrame:
    """Return all cells within ``radius`` of each of the distinct ``positions``, with their planar distances."""
    return spatial.join_within_degrees(positions, POSITION, cells, CELL, radius).select(
        *POSITION, *CELL, "dist_deg"
    )


def nearest_cells(
    positions: DataFrame,
    cells: DataFrame,
    count: int = CELLS_PER_POSITION,
    wrap: bool = False,
) -> DataFrame:
    """Rank and weight the nearest cells for each of the distinct ``positions``, preserving the columns of ``cells``."""
    ranked = spatial.nearest(
        positions, POSITION, cells, CELL, count, SEARCH_RADIUS_DEGREES, wrap
    )
    extra_cols = [name for name in cells.columns if name not in CELL]
    rank = col("rank").alias("cell_rank")
    return ranked.select(
        *POSITION, rank, *CELL, "dist_deg", "distance_km", "weight", *extra_cols
    )


def nearest_cells_wrapped(positions: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the nearest cells with date line wrapping, flagging those that an unwrapped search would not select."""
    positions, cells = materialize_all(positions, cells)
    wrapped = nearest_cells(positions, cells, wrap=True).drop("weight")
    unwrapped = nearest_cells(positions, cells).select(
        *POSITION, *CELL, col("cell_rank").alias("flat_rank")
    )
    joined = wrapped.join(unwrapped, [*POSITION, *CELL], "left")
    return joined.select(
        *wrapped.columns, col("flat_rank").isNull().alias("newly_chosen")
    )


def stations_without_weather(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """Summarize, by station and position, the readings excluded from the fact table because no cell is in range."""
    position_stats = materialize(
        readings.groupBy("station_id", *POSITION).agg(
            F.count("*").alias("lost_readings"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    covered_positions = nearest_cells(
        distinct_positions(position_stats), cells, count=1
    ).select(POSITION)
    return join_summary(
        position_stats, covered_positions, POSITION, "left_anti"
    ).select(
        "station_id",
        *POSITION,
        region(*map(col, POSITION)).alias("region"),
        "lost_readings",
        "first_timestamp",
        "last_timestamp",
    )
