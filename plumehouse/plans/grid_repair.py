"""Impute missing values in the forecast grid so that the affected cells can be used for interpolation."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    posexplode,
    rint,
    struct,
    when,
)

from plumehouse.functions.times import cycle_start
from plumehouse.operators.columns import to_columns
from plumehouse.plans.weather import GRID_STEP_DEGREES, Forecasts
from plumehouse.schemas import CELL, CYCLE
from plumehouse.sources.scratch import materialize, materialize_all

# Cell coordinates have two decimals, so in hundredths of a degree they are exact integers.
_STEP_CENTIDEGREES = round(GRID_STEP_DEGREES * 100)
_MAX_LON_CENTIDEGREES = 180 * 100
_LATTICE_KEY = [*CYCLE, "y", "x"]

# Iterations between checkpoints and convergence checks. Each iteration costs a shuffle and shrinks gaps by one cell.
_FILLS_PER_CHECKPOINT = 4


def fill_gaps(forecasts: Forecasts, variable: str = "temp_2m") -> DataFrame:
    """Fill gaps in each cycle's analysis breadth-first, returning one row per missing cell (null if unreachable).

    A missing cell is set to the mean of its known neighbours as soon as it has any, so all of them became known in
    the previous iteration. Only that frontier needs to propagate values, and the known interior of the grid is
    excluded from the iteration.
    """
    gaps, known = _split_gaps_and_known(forecasts, variable)
    gap_neighbours = gaps.select(*CYCLE, inline(_neighbours()))
    state = gaps.unionByName(
        known.join(gap_neighbours, _LATTICE_KEY, "left_semi"), allowMissingColumns=True
    )

    fill_step, filled_batches = _build_fill_step(), []
    is_missing = col("value").isNull()
    on_frontier = col("on_frontier")
    while True:
        for _ in range(_FILLS_PER_CHECKPOINT):
            state = fill_step(state)
        state = materialize(state)
        missing_count, frontier_count = state.agg(
            count_if(is_missing), count_if(on_frontier)
        ).first()
        if not (missing_count and frontier_count):
            break
        filled_batches.append(state.filter(~is_missing & ~on_frontier))
        state = state.filter(is_missing | on_frontier)
    imputed = reduce(DataFrame.unionByName, filled_batches, state)
    return imputed.select(*CYCLE, *CELL, col("value").alias(variable), "fill_round")


def _split_gaps_and_known(
    forecasts: Forecasts, variable: str
) -> tuple[DataFrame, DataFrame]:
    lattice_cols = {
        axis: rint(col(name) * 100).try_cast("bigint") for axis, name in zip("yx", CELL)
    }
    analysis = forecasts.having([variable]).filter(
        col("forecast_time") == cycle_start(*to_columns(CYCLE))
    )
    known, cycles = materialize_all(
        analysis.withColumnRenamed(variable, "value"), forecasts.cycles()
    )
    # Every cell is expected in every cycle. The collected list of cycles grows by only four entries a day.
    all_cycles = cycles.agg(collect_list(struct(*CYCLE))).scalar()
    expected = (
        forecasts.cells()
        .withColumn("cycles", all_cycles)
        .select(*CELL, inline("cycles"))
    )
    initial_state_cols = {"fill_round": lit(0), "on_frontier": lit(True)}
    return (
        materialize(
            expected.join(known, [*CYCLE, *CELL], "left_anti").withColumns(lattice_cols)
        ),
        known.withColumns(lattice_cols)
        .select(*_LATTICE_KEY, "value")
        .withColumns(initial_state_cols),
    )


def _neighbours() -> Column:
    """Return the lattice points one step north, south, east and west, wrapping at the date line."""
    y, x = col("y"), col("x")

    def to_point_array(*coords: tuple[Column, Column]) -> Column:
        return array(*[struct(lat.alias("y"), lon.alias("x")) for lat, lon in coords])

    adjacent = [
        (y + _STEP_CENTIDEGREES, x),
        (y - _STEP_CENTIDEGREES, x),
        (y, x + _STEP_CENTIDEGREES),
        (y, x - _STEP_CENTIDEGREES),
    ]
    wrapped = (
        y,
        x
        + when(x > 0, 1).otherwise(-1)
        * (_STEP_CENTIDEGREES - 2 * _MAX_LON_CENTIDEGREES),
    )
    return when(
        F.abs(x) + _STEP_CENTIDEGREES >= _MAX_LON_CENTIDEGREES,
        to_point_array(*adjacent, wrapped),
    ).otherwise(to_point_array(*adjacent))


def _build_fill_step() -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that fills each missing cell with the mean of its neighbours on the frontier.

    Every iteration uses the same expressions, so expression building and code generation happen only once.
    """
    self_point = array(struct("y", "x"))
    is_self = col("hop") == 0
    hops = posexplode(
        when(col("on_frontier"), concat(self_point, _neighbours())).otherwise(
            self_point
        )
    ).alias("hop", "to")
    destination = [col("to.y").alias("y"), col("to.x").alias("x")]
    current = {
        name: F.min(when(is_self, col(name))) for name in [*CELL, "value", "fill_round"]
    }
    neighbour_mean = avg(when(~is_self, col("value")))
    agg_exprs = [
        *[current[name].alias(name) for name in CELL],
        coalesce(current["value"], neighbour_mean).alias("value"),
        coalesce(current["fill_round"], F.max("fill_round") + 1).alias("fill_round"),
        (current["value"].isNull() & neighbour_mean.isNotNull()).alias("on_frontier"),
    ]
    is_gap = col("grid_lat").isNotNull()
    return (
        lambda state: state.select("*", hops)
        .groupBy(*CYCLE, *destination)
        .agg(*agg_exprs)
        .filter(is_gap)
    )
