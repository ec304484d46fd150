"""Join readings to nearby weather to build the fact table and its time-matched variants.

Each plan computes the weather once per position, or per position and time slot, and then joins it to the readings
once. This avoids fanning out readings by cell or forecast.

The optional ``whereabouts`` is any table containing at least the readings' positions and timestamps. Pass one if it
is cheaper to scan than the readings themselves; extra rows do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
)

from plumehouse.functions.geo import region
from plumehouse.functions.times import hours_between
from plumehouse.functions.values import weighted_mean
from plumehouse.operators import temporal
from plumehouse.operators.lookup import attach, join_summary
from plumehouse.operators.ranking import first_per_group
from plumehouse.plans.cells import CELLS_PER_POSITION, nearest_cells
from plumehouse.plans.readings import distinct_positions, filter_timestamped
from plumehouse.plans.weather import VARIABLES, WIND, Forecasts, forecast_validity_slots
from plumehouse.schemas import CELL, CYCLE, FACT, POSITION
from plumehouse.sources.scratch import materialize, materialize_all

AS_OF_VARIABLES = ["temp_2m", *WIND, "pressure_msl", "precip_total"]


@dataclass(frozen=True)
class InterpolationConfig:
    """Settings for interpolating the fact table's forecast value.

    If ``wrap`` is set, the cell search wraps at the date line. If ``missing_as_zero`` is set, a forecast that lacks
    ``variable`` still contributes its weight to the denominator; otherwise it is excluded.
    """

    variable: str = "temp_2m"
    wrap: bool = False
    missing_as_zero: bool = False

    def __post_init__(self) -> None:
        if self.variable not in VARIABLES:
            raise ValueError(
                f"unknown forecast variable {self.variable!r}; choose one of {', '.join(VARIABLES)}"
            )


def curated_fact(
    readings: DataFrame,
    forecasts: Forecasts,
    config: InterpolationConfig = InterpolationConfig(),
    whereabouts: DataFrame | None = None,
) -> DataFrame:
    """Return each reading in range of a cell, with a variable interpolated over all forecasts of its nearest cells."""
    variable = config.variable
    if config.missing_as_zero:
        values = forecasts.wide([variable])
        estimate = _weighted_mean(variable, counted="forecasts")
    else:
        # A cell without a value doesn't contribute to the mean, but still counts as one of the nearest cells.
        values = forecasts.having([variable]).unionByName(
            forecasts.cells(), allowMissingColumns=True
        )
        estimate = _weighted_mean(variable)
    nearest_cols = {
        "nearest_grid_lat": "grid_lat",
        "nearest_grid_lon": "grid_lon",
        "distance_km": "distance_km",
    }
    # The cell search reads the positions twice, and computing them requires a scan and a shuffle of all readings.
    positions = materialize(distinct_positions(whereabouts or readings))
    per_position = (
        nearest_cells(
            positions, _aggregate_by_cell(values, [variable]), wrap=config.wrap
        )
        .groupBy(*POSITION)
        .agg(
            estimate.alias("forecast_value"),
            *[
                min_by(source, "cell_rank").alias(name)
                for name, source in nearest_cols.items()
            ],
        )
        .withColumn("region", region(*map(col, POSITION)))
    )
    reading_time = col("timestamp")
    derived_cols = {
        "actual_value": col("value"),
        "reading_timestamp": reading_time,
        "forecast_timestamp": reading_time,
        "event_date": reading_time.cast("date").cast("string"),
    }
    return (
        attach(readings, per_position, POSITION)
        .withColumns(derived_cols)
        .select(FACT.names)
    )


def interpolate_all_variables(positions: DataFrame, wide: DataFrame) -> DataFrame:
    """Interpolate every variable at each of the distinct ``positions``, using both missing-value strategies.

    ``forecast_value`` excludes the weights of missing values. ``forecast_value_all_weights`` includes them in the
    denominator, which treats missing values as zero. The difference shows the sensitivity to that choice.
    """

    def build_estimate(variable: str) -> Column:
        value_count = F.sum(f"count_{variable}")
        return struct(
            lit(variable).alias("variable"),
            _weighted_mean(variable).alias("forecast_value"),
            _weighted_mean(variable, counted="forecasts").alias(
                "forecast_value_all_weights"
            ),
            value_count.alias("values_used"),
            (F.sum("forecasts") - value_count).alias("values_missing"),
        )

    per_position = nearest_cells(
        positions, _aggregate_by_cell(wide, VARIABLES)
    ).groupBy(*POSITION)
    return per_position.agg(array(*map(build_estimate, VARIABLES)).alias("all")).select(
        *POSITION, inline("all")
    )


def fact_latest_cycle(
    readings: DataFrame, forecasts: Forecasts, whereabouts: DataFrame | None = None
) -> DataFrame:
    """Enrich readings with all variables from the latest cycle, using only the cells present in that cycle."""
    estimates = [
        _weighted_mean(variable).alias(f"forecast_{variable}") for variable in VARIABLES
    ]
    totals = _aggregate_by_cell(forecasts.newest_cycle().wide(), VARIABLES, by=CYCLE)
    per_position = (
        nearest_cells(distinct_positions(whereabouts or readings), totals)
        .groupBy(*POSITION, *CYCLE)
        .agg(*estimates)
    )
    actuals = readings.select(
        *POSITION,
        "record_id",
        "station_id",
        "parameter",
        col("value").alias("actual_value"),
    )
    return attach(actuals, per_position, POSITION).drop(*POSITION)


def fact_nearest_forecast(
    readings: DataFrame, forecasts: Forecasts, whereabouts: DataFrame | None = None
) -> DataFrame:
    """Join each timestamped reading to the temperature forecast closest in time at its nearest cell.

    There is no limit on the time difference.
    """
    latest_first = [desc(name) for name in CYCLE]
    slots, nearest = _get_slots_and_cells(whereabouts or readings, forecasts, count=1)
    cell_slots = slots.join(nearest.drop("weight"), POSITION)
    temperatures = forecasts.at(nearest).having(["temp_2m"])
    latest_forecasts = first_per_group(
        temperatures, [*CELL, "forecast_time"], latest_first
    ).drop(*CYCLE)
    candidates = temporal.find_nearest_candidates(
        cell_slots, latest_forecasts, CELL, "forecast_time"
    )
    per_slot = join_summary(cell_slots, candidates, [*CELL, "slot"]).drop(*CELL)

    matched = attach(_with_slot(readings), per_slot, [*POSITION, "slot"]).withColumn(
        "forecast",
        temporal.closest_in_time(col("candidates"), "forecast_time", col("timestamp")),
    )
    return matched.select(
        "record_id",
        "station_id",
        "parameter",
        col("value").alias("actual_value"),
        col("timestamp").alias("reading_timestamp"),
        col("forecast.forecast_time").alias("forecast_timestamp"),
        col("forecast.temp_2m").alias("forecast_value"),
        hours_between("forecast.forecast_time", "timestamp").alias("diff_hours"),
    )


def fact_asof_weather(
    readings: DataFrame, forecasts: Forecasts, whereabouts: DataFrame | None = None
) -> DataFrame:
    """As-of join each timestamped reading to the last known weather at its nearest cells.

    The weather at a position changes only when one of its cells gets a new forecast or an old one expires. Each slot
    with readings is split at those timestamps and interpolated once per interval, and each reading is then matched to
    its interval.
    """
    slots, weights = _get_slots_and_cells(whereabouts or readings, forecasts)
    forecast_slots = forecast_validity_slots(
        forecasts.at(weights).wide(AS_OF_VARIABLES)
    )
    contributions = slots.join(weights, POSITION).join(forecast_slots, [*CELL, "slot"])
    intervals = (
        temporal.split_overlapping_intervals(contributions, POSITION)
        .groupBy(*POSITION, "slot", "valid_from", "valid_until")
        .agg(
            F.count("*").cast("int").alias("cells_used"),
            *[
                weighted_mean(col(name), col("weight")).alias(name)
                for name in AS_OF_VARIABLES
            ],
        )
    )
    matched = attach(_with_slot(readings), intervals, [*POSITION, "slot"]).filter(
        temporal.is_valid_at("timestamp")
    )
    return matched.select(
        "record_id",
        "station_id",
        "parameter",
        "value",
        "unit",
        "timestamp",
        *POSITION,
        "cells_used",
        *AS_OF_VARIABLES,
    )


def _aggregate_by_cell(
    wide: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate forecasts by cell. A cell's forecasts share one weight, so their sum and count are sufficient."""
    return wide.groupBy(*CELL, *by).agg(
        F.count("*").alias("forecasts"),
        *[F.sum(name).alias(f"sum_{name}") for name in variables],
        *[F.count(name).alias(f"count_{name}") for name in variables],
    )


def _weighted_mean(variable: str, counted: str | None = None) -> Column:
    """Compute a weighted mean from per-cell totals. ``counted`` overrides the count column in the denominator."""
    weight = col("weight")
    return try_divide(
        F.sum(weight * col(f"sum_{variable}")),
        F.sum(weight * col(counted or f"count_{variable}")),
    )


def _with_slot(readings: DataFrame) -> DataFrame:
    return filter_timestamped(readings).withColumn(
        "slot", temporal.slot_of("timestamp")
    )


def _get_slots_and_cells(
    readings: DataFrame, forecasts: Forecasts, count: int = CELLS_PER_POSITION
) -> tuple[DataFrame, DataFrame]:
    """Return each position's slots with readings and its weighted nearest cells, scanning each input once."""
    slots, cells = materialize_all(
        _with_slot(readings).select(*POSITION, "slot").distinct(), forecasts.cells()
    )
    return slots, materialize(
        nearest_cells(distinct_positions(slots), cells, count).select(
            *POSITION, *CELL, "weight"
        )
    )
