"""Completeness and accuracy checks for the forecast grid."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from plumehouse.functions.times import cycle_start, hours_between
from plumehouse.functions.values import weighted_mean
from plumehouse.operators.columns import compute_once
from plumehouse.plans.cells import CELLS_PER_POSITION, nearest_cells
from plumehouse.plans.weather import (
    CYCLE_HOURS,
    VARIABLES,
    WIDE_KEY,
    Forecasts,
    parse_weather,
)
from plumehouse.schemas import CELL, CYCLE, POSITION
from plumehouse.sources.scratch import materialize


def cycle_completeness(weather: DataFrame) -> DataFrame:
    """Return the fraction of cells with a value per variable and scheduled cycle, including missing cycles."""
    scheduled = weather.dropna(subset=[*CELL, "cycle_date"]).filter(
        col("cycle_hour").isin(CYCLE_HOURS)
    )
    has_value = [
        bool_or((col("variable") == name) & col("value").isNotNull()).alias(name)
        for name in VARIABLES
    ]
    coverage = materialize(
        scheduled.groupBy(_cycle_start().alias("cycle_start"), *CELL).agg(*has_value)
    )
    cell_counts = (
        coverage.groupBy("cycle_start")
        .agg(*[count_if(name).alias(name) for name in VARIABLES])
        .unpivot("cycle_start", VARIABLES, "variable", "cells_with_value")
    )
    schedule = sequence(
        F.min("cycle_start"),
        F.max("cycle_start"),
        lit(timedelta(days=1) / len(CYCLE_HOURS)),
    )
    expected = (
        coverage.agg(
            schedule.alias("cycles"), count_distinct(*CELL).alias("cells_expected")
        )
        .select(explode("cycles").alias("cycle_start"), "cells_expected")
        .withColumn("variable", explode(lit(VARIABLES)))
    )
    return (
        expected.join(cell_counts, ["cycle_start", "variable"], "left")
        .fillna(0, ["cells_with_value"])
        .withColumn("completeness", col("cells_with_value") / col("cells_expected"))
    )


def skill_by_lead(raw: DataFrame) -> DataFrame:
    """Compute forecast errors by lead time against the analysis, the later cycle that starts at the valid time.

    This reads raw weather because the refined table keeps only the shortest lead time of each cycle.
    """
    target_keys = [*CELL, "variable", "forecast_time"]
    lead = col("lead_hours")
    time_cols = {
        "forecast_time": col("forecast_time"),
        "lead_hours": hours_between(_cycle_start(), "forecast_time"),
    }
    values = (
        compute_once(parse_weather(raw), **time_cols)
        .groupBy(*target_keys, "lead_hours")
        .agg(F.min("value").alias("value"))
        .dropna()
        .filter((lead >= 0) & (lead % 1 == 0))
    )
    analysis = F.min(when(lead == 0, col("value"))).over(
        Window.partitionBy(*target_keys)
    )
    error = col("error")
    return (
        values.withColumn("error", col("value") - analysis)
        .filter((lead > 0) & error.isNotNull())
        .groupBy("variable", lead.cast("int").alias("lead_hours"))
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            _root_mean_square(error).alias("rmse"),
        )
    )


def cross_validate_interpolation(forecasts: Forecasts) -> DataFrame:
    """Compare nearest-neighbour and distance-weighted interpolation using leave-one-out cross-validation."""
    cells = forecasts.cells()
    # Each cell is its own nearest match, so request one extra to get the ground truth along with the neighbours.
    neighbours = nearest_cells(cells.toDF(*POSITION), cells, CELLS_PER_POSITION + 1)
    rank = col("cell_rank")

    def build_validation_case(variable: str) -> Column:
        value = col(variable)
        return struct(
            lit(variable).alias("variable"),
            F.min(when(rank == 1, value)).alias("truth"),
            F.min(when(rank == 2, value)).alias("nearest"),
            weighted_mean(when(rank > 1, value), col("weight")).alias("weighted"),
        )

    cases = (
        forecasts.wide()
        .dropna(subset=WIDE_KEY)
        .join(neighbours, CELL)
        .groupBy(*POSITION, "forecast_time", *CYCLE)
        .agg(array(*map(build_validation_case, VARIABLES)).alias("cases"))
        .select(inline("cases"))
        .dropna()
    )
    errors = [
        _root_mean_square(col(method) - col("truth")).alias(f"rmse_{method}")
        for method in ("nearest", "weighted")
    ]
    return cases.groupBy("variable").agg(count("*").alias("cases"), *errors)


def _cycle_start() -> Column:
    return cycle_start(col("cycle_date"), col("cycle_hour"))


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))
