"""Refine raw live readings and aggregate them into hourly and daily means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, to_date

from plumehouse.functions import air
from plumehouse.functions.parsing import is_finite, parse_instant
from plumehouse.functions.times import hour_start
from plumehouse.operators.columns import compute_once
from plumehouse.operators.ranking import first_per_group
from plumehouse.schemas import POSITION, REFINED_READINGS, SERIES

# The deduplication key. Raw timestamps are still strings, so the same instant in two formats counts as two readings.
READING_KEY = [*SERIES, "timestamp"]
ARRIVAL_ORDER = ["arrived_at", "record_id"]


def deduplicate_readings(
    raw: DataFrame, order_by: Sequence[str] = tuple(ARRIVAL_ORDER)
) -> DataFrame:
    """Deduplicate readings, keeping the first by ``order_by`` even if a later duplicate revises the value."""
    return first_per_group(raw, READING_KEY, order_by)


def is_usable() -> Column:
    """Return whether a raw reading has a finite value and position; never null."""
    return coalesce(is_finite(col("value")) & has_position(), lit(False))


def has_position() -> Column:
    return is_finite(col("latitude")) & is_finite(col("longitude"))


def standardise(raw: DataFrame) -> DataFrame:
    """Keep usable readings, add a station id, parse the timestamp (null if invalid) and standardise PM2.5 units."""
    columns = {
        "station_id": air.station_id(),
        "timestamp": parse_instant(col("timestamp")),
        **air.standard_unit_columns(),
    }
    return raw.filter(is_usable()).withColumns(columns)


def refine_readings(raw: DataFrame) -> DataFrame:
    """Refine raw readings. Deduplication runs first, so an unusable first delivery is not replaced by a later one."""
    return standardise(deduplicate_readings(raw)).select(REFINED_READINGS.names)


def filter_timestamped(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null timestamp, evaluating any upstream timestamp parsing only once."""
    return compute_once(readings, timestamp=col("timestamp")).filter(
        col("timestamp").isNotNull()
    )


def distinct_positions(readings: DataFrame) -> DataFrame:
    """Return the distinct reading positions, so spatial operations can run once per position and be joined back."""
    return readings.select(*POSITION).distinct()


def concentration_aggregates() -> list[Column]:
    """Return the aggregate expressions for hourly means, shared by the batch and streaming tables."""
    return [
        count("*").alias("readings"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    ]


def hourly_means(readings: DataFrame) -> DataFrame:
    """Aggregate concentrations per station, parameter and UTC hour of measurement."""
    concentrations = readings.filter(air.is_valid_concentration())
    by_hour = filter_timestamped(concentrations).groupBy(
        "station_id", "parameter", hour_start("timestamp").alias("hour_start")
    )
    return by_hour.agg(*concentration_aggregates())


def daily_pm25(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's ``daily_mean`` of plausible PM2.5 per UTC ``day`` and join its registered position."""
    by_day = filter_timestamped(readings.filter(air.is_plausible_pm25())).groupBy(
        "station_id", to_date("timestamp").alias("day")
    )
    return by_day.agg(avg("value").alias("daily_mean")).join(
        stations.select("station_id", *POSITION), "station_id"
    )
