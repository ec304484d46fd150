"""Build the star schema's dimension tables and join them to the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    date_format,
    explode,
    lit,
    month,
    quarter,
    sequence,
    when,
    year,
)

from plumehouse.functions import air
from plumehouse.functions.geo import region
from plumehouse.operators.ranking import first_per_group
from plumehouse.operators.sequences import Ordering, runs, with_running_aggregate
from plumehouse.plans.readings import filter_timestamped
from plumehouse.schemas import DIM_POLLUTANT, POSITION
from plumehouse.sources.scratch import materialize
from plumehouse.sources.table import literal_rows

# Start of the date dimension when there are no timestamped readings.
DEFAULT_FIRST_DAY = date(2020, 1, 1)

STATION_ATTRIBUTES = [*POSITION, "country", "city"]


def dim_station(readings: DataFrame) -> DataFrame:
    """Return one row per station, with attributes taken from its earliest reading."""
    earliest = first_per_group(
        readings,
        ["station_id"],
        [asc_nulls_last("timestamp"), "parameter", "record_id"],
    )
    return earliest.select(
        "station_id",
        col("location").alias("name"),
        "country",
        "city",
        *POSITION,
        col("parameter").alias("sensor_type"),
        region(*map(col, POSITION)).alias("region"),
    )


def dim_date(readings: DataFrame, run_date: date) -> DataFrame:
    """Return one row per date from the first reading through the day after the last.

    Without timestamped readings, the range is ``DEFAULT_FIRST_DAY`` through the day after ``run_date``.
    """
    min_date = coalesce(F.min("timestamp").cast("date"), lit(DEFAULT_FIRST_DAY))
    max_date = coalesce(F.max("timestamp").cast("date"), lit(run_date))
    date_range = readings.agg(sequence(min_date, date_add(max_date, 1)).alias("days"))
    return date_range.select(explode("days").alias("full_date")).select(
        col("full_date").cast("string").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        month("full_date").alias("month"),
        F.day("full_date").alias("day"),
        date_format("full_date", "EEEE").alias("day_of_week"),
        date_format("full_date", "MMMM").alias("month_name"),
        quarter("full_date").alias("quarter"),
    )


def dim_pollutant(spark: SparkSession) -> DataFrame:
    """Return the six monitored pollutants with their guideline thresholds."""
    rows = [
        (code, name, air.STANDARD_UNIT, limit, category)
        for code, name, limit, category in air.POLLUTANTS
    ]
    return literal_rows(spark, DIM_POLLUTANT, rows)


def pollutant_usage(pollutants: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the pollutant dimension with a ``readings`` count for each pollutant."""
    counts = readings.groupBy(col("parameter").alias("pollutant_code")).agg(
        count("*").alias("readings")
    )
    return pollutants.join(counts, "pollutant_code", "left").fillna(0, ["readings"])


def station_versions(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with a new version whenever a location's position, country or city changes.

    A mobile sensor has one version per reading, so version numbers are also computed in blocks to avoid skew.
    """
    observations = first_per_group(
        filter_timestamped(readings), ["location", "timestamp"], ["record_id"]
    )
    observations = materialize(
        observations.select("location", "timestamp", *STATION_ATTRIBUTES)
    )
    versions = materialize(
        runs(
            observations,
            Ordering.by_time(["location"], "timestamp"),
            STATION_ATTRIBUTES,
        )
    )
    ordering = Ordering.by_time(["location"], "first")
    versions = with_running_aggregate(
        versions, ordering, "earlier_versions", "sum", lit(1)
    )
    versions = with_running_aggregate(
        versions, ordering, "valid_to", "min", col("first"), over="later"
    )
    return versions.select(
        "location",
        (coalesce("earlier_versions", lit(0)) + 1).cast("int").alias("version"),
        col("first").alias("valid_from"),
        "valid_to",
        *STATION_ATTRIBUTES,
        col("rows").alias("observations"),
    )


def star_join(
    fact: DataFrame, stations: DataFrame, dates: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Left join the fact table to its dimensions, leaving attributes null where a dimension has no match.

    Pass materialized dimensions so that Spark knows their sizes and broadcasts only those that are small enough.
    """
    station = stations.select(
        "station_id",
        col("name").alias("station_name"),
        "sensor_type",
        col("region").alias("station_region"),
    )
    day = dates.select(
        col("date_key").alias("event_date"),
        "year",
        "quarter",
        "month_name",
        "day_of_week",
    )
    pollutant = pollutants.select(
        col("pollutant_code").alias("parameter"),
        col("name").alias("pollutant_name"),
        "safe_threshold",
        "health_category",
    )
    fact_cols = [
        "record_id",
        "station_id",
        "parameter",
        "actual_value",
        "unit",
        "forecast_value",
        "event_date",
        "region",
    ]
    joined = (
        fact.join(station, "station_id", "left")
        .join(day, "event_date", "left")
        .join(pollutant, "parameter", "left")
    )
    exceeds_threshold = when(
        air.in_standard_unit(), col("actual_value") > col("safe_threshold")
    )
    return joined.select(
        *fact_cols,
        *station.columns[1:],
        *day.columns[1:],
        *pollutant.columns[1:],
        exceeds_threshold.alias("exceeds"),
    )
