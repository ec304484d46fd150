"""Jobs that build the star schema from the refined layer."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import to_date

from plumehouse.jobs import Report, job
from plumehouse.plans import dimensions
from plumehouse.plans.fact import InterpolationConfig, curated_fact
from plumehouse.plans.weather import Forecasts
from plumehouse.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, columns
from plumehouse.session import run_concurrently, scale_shuffle_partitions
from plumehouse.sources import lake
from plumehouse.sources.scratch import materialize
from plumehouse.sources.table import Table, collect_partition_dates
from plumehouse.sources.updates import exclude_existing_keys

STATION_VERSIONS = Table(
    columns(
        location=STRING,
        version=INT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        latitude=DOUBLE,
        longitude=DOUBLE,
        country=STRING,
        city=STRING,
        observations=BIGINT,
    )
)


@job
def build_fact(
    spark: SparkSession,
    refined_readings: str,
    refined_weather: str,
    fact: str,
    method: InterpolationConfig = InterpolationConfig(),
) -> Report:
    """Overwrite the fact table, enriching each reading with a variable interpolated from its nearest forecast cells."""
    readings = lake.REFINED_READINGS.read(spark, refined_readings)
    fact_df = curated_fact(
        readings, Forecasts(lake.REFINED_WEATHER.read(spark, refined_weather)), method
    )
    table = lake.FACT.sized_for(readings, to_date("timestamp"))
    reading_count, rows_written = run_concurrently(
        spark, readings.count, lambda: table.overwrite(fact_df, fact)
    )
    return {
        "rows_written": rows_written,
        "readings_without_cell": reading_count - rows_written,
    }


@job
def extend_fact(
    spark: SparkSession,
    new_readings: str,
    refined_weather: str,
    fact: str,
    method: InterpolationConfig = InterpolationConfig(),
) -> Report:
    """Append refined readings of any age to the fact table without modifying existing files.

    The job is idempotent: existing rows are skipped, so a rerun or a retry after a failure adds only missing rows.
    """
    readings = lake.REFINED_READINGS.read_if_present(spark, new_readings)
    incoming_df, partition_dates = run_concurrently(
        spark,
        lambda: curated_fact(
            readings,
            Forecasts(lake.REFINED_WEATHER.read(spark, refined_weather)),
            method,
        ),
        lambda: collect_partition_dates(readings, to_date("timestamp")),
    )
    # Compare only the IDs first. Usually none exist yet, in which case the full rows need no shuffle.
    existing_ids = lake.FACT.read_days(spark, fact, partition_dates).select("record_id")
    duplicate_ids = materialize(
        existing_ids.join(
            readings,
            existing_ids["record_id"].eqNullSafe(readings["record_id"]),
            "semi",
        )
    )
    new_df = exclude_existing_keys(incoming_df, duplicate_ids, ["record_id"])
    table = lake.FACT.sized_for(readings, to_date("timestamp"))
    return {
        "rows_written": table.append(new_df, fact),
        "days_checked": len(partition_dates),
    }


@job
def build_dim_station(
    spark: SparkSession, refined_readings: str, dim_station: str
) -> Report:
    """Overwrite the station dimension."""
    stations = dimensions.dim_station(
        scale_shuffle_partitions(lake.REFINED_READINGS.read(spark, refined_readings))
    )
    return {"rows_written": lake.DIM_STATION.overwrite(stations, dim_station)}


@job
def build_dim_date(
    spark: SparkSession, refined_readings: str, dim_date: str, run_date: date
) -> Report:
    """Overwrite the date dimension."""
    dates = dimensions.dim_date(
        lake.REFINED_READINGS.read(spark, refined_readings), run_date
    )
    return {"rows_written": lake.DIM_DATE.overwrite(dates, dim_date)}


@job
def build_dim_pollutant(spark: SparkSession, dim_pollutant: str) -> Report:
    """Overwrite the pollutant dimension."""
    return {
        "rows_written": lake.DIM_POLLUTANT.overwrite(
            dimensions.dim_pollutant(spark), dim_pollutant
        )
    }


@job
def build_dimensions(
    spark: SparkSession, refined_readings: str, curated: str, run_date: date
) -> Report:
    """Overwrite the station, date and pollutant dimensions, each in a subdirectory of ``curated`` named after it."""
    tasks = {
        "dim_station": partial(
            build_dim_station, spark, refined_readings, f"{curated}/dim_station"
        ),
        "dim_date": partial(
            build_dim_date, spark, refined_readings, f"{curated}/dim_date", run_date
        ),
        "dim_pollutant": partial(
            build_dim_pollutant, spark, f"{curated}/dim_pollutant"
        ),
    }
    return {
        name: report["rows_written"]
        for name, report in zip(tasks, run_concurrently(spark, *tasks.values()))
    }


@job
def build_station_versions(
    spark: SparkSession, refined_readings: str, station_versions: str
) -> Report:
    """Overwrite the versioned (SCD Type 2) station dimension."""
    versions = dimensions.station_versions(
        lake.REFINED_READINGS.read(spark, refined_readings)
    )
    return {"rows_written": STATION_VERSIONS.overwrite(versions, station_versions)}
