"""Smoke early-warning queries: detection, source attribution and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans import plumes, smoke, trajectories
from plumehouse.plans.readings import refine_readings
from plumehouse.plans.weather import parse_weather
from plumehouse.queries.landing import Landing


def station_hour_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly PM2.5, wind and temperature per station."""
    return Landing(spark, data_dir).station_hours


def downwind_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downwind stations and estimated smoke arrival times for each hazardous station-hour."""
    landing = Landing(spark, data_dir)
    return smoke.downwind_warnings(landing.station_hours, landing.stations)


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's PM2.5 by wind direction."""
    return smoke.pollution_rose(Landing(spark, data_dir).station_hours)


def upwind_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each site's PM2.5 into upwind background and local contribution."""
    return smoke.upwind_background(Landing(spark, data_dir).station_hours)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby stations with hazardous readings on the same day into regional events."""
    landing = Landing(spark, data_dir)
    return smoke.hotspot_clusters(landing.readings, landing.stations)


def smoke_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward trajectories of up to twelve hours from each hazardous station-hour, using forecast wind."""
    landing = Landing(spark, data_dir)
    return trajectories.smoke_trajectories(
        landing.station_hours, landing.forecasts.weather
    )


def smoke_source_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the fire district's pollution sources from the grid cells crossed by twelve-hour back trajectories."""
    landing = Landing(spark, data_dir)
    readings_df = refine_readings(landing.table("smoke_readings"))
    return trajectories.smoke_source_map(
        readings_df, parse_weather(landing.table("smoke_weather"))
    )


def plume_concentration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the PM2.5 contribution of smoke plumes to each grid cell over the next twelve hours."""
    return _build_forecast_and_levels(
        Landing(spark, data_dir), "raw_readings", "raw_weather"
    )[0]


def plume_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare plume forecast errors with a persistence baseline for each lead time."""
    return plumes.plume_skill(
        *_build_forecast_and_levels(
            Landing(spark, data_dir), "raw_readings", "raw_weather"
        )
    )


def district_plume_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plume forecast errors for the fire district, whose contiguous grid supports multi-hour trajectories."""
    return plumes.plume_skill(
        *_build_forecast_and_levels(
            Landing(spark, data_dir), "smoke_readings", "smoke_weather"
        )
    )


def _build_forecast_and_levels(
    landing: Landing, readings_table: str, weather_table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the plume forecast and the hourly levels it is based on.

    The weather only needs parsing: the forecast takes the minimum of duplicate values, as refining with all lead
    times would.
    """
    levels_df = plumes.hourly_levels_as_of(landing.table(readings_table))
    return (
        plumes.plume_forecast(levels_df, parse_weather(landing.table(weather_table))),
        levels_df,
    )
