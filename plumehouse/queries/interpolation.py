"""Spatial joins of sensor positions to forecast cells, and spatiotemporal joins of readings to forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans import cells, fact
from plumehouse.plans.readings import distinct_positions
from plumehouse.queries.landing import Landing


def cells_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all forecast cells within two degrees of each sensor position."""
    landing = Landing(spark, data_dir)
    return cells.cells_within_radius(
        distinct_positions(landing.readings), landing.forecasts.cells()
    )


def nearest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor position's four nearest cells, with distances and interpolation weights."""
    landing = Landing(spark, data_dir)
    return cells.nearest_cells(
        distinct_positions(landing.readings), landing.forecasts.cells()
    )


def nearest_cells_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the four nearest cells with antimeridian wrapping, and flag where wrapping changes the selection."""
    landing = Landing(spark, data_dir)
    return cells.nearest_cells_wrapped(
        distinct_positions(landing.readings), landing.forecasts.cells()
    )


def stations_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations and readings excluded from the fact table because no forecast cell is in range."""
    landing = Landing(spark, data_dir)
    return cells.stations_without_weather(landing.readings, landing.forecasts.cells())


def interpolate_all_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate all eight variables at each sensor position, using both weighting strategies for missing values."""
    landing = Landing(spark, data_dir)
    return fact.interpolate_all_variables(
        distinct_positions(landing.readings), landing.forecasts.wide()
    )


def fact_latest_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with all variables from the latest forecast cycle."""
    landing = Landing(spark, data_dir)
    return fact.fact_latest_cycle(
        landing.readings, landing.forecasts, landing.whereabouts
    )


def fact_nearest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the forecast closest in time at its nearest cell."""
    landing = Landing(spark, data_dir)
    return fact.fact_nearest_forecast(
        landing.readings, landing.forecasts, landing.whereabouts
    )


def fact_asof_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the latest interpolated weather as of its timestamp."""
    landing = Landing(spark, data_dir)
    return fact.fact_asof_weather(
        landing.readings, landing.forecasts, landing.whereabouts
    )
