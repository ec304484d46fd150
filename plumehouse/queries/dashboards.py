"""Queries for the live dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans import fact_reports, live_reports
from plumehouse.plans.dimensions import dim_pollutant
from plumehouse.plans.fact import fact_asof_weather
from plumehouse.plans.readings import daily_pm25
from plumehouse.queries.landing import Landing


def rolling_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's rolling 24-hour mean with the guideline."""
    return live_reports.rolling_day_means(Landing(spark, data_dir).hourly)


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily air quality index, health category and dominant pollutant."""
    return live_reports.daily_index(Landing(spark, data_dir).hourly)


def latest_per_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest readings for each pollutant."""
    return live_reports.latest_per_parameter(Landing(spark, data_dir).readings)


def low_emission_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a city exceeded the guideline for at least three consecutive hours."""
    landing = Landing(spark, data_dir).refine_once()
    return live_reports.low_emission_triggers(landing.hourly, landing.stations)


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors whose latest particulate reading is hazardous, with the alert start time."""
    return live_reports.active_alerts(Landing(spark, data_dir).readings)


def current_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map marker for every station, coloured by its latest PM2.5 reading."""
    landing = Landing(spark, data_dir).refine_once()
    return live_reports.current_station_map(landing.readings, landing.stations)


def guideline_exceedance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guideline exceedance rate of each pollutant's live readings."""
    return live_reports.exceedance_rates(
        Landing(spark, data_dir).readings, dim_pollutant(spark)
    )


def pollution_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily station PM2.5 onto the forecast grid."""
    landing = Landing(spark, data_dir)
    return live_reports.pollution_surface(
        daily_pm25(landing.readings, landing.stations), landing.forecasts.cells()
    )


def region_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by world region."""
    return fact_reports.region_breakdown(Landing(spark, data_dir).fact)


def fact_parameter_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by parameter."""
    return fact_reports.parameter_distribution(Landing(spark, data_dir).fact)


def recent_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest measurements with their forecasts."""
    return fact_reports.recent_measurements(Landing(spark, data_dir).fact)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pollution levels per station and per region."""
    return fact_reports.daily_trend(Landing(spark, data_dir).fact)


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured pollution and the interpolated forecast per day, with their correlation."""
    return fact_reports.forecast_vs_actual(Landing(spark, data_dir).fact)


def weather_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's pollutant levels with wind, temperature, pressure and precipitation."""
    landing = Landing(spark, data_dir)
    return fact_reports.weather_correlations(
        fact_asof_weather(landing.readings, landing.forecasts, landing.whereabouts)
    )
