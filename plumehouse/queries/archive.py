"""Queries that clean the bulk archive and report on historical trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumehouse.jobs import history as jobs
from plumehouse.plans import history_reports
from plumehouse.plans.history import profile_columns, union_with_live
from plumehouse.queries.landing import Landing, Workspace
from plumehouse.sources.lake import HISTORY_ROWS


def refine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the refined history, with typed columns, UTC timestamps and invalid rows removed."""
    workspace = Workspace(spark, data_dir)
    jobs.refine_history(
        spark,
        workspace.path("history_rows"),
        workspace.lake.path("refine_history"),
        workspace.output("quarantine"),
    )
    return workspace.lake.read(spark, "refine_history")


def history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid archive rows and return them with their rejection reasons."""
    workspace = Workspace(spark, data_dir)
    jobs.quarantine_history(
        spark, workspace.path("history_rows"), workspace.output("quarantine")
    )
    return jobs.QUARANTINE.read(spark, workspace.output("quarantine"))


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and type mismatches in each archive column."""
    return profile_columns(Landing(spark, data_dir).table("history_rows"))


def history_capped_copy(
    spark: SparkSession, data_dir: str, max_rows: int = jobs.MAX_EXTRACT_ROWS
) -> DataFrame:
    """Write and return a deterministic extract of at most ``max_rows`` archive rows, leaving values as strings."""
    workspace = Workspace(spark, data_dir)
    jobs.extract_history(
        spark, workspace.path("history_rows"), workspace.output("extract"), max_rows
    )
    return HISTORY_ROWS.read(spark, workspace.output("extract"))


def history_live_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived and live readings, deduplicating the overlap."""
    landing = Landing(spark, data_dir)
    return union_with_live(landing.history, landing.readings)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly level of each parameter."""
    return history_reports.monthly_trend(Landing(spark, data_dir).history)


def pollutant_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of valid archive rows by parameter."""
    return history_reports.pollutant_distribution(Landing(spark, data_dir).history)


def station_geomap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map markers for archive stations, sized by reading count and coloured by mean PM2.5."""
    return history_reports.station_geomap(Landing(spark, data_dir).history)


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archive's station, date and year coverage, per parameter and overall."""
    return history_reports.coverage(Landing(spark, data_dir).history)


def chronic_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual level and number of days above the guideline, per site and pollutant."""
    return history_reports.chronic_exposure(Landing(spark, data_dir).history)


def long_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-year air quality trends by location."""
    return history_reports.long_term_trend(Landing(spark, data_dir).history)


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles per parameter and year."""
    return history_reports.value_percentiles(Landing(spark, data_dir).history)
