"""Data quality queries for the feed, sensors, forecasts and catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumehouse.jobs import curate
from plumehouse.jobs.quality import ISSUES, check_quality
from plumehouse.plans import forecast_checks, grid_repair, quality, sensors
from plumehouse.plans.readings import daily_pm25
from plumehouse.queries.landing import RUN_DATE, Landing, Workspace

CATALOGUED_TABLES = ["refine_readings", "refine_weather", "dim_station", "dim_date"]


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both refined tables, run data quality checks on them and return the failures."""
    workspace = Workspace(spark, data_dir)
    check_quality(spark, *workspace.store_refined_layer(), workspace.output("quality"))
    return ISSUES.read(spark, workspace.output("quality"))


def raw_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise raw feed quality issues by arrival date and source, before refinement removes them."""
    return quality.raw_quality_by_day(Landing(spark, data_dir).table("raw_readings"))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location and reading counts in the raw feed, per day and trailing week."""
    return quality.estimate_distinct_counts(
        Landing(spark, data_dir).table("raw_readings")
    )


def heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that account for at least 1% of a day's rows and so cause hot shards."""
    return quality.find_heavy_hitters(Landing(spark, data_dir).table("raw_readings"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live stream's payload fields and types with the declared reading schema."""
    return quality.detect_payload_drift(
        Landing(spark, data_dir).table("stream_records")
    )


def catalog_schema_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Detect schema drift between the manually maintained catalog and the files written by the jobs."""
    workspace = Workspace(spark, data_dir)
    refined_readings, _ = workspace.store_refined_layer()
    curate.build_dimensions(spark, refined_readings, workspace.lake.curated, run_date)
    written_schemas = {
        name: workspace.lake.written_schema(spark, name) for name in CATALOGUED_TABLES
    }
    return quality.detect_catalog_drift(
        workspace.table("catalog_columns"), written_schemas
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor outages: gaps of more than two hours between consecutive readings."""
    return sensors.reporting_gaps(Landing(spark, data_dir).readings)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report exactly the same value for hours."""
    return sensors.stuck_sensors(Landing(spark, data_dir).readings)


def spike_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a sensor spikes far above its baseline from the preceding day."""
    return sensors.spike_anomalies(Landing(spark, data_dir).hourly)


def neighbour_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily PM2.5 with the median of its neighbours to detect calibration errors."""
    landing = Landing(spark, data_dir)
    return sensors.neighbour_consistency(daily_pm25(landing.readings, landing.stations))


def colocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve station IDs to physical sites."""
    return sensors.colocated_stations(Landing(spark, data_dir).stations)


def weather_cycle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or partially landed forecast cycles per variable."""
    return forecast_checks.cycle_completeness(
        Landing(spark, data_dir).forecasts.weather
    )


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors by variable and lead time."""
    return forecast_checks.skill_by_lead(Landing(spark, data_dir).table("raw_weather"))


def interpolation_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate weighted four-cell interpolation against a nearest-neighbour baseline."""
    return forecast_checks.cross_validate_interpolation(
        Landing(spark, data_dir).forecasts
    )


def grid_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cells in each cycle's temperature grid, working inward from the edges of each gap."""
    return grid_repair.fill_gaps(Landing(spark, data_dir).forecasts)
