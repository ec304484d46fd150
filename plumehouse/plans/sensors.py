"""Sensor network health checks: outages, stuck and miscalibrated sensors, spikes and duplicate stations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    lit,
    stddev_samp,
    try_divide,
)

from plumehouse.functions.times import HOUR, hours_between, period_index
from plumehouse.functions.values import round_for_comparison
from plumehouse.operators.components import with_proximity_component
from plumehouse.operators.crowds import with_neighbour_median
from plumehouse.operators.lookup import join_summary
from plumehouse.operators.sequences import Ordering, runs
from plumehouse.plans.readings import filter_timestamped
from plumehouse.schemas import POSITION, SERIES
from plumehouse.sources.scratch import materialize

# Placeholder for readings whose producer sent no location. Many unrelated stations share it.
UNKNOWN_LOCATION = "loc_unknown"


def reporting_gaps(
    readings: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive readings of a series.

    Such a gap can't fit inside a time bucket of that length, so each bucket is reduced to its first and last timestamp.
    The window then processes one row per bucket, regardless of how often a sensor reports.
    """
    buckets = (
        filter_timestamped(readings)
        .groupBy(*SERIES, period_index("timestamp", max_gap))
        .agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("latest"))
    )
    return (
        buckets.withColumn(
            "gap_start",
            lag("latest").over(Window.partitionBy(*SERIES).orderBy("gap_end")),
        )
        .filter(col("gap_end") > col("gap_start") + lit(max_gap))
        .select(
            *SERIES,
            "gap_start",
            "gap_end",
            hours_between("gap_start", "gap_end").alias("gap_hours"),
        )
    )


def stuck_sensors(
    readings: DataFrame, min_readings: int = 6, min_span: timedelta = timedelta(hours=5)
) -> DataFrame:
    """Find runs of identical values in a series with at least ``min_readings`` readings over at least ``min_span``."""
    series = materialize(
        filter_timestamped(readings).select(*SERIES, "timestamp", "record_id", "value")
    )
    constant_runs = runs(
        series,
        Ordering.by_time(SERIES, "timestamp", "record_id"),
        ["value"],
        min_readings,
    )
    return constant_runs.filter(col("last") >= col("first") + lit(min_span)).select(
        *SERIES,
        col("first").alias("run_start"),
        col("last").alias("run_end"),
        "value",
        col("rows").alias("readings"),
    )


def spike_anomalies(
    hourly: DataFrame, min_hours: int = 12, z_threshold: float = 3.0
) -> DataFrame:
    """Find hourly means more than ``z_threshold`` standard deviations above the series' preceding 24-hour mean."""
    baseline_window = (
        Window.partitionBy("station_id", "parameter")
        .orderBy("hour")
        .rangeBetween(-24, -1)
    )
    scored = (
        hourly.select("station_id", "parameter", "hour_start", "mean_value")
        .withColumn("hour", period_index("hour_start", HOUR))
        .withColumns(
            {
                "baseline_hours": count("*").over(baseline_window),
                "baseline_mean": avg("mean_value").over(baseline_window),
                "baseline_sd": stddev_samp("mean_value").over(baseline_window),
            }
        )
        .withColumn(
            "z_score",
            try_divide(col("mean_value") - col("baseline_mean"), "baseline_sd"),
        )
    )
    has_baseline = (col("baseline_hours") >= min_hours) & (col("baseline_sd") > 0.001)
    return scored.filter(
        has_baseline & (round_for_comparison(col("z_score")) > z_threshold)
    ).drop("hour")


def neighbour_consistency(
    daily: DataFrame,
    radius_km: float = 25.0,
    min_neighbours: int = 3,
    max_ratio: float = 3.0,
) -> DataFrame:
    """Compare each station's daily PM2.5 with the exact median of the other stations within ``radius_km``."""
    daily_mean = col("daily_mean")
    neighbour_median = col("median")
    is_outlier = (
        greatest(
            daily_mean - max_ratio * neighbour_median,
            neighbour_median - max_ratio * daily_mean,
        )
        > 1e-6
    )
    return with_neighbour_median(
        materialize(daily), "daily_mean", radius_km, ["day"]
    ).select(
        "station_id",
        "day",
        "daily_mean",
        col("others").alias("neighbours"),
        neighbour_median.alias("neighbour_median"),
        ((col("others") >= min_neighbours) & is_outlier).alias("suspect"),
    )


def colocated_stations(stations: DataFrame, radius_km: float = 0.1) -> DataFrame:
    """Group stations into physical sites: connected components linked by name or by distance up to ``radius_km``."""
    stations = materialize(stations.select("station_id", "name", *POSITION))
    is_unknown = col("name").eqNullSafe(UNKNOWN_LOCATION)
    members = with_proximity_component(
        stations.filter(~is_unknown), radius_km, also_by="name"
    )
    sites = members.groupBy("component").agg(
        F.min("station_id").alias("site_id"), count("*").alias("site_stations")
    )
    singletons = stations.filter(is_unknown).select(
        "station_id", col("station_id").alias("site_id"), lit(1)
    )
    return (
        join_summary(members, sites, ["component"])
        .select("station_id", "site_id", "site_stations")
        .union(singletons)
    )
