"""Dashboards over the refined live readings and their hourly means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    min_by,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
)

from plumehouse.functions import air, air_index
from plumehouse.functions.times import HOUR, period_index
from plumehouse.functions.values import round_for_comparison, weighted_mean
from plumehouse.operators.lookup import join_summary
from plumehouse.operators.ranking import top_per_group
from plumehouse.operators.spatial import with_idw_weights, join_within_degrees
from plumehouse.plans.cells import SEARCH_RADIUS_DEGREES
from plumehouse.plans.readings import filter_timestamped
from plumehouse.schemas import CELL, POSITION, SERIES
from plumehouse.sources.scratch import materialize

# The pollutants for which cities restrict traffic.
TRAFFIC_POLLUTANTS = ["pm25", "pm10", "no2"]


def rolling_day_means(hourly: DataFrame, min_hours: int = 18) -> DataFrame:
    """Compare each pollutant's rolling 24-hour mean with its guideline; null with fewer than ``min_hours`` hours."""
    window_24h = (
        Window.partitionBy("station_id", "parameter")
        .orderBy("hour")
        .rangeBetween(-23, 0)
    )
    windowed = (
        hourly.filter(air.is_pollutant())
        .withColumn("hour", period_index("hour_start", HOUR))
        .withColumns(
            {
                "hours_present": count("*").over(window_24h),
                "mean": avg("mean_value").over(window_24h),
            }
        )
        .withColumn("mean_24h", when(col("hours_present") >= min_hours, col("mean")))
    )
    exceeds = (round_for_comparison(col("mean_24h")) > air.safe_threshold()).alias(
        "exceeds"
    )
    return windowed.select(
        "station_id", "parameter", "hour_start", "hours_present", "mean_24h", exceeds
    )


def daily_index(hourly: DataFrame, min_hours: int = 18) -> DataFrame:
    """Compute the AQI per station and UTC day: the highest particulate sub-index with at least ``min_hours`` hours."""

    def daily_mean(parameter: str) -> Column:
        concentration = when(col("parameter") == parameter, col("mean_value"))
        return when(count(concentration) >= min_hours, avg(concentration)).alias(
            parameter
        )

    aqi = greatest("pm25_index", "pm10_index")
    return (
        hourly.filter(air.is_particulate())
        .groupBy("station_id", to_date("hour_start").alias("day"))
        .agg(*map(daily_mean, air.PARTICULATES))
        .dropna(how="all", subset=air.PARTICULATES)
        .withColumns(
            {
                f"{name}_index": air_index.sub_index(name, col(name))
                for name in air.PARTICULATES
            }
        )
        .select(
            "*",
            aqi.alias("aqi"),
            air_index.category(aqi).alias("category"),
            when(aqi == col("pm25_index"), "pm25")
            .otherwise("pm10")
            .alias("main_pollutant"),
        )
    )


def latest_per_parameter(readings: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` readings for each pollutant, by measurement time."""
    candidates = filter_timestamped(readings).filter(air.is_pollutant())
    latest = top_per_group(
        candidates,
        ["parameter"],
        [desc("timestamp"), "record_id"],
        limit,
        "recency_rank",
    )
    return latest.select(
        "parameter",
        "recency_rank",
        "record_id",
        "location",
        "value",
        "unit",
        "timestamp",
    )


def low_emission_triggers(
    hourly: DataFrame, stations: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours in which the mean across a city's stations exceeded the guideline."""
    series_key = ["country", "city", "parameter"]
    city_lookup = stations.filter((col("country") != "") & (col("city") != "")).select(
        "station_id", "country", "city"
    )
    exceedances = (
        hourly.filter(col("parameter").isin(TRAFFIC_POLLUTANTS))
        .join(city_lookup, "station_id")
        .groupBy(*series_key, "hour_start")
        .agg(avg("mean_value").alias("level"))
        .filter(round_for_comparison(col("level")) > air.safe_threshold())
    )
    # Gaps and islands: the hour index minus the row number is constant across consecutive hours.
    run_id = period_index("hour_start", HOUR) - row_number().over(
        Window.partitionBy(*series_key).orderBy("hour_start")
    )
    periods = (
        exceedances.withColumn("run", run_id)
        .groupBy(*series_key, "run")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("hours"),
            F.max("level").alias("peak_level"),
        )
    )
    return periods.filter(col("hours") >= min_hours).drop("run")


def active_alerts(readings: DataFrame) -> DataFrame:
    """Summarise the ongoing run of hazardous readings for each particulate series whose latest reading is hazardous.

    The run is everything after the last non-hazardous reading, so two aggregations find it without sorting any series.
    """
    fields = ["timestamp", "record_id", "value"]
    particulates = materialize(
        filter_timestamped(readings)
        .filter(air.is_particulate())
        .select(*SERIES, *fields)
    )
    sort_key = struct(*fields)
    last_cleared = (
        particulates.filter(~air.is_hazardous())
        .groupBy(*SERIES)
        .agg(F.max(sort_key).alias("cleared"))
    )
    active_runs = (
        join_summary(
            particulates.filter(air.is_hazardous()), last_cleared, SERIES, "left"
        )
        .filter(col("cleared").isNull() | (sort_key > col("cleared")))
        .groupBy(*SERIES)
    )
    return active_runs.agg(
        F.max(sort_key)["value"].alias("value"),
        F.max("timestamp").alias("last_timestamp"),
        F.min("timestamp").alias("active_since"),
        count("*").alias("readings"),
        F.max("value").alias("peak_value"),
    )


def current_station_map(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every station with its latest plausible PM2.5 reading and colour, or nulls if it has none."""
    candidates = filter_timestamped(readings).filter(air.is_plausible_pm25())
    latest = candidates.groupBy("station_id").agg(
        F.max(struct("timestamp", "record_id", "value")).alias("latest")
    )
    return stations.join(latest, "station_id", "left").select(
        "station_id",
        *POSITION,
        "region",
        col("latest.value").alias("pm25"),
        col("latest.timestamp").alias("measured_at"),
        air.pm25_colour(col("latest.value")).alias("colour"),
    )


def exceedance_rates(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Compute how often, and at how many stations, each pollutant in the dimension table exceeds its threshold."""
    thresholds = pollutants.select("pollutant_code", "safe_threshold")
    has_standard_unit = air.in_standard_unit().eqNullSafe(True)
    exceeds = has_standard_unit & (col("value") > col("safe_threshold"))
    counts = (
        readings.join(thresholds, col("parameter") == col("pollutant_code"))
        .groupBy("pollutant_code")
        .agg(
            count_if(has_standard_unit).alias("readings"),
            count_if(~has_standard_unit).alias("other_unit_readings"),
            count_if(exceeds).alias("exceedances"),
            count_distinct(when(exceeds, col("station_id"))).alias(
                "stations_exceeding"
            ),
        )
    )
    filled_counts = thresholds.join(counts, "pollutant_code", "left").fillna(
        0, counts.columns[1:]
    )
    return filled_counts.withColumn(
        "exceedance_rate", try_divide("exceedances", "readings")
    )


def pollution_surface(daily: DataFrame, cells: DataFrame, k: int = 4) -> DataFrame:
    """Interpolate daily PM2.5 onto the forecast grid by IDW over each cell's ``k`` nearest reporting stations.

    Stations cluster and cells don't, so the station side of the join is split across tasks to handle the skew. Each
    task then emits only its local ``k`` nearest stations per cell.
    """
    # Stations at the same position tie on distance to every cell, so only the first k of them can be selected.
    candidates = materialize(
        top_per_group(daily, ["day", *POSITION], ["station_id"], k).drop("rank")
    )
    pairs = join_within_degrees(
        candidates, POSITION, cells, CELL, SEARCH_RADIUS_DEGREES
    )
    nearest = with_idw_weights(
        top_per_group(pairs, [*CELL, "day"], ["dist_deg", "station_id"], k),
        CELL,
        POSITION,
    )
    return nearest.groupBy(*CELL, "day").agg(
        count("*").cast("int").alias("stations_used"),
        weighted_mean(col("daily_mean"), col("weight")).alias("pm25"),
        min_by("distance_km", "rank").alias("nearest_km"),
    )
