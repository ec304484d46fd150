"""Smoke location and source analysis: hourly PM2.5 with wind, downwind warnings, pollution roses and hotspots.

Arguments named ``station_hours_df`` are the result of ``station_hours``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, min_by, to_date

from plumehouse.functions import air, wind
from plumehouse.functions.geo import sector_depth
from plumehouse.functions.times import hour_start
from plumehouse.functions.values import round_for_comparison
from plumehouse.operators.components import with_proximity_component
from plumehouse.operators.crowds import sum_in_sector
from plumehouse.operators.spatial import join_within_km
from plumehouse.plans.fact import fact_asof_weather
from plumehouse.plans.readings import filter_timestamped
from plumehouse.plans.weather import WIND, Forecasts, wind_components, drop_missing_wind
from plumehouse.schemas import POSITION
from plumehouse.sources.scratch import materialize, materialize_all

STATION_HOUR_KEY = ["station_id", "hour_start"]
_OTHER_POSITION = ["other_latitude", "other_longitude"]


def station_hours(
    readings: DataFrame,
    forecasts: Forecasts,
    reading_positions: DataFrame | None = None,
) -> DataFrame:
    """Aggregate plausible PM2.5 readings and their as-of wind and temperature by station and UTC hour."""
    is_plausible = air.is_plausible_pm25()
    hourly = (
        drop_missing_wind(
            fact_asof_weather(
                readings.filter(is_plausible),
                forecasts,
                (reading_positions or readings).filter(is_plausible),
            )
        )
        .groupBy("station_id", hour_start("timestamp").alias("hour_start"))
        .agg(
            *[min_by(name, "record_id").alias(name) for name in POSITION],
            avg("value").alias("pm25"),
            F.max("value").alias("pm25_max"),
            *[avg(name).alias(name) for name in [*WIND, "temp_2m"]],
        )
    )
    speed = wind.speed(*wind_components()).alias("wind_speed")
    return hourly.select(
        *STATION_HOUR_KEY, *POSITION, "pm25", "pm25_max", *WIND, speed, "temp_2m"
    )


def is_hazardous_hour() -> Column:
    return col("pm25_max") > air.HAZARD_LIMIT


def downwind_warnings(
    station_hours_df: DataFrame,
    stations: DataFrame,
    radius_km: float = 100.0,
    half_angle: float = 30.0,
) -> DataFrame:
    """Find the stations downwind of each hazardous station-hour and estimate the hours until smoke arrives."""
    sources, targets = materialize_all(
        station_hours_df.filter(
            is_hazardous_hour() & (col("wind_speed") >= wind.CALM_SPEED_THRESHOLD)
        ),
        stations.select("station_id", *POSITION).toDF(
            "target_station_id", *_OTHER_POSITION
        ),
    )
    is_downwind = (
        sector_depth(
            [col("course_east"), col("course_north")], wind_components(), half_angle
        )
        > 0
    )
    is_other_station = col("station_id") != col("target_station_id")
    downwind_positions = join_within_km(
        sources,
        POSITION,
        targets.select(*_OTHER_POSITION).distinct(),
        _OTHER_POSITION,
        radius_km,
    ).filter(is_downwind)
    station_pairs = downwind_positions.join(targets, _OTHER_POSITION).filter(
        is_other_station
    )
    return station_pairs.select(
        col("station_id").alias("source_station_id"),
        "hour_start",
        "target_station_id",
        col("pm25_max").alias("source_pm25"),
        "distance_km",
        (
            col("distance_km") / (wind.KMH_PER_METRE_PER_SECOND * col("wind_speed"))
        ).alias("eta_hours"),
    )


def upwind_background(
    station_hours_df: DataFrame, radius_km: float = 25.0, half_angle: float = 45.0
) -> DataFrame:
    """Split each station-hour's PM2.5 into background (the mean of upwind stations) and local contributions."""
    station_hours_df = materialize(station_hours_df.drop("pm25_max", "temp_2m"))
    non_calm_hours = station_hours_df.filter(
        col("wind_speed") >= wind.CALM_SPEED_THRESHOLD
    )
    upwind_vector = [-component for component in wind_components()]
    sum_exprs = {"upwind_stations": lit(1), "upwind_pm25": col("pm25")}
    background = col("upwind_pm25") / col("upwind_stations")
    return sum_in_sector(
        non_calm_hours,
        station_hours_df,
        sum_exprs,
        radius_km,
        upwind_vector,
        half_angle,
        ["hour_start"],
    ).select(
        *STATION_HOUR_KEY,
        "pm25",
        "upwind_stations",
        background.alias("background_pm25"),
        (col("pm25") - background).alias("local_pm25"),
    )


def pollution_rose(station_hours_df: DataFrame) -> DataFrame:
    """Aggregate each station's PM2.5 by the compass sector the wind blows from."""
    sectors = station_hours_df.groupBy(
        "station_id", wind.sector(*wind_components()).alias("sector")
    ).agg(
        count("*").alias("hours"),
        avg("pm25").alias("mean_pm25"),
        count_if(round_for_comparison(col("pm25")) > air.SAFE_THRESHOLDS["pm25"]).alias(
            "hours_above_guideline"
        ),
    )
    share = (
        col("hours") / F.sum("hours").over(Window.partitionBy("station_id"))
    ).alias("share")
    return sectors.select(
        "station_id", "sector", "hours", share, "mean_pm25", "hours_above_guideline"
    )


def hotspot_clusters(
    readings: DataFrame, stations: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Cluster each UTC day's hazardous stations into connected components, linking those within ``radius_km``."""
    hazardous_station_days = (
        filter_timestamped(readings)
        .filter(air.is_hazardous())
        .groupBy("station_id", to_date("timestamp").alias("day"))
        .agg(
            count("*").alias("readings"),
            F.max("value").alias("peak"),
            F.min("timestamp").alias("first"),
        )
        .join(stations.select("station_id", *POSITION), "station_id")
    )
    return (
        with_proximity_component(hazardous_station_days, radius_km, within=["day"])
        .groupBy("day", "component")
        .agg(
            F.min("station_id").alias("cluster_id"),
            count("*").alias("stations"),
            F.sum("readings").alias("readings"),
            F.max("peak").alias("peak_value"),
            F.min("first").alias("first_timestamp"),
        )
        .drop("component")
    )
