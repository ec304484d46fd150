"""Dashboard queries over the fact table, and correlations between pollution and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    regr_slope,
    struct,
    to_date,
    unix_date,
    when,
)

from plumehouse.functions import air, wind
from plumehouse.functions.values import both_have_variance, correlation
from plumehouse.operators.ranking import top_rows
from plumehouse.plans.weather import wind_components


def region_breakdown(fact: DataFrame) -> DataFrame:
    """Return reading and station counts, mean PM2.5 and mean forecast value per world region."""
    regions = fact.groupBy("region").agg(
        F.count("*").alias("readings"),
        count_distinct("station_id").alias("stations"),
        avg(when(air.is_standard_pm25(), col("actual_value"))).alias("mean_pm25"),
        avg("forecast_value").alias("mean_forecast_value"),
    )
    return regions.select(
        "region", "readings", _share(), "stations", "mean_pm25", "mean_forecast_value"
    )


def parameter_distribution(fact: DataFrame) -> DataFrame:
    """Return the reading count, station count and share of fact rows for each parameter."""
    counts = [
        F.count("*").alias("readings"),
        count_distinct("station_id").alias("stations"),
    ]
    return fact.groupBy("parameter").agg(*counts).select("*", _share())


def recent_measurements(fact: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest ``count`` measurements with their forecast values."""
    columns = [
        "record_id",
        "station_id",
        "parameter",
        "actual_value",
        "unit",
        "reading_timestamp",
        "forecast_value",
    ]
    timestamped = fact.filter(col("reading_timestamp").isNotNull()).select(
        *columns, "region"
    )
    return top_rows(
        timestamped, [desc("reading_timestamp"), "record_id"], count, "recency_rank"
    )


def daily_trend(fact: DataFrame) -> DataFrame:
    """Return daily pollutant statistics per station and per region, with the previous calendar day's mean."""
    scopes = [
        struct(lit(scope).alias("scope"), col(column).alias("scope_id"))
        for scope, column in {"station": "station_id", "region": "region"}.items()
    ]
    series_keys = ["scope", "scope_id", "parameter"]
    daily_stats = (
        fact.filter(col("event_date").isNotNull() & air.in_standard_unit())
        .select(inline(array(*scopes)), "parameter", "event_date", "actual_value")
        .groupBy(*series_keys, "event_date")
        .agg(
            F.count("*").alias("readings"),
            avg("actual_value").alias("mean_value"),
            F.max("actual_value").alias("max_value"),
        )
    )
    prev_day_window = (
        Window.partitionBy(*series_keys)
        .orderBy(unix_date(to_date("event_date")))
        .rangeBetween(-1, -1)
    )
    return daily_stats.withColumn(
        "previous_day_mean", F.max("mean_value").over(prev_day_window)
    )


def forecast_vs_actual(fact: DataFrame) -> DataFrame:
    """Return mean measured pollution, mean interpolated forecast and their correlation per day and parameter."""
    value_cols = ["actual_value", "forecast_value"]
    valid = fact.filter(
        col("event_date").isNotNull()
        & col("forecast_value").isNotNull()
        & air.in_standard_unit()
    )
    return valid.groupBy("event_date", "parameter").agg(
        F.count("*").alias("readings"),
        avg("actual_value").alias("mean_actual"),
        avg("forecast_value").alias("mean_forecast"),
        when(
            both_have_variance(*value_cols, by_at_least=1e-6), correlation(*value_cols)
        ).alias("correlation"),
    )


def weather_correlations(asof_readings: DataFrame, min_pairs: int = 24) -> DataFrame:
    """Correlate each station's pollutant readings with as-of temperature, pressure, precipitation and wind speed."""
    weather_cols = ["temp_2m", "pressure_msl", "precip_total", "wind_speed"]
    pairs = (
        asof_readings.filter(air.is_valid_concentration())
        .withColumn("wind_speed", wind.speed(*wind_components()))
        .unpivot(["station_id", "parameter", "value"], weather_cols, "driver", "level")
        .filter(col("level").isNotNull())
    )
    has_variance = both_have_variance("value", "level", by_at_least=0.001)
    stats = pairs.groupBy("station_id", "parameter", "driver").agg(
        F.count("*").alias("pairs"),
        when(has_variance, correlation("value", "level")).alias("correlation"),
        when(has_variance, regr_slope("value", "level")).alias("slope"),
    )
    return stats.filter(col("pairs") >= min_pairs)


def _share() -> Column:
    """Return each group's share of all ``readings``. The unpartitioned window only processes one row per group."""
    return (col("readings") / F.sum("readings").over(Window.partitionBy())).alias(
        "share"
    )
