"""Dashboards and long-term statistics over the refined archive. Duplicate rows are included in the aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    make_date,
    month,
    percentile_approx,
    rank,
    regr_slope,
    struct,
    to_date,
    unix_micros,
    when,
    year,
)

from plumehouse.functions import air
from plumehouse.functions.times import hour_start
from plumehouse.functions.values import round_for_comparison

# The reported quantiles. The sketch's relative rank error is at most 1 / accuracy.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
_QUANTILE_ACCURACY = 2000


def monthly_trend(history: DataFrame) -> DataFrame:
    """Aggregate each parameter's values by UTC month. Different units are never averaged together."""
    return history.groupBy(_month_start(), "parameter", "unit").agg(
        count("*").alias("readings"),
        count_distinct("location_id").alias("stations"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def pollutant_distribution(history: DataFrame) -> DataFrame:
    """Compute each parameter's share and rank by reading count. The global window has only one row per parameter."""
    window = Window.orderBy(desc("readings"))
    total = F.sum("readings").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    counts = history.groupBy("parameter").agg(count("*").alias("readings"))
    return counts.withColumns(
        {"share": col("readings") / total, "size_rank": rank().over(window)}
    )


def station_geomap(history: DataFrame) -> DataFrame:
    """Return one map marker per site with its latest known position, reading count, mean PM2.5 and colour."""
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    recency_key = struct(-unix_micros("timestamp"), "latitude", "longitude")
    sites = history.groupBy("location_id").agg(
        F.min(when(has_coordinates, recency_key)).alias("position"),
        count("*").alias("readings"),
        avg(when(air.is_standard_pm25(), col("value"))).alias("mean_pm25"),
    )
    colour = air.pm25_colour(round_for_comparison(col("mean_pm25"))).alias("colour")
    return sites.select(
        "location_id",
        "position.latitude",
        "position.longitude",
        "readings",
        "mean_pm25",
        colour,
    )


def coverage(history: DataFrame) -> DataFrame:
    """Summarise archive coverage per parameter, plus an overall row that is present even for empty input."""
    site_day_key = ["location_id", "day"]
    daily_counts = history.groupBy(
        "parameter", "location_id", to_date("timestamp").alias("day")
    ).agg(count("*").alias("readings"))
    daily_totals = daily_counts.groupBy(*site_day_key).agg(
        F.sum("readings").alias("readings")
    )
    aggregates = [
        coalesce(F.sum("readings"), lit(0)).alias("readings"),
        count_distinct("location_id").alias("stations"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count_distinct(year("day")).alias("years"),
        count("*").alias("station_days"),
    ]
    per_parameter = daily_counts.groupBy(
        lit("parameter").alias("scope"), "parameter"
    ).agg(*aggregates)
    return per_parameter.union(daily_totals.agg(lit("all"), lit(""), *aggregates))


def chronic_exposure(history: DataFrame, min_hours: int = 18) -> DataFrame:
    """Compute annual means and exceedance days per site and pollutant, over days with at least ``min_hours`` hours."""
    series_key = ["location_id", "parameter"]
    hourly = (
        history.filter(air.is_pollutant() & air.is_valid_concentration())
        .groupBy(*series_key, hour_start("timestamp").alias("hour"))
        .agg(avg("value").alias("level"))
    )
    daily = hourly.groupBy(*series_key, to_date("hour").alias("day")).agg(
        avg("level").alias("level"), count("*").alias("hours")
    )
    return (
        daily.filter(col("hours") >= min_hours)
        .groupBy(*series_key, year("day").alias("year"))
        .agg(
            count("*").alias("valid_days"),
            avg("level").alias("annual_mean"),
            F.max("level").alias("worst_daily_mean"),
            count_if(round_for_comparison(col("level")) > air.safe_threshold()).alias(
                "exceedance_days"
            ),
        )
    )


def long_term_trend(history: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares trend to the monthly means of each site and parameter."""
    monthly = (
        history.filter(air.is_valid_concentration())
        .groupBy("location_id", "parameter", _month_start())
        .agg(avg("value").alias("level"))
    )
    month_index = (year("month_start") - 2020) * 12 + month("month_start")
    trends = monthly.groupBy("location_id", "parameter").agg(
        count("*").alias("months"),
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        avg("level").alias("mean_level"),
        (regr_slope("level", month_index) * 12).alias("slope_per_year"),
    )
    return trends.filter(col("months") >= min_months)


def value_percentiles(history: DataFrame) -> DataFrame:
    """Approximate the median and upper percentiles per parameter, unit and year, using bounded-size sketches."""
    stats = history.groupBy("parameter", "unit", "year").agg(
        count("*").alias("readings"),
        F.min("value").alias("min_value"),
        percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("value").alias("max_value"),
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return stats.select(
        "parameter", "unit", "year", "readings", "min_value", *quantiles, "max_value"
    )


def _month_start() -> Column:
    return make_date("year", "month", lit(1)).alias("month_start")
