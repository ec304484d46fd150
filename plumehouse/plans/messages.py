"""Flatten forecast messages, each holding part of the grid as parallel arrays, into raw weather rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    posexplode,
    struct,
    try_to_date,
    when,
)

from plumehouse.functions.times import cycle_start, plus_hours
from plumehouse.functions.values import fast_round
from plumehouse.plans.weather import CYCLE_HOURS
from plumehouse.schemas import CYCLE

FIELD_KEY = ["short_name", "level_type", "level"]

# The surface fields to ingest, mapped from GRIB (short name, level type, level) to the lakehouse variable name.
SURFACE_FIELDS = {
    ("2t", "heightAboveGround", 2): "temp_2m",
    ("2d", "heightAboveGround", 2): "dewpoint_2m",
    ("10u", "heightAboveGround", 10): "wind_u_10m",
    ("10v", "heightAboveGround", 10): "wind_v_10m",
    ("msl", "meanSea", 0): "pressure_msl",
    ("tp", "surface", 0): "precip_total",
    ("sst", "surface", 0): "sst",
    ("sp", "surface", 0): "pressure_surface",
}

# Days before the run date to search for cycles. The run date's own cycles may still be incomplete.
LOOKBACK_DAYS = [1, 2, 3]


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``variable`` and its ``outcome``: 'decoded', 'skipped' (unmapped field) or 'malformed'."""
    variable = coalesce(
        *[
            when(
                (col("short_name") == short_name)
                & (col("level_type") == level_type)
                & (col("level") == level),
                name,
            )
            for (short_name, level_type, level), name in SURFACE_FIELDS.items()
        ]
    )
    num_points = array_size("vals")
    is_valid = (
        col("step").isNotNull()
        & (array_size("lats") == num_points)
        & (array_size("lons") == num_points)
    )
    outcome = (
        when(col("variable").isNull(), "skipped")
        .when(is_valid, "decoded")
        .otherwise("malformed")
    )
    return messages.withColumn("variable", variable).withColumn("outcome", outcome)


def filter_scheduled_cycles(messages: DataFrame) -> DataFrame:
    """Keep messages with a valid cycle date and one of the model's scheduled cycle hours."""
    return messages.filter(
        _cycle_day().isNotNull()
        & col("cycle_hour").isin([f"{h:02d}" for h in CYCLE_HOURS])
    )


def find_latest_cycle(messages: DataFrame, run_date: date) -> tuple[str, str] | None:
    """Return the raw date and hour strings of the latest cycle in the lookback window for ``run_date``, or None."""
    days = [f"{run_date - timedelta(days=offset):%Y%m%d}" for offset in LOOKBACK_DAYS]
    (latest,) = (
        filter_scheduled_cycles(messages)
        .filter(col("cycle_date").isin(days))
        .agg(F.max(struct(*CYCLE)))
        .first()
    )
    return tuple(latest) if latest else None


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Explode decodable messages from scheduled cycles into one raw weather row per array index (``point_index``)."""
    valid_time = plus_hours(
        cycle_start(_cycle_day(), col("cycle_hour").try_cast("int")), col("step")
    )
    points = (
        classify_messages(filter_scheduled_cycles(messages))
        .filter(col("outcome") == "decoded")
        .withColumns(
            {
                "forecast_time": date_format(valid_time, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                "cycle_date": _cycle_day().cast("string"),
            }
        )
        .select(
            "message_id",
            "variable",
            "forecast_time",
            *CYCLE,
            posexplode(arrays_zip("vals", "lats", "lons")).alias(
                "point_index", "point"
            ),
        )
    )
    return points.select(
        "message_id",
        "point_index",
        "variable",
        fast_round(col("point.vals"), 4).alias("value"),
        fast_round(col("point.lats"), 4).alias("latitude"),
        fast_round(col("point.lons"), 4).alias("longitude"),
        "forecast_time",
        *CYCLE,
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count the messages with each ``classify_messages`` outcome."""
    return [
        count_if(col("outcome") == name).alias(name)
        for name in ("decoded", "skipped", "malformed")
    ]


def summarise_message_outcomes(messages: DataFrame) -> DataFrame:
    """Summarise decoding outcomes per cycle and field, including off-schedule cycles."""

    def sum_decoded(value: Column) -> Column:
        return F.sum(when(col("outcome") == "decoded", value).otherwise(0))

    num_points = array_size("vals")
    return (
        classify_messages(messages)
        .groupBy(*CYCLE, *FIELD_KEY, "variable")
        .agg(
            count("*").alias("messages"),
            *outcome_counts(),
            sum_decoded(num_points).alias("points"),
            sum_decoded(num_points - array_size(array_compact("vals"))).alias(
                "null_points"
            ),
        )
    )


def _cycle_day() -> Column:
    return when(
        col("cycle_date").rlike(r"^\d{8}\z"), try_to_date("cycle_date", "yyyyMMdd")
    )
