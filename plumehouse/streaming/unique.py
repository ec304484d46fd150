"""Streaming deduplication of readings, and the hourly means and particle ratios derived from the result.

``dropDuplicates`` keeps an arbitrary duplicate within a batch, but a resent reading may have a revised value and the
first arrival must be kept. Each batch is therefore ranked by arrival and checked against the stored readings. Only
on-time readings are accepted, which limits that lookup to the last few hours of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from plumehouse.functions import air
from plumehouse.functions.times import hour_start
from plumehouse.operators.columns import compute_once
from plumehouse.operators.ranking import first_per_group
from plumehouse.plans import stream_records
from plumehouse.plans.quality import LATE_AFTER
from plumehouse.plans.readings import READING_KEY, concentration_aggregates
from plumehouse.schemas import BIGINT, DOUBLE, SERIES, STRING, TIMESTAMP, columns
from plumehouse.session import run_concurrently
from plumehouse.sources.table import Table
from plumehouse.sources.updates import BatchLog, exclude_existing_keys
from plumehouse.streaming.consumer import Consumer
from plumehouse.streaming.source import ARRIVAL_ORDER

_MEASUREMENT_SCHEMA = columns(
    location=STRING,
    parameter=STRING,
    timestamp=TIMESTAMP,
    sequence_number=BIGINT,
    arrived_at=TIMESTAMP,
    value=DOUBLE,
    unit=STRING,
)

UNIQUE_READINGS = BatchLog(_MEASUREMENT_SCHEMA, "reading_date")
REJECTED_READINGS = BatchLog(columns(_MEASUREMENT_SCHEMA, reason=STRING), "ingest_date")
_SERIES_HOUR_SCHEMA = columns(location=STRING, parameter=STRING, hour_start=TIMESTAMP)
HOURLY_MEANS = Table(
    columns(_SERIES_HOUR_SCHEMA, readings=BIGINT, mean_value=DOUBLE, max_value=DOUBLE),
    ("hour_start",),
)
PARTICLE_RATIOS = Table(
    columns(
        location=STRING,
        timestamp=TIMESTAMP,
        pm25=DOUBLE,
        pm10=DOUBLE,
        fine_share=DOUBLE,
        kind=STRING,
    )
)

# Smoke consists mostly of fine particles, and dust mostly of coarse ones.
SMOKE_FINE_SHARE = 0.5


def extract_measurements(records: DataFrame) -> DataFrame:
    """Decode stream records and keep those with a location, parameter, timestamp and value."""
    decoded_df = stream_records.decode(records).select(_MEASUREMENT_SCHEMA.names)
    evaluated_df = compute_once(
        decoded_df, **{name: col(name) for name in [*READING_KEY, "value"]}
    )
    return evaluated_df.filter(
        (col("location") != "") & (col("parameter") != "")
    ).dropna(subset=["value", "timestamp"])


def deduplicate_and_store(
    batch_df: DataFrame, batch_id: int, consumer: Consumer
) -> DataFrame:
    """Store the batch's new, on-time readings, keeping the first arrival for each key.

    Return all unique readings from the batch's earliest hour onward, with the ID of the ``batch`` that wrote each.
    """
    spark = batch_df.sparkSession
    path = consumer.path("unique")
    on_time_df = batch_df.filter(_rejection_reason().isNull()).withColumn(
        "reading_date", to_date("timestamp")
    )
    date_strings = collect_set(col("reading_date").cast("string"))
    days, first_hour_micros = on_time_df.agg(
        date_strings, unix_micros(hour_start(F.min("timestamp")))
    ).first()

    def read_recent() -> DataFrame:
        first_hour = timestamp_micros(lit(first_hour_micros or 0))
        return UNIQUE_READINGS.table.read_days(spark, path, days).filter(
            col("timestamp") >= first_hour
        )

    existing_df = read_recent().filter(col("batch") < batch_id)
    UNIQUE_READINGS.write(
        exclude_existing_keys(
            first_per_group(on_time_df, READING_KEY, ARRIVAL_ORDER),
            existing_df,
            READING_KEY,
        ),
        path,
        batch_id,
    )
    return read_recent()


def start_deduplication(records: DataFrame, consumer: Consumer) -> StreamingQuery:
    """Start a query that appends each on-time reading once.

    Late and future-dated records go to the rejected table and never cause another reading to be dropped as a duplicate.
    """
    rejected_path = consumer.path("set_aside")

    def write_rejected(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumns(
            {"reason": _rejection_reason(), "ingest_date": to_date("arrived_at")}
        )
        rejected_df = flagged_df.filter(col("reason").isNotNull())
        existing_df = REJECTED_READINGS.days_of(rejected_df, rejected_path).filter(
            col("batch") < batch_id
        )
        REJECTED_READINGS.write(
            exclude_existing_keys(
                rejected_df.distinct(), existing_df, ["sequence_number"]
            ),
            rejected_path,
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: deduplicate_and_store(batch_df, batch_id, consumer),
            lambda: write_rejected(batch_df, batch_id),
        )

    return consumer.for_each_batch(extract_measurements(records), process_batch)


def read_unique(spark: SparkSession, consumer: Consumer) -> DataFrame:
    return UNIQUE_READINGS.read(spark, consumer.path("unique"))


def read_rejected(spark: SparkSession, consumer: Consumer) -> DataFrame:
    """Return the rejected records with their ``reason``: 'late' or 'future'."""
    return REJECTED_READINGS.read(spark, consumer.path("set_aside"))


def start_hourly_means(records: DataFrame, consumer: Consumer) -> StreamingQuery:
    """Start a query that maintains hourly concentrations per location.

    Hours affected by a batch are fully recomputed rather than updated incrementally.
    """

    def refresh_hourly_means(batch_df: DataFrame, batch_id: int) -> None:
        concentrations_df = deduplicate_and_store(batch_df, batch_id, consumer).filter(
            air.is_valid_concentration()
        )
        hourly_groups = concentrations_df.groupBy(
            *SERIES, hour_start("timestamp").alias("hour_start")
        )
        HOURLY_MEANS.overwrite_partitions(
            hourly_groups.agg(*concentration_aggregates()),
            consumer.path("hourly_means"),
        )

    return consumer.for_each_batch(extract_measurements(records), refresh_hourly_means)


def read_hourly_means(spark: SparkSession, consumer: Consumer) -> DataFrame:
    return HOURLY_MEANS.read_if_present(spark, consumer.path("hourly_means"))


def start_particle_ratios(records: DataFrame, consumer: Consumer) -> StreamingQuery:
    """Start a query that appends each pair of simultaneous PM2.5 and PM10 readings in the batch that completes it."""
    pm25, pm10 = col("pm25"), col("pm10")
    kind = (
        when(greatest(pm25, pm10) <= air.HAZARD_LIMIT, "none")
        .when(pm25 / pm10 >= SMOKE_FINE_SHARE, "smoke")
        .otherwise("dust")
    )
    pivot_exprs = [
        F.max(when(col("parameter") == name, col("value"))).alias(name)
        for name in air.PARTICULATES
    ]

    def write_completed_pairs(batch_df: DataFrame, batch_id: int) -> None:
        pairs_df = (
            deduplicate_and_store(batch_df, batch_id, consumer)
            .filter(air.in_standard_unit() & (col("value") > 0))
            .groupBy("location", "timestamp")
            .agg(*pivot_exprs, F.max("batch").alias("completed_in"))
            .filter(
                pm25.isNotNull() & pm10.isNotNull() & (col("completed_in") == batch_id)
            )
            .withColumns({"fine_share": pm25 / pm10, "kind": kind})
        )
        consumer.add_batch(pairs_df, PARTICLE_RATIOS, "pairs", batch_id)

    return consumer.for_each_batch(
        extract_measurements(records).filter(air.is_particulate()),
        write_completed_pairs,
    )


def read_particle_ratios(spark: SparkSession, consumer: Consumer) -> DataFrame:
    return PARTICLE_RATIOS.read_if_present(spark, consumer.path("pairs"))


def _rejection_reason() -> Column:
    """Return 'future' or 'late', or null for an on-time reading."""
    arrived_at = col("arrived_at")
    measured_at = col("timestamp")
    return when(arrived_at < measured_at, "future").when(
        arrived_at > measured_at + lit(LATE_AFTER), "late"
    )
