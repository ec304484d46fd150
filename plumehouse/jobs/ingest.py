"""Jobs that ingest API pages and forecast messages into the stream and the raw layer."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    from_json,
    inline,
    lit,
    to_date,
)

from plumehouse import schemas
from plumehouse.jobs import Report, job, log
from plumehouse.plans import api_pages, messages, stream_records
from plumehouse.schemas import BIGINT, INT, STRING, TIMESTAMP, columns
from plumehouse.session import get_shuffle_partitions, run_concurrently
from plumehouse.sources import lake
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.table import Table
from plumehouse.streaming.archive import read_archive
from plumehouse.streaming.consumer import Consumer

API_PAGES = Table(schemas.API_PAGES)
GRID_MESSAGES = Table(schemas.GRID_MESSAGES)

# Records ready for a message broker, each with its source page and result index.
OUTBOX = Table(
    columns(
        key=STRING, value=STRING, fetched_at=TIMESTAMP, page_id=BIGINT, result_index=INT
    )
)

# Raw weather with lineage columns for each row's source message and point index.
DECODED_WEATHER = replace(
    lake.RAW_WEATHER,
    schema=columns(columns(message_id=BIGINT, point_index=INT), schemas.RAW_WEATHER),
)


def read_pages(spark: SparkSession, pages: str, spread: bool = False) -> DataFrame:
    """Read the landed API pages. Set ``spread`` to repartition for parsing if there are fewer row groups than cores."""
    pages_df = API_PAGES.read(spark, pages)
    return (
        pages_df.repartition(get_shuffle_partitions(spark), "page_id")
        if spread
        else pages_df
    )


@job
def publish_api_pages(
    spark: SparkSession,
    pages: str,
    outbox: str,
    source_name: str = api_pages.FEED_NAME,
    spread: bool = False,
) -> Report:
    """Publish the readings on landed API pages as JSON lines keyed by location. Bad pages are counted and skipped."""
    parsed_df = api_pages.parse_pages(read_pages(spark, pages, spread))
    # Persist because the sort below samples its input before shuffling, and the report reads it again.
    typed_df = api_pages.cast_results(parsed_df, source_name).persist()
    try:
        outcome_aggs = [
            count_if(col("outcome") == name).alias(f"pages_{name}")
            for name in api_pages.OUTCOMES
        ]
        counts = typed_df.agg(
            *outcome_aggs,
            coalesce(F.sum(array_size("results")), lit(0)).alias("fetched"),
        ).first()
        rows_published = OUTBOX.overwrite(
            api_pages.to_keyed_records(api_pages.explode_readings(typed_df)), outbox
        )
    finally:
        typed_df.unpersist()
    return {**counts.asDict(), "published": rows_published}


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """Read the published readings and parse their JSON payloads."""
    records_df = OUTBOX.read(spark, outbox).withColumn(
        "reading", from_json("value", schemas.READING)
    )
    return records_df.select("page_id", "result_index", inline(array("reading")))


@job
def decode_latest_cycle(
    spark: SparkSession, grid_messages: str, raw_weather: str, run_date: date
) -> Report:
    """Decode the latest forecast cycle before the run date into raw weather, overwriting only that cycle."""
    messages_df = GRID_MESSAGES.read(spark, grid_messages)
    cycle = messages.find_latest_cycle(messages_df, run_date)
    if cycle is None:
        log.warning(
            "no forecast cycle is available in the %d days before %s",
            max(messages.LOOKBACK_DAYS),
            run_date,
        )
        return {
            "cycle_date": None,
            "cycle_hour": None,
            "decoded": 0,
            "skipped": 0,
            "malformed": 0,
            "points": 0,
        }
    day, hour = cycle
    counts = _decode_and_write(
        messages_df.filter((col("cycle_date") == day) & (col("cycle_hour") == hour)),
        raw_weather,
    )
    return {
        "cycle_date": date.fromisoformat(day).isoformat(),
        "cycle_hour": hour,
        **counts,
    }


@job
def decode_all_cycles(
    spark: SparkSession, grid_messages: str, raw_weather: str
) -> Report:
    """Backfill raw weather from every landed cycle. Each cycle is fully overwritten, so reruns are idempotent."""
    return _decode_and_write(
        messages.filter_scheduled_cycles(GRID_MESSAGES.read(spark, grid_messages)),
        raw_weather,
    )


@job
def land_raw_weather(spark: SparkSession, delivery: str, raw_weather: str) -> Report:
    """Overwrite raw weather from a Parquet table of forecast rows, as gzipped JSON lines partitioned by cycle."""
    df = Table(schemas.RAW_WEATHER).read(spark, delivery)
    return {
        "rows_written": lake.RAW_WEATHER.sized_for(df, "cycle_date").overwrite(
            df, raw_weather
        )
    }


@job
def land_raw_readings(spark: SparkSession, delivery: str, raw_readings: str) -> Report:
    """Overwrite the raw readings from a Parquet table, partitioning by ingest date."""
    df = (
        Table(schemas.RAW_READINGS)
        .read(spark, delivery)
        .withColumn("ingest_date", to_date("arrived_at"))
    )
    return {
        "rows_written": lake.RAW_READINGS.sized_for(df, "ingest_date").overwrite(
            df, raw_readings
        )
    }


@job
def land_new_readings(
    spark: SparkSession, delivery: str, raw_readings: str, before: date
) -> Report:
    """Load the readings that arrived between the saved watermark and ``before`` (exclusive) into the raw layer."""
    watermark_file = HadoopPath(spark, f"{raw_readings}/_landed_before")
    arrived_at = col("arrived_at")
    df = Table(schemas.RAW_READINGS).read(spark, delivery).filter(arrived_at < before)
    watermark = watermark_file.read_text()
    if watermark >= before.isoformat():
        return {"rows_written": 0}
    df = df.filter(arrived_at >= date.fromisoformat(watermark)) if watermark else df
    df = df.withColumn("ingest_date", to_date(arrived_at))
    rows_written = lake.RAW_READINGS.sized_for(df, "ingest_date").overwrite_partitions(
        df, raw_readings
    )
    watermark_file.write_text(before.isoformat())
    return {"rows_written": rows_written}


@job
def land_archived_readings(
    spark: SparkSession, archive: str, raw_readings: str, since: date | None = None
) -> Report:
    """Load the stream archive into the raw readings, overwriting matching ingest date partitions from ``since`` on."""
    archived_df = read_archive(spark, Consumer(archive))
    readings_df = stream_records.parse_archived_readings(
        archived_df.filter(col("ingest_date") >= since) if since else archived_df
    )
    return {
        "rows_written": lake.RAW_READINGS.overwrite_partitions(
            readings_df, raw_readings
        )
    }


def _decode_and_write(messages_df: DataFrame, raw_weather: str) -> Report:
    outcome_counts, points_written = run_concurrently(
        messages_df.sparkSession,
        messages.classify_messages(messages_df).agg(*messages.outcome_counts()).first,
        lambda: DECODED_WEATHER.overwrite_partitions(
            messages.flatten_messages(messages_df), raw_weather
        ),
    )
    return {**outcome_counts.asDict(), "points": points_written}
