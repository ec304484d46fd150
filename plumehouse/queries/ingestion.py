"""Ingestion queries that convert API pages to readings and forecast messages to raw weather rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumehouse.jobs import ingest
from plumehouse.plans import api_pages, messages
from plumehouse.queries.landing import RUN_DATE, Landing, Workspace


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings from the landed API pages as keyed JSON lines, then read them back."""
    workspace = Workspace(spark, data_dir)
    ingest.publish_api_pages(
        spark, workspace.path("api_pages"), workspace.output("outbox")
    )
    return ingest.read_outbox(spark, workspace.output("outbox"))


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and malformed API pages per day and pollutant."""
    pages = ingest.read_pages(spark, Landing(spark, data_dir).path("api_pages"))
    return api_pages.poll_outcomes(api_pages.parse_pages(pages))


def decode_latest_cycle(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Decode the latest forecast cycle before ``run_date`` into the raw layer and return its grid points."""
    workspace = Workspace(spark, data_dir)
    ingest.decode_latest_cycle(
        spark,
        workspace.path("grid_messages"),
        workspace.lake.path("raw_weather"),
        run_date,
    )
    return ingest.DECODED_WEATHER.read_if_present(
        spark, workspace.lake.path("raw_weather")
    )


def decode_all_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all landed forecast cycles into the raw layer and return their grid points."""
    workspace = Workspace(spark, data_dir)
    ingest.decode_all_cycles(
        spark, workspace.path("grid_messages"), workspace.lake.path("raw_weather")
    )
    return ingest.DECODED_WEATHER.read_if_present(
        spark, workspace.lake.path("raw_weather")
    )


def grid_message_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded, skipped and malformed forecast messages per cycle and field."""
    return messages.summarise_message_outcomes(
        Landing(spark, data_dir).table("grid_messages")
    )
