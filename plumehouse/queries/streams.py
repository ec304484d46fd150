"""Queries that run each stream consumer until it has processed all landed records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit
from pyspark.sql.streaming import StreamingQuery

from plumehouse.functions.times import utc_literal
from plumehouse.jobs import compaction, ingest, refine
from plumehouse.plans import stream_records
from plumehouse.plans.dimensions import dim_pollutant
from plumehouse.queries.landing import Landing, Workspace
from plumehouse.sources.scratch import materialize, create_scratch_folder
from plumehouse.streaming import alerts, archive, incidents, monitoring, unique
from plumehouse.streaming.consumer import Consumer, await_all
from plumehouse.streaming.fanout import Fanout
from plumehouse.streaming.source import read_metric_points, read_records


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream and return each record once, including those in the dead-letter folder."""
    archive_df = archive.read_archive(
        spark, _run_consumer(spark, data_dir, archive.start_archive)
    )
    return archive_df.select("sequence_number", "ingest_date", "destination", "payload")


def refine_archived_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream, load it into the raw batch layer, and return the refined readings."""
    workspace = Workspace(spark, data_dir)
    raw_readings_path = workspace.lake.path("raw_readings")
    ingest.land_archived_readings(
        spark,
        _run_consumer(spark, data_dir, archive.start_archive).folder,
        raw_readings_path,
    )
    refine.refine_readings(
        spark, raw_readings_path, workspace.lake.path("refine_readings")
    )
    return workspace.lake.read(spark, "refine_readings")


def decode_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decodable record once, as a typed reading."""
    return archive.read_decoded(
        spark, _run_consumer(spark, data_dir, archive.start_decoding)
    )


def hazard_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    starting_at: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return an alert for every hazardous particulate reading."""
    read_options = {"starting_at": starting_at, "files_per_batch": files_per_batch}
    consumer = _run_consumer(
        spark, data_dir, alerts.start_hazard_alerts, **read_options
    )
    return alerts.read_hazard_alerts(spark, consumer).drop(
        "partition_key", "arrived_at"
    )


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive and alert consumers on the same stream and reconcile their output by day and partition key."""
    fanout = Fanout.like(_create_consumer(spark))
    await_all(*fanout.start(_read_landed_records(spark, data_dir)))
    return fanout.reconcile(spark)


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each streaming alert is or isn't on the dashboards, and which dashboard hazards raised no alert."""
    fanout = Fanout.like(_create_consumer(spark))
    await_all(*fanout.start(_read_landed_records(spark, data_dir)))
    raw_df = stream_records.parse_archived_readings(
        archive.read_archive(spark, fanout.archive)
    )
    return stream_records.reconcile_alerts(
        alerts.read_hazard_alerts(spark, fanout.alerts), raw_df
    )


def compact_stream_archive(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2026, 4, 4, 12)
) -> DataFrame:
    """Summarize two compaction runs: one after archiving arrivals before ``split``, one after archiving the rest."""
    workspace = Workspace(spark, data_dir)
    archiver = _create_consumer(spark)
    source_path = workspace.output("inbox")
    compacted_path = workspace.output("compacted")
    is_before_split = col("arrived_at") < utc_literal(split)
    summary_dfs = []
    for run_number, arrival_filter in enumerate([is_before_split, ~is_before_split], 1):
        workspace.table("stream_records").filter(arrival_filter).write.mode(
            "append"
        ).parquet(source_path)
        await_all(archive.start_archive(read_records(spark, source_path), archiver))
        compaction.compact_stream_archive(spark, archiver.folder, compacted_path)
        summary_dfs.append(
            materialize(
                compaction.summarize_compaction(
                    spark, archiver.folder, compacted_path
                ).withColumn("run", lit(run_number))
            )
        )

    previous_count = lag("records", default=0).over(
        Window.partitionBy(*compaction.PARTITION_COLUMNS).orderBy("run")
    )
    new_record_count = (col("records") - previous_count).alias("new_records")
    detail_columns = [
        "first_sequence_number",
        "last_sequence_number",
        "payload_bytes",
        "source_files",
        "compacted_files",
    ]
    return DataFrame.union(*summary_dfs).select(
        "run",
        "ingest_date",
        "destination",
        "records",
        new_record_count,
        *detail_columns,
    )


def guideline_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading that exceeds its pollutant's guideline, enriched with its region."""
    consumer = _run_consumer(
        spark, data_dir, alerts.start_guideline_alerts, dim_pollutant(spark)
    )
    return alerts.read_guideline_alerts(spark, consumer)


def alert_wind_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each hazard alert with the wind speed and heading at its location."""
    consumer = _run_consumer(
        spark,
        data_dir,
        alerts.start_wind_alerts,
        lambda: Landing(spark, data_dir).forecasts,
    )
    return alerts.read_wind_alerts(spark, consumer)


def dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop late readings and deduplicate the rest, keeping the first arrival of each."""
    return unique.read_unique(
        spark, _run_consumer(spark, data_dir, unique.start_deduplication)
    )


def hourly_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly mean concentrations per location, including windows that are still open."""
    return unique.read_hourly_means(
        spark, _run_consumer(spark, data_dir, unique.start_hourly_means)
    )


def particle_ratio_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair simultaneous PM2.5 and PM10 readings to distinguish smoke from dust."""
    return unique.read_particle_ratios(
        spark, _run_consumer(spark, data_dir, unique.start_particle_ratios)
    )


def hazard_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each location's hazardous readings into episodes."""
    return incidents.read_hazard_episodes(
        spark, _run_consumer(spark, data_dir, incidents.start_hazard_episodes)
    )


def alert_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings at which a sensor transitioned into or out of the hazardous state."""
    return incidents.read_transitions(
        spark, _run_consumer(spark, data_dir, incidents.start_alert_state)
    )


def ingest_lag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between event time and arrival time in five-minute windows."""
    return monitoring.read_lag_windows(
        spark, _run_consumer(spark, data_dir, monitoring.start_lag_watch)
    )


def metric_alarms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarm periods for each resource's failure, lag and scanned-bytes metrics."""
    consumer = _create_consumer(spark)
    metrics_df = read_metric_points(
        spark, Landing(spark, data_dir).path("metric_points")
    )
    await_all(monitoring.start_metric_alarms(metrics_df, consumer))
    return monitoring.read_alarms(spark, consumer)


def _read_landed_records(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    return read_records(
        spark, Landing(spark, data_dir).path("stream_records"), **options
    )


def _create_consumer(spark: SparkSession) -> Consumer:
    return Consumer(create_scratch_folder(spark, "consumer"))


def _run_consumer(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *inputs: Any,
    **options: Any,
) -> Consumer:
    consumer = _create_consumer(spark)
    await_all(
        start(_read_landed_records(spark, data_dir, **options), consumer, *inputs)
    )
    return consumer
