"""Compact the small files written by the stream archive consumer into a raw table partitioned by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, octet_length

from plumehouse.jobs import Report, job
from plumehouse.schemas import DATE, ENVELOPE, STRING, columns
from plumehouse.sources.scratch import materialize
from plumehouse.sources.table import Table
from plumehouse.sources.updates import FileChangeTracker, StagedRewrite
from plumehouse.streaming.archive import (
    ARCHIVE,
    archive_path,
    partition_date,
    read_archive,
)
from plumehouse.streaming.consumer import Consumer

PARTITION_COLUMNS = ("destination", "ingest_date")
COMPACTED = Table(
    columns(ENVELOPE, payload=STRING, destination=STRING, ingest_date=DATE),
    PARTITION_COLUMNS,
)


@job
def compact_stream_archive(spark: SparkSession, archive: str, compacted: str) -> Report:
    """Compact archived records into a few Parquet files per ingest date, partitioning dead letters separately.

    Only partitions with changed source files are read, and only those with new records are rewritten. Source files
    are not modified, and compacted records are retained after their source expires. The job fails unless every record
    read ends up in the table exactly once.
    """
    consumer = Consumer(archive)
    rewrite = StagedRewrite(COMPACTED, compacted)
    rewrite.finish(spark)
    tracker = FileChangeTracker(
        spark,
        ARCHIVE,
        archive_path(consumer),
        _partition_key(partition_date()),
        f"{compacted}/_sources",
    )
    partition_key = _partition_key(col("ingest_date"))

    def read_compacted(partitions: list[str]) -> DataFrame:
        return COMPACTED.read_if_present(spark, compacted).filter(
            partition_key.isin(partitions)
        )

    source_df = materialize(
        read_archive(spark, consumer).filter(partition_key.isin(tracker.changed))
    )
    new_df = source_df.join(read_compacted(tracker.changed), "sequence_number", "anti")
    new_counts = dict(new_df.groupBy(partition_key).count().collect())
    if new_counts:
        rewrite.replace_partitions(read_compacted(list(new_counts)).unionByName(new_df))

    key_counts = read_compacted(tracker.changed).groupBy("sequence_number").count()
    if mismatch_count := source_df.join(
        key_counts.filter("count = 1"), "sequence_number", "anti"
    ).count():
        raise RuntimeError(
            f"{mismatch_count} archived records are not stored exactly once in {compacted}"
        )
    tracker.acknowledge()
    return {
        "days_read": len(tracker.changed),
        "days_rewritten": len(new_counts),
        "new_records": sum(new_counts.values()),
    }


def summarize_compaction(
    spark: SparkSession, archive: str, compacted: str
) -> DataFrame:
    """Return compacted record statistics, plus source and compacted file counts, per ingest date and destination."""
    grouped = COMPACTED.read_if_present(spark, compacted).groupBy(*PARTITION_COLUMNS)
    totals = grouped.agg(
        count("*").alias("records"),
        F.min("sequence_number").alias("first_sequence_number"),
        F.max("sequence_number").alias("last_sequence_number"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )
    listings = {
        "source_files": ARCHIVE.files(
            spark, archive_path(Consumer(archive))
        ).withColumn("ingest_date", partition_date()),
        "compacted_files": COMPACTED.files(spark, compacted),
    }
    for name, files in listings.items():
        totals = totals.join(
            files.groupBy(*PARTITION_COLUMNS).agg(count("*").alias(name)),
            list(PARTITION_COLUMNS),
            "left",
        )
    return totals.fillna(0, list(listings))


def _partition_key(ingest_date: Column) -> Column:
    return concat_ws("/", "destination", ingest_date)
