"""Consumers that persist the entire stream: the JSON archive and the typed readings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, date_format, lit, when
from pyspark.sql.streaming import StreamingQuery

from plumehouse.plans import stream_records
from plumehouse.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    ENVELOPE,
    STREAM_RECORDS,
    STRING,
    TYPED_READING,
    columns,
)
from plumehouse.sources.table import Table
from plumehouse.streaming.consumer import Consumer

_DATE_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}

# The batch ID is the innermost partition column, so a retried batch overwrites its own output.
ARCHIVE = Table(
    columns(
        ENVELOPE,
        payload=STRING,
        destination=STRING,
        year=STRING,
        month=STRING,
        day=STRING,
        batch=BIGINT,
    ),
    ("destination", *_DATE_PARTITION_FORMATS, "batch"),
    format="json",
    compression="gzip",
)
DECODED = Table(
    columns(
        STREAM_RECORDS, TYPED_READING, readable=BOOLEAN, ingest_date=DATE, batch=BIGINT
    ),
    ("readable", "ingest_date", "batch"),
)


def start_archive(records: DataFrame, consumer: Consumer) -> StreamingQuery:
    """Archive every record exactly once as gzip JSON, partitioned by arrival date.

    Malformed records go to the ``destination=errors`` partition. The number of files scales with the batch size.
    """
    date_cols = {
        name: date_format("arrived_at", pattern)
        for name, pattern in _DATE_PARTITION_FORMATS.items()
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        routed = stream_records.route_for_archive(batch).withColumns(
            {**date_cols, "batch": lit(batch_id)}
        )
        ARCHIVE.overwrite_partitions(routed, archive_path(consumer))

    return consumer.for_new_records(records, write_batch)


def archive_path(consumer: Consumer) -> str:
    return consumer.path("records")


def partition_date() -> Column:
    """Build a date from the archive's year, month and day partition columns."""
    return concat_ws("-", *_DATE_PARTITION_FORMATS).cast("date")


def read_archive(spark: SparkSession, consumer: Consumer) -> DataFrame:
    """Read the archived and dead-lettered records, deriving ``ingest_date`` from the partition columns."""
    archived = ARCHIVE.read_if_present(spark, archive_path(consumer))
    return archived.withColumn("ingest_date", partition_date()).drop(
        *_DATE_PARTITION_FORMATS, "batch"
    )


def start_decoding(records: DataFrame, consumer: Consumer) -> StreamingQuery:
    """Append every record once as a typed reading. Malformed records are quarantined unchanged in the same write."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cols = {"data": when(~col("readable"), col("data")), "batch": lit(batch_id)}
        DECODED.overwrite_partitions(
            stream_records.decode_all_records(batch).withColumns(cols),
            consumer.path("readings"),
        )

    return consumer.for_new_records(records, write_batch)


def read_decoded(spark: SparkSession, consumer: Consumer) -> DataFrame:
    decoded = DECODED.read_if_present(spark, consumer.path("readings"))
    return decoded.filter("readable").select(
        "sequence_number", "arrived_at", *TYPED_READING.names
    )


def read_quarantined(spark: SparkSession, consumer: Consumer) -> DataFrame:
    decoded = DECODED.read_if_present(spark, consumer.path("readings"))
    return decoded.filter(~col("readable")).select(STREAM_RECORDS.names)
