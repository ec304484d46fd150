"""Streaming sources: landed Parquet files or a message broker."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, coalesce, col, lit, replace, shiftleft
from pyspark.sql.types import StructType

from plumehouse import schemas
from plumehouse.functions.times import utc_literal
from plumehouse.session import configure_session

# Broker retention period. A first delivery is never out of order by more than this.
RETENTION = timedelta(hours=24)

ARRIVAL_ORDER = ["arrived_at", "sequence_number"]

_OFFSET_BITS = 48

# Spark skips files that are this much older than the newest. Copied files keep their modification times, so the
# limit is set high enough that no file ages out.
_MAX_FILE_AGE = "3650000d"


def read_records(
    spark: SparkSession,
    path: str,
    starting_at: datetime | None = None,
    files_per_batch: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Stream the records that arrived at or after ``starting_at`` (default: all). Restarts must use the same value.

    Decoding a record costs far more than shuffling it, so set ``spread`` to repartition across all cores when batches
    contain few files.
    """
    records_df = _read_file_stream(spark, path, schemas.STREAM_RECORDS, files_per_batch)
    if starting_at is not None:
        records_df = records_df.filter(col("arrived_at") >= utc_literal(starting_at))
    return (
        records_df.repartition(spark.sparkContext.defaultParallelism)
        if spread
        else records_df
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to stream records, deriving the sequence number from the partition and offset."""
    return kafka_df.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("sequence_number"),
        coalesce(col("key").cast("string"), lit("default")).alias("partition_key"),
        col("timestamp").alias("arrived_at"),
        coalesce(replace(base64("value"), lit("\r\n")), lit("")).alias("data"),
    )


def read_metric_points(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    return _read_file_stream(spark, path, schemas.METRIC_POINTS, files_per_batch)


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    reader = (
        configure_session(spark)
        .readStream.schema(schema)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory unless it is given a glob. This glob matches a directory or a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}").select(schema.names)
