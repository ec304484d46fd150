"""Fan out one stream to independent archive and hazard alert consumers."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from plumehouse.streaming.alerts import read_hazard_alerts, start_hazard_alerts
from plumehouse.streaming.archive import read_archive, start_archive
from plumehouse.streaming.consumer import Consumer


@dataclass(frozen=True)
class Fanout:
    """Two consumers with separate checkpoints, so each can stop, fail or catch up independently."""

    archive: Consumer
    alerts: Consumer

    @classmethod
    def like(cls, consumer: Consumer) -> Fanout:
        """Create both consumers with the settings of ``consumer``, in its ``archive`` and ``alerts`` subdirectories."""
        return cls(
            *[
                replace(consumer, folder=consumer.path(name))
                for name in ("archive", "alerts")
            ]
        )

    def start(self, records: DataFrame) -> tuple[StreamingQuery, StreamingQuery]:
        return start_archive(records, self.archive), start_hazard_alerts(
            records, self.alerts
        )

    def reconcile(self, spark: SparkSession) -> DataFrame:
        """Summarize the output of both consumers by arrival date and partition key."""
        group_keys = ["ingest_date", "partition_key"]
        destination = col("destination")
        archived = read_archive(spark, self.archive).select(
            *group_keys, "destination", "sequence_number"
        )
        alerts = read_hazard_alerts(spark, self.alerts).select(
            to_date("arrived_at").alias("ingest_date"),
            "partition_key",
            lit("alerts").alias("destination"),
        )
        return (
            archived.unionByName(alerts, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                count_if(destination == "archive").alias("archived"),
                count_if(destination == "errors").alias("dead_lettered"),
                count_if(destination == "alerts").alias("alerts"),
                F.max("sequence_number").alias("last_sequence_number"),
            )
        )
