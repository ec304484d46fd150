"""Shared infrastructure for stream consumers: storage paths, checkpointing, triggers and idempotent sinks."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from plumehouse.schemas import BIGINT, TIMESTAMP, columns
from plumehouse.session import run_concurrently
from plumehouse.sources.table import Table
from plumehouse.sources.updates import BatchLog

log = logging.getLogger("plumehouse.streaming")

_SEEN_RECORDS = BatchLog(
    columns(sequence_number=BIGINT, arrived_at=TIMESTAMP), "ingest_date"
)


@dataclass(frozen=True)
class Consumer:
    """A stream consumer that keeps its tables and checkpoint under ``folder`` on shared storage.

    ``every`` is the trigger interval, such as '10 seconds'. If unset, the query processes the available data and stops.
    """

    folder: str
    every: str | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def for_each_batch(
        self, stream: DataFrame, process: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Call ``process`` with each micro-batch and its ID. After a crash, the same batch and ID are replayed.

        The batch is materialized first, so ``process`` can rescan it cheaply and plans it in the caller's session.
        """
        spark = stream.sparkSession

        def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
            process(self.keep(batch, "batch", spark), batch_id)

        writer = stream.writeStream.foreachBatch(materialize_and_process).option(
            "checkpointLocation", self.path("checkpoint")
        )
        return (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        ).start()

    def for_new_records(
        self, stream: DataFrame, process: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Like ``for_each_batch``, but deduplicate on ``sequence_number``, however late a duplicate arrives.

        Duplicates match in every column, so a batch is checked only against the stored keys in its own arrival time
        range. Each task deduplicates locally before the shuffle. The arrival date is added as ``ingest_date``.
        """
        seen_path = self.path("seen")

        def deduplicate_and_process(batch: DataFrame, batch_id: int) -> None:
            deduped = batch.distinct()
            if batch_id:
                min_arrival, max_arrival = (
                    batch.agg(agg_fn("arrived_at")).scalar()
                    for agg_fn in (F.min, F.max)
                )
                in_time_range = col("arrived_at").between(min_arrival, max_arrival)
                seen_keys = _SEEN_RECORDS.days_of(batch, seen_path).filter(
                    (col("batch") < batch_id) & in_time_range
                )
                deduped = deduped.join(seen_keys, "sequence_number", "anti")
            keys = batch.select(
                "sequence_number", "arrived_at", "ingest_date"
            ).distinct()
            run_concurrently(
                batch.sparkSession,
                lambda: process(deduped, batch_id),
                lambda: _SEEN_RECORDS.write(keys, seen_path, batch_id),
            )

        return self.for_each_batch(
            stream.withColumn("ingest_date", to_date("arrived_at")),
            deduplicate_and_process,
        )

    def append_new_records(
        self, stream: DataFrame, table: Table, name: str
    ) -> StreamingQuery:
        """Deduplicate the stream and append it to a table."""
        return self.for_new_records(
            stream, lambda batch, batch_id: self.add_batch(batch, table, name, batch_id)
        )

    def keep(
        self, df: DataFrame, name: str, spark: SparkSession | None = None
    ) -> DataFrame:
        """Materialize ``df`` in a work table. Reusing a name overwrites that table, so old data doesn't accumulate."""
        path = self.path(f"work/{name}")
        df.write.mode("overwrite").parquet(path)
        return (spark or df.sparkSession).read.schema(df.schema).parquet(path)

    def add_batch(
        self, df: DataFrame, table: Table, name: str, batch_id: int | str
    ) -> None:
        """Write a batch to its own partition of a table. A retry overwrites that partition."""
        table.overwrite_in_place(df, self.path(f"{name}/batch={batch_id}"))

    def state_before(
        self, spark: SparkSession, table: Table, batch_id: int
    ) -> DataFrame:
        """Read the state saved by the previous batch, or return an empty DataFrame for the first batch."""
        return (
            table.read(spark, self._state_path(batch_id - 1))
            if batch_id
            else table.empty(spark)
        )

    def save_state(self, state: DataFrame, table: Table, batch_id: int) -> DataFrame:
        """Save the state after a batch, alternating between two directories so a retry can read the previous state."""
        table.overwrite_in_place(state, self._state_path(batch_id))
        return table.read(state.sparkSession, self._state_path(batch_id))

    def _state_path(self, batch_id: int) -> str:
        return self.path(f"state/{batch_id % 2}")


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise the first error, if any. A failed query doesn't stop the others."""
    errors = []
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as error:
            log.error("consumer %s failed: %s", query.id, str(error).partition("\n")[0])
            errors.append(error)
    if errors:
        raise errors[0]
