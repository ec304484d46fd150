"""Idempotent updates to plain Parquet tables, safe to retry after an interruption."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.types import StructType

from plumehouse.schemas import BIGINT, DATE, columns
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.table import Table, collect_partition_dates


class BatchLog:
    """An append-only table partitioned by day and then by batch ID.

    Rewriting a batch overwrites its partitions, so retries create no duplicates. Processing a batch lists and reads
    only the days it touches, so the cost doesn't grow with the table's history. The table can therefore hold the
    state of incremental jobs and streams, with no limit on how late data may arrive.
    """

    def __init__(self, schema: StructType, day: str) -> None:
        self.day = day
        self.table = Table(columns(schema, **{day: DATE}, batch=BIGINT), (day, "batch"))

    def write(self, rows: DataFrame, path: str, batch: int) -> int:
        return self.table.overwrite_partitions(
            rows.withColumn("batch", lit(batch)), path
        )

    def load(self, rows: DataFrame, path: str, batch: int) -> int:
        """Write a large batch without shuffling its skewed days. ``rows`` should be cheap to rescan."""
        return self.table.sized_for(rows, self.day).overwrite_partitions(
            rows.withColumn("batch", lit(batch)), path
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.table.read_if_present(spark, path).drop(self.day, "batch")

    def days_of(self, rows: DataFrame, path: str) -> DataFrame:
        """Read all stored rows for the days present in ``rows``."""
        return self.table.read_days(
            rows.sparkSession, path, collect_partition_dates(rows, self.day)
        )


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using a null-safe anti join."""
    existing_keys = existing.select(*[col(key).alias(f"_stored_{key}") for key in keys])
    join_conditions: list[Column] = [
        col(key).eqNullSafe(col(f"_stored_{key}")) for key in keys
    ]
    return rows.join(existing_keys, join_conditions, "left_anti")


@dataclass(frozen=True)
class StagedRewrite:
    """Overwrites table partitions with rows derived from those same partitions.

    Spark swaps partitions by deleting and renaming, so a crash in between would lose both versions. To prevent this,
    the new rows are staged in a hidden subdirectory, from which ``finish`` can publish them idempotently.
    """

    table: Table
    path: str

    def replace_partitions(self, rows: DataFrame) -> None:
        self._staged.overwrite_in_place(rows, f"{self.path}/_rewrite/rows")
        self._state(rows.sparkSession).write_text("staged")
        self.finish(rows.sparkSession)

    def finish(self, spark: SparkSession) -> None:
        """Complete any pending rewrite. Call this before reading the table for the next rewrite."""
        if self._state(spark).read_text() == "staged":
            self.table.overwrite_partitions(
                self._staged.read(spark, f"{self.path}/_rewrite/rows"), self.path
            )
            self._state(spark).write_text("published")

    @property
    def _staged(self) -> Table:
        return replace(self.table, partition_by=())

    def _state(self, spark: SparkSession) -> HadoopPath:
        return HadoopPath(spark, f"{self.path}/_rewrite/state")


class FileChangeTracker:
    """Detects partition groups whose files changed since the last ``acknowledge`` for the same ``state_path``.

    ``group_key`` is a string expression over the partition columns. Only file metadata is read, and one hash is stored
    per group. ``changed`` includes deleted groups, and ``is_first`` is true if no current group is in the saved state.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        path: str,
        group_key: Column,
        state_path: str,
    ) -> None:
        signature = bit_xor(xxhash64("path", "length", "modificationTime"))
        self._signatures = dict(
            table.files(spark, path).groupBy(group_key).agg(signature).collect()
        )
        self._memory = HadoopPath(spark, state_path)
        previous_signatures = json.loads(self._memory.read_text() or "{}")
        self.is_first = not previous_signatures.keys() & self._signatures.keys()
        self.changed = sorted(
            {name for name, _ in previous_signatures.items() ^ self._signatures.items()}
        )

    def acknowledge(self) -> None:
        self._memory.write_text(json.dumps(self._signatures))
