"""Jobs that incrementally merge new readings into existing tables, at a cost proportional to the new data."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    substring,
    to_date,
    xxhash64,
)

from plumehouse.functions.parsing import parse_date
from plumehouse.functions.times import (
    EPOCH,
    MICROSECOND,
    as_utc,
    period_start,
    utc_literal,
)
from plumehouse.jobs import Report, job, refine
from plumehouse.jobs.refine import MIN_TIMESTAMP_MICROS, RefineCheckpoint
from plumehouse.operators.lookup import attach
from plumehouse.plans import corrections
from plumehouse.plans.readings import (
    READING_KEY,
    deduplicate_readings,
    is_usable,
    standardise,
)
from plumehouse.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, columns
from plumehouse.session import run_concurrently, scale_shuffle_partitions
from plumehouse.sources import lake
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.scratch import materialize
from plumehouse.sources.table import Table, collect_partition_dates
from plumehouse.sources.updates import BatchLog, StagedRewrite

# Runs are scheduled at 01:00, 07:00, 13:00 and 19:00 UTC.
RUN_INTERVAL = timedelta(hours=6)
RUN_OFFSET = timedelta(hours=1)

RUN_LOG = Table(
    columns(
        run_at=TIMESTAMP,
        arrived=BIGINT,
        repeats=BIGINT,
        rejected=BIGINT,
        inserted=BIGINT,
        table_rows=BIGINT,
    )
)
# Deduplication keys of all processed readings. Includes rejected ones, since their duplicates must be dropped too.
SEEN_KEYS = BatchLog(
    columns(location=STRING, parameter=STRING, timestamp=STRING), "reading_date"
)

CURRENT_READINGS = Table(
    columns(
        location=STRING,
        parameter=STRING,
        timestamp=TIMESTAMP,
        arrived_at=TIMESTAMP,
        record_id=BIGINT,
        value=DOUBLE,
        unit=STRING,
        previous_value=DOUBLE,
        action=STRING,
        merge_id=STRING,
        reading_date=DATE,
    ),
    ("reading_date",),
)


@job
def merge_new_readings(
    spark: SparkSession,
    raw_readings: str,
    refined_readings: str,
    state: str,
    now: datetime,
) -> Report:
    """Merge the readings of all runs due by ``now`` into the refined table, and log each run under ``state``.

    Also works on a table built by a full refresh. The checkpoint is saved last, so an interrupted call is safe to
    retry. The inserted rows are also written to the ``new_readings`` directory, the input of ``extend_fact``.
    """
    last_due_at = as_utc(now) - (as_utc(now) - EPOCH - RUN_OFFSET) % RUN_INTERVAL
    merge = _IncrementalMerge(spark, raw_readings, refined_readings, last_due_at)
    new_readings_path, run_log_path = (
        f"{state}/{name}/batch={merge.before.mark}"
        for name in ("new_readings", "run_log")
    )
    run_counts_df = _aggregate_run_counts(
        merge.arrivals, merge.firsts, merge.before.table_rows
    )
    new_checkpoint, rows_inserted, runs_logged = run_concurrently(
        spark,
        merge.apply,
        lambda: lake.REFINED_READINGS.overwrite_in_place(
            standardise(merge.firsts), new_readings_path
        ),
        lambda: RUN_LOG.overwrite(run_counts_df, run_log_path),
    )
    new_checkpoint.save(spark, refined_readings)
    return {
        "runs": runs_logged,
        "rows_written": rows_inserted,
        "new_readings": new_readings_path,
    }


@job
def catch_up_readings(
    spark: SparkSession, raw_readings: str, refined_readings: str
) -> Report:
    """Update the refined readings to match a full refresh, processing only new rows where possible.

    Falls back to a full refresh if the table has no checkpoint, or if the raw rows before its watermark have changed.
    """
    checkpoint = RefineCheckpoint.of(spark, refined_readings)
    recomputed = checkpoint and RefineCheckpoint().after(
        _read_arrivals_between(
            spark, raw_readings, None, _micros_to_datetime(checkpoint.mark)
        )
    )
    if not checkpoint or (recomputed.raw_rows, recomputed.checksum) != (
        checkpoint.raw_rows,
        checkpoint.checksum,
    ):
        return refine.refine_readings(spark, raw_readings, refined_readings)
    new_checkpoint = _IncrementalMerge(spark, raw_readings, refined_readings).apply()
    new_checkpoint.save(spark, refined_readings)
    return {
        "raw_rows": new_checkpoint.raw_rows - checkpoint.raw_rows,
        "rows_written": new_checkpoint.table_rows - checkpoint.table_rows,
    }


def read_run_log(spark: SparkSession, state: str) -> DataFrame:
    """Return one row per run that received readings, with its duplicate, rejected and inserted counts."""
    return RUN_LOG.read_if_present(spark, f"{state}/run_log")


@job
def upsert_readings(
    spark: SparkSession,
    raw_readings: str,
    current_readings: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> Report:
    """Upsert the readings that arrived in ``[since, until)``, keeping the latest value of each.

    Only the ``reading_date`` partitions affected by the incoming rows are rewritten.
    """
    merge_id = "..".join(
        as_utc(bound).isoformat() if bound else "" for bound in (since, until)
    )
    incoming_df = corrections.get_latest_versions(
        _read_arrivals_between(spark, raw_readings, since, until)
    )
    if not HadoopPath(spark, current_readings).exists():
        initial_df = corrections.merge_versions(
            CURRENT_READINGS.empty(spark), incoming_df, merge_id
        )
        return {
            "merge_id": merge_id,
            "readings_merged": CURRENT_READINGS.append(initial_df, current_readings),
        }

    rewrite = StagedRewrite(CURRENT_READINGS, current_readings)
    rewrite.finish(spark)
    incoming_df = materialize(incoming_df)
    existing_df = CURRENT_READINGS.read_days(
        spark, current_readings, collect_partition_dates(incoming_df, "reading_date")
    )
    rewrite.replace_partitions(
        corrections.merge_versions(existing_df, incoming_df, merge_id)
    )
    return {"merge_id": merge_id, "readings_merged": incoming_df.count()}


class _IncrementalMerge:
    """Merges unprocessed raw readings (``arrivals``) into a refined table after deduplicating them (``firsts``).

    Seen keys are stored in a hidden directory inside the table, in batches named after their starting watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_readings: str,
        table_path: str,
        until: datetime | None = None,
    ) -> None:
        self._spark = spark
        self._table = table_path
        self._keys = f"{table_path}/_keys"
        # A table without a checkpoint may already contain any of the raw readings.
        self.before = RefineCheckpoint.of(spark, table_path) or RefineCheckpoint(
            attempted=self._last_arrival_if_stored(raw_readings)
        )
        since = _micros_to_datetime(self.before.mark)
        self._list_earlier_keys(
            _with_reading_date(_read_arrivals_between(spark, raw_readings, None, since))
        )

        self.arrivals = _with_reading_date(
            scale_shuffle_partitions(
                _read_arrivals_between(spark, raw_readings, since, until)
            )
        )
        seen_keys_df = SEEN_KEYS.days_of(self.arrivals, self._keys).filter(
            col("batch") < self.before.mark
        )
        # A late reading only needs the keys for its location and date. Hashing the pair makes the join null-safe.
        join_key = xxhash64("location", "reading_date").alias("visit")
        seen_keys_df = attach(
            seen_keys_df.select("*", join_key),
            self.arrivals.select(join_key).distinct(),
            ["visit"],
            "semi",
        )
        # Seen keys have a null arrived_at and rank first, so one shuffle deduplicates within and across batches.
        combined_df = self.arrivals.unionByName(
            seen_keys_df.select(READING_KEY), allowMissingColumns=True
        )
        self.firsts = materialize(
            deduplicate_readings(combined_df).filter(col("arrived_at").isNotNull())
        )

    def apply(self) -> RefineCheckpoint:
        """Append the new readings and their keys. Return the checkpoint for the caller to save after all writes."""
        spark, checkpoint, readings_df = (
            self._spark,
            self.before,
            standardise(self.firsts),
        )
        new_checkpoint, valid_count = run_concurrently(
            spark, lambda: checkpoint.after(self.arrivals), readings_df.count
        )
        if checkpoint.attempted > checkpoint.mark:
            readings_df = readings_df.join(
                lake.REFINED_READINGS.read_if_present(spark, self._table),
                "record_id",
                "anti",
            )
        replace(checkpoint, attempted=new_checkpoint.attempted).save(spark, self._table)
        run_concurrently(
            spark,
            lambda: valid_count
            and lake.REFINED_READINGS.append(readings_df, self._table),
            lambda: SEEN_KEYS.load(self.firsts, self._keys, checkpoint.mark),
        )
        return replace(new_checkpoint, table_rows=checkpoint.table_rows + valid_count)

    def _last_arrival_if_stored(self, raw_readings: str) -> int:
        if not HadoopPath(self._spark, self._table).exists():
            return MIN_TIMESTAMP_MICROS
        return (
            RefineCheckpoint()
            .after(lake.RAW_READINGS.read(self._spark, raw_readings))
            .mark
        )

    def _list_earlier_keys(self, processed_df: DataFrame) -> None:
        """Backfill seen keys on the first merge after a full refresh, which writes none. Duplicates are harmless."""
        marker_file = HadoopPath(self._spark, f"{self._keys}/_listed")
        if not marker_file.exists():
            if self.before.raw_rows:
                SEEN_KEYS.load(
                    processed_df.select(*READING_KEY, "reading_date"),
                    self._keys,
                    MIN_TIMESTAMP_MICROS,
                )
            marker_file.write_text("")


def _micros_to_datetime(micros: int) -> datetime:
    return EPOCH + micros * MICROSECOND


def _with_reading_date(raw_df: DataFrame) -> DataFrame:
    """Add ``reading_date``, null if unparseable. Duplicates share a timestamp string, so they get the same date."""
    return raw_df.withColumn("reading_date", parse_date(substring("timestamp", 1, 10)))


def _read_arrivals_between(
    spark: SparkSession, path: str, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Read the raw readings that arrived in ``[since, until)``, pruning ``ingest_date`` partitions if present."""
    raw_df = lake.RAW_READINGS.read(spark, path)
    arrived_at = col("arrived_at")
    ingest_date = col("ingest_date")
    if since is not None:
        raw_df = raw_df.filter(
            (arrived_at >= utc_literal(since))
            & (ingest_date.isNull() | (ingest_date >= to_date(utc_literal(since))))
        )
    if until is not None:
        raw_df = raw_df.filter(
            (arrived_at < utc_literal(until))
            & (ingest_date.isNull() | (ingest_date <= to_date(utc_literal(until))))
        )
    return raw_df


def _next_run_time(arrived_at: Column) -> Column:
    """Return the first scheduled run time strictly after ``arrived_at``."""
    return period_start(arrived_at - lit(RUN_OFFSET), RUN_INTERVAL) + lit(
        RUN_INTERVAL + RUN_OFFSET
    )


def _aggregate_run_counts(
    incoming_df: DataFrame, deduplicated_df: DataFrame, initial_row_count: int
) -> DataFrame:
    run_at = _next_run_time(col("arrived_at")).alias("run_at")
    merge_counts_df = deduplicated_df.groupBy(run_at).agg(
        count_if(~is_usable()).alias("rejected"),
        count_if(is_usable()).alias("inserted"),
    )
    run_counts_df = (
        incoming_df.groupBy(run_at)
        .agg(count("*").alias("arrived"))
        .join(merge_counts_df, "run_at", "left")
        .fillna(0)
    )
    # The unpartitioned window stays small: at most four rows per day.
    return run_counts_df.withColumns(
        {
            "repeats": col("arrived") - col("rejected") - col("inserted"),
            "table_rows": F.sum("inserted").over(Window.orderBy("run_at"))
            + initial_row_count,
        }
    )
