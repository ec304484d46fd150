"""Jobs that build the refined layer from the raw layer and checkpoint their progress for later incremental runs."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, struct, unix_micros, xxhash64

from plumehouse.jobs import Report, job
from plumehouse.jobs.ingest import GRID_MESSAGES
from plumehouse.operators.columns import to_columns
from plumehouse.plans import messages, readings, weather
from plumehouse.schemas import CYCLE
from plumehouse.session import run_concurrently, scale_shuffle_partitions
from plumehouse.sources import lake
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.updates import FileChangeTracker

# The start of year 1 in epoch microseconds, used as a lower bound for all arrival times.
MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000


@dataclass(frozen=True)
class RefineCheckpoint:
    """Checkpoint of a refined readings table. Stored in the table's directory, so a rebuild replaces it too.

    ``mark`` is the exclusive arrival-time watermark in epoch microseconds. ``raw_rows`` counts the raw rows before it,
    ``checksum`` covers their IDs, arrival times and values, and ``table_rows`` counts the resulting refined rows.
    An interrupted merge may already have written some of the rows that arrived before ``attempted``.
    """

    mark: int = MIN_TIMESTAMP_MICROS
    attempted: int = MIN_TIMESTAMP_MICROS
    raw_rows: int = 0
    checksum: int = 0
    table_rows: int = 0

    @classmethod
    def of(cls, spark: SparkSession, refined_readings: str) -> RefineCheckpoint | None:
        lake.REFINED_READINGS.publish(spark, refined_readings)
        checkpoint_json = HadoopPath(spark, f"{refined_readings}/_progress").read_text()
        return cls(**json.loads(checkpoint_json)) if checkpoint_json else None

    def save(self, spark: SparkSession, refined_readings: str) -> None:
        HadoopPath(spark, f"{refined_readings}/_progress").write_text(
            json.dumps(asdict(self))
        )

    def after(self, incoming_df: DataFrame) -> RefineCheckpoint:
        """Return the checkpoint advanced past the given raw readings, leaving ``table_rows`` unchanged."""
        checksum_expr = bit_xor(xxhash64("record_id", "arrived_at", "value"))
        row_count, watermark, batch_checksum = incoming_df.agg(
            count("*"), F.max(unix_micros("arrived_at")) + 1, checksum_expr
        ).first()
        if not row_count:
            return self
        return RefineCheckpoint(
            watermark,
            max(self.attempted, watermark),
            self.raw_rows + row_count,
            self.checksum ^ batch_checksum,
            self.table_rows,
        )


@job
def refine_readings(
    spark: SparkSession, raw_readings: str, refined_readings: str
) -> Report:
    """Deduplicate, cast and standardise the raw readings, and overwrite the refined table."""
    raw_df = scale_shuffle_partitions(lake.RAW_READINGS.read(spark, raw_readings))
    rows_written, checkpoint = run_concurrently(
        spark,
        lambda: lake.REFINED_READINGS.overwrite(
            readings.refine_readings(raw_df), refined_readings
        ),
        lambda: RefineCheckpoint().after(raw_df),
    )
    replace(checkpoint, table_rows=rows_written).save(spark, refined_readings)
    return {"raw_rows": checkpoint.raw_rows, "rows_written": rows_written}


@job
def refine_weather(
    spark: SparkSession,
    raw_weather: str,
    refined_weather: str,
    all_leads: bool = False,
    only_changed: bool = False,
) -> Report:
    """Overwrite the refined weather with the cleaned grid from the raw layer's JSON lines.

    With ``only_changed``, cycles whose raw files are unchanged since the last run are neither read nor rewritten. Rows
    are deduplicated within each cycle, so the result matches a full refresh.
    """

    def build_cycle_key(cycle_cols: list[Column]) -> Column:
        """Build a cycle's change-tracking key. It includes ``all_leads``, so toggling that invalidates every cycle."""
        return struct(*cycle_cols, lit(all_leads)).cast("string")

    raw_key = build_cycle_key(weather.parse_cycle())
    refined_key = build_cycle_key(to_columns(CYCLE))
    tracker = FileChangeTracker(
        spark, lake.RAW_WEATHER, raw_weather, raw_key, f"{refined_weather}/_sources"
    )
    raw_df = lake.RAW_WEATHER.read(spark, raw_weather)
    replace_where = None
    observation = Observation()
    if only_changed and not tracker.is_first:
        raw_df = raw_df.filter(raw_key.isin(tracker.changed))
        replace_where = refined_key.isin(tracker.changed)
    refined_df = weather.refine_weather(
        scale_shuffle_partitions(raw_df).observe(observation, count("*").alias("rows")),
        all_leads,
    )
    rows_written = lake.REFINED_WEATHER.overwrite(
        refined_df, refined_weather, replace_where
    )
    tracker.acknowledge()
    # Adaptive query execution prunes empty branches from the plan, along with their observed metrics.
    return {
        "raw_rows": observation.get["rows"] if rows_written else raw_df.count(),
        "rows_written": rows_written,
    }


@job
def replace_weather_cycles(
    spark: SparkSession,
    grid_messages: str,
    refined_weather: str,
    all_leads: bool = False,
) -> Report:
    """Refine a batch of forecast messages and fully overwrite its cycles in the refined weather, keeping all others."""
    refined_df = weather.refine_weather(
        messages.flatten_messages(GRID_MESSAGES.read(spark, grid_messages)), all_leads
    )
    return {
        "rows_written": lake.REFINED_WEATHER.overwrite_partitions(
            refined_df, refined_weather
        )
    }
