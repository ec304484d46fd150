"""Queries for full and incremental loads of the refined layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    input_file_name,
    struct,
    when,
    xxhash64,
)

from plumehouse.jobs import incremental, ingest, refine
from plumehouse.plans import corrections, weather
from plumehouse.queries.landing import Landing, Workspace
from plumehouse.schemas import CYCLE
from plumehouse.sources.scratch import materialize

# Default arrival-time cutoff: earlier records form the initial load, and the rest form the incremental load.
FIRST_LOAD_UNTIL = datetime(2026, 4, 1)


def refine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the refined readings: deduplicated and typed, with station IDs and standard PM2.5 units."""
    workspace = Workspace(spark, data_dir)
    workspace.store_readings()
    return workspace.lake.read(spark, "refine_readings")


def refine_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the refined weather, built from the raw layer's JSON Lines files."""
    workspace = Workspace(spark, data_dir)
    ingest.land_raw_weather(
        spark, workspace.path("raw_weather"), workspace.lake.path("raw_weather")
    )
    refine.refine_weather(
        spark, workspace.lake.path("raw_weather"), workspace.lake.path("refine_weather")
    )
    return workspace.lake.read(spark, "refine_weather")


def pivot_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the refined weather to one row per cell, forecast time and cycle, with one column per variable."""
    return Landing(spark, data_dir).forecasts.wide()


def wind_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind speed and direction for every cell and forecast."""
    return weather.wind_vectors(Landing(spark, data_dir).forecasts)


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly mean concentrations per station and parameter."""
    return Landing(spark, data_dir).hourly


def refine_readings_incremental(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Load readings up to ``split``, merge all later runs into the same table, and return the run log."""
    workspace = Workspace(spark, data_dir)
    state_path = workspace.output("merge_state")
    for now in (split, datetime.max):
        incremental.merge_new_readings(
            spark,
            workspace.path("raw_readings"),
            workspace.lake.path("refine_readings"),
            state_path,
            now,
        )
    return incremental.read_run_log(spark, state_path)


def upsert_corrected_readings(
    spark: SparkSession, data_dir: str, split: datetime = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Upsert records that arrived from ``split`` onward and return each reading's latest value and merge action."""
    workspace = Workspace(spark, data_dir)
    target_path = workspace.output("current_readings")
    incremental.upsert_readings(
        spark, workspace.path("raw_readings"), target_path, until=split
    )
    merge_result = incremental.upsert_readings(
        spark, workspace.path("raw_readings"), target_path, since=split
    )
    return corrections.build_merge_report(
        incremental.CURRENT_READINGS.read(spark, target_path), merge_result["merge_id"]
    )


def replace_weather_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed forecast messages and report whether each weather cycle was added, kept or replaced.

    The action is inferred from the table itself: a cycle counts as kept if and only if its file paths are unchanged.
    """
    workspace = Workspace(spark, data_dir)

    def summarize_cycles(suffix: str) -> DataFrame:
        return (
            workspace.lake.read(spark, "refine_weather")
            .withColumn("file", input_file_name())
            .groupBy(struct(*CYCLE).alias("cycle"))
            .agg(
                count("*").alias(f"rows_{suffix}"),
                F.min(xxhash64("file")).alias(f"files_{suffix}"),
                avg(when(col("variable") == "temp_2m", col("value"))).alias(
                    f"temperature_{suffix}"
                ),
            )
        )

    weather_path = workspace.store_weather()
    before_df = materialize(summarize_cycles("before"))
    refine.replace_weather_cycles(spark, workspace.path("grid_messages"), weather_path)
    action = (
        when(col("files_before").isNull(), "added")
        .when(col("files_before") == col("files_after"), "kept")
        .otherwise("replaced")
    )
    comparison_df = before_df.join(summarize_cycles("after"), "cycle", "right").fillna(
        0, ["rows_before"]
    )
    return comparison_df.select(
        "cycle.*",
        action.alias("action"),
        "rows_before",
        "rows_after",
        col("temperature_after").alias("mean_temp_2m"),
    )
