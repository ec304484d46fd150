"""Queries for the curated layer: the fact table, its dimensions, and the jobs that refresh and publish them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, struct, when

from plumehouse.functions.times import utc_literal
from plumehouse.jobs import catalog, curate, ingest, refresh
from plumehouse.plans import dimensions, readings
from plumehouse.plans.fact import InterpolationConfig
from plumehouse.queries.landing import RUN_DATE, Landing, Workspace
from plumehouse.schemas import REFINED_READINGS
from plumehouse.session import run_concurrently
from plumehouse.sources.lake import FACT
from plumehouse.sources.scratch import materialize

# Default run dates: an initial run, a next-day run, and a catch-up run after a missed day.
_RUN_DATES = (date(2026, 4, 2), date(2026, 4, 3), date(2026, 4, 5))


def curated_fact(
    spark: SparkSession, data_dir: str, variable: str = "temp_2m"
) -> DataFrame:
    """Write and return the fact table: every reading with the forecast interpolated from its four nearest cells."""
    workspace = Workspace(spark, data_dir)
    curate.build_fact(
        spark,
        *workspace.store_refined_layer(),
        workspace.lake.path("curated_fact"),
        InterpolationConfig(variable),
    )
    return workspace.lake.read(spark, "curated_fact")


def dim_station(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the job that builds all three dimensions and return the station dimension."""
    workspace = Workspace(spark, data_dir)
    curate.build_dimensions(
        spark, workspace.store_readings(), workspace.lake.curated, run_date
    )
    return workspace.lake.read(spark, "dim_station")


def dim_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and return the date dimension covering all refined readings."""
    workspace = Workspace(spark, data_dir)
    return workspace.store(
        "dim_date", dimensions.dim_date(workspace.readings, run_date)
    )


def dim_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pollutant dimension and return it with the number of refined readings per pollutant."""
    workspace = Workspace(spark, data_dir)
    curate.build_dim_pollutant(spark, workspace.lake.path("dim_pollutant"))
    return dimensions.pollutant_usage(
        workspace.lake.read(spark, "dim_pollutant"), workspace.readings
    )


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each location's position, country and city."""
    workspace = Workspace(spark, data_dir)
    curate.STATION_VERSIONS.overwrite(
        dimensions.station_versions(workspace.readings),
        workspace.output("station_versions"),
    )
    return curate.STATION_VERSIONS.read(spark, workspace.output("station_versions"))


def star_join(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Join the fact table to the station, date and pollutant dimensions."""
    landing = Landing(spark, data_dir).refine_once()
    fact_df, stations_df, dates_df = run_concurrently(
        spark,
        lambda: landing.fact,
        lambda: materialize(landing.stations),
        lambda: materialize(dimensions.dim_date(landing.readings, run_date)),
    )
    return dimensions.star_join(
        fact_df, stations_df, dates_df, dimensions.dim_pollutant(spark)
    )


def fact_late_refresh(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2026, 4, 2)
) -> DataFrame:
    """Add late-arriving readings (from ``split`` onward) to the fact table and report the changes per partition."""
    workspace = Workspace(spark, data_dir)
    fact_path = workspace.lake.path("curated_fact")
    arrivals_path = workspace.output("arrivals")
    refined_df = readings.standardise(
        readings.deduplicate_readings(workspace.table("raw_readings"))
    )
    flagged_df = refined_df.select(
        *REFINED_READINGS.names, (col("arrived_at") >= utc_literal(split)).alias("late")
    )
    _, weather_path = run_concurrently(
        spark,
        # Two output partitions don't justify a shuffle, so each task writes to both.
        lambda: flagged_df.write.parquet(
            arrivals_path, partitionBy="late", compression="zstd"
        ),
        workspace.store_weather,
    )

    def extend_and_summarize_fact(late: str) -> DataFrame:
        curate.extend_fact(
            spark, f"{arrivals_path}/late={late}", weather_path, fact_path
        )
        by_partition = FACT.read(spark, fact_path).groupBy(
            struct(*FACT.partition_by).alias("partition")
        )
        return by_partition.agg(
            count("*").alias("rows_after"),
            avg("forecast_value").alias("mean_forecast_value"),
        )

    before_df = materialize(
        extend_and_summarize_fact("false").select(
            "partition", col("rows_after").alias("rows_before")
        )
    )
    comparison_df = (
        extend_and_summarize_fact("true")
        .join(before_df, "partition", "left")
        .fillna(0, ["rows_before"])
    )
    rows_added = col("rows_after") - col("rows_before")
    action = (
        when(col("rows_before") == 0, "created")
        .when(rows_added == 0, "untouched")
        .otherwise("extended")
    )
    count_columns = ["rows_before", rows_added.alias("rows_added"), "rows_after"]
    return comparison_df.select(
        "partition.*", action.alias("action"), *count_columns, "mean_forecast_value"
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Seed the raw layer with the landed weather, run the full batch pipeline once, and return the stage log."""
    workspace = Workspace(spark, data_dir)
    ingest.land_raw_weather(
        spark, workspace.path("raw_weather"), workspace.lake.path("raw_weather")
    )
    input_paths = workspace.path("grid_messages"), workspace.path("raw_readings")
    run = refresh.scheduled_refresh(spark, *input_paths, workspace.lake.root, run_date)
    return refresh.read_stage_log(spark, workspace.lake.root, run["run_id"]).drop(
        "raw_rows"
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = _RUN_DATES
) -> DataFrame:
    """Run an initial load followed by incremental refreshes, and return input and output metrics per stage."""
    workspace = Workspace(spark, data_dir)
    ingest.land_raw_weather(
        spark, workspace.path("raw_weather"), workspace.lake.path("raw_weather")
    )
    input_paths = workspace.path("grid_messages"), workspace.path("raw_readings")

    def run_refresh(run_date: date) -> DataFrame:
        run = refresh.incremental_refresh(
            spark, *input_paths, workspace.lake.root, run_date
        )
        return refresh.read_stage_log(
            spark, workspace.lake.root, run["run_id"]
        ).withColumn("run_date", lit(run_date))

    stage_log_df = reduce(DataFrame.union, map(run_refresh, run_dates)).filter(
        col("stage").isin(refresh.STAGES[1:])
    )
    return stage_log_df.select(
        "run_date",
        "stage",
        "raw_rows",
        col("rows_written").alias("table_rows"),
        "mean_value",
    )


def register_catalog_tables(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Register all lake tables twice and return per-partition row counts for the weather and fact catalog tables."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lake
    namespace = f"plumehouse_{uuid.uuid4().hex}"
    readings_path, weather_path = workspace.store_refined_layer()
    run_concurrently(
        spark,
        lambda: curate.build_fact(
            spark, readings_path, weather_path, lake.path("curated_fact")
        ),
        lambda: curate.build_dimensions(spark, readings_path, lake.curated, run_date),
        lambda: ingest.land_raw_readings(
            spark, workspace.path("raw_readings"), lake.path("raw_readings")
        ),
        lambda: ingest.land_raw_weather(
            spark, workspace.path("raw_weather"), lake.path("raw_weather")
        ),
    )
    catalog.register_tables(spark, lake.root, namespace)
    catalog.register_tables(spark, lake.root, namespace)
    weather_counts_df, fact_counts_df = (
        catalog.partition_counts(spark, namespace, name)
        for name in ("refine_weather", "curated_fact")
    )
    return weather_counts_df.union(fact_counts_df)
