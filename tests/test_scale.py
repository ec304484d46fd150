"""Test the behaviour that keeps jobs fast on a cluster: scan pruning, skew handling and shared scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, floor, lit, when, xxhash64

from plumehouse import queries
from plumehouse.operators import crowds, spatial, tiles
from plumehouse.operators.lookup import attach, join_summary
from plumehouse.plans.weather import WIND, Forecasts
from plumehouse.queries.landing import Landing, Workspace
from plumehouse.session import configure_session, temporary_settings
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_result,
    get_checkpoint_dir,
)
from tests.support import get_final_plan


def test_readings_are_partially_deduplicated_before_single_shuffle(spark, folders):
    plan = get_final_plan(Landing(spark, folders["awkward"]).readings)
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_wind_variable_filter_is_pushed_down(spark, folders):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(Landing(spark, folders["awkward"]).forecasts.having(WIND))
    assert "In(variable, [wind_u_10m,wind_v_10m])" in plan.split("PushedFilters")[1]


def test_reports_prune_columns_and_push_down_parameter_filter(spark, folders):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            queries.discover_queries()["latest_per_parameter"](
                spark, folders["awkward"]
            )
        )
    pushed_filters, read_schema = plan.split("PushedFilters")[1].split("ReadSchema")
    assert (
        "In(parameter" in pushed_filters
        and "city" not in read_schema
        and "source_name" not in read_schema
    )


def test_newest_cycle_prunes_other_partitions(spark, folders):
    workspace = Workspace(spark, folders["awkward"])
    workspace.store_weather()
    plan = get_final_plan(
        Forecasts(workspace.lake.read(spark, "refine_weather")).newest_cycle().weather
    )
    assert "= 2026-04-05" in plan.split("PartitionFilters")[1]


@pytest.mark.parametrize(
    "name",
    ["nearest_cells", "neighbour_consistency", "payload_schema_drift", "poll_outcomes"],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, folders, name):
    plan = get_final_plan(queries.discover_queries()[name](spark, folders["awkward"]))
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "Pandas", "Arrow")
        if operator in plan
    ]


@pytest.mark.parametrize("join", [attach, join_summary])
def test_skew_join_splits_hot_key_when_other_side_is_too_large_to_broadcast(
    spark, join
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    skewed_df = spark.range(30_000, numPartitions=8).select(
        key, xxhash64("id").alias("filler")
    )
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_join_settings):
        assert "skew=true" in get_final_plan(
            join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_dense_tile_is_salted_evenly(spark):
    points = spark.range(20_000).select(
        (48 + col("id") / 1e5).alias("lat"), lit(2.5).alias("lon")
    )
    cells = spark.range(3).select((48 + col("id") / 4).alias("y"), lit(2.5).alias("x"))
    pairs = spatial.join_within_degrees(points, ["lat", "lon"], cells, ["y", "x"], 2.0)
    bucket_sizes = [
        row["count"] for row in pairs.groupBy(*tiles.TILE_JOIN_KEYS).count().collect()
    ]
    assert (
        sum(bucket_sizes) == 60_000
        and max(bucket_sizes) < 3 * tiles.POINTS_PER_PART * 1.2
    )


def test_nearest_limits_candidates_to_surrounding_cells_on_complete_grid(
    spark, monkeypatch
):
    monkeypatch.setattr(spatial, "top_per_group", lambda candidates, *_: candidates)
    cells = spark.range(1600).select(
        (floor(col("id") / 40) / 4).alias("y"), (col("id") % 40 / 4).alias("x")
    )
    point = spark.range(1).select(lit(5.1).alias("lat"), lit(4.9).alias("lon"))
    assert (
        spatial.nearest(point, ["lat", "lon"], cells, ["y", "x"], 4, 2.0).count() == 16
    )


def test_comparisons_grow_subquadratically_in_dense_cluster(spark, monkeypatch):
    join_cubes, join_results = tiles.join_cubes, []
    monkeypatch.setattr(
        tiles,
        "join_cubes",
        lambda *args: join_results.append(join_cubes(*args)) or join_results[-1],
    )

    def count_comparisons(station_count: int) -> int:
        stations = materialize(
            spark.range(station_count).selectExpr(
                "48 + rand(1) / 50 latitude", "rand(2) / 50 longitude"
            )
        )
        crowds.sum_in_sector(
            stations, stations, {"count": lit(1)}, 25.0, [lit(1.0), lit(0.0)], 45
        )
        return join_results[-1].count()

    assert count_comparisons(8000) < 3.3 * count_comparisons(4000)


def test_as_of_join_scans_readings_twice_and_filters_unused_cells_before_window(
    spark, folders, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def get_executed_plan(df: DataFrame) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    def record_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(get_executed_plan(writer._df))
        write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(
            get_executed_plan(
                queries.discover_queries()["fact_asof_weather"](
                    spark, folders["awkward"]
                )
            )
        )
    assert "".join(plans).count("raw_readings.parquet") == 2
    (window_plan,) = [plan for plan in plans if "lead(forecast_time" in plan]
    assert "LeftSemi" in window_plan.partition("lead(forecast_time")[2]


def test_configure_session_preserves_tuning_but_forces_utc(spark):
    session = spark.newSession()
    tuning_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    session.conf.set(tuning_key, "8m")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert (
        configure_session(session).conf.get(tuning_key),
        session.conf.get("spark.sql.session.timeZone"),
    ) == ("8m", "UTC")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_result_removes_only_its_own_intermediates(spark):
    tables = [materialize(spark.range(3))]
    tables.append(
        materialize_result(lambda: tables.append(materialize(tables[0])) or tables[1])
    )
    assert [HadoopPath(spark, table.inputFiles()[0]).exists() for table in tables] == [
        True,
        False,
        True,
    ]
    assert tables[2].count() == 3


def test_bucketed_join_avoids_shuffle_and_leaves_no_catalog_table(spark):
    bucketed_df = materialize_bucketed(spark.range(100), ["id"])
    assert "Exchange" not in get_final_plan(
        bucketed_df.join(bucketed_df.hint("merge"), "id")
    )
    assert not spark.catalog.listTables(pattern="step_*")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
