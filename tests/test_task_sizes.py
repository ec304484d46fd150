"""Test that parallelism scales with input size regardless of session configuration. All test data is synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from plumehouse import queries
from plumehouse.jobs import curate, incremental, training
from plumehouse.models import profiles
from plumehouse.queries.landing import Landing, Workspace
from plumehouse.session import configure_session, get_shuffle_partitions
from plumehouse.sources import lake
from tests.awkward_data import write_table

NUM_STATIONS = 400
NOON = "2026-04-01T12:00:00Z"


@pytest.fixture(scope="module")
def split_folder(spark, tmp_path_factory) -> str:
    """Write one reading per station and an equal number of forecasts, each duplicated, in eight files per table."""
    staging_dir = tmp_path_factory.mktemp("whole")
    split_dir = tmp_path_factory.mktemp("split")
    row_ids = range(2 * NUM_STATIONS)
    reading = ("pm25", 9.0, "ug/m3", NOON, 40.0, -74.0, "US", "A", "feed")
    tables = {
        "raw_readings": [
            (n, datetime(2026, 4, 1, 13), f"loc_{n // 2}", *reading) for n in row_ids
        ],
        "raw_weather": [
            ("temp_2m", 280.0, 40.0, 250 + n // 2 / 4, NOON, "2026-04-01", "00")
            for n in row_ids
        ],
    }
    for name, rows in tables.items():
        write_table(staging_dir, name, rows)
        spark.read.parquet(f"{staging_dir}/{name}.parquet").repartition(
            8
        ).write.parquet(f"{split_dir}/{name}.parquet")
    return str(split_dir)


@pytest.fixture(scope="module")
def split_lake(spark, split_folder) -> lake.Lake:
    """Create a lake with the refined readings stored in eight files."""
    workspace = Workspace(spark, split_folder)
    workspace.store("refine_readings", workspace.readings.repartition(8))
    return workspace.lake


@pytest.fixture
def narrow(spark) -> SparkSession:
    """Create a session with one shuffle partition. AQE coalescing is disabled to simulate large partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def assert_no_partition_skew(df: DataFrame) -> None:
    """Assert that the row count equals the station count and every partition holds fewer than half the rows."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == NUM_STATIONS and max(partition_sizes) < NUM_STATIONS / 2
    )


@pytest.mark.parametrize(
    "own, used", [("128m", "16m"), ("1073741824", "16m"), ("1MB", "1MB")]
)
def test_configure_session_caps_max_partition_bytes(narrow, own, used):
    narrow.conf.set("spark.sql.files.maxPartitionBytes", own)
    assert (
        configure_session(narrow).conf.get("spark.sql.files.maxPartitionBytes") == used
    )


def test_report_deduplication_preserves_scan_parallelism(narrow, split_folder):
    assert_no_partition_skew(Landing(narrow, split_folder).refine_once().readings)


def test_shuffle_partition_count_is_unchanged_when_sufficient(narrow, split_folder):
    narrow.conf.set("spark.sql.shuffle.partitions", "20")
    assert_no_partition_skew(Landing(narrow, split_folder).readings)
    assert get_shuffle_partitions(narrow) == 20


def test_refine_readings_deduplication_preserves_scan_parallelism(narrow, split_folder):
    assert_no_partition_skew(
        queries.discover_queries()["refine_readings"](narrow, split_folder)
    )


def test_dim_station_ranks_readings_in_parallel(narrow, split_lake, tmp_path):
    curate.build_dim_station(
        narrow, split_lake.path("refine_readings"), f"{tmp_path}/stations"
    )
    assert_no_partition_skew(lake.DIM_STATION.read(narrow, f"{tmp_path}/stations"))


def test_forecast_deduplication_preserves_scan_parallelism(narrow, split_folder):
    assert_no_partition_skew(Landing(narrow, split_folder).forecasts.weather)


def test_hourly_means_for_daily_profiles_are_computed_in_parallel(
    narrow, split_lake, tmp_path, monkeypatch
):
    daily_profiles = profiles.daily_profiles
    inputs = []
    monkeypatch.setattr(
        profiles,
        "daily_profiles",
        lambda *dfs: inputs.extend(dfs) or daily_profiles(*dfs),
    )
    training.cluster_stations(
        narrow,
        split_lake.path("refine_readings"),
        f"{tmp_path}/means",
        f"{tmp_path}/clusters",
    )
    hourly_df, stations_df = inputs
    assert_no_partition_skew(hourly_df)
    assert_no_partition_skew(stations_df)


def test_reports_on_stored_lake_compute_hourly_means_in_parallel(narrow, split_lake):
    assert_no_partition_skew(Landing(narrow, split_lake.root).refine_once().hourly)


def test_incremental_merge_ranking_preserves_scan_parallelism(
    narrow, split_folder, tmp_path
):
    raw_path = f"{split_folder}/raw_readings.parquet"
    refined_path = f"{tmp_path}/refined"
    incremental.merge_new_readings(
        narrow, raw_path, refined_path, f"{tmp_path}/state", datetime(2026, 4, 2)
    )
    assert_no_partition_skew(lake.REFINED_READINGS.read(narrow, refined_path))
