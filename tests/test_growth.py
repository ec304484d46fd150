"""Tests that task memory and shuffle volume stay small as tables grow. All test data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from plumehouse import queries
from plumehouse.jobs import curate, incremental, ingest, refine
from plumehouse.plans import trajectories
from plumehouse.queries.landing import Workspace
from plumehouse.sources import lake
from tests.awkward_data import write_empty_dataset, write_table
from tests.support import list_data_files, get_final_plan, collect_sorted_rows

SKEWED_ROW_COUNT = 120_000


def make_raw_reading(
    record_id: int, arrival_day: int, location: str | None, event_time: str | None
) -> tuple:
    return (
        record_id,
        datetime(2026, 4, arrival_day, 13),
        location,
        "pm25",
        9.0,
        "ug/m3",
        event_time,
        40.0,
        -74.0,
        "US",
        "A",
        "feed",
    )


def forecast(variable: str, value: float) -> tuple:
    return variable, value, 40.0, 286.0, "2026-04-01T00:00:00Z", "2026-04-01", "00"


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrames written during a test."""
    written_dfs = []

    def spy_on(write):
        return lambda writer, *args, **options: written_dfs.append(writer._df) or write(
            writer, *args, **options
        )

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on(getattr(DataFrameWriter, method))
        )
    return written_dfs


def count_operator_input_rows(operator: str, dfs: list, column: str) -> int:
    """Count the input rows of the topmost ``operator`` nodes in the logical plans of DataFrames with ``column``."""

    def count_in_subtree(spark, node) -> int:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() != operator:
            return sum(count_in_subtree(spark, child) for child in children)
        return spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, children[0]
        ).count()

    matching_dfs = [df for df in dfs if column in df.columns]
    assert matching_dfs
    return sum(
        count_in_subtree(df.sparkSession, df._jdf.queryExecution().analyzed())
        for df in matching_dfs
    )


@pytest.fixture(scope="module")
def busy_folder(tmp_path_factory) -> str:
    """Write a skewed dataset: one high-volume day, then a late reading and a null-timestamp reading the next day."""
    folder = tmp_path_factory.mktemp("busy")
    write_empty_dataset(folder)
    skewed_rows = [
        make_raw_reading(n, 1, f"loc_{n % 10}", f"2026-04-01T12:00:00.{n:06}Z")
        for n in range(SKEWED_ROW_COUNT)
    ]
    next_day_rows = [
        make_raw_reading(-1, 2, "loc_1", "2023-02-24T00:00:00Z"),
        make_raw_reading(-2, 2, "loc_1", None),
    ]
    write_table(folder, "raw_readings", skewed_rows + next_day_rows)
    write_table(folder, "raw_weather", [forecast("temp_2m", 280.0)])
    return str(folder)


@pytest.mark.parametrize(
    "few, join", [(1000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_each_plan_joins_wind_for_at_most_one_trajectory_step(
    spark, tmp_path, written, monkeypatch, few, join
):
    monkeypatch.setattr(trajectories, "_BROADCAST_SLOTS", few, raising=False)
    write_table(
        tmp_path,
        "smoke_readings",
        [make_raw_reading(1, 1, "loc_1", "2026-04-01T12:00:00Z")],
    )
    write_table(
        tmp_path,
        "smoke_weather",
        [forecast("wind_u_10m", 0.01), forecast("wind_v_10m", 0.01)],
    )
    source_map_df = queries.discover_queries()["smoke_source_map"](spark, str(tmp_path))
    assert collect_sorted_rows(source_map_df) == [(40, -74, date(2026, 4, 1), 12, 0, 9)]
    plans = [get_final_plan(df).splitlines() for df in [*written, source_map_df]]
    join_counts = [
        sum(join in line and "_version_grid_lat" in line for line in plan)
        for plan in plans
    ]
    assert (max(join_counts), sum(join_counts)) == (1, 12)


def test_incremental_ingest_shuffles_only_small_partitions(
    spark, busy_folder, tmp_path, written
):
    report = ingest.land_new_readings(
        spark, f"{busy_folder}/raw_readings.parquet", str(tmp_path), date(2026, 4, 3)
    )
    assert (
        report["rows_written"]
        == lake.RAW_READINGS.read(spark, str(tmp_path)).count()
        == SKEWED_ROW_COUNT + 2
    )
    assert count_operator_input_rows("RebalancePartitions", written, "ingest_date") == 2


def test_fact_rebuild_shuffles_only_small_partitions(
    spark, busy_folder, tmp_path, written
):
    refined_paths = Workspace(spark, busy_folder).store_refined_layer()
    for _ in range(2):
        written.clear()
        curate.build_fact(spark, *refined_paths, str(tmp_path))
        assert (
            count_operator_input_rows("RebalancePartitions", written, "event_date") == 2
        )
    daily_counts_df = lake.FACT.read(spark, str(tmp_path)).groupBy("event_date").count()
    assert collect_sorted_rows(daily_counts_df) == [
        ("2023-02-24", 1),
        ("2026-04-01", SKEWED_ROW_COUNT),
        (None, 1),
    ]


def test_merge_ranks_existing_keys_only_for_locations_in_new_batch(
    spark, tmp_path, written
):
    raw_path = str(tmp_path / "raw_readings.parquet")
    refined_path = str(tmp_path / "refined")
    noon = "2026-04-01T12:00:00Z"
    existing_rows = [make_raw_reading(n, 1, f"loc_{n}", noon) for n in range(50)] + [
        make_raw_reading(50, 1, None, None)
    ]
    write_table(tmp_path, "raw_readings", existing_rows)
    refine.refine_readings(spark, raw_path, refined_path)
    new_rows = [
        make_raw_reading(51, 2, "loc_1", noon),
        make_raw_reading(52, 2, None, None),
        make_raw_reading(53, 2, "loc_99", noon),
    ]
    write_table(tmp_path, "raw_readings", existing_rows + new_rows)
    written.clear()
    assert incremental.catch_up_readings(spark, raw_path, refined_path) == {
        "raw_rows": 3,
        "rows_written": 1,
    }
    assert count_operator_input_rows("Window", written, "arrived_at") == 5


def test_large_table_is_read_in_bounded_input_splits(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "raw_readings.parquet")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.range(2_500_000, numPartitions=8).selectExpr(
        "xxhash64(id) record_id", "rand(1) value"
    ).write.parquet(path)
    assert (
        Workspace(session, str(tmp_path)).table("raw_readings").rdd.getNumPartitions()
        >= 3
    )


@pytest.mark.parametrize(
    "name",
    [
        "catalog_schema_drift",
        "current_station_map",
        "dim_station",
        "quality_report",
        "refine_readings",
        "station_profile_clusters",
        "low_emission_triggers",
        "refine_readings_incremental",
    ],
)
def test_max_partition_bytes_is_set_before_first_write(
    spark, folders, monkeypatch, name
):
    def abort_write(writer, *args, **options):
        raise InterruptedError(
            writer._spark.conf.get("spark.sql.files.maxPartitionBytes")
        )

    for method in ("parquet", "save"):
        monkeypatch.setattr(DataFrameWriter, method, abort_write)
    with pytest.raises(InterruptedError, match="^16m$"):
        queries.discover_queries()[name](spark.newSession(), folders["awkward"])


def test_full_ingest_shuffles_only_small_partitions(
    spark, busy_folder, tmp_path, written
):
    report = ingest.land_raw_readings(
        spark, f"{busy_folder}/raw_readings.parquet", str(tmp_path)
    )
    assert (
        report["rows_written"]
        == lake.RAW_READINGS.read(spark, str(tmp_path)).count()
        == SKEWED_ROW_COUNT + 2
    )
    assert count_operator_input_rows("RebalancePartitions", written, "ingest_date") == 2


def test_extend_fact_shuffles_only_small_partitions_and_is_idempotent(
    spark, busy_folder, tmp_path, written
):
    refined_paths = Workspace(spark, busy_folder).store_refined_layer()
    assert [
        curate.extend_fact(spark, *refined_paths, str(tmp_path))["rows_written"]
        for _ in range(2)
    ] == [SKEWED_ROW_COUNT + 2, 0]
    assert count_operator_input_rows("RebalancePartitions", written, "event_date") == 2
    assert lake.FACT.read(spark, str(tmp_path)).count() == SKEWED_ROW_COUNT + 2


def test_on_time_and_late_readings_are_written_without_rebalancing(
    spark, busy_folder, written
):
    rows_added_df = queries.discover_queries()["fact_late_refresh"](
        spark, busy_folder
    ).select("event_date", "rows_added")
    assert collect_sorted_rows(rows_added_df) == [
        ("2023-02-24", 1),
        ("2026-04-01", 0),
        (None, 1),
    ]
    assert count_operator_input_rows("RebalancePartitions", written, "late") == 0


def test_raw_weather_is_gzipped_and_uncompressed_partitions_stay_readable(
    spark, busy_folder, tmp_path
):
    ingest.land_raw_weather(spark, f"{busy_folder}/raw_weather.parquet", str(tmp_path))
    assert [file.endswith(".json.gz") for file in list_data_files(tmp_path)] == [True]
    uncompressed_dir = tmp_path / "cycle_date=2026-04-01/cycle_hour=06"
    uncompressed_dir.mkdir()
    (uncompressed_dir / "data.json").write_text('{"variable": "sst", "value": 290.0}\n')
    weather_df = lake.RAW_WEATHER.read(spark, str(tmp_path)).select(
        "variable", "value", "cycle_hour"
    )
    assert collect_sorted_rows(weather_df) == [
        ("sst", 290, "06"),
        ("temp_2m", 280, "00"),
    ]


def test_merge_shuffles_only_small_partitions_when_writing_seen_keys(
    spark, busy_folder, tmp_path, written
):
    raw_path = f"{busy_folder}/raw_readings.parquet"
    refined_path = f"{tmp_path}/refined"
    incremental.merge_new_readings(
        spark, raw_path, refined_path, f"{tmp_path}/state", datetime(2026, 4, 3)
    )
    assert (
        incremental.SEEN_KEYS.read(spark, f"{refined_path}/_keys").count()
        == SKEWED_ROW_COUNT + 2
    )
    assert count_operator_input_rows("RebalancePartitions", written, "batch") == 2


def test_grid_columns_are_added_after_forecast_deduplication_shuffle(
    spark, busy_folder
):
    refined_df = Workspace(spark, busy_folder).forecasts.weather
    _, pre_shuffle_plan = get_final_plan(refined_df).split("Exchange")
    assert "grid_l" not in pre_shuffle_plan
    assert collect_sorted_rows(refined_df.select("grid_lat", "grid_lon")) == [(40, -74)]


def test_fact_scans_readings_once_for_coordinates(spark, busy_folder, written):
    assert Workspace(spark, busy_folder).fact.count() == SKEWED_ROW_COUNT + 2
    plans = "".join(df._jdf.queryExecution().analyzed().toString() for df in written)
    assert plans.count("Relation [record_id") == 1
