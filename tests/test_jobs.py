"""Tests for batch job outputs, reports, idempotency and failure recovery."""

import json
from datetime import date, datetime
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plumehouse.jobs import (
    catalog,
    curate,
    history,
    incremental,
    ingest,
    quality,
    refine,
)
from plumehouse.plans.fact import InterpolationConfig, curated_fact
from plumehouse.plans.weather import Forecasts, refine_weather
from plumehouse.queries import refined as refined_queries
from plumehouse.queries import sql, star_schema
from plumehouse.queries.landing import Landing
from plumehouse.schemas import RAW_WEATHER, READING, REFINED_READINGS, REFINED_WEATHER
from plumehouse.sources import lake
from plumehouse.sources.catalog import register_table, get_table_properties
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.table import Table
from tests.awkward_data import write_table
from tests.support import (
    assert_same_table,
    list_data_files,
    create_df,
    collect_sorted_rows,
    run_sql,
)

NOON = datetime(2026, 4, 1, 12)


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def landing(spark, folders) -> Landing:
    return Landing(spark, folders["awkward"])


def inject_write_failure(
    patch: pytest.MonkeyPatch, method_name: str, table: Table
) -> None:
    """Patch a ``Table`` write method to raise ``SimulatedCrash`` for the given table only."""
    original_write = getattr(Table, method_name)

    def failing_write(self, *args):
        if self is table:
            raise SimulatedCrash
        return original_write(self, *args)

    patch.setattr(Table, method_name, failing_write)


def reading(
    record_id: int,
    event_time: datetime | None = NOON,
    lat: float = 40.07,
    lon: float = -73.89,
) -> tuple:
    return (
        record_id,
        "loc_1_",
        "loc_1",
        "pm25",
        9.0,
        "ug/m3",
        event_time,
        lat,
        lon,
        "",
        "",
        "feed",
    )


def create_temperature_df(spark, cell_values: dict[tuple, float | None]):
    return create_df(
        spark,
        [
            ("temp_2m", cell_values[cell], NOON, *cell, NOON.date(), 12)
            for cell in cell_values
        ],
        REFINED_WEATHER,
    )


def get_parent_folders(files: dict[str, int]) -> set[str]:
    return {str(Path(file).parent) for file in files}


def test_published_records_are_json_lines_grouped_by_location_in_fetch_order(
    spark, landing, tmp_path
):
    report = ingest.publish_api_pages(spark, landing.path("api_pages"), str(tmp_path))
    page_counts = dict(
        pages_read=10, pages_failed=20, pages_unknown_parameter=10, pages_unreadable=10
    )
    assert report == {**page_counts, "fetched": 60, "published": 44}

    records = [
        row
        for file in sorted(list_data_files(tmp_path))
        for row in pq.read_table(tmp_path / file).to_pylist()
    ]
    sort_keys = [
        (row["key"], row["fetched_at"], row["page_id"], row["result_index"])
        for row in records
    ]
    assert sort_keys == sorted(sort_keys) and [
        key for key, _ in groupby(row[0] for row in sort_keys)
    ] == ["loc_4", "loc_unknown"]
    for row in records:
        payload = json.loads(row["value"])
        assert (
            row["value"].endswith("}\n")
            and list(payload) == READING.names
            and payload["location"] == row["key"]
        )


def test_decode_latest_cycle_overwrites_only_its_partition(spark, landing, tmp_path):
    messages_path = landing.path("grid_messages")
    backfill_report = ingest.decode_all_cycles(spark, messages_path, str(tmp_path))
    files_before = list_data_files(tmp_path)
    report = ingest.decode_latest_cycle(
        spark, messages_path, str(tmp_path), date(2026, 4, 5)
    )
    assert (report["cycle_date"], report["cycle_hour"], report["skipped"]) == (
        "2026-04-02",
        "18",
        6,
    )
    assert report["decoded"] + report["malformed"] == 16
    assert get_parent_folders(files_before.keys() - list_data_files(tmp_path)) == {
        "cycle_date=2026-04-02/cycle_hour=18"
    }
    assert (
        ingest.DECODED_WEATHER.read(spark, str(tmp_path)).count()
        == backfill_report["points"]
    )


def test_decode_logs_and_skips_write_without_recent_cycle(
    spark, landing, tmp_path, caplog
):
    report = ingest.decode_latest_cycle(
        spark, landing.path("grid_messages"), str(tmp_path), date(2026, 4, 10)
    )
    assert (
        report["cycle_date"] is None
        and "no forecast cycle" in caplog.text
        and not list_data_files(tmp_path)
    )


def test_refine_weather_tolerates_extra_and_missing_columns(spark, tmp_path):
    partition_dir = tmp_path / "raw/cycle_date=2026-04-01/cycle_hour=06"
    partition_dir.mkdir(parents=True)
    (partition_dir / "data.jsonl").write_text(
        '{"variable": "sst", "latitude": 1, "longitude": 359.7499, "surplus": [1]}\n'
    )
    refine.refine_weather(spark, str(tmp_path / "raw"), str(tmp_path / "refined"))
    refined_df = lake.REFINED_WEATHER.read(spark, str(tmp_path / "refined"))
    assert collect_sorted_rows(refined_df) == [
        ("sst", None, None, 1, -0.25, date(2026, 4, 1), 6)
    ]


def test_later_lead_times_are_kept_only_with_all_leads(spark):
    forecasts = [(3.0, "12"), (2.0, "18"), (1.0, "18")]
    rows = [
        ("sst", value, 1.0, 2.0, f"2026-04-01T{hour}:00:00Z", "2026-04-01", "12")
        for value, hour in forecasts
    ]
    raw_df = create_df(spark, rows, RAW_WEATHER)
    assert collect_sorted_rows(refine_weather(raw_df).select("value")) == [(3,)]
    assert collect_sorted_rows(
        refine_weather(raw_df, all_leads=True).select("value")
    ) == [(1,), (3,)]


def test_history_is_partitioned_by_month_and_row_counts_reconcile(
    spark, landing, tmp_path
):
    source_path = landing.path("history_rows")
    report = history.refine_history(
        spark, source_path, str(tmp_path / "history"), str(tmp_path / "quarantine")
    )
    assert (
        report["rows_written"] + report["rows_rejected"]
        == pq.read_metadata(source_path).num_rows
    )
    files = list_data_files(tmp_path / "history")
    assert "year=2020/month=2" in get_parent_folders(files) and all(
        file.endswith(".snappy.parquet") for file in files
    )


@pytest.mark.parametrize(
    "fourth, method, expected",
    [
        (40.0, InterpolationConfig(), 19.354398867),
        (None, InterpolationConfig(), 16.580311543),
        (None, InterpolationConfig(missing_as_zero=True), 14.616355782),
        (40.0, InterpolationConfig("sst"), None),
    ],
)
def test_null_valued_cell_still_counts_as_nearest_neighbour(
    spark, fourth, method, expected
):
    cell_values = {
        (40.0, -74.0): 10.0,
        (40.0, -73.75): 20.0,
        (40.25, -74.0): 30.0,
        (40.25, -73.75): fourth,
    }
    cell_values[41.0, -74.0] = 99.0
    fact_df = curated_fact(
        create_df(spark, [reading(1)], REFINED_READINGS),
        Forecasts(create_temperature_df(spark, cell_values)),
        method,
    )
    assert collect_sorted_rows(fact_df.select("forecast_value", "distance_km")) == [
        pytest.approx((expected, 12.177387))
    ]


def test_cells_across_antimeridian_match_only_with_wrapping(spark, tmp_path):
    readings_path, weather_path, fact_path = (
        str(tmp_path / name) for name in ("readings", "weather", "fact")
    )
    lake.REFINED_READINGS.overwrite(
        create_df(spark, [reading(1, lat=10.0, lon=179.9)], REFINED_READINGS),
        readings_path,
    )
    lake.REFINED_WEATHER.overwrite(
        create_temperature_df(spark, {(10.0, -179.75): 300.0}), weather_path
    )
    assert (
        curate.build_fact(
            spark,
            readings_path,
            weather_path,
            fact_path,
            InterpolationConfig(wrap=True),
        )["rows_written"]
        == 1
    )
    assert curate.build_fact(spark, readings_path, weather_path, fact_path) == {
        "rows_written": 0,
        "readings_without_cell": 1,
    }
    assert not list_data_files(fact_path)


def test_unknown_forecast_variable_raises():
    with pytest.raises(ValueError, match="choose one of"):
        InterpolationConfig("2t")


def test_late_readings_only_add_files_to_their_own_partitions(spark, tmp_path):
    readings_path, weather_path, fact_path = (
        str(tmp_path / name) for name in ("readings", "weather", "fact")
    )
    lake.REFINED_WEATHER.overwrite(
        create_temperature_df(spark, {(40.0, -74.0): 280.0}), weather_path
    )
    existing_rows = [reading(1), reading(2, None)]
    lake.REFINED_READINGS.overwrite(
        create_df(spark, existing_rows, REFINED_READINGS), readings_path
    )
    curate.build_fact(spark, readings_path, weather_path, fact_path)
    files_before = list_data_files(fact_path)

    updated_df = create_df(
        spark, [*existing_rows, reading(3, datetime(2023, 2, 24))], REFINED_READINGS
    )
    lake.REFINED_READINGS.overwrite(updated_df, readings_path)
    assert (
        curate.extend_fact(spark, readings_path, weather_path, fact_path)[
            "rows_written"
        ]
        == 1
    )
    files_after = list_data_files(fact_path)
    assert files_before.items() < files_after.items()
    assert get_parent_folders(files_after.keys() - files_before) == {
        "event_date=2023-02-24/region=north_america"
    }


def test_quality_check_reports_unreadable_table_and_continues(spark, tmp_path, caplog):
    readings_path, weather_path, issues_path = (
        str(tmp_path / name) for name in ("readings", "weather", "issues")
    )
    lake.REFINED_READINGS.overwrite(
        create_df(spark, [reading(1), reading(2, None)], REFINED_READINGS),
        readings_path,
    )
    assert quality.check_quality(spark, readings_path, weather_path, issues_path) == {
        "issues": 2
    }
    expected = [
        ("readings", "null_timestamp", 1, 2),
        ("weather", "unreadable_table", None, None),
    ]
    assert (
        collect_sorted_rows(quality.ISSUES.read(spark, issues_path)) == expected
        and "2 quality issues" in caplog.text
    )


def test_interrupted_and_repeated_merges_match_full_refresh(
    spark, landing, tmp_path, monkeypatch
):
    refined_path = str(tmp_path / "refined")
    state_path = str(tmp_path / "state")

    def merge(now: datetime) -> dict:
        return incremental.merge_new_readings(
            spark, landing.path("raw_readings"), refined_path, state_path, now
        )

    merge(datetime(2026, 4, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "overwrite", incremental.RUN_LOG)
        merge(datetime(2026, 4, 1, 20))
    catch_up_report = merge(datetime(2026, 5, 1))
    rerun_report = merge(datetime(2026, 5, 1))
    assert (
        lake.REFINED_READINGS.read(spark, catch_up_report["new_readings"]).count()
        == catch_up_report["rows_written"]
        > 0
    )
    assert (rerun_report["runs"], rerun_report["rows_written"]) == (0, 0)

    expected_run_log = run_sql(
        landing.folder, sql.statement("refine_readings_incremental")
    )
    assert_same_table(incremental.read_run_log(spark, state_path), expected_run_log)
    assert_same_table(lake.REFINED_READINGS.read(spark, refined_path), landing.readings)
    register_table(spark, "merged_readings", lake.REFINED_READINGS, refined_path)
    assert_same_table(
        spark.table("merged_readings").select(REFINED_READINGS.names), landing.readings
    )


@pytest.mark.parametrize("progress_lost", [False, True])
def test_incremental_merge_resumes_after_full_refresh(
    spark, landing, tmp_path, progress_lost
):
    initial_raw_path = str(tmp_path / "early")
    refined_path = str(tmp_path / "refined")
    landing.table("raw_readings").filter(
        "arrived_at < '2026-04-01 03:30'"
    ).write.parquet(initial_raw_path)
    refine.refine_readings(spark, initial_raw_path, refined_path)
    if progress_lost:
        HadoopPath(spark, f"{refined_path}/_progress").write_text("")
    files_before = list_data_files(refined_path)
    incremental.merge_new_readings(
        spark,
        landing.path("raw_readings"),
        refined_path,
        str(tmp_path / "state"),
        datetime.max,
    )
    assert files_before.items() < list_data_files(refined_path).items()
    assert_same_table(spark.read.parquet(refined_path), landing.readings)


def test_catch_up_rebuilds_when_raw_rows_are_added_or_changed_behind_watermark(
    spark, landing, tmp_path
):
    raw_path = str(tmp_path / "raw")
    refined_path = str(tmp_path / "refined")
    raw_df = landing.table("raw_readings")
    for snapshot_df in (
        raw_df.filter("record_id % 2 = 0"),
        raw_df.withColumn("value", raw_df["value"] + 1),
        raw_df,
    ):
        snapshot_df.write.mode("overwrite").parquet(raw_path)
        report = incremental.catch_up_readings(spark, raw_path, refined_path)
    assert report["raw_rows"] == raw_df.count()
    assert incremental.catch_up_readings(spark, raw_path, refined_path) == {
        "raw_rows": 0,
        "rows_written": 0,
    }
    assert_same_table(lake.REFINED_READINGS.read(spark, refined_path), landing.readings)


def test_incremental_jobs_tolerate_out_of_range_timestamps(spark, tmp_path):
    event_times = [
        "2026-03-30T00:00:00Z",
        "-9999",
        "99999",
        "0001-01-01T00:00:00+02:00",
        "9999-12-31T23:00:00-05:00",
    ]
    arrival_times = [datetime(2026, 3, 30)] + [datetime(2026, 4, 3)] * 9
    rows = [
        (
            record_id,
            arrived_at,
            "loc_1",
            "pm25",
            9.0 + record_id,
            "ug/m3",
            event_time,
            40.07,
            -73.89,
            "",
            "",
            "feed",
        )
        for record_id, (arrived_at, event_time) in enumerate(
            zip(arrival_times, event_times * 2)
        )
    ]
    write_table(tmp_path, "raw_readings", rows)
    write_table(
        tmp_path,
        "raw_weather",
        [("temp_2m", 280.0, 40.0, 286.0, "2026-03-30T00:00:00Z", "2026-03-30", "00")],
    )

    run_log_df = refined_queries.refine_readings_incremental(spark, str(tmp_path))
    assert [row[1:] for row in collect_sorted_rows(run_log_df)] == [
        (1, 0, 0, 1, 1),
        (9, 5, 0, 4, 5),
    ]
    current_df = refined_queries.upsert_corrected_readings(spark, str(tmp_path))
    assert collect_sorted_rows(current_df.select("value")) == [(14,), (17,), (18,)]
    rows_added_df = star_schema.fact_late_refresh(spark, str(tmp_path)).select(
        "event_date", "rows_added"
    )
    assert collect_sorted_rows(rows_added_df) == [
        ("+10000-01-01", 1),
        ("0000-12-31", 1),
        ("2026-03-30", 0),
        (None, 2),
    ]


@pytest.mark.parametrize("partition_by", [(), ("odd",)])
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, partition_by):
    def create_range_df(start: int, end: int, step: int = 1):
        return spark.range(start, end, step, numPartitions=4).selectExpr(
            "id", "id % 2 AS odd"
        )

    table = Table(create_range_df(0, 1).schema, partition_by)
    path = str(tmp_path / "table")
    table.overwrite(create_range_df(0, 4), path)
    with pytest.raises(Exception, match="storage is down"):
        table.overwrite(
            create_range_df(0, 9).selectExpr(
                "if(id < 8, id, raise_error('storage is down')) AS id", "odd"
            ),
            path,
        )
    assert_same_table(table.read(spark, path), create_range_df(0, 4))
    assert table.overwrite(create_range_df(11, 17, 2), path) == 3
    assert_same_table(table.read(spark, path), create_range_df(11, 17, 2))


def test_table_stays_readable_when_copy_from_staging_is_interrupted(
    spark, tmp_path, monkeypatch
):
    table = Table(spark.range(1).schema)
    path = str(tmp_path / "table")
    original_write = Table.overwrite_in_place

    def fail_after_partial_write(self, df, target_path):
        rows_written = original_write(
            self, df.limit(1) if target_path == path else df, target_path
        )
        if target_path == path:
            raise SimulatedCrash
        return rows_written

    table.overwrite(spark.range(2), path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "overwrite_in_place", fail_after_partial_write)
        table.overwrite(spark.range(5), path)
    assert table.read(spark, path).count() == 5
    assert (
        table.overwrite(spark.range(7), path) == spark.read.parquet(path).count() == 7
    )


def test_failed_upsert_preserves_table_and_is_retryable(
    spark, landing, tmp_path, monkeypatch
):
    raw_path = landing.path("raw_readings")
    current_path = str(tmp_path / "current")
    cutoff = datetime(2026, 4, 1)
    incremental.upsert_readings(spark, raw_path, current_path, until=cutoff)
    files_before = list_data_files(current_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(
            patch, "overwrite_partitions", incremental.CURRENT_READINGS
        )
        incremental.upsert_readings(spark, raw_path, current_path, since=cutoff)
    assert list_data_files(current_path) == files_before

    incremental.upsert_readings(spark, raw_path, current_path, since=cutoff)
    expected = run_sql(landing.folder, sql.statement("upsert_corrected_readings")).drop(
        ["previous_value", "action"]
    )
    assert_same_table(
        incremental.CURRENT_READINGS.read(spark, current_path).select(
            expected.column_names
        ),
        expected,
    )


def test_register_tables_repairs_definition_without_modifying_data_files(
    spark, tmp_path
):
    data_lake = lake.Lake(str(tmp_path))
    data_lake.overwrite(
        "refine_weather", create_temperature_df(spark, {(40.0, -74.0): 280.0})
    )
    files_before = list_data_files(tmp_path)
    spark.sql("CREATE NAMESPACE repaired")
    spark.sql(
        f"CREATE TABLE repaired.refine_weather (variable int) USING parquet LOCATION '{data_lake.path('refine_weather')}' "
        "TBLPROPERTIES ('TABLE_TYPE' = 'ICEBERG', 'steward' = 'weather team')"
    )
    for _ in range(2):
        assert catalog.register_tables(spark, data_lake.root, "repaired")[
            "declared"
        ] == ["refine_weather"]
    assert_same_table(
        spark.table("repaired.refine_weather"), data_lake.read(spark, "refine_weather")
    )
    expected_properties = {
        "classification": "parquet",
        "format": "parquet",
        "steward": "weather team",
    }
    assert (
        get_table_properties(spark, "repaired.refine_weather") == expected_properties
        and list_data_files(tmp_path) == files_before
    )


def test_register_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "managed", lake.DIM_DATE, str(tmp_path))
    assert spark.table("managed").count() == 1
