"""End-to-end tests for the batch pipeline: outputs, retries, resuming, and reports on the resulting lake."""

from dataclasses import dataclass, field
from datetime import date
from functools import partial
from types import SimpleNamespace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from plumehouse import cli, queries
from plumehouse.jobs import curate, ingest, quality, refresh
from plumehouse.queries import sql
from plumehouse.sources.lake import LAYOUT, Lake
from tests.support import (
    assert_same_rows,
    assert_same_table,
    list_data_files,
    collect_sorted_rows,
    run_sql,
)

# On this date, the latest cycle in the grid messages is a reissue of one already in the raw weather table.
RUN_DATE = date(2026, 4, 1)
REISSUED_CYCLE_FILTER = "cycle_date = '2026-03-31' AND cycle_hour = '12'"


@dataclass
class ResumedRunScenario:
    """State of a run that was resumed after its dim_date stage exhausted all retries."""

    lake: Lake
    waits: list[float] = field(default_factory=list)
    notices_at_halt: list[tuple] = field(default_factory=list)
    files_at_halt: dict[str, int] = field(default_factory=dict)


def broken(*args, **kwargs):
    raise OSError("storage is down")


def make_refresh_runner(spark, folder: str, lake: Lake):
    inputs = f"{folder}/grid_messages.parquet", f"{folder}/raw_readings.parquet"
    return partial(
        refresh.scheduled_refresh, spark, *inputs, lake.root, RUN_DATE, run_id="morning"
    )


@pytest.fixture(scope="module")
def story(spark, folders, tmp_path_factory) -> ResumedRunScenario:
    scenario = ResumedRunScenario(Lake(str(tmp_path_factory.mktemp("lake"))))
    ingest.land_raw_weather(
        spark,
        f"{folders['awkward']}/raw_weather.parquet",
        scenario.lake.path("raw_weather"),
    )
    run_refresh = make_refresh_runner(spark, folders["awkward"], scenario.lake)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(curate, "build_dim_date", broken)
        patch.setattr(refresh, "time", SimpleNamespace(sleep=scenario.waits.append))
        run_refresh()
    scenario.notices_at_halt = collect_sorted_rows(
        refresh.read_notices(spark, scenario.lake.root).select("level", "stage")
    )
    scenario.files_at_halt = list_data_files(scenario.lake.root)
    run_refresh()
    return scenario


@pytest.fixture(scope="module")
def expected(folders, tmp_path_factory):
    """Return a SQL runner over the raw readings and raw weather, with the reissued cycle replacing the original."""
    folder = tmp_path_factory.mktemp("swapped")
    decoded_sql = f"({sql.statement('decode_all_cycles')})"
    inputs = {
        "raw_readings": "SELECT * FROM raw_readings",
        "raw_weather": f"SELECT * FROM raw_weather WHERE NOT ({REISSUED_CYCLE_FILTER}) "
        f"UNION ALL SELECT * EXCLUDE (message_id, point_index) FROM {decoded_sql} WHERE {REISSUED_CYCLE_FILTER}",
    }
    for name, statement in inputs.items():
        pq.write_table(
            run_sql(folders["awkward"], statement), folder / f"{name}.parquet"
        )
    return partial(run_sql, str(folder))


def test_failing_stage_retries_with_exponential_backoff_then_halts_run(story):
    assert story.waits == [60, 120, 240]
    assert story.notices_at_halt == [
        ("failure", "dim_date"),
        ("warning", "quality_report"),
    ]


def test_resumed_run_skips_completed_stages(spark, story):
    assert story.files_at_halt.items() < list_data_files(story.lake.root).items()
    assert ("success",) in collect_sorted_rows(
        refresh.read_notices(spark, story.lake.root).select("level")
    )


def test_stage_log_matches_stored_tables(spark, story, expected):
    expected_log = []
    for order, stage in enumerate(refresh.STAGES, 1):
        table = expected(
            f"SELECT * FROM raw_weather WHERE {REISSUED_CYCLE_FILTER}"
            if order == 1
            else sql.statement(stage)
        )
        if stage in LAYOUT:
            stored_df = story.lake.read(spark, stage)
            assert_same_table(stored_df, table.select(stored_df.columns))
        means = [
            pc.mean(table[name]).as_py()
            for name in ("value", "forecast_value")
            if name in table.column_names
        ]
        status = "warning" if stage == "quality_report" else "succeeded"
        expected_log.append(
            (stage, order, status, table.num_rows, means[0] if means else None)
        )
    assert_same_rows(
        refresh.read_stage_log(spark, story.lake.root, "morning").drop("raw_rows"),
        expected_log,
    )


@pytest.mark.parametrize(
    "name", ["region_breakdown", "current_station_map", "nearest_cells", "star_join"]
)
def test_reports_run_on_stored_layers(spark, story, expected, name):
    assert_same_table(
        queries.discover_queries()[name](spark, story.lake.root),
        expected(sql.statement(name)),
    )


def test_cli_runs_sql_on_stored_layers(spark, story, capsys):
    cli.main(
        [
            "sql",
            story.lake.root,
            "SELECT name FROM dim_pollutant WHERE safe_threshold = 100",
        ],
        spark,
    )
    assert "Ozone" in capsys.readouterr().out


def test_failing_quality_stage_only_warns(spark, folders, tmp_path, monkeypatch):
    monkeypatch.setattr(
        refresh, "STAGE_GROUPS", [["quality_report"], ["dim_pollutant"]]
    )
    monkeypatch.setattr(quality, "check_quality", broken)
    make_refresh_runner(spark, folders["awkward"], Lake(str(tmp_path)))()
    stage_log = refresh.read_stage_log(spark, str(tmp_path), "morning").select(
        "stage", "status"
    )
    assert collect_sorted_rows(stage_log) == [
        ("dim_pollutant", "succeeded"),
        ("quality_report", "warning"),
    ]


def test_incremental_runs_refine_only_newly_landed_rows_and_match_full_refresh(
    spark, folders, expected, tmp_path
):
    folder = folders["awkward"]
    lake = Lake(str(tmp_path))
    ingest.land_raw_weather(
        spark, f"{folder}/raw_weather.parquet", lake.path("raw_weather")
    )

    def refresh_and_count_raw_rows(run_date: date) -> list[int]:
        inputs = f"{folder}/grid_messages.parquet", f"{folder}/raw_readings.parquet"
        run = refresh.incremental_refresh(
            spark, *inputs, lake.root, run_date, retries=0
        )
        raw_counts = dict(
            refresh.read_stage_log(spark, lake.root, run["run_id"])
            .select("stage", "raw_rows")
            .collect()
        )
        return [raw_counts["refine_weather"], raw_counts["refine_readings"]]

    def count_rows(from_clause: str) -> int:
        return expected(f"SELECT * FROM {from_clause}").num_rows

    first_run_filter = "arrived_at < '2026-04-01'"
    assert refresh_and_count_raw_rows(RUN_DATE) == [
        count_rows("raw_weather"),
        count_rows(f"raw_readings WHERE {first_run_filter}"),
    ]
    files_before = list_data_files(tmp_path / "refined")

    # A day later the reissued cycle is still the latest, so it is ingested again.
    second_run_filter = "arrived_at < '2026-04-02'"
    assert refresh_and_count_raw_rows(date(2026, 4, 2)) == [
        count_rows(f"raw_weather WHERE {REISSUED_CYCLE_FILTER}"),
        count_rows(
            f"raw_readings WHERE {second_run_filter} AND NOT {first_run_filter}"
        ),
    ]
    overwritten_partitions = {
        file.rpartition("/")[0]
        for file, _ in files_before.items()
        - list_data_files(tmp_path / "refined").items()
    }
    assert overwritten_partitions == {"weather/cycle_date=2026-03-31/cycle_hour=12"}
    for name in (
        "refine_weather",
        "refine_readings",
        "curated_fact",
        "dim_station",
        "dim_date",
    ):
        reference_sql = f"WITH raw_readings AS (FROM main.raw_readings WHERE {second_run_filter}) FROM ({sql.statement(name)})"
        assert_same_table(lake.read(spark, name), expected(reference_sql))
