"""Tests for the command-line interface."""

import json

import pytest

from plumehouse import cli
from plumehouse.queries import sql
from plumehouse.streaming.alerts import read_wind_alerts
from plumehouse.streaming.consumer import Consumer
from tests.support import assert_same_table, run_sql


@pytest.mark.parametrize(
    "command",
    ["job", "stream", "query", "sql", "job build_fact", "stream metric_alarms"],
)
def test_help_does_not_require_spark_session(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command.split(), "--help"])
    assert capsys.readouterr().out.startswith(f"usage: plumehouse {command}")


def test_job_accepts_parameters_as_options_and_prints_report(
    spark, folders, tmp_path, capsys
):
    options = f"--grid-messages {folders['awkward']}/grid_messages.parquet --raw-weather {tmp_path}"
    cli.main(f"job decode_latest_cycle {options} --run-date 2026-04-06".split(), spark)
    report = json.loads(capsys.readouterr().out)
    assert (report["cycle_date"], report["cycle_hour"]) == ("2026-04-05", "06")


def test_job_config_fields_are_exposed_as_options(spark):
    with pytest.raises(ValueError, match="unknown forecast variable 'fog'"):
        cli.main(
            "job build_fact --refined-readings a --refined-weather b --fact c --variable fog".split(),
            spark,
        )


def test_stream_consumer_reads_query_output(spark, folders, tmp_path):
    landing_folder = folders["awkward"]
    weather_path = tmp_path / "weather"
    cli.main(
        f"query refine_weather {landing_folder} --output {weather_path}".split(), spark
    )
    arguments = f"{landing_folder}/stream_records.parquet {tmp_path}/out --refine-weather {weather_path} --spread"
    cli.main(f"stream wind_alerts {arguments}".split(), spark)
    alerts_df = read_wind_alerts(spark, Consumer(f"{tmp_path}/out"))
    assert_same_table(
        alerts_df, run_sql(landing_folder, sql.statement("alert_wind_stream"))
    )
