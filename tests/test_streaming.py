"""Test that each streaming consumer matches its reference SQL regardless of batch boundaries or crashes."""

import base64
import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pytest

from plumehouse.jobs import ingest
from plumehouse.plans import stream_records
from plumehouse.plans.dimensions import dim_pollutant
from plumehouse.plans.weather import WIND, Forecasts
from plumehouse.queries import sql
from plumehouse.queries.landing import Landing
from plumehouse.session import temporary_settings
from plumehouse.sources.lake import RAW_READINGS, REFINED_WEATHER
from plumehouse.streaming import alerts, archive, incidents, monitoring, unique
from plumehouse.streaming.consumer import Consumer, await_all
from plumehouse.streaming.fanout import Fanout
from plumehouse.streaming.source import from_kafka, read_metric_points, read_records
from tests import awkward_data
from tests.support import (
    assert_same_table,
    list_data_files,
    create_df,
    collect_sorted_rows,
    run_sql,
)

CONSUMERS = {
    "alert_state_stream": (incidents.start_alert_state, incidents.read_transitions),
    "hazard_episodes_stream": (
        incidents.start_hazard_episodes,
        incidents.read_hazard_episodes,
    ),
    "alert_wind_stream": (alerts.start_wind_alerts, alerts.read_wind_alerts),
    "dedupe_stream": (unique.start_deduplication, unique.read_unique),
    "hourly_means_stream": (unique.start_hourly_means, unique.read_hourly_means),
    "particle_ratio_stream": (
        unique.start_particle_ratios,
        unique.read_particle_ratios,
    ),
    "ingest_lag_stream": (monitoring.start_lag_watch, monitoring.read_lag_windows),
    "metric_alarms_stream": (monitoring.start_metric_alarms, monitoring.read_alarms),
    "archive_stream": (archive.start_archive, archive.read_archive),
    "decode_stream_records": (archive.start_decoding, archive.read_decoded),
    "hazard_alerts_stream": (alerts.start_hazard_alerts, alerts.read_hazard_alerts),
    "guideline_alerts_stream": (
        alerts.start_guideline_alerts,
        alerts.read_guideline_alerts,
    ),
}
MIDNIGHT = datetime(2026, 4, 4)


def write_stream_file(
    folder: Path, rows: list[tuple], table: str = "stream_records", days_old: int = 0
) -> None:
    """Atomically add a file to a stream's source folder. It sorts last by modification time unless backdated."""
    file_index = len(list(folder.glob("*.parquet")))
    temp_path = awkward_data.write_table(
        folder, f"_{file_index}", rows, awkward_data.SCHEMAS[table]
    )
    os.utime(
        temp_path, ((MIDNIGHT - timedelta(days_old)).timestamp() + file_index,) * 2
    )
    os.rename(temp_path, folder / f"{file_index}.parquet")


def split_into_thirds(table: str) -> list[list[tuple]]:
    rows = getattr(awkward_data, table)(Random(table))
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def simulate_crash_before_last_commit(consumer: Consumer) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch write, so the batch is replayed."""
    commits_dir = Path(consumer.path("checkpoint/commits"))
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        file.unlink()


def record(
    seq_num: int,
    arrival_hour: float,
    value: float,
    age_hours: float = 0,
    location: str = "loc_1",
) -> tuple:
    arrived_at = MIDNIGHT + timedelta(hours=arrival_hour)
    event_time = (arrived_at - timedelta(hours=age_hours)).isoformat()
    reading = dict(
        location=location,
        parameter="pm25",
        value=value,
        timestamp=event_time,
        latitude=40,
        longitude=-74,
    )
    return (
        seq_num,
        location,
        arrived_at,
        base64.b64encode(json.dumps(reading).encode()).decode(),
    )


@pytest.mark.parametrize("name", CONSUMERS)
def test_matches_sql_after_crash_and_backdated_file(
    request, computed_ahead, spark, folders, tmp_path_factory, name
):
    def run_with_restart(name):
        (start, read), folder = CONSUMERS[name], tmp_path_factory.mktemp(name)
        uses_metrics = name == "metric_alarms_stream"
        table, source = (
            ("metric_points", read_metric_points)
            if uses_metrics
            else ("stream_records", read_records)
        )
        extra_args = {
            "guideline_alerts_stream": lambda: [dim_pollutant(spark)],
            "alert_wind_stream": lambda: [
                lambda: Landing(spark, folders["awkward"]).forecasts
            ],
        }.get(name, list)()
        consumer, (first, second, third) = Consumer(
            str(folder / "out")
        ), split_into_thirds(table)

        write_stream_file(folder / "in", first, table)
        write_stream_file(folder / "in", second, table)
        await_all(
            start(
                source(spark, str(folder / "in"), files_per_batch=1),
                consumer,
                *extra_args,
            )
        )
        simulate_crash_before_last_commit(consumer)
        write_stream_file(folder / "in", third, table, days_old=30)
        await_all(
            start(
                source(spark, str(folder / "in"), files_per_batch=1),
                consumer,
                *extra_args,
            )
        )
        return read(spark, consumer).toArrow()

    expected = run_sql(folders["awkward"], sql.statement(name))
    assert_same_table(
        computed_ahead(request, run_with_restart).select(expected.column_names),
        expected,
    )


@pytest.mark.parametrize(
    "name", ["ingest_lag_stream", "archive_stream", "hazard_alerts_stream"]
)
def test_matches_sql_with_out_of_order_files(
    request, computed_ahead, spark, folders, tmp_path_factory, name
):
    def run_reversed_with_duplicates(name):
        (start, read), folder = CONSUMERS[name], tmp_path_factory.mktemp(name)
        consumer, (first, second, third) = Consumer(
            str(folder / "out")
        ), split_into_thirds("stream_records")
        for rows in (third, second + first[::2], first + third):
            write_stream_file(folder / "in", rows)
        await_all(
            start(read_records(spark, str(folder / "in"), files_per_batch=1), consumer)
        )
        # Only Spark's state store could evict a record after an idle period, so check that it is unused.
        assert not (folder / "out/checkpoint/state").exists()
        return read(spark, consumer).toArrow()

    expected = run_sql(folders["awkward"], sql.statement(name))
    assert_same_table(
        computed_ahead(request, run_reversed_with_duplicates).select(
            expected.column_names
        ),
        expected,
    )


def test_small_batch_is_archived_as_one_file_per_partition(spark, tmp_path):
    write_stream_file(tmp_path / "in", sum(split_into_thirds("stream_records"), []))
    consumer = Consumer(str(tmp_path / "out"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        await_all(
            archive.start_archive(
                read_records(spark, str(tmp_path / "in"), spread=True), consumer
            )
        )
    partition_dirs = [
        Path(file).parent for file in list_data_files(consumer.path("records"))
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 2


def test_wind_alerts_use_forecast_cycle_added_after_query_start(spark, tmp_path):
    def write_forecast_cycle(hour: int, speed: float) -> None:
        start = MIDNIGHT + timedelta(hours=hour)
        rows = [
            (name, value, start, 40.0, -74.0, start.date(), 0)
            for name, value in zip(WIND, (speed, 0.0))
        ]
        REFINED_WEATHER.overwrite_partitions(
            create_df(spark, rows, REFINED_WEATHER.schema), str(tmp_path / "weather")
        )

    def read_weather() -> Forecasts:
        return Forecasts(REFINED_WEATHER.read(spark, str(tmp_path / "weather")))

    write_forecast_cycle(0, 3.0)
    write_stream_file(tmp_path / "in", [record(1, 24, 200)])
    consumer = Consumer(str(tmp_path / "out"), every="100 milliseconds")
    query = alerts.start_wind_alerts(
        read_records(spark, str(tmp_path / "in")), consumer, read_weather
    )
    try:
        query.processAllAvailable()
        write_forecast_cycle(72, 8.0)
        write_stream_file(tmp_path / "in", [record(2, 25, 200), record(3, 73, 200)])
        query.processAllAvailable()
    finally:
        query.stop()
    speeds_df = alerts.read_wind_alerts(spark, consumer).select(
        "sequence_number", "wind_speed"
    )
    assert collect_sorted_rows(speeds_df) == [(1, 3), (2, None), (3, 8)]


def test_alert_state_sorts_only_series_in_current_batch(spark, tmp_path):
    write_stream_file(
        tmp_path / "in",
        [record(seq_num, 0, 200, location=f"loc_{seq_num}") for seq_num in range(50)],
    )
    write_stream_file(tmp_path / "in", [record(99, 1, 20)])
    consumer = Consumer(str(tmp_path / "out"))
    await_all(
        incidents.start_alert_state(
            read_records(spark, str(tmp_path / "in"), files_per_batch=1), consumer
        )
    )
    assert spark.read.parquet(consumer.path("work/steps")).count() == 2
    assert incidents.read_active_alerts(spark, consumer).count() == 49


def test_stopped_consumer_does_not_block_others_and_catches_up(
    spark, folders, tmp_path
):
    fanout, (first, *remaining) = Fanout.like(
        Consumer(str(tmp_path / "out"))
    ), split_into_thirds("stream_records")
    write_stream_file(tmp_path / "in", first)
    records_df = read_records(spark, str(tmp_path / "in"))
    await_all(archive.start_archive(records_df, fanout.archive))
    assert archive.read_archive(spark, fanout.archive).count() == len(set(first))
    assert alerts.read_hazard_alerts(spark, fanout.alerts).isEmpty()

    write_stream_file(tmp_path / "in", sum(remaining, []))
    await_all(*fanout.start(records_df))
    assert_same_table(
        fanout.reconcile(spark),
        run_sql(folders["awkward"], sql.statement("stream_fanout")),
    )


def test_running_consumer_alerts_on_new_records(spark, tmp_path):
    write_stream_file(tmp_path / "in", [record(1, 0, 150)])
    consumer = Consumer(str(tmp_path / "out"), every="100 milliseconds")
    query = alerts.start_hazard_alerts(
        read_records(spark, str(tmp_path / "in")), consumer
    )
    try:
        query.processAllAvailable()
        write_stream_file(tmp_path / "in", [record(2, 1, 150.5)])
        query.processAllAvailable()
    finally:
        query.stop()
    alerts_df = alerts.read_hazard_alerts(spark, consumer).select("subject", "message")
    assert collect_sorted_rows(alerts_df) == [
        (
            "Hazardous AQI Alert: loc_1",
            "Hazardous pm25 reading of 150.5 detected in loc_1",
        )
    ]


def test_quarantines_malformed_records_and_skips_arrivals_before_start_time(
    spark, tmp_path
):
    # The malformed payload is synthetic.
    malformed = (3, "default", MIDNIGHT + timedelta(hours=2), "%%%")
    write_stream_file(
        tmp_path / "in", [record(1, 0, 10), record(2, 1, 20), malformed, malformed]
    )
    consumer = Consumer(str(tmp_path / "out"))
    records_df = read_records(
        spark, str(tmp_path / "in"), starting_at=MIDNIGHT + timedelta(hours=1)
    )
    await_all(archive.start_decoding(records_df, consumer))
    assert collect_sorted_rows(
        archive.read_decoded(spark, consumer).select("sequence_number", "value")
    ) == [(2, 20)]
    assert collect_sorted_rows(archive.read_quarantined(spark, consumer)) == [malformed]


def test_ingests_archive_into_raw_readings_since_given_date(spark, tmp_path):
    recent = record(2, 24.0000001, 20)
    write_stream_file(tmp_path / "in", [record(1, 23, 10), recent])
    consumer = Consumer(str(tmp_path / "out"))
    raw_path = str(tmp_path / "raw")
    await_all(
        archive.start_archive(read_records(spark, str(tmp_path / "in")), consumer)
    )
    files = list_data_files(consumer.path("records"))
    assert all(
        file.startswith("destination=archive/year=2026/month=04/")
        and file.endswith(".gz")
        for file in files
    )

    for _ in range(2):
        ingest.land_archived_readings(
            spark, consumer.folder, raw_path, since=date(2026, 4, 5)
        )
    assert collect_sorted_rows(
        RAW_READINGS.read(spark, raw_path).select("record_id", "arrived_at", "value")
    ) == [(2, recent[2], 20)]


def test_late_and_future_readings_are_rejected_once(spark, tmp_path):
    late = record(1, 5, 10, age_hours=2.01)
    future = record(2, 5, 20, age_hours=-1)
    write_stream_file(tmp_path / "in", [late, late, future])
    write_stream_file(tmp_path / "in", [late, record(3, 8, 30, age_hours=2)])
    consumer = Consumer(str(tmp_path / "out"))
    await_all(
        unique.start_deduplication(
            read_records(spark, str(tmp_path / "in"), files_per_batch=1), consumer
        )
    )
    rejected_df = unique.read_rejected(spark, consumer).select(
        "sequence_number", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [(1, "late"), (2, "future")]
    assert collect_sorted_rows(
        unique.read_unique(spark, consumer).select("sequence_number")
    ) == [(3,)]


def test_active_alert_preserves_raised_timestamp(spark, tmp_path):
    write_stream_file(
        tmp_path / "in", [record(1, 0, 151), record(2, 1, 150), record(3, 2, 200)]
    )
    write_stream_file(
        tmp_path / "in", [record(4, 3, 5, age_hours=1.5), record(5, 4, 300)]
    )
    consumer = Consumer(str(tmp_path / "out"))
    await_all(
        incidents.start_alert_state(
            read_records(spark, str(tmp_path / "in"), files_per_batch=1), consumer
        )
    )
    last_reading_at = MIDNIGHT + timedelta(hours=4)
    raised_at = MIDNIGHT + timedelta(hours=2)
    assert collect_sorted_rows(incidents.read_active_alerts(spark, consumer)) == [
        ("loc_1", "pm25", last_reading_at, 300, raised_at)
    ]


def test_old_episodes_are_evicted_from_state_but_retained_in_table(spark, tmp_path):
    for seq_num, hour in enumerate([0, 100, 102]):
        write_stream_file(tmp_path / "in", [record(seq_num, hour, 200)])
    consumer = Consumer(str(tmp_path / "out"))
    await_all(
        incidents.start_hazard_episodes(
            read_records(spark, str(tmp_path / "in"), files_per_batch=1), consumer
        )
    )
    assert collect_sorted_rows(
        incidents.read_hazard_episodes(spark, consumer).select("readings")
    ) == [(1,), (2,)]
    assert (
        incidents.EPISODES.read(spark, consumer.path("episodes/batch=open")).count()
        == 1
    )


def test_alarm_rules_are_configurable(spark, tmp_path):
    points = [
        ("a", "duration_ms", MIDNIGHT + timedelta(seconds=second), 6.0)
        for second in (0, 59, 60)
    ]
    write_stream_file(tmp_path / "in", points, "metric_points")
    stream = read_metric_points(spark, str(tmp_path / "in"))
    consumer = Consumer(str(tmp_path / "out"))
    with pytest.raises(ValueError, match="statistic"):
        monitoring.start_metric_alarms(
            stream, consumer, [monitoring.AlarmRule("duration_ms", 60, "mean", 10)]
        )
    await_all(
        monitoring.start_metric_alarms(
            stream, consumer, [monitoring.AlarmRule("duration_ms", 60, "sum", 10)]
        )
    )
    assert collect_sorted_rows(
        monitoring.read_alarms(spark, consumer).select("window_start", "observed")
    ) == [(MIDNIGHT, 12)]


def test_converts_kafka_messages_to_stream_records(spark):
    payload = json.dumps({"value": 151, "city": "x" * 200}).encode()
    messages = [(b"loc_1", payload, 0, 5, MIDNIGHT), (None, None, 1, 5, MIDNIGHT)]
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records_df = from_kafka(create_df(spark, messages, schema))
    decoded_df = stream_records.decode_all_records(records_df).select(
        "sequence_number", "partition_key", "readable", "value"
    )
    assert collect_sorted_rows(decoded_df) == [
        (5, "loc_1", True, 151),
        (2**48 + 5, "default", False, None),
    ]
