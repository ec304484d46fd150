"""Test report boundary conditions against hand-computed results. All readings are synthetic."""

import base64
import json
from datetime import datetime, timedelta
from pathlib import Path

from plumehouse.queries import archive, dashboards, data_quality, streams
from tests.awkward_data import write_table
from tests.support import assert_same_rows

MIDNIGHT = datetime(2026, 4, 1)


def at(hours: float) -> datetime:
    return MIDNIGHT + timedelta(hours=hours)


def write_pm25_readings(folder: Path, **stations: dict[float, float]) -> str:
    """Write raw PM2.5 readings for stations in one city, given an hour-to-value mapping per station."""
    readings = [
        (name, at(hours), value)
        for name, series in stations.items()
        for hours, value in series.items()
    ]
    rows = [
        (
            index,
            time,
            name,
            "pm25",
            value,
            "ug/m3",
            f"{time.isoformat()}Z",
            1.0,
            2.0,
            "XA",
            "Town",
            "feed",
        )
        for index, (name, time, value) in enumerate(readings)
    ]
    write_table(folder, "raw_readings", rows)
    return str(folder)


def test_exposure_counts_only_days_with_at_least_18_hours(spark, tmp_path):
    days = [(17, 900), (18, 15), (24, 16)]
    values = [
        (24 * day + hour, level)
        for day, (hours, level) in enumerate(days)
        for hour in range(hours)
    ]
    # A second reading in the same hour must not complete day one or give that hour extra weight on day three.
    values += [(0.5, 900), (48.5, 64)]
    rows = [
        (
            "7",
            "1",
            "Site",
            f"{at(hours).isoformat()}Z",
            "1",
            "2",
            "pm25",
            "µg/m³",
            str(value),
        )
        for hours, value in values
    ]
    write_table(tmp_path, "history_rows", rows)
    assert_same_rows(
        archive.chronic_exposure(spark, str(tmp_path)),
        [(7, "pm25", 2026, 2, 16.0, 17.0, 1)],
    )


def test_rolling_mean_requires_18_of_last_24_hours(spark, tmp_path):
    folder = write_pm25_readings(
        tmp_path, a={**dict.fromkeys(range(18), 15.0), 23: 34.0, 24: 15.0, 27: 15.0}
    )
    actual = (
        dashboards.rolling_day_means(spark, folder)
        .filter("hours_present >= 17")
        .drop("station_id", "parameter")
    )
    expected = [
        (16, 17, None, None),
        (17, 18, 15, False),
        (23, 19, 16, True),
        (24, 19, 16, True),
        (27, 17, None, None),
    ]
    assert_same_rows(actual, [(at(hour), *rest) for hour, *rest in expected])


def test_trigger_ends_when_hour_is_missing_or_equals_guideline(spark, tmp_path):
    folder = write_pm25_readings(
        tmp_path, a=dict.fromkeys([0, 1, 3, 4, 5, 6, 7, 8], 20.0), b={4: 40.0, 6: 10.0}
    )
    assert_same_rows(
        dashboards.low_emission_triggers(spark, folder),
        [("XA", "Town", "pm25", at(3), at(5), 3, 30.0)],
    )


def test_spike_requires_12_baseline_hours_and_z_score_above_3(spark, tmp_path):
    # These twelve values have a mean of 10 and a sample standard deviation of 2.
    baseline = dict(
        enumerate([14.0, 6.0, 12.0, 8.0, 11.0, 9.0, 11.0, 9.0, 10.0, 10.0, 10.0, 10.0])
    )
    final_readings = {
        "spike": {24: 17.0},
        "on_limit": {12: 16.0},
        "too_late": {25: 90.0},
        "drop": {12: 0.0},
    }
    flat = {**dict.fromkeys(range(12), 10.0), 12: 90.0}
    folder = write_pm25_readings(
        tmp_path,
        flat=flat,
        **{name: baseline | reading for name, reading in final_readings.items()},
    )
    assert_same_rows(
        data_quality.spike_anomalies(spark, folder),
        [("spike_XA", "pm25", at(24), 17, 12, 10, 2, 3.5)],
    )


def test_reporting_gap_must_exceed_2_hours(spark, tmp_path):
    millisecond = 1 / 3_600_000
    folder = write_pm25_readings(
        tmp_path, a=dict.fromkeys([1, 3, 5 + millisecond, 6], 9.0), b={40: 9.0}
    )
    gap = ("a", "pm25", at(3), at(5 + millisecond), 2 + millisecond)
    assert_same_rows(data_quality.reporting_gaps(spark, folder), [gap])


def test_alert_reconciliation_classifies_each_mismatch_type(spark, tmp_path):
    def make_record(
        sequence_number: int, hour: int, value: object, **overrides: object
    ) -> tuple:
        reading = dict(
            location="a",
            parameter="pm25",
            timestamp=at(hour).isoformat(),
            latitude=1,
            longitude=2,
        )
        return (
            sequence_number,
            "a",
            at(sequence_number),
            base64.b64encode(
                json.dumps(reading | overrides | {"value": value}).encode()
            ),
        )

    records = [
        *[make_record(1, 0, 200)] * 2,
        make_record(2, 1, 150),
        make_record(3, 1, 300),
        make_record(4, 2, 400, latitude=None),
        make_record(5, 3, "151"),
        make_record(6, 4, 0.25, unit="ppm"),
        make_record(7, 4, 0.5, unit="ppm"),
    ]
    write_table(tmp_path, "stream_records", records)
    assert_same_rows(
        streams.alert_reconciliation(spark, str(tmp_path)).drop(
            "location", "parameter"
        ),
        [
            (1, 1, 200, 200, "confirmed"),
            (3, 2, 300, 150, "repeat"),
            (4, 4, 400, None, "dropped"),
            (5, 5, None, 151, "missed"),
            (6, 6, None, 250, "missed"),
        ],
    )
