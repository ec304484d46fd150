"""Test smoke transport in a steady wind, where expected results are known without reimplementing the model."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from plumehouse.plans import plumes, trajectories
from plumehouse.plans.weather import parse_weather
from plumehouse.queries import smoke
from plumehouse.queries.landing import Landing
from plumehouse.schemas import RAW_READINGS, REFINED_WEATHER, STATION_HOURS
from plumehouse.session import run_concurrently
from tests.support import assert_same_table, data_folder, create_df, collect_sorted_rows

NOON = datetime(2026, 4, 1, 12)
ONE_CELL_PER_HOUR = 0.25 * 111.195 / 3.6


def make_equatorial_wind_rows(
    cycle_time: datetime, valid_time: datetime, cells_per_hour: float
) -> list[tuple]:
    """Build weather rows for an eastward wind over a grid strip that crosses the date line."""
    return [
        (variable, value, valid_time, lat, lon, cycle_time.date(), cycle_time.hour)
        for variable, value in {
            "wind_u_10m": cells_per_hour * ONE_CELL_PER_HOUR,
            "wind_v_10m": 0.0,
        }.items()
        for lat in (-0.25, 0.0, 0.25)
        for lon in (179.0, 179.25, 179.5, 179.75, 180.0, -179.75, -179.5)
    ]


@pytest.fixture(scope="module")
def westerly(spark):
    """A steady westerly wind from a forecast issued years before the test readings."""
    return create_df(
        spark,
        make_equatorial_wind_rows(datetime(2020, 1, 1), datetime(2020, 1, 1), 1),
        REFINED_WEATHER,
    )


def test_trajectory_crosses_date_line_and_stops_at_grid_boundary(spark, westerly):
    station_hours = create_df(
        spark,
        [("loc_1", NOON, 0.0, 179.51, 410.0, 410.0, 1.0, 0.0, 1.0, None)],
        STATION_HOURS,
    )
    trajectory = collect_sorted_rows(
        trajectories.smoke_trajectories(station_hours, westerly, steps=7).select(
            "step", "longitude"
        )
    )
    assert [longitude for _, longitude in trajectory] == pytest.approx(
        [179.51, 179.76, -179.99, -179.74, -179.49, -179.24]
    )


def test_forecast_trajectory_uses_later_leads_of_already_started_cycles(spark):
    morning = NOON - timedelta(hours=6)
    wind_shift_time = NOON + timedelta(hours=2)
    cycles = [
        (morning, morning, 5),
        (morning, wind_shift_time, -1),
        (NOON, NOON, 1),
        (NOON + timedelta(hours=1), wind_shift_time, 0),
    ]
    weather = create_df(
        spark,
        [row for cycle in cycles for row in make_equatorial_wind_rows(*cycle)],
        REFINED_WEATHER,
    )
    parcel = create_df(
        spark,
        [(NOON, 0.0, 179.25)],
        "hour_start timestamp, latitude double, longitude double",
    )
    trajectory = collect_sorted_rows(
        trajectories.forecast_trajectories(parcel, weather, steps=4).select(
            "step", "longitude"
        )
    )
    assert [longitude for _, longitude in trajectory] == pytest.approx(
        [179.25, 179.5, 179.75, 179.5, 179.25]
    )


def test_plume_moves_downwind_and_decays_towards_background_level(spark, westerly):
    rows = [
        (
            time.hour,
            time,
            "loc_1",
            "pm25",
            level,
            "ug/m3",
            time.isoformat(),
            0.0,
            179.51,
            "",
            "",
            "feed",
        )
        for time, level in {NOON.replace(hour=6): 10.0, NOON: 410.0}.items()
    ]
    levels = plumes.hourly_levels_as_of(create_df(spark, rows, RAW_READINGS))
    forecast = plumes.plume_forecast(levels, westerly, steps=4).toArrow().to_pandas()
    peaks = forecast.loc[forecast.groupby("lead_hours").expected_pm25.idxmax()]
    assert list(zip(peaks.grid_lat, peaks.grid_lon)) == [
        (0, 179.75),
        (0, 180),
        (0, -179.75),
        (0, -179.5),
    ]
    assert (
        peaks.expected_pm25.is_monotonic_decreasing
        and forecast.expected_pm25.between(10, 410).all()
    )
    assert not forecast.grid_lon.between(0, 179.25).any()


def test_forecast_ignores_data_after_issue_hour(spark, folders):
    landing = Landing(spark, folders["sample"])
    issue_hour = "2026-04-10 16:00:00"
    readings = landing.table("smoke_readings")
    weather = parse_weather(landing.table("smoke_weather"))

    def forecast_through_issue_hour(readings, weather):
        forecast = plumes.plume_forecast(
            plumes.hourly_levels_as_of(readings), weather, steps=4
        )
        return forecast.where(col("issue_hour") <= issue_hour).toArrow()

    full_data_forecast, point_in_time_forecast = run_concurrently(
        spark,
        lambda: forecast_through_issue_hour(readings, weather),
        lambda: forecast_through_issue_hour(
            readings.where("arrived_at < '2026-04-10 17:00:00'"),
            weather.where("cycle_date <= '2026-04-10' AND cycle_hour <= 16"),
        ),
    )
    assert full_data_forecast.num_rows > 100
    assert_same_table(full_data_forecast, point_in_time_forecast)


def test_fire_district_forecast_beats_persistence_baseline_at_every_lead(spark):
    leads = smoke.district_plume_skill(spark, data_folder("sf0.1")).collect()
    assert len(leads) == 12 and all(lead.rmse < lead.no_change_rmse for lead in leads)
