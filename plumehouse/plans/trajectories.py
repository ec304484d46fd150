"""Air parcel trajectories: forward to predict smoke transport, and backward to locate its sources.

A parcel has a position and an ``hour_start``. It is advected in hourly steps by the wind in its grid cell, and its
trajectory ends when wind data is missing. Results have one row per parcel and ``step`` reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    cos,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    last,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    to_date,
    unix_micros,
    when,
)

from plumehouse.functions import air
from plumehouse.functions.geo import KM_PER_DEGREE, wrap_longitude
from plumehouse.functions.times import MICROSECOND, cycle_start, hour_start, plus_hours
from plumehouse.functions.values import round_for_comparison
from plumehouse.functions.wind import KMH_PER_METRE_PER_SECOND
from plumehouse.operators.temporal import as_of_join, slot_of, build_validity_slots
from plumehouse.operators.tiles import tiles_between
from plumehouse.plans.readings import filter_timestamped
from plumehouse.plans.smoke import STATION_HOUR_KEY, is_hazardous_hour
from plumehouse.plans.weather import (
    FORECAST_TTL,
    GRID_STEP_DEGREES,
    WIND,
    pivot_weather,
    wind_components,
)
from plumehouse.schemas import CELL, CYCLE, POSITION, REFINED_WEATHER
from plumehouse.session import run_concurrently
from plumehouse.sources.scratch import materialize

# Poleward of this latitude, converting an eastward distance to degrees of longitude is unstable.
POLAR_LIMIT = 89.0

_TILE_DEGREES = 2
_TILE_KEY = ["_row", "_column"]
# Maximum row count to broadcast, regardless of file size: wind data is many times larger in memory than on disk.
_BROADCAST_SLOTS = 200_000


def snap_to_grid(lat: Column, lon: Column) -> dict[str, Column]:
    """Return the nearest grid point. Ties round up, and longitude -180 is normalised to 180."""
    grid_lat, grid_lon = (
        floor(degrees / GRID_STEP_DEGREES + 0.5) * GRID_STEP_DEGREES
        for degrees in (lat, lon)
    )
    return {
        "grid_lat": grid_lat,
        "grid_lon": when(grid_lon == -180, 180.0).otherwise(grid_lon),
    }


def hourly_pm25_by_cell(readings: DataFrame) -> DataFrame:
    """Average plausible PM2.5 readings by grid cell and UTC hour of measurement."""
    gridded = filter_timestamped(readings.filter(air.is_plausible_pm25())).withColumns(
        snap_to_grid(*map(col, POSITION))
    )
    return gridded.groupBy(*CELL, hour_start("timestamp").alias("hour_start")).agg(
        avg("value").alias("pm25")
    )


def smoke_trajectories(
    hours: DataFrame, weather: DataFrame, steps: int = 12
) -> DataFrame:
    """Compute forward trajectories from hazardous station-hours, using the latest wind across all ``weather`` cycles."""
    advection = _Advection(
        hours.filter(is_hazardous_hour()).select(*STATION_HOUR_KEY, *POSITION),
        weather,
        steps,
    )
    return advection.through(
        advection.latest(_pivot_wind_components(advection.winds), CYCLE)
    )


def forecast_trajectories(
    parcels: DataFrame, weather: DataFrame, steps: int = 12
) -> DataFrame:
    """Compute point-in-time trajectories, using only cycles that had started by each parcel's ``hour_start``.

    A cell's ``outlook`` combines its latest such cycle with those from the preceding 24 hours. Each step uses the
    latest forecast at or before its time, breaking ties by the newest cycle.
    """
    advection = _Advection(parcels, weather, steps)
    cycle_start_time = cycle_start(*map(col, CYCLE)).alias("started")
    forecast = struct("forecast_time", cycle_start_time, *WIND)
    cycles = (
        _pivot_wind_components(advection.winds)
        .dropna()
        .groupBy(*CELL, cycle_start_time)
        .agg(collect_list(forecast).alias("outlook"))
    )
    cell_window = Window.partitionBy(*CELL).orderBy(unix_micros("started"))
    recent_outlooks = collect_list("outlook").over(
        cell_window.rangeBetween(-FORECAST_TTL // MICROSECOND, 0)
    )
    outlooks = advection.latest(
        cycles.withColumn("outlook", flatten(recent_outlooks)), time="started"
    )

    current_forecast = array_max(
        F.filter("outlook", lambda entry: entry["forecast_time"] <= col("now"))
    )
    return advection.through(
        outlooks, known_at="hour_start", wind=[current_forecast[name] for name in WIND]
    )


def smoke_source_map(
    readings: DataFrame, weather: DataFrame, steps: int = 12
) -> DataFrame:
    """Compute a back trajectory for each cell and hour, then aggregate parcel visits and PM2.5 by cell and day.

    ``weather`` need not be deduplicated. Each wind component uses its own latest forecast, from the newest cycle.
    """
    parcels = hourly_pm25_by_cell(readings).withColumnsRenamed(
        dict(zip(CELL, POSITION))
    )
    advection = _Advection(
        parcels, weather.select(REFINED_WEATHER.names).dropna(), -steps
    )

    sort_key = struct(*CYCLE, (-col("value")).alias("negated"))
    wind_aggs = [
        (-F.max(when(col("variable") == name, sort_key))["negated"]).alias(name)
        for name in WIND
    ]
    forward_fill_window = Window.partitionBy(*CELL).orderBy("forecast_time")
    pivoted_winds = advection.winds.groupBy(*CELL, "forecast_time").agg(*wind_aggs)
    filled_winds = pivoted_winds.withColumns(
        {name: last(name, ignorenulls=True).over(forward_fill_window) for name in WIND}
    )

    visits = (
        advection.through(advection.latest(filled_winds))
        .filter("step > 0")
        .withColumns(snap_to_grid(*map(col, POSITION)))
    )
    return visits.groupBy(*CELL, to_date("position_time").alias("day")).agg(
        count("*").alias("visits"),
        count_if(round_for_comparison(col("pm25")) > air.HAZARD_LIMIT).alias(
            "hazardous_visits"
        ),
        avg("pm25").alias("mean_pm25"),
    )


class _Advection:
    """Advect parcels for ``hours`` (backward if negative). ``winds`` holds the wind rows of reachable tiles."""

    def __init__(self, parcels: DataFrame, weather: DataFrame, hours: int) -> None:
        winds = weather.filter(col("variable").isin(WIND))
        self._hours = hours
        self._parcels, (max_component_speed,) = run_concurrently(
            parcels.sparkSession,
            lambda: materialize(parcels),
            winds.agg(F.max(F.abs("value"))).first,
        )
        self._reach = materialize(
            self._tiles_and_slots(
                KMH_PER_METRE_PER_SECOND * (max_component_speed or 0) * abs(hours)
            )
        )
        self.winds = (
            _with_tile(winds, CELL)
            .join(self._reach.select(_TILE_KEY).distinct(), _TILE_KEY, "semi")
            .drop(*_TILE_KEY)
        )

    def latest(
        self,
        versions: DataFrame,
        tiebreakers: Sequence[str] = (),
        time: str = "forecast_time",
    ) -> DataFrame:
        """Build the per-cell validity slots that parcels can reach. A version is valid until the next, with no TTL."""
        min_start, max_start = (
            self._parcels.agg(agg_func("hour_start")).scalar()
            for agg_func in (F.min, F.max)
        )
        slots = build_validity_slots(
            versions,
            CELL,
            time,
            tiebreakers,
            self._span(max_start)[1],
            self._span(min_start)[0],
        )
        reachable_slots = _with_tile(slots, CELL).join(
            self._reach, [*_TILE_KEY, "slot"], "semi"
        )
        return materialize(reachable_slots.drop(*_TILE_KEY, time, *tiebreakers))

    def through(
        self, slots: DataFrame, known_at: str = "now", wind: Sequence[Column] = ()
    ) -> DataFrame:
        """Advect the parcels and return their position at each step.

        Each step is materialized, so a task runs one join at a time and row size does not grow with trajectory length.
        """
        passthrough_columns = [
            name for name in self._parcels.columns if name not in POSITION
        ]
        (lat, lon), direction = map(col, POSITION), -1 if self._hours < 0 else 1
        east_kmh, north_kmh = (
            direction * KMH_PER_METRE_PER_SECOND * component
            for component in wind or wind_components()
        )
        next_position = [
            (lat + north_kmh / KM_PER_DEGREE).alias("latitude"),
            wrap_longitude(lon + east_kmh / (KM_PER_DEGREE * cos(radians(lat)))).alias(
                "longitude"
            ),
        ]
        can_move = (
            east_kmh.isNotNull() & north_kmh.isNotNull() & (F.abs(lat) <= POLAR_LIMIT)
        )
        position_time = plus_hours(col("hour_start"), direction * col("step"))
        if slots.count() > _BROADCAST_SLOTS:
            slots = slots.hint("merge")

        step_dfs = [
            self._parcels.select(*passthrough_columns, lit(0).alias("step"), *POSITION)
        ]
        for _ in range(abs(self._hours)):
            with_wind = as_of_join(
                step_dfs[-1].withColumns(
                    {**snap_to_grid(lat, lon), "now": position_time}
                ),
                slots,
                CELL,
                known_at,
            )
            next_step = with_wind.filter(can_move).select(
                *passthrough_columns, (col("step") + 1).alias("step"), *next_position
            )
            step_dfs.append(materialize(next_step))
        return reduce(DataFrame.union, step_dfs).select(
            *passthrough_columns,
            "step",
            position_time.alias("position_time"),
            *POSITION,
        )

    def _span(self, start: Column) -> list[Column]:
        return [plus_hours(start, lit(hours)) for hours in sorted([0, self._hours])]

    def _tiles_and_slots(self, max_distance_km: float) -> DataFrame:
        """Return the tiles and time slots that parcels can reach within ``max_distance_km`` along each axis."""
        lat_margin = min(max_distance_km / KM_PER_DEGREE, 180) + GRID_STEP_DEGREES
        south, west = (col(name) * _TILE_DEGREES for name in _TILE_KEY)
        min_lat = south - lat_margin
        max_lat = south + _TILE_DEGREES + lat_margin
        max_abs_lat = least(greatest(F.abs(min_lat), F.abs(max_lat)), lit(POLAR_LIMIT))
        lon_margin = least(lat_margin / cos(radians(max_abs_lat)), lit(180))

        slots = sequence(*map(slot_of, self._span(col("hour_start"))))
        lon_tiles = tiles_between(
            west - lon_margin, west + _TILE_DEGREES + lon_margin, _TILE_DEGREES
        )
        return (
            _with_tile(self._parcels.filter(F.abs("latitude") <= POLAR_LIMIT), POSITION)
            .select(*_TILE_KEY, explode(slots).alias("slot"))
            .distinct()
            .withColumn("_column", explode(lon_tiles))
            .withColumn("_row", explode(tiles_between(min_lat, max_lat, _TILE_DEGREES)))
            .withColumn("_column", pmod("_column", lit(360 // _TILE_DEGREES)))
            .distinct()
        )


def _with_tile(rows: DataFrame, position_columns: Sequence[str]) -> DataFrame:
    lat = col(position_columns[0])
    lon = pmod(position_columns[1], lit(360))
    return rows.withColumns(
        {"_row": floor(lat / _TILE_DEGREES), "_column": floor(lon / _TILE_DEGREES)}
    )


def _pivot_wind_components(weather: DataFrame) -> DataFrame:
    return pivot_weather(weather, WIND).dropna(subset=WIND)
