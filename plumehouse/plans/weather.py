"""Refine raw forecast rows into the weather grid, and derive wide-format tables and wind vectors from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, struct, when

from plumehouse.functions import wind
from plumehouse.functions.geo import signed_longitude
from plumehouse.functions.parsing import (
    finite_or_null,
    parse_date,
    parse_instant,
    parse_integer,
)
from plumehouse.functions.values import fast_round
from plumehouse.operators.ranking import first_per_group
from plumehouse.operators.temporal import build_validity_slots
from plumehouse.schemas import CELL, CYCLE, POSITION, REFINED_WEATHER

VARIABLES = [
    "dewpoint_2m",
    "precip_total",
    "pressure_msl",
    "pressure_surface",
    "sst",
    "temp_2m",
    "wind_u_10m",
    "wind_v_10m",
]
WIND = ["wind_u_10m", "wind_v_10m"]
WIDE_KEY = [*CELL, "forecast_time", *CYCLE]

# The hours of the day at which the forecast model runs.
CYCLE_HOURS = [0, 6, 12, 18]
GRID_STEP_DEGREES = 0.25

# Maximum time after its forecast_time that a forecast can be used as current conditions.
FORECAST_TTL = timedelta(hours=24)

# The variable name of placeholder rows that contain no forecast data.
PLACEHOLDER_VARIABLE = "grib_chunk"


def parse_cycle() -> list[Column]:
    """Parse a raw row's cycle date and hour. Malformed values become null."""
    cycle_date = parse_date(col("cycle_date"))
    cycle_hour = parse_integer(col("cycle_hour"), "int")
    return [cycle_date.alias("cycle_date"), cycle_hour.alias("cycle_hour")]


def parse_weather(raw_weather: DataFrame) -> DataFrame:
    """Drop placeholder rows, cast columns and add the grid cell. Malformed or non-finite values become null."""
    parsed = raw_weather.filter(col("variable") != PLACEHOLDER_VARIABLE).select(
        "variable",
        *[finite_or_null(col(name)).alias(name) for name in ["value", *POSITION]],
        parse_instant(col("forecast_time")).alias("forecast_time"),
        *parse_cycle(),
    )
    return _with_cell(parsed)


def refine_weather(raw_weather: DataFrame, all_leads: bool = False) -> DataFrame:
    """Deduplicate by position, variable and cycle, keeping the shortest lead time and then the smallest value.

    With ``all_leads``, keep one value per forecast time, so that temporal joins can also use later lead times.
    """
    dedup_key = [
        *POSITION,
        "variable",
        *CYCLE,
        *(["forecast_time"] if all_leads else []),
    ]
    order_by = [asc_nulls_last("forecast_time"), asc_nulls_last("value")]
    # The cell is derived from the position, so recompute it afterwards to keep it out of the sorts and the shuffle.
    return _with_cell(
        first_per_group(parse_weather(raw_weather).drop(*CELL), dedup_key, order_by)
    ).select(REFINED_WEATHER.names)


def pivot_weather(
    weather: DataFrame, variables: Sequence[str] = tuple(VARIABLES)
) -> DataFrame:
    """Pivot to one row per cell, forecast time and cycle, with a column for each of the ``variables``.

    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    variable_aggs = [
        F.min(when(col("variable") == name, col("value"))).alias(name)
        for name in variables
    ]
    return _drop_null_cells(weather).groupBy(*WIDE_KEY).agg(*variable_aggs)


class Forecasts:
    """Views of refined weather for use in joins. Each view reads only the rows and columns that it needs.

    ``outline`` is any table with the same cells and cycles. Pass one if it is cheaper to scan than ``weather``.
    """

    def __init__(self, weather: DataFrame, outline: DataFrame | None = None) -> None:
        self.weather = weather
        self._outline = _drop_null_cells(weather if outline is None else outline)

    def cells(self) -> DataFrame:
        return self._outline.select(*CELL).distinct()

    def cycles(self) -> DataFrame:
        return self._outline.select(*CYCLE).distinct().dropna()

    def wide(self, variables: Sequence[str] = tuple(VARIABLES)) -> DataFrame:
        """Return every forecast in wide format, including those with none of the ``variables``."""
        return pivot_weather(self.weather, variables)

    def having(self, variables: Sequence[str]) -> DataFrame:
        """Return the ``wide`` rows where all ``variables`` are non-null. Other variables are filtered out at the scan."""
        filtered = self.weather.filter(col("variable").isin(*variables))
        return pivot_weather(filtered, variables).dropna(subset=list(variables))

    def at(self, cells: DataFrame) -> Forecasts:
        """Filter to ``cells`` to avoid pivoting or windowing unused cells."""
        cell_keys = cells.select(*CELL).distinct()
        return Forecasts(
            self.weather.join(cell_keys, CELL, "semi"),
            self._outline.join(cell_keys, CELL, "semi"),
        )

    def newest_cycle(self) -> Forecasts:
        """Filter to the latest cycle, using a literal predicate to enable partition pruning on stored tables."""
        (latest_cycle,) = self.cycles().agg(F.max(struct(*CYCLE))).first()
        cycle_date, cycle_hour = latest_cycle or (None, None)
        is_latest_cycle = (col("cycle_date") == cycle_date) & (
            col("cycle_hour") == cycle_hour
        )
        return Forecasts(
            self.weather.filter(is_latest_cycle), self._outline.filter(is_latest_cycle)
        )


def wind_components() -> tuple[Column, Column]:
    return col("wind_u_10m"), col("wind_v_10m")


def drop_missing_wind(df: DataFrame) -> DataFrame:
    """Drop rows where either wind component is null."""
    u, v = wind_components()
    return df.filter(u.isNotNull() & v.isNotNull())


def wind_vectors(forecasts: Forecasts) -> DataFrame:
    """Compute wind speed and the direction the wind blows from for each cell and forecast."""
    u, v = wind_components()
    return forecasts.having(WIND).select(
        *WIDE_KEY,
        wind.speed(u, v).alias("wind_speed"),
        wind.origin_degrees(u, v).alias("wind_from_deg"),
    )


def forecast_validity_slots(wide_weather: DataFrame) -> DataFrame:
    """Build validity slots for each cell's forecasts.

    A forecast is valid until the next one or until its TTL expires. Ties are broken by the newest cycle.
    """
    expiry = col("forecast_time") + lit(FORECAST_TTL)
    return build_validity_slots(
        wide_weather, CELL, "forecast_time", CYCLE, expiry
    ).drop(*CYCLE)


def _with_cell(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {
            "grid_lat": fast_round(col("latitude"), 2),
            "grid_lon": fast_round(col("longitude"), 2),
        }
    ).withColumn("grid_lon", signed_longitude(col("grid_lon")))


def _drop_null_cells(weather: DataFrame) -> DataFrame:
    return weather.filter(col("grid_lat").isNotNull() & col("grid_lon").isNotNull())
