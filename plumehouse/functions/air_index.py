"""Air quality index (AQI) for particulates, mapping 24-hour PM2.5 and PM10 means to a common 0-500 scale."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, when

from plumehouse.functions.values import round_for_comparison


class BreakpointScale(NamedTuple):
    """Upper AQI breakpoints (``band_tops``) for concentrations truncated to a precision of ``1 / steps_per_unit``."""

    steps_per_unit: int
    band_tops: tuple[float, ...]


# Breakpoints from the 2012 US EPA AQI, the revision that matches the map colours and the hazard limit.
INDEX_UPPER_BOUNDS = (50, 100, 150, 200, 300, 400, 500)
BREAKPOINT_SCALES = {
    "pm25": BreakpointScale(10, (12.0, 35.4, 55.4, 150.4, 250.4, 350.4, 500.4)),
    "pm10": BreakpointScale(1, (54, 154, 254, 354, 424, 504, 604)),
}
CATEGORY_UPPER_BOUNDS = {
    "good": 50,
    "moderate": 100,
    "unhealthy_for_sensitive_groups": 150,
    "unhealthy": 200,
    "very_unhealthy": 300,
    "hazardous": 500,
}


def sub_index(parameter: str, daily_mean: Column) -> Column:
    """Compute a pollutant's AQI by linear interpolation within each band, rounded to an integer and capped at 500."""
    steps_per_unit, breakpoints = BREAKPOINT_SCALES[parameter]
    steps = floor(round_for_comparison(daily_mean * steps_per_unit))
    index = when(daily_mean.isNull(), None)
    low_step = 0
    low_index = 0
    for upper_bound, high_index in zip(breakpoints, INDEX_UPPER_BOUNDS):
        high_step = round(upper_bound * steps_per_unit)
        interpolated = low_index + (steps - low_step) * (high_index - low_index) / (
            high_step - low_step
        )
        index = index.when(steps <= high_step, floor(interpolated + 0.5))
        low_step = high_step + 1
        low_index = high_index + 1
    return index.otherwise(INDEX_UPPER_BOUNDS[-1]).cast("int")


def category(index: Column) -> Column:
    return coalesce(
        *[
            when(index <= upper_bound, name)
            for name, upper_bound in CATEGORY_UPPER_BOUNDS.items()
        ]
    )
