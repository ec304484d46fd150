"""Air-quality definitions and expressions: pollutants, units, thresholds and map colours.

Expressions without arguments read the columns ``parameter``, ``unit`` and ``value``, which all reading tables share.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when

from plumehouse.functions.values import lookup

STANDARD_UNIT = "ug/m3"


class Pollutant(NamedTuple):
    code: str
    name: str
    safe_threshold: float
    health_category: str


# The monitored pollutants, with their guideline thresholds in the standard unit.
POLLUTANTS = (
    Pollutant("pm25", "PM2.5", 15.0, "Fine Particulates"),
    Pollutant("pm10", "PM10", 45.0, "Coarse Particulates"),
    Pollutant("o3", "Ozone", 100.0, "Ground-Level Ozone"),
    Pollutant("no2", "Nitrogen Dioxide", 40.0, "Nitrogen Oxides"),
    Pollutant("so2", "Sulfur Dioxide", 20.0, "Sulfur Oxides"),
    Pollutant("co", "Carbon Monoxide", 4000.0, "Carbon Monoxide"),
)
SAFE_THRESHOLDS = {pollutant.code: pollutant.safe_threshold for pollutant in POLLUTANTS}

# Particulate readings above this limit are hazardous.
PARTICULATES = ["pm25", "pm10"]
HAZARD_LIMIT = 150.0

# Inclusive range of PM2.5 values that a working sensor can report.
PM25_RANGE = (0.0, 1000.0)

# Some networks label PM2.5 as 'ppm' and report the ug/m3 value divided by 1,000.
PM25_PER_PPM = 1000.0


def station_id() -> Column:
    """Concatenate location and country with an underscore, skipping nulls but keeping empty strings."""
    return concat_ws("_", "location", "country")


def standard_unit_columns() -> dict[str, Column]:
    """Return ``value`` and ``unit`` with PM2.5 converted from 'ppm'. Apply both in a single ``withColumns`` call."""
    is_pm25_ppm = (col("parameter") == "pm25") & (col("unit") == "ppm")
    return {
        "value": col("value") * when(is_pm25_ppm, PM25_PER_PPM).otherwise(1.0),
        "unit": when(is_pm25_ppm, STANDARD_UNIT).otherwise(col("unit")),
    }


def in_standard_unit() -> Column:
    return col("unit") == STANDARD_UNIT


def is_valid_concentration() -> Column:
    """Check that the value is valid for averaging: non-negative and in the standard unit."""
    return in_standard_unit() & (col("value") >= 0)


def is_pollutant() -> Column:
    return col("parameter").isin(list(SAFE_THRESHOLDS))


def is_particulate() -> Column:
    return col("parameter").isin(PARTICULATES)


def is_hazardous() -> Column:
    return is_particulate() & (col("value") > HAZARD_LIMIT)


def is_standard_pm25() -> Column:
    return (col("parameter") == "pm25") & in_standard_unit()


def is_plausible_pm25() -> Column:
    return is_standard_pm25() & col("value").between(*PM25_RANGE)


def is_pm25_out_of_range() -> Column:
    return (col("parameter") == "pm25") & ~col("value").between(*PM25_RANGE)


def safe_threshold() -> Column:
    """Return the guideline threshold for ``parameter``, or null if it is not a monitored pollutant."""
    return lookup(SAFE_THRESHOLDS, col("parameter"))


def pm25_colour(level: Column) -> Column:
    """Return the map colour for a PM2.5 level, or null if the level is null."""
    return (
        when(level < 12, "green")
        .when(level < 35, "yellow")
        .when(level <= 55, "orange")
        .when(level > 55, "red")
    )
