"""Station-hour features for the prediction models. To avoid leakage, none uses pollution measured after that hour.

Levels are log-transformed because PM2.5 varies multiplicatively. Each window partition holds one station's hourly rows,
so its size is bounded by the time range regardless of how often the station reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, exp, log, log1p

from plumehouse.functions.times import HOUR, period_index


def hour_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-station window from ``start`` to ``end`` hours relative to the current row, inclusive."""
    return Window.partitionBy("station_id").orderBy("hour").rangeBetween(start, end)


def expanding_window() -> WindowSpec:
    return hour_range_window(Window.unboundedPreceding, 0)


def usual_level(window: WindowSpec) -> Column:
    """Return the baseline level: a mean weighted towards low values, which makes it robust to smoke spikes.

    Unlike a median, it can be computed from a running sum.
    """
    return -log(avg(exp(-2 * col("level"))).over(window)) / 2


def with_recent_history(station_hours: DataFrame) -> DataFrame:
    """Add the current ``level`` and ``wind``, the 3-hour and 24-hour rolling mean levels, and the baseline to date."""
    current_features = {
        "hour": period_index("hour_start", HOUR),
        "level": log1p("pm25"),
        "wind": log1p("wind_speed"),
    }
    return station_hours.withColumns(current_features).withColumns(
        {
            "level_3h": avg("level").over(hour_range_window(-2, 0)),
            "level_24h": avg("level").over(hour_range_window(-23, 0)),
            "usual_level": usual_level(expanding_window()),
        }
    )
