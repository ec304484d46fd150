"""Next-day PM2.5 forecast for each station.

A ridge regression predicts the factor by which the level changes in 24 hours. It mostly learns mean reversion: the
level returns to the station's baseline for that time of day, less so when the wind at the target hour is weak.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    pmod,
)

from plumehouse.functions.air import PM25_RANGE
from plumehouse.functions.times import plus_hours, utc_literal
from plumehouse.models.features import (
    hour_range_window,
    expanding_window,
    usual_level,
    with_recent_history,
)
from plumehouse.models.linear import LinearModel

LEAD_HOURS = 24
FEATURES = [
    "level",
    "level_3h",
    "level_24h",
    "usual_level",
    "usual_at_this_hour",
    "wind",
    "usual_wind",
    "target_wind",
]
_EXAMPLE_COLUMNS = [
    "station_id",
    "hour_start",
    "target_hour",
    "current_pm25",
    "actual_pm25",
]


def examples(hours: DataFrame) -> DataFrame:
    """Build the features and label for each station-hour. ``actual_pm25`` is null if the target hour has no row."""
    target_window = hour_range_window(LEAD_HOURS, LEAD_HOURS)
    hour_of_day_window = Window.partitionBy(
        "station_id", pmod("hour", lit(24))
    ).orderBy("hour")
    derived_cols = {
        "target_hour": plus_hours(col("hour_start"), lit(LEAD_HOURS)),
        "current_pm25": col("pm25"),
        "actual_pm25": F.max("pm25").over(target_window),
        "usual_at_this_hour": usual_level(hour_of_day_window),
        "usual_wind": avg("wind").over(expanding_window()),
        "target_wind": coalesce(
            F.max("wind").over(target_window), avg("wind").over(expanding_window())
        ),
    }
    return (
        with_recent_history(hours)
        .withColumns(derived_cols)
        .select(*_EXAMPLE_COLUMNS, *FEATURES)
    )


def train(examples_df: DataFrame, until: datetime) -> LinearModel:
    """Train on labelled examples with a target hour before ``until``. Without any, the model predicts no change."""
    training_df = examples_df.filter(
        col("actual_pm25").isNotNull() & (col("target_hour") < utc_literal(until))
    )
    if training_df.isEmpty():
        return LinearModel()
    log_change = log1p("actual_pm25") - col("level")
    return LinearModel.fit(
        LinearRegression(solver="normal", regParam=1e-3),
        training_df,
        FEATURES,
        log_change,
    )


def predict(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Return the examples with ``predicted_pm25``, clamped to the range that a sensor can report."""
    min_pm25, max_pm25 = map(lit, PM25_RANGE)
    predicted = col("current_pm25") + (1 + col("current_pm25")) * expm1(model.score())
    return rows.select(
        *_EXAMPLE_COLUMNS,
        greatest(min_pm25, least(max_pm25, predicted)).alias("predicted_pm25"),
    )


def errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the labelled example count and the mean absolute errors of the model and a no-change baseline."""
    actual = col("actual_pm25")
    return (
        predictions.agg(
            count(actual).alias("examples"),
            avg(F.abs(col("predicted_pm25") - actual)).alias("model_mae"),
            avg(F.abs(col("current_pm25") - actual)).alias("no_change_mae"),
        )
        .first()
        .asDict()
    )
