"""Predict the probability that a currently non-hazardous station becomes hazardous within six hours.

The model is a logistic regression on the station's recent levels, its peak over the same forecast window yesterday, and
whether smoke is already rising at nearby stations.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    log1p,
)

from plumehouse.functions.times import utc_literal
from plumehouse.models.features import (
    hour_range_window,
    expanding_window,
    with_recent_history,
)
from plumehouse.models.linear import LinearModel
from plumehouse.operators.lookup import join_summary
from plumehouse.plans.smoke import STATION_HOUR_KEY, is_hazardous_hour
from plumehouse.sources.scratch import materialize

LEAD_HOURS = 6
FEATURES = [
    "peak",
    "peak_24h",
    "peak_ahead_yesterday",
    "level_3h",
    "level_24h",
    "usual_level",
    "hazardous_lately",
    "hazardous_share",
    "wind",
    "area_mean_rise",
    "area_max_rise",
    "area_hazardous_share",
]

# Relative width of the log-scale risk bins used to compute ROC AUC.
_RISK_RESOLUTION = 1e-3


def examples(hours: DataFrame) -> DataFrame:
    """Return each non-hazardous station-hour with its features and label.

    The label, ``became_hazardous``, is null if the forecast window has no rows.
    """
    hazardous = is_hazardous_hour().cast("double")
    peak = log1p("pm25_max")
    station_features = with_recent_history(hours).withColumns(
        {
            "became_hazardous": F.max(is_hazardous_hour()).over(
                hour_range_window(1, LEAD_HOURS)
            ),
            "peak": peak,
            "peak_24h": F.max(peak).over(hour_range_window(-23, 0)),
            "peak_ahead_yesterday": coalesce(
                F.max(peak).over(hour_range_window(1 - 24, LEAD_HOURS - 24)), peak
            ),
            "hazardous_lately": F.max(hazardous).over(hour_range_window(-3, 0)),
            "hazardous_share": avg(hazardous).over(expanding_window()),
            "area_lat": floor("latitude"),
            "area_lon": floor("longitude"),
        }
    )
    station_features = materialize(station_features)
    area_keys = ["hour", "area_lat", "area_lon"]
    rise = col("level") - col("usual_level")
    area_features = station_features.groupBy(*area_keys).agg(
        avg(rise).alias("area_mean_rise"),
        F.max(rise).alias("area_max_rise"),
        avg(hazardous).alias("area_hazardous_share"),
    )
    non_hazardous = join_summary(
        station_features.filter(~is_hazardous_hour()), area_features, area_keys
    )
    return non_hazardous.select(*STATION_HOUR_KEY, "became_hazardous", *FEATURES)


def select_training_examples(examples_df: DataFrame, until: datetime) -> DataFrame:
    """Return the labelled examples whose label was determined before ``until``."""
    is_before_cutoff = col("hour_start") < utc_literal(
        until - timedelta(hours=LEAD_HOURS)
    )
    return examples_df.filter(col("became_hazardous").isNotNull() & is_before_cutoff)


def train(training: DataFrame) -> LinearModel:
    """Fit a logistic regression. If either class is missing, return an intercept-only model of smoothed log odds."""
    label = col("became_hazardous")
    positives, negatives = training.agg(count_if(label), count_if(~label)).first()
    if not (positives and negatives):
        return LinearModel(math.log((positives + 1) / (negatives + 1)))
    return LinearModel.fit(
        LogisticRegression(regParam=1e-3, tol=1e-3), training, FEATURES, label
    )


def predict(rows: DataFrame, model: LinearModel) -> DataFrame:
    return rows.select(
        *STATION_HOUR_KEY,
        "became_hazardous",
        (1 / (1 + exp(-model.score()))).alias("risk"),
    )


def quality(predictions: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC and MSE of the model, and the MSE of a baseline that predicts the training base rate.

    Predictions are first aggregated into at most a few tens of thousands of risk bins, so ranking avoids a large sort.
    """
    label = col("became_hazardous")
    risk_bin = floor(log(greatest("risk", lit(1e-12))) / _RISK_RESOLUTION).alias("step")
    bin_stats = predictions.groupBy(risk_bin).agg(
        count_if(label).cast("double").alias("hits"),
        count_if(~label).cast("double").alias("misses"),
        F.sum(F.pow(col("risk") - label.cast("double"), 2)).alias("squared_error"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - col("misses") / 2
    positives, negatives, squared_error, concordant_pairs = (
        bin_stats.withColumn("ordered_pairs", col("hits") * negatives_below)
        .agg(*map(F.sum, ["hits", "misses", "squared_error", "ordered_pairs"]))
        .first()
    )
    if not (positives or negatives):
        return {
            "examples": 0,
            "roc_area": None,
            "model_mse": None,
            "base_rate_mse": None,
        }
    base_rate = training.agg(avg(label.cast("double"))).first()[0] or 0.0
    return {
        "examples": int(positives + negatives),
        "roc_area": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "model_mse": squared_error / (positives + negatives),
        "base_rate_mse": (positives * (1 - base_rate) ** 2 + negatives * base_rate**2)
        / (positives + negatives),
    }
