"""Jobs that train and save models, and jobs that score data with a saved model.

Training the two predictors is a backtest: they are fitted on data available before ``split`` and evaluated on the
hours from ``split`` onward. Hours that have no label yet are also scored, and form the live forecast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumehouse.functions.times import utc_literal
from plumehouse.jobs import Report, job
from plumehouse.models import hazard_risk, next_day, profiles
from plumehouse.models.linear import LinearModel
from plumehouse.plans.dimensions import dim_station
from plumehouse.plans.readings import hourly_means
from plumehouse.plans.smoke import station_hours
from plumehouse.plans.weather import Forecasts
from plumehouse.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    DOUBLES,
    INT,
    STRING,
    TIMESTAMP,
    columns,
)
from plumehouse.session import scale_shuffle_partitions
from plumehouse.sources import lake
from plumehouse.sources.scratch import materialize
from plumehouse.sources.table import Table

_STATION_HOUR = columns(station_id=STRING, hour_start=TIMESTAMP)

NEXT_DAY_PREDICTIONS = Table(
    columns(
        _STATION_HOUR,
        target_hour=TIMESTAMP,
        current_pm25=DOUBLE,
        actual_pm25=DOUBLE,
        predicted_pm25=DOUBLE,
    )
)
HAZARD_RISKS = Table(columns(_STATION_HOUR, became_hazardous=BOOLEAN, risk=DOUBLE))
MEAN_PROFILES = Table(columns(cluster=INT, stations=BIGINT, mean_profile=DOUBLES))
STATION_CLUSTERS = Table(
    columns(station_id=STRING, level=DOUBLE, cluster=INT, distance=DOUBLE)
)


@job
def build_station_hours(
    spark: SparkSession, refined_readings: str, refined_weather: str, hours: str
) -> Report:
    """Overwrite the table of hourly PM2.5 and weather per station, which both predictors are trained on."""
    forecasts = Forecasts(lake.REFINED_WEATHER.read(spark, refined_weather))
    station_hours_df = station_hours(
        lake.REFINED_READINGS.read(spark, refined_readings), forecasts
    )
    return {"rows_written": lake.STATION_HOURS.overwrite(station_hours_df, hours)}


@job
def train_next_day_model(
    spark: SparkSession, hours: str, model: str, predictions: str, split: datetime
) -> Report:
    """Train a model to predict PM2.5 one day ahead, and report its error against a persistence baseline."""
    examples_df = materialize(next_day.examples(lake.STATION_HOURS.read(spark, hours)))
    next_day.train(examples_df, split).save(spark, model)
    scored_df = next_day.predict(
        _select_holdout(examples_df, split), LinearModel.load(spark, model)
    )
    return {
        "rows_written": NEXT_DAY_PREDICTIONS.overwrite(scored_df, predictions),
        **next_day.errors(scored_df),
    }


@job
def train_hazard_risk_model(
    spark: SparkSession, hours: str, model: str, predictions: str, split: datetime
) -> Report:
    """Train a model of the risk of hazardous levels within six hours, and report ranking and calibration metrics."""
    examples_df = materialize(
        hazard_risk.examples(lake.STATION_HOURS.read(spark, hours))
    )
    train_df = hazard_risk.select_training_examples(examples_df, split)
    hazard_risk.train(train_df).save(spark, model)
    scored_df = hazard_risk.predict(
        _select_holdout(examples_df, split), LinearModel.load(spark, model)
    )
    return {
        "rows_written": HAZARD_RISKS.overwrite(scored_df, predictions),
        **hazard_risk.quality(scored_df, train_df),
    }


@job
def predict_next_day(
    spark: SparkSession, hours: str, model: str, predictions: str, since: datetime
) -> Report:
    """Predict PM2.5 one day ahead for the hours from ``since`` onward, using a saved model."""
    examples_df = _select_holdout(
        next_day.examples(lake.STATION_HOURS.read(spark, hours)), since
    )
    scored_df = next_day.predict(examples_df, LinearModel.load(spark, model))
    return {"rows_written": NEXT_DAY_PREDICTIONS.overwrite(scored_df, predictions)}


@job
def predict_hazard_risk(
    spark: SparkSession, hours: str, model: str, predictions: str, since: datetime
) -> Report:
    """Predict the risk of reaching hazardous levels for the hours from ``since`` onward, using a saved model."""
    examples_df = _select_holdout(
        hazard_risk.examples(lake.STATION_HOURS.read(spark, hours)), since
    )
    scored_df = hazard_risk.predict(examples_df, LinearModel.load(spark, model))
    return {"rows_written": HAZARD_RISKS.overwrite(scored_df, predictions)}


@job
def cluster_stations(
    spark: SparkSession,
    refined_readings: str,
    mean_profiles: str,
    station_clusters: str,
    clusters: int = 4,
) -> Report:
    """Cluster stations by daily PM2.5 profile, and write each cluster's mean profile and each station's assignment."""
    readings_df = scale_shuffle_partitions(
        lake.REFINED_READINGS.read(spark, refined_readings)
    )
    profiles_df = materialize(
        profiles.daily_profiles(hourly_means(readings_df), dim_station(readings_df))
    )
    assignments_df = profiles.assign_clusters(profiles_df, clusters)
    cluster_count = MEAN_PROFILES.overwrite(
        profiles.mean_profiles(assignments_df), mean_profiles
    )
    distances_df = profiles.with_distances(
        assignments_df, MEAN_PROFILES.read(spark, mean_profiles)
    )
    return {
        "clusters": cluster_count,
        "rows_written": STATION_CLUSTERS.overwrite(distances_df, station_clusters),
    }


def _select_holdout(examples_df: DataFrame, split: datetime) -> DataFrame:
    return examples_df.filter(col("hour_start") >= utc_literal(split))
