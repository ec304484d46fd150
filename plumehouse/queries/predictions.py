"""Queries that train the models and score them on held-out hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plumehouse.jobs import training
from plumehouse.queries.landing import Workspace


def pm25_next_day_model(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2026, 4, 1)
) -> DataFrame:
    """Train on data before ``split`` and return predicted and actual next-day PM2.5 from ``split`` onward."""
    workspace = Workspace(spark, data_dir)
    training.train_next_day_model(
        spark,
        _write_station_hours(workspace),
        workspace.output("model"),
        workspace.output("predictions"),
        split,
    )
    return training.NEXT_DAY_PREDICTIONS.read(
        spark, workspace.output("predictions")
    ).dropna(subset="actual_pm25")


def hazard_risk_model(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2026, 4, 2)
) -> DataFrame:
    """Train on data before ``split`` and return the six-hour hazard risk and actual outcome from ``split`` onward."""
    workspace = Workspace(spark, data_dir)
    training.train_hazard_risk_model(
        spark,
        _write_station_hours(workspace),
        workspace.output("model"),
        workspace.output("risks"),
        split,
    )
    return training.HAZARD_RISKS.read(spark, workspace.output("risks")).dropna(
        subset="became_hazardous"
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their diurnal PM2.5 profile."""
    workspace = Workspace(spark, data_dir)
    training.cluster_stations(
        spark,
        workspace.store_readings(),
        workspace.output("mean_profiles"),
        workspace.output("clusters"),
    )
    return training.STATION_CLUSTERS.read(spark, workspace.output("clusters"))


def _write_station_hours(workspace: Workspace) -> str:
    workspace.lake.overwrite("station_hour_weather", workspace.station_hours)
    return workspace.lake.path("station_hour_weather")
