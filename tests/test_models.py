"""Test the predictive models on held-out data and the clustering against its definition."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from plumehouse.functions.times import utc_literal
from plumehouse.jobs import training
from plumehouse.models import hazard_risk, next_day, profiles
from plumehouse.models.linear import LinearModel
from plumehouse.queries import predictions, sql
from plumehouse.queries.landing import Workspace
from plumehouse.sources.lake import STATION_HOURS
from plumehouse.sources.scratch import materialize
from tests.support import (
    assert_same_table,
    data_folder,
    create_df,
    run_sql,
    strip_timezones,
)

STATION_HOUR_KEY = ["station_id", "hour_start"]
START = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def hours(spark) -> str:
    """Build the station-hours table from the largest sample and return its path."""
    workspace = Workspace(spark, data_folder("sf0.1"))
    training.build_station_hours(
        spark, *workspace.store_refined_layer(), workspace.output("hours")
    )
    return workspace.output("hours")


def to_pandas(df) -> pd.DataFrame:
    return strip_timezones(df.toArrow()).to_pandas()


def later(station_hours: pd.DataFrame, column: str, lead_hours: int) -> pd.Series:
    """Return each station's value `lead_hours` after each row, or NaN if that hour has no row."""
    lead_index = pd.MultiIndex.from_arrays(
        [
            station_hours.station_id,
            station_hours.hour_start + pd.Timedelta(hours=lead_hours),
        ]
    )
    return pd.Series(
        station_hours.set_index(STATION_HOUR_KEY)[column].reindex(lead_index).to_numpy()
    )


def test_next_day_model_beats_persistence_baseline(spark, hours, tmp_path):
    split_time = datetime(2026, 4, 1)
    output_path = str(tmp_path / "predictions")
    report = training.train_next_day_model(
        spark, hours, str(tmp_path / "model"), output_path, split_time
    )
    observed = to_pandas(STATION_HOURS.read(spark, hours))
    observed["truth"] = later(observed, "pm25", 24)
    held_out = observed[(observed.hour_start >= split_time) & observed.truth.notna()]
    forecast = to_pandas(
        training.NEXT_DAY_PREDICTIONS.read(spark, output_path).dropna()
    )
    scored = forecast.merge(held_out, "outer", STATION_HOUR_KEY)

    assert scored.actual_pm25.equals(scored.truth) and scored.current_pm25.equals(
        scored.pm25
    )
    model_mae, baseline_mae = (
        (scored[name] - scored.truth).abs().mean()
        for name in ("predicted_pm25", "pm25")
    )
    assert model_mae <= 0.9 * baseline_mae and scored.predicted_pm25.min() >= 0
    assert scored.predicted_pm25.rank().corr(scored.truth.rank()) >= 0.2
    assert (report["model_mae"], report["no_change_mae"]) == pytest.approx(
        (model_mae, baseline_mae)
    )
    assert (
        list(LinearModel.load(spark, str(tmp_path / "model")).weights)
        == next_day.FEATURES
    )

    training.predict_next_day(
        spark, hours, str(tmp_path / "model"), str(tmp_path / "again"), split_time
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "again")), spark.read.parquet(output_path)
    )


def test_hazard_risk_ranks_well_and_beats_the_base_rate(spark, hours, tmp_path):
    split_time = datetime(2026, 4, 2)
    output_path = str(tmp_path / "risks")
    report = training.train_hazard_risk_model(
        spark, hours, str(tmp_path / "model"), output_path, split_time
    )
    observed = to_pandas(STATION_HOURS.read(spark, hours))
    future_peak = pd.concat(
        [later(observed, "pm25_max", lead) for lead in range(1, 7)], axis=1
    ).max(axis=1)
    examples = observed.assign(truth=future_peak > 150)[
        (observed.pm25_max <= 150) & future_peak.notna()
    ]
    base_rate = examples.truth[examples.hour_start < datetime(2026, 4, 1, 18)].mean()
    risks = to_pandas(training.HAZARD_RISKS.read(spark, output_path).dropna())
    scored = risks.merge(
        examples[examples.hour_start >= split_time], "outer", STATION_HOUR_KEY
    )

    assert (
        scored.became_hazardous.equals(scored.truth) and scored.risk.between(0, 1).all()
    )
    positives = scored.truth.sum()
    roc_auc = (scored.risk.rank()[scored.truth].mean() - (positives + 1) / 2) / (
        len(scored) - positives
    )
    model_mse, baseline_mse = (
        ((risk - scored.truth) ** 2).mean() for risk in (scored.risk, base_rate)
    )
    assert positives >= 50 and roc_auc >= 0.72 and model_mse < baseline_mse
    metrics = report["roc_area"], report["model_mse"], report["base_rate_mse"]
    assert metrics == pytest.approx((roc_auc, model_mse, baseline_mse), rel=1e-3)

    training.predict_hazard_risk(
        spark, hours, str(tmp_path / "model"), str(tmp_path / "again"), split_time
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "again")), spark.read.parquet(output_path)
    )


@pytest.mark.parametrize("model", [next_day, hazard_risk])
def test_features_do_not_leak_future_pollution(spark, hours, model):
    cutoff = utc_literal(datetime(2026, 3, 29, 9))
    observed = STATION_HOURS.read(spark, hours).where(
        col("hour_start") < utc_literal(datetime(2026, 3, 31))
    )
    overrides = {
        name: when(col("hour_start") > cutoff, 999.0).otherwise(col(name))
        for name in ("pm25", "pm25_max")
    }
    original, perturbed = (
        model.examples(df)
        .where(col("hour_start") <= cutoff)
        .select(*STATION_HOUR_KEY, *model.FEATURES)
        for df in (observed, observed.withColumns(overrides))
    )
    assert_same_table(original, perturbed)


@pytest.fixture(scope="module")
def passing_smoke(spark):
    """Ten days of smoke episodes that build for a few hours, then clear. All stations have gaps; one reads only zero."""
    rng, rows = Random(1), []
    for station, baseline in enumerate([0.0, 5.0, 10.0, 15.0, 20.0, 25.0, 30.0, 35.0]):
        peaks = rng.sample(range(240), 5) if baseline else []
        for hour in rng.sample(range(240), 220):
            level = baseline + max(
                [300 / 1.4 ** (peak - hour) for peak in peaks if 0 <= peak - hour < 9],
                default=0,
            )
            time = START + timedelta(hours=hour)
            rows.append(
                (
                    f"loc_{station}",
                    time,
                    station * 10.0,
                    -179.9,
                    level,
                    level,
                    0.0,
                    0.0,
                    0.0,
                    None,
                )
            )
    return create_df(spark, rows, STATION_HOURS.schema)


def test_next_day_model_learns_that_smoke_is_transient(passing_smoke):
    examples = materialize(next_day.examples(passing_smoke))
    split_time = START + timedelta(days=6)
    held_out = examples.where(col("hour_start") >= utc_literal(split_time))
    errors = next_day.errors(
        next_day.predict(held_out, next_day.train(examples, split_time))
    )
    assert errors["model_mae"] < 0.7 * errors["no_change_mae"]


def test_hazard_risk_learns_that_smoke_builds_up(passing_smoke):
    examples = materialize(hazard_risk.examples(passing_smoke))
    split_time = START + timedelta(days=6)
    train_df = hazard_risk.select_training_examples(examples, split_time)
    risks = hazard_risk.predict(
        examples.where(col("hour_start") >= utc_literal(split_time)),
        hazard_risk.train(train_df),
    )
    assert hazard_risk.quality(risks, train_df)["roc_area"] > 0.9


def test_daily_profiles_cluster_by_solar_time_regardless_of_scale(spark):
    hourly, stations = [], []
    for index, longitude in enumerate([-179.9, -97.5, 0.0, 7.5, 82.5, 180.0] * 4):
        peak_hour = 6 * (index // 6)
        station_id = f"{index // 6}-{index}"
        stations.append((station_id, longitude))
        for hour in range(5 * 24):
            is_peak = (hour + np.floor(longitude / 15 + 0.5)) % 24 == peak_hour
            level = 900.0 if hour == index else (1.0 + index) * (4 if is_peak else 1)
            hourly.append(
                (station_id, "pm25", START + timedelta(hours=hour), level, level)
            )
    hourly += [
        ("dead", "pm25", START + timedelta(hours=hour), 0.0, 0.0)
        for hour in range(5 * 24)
    ]
    hourly_schema = "station_id string, parameter string, hour_start timestamp, mean_value double, max_value double"
    stations_df = create_df(
        spark, [*stations, ("dead", 0.0)], "station_id string, longitude double"
    )
    profiles_df = materialize(
        profiles.daily_profiles(create_df(spark, hourly, hourly_schema), stations_df)
    )
    actual = to_pandas(profiles.assign_clusters(profiles_df))
    assert (
        len(actual) == 24
        and actual.cluster.nunique()
        == len(set(zip(actual.station_id.str[0], actual.cluster)))
        == 4
    )


def test_models_fall_back_without_training_examples(spark, folders):
    before_all_data = datetime(2020, 1, 1)
    forecast = to_pandas(
        predictions.pm25_next_day_model(spark, folders["awkward"], before_all_data)
    )
    assert len(forecast) and forecast.predicted_pm25.equals(forecast.current_pm25)
    risks = to_pandas(
        predictions.hazard_risk_model(spark, folders["awkward"], before_all_data)
    )
    assert len(risks) and (risks.risk == 0.5).all()


def test_stations_are_assigned_to_nearest_centroid(spark):
    folder = data_folder("sf0.1")
    medians_sql = f"""
        SELECT station_id, (hour(hour_start) + floor(longitude / 15 + 0.5)::INT + 48) % 24 AS solar_hour,
            median(mean_value) AS median
        FROM ({sql.statement("hourly_means")}) JOIN ({sql.statement("dim_station")}) USING (station_id)
        WHERE parameter = 'pm25' AND max_value <= 150
        GROUP BY ALL HAVING count(*) >= 4
    """
    medians = (
        run_sql(folder, medians_sql)
        .to_pandas()
        .pivot(index="station_id", columns="solar_hour", values="median")
    )
    medians = medians[medians.mean(axis=1) > 0].dropna()
    actual = (
        to_pandas(predictions.station_profile_clusters(spark, folder))
        .set_index("station_id")
        .sort_index()
    )
    assert actual.index.equals(medians.index) and np.allclose(
        actual.level, medians.mean(axis=1)
    )

    normalized = medians.div(actual.level, axis=0)
    centroids = normalized.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        normalized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.98
    assert (actual.distance**2).sum() <= 0.6 * (
        (normalized - normalized.mean()) ** 2
    ).to_numpy().sum()


def test_returns_no_clusters_when_no_station_has_enough_days(spark, folders):
    assert predictions.station_profile_clusters(spark, folders["awkward"]).isEmpty()
