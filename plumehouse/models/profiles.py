"""Cluster stations by their diurnal PM2.5 profile, such as rush hours, evening heating, work shifts or flat."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from plumehouse.functions.air import HAZARD_LIMIT
from plumehouse.session import run_concurrently

HOURS_PER_DAY = 24

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def daily_profiles(
    hourly: DataFrame, stations: DataFrame, min_days: int = 4
) -> DataFrame:
    """Compute each station's ``profile``: its median PM2.5 per solar hour, normalised by the mean ``level``.

    Hazardous hours are excluded. Solar time makes stations comparable across longitudes. A station needs ``min_days``
    values for every hour of the day.
    """
    solar_offset = floor(col("longitude") / (360 / HOURS_PER_DAY) + 0.5) % HOURS_PER_DAY
    hourly_medians = (
        hourly.filter((col("parameter") == "pm25") & (col("max_value") <= HAZARD_LIMIT))
        .join(stations.select("station_id", "longitude"), "station_id")
        .groupBy(
            "station_id",
            pmod(F.hour("hour_start") + solar_offset, lit(HOURS_PER_DAY)).alias(
                "solar_hour"
            ),
        )
        .agg(F.median("mean_value").alias("median"), count("*").alias("days"))
        .filter(col("days") >= min_days)
    )
    raw_profiles = hourly_medians.groupBy("station_id").agg(
        avg("median").alias("level"),
        sort_array(collect_list(struct("solar_hour", "median")))["median"].alias(
            "medians"
        ),
    )
    return raw_profiles.filter(
        (size("medians") == HOURS_PER_DAY) & (col("level") > 0)
    ).select(
        "station_id",
        "level",
        transform("medians", lambda median: median / col("level")).alias("profile"),
    )


def assign_clusters(profiles: DataFrame, clusters: int = 4) -> DataFrame:
    """Add a ``cluster`` column by running k-means to convergence. Materialize ``profiles``: it is read repeatedly."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    estimators = [
        KMeans(k=clusters, seed=seed, maxIter=200, tol=1e-9, predictionCol="cluster")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: round(model.summary.trainingCost, 6))
        .transform(features_df)
        .drop("features")
    )


def mean_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return the station count and mean profile (centroid) of each cluster."""
    centroid = array(*[avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)])
    return clustered_df.groupBy("cluster").agg(
        count("*").alias("stations"), centroid.alias("mean_profile")
    )


def with_distances(clustered_df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each station with the Euclidean distance from its profile to its cluster centroid."""
    squared_diffs = [
        F.pow(col("profile")[hour] - col("mean_profile")[hour], 2)
        for hour in range(HOURS_PER_DAY)
    ]
    distance = sqrt(sum(squared_diffs)).alias("distance")
    return clustered_df.join(centroids, "cluster").select(
        "station_id", "level", "cluster", distance
    )
