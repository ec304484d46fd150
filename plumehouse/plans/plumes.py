"""Forecast PM2.5 from smoke plumes at the end of every hour, using only the data available at that time."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    hypot,
    lit,
    sqrt,
)

from plumehouse.functions import air
from plumehouse.functions.times import HOUR, cycle_start, hour_start, period_index
from plumehouse.operators.lookup import attach
from plumehouse.operators.spatial import join_within_km
from plumehouse.plans.readings import (
    deduplicate_readings,
    standardise,
    filter_timestamped,
)
from plumehouse.plans.trajectories import hourly_pm25_by_cell, forecast_trajectories
from plumehouse.schemas import CELL, CYCLE, POSITION
from plumehouse.sources.scratch import materialize, materialize_all

# Strength of the prior on the regression weights: the number of pseudo-observations and their excess in ug/m3.
_PRIOR_CASES, _PRIOR_EXCESS = 16, 50.0

_ISSUE_KEY = ["lead_hours", "issue_hour"]


@dataclass(frozen=True)
class PuffModel:
    """Gaussian puff dispersion model. A puff starts about one grid cell wide, then spreads and decays over time.

    The default growth rate is 0.5 m/s, the rule of thumb from Heffter (1965) for horizontal dispersion.
    """

    initial_sigma_km: float = 15.0
    growth_kmh: float = 1.8
    lifetime_hours: float = 48.0
    edge_in_sigmas: float = 3.0

    def reach_km(self, hours: int) -> float:
        return self.edge_in_sigmas * math.hypot(
            self.initial_sigma_km, self.growth_kmh * hours
        )

    def sigma_km(self, hours: Column) -> Column:
        return hypot(lit(self.initial_sigma_km), self.growth_kmh * hours)

    def remaining_share(self, hours: Column, distance_km: Column) -> Column:
        """Return the concentration at a distance from the puff's centre, as a fraction of the initial concentration."""
        sigma = self.sigma_km(hours)
        dilution = F.pow(self.initial_sigma_km / sigma, 2)
        return dilution * exp(
            -F.pow(distance_km / sigma, 2) / 2 - hours / self.lifetime_hours
        )


def hourly_levels_as_of(raw_readings: DataFrame) -> DataFrame:
    """Return each cell's hourly ``pm25`` as of the end of the hour, and its ``background`` (rolling 24-hour minimum)."""
    readings = filter_timestamped(
        standardise(
            deduplicate_readings(raw_readings.filter(col("parameter") == "pm25"))
        )
    )
    levels = hourly_pm25_by_cell(
        readings.filter(hour_start("arrived_at") <= hour_start("timestamp"))
    )
    window_24h = (
        Window.partitionBy(*CELL)
        .orderBy(period_index("hour_start", HOUR))
        .rangeBetween(-23, 0)
    )
    return materialize(levels.withColumn("background", F.min("pm25").over(window_24h)))


def plume_forecast(
    levels: DataFrame,
    weather: DataFrame,
    steps: int = 12,
    model: PuffModel = PuffModel(),
) -> DataFrame:
    """Forecast PM2.5 for the grid cells in the path of smoke, per ``issue_hour`` and lead time.

    Each hazardous row from ``hourly_levels_as_of`` releases a puff of its excess over the background, advected by the
    forecast wind; ``weather`` should be refined with all lead times. Neighbouring cells measure the same smoke, so
    ``smoke_pm25`` is the maximum over puffs rather than their sum. ``expected_pm25`` blends that with the cell's own
    measurement, using weights fitted on earlier forecasts whose outcome has been observed.

    There is no look-ahead: cycles that start after ``issue_hour`` and readings that arrive after it ends are not used.
    """
    releases = levels.filter(col("pm25") > air.HAZARD_LIMIT).withColumnsRenamed(
        dict(zip(CELL, POSITION))
    )
    cells = (
        weather.groupBy(*CELL)
        .agg(F.min(cycle_start(*map(col, CYCLE))).alias("known_since"))
        .dropna()
    )
    puffs, cells = materialize_all(
        forecast_trajectories(releases, weather, steps).filter("step > 0"), cells
    )

    age = col("step")
    distance = col("distance_km")
    smoke = (col("pm25") - col("background")) * model.remaining_share(age, distance)
    plumes = (
        join_within_km(puffs, POSITION, cells, CELL, model.reach_km(steps))
        .filter(
            (distance <= model.edge_in_sigmas * model.sigma_km(age))
            & (col("known_since") <= col("hour_start"))
        )
        .groupBy(
            "hour_start",
            age.alias("lead_hours"),
            col("position_time").alias("forecast_time"),
            *CELL,
        )
        .agg(
            count("*").alias("plumes"),
            F.max(smoke).alias("smoke_pm25"),
            F.min("background").alias("upwind"),
        )
        .join(levels, [*CELL, "hour_start"], "left")
        .withColumn("background", coalesce("background", "upwind"))
        .withColumnsRenamed({"hour_start": "issue_hour", "pm25": "measured_pm25"})
    )
    metrics = ["plumes", "measured_pm25", "smoke_pm25", "expected_pm25"]
    return _with_expected_pm25(materialize(plumes), levels).select(
        "issue_hour", "lead_hours", "forecast_time", *CELL, *metrics
    )


def plume_skill(forecast: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute error metrics per lead time for ``plume_forecast`` and a persistence (no-change) baseline.

    A case is a cell with measurements in both the issue hour and the forecast hour.
    """
    cases = _join_observations(forecast, levels)
    error, baseline_error = (
        col(name) - col("outcome") for name in ("expected_pm25", "measured_pm25")
    )
    return cases.groupBy("lead_hours").agg(
        count("*").alias("cases"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        avg(F.abs(baseline_error)).alias("no_change_mae"),
        sqrt(avg(error * error)).alias("rmse"),
        sqrt(avg(baseline_error * baseline_error)).alias("no_change_rmse"),
    )


def _join_observations(forecast: DataFrame, levels: DataFrame) -> DataFrame:
    observations = levels.select(
        *CELL, col("hour_start").alias("forecast_time"), col("pm25").alias("outcome")
    )
    return forecast.filter("measured_pm25 IS NOT NULL").join(
        observations, [*CELL, "forecast_time"]
    )


def _with_expected_pm25(plumes: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``expected_pm25`` from a least-squares regression per lead time on the cell's own excess and incoming smoke.

    The prior weights are 0.5 each. Cells without a measurement use a smoke-only regression with a prior weight of 1.
    """
    own = col("measured_pm25") - col("background")
    smoke = col("smoke_pm25")
    terms = {
        "one": lit(1.0),
        "own": own,
        "smoke": smoke,
        "excess": col("outcome") - col("background"),
    }
    num_cases = col("one_one") + _PRIOR_CASES
    prior = _PRIOR_CASES * _PRIOR_EXCESS**2

    def mean(term: str) -> Column:
        return col(f"one_{term}") / num_cases

    def centred_sum(left: str, right: str) -> Column:
        return col(f"{left}_{right}") - num_cases * mean(left) * mean(right)

    own_own = centred_sum("own", "own") + prior
    smoke_smoke = centred_sum("smoke", "smoke") + prior
    own_excess = centred_sum("own", "excess") + prior / 2
    smoke_excess = centred_sum("smoke", "excess") + prior / 2
    own_smoke = centred_sum("own", "smoke")
    own_term = (own_excess * smoke_smoke - smoke_excess * own_smoke) * (
        own - mean("own")
    )
    smoke_term = (smoke_excess * own_own - own_excess * own_smoke) * (
        smoke - mean("smoke")
    )
    joint_fit = (own_term + smoke_term) / (
        own_own * smoke_smoke - own_smoke * own_smoke
    )
    excess = mean("excess") + coalesce(
        joint_fit, (smoke_excess + prior / 2) / smoke_smoke * (smoke - mean("smoke"))
    )

    fitted = attach(
        plumes, _cumulative_cross_products(plumes, levels, terms), _ISSUE_KEY
    )
    return fitted.withColumn(
        "expected_pm25", col("background") + greatest(excess, lit(0))
    )


def _cumulative_cross_products(
    plumes: DataFrame, levels: DataFrame, terms: dict[str, Column]
) -> DataFrame:
    """Sum the pairwise products of ``terms`` per lead time and issue hour, over the cases observed by that hour."""
    products = {
        f"{left}_{right}": terms[left] * terms[right]
        for left, right in combinations_with_replacement(terms, 2)
    }
    observed = _join_observations(plumes, levels).withColumns(
        {**products, "issue_hour": col("forecast_time")}
    )
    combined = observed.select(*_ISSUE_KEY, *products).unionByName(
        plumes.select(_ISSUE_KEY), allowMissingColumns=True
    )
    sums = (
        combined.groupBy(*_ISSUE_KEY)
        .agg(*[F.sum(name).alias(name) for name in products])
        .fillna(0)
    )
    cumulative_window = Window.partitionBy("lead_hours").orderBy("issue_hour")
    return sums.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in products}
    )
