"""The six-hourly batch pipeline, from forecast messages and raw readings to the star schema.

Runs are triggered externally; this module only orders the stages, retries them and records the results.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from plumehouse.jobs import (
    Report,
    curate,
    incremental,
    ingest,
    job,
    log,
    quality,
    refine,
)
from plumehouse.plans.fact import InterpolationConfig
from plumehouse.schemas import BIGINT, DOUBLE, INT, STRING, columns
from plumehouse.session import run_concurrently
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.lake import Lake
from plumehouse.sources.table import Table

STAGE_LOG = Table(
    columns(
        stage=STRING,
        stage_order=INT,
        status=STRING,
        rows_written=BIGINT,
        mean_value=DOUBLE,
        raw_rows=BIGINT,
    ),
    format="json",
)
NOTICES = Table(
    columns(run_id=STRING, level=STRING, stage=STRING, message=STRING), format="json"
)

# Groups run in order. Stages within a group are independent and run concurrently.
STAGE_GROUPS = [
    ["decode_latest_cycle"],
    ["refine_weather", "refine_readings"],
    ["quality_report", "curated_fact", "dim_station", "dim_date", "dim_pollutant"],
]
STAGES = [stage for group in STAGE_GROUPS for stage in group]
NON_BLOCKING_STAGE = "quality_report"
# An incremental run starts with this stage.
LANDING_STAGE = "land_readings"

# The column whose mean is recorded in the stage log, as a sanity check on the stage's output.
_METRIC_COLUMN_BY_STAGE = {
    "decode_latest_cycle": "value",
    "refine_weather": "value",
    "refine_readings": "value",
    "curated_fact": "forecast_value",
}
_LOG_LEVELS = {
    "success": logging.INFO,
    "warning": logging.WARNING,
    "failure": logging.ERROR,
}


@job
def scheduled_refresh(
    spark: SparkSession,
    grid_messages: str,
    raw_readings: str,
    lake_root: str,
    run_date: date,
    run_id: str | None = None,
    retries: int = 3,
    first_wait_seconds: float = 60.0,
    all_leads: bool = False,
    method: InterpolationConfig = InterpolationConfig(),
    rebuild: bool = False,
) -> Report:
    """Ingest the latest cycle into the lake's raw weather, update the refined layer and rebuild the curated layer.

    Only new readings and changed cycles are refined. Set ``rebuild`` after editing historical raw readings.
    Reruns are safe, and a failed write leaves the previous table intact. Pass the ``run_id`` of an interrupted run to
    resume after its last completed stage. A failing stage is retried up to ``retries`` times with exponential backoff
    before it fails the run.
    """
    runner = _StageRunner(
        spark,
        grid_messages,
        raw_readings,
        Lake(lake_root),
        run_date,
        all_leads,
        method,
        rebuild,
    )
    return _RunTracker(
        spark, lake_root, run_id or _new_run_id(run_date), retries, first_wait_seconds
    ).complete_all(runner)


@job
def incremental_refresh(
    spark: SparkSession,
    grid_messages: str,
    delivered_readings: str,
    lake_root: str,
    run_date: date,
    run_id: str | None = None,
    retries: int = 3,
    first_wait_seconds: float = 60.0,
    all_leads: bool = False,
    method: InterpolationConfig = InterpolationConfig(),
) -> Report:
    """Land the readings that arrived before the run date in the lake, then run the ``scheduled_refresh`` stages.

    Days missed by earlier runs are backfilled. The fact table is rebuilt, since new weather affects existing facts.
    """
    lake = Lake(lake_root)
    runner = _StageRunner(
        spark,
        grid_messages,
        lake.path("raw_readings"),
        lake,
        run_date,
        all_leads,
        method,
    )
    tracker = _RunTracker(
        spark, lake_root, run_id or _new_run_id(run_date), retries, first_wait_seconds
    )
    tracker.complete(LANDING_STAGE, partial(runner.land_readings, delivered_readings))
    return tracker.complete_all(runner)


def read_stage_log(spark: SparkSession, lake_root: str, run_id: str) -> DataFrame:
    """Return one row per completed stage of a run, with metrics read back from its output and its raw row count."""
    return STAGE_LOG.read_if_present(spark, f"{lake_root}/runs/{run_id}")


def read_notices(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return the success, warning and failure notices of all runs."""
    return NOTICES.read_if_present(spark, f"{lake_root}/notices")


class _StageResult(NamedTuple):
    stored: DataFrame
    raw_rows: int | None = None


@dataclass(frozen=True)
class _StageRunner:
    """Runs each pipeline stage through the method of the same name, reading the output of upstream stages."""

    spark: SparkSession
    grid_messages: str
    raw_readings: str
    lake: Lake
    run_date: date
    all_leads: bool
    method: InterpolationConfig
    rebuild: bool = False

    def land_readings(self, source_path: str) -> _StageResult:
        return self._build(
            "raw_readings", ingest.land_new_readings, source_path, before=self.run_date
        )

    def decode_latest_cycle(self) -> _StageResult:
        raw_weather = self.lake.path("raw_weather")
        report = ingest.decode_latest_cycle(
            self.spark, self.grid_messages, raw_weather, self.run_date
        )
        in_cycle = (col("cycle_date") == report["cycle_date"]) & (
            col("cycle_hour") == report["cycle_hour"]
        )
        return _StageResult(
            ingest.DECODED_WEATHER.read_if_present(self.spark, raw_weather).filter(
                in_cycle
            )
        )

    def refine_weather(self) -> _StageResult:
        options = {"all_leads": self.all_leads, "only_changed": not self.rebuild}
        return self._build(
            "refine_weather",
            refine.refine_weather,
            self.lake.path("raw_weather"),
            **options,
        )

    def refine_readings(self) -> _StageResult:
        job_fn = (
            refine.refine_readings if self.rebuild else incremental.catch_up_readings
        )
        return self._build("refine_readings", job_fn, self.raw_readings)

    def quality_report(self) -> _StageResult:
        issues_path = f"{self.lake.root}/quality"
        quality.check_quality(self.spark, self._readings, self._weather, issues_path)
        return _StageResult(quality.ISSUES.read(self.spark, issues_path))

    def curated_fact(self) -> _StageResult:
        return self._build(
            "curated_fact",
            curate.build_fact,
            self._readings,
            self._weather,
            method=self.method,
        )

    def dim_station(self) -> _StageResult:
        return self._build("dim_station", curate.build_dim_station, self._readings)

    def dim_date(self) -> _StageResult:
        return self._build(
            "dim_date", curate.build_dim_date, self._readings, run_date=self.run_date
        )

    def dim_pollutant(self) -> _StageResult:
        return self._build("dim_pollutant", curate.build_dim_pollutant)

    @property
    def _readings(self) -> str:
        return self.lake.path("refine_readings")

    @property
    def _weather(self) -> str:
        return self.lake.path("refine_weather")

    def _build(
        self,
        table_name: str,
        job_fn: Callable[..., Report],
        *input_paths: str,
        **options: object,
    ) -> _StageResult:
        report = job_fn(self.spark, *input_paths, self.lake.path(table_name), **options)
        return _StageResult(
            self.lake.read(self.spark, table_name), report.get("raw_rows")
        )


@dataclass(frozen=True)
class _RunTracker:
    """Executes the stages of one run, recording its progress and notices."""

    spark: SparkSession
    lake_root: str
    run_id: str
    retries: int
    first_wait_seconds: float

    def complete_all(self, runner: _StageRunner) -> Report:
        for group in STAGE_GROUPS:
            run_concurrently(
                self.spark,
                *[
                    partial(self.complete, name, getattr(runner, name))
                    for name in group
                ],
            )
        self.notify("success", None, "all stages completed")
        return {"run_id": self.run_id}

    def complete(self, name: str, stage: Callable[[], _StageResult]) -> None:
        log_file = HadoopPath(
            self.spark, f"{self.lake_root}/runs/{self.run_id}/{name}.json"
        )
        if log_file.read_text():
            return
        metrics = (
            self._advise(name, stage)
            if name == NON_BLOCKING_STAGE
            else self._insist(name, stage)
        )
        log_file.write_text(
            json.dumps(
                {
                    "stage": name,
                    "stage_order": [LANDING_STAGE, *STAGES].index(name),
                    **metrics,
                }
            )
        )

    def notify(self, level: str, stage: str | None, message: str) -> None:
        log.log(
            _LOG_LEVELS[level], "run %s, %s: %s", self.run_id, stage or level, message
        )
        notice = {
            "run_id": self.run_id,
            "level": level,
            "stage": stage,
            "message": message,
        }
        file_stem = "-".join(filter(None, [self.run_id, level, stage]))
        HadoopPath(self.spark, f"{self.lake_root}/notices/{file_stem}.json").write_text(
            json.dumps(notice)
        )

    def _insist(self, name: str, stage: Callable[[], _StageResult]) -> Report:
        for backoff_seconds in (
            self.first_wait_seconds * 2**attempt for attempt in range(self.retries)
        ):
            try:
                return _collect_stage_metrics(name, stage())
            except Exception:
                log.exception(
                    "stage %s failed; trying again in %g seconds", name, backoff_seconds
                )
                time.sleep(backoff_seconds)
        try:
            return _collect_stage_metrics(name, stage())
        except Exception as error:
            self.notify("failure", name, str(error))
            raise

    def _advise(self, name: str, stage: Callable[[], _StageResult]) -> Report:
        try:
            metrics = _collect_stage_metrics(name, stage())
        except Exception as error:
            self.notify("warning", name, f"the checks could not run: {error}")
            return {"status": "warning", "rows_written": 0, "mean_value": None}
        if metrics["rows_written"]:
            self.notify("warning", name, f"{metrics['rows_written']} issues found")
            return {**metrics, "status": "warning"}
        return metrics


def _new_run_id(run_date: date) -> str:
    return f"{run_date}-{uuid.uuid4().hex[:8]}"


def _collect_stage_metrics(name: str, result: _StageResult) -> Report:
    mean_expr = (
        avg(_METRIC_COLUMN_BY_STAGE[name])
        if name in _METRIC_COLUMN_BY_STAGE
        else lit(None)
    )
    row_count, mean_value = result.stored.agg(count("*"), mean_expr).first()
    return {
        "status": "succeeded",
        "rows_written": row_count,
        "mean_value": mean_value,
        "raw_rows": result.raw_rows,
    }
