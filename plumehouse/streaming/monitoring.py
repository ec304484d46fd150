"""Streaming consumers for platform monitoring: operational alarms and live feed lag."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_seconds,
    to_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from plumehouse.functions.parsing import is_finite
from plumehouse.functions.times import floor_divide
from plumehouse.plans import stream_records
from plumehouse.plans.readings import filter_timestamped
from plumehouse.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, TIMESTAMP, columns
from plumehouse.sources.table import Table, literal_rows
from plumehouse.sources.updates import BatchLog
from plumehouse.streaming.consumer import Consumer


class AlarmRule(NamedTuple):
    """A metric is in alarm for a period if its statistic over that period is above the threshold."""

    metric_name: str
    period_seconds: int
    statistic: Literal["sum", "max"]
    threshold: float


# Maximum lag, in milliseconds, before a consumer is no longer considered live.
LAG_LIMIT_MS = 300_000

# Operational alarms: any failure, excessive consumer lag, or more than 1 GiB scanned in a day.
ALARM_RULES = (
    AlarmRule("failures", 300, "sum", 0),
    AlarmRule("errors", 300, "sum", 0),
    AlarmRule("throttles", 300, "sum", 0),
    AlarmRule("iterator_age_ms", 300, "max", LAG_LIMIT_MS),
    AlarmRule("scanned_bytes", 86_400, "sum", 1_073_741_824),
)

_RULE_SCHEMA = columns(
    metric_name=STRING, period_seconds=BIGINT, statistic=STRING, threshold=DOUBLE
)
_METRIC_WINDOW_SCHEMA = columns(
    resource=STRING,
    metric_name=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    statistic=STRING,
    observed=DOUBLE,
    threshold=DOUBLE,
    points=BIGINT,
)
_LAG_WINDOW_SCHEMA = columns(
    window_start=TIMESTAMP,
    records=BIGINT,
    max_lag_ms=BIGINT,
    mean_lag_ms=DOUBLE,
    lagging_records=BIGINT,
    alarm=BOOLEAN,
)

_METRIC_PARTIALS = BatchLog(_METRIC_WINDOW_SCHEMA, "day")
# Faulty clocks can produce lags of thousands of years, whose sum would overflow a long.
_EXACT_SUM_TYPE = DecimalType(38)
_LAG_PARTIALS = BatchLog(
    columns(
        window_start=TIMESTAMP,
        records=BIGINT,
        max_lag_ms=BIGINT,
        sum_lag_ms=_EXACT_SUM_TYPE,
        lagging_records=BIGINT,
    ),
    "day",
)
ALARM_STATES = Table(
    columns(_METRIC_WINDOW_SCHEMA, in_alarm=BOOLEAN, day=DATE), ("day",)
)
LAG_WINDOWS = Table(columns(_LAG_WINDOW_SCHEMA, day=DATE), ("day",))


def start_metric_alarms(
    points: DataFrame, consumer: Consumer, rules: Sequence[AlarmRule] = ALARM_RULES
) -> StreamingQuery:
    """Start a query that maintains the alarm state for each resource, metric and period.

    A point counts toward its own period no matter how late it arrives, so a watermark can't be used. Instead, each
    batch stores its partial sums and maxima, and the affected day partitions are recomputed from those.
    """
    for rule in rules:
        if rule.statistic not in ("sum", "max") or rule.period_seconds <= 0:
            raise ValueError(
                f"a rule needs a positive period and the statistic 'sum' or 'max': {rule}"
            )
    partials_path = consumer.path("parts")
    period = col("period_seconds")
    start = floor_divide(unix_seconds("recorded_at"), period) * period
    windowed_df = (
        points.filter(is_finite(col("value")))
        .join(
            literal_rows(points.sparkSession, _RULE_SCHEMA, dict.fromkeys(rules)),
            "metric_name",
        )
        .withColumns(
            {
                "window_start": timestamp_seconds(start),
                "window_end": timestamp_seconds(start + period),
            }
        )
        .withColumns(
            {"observed": col("value"), "points": lit(1), "day": to_date("window_start")}
        )
    )

    def evaluate_alarms(batch_df: DataFrame, batch_id: int) -> None:
        _METRIC_PARTIALS.write(
            _merge_metric_partials(batch_df), partials_path, batch_id
        )
        windows_df = _merge_metric_partials(
            _METRIC_PARTIALS.days_of(batch_df, partials_path)
        )
        states_df = windows_df.withColumn(
            "in_alarm", col("observed") > col("threshold")
        )
        ALARM_STATES.overwrite_partitions(states_df, consumer.path("alarms"))

    return consumer.for_each_batch(
        windowed_df.select(*_METRIC_WINDOW_SCHEMA.names, "day"), evaluate_alarms
    )


def read_alarms(spark: SparkSession, consumer: Consumer) -> DataFrame:
    """Return the metric windows that are in alarm."""
    return (
        ALARM_STATES.read_if_present(spark, consumer.path("alarms"))
        .filter("in_alarm")
        .select(_METRIC_WINDOW_SCHEMA.names)
    )


def start_lag_watch(
    records: DataFrame, consumer: Consumer, window: str = "5 minutes"
) -> StreamingQuery:
    """Start a query that tracks the lag between event time and arrival time, per arrival window.

    As with the alarms, each batch stores its partial aggregates, so a record counts no matter how late its file lands.
    """
    lag_ms = col("lag_ms")
    partials_path = consumer.path("parts")
    delay = floor_divide(unix_micros("arrived_at") - unix_micros("timestamp"), 1000)
    lag_df = filter_timestamped(stream_records.decode(records)).select(
        "sequence_number", "arrived_at", delay.alias("lag_ms")
    )

    def update_lag_windows(new_records_df: DataFrame, batch_id: int) -> None:
        per_record_df = new_records_df.select(
            F.window("arrived_at", window)["start"].alias("window_start"),
            lit(1).alias("records"),
            lag_ms.alias("max_lag_ms"),
            lag_ms.cast(_EXACT_SUM_TYPE).alias("sum_lag_ms"),
            (lag_ms > LAG_LIMIT_MS).cast("int").alias("lagging_records"),
        )
        partials_df = consumer.keep(
            _merge_lag_partials(
                per_record_df.withColumn("day", to_date("window_start"))
            ),
            "windows",
        )
        _LAG_PARTIALS.write(partials_df, partials_path, batch_id)
        mean_lag = col("sum_lag_ms").cast("double") / col("records")
        windows_df = _merge_lag_partials(
            _LAG_PARTIALS.days_of(partials_df, partials_path)
        )
        updated_df = windows_df.withColumns(
            {"mean_lag_ms": mean_lag, "alarm": col("lagging_records") > 0}
        )
        LAG_WINDOWS.overwrite_partitions(updated_df, consumer.path("lag"))

    return consumer.for_new_records(lag_df, update_lag_windows)


def read_lag_windows(spark: SparkSession, consumer: Consumer) -> DataFrame:
    return LAG_WINDOWS.read_if_present(spark, consumer.path("lag")).drop("day")


def _merge_metric_partials(partials_df: DataFrame) -> DataFrame:
    """Merge metric points or partial aggregates into one row per metric window."""
    group_keys = [
        name
        for name in _METRIC_WINDOW_SCHEMA.names
        if name not in ("observed", "points")
    ]
    observed = when(col("statistic") == "sum", F.sum("observed")).otherwise(
        F.max("observed")
    )
    return partials_df.groupBy(*group_keys, "day").agg(
        observed.alias("observed"), F.sum("points").alias("points")
    )


def _merge_lag_partials(partials_df: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("records", "sum_lag_ms", "lagging_records")
    ]
    return partials_df.groupBy("window_start", "day").agg(
        F.max("max_lag_ms").alias("max_lag_ms"), *sums
    )
