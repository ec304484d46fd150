"""Stateful consumers that track hazard episodes and alert transitions (raised or cleared).

State is a table that each batch merges into with ordinary joins and aggregates. Per-key state functions would send
all of a sensor's rows in a batch to one task, and session windows could not emit an episode until it has ended.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from plumehouse.functions import air
from plumehouse.functions.times import period_index
from plumehouse.operators.ranking import first_per_group
from plumehouse.operators.sequences import Ordering, with_running_aggregate
from plumehouse.plans.quality import LATE_AFTER
from plumehouse.plans.readings import READING_KEY
from plumehouse.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    SERIES,
    STRING,
    TIMESTAMP,
    columns,
)
from plumehouse.session import run_concurrently
from plumehouse.sources.table import Table
from plumehouse.streaming.consumer import Consumer
from plumehouse.streaming.source import ARRIVAL_ORDER, RETENTION
from plumehouse.streaming.unique import deduplicate_and_store, extract_measurements

# Maximum gap between consecutive hazardous readings in the same episode.
EPISODE_GAP = timedelta(hours=2)

EPISODES = Table(
    columns(
        location=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        readings=BIGINT,
        peak_value=DOUBLE,
    )
)
_EPISODE_STATE = Table(columns(EPISODES.schema, is_final=BOOLEAN))

_LAST_READING_SCHEMA = columns(
    location=STRING, parameter=STRING, timestamp=TIMESTAMP, value=DOUBLE
)
TRANSITIONS = Table(
    columns(columns(sequence_number=BIGINT), _LAST_READING_SCHEMA, transition=STRING)
)
ALERT_STATE = Table(columns(_LAST_READING_SCHEMA, raised_at=TIMESTAMP))


def start_hazard_episodes(records: DataFrame, consumer: Consumer) -> StreamingQuery:
    """Maintain a table of hazard episodes per location, including open episodes.

    An episode is evicted from the state once the stream has advanced so far that no on-time reading could extend it.
    """

    def update_episodes(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hazards = deduplicate_and_store(batch, batch_id, consumer).filter(
            (col("batch") == batch_id) & air.is_hazardous()
        )
        open_episodes = (
            consumer.state_before(spark, _EPISODE_STATE, batch_id)
            .filter(~col("is_final"))
            .drop("is_final")
        )
        eviction_cutoff = batch.agg(F.max("arrived_at")).scalar() - lit(
            RETENTION + LATE_AFTER + EPISODE_GAP
        )
        merged = _merge_episodes(
            open_episodes.unionByName(_build_partial_episodes(hazards))
        )
        flagged = merged.withColumn(
            "is_final", coalesce(col("ended_at") < eviction_cutoff, lit(False))
        )
        state = consumer.save_state(flagged, _EPISODE_STATE, batch_id)
        run_concurrently(
            spark,
            lambda: consumer.add_batch(
                state.filter(col("is_final")), EPISODES, "episodes", batch_id
            ),
            lambda: consumer.add_batch(
                state.filter(~col("is_final")), EPISODES, "episodes", "open"
            ),
        )

    return consumer.for_each_batch(
        extract_measurements(records).filter(air.is_particulate()), update_episodes
    )


def read_hazard_episodes(spark: SparkSession, consumer: Consumer) -> DataFrame:
    return EPISODES.read_if_present(spark, consumer.path("episodes"))


def start_alert_state(records: DataFrame, consumer: Consumer) -> StreamingQuery:
    """Append a transition whenever a particulate series turns hazardous or clears, and maintain the active alerts."""
    time_order = Ordering.by_time(SERIES, "timestamp")
    is_hazardous = air.is_hazardous()
    is_new = col("sequence_number").isNotNull()
    is_transition = is_new & (
        is_hazardous != coalesce("previous.hazardous", lit(False))
    )
    raised_at = when(is_transition & is_hazardous, col("timestamp")).otherwise(
        col("raised_at")
    )

    def update_alert_state(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_state = consumer.state_before(spark, ALERT_STATE, batch_id)
        batch_keys = batch.select(*SERIES).distinct()
        matched_state, unmatched_state = (
            prev_state.join(batch_keys, SERIES, how) for how in ("semi", "anti")
        )
        # Each series' last accepted reading is unioned in with null arrival columns, so it sorts first by arrival.
        accepted = consumer.keep(
            _drop_out_of_order(
                batch.unionByName(matched_state, allowMissingColumns=True)
            ),
            "accepted",
        )
        status = struct("timestamp", is_hazardous.alias("hazardous"))
        with_previous = consumer.keep(
            with_running_aggregate(accepted, time_order, "previous", "max", status),
            "steps",
        )

        def publish_state() -> None:
            latest = with_previous.groupBy(*SERIES).agg(
                F.max("timestamp").alias("timestamp"),
                max_by("value", "timestamp").alias("value"),
                F.max(raised_at).alias("raised_at"),
            )
            state = consumer.save_state(
                latest.unionByName(unmatched_state), ALERT_STATE, batch_id
            )
            ALERT_STATE.overwrite(state.filter(is_hazardous), consumer.path("active"))

        transitions = with_previous.filter(is_transition).withColumn(
            "transition", when(is_hazardous, "raised").otherwise("cleared")
        )
        run_concurrently(
            spark,
            publish_state,
            lambda: consumer.add_batch(
                transitions, TRANSITIONS, "transitions", batch_id
            ),
        )

    readings = extract_measurements(records).filter(
        air.is_particulate() & (col("timestamp") <= col("arrived_at"))
    )
    return consumer.for_each_batch(readings.drop("unit"), update_alert_state)


def read_transitions(spark: SparkSession, consumer: Consumer) -> DataFrame:
    return TRANSITIONS.read_if_present(spark, consumer.path("transitions"))


def read_active_alerts(spark: SparkSession, consumer: Consumer) -> DataFrame:
    """Read the currently hazardous series, each with its latest reading and the event time that raised the alert."""
    return ALERT_STATE.read_if_present(spark, consumer.path("active"))


def _build_partial_episodes(hazards: DataFrame) -> DataFrame:
    """Pre-aggregate by location and ``EPISODE_GAP`` time bucket, since readings in a bucket always share an episode."""
    partial_episodes = hazards.groupBy(
        "location", period_index("timestamp", EPISODE_GAP)
    ).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        count("*").alias("readings"),
        F.max("value").alias("peak_value"),
    )
    return partial_episodes.select(EPISODES.schema.names)


def _merge_episodes(partial_episodes: DataFrame) -> DataFrame:
    window = Window.partitionBy("location").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_episodes.withColumn(
            "after_pause", col("started_at") > prev_max_end + lit(EPISODE_GAP)
        )
        .withColumn("episode", count_if("after_pause").over(window))
        .groupBy("location", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max("peak_value").alias("peak_value"),
        )
        .drop("episode")
    )


def _drop_out_of_order(readings: DataFrame) -> DataFrame:
    """Drop readings that arrived after another reading of the same series with an equal or later timestamp."""
    arrival = struct(*ARRIVAL_ORDER)
    deduped = first_per_group(readings, READING_KEY, ARRIVAL_ORDER)
    with_min_arrival = with_running_aggregate(
        deduped,
        Ordering.by_time(SERIES, "timestamp"),
        "rival",
        "min",
        arrival,
        over="later",
    )
    return with_min_arrival.filter(
        col("rival").isNull() | (arrival < col("rival"))
    ).drop("rival")
