"""Consumers that evaluate each reading independently: hazard alerts, wind-enriched alerts and guideline exceedances.

They filter before deduplicating, so their state holds only the sequence numbers that triggered an alert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from plumehouse.functions import wind
from plumehouse.operators.temporal import as_of_join
from plumehouse.plans import stream_records
from plumehouse.plans.cells import nearest_cells
from plumehouse.plans.readings import has_position, distinct_positions
from plumehouse.plans.weather import (
    FORECAST_TTL,
    WIND,
    Forecasts,
    forecast_validity_slots,
    wind_components,
)
from plumehouse.schemas import (
    BIGINT,
    CELL,
    DOUBLE,
    ENVELOPE,
    POSITION,
    STRING,
    TIMESTAMP,
    columns,
)
from plumehouse.sources.table import Table
from plumehouse.streaming.consumer import Consumer

_READING_SCHEMA = columns(location=STRING, parameter=STRING, value=DOUBLE)
_SEQUENCED_READING_SCHEMA = columns(columns(sequence_number=BIGINT), _READING_SCHEMA)

ALERTS = Table(columns(ENVELOPE, _READING_SCHEMA, subject=STRING, message=STRING))
EXCEEDANCES = Table(
    columns(
        _SEQUENCED_READING_SCHEMA,
        safe_threshold=DOUBLE,
        times_threshold=DOUBLE,
        health_category=STRING,
        region=STRING,
    )
)
WIND_ALERTS = Table(
    columns(
        _SEQUENCED_READING_SCHEMA,
        forecast_time=TIMESTAMP,
        wind_speed=DOUBLE,
        heading_deg=DOUBLE,
    )
)


def start_hazard_alerts(records: DataFrame, consumer: Consumer) -> StreamingQuery:
    """Append an alert for every hazardous particulate reading."""
    alerts = stream_records.hazard_alerts(stream_records.decode(records)).select(
        ALERTS.schema.names
    )
    return consumer.append_new_records(alerts, ALERTS, "alerts")


def read_hazard_alerts(spark: SparkSession, consumer: Consumer) -> DataFrame:
    return ALERTS.read_if_present(spark, consumer.path("alerts"))


def start_guideline_alerts(
    records: DataFrame, consumer: Consumer, pollutants: DataFrame
) -> StreamingQuery:
    """Append every reading that exceeds its threshold in the pollutant dimension."""
    exceedances = stream_records.guideline_exceedances(
        stream_records.decode(records), pollutants
    )
    return consumer.append_new_records(exceedances, EXCEEDANCES, "exceedances")


def read_guideline_alerts(spark: SparkSession, consumer: Consumer) -> DataFrame:
    return EXCEEDANCES.read_if_present(spark, consumer.path("exceedances"))


def start_wind_alerts(
    records: DataFrame, consumer: Consumer, read_weather: Callable[[], Forecasts]
) -> StreamingQuery:
    """Append hazard alerts enriched with the latest wind forecast for the nearest grid cell, or nulls if there is none.

    Each batch reloads the weather for only its own cells and time range. The grid is loaded once, at startup.
    """
    cells = consumer.keep(read_weather().cells(), "cells")
    u, v = wind_components()

    def enrich_batch(new_alerts: DataFrame, batch_id: int) -> None:
        alerts = consumer.keep(new_alerts, "alerts")
        nearest = nearest_cells(
            distinct_positions(alerts.filter(has_position())), cells, count=1
        ).select(*POSITION, *CELL)
        nearest = consumer.keep(nearest, "nearest")
        min_time, max_time = (
            alerts.agg(agg_fn("timestamp")).scalar() for agg_fn in (F.min, F.max)
        )
        in_time_range = col("forecast_time").between(
            min_time - lit(FORECAST_TTL), max_time
        )
        wind_forecasts = forecast_validity_slots(
            read_weather().at(nearest).having(WIND).filter(in_time_range)
        )
        joined = as_of_join(
            alerts.join(nearest, POSITION, "left"), wind_forecasts, CELL, "timestamp"
        )
        enriched = joined.withColumns(
            {"wind_speed": wind.speed(u, v), "heading_deg": wind.heading_degrees(u, v)}
        )
        consumer.add_batch(enriched, WIND_ALERTS, "alerts", batch_id)

    hazards = stream_records.hazard_alerts(stream_records.decode(records))
    alert_stream = hazards.select(
        *_SEQUENCED_READING_SCHEMA.names, "arrived_at", "timestamp", *POSITION
    )
    return consumer.for_new_records(alert_stream, enrich_batch)


def read_wind_alerts(spark: SparkSession, consumer: Consumer) -> DataFrame:
    return WIND_ALERTS.read_if_present(spark, consumer.path("alerts"))
