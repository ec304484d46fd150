"""Decoding, routing and alerting for live stream records.

All transformations accept both streaming and batch DataFrames, except ``reconcile_alerts``, which is batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    format_string,
    lit,
    struct,
    try_divide,
    try_parse_json,
    when,
)

from plumehouse.functions import air
from plumehouse.functions.geo import region
from plumehouse.functions.json_values import (
    JSON_WHITESPACE,
    base64_text,
    json_fields,
    parse_strict_object,
)
from plumehouse.functions.parsing import parse_instant
from plumehouse.operators.columns import compute_once
from plumehouse.operators.lookup import join_summary
from plumehouse.plans.readings import READING_KEY, deduplicate_readings, is_usable
from plumehouse.schemas import ENVELOPE, POSITION, READING, SERIES
from plumehouse.sources.scratch import materialize


def parse_payloads(records: DataFrame) -> DataFrame:
    """Add the decoded ``text`` and parsed ``document``, which is null unless the text is exactly one JSON object."""
    return compute_once(
        records.withColumn("text", base64_text(col("data"))),
        document=parse_strict_object(col("text")),
    )


def decode_all_records(records: DataFrame) -> DataFrame:
    """Decode every record into typed reading fields, with a ``readable`` flag for payloads that parsed.

    A field that is absent or of the wrong JSON type is null, except that location and parameter default to ''.
    """
    is_readable = col("document").isNotNull()
    parsed = parse_payloads(records).withColumns(
        {"readable": is_readable, **json_fields(col("document"), READING)}
    )
    defaults = {name: when(col("readable"), coalesce(name, lit(""))) for name in SERIES}
    return parsed.withColumns(
        {**defaults, "timestamp": parse_instant(col("timestamp"))}
    ).drop("text", "document")


def decode(records: DataFrame) -> DataFrame:
    """Decode records into typed readings with their envelope columns, dropping malformed payloads."""
    return (
        decode_all_records(records)
        .filter("readable")
        .select(*ENVELOPE.names, *READING.names)
    )


def route_for_archive(records: DataFrame) -> DataFrame:
    """Route parseable records to 'archive' as JSON text, and malformed records to 'errors' with the raw payload."""
    is_readable = col("document").isNotNull()
    return parse_payloads(records).select(
        *ENVELOPE.names,
        when(is_readable, btrim("text", lit(JSON_WHITESPACE)))
        .otherwise(col("data"))
        .alias("payload"),
        when(is_readable, "archive").otherwise("errors").alias("destination"),
    )


def parse_archived_readings(archived: DataFrame) -> DataFrame:
    """Parse archived payloads into raw readings, using the sequence number as ``record_id``.

    Unlike live alerting, this accepts quoted numbers such as '151'.
    """
    payloads = archived.filter(col("destination") == "archive").withColumn(
        "document", try_parse_json("payload")
    )
    parsed = payloads.withColumns(
        json_fields(col("document"), READING, quoted_numbers=True)
    )
    return parsed.select(
        col("sequence_number").alias("record_id"),
        "arrived_at",
        *READING.names,
        "ingest_date",
    )


def hazard_alerts(decoded: DataFrame) -> DataFrame:
    """Filter to hazardous readings and add a notification subject and message."""
    notification_columns = {
        "subject": format_string("Hazardous AQI Alert: %s", "location"),
        "message": format_string(
            "Hazardous %s reading of %s detected in %s",
            "parameter",
            "value",
            "location",
        ),
    }
    return decoded.filter(air.is_hazardous()).withColumns(notification_columns)


def guideline_exceedances(decoded: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Return readings that exceed the pollutant dimension's safe threshold, with their region."""
    thresholds = pollutants.select(
        col("pollutant_code").alias("parameter"), "safe_threshold", "health_category"
    )
    standardised = decoded.withColumns(air.standard_unit_columns()).filter(
        air.in_standard_unit()
    )
    return (
        standardised.join(thresholds, "parameter")
        .filter(col("value") > col("safe_threshold"))
        .select(
            "sequence_number",
            "arrived_at",
            *SERIES,
            "value",
            "safe_threshold",
            try_divide("value", "safe_threshold").alias("times_threshold"),
            "health_category",
            region(*map(col, POSITION)).alias("region"),
        )
    )


def reconcile_alerts(alerts: DataFrame, raw_readings: DataFrame) -> DataFrame:
    """Reconcile live alerts against the output of ``parse_archived_readings``, applying the refinement rules to it.

    The ``outcome`` is 'missed' for a hazardous refined reading without an alert, such as one sent in ppm or as text. An
    alert is a 'repeat' if it duplicates an earlier reading, 'dropped' if refinement rejects it, else 'confirmed'.
    """
    alert_value = col("alert_value")
    refined_value = col("refined_value")
    with_refined_value = raw_readings.withColumn(
        "refined_value", when(is_usable(), air.standard_unit_columns()["value"])
    )
    alert_records = alerts.select(
        col("sequence_number").alias("record_id"), col("value").alias("alert_value")
    )
    records = with_refined_value.select(
        "record_id", "arrived_at", *READING_KEY, "refined_value"
    ).join(alert_records, "record_id", "left")
    records = materialize(records).withColumn("reading", struct(*READING_KEY))

    is_hazardous = air.is_particulate() & (refined_value > air.HAZARD_LIMIT)
    candidates = records.filter(alert_value.isNotNull() | is_hazardous).drop(
        "refined_value"
    )
    deduplicated = deduplicate_readings(records.filter(air.is_particulate()))
    deduplicated = deduplicated.select(
        "reading", col("record_id").alias("first_sequence_number"), "refined_value"
    )
    is_first_occurrence = col("record_id") == col("first_sequence_number")
    outcome = (
        when(alert_value.isNull(), "missed")
        .when(~is_first_occurrence, "repeat")
        .when(refined_value.isNull(), "dropped")
        .otherwise("confirmed")
    )
    reconciled = join_summary(candidates, deduplicated, ["reading"]).filter(
        alert_value.isNotNull() | is_first_occurrence
    )
    detail_columns = ["first_sequence_number", "alert_value", "refined_value"]
    return reconciled.select(
        col("record_id").alias("sequence_number"),
        *SERIES,
        *detail_columns,
        outcome.alias("outcome"),
    )
