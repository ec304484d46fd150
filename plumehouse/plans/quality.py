"""Data quality checks for the refined tables, profiling of the raw feed, and schema drift detection."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    map_entries,
    struct,
    to_date,
    transform,
    transform_values,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from plumehouse.functions import air
from plumehouse.functions.json_values import declared_json_type, json_type
from plumehouse.functions.parsing import is_finite, parse_instant
from plumehouse.functions.values import lookup
from plumehouse.operators.lookup import join_summary
from plumehouse.plans.readings import READING_KEY, deduplicate_readings, has_position
from plumehouse.plans.stream_records import parse_payloads
from plumehouse.schemas import READING, STRING, columns
from plumehouse.sources.table import literal_rows

# Sensors are polled hourly, so a reading is late once two polls have missed it.
LATE_AFTER = timedelta(hours=2)

# The HyperLogLog sketches have 2**15 buckets, for a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def run_quality_checks(
    df: DataFrame, table_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Run all of a table's checks in a single scan and return one row per failed check."""
    results = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("check_name"),
            count_if(failure_condition).alias("bad_rows"),
            count("*").alias("total_rows"),
        )
        for name, failure_condition in checks.items()
    ]
    return (
        df.agg(array(*results).alias("results"))
        .select(inline("results"))
        .filter(col("bad_rows") > 0)
    )


def reading_issues(readings: DataFrame) -> DataFrame:
    checks = {
        "null_value": col("value").isNull(),
        "null_timestamp": col("timestamp").isNull(),
        "null_coordinates": col("latitude").isNull() | col("longitude").isNull(),
        "pm25_out_of_range": air.is_pm25_out_of_range(),
    }
    return run_quality_checks(readings, "readings", checks)


def weather_issues(weather: DataFrame) -> DataFrame:
    return run_quality_checks(weather, "weather", {"null_value": col("value").isNull()})


def raw_quality_by_day(raw: DataFrame) -> DataFrame:
    """Count data quality issues in the raw feed per ingest date and source. A row can fail several checks."""
    group_cols = [_ingest_date(), "source_name"]
    checks = {
        "missing_values": ~is_finite(col("value")).eqNullSafe(True),
        "missing_coordinates": ~has_position().eqNullSafe(True),
        "bad_timestamps": col("measured_at").isNull(),
        "pm25_out_of_range": is_finite(col("value")) & air.is_pm25_out_of_range(),
        "late_records": col("arrived_at") > col("measured_at") + lit(LATE_AFTER),
    }
    profile = (
        raw.withColumn("measured_at", parse_instant(col("timestamp")))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("records"),
            *[count_if(check).alias(name) for name, check in checks.items()],
        )
    )
    # Duplicates are total rows minus deduplicated rows. Using row_number would shuffle all copies of a key to one task.
    unique_counts = (
        deduplicate_readings(raw).groupBy(*group_cols).agg(count("*").alias("firsts"))
    )
    return (
        profile.unionByName(unique_counts, allowMissingColumns=True)
        .groupBy("ingest_date", "source_name")
        .agg(
            *[F.sum(name).alias(name) for name in ["records", *checks]],
            (F.sum("records") - coalesce(F.sum("firsts"), lit(0))).alias("repeats"),
        )
    )


def estimate_distinct_counts(
    raw: DataFrame, windows: tuple[int, ...] = (1, 7)
) -> DataFrame:
    """Estimate distinct locations and readings over the trailing ``windows`` (in days) for each ingest date.

    The feed is scanned once to build daily HyperLogLog sketches, which are then merged for each window.
    """
    hashed_keys = {
        "locations": xxhash64("location"),
        "distinct_readings": xxhash64(*READING_KEY, col("timestamp").isNull()),
    }
    sketches = [
        hll_sketch_agg(key, _SKETCH_BITS).alias(name)
        for name, key in hashed_keys.items()
    ]
    daily_sketches = raw.groupBy(_ingest_date()).agg(
        count("*").alias("records"), *sketches
    )
    window_offsets = [
        struct(lit(window_days).alias("window_days"), lit(age).alias("age"))
        for window_days in windows
        for age in range(window_days)
    ]
    return (
        daily_sketches.select("*", inline(array(*window_offsets)))
        .groupBy(date_add("ingest_date", "age").alias("ingest_date"), "window_days")
        .agg(
            F.sum("records").alias("records"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ],
            bool_or(col("age") == 0).alias("had_arrivals"),
        )
        .filter("had_arrivals")
        .drop("had_arrivals")
    )


def find_heavy_hitters(raw: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the locations that account for at least ``min_percent`` of a day's rows.

    Partial aggregation reduces the feed by location and day before any shuffle, so exact counts are cheap enough.
    """
    counts = raw.groupBy(_ingest_date(), "location").agg(
        count("*").alias("estimated_records")
    )
    totals = counts.groupBy("ingest_date").agg(
        F.sum("estimated_records").alias("day_records")
    )
    is_heavy_hitter = col("estimated_records") * 100 >= col("day_records") * min_percent
    return join_summary(counts, totals, ["ingest_date"]).filter(is_heavy_hitter)


def detect_payload_drift(records: DataFrame) -> DataFrame:
    """Compare the top-level fields and JSON types in producer payloads with the declared reading schema."""
    expected_types = {
        field.name: declared_json_type(field.dataType) for field in READING
    }
    documents = parse_payloads(records.distinct()).filter(col("document").isNotNull())
    fields = try_variant_get("document", "$", "map<string, variant>")
    field_types = transform_values(fields, lambda _, value: json_type(value))
    by_schema = documents.groupBy(map_entries(field_types).alias("sent"))
    missing = transform(
        array_except(lit(list(expected_types)), "sent.key"),
        lambda name: struct(name.alias("key"), lit("missing").alias("value")),
    )
    status = (
        when(col("expected_type").isNull(), "unexpected")
        .when(col("found_type").isin("missing", "null"), "absent")
        .when(col("found_type") == col("expected_type"), "ok")
        .otherwise("wrong_type")
    )
    return (
        by_schema.agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
        .select(
            "records",
            "first",
            "last",
            inline(concat("sent", missing)).alias("field_name", "found_type"),
        )
        .withColumn("expected_type", lookup(expected_types, col("field_name")))
        .groupBy("field_name", "found_type", "expected_type", status.alias("status"))
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def detect_catalog_drift(
    declarations: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Find mismatches between manually maintained column declarations and the written ``schemas``, by table name."""
    actual = literal_rows(
        declarations.sparkSession,
        columns(table_name=STRING, column_name=STRING, written_type=STRING),
        [
            (name, field.name.lower(), field.dataType.simpleString())
            for name in schemas
            for field in schemas[name]
        ],
    )
    declared = (
        declarations.filter(col("table_name").isin(list(schemas)))
        .groupBy("table_name", lower("column_name").alias("column_name"))
        .agg(
            count("*").alias("times"), F.min(lower("data_type")).alias("declared_type")
        )
    )
    problem = (
        when(col("times") > 1, "duplicate")
        .when(col("times").isNull(), "undeclared")
        .when(col("written_type").isNull(), "not_written")
        .when(~col("declared_type").eqNullSafe(col("written_type")), "type_mismatch")
    )
    return (
        declared.join(actual, ["table_name", "column_name"], "full")
        .select(
            "table_name",
            "column_name",
            problem.alias("problem"),
            "declared_type",
            "written_type",
        )
        .filter(col("problem").isNotNull())
    )


def _ingest_date() -> Column:
    return to_date("arrived_at").alias("ingest_date")
