"""Flatten raw responses from the hourly API poll into readings and format them for a keyed stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    struct,
    to_date,
    to_json,
    transform,
    try_variant_get,
    when,
)

from plumehouse.functions.air import STANDARD_UNIT
from plumehouse.functions.json_values import (
    json_integer,
    json_number,
    json_string,
    parse_strict_object,
)
from plumehouse.functions.values import lookup
from plumehouse.operators.columns import compute_once
from plumehouse.schemas import READING

# The API's code for each polled pollutant.
PARAMETER_CODES = {2: "pm25", 1: "pm10", 5: "o3", 8: "no2", 3: "so2", 6: "co"}

FEED_NAME = "api_poll"
OUTCOMES = ["read", "failed", "unknown_parameter", "unreadable"]
FETCH_ORDER = ["fetched_at", "page_id", "result_index"]

# Schema of a page's results. Leaf fields stay variants so that a JSON type mismatch nulls only that field, instead
# of coercing the value or invalidating the whole element or page.
RESULTS_SCHEMA = """
    array<struct<
        locationsId: variant,
        value: variant,
        coordinates: struct<latitude: variant, longitude: variant>,
        datetime: struct<utc: variant>
    >>
"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page, adding its ``outcome`` (one of ``OUTCOMES``) and, on success, its ``results``."""
    succeeded = col("http_status").eqNullSafe(200)
    outcome = (
        when(~succeeded, "failed")
        .when(col("parameter").isNull(), "unknown_parameter")
        .when(col("document").isNull(), "unreadable")
        .otherwise("read")
    )
    results = when(
        col("outcome") == "read",
        try_variant_get("document", "$.results", RESULTS_SCHEMA),
    )
    return (
        compute_once(pages, document=when(succeeded, parse_strict_object(col("body"))))
        .withColumn("parameter", lookup(PARAMETER_CODES, col("parameter_code")))
        .withColumn("outcome", outcome)
        .withColumn("results", results)
        .drop("body", "document")
    )


def cast_results(parsed_pages: DataFrame, source_name: str = FEED_NAME) -> DataFrame:
    """Convert each element of a page's ``results`` to a struct of the ten reading fields."""

    def to_reading(result: Column) -> Column:
        location_id = coalesce(
            json_integer(result["locationsId"]).cast("string"), lit("unknown")
        )
        return struct(
            concat(lit("loc_"), location_id).alias("location"),
            "parameter",
            json_number(result["value"]).alias("value"),
            lit(STANDARD_UNIT).alias("unit"),
            coalesce(json_string(result["datetime"]["utc"]), lit("")).alias(
                "timestamp"
            ),
            json_number(result["coordinates"]["latitude"]).alias("latitude"),
            json_number(result["coordinates"]["longitude"]).alias("longitude"),
            lit("").alias("country"),
            lit("").alias("city"),
            lit(source_name).alias("source_name"),
        )

    return parsed_pages.withColumn("results", transform("results", to_reading))


def explode_readings(typed_pages: DataFrame) -> DataFrame:
    """Explode ``cast_results`` output into readings with their page and result index, dropping null values."""
    results = typed_pages.select(
        "fetched_at", "page_id", posexplode("results").alias("result_index", "reading")
    )
    return results.select(*FETCH_ORDER, "reading.*").filter(col("value").isNotNull())


def to_keyed_records(readings: DataFrame) -> DataFrame:
    """Serialize readings to a ``key`` (the location) and a ``value`` (one JSON line) for a message broker sink.

    A range-partitioned sort keeps each location's records contiguous and in fetch order, while allowing a hot key to
    span several tasks.
    """
    json_line = concat(
        to_json(struct(*READING.names), {"ignoreNullFields": "false"}), lit("\n")
    )
    records = readings.select(
        col("location").alias("key"), json_line.alias("value"), *FETCH_ORDER
    )
    return records.orderBy("key", *FETCH_ORDER)


def poll_outcomes(parsed_pages: DataFrame) -> DataFrame:
    """Count pages and results by fetch date, parameter code, HTTP status and outcome."""
    return parsed_pages.groupBy(
        to_date("fetched_at").alias("fetch_date"),
        "parameter_code",
        "http_status",
        "outcome",
    ).agg(
        count("*").alias("pages"),
        F.sum(coalesce(array_size("results"), lit(0))).alias("results"),
    )
