"""Parse the bulk CSV archive into raw string rows, then split them into typed history and quarantined rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_csv,
    inline,
    lit,
    month,
    regexp_replace,
    struct,
    when,
    year,
)

from plumehouse.functions import air
from plumehouse.functions.parsing import parse_instant, parse_integer, parse_number
from plumehouse.operators.columns import compute_once
from plumehouse.plans.readings import READING_KEY, filter_timestamped
from plumehouse.schemas import HISTORY_ROWS

HISTORY_SUFFIX = ".csv.gz"

# The archive's sentinel for a missing measurement, and its notation for the standard unit.
MISSING_VALUE_SENTINEL = -999.0
ARCHIVE_UNIT = "µg/m³"


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse files split into ``LINES`` into nine raw string columns. Missing and empty fields become null."""
    data = lines.withColumn("piece", regexp_replace("piece", "\r?\n", "")).filter(
        "place > 0 AND piece != ''"
    )
    return data.select(
        from_csv("piece", HISTORY_ROWS.simpleString(), {"escape": '"'}).alias("row")
    ).select("row.*")


def validate_rows(raw: DataFrame) -> DataFrame:
    """Add the parsed values used for validation and a ``reason``: the first failed check, or null for valid rows."""
    parsed = compute_once(
        raw,
        site=parse_integer(col("location_id")),
        instant=parse_instant(col("datetime"), zone_required=True),
        number=parse_number(col("value")),
    )
    return parsed.withColumn(
        "reason",
        when(parse_number(col("parameter")).isNotNull(), "misaligned")
        .when(coalesce("parameter", lit("")) == "", "no_parameter")
        .when(col("site").isNull(), "bad_location_id")
        .when(col("instant").isNull(), "bad_datetime")
        .when(col("number").isNull(), "bad_value")
        .when(col("number") == MISSING_VALUE_SENTINEL, "sentinel"),
    )


def refine_history(raw: DataFrame) -> DataFrame:
    """Return the valid archive rows, typed and in UTC, without deduplication or unit conversion."""
    return (
        validate_rows(raw)
        .filter(col("reason").isNull())
        .select(
            col("site").alias("location_id"),
            parse_integer(col("sensors_id")).alias("sensors_id"),
            "location",
            col("instant").alias("timestamp"),
            parse_number(col("lat")).alias("latitude"),
            parse_number(col("lon")).alias("longitude"),
            "parameter",
            when(col("units") == ARCHIVE_UNIT, air.STANDARD_UNIT)
            .otherwise(col("units"))
            .alias("unit"),
            col("number").alias("value"),
            year("instant").alias("year"),
            month("instant").alias("month"),
        )
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Return the distinct invalid rows unmodified, each with its rejection reason and occurrence count."""
    rejected = validate_rows(raw).filter(col("reason").isNotNull())
    return rejected.groupBy(*HISTORY_ROWS.names, "reason").agg(
        count("*").alias("copies")
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count the values in each raw column that are missing or cannot be parsed as the expected type.

    The quarantine records only a row's first error and ignores optional columns. This counts all errors in one scan.
    """
    expected_types = {
        "location_id": ("bigint", parse_integer),
        "sensors_id": ("bigint", parse_integer),
        "datetime": ("timestamp", partial(parse_instant, zone_required=True)),
        "lat": ("double", parse_number),
        "lon": ("double", parse_number),
        "value": ("double", parse_number),
    }

    def profile_column(name: str) -> Column:
        text = col(name)
        type_name, parse = expected_types.get(name, ("string", lambda x: x))
        return struct(
            lit(name).alias("column_name"),
            lit(type_name).alias("meant_type"),
            count("*").alias("total_rows"),
            count_if(text.isNull() | (text == "")).alias("missing_rows"),
            count_if((text != "") & parse(text).isNull()).alias("unreadable_rows"),
        )

    return raw.agg(
        array(*map(profile_column, HISTORY_ROWS.names)).alias("columns")
    ).select(inline("columns"))


def union_with_live(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Union archived and live readings in the live feed's format and deduplicate, preferring live readings."""
    archived = history.withColumns(
        {"location": concat(lit("loc_"), "location_id"), **air.standard_unit_columns()}
    )
    combined = (
        filter_timestamped(readings)
        .select(
            *READING_KEY, "value", "unit", "record_id", lit(False).alias("archived")
        )
        .unionByName(
            archived.select(*READING_KEY, "value", "unit", lit(True).alias("archived")),
            allowMissingColumns=True,
        )
    )
    precedence = struct("archived", "record_id", "value", col("unit").isNull(), "unit")
    merged = combined.groupBy(*READING_KEY).agg(
        F.min(precedence).alias("winner"), F.max("archived").alias("in_archive")
    )
    return merged.select(
        *READING_KEY,
        "winner.value",
        "winner.unit",
        when(col("winner.archived"), "history").otherwise("live").alias("origin"),
        (col("in_archive") & ~col("winner.archived")).alias("in_both"),
    )
