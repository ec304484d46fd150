"""Apply corrections from resent readings, keeping the latest record per key rather than the first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, greatest, lit, struct, to_date, when

from plumehouse.operators.ranking import first_per_group
from plumehouse.plans.readings import (
    ARRIVAL_ORDER,
    READING_KEY,
    standardise,
    filter_timestamped,
)

_VERSION_COLUMNS = [*ARRIVAL_ORDER, "value", "unit"]
_AUDIT_COLUMNS = ["previous_value", "action", "merge_id"]


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return the most recently received valid record for each location, parameter and timestamp."""
    latest = first_per_group(
        filter_timestamped(standardise(raw)),
        READING_KEY,
        [desc(name) for name in ARRIVAL_ORDER],
    )
    return latest.select(
        *READING_KEY, *_VERSION_COLUMNS, to_date("timestamp").alias("reading_date")
    )


def merge_versions(
    existing: DataFrame, incoming: DataFrame, merge_id: str
) -> DataFrame:
    """Upsert ``get_latest_versions`` output into ``existing``, recording the merge action on each affected row.

    The merge is idempotent: a record that is already stored leaves its row unchanged. Both sides have one row per
    key, so the join cannot be skewed.
    """
    keys = [*READING_KEY, "reading_date"]
    old, new = col("old"), col("new")
    latest = greatest(old, new)
    action = (
        when(old.isNull(), "inserted")
        .when(
            (latest["value"] == old["value"]) & latest["unit"].eqNullSafe(old["unit"]),
            "confirmed",
        )
        .otherwise("updated")
    )
    audit = struct(
        old["value"].alias("previous_value"),
        action.alias("action"),
        lit(merge_id).alias("merge_id"),
    )
    return (
        existing.select(
            *keys,
            struct(*_VERSION_COLUMNS).alias("old"),
            struct(*_AUDIT_COLUMNS).alias("audit"),
        )
        .join(
            incoming.select(*keys, struct(*_VERSION_COLUMNS).alias("new")), keys, "full"
        )
        .withColumns(
            {
                "winner": latest,
                "audit": when(new.isNull() | (new == old), col("audit")).otherwise(
                    audit
                ),
            }
        )
        .select(*keys, "winner.*", "audit.*")
    )


def build_merge_report(current: DataFrame, merge_id: str) -> DataFrame:
    """Return every reading with the action taken by the latest merge, ``merge_id``, and its pre-merge value."""
    is_affected = col("merge_id") == merge_id
    return current.select(
        *READING_KEY,
        "record_id",
        "value",
        "unit",
        when(is_affected, col("previous_value"))
        .otherwise(col("value"))
        .alias("previous_value"),
        when(is_affected, col("action")).otherwise("untouched").alias("action"),
    )
