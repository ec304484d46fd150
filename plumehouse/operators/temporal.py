"""Temporal joins: as-of and nearest-timestamp lookups of versioned rows.

Both turn the time condition into an equi-join on fixed time slots, so a probe row is compared with only a few nearby
versions, however long its key's history is. Version tables are windowed per key, which suits series whose size is
bounded by a fixed schedule, such as a grid cell's forecasts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    unix_micros,
)

from plumehouse.functions.times import MICROSECOND, floor_divide, period_index

# Slot width does not affect results. Matching the forecast cycle interval gives about one version per slot.
SLOT_DURATION = timedelta(hours=6)
_SLOT_MICROS = SLOT_DURATION // MICROSECOND


def slot_of(time: Column | str) -> Column:
    return period_index(time, SLOT_DURATION)


def is_valid_at(time: Column | str) -> Column:
    """Check whether a row from ``build_validity_slots`` or ``split_overlapping_intervals`` is valid at ``time``."""
    return (col("valid_from") <= unix_micros(time)) & (
        unix_micros(time) < col("valid_until")
    )


def build_validity_slots(
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreakers: Sequence[Column | str],
    expiry: Column,
    since: Column | None = None,
) -> DataFrame:
    """Return one row per version and ``slot`` in which it is the latest version of its key.

    A version is valid from ``time`` until the next one starts, but no later than ``expiry`` (inclusive). Among versions
    with the same timestamp, the last by ``tiebreakers`` is kept. ``valid_from`` (inclusive) and ``valid_until``
    (exclusive) are epoch microseconds, clipped to the slot. To look up a probe row, join on the keys and ``slot_of``
    its time, then filter with ``is_valid_at``. If no probe is earlier than ``since``, pass it to skip earlier slots.
    """
    next_start = lead(time).over(Window.partitionBy(*keys).orderBy(time, *tiebreakers))
    start = col("valid_from")
    end = col("valid_until")
    intervals = versions.filter(col(time).isNotNull()).withColumns(
        {
            "valid_from": unix_micros(greatest(time, lit(since))),
            "valid_until": least(unix_micros(next_start), unix_micros(expiry) + 1),
        }
    )
    slots = sequence(
        floor_divide(start, _SLOT_MICROS), floor_divide(end - 1, _SLOT_MICROS)
    )
    slot_start = col("slot") * _SLOT_MICROS
    clipped_bounds = {
        "valid_from": greatest(start, slot_start),
        "valid_until": least(end, slot_start + _SLOT_MICROS),
    }
    return (
        intervals.filter(start < end)
        .withColumn("slot", explode(slots))
        .withColumns(clipped_bounds)
    )


def split_overlapping_intervals(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split the overlapping validity intervals of each key and slot at every interval boundary.

    Any two resulting intervals of a key are identical or disjoint, so grouping by interval combines concurrent rows.
    """
    intervals = collect_set(array("valid_from", "valid_until")).over(
        Window.partitionBy(*keys, "slot")
    )
    boundaries = col("_cuts")
    start = col("_start")
    return (
        slots.withColumn("_cuts", sort_array(array_distinct(flatten(intervals))))
        .select("*", posexplode(boundaries).alias("_place", "_start"))
        .filter((col("valid_from") <= start) & (start < col("valid_until")))
        .withColumns(
            {"valid_from": start, "valid_until": get(boundaries, col("_place") + 1)}
        )
        .drop("_cuts", "_place", "_start")
    )


def as_of_join(
    probes: DataFrame, slots: DataFrame, keys: Sequence[str], time: Column | str
) -> DataFrame:
    """Left join each probe row to the version from ``build_validity_slots`` that is valid at its time."""
    key_aliases = {key: f"_version_{key}" for key in keys}
    key_conditions = [
        col(probe_key) == col(version_key)
        for probe_key, version_key in key_aliases.items()
    ]
    join_conditions = [*key_conditions, slot_of(time) == col("slot"), is_valid_at(time)]
    joined_df = probes.join(
        slots.withColumnsRenamed(key_aliases), join_conditions, "left"
    )
    return joined_df.drop(*key_aliases.values(), "slot", "valid_from", "valid_until")


def find_nearest_candidates(
    requested_slots: DataFrame, versions: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """For each requested key and slot, return the ``candidates`` that could be nearest to a timestamp in the slot.

    Candidates are the versions inside the slot, the last before it and the first after it, however far away. Each is a
    struct of ``time`` and the other non-key columns of ``versions``, which must have one row per key and time. Use
    ``closest_in_time`` to select among them.
    """
    version = struct(
        time, *[name for name in versions.columns if name != time and name not in keys]
    )
    timestamped_df = versions.filter(col(time).isNotNull())
    timeline = timestamped_df.select(
        *keys, slot_of(time).alias("slot"), version.alias("_version")
    ).unionByName(requested_slots.select(*keys, "slot"), allowMissingColumns=True)
    slots = timeline.groupBy(*keys, "slot").agg(
        collect_list("_version").alias("_inside"),
        bool_or(col("_version").isNull()).alias("_wanted"),
    )
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_version = F.max(array_max("_inside")).over(preceding_window.orderBy("slot"))
    next_version = F.min(array_min("_inside")).over(
        preceding_window.orderBy(desc("slot"))
    )
    candidates = concat("_inside", array_compact(array(prev_version, next_version)))
    return (
        slots.withColumn("candidates", candidates)
        .filter("_wanted")
        .select(*keys, "slot", "candidates")
    )


def closest_in_time(candidates: Column, time: str, target_time: Column) -> Column:
    """Return the candidate whose ``time`` field is nearest to ``target_time`` (earlier on a tie), or null if none."""

    def with_distance(version: Column) -> Column:
        return struct(
            F.abs(unix_micros(version[time]) - unix_micros(target_time)),
            version.alias("version"),
        )

    return array_min(transform(candidates, with_distance))["version"]
