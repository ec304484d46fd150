"""Order-dependent operations on series that are too large for a single task.

A window partitioned by series sends a whole series to one task, and one sensor can be a third of the feed. These
operators split each series into blocks, do the row-level work per block, and pass only per-block aggregates through
the series-wide window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from plumehouse.functions.times import MICROSECOND, period_index
from plumehouse.operators.lookup import attach

# Long enough to aggregate several hourly readings.
TIME_BLOCK = timedelta(hours=6)
# Blocks above this row count are split into as many equal time slices as needed, down to about a millisecond.
BLOCK_ROWS = 100_000
_MAX_SLICES = 2**24

# Maps each statistic to its aggregate function and a function that merges two partial results, ignoring nulls.
_STATISTICS = {
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True)
class Ordering:
    """Defines series partitioned by ``keys`` and sorted by ``order``. ``block`` must be non-decreasing in that order.

    ``share`` is a row's fractional position within its block, in [0, 1). If set, oversized blocks are split further.
    """

    keys: Sequence[str]
    block: Column
    order: Sequence[Column | str]
    share: Column | None = None

    @classmethod
    def by_time(cls, keys: Sequence[str], time: str, *tiebreakers: str) -> Ordering:
        """Create a time ordering whose blocks get shorter the more often a sensor reports."""
        block_micros = TIME_BLOCK // MICROSECOND
        return cls(
            keys,
            period_index(time, TIME_BLOCK),
            [time, *tiebreakers],
            pmod(unix_micros(time), block_micros) / block_micros,
        )

    def with_block(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's block ID within its series."""
        if self.share is None:
            return rows.withColumn(name, self.block)
        coarse_df = rows.withColumn(
            "_coarse", struct(*self.keys, self.block.alias("_number"))
        )
        slice_counts = coarse_df.groupBy("_coarse").agg(
            ceil(count("*") / BLOCK_ROWS).alias("_slices")
        )
        num_slices = least(coalesce("_slices", lit(1)), lit(_MAX_SLICES))
        block_id = self.block * _MAX_SLICES + floor(self.share * num_slices)
        return attach(
            coarse_df, slice_counts.filter("_slices > 1"), ["_coarse"], "left"
        ).select(*rows.columns, block_id.alias(name))


def with_running_aggregate(
    rows: DataFrame,
    ordering: Ordering,
    name: str,
    statistic: Literal["sum", "min", "max"],
    value: Column,
    over: Literal["earlier", "later"] = "earlier",
) -> DataFrame:
    """Add the statistic of ``value`` over all earlier, or all later, rows of the series; null if there are none.

    ``rows`` is read several times, so it should be materialized or cheap to recompute.
    """
    agg_fn, merge_fn = _STATISTICS[statistic]
    direction = asc if over == "earlier" else desc
    blocks_df = ordering.with_block(rows, "_number").withColumn(
        "_block", struct(*ordering.keys, "_number")
    )

    series_window = Window.partitionBy(
        *[f"_block.{key}" for key in ordering.keys]
    ).orderBy(direction("_block._number"))
    carry_df = (
        blocks_df.groupBy("_block")
        .agg(agg_fn(value).alias("_total"))
        .select(
            "_block",
            agg_fn("_total")
            .over(series_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry"),
        )
    )

    block_window = Window.partitionBy("_block").orderBy(*map(direction, ordering.order))
    local_agg = agg_fn(value).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks_df.join(carry_df, "_block").select(
        *rows.columns, merge_fn(col("_carry"), local_agg).alias(name)
    )


def runs(
    rows: DataFrame, ordering: Ordering, state_cols: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Return one row per maximal run of at least ``min_rows`` consecutive rows with equal ``state_cols`` (null-safe).

    The result has the keys, ``state_cols``, the number of ``rows``, and the ``first`` and ``last`` value of the leading
    order column. Only a block's first and last runs can continue into another block, so at most two rows per block
    enter the series-wide window; interior runs stay partitioned by block. The input is read twice.
    """
    keys = list(ordering.keys)
    order_col = ordering.order[0]
    state = struct(*state_cols)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    meets_min_rows = col("rows") >= min_rows

    block_window = Window.partitionBy(*keys, "_block")
    ordered_window = block_window.orderBy(*ordering.order)
    block_runs = (
        ordering.with_block(rows, "_block")
        .withColumn("_changes", ~state.eqNullSafe(lag(state).over(ordered_window)))
        .withColumn(
            "_stretch",
            count_if("_changes").over(ordered_window.rowsBetween(*running_frame)),
        )
        .withColumn(
            "_is_inner",
            (col("_stretch") > 1)
            & (col("_stretch") < F.max("_stretch").over(block_window)),
        )
        .groupBy(*keys, "_block", "_stretch", "_is_inner", *state_cols)
        .agg(
            F.min(order_col).alias("first"),
            F.max(order_col).alias("last"),
            count("*").alias("rows"),
        )
        .filter(meets_min_rows | ~col("_is_inner"))
    )

    merge_window = Window.partitionBy(*keys, "_home").orderBy("_block", "_stretch")
    continues_run = (col("_stretch") == 1) & state.eqNullSafe(
        lag(state).over(merge_window)
    )
    return (
        block_runs.withColumn("_home", when(col("_is_inner"), col("_block")))
        .withColumn("_starts", ~continues_run)
        .withColumn(
            "_run", count_if("_starts").over(merge_window.rowsBetween(*running_frame))
        )
        .groupBy(*keys, "_home", "_run", *state_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
        )
        .filter(meets_min_rows)
        .drop("_home", "_run")
    )
