"""Top-N selection per group or across a whole table, with an explicit ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
)

from plumehouse.operators.sequences import Ordering, with_running_aggregate
from plumehouse.session import get_shuffle_partitions
from plumehouse.sources.scratch import materialize

# Sampled rows that ``take_smallest_rows`` expects below the cutoff, and a margin of four standard deviations.
_SAMPLE_BELOW_CUT = 10_000
_SAMPLE_MARGIN = 400
# Each task sends its smallest sampled rows to a single task, so the task count must not grow with the table.
_SAMPLE_TASKS = 100
# Maximum number of copies of a row generated per chunk.
_COPIES_PER_CHUNK = 10_000


def top_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``. Null keys form groups too.

    Spark plans this as a partial window group limit (for counts up to 1000 by default): each task keeps only its
    local top rows before the shuffle, so even a group of a billion duplicates shuffles ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def first_per_group(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; ``dropDuplicates`` keeps an arbitrary one."""
    return top_per_group(rows, keys, order_by, 1, "_place").drop("_place")


def top_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows, numbered from 1 in a leading ``rank_col``. Intended for small reports."""
    return (
        rows.orderBy(*order_by)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def take_smallest_rows(rows: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` smallest rows by all columns, nulls last, for counts too large for a single task.

    ``orderBy().limit()`` collects every partition's first ``count`` rows in a single task. This instead estimates
    bounds on the cutoff from a sample and verifies them with a count. Rows below the lower bound are kept without a
    shuffle, and only those between the bounds are ranked.
    """
    if count < 0:
        raise ValueError("count must not be negative")
    if rows.count() <= count:
        return rows
    sort_key = _sort_key([col(name) for name in rows.columns])
    below_lower, within_upper = _estimate_cutoff_bounds(rows, count, sort_key)
    lower_count, upper_count = rows.agg(
        count_if(below_lower), count_if(within_upper)
    ).first()
    if not lower_count <= count <= upper_count:
        return _rank_and_limit(rows, count, sort_key)
    return rows.filter(below_lower).union(
        _rank_and_limit(
            rows.filter(~below_lower & within_upper), count - lower_count, sort_key
        )
    )


def _sort_key(values: Sequence[Column]) -> Column:
    parts = [part for value in values for part in (value.isNull(), value)]
    return struct(*[part.alias(f"part_{index}") for index, part in enumerate(parts)])


def _estimate_cutoff_bounds(
    rows: DataFrame, count: int, sort_key: Column
) -> tuple[Column, Column]:
    """Return two predicates expected to match slightly fewer and slightly more than the first ``count`` rows."""
    fraction = min(1.0, _SAMPLE_BELOW_CUT / max(count, 1))
    expected_rank = round(count * fraction)
    sample = rows.sample(fraction, seed=1).repartition(
        min(_SAMPLE_TASKS, get_shuffle_partitions(rows.sparkSession))
    )
    near_cutoff = (
        sample.orderBy(sort_key)
        .limit(expected_rank + _SAMPLE_MARGIN)
        .offset(max(0, expected_rank - _SAMPLE_MARGIN))
    )
    bounds = near_cutoff.agg(
        min_by(struct("*"), sort_key), max_by(struct("*"), sort_key)
    ).first()
    if None in tuple(bounds):
        return lit(False), lit(True)
    lower, upper = (
        _sort_key(
            [
                lit(value).cast(field.dataType)
                for value, field in zip(bound, rows.schema)
            ]
        )
        for bound in bounds
    )
    return sort_key < lower, sort_key <= upper


def _rank_and_limit(rows: DataFrame, count: int, sort_key: Column) -> DataFrame:
    """Return the first ``count`` rows, using a running total of duplicate counts over range-partitioned rows."""
    columns = rows.columns
    counts_df = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    partitioned_df = counts_df.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), sort_key
    )
    ranges_df = materialize(partitioned_df.withColumn("_range", spark_partition_id()))
    cumulative_df = with_running_aggregate(
        ranges_df,
        Ordering([], col("_range"), [sort_key]),
        "_before",
        "sum",
        col("_copies"),
    )
    copies_to_keep = least("_copies", count - coalesce("_before", lit(0)))
    return _replicate_rows(
        cumulative_df.select(*columns, copies_to_keep.alias("_copies")).filter(
            col("_copies") > 0
        ),
        columns,
    )


def _replicate_rows(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    offsets = sequence(lit(0), col("_copies") - 1, lit(_COPIES_PER_CHUNK))
    chunks = counted.withColumn("_start", explode(offsets)).repartition(
        get_shuffle_partitions(counted.sparkSession)
    )
    chunk_size = least(lit(_COPIES_PER_CHUNK), col("_copies") - col("_start"))
    return chunks.withColumn("_copy", explode(sequence(lit(1), chunk_size))).select(
        *columns
    )
