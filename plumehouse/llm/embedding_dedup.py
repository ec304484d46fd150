"""Embedding deduplication using an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

A cosine similarity threshold corresponds to a distance epsilon between unit vectors, and projecting onto the leading
principal axes never increases a distance. Distinct vectors are sorted by their cell in a grid of width epsilon on
those axes. The sorted sequence is then self-joined recursively: interval pairs whose bounding boxes are more than
epsilon apart are pruned, and the rest are split. The upper levels run as Spark joins, and ``grid_join`` handles the
lower levels inside a task.

The result is exact. Pruning depends on the data: vectors spread evenly over many dimensions cannot be pruned, which
makes the runtime quadratic. Memory per task is bounded either way, and tasks emit counts and a spanning forest
instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    transform,
)

from plumehouse.llm.frames import map_batches, with_arrow_columns
from plumehouse.llm.grid_join import (
    group_by_dimension,
    cosine_to_epsilon,
    join_intervals,
)
from plumehouse.llm.linking import find_connected_components
from plumehouse.operators.lookup import join_summary
from plumehouse.session import get_shuffle_partitions
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.scratch import materialize, create_scratch_folder
from plumehouse.sources.workers import resolve_arrow_path

# Number of child intervals per interval at each recursion level that runs in Spark.
_FAN_OUT = 16
# Unit vectors are at most 2 apart, so this spacing keeps vectors of different dimensions more than epsilon apart.
_DIMENSION_SPACING = 4.0
# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID above them.
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class GridJoinConfig:
    """Settings for the epsilon grid order join.

    ``interval_values`` limits the number of vector elements a task holds for each side of the join. Both it and
    ``axes`` affect only performance.
    """

    min_cosine: float = 0.9
    axes: int = 8
    interval_values: int = 2**21

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1:
            raise ValueError("a cosine lies between -1 and 1")


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest ID in the connected component) and ``kept`` (whether the row has that ID).

    Vectors that are null, empty, zero, or contain a null or non-finite element are never linked, nor are vectors of
    different dimensions linked to each other. Every row counts as a separate vector, so duplicate rows are linked.
    A row with a null ID is kept only if every ID in its component is null. Other columns are ignored.
    """
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = coalesce(
        is_finite & exists(vector, lambda value: value != 0), lit(False)
    )
    valid_df = embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))
    sorted_df = _with_grid_order(
        materialize(valid_df.groupBy("vector").agg(count("*").alias("copies"))),
        settings,
    )

    edges = materialize(_find_linked_nodes(sorted_df, settings))
    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    per_vector = sorted_df.join(degrees, "node", "left").join(
        find_connected_components(edges), "node", "left"
    )
    n_links = coalesce("partners", lit(0)) + col("copies") - 1
    per_vector = per_vector.select(
        "vector", n_links.alias("n_links"), coalesce("component", "node").alias("group")
    )

    members = materialize(join_summary(valid_df, per_vector, ["vector"]).drop("vector"))
    component_ids = members.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    linked_df = join_summary(members, component_ids, ["group"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = embeddings.filter(~is_valid).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    return linked_df.union(invalid_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def find_candidate_interval_pairs(
    sorted_df: DataFrame, settings: GridJoinConfig
) -> DataFrame:
    """Return the ``interval`` pairs (``left`` <= ``right``) whose ``position`` bounding boxes are within epsilon."""
    axes = range(settings.axes + 1)

    def aggregate_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(interval.alias("interval")).agg(
            array(*[F.min(col(low_col)[axis]) for axis in axes]).alias("low"),
            array(*[F.max(col(high_col)[axis]) for axis in axes]).alias("high"),
        )

    def compute_gap(axis: int) -> Column:
        right_gap = col("right_low")[axis] - col("left_high")[axis]
        left_gap = col("left_low")[axis] - col("right_high")[axis]
        return greatest(right_gap, left_gap, lit(0.0))

    levels = [
        materialize(aggregate_boxes(sorted_df, col("interval"), "position", "position"))
    ]
    n_intervals = levels[0].count()
    while _FAN_OUT ** len(levels) < n_intervals:
        levels.append(
            materialize(
                aggregate_boxes(
                    levels[-1], expr(f"`interval` DIV {_FAN_OUT}"), "low", "high"
                )
            )
        )

    in_range = (
        sum(compute_gap(axis) ** 2 for axis in axes)
        <= cosine_to_epsilon(settings.min_cosine) ** 2
    )
    pairs = sorted_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    for boxes in reversed(levels):
        for side in ("left", "right"):
            children = explode(
                sequence(col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        pairs = (
            pairs.filter((col("left") <= col("right")) & in_range)
            .select("left", "right")
            .hint("rebalance")
        )
    return pairs


def _with_grid_order(vectors: DataFrame, settings: GridJoinConfig) -> DataFrame:
    """Add each vector's projected ``position``, its grid order index ``node``, and the ``interval`` containing it."""
    # The collect is bounded: the number of distinct sizes cannot exceed the length of the longest vector.
    size_counts = dict(vectors.groupBy(size("vector")).count().collect()) or {1: 0}
    mode = max(sorted(size_counts), key=size_counts.get)
    project = partial(
        _project_vectors,
        axes=_compute_principal_axes(vectors, mode, size_counts[mode], settings.axes),
    )
    projected = with_arrow_columns(
        vectors, col("vector"), project, "position array<double>"
    )
    cell = transform(
        "position",
        lambda coordinate: floor(coordinate / cosine_to_epsilon(settings.min_cosine)),
    )
    sorted_df = materialize(
        projected.orderBy(cell, "position").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    sorted_df = sorted_df.withColumn("part", shiftright("serial", _PARTITION_SHIFT))

    # This table has one row per shuffle partition, so the unpartitioned window and the broadcast are cheap.
    counts = sorted_df.groupBy("part").count()
    offsets = counts.select(
        "part",
        (F.sum("count").over(Window.orderBy("part")) - col("count")).alias("before"),
    )
    node = col("before") + col("serial") % 2**_PARTITION_SHIFT
    indexed_df = sorted_df.join(broadcast(materialize(offsets)), "part").withColumn(
        "node", node
    )

    # Each interval is read once per pair, so use as few as memory allows while still giving every task a pair.
    n_intervals = math.isqrt(2 * get_shuffle_partitions(vectors.sparkSession)) + 1
    interval_rows = (
        min(
            sum(size_counts.values()) // n_intervals,
            settings.interval_values // max(size_counts),
        )
        + 1
    )
    return indexed_df.withColumn("interval", expr(f"node DIV {interval_rows}"))


def _find_linked_nodes(sorted_df: DataFrame, settings: GridJoinConfig) -> DataFrame:
    """Return, per interval pair, each linked ``node`` with its degree (``partners``) and local root (``other``).

    Each interval is written once to shared storage and read directly by tasks, as a join would replicate it per pair.
    """
    spark = sorted_df.sparkSession
    scratch_dir = create_scratch_folder(spark, "intervals")
    members = sorted_df.select("interval", "node", "copies", "position", "vector")
    members.write.mode("append").partitionBy("interval").parquet(scratch_dir)
    scratch_uri = HadoopPath(spark, scratch_dir).uri()

    def join_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        read = lru_cache(maxsize=2)(partial(_read_interval, scratch_uri))
        for batch in batches:
            for left, right in zip(
                batch["left"].to_pylist(), batch["right"].to_pylist()
            ):
                yield from join_intervals(
                    read(left),
                    read(right) if right != left else None,
                    settings.min_cosine,
                )

    pairs = find_candidate_interval_pairs(sorted_df, settings).repartition(
        get_shuffle_partitions(spark), "left", "right"
    )
    return map_batches(
        pairs.sortWithinPartitions("left"),
        join_pairs,
        "node long, partners long, other long",
    )


def _read_interval(address: str, interval: int) -> pa.StructArray:
    filesystem, path = resolve_arrow_path(address, f"interval={interval}")
    return (
        pq.read_table(path, filesystem=filesystem, use_threads=False)
        .to_struct_array()
        .combine_chunks()
    )


def _compute_principal_axes(
    vectors: DataFrame, dimension: int, n_rows: int, n_axes: int
) -> np.ndarray:
    """Return the top ``n_axes`` principal axes of the ``n_rows`` normalised vectors with the given dimension.

    Each axis is a column of the result. Any columns beyond ``dimension`` are zero.
    """
    if not n_rows:
        return np.zeros((0, n_axes))

    def sum_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sums = np.zeros((dimension + 1, dimension))
        for batch in batches:
            for _, unit_vectors in group_by_dimension(batch["vector"]):
                sums += np.vstack(
                    [unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)]
                )
        yield np.arange(sums.size), sums.ravel()

    partial_sums = map_batches(
        vectors.filter(size("vector") == dimension),
        sum_moments,
        "entry long, value double",
    )
    totals = (
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    means = totals["value"].to_numpy().reshape(-1, dimension) / n_rows
    _, eigenvectors = np.linalg.eigh(means[:-1] - np.outer(means[-1], means[-1]))
    return np.hstack([eigenvectors[:, ::-1], np.zeros((dimension, n_axes))])[:, :n_axes]


def _project_vectors(vectors: pa.Array, axes: np.ndarray) -> list[pa.Array]:
    """Return each normalised vector's position: its scaled dimension, followed by its projection onto ``axes``.

    Vectors of other dimensions are truncated or zero-padded, which never increases a distance.
    """
    positions = np.empty((len(vectors), axes.shape[1] + 1))
    for indices, unit_vectors in group_by_dimension(vectors):
        positions[indices, 0] = _DIMENSION_SPACING * unit_vectors.shape[1]
        positions[indices, 1:] = (
            unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]
        )
    return [pa.FixedSizeListArray.from_arrays(positions.ravel(), positions.shape[1])]
