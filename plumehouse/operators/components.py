"""Connected components of graphs, and of points connected by spatial proximity."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
)

from plumehouse.functions.geo import chord_length
from plumehouse.operators import tiles
from plumehouse.operators.lookup import join_summary
from plumehouse.schemas import POSITION
from plumehouse.sources.scratch import materialize


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``; the smallest nodes themselves are omitted.

    ``edges`` has the columns ``node`` and ``other``; rows that differ in ``within`` belong to separate graphs. This is
    the alternating star algorithm of Kiveris et al. (2014). It needs a logarithmic number of iterations even for long
    chains, never increases the edge count, and accesses a node's neighbours only through a partial aggregate.
    """
    node_keys = [*within, "node"]
    node = col("node")
    other = col("other")
    min_neighbour = col("least")

    def emit_edges(df: DataFrame, *pairs: tuple[Column, Column]) -> DataFrame:
        structs = [struct(src.alias("node"), dst.alias("other")) for src, dst in pairs]
        return df.select(*within, inline(array(*structs))).filter(node != other)

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        return join_summary(
            df,
            df.groupBy(*node_keys).agg(F.min(least(node, other)).alias("least")),
            node_keys,
        )

    directed = materialize(
        emit_edges(edges, (greatest(node, other), least(node, other))).distinct()
    )
    while True:
        symmetric = emit_edges(directed, (node, other), (other, node))
        degrees = symmetric.groupBy(*node_keys).agg(
            F.min(other).alias("least"), count("*").alias("degree")
        )
        if degrees.filter((min_neighbour < node) & (col("degree") > 1)).isEmpty():
            return directed.withColumnRenamed("other", "component")
        large_stars = emit_edges(
            with_min_neighbour(symmetric).filter(other > node), (other, min_neighbour)
        ).distinct()
        directed = materialize(
            emit_edges(
                with_min_neighbour(large_stars),
                (node, min_neighbour),
                (other, min_neighbour),
            ).distinct()
        )


def with_proximity_component(
    points: DataFrame,
    radius_km: float,
    within: Sequence[str] = (),
    also_by: str | None = None,
) -> DataFrame:
    """Add a ``component`` ID shared by all points that are directly or transitively connected.

    Two points are connected if they are at most ``radius_km`` apart, or match on the column ``also_by``. Nearby pairs
    are never enumerated. Space is divided into cubes small enough that all points in a cube are connected, so cubes
    serve as the graph nodes; two cubes share an edge if any pair of their points is connected.
    """
    chord_radius = chord_length(radius_km)
    cube_size = chord_radius / math.sqrt(3) / tiles.RADIUS_PADDING_FACTOR
    tiles.require_unique_cube_ids(cube_size)
    vectors_df = tiles.with_unit_vector(points, POSITION, tiles.HERE)
    indexed_df = materialize(
        vectors_df.withColumn("node", tiles.cube_id(tiles.HERE, cube_size))
    )

    positions = indexed_df.select(*within, *tiles.HERE, "node").distinct()
    probes = tiles.explode_to_cubes(
        positions, tiles.HERE, chord_radius, cube_size
    ).filter(col("_tile") < col("node"))
    targets = positions.toDF(*within, *tiles.THERE, "_tile")
    matches = tiles.join_tiles(
        probes, targets, within, any_target=tiles.chord_distance() <= chord_radius
    )
    edges = matches.select(*within, "node", col("_tile").alias("other"))

    if also_by:
        min_nodes = indexed_df.groupBy(*within, also_by).agg(
            F.min("node").alias("other")
        )
        edges = edges.union(
            join_summary(indexed_df, min_nodes, [*within, also_by]).select(
                *within, "node", "other"
            )
        )

    labelled_df = indexed_df.join(
        connected_components(edges, within), [*within, "node"], "left"
    )
    return labelled_df.select(
        *points.columns, coalesce("component", "node").alias("component")
    )
