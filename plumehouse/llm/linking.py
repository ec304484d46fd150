"""Group near duplicates into connected components without materialising every edge of a component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumehouse.llm.frames import map_batches
from plumehouse.operators.components import connected_components
from plumehouse.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


class UnionFind:
    """Union-find over ``range(size)``. ``root`` always maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def links(self, node_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest over ``node_ids``, with one edge from each non-root node to its root."""
        is_non_root = self.root != np.arange(len(node_ids))
        return node_ids[is_non_root], node_ids[self.root[is_non_root]]


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``, omitting the smallest nodes themselves.

    ``edges`` has the long columns ``node`` and ``other``. Each task first contracts bounded chunks of edges into
    star graphs, which eliminates most iterations of the distributed algorithm.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    materialized_df = materialize(edges.select("node", "other"))
    coalesced_df = materialized_df.coalesce(
        materialized_df.count() // links_per_task + 1
    )
    return connected_components(
        map_batches(coalesced_df, contract_partition, "node long, other long")
    )


def _contract_to_stars(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    endpoints = np.array(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    node_ids, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(node_ids))
    union_find.join(*node_indices.reshape(endpoints.shape))
    return union_find.links(node_ids)
