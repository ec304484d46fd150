"""The task-local part of the epsilon grid order join, which processes one pair of intervals of the sorted vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumehouse.llm.linking import UnionFind

# Intervals of up to this many vectors are compared with a single matrix multiplication.
LEAF_ROWS = 512


def cosine_to_epsilon(min_cosine: float) -> float:
    """Convert a cosine similarity to a distance between unit vectors, plus a margin so rounding never prunes a link."""
    return math.sqrt(2 - 2 * min_cosine) + 1e-6


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        matrix = _to_matrix(vectors.take(indices))
        # Scaling by a power of two is exact, and keeps the squares within the range of a double.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def join_intervals(
    left: pa.StructArray, right: pa.StructArray | None, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run a similarity join of ``left`` with a later interval ``right``, or a self-join if ``right`` is None.

    Each row has a ``node`` (its grid order index), ``copies``, a ``position`` and a ``vector``. Yields the linked
    nodes, their degrees within this join (counting copies), and the root node of each one's connected component.
    """
    members = (left if right is None else pa.concat_arrays([left, right])).sort(
        by="node"
    )
    for indices, vecs in group_by_dimension(members.field("vector")):
        nodes, copies = (
            members.field(name).to_numpy()[indices] for name in ("node", "copies")
        )
        left_range = range(np.searchsorted(indices, len(left)))
        right_range = (
            left_range if right is None else range(left_range.stop, len(indices))
        )
        degrees = np.zeros(len(indices), np.int64)
        union_find = UnionFind(len(indices))

        positions = _to_matrix(members.field("position").take(indices))
        vecs32 = vecs.astype(np.float32)
        for leaf_pair in find_candidate_leaf_pairs(
            positions, left_range, right_range, cosine_to_epsilon(min_cosine)
        ):
            left_idx, right_idx = _find_leaf_links(vecs, vecs32, *leaf_pair, min_cosine)
            np.add.at(degrees, left_idx, copies[right_idx])
            np.add.at(degrees, right_idx, copies[left_idx])
            union_find.join(left_idx, right_idx)
        yield nodes[degrees > 0], degrees[degrees > 0], nodes[
            union_find.root[degrees > 0]
        ]


def find_candidate_leaf_pairs(
    positions: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two intervals, pruning pairs whose bounding boxes are more than ``epsilon`` apart."""
    if not left or not right or left.start > right.start:
        return
    left_pos = positions[left.start : left.stop]
    right_pos = positions[right.start : right.stop]
    gaps = np.maximum(
        left_pos.min(axis=0) - right_pos.max(axis=0),
        right_pos.min(axis=0) - left_pos.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(left), len(right)) <= LEAF_ROWS:
        yield left, right
        return
    for left_part in _split_interval(left):
        for right_part in _split_interval(right):
            yield from find_candidate_leaf_pairs(
                positions, left_part, right_part, epsilon
            )


def _find_leaf_links(
    vecs: np.ndarray, vecs32: np.ndarray, left: range, right: range, min_cosine: float
) -> np.ndarray:
    """Return the linked index pairs between two leaves.

    Candidates are prefiltered in single precision, allowing for worst-case rounding error, then verified in double
    precision.
    """
    tolerance = (vecs.shape[1] + 2) * float(np.finfo(np.float32).eps)
    is_candidate = (
        vecs32[left.start : left.stop] @ vecs32[right.start : right.stop].T
        >= min_cosine - tolerance
    )
    rows = np.flatnonzero(is_candidate.any(1)) + left.start
    columns = np.flatnonzero(is_candidate.any(0)) + right.start
    row_idx, col_idx = np.nonzero(
        (vecs[rows] @ vecs[columns].T >= min_cosine) & (rows[:, None] < columns)
    )
    return np.array([rows[row_idx], columns[col_idx]])


def _split_interval(interval: range) -> list[range]:
    middle = len(interval) // 2
    return (
        [interval]
        if len(interval) <= LEAF_ROWS
        else [interval[:middle], interval[middle:]]
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
