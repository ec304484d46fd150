"""Test the grid order join against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from plumehouse.llm import grid_join
from plumehouse.llm.embedding_dedup import (
    GridJoinConfig,
    find_candidate_interval_pairs,
    find_near_duplicate_vectors,
)
from tests import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def brute_force_dedup(vectors: np.ndarray, min_cosine: float) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = brute_force.components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return sorted(
        (vec_id, int(adjacency[vec_id].sum()), min(component), vec_id == min(component))
        for component in components
        for vec_id in component
    )


@pytest.mark.parametrize(
    "spreads, settings",
    [
        (np.ones(12), GridJoinConfig()),
        (0.5 ** np.arange(12), GridJoinConfig(min_cosine=0.995)),
        (
            0.5 ** np.arange(12),
            GridJoinConfig(min_cosine=0.995, axes=3, interval_values=12 * 70),
        ),
    ],
    ids=["even", "flat", "flat with two levels in Spark"],
)
def test_neighbor_counts_and_components_match_brute_force(spark, spreads, settings):
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    base_vectors = rng.normal(size=(1500, 12)) * spreads @ rotation
    dense_cluster = base_vectors[0] + rng.normal(size=(300, 12)) * 0.005
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                base_vectors[[1] * 200],
                4 * base_vectors[:20],
            ]
        )
    ).astype("f4")
    embeddings_df = create_df(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    ).repartition(3)
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings_df, settings)
    ) == brute_force_dedup(vectors, settings.min_cosine)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_cases = {
        (20, (1.0, 0.0)): (3, 20, True),
        (21, (1e300, 1e299)): (3, 20, False),
        (22, (1e-320, -0.0)): (3, 20, False),
        (None, (1.0, -0.0)): (3, 20, False),
        (23, (1.0, 0.0, 0.0)): (0, 23, True),
        (24, (1.0,)): (0, 24, True),
        (None, (-1.0, 0.0)): (0, None, True),
    }
    rows = [
        *enumerate(invalid_vectors),
        *valid_cases,
        (30, [0.0, 1.0]),
        (30, [0.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>"),
        "vector",
        "node",
        "kept",
    )
    expected = [
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[(vec_id, *result) for (vec_id, _), result in valid_cases.items()],
        *[(30, 1, 30, True)] * 2,
    ]
    assert Counter(find_near_duplicate_vectors(embeddings_df).collect()) == Counter(
        expected
    )


def test_candidate_pairs_exclude_distant_intervals(spark):
    positions_df = spark.range(600).selectExpr(
        "id DIV 2 AS `interval`", "array(8D, id * 0.2D) AS position"
    )
    expected = [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]
    assert (
        collect_sorted_rows(
            find_candidate_interval_pairs(positions_df, GridJoinConfig(axes=1))
        )
        == expected
    )


def test_candidate_pairs_exclude_distant_leaves():
    all_indices = range(16 * grid_join.LEAF_ROWS)
    leaf_pairs = list(
        grid_join.find_candidate_leaf_pairs(
            np.array(all_indices, float)[:, None], all_indices, all_indices, 10
        )
    )
    assert len(leaf_pairs) == 16 + 15
