"""Tests for SimHash against a reference implementation, and for the Golay join against all-pairs comparison."""

import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from plumehouse.llm import golay
from plumehouse.llm.linking import find_connected_components
from plumehouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_components,
)
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    random_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def brute_force_clusters(
    fingerprints: set[int], max_distance: int = 4
) -> set[frozenset]:
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]
    return brute_force.components(fingerprints, edges)


def test_words_within_hamming_distance_two_share_a_join_key():
    def get_join_keys(words: np.ndarray) -> np.ndarray:
        word_indices, codeword_indices = golay.find_nearby_codeword_indices(words)
        return word_indices << golay.INDEX_BITS | codeword_indices

    # The Golay code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2**golay.CHECK_BITS) | 0b101100111010 << golay.CHECK_BITS
    assert set(np.bincount(get_join_keys(words) >> golay.INDEX_BITS)) == {1, 6}
    for first_bit, second_bit in product(range(golay.WORD_BITS), repeat=2):
        shared_keys = np.intersect1d(
            get_join_keys(words),
            get_join_keys(words ^ (1 << first_bit | 1 << second_bit)),
            assume_unique=True,
        )
        assert np.bincount(shared_keys >> golay.INDEX_BITS, minlength=len(words)).all()


@pytest.mark.parametrize(
    "settings",
    [SimHashConfig(), SimHashConfig(bucket_rows=40), SimHashConfig(max_distance=2)],
)
def test_clusters_match_brute_force_for_all_bit_flip_distributions_across_segments(
    spark, settings
):
    rng, fingerprints = Random(1), set()
    segments = [range(21), range(21, 42), range(42, 64)]
    for flip_counts in [
        counts for counts in product(range(6), repeat=3) if sum(counts) <= 5
    ] * 5:
        original = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit
            for segment, count in zip(segments, flip_counts)
            for bit in rng.sample(segment, count)
        )
        fingerprints |= {
            to_signed_int64(original),
            to_signed_int64(original ^ flip_mask),
        }
    fingerprints |= {
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5)))
        for _ in range(300)
    }

    edges = collect_sorted_rows(
        link_fingerprints(
            create_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
            settings,
        )
    )
    assert brute_force.components(fingerprints, edges) == brute_force_clusters(
        fingerprints, settings.max_distance
    )


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    cluster = [
        (1 << first_bit | 1 << second_bit,)
        for first_bit, second_bit in combinations(range(50), 2)
    ]
    assert link_fingerprints(
        create_df(spark, cluster, "fingerprint long")
    ).count() < 34 * len(cluster)


def test_chain_split_across_tasks_forms_one_component(spark):
    chain = Random(2).sample(range(-100, 100), 200)
    edges_df = create_df(
        spark, list(zip(chain, chain[1:])), "node long, other long"
    ).repartition(4)
    assert collect_sorted_rows(
        find_connected_components(edges_df, links_per_task=50)
    ) == [(node, -100) for node in range(-99, 100)]


def test_components_match_reference_implementation(spark):
    rng = Random(3)
    originals = [random_prose(rng, 40) for _ in range(12)]
    edited = [
        text.replace(rng.choice(split_words(text)), "edit", 1) for text in originals * 4
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a B",
        "A b c d",
        "a b c d e",
        *originals,
        *edited,
        originals[0].upper(),
        random_prose(rng, 4000),
    ]
    fingerprints = list(map(fingerprint, texts))
    component_ids = {
        value: min(map(fingerprints.index, cluster))
        for cluster in brute_force_clusters(set(fingerprints))
        for value in cluster
    }
    expected = [
        (doc_id, value, component_ids[value])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert (
        collect_sorted_rows(
            near_duplicate_components(
                with_conflicting_columns(
                    documents(spark, texts), "fingerprint", "group"
                )
            )
        )
        == expected
    )
    assert len(set(component_ids.values())) < len(set(fingerprints)) - 10


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text_a, text_b, text_c = (random_prose(Random(seed), 10) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (8, "")]),
        "fingerprint",
        "group",
        "copy",
        "row_hash",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {row[:3] for row in deduplicated_df.collect()} == {
        (*row, "fingerprint") for row in (rows[0], *rows[4:6], (8, ""))
    }
    assert deduplicated_df.count() == 4


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError, match="0 to 4"):
        SimHashConfig(max_distance=5)
