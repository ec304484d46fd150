"""Detect near-duplicate documents using SimHash and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. At a Hamming distance of at most four, the pigeonhole principle leaves
two cases: no segment differs by more than two bits, or one segment is identical and another differs by at most one.
Segments that close share a Golay key, so every matching pair collides on either three fuzzy keys or one exact segment
and one fuzzy key. There are no false negatives, and about one in a million unrelated pairs collides.

The join has two stages. Spark shuffles distinct fingerprints by all but the last key (about 34 rows per fingerprint),
then each task joins on the last key and verifies the distance. Tasks emit a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    to_json,
    transform,
    xxhash64,
)

from plumehouse.llm import golay
from plumehouse.llm.arrays import WordBatch, run_start_mask, spread
from plumehouse.llm.frames import (
    map_batches,
    map_slices,
    restore_columns,
    alias_passthrough_columns,
    with_arrow_columns,
)
from plumehouse.llm.linking import UnionFind, find_connected_components
from plumehouse.operators.lookup import join_summary
from plumehouse.session import get_shuffle_partitions
from plumehouse.sources.scratch import materialize

_SEGMENT_SHIFTS = np.array([0, 21, 42])
_SEGMENT_MASKS = np.array([2**21 - 1, 2**21 - 1, 2**22 - 1])

# Bucket families: one per (exact segment, fuzzy segment joined last) pair, followed by the all-fuzzy family.
_EXACT_FAMILIES = list(permutations(range(3), 2))
_FUZZY_FAMILY = len(_EXACT_FAMILIES)
_LAST_SEGMENT = np.array([*(fuzzy for _, fuzzy in _EXACT_FAMILIES), 2])

# Bucket id layout, from the least significant bit: keys, family, then tile id (for oversized buckets).
_FAMILY_SHIFT, _TILE_SHIFT = 24, 27


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. ``max_distance`` is a Hamming distance in bits.

    Buckets with more than ``bucket_rows`` fingerprints are split, which does not affect the results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    bucket_rows: int = 100_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= 4:
            raise ValueError("the Golay keys cover distances from 0 to 4 bits")


def with_fingerprint(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of ``text``, as a long column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates, after ASCII
    lowercasing. A text shorter than the shingle size is a single shingle; a null or blank text has fingerprint zero.
    """
    return with_arrow_columns(
        docs,
        col("text"),
        partial(_compute_fingerprints, settings=settings),
        "fingerprint long",
    )


def near_duplicate_components(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null and blank texts are matched by fingerprint like any other. Duplicate rows are preserved. A row with a null id
    can still connect other rows; its ``component_id`` is null only if every id in the component is null. Other columns
    are ignored.
    """
    members = _with_group(
        with_fingerprint(docs.select("doc_id", "text"), settings).drop("text"), settings
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_summary(members, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate component, the one with the smallest ``doc_id``, with all its columns.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the other columns.
    """
    aliased, original_columns = alias_passthrough_columns(docs, "doc_id", "text")
    row_key = {
        "id_or_zero": coalesce("doc_id", lit(0)),
        "row_hash": xxhash64("doc_id", "text"),
    }
    keyed = aliased.withColumns(row_key)
    members = _with_group(
        with_fingerprint(keyed, settings).select("doc_id", "fingerprint", *row_key),
        settings,
    )
    min_key = F.min(struct(isnull("doc_id").alias("unnamed"), *row_key))
    canonical_keys = (
        members.groupBy("group").agg(min_key.alias("keeper")).select("keeper.*")
    )

    tiebreaker = to_json(struct(*[name for name in aliased.columns if name != "text"]))
    row_number = F.row_number().over(
        Window.partitionBy(*row_key).orderBy(xxhash64(tiebreaker))
    )
    return restore_columns(
        keyed.join(canonical_keys, list(row_key), "semi")
        .withColumn("copy", row_number)
        .filter("copy = 1"),
        original_columns,
    )


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as the ``fingerprint`` similarity graph."""
    # Pin the partition count because key generation multiplies the rows far more than AQE can anticipate.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, "fingerprint")
    )
    entries = map_slices(
        distinct, _build_bucket_entries, "bucket long, fingerprint long"
    )
    part_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / settings.bucket_rows).alias("parts")
    )
    oversized_buckets = materialize(part_counts.filter("parts > 1"))

    tiled = entries.join(oversized_buckets, "bucket", "left").withColumn(
        "tile", explode(_tile_ids())
    )
    bucketed = tiled.select(
        (shiftleft("tile", _TILE_SHIFT) + col("bucket")).alias("bucket"), "fingerprint"
    )

    def find_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            _find_verified_links(*rows, settings.max_distance)
            for rows in _iter_complete_buckets(batches)
        )

    return map_batches(
        bucketed.repartition("bucket").sortWithinPartitions("bucket"),
        find_edges,
        "node long, other long",
    )


def _with_group(df: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Add ``group``, the smallest fingerprint in the connected component of each row's ``fingerprint``."""
    materialized = materialize(df)
    components = find_connected_components(
        link_fingerprints(materialized, settings)
    ).withColumnRenamed("node", "fingerprint")
    group = coalesce("component", "fingerprint").alias("group")
    return materialized.join(components, "fingerprint", "left").select(
        *df.columns, group
    )


def _tile_ids() -> Column:
    """Return the tile ids for a row. Each bucket is hash-partitioned into ``parts``, with one tile per pair of parts."""
    num_parts = coalesce("parts", lit(1))
    row_part = pmod(xxhash64("fingerprint"), num_parts)
    return transform(
        sequence(lit(0), num_parts - 1),
        lambda part: least(row_part, part) * num_parts + greatest(row_part, part),
    )


def _compute_fingerprints(texts: pa.Array, settings: SimHashConfig) -> list[np.ndarray]:
    words = WordBatch(pc.ascii_lower(texts))
    shingle_size = settings.shingle_words
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    text_idx, shingle_idx = spread(shingle_counts)
    starts = words.bounds[text_idx] + shingle_idx
    hashes = words.hashes(
        starts,
        np.minimum(starts + shingle_size, words.bounds[text_idx + 1]),
        settings.seed,
    )

    # Counting byte values and weighting the counts by their bits takes 8 passes over the hashes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]


def _extract_segment(
    fingerprints: np.ndarray, segment_idx: int | np.ndarray
) -> np.ndarray:
    return fingerprints >> _SEGMENT_SHIFTS[segment_idx] & _SEGMENT_MASKS[segment_idx]


def _build_bucket_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = batch["fingerprint"].to_numpy()
    exact_buckets = [
        family << _FAMILY_SHIFT | _extract_segment(fingerprints, segment_idx)
        for family, (segment_idx, _) in enumerate(_EXACT_FAMILIES)
    ]
    row_idx, first_keys = golay.find_nearby_codeword_indices(
        _extract_segment(fingerprints, 0)
    )
    entry_idx, second_keys = golay.find_nearby_codeword_indices(
        _extract_segment(fingerprints[row_idx], 1)
    )
    fuzzy_buckets = (
        _FUZZY_FAMILY << _FAMILY_SHIFT
        | first_keys[entry_idx] << golay.INDEX_BITS
        | second_keys
    )
    return np.concatenate([*exact_buckets, fuzzy_buckets]), np.concatenate(
        [np.tile(fingerprints, len(exact_buckets)), fingerprints[row_idx[entry_idx]]]
    )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted entries into two-row arrays (buckets, fingerprints) without splitting any bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_bucket_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
    yield buffer


def _find_verified_links(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort-merge self-join each bucket on the last key, and connect the candidate pairs within ``max_distance`` bits."""
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    family = buckets % 2**_TILE_SHIFT >> _FAMILY_SHIFT
    entry_idx, last_keys = golay.find_nearby_codeword_indices(
        _extract_segment(fingerprints, _LAST_SEGMENT[family])
    )
    join_keys = (
        np.cumsum(run_start_mask(buckets))[entry_idx] << golay.INDEX_BITS | last_keys
    )
    order = np.argsort(join_keys)
    join_keys = np.append(join_keys[order], -1)
    nodes = nodes[entry_idx[order]]
    bits = unique_fingerprints.view(np.uint64)[nodes]
    union_find = UnionFind(len(unique_fingerprints))

    # Each pass compares every entry with the one ``lag`` positions ahead, as long as their join keys match.
    candidates, lag = np.arange(len(nodes)), 1
    while len(
        candidates := candidates[join_keys[candidates] == join_keys[candidates + lag]]
    ):
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + lag]) <= max_distance
        ]
        union_find.join(nodes[matches], nodes[matches + lag])
        lag += 1
    return union_find.links(unique_fingerprints)
