"""Per-document steps of ``substring_dedup``, which treats each text as a walk through a de Bruijn graph of words.

Each window of ``k`` words is an edge. A span of a walk is defined by the index of its first word, ``start``, and its
number of ``edges``, so it covers ``edges + k - 1`` words.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa

from plumehouse.llm.arrays import WordBatch, to_python_list, run_start_mask, spread

# ``path`` is the hash of a step's words. ``next_path`` is the hash of the adjacent next step, or zero if there is none.
STEPS_SCHEMA = "doc_id long, text_hash int, start int, edges int, minimizer long, path long, next_path long"
DIGESTS_SCHEMA = "doc_id long, text_hash int, start int, edges int, digest binary"
DEDUPLICATED_TEXT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"

_WORD_WITH_WHITESPACE = re.compile(rb"\s*+\S+\s*")


def segments(batch: pa.RecordBatch, k: int) -> list:
    """Split each walk into segments wherever the minimizer (the minimum hash of an edge's half-windows) changes.

    The minimizer depends only on the edge, so identical edges always fall in segments with the same minimizer.
    """
    words = WordBatch(batch["text"])
    half_width = (k + 1) // 2
    positions = np.arange(max(len(words.flat) - half_width + 1, 0))
    min_hashes = _sliding_minimum(
        words.hashes(positions, positions + half_width), k - half_width + 1
    )
    row_indices, starts = spread(np.maximum(words.counts - k + 1, 0))
    minimizers = min_hashes[words.bounds[row_indices] + starts].view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(row_indices, minimizers))
    return _build_step_arrays(
        batch,
        words,
        row_indices[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(row_indices)),
        minimizers[run_starts],
        k,
    )


def single_edges(batch: pa.RecordBatch, k: int) -> list:
    """Explode the ordered segments in each row's ``stretches`` into single-edge steps."""
    parent_indices = batch["stretches"].value_parent_indices().to_numpy()
    spans = batch["stretches"].flatten()
    starts, edges, minimizers = (
        spans.field(name).to_numpy() for name in ("start", "edges", "minimizer")
    )
    segment_indices, edge_offsets = spread(edges)
    row_indices = parent_indices[segment_indices]
    edge_starts = starts[segment_indices] + edge_offsets
    return _build_step_arrays(
        batch,
        WordBatch(batch["text"]),
        row_indices,
        edge_starts,
        np.ones_like(edge_starts),
        minimizers[segment_indices],
        k,
    )


def source_digests(batch: pa.RecordBatch, k: int) -> list:
    """Compute the digest of the words covered by each span in a row's ``stretches``."""
    parent_indices = batch["stretches"].value_parent_indices()
    flat_spans = batch["stretches"].flatten()
    digests = []
    for text, spans in zip(
        to_python_list(batch["text"].cast(pa.binary())), batch["stretches"].to_pylist()
    ):
        words = text.split()
        digests += [_hash_words(words[_span_to_word_slice(span, k)]) for span in spans]
    key_columns = batch.select(["doc_id", "text_hash"]).take(parent_indices).columns
    return [*key_columns, flat_spans.field("start"), flat_spans.field("edges"), digests]


def cut_verified(rows: pa.StructArray, k: int) -> list:
    """Remove from each text the spans in ``stretches`` whose words match the source digest."""
    texts = to_python_list(rows.field("text").cast(pa.binary()))
    span_lists = rows.field("stretches").to_pylist()
    return list(
        zip(*[_remove_spans(text, spans, k) for text, spans in zip(texts, span_lists)])
    )


def _remove_spans(
    text: bytes | None, spans: list[dict] | None, k: int
) -> tuple[int, int, list, bytes | None]:
    words = (text or b"").split()
    if not spans:
        return len(words), 0, [], text
    is_removed = np.zeros(len(words), bool)
    for span in spans:
        word_slice = _span_to_word_slice(span, k)
        is_removed[word_slice] |= _hash_words(words[word_slice]) == span["digest"]
    ranges = (
        np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    kept_text = b"".join(
        compress(_WORD_WITH_WHITESPACE.findall(text), (~is_removed).tolist())
    )
    return (
        len(words),
        int(is_removed.sum()),
        list(map(tuple, ranges)),
        kept_text.rstrip() if is_removed[-1] else kept_text,
    )


def _span_to_word_slice(span: dict, k: int) -> slice:
    return slice(span["start"], span["start"] + span["edges"] + k - 1)


def _hash_words(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_step_arrays(
    batch: pa.RecordBatch,
    words: WordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    edges: np.ndarray,
    minimizers: np.ndarray,
    k: int,
) -> list:
    flat_starts = words.bounds[row_indices] + starts
    path_hashes = words.hashes(flat_starts, flat_starts + edges + k - 1).view(np.int64)
    next_hashes = np.zeros_like(path_hashes)
    next_hashes[:-1] = np.where(
        (row_indices[1:] == row_indices[:-1]) & (starts[1:] == (starts + edges)[:-1]),
        path_hashes[1:],
        0,
    )
    return [
        *batch.select(["doc_id", "text_hash"]).take(row_indices).columns,
        starts,
        edges,
        minimizers,
        path_hashes,
        next_hashes,
    ]
