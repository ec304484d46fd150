"""Task-local helpers for ragged arrays: texts, words or token lists stored as flat arrays with offsets."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and its index within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Invert ``to_byte_buffer`` for data of any item size. ``bounds`` holds offsets in items, not bytes."""
    offsets = bounds.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list. This is several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordBatch:
    """A batch of texts tokenised on ASCII whitespace, with words indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.flat = word_lists.flatten()
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = counts_to_offsets(self.counts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return the unsigned XXH64 hash of each range of words, joined by single spaces."""
        joined, offsets = self._joined
        ranges = zip(memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
        return np.fromiter(
            (xxh64_intdigest(joined[start:end], seed) for start, end in ranges),
            np.uint64,
            len(starts),
        )

    @cached_property
    def _joined(self) -> tuple[bytes, np.ndarray]:
        data, offsets = to_byte_buffer(self.flat)
        word_starts = offsets + np.arange(len(offsets))
        joined = np.full(word_starts[-1], ord(" "), np.uint8)
        in_word = np.ones(word_starts[-1], bool)
        in_word[word_starts[1:] - 1] = False
        joined[in_word] = data
        return joined.tobytes(), word_starts
