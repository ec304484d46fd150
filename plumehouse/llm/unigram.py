"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A double-array trie finds the candidate pieces at each position of a text, and the Viterbi algorithm picks the sequence
with the highest sum of log scores. Out-of-vocabulary characters fall back to one piece per byte, so every text can be
encoded and decoded losslessly. No Unicode normalisation is applied.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from plumehouse.llm.arrays import (
    counts_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    to_python_list,
)
from plumehouse.llm.double_array import DoubleArrayTrie
from plumehouse.llm.frames import with_arrow_columns
from plumehouse.llm.tokenizing import WordCache

# The SentencePiece whitespace marker, and the text that an unknown id decodes to.
SPACE_MARKER, UNKNOWN_TEXT = "▁", " ⁇ "

_SPACE = ord(" ")
# This byte never occurs in valid UTF-8, so no piece can span it.
_BOUNDARY_BYTE = 0xFF
# A character encoded with byte fallback scores this much below the least likely piece.
_FALLBACK_PENALTY = 10.0
# The lattice is built in chunks of this many characters.
_LATTICE_CHARACTERS = 2**16


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the piece ids of each full ``text`` under the SentencePiece model in ``model_file``.

    A null text yields null and an empty text an empty array. Ties go to the encoding with the longer last piece.
    Rows are encoded independently, so duplicate rows get identical results and other columns have no effect.
    """
    content = Path(model_file).read_bytes()
    return with_arrow_columns(
        docs,
        col("text"),
        lambda texts: [load_model(content).encode(texts)],
        "ids array<int>",
    )


def decode_ids(df: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded_text`` by decoding each row's ``ids``. The result is null if ``ids`` is null.

    Control ids decode to an empty string; null, unknown and out-of-range ids to ``UNKNOWN_TEXT``; and byte pieces that
    are not valid UTF-8 to U+FFFD.
    """
    content = Path(model_file).read_bytes()
    return with_arrow_columns(
        df,
        col("ids"),
        lambda ids: [load_model(content).decode(ids)],
        "decoded_text string",
    )


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` to audit a round trip, using one Python worker per task, not two."""
    content = Path(model_file).read_bytes()

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = load_model(content).encode(texts)
        return [ids, load_model(content).decode(ids)]

    return with_arrow_columns(
        docs, col("text"), round_trip, "ids array<int>, decoded_text string"
    )


@lru_cache(maxsize=1)
def load_model(content: bytes) -> UnigramModel:
    """Load a serialised SentencePiece model. The ``sentencepiece`` library is only used to read the vocabulary."""
    return UnigramModel(SentencePieceProcessor(model_proto=content))


def to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert vocabulary scores to log probabilities. Unigram scores already are, so they are returned unchanged.

    A BPE model stores integer merge ranks, which are converted using Zipf's law.
    """
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(weights / weights.sum()).astype(np.float32)


class UnigramModel:
    """A unigram tokenizer. Pieces store spaces instead of the marker, so a literal marker survives a round trip."""

    def __init__(self, vocabulary: SentencePieceProcessor) -> None:
        ids = range(len(vocabulary))
        self._byte_ids = [
            vocabulary.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(vocabulary.is_byte, self._byte_ids)):
            raise ValueError("the model has no pieces for byte fallback")
        self._fallback = vocabulary.unk_id()
        self._leading_space = vocabulary.normalize("a").startswith(SPACE_MARKER)

        surfaces = [_piece_to_bytes(vocabulary, piece_id) for piece_id in ids]
        special_checks = (
            vocabulary.is_byte,
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._trie = DoubleArrayTrie(
            {surfaces[piece_id]: piece_id for piece_id in normal_ids}
        )

        # These float32 scores sum exactly in float64, so ties don't depend on the preceding text.
        self.scores = np.zeros(len(ids), np.float32)
        self.scores[normal_ids] = to_log_probabilities(
            np.array(vocabulary.get_score(normal_ids), np.float32)
        )
        self.scores[self._fallback] = self.scores.min() - _FALLBACK_PENALTY

        # A text can be split before a space unless some piece contains the preceding byte followed by a space.
        self._joins_space = np.zeros(256, bool)
        piece_bytes = np.frombuffer(
            bytes([_BOUNDARY_BYTE]).join(surfaces[piece_id] for piece_id in normal_ids),
            np.uint8,
        )
        self._joins_space[piece_bytes[:-1][piece_bytes[1:] == _SPACE]] = True
        self._words = WordCache(self._best_pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        if self._leading_space:
            sizes = np.diff(offsets)
            data = np.insert(data, offsets[:-1][sizes > 0], _SPACE)
            offsets = counts_to_offsets(sizes + (sizes > 0))
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data == _SPACE)
        is_boundary[spaces] = ~self._joins_space[data[spaces - 1]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = self._words.encode(
            from_byte_buffer(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids.view(np.int32), mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._fallback).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._fallback
        )
        data, piece_offsets = to_byte_buffer(self._surfaces.take(valid_ids))
        offsets = piece_offsets[
            counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        prefix = b" " if self._leading_space else b""
        texts = [
            text.removeprefix(prefix).decode(errors="replace")
            for text in to_python_list(from_byte_buffer(data, offsets))
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _best_pieces(self, words: list[bytes]) -> list[bytes]:
        """Return the packed ids of each word, using one Viterbi pass over all words joined by boundary bytes."""
        text = bytes([_BOUNDARY_BYTE]).join([*words, b""])
        best_scores = array("d", [0.0]) + array("d", [-math.inf]) * len(text)
        last_start = array("i", [0]) * len(best_scores)
        last_piece = array("i", [0]) * len(best_scores)
        for edges in self._lattice(np.frombuffer(text, np.uint8)):
            for start, end, piece_id, score in zip(*map(memoryview, edges)):
                path_score = best_scores[start] + score
                if path_score > best_scores[end]:
                    best_scores[end], last_start[end], last_piece[end] = (
                        path_score,
                        start,
                        piece_id,
                    )

        reversed_ids, end = array("I"), len(text)
        while end:
            start, piece_id = last_start[end], last_piece[end]
            if piece_id == self._fallback:
                reversed_ids.extend(
                    [self._byte_ids[byte] for byte in text[start:end][::-1]]
                )
            else:
                reversed_ids.append(piece_id)
            end = start
        ids = np.array(reversed_ids, np.uint32)[::-1]
        boundaries = np.flatnonzero(ids == self._byte_ids[_BOUNDARY_BYTE])
        return to_python_list(
            from_byte_buffer(
                np.delete(ids, boundaries),
                np.append(0, boundaries - np.arange(len(boundaries))),
            )
        )

    def _lattice(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays with the start, end, id and score of every candidate piece, sorted by start offset."""
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        for chunk_start in range(0, len(char_offsets) - 1, _LATTICE_CHARACTERS):
            chunk = char_offsets[chunk_start : chunk_start + _LATTICE_CHARACTERS + 1]
            starts, ends, piece_ids = self._trie.matches(data, chunk[:-1])
            min_ends = np.full(chunk[-1] - chunk[0], len(data) + 1)
            np.minimum.at(min_ends, starts - chunk[0], ends)
            unmatched = np.flatnonzero(min_ends[chunk[:-1] - chunk[0]] != chunk[1:])
            starts = np.append(starts, chunk[unmatched])
            ends = np.append(ends, chunk[unmatched + 1])
            piece_ids = np.append(piece_ids, np.full(len(unmatched), self._fallback))
            order = np.argsort(starts, kind="stable")
            yield starts[order], ends[order], piece_ids[order], self.scores[
                piece_ids[order]
            ]


def _piece_to_bytes(vocabulary: SentencePieceProcessor, piece_id: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    piece = vocabulary.id_to_piece(piece_id)
    if vocabulary.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if vocabulary.is_unknown(piece_id):
        return UNKNOWN_TEXT.encode()
    return (
        b""
        if vocabulary.is_control(piece_id)
        else piece.replace(SPACE_MARKER, " ").encode()
    )
