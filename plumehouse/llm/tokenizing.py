"""Tokenize texts with a word-level cache, so each distinct word is encoded about once per worker."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plumehouse.llm.arrays import (
    WordBatch,
    to_byte_buffer,
    from_byte_buffer,
    to_python_list,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Maps texts to a flat array of token ids and the offsets of each text within it.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_STRINGS_PER_CALL = 100
_WORDS_PER_STRING = 64
_WORD_SEPARATOR = b" ^ "
_PROBE_TEXT = " It's a\tTest,  of 12\n\nÉTUDES. The end, \r\x0b\x0cetc. and so on. "


def resolve_vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def build_text_encoder(
    tokenizer_file: str, special_tokens_as_text: bool = False
) -> Encoder:
    """Build an encoder from a ``tokenizers`` file. The closure captures its content, so executors don't need the file.

    The encoder adds no special tokens and returns no ids for a null text. With ``special_tokens_as_text``, special
    token strings in the input are encoded as ordinary text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return lambda texts: _load_encoder(definition, special_tokens_as_text)(texts)


class WordCache:
    """Caches the per-word results of ``encode``, which maps byte strings to packed token ids.

    When the cache exceeds ``max_bytes``, the newer half is evicted, because frequent words tend to be seen first.
    """

    _BYTES_PER_ENTRY = 130

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], max_bytes: int = 128 * 2**20
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``words``, and ``offsets`` converted from word to token positions."""
        dict_encoded = words.cast(pa.large_binary()).dictionary_encode()
        distinct = to_python_list(dict_encoded.dictionary)
        packed = list(map(self._known.get, distinct))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode([distinct[index] for index in cache_misses]),
            strict=True,
        ):
            packed[index] = self._known[distinct[index]] = ids
            self._bytes += len(distinct[index]) + len(ids) + self._BYTES_PER_ENTRY
        if self._bytes > self._max_bytes:
            while self._bytes > self._max_bytes // 2:
                self._bytes -= (
                    sum(map(len, self._known.popitem())) + self._BYTES_PER_ENTRY
                )
        ids, word_offsets = _unpack_ids(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
        )
        return ids, word_offsets[offsets]


@lru_cache(maxsize=1)
def _load_encoder(definition: str, special_tokens_as_text: bool) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_tokens_as_text
    cache = WordCache(partial(_encode_words_packed, tokenizer))

    def encode_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed = _encode_strings_packed(
            tokenizer, to_python_list(texts.fill_null("").cast(pa.binary()))
        )
        return _unpack_ids(pa.array(packed, pa.large_binary()))

    def encode_by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(texts)
        dict_encoded = words.flat.dictionary_encode()
        word_parts = _split_trailing_punctuation(dict_encoded.dictionary)
        packed = from_byte_buffer(
            *cache.encode(word_parts, np.arange(0, len(word_parts) + 1, 2))
        )
        ids, word_offsets = _unpack_ids(packed.take(dict_encoded.indices))
        return ids, word_offsets[words.bounds]

    # The per-word fast path is only valid for tokenizers that ignore case, drop whitespace and split off punctuation.
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array([_PROBE_TEXT, *added_tokens])
    return (
        encode_by_word
        if np.array_equal(encode_by_word(probe)[0], encode_by_text(probe)[0])
        else encode_by_text
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a lowercase stem and its trailing punctuation, returned interleaved.

    This lets "Rain", "rain," and "rain." share a cache entry. Words that don't match the pattern are left unchanged
    and paired with an empty string.
    """
    is_plain = pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$")
    stems = pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, ".,")), words)
    has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
    punctuation = pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), "")
    return pa.concat_arrays([stems, punctuation]).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )


def _encode_strings_packed(tokenizer: Tokenizer, strings: list[bytes]) -> list[bytes]:
    packed = []
    for offset in range(0, len(strings), _STRINGS_PER_CALL):
        texts = [
            string.decode() for string in strings[offset : offset + _STRINGS_PER_CALL]
        ]
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        packed += [array("I", encoding.ids).tobytes() for encoding in encodings]
    return packed


def _encode_words_packed(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode like ``_encode_strings_packed``, but reduce overhead by joining words and splitting on a separator id."""
    groups = [
        words[offset : offset + _WORDS_PER_STRING]
        for offset in range(0, len(words), _WORDS_PER_STRING)
    ]
    separator, *encoded_groups = _encode_strings_packed(
        tokenizer, [_WORD_SEPARATOR, *map(_WORD_SEPARATOR.join, groups)]
    )
    packed = []
    for group, ids in zip(groups, encoded_groups):
        split_offsets = (
            np.flatnonzero(
                np.frombuffer(ids, TOKEN_ID_DTYPE)
                == int.from_bytes(separator, "little")
            )
            * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if (
            len(separator) == TOKEN_ID_DTYPE.itemsize
            and len(split_offsets) == len(group) - 1
        ):
            packed += [
                ids[start + TOKEN_ID_DTYPE.itemsize : end]
                for start, end in pairwise(
                    [-TOKEN_ID_DTYPE.itemsize, *split_offsets, len(ids)]
                )
            ]
        else:
            packed += _encode_strings_packed(tokenizer, group)
    return packed


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(packed)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
