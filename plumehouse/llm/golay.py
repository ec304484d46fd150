"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Each 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and its 23 single-bit
variants gives either one or six distinct codewords, whose indices are the word's hash keys. Two words within Hamming
distance 2 share a variant, and therefore a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

from plumehouse.llm.arrays import counts_to_offsets, spread

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def find_nearby_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all hash keys as parallel arrays of indices into ``words`` and 12-bit codeword indices."""
    corrections, offsets = _build_correction_table()
    syndromes = _compute_syndromes(words)
    word_idx, key_idx = spread(np.diff(offsets)[syndromes])
    return (
        word_idx,
        (words >> CHECK_BITS)[word_idx]
        ^ corrections[offsets[syndromes][word_idx] + key_idx],
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. A codeword has syndrome 0; its top 12 bits are its index."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_correction_table() -> tuple[np.ndarray, np.ndarray]:
    """Return XOR masks from a word's index bits to each nearby codeword's, flattened with per-syndrome offsets."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [
            sum(error_bits)
            for weight in range(4)
            for error_bits in combinations(bit_masks, weight)
        ]
    )
    error_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bit_masks])
    differences = (
        flips
        ^ error_by_syndrome[
            np.arange(2**CHECK_BITS)[:, None] ^ _compute_syndromes(flips)
        ]
    )
    corrections = [np.unique(row >> CHECK_BITS) for row in differences]
    return np.concatenate(corrections), counts_to_offsets(
        np.array([len(row) for row in corrections])
    )
