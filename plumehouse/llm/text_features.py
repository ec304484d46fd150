"""Vectorized extraction of language-agnostic composition and repetition features from batches of full texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumehouse.llm.arrays import WordBatch, to_byte_buffer, run_start_mask, spread

_BYTE_CLASSES = {
    "digit": b"0123456789",
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&<>~^=+_@\\",
    "separator": b"|/",
    "bracket": b"()[]{}",
}

FEATURES = (
    "words",
    "word_length",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "alphabetic_words",
    "shouted_words",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "words_per_line",
    "finished_lines",
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per name in ``FEATURES``.

    Ratios with a zero denominator are zero, so every value is finite.
    """
    words = WordBatch(texts)
    features = (
        _extract_byte_features(texts)
        | _extract_word_features(words)
        | _extract_line_features(texts, words)
    )
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float64)


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    counts = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return {
        f"{name}_share": counts[:, list(byte_values)].sum(axis=1) / sizes
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _extract_word_features(words: WordBatch) -> dict[str, np.ndarray]:
    encoded = words.flat.dictionary_encode()
    codes, (text_idx, word_idx) = encoded.indices.to_numpy().astype(np.int64), spread(
        words.counts
    )

    def average_per_text(vocab_values: pa.Array) -> np.ndarray:
        return _share(
            text_idx, vocab_values.to_numpy(zero_copy_only=False)[codes], words.counts
        )

    term_text_idx, term_counts = _count_codes_per_text(text_idx, codes)
    max_term_counts = np.zeros_like(words.counts)
    np.maximum.at(max_term_counts, term_text_idx, term_counts)
    # Dictionary-encode the bigrams first so that each trigram key fits in 64 bits.
    trigram_ends = np.flatnonzero(word_idx >= 2)
    bigram_codes = _dictionary_encode(
        codes[trigram_ends - 2] << 32 | codes[trigram_ends - 1]
    )
    trigram_text_idx, trigram_counts = _count_codes_per_text(
        text_idx[trigram_ends],
        _dictionary_encode(bigram_codes << 32 | codes[trigram_ends]),
    )
    lengths = pc.utf8_length(encoded.dictionary)
    return {
        "words": words.counts,
        "word_length": average_per_text(lengths),
        "alphabetic_words": average_per_text(pc.utf8_is_alpha(encoded.dictionary)),
        "shouted_words": average_per_text(pc.utf8_is_upper(encoded.dictionary)),
        "short_words": average_per_text(pc.less_equal(lengths, 3)),
        "distinct_words": _share(
            term_text_idx, np.ones(len(term_text_idx)), words.counts
        ),
        "commonest_word": max_term_counts / np.maximum(words.counts, 1),
        "doubled_words": _share(
            text_idx, ~run_start_mask(text_idx, codes), words.counts
        ),
        "repeated_trigrams": _share(trigram_text_idx, trigram_counts - 1, words.counts),
    }


def _extract_line_features(texts: pa.Array, words: WordBatch) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    is_nonblank = pc.not_equal(lines, "")
    lines = lines.filter(is_nonblank)
    text_idx = lines_per_text.value_parent_indices().filter(is_nonblank).to_numpy()
    line_counts = np.bincount(text_idx, minlength=len(texts))
    has_terminal_punctuation = pc.match_substring_regex(
        pc.utf8_slice_codeunits(lines, -1), "[.!?\"'”。]"
    )
    distinct_line_text_idx, frequencies = _count_codes_per_text(
        text_idx, lines.dictionary_encode().indices.to_numpy()
    )
    return {
        "words_per_line": words.counts / np.maximum(line_counts, 1),
        "finished_lines": _share(
            text_idx,
            has_terminal_punctuation.to_numpy(zero_copy_only=False),
            line_counts,
        ),
        "repeated_lines": _share(distinct_line_text_idx, frequencies - 1, line_counts),
    }


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_codes_per_text(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, code) pair."""
    pairs, counts = np.unique(text_idx << 32 | codes, return_counts=True)
    return pairs >> 32, counts


def _share(text_idx: np.ndarray, weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.bincount(text_idx, weights, len(totals)) / np.maximum(totals, 1)
