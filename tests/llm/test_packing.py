"""Tests for tokenization against the reference tokenizer, and for sequence packing invariants."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plumehouse.llm.bin_slack import solve_subset_sum, pack_windows
from plumehouse.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from plumehouse.llm.queries import WORD_VOCABULARY
from plumehouse.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    WordCache,
    build_text_encoder,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_prose,
    records,
    with_conflicting_columns,
)
from tests.support import create_df

PIECES_SCHEMA = "doc_id long, start long, length long"


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(1)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    fragments = [
        "It",
        "'s",
        "'",
        "Σ",
        "İ",
        "\u0301",
        "12",
        "!?",
        "<|endoftext|>",
        " ",
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "語",
    ]
    fragments += ["<|ENDOFTEXT|>", ". ", ", ", ".", "É", "ß", "×", " Àÿ"]
    texts = [
        *EDGE_CASE_TEXTS,
        "x^2 ^",
        *["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)],
    ]
    ids, offsets = build_text_encoder(resolve_vocabulary_path(name))(pa.array(texts))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_eviction_does_not_change_results():
    encoded_words = []

    def encode_as_lengths(words: list[bytes]) -> list[bytes]:
        encoded_words.extend(words)
        return [np.array([len(word)], TOKEN_ID_DTYPE).tobytes() for word in words]

    cache = WordCache(encode_as_lengths, max_bytes=3000)
    words = pa.array(["x" * size for size in range(1, 41)])
    for _ in range(2):
        assert cache.encode(words, np.array([0, 40]))[0].tolist() == list(range(1, 41))
    assert (encoded_words.count(b"x"), encoded_words.count(b"x" * 40)) == (1, 2)


def test_subset_sum_matches_brute_force_optimum():
    rng = Random(2)
    for _ in range(300):
        available = {length: rng.randrange(6) for length in rng.sample(range(1, 40), 4)}
        capacity, candidates = rng.randrange(120), product(
            *[range(count + 1) for count in available.values()]
        )
        optimum = max(
            total
            for counts in candidates
            if (total := np.dot(counts, list(available))) <= capacity
        )
        solution = solve_subset_sum(available, capacity)
        assert sum(solution.elements()) == optimum and solution <= Counter(available)


def test_packs_billions_of_pieces_with_compact_plan_and_little_padding():
    lengths = np.random.default_rng(3).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    histogram = {
        length: count * 99_991 for length, count in Counter(lengths.tolist()).items()
    }
    plan = list(pack_windows(histogram, 2048))
    packed_counts = Counter()
    for pattern, num_windows in plan:
        assert sum(pattern.elements()) <= 2048
        packed_counts.update(
            {length: count * num_windows for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 2 * 2048
    assert (
        sum(num_windows for _, num_windows in plan) * 2048
        < 1.01 * int(lengths.sum()) * 99_991
    )


def test_each_token_is_assigned_to_exactly_one_sequence(spark):
    rng = Random(4)
    vocab_path = resolve_vocabulary_path(WORD_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_prose(rng, rng.randrange(9)) for _ in range(150)],
        random_prose(rng, 3000),
        "a " * 63,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, None), (20, texts[20])]
    assigned_df = assign_pieces_to_sequences(
        tokenize_and_split(
            with_conflicting_columns(create_documents_df(spark, rows), "length", "ids"),
            vocab_path,
            64,
        ),
        64,
    )

    tokenizer = Tokenizer.from_file(vocab_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    pieces = records(assigned_df, "sequence_id", "offset")
    sequences = defaultdict(list)
    actual = Counter(
        (row["doc_id"], row["start"], row["doc_tokens"], *unpack_token_ids(row["ids"]))
        for row in pieces
    )
    assert actual == expected
    for piece in pieces:
        assert (piece["offset"], piece["length"]) == (
            len(sequences[piece["sequence_id"]]),
            len(piece["ids"]) // 4,
        )
        sequences[piece["sequence_id"]] += unpack_token_ids(piece["ids"])
    sizes = list(map(len, sequences.values()))
    assert (
        list(sequences) == list(range(len(sizes)))
        and max(sizes) == 64
        and sum(sizes) > 0.99 * 64 * len(sizes)
    )

    assembled = records(assemble_sequences(assigned_df, 64), "sequence_id")
    assert [
        unpack_token_ids(row["ids"])[: row["n_tokens"]] for row in assembled
    ] == list(sequences.values())


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 2, 1, [7]), (0, 0, 2, [5, 6]), (1, 0, 4, [1, 2, 3, 4])]
    serialized_rows = [
        (*row[:3], np.array(row[3], TOKEN_ID_DTYPE).tobytes()) for row in rows
    ]
    assigned_df = create_df(
        spark, serialized_rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = records(assemble_sequences(assigned_df, 8, pad_id=9), "sequence_id")
    assert [unpack_token_ids(row["ids"]) for row in sequences] == [
        [5, 6, 7, 9, 9, 9, 9, 9],
        [1, 2, 3, 4],
    ]
    assert sequences[0]["offsets"] == [0, 2]


def test_assignment_is_independent_of_partitioning_and_preserves_other_columns(spark):
    pieces_df = create_df(
        spark,
        [(doc_id, 0, 7 if doc_id % 3 else 1 + doc_id % 16) for doc_id in range(900)],
        PIECES_SCHEMA,
    )
    input_df = with_conflicting_columns(pieces_df, "rank", "lane", "count", "offset")
    expected, actual = (
        records(assign_pieces_to_sequences(input_df.repartition(num_partitions), 16))
        for num_partitions in (1, 5)
    )
    assert expected == actual and all(
        expected[0][name] == name for name in ("rank", "lane", "count")
    )


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="between 1 and 16"):
        assign_pieces_to_sequences(create_df(spark, [(1, 0, 17)], PIECES_SCHEMA), 16)
