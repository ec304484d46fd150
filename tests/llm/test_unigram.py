"""Tests for the trie against brute force, Viterbi against SentencePiece's unigram encoder, and lossless round trips."""

import struct
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from plumehouse.llm.double_array import DoubleArrayTrie
from plumehouse.llm.queries import PIECE_VOCABULARY
from plumehouse.llm.tokenizing import resolve_vocabulary_path
from plumehouse.llm.unigram import (
    UNKNOWN_TEXT,
    decode_ids,
    encode_and_decode,
    encode_texts,
    load_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_prose,
    records,
    with_conflicting_columns,
)
from tests.support import create_df

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
FIRST_NORMAL_TOKEN_ID = 259


def build_unigram_model_proto(
    scores: dict[str, float], leading_space: bool = True
) -> bytes:
    """Build a SentencePiece unigram model protobuf with the given pieces, byte fallback and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    special_pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", CONTROL),
        ("</s>", CONTROL),
        *[(f"<0x{n:02X}>", BYTE) for n in range(256)],
    ]
    pieces = [
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, scores.get(piece, 0), 0x18, piece_type),
        )
        for piece, piece_type in [
            *special_pieces,
            *[(piece, NORMAL) for piece in scores],
        ]
    ]
    trainer_spec = b"\x18\x01\x98\x02\x01"
    normalizer_spec = encode_field(1, b"identity") + bytes(
        [0x18, leading_space, 0x20, 0]
    )
    return (
        b"".join(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


def test_trie_finds_all_key_occurrences():
    rng, alphabet = Random(1), [0, 1, 2, 97, 254]
    key_to_id = {
        bytes(rng.choices(alphabet, k=rng.randint(1, 6))): key_id
        for key_id in range(400)
    }
    text = bytes(rng.choices(alphabet, k=2000)) + b"\xff"
    spans = [
        (start, end)
        for start in range(len(text))
        for end in range(start + 1, min(start + 7, len(text)))
    ]
    matches = DoubleArrayTrie(key_to_id).matches(
        np.frombuffer(text, np.uint8), np.arange(len(text))
    )
    expected = [
        (start, end, key_to_id[text[start:end]])
        for start, end in spans
        if text[start:end] in key_to_id
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize("leading_space", [True, False])
def test_ties_byte_fallback_and_pieces_spanning_spaces_match_sentencepiece(
    leading_space,
):
    rng = Random(2)
    pieces = ["".join(rng.choices("ab▁é", k=rng.randint(2, 4))) for _ in range(60)]
    model_proto = build_unigram_model_proto(
        {piece: -rng.randint(2, 12) / 2 for piece in ["a", "c", "▁", *pieces]},
        leading_space,
    )
    texts = [
        "".join(rng.choices("aabbc  é🙂\n", k=rng.randrange(40))) for _ in range(2000)
    ]
    model = load_model(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )
    assert model.decode(model.encode(pa.array(texts))).to_pylist() == texts


def test_viterbi_log_likelihood_matches_sentencepiece_on_real_vocabulary():
    model_proto = Path(resolve_vocabulary_path(PIECE_VOCABULARY)).read_bytes()
    model = load_model(model_proto)
    original = SentencePieceProcessor(model_proto=model_proto)
    scores = {
        original.id_to_piece(piece_id): model.scores[piece_id]
        for piece_id in range(FIRST_NORMAL_TOKEN_ID, len(original))
    }
    reference = SentencePieceProcessor(model_proto=build_unigram_model_proto(scores))
    assert np.exp(list(scores.values())).sum() == pytest.approx(1, abs=1e-4)

    texts = [
        *EDGE_CASE_TEXTS[1:],
        "  Tokenization,   in 2026!",
        *[random_prose(Random(seed), 2) for seed in range(300)],
    ]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        assert model.scores[ids].sum() == pytest.approx(
            model.scores[reference.encode(text)].sum(), abs=1e-3
        )
        assert original.decode(ids) == text


def test_encode_decode_round_trip_is_lossless(spark):
    vocab_path = resolve_vocabulary_path(PIECE_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ▁marker <s> <0x41> ",
        "x" * 200_000,
        "語" * 70_000,
        random_prose(Random(3), 20_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (None, "one"), (None, "one")]),
        "ids",
        "decoded_text",
    )
    rows = records(decode_ids(encode_texts(docs_df, vocab_path), vocab_path))
    assert [row["decoded_text"] for row in rows] == [*texts, "one", "one"]
    assert records(encode_and_decode(docs_df, vocab_path)) == rows
    assert (rows[0]["ids"], rows[1]["ids"], len(rows[3]["ids"])) == (None, [], 1)


def test_decodes_special_and_invalid_token_ids(spark):
    ids_df = create_df(
        spark,
        list(enumerate([[1, 2], [None, -1, 0, 32_000], [3 + 0xC3]])),
        "doc_id long, ids array<int>",
    )
    decoded = [
        row["decoded_text"]
        for row in records(
            decode_ids(ids_df, resolve_vocabulary_path(PIECE_VOCABULARY))
        )
    ]
    assert decoded == ["", (UNKNOWN_TEXT * 4)[1:], "\N{REPLACEMENT CHARACTER}"]
