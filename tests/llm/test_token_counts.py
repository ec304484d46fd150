"""Tests that the separator scan recovers the written documents regardless of block boundaries."""

from pathlib import Path

import numpy as np
import pytest

from plumehouse.llm.token_counts import count_document_tokens
from tests.support import create_df

FILES_SCHEMA = "object_key string, size long"
# Two consecutive filler IDs contain the bytes of a 16-bit separator at an unaligned offset.
SEPARATOR, FILLER = 0x0102, 0x0201


def write_tokens(
    folder: Path, object_key: str, doc_lengths: list[int], tail_length: int, dtype: str
) -> list[tuple]:
    """Write documents of the given lengths plus ``tail_length`` unterminated tokens, and return the expected rows."""
    ids, expected_rows = [], []
    for doc_index, length in enumerate(doc_lengths):
        expected_rows.append((object_key, doc_index, len(ids), length, True))
        ids += [FILLER] * length + [SEPARATOR]
    (folder / object_key).parent.mkdir(exist_ok=True)
    (folder / object_key).write_bytes(
        np.array(ids + [FILLER] * tail_length, dtype).tobytes()
    )
    return expected_rows + [
        (object_key, len(doc_lengths), len(ids), tail_length, False)
    ] * bool(tail_length)


def test_empty_file_listing_produces_no_documents(spark, tmp_path):
    assert count_document_tokens(
        create_df(spark, [], FILES_SCHEMA), str(tmp_path), SEPARATOR
    ).isEmpty()


@pytest.mark.parametrize(
    "listed_size, message", [(3, "multiple of element size"), (8, "ends before byte 8")]
)
def test_corrupt_file_fails_the_job(spark, tmp_path, listed_size, message):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match=message):
        count_document_tokens(
            create_df(spark, [("cut.bin", listed_size)], FILES_SCHEMA),
            str(tmp_path),
            SEPARATOR,
        )
