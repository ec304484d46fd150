"""Tests for substring deduplication against a brute-force index of all word n-grams."""

from random import Random

import pyarrow as pa
import pytest

from plumehouse.llm import substring_dedup, walks
from plumehouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    random_words,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def assert_matches_brute_force(spark, rows: list[tuple], width: int) -> None:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    min_doc_ids = {
        ngram: doc_id for doc_id, text in rows_with_id for ngram in get_ngrams(text)
    }
    expected = []
    for doc_id, text in rows:
        starts = [
            index
            for index, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        ]
        expected.append(
            (doc_id, len(split_words(text)), len(removed_indices), remaining_words)
        )

    result_rows = remove_repeated_passages(
        create_documents_df(spark, rows), width
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(row.kept_text == row.text for row in result_rows if not row.n_removed)


def test_deduplicates_copied_edited_and_shared_passages(spark):
    rng = Random(1)
    passages = [random_words(rng, size) for size in (49, 50, 51, 75, 200, 30_000)]
    word_lists = [
        passages[-1],
        passages[-1][10_000:] + ["between"] + passages[-1][:9000],
    ]
    for _ in range(60):
        parts = [
            rng.choice([*passages[:-1], random_words(rng, rng.randrange(70))])
            for _ in range(4)
        ]
        word_lists.append(
            [
                word if rng.random() > 0.005 else "edit"
                for part in parts
                for word in part
            ]
        )
    word_lists += [["same"] * size for size in (49, 300, 50, 70)] + [
        ["tick", "tock"] * 40,
        ["tock", "tick"] * 25,
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        for words in word_lists
    ]
    rows = list(
        zip(rng.sample(range(-(2**62), 2**62 - 1), 200), texts + EDGE_CASE_TEXTS)
    )
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("width", [1, 8])
def test_handles_highly_branching_graph_with_duplicate_and_null_ids(spark, width):
    rng = Random(width)
    texts = [
        " ".join(rng.choices("ab" if index % 2 else "abc", k=rng.randrange(60)))
        for index in range(90)
    ]
    rows = [(rng.choice([None, *range(40)]), text) for text in texts + texts[:20]]
    assert_matches_brute_force(spark, rows + rows[:15], width)


def test_repeated_passage_forms_one_unitig_and_one_span_per_duplicate(spark):
    docs_df = documents(
        spark, [" ".join(random_words(Random(2), 2000))] * 20
    ).selectExpr("*", "hash(text) AS text_hash")
    spans_df = substring_dedup.find_later_occurrences(docs_df, 50).select(
        "doc_id", "start", "edges"
    )
    assert collect_sorted_rows(spans_df) == [
        (doc_id, 0, 1951) for doc_id in range(1, 20)
    ]


def test_preserves_whitespace_and_other_columns(spark):
    docs_df = documents(spark, ["a b c", " x\ty\n\na  b c z\n", "x\na b c\n"])
    rows = records(
        remove_repeated_passages(
            with_conflicting_columns(
                docs_df, "text_hash", "stretches", "N_Words", "start"
            ),
            3,
        )
    )
    assert [row["kept_text"] for row in rows] == ["a b c", " x\ty\n\nz\n", "x"]
    assert (rows[1]["n_words"], rows[1]["removed"]) == (6, [{"start": 2, "end": 5}])
    assert all(
        rows[1][name] == name
        for name in ("text_hash", "stretches", "start", "carried_0", "odd.`name`")
    )


def test_span_with_mismatched_digest_is_not_removed():
    candidates = pa.array(
        [
            {
                "text": "a b c",
                "stretches": [{"start": 0, "edges": 1, "digest": b"of other words"}],
            }
        ]
    )
    assert walks.cut_verified(candidates, 3) == [(3,), (0,), ([],), (b"a b c",)]
