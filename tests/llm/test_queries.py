"""Tests for the corpus queries on sample and empty tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from plumehouse.llm import queries, sql
from plumehouse.llm.__main__ import main
from plumehouse.llm.tokenizing import TOKEN_ID_DTYPE, resolve_vocabulary_path
from tests.llm.corpus import documents, records
from tests.llm.test_simhash import fingerprint
from tests.support import assert_same_table, data_folder, run_sql


def read_column_by_doc_id(scale: str, table: str, column: str) -> dict:
    columns = pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize("query", queries.ALL)
def test_empty_tables_produce_empty_results(
    request, computed_ahead, spark, tmp_path_factory, query
):
    def run_on_empty_tables(query):
        folder = tmp_path_factory.mktemp("empty")
        for name in ("documents", "labels", "pages", "embeddings"):
            schema = pq.read_schema(f"{data_folder('sf0.001')}/{name}.parquet")
            pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
        return query(spark, str(folder)).collect()

    assert computed_ahead(request, run_on_empty_tables) == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.embedding_components, sql.EMBEDDING_COMPONENTS),
    ],
    ids=["repeated_passages", "embedding_components"],
)
def test_query_matches_reference_sql(spark, query, statement):
    assert_same_table(
        query(spark, data_folder("sf0.001")), run_sql(data_folder("sf0.001"), statement)
    )


def test_fingerprints_are_sixteen_hexadecimal_digits(spark):
    expected = {
        doc_id: f"{fingerprint(text) % 2**64:016x}"
        for doc_id, text in read_column_by_doc_id(
            "sf0.001", "documents", "text"
        ).items()
    }
    components_df = queries.simhash_components(spark, data_folder("sf0.001"))
    assert dict(components_df.select("doc_id", "fingerprint").collect()) == expected


def test_quality_predictions_are_accurate_on_held_out_split(spark):
    labels = read_column_by_doc_id("sf0.01", "labels", "quality")
    rows = records(queries.quality_scores(spark, data_folder("sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.95
    )


def test_line_rules_keep_high_quality_and_reject_most_low_quality_documents(spark):
    labels = read_column_by_doc_id("sf0.01", "labels", "quality")
    rows = [
        row
        for row in records(queries.line_rule_verdicts(spark, data_folder("sf0.01")))
        if row["doc_id"] in labels
    ]
    assert all(
        row["kept"] for row in rows if labels[row["doc_id"]] and not row["base_failed"]
    )
    assert np.mean([row["kept"] for row in rows if not labels[row["doc_id"]]]) < 0.1


def test_piece_checksums_match_reference_token_ids(spark):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    texts = read_column_by_doc_id("sf0.001", "documents", "text")
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], TOKEN_ID_DTYPE
        )
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, data_folder("sf0.001")).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        == piece.ids_crc32
        for piece in pieces
    )


def test_cli_lists_obfuscated_spans_but_excludes_them_from_counts(spark, tmp_path):
    # The addresses are synthetic.
    documents(spark, [None, "é 192.0.2.1 a(at)b.org c@d.org"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_digest, plain_spans_digest = (
        hashlib.sha256(spans).hexdigest() for spans in (b"", b"email:23:30,ip:2:11")
    )
    main(
        ["personal_data_spans", str(tmp_path), "--output", str(tmp_path / "spans")],
        spark,
    )
    assert sorted(spark.read.parquet(str(tmp_path / "spans")).collect()) == [
        (0, 0, 0, 0, 0, empty_digest, ""),
        (1, 1, 1, 0, 0, plain_spans_digest, "email:12:22,email:23:30,ip:2:11"),
    ]
