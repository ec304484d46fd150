"""End-to-end pipeline tests on a corpus with one test case per stage. The email address is synthetic."""

from random import Random

from pyspark.sql.functions import lit

import corpus_pipeline
from plumehouse.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_prose,
    records,
    with_conflicting_columns,
)
from tests.support import assert_same_table


def test_each_stage_changes_only_targeted_data(spark, tmp_path):
    rng = Random(1)
    clean_text, long_text, shared_passage, prefix, suffix, pii_prefix = (
        random_prose(rng, size) for size in (12, 9000, 6, 30, 30, 12)
    )
    texts = {
        1: clean_text,
        2: f"Home | Shop | Help\n{long_text}",
        3: long_text.replace(".", ", edited.", 1),
        4: f"{prefix}\n{shared_passage}",
        5: f"{shared_passage}\n{suffix}",
        6: f"{pii_prefix} Write to jane [at] example [dot] org.",
        7: clean_text.replace(" ", " | "),
    }
    rows = [
        *texts.items(),
        (1, clean_text),
        (None, clean_text),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    base_df = create_documents_df(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(-1).cast("long")}
    )
    docs_df = with_conflicting_columns(
        base_df, "kept", "clean_text", "fingerprint", "n_words", "spans", "length"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage.append([row["doc_id"] for row in records(docs_df)])
    assert doc_ids_by_stage == [[1, 1, 2, 3, 4, 5, 6, None], *[[1, 2, 4, 5, 6]] * 3]

    expected_texts = [
        clean_text,
        long_text,
        texts[4],
        suffix,
        f"{pii_prefix} Write to [EMAIL].",
    ]
    assert [(row["text"], row["n_chars"]) for row in records(docs_df)] == [
        (text, len(text)) for text in expected_texts
    ]
    assert all(
        row[name] == name for row in records(docs_df) for name in docs_df.columns[4:]
    )
    assert_same_table(
        corpus_pipeline.run(spark, str(tmp_path)),
        corpus_pipeline.packing(spark, docs_df, str(tmp_path)),
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
