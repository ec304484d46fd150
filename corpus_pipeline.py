"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
their input columns, keeping ``n_chars`` in sync with the text. See each stage's operator for how it handles nulls,
empty or very long texts, duplicate rows and empty tables. Extra columns pass through unchanged, regardless of name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, length

from plumehouse.llm.frames import restore_columns, alias_passthrough_columns
from plumehouse.llm.line_rules import clean_lines
from plumehouse.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from plumehouse.llm.personal_data import redact_personal_data
from plumehouse.llm.queries import WORD_VOCABULARY, read_table
from plumehouse.llm.simhash import SimHashConfig, drop_near_duplicates
from plumehouse.llm.substring_dedup import remove_repeated_passages
from plumehouse.llm.tokenizing import resolve_vocabulary_path
from plumehouse.session import configure_session
from plumehouse.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents and individual lines that fail the quality rules, including null and blank documents."""
    return _apply_text_rewrite(
        docs, lambda df: clean_lines(df).filter("kept"), "clean_text"
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the row with the smallest ID in each group."""
    configure_session(spark)
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document. Fully duplicated documents remain with empty text."""
    configure_session(spark)
    return _apply_text_rewrite(docs, remove_repeated_passages, "kept_text")


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain or obfuscated personal identifiers (PII) with placeholders."""
    return _apply_text_rewrite(docs, redact_personal_data, "redacted_text")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token IDs and offset in a 2,048-token sequence. See ``assemble_sequences``."""
    configure_session(spark)
    pieces = tokenize_and_split(
        docs, resolve_vocabulary_path(WORD_VOCABULARY)
    ).withColumn("ids_crc32", crc32("ids"))
    packed = assign_pieces_to_sequences(pieces)
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in a folder. Between stages, the corpus is stored as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), compression="zstd")
    return final_stage(spark, docs, sf_dir)


def _apply_text_rewrite(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], output_col: str
) -> DataFrame:
    aliased_df, original_cols = alias_passthrough_columns(docs, "doc_id", "text")
    updates = {"text": F.col(output_col), "n_chars": length(output_col).cast("long")}
    return restore_columns(
        operator(aliased_df),
        {name: updates.get(name, col) for name, col in original_cols.items()},
    )
