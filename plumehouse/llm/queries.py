"""Queries that run each corpus operator on its full input table, all with the signature ``(spark, data_dir)``.

Tables are read from ``<data_dir>/<name>.parquet``. The results are reports: where an operator returns texts or token
ids for storage, the query usually returns only their digests, which are enough to audit a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from plumehouse.llm import packing, personal_data, quality_classifier, unigram
from plumehouse.llm.embedding_dedup import find_near_duplicate_vectors
from plumehouse.llm.line_rules import clean_lines
from plumehouse.llm.simhash import near_duplicate_components
from plumehouse.llm.substring_dedup import remove_repeated_passages
from plumehouse.llm.tokenizing import resolve_vocabulary_path
from plumehouse.llm.url_filter import ALLOW, BLOCK, classify_urls
from plumehouse.session import configure_session

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules, falling back to models trained on the rule-labeled URLs."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate component."""
    components = near_duplicate_components(_read_texts(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Labels in the 20% ``held_out`` split are excluded from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = _read_texts(spark, data_dir)
    model = quality_classifier.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = quality_classifier.score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        _read_texts(spark, data_dir), resolve_vocabulary_path(WORD_VOCABULARY)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words substring deduplication removes from each document, and a digest of the rest."""
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9 and the smallest id in its component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is kept after line-level cleaning, with the metrics behind the decision."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    ]
    return clean_lines(_read_texts(spark, data_dir)).select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a digest of the unobfuscated ones."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return personal_data.redact_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_plain_spans, personal_data.KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, a digest of the decoded text, and whether that text matches the original."""
    return unigram.encode_and_decode(
        _read_texts(spark, data_dir), resolve_vocabulary_path(PIECE_VOCABULARY)
    ).select(
        "doc_id",
        "ids",
        coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        col("decoded_text").eqNullSafe(col("text")).alias("round_trip"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", col("text").cast("string")
    )


ALL = (
    url_verdicts,
    simhash_components,
    quality_scores,
    packed_pieces,
    repeated_passages,
    embedding_components,
    line_rule_verdicts,
    personal_data_spans,
    sentencepiece_round_trip,
)
