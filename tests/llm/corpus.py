"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00 nul",
    "no\xa0break\x85here\x1c either",
    "İ ΣΊΣ 漢字 🙂 e\u0301",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: Random, count: int) -> list[str]:
    syllables = ["ka", "lo", "mi", "ré", "su", "tan", "vo", "ße", "pi", "nor"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: Random, num_sentences: int) -> str:
    """Generate random ten-word sentences, three per line."""
    sentences = [
        " ".join(random_words(rng, 10)).capitalize() + "." for _ in range(num_sentences)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, num_sentences, 3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at zero."""
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns likely to collide with an operator's internal columns. Each column's value is its own name."""
    return df.select(
        "*", *[lit(name).alias(name) for name in (*names, "carried_0", "odd.`name`")]
    )


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_columns or ["doc_id"]])
        .to_pylist()
    )
