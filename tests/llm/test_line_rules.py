"""Test line-first cleaning: each rule on hand-written lines, and the counts against a Python reference."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col

from plumehouse.llm.line_rules import clean_lines, first_failed_rule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    random_prose,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_final_plan, create_df

EXPECTED_VIOLATIONS = {
    "A plain sentence.": None,
    "It ends in an address. Write to someone@example.org": None,
    "Er. So. It, is. Wow!! But only once in this line.": None,
    "这是一个句子。": None,
    " \r": None,
    "They went home.": None,
    "In the shell, a | b | c passes the output of each command on to the next one.": None,
    "The court read the privacy policy aloud. " + "It took a long time. " * 10: None,
    "Home | News | Sport | Contact us.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Read more…": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "© 2026. ALL RIGHTS RESERVED.": "boilerplate",
    "cheap shoes best price buy now": "punctuation",
    "BUY!! NOW!! LAST CHANCE!!": "punctuation",
    "win$$$ big### today.***": "punctuation",
}


def base_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_each_line_fails_the_expected_rule(spark):
    violations_df = documents(spark, EXPECTED_VIOLATIONS).select(
        "text", first_failed_rule(col("text"))
    )
    assert dict(violations_df.collect()) == EXPECTED_VIOLATIONS


def test_counts_match_python_reference(spark):
    rng = Random(1)
    alphabet = [
        "a",
        "b",
        "A",
        "é",
        "🙂",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        random_prose(rng, 20_000),
        "again " * 100_000,
    ]
    for text, row in zip(
        texts, records(clean_lines(documents(spark, texts))), strict=True
    ):
        assert base_counts(text).items() <= row.items()


def test_filter_flags_at_threshold_boundaries(spark):
    def make_sentence(num_words: int) -> str:
        return " ".join(f"w{i:04}" for i in range(num_words)) + "."

    # With its line break, this sentence has 420 characters: 70 percent of 600.
    valid_line = make_sentence(70)[1:] + "\n"
    expected_flags = {
        make_sentence(49): (True, False),
        make_sentence(50): (False, True),
        "x " * 30 + make_sentence(30): (False, True),
        "x " * 31 + make_sentence(30): (True, False),
        valid_line + "j" * 180: (False, True),
        valid_line + "j" * 181: (False, False),
        None: (True, False),
    }
    rows = records(clean_lines(documents(spark, expected_flags)))
    assert {
        row["text"]: (row["base_failed"], row["kept"]) for row in rows
    } == expected_flags


def test_removes_only_failing_lines_and_preserves_other_columns(spark):
    body = random_prose(Random(2), 12) + "\n\n" + random_prose(Random(3), 3)
    rows = [
        (1, f"Home | Shop | Help\n{body}\nAll rights reserved."),
        (2, body),
        (2, body),
        (None, None),
    ]
    cleaned = records(
        clean_lines(
            with_conflicting_columns(
                create_documents_df(spark, rows), "words", "lines", "trigrams", "kept"
            )
        )
    )
    assert [(row["clean_text"], row["kept"]) for row in cleaned] == [
        (body, True)
    ] * 3 + [(None, False)]
    assert [
        cleaned[0][f"n_{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ] == [1, 1, 0]
    assert all(
        cleaned[0][name] == name for name in ("words", "lines", "trigrams", "carried_0")
    )


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_final_plan(
        clean_lines(
            create_df(spark, [(1, "Some text.")], "doc_id long, text string")
        ).filter("NOT kept")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
