"""Tests for URL rule edge cases, and for the language models against a Python reference and on unseen URLs. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from plumehouse.llm.queries import URL_RULES
from plumehouse.llm.url_filter import UrlModels, classify_urls
from tests.llm.corpus import random_words, records, with_conflicting_columns
from tests.support import get_final_plan, create_df

EXAMPLES_SCHEMA = "url string, accepted boolean"


def random_labelled_urls(rng: Random, count: int) -> list[tuple[str, bool]]:
    def generate_url(accepted: bool) -> str:
        site, page = random_words(rng, 2)
        spam_keyword = rng.choice(["casino", "pills", "free-win"])
        return f"https://{site}.example/" + (
            f"wiki/{page}" if accepted else f"{spam_keyword}?id={rng.getrandbits(24):x}"
        )

    return [
        (generate_url(accepted), accepted)
        for accepted in rng.choices([True, False], [2, 1], k=count)
    ]


def pages(spark, urls):
    return create_df(spark, list(enumerate(urls)), "page_id long, url string")


def test_parses_host_and_path_and_applies_rules(spark):
    expected = {
        "https://Blog.EXAMPLE.org/es/1?q=/#x": (
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/fr/\n://a.org/": ("com", "/fr/\n://a.org/", "com/fr/", "allow"),
        "a?b://Ä.com/de/"
        + "🙂" * 50_000: ("Ä.com", "/de/" + "🙂" * 50_000, "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "file:///es/": ("", "/es/", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    input_df = with_conflicting_columns(
        pages(spark, [*expected, *expected]), "host", "decision", "accepted"
    )
    rows = records(classify_urls(input_df, URL_RULES), "page_id")
    for expected_values, row, duplicate_row in zip(
        expected.values(), rows, rows[len(expected) :]
    ):
        assert (row["host"], row["path"], row["rule"], row["verdict"])[
            : len(expected_values)
        ] == expected_values
        assert row["verdict"] in ("allow", "block") and row["decision"] == "decision"
        assert row == duplicate_row | {"page_id": row["page_id"]}
    assert len(rows) == 2 * len(expected)


def test_log_ratios_match_reference_without_python_udfs_or_cross_joins(spark):
    examples = random_labelled_urls(Random(1), 60)
    order = 3

    def get_ngrams(url: str) -> list[tuple[list[str], str]]:
        padded = "\x02" * order + url + "\x03"
        return [
            ([padded[index - size : index] for size in range(order + 1)], padded[index])
            for index in range(order, len(padded))
        ]

    ngram_counts = {True: defaultdict(Counter), False: defaultdict(Counter)}
    for url, accepted in examples:
        for contexts, character in get_ngrams(url):
            for context in contexts:
                ngram_counts[accepted][context][character] += 1

    def estimate_probability(
        accepted: bool, contexts: list[str], character: str
    ) -> float:
        estimate = 1 / 256
        for context in contexts:
            if (
                next_char_counts := ngram_counts[accepted][context]
            ) and next_char_counts.total() + ngram_counts[not accepted][
                context
            ].total() >= 3:
                estimate = (
                    next_char_counts[character] + len(next_char_counts) * estimate
                ) / (next_char_counts.total() + len(next_char_counts))
        return estimate

    urls = ["", "🙂?", *[url for url, _ in random_labelled_urls(Random(2), 10)]]
    log_ratios = [
        [
            math.log(
                estimate_probability(True, *ngram) / estimate_probability(False, *ngram)
            )
            for ngram in get_ngrams(url)
        ]
        for url in urls
    ]
    scored_df = UrlModels.fit(
        create_df(spark, examples, EXAMPLES_SCHEMA), order
    ).log_ratios(pages(spark, urls).toDF("url_id", "url"))
    expected = [sum(values) / len(values) for values in log_ratios]
    assert [row["log_ratio"] for row in records(scored_df, "url_id")] == pytest.approx(
        expected, abs=1e-8
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_final_plan(scored_df))


def test_classifies_unseen_urls_with_calibrated_probabilities(spark):
    rng = Random(3)
    noisy_examples = [
        (url, accepted != (rng.random() < 0.1))
        for url, accepted in random_labelled_urls(rng, 3000)
    ]
    test_examples = dict(random_labelled_urls(rng, 300))
    rows = records(
        classify_urls(
            pages(spark, test_examples),
            {},
            create_df(spark, noisy_examples, EXAMPLES_SCHEMA),
        ),
        "page_id",
    )
    assert sum(
        (row["verdict"] == "allow") == test_examples[row["url"]] for row in rows
    ) > 0.93 * len(rows)
    acceptance_rate = sum(accepted for _, accepted in noisy_examples) / len(
        noisy_examples
    )
    assert sum(row["probability"] for row in rows) / len(rows) == pytest.approx(
        acceptance_rate, abs=0.06
    )


def test_models_return_neutral_probability_without_negative_examples(spark):
    urls = [f"https://site{index}.{'org' if index else 'net'}/" for index in range(20)]
    assert set(
        classify_urls(pages(spark, urls), URL_RULES)
        .select("verdict", "probability")
        .collect()
    ) == {("allow", 0.5)}
