"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

All logic is expressed as per-row column expressions, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    flatten,
    greatest,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from plumehouse.llm.frames import restore_columns, alias_passthrough_columns
from plumehouse.operators.columns import compute_once

# Sentence-ending punctuation in Latin, CJK, Devanagari, Arabic, Armenian and Ethiopic scripts.
_SENTENCE_END = "[.!?…。！？।؟۔։።]"
_SYMBOL_RUN = r"[!?#*$%&~^=+<>]{2,}"
_NO_SYMBOL_RUNS = r"^(?:[^!?#*$%&~^=+<>]++|[!?](?![!?#*$%&~^=+<>]))*+\z"
_MENU_SEPARATORS = ("|", "»", "›", "•", "·", " > ", " / ")

# Link and button labels, matched against the whole line.
MENU_ITEMS = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that identify a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for filtering lines and documents.

    A line has a high density of symbol runs or separators if it has at least two, and at least one per
    ``words_per_mark`` words. Only lines of up to ``notice_chars`` characters are matched against boilerplate phrases
    (``notices``) and menu items.
    """

    words_per_mark: int = 4
    notice_chars: int = 200
    menu_items: tuple[str, ...] = MENU_ITEMS
    notices: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def first_failed_rule(line: Column, rules: LineRules = LineRules()) -> Column:
    """Return the name of the first rule a line fails, or null if it passes. Blank lines always pass.

    * ``navigation``: the line has a high density of menu separators, or is a menu item.
    * ``boilerplate``: it contains a boilerplate phrase.
    * ``punctuation``: it has no sentence terminator, or a high density of symbol runs such as ``!!`` and ``###``.
    """
    is_short = substring(line, rules.notice_chars + 1, 1) == ""

    def has_high_density(count: Column) -> Column:
        return (count >= 2) & (count * rules.words_per_mark >= size(_words(line)))

    def is_short_match(template: str, phrases: tuple[str, ...]) -> Column:
        literals = "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"
        return is_short & line.rlike(template.format(literals))

    # Counting regex matches is expensive, so short-circuit on a cheap check first.
    n_separators = regexp_count(line, lit("|".join(map(re.escape, _MENU_SEPARATORS))))
    is_menu = reduce(or_, map(line.contains, _MENU_SEPARATORS)) & has_high_density(
        n_separators
    )
    is_symbol_heavy = ~line.rlike(_NO_SYMBOL_RUNS) & has_high_density(
        regexp_count(line, lit(_SYMBOL_RUN))
    )
    lacks_sentence_end = ~line.contains(".") & ~line.rlike(_SENTENCE_END)
    return (
        when(_is_blank(line), lit(None))
        .when(
            is_menu | is_short_match(r"(?iU)^\W*({})\W*$", rules.menu_items),
            "navigation",
        )
        .when(is_short_match(r"(?iu)\b({})\b", rules.notices), "boilerplate")
        .when(lacks_sentence_end | is_symbol_heavy, "punctuation")
    )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text`` (``text`` with failing lines removed), a ``kept`` flag and supporting quality metrics.

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original text.
      ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    * ``base_failed``: the text has too few words, or too high a proportion of repeated words.
    * ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count the lines removed by each
      rule of ``first_failed_rule``, and ``lost_chars`` counts their characters.
    * ``kept``: ``base_failed`` is false, and at most ``max_lost_percent`` of the characters were removed.

    A text exactly at a threshold passes. Null and blank texts have no words and are rejected; a null text stays null.
    Rows are evaluated independently, so duplicate rows get identical results and other columns may hold anything.
    """
    aliased_df, original_cols = alias_passthrough_columns(docs, "text")
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    classified_lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), first_failed_rule(line, rules).alias("fault")
        ),
    )
    df = compute_once(aliased_df, words=_words(text), lines=classified_lines)
    df = df.withColumn("trigrams", _sorted_trigrams(words))
    df = compute_once(df, last_words=col("trigrams")["2"])

    non_blank_lines = F.filter(lines["text"], lambda line: ~_is_blank(line))
    passed_lines = F.filter(lines, lambda line: line["fault"].isNull())["text"]
    failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())["text"]
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": length(regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": _count_repeated_words(col("trigrams"), col("last_words")),
        **{
            f"n_{rule}_lines": _count_equal(lines["fault"], rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        },
        "lost_chars": length(array_join(failed_lines, "")),
    }
    results = {name: metric.cast("long") for name, metric in metrics.items()}
    results["clean_text"] = when(
        col("text").isNotNull(), array_join(passed_lines, "\n")
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (
        100 * col("lost_chars") <= rules.max_lost_percent * length(text).cast("long")
    )
    new_cols = {name: col(name) for name in results}
    return restore_columns(
        compute_once(df, **results),
        original_cols,
        **new_cols,
        base_failed=base_failed,
        kept=is_kept,
    )


def _words(text: Column) -> Column:
    """Tokenise text on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(string.whitespace)) == ""


def _count_equal(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams (fields 0 to 2) with their start index (field 3), sorted so duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    shifted = [F.slice(words, start, n_trigrams) for start in (1, 2, 3)]
    return sort_array(
        arrays_zip(*shifted, F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams))
    )


def _count_repeated_words(trigrams: Column, last_words: Column) -> Column:
    """Count the words covered by duplicate trigrams.

    Adjacent sorted trigrams usually differ in their last word, so it is compared first, using a separate array that
    is cheaper to read.
    """

    def equals_previous(i: Column) -> Column:
        current, previous = trigrams[i], trigrams[i - 1]
        return (
            (last_words[i] == last_words[i - 1])
            & (current["1"] == previous["1"])
            & (current["0"] == previous["0"])
        )

    indices = F.slice(
        sequence(lit(0), size(trigrams)), 2, greatest(size(trigrams) - 1, lit(0))
    )
    duplicate_indices = F.filter(indices, equals_previous)
    starts = flatten(
        transform(
            duplicate_indices, lambda i: array(trigrams[i]["3"], trigrams[i - 1]["3"])
        )
    )
    word_indices = transform(
        array_distinct(starts), lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(word_indices)))
