"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
import time
from random import Random

import pytest

from plumehouse.llm.personal_data import find_spans, redact_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_prose,
    records,
    with_conflicting_columns,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    if kind == "card":
        return (
            16 <= len(digits) <= 19
            and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10
            == 0
        )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def test_plain_spans_match_reference_regexes():
    rng, seen_kinds = Random(1), set()
    fragments = [
        *"@@...--  +_(a0٣",
        "b.c",
        "+1",
        "255",
        "256",
        "007",
        "1.2.",
        "4111111111111111",
        "🙂",
        " one ",
        " dot ",
    ]
    for _ in range(8000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        expected = [
            (kind, *match.span())
            for kind, pattern in PII_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(kind, match[0])
        ]
        assert [span[:3] for span in find_spans(text) if not span.disguised] == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(PII_PATTERNS)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane(AT)mail{.}example.org"),
        ("email", "jane dot doe at example dot org"),
        ("email", "jane @ example.org"),
        ("email", "jane&#64;example&#46;org"),
        ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "j\N{CYRILLIC SMALL LETTER A}ne@ex\N{ZERO WIDTH SPACE}ample.org"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "four one one one 1111 1111 one-one-one-ONE"),
        ("card", "𝟒𝟏𝟏𝟏–1111–1111–١١١١"),
        ("phone", "plus one five five five zero one zero zero"),
        ("phone", "+49 drei null 555 null eins 23"),
    ],
)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    prefix = "🙂 two [dot] soft\N{SOFT HYPHEN}ly, ｗｉｄｅ (at) noon: "
    obfuscated_spans = [
        span[:3]
        for span in find_spans(f"{prefix}{disguise}, and nine more.")
        if span.disguised
    ]
    assert obfuscated_spans == [(kind, len(prefix), len(prefix) + len(disguise))]


def test_ordinary_prose_has_no_false_positives():
    text = "We met at example.org at one. Two or three came, plus one more: the dot com years, 1999 to 2001."
    assert not find_spans(text + random_prose(Random(2), 200))


def test_long_repetitive_inputs_take_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "a@", "1.", "+1", "a.", "one ", " at a", "(", "я"):
        find_spans(fragment * 100_000 + ".9999.1.1")
    assert time.process_time() - start_time < 30


def test_redaction_handles_edge_cases_and_duplicate_rows(spark):
    text = "Mail a@10.0.0.1 or b [at] example [dot] org, call +1 (555) 555-0100."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (90, text),
        (90, text),
        (None, random_prose(Random(3), 9000) + " 192.0.2.1"),
    ]
    *edge_case_rows, pii_row, duplicate_row, long_row = records(
        redact_personal_data(
            with_conflicting_columns(create_documents_df(spark, rows), "spans", "kind")
        )
    )
    assert [(row["redacted_text"], row["spans"]) for row in edge_case_rows] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert (
        pii_row == duplicate_row
        and pii_row["redacted_text"] == "Mail [EMAIL] or [EMAIL], call [PHONE]."
    )
    assert [span["kind"] for span in pii_row["spans"]] == [
        "email",
        "email",
        "ip",
        "phone",
    ] and pii_row["kind"] == "kind"
    assert long_row["redacted_text"] == long_row["text"].replace("192.0.2.1", "[IP]")
