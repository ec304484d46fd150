"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the raw text, and again after ``transducers`` normalizes homoglyphs, spelled-out digits and
substitutes for "@" and ".". Spans from the second pass are mapped back to source offsets. Runtime is linear in the
text length, and no shuffle is required.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumehouse.llm.arrays import to_python_list
from plumehouse.llm.frames import with_arrow_columns
from plumehouse.llm.transducers import DeobfuscatedText

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII match. Offsets are in code points of the source text, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` (see ``find_spans``) and ``redacted_text``, which replaces them with placeholders like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null and empty texts have no spans and are
    unchanged. Rows are processed independently, so duplicates get identical results and other columns pass through.
    """
    added_schema = "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>, redacted_text string"
    return with_arrow_columns(docs, col("text"), _find_and_redact, added_schema)


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, sorted by kind (in ``KINDS`` order) and then by start offset.

    Plain-text spans are the leftmost non-overlapping matches of each kind; a match that fails validation is dropped
    without trying a shorter one. Obfuscated spans are added unless a plain-text span of the same kind covers them.
    """
    normalized, spans = DeobfuscatedText(text), []
    for kind, detect in _DETECTORS.items():
        plain_matches = list(detect(text))
        normalized_matches = [
            normalized.source_span(*span) for span in detect(normalized.text)
        ]
        obfuscated_spans = [
            Span(kind, *span, True)
            for span in normalized_matches
            if not _is_covered(span, plain_matches)
        ]
        spans += sorted(
            [Span(kind, *span, False) for span in plain_matches] + obfuscated_spans
        )
    return spans


def _find_and_redact(texts: pa.Array) -> tuple[list, list]:
    values = to_python_list(texts)
    spans_per_text = [find_spans(text or "") for text in values]
    return spans_per_text, [
        _redact(text, spans) if spans else text
        for text, spans in zip(values, spans_per_text)
    ]


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _is_covered(span: tuple[int, int], sorted_spans: list[tuple[int, int]]) -> bool:
    insertion_idx = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return insertion_idx > 0 and span[1] <= sorted_spans[insertion_idx - 1][1]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding outward from each "@", which avoids attempting a match at every letter."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = match.start()
        if start < match.start():
            yield start, match.end()
            min_start = match.end()


def _find_ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            yield match.span()


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ips,
    "card": _find_cards,
    "phone": _find_phones,
}
KINDS = tuple(_DETECTORS)
