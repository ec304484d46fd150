"""Deobfuscate identifiers in text while tracking character offsets back to the source."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

# Maps Cyrillic and Greek letters, and some punctuation, to the ASCII characters they resemble.
_HOMOGLYPH_TO_ASCII = dict(
    zip(
        "АВЕІЈКМНОРЅСТХаеіјорѕсухΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ‐‑‒–—−。",
        "ABEIJKMHOPSCTXaeijopscyxABEZHIKMNOPTYXaivop------.",
        strict=True,
    )
)

# The digits from zero to nine in English, German, Spanish and French.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = "(?:{})\\b".format("|".join(_DIGIT_BY_NAME))


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` with ``output``, a string or a function of the match."""

    pattern: re.Pattern
    output: str | Callable[[re.Match], str]

    def rewrite(self, text: str) -> tuple[str, Alignment]:
        alignment = Alignment()

        def replace(match: re.Match) -> str:
            replacement = (
                self.output if isinstance(self.output, str) else self.output(match)
            )
            alignment.record(*match.span(), len(replacement))
            return replacement

        return self.pattern.sub(replace, text), alignment


class Alignment:
    """Tracks the spans where a rewrite changed the text length. All other characters map one to one."""

    def __init__(self) -> None:
        self._starts: list[int] = []
        self._changes: list[tuple[int, int, int]] = []
        self._growth = 0

    def record(self, source_start: int, source_end: int, new_length: int) -> None:
        if new_length != source_end - source_start:
            self._starts.append(source_start + self._growth)
            self._changes.append(
                (self._starts[-1] + new_length, source_start, source_end)
            )
            self._growth += new_length - (source_end - source_start)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text to its span in the source text."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, offset: int) -> tuple[int, int]:
        n_preceding = bisect_right(self._starts, offset)
        end, source_start, source_end = (
            self._changes[n_preceding - 1] if n_preceding else (0, 0, 0)
        )
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1


@cache
def _fold_to_ascii(character: str) -> str:
    """Return the character's ASCII equivalent, or the character itself if it has none."""
    if (digit := unicodedata.decimal(character, None)) is not None:
        return str(digit)
    folded = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return folded if len(folded) == 1 and folded.isascii() else character


def _compile_run_pattern(char_class: str) -> re.Pattern:
    """Compile a pattern for a run of ``char_class``. Unlike ``X+``, ``XX*`` lets ``re`` skip non-matches quickly."""
    return re.compile(f"{char_class}{char_class}*")


def _build_obfuscation_pattern(word_pattern: str, *alternatives: str) -> str:
    """Build a regex that matches ``word_pattern`` in any kind of brackets, or one of ``alternatives``.

    Each branch starts with a literal so that the regex engine can skip ahead.
    """
    suffix = rf" ?(?:{word_pattern}) ?[)\]}}>] ?"
    return "|".join(
        [
            rf" [(\[{{<]{suffix}",
            *(re.escape(bracket) + suffix for bracket in "([{<"),
            *alternatives,
        ]
    )


INVISIBLE_CHARACTERS = Transducer(
    _compile_run_pattern(r"[\xad\u200b-\u200f\u2060\ufeff]"), ""
)

# Accented Latin letters are not homoglyphs, so they are skipped.
HOMOGLYPHS = Transducer(
    _compile_run_pattern(r"[^\x00-\x7f\xc0-\u024f]"),
    lambda match: "".join(map(_fold_to_ascii, match[0])),
)

# Lowercasing A-Z once is several times cheaper than case-insensitive matching in each of the patterns below.
CAPITALS = Transducer(
    re.compile(r"(?s).+"), lambda match: match[0].encode().lower().decode()
)

# Consecutive spelled-out digits are concatenated. A digit word next to a long number is treated as ordinary prose.
SPELLED_DIGITS = Transducer(
    re.compile(
        rf"(?<!\w)(?={_DIGIT_NAME_PATTERN})(?<![0-9]{{5}} )({_DIGIT_NAME_PATTERN})(?! [0-9]{{5}})(?:[ -](?={_DIGIT_NAME_PATTERN}))?"
    ),
    lambda match: _DIGIT_BY_NAME[match[1]],
)

PLUS_SIGNS = Transducer(re.compile(r"plus(?<!\wplus) ?(?=[0-9])"), "+")

# A bare "at" is treated as ordinary prose unless the dot in the following domain is also obfuscated.
_DOT = _build_obfuscation_pattern("dot|[.]", r" dot (?=\w)", "&#46;")
AT_SIGNS = Transducer(
    re.compile(
        _build_obfuscation_pattern(
            "at|@", " @ ", "&#64;", "%40", rf" at (?=[\w-]++(?:{_DOT}))"
        )
    ),
    "@",
)
DOTS = Transducer(re.compile(_DOT), ".")

DEOBFUSCATION_RULES = (
    INVISIBLE_CHARACTERS,
    HOMOGLYPHS,
    CAPITALS,
    SPELLED_DIGITS,
    PLUS_SIGNS,
    AT_SIGNS,
    DOTS,
)


class DeobfuscatedText:
    """Holds the ``text`` produced by a chain of transducers and maps its spans back to the source text."""

    def __init__(
        self, source: str, transducers: tuple[Transducer, ...] = DEOBFUSCATION_RULES
    ) -> None:
        self.text = source
        self._alignments: list[Alignment] = []
        for transducer in transducers:
            self.text, alignment = transducer.rewrite(self.text)
            self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(self._alignments):
            start, end = alignment.source_span(start, end)
        return start, end
