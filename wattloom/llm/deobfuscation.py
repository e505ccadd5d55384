"""Deobfuscate contact details while tracking character offsets into the source text.

Each transducer rewrites the matches of one pattern and records every edit that changes the length. Transducers are
applied in sequence, and their alignments map a span of the normalised text back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import regex

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = dict(
    zip("авекмнорстухѕіјАВЕКМНОРСТХЅІЈ", "abekmhopctyxsijABEKMHOPCTXSIJ")
) | dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"))

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}

# These are also common words, so they are treated as digits only when adjacent to another digit name.
_AMBIGUOUS_NAMES = ("un", "oh")

# The names of "@" and "." in the same languages.
_AT_NAMES = "at|ät|arobase|arroba"
_DOT_NAMES = "dot|punkt|point|punto"


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass
class Alignment:
    """The length-changing edits from one rewrite pass, ordered by position."""

    changes: list[_Edit] = field(default_factory=list)

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the rewritten text to source offsets, expanding it to cover any replacement it overlaps."""
        if num_preceding := bisect_right(
            self.changes, start, key=lambda edit: edit.start
        ):
            edit = self.changes[num_preceding - 1]
            start = (
                edit.source_start
                if start < edit.end
                else edit.source_end + start - edit.end
            )
        if num_preceding := bisect_left(self.changes, end, key=lambda edit: edit.start):
            edit = self.changes[num_preceding - 1]
            end = edit.source_end + max(end - edit.end, 0)
        return start, end


@dataclass(frozen=True)
class Transducer:
    """Rewrite rule that replaces the leading capture group of each ``pattern`` match with the result of ``reading``.

    The rest of the match is context. Patterns avoid lookarounds so that they also work with Arrow's regex engine.
    """

    pattern: re.Pattern
    reading: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment to the input."""
        alignment, shift = Alignment(), 0

        def rewrite(match: re.Match) -> str:
            nonlocal shift
            replacement = self.reading(match)
            if len(replacement) != len(match[1]):
                start = match.start() + shift
                alignment.changes.append(
                    _Edit(start, start + len(replacement), *match.span(1))
                )
                shift += len(replacement) - len(match[1])
            return replacement + match[0][len(match[1]) :]

        return self.pattern.sub(rewrite, text), alignment


@cache
def _normalise_character(character: str) -> str:
    """Return a character's ASCII equivalent, an empty string if it is invisible, or otherwise the character itself."""
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    if character in "‐‑‒–−":
        return "-"
    normalised = unicodedata.normalize("NFKC", character)
    normalised = _HOMOGLYPHS.get(normalised, normalised)
    return normalised if normalised.isascii() else character


def _digit_names_to_digits(match: re.Match) -> str:
    return "".join(
        _DIGITS.get(name.lower(), name) for name in re.findall(r"\w+", match[1])
    )


def _resolve_bare_at(match: re.Match) -> str:
    """Plain "at" is mostly prose, as in "look at example.org". It needs a mailbox-like name, or a spelled dot too.

    A full stop is not spelled. Nor is "point" after "at": it names the dot in French, but beside that word is English.
    """
    dot = (match["spelled_dot"] or ".").strip().lower()
    has_spelled_dot = dot != "." and (match[1].lower(), dot) != (" at ", "point")
    return (
        "@"
        if has_spelled_dot or _MAILBOX_END.match(match.string, 0, match.start())
        else match[1]
    )


def _make_symbol_transducer(symbol: str, pattern: str) -> Transducer:
    return Transducer(re.compile(pattern), lambda _: symbol)


def _bracketed_pattern(names: str) -> str:
    return rf" ?[\[({{<] ?(?i:{names}) ?[\])}}>] ?"


_MAILBOX_END = regex.compile(
    r"[a-zA-Z][._]?[0-9]+|[a-zA-Z][._][a-zA-Z]+", regex.REVERSE
)
_ANY_DIGIT_NAME = "|".join(_DIGITS)
_UNAMBIGUOUS_DIGIT_NAME = "|".join(
    name for name in _DIGITS if name not in _AMBIGUOUS_NAMES
)
_NAMED_DIGITS = rf"(?i:(?:(?:{'|'.join(_AMBIGUOUS_NAMES)})[ -]){{0,4}}(?:{_UNAMBIGUOUS_DIGIT_NAME})(?:(?:,? |-)(?:{_ANY_DIGIT_NAME}))*)"
_SPELLED_DOT = rf"{_bracketed_pattern(_DOT_NAMES + '|[.]')}| (?i:{_DOT_NAMES}|[.]) |[_-](?i:dot)[_-]|&#0*46;"
_BARE_AT = (
    rf"( (?i:{_AT_NAMES}) )[A-Za-z0-9-]+(?:\.[A-Za-z]|(?P<spelled_dot>{_SPELLED_DOT}))"
)

TRANSDUCERS = (
    Transducer(
        re.compile(r"([^\x00-\x7f\xc0-\xff])"),
        lambda match: _normalise_character(match[1]),
    ),
    Transducer(re.compile(rf"\b({_NAMED_DIGITS})\b"), _digit_names_to_digits),
    Transducer(re.compile(_BARE_AT), _resolve_bare_at),
    _make_symbol_transducer(
        "@",
        rf"({_bracketed_pattern(_AT_NAMES + '|@')}| @ |[_-](?i:at)[_-]|&#0*64;|%40)",
    ),
    _make_symbol_transducer(".", f"({_SPELLED_DOT})"),
    _make_symbol_transducer("+", r"\b((?i:plus) )[0-9]"),
)

# Text that does not match this pattern passes through all transducers unchanged.
OBFUSCATION_PATTERN = "|".join(transducer.pattern.pattern for transducer in TRANSDUCERS)


def normalise(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Return the deobfuscated text and a function that maps its spans back to source offsets."""
    alignments = []
    for transducer in TRANSDUCERS:
        text, alignment = transducer.apply(text)
        alignments.append(alignment)

    def to_source(start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(alignments):
            start, end = alignment.to_source(start, end)
        return start, end

    return text, to_source
