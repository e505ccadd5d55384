"""Heuristics for distinguishing obfuscated email addresses from prose that contains "at" and "dot".

A separator like "[at]" is unambiguous, but a bare word or a period surrounded by spaces also occurs in prose. These are
*weak* separators. A match that uses one must pass extra plausibility checks and is trimmed to the span that does.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

# English stop words, unlikely as a local part or domain: function words and words often used about websites.
_ENGLISH_WORDS = frozenset(
    """a about after again all also am an and any are as at be because been before both but by can did do down each even
    every for from had has have he her here him his i if in is it its just me more my no not now of off on one only or
    other our out over she so some than that the their them then there these they this those to too up us was we were
    what when where which who why with yet you your
    apply arrive arrived available buy found hosted live located look looked looking looks met online page posted
    published register see site stare stared start started stay visit website work worked working works""".split()
)

# German, French and Spanish articles, conjunctions and prepositions.
_OTHER_WORDS = frozenset(
    """das dem den der die diesem diesen dieser ein eine einem einen im oder und zum
    au ce cette d de du et l le les ou sans signe symbole un une
    con del el ese este la los o por sin una y""".split()
)

# Common generic top-level domains (TLDs). Any two letters are treated as a possible country-code TLD.
_GENERIC_DOMAINS = frozenset(
    """aero agency app asia biz blog cloud club com coop dev edu email example gov info int mil mobi museum net online
    org pro shop site store tech xyz""".split()
)

_WEAK_SEPARATOR = re.compile(r"\s(\w+|[.@])\s")
_LETTERS = re.compile("[A-Za-z]{2,}")


class _AddressSegment(NamedTuple):
    """A segment between separators. ``weak`` holds the preceding separator if it is weak, and is otherwise empty."""

    text: str
    start: int
    end: int
    weak: str

    @property
    def is_common_word(self) -> bool:
        return self.text.lower() in _ENGLISH_WORDS or self.text.lower() in _OTHER_WORDS


def _split_segments(
    normalized: str, start: int, end: int, get_source_text: Callable[[int], str]
) -> list[_AddressSegment]:
    segments = []
    for text in normalized[start:end].split("."):
        weak_match = (
            _WEAK_SEPARATOR.fullmatch(get_source_text(start - 1)) if start else None
        )
        segments.append(
            _AddressSegment(
                text,
                start,
                start + len(text),
                weak_match[1].lower() if weak_match else "",
            )
        )
        start += len(text) + 1
    return segments


def _is_plausible_tld(
    label: _AddressSegment, weak_at_sign: str, has_weak_separator: bool
) -> bool:
    if not _LETTERS.fullmatch(label.text):
        return False
    if not has_weak_separator:
        return True
    tld = label.text.lower()
    if label.weak == "." and not label.text.islower():
        return False
    if (
        tld in _ENGLISH_WORDS
        and label.weak
        and (label.weak == "." or weak_at_sign in ("at", "@"))
    ):
        return False
    return len(tld) == 2 or tld in _GENERIC_DOMAINS


def find_plausible_address_span(
    normalized: str, start: int, end: int, get_source_text: Callable[[int], str]
) -> tuple[int, int] | None:
    """Return the span of a plausible email address within a candidate match in normalized text, or None.

    ``get_source_text`` maps a character position to its original text. With a weak separator, neither the local part
    nor the domain may be a stop word, and the TLD must be a country code or a common generic one. A complete address
    is never extended past a period surrounded by spaces. The local part extends left across a weak dot only if the
    domain uses the same separator.
    """
    at_index = normalized.index("@", start, end)
    local_segments = _split_segments(normalized, start, at_index, get_source_text)
    labels = _split_segments(normalized, at_index + 1, end, get_source_text)
    weak_at_sign = labels[0].weak
    separators = {labels[0].weak, ""}
    best_match = None
    for prev_label, label in zip(labels, labels[1:]):
        if (label.weak == "." and best_match) or (
            label.weak and prev_label.is_common_word
        ):
            break
        separators = separators | {label.weak}
        if _is_plausible_tld(label, weak_at_sign, any(separators)):
            best_match = label.end, separators
    if best_match is None:
        return None

    end, separators = best_match
    first_index = len(local_segments) - 1
    while first_index and local_segments[first_index].weak in separators:
        if (
            local_segments[first_index].weak
            and local_segments[first_index - 1].is_common_word
        ):
            break
        first_index -= 1
    is_prose = (
        weak_at_sign
        and first_index == len(local_segments) - 1
        and local_segments[first_index].is_common_word
    )
    return None if is_prose else (local_segments[first_index].start, end)
