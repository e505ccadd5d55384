"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text and again after deobfuscation. Matches found only in the second pass are mapped
back to source offsets, so every span refers to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wattloom.llm import ragged
from wattloom.llm.addresses import find_plausible_address_span
from wattloom.llm.columns import make_arrow_udf, sanitised_text, with_struct_fields
from wattloom.llm.deobfuscation import OBFUSCATION_PATTERN, normalise

PII_TYPES = ("email", "ip", "card", "phone")

# Match the domain from the "@", then the local part backwards from there. No pattern retries inside a run it has
# already rejected, so long runs of letters or digits take linear time.
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_PATTERN = regex.compile(r"[A-Za-z0-9._%+-]+", regex.REVERSE)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)
_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)


class Span(NamedTuple):
    """A PII match with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]", "", number)


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(number: str) -> bool:
    return 10 <= len(_extract_digits(number)) <= 15


def _find_pii_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield leftmost non-overlapping matches per PII type. Invalid matches are dropped without trying substrings."""
    last_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART_PATTERN.match(
            text, last_end, domain.start()
        ):
            last_end = domain.end()
            yield "email", local_part.start(), last_end
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_deobfuscated_matches(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield PII matches from the deobfuscated line, with offsets mapped back to the original line."""
    normalised, to_source_span = normalise(line)

    def get_source_text(position: int) -> str:
        return line[slice(*to_source_span(position, position + 1))]

    for kind, *span in _find_pii_matches(normalised):
        if span := (
            find_plausible_address_span(normalised, *span, get_source_text)
            if kind == "email"
            else span
        ):
            yield kind, *to_source_span(*span)


def _find_line_spans(line: str, line_offset: int, maybe_obfuscated: bool) -> list[Span]:
    raw_matches = set(_find_pii_matches(line))
    deobfuscated_matches = set(
        _find_deobfuscated_matches(line) if maybe_obfuscated else ()
    )
    matches = sorted(
        raw_matches | deobfuscated_matches,
        key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]),
    )
    return [
        Span(
            kind,
            line_offset + start,
            line_offset + end,
            disguised=(kind, start, end) not in raw_matches,
        )
        for kind, start, end in matches
    ]


def find_spans(strings: pa.Array) -> list[list[Span]]:
    """Return the PII spans of each text. Matches never cross lines, and only candidate lines are scanned in Python."""
    offsets, lines = ragged.unnest(pc.split_pattern(strings, "\n"))
    doc_indices = ragged.offsets_to_parent_indices(offsets)
    line_starts = ragged.lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    maybe_obfuscated, has_at_or_digit = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (OBFUSCATION_PATTERN, "[@0-9]")
    )
    candidate_indices = np.flatnonzero(maybe_obfuscated | has_at_or_digit)
    spans = [[] for _ in range(len(strings))]
    for line_index, line in zip(
        candidate_indices, lines.take(candidate_indices).to_pylist()
    ):
        doc_index = doc_indices[line_index]
        spans[doc_index] += _find_line_spans(
            line,
            int(line_starts[line_index] - line_starts[offsets[doc_index]]),
            maybe_obfuscated[line_index],
        )
    return spans


def _find_spans_batch(strings: pa.Array) -> pa.StructArray:
    return ragged.to_struct_array(
        pii_spans=pa.array(find_spans(strings), pa.list_(_SPAN_TYPE))
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def _redact_batch(strings: pa.Array) -> pa.Array:
    """Return each text with its PII masked, or null if it contains none."""
    masked = [
        _mask_spans(text.as_py(), spans) if spans else None
        for text, spans in zip(strings, find_spans(strings))
    ]
    return pa.array(masked, pa.string())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``pii_spans`` column, replacing any existing column with that name.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, and a ``disguised`` flag for obfuscated matches.
    Spans are sorted by start, ``PII_TYPES`` order and end, and may overlap. Null or empty texts have no spans, and very
    long texts are scanned in full, in linear time. Duplicate rows get the same spans, and empty input gives an empty
    result.

    An IP address has four octets of at most 255, a card number 14 to 19 digits that pass the Luhn check, and a phone
    number a "+" and 10 to 15 digits. Obfuscated e-mail addresses are also validated by :mod:`wattloom.llm.addresses`.
    """
    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, _find_spans_batch, _SPANS_SCHEMA)(
            sanitised_text()
        ),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged and take the type of the first. Texts without PII, null texts and other columns are
    unchanged. All rows are preserved, including duplicates.
    """
    redact_udf = make_arrow_udf(docs.sparkSession, _redact_batch, "string")
    return docs.withColumn("text", coalesce(redact_udf(sanitised_text()), "text"))
