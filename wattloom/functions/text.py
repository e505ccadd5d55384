"""Strict parsers for dates, timestamps and amounts from manual entry or loggers. Malformed input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    forall,
    isnotnull,
    lit,
    sort_array,
    split,
    transform,
    trim,
    when,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_WALL_TIME = _DATE + r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_OFFSET = r"(Z|[+-]\d\d:[0-5]\d)"
_AMOUNT = r"\d+(\.\d+)?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(matches_fully(text, _DATE), text).try_cast("date")


def parse_dates(date_list: Column | str) -> Column:
    """Parse a comma-separated list into an array of distinct dates in ascending order.

    Blank entries are dropped, so the array may be empty. Any invalid date makes the whole result null.
    """
    entries = array_remove(
        transform(split(date_list, ","), lambda entry: trim(entry)), ""
    )
    dates = array_distinct(transform(entries, parse_date))
    return when(forall(dates, isnotnull), sort_array(dates))


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp with a ``T`` or space separator. Values without ``Z`` or an offset are treated as UTC."""
    with_offset = when(matches_fully(text, _WALL_TIME + _OFFSET), text).when(
        matches_fully(text, _WALL_TIME), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def parse_amount(text: Column) -> Column:
    """Parse a number with an optional decimal point. Signs, units, exponents and decimal commas are rejected."""
    return when(matches_fully(text, _AMOUNT), text).try_cast("double")
