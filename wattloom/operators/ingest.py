"""Validate and parse the CSV lines exported by data loggers.

Each line contains the 34 reading columns in order, unquoted. Spaces around fields are trimmed and empty fields become
null. Spark's CSV parser is too lenient for billing data (it accepts ``NaN``, ``1f`` or a date without a time), so lines
are validated with regular expressions before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    split,
    substring_index,
    trim,
    when,
)

from wattloom.functions.text import matches_fully, parse_instant
from wattloom.schemas import MACHINE, MEASURES, READINGS

_TEXT_FIELDS = READINGS.names[: -len(MEASURES)]

# Possessive quantifiers prevent backtracking, so matching takes linear time even on malformed lines.
_MEASURE_PATTERN = r" *+(?:[+-]?+\d++(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)?+ *+"
_ALL_MEASURES_PATTERN = (
    rf"{_MEASURE_PATTERN}(?:,{_MEASURE_PATTERN}){{{len(MEASURES) - 1}}}"
)


def _text_field(name: str) -> Column:
    field = trim(get("fields", _TEXT_FIELDS.index(name)))
    return when(field != "", field)


def _measures_text() -> Column:
    return get("fields", len(_TEXT_FIELDS))


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``raw_line``, adding its parsed ``time`` and a rejection ``reason`` (null for valid lines).

    Also adds ``fields``, an array of the text fields followed by all measures as one unsplit string.
    """
    line = col("raw_line")
    reason = (
        when(
            matches_fully(_measures_text(), _ALL_MEASURES_PATTERN)
            & isnotnull("time")
            & isnotnull(_text_field("meter_id")),
            None,
        )
        .when(coalesce(trim(line), lit("")) == "", "blank")
        .when(regexp_count(line, lit(",")) + 1 != len(READINGS), "wrong_field_count")
        .when(_text_field("time") == "time", "header")
        .when(isnull("time"), "bad_time")
        .when(isnull(_text_field("meter_id")), "missing_meter_id")
        .otherwise("bad_number")
    )
    return (
        lines.withColumn("fields", split(line, ",", len(_TEXT_FIELDS) + 1))
        .withColumn("time", parse_instant(trim(substring_index(line, ",", 1))))
        .withColumn("reason", reason)
    )


def _lineage_columns(checked_lines: DataFrame) -> list[str]:
    """Return the caller-supplied columns that identify each line's source."""
    return [
        name
        for name in checked_lines.columns
        if name not in ("raw_line", "fields", "time", "reason")
    ]


def accepted_readings(checked_lines: DataFrame) -> DataFrame:
    """Parse the valid lines into typed readings. A missing device type defaults to ``MACHINE``."""
    schema = ", ".join(f"{name} double" for name in MEASURES)
    measures = from_csv(_measures_text(), schema, {"ignoreLeadingWhiteSpace": "true"})
    return (
        checked_lines.filter(isnull("reason"))
        .withColumn("measures", measures)
        .select(
            *_lineage_columns(checked_lines),
            "time",
            *(
                _text_field(name).alias(name)
                for name in ("session_id", "cycle_id", "meter_id")
            ),
            coalesce(_text_field("device_type"), lit(MACHINE)).alias("device_type"),
            "measures.*",
        )
    )


def rejected_lines(checked_lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, each with its rejection ``reason``."""
    return checked_lines.filter(col("reason").isNotNull()).select(
        *_lineage_columns(checked_lines), "raw_line", "reason"
    )
