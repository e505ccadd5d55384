"""Build the gap worksheet for staff and parse completed worksheets into fill requests."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    trim,
    unix_date,
    when,
    xxhash64,
)

from wattloom.functions import periods
from wattloom.functions.text import parse_amount, parse_date
from wattloom.schemas import WORKSHEET
from wattloom.settings import DEFAULTS, Settings

# DST starts early in the morning, so later hours are not checked for being skipped.
_LATEST_DST_TRANSITION_HOUR = 3


def _dst_skipped_hours_mask(date_col: str, zone: str) -> Column:
    """Return a bitmask of the local hours skipped by a DST transition on the given date."""
    hour_starts = [
        periods.at_hour(date_col, hour, zone)
        for hour in range(_LATEST_DST_TRANSITION_HOUR + 2)
    ]
    return sum(
        when(start == end, 1 << hour).otherwise(0)
        for hour, (start, end) in enumerate(pairwise(hour_starts))
    )


def find_missing_off_peak_hours(
    hourly: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per meter-day with missing off-peak energy values, listing the hours in ``jam_kosong``.

    Checks every day between a meter's first and last stored day, including days with no rows.
    """
    zone = settings.zone
    hour_bit = call_function(
        "shiftleft", lit(1), periods.local_hour("bucket_start", zone)
    )
    stored_days = hourly.groupBy(
        "meter_id", periods.local_date("bucket_start", zone).alias("stored_day")
    ).agg(
        F.max("device_type").alias("device_type"),
        bit_or(when(col("impep_delta").isNotNull(), hour_bit).otherwise(0)).alias(
            "known_hours"
        ),
    )

    # Build a date spine by expanding each stored day up to the day before the meter's next stored day.
    meter_window = Window.partitionBy("meter_id")
    last_covered = coalesce(
        date_sub(lead("stored_day").over(meter_window.orderBy("stored_day")), 1),
        "stored_day",
    )
    date_spine = (
        stored_days.withColumns(
            {
                "device_type": F.max("device_type").over(meter_window),
                "last_covered": last_covered,
            }
        )
        .withColumn(
            "day_number",
            explode(sequence(unix_date("stored_day"), unix_date("last_covered"))),
        )
        .withColumn("tanggal", date_from_unix_date("day_number"))
    )
    known_mask = when(
        col("tanggal") == col("stored_day"), col("known_hours")
    ).otherwise(0)
    off_peak_hours = [
        hour
        for hour in range(24)
        if not settings.peak_start_hour <= hour < settings.peak_end_hour
    ]
    covered_mask = known_mask.bitwiseOR(_dst_skipped_hours_mask("tanggal", zone))
    missing_mask = bitwise_not(covered_mask).bitwiseAND(
        sum(1 << hour for hour in off_peak_hours)
    )
    hours_csv = concat_ws(
        ",",
        *(
            when(bit_get("missing", lit(hour)) == 1, str(hour))
            for hour in off_peak_hours
        ),
    )
    return (
        date_spine.withColumn("missing", missing_mask)
        .filter(col("missing") != 0)
        .select(
            "tanggal",
            "meter_id",
            "device_type",
            hours_csv.alias("jam_kosong"),
            bit_count("missing").alias("missing_count"),
        )
    )


def build_blank_worksheet(gaps: DataFrame) -> DataFrame:
    """Convert the output of :func:`find_missing_off_peak_hours` to worksheet rows with blank amounts and notes."""
    null_string = lit(None).cast("string")
    return gaps.withColumns({"kwh_lwbp": null_string, "catatan": null_string}).select(
        *WORKSHEET.names
    )


def _parse_completed_rows(worksheet: DataFrame) -> DataFrame:
    """Parse and validate rows with a non-blank amount. ``reason`` holds the validation error, or null if valid."""
    amount = trim("kwh_lwbp")
    parsed = worksheet.filter(amount != "").withColumns(
        {"fill_day": parse_date(trim("tanggal")), "total_kwh": parse_amount(amount)}
    )
    reason = (
        when(col("fill_day").isNull(), "bad_date")
        .when(coalesce(trim("meter_id"), lit("")) == "", "missing_meter_id")
        .when(col("total_kwh").isNull(), "bad_amount")
    )
    return parsed.withColumn("reason", reason)


def find_invalid_rows(worksheet: DataFrame) -> DataFrame:
    """Return completed rows that fail validation, with their raw values and a ``reason``."""
    return (
        _parse_completed_rows(worksheet)
        .filter(col("reason").isNotNull())
        .select(*WORKSHEET.names, "reason")
    )


def aggregate_entered_amounts(worksheet: DataFrame, habit_day: date) -> DataFrame:
    """Aggregate valid entries by meter and day, returning the maximum amount and the entry count."""
    return (
        _parse_completed_rows(worksheet)
        .filter(col("reason").isNull())
        .groupBy(trim("meter_id").alias("meter_id"), "fill_day")
        .agg(F.max("total_kwh").alias("total_kwh"), count("*").alias("entries"))
        .withColumn("habit_day", lit(habit_day))
    )


def to_fill_requests(amounts: DataFrame) -> DataFrame:
    """Convert each row from :func:`aggregate_entered_amounts` to a single-day fill request.

    The requests never overlap, so their order does not matter.
    """
    no_limit = lit(None).cast("int")
    return amounts.select(
        xxhash64("meter_id", "fill_day").alias("request_id"),
        "meter_id",
        array("fill_day").alias("days"),
        "total_kwh",
        "habit_day",
        no_limit.alias("from_hour"),
        no_limit.alias("until_hour"),
    )
