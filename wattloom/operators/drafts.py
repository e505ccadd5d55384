"""Generate draft fill requests for days on which a machine ran but its energy is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    datediff,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from wattloom.functions import periods
from wattloom.functions.energy import is_measured_hour
from wattloom.schemas import BUCKET_KEY, OFF_PEAK
from wattloom.settings import DEFAULTS, Settings


def _build_day_bitmasks(
    running: DataFrame, hourly: DataFrame, settings: Settings
) -> DataFrame:
    """Build bitmasks of the ``missing`` and ``usable`` running hours per meter and day, with one bit per hour."""
    hour = periods.local_hour("bucket_start", settings.zone)
    running_hours = running.select(
        col("hour_start").alias("bucket_start"), "meter_id", "running_seconds"
    )
    is_missing = col("impep_delta").isNull()
    is_usable = (
        is_measured_hour() & (col("tariff_band") == OFF_PEAK) & (col("impep_delta") > 0)
    )
    hour_bit = call_function("shiftleft", lit(1), hour)
    seconds = col("running_seconds")
    return (
        running_hours.filter(hour < settings.peak_start_hour)
        .join(hourly.filter(hour < settings.peak_start_hour), list(BUCKET_KEY), "left")
        .groupBy(
            "meter_id",
            periods.local_date("bucket_start", settings.zone).alias("fill_day"),
        )
        .agg(
            bit_or(when(is_missing, hour_bit).otherwise(0)).alias("missing"),
            F.sum(when(is_missing, seconds)).alias("running_seconds"),
            F.min(when(is_missing, hour)).alias("from_hour"),
            F.max(when(is_missing, hour + 1)).alias("until_hour"),
            bit_or(when(is_usable, hour_bit).otherwise(0)).alias("usable"),
            F.sum(when(is_usable, seconds)).alias("usable_seconds"),
            F.sum(when(is_usable, col("impep_delta"))).alias("usable_kwh"),
        )
    )


def _select_habit_day(gap: Column) -> Column:
    """Select the day in ``days`` whose usable hours overlap the gap most. Break ties by nearest, then earliest."""

    def sort_key(day: Column) -> Column:
        overlap = bit_count(day.usable.bitwiseAND(gap.missing))
        distance = F.abs(datediff(day.fill_day, gap.fill_day))
        return when(overlap > 0, struct(-overlap, distance, day.fill_day.alias("day")))

    return array_min(transform("days", sort_key))["day"]


def draft_requests(
    running: DataFrame, hourly: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per meter and ``fill_day`` with a running hour before the peak band that has no energy value.

    ``running`` has each meter's ``running_seconds`` by ``hour_start``. ``total_kwh`` is the running time of the missing
    hours multiplied by the energy per running second over all the meter's usable hours (measured, off-peak and above
    0). It is null if there are no usable hours, and ``habit_day`` is null if none matches a missing hour of day.

    Each meter's days are collected into one array, bounded by the date range, to avoid shuffling pairs of days.
    """
    day = struct(
        "fill_day", "missing", "usable", "running_seconds", "from_hour", "until_hour"
    )
    kwh_per_second = try_divide(F.sum("usable_kwh"), F.sum("usable_seconds"))
    gaps = F.filter("days", lambda day: day.missing != 0)
    return (
        _build_day_bitmasks(running, hourly, settings)
        .groupBy("meter_id")
        .agg(collect_list(day).alias("days"), kwh_per_second.alias("rate"))
        .select(
            "meter_id",
            "rate",
            inline(
                transform(
                    gaps, lambda gap: gap.withField("habit", _select_habit_day(gap))
                )
            ),
        )
        .select(
            "meter_id",
            "fill_day",
            bit_count("missing").alias("missing_hours"),
            "running_seconds",
            "from_hour",
            "until_hour",
            (col("running_seconds") * col("rate")).alias("total_kwh"),
            col("habit").alias("habit_day"),
        )
    )
