"""Detect each machine's off, idle and working states from its power, and measure the energy lost to idling.

Readings are aggregated into a time-weighted histogram of log power with a few hundred bins at most. Otsu's method then
looks for a level below the working level. A level that is a tiny fraction of the working power is standby draw, which
counts as off, and the search is repeated above it. Any other lower level is idling. A machine with a single level has
no idle state.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    isnotnull,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from wattloom.functions.energy import WATT_SECONDS_PER_KWH, finite_or_null, is_on, total
from wattloom.operators.ordered import integrate, cumulative_window
from wattloom.schemas import MACHINE
from wattloom.settings import DEFAULTS, QUARTER_HOUR, Settings

BINS_PER_UNIT = 16

# Two levels are distinct if one is at least this multiple of the other and they explain this share of the variance.
MIN_LEVEL_RATIO = 2.0
MIN_EXPLAINED_VARIANCE = 0.7

# A higher level that lasts for less than this share of the time is treated as a spike rather than a working state.
MIN_WORKING_SHARE = 0.05

# A lower level is standby draw if the working power exceeds this multiple of it.
STANDBY_RATIO = 25.0


def _build_histograms(
    readings: DataFrame, max_hold: timedelta, settings: Settings
) -> DataFrame:
    """Sum seconds and energy per meter and bin. The null bin holds everything up to the power-on threshold."""
    points = (
        readings.filter(col("device_type") == MACHINE)
        .groupBy("meter_id", "time")
        .agg(F.max(finite_or_null("pt")).alias("pt"))
        .filter(isnotnull("pt"))
        .withColumn(
            "bin",
            when(is_on("pt", settings.on_threshold), floor(log("pt") * BINS_PER_UNIT)),
        )
    )
    integrals = integrate(
        points,
        ["meter_id"],
        "pt",
        ["bin"],
        max_hold=max_hold,
        slice_width=settings.slice_width,
    )
    return integrals.withColumnRenamed("integral", "watt_seconds")


def _with_best_split(bins: DataFrame, bin_filter: Column) -> DataFrame:
    """Add each meter's best Otsu ``split`` (``cut`` and ``gap``) of the bins matching ``bin_filter``, if any."""
    by_meter = Window.partitionBy("meter_id")
    cumulative = cumulative_window(by_meter.orderBy("bin"))
    level = (col("bin") + 0.5) / BINS_PER_UNIT
    weight = when(bin_filter, col("seconds"))
    moments = bins.withColumns(
        {
            "low_share": try_divide(
                F.sum(weight).over(cumulative), F.sum(weight).over(by_meter)
            ),
            "low": try_divide(
                F.sum(weight * level).over(cumulative), F.sum(weight).over(cumulative)
            ),
            "mean": try_divide(
                F.sum(weight * level).over(by_meter), F.sum(weight).over(by_meter)
            ),
            "mean_square": try_divide(
                F.sum(weight * level * level).over(by_meter),
                F.sum(weight).over(by_meter),
            ),
        }
    )
    low_share = col("low_share")
    low = col("low")
    mean = col("mean")
    gap = try_divide(mean - low, 1 - low_share)
    explained = try_divide(
        low_share * (1 - low_share) * gap * gap, col("mean_square") - mean * mean
    )
    is_valid = (
        (gap >= math.log(MIN_LEVEL_RATIO))
        & (explained >= MIN_EXPLAINED_VARIANCE)
        & (1 - low_share >= MIN_WORKING_SHARE)
    )
    split = struct(
        explained.alias("explained"), (low + gap / 2).alias("cut"), gap.alias("gap")
    )
    best_split = F.max(when(bin_filter & is_valid, split))
    return moments.select(
        *bins.drop("split").columns, best_split.over(by_meter).alias("split")
    )


def operating_states(
    readings: DataFrame,
    max_hold: timedelta = QUARTER_HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per machine with its state thresholds, power and hours per state, and energy lost to idling.

    Each reading is carried forward until the next one, for at most ``max_hold``. The idle columns are null or 0 for a
    machine without an idle state.
    """
    power_bin = col("bin")
    split_bin = F.round(col("split.cut") * BINS_PER_UNIT)
    bins = _with_best_split(
        _build_histograms(readings, max_hold, settings), power_bin.isNotNull()
    )
    bins = bins.withColumn(
        "first_on_bin", when(col("split.gap") > math.log(STANDBY_RATIO), split_bin)
    )
    is_running = coalesce(power_bin >= col("first_on_bin"), power_bin.isNotNull())
    bins = _with_best_split(bins, is_running).withColumn("first_working_bin", split_bin)

    is_idle = is_running & coalesce(power_bin < col("first_working_bin"), lit(False))
    states = {"idle": is_idle, "working": is_running & ~is_idle}

    def bin_to_watts(bin_col: str) -> Column:
        return exp(F.max(bin_col) / BINS_PER_UNIT)

    return bins.groupBy("meter_id").agg(
        coalesce(bin_to_watts("first_on_bin"), lit(float(settings.on_threshold))).alias(
            "off_below_watts"
        ),
        bin_to_watts("first_working_bin").alias("idle_below_watts"),
        *(
            try_divide(total("watt_seconds", mask), total("seconds", mask)).alias(
                f"{state}_watts"
            )
            for state, mask in states.items()
        ),
        (total("seconds", ~is_running) / 3600).alias("off_hours"),
        *(
            (total("seconds", mask) / 3600).alias(f"{state}_hours")
            for state, mask in states.items()
        ),
        *(
            (total("watt_seconds", mask) / WATT_SECONDS_PER_KWH).alias(f"{state}_kwh")
            for state, mask in states.items()
        ),
        try_divide(
            total("watt_seconds", is_idle), total("watt_seconds", is_running)
        ).alias("idle_energy_share"),
    )
