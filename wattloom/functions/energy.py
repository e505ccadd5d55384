"""Column expressions for tariff bands, counter deltas and data quality checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wattloom.functions.periods import local_hour
from wattloom.schemas import ACTIVE_COUNTERS, OFF_PEAK, PEAK
from wattloom.settings import Settings

# kWh per unit of an active energy counter. Reactive counters are already in kvarh.
KWH_PER_UNIT = 0.1
WATT_SECONDS_PER_KWH = 3_600_000

# Range of grid frequencies, in Hz, that a working meter can report.
FREQUENCY_RANGE = (49.0, 51.0)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum a column over the rows matching an optional condition. Nulls are ignored and an empty sum is 0."""
    column = col(value) if isinstance(value, str) else value
    return null_to_zero(F.sum(column if condition is None else when(condition, column)))


def in_peak(time: Column | str, settings: Settings) -> Column:
    """Check whether a timestamp falls in the peak tariff band."""
    return local_hour(time, settings.zone).between(
        settings.peak_start_hour, settings.peak_end_hour - 1
    )


def tariff_band(time: Column | str, settings: Settings) -> Column:
    """Return the tariff band name for a timestamp."""
    return when(in_peak(time, settings), PEAK).otherwise(OFF_PEAK)


def is_on(watts: Column | str, threshold: Column | float) -> Column:
    """Check whether active power is strictly above the threshold. A failed read (null) counts as 0 W."""
    return null_to_zero(watts) > threshold


def counter_increase(start: Column, end: Column) -> Column:
    """Return a counter's increase: 0 if it decreased, which indicates a reset, and null if either value is null."""
    return when(end < start, 0.0).otherwise(end - start)


def counter_delta(opening: Column, closing: Column, counter: str = "impep") -> Column:
    """Return the energy, in kWh or kvarh, recorded by a counter between two snapshots."""
    units = counter_increase(opening[counter], closing[counter])
    return units * KWH_PER_UNIT if counter in ACTIVE_COUNTERS else units


def counter_reset(opening: Column, closing: Column) -> Column:
    """Check whether an active energy counter decreased between two snapshots. The result is never null."""
    has_decreased = (closing["impep"] < opening["impep"]) | (
        closing["expep"] < opening["expep"]
    )
    return coalesce(has_decreased, lit(False))


def is_plausible_power_factor(value: Column) -> Column:
    """Check whether a power factor is in the range ``(0, 1]``."""
    return (value > 0) & (value <= 1)


def is_plausible_frequency(value: Column) -> Column:
    """Check whether a grid frequency is within ``FREQUENCY_RANGE``."""
    return value.between(*FREQUENCY_RANGE)


def is_measured_hour() -> Column:
    """Check whether an hourly row has measured energy: non-null, not estimated, and with no counter reset."""
    return (
        (col("sample_count") > 0)
        & col("impep_delta").isNotNull()
        & ~col("counter_reset")
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so they cannot corrupt a model fit."""
    column = col(value) if isinstance(value, str) else value
    return when(F.abs(column) < float("inf"), column)
