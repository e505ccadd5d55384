"""Data quality and power quality metrics for meter readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    when,
    xxhash64,
)

from wattloom.functions import periods
from wattloom.functions.energy import (
    is_on,
    is_plausible_frequency,
    is_plausible_power_factor,
)
from wattloom.operators.ordered import find_runs
from wattloom.schemas import CURRENTS, DEVICE_TYPES, PHASE_VOLTAGES, READINGS
from wattloom.settings import DEFAULTS, QUARTER_HOUR, Settings


def _row_hash() -> Column:
    """Return a 64-bit hash of all reading columns. Null flags are included because Spark's hash skips nulls."""
    return xxhash64(
        *(part for name in READINGS.names for part in (col(name), isnull(name)))
    )


def reading_scorecard(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count duplicate and conflicting readings, covered buckets, failed reads and implausible values per meter-day.

    Readings with the same meter and timestamp are compared by row hash to avoid shuffling all 34 columns.
    """
    checks = {
        "null_pt": isnull("pt"),
        "null_impep": isnull("impep"),
        "bad_pft": ~is_plausible_power_factor(col("pft")),
        "bad_frequency": ~is_plausible_frequency(col("frequency")),
        "other_type": ~col("device_type").isin(*DEVICE_TYPES),
    }

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    versions = readings.groupBy("meter_id", "time", _row_hash()).agg(
        count("*").alias("reading_count"),
        *(count_if(is_invalid).alias(name) for name, is_invalid in checks.items()),
    )
    buckets = (
        versions.groupBy("meter_id", "time")
        .agg(count("*").alias("versions"), *sum_columns("reading_count", *checks))
        .groupBy("meter_id", periods.bucket_5min("time").alias("bucket"))
        .agg(
            count_if(col("versions") > 1).alias("conflicting_times"),
            *sum_columns("versions", "reading_count", *checks),
        )
    )
    return buckets.groupBy(
        periods.bucket_day("bucket", settings.zone).alias("bucket_start"), "meter_id"
    ).agg(
        *sum_columns("reading_count"),
        F.sum(col("reading_count") - col("versions")).alias("repeated_rows"),
        *sum_columns("conflicting_times"),
        count("*").alias("buckets_covered"),
        *sum_columns(*checks),
    )


def phase_unbalance(phases: Sequence[str]) -> Column:
    """Return the phases' maximum relative deviation from their mean, or null if any is null or the mean is <= 0."""
    mean = sum(col(phase) for phase in phases) / len(phases)
    highest = greatest(*phases)
    lowest = least(*phases)
    return when(
        mean > 0,
        when(highest == lowest, 0.0).otherwise(
            greatest(highest - mean, mean - lowest) / mean
        ),
    )


def power_quality(
    readings: DataFrame, low_power_factor: float = 0.85, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute phase unbalance and low power factor counts per meter-day, from readings taken under load."""
    unbalances = {
        "voltage": phase_unbalance(PHASE_VOLTAGES),
        "current": phase_unbalance(CURRENTS),
    }
    return (
        readings.filter(is_on("pt", settings.on_threshold))
        .withColumns(unbalances)
        .groupBy(
            periods.bucket_day("time", settings.zone).alias("bucket_start"), "meter_id"
        )
        .agg(
            count("*").alias("on_readings"),
            *(
                statistic(quantity).alias(f"{quantity}_unbalance_{name}")
                for quantity in unbalances
                for name, statistic in (("avg", avg), ("max", F.max))
            ),
            count_if((col("pft") > 0) & (col("pft") < low_power_factor)).alias(
                "low_pf_readings"
            ),
        )
    )


def voltage_events(
    readings: DataFrame,
    sag_below: float = 198.0,
    swell_above: float = 242.0,
    max_gap: timedelta = QUARTER_HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect sags and swells per meter and phase. An event ends on a state change or a gap longer than ``max_gap``.

    A normal value matters only if it lies between two abnormal ones at most ``max_gap`` apart, in which case it shares
    a bucket of that width with one of them. All other buckets, the vast majority, are filtered out before sorting.
    """
    voltages = readings.select(
        "meter_id",
        "time",
        *PHASE_VOLTAGES,
        periods.floor_to("time", max_gap).alias("bucket"),
    )
    is_abnormal = (least(*PHASE_VOLTAGES) < sag_below) | (
        greatest(*PHASE_VOLTAGES) > swell_above
    )
    # A hashed join key is safe because collisions only retain extra buckets. It keeps this side small, and Spark can
    # split a skewed join only if neither side was just aggregated on the join key.
    bucket_hash = xxhash64("meter_id", "bucket")
    abnormal_buckets = (
        voltages.filter(is_abnormal)
        .select("meter_id", "bucket")
        .distinct()
        .select(bucket_hash.alias("disturbed"))
    )

    voltage, direction = col("value"), col("side")
    states = (
        voltages.join(abnormal_buckets, bucket_hash == col("disturbed"), "left_semi")
        .unpivot(["meter_id", "time"], list(PHASE_VOLTAGES), "phase", "value")
        .filter(voltage.isNotNull())
        .withColumn(
            "side",
            when(voltage < sag_below, -1).when(voltage > swell_above, 1).otherwise(0),
        )
        .withColumns({"lowest": voltage, "highest": voltage})
    )
    events = find_runs(
        states,
        ["meter_id", "phase"],
        ["side"],
        measures={"lowest": F.min, "highest": F.max},
        keep=direction != 0,
        slice_width=settings.slice_width,
        max_gap=max_gap,
    )
    return events.select(
        "meter_id",
        "phase",
        when(direction < 0, "sag").otherwise("swell").alias("kind"),
        "start_time",
        "end_time",
        "reading_count",
        when(direction < 0, col("lowest"))
        .otherwise(col("highest"))
        .alias("worst_volts"),
    )
