"""Analyse cumulative counters across consecutive readings: gap energy, resets and stuck registers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    date_from_unix_date,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from wattloom.functions import periods
from wattloom.functions.energy import (
    KWH_PER_UNIT,
    null_to_zero,
    counter_increase,
    tariff_band,
    total,
)
from wattloom.operators.ordered import find_runs, with_neighbours, with_slice
from wattloom.schemas import COUNTERS
from wattloom.settings import DEFAULTS, MINUTE, QUARTER_HOUR, Settings


def _peak_micros(start_col: str, end_col: str, settings: Settings) -> Column:
    """Return an interval's overlap with the peak band in microseconds, summed over all days it spans."""

    def daily_overlap(epoch_day: Column) -> Column:
        peak_start, peak_end = (
            periods.at_hour(date_from_unix_date(epoch_day), hour, settings.zone)
            for hour in (settings.peak_start_hour, settings.peak_end_hour)
        )
        return greatest(
            periods.micros_between(
                greatest(start_col, peak_start), least(end_col, peak_end)
            ),
            lit(0),
        )

    first_day, last_day = (
        unix_date(periods.local_date(time, settings.zone))
        for time in (start_col, end_col)
    )
    return aggregate(
        sequence(first_day, last_day),
        lit(0).cast("long"),
        lambda acc, day: acc + daily_overlap(day),
    )


def gap_energy(
    readings: DataFrame,
    min_gap: timedelta = QUARTER_HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find gaps longer than ``min_gap`` in the import counter's readings, with the energy consumed during each.

    That energy is the amount for a fill request; it is null if the counter decreased. No such gap fits inside a bucket
    of width ``min_gap``, so only the first and last readings of each bucket need to be sorted.
    """
    buckets = (
        readings.filter(col("impep").isNotNull())
        .groupBy(periods.floor_to("time", min_gap).alias("bucket"), "meter_id")
        .agg(
            F.max(struct(-unix_micros("time"), "time", "impep")).alias("first"),
            F.max(struct("time", "impep")).alias("last"),
        )
    )
    previous_reading = lag("last").over(
        Window.partitionBy("meter_id").orderBy("bucket")
    )
    delta_units = col("first.impep") - col("before.impep")
    gaps = (
        buckets.withColumn("before", previous_reading)
        .select(
            "meter_id",
            col("before.time").alias("gap_start"),
            col("first.time").alias("gap_end"),
            when(
                col("first.impep") >= col("before.impep"), delta_units * KWH_PER_UNIT
            ).alias("gap_kwh"),
        )
        .filter(
            periods.micros_between("gap_start", "gap_end") > periods.micros(min_gap)
        )
    )
    return gaps.withColumn(
        "peak", _peak_micros("gap_start", "gap_end", settings)
    ).select(
        *gaps.columns,
        (col("peak") / 1e6).alias("peak_seconds"),
        ((periods.micros_between("gap_start", "gap_end") - col("peak")) / 1e6).alias(
            "offpeak_seconds"
        ),
    )


def interpolate_hours(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute gap-free hourly energy by linearly interpolating import counter increases between readings.

    A counter of 0 is a failed read. ``covered_seconds`` is below an hour only at the start or end of a meter's history.
    NaN sorts above every number: an interval ending in NaN has NaN energy, and the next one counts as a decrease.
    """
    points = (
        readings.filter(col("impep") > 0)
        .groupBy("meter_id", "time")
        .agg(F.max("impep").alias("impep"))
    )

    # Increases within the same slice and hour need no prorating, so sum them in the partition that sorts the slice.
    slice_key = ["meter_id", "own_hour", "slice"]
    previous_value = lag("impep").over(Window.partitionBy(*slice_key).orderBy("time"))
    slices = (
        with_slice(points, settings.slice_width)
        .withColumn("own_hour", periods.bucket_hour("time", settings.zone))
        .withColumn("units", counter_increase(previous_value, col("impep")))
        .groupBy(*slice_key)
        .agg(
            total("units").alias("inner_units"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            min_by("impep", "time").alias("first_value"),
            max_by("impep", "time").alias("last_value"),
        )
    )

    # Prorate the increase between a meter's consecutive slices (bridge_units) over the hours that the gap spans.
    meter_window = Window.partitionBy("meter_id").orderBy("first_time")
    intervals = slices.withColumns(
        {
            "next_time": coalesce(lead("first_time").over(meter_window), "last_time"),
            "bridge_units": counter_increase(
                col("last_value"), lead("first_value").over(meter_window)
            ),
        }
    ).filter(col("first_time") < col("next_time"))
    gap_fraction = try_divide(
        periods.micros_in_hour("last_time", "next_time", "bucket_start"),
        periods.micros_between("last_time", "next_time"),
    )
    slice_units = when(col("bucket_start") == col("own_hour"), col("inner_units"))
    return (
        periods.explode_hours(
            intervals, "bucket_start", "first_time", "next_time", settings.zone
        )
        .groupBy(
            "bucket_start",
            "meter_id",
            tariff_band("bucket_start", settings).alias("tariff_band"),
        )
        .agg(
            (
                F.sum(
                    null_to_zero(slice_units)
                    + null_to_zero(col("bridge_units") * gap_fraction)
                )
                * KWH_PER_UNIT
            ).alias("kwh"),
            (
                F.sum(periods.micros_in_hour("first_time", "next_time", "bucket_start"))
                / 1e6
            ).alias("covered_seconds"),
        )
    )


def _filter_counter_discontinuities(
    deduplicated: DataFrame, slice_width: timedelta | None
) -> DataFrame:
    """Drop the interior rows of runs in which no counter decreases or changes between null and non-null.

    These rows cannot be a decrease or be adjacent to one. The first and last rows of each slice are kept.
    """
    slice_window = Window.partitionBy("slice", "meter_id").orderBy("time")
    is_monotonic = lag("time").over(slice_window).isNotNull()
    for counter in COUNTERS:
        value = col(counter)
        previous_value = lag(counter).over(slice_window)
        is_monotonic &= coalesce(
            value >= previous_value, value.eqNullSafe(previous_value)
        )
    is_interior = (
        col("steady")
        & lag("steady", 1, False).over(slice_window)
        & lead("steady", 1, False).over(slice_window)
    )
    return (
        with_slice(deduplicated, slice_width)
        .withColumn("steady", is_monotonic)
        .withColumn("inside", is_interior)
        .filter(~col("inside"))
    )


def counter_falls(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find every decrease in the six counters, including those not visible from a bucket's first and last readings.

    ``recovered`` is true if the next value is at least the value before the decrease: a bad read rather than a reset.
    """
    series_key = ["meter_id", "counter_name"]
    deduplicated = readings.groupBy("meter_id", "time").agg(
        *(F.max(counter).alias(counter) for counter in COUNTERS)
    )
    points = (
        _filter_counter_discontinuities(deduplicated, settings.slice_width)
        .unpivot(["meter_id", "time"], list(COUNTERS), "counter_name", "value")
        .filter(col("value").isNotNull())
    )
    is_decrease = col("value") < col("previous.value")
    return with_neighbours(
        points, series_key, "value", keep=is_decrease, slice_width=settings.slice_width
    ).select(
        *series_key,
        "time",
        col("previous.time").alias("previous_time"),
        col("previous.value").alias("previous_value"),
        col("value").alias("new_value"),
        coalesce(col("following.value") >= col("previous.value"), lit(False)).alias(
            "recovered"
        ),
    )


def stuck_stretches(
    readings: DataFrame,
    min_watts: float = 1000.0,
    min_length: timedelta = 30 * MINUTE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find intervals of at least ``min_length`` in which a meter is under load but its import counter is constant."""
    states = readings.filter(col("pt").isNotNull() & col("impep").isNotNull()).select(
        "meter_id",
        "time",
        "impep",
        (col("pt") > min_watts).alias("loaded"),
        col("pt").alias("pt_sum"),
    )
    meets_min_length = periods.micros_between(
        "start_time", "end_time"
    ) >= periods.micros(min_length)
    stuck_runs = find_runs(
        states,
        ["meter_id"],
        ["impep", "loaded"],
        measures={"pt_sum": F.sum},
        keep=col("loaded") & meets_min_length,
        slice_width=settings.slice_width,
    )
    mean_power = (col("pt_sum") / col("reading_count")).alias("pt_avg")
    return stuck_runs.select(
        "meter_id", "start_time", "end_time", "impep", "reading_count", mean_power
    )
