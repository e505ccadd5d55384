"""Reconcile billed energy against midnight counter snapshots and alternative methods, tolerances and time zones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from wattloom.functions import periods
from wattloom.functions.energy import (
    KWH_PER_UNIT,
    WATT_SECONDS_PER_KWH,
    counter_delta,
    in_peak,
    total,
)
from wattloom.operators import snapshots
from wattloom.operators.ordered import integrate
from wattloom.schemas import ACTIVE_COUNTERS, BUCKET_KEY
from wattloom.settings import DEFAULTS, HOUR, MINUTE, QUARTER_HOUR, Settings


def _meter_day_key(time_col: str, settings: Settings) -> list[Column]:
    return [
        periods.bucket_day(time_col, settings.zone).alias("bucket_start"),
        col("meter_id"),
    ]


def reconcile_counters(
    readings: DataFrame, tolerance_kwh: float = 0.01, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each active counter's midnight-to-midnight delta with the sum of its hourly deltas, per meter-day.

    They differ when a counter was reset or a missing snapshot left an hour without energy. ``status`` is ``mismatch``
    if either counter is off by more than ``tolerance_kwh``, else ``unknown`` if a midnight value is null, else ``ok``.
    """
    daily_totals = (
        snapshots.hourly_energy(readings, settings, ACTIVE_COUNTERS)
        .groupBy(*_meter_day_key("bucket_start", settings))
        .agg(
            *(
                total(f"{counter}_delta").alias(f"{counter}_total_kwh")
                for counter in ACTIVE_COUNTERS
            )
        )
    )
    columns, exceeds_tolerance = [], lit(False)
    for counter in ACTIVE_COUNTERS:
        counter_kwh = (col("closing")[counter] - col("opening")[counter]) * KWH_PER_UNIT
        total_kwh = col(f"{counter}_total_kwh")
        diff_kwh = F.round(counter_kwh - total_kwh, 4)
        columns += [
            counter_kwh.alias(f"{counter}_counter_kwh"),
            total_kwh,
            diff_kwh.alias(f"{counter}_diff_kwh"),
        ]
        exceeds_tolerance = exceeds_tolerance | (F.abs(diff_kwh) > tolerance_kwh)
    status = (
        when(exceeds_tolerance, "mismatch")
        .when(exceeds_tolerance.isNull(), "unknown")
        .otherwise("ok")
    )
    joined = daily_totals.join(
        snapshots.day_snapshots(readings, settings), list(BUCKET_KEY), "left"
    )
    return joined.select(*BUCKET_KEY, *columns, status.alias("status"))


def find_stale_hours(
    readings: DataFrame,
    hourly: DataFrame,
    watermark: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute the hours closed by the watermark and return those whose stored row is ``missing`` or ``stale``.

    An estimate is stale only if the hour's energy can now be computed from the readings. Use this to find the hours
    to repair when late-arriving readings were not tracked.
    """
    recomputed = snapshots.hourly_energy(
        readings.filter(col("time") <= periods.instant(watermark + settings.tolerance)),
        settings,
    ).filter(col("bucket_start") <= periods.instant(watermark - HOUR))

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        samples = col("sample_count").cast("int")
        kwh = F.round("impep_delta", 4)
        return df.select(
            *BUCKET_KEY, samples.alias(f"{prefix}_samples"), kwh.alias(f"{prefix}_kwh")
        )

    stored_samples = col("stored_samples")
    is_match = (stored_samples == col("raw_samples")) & col("stored_kwh").eqNullSafe(
        col("raw_kwh")
    )
    is_valid_estimate = (stored_samples == 0) & isnull("raw_kwh")
    status = when(stored_samples.isNull(), "missing").when(
        ~(is_match | is_valid_estimate), "stale"
    )
    joined = select_metrics(recomputed, "raw").join(
        select_metrics(hourly, "stored"), list(BUCKET_KEY), "left"
    )
    return joined.withColumn("status", status).filter(isnotnull("status"))


def compare_energy_methods(
    readings: DataFrame,
    max_hold: timedelta = QUARTER_HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute imported energy per meter-day from hourly snapshots, five-minute deltas and integrated power.

    Five-minute deltas miss the energy between buckets. Integrated power is independent of the counter, so it reveals
    counter scaling errors. Each power value is carried forward to the next reading, for at most ``max_hold``.
    """
    hourly = snapshots.hourly_energy(readings, settings).select(
        *_meter_day_key("bucket_start", settings),
        col("impep_delta").alias("hourly_kwh"),
    )

    reading = snapshots.reading_struct(["impep"])
    five_minute = (
        readings.groupBy(periods.bucket_5min("time").alias("bucket_start"), "meter_id")
        .agg(counter_delta(F.min(reading), F.max(reading)).alias("five_minute_kwh"))
        .select(*_meter_day_key("bucket_start", settings), "five_minute_kwh")
    )

    points = (
        readings.groupBy("meter_id", "time", "impep")
        .agg(greatest(F.max("pt"), lit(0)).alias("pt"))
        .withColumn("bucket_start", periods.bucket_day("time", settings.zone))
    )
    width = settings.slice_width
    integrals = integrate(
        points,
        ["meter_id"],
        "pt",
        ["bucket_start"],
        ties=["impep"],
        max_hold=max_hold,
        slice_width=width,
    )
    power = integrals.select(
        *BUCKET_KEY, (col("integral") / WATT_SECONDS_PER_KWH).alias("power_kwh")
    )

    combined = hourly.unionByName(five_minute, allowMissingColumns=True).unionByName(
        power, allowMissingColumns=True
    )
    method_cols = ("hourly_kwh", "five_minute_kwh", "power_kwh")
    return combined.groupBy(*BUCKET_KEY).agg(
        *(total(name).alias(name) for name in method_cols)
    )


def tolerance_sweep(
    readings: DataFrame,
    tolerance_minutes: Sequence[int] = (2, 5, 15, 45, 90),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the hours with an energy value and sum their energy, per meter and snapshot tolerance.

    For any tolerance, a boundary's snapshot is the nearest reading before or after it. Both candidates are derived once
    from each hour's first and last readings, so larger or additional tolerances need no extra scan of the readings.
    """
    reading = snapshots.reading_struct(["impep"])
    hour_endpoints = (
        readings.withColumn("start", periods.bucket_hour("time", settings.zone))
        .groupBy("start", "meter_id")
        .agg(
            F.min(reading).alias("first"),
            F.max(reading).alias("last"),
            F.max(when(col("time") == col("start"), reading)).alias("on_start"),
        )
    )

    meter_window = Window.partitionBy("meter_id").orderBy("start")
    end = periods.shift("start", HOUR)
    reading_at_end = when(
        lead("start").over(meter_window) == end, lead("on_start").over(meter_window)
    )
    candidates = hour_endpoints.withColumns(
        {
            "before_start": coalesce("on_start", lag("last").over(meter_window)),
            "before_end": coalesce(reading_at_end, "last"),
            "after_end": lead("first").over(meter_window),
        }
    )

    def get_snapshot(boundary: Column, before_col: str, after_col: str) -> Column:
        tolerance_micros = col("tolerance_minutes").cast("long") * periods.micros(
            MINUTE
        )
        return when(
            periods.micros_between(f"{before_col}.time", boundary) <= tolerance_micros,
            col(before_col),
        ).when(
            periods.micros_between(boundary, f"{after_col}.time") <= tolerance_micros,
            col(after_col),
        )

    kwh = counter_delta(
        get_snapshot(col("start"), "before_start", "first"),
        get_snapshot(end, "before_end", "after_end"),
    )
    return (
        candidates.withColumn(
            "tolerance_minutes", explode(lit(sorted(set(tolerance_minutes))))
        )
        .withColumn("kwh", kwh)
        .groupBy("meter_id", "tolerance_minutes")
        .agg(
            count("*").alias("hour_count"),
            count("kwh").alias("hours_with_energy"),
            total("kwh").alias("total_kwh"),
        )
    )


def daily_energy_by_zone(
    readings: DataFrame, zones: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute peak and off-peak energy per meter and local day, as it would be billed in each given time zone."""

    def aggregate_for_zone(zone_settings: Settings) -> DataFrame:
        is_peak = in_peak("bucket_start", zone_settings)
        return (
            snapshots.hourly_energy(readings, zone_settings)
            .groupBy(
                lit(zone_settings.zone).alias("zone_name"),
                *_meter_day_key("bucket_start", zone_settings),
            )
            .agg(
                count("*").cast("int").alias("hour_count"),
                F.sum("sample_count").alias("sample_count"),
                total("impep_delta", is_peak).alias("impep_wbp_kwh"),
                total("impep_delta", ~is_peak).alias("impep_lwbp_kwh"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (aggregate_for_zone(replace(settings, zone=zone)) for zone in zones),
    )
