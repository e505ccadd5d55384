"""Roll up readings to four grains: five minutes, hours, days and billing months.

Each grain computes energy differently. Five-minute buckets subtract the first reading from the last, which misses
consumption between buckets. Hourly buckets subtract boundary snapshots shared with adjacent hours, so billing is based
on hourly energy. Daily totals sum the hours and monthly totals sum the days.

Every step is a grouped aggregation with partial aggregation before the shuffle, so a high-volume meter adds scan time
but does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    try_divide,
    unix_micros,
    when,
    window,
)

from wattloom import schemas
from wattloom.functions import periods
from wattloom.functions.energy import (
    counter_delta,
    counter_reset,
    null_to_zero,
    tariff_band,
    total,
)
from wattloom.operators.snapshots import hour_snapshots, reading_struct
from wattloom.schemas import BUCKET_KEY, DEVICE_TYPES
from wattloom.settings import DEFAULTS, FIVE_MINUTES, HOUR, Settings


def _gauge_aggregates() -> list[Column]:
    return [
        count("*").cast("int").alias("sample_count"),
        *(avg(gauge).alias(f"{gauge}_avg") for gauge in schemas.GAUGES),
        F.max("pt").alias("pt_max"),
        F.max("active_power_demand").alias("active_power_demand_max"),
    ]


def _with_energy(buckets: DataFrame, settings: Settings) -> DataFrame:
    opening = col("opening")
    closing = col("closing")
    return buckets.withColumns(
        {
            "tariff_band": tariff_band("bucket_start", settings),
            **{
                f"{counter}_delta": counter_delta(opening, closing, counter)
                for counter in schemas.COUNTERS
            },
            "counter_reset": counter_reset(opening, closing),
        }
    )


def five_minute_rollup(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per meter and five-minute bucket with a reading. ``readings`` may be a watermarked stream."""
    # Streaming needs a time window to finalise buckets; in batch mode, a plain timestamp is a cheaper grouping key.
    bucket = (
        window("time", "5 minutes")
        if readings.isStreaming
        else periods.bucket_5min("time").alias("start")
    )
    buckets = readings.groupBy(bucket, "meter_id").agg(
        F.max("device_type").alias("device_type"),
        *_gauge_aggregates(),
        F.min(reading_struct()).alias("opening"),
        F.max(reading_struct()).alias("closing"),
    )
    buckets = buckets.withColumn(
        "bucket_start", col("window.start" if readings.isStreaming else "start")
    )
    return _with_energy(buckets, settings).select(*schemas.BUCKETS.names)


def _highest_five_minute_mean(gauge: str) -> Column:
    """Return an hour's highest five-minute mean, avoiding a separate aggregation with twelve times as many groups."""
    slot = floor(
        pmod(unix_micros("time"), periods.micros(HOUR)) / periods.micros(FIVE_MINUTES)
    )
    return greatest(
        *(avg(when(slot == index, col(gauge))) for index in range(HOUR // FIVE_MINUTES))
    )


def _aggregate_hourly(readings: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate readings into hourly rows with an additional ``ia_max`` column.

    Spark falls back to sort-based aggregation when the buffer holds strings or structs, so the pass over all readings
    uses only numeric and boolean aggregates. The few snapshot candidates and readings with an unknown device type are
    aggregated separately.
    """
    group_keys = (
        periods.bucket_hour("time", settings.zone).alias("bucket_start"),
        "meter_id",
    )
    device_type = col("device_type")
    known_type = greatest(
        *(when(bool_or(device_type == name), name) for name in DEVICE_TYPES)
    )
    gauges = readings.groupBy(*group_keys).agg(
        known_type.alias("usual_type"),
        *_gauge_aggregates(),
        _highest_five_minute_mean("ia").alias("ia_max"),
    )
    unknown_types = (
        readings.filter(~device_type.isin(*DEVICE_TYPES))
        .groupBy(*group_keys)
        .agg(F.max(device_type).alias("unusual_type"))
    )
    hours = (
        gauges.join(hour_snapshots(readings, settings), list(BUCKET_KEY), "left")
        .join(unknown_types, list(BUCKET_KEY), "left")
        .withColumn(
            "device_type",
            coalesce(greatest("usual_type", "unusual_type"), lit(schemas.MACHINE)),
        )
    )
    return _with_energy(hours, settings)


def hourly_rollup(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per meter and local hour with a reading. Energy is null if a boundary snapshot is missing."""
    return _aggregate_hourly(readings, settings).select(*schemas.BUCKETS.names)


def _weighted_mean(name: str) -> Column:
    """Average the bucket means, weighted by sample count.

    A null mean is treated as 0 but keeps its weight. Estimated rows have zero weight.
    """
    return try_divide(
        F.sum(null_to_zero(name) * col("sample_count")), F.sum("sample_count")
    ).alias(name)


def _period_aggregates(peak_time_column: str, peak_band_column: str) -> list[Column]:
    """Return the aggregates shared by the daily and monthly rollups.

    The peak is the row with the highest ``pt_max`` (nulls last), with ties broken by the earliest bucket.
    """
    tie_breaker = -unix_micros("bucket_start")
    peak = F.max(
        struct(
            "pt_max",
            tie_breaker,
            col(peak_time_column).alias("at"),
            col(peak_band_column).alias("band"),
        )
    )
    return [
        F.max("device_type").alias("device_type"),
        F.sum("sample_count").cast("int").alias("sample_count"),
        *(_weighted_mean(name) for name in ("pt_avg", "pft_avg", "frequency_avg")),
        *(F.max(name).alias(name) for name in schemas.MAX_COLUMNS),
        peak["at"].alias("pt_max_at"),
        peak["band"].alias("pt_max_tariff_band"),
    ]


def _aggregate_daily(hours: DataFrame, settings: Settings) -> DataFrame:
    band = col("tariff_band")
    band_filters = {
        "wbp": band == schemas.PEAK,
        "lwbp": band == schemas.OFF_PEAK,
        "total": None,
    }
    reactive_totals = {
        counter: total(f"{counter}_delta") for counter in schemas.REACTIVE_COUNTERS
    }
    has_data = col("impep_delta").isNotNull() | (col("sample_count") > 0)
    days = hours.groupBy(
        periods.bucket_day("bucket_start", settings.zone).alias("bucket_start"),
        "meter_id",
    ).agg(
        *_period_aggregates("bucket_start", "tariff_band"),
        *(
            total(f"{counter}_delta", in_band).alias(f"{counter}_{name}_kwh")
            for counter in schemas.ACTIVE_COUNTERS
            for name, in_band in band_filters.items()
        ),
        *(
            energy.alias(f"{counter}_total")
            for counter, energy in reactive_totals.items()
        ),
        sum(reactive_totals.values()).alias("kvarh_total"),
        F.min("pft_avg").alias("pft_min"),
        _weighted_mean("uab_avg"),
        _weighted_mean("ia_avg"),
        F.max("ia_max").alias("ia_max"),
        count_if(has_data).cast("int").alias("hours_complete"),
        count_if("counter_reset").cast("int").alias("counter_reset_count"),
    )
    return days.select(*schemas.DAYS.names)


def daily_rollup(
    hourly: DataFrame,
    five_minute: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate hourly rows per meter and local day, including incomplete days. Null energy is treated as 0.

    ``ia_max`` is the day's highest five-minute mean current, or null for days without five-minute rows.
    """
    days = _aggregate_daily(
        hourly.withColumn("ia_max", lit(None).cast("double")), settings
    )
    if five_minute is None:
        return days
    day = periods.bucket_day("bucket_start", settings.zone).alias("bucket_start")
    max_currents = five_minute.groupBy(day, "meter_id").agg(
        F.max("ia_avg").alias("ia_max")
    )
    return (
        days.drop("ia_max")
        .join(max_currents, list(BUCKET_KEY), "left")
        .select(*schemas.DAYS.names)
    )


def daily_from_readings(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the output of :func:`daily_rollup` directly from readings, without an intermediate five-minute rollup."""
    return _aggregate_daily(_aggregate_hourly(readings, settings), settings)


def monthly_rollup(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate daily rows per meter and local calendar month, including incomplete months."""
    months = daily.groupBy(
        periods.bucket_month("bucket_start", settings.zone).alias("bucket_start"),
        "meter_id",
    ).agg(
        *_period_aggregates("pt_max_at", "pt_max_tariff_band"),
        *(total(name).alias(name) for name in schemas.ENERGY_TOTALS),
        F.min("pft_min").alias("pft_min"),
        count_if(col("hours_complete") > 0).cast("int").alias("days_complete"),
        total("counter_reset_count").cast("int").alias("counter_reset_count"),
    )
    return months.select(*schemas.MONTHS.names)
