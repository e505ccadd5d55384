"""Monthly bills, consumption trends and peak-band cost drivers, computed from the hourly table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    hypot,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from wattloom.functions import periods
from wattloom.functions.arrays import array_sum
from wattloom.functions.energy import is_measured_hour, null_to_zero, total
from wattloom.operators.ordered import cumulative_window
from wattloom.schemas import BUCKET_KEY, OFF_PEAK, PEAK
from wattloom.settings import DEFAULTS, Settings


def _month_bucket(settings: Settings) -> Column:
    return periods.bucket_month("bucket_start", settings.zone).alias("bucket_start")


def monthly_bill(
    hourly: DataFrame,
    peak_rate: float,
    off_peak_rate: float,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each meter's monthly bill by tariff band, with estimated energy and counts of unknown and reset hours.

    Rates are per kWh. Estimates are billed like measured energy, and exported energy is not credited.
    """
    band = col("tariff_band")
    monthly = hourly.groupBy(_month_bucket(settings), "meter_id").agg(
        total("impep_delta", band == PEAK).alias("wbp_kwh"),
        total("impep_delta", band == OFF_PEAK).alias("lwbp_kwh"),
        total("expep_delta").alias("export_kwh"),
        total("impep_delta", col("sample_count") == 0).alias("estimated_kwh"),
        count_if(col("impep_delta").isNull()).cast("int").alias("unknown_hours"),
        count_if("counter_reset").cast("int").alias("reset_hours"),
    )
    return monthly.withColumn(
        "amount", col("wbp_kwh") * peak_rate + col("lwbp_kwh") * off_peak_rate
    )


def reactive_charge(
    hourly: DataFrame,
    kvarh_rate: float,
    min_power_factor: float = 0.85,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the charge per meter-month for inductive reactive energy above the ``min_power_factor`` allowance.

    Only measured hours with both active and reactive energy are included, so estimates do not raise the allowance.
    """
    monthly = (
        hourly.filter(is_measured_hour() & isnotnull("q1eq_delta"))
        .groupBy(_month_bucket(settings), "meter_id")
        .agg(F.sum("impep_delta").alias("kwh"), F.sum("q1eq_delta").alias("kvarh"))
    )
    allowance = col("kwh") * math.tan(math.acos(min_power_factor))
    excess = greatest(col("kvarh") - allowance, lit(0))
    power_factor = try_divide("kwh", hypot("kwh", "kvarh"))
    return monthly.withColumns(
        {
            "power_factor": power_factor,
            "excess_kvarh": excess,
            "amount": excess * kvarh_rate,
        }
    )


def monthly_trend(
    hourly: DataFrame, legacy_daily: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each meter's average daily energy per month with that of the previous calendar month.

    ``legacy_daily`` extends the history. The hourly table takes precedence for days present in both.
    """
    day = periods.local_date("bucket_start", settings.zone).alias("day")
    current = hourly.select(
        day, "meter_id", null_to_zero("impep_delta").alias("current_kwh")
    )
    legacy = legacy_daily.select(
        day, "meter_id", col("impep_total_kwh").alias("older_kwh")
    )
    monthly = (
        current.unionByName(legacy, allowMissingColumns=True)
        .groupBy("day", "meter_id")
        .agg(coalesce(F.sum("current_kwh"), F.sum("older_kwh")).alias("kwh"))
        .groupBy(trunc("day", "month").alias("month"), "meter_id")
        .agg(count("*").cast("int").alias("day_count"), total("kwh").alias("total_kwh"))
        .withColumn("kwh_per_day", col("total_kwh") / col("day_count"))
    )
    meter_window = Window.partitionBy("meter_id").orderBy("month")
    is_consecutive_month = lag("month").over(meter_window) == add_months("month", -1)
    previous_kwh_per_day = when(
        is_consecutive_month, lag("kwh_per_day").over(meter_window)
    )
    return monthly.select(
        periods.midnight("month", settings.zone).alias("bucket_start"),
        "meter_id",
        "day_count",
        "total_kwh",
        "kwh_per_day",
        previous_kwh_per_day.alias("previous_kwh_per_day"),
        try_divide("kwh_per_day", previous_kwh_per_day).alias("change_ratio"),
    )


def peak_window_what_if(
    hourly: DataFrame, band_hours: int = 4, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute peak and off-peak energy per meter-month for every possible start of a ``band_hours``-hour peak band."""
    monthly = (
        hourly.withColumn("hour", periods.local_hour("bucket_start", settings.zone))
        .groupBy(_month_bucket(settings), "meter_id")
        .agg(
            array(
                *(total("impep_delta", col("hour") == hour) for hour in range(24))
            ).alias("by_hour")
        )
    )
    start_hour = col("start_hour")

    def sum_energy(first_hour: Column, num_hours: Column) -> Column:
        return array_sum(F.slice("by_hour", first_hour + 1, num_hours))

    return monthly.withColumn(
        "start_hour", explode(sequence(lit(0), lit(24 - band_hours)))
    ).select(
        *BUCKET_KEY,
        "start_hour",
        sum_energy(start_hour, lit(band_hours)).alias("wbp_kwh"),
        (
            sum_energy(lit(0), start_hour)
            + sum_energy(start_hour + band_hours, lit(24))
        ).alias("lwbp_kwh"),
    )


def top_peak_consumers(
    hourly: DataFrame, top_n: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's ``top_n`` meters by peak-band energy, with their share of the fleet's peak-band total."""
    meter_totals = (
        hourly.filter(col("tariff_band") == PEAK)
        .groupBy(_month_bucket(settings), "meter_id")
        .agg(F.round(F.sum("impep_delta"), 4).alias("wbp_kwh"))
        .filter(col("wbp_kwh") > 0)
    )
    fleet_totals = meter_totals.groupBy("bucket_start").agg(
        F.sum("wbp_kwh").alias("fleet_kwh")
    )

    # Computing only the rank in this window lets Spark apply the top-N limit per task before shuffling by month.
    rank_window = Window.partitionBy("bucket_start").orderBy(
        desc("wbp_kwh"), "meter_id"
    )
    top_meters = meter_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    share = col("wbp_kwh") / col("fleet_kwh")
    return top_meters.join(fleet_totals, "bucket_start").select(
        "bucket_start",
        "place",
        "meter_id",
        "wbp_kwh",
        share.alias("peak_share"),
        F.sum(share).over(cumulative_window(rank_window)).alias("running_share"),
    )


def coincident_peak_shares(
    hourly: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each meter's share of the fleet's monthly peak hour, for allocating a demand charge."""
    meter_hours = hourly.filter(col("impep_delta").isNotNull()).select(
        _month_bucket(settings),
        "meter_id",
        col("bucket_start").alias("hour"),
        col("impep_delta").alias("kwh"),
    )
    monthly_peaks = (
        meter_hours.groupBy("bucket_start", col("hour").alias("peak_hour"))
        .agg(F.round(F.sum("kwh"), 4).alias("fleet_kwh"))
        .groupBy("bucket_start")
        .agg(
            F.max(struct("fleet_kwh", -unix_micros("peak_hour"), "peak_hour")).alias(
                "peak"
            )
        )
        .select("bucket_start", "peak.peak_hour", "peak.fleet_kwh")
    )
    meter_kwh = total("kwh", col("hour") == col("peak_hour"))
    # The peaks are safe to broadcast: one row per calendar month, regardless of the number of meters.
    return (
        meter_hours.join(broadcast(monthly_peaks), "bucket_start")
        .groupBy(*BUCKET_KEY, "peak_hour", "fleet_kwh")
        .agg(
            meter_kwh.alias("meter_kwh"),
            try_divide(meter_kwh, "fleet_kwh").alias("peak_share"),
            F.max("kwh").alias("own_peak_kwh"),
        )
    )
