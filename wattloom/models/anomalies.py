"""Detect meter-days that are anomalous relative to the meter's own history and rank them for inspection.

Each day is described by seven signals. Each signal is compared with the meter's other days using a robust z-score,
based on the median and the median absolute deviation (MAD) so that outliers do not skew the baseline. Energy and load
shape are compared with typical values for the measured hours only, so missing hours alone do not make a day anomalous.
Implausible power factors and frequencies are excluded as failed reads, which the data-quality scorecard counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    median,
    row_number,
    struct,
    try_divide,
    when,
)

from wattloom.analytics.quality import phase_unbalance
from wattloom.functions import clock, periods
from wattloom.functions.arrays import array_mean
from wattloom.functions.energy import (
    finite_or_null,
    is_measured_hour,
    is_on,
    null_to_zero,
    is_plausible_frequency,
    is_plausible_power_factor,
)
from wattloom.models.forecast import with_typical_kwh
from wattloom.schemas import BUCKET_KEY, PHASE_VOLTAGES, avg_column_names
from wattloom.settings import DEFAULTS, Settings

# Minimum spread per signal, so that a meter with very low variance is not flagged for negligible deviations.
MIN_SPREADS = {
    "energy": 0.1,
    "load_shape": 0.05,
    "running_hours": 1.0,
    "power_factor": 0.02,
    "voltage": 2.0,
    "voltage_unbalance": 0.01,
    "frequency": 0.05,
}

# These signals measure distance from the ideal, so lower-than-usual values are not anomalies.
ONE_SIDED_SIGNALS = ("load_shape", "voltage_unbalance")

# Scale factor from median absolute deviation to standard deviation for normally distributed data.
MAD_TO_STDDEV = 1.4826


def _compute_daily_signals(
    hourly_df: DataFrame, sessions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the anomaly signals for each meter-day with at least one measured hour.

    ``energy`` is the log ratio of actual to typical energy. ``load_shape`` is the fraction of the day's energy that
    would have to move to other hours to match the typical shape. Both are smoothed by adding one average hour of energy
    to stabilize near-idle days. A day without sessions has 0 ``running_hours`` if it falls between the meter's first
    session and the end of the session table.
    """
    day = periods.bucket_day("bucket_start", settings.zone).alias("bucket_start")
    voltage_cols = avg_column_names(PHASE_VOLTAGES)
    measured_df = hourly_df.filter(is_measured_hour()).select(
        *BUCKET_KEY,
        finite_or_null("impep_delta").alias("kwh"),
        *(finite_or_null(name).alias(name) for name in voltage_cols),
        "pt_avg",
        "pft_avg",
        "frequency_avg",
    )
    day_window = Window.partitionBy("meter_id", "bucket_start")
    kwh = col("kwh")
    typical_kwh = col("typical_kwh")
    power_factor = col("pft_avg")
    frequency = col("frequency_avg")
    scaled_typical_kwh = try_divide(
        typical_kwh * F.sum(kwh).over(day_window), F.sum(typical_kwh).over(day_window)
    )
    smoothing_kwh = F.max("average_hour")
    under_load = is_on("pt_avg", settings.on_threshold) & is_plausible_power_factor(
        power_factor
    )
    daily_df = (
        with_typical_kwh(measured_df.filter(kwh >= 0), settings)
        .withColumn("bucket_start", day)
        .withColumn("average_hour", avg(kwh).over(Window.partitionBy("meter_id")))
        .withColumn("misplaced", F.abs(kwh - scaled_typical_kwh) / 2)
        .groupBy(*BUCKET_KEY)
        .agg(
            F.sum(kwh).alias("kwh"),
            F.sum(typical_kwh).alias("typical_kwh"),
            log(
                try_divide(
                    F.sum(kwh) + smoothing_kwh, F.sum(typical_kwh) + smoothing_kwh
                )
            ).alias("energy"),
            try_divide(F.sum("misplaced"), F.sum(kwh) + smoothing_kwh).alias(
                "load_shape"
            ),
            avg(when(under_load, power_factor)).alias("power_factor"),
            avg(array_mean(array_compact(array(*voltage_cols)))).alias("voltage"),
            avg(phase_unbalance(voltage_cols)).alias("voltage_unbalance"),
            avg(when(is_plausible_frequency(frequency), frequency)).alias("frequency"),
        )
    )
    runtime_df = sessions_df.groupBy(day, "meter_id").agg(
        (F.sum(finite_or_null("running_seconds")) / 3600).alias("running_hours")
    )
    first_run_df = runtime_df.groupBy("meter_id").agg(
        F.min("bucket_start").alias("first_run")
    )
    last_day = (
        clock.collect_timestamp(sessions_df, F.max("bucket_start")) or clock.EPOCH
    )
    default_running_hours = when(
        col("bucket_start").between(col("first_run"), periods.instant(last_day)), 0.0
    )
    return (
        daily_df.join(runtime_df, list(BUCKET_KEY), "left")
        .join(first_run_df, "meter_id", "left")
        .withColumn("running_hours", coalesce("running_hours", default_running_hours))
    )


def score_daily_anomalies(
    hourly_df: DataFrame,
    sessions_df: DataFrame,
    min_score: float = 3.5,
    min_days: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every meter-day with at least one measured hour, sorted by descending anomaly score.

    ``score`` is the day's largest absolute robust z-score, ``signal`` the signal that produced it and ``direction``
    whether it was high or low. ``meter_rank`` ranks the days within each meter, and ``unusual`` flags scores of at
    least ``min_score``. Meters with fewer than ``min_days`` days are still scored, but their ``status`` is
    ``short_history`` instead of ``ok``.
    """
    meter_window = Window.partitionBy("meter_id")

    def compute_z_score(signal: str) -> Column:
        spread = greatest(
            MAD_TO_STDDEV * median(F.abs(signal)).over(meter_window),
            lit(MIN_SPREADS[signal]),
        )
        z = col(signal) / spread
        return when(z < 0, 0.0).otherwise(z) if signal in ONE_SIDED_SIGNALS else z

    def build_score_struct(signal: str) -> Column:
        z = col(f"{signal}_z")
        direction = when(z < 0, "low").otherwise("high")
        return struct(
            F.abs(z).alias("score"),
            lit(signal).alias("signal"),
            direction.alias("direction"),
        )

    scored_df = (
        _compute_daily_signals(hourly_df, sessions_df, settings)
        .withColumn("history_days", count("*").over(meter_window))
        .withColumns(
            {
                signal: col(signal) - median(signal).over(meter_window)
                for signal in MIN_SPREADS
            }
        )
        .withColumns({f"{signal}_z": compute_z_score(signal) for signal in MIN_SPREADS})
        .withColumn(
            "worst", greatest(*(build_score_struct(signal) for signal in MIN_SPREADS))
        )
        .withColumn("worst", when(col("worst.score") > 0, col("worst")))
    )
    return scored_df.select(
        *BUCKET_KEY,
        row_number()
        .over(meter_window.orderBy(desc("worst.score"), "bucket_start"))
        .alias("meter_rank"),
        when(col("history_days") < min_days, "short_history")
        .otherwise("ok")
        .alias("status"),
        (null_to_zero("worst.score") >= min_score).alias("unusual"),
        null_to_zero("worst.score").alias("score"),
        "worst.signal",
        "worst.direction",
        "kwh",
        "typical_kwh",
        *(f"{signal}_z" for signal in MIN_SPREADS),
    ).orderBy(desc("score"), *BUCKET_KEY)
