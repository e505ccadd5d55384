"""A per-meter model of hourly energy, for forecasting the coming week and for imputing missing hours.

The baseline is the median by hour of day, adjusted towards the median for the day type (weekday, Saturday, Sunday)
with a weight that grows with the sample size. Medians minimise absolute error, the metric used here, and are robust to
meter spikes. The baseline is then scaled by the meter's consumption in the surrounding days, to track level shifts.

All steps are window functions within one meter's hours, so fitting and predicting share a single shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    rint,
    try_divide,
    unix_date,
    when,
)

from wattloom.functions import clock, periods
from wattloom.functions.energy import finite_or_null, is_measured_hour, null_to_zero
from wattloom.schemas import BUCKET_KEY
from wattloom.settings import DEFAULTS, HOUR, Settings

# Number of observations of an hour at which the day-type median has the same weight as the median over all days.
DAY_KIND_PRIOR = 3.0

# The level is estimated from this many days on either side, and smoothed with a prior of this many average hours.
LEVEL_DAYS = 7
LEVEL_PRIOR_HOURS = 12

# Each hour's contribution to the level is capped at this multiple of its typical energy.
LEVEL_CAP = 3.0


def with_typical_kwh(hours: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``typical_kwh`` to rows of ``meter_id``, ``bucket_start`` and ``kwh``. The fit ignores null energy."""
    day_type = greatest(
        periods.iso_weekday(periods.local_date("bucket_start", settings.zone)), lit(5)
    )
    by_meter = Window.partitionBy("meter_id")
    by_hour = Window.partitionBy("meter_id", "hour")
    by_day_type = Window.partitionBy("meter_id", "hour", "day_kind")
    sample_size = count("kwh").over(by_day_type)
    correction = (
        (median("kwh").over(by_day_type) - col("hour_median"))
        * sample_size
        / (sample_size + DAY_KIND_PRIOR)
    )
    return (
        hours.withColumns(
            {
                "hour": periods.local_hour("bucket_start", settings.zone),
                "day_kind": day_type,
            }
        )
        .withColumn("meter_median", median("kwh").over(by_meter))
        .withColumn(
            "hour_median",
            coalesce(median("kwh").over(by_hour), "meter_median", lit(0.0)),
        )
        .select(
            *hours.columns,
            (col("hour_median") + null_to_zero(correction)).alias("typical_kwh"),
        )
    )


def predict_hours(
    history: DataFrame, targets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit on ``history`` and return a finite, non-negative ``predicted_kwh`` for each meter-hour in ``targets``."""
    known = history.select(
        *BUCKET_KEY, finite_or_null("impep_delta").alias("kwh")
    ).filter(isnotnull("kwh"))
    hours = with_typical_kwh(
        known.unionByName(targets.select(*BUCKET_KEY), allowMissingColumns=True),
        settings,
    )

    # Hours after the history use its last day's level. Rounding to milliwatt-hours makes the sums order-independent.
    by_meter = Window.partitionBy("meter_id")
    is_known = isnotnull("kwh")
    typical = col("typical_kwh")
    day = unix_date(periods.local_date("bucket_start", settings.zone))
    hours = hours.withColumns(
        {
            "day": least(day, F.max(when(is_known, day)).over(by_meter)),
            "used": when(is_known, rint(least("kwh", LEVEL_CAP * typical) * 1e6)),
            "usual": when(is_known, rint(typical * 1e6)),
        }
    )

    def rolling_share(name: str) -> Column:
        """Return the smoothed share of a meter's total within ``LEVEL_DAYS`` of the row, using two running sums."""
        through_last = by_meter.orderBy("day").rangeBetween(
            Window.unboundedPreceding, LEVEL_DAYS
        )
        before_first = by_meter.orderBy("day").rangeBetween(
            Window.unboundedPreceding, -LEVEL_DAYS - 1
        )
        rolling_sum = null_to_zero(F.sum(name).over(through_last)) - null_to_zero(
            F.sum(name).over(before_first)
        )
        return try_divide(
            rolling_sum + LEVEL_PRIOR_HOURS * avg(name).over(by_meter),
            F.sum(name).over(by_meter),
        )

    level = coalesce(
        try_divide(rolling_share("used"), rolling_share("usual")), lit(1.0)
    )
    return (
        hours.withColumn("scaled", typical * level)
        .filter(~is_known)
        .select(
            *BUCKET_KEY,
            greatest(finite_or_null("scaled"), lit(0.0)).alias("predicted_kwh"),
        )
    )


def _join_actuals(
    predictions: DataFrame, measured: DataFrame, output_col: str
) -> DataFrame:
    actuals = measured.select(*BUCKET_KEY, col("impep_delta").alias("actual_kwh"))
    return predictions.withColumnRenamed("predicted_kwh", output_col).join(
        actuals, list(BUCKET_KEY), "left"
    )


def forecast_hours(
    hourly: DataFrame, first_day: date, hours: int = 168, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each meter's hourly ``forecast_kwh`` from ``first_day`` on, fitted on its measured hours before that day.

    ``actual_kwh`` is filled in where the hour has since been measured, so a past ``first_day`` gives a backtest.
    """
    origin = periods.instant(clock.midnight(first_day, settings.zone))
    measured = hourly.filter(is_measured_hour())
    is_past = col("bucket_start") < origin
    meters = measured.filter(is_past).select("meter_id").distinct()
    targets = periods.explode_time_steps(
        meters, "bucket_start", origin, periods.shift(origin, (hours - 1) * HOUR), HOUR
    )
    predictions = predict_hours(measured.filter(is_past), targets, settings)
    return _join_actuals(predictions, measured.filter(~is_past), "forecast_kwh")


def estimate_gaps(
    hourly: DataFrame, holdout: Column | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an ``estimate_kwh`` for every unmeasured hour, from each meter's first stored hour to its last.

    Rows that match ``holdout`` are treated as missing, and their energy is returned as ``actual_kwh`` for evaluation.
    """
    holdout = lit(False) if holdout is None else holdout
    is_training = is_measured_hour() & ~holdout
    meters = hourly.groupBy("meter_id").agg(
        F.min("bucket_start").alias("first"),
        F.max("bucket_start").alias("last"),
        bool_or(is_training).alias("known"),
    )
    all_hours = periods.explode_time_steps(
        meters.filter("known"), "bucket_start", "first", "last", HOUR
    )
    training = hourly.filter(is_training)
    predictions = predict_hours(
        training, all_hours.join(training, list(BUCKET_KEY), "left_anti"), settings
    )
    return _join_actuals(
        predictions, hourly.filter(is_measured_hour() & holdout), "estimate_kwh"
    )
