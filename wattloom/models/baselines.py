"""Per-meter baselines: sigma-clipped hourly energy, energy-on-runtime regression and level shift detection.

Each model works on one meter's hourly or daily rows, so group size depends only on the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    lead,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from wattloom.analytics.machines import energy_and_runtime
from wattloom.functions import periods
from wattloom.functions.arrays import array_mean, let
from wattloom.functions.energy import is_measured_hour
from wattloom.operators.ordered import cumulative_window
from wattloom.settings import DEFAULTS, Settings

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-6


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def _with_moments(values: Column) -> Column:
    """Return a struct of the array (``values``), its ``mean`` and its population ``stddev``."""

    def build_stats(mean: Column) -> Column:
        variance = array_mean(
            transform(values, lambda value: (value - mean) * (value - mean))
        )
        return struct(
            values.alias("values"), mean.alias("mean"), sqrt(variance).alias("stddev")
        )

    return let(array_mean(values), build_stats)


def compute_clipped_baseline(
    hourly_df: DataFrame, num_stddevs: float = 3.0, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of measured energy per meter and hour of day.

    Clipping repeats until no outliers remain. Each group holds one value per day of history, so all iterations run
    within one row and need only a single shuffle. ``rounds`` counts the iterations that dropped at least one value.
    """

    def clip_outliers(state: Column, _: Column) -> Column:
        stats = state["kept"]
        threshold = num_stddevs * stats["stddev"] + EPSILON
        inliers = F.filter(
            stats["values"], lambda value: ~(F.abs(value - stats["mean"]) > threshold)
        )
        return (
            when(state["done"], state)
            .when(
                size(inliers).isin(size(stats["values"]), 0),
                state.withField("done", lit(True)),
            )
            .otherwise(
                state.withField("kept", let(inliers, _with_moments)).withField(
                    "passes", state["passes"] + 1
                )
            )
        )

    initial_state = struct(
        _with_moments(col("values")).alias("kept"),
        lit(0).alias("passes"),
        lit(False).alias("done"),
    )
    inlier_count = size("clipped.kept.values")
    return (
        hourly_df.filter(is_measured_hour())
        .groupBy(
            "meter_id",
            periods.local_hour("bucket_start", settings.zone).alias("local_hour"),
        )
        .agg(sort_array(collect_list("impep_delta")).alias("values"))
        # Every iteration but the last drops a value, so one iteration per value guarantees convergence.
        .withColumn("clipped", aggregate("values", initial_state, clip_outliers))
        .select(
            "meter_id",
            "local_hour",
            inlier_count.alias("kept_count"),
            (size("values") - inlier_count).alias("dropped_count"),
            col("clipped.passes").alias("rounds"),
            col("clipped.kept.mean").alias("kwh_mean"),
            _snap_to_zero(col("clipped.kept.stddev")).alias("kwh_stddev"),
        )
    )


def fit_runtime_regression(
    hourly_df: DataFrame,
    sessions_df: DataFrame,
    min_days: int = 3,
    min_spread: float = 0.01,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a least-squares regression of daily energy on running hours for each meter.

    The intercept is the base consumption and the slope is the energy per running hour. The coefficients and RMSE are
    null if a meter has fewer than ``min_days`` days or its running hours span less than ``min_spread``.
    """
    daily_df = energy_and_runtime(hourly_df, sessions_df, settings).filter(
        (col("session_count") > 0) & isnotnull("kwh")
    )
    meter_window = Window.partitionBy("meter_id")
    hours, kwh = col("running_hours"), col("kwh")
    # Compute residuals from the fitted line: the variance-based shortcut loses all precision on a good fit.
    fitted_df = daily_df.withColumns(
        {
            "slope": regr_slope(kwh, hours).over(meter_window),
            "intercept": regr_intercept(kwh, hours).over(meter_window),
        }
    )
    residual = kwh - col("intercept") - col("slope") * hours
    is_valid_fit = (count("*") >= min_days) & (
        F.max(hours) - F.min(hours) >= min_spread
    )
    fit_aggs = {
        "kwh_per_running_hour": F.max("slope"),
        "base_kwh": F.max("intercept"),
        "rmse_kwh": sqrt(avg(residual * residual)),
    }
    return fitted_df.groupBy("meter_id").agg(
        count("*").cast("int").alias("day_count"),
        *(
            when(is_valid_fit, _snap_to_zero(value)).alias(name)
            for name, value in fit_aggs.items()
        ),
    )


def detect_level_shifts(
    hourly_df: DataFrame, min_segment_days: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the change point that best splits each meter's history into two consumption levels.

    A day's level is its mean energy per measured hour. The best split minimizes the squared error, which maximizes the
    explained sum of squares; cumulative sums evaluate all splits in one pass. A NaN level makes all splits tie, so the
    earliest is chosen.
    """
    daily_df = (
        hourly_df.filter(is_measured_hour())
        .groupBy(
            "meter_id", periods.local_date("bucket_start", settings.zone).alias("day")
        )
        .agg(avg("impep_delta").alias("level"))
    )
    meter_window = Window.partitionBy("meter_id")
    ordered_window = meter_window.orderBy("day")
    later_days_window = meter_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_before = col("days_before")
    days_after = col("day_count") - col("days_before")
    level_shift = col("level_after") - col("level_before")
    splits_df = (
        daily_df.withColumns(
            {
                "day_count": count("*").over(meter_window).cast("int"),
                "sum_after": F.sum("level").over(later_days_window),
                "days_before": row_number().over(ordered_window),
                "sum_before": F.sum("level").over(cumulative_window(ordered_window)),
                "shift_day": lead("day").over(ordered_window),
            }
        )
        .filter((days_before >= min_segment_days) & (days_after >= min_segment_days))
        .withColumn("level_before", col("sum_before") / days_before)
        .withColumn("level_after", col("sum_after") / days_after)
        .withColumn(
            "explained",
            level_shift * level_shift * days_before * days_after / col("day_count"),
        )
    )
    return (
        splits_df.withColumn("best", F.max("explained").over(meter_window))
        .filter(col("explained") >= col("best") - EPSILON)
        .groupBy("meter_id", "day_count")
        .agg(
            *(
                min_by(name, "shift_day").alias(name)
                for name in ("shift_day", "level_before", "level_after")
            )
        )
    )
