"""Models fitted to each meter's history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from wattloom.functions import periods
from wattloom.models import (
    anomalies,
    baselines,
    device_types,
    forecast,
    operating_states,
    shapes,
    thresholds,
)
from wattloom.queries import sql
from wattloom.queries.machines import ENERGY_AND_RUNTIME_SQL
from wattloom.session import new_scratch_path
from wattloom.settings import DAY, DEFAULTS
from wattloom.sources.datasets import read_table

# Models are trained on the days before this date and evaluated on the week starting on it.
HOLDOUT_START = date(2023, 10, 22)

# Days of each month that are masked to evaluate the gap imputation model.
MASKED_DAYS_OF_MONTH = (5, 10, 15, 20, 25, 30)


def tune_on_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the power-on threshold for each meter."""
    return thresholds.tune_thresholds(read_table(spark, data_dir, "meter_readings"))


def machine_operating_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's off, idle and working states, with the time and energy lost to idling."""
    return operating_states.operating_states(
        read_table(spark, data_dir, "meter_readings")
    )


def clipped_hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's baseline energy by hour of day, excluding outliers."""
    return baselines.compute_clipped_baseline(
        read_table(spark, data_dir, "hourly_history")
    )


def energy_runtime_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's fixed daily consumption and its consumption per running hour."""
    hourly = read_table(spark, data_dir, "hourly_history")
    sessions = read_table(spark, data_dir, "runtime_history")
    return baselines.fit_runtime_regression(hourly, sessions)


def consumption_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the day of each meter's most significant shift in consumption level."""
    return baselines.detect_level_shifts(read_table(spark, data_dir, "hourly_history"))


def forecast_hourly_energy(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START
) -> DataFrame:
    """Return one week of hourly forecasts per meter, alongside the actual values."""
    return forecast.forecast_hours(
        read_table(spark, data_dir, "hourly_history"), first_day
    )


def learned_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing hours and masked days, including the actual values for the masked days."""
    is_masked = dayofmonth(periods.local_date("bucket_start", DEFAULTS.zone)).isin(
        *MASKED_DAYS_OF_MONTH
    )
    return forecast.estimate_gaps(
        read_table(spark, data_dir, "hourly_history"), is_masked
    )


def similar_load_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three other meters with a similar load shape for each meter."""
    return shapes.find_similar_meters(read_table(spark, data_dir, "hourly_history"))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each meter-day to a load shape cluster and write the shape library to Parquet."""
    clusters = shapes.cluster_days(read_table(spark, data_dir, "hourly_history"))
    clusters.library.write.parquet(new_scratch_path(spark, "shape-library"))
    return clusters.days


def classify_device_type(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START
) -> DataFrame:
    """Predict the device type for one week of meter-days from their behaviour."""
    return device_types.classify_days(
        read_table(spark, data_dir, "hourly_history"), first_day, first_day + 6 * DAY
    )


def unusual_meter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank meter-days by their deviation from the meter's baseline."""
    hourly = read_table(spark, data_dir, "hourly_history")
    sessions = read_table(spark, data_dir, "runtime_history")
    return anomalies.score_daily_anomalies(hourly, sessions)


TUNED_THRESHOLDS_SQL = """
    WITH RECURSIVE powers AS (SELECT meter_id, pt, ln(1 + greatest(pt, 0)) AS x
        FROM meter_readings WHERE pt IS NOT NULL),
    steps(meter_id, step, cut, on_count, off_count, next_cut, moved) AS (
        SELECT meter_id, 0, CAST(NULL AS DOUBLE), count(*) FILTER (pt > 5), count(*) FILTER (pt <= 5),
            (avg(x) FILTER (pt > 5) + avg(x) FILTER (pt <= 5)) / 2, true
        FROM powers GROUP BY 1
        UNION ALL
        SELECT meter_id, step + 1, next_cut, count(*) FILTER (x > next_cut), count(*) FILTER (x <= next_cut),
            (avg(x) FILTER (x > next_cut) + avg(x) FILTER (x <= next_cut)) / 2,
            count(*) FILTER (x > next_cut) <> on_count
        FROM steps JOIN powers USING (meter_id) WHERE moved AND next_cut IS NOT NULL
        GROUP BY meter_id, step, next_cut, on_count)
    SELECT meter_id, coalesce(exp(cut) - 1, 5) AS threshold_watts, on_count, off_count
    FROM steps QUALIFY step = max(step) OVER (PARTITION BY meter_id)"""

CLIPPED_BASELINE_SQL = f"""
    WITH RECURSIVE kept(meter_id, local_hour, pass, kwh) AS (
        SELECT meter_id, {sql.hour_of("bucket_start")}, 0, impep_delta FROM hourly_history WHERE {sql.IS_MEASURED}
        UNION ALL
        SELECT meter_id, local_hour, pass + 1, kwh FROM (
            SELECT *, abs(kwh - avg(kwh) OVER one_hour) > 3 * stddev_pop(kwh) OVER one_hour + 0.000001 AS is_outlier
            FROM kept WINDOW one_hour AS (PARTITION BY meter_id, local_hour))
        QUALIFY NOT is_outlier AND bool_or(is_outlier) OVER (PARTITION BY meter_id, local_hour))
    SELECT meter_id, local_hour, CAST(count(*) AS INTEGER) AS kept_count,
        CAST(max(count(*)) OVER one_hour - count(*) AS INTEGER) AS dropped_count, pass AS rounds, avg(kwh) AS kwh_mean,
        CASE WHEN stddev_pop(kwh) < 0.000001 THEN 0 ELSE stddev_pop(kwh) END AS kwh_stddev
    FROM kept GROUP BY meter_id, local_hour, pass
    WINDOW one_hour AS (PARTITION BY meter_id, local_hour) QUALIFY pass = max(pass) OVER one_hour"""

_REGRESSION_COLUMNS = ("kwh_per_running_hour", "base_kwh", "rmse_kwh")
RUNTIME_REGRESSION_SQL = f"""
    WITH points AS (
        SELECT meter_id, running_hours AS x, kwh AS y, avg(x) OVER meter AS mean_x, avg(y) OVER meter AS mean_y
        FROM ({ENERGY_AND_RUNTIME_SQL}) WHERE session_count > 0 AND kwh IS NOT NULL
        WINDOW meter AS (PARTITION BY meter_id)),
    slopes AS (
        SELECT meter_id, sum((x - mean_x) * (y - mean_y)) / sum((x - mean_x) ** 2) AS slope
        FROM points GROUP BY 1 HAVING count(*) >= 3 AND max(x) - min(x) >= 0.01)
    SELECT meter_id, day_count, {sql.format_each("CASE WHEN abs({0}) < 0.000001 THEN 0 ELSE {0} END AS {0}", _REGRESSION_COLUMNS)} FROM (
        SELECT meter_id, CAST(count(*) AS INTEGER) AS day_count, slope AS kwh_per_running_hour,
            avg(y - slope * x) AS base_kwh, sqrt(avg((y - mean_y - slope * (x - mean_x)) ** 2)) AS rmse_kwh
        FROM points LEFT JOIN slopes USING (meter_id) GROUP BY meter_id, slope)"""

LEVEL_SHIFTS_SQL = f"""
    WITH days AS (
        SELECT meter_id, {sql.date_of("bucket_start")} AS day, avg(impep_delta) AS level
        FROM hourly_history WHERE {sql.IS_MEASURED} GROUP BY 1, 2),
    sides AS (
        SELECT meter_id, s.day AS shift_day, d.day >= s.day AS is_later, count(*) AS days, avg(d.level) AS level,
            var_pop(d.level) * count(*) AS error
        FROM days s JOIN days d USING (meter_id) GROUP BY 1, 2, 3),
    splits AS (
        SELECT meter_id, CAST(sum(days) AS INTEGER) AS day_count, shift_day,
            max(level) FILTER (NOT is_later) AS level_before,
            max(level) FILTER (is_later) AS level_after
        FROM sides GROUP BY meter_id, shift_day HAVING count(*) = 2 AND min(days) >= 5
        QUALIFY sum(error) <= min(sum(error)) OVER (PARTITION BY meter_id) + 0.000001)
    SELECT * FROM splits QUALIFY shift_day = min(shift_day) OVER (PARTITION BY meter_id)"""
