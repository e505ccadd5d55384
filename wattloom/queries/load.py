"""Queries for load curves, demand peaks and power percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import load, sketches
from wattloom.queries import sql
from wattloom.sources.datasets import read_table


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total power across all meters at five-minute intervals."""
    return load.fleet_load_curve(read_table(spark, data_dir, "meter_readings"))


def rolling_demand_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak trailing 15-minute mean power per meter and day."""
    return load.rolling_demand_peaks(read_table(spark, data_dir, "meter_readings"))


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's typical load by weekday and hour."""
    return load.weekly_profile(read_table(spark, data_dir, "hourly_history"))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base, median and peak load and the load factor per meter and month."""
    return load.load_duration(read_table(spark, data_dir, "hourly_history"))


def approx_power_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of raw power per meter and tariff band."""
    return sketches.power_percentiles(read_table(spark, data_dir, "meter_readings"))


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active meters and work cycles per hour, day and month."""
    return sketches.active_meters(read_table(spark, data_dir, "meter_readings"))


FLEET_LOAD_SQL = f"""
    WITH powers AS (SELECT meter_id, time, pt FROM meter_readings WHERE pt IS NOT NULL),
    marks AS (
        SELECT unnest(generate_series({sql.floor_minutes(5, "min(time)")}, max(time), INTERVAL 5 MINUTE)) AS mark_time,
            min(time) AS earliest
        FROM powers),
    latest AS (
        SELECT mark_time, first(pt ORDER BY time DESC, pt DESC) AS pt
        FROM marks LEFT JOIN powers ON time <= mark_time AND time > mark_time - INTERVAL 15 MINUTE
        WHERE mark_time >= earliest GROUP BY mark_time, meter_id)
    SELECT mark_time, count(pt) AS meters_reporting, count(*) FILTER (pt > 5) AS meters_on,
        coalesce(sum(pt), 0) AS total_pt
    FROM latest GROUP BY 1"""

DEMAND_PEAKS_SQL = f"""
    WITH demands AS (
        SELECT {sql.start_of("day", "time")} AS bucket_start, meter_id, time, active_power_demand, avg(pt) OVER (
            PARTITION BY meter_id ORDER BY epoch_us(time) RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW) AS demand
        FROM meter_readings WHERE pt IS NOT NULL)
    SELECT bucket_start, meter_id, demand_max, min(time) FILTER (demand >= demand_max - 0.000001) AS demand_max_at,
        {sql.band("demand_max_at")} AS tariff_band, max(active_power_demand) AS reported_max
    FROM (SELECT *, max(demand) OVER (PARTITION BY bucket_start, meter_id) AS demand_max FROM demands)
    GROUP BY 1, 2, 3"""

WEEKLY_PROFILE_SQL = f"""
    SELECT meter_id, CAST(isodow({sql.date_of("bucket_start")}) AS INTEGER) AS weekday,
        {sql.hour_of("bucket_start")} AS local_hour, CAST(count(*) AS INTEGER) AS day_count,
        {sql.format_each("{0}(impep_delta) AS kwh_{0}", ("mean", "median", "min", "max"))}
    FROM hourly_history WHERE {sql.IS_MEASURED} GROUP BY 1, 2, 3"""

LOAD_DURATION_SQL = f"""
    SELECT month AS bucket_start, meter_id, CAST(count(*) AS INTEGER) AS hour_count,
        {sql.format_each("min(kwh) FILTER (place * 100 >= {0} * hours) AS kwh_p{0}", (10, 50, 90))},
        max(kwh) AS kwh_max, CASE WHEN kwh_max > 0 THEN avg(kwh) / kwh_max END AS load_factor
    FROM (
        SELECT {sql.start_of("month", "bucket_start")} AS month, meter_id, impep_delta AS kwh,
            row_number() OVER (PARTITION BY month, meter_id ORDER BY kwh) AS place,
            count(*) OVER (PARTITION BY month, meter_id) AS hours
        FROM hourly_history WHERE {sql.IS_MEASURED})
    GROUP BY 1, 2"""
