"""Diagnostic queries for incoming readings, data freshness and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import collectors, inspection
from wattloom.functions.energy import tariff_band
from wattloom.queries import sql
from wattloom.settings import DEFAULTS
from wattloom.sources.datasets import read_table


def bucket_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every reading with its wall-clock times, time buckets and tariff band."""
    return inspection.label_buckets(read_table(spark, data_dir, "meter_readings"))


def newest_bucket_preview(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the bucket preview for the latest readings across all meters, to compare with the current time."""
    return inspection.label_buckets(
        inspection.get_latest_readings(
            read_table(spark, data_dir, "meter_readings"), count
        )
    )


def latest_readings(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest readings for each meter, to check that it is reporting and its clock is correct."""
    latest = inspection.get_latest_per_meter(
        read_table(spark, data_dir, "meter_readings"), count
    )
    band = tariff_band("time", DEFAULTS).alias("tariff_band")
    return latest.select("meter_id", "recency", "time", "pt", "impep", band)


def table_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and time range of the readings and stored tables, to show how far the mart lags."""
    table_names = ("meter_readings", "hourly_history", "runtime_history")
    return inspection.summarise_tables(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late readings that each candidate lookback window would miss, per day."""
    return inspection.lookback_coverage(read_table(spark, data_dir, "late_readings"))


def meter_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that are likely misspellings of another meter's ID, with the reading count for each."""
    return inspection.find_meter_id_aliases(
        read_table(spark, data_dir, "meter_readings")
    )


def meter_groups_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into connected components by shared logging sessions, which indicate shared collectors."""
    return collectors.find_connected_meters(
        read_table(spark, data_dir, "meter_readings")
    )


BUCKET_LABELS_SQL = f"""
    SELECT meter_id, device_type, time AS raw_timestamptz,
        timezone('UTC', time) AS raw_wall_utc, {sql.to_local_time("time")} AS raw_wall_wib,
        {sql.floor_minutes(5, "time")} AS would_save_5min, {sql.to_local_time("would_save_5min")} AS would_save_5min_wib,
        {sql.floor_minutes(60, "time")} AS would_save_1h, {sql.to_local_time("would_save_1h")} AS would_save_1h_wib,
        {sql.start_of("day", "time")} AS would_save_daily, {sql.to_local_time("would_save_daily")} AS would_save_daily_wib,
        {sql.band("time")} AS tariff_band
    FROM meter_readings"""

LATEST_BUCKET_LABELS_SQL = f"""{BUCKET_LABELS_SQL}
    ORDER BY time DESC, pt DESC NULLS LAST, impep DESC NULLS LAST, meter_id, device_type LIMIT 10"""

ID_ALIASES_SQL = """
    SELECT meter_id,
        first(meter_id) OVER (
            PARTITION BY translate(trim(meter_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            ORDER BY count(*) DESC, meter_id) AS main_id,
        count(*) AS reading_count, min(time) AS first_time, max(time) AS last_time
    FROM meter_readings GROUP BY meter_id QUALIFY main_id <> meter_id"""

LATEST_READINGS_SQL = f"""
    SELECT meter_id, CAST(row_number() OVER (
            PARTITION BY meter_id ORDER BY time DESC, pt DESC NULLS LAST, impep DESC NULLS LAST) AS INTEGER) AS recency,
        time, pt, impep, {sql.band("time")} AS tariff_band
    FROM meter_readings QUALIFY recency <= 10"""

_TIME_COLUMNS = {
    "meter_readings": "time",
    "hourly_history": "bucket_start",
    "runtime_history": "bucket_start",
}
TABLE_EXTENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT meter_id) AS meter_count,
        min({time_column}) AS earliest, max({time_column}) AS latest FROM {table}"""
    for table, time_column in _TIME_COLUMNS.items()
)

LOOKBACK_COVERAGE_SQL = f"""
    SELECT {sql.start_of("day", "time")} AS bucket_start, lookback_hours,
        count(*) FILTER (time >= redone_from) AS absorbed, count(*) FILTER (time < redone_from) AS missed,
        count(*) FILTER (arrived_at IS NULL) AS unknown_arrival,
        count(DISTINCT meter_id) FILTER (time < redone_from) AS meters_missed
    FROM (
        SELECT *, {sql.floor_minutes(60, "watermark")} - to_hours(lookback_hours) AS redone_from FROM (
            SELECT *, {sql.floor_minutes(15, "arrived_at")} - INTERVAL 15 MINUTE AS watermark,
                unnest([1, 2, 6, 24, 72]) AS lookback_hours
            FROM late_readings))
    GROUP BY 1, 2"""

METER_GROUPS_SQL = """
    WITH RECURSIVE seats AS (SELECT DISTINCT meter_id, session_id FROM meter_readings),
    reached(meter_id, other) AS (
        SELECT meter_id, meter_id FROM seats
        UNION
        SELECT r.meter_id, b.meter_id
        FROM reached r JOIN seats a ON a.meter_id = r.other JOIN seats b ON b.session_id = a.session_id)
    SELECT r.meter_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
        count(DISTINCT session_id) AS group_sessions
    FROM reached r JOIN seats s ON s.meter_id = r.other GROUP BY 1"""
