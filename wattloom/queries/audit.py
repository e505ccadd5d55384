"""Audit queries for tracing and reconciling billed energy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import audit
from wattloom.functions import clock
from wattloom.operators import snapshots
from wattloom.queries import sql
from wattloom.queries.rollups import DAY_COUNTERS_SQL
from wattloom.schemas import ACTIVE_COUNTERS
from wattloom.settings import DEFAULTS
from wattloom.sources.datasets import read_table
from wattloom.sources.mart import get_job_watermark


def counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each meter-day's summed hourly energy against its midnight-to-midnight counter deltas."""
    return audit.reconcile_counters(read_table(spark, data_dir, "meter_readings"))


def stale_stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours before the rollup job's watermark where the hourly table does not match the readings."""
    watermark = (
        get_job_watermark(read_table(spark, data_dir, "etl_state"), DEFAULTS.rollup_job)
        or clock.EPOCH
    )
    readings = read_table(spark, data_dir, "meter_readings")
    hourly = read_table(spark, data_dir, "hourly_history")
    return audit.find_stale_hours(readings, hourly, watermark)


def boundary_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading used as the snapshot for each meter and hour boundary."""
    return snapshots.trace_boundary_snapshots(
        read_table(spark, data_dir, "meter_readings")
    )


def snapshot_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's total energy across a range of snapshot tolerances."""
    return audit.tolerance_sweep(read_table(spark, data_dir, "meter_readings"))


def daily_energy_other_zones(
    spark: SparkSession,
    data_dir: str,
    zones: Sequence[str] = ("Europe/Berlin", "Asia/Kolkata"),
) -> DataFrame:
    """Compute daily energy by tariff band in other time zones. The defaults cover DST and a half-hour offset."""
    return audit.daily_energy_by_zone(
        read_table(spark, data_dir, "meter_readings"), zones
    )


def energy_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter-day's energy as computed from hourly snapshots, five-minute deltas and integrated power."""
    return audit.compare_energy_methods(read_table(spark, data_dir, "meter_readings"))


_AUDIT_COLUMNS_TEMPLATE = """{0}_end - {0}_start AS {0}_counter_kwh, {0}_total_kwh,
    round({0}_counter_kwh - {0}_total_kwh, 4) AS {0}_diff_kwh"""

COUNTER_AUDIT_SQL = f"""
    SELECT bucket_start, meter_id, {sql.format_each(_AUDIT_COLUMNS_TEMPLATE, ACTIVE_COUNTERS)},
        CASE WHEN abs(impep_diff_kwh) > 0.01 OR abs(expep_diff_kwh) > 0.01 THEN 'mismatch'
            WHEN impep_diff_kwh IS NULL OR expep_diff_kwh IS NULL THEN 'unknown' ELSE 'ok' END AS status
    FROM ({DAY_COUNTERS_SQL}) JOIN (
        SELECT {sql.start_of("day", "bucket_start")} AS bucket_start, meter_id,
            {sql.format_each("coalesce(sum({0}_delta), 0) AS {0}_total_kwh", ACTIVE_COUNTERS)}
        FROM {sql.hour_energy("meter_readings")} GROUP BY 1, 2
    ) USING (bucket_start, meter_id)"""

STALE_HOURS_SQL = f"""
    SELECT bucket_start, meter_id, r.sample_count AS raw_samples, round(r.impep_delta, 4) AS raw_kwh,
        s.sample_count AS stored_samples, round(s.impep_delta, 4) AS stored_kwh,
        CASE WHEN stored_samples IS NULL THEN 'missing' ELSE 'stale' END AS status
    FROM {sql.hour_energy("meter_readings")} r LEFT JOIN hourly_history s USING (bucket_start, meter_id)
    WHERE bucket_start + INTERVAL 1 HOUR <= {sql.watermark("meter_readings_wbp")} AND CASE
        WHEN stored_samples = 0 THEN raw_kwh IS NOT NULL
        ELSE stored_samples IS DISTINCT FROM raw_samples OR stored_kwh IS DISTINCT FROM raw_kwh END"""

BOUNDARY_TRACE_SQL = f"""
    WITH boundaries AS (
        SELECT DISTINCT meter_id, unnest([hour, hour + INTERVAL 1 HOUR]) AS boundary
        FROM (SELECT meter_id, {sql.floor_minutes(60, "time")} AS hour FROM meter_readings))
    SELECT meter_id, boundary, coalesce(candidate_count, 0) AS candidate_count, time AS snapshot_time,
        {sql.seconds_between("boundary", "time")} AS offset_seconds, impep * 0.1 AS impep_kwh, expep * 0.1 AS expep_kwh
    FROM boundaries LEFT JOIN {sql.snapshots("meter_readings", "boundaries")} USING (meter_id, boundary)"""

TOLERANCE_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT meter_id, {minutes} AS tolerance_minutes, count(*) AS hour_count,
        count(impep_delta) AS hours_with_energy,
        coalesce(sum(impep_delta), 0) AS total_kwh
    FROM {sql.hour_energy("meter_readings", tolerance=minutes)} GROUP BY 1"""
    for minutes in (2, 5, 15, 45, 90)
)


def _zone_days_sql(zone: str) -> str:
    local_hour_start = f"(time - to_microseconds(epoch_us({sql.to_local_time('time', zone)}) % 3600000000))"
    in_peak = f"hour({sql.to_local_time('h.bucket_start', zone)}) BETWEEN 18 AND 21"
    return f"""
        SELECT {zone} AS zone_name, {sql.start_of("day", "h.bucket_start", zone)} AS bucket_start, meter_id,
            CAST(count(*) AS INTEGER) AS hour_count, CAST(sum(sample_count) AS BIGINT) AS sample_count,
            coalesce(sum(impep_delta) FILTER ({in_peak}), 0) AS impep_wbp_kwh,
            coalesce(sum(impep_delta) FILTER (NOT {in_peak}), 0) AS impep_lwbp_kwh
        FROM {sql.hour_energy("meter_readings", local_hour_start)} h GROUP BY 1, 2, 3"""


ZONE_DAYS_SQL = " UNION ALL ".join(
    _zone_days_sql(zone) for zone in ("'Europe/Berlin'", "'Asia/Kolkata'")
)

ENERGY_METHODS_SQL = f"""
    WITH ordered AS (
        SELECT meter_id, time, pt, impep, row_number() OVER meter AS nth, lead(time, 1, time) OVER meter AS next_time
        FROM meter_readings WINDOW meter AS (PARTITION BY meter_id ORDER BY time, impep NULLS FIRST, pt NULLS FIRST)),
    terms(method, meter_id, time, kwh) AS (
        SELECT 'hourly', meter_id, bucket_start, impep_delta FROM {sql.hour_energy("meter_readings")}
        UNION ALL
        SELECT 'five_minute', meter_id, {sql.floor_minutes(5, "time")},
            (last(impep ORDER BY nth) - first(impep ORDER BY nth)) * 0.1
        FROM ordered GROUP BY 2, 3
        UNION ALL
        SELECT 'power', meter_id, time, pt * least({sql.seconds_between("time", "next_time")}, 900) / 3600000 FROM ordered)
    SELECT {sql.start_of("day", "time")} AS bucket_start, meter_id, {sql.format_each(
        "coalesce(sum(kwh) FILTER (method = '{0}' AND kwh > 0), 0) AS {0}_kwh", ("hourly", "five_minute", "power"))}
    FROM terms GROUP BY 1, 2"""
