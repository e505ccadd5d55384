"""Queries for machine sessions, utility on-time and the job that maintains the session table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import runtime
from wattloom.plans.runtime import rebuild_sessions, recompute_day, refresh_sessions
from wattloom.queries import sql
from wattloom.queries.trial import reading_source, create_trial_mart
from wattloom.settings import Settings
from wattloom.sources.datasets import read_table
from wattloom.sources.mart import SESSIONS


def runtime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all machine runtime sessions, split at local day boundaries."""
    return runtime.machine_sessions(read_table(spark, data_dir, "meter_readings"))


def runtime_utils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily on-time of each utility device."""
    return runtime.utility_days(read_table(spark, data_dir, "meter_readings"))


def runtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine machine sessions and daily utility on-time into one report, ordered by day, meter and session."""
    return runtime.runtime_rows(read_table(spark, data_dir, "meter_readings")).orderBy(
        *SESSIONS.key
    )


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's on/off transitions across days, with the duration of each new state."""
    return runtime.switch_log(read_table(spark, data_dir, "meter_readings"))


def refresh_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job to overwrite the days closed since its watermark, and return the session table."""
    source = reading_source(spark, data_dir)
    mart = create_trial_mart(spark, data_dir, "runtime_history", "etl_state")
    refresh_sessions(source, mart, source.latest())
    return mart.read(SESSIONS)


def redo_runtime_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2023, 10, 30),
    threshold: float = 50.0,
) -> DataFrame:
    """Recompute one day with a different threshold and return the session table."""
    mart = create_trial_mart(spark, data_dir, "runtime_history")
    recompute_day(
        reading_source(spark, data_dir), mart, day, Settings(on_threshold=threshold)
    )
    return mart.read(SESSIONS)


def rebuild_runtime(
    spark: SparkSession, data_dir: str, threshold: float = 20.0
) -> DataFrame:
    """Drop all session history, recompute it with a new threshold and return the session table."""
    source = reading_source(spark, data_dir)
    mart = create_trial_mart(spark, data_dir, "runtime_history", "etl_state")
    rebuild_sessions(source, mart, source.latest(), Settings(on_threshold=threshold))
    return mart.read(SESSIONS)


def states_sql(threshold: int) -> str:
    """Build SQL that adds state, end time and a running daily start count to readings of known device types."""
    return f"""(
        SELECT *, coalesce(next_time, bucket_start + INTERVAL 24 HOUR) AS end_time,
            count_if(is_start) OVER (PARTITION BY meter_id, device_type, bucket_start ORDER BY nth) AS starts
        FROM (
            SELECT *, is_on AND NOT lag(is_on, 1, false) OVER day AS is_start, lead(time) OVER day AS next_time,
                row_number() OVER day AS nth
            FROM (
                SELECT {sql.start_of("day", "time")} AS bucket_start, meter_id, device_type, time, pt,
                    coalesce(pt > {threshold}, false) AS is_on
                FROM meter_readings WHERE device_type IN ('energy', 'utils'))
            WINDOW day AS (PARTITION BY meter_id, device_type, bucket_start ORDER BY time, pt NULLS FIRST)))"""


def sessions_sql(threshold: int) -> str:
    """Build SQL that computes the session table rows for all days."""
    return f"""
        SELECT bucket_start, meter_id, device_type,
            CAST(CASE device_type WHEN 'energy' THEN starts ELSE 1 END AS INTEGER) AS session_no,
            min(time) AS start_time, max(end_time) AS stop_time,
            sum({sql.seconds_between("time", "end_time")}) AS running_seconds,
            bool_or(next_time IS NULL) AS still_running, CAST(count(*) AS INTEGER) AS sample_count, max(pt) AS pt_max
        FROM {states_sql(threshold)} WHERE is_on GROUP BY 1, 2, 3, 4"""


_IS_CLOSED = f"bucket_start + INTERVAL 24 HOUR <= {sql.cutoff()}"
_IS_PENDING = f"bucket_start >= {sql.start_of('day', sql.watermark('meter_runtime_daily'))} AND {_IS_CLOSED}"
_IS_RECOMPUTED = "bucket_start = TIMESTAMPTZ '2023-10-30 00:00:00+07'"

ALL_SESSIONS_SQL = sessions_sql(5)
MACHINE_SESSIONS_SQL = (
    f"SELECT * FROM ({ALL_SESSIONS_SQL}) WHERE device_type = 'energy'"
)
UTILITY_DAYS_SQL = f"SELECT * FROM ({ALL_SESSIONS_SQL}) WHERE device_type = 'utils'"
CLOSED_SESSIONS_SQL = f"SELECT * FROM ({ALL_SESSIONS_SQL}) WHERE {_IS_CLOSED}"
REBUILT_SESSIONS_SQL = f"SELECT * FROM ({sessions_sql(20)}) WHERE {_IS_CLOSED}"
REFRESHED_SESSIONS_SQL = f"""
    SELECT * FROM ({ALL_SESSIONS_SQL}) WHERE {_IS_PENDING}
    UNION ALL BY NAME SELECT * FROM runtime_history WHERE ({_IS_PENDING}) IS NOT TRUE"""
RECOMPUTED_SESSIONS_SQL = f"""
    SELECT * FROM ({sessions_sql(50)}) WHERE {_IS_RECOMPUTED}
    UNION ALL BY NAME SELECT * FROM runtime_history WHERE NOT {_IS_RECOMPUTED}"""

SWITCH_LOG_SQL = f"""
    WITH switches AS (
        SELECT meter_id, device_type, time, coalesce(pt > 5, false) AS is_on
        FROM meter_readings WHERE device_type IN ('energy', 'utils')
        QUALIFY is_on IS DISTINCT FROM lag(is_on) OVER (
            PARTITION BY meter_id, device_type ORDER BY time, pt NULLS FIRST))
    SELECT meter_id, device_type, row_number() OVER device AS switch_no, time, is_on,
        {sql.seconds_between("time", "lead(time) OVER device")} AS held_seconds
    FROM switches WINDOW device AS (PARTITION BY meter_id, device_type ORDER BY time, is_on)"""
