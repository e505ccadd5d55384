"""Machine utilisation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import machines
from wattloom.queries import sql
from wattloom.queries.runtime import MACHINE_SESSIONS_SQL, states_sql
from wattloom.sources.datasets import read_table


def runtime_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's start count and running time at five power-on thresholds."""
    return machines.threshold_sweep(read_table(spark, data_dir, "meter_readings"))


def session_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy used by each machine session."""
    return machines.session_energy(read_table(spark, data_dir, "meter_readings"))


def machine_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy, running time and energy per running hour for each meter and day."""
    hourly = read_table(spark, data_dir, "hourly_history")
    sessions = read_table(spark, data_dir, "runtime_history")
    return machines.energy_and_runtime(hourly, sessions)


def runs_across_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sessions split at midnight into continuous machine runs, which may span any number of days."""
    return machines.merge_sessions_across_midnight(
        read_table(spark, data_dir, "runtime_history")
    )


def hourly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running time and start count per machine and hour."""
    return machines.hourly_utilisation(read_table(spark, data_dir, "runtime_history"))


def machines_running_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrently running machines and when it was first reached."""
    return machines.daily_peak_concurrency(
        read_table(spark, data_dir, "runtime_history")
    )


THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT meter_id, device_type, {watts} AS threshold_watts, count(*) FILTER (is_start) AS starts,
        count(*) FILTER (is_on) AS on_readings,
        coalesce(sum({sql.seconds_between("time", "end_time")}) FILTER (is_on), 0) AS running_seconds
    FROM {states_sql(watts)} GROUP BY 1, 2"""
    for watts in (0, 5, 20, 50, 1000)
)

SESSION_ENERGY_SQL = f"""
    WITH counters AS (
        SELECT meter_id, time, max(impep) AS impep
        FROM meter_readings WHERE device_type = 'energy' AND impep IS NOT NULL GROUP BY 1, 2)
    SELECT bucket_start, s.meter_id, session_no, start_time, stop_time,
        CASE WHEN o.time >= start_time - INTERVAL 15 MINUTE AND c.time >= stop_time - INTERVAL 15 MINUTE
            THEN {sql.counter_delta("impep")} END AS kwh
    FROM ({MACHINE_SESSIONS_SQL}) s
    ASOF LEFT JOIN counters o ON o.meter_id = s.meter_id AND o.time <= start_time
    ASOF LEFT JOIN counters c ON c.meter_id = s.meter_id AND c.time <= stop_time"""

ENERGY_AND_RUNTIME_SQL = f"""
    SELECT bucket_start, meter_id, kwh, CAST(coalesce(sessions, 0) AS INTEGER) AS session_count,
        coalesce(seconds, 0) / 3600 AS running_hours, kwh / nullif(running_hours, 0) AS kwh_per_running_hour,
        CASE WHEN e.meter_id IS NULL THEN 'runtime_only' WHEN r.meter_id IS NULL THEN 'energy_only'
            ELSE 'both' END AS found_in
    FROM (
        SELECT {sql.start_of("day", "bucket_start")} AS bucket_start, meter_id, sum(impep_delta) AS kwh
        FROM hourly_history GROUP BY 1, 2) e
    FULL JOIN (
        SELECT bucket_start, meter_id, count(*) AS sessions, sum(running_seconds) AS seconds
        FROM runtime_history GROUP BY 1, 2) r USING (bucket_start, meter_id)"""

MERGED_RUNS_SQL = """
    WITH RECURSIVE sessions AS (
        SELECT *, row_number() OVER (ORDER BY meter_id, bucket_start, session_no) AS id,
            session_no = max(session_no) OVER (PARTITION BY meter_id, bucket_start) AS is_last
        FROM runtime_history WHERE device_type = 'energy'),
    links AS (
        SELECT a.id AS earlier, b.id AS later
        FROM sessions a JOIN sessions b ON b.meter_id = a.meter_id
            AND b.bucket_start = a.bucket_start + INTERVAL 24 HOUR
        WHERE a.is_last AND a.still_running AND b.session_no = 1
            AND b.start_time <= b.bucket_start + INTERVAL 15 MINUTE),
    chains(head, id) AS (
        SELECT id, id FROM sessions WHERE id NOT IN (SELECT later FROM links)
        UNION ALL SELECT head, later FROM chains JOIN links ON earlier = id)
    SELECT min(bucket_start) AS bucket_start, meter_id, first(session_no ORDER BY id) AS session_no,
        first(start_time ORDER BY id) AS start_time, last(stop_time ORDER BY id) AS stop_time,
        last(still_running ORDER BY id) AS still_running, CAST(count(*) AS INTEGER) AS piece_count,
        sum(running_seconds) AS running_seconds, max(pt_max) AS pt_max
    FROM chains JOIN sessions USING (id) GROUP BY head, meter_id"""

_TIMED_SESSIONS = (
    "(FROM runtime_history WHERE device_type = 'energy' AND stop_time > start_time)"
)

HOURLY_UTILISATION_SQL = f"""
    SELECT hour_start, meter_id, {sql.band("hour_start")} AS tariff_band,
        sum({sql.seconds_between("greatest(start_time, hour_start)", "least(stop_time, hour_end)")}) AS running_seconds,
        CAST(count_if(start_time >= hour_start) AS INTEGER) AS starts
    FROM (
        SELECT *, hour_start + INTERVAL 1 HOUR AS hour_end FROM (
            SELECT *, unnest(range({sql.floor_minutes(60, "start_time")}, stop_time, INTERVAL 1 HOUR)) AS hour_start
            FROM {_TIMED_SESSIONS}))
    GROUP BY 1, 2, 3"""

CONCURRENT_MACHINES_SQL = f"""
    WITH levels AS (
        SELECT bucket_start, time, count(*) FILTER (step = 1) AS starts, sum(sum(step)) OVER day AS running,
            lead(time) OVER day AS next_time
        FROM (SELECT bucket_start, unnest([start_time, stop_time]) AS time, unnest([1, -1]) AS step
            FROM {_TIMED_SESSIONS})
        GROUP BY 1, 2 WINDOW day AS (PARTITION BY bucket_start ORDER BY time))
    SELECT bucket_start, CAST(sum(starts) AS BIGINT) AS session_count, CAST(most AS BIGINT) AS max_running,
        min(time) FILTER (running = most) AS first_at,
        sum({sql.seconds_between("time", "next_time")}) FILTER (running = most) AS seconds_at_max
    FROM (SELECT *, max(running) OVER (PARTITION BY bucket_start) AS most FROM levels) GROUP BY bucket_start, most"""
