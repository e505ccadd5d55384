"""Queries that analyze counter deltas between consecutive readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import counters
from wattloom.queries import sql
from wattloom.schemas import COUNTERS
from wattloom.sources.datasets import read_table


def gap_energy_from_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy consumed during each gap in a meter's readings."""
    return counters.gap_energy(read_table(spark, data_dir, "meter_readings"))


def interpolated_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly energy by linearly interpolating each counter increase over its interval."""
    return counters.interpolate_hours(read_table(spark, data_dir, "meter_readings"))


def counter_reset_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every counter decrease and flag those caused by a transient bad reading."""
    return counters.counter_falls(read_table(spark, data_dir, "meter_readings"))


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the import counter stayed constant under load."""
    return counters.stuck_stretches(read_table(spark, data_dir, "meter_readings"))


def _counter_intervals_sql(condition: str) -> str:
    return f"""(
        SELECT meter_id, lag(time) OVER meter AS since, time AS until, lag(impep) OVER meter AS was, impep AS now
        FROM (SELECT meter_id, time, max(impep) AS impep FROM meter_readings WHERE {condition} GROUP BY 1, 2)
        WINDOW meter AS (PARTITION BY meter_id ORDER BY time))"""


def _split_by_hour_sql(intervals_sql: str) -> str:
    return f"""(
        SELECT *, {sql.seconds_between("greatest(since, hour)", "least(until, hour + INTERVAL 1 HOUR)")} AS overlap
        FROM (SELECT *, unnest(range({sql.floor_minutes(60, "since")}, until, INTERVAL 1 HOUR)) AS hour
            FROM {intervals_sql}))"""


GAP_ENERGY_SQL = f"""
    SELECT meter_id, since AS gap_start, until AS gap_end, CASE WHEN now >= was THEN (now - was) * 0.1 END AS gap_kwh,
        coalesce(sum(overlap) FILTER ({sql.band("hour")} = 'WBP'), 0) AS peak_seconds,
        coalesce(sum(overlap) FILTER ({sql.band("hour")} = 'LWBP'), 0) AS offpeak_seconds
    FROM {_split_by_hour_sql(_counter_intervals_sql("impep IS NOT NULL"))}
    WHERE until > since + INTERVAL 15 MINUTE GROUP BY 1, 2, 3, 4"""

INTERPOLATED_HOURS_SQL = f"""
    SELECT hour AS bucket_start, meter_id, {sql.band("hour")} AS tariff_band,
        sum(greatest(now - was, 0) * 0.1 * overlap / {sql.seconds_between("since", "until")}) AS kwh,
        sum(overlap) AS covered_seconds
    FROM {_split_by_hour_sql(_counter_intervals_sql("impep > 0"))} GROUP BY 1, 2, 3"""

_COUNTER_VALUES = " UNION ALL ".join(
    f"""SELECT meter_id, '{counter}' AS counter_name, time, max({counter}) AS value
    FROM meter_readings WHERE {counter} IS NOT NULL GROUP BY 1, 2, 3"""
    for counter in COUNTERS
)

COUNTER_DECREASES_SQL = f"""
    SELECT meter_id, counter_name, time, lag(time) OVER series AS previous_time,
        lag(value) OVER series AS previous_value,
        value AS new_value, coalesce(lead(value) OVER series >= previous_value, false) AS recovered
    FROM ({_COUNTER_VALUES})
    WINDOW series AS (PARTITION BY meter_id, counter_name ORDER BY time) QUALIFY new_value < previous_value"""

STUCK_COUNTER_PERIODS_SQL = """
    WITH ordered AS (
        SELECT meter_id, time, impep, pt, row_number() OVER (PARTITION BY meter_id ORDER BY time, impep, pt) AS nth
        FROM meter_readings WHERE pt IS NOT NULL AND impep IS NOT NULL),
    loaded AS (
        SELECT *, nth - row_number() OVER (PARTITION BY meter_id, impep ORDER BY nth) AS stretch
        FROM ordered WHERE pt > 1000)
    SELECT meter_id, min(time) AS start_time, max(time) AS end_time, impep, count(*) AS reading_count, avg(pt) AS pt_avg
    FROM loaded GROUP BY meter_id, impep, stretch HAVING max(time) >= min(time) + INTERVAL 30 MINUTE"""
