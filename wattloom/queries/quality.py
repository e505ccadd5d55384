"""Data quality and power quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import quality, sketches
from wattloom.queries import sql
from wattloom.schemas import CURRENTS, PHASE_VOLTAGES
from wattloom.session import new_scratch_path
from wattloom.sources.datasets import read_table


def reading_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data quality scorecard per meter-day."""
    return quality.reading_scorecard(read_table(spark, data_dir, "meter_readings"))


def power_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phase unbalance and low power factor under load, per meter-day."""
    return quality.power_quality(read_table(spark, data_dir, "meter_readings"))


def voltage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sags and swells of more than 10 percent from 220 V, per meter and phase."""
    return quality.voltage_events(read_table(spark, data_dir, "meter_readings"))


def approx_monthly_voltage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a voltage summary per meter-day, and derive monthly percentiles from the stored summaries."""
    summaries = sketches.daily_voltage_summaries(
        read_table(spark, data_dir, "meter_readings")
    )
    stored_summaries = sketches.store_daily_summaries(
        summaries, new_scratch_path(spark, "voltage-summaries")
    )
    return sketches.monthly_voltage_percentiles(stored_summaries)


SCORECARD_SQL = f"""
    WITH instants AS (SELECT meter_id, time, count(*) AS versions
        FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY 1, 2),
    days AS (
        SELECT {sql.start_of("day", "time")} AS bucket_start, meter_id, CAST(sum(versions) AS BIGINT) AS distinct_rows,
            count(*) FILTER (versions > 1) AS conflicting_times
        FROM instants GROUP BY 1, 2)
    SELECT bucket_start, meter_id, count(*) AS reading_count, count(*) - distinct_rows AS repeated_rows,
        conflicting_times,
        count(DISTINCT {sql.floor_minutes(5, "time")}) AS buckets_covered,
        count(*) - count(pt) AS null_pt, count(*) - count(impep) AS null_impep,
        count(*) FILTER (pft <= 0 OR pft > 1) AS bad_pft,
        count(*) FILTER (frequency < 49 OR frequency > 51) AS bad_frequency,
        count(*) FILTER (device_type NOT IN ('energy', 'utils')) AS other_type
    FROM (SELECT *, {sql.start_of("day", "time")} AS bucket_start FROM meter_readings)
    JOIN days USING (bucket_start, meter_id)
    GROUP BY bucket_start, meter_id, distinct_rows, conflicting_times"""


def _unbalance_sql(a: str, b: str, c: str) -> str:
    mean = f"(({a} + {b} + {c}) / 3)"
    max_deviation = f"greatest(abs({a} - {mean}), abs({b} - {mean}), abs({c} - {mean}))"
    return f"CASE WHEN {mean} > 0 THEN CASE WHEN {a} = {b} AND {b} = {c} THEN 0 ELSE {max_deviation} / {mean} END END"


POWER_QUALITY_SQL = f"""
    SELECT {sql.start_of("day", "time")} AS bucket_start, meter_id, count(*) AS on_readings,
        {sql.format_each("avg({0}) AS {0}_unbalance_avg, max({0}) AS {0}_unbalance_max", ("voltage", "current"))},
        count(*) FILTER (pft > 0 AND pft < 0.85) AS low_pf_readings
    FROM (SELECT *, {_unbalance_sql(*PHASE_VOLTAGES)} AS voltage, {_unbalance_sql(*CURRENTS)} AS current
        FROM meter_readings)
    WHERE pt > 5 GROUP BY 1, 2"""

VOLTAGE_EVENTS_SQL = """
    WITH phases AS (
        SELECT *, CASE WHEN volts < 198 THEN 'sag' WHEN volts > 242 THEN 'swell' ELSE 'normal' END AS kind
        FROM (SELECT meter_id, time, unnest(['ua', 'ub', 'uc']) AS phase, unnest([ua, ub, uc]) AS volts
            FROM meter_readings)
        WHERE volts IS NOT NULL),
    marked AS (
        SELECT *, row_number() OVER series AS nth,
            coalesce(kind <> lag(kind) OVER series OR time > lag(time) OVER series + INTERVAL 15 MINUTE, true) AS opens
        FROM phases WINDOW series AS (PARTITION BY meter_id, phase ORDER BY time, volts))
    SELECT meter_id, phase, kind, min(time) AS start_time, max(time) AS end_time, count(*) AS reading_count,
        CASE kind WHEN 'sag' THEN min(volts) ELSE max(volts) END AS worst_volts
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY meter_id, phase ORDER BY nth) AS event FROM marked)
    WHERE kind <> 'normal' GROUP BY meter_id, phase, kind, event"""
