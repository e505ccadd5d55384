"""The five aggregate tables, computed from all readings in a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom import schemas
from wattloom.operators import rollups, snapshots
from wattloom.queries import sql
from wattloom.sources.datasets import read_table


def agg_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gauge averages, peaks and counter deltas per meter and five-minute bucket."""
    return rollups.five_minute_rollup(read_table(spark, data_dir, "meter_readings"))


def agg_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings per meter and hour, deriving energy from counter snapshots at the hour boundaries."""
    return rollups.hourly_rollup(read_table(spark, data_dir, "meter_readings"))


def agg_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and off-peak energy, averages, min/max values and the peak hour per meter and local day."""
    return rollups.daily_from_readings(read_table(spark, data_dir, "meter_readings"))


def agg_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily aggregates per meter and billing month."""
    return rollups.monthly_rollup(agg_daily(spark, data_dir))


def counter_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the import and export counters at the start and end of each meter-day."""
    return snapshots.day_counters(read_table(spark, data_dir, "meter_readings"))


def _gauges_sql(readings: str, minutes: int) -> str:
    return f"""(
        SELECT {sql.floor_minutes(minutes, "time")} AS bucket_start, meter_id, max(device_type) AS device_type,
            CAST(count(*) AS INTEGER) AS sample_count, {sql.band("min(time)")} AS tariff_band,
            {sql.format_each("avg({0}) AS {0}_avg", schemas.GAUGES)},
            max(pt) AS pt_max, max(active_power_demand) AS active_power_demand_max
        FROM {readings} GROUP BY 1, 2)"""


def five_minute_sql(readings: str) -> str:
    """Build the five-minute rollup SQL for a relation of readings."""
    bucket = sql.floor_minutes(5, "time")
    return f"""
        WITH numbered AS (
            SELECT *, {bucket} AS bucket, row_number() OVER (
                PARTITION BY meter_id, {bucket} ORDER BY time, {sql.format_each("{0} NULLS FIRST", schemas.COUNTERS)}) AS nth
            FROM {readings})
        SELECT {sql.format_each("{0}", schemas.BUCKETS.names)} FROM (
            SELECT g.*, {", ".join(f"{sql.counter_delta(counter)} AS {counter}_delta" for counter in schemas.COUNTERS)},
                coalesce(c.impep < o.impep OR c.expep < o.expep, false) AS counter_reset
            FROM {_gauges_sql(readings, 5)} g
            JOIN numbered o ON o.meter_id = g.meter_id AND o.bucket = g.bucket_start AND o.nth = 1
            JOIN numbered c ON c.meter_id = g.meter_id AND c.bucket = g.bucket_start AND c.nth = g.sample_count)"""


def hourly_sql(readings: str) -> str:
    """Build the hourly rollup SQL for a relation of readings."""
    return f"""
        SELECT {sql.format_each("{0}", schemas.BUCKETS.names)} FROM {_gauges_sql(readings, 60)}
        JOIN (SELECT * EXCLUDE (sample_count, pt_max) FROM {sql.hour_energy(readings)})
        USING (bucket_start, meter_id)"""


def _weighted_means_sql(*gauges: str) -> str:
    return sql.format_each(
        "sum(coalesce({0}_avg, 0) * sample_count) / nullif(sum(sample_count), 0) AS {0}_avg",
        gauges,
    )


def daily_sql(hourly: str, five_minute: str) -> str:
    """Build the daily rollup SQL from the hourly and five-minute relations."""
    band_totals_template = """
        coalesce(sum({0}_delta) FILTER (tariff_band = 'WBP'), 0) AS {0}_wbp_kwh,
        coalesce(sum({0}_delta) FILTER (tariff_band = 'LWBP'), 0) AS {0}_lwbp_kwh,
        coalesce(sum({0}_delta), 0) AS {0}_total_kwh"""
    day_start = sql.start_of("day", "bucket_start")
    return f"""
        SELECT period AS {sql.format_each("{0}", schemas.DAYS.names)} FROM (
            SELECT {day_start} AS period, meter_id, max(device_type) AS device_type,
                CAST(sum(sample_count) AS INTEGER) AS sample_count, {sql.format_each(band_totals_template, schemas.ACTIVE_COUNTERS)},
                {sql.format_each("coalesce(sum({0}_delta), 0) AS {0}_total", schemas.REACTIVE_COUNTERS)},
                q1eq_total + q2eq_total + q3eq_total + q4eq_total AS kvarh_total,
                {_weighted_means_sql("pt", "pft", "frequency", "uab", "ia")},
                max(pt_max) AS pt_max, max(active_power_demand_max) AS active_power_demand_max, min(pft_avg) AS pft_min,
                CAST(count_if(impep_delta IS NOT NULL OR sample_count > 0) AS INTEGER) AS hours_complete,
                CAST(count_if(counter_reset) AS INTEGER) AS counter_reset_count,
                first(bucket_start ORDER BY pt_max DESC NULLS LAST, bucket_start) AS pt_max_at,
                first(tariff_band ORDER BY pt_max DESC NULLS LAST, bucket_start) AS pt_max_tariff_band
            FROM {hourly} GROUP BY 1, 2)
        LEFT JOIN (SELECT {day_start} AS period, meter_id, max(ia_avg) AS ia_max FROM {five_minute} GROUP BY 1, 2)
        USING (period, meter_id)"""


def monthly_sql(daily: str) -> str:
    """Build the monthly rollup SQL for a relation of daily rows."""
    return f"""
        SELECT period AS {sql.format_each("{0}", schemas.MONTHS.names)} FROM (
            SELECT {sql.start_of("month", "bucket_start")} AS period, meter_id, max(device_type) AS device_type,
                {sql.format_each("CAST(sum({0}) AS INTEGER) AS {0}", ("sample_count", "counter_reset_count"))},
                {sql.format_each("coalesce(sum({0}), 0) AS {0}", schemas.ENERGY_TOTALS)},
                {_weighted_means_sql("pt", "pft", "frequency")},
                max(pt_max) AS pt_max, max(active_power_demand_max) AS active_power_demand_max, min(pft_min) AS pft_min,
                CAST(count(*) FILTER (hours_complete > 0) AS INTEGER) AS days_complete,
                first(pt_max_at ORDER BY pt_max DESC NULLS LAST, bucket_start) AS pt_max_at,
                first(pt_max_tariff_band ORDER BY pt_max DESC NULLS LAST, bucket_start) AS pt_max_tariff_band
            FROM {daily} GROUP BY 1, 2)"""


FIVE_MINUTE_ROLLUP_SQL = five_minute_sql("meter_readings")
HOURLY_ROLLUP_SQL = hourly_sql("meter_readings")
DAILY_ROLLUP_SQL = daily_sql(f"({HOURLY_ROLLUP_SQL})", f"({FIVE_MINUTE_ROLLUP_SQL})")
MONTHLY_ROLLUP_SQL = monthly_sql(f"({DAILY_ROLLUP_SQL})")

_MIDNIGHTS = "(SELECT meter_id, unnest([bucket_start, bucket_start + INTERVAL 24 HOUR]) AS boundary FROM days)"
DAY_COUNTERS_SQL = f"""
    WITH days AS (SELECT DISTINCT {sql.start_of("day", "time")} AS bucket_start, meter_id FROM meter_readings),
    snapshot AS {sql.snapshots("meter_readings", _MIDNIGHTS)}
    SELECT d.*, {sql.format_each("o.{0} * 0.1 AS {0}_start, c.{0} * 0.1 AS {0}_end", schemas.ACTIVE_COUNTERS)}
    FROM days d
    LEFT JOIN snapshot o ON o.meter_id = d.meter_id AND o.boundary = d.bucket_start
    LEFT JOIN snapshot c ON c.meter_id = d.meter_id AND c.boundary = d.bucket_start + INTERVAL 24 HOUR"""
