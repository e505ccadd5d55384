"""Rollup job scenarios: initial backfill, incremental refresh, restart, late data and schema migration."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from wattloom.functions import periods
from wattloom.plans import repair, rollup
from wattloom.queries import sql
from wattloom.queries.rollups import (
    DAY_COUNTERS_SQL,
    FIVE_MINUTE_ROLLUP_SQL,
    HOURLY_ROLLUP_SQL,
    daily_sql,
    monthly_sql,
)
from wattloom.queries.trial import (
    as_of_after_all_readings,
    parse_local_time,
    reading_source,
    create_trial_mart,
)
from wattloom.schemas import BUCKET_KEY
from wattloom.settings import DEFAULTS
from wattloom.sources.datasets import read_table
from wattloom.sources.mart import (
    AGGREGATE_TABLES,
    DAILY,
    HOURLY,
    Mart,
    Table,
    get_job_watermark,
)
from wattloom.sources.readings import FrameSource

_DAILY_SUMMARY_COLUMNS = (
    *BUCKET_KEY,
    "sample_count",
    "impep_wbp_kwh",
    "impep_lwbp_kwh",
    "impep_total_kwh",
    "pt_avg",
    "pt_max",
    "pt_max_at",
    "hours_complete",
    "counter_reset_count",
)


def _summarize_table(mart: Mart, table: Table) -> DataFrame:
    def sum_first_existing_column(*column_names: str):
        return next(
            (F.sum(name) for name in column_names if name in table.schema.names),
            lit(None),
        )

    return mart.read(table).agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("meter_id").alias("meter_count"),
        F.min("bucket_start").alias("first_bucket"),
        F.max("bucket_start").alias("last_bucket"),
        sum_first_existing_column("sample_count").cast("long").alias("sample_total"),
        sum_first_existing_column("impep_delta", "impep_total_kwh")
        .cast("double")
        .alias("import_kwh"),
    )


def backfill_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty mart as of the latest reading and return totals for each aggregate table."""
    source = reading_source(spark, data_dir)
    mart = create_trial_mart(spark, data_dir)
    rollup.catch_up_rollups(source, mart)
    totals = reduce(
        DataFrame.unionByName,
        (_summarize_table(mart, table) for table in AGGREGATE_TABLES),
    )
    watermark = mart.watermark(DEFAULTS.rollup_job)
    return totals.withColumn(
        "watermark",
        periods.instant(watermark) if watermark else lit(None).cast("timestamp"),
    )


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an existing mart from its watermark, as of the latest reading, and return the hourly table."""
    source = reading_source(spark, data_dir)
    mart = create_trial_mart(spark, data_dir, "hourly_history", "etl_state")
    rollup.catch_up_rollups(source, mart)
    return mart.read(HOURLY)


def refresh_mart_restart(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = parse_local_time("2023-10-31 00:10"),
    interrupted_run: datetime = parse_local_time("2023-11-01 00:20"),
) -> DataFrame:
    """Simulate failure recovery over three runs: the second stops after writing its hourly rows and is retried.

    Returns the daily table, which must equal that of a single run.
    """
    source = reading_source(spark, data_dir)
    mart = create_trial_mart(spark, data_dir)
    rollup.refresh_rollups(source, mart, first_run)
    if pending_range := rollup.get_pending_range(source, mart, interrupted_run):
        mart.upsert_all(rollup.compute_closed_buckets(pending_range))
    rollup.refresh_rollups(source, mart, interrupted_run)
    rollup.refresh_rollups(source, mart, as_of_after_all_readings(source))
    return mart.read(DAILY)


def backlog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings pending rollup as of the latest reading, in one-hour windows from the watermark."""
    source = reading_source(spark, data_dir)
    watermark = get_job_watermark(
        read_table(spark, data_dir, "etl_state"), DEFAULTS.rollup_job
    )
    latest_time = source.latest()
    backlog = rollup.preview_backlog(source, watermark, latest_time)
    return backlog if latest_time else backlog.limit(0)


def migrate_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy daily table and return it. The schema is applied twice, as every deployment reapplies it."""
    mart = create_trial_mart(spark, data_dir, "daily_legacy")
    mart.apply_schema()
    mart.apply_schema()
    return mart.read(DAILY)


def rollup_stored_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = parse_local_time("2023-09-30 00:20"),
    end: datetime = parse_local_time("2023-10-20 10:30"),
) -> DataFrame:
    """Recompute the days and months affected by a changed range from stored hourly rows; return a daily summary."""
    mart = create_trial_mart(spark, data_dir, "hourly_history")
    rollup.roll_up_range(mart, start, end)
    return mart.read(DAILY).select(*_DAILY_SUMMARY_COLUMNS)


def _load_late_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FrameSource]:
    """Return the late readings and a source containing both the on-time and late readings."""
    late_readings = read_table(spark, data_dir, "late_readings").drop("arrived_at")
    return late_readings, FrameSource(
        read_table(spark, data_dir, "meter_readings").unionByName(late_readings)
    )


def late_data_lookback(
    spark: SparkSession,
    data_dir: str,
    watermark: datetime = parse_local_time("2023-10-31 10:07"),
) -> DataFrame:
    """Return the hourly table after late readings arrive between two runs.

    Only late readings within the lookback window are included.
    """
    mart = create_trial_mart(spark, data_dir)
    rollup.refresh_rollups(
        reading_source(spark, data_dir), mart, watermark + DEFAULTS.lag
    )
    _, combined_source = _load_late_readings(spark, data_dir)
    rollup.refresh_rollups(
        combined_source, mart, as_of_after_all_readings(combined_source)
    )
    return mart.read(HOURLY).select(
        *BUCKET_KEY, "sample_count", "pt_max", "impep_delta"
    )


def repair_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a fully built mart with all late readings, regardless of age, and return the hours that changed."""
    mart = create_trial_mart(spark, data_dir)
    late_readings, combined_source = _load_late_readings(spark, data_dir)
    rollup.refresh_rollups(
        reading_source(spark, data_dir), mart, as_of_after_all_readings(combined_source)
    )
    return repair.repair_late_readings(combined_source, mart, late_readings).corrections


def _totals_sql(table_name: str, samples_expr: str, energy_expr: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, count(*) AS row_count, count(DISTINCT meter_id) AS meter_count,
            min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
            CAST({samples_expr} AS BIGINT) AS sample_total, CAST({energy_expr} AS DOUBLE) AS import_kwh,
            {sql.cutoff()} AS watermark
        FROM {table_name}"""


BACKFILL_TOTALS_SQL = f"""
    WITH meter_agg_5min AS (FROM ({FIVE_MINUTE_ROLLUP_SQL}) WHERE bucket_start + INTERVAL 5 MINUTE <= {sql.cutoff()}),
    meter_agg_1h AS (FROM ({HOURLY_ROLLUP_SQL}) WHERE bucket_start + INTERVAL 1 HOUR <= {sql.cutoff()}),
    meter_agg_daily AS ({daily_sql("meter_agg_1h", "meter_agg_5min")}),
    meter_agg_monthly AS ({monthly_sql("meter_agg_daily")}),
    meter_counter_daily AS (
        FROM ({DAY_COUNTERS_SQL}) SEMI JOIN (
            SELECT {sql.start_of("day", "time")} AS bucket_start, meter_id
            FROM meter_readings WHERE time < {sql.cutoff()}
        ) USING (bucket_start, meter_id))
    {_totals_sql("meter_agg_5min", "sum(sample_count)", "sum(impep_delta)")}
    UNION ALL {_totals_sql("meter_agg_1h", "sum(sample_count)", "sum(impep_delta)")}
    UNION ALL {_totals_sql("meter_agg_daily", "sum(sample_count)", "sum(impep_total_kwh)")}
    UNION ALL {_totals_sql("meter_counter_daily", "NULL", "NULL")}
    UNION ALL {_totals_sql("meter_agg_monthly", "sum(sample_count)", "sum(impep_total_kwh)")}"""

_PENDING = f"pending AS (SELECT {sql.watermark('meter_readings_wbp')} AS watermark, {sql.cutoff()} AS cutoff)"

REFRESHED_HOURS_SQL = f"""
    WITH {_PENDING},
    fresh AS (
        SELECT h.* FROM ({HOURLY_ROLLUP_SQL}) h JOIN pending ON watermark < cutoff
            AND bucket_start >= {sql.floor_minutes(60, "watermark")} - INTERVAL 1 HOUR
            AND bucket_start + INTERVAL 1 HOUR <= cutoff)
    FROM fresh UNION ALL BY NAME FROM hourly_history ANTI JOIN fresh USING (bucket_start, meter_id)"""

BACKLOG_SQL = f"""
    WITH {_PENDING},
    chunks AS (
        SELECT window_start, least(window_start + INTERVAL 1 HOUR, cutoff) AS window_end
        FROM (SELECT unnest(range(watermark, cutoff, INTERVAL 1 HOUR)) AS window_start, cutoff FROM pending))
    SELECT window_start, window_end, count(time) AS reading_count
    FROM chunks LEFT JOIN meter_readings ON time >= window_start AND time < window_end GROUP BY 1, 2"""

MIGRATED_DAYS_SQL = f"""
    SELECT {sql.format_each("{0}", DAILY.schema.names)} FROM (
        SELECT *, {sql.format_each("CAST(NULL AS DOUBLE) AS {0}_total", ("q1eq", "q2eq", "q3eq", "q4eq", "kvarh"))},
            {sql.format_each("CAST(NULL AS DOUBLE) AS {0}", ("pft_min", "uab_avg", "ia_avg", "ia_max"))},
            CAST(NULL AS INTEGER) AS hours_complete, 0 AS counter_reset_count,
            CAST(NULL AS TIMESTAMPTZ) AS pt_max_at, CAST(NULL AS VARCHAR) AS pt_max_tariff_band
        FROM daily_legacy)"""

AFFECTED_DAYS_SQL = f"""
    SELECT {sql.format_each("{0}", _DAILY_SUMMARY_COLUMNS)} FROM ({daily_sql("hourly_history", "(FROM hourly_history WHERE false)")})
    WHERE bucket_start IN (
        SELECT {sql.start_of("day", "bucket_start")} FROM hourly_history
        WHERE bucket_start + INTERVAL 1 HOUR > TIMESTAMPTZ '2023-09-29 23:00:00+07'
            AND bucket_start < TIMESTAMPTZ '2023-10-20 10:30:00+07')"""

HOURS_AFTER_LOOKBACK_SQL = f"""
    SELECT bucket_start, meter_id, sample_count, pt_max, impep_delta FROM (
        FROM {sql.hour_energy("meter_readings")} WHERE bucket_start < TIMESTAMPTZ '2023-10-31 09:00:00+07'
        UNION ALL
        FROM {sql.hour_energy(sql.ALL_READINGS)} WHERE bucket_start >= TIMESTAMPTZ '2023-10-31 09:00:00+07')"""

LATE_CORRECTIONS_SQL = f"""
    SELECT bucket_start, meter_id, coalesce(was.sample_count, 0) AS old_samples, now.sample_count AS new_samples,
        round(was.impep_delta, 4) AS old_kwh, round(now.impep_delta, 4) AS new_kwh
    FROM {sql.hour_energy(sql.ALL_READINGS)} now
    LEFT JOIN {sql.hour_energy("meter_readings")} was USING (bucket_start, meter_id)
    WHERE old_samples <> new_samples OR old_kwh IS DISTINCT FROM new_kwh"""
