"""Streaming jobs, each run over the exported tables until all available data is processed.

Jobs that close periods by event time use a time-ordered replay. The others stream the table files directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions import periods
from wattloom.queries import sql
from wattloom.queries.rollups import (
    DAY_COUNTERS_SQL,
    FIVE_MINUTE_ROLLUP_SQL,
    daily_sql,
    five_minute_sql,
    hourly_sql,
)
from wattloom.queries.trial import create_trial_mart
from wattloom.schemas import READINGS
from wattloom.session import new_scratch_path
from wattloom.settings import DEFAULTS, FIVE_MINUTES, Settings
from wattloom.sources.datasets import read_table, stream_tables
from wattloom.sources.mart import DAILY, DAY_COUNTERS, SESSIONS, Mart
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.streaming import intake, liveness, marts, windows
from wattloom.streaming.archive import ReadingArchive
from wattloom.streaming.progress import get_dropped_reading_counts
from wattloom.streaming.replay import replay
from wattloom.streaming.sinks import append_to_parquet, run_available_now

# Input tables available to the first and second runs of a stream.
_DELIVERIES = (["meter_readings"], ["meter_readings", "late_readings"])


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    """Return new output and checkpoint paths for a stream."""
    base_path = new_scratch_path(spark, "stream")
    return f"{base_path}/output", f"{base_path}/checkpoint"


def _replay_transform(
    readings: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replay readings through a streaming transformation and return the rows appended to its sink."""
    spark = readings.sparkSession
    output = new_scratch_path(spark, "stream")
    replay(readings, lambda stream: append_to_parquet(transform(stream), output))
    return spark.read.schema(transform(readings).schema).parquet(output)


def stream_agg_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return the closed five-minute buckets."""
    return _replay_transform(
        read_table(spark, data_dir, "meter_readings"),
        windows.closed_five_minute_buckets,
    )


def stream_demand_alerts(
    spark: SparkSession, data_dir: str, limit_watts: float = 30_000.0
) -> DataFrame:
    """Stream the readings and return alerts for high 15-minute demand in the peak band."""
    power_readings = read_table(spark, data_dir, "meter_readings").select(
        "time", "meter_id", "pt"
    )
    return _replay_transform(
        power_readings, lambda stream: windows.demand_alerts(stream, limit_watts)
    )


def stream_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream on-time then late readings, and return the count reported as too late per five-minute bucket."""
    output, checkpoint = _new_stream_paths(spark)
    for tables in _DELIVERIES:
        readings = stream_tables(spark, data_dir, *tables, bytes_per_trigger=None)
        run_available_now(
            spark,
            append_to_parquet(windows.closed_five_minute_buckets(readings), output),
            checkpoint,
        )
    bucket_start = periods.shift("window_end", -FIVE_MINUTES).alias("bucket_start")
    return get_dropped_reading_counts(spark, checkpoint).select(
        bucket_start, "readings"
    )


def _build_streamed_mart(spark: SparkSession, data_dir: str) -> Mart:
    output, checkpoint = _new_stream_paths(spark)
    archive = ReadingArchive(spark, output, READINGS, DEFAULTS.zone)
    mart = create_trial_mart(spark, data_dir)
    for tables in _DELIVERIES:
        run_available_now(
            spark,
            marts.maintain_rollups(
                stream_tables(spark, data_dir, *tables), archive, mart
            ),
            checkpoint,
        )
    return mart


def stream_refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a mart, restart to process the late readings, and return the daily table."""
    return _build_streamed_mart(spark, data_dir).read(DAILY)


def stream_day_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a streamed mart's midnight counters, which each micro-batch updates from readings near midnight."""
    return _build_streamed_mart(spark, data_dir).read(DAY_COUNTERS)


def replayed_sessions(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Replay readings into a new mart in event-time order and return the session table."""
    spark = readings.sparkSession
    power_readings = readings.select("time", "meter_id", "device_type", "pt")
    archive = ReadingArchive(
        spark, new_scratch_path(spark, "stream"), power_readings.schema, settings.zone
    )
    mart = ParquetMart(spark, new_scratch_path(spark, "mart"), settings.zone)
    replay(
        power_readings,
        lambda stream: marts.maintain_sessions(stream, archive, mart, settings),
    )
    return mart.read(SESSIONS)


def stream_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return the sessions for closed days."""
    return replayed_sessions(read_table(spark, data_dir, "meter_readings"))


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all exports as a stream and return the accepted and rejected line counts per file."""
    output, checkpoint = _new_stream_paths(spark)
    run_available_now(
        spark,
        intake.ingest_stream(stream_tables(spark, data_dir, "reading_lines"), output),
        checkpoint,
    )
    return intake.read_file_totals(spark, output)


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings, restart to process the late readings, and return the deduplicated result."""
    output, checkpoint = _new_stream_paths(spark)
    archive = ReadingArchive(spark, output, READINGS, DEFAULTS.zone)
    for tables in _DELIVERIES:
        run_available_now(
            spark,
            intake.deduplicate(stream_tables(spark, data_dir, *tables), archive),
            checkpoint,
        )
    return archive.all()


def stream_meter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest reading and its status: ``on``, ``off`` or ``silent``."""
    output, checkpoint = _new_stream_paths(spark)
    run_available_now(
        spark,
        liveness.status_board(stream_tables(spark, data_dir, "meter_readings"), output),
        checkpoint,
    )
    return liveness.read_status_board(spark, output)


def stream_reading_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return all reporting outages longer than 15 minutes, including ongoing ones."""
    outage_log = liveness.OutageLog(spark, new_scratch_path(spark, "stream"))
    replay(
        read_table(spark, data_dir, "meter_readings").select("time", "meter_id"),
        outage_log.follow,
    )
    return outage_log.outages()


CLOSED_BUCKETS_SQL = f"""
    SELECT * FROM ({FIVE_MINUTE_ROLLUP_SQL}) WHERE bucket_start + INTERVAL 5 MINUTE <= {sql.cutoff()}"""

DROPPED_READINGS_SQL = f"""
    SELECT {sql.floor_minutes(5, "time")} AS bucket_start, count(*) AS readings FROM late_readings
    WHERE bucket_start + INTERVAL 5 MINUTE <= {sql.cutoff()} GROUP BY 1"""

DEMAND_ALERTS_SQL = f"""
    SELECT meter_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
        count(pt) AS sample_count, avg(pt) AS pt_avg, max(pt) AS pt_max
    FROM (SELECT *, {sql.floor_minutes(5, "time")} - to_minutes(unnest([0, 5, 10])) AS window_start FROM meter_readings)
    WHERE CAST({sql.to_local_time("window_start")} AS TIME) BETWEEN TIME '18:00:00' AND TIME '21:45:00'
        AND window_end <= {sql.cutoff()}
    GROUP BY 1, 2 HAVING pt_avg > 30000"""

CLOSED_DAYS_WITH_LATE_READINGS_SQL = f"""
    WITH readings AS {sql.ALL_READINGS},
    hours AS (FROM ({hourly_sql("readings")}) WHERE bucket_start + INTERVAL 1 HOUR <= {sql.cutoff("readings")}),
    buckets AS (FROM ({five_minute_sql("readings")}) WHERE bucket_start + INTERVAL 5 MINUTE <= {sql.cutoff("readings")})
    {daily_sql("hours", "buckets")}"""

COUNTERS_WITH_LATE_READINGS_SQL = f"""
    WITH readings AS {sql.ALL_READINGS}
    FROM (WITH meter_readings AS (FROM readings) FROM ({DAY_COUNTERS_SQL})) SEMI JOIN (
        SELECT {sql.start_of("day", "time")} AS bucket_start, meter_id
        FROM readings WHERE time < {sql.cutoff("readings")}
    ) USING (bucket_start, meter_id)"""

DISTINCT_READINGS_SQL = f"SELECT DISTINCT * FROM {sql.ALL_READINGS}"

STATUS_BOARD_SQL = f"""
    SELECT meter_id, time AS last_time, pt, impep * 0.1 AS impep_kwh,
        count(*) OVER (PARTITION BY meter_id) AS reading_count,
        CASE WHEN time < {sql.cutoff()} THEN 'silent' WHEN pt > 5 THEN 'on' ELSE 'off' END AS status
    FROM meter_readings
    QUALIFY row_number() OVER (
        PARTITION BY meter_id ORDER BY time DESC, pt DESC NULLS LAST, impep DESC NULLS LAST) = 1"""

OUTAGES_SQL = f"""
    SELECT meter_id, time AS last_seen, lead(time) OVER (PARTITION BY meter_id ORDER BY time) AS resumed_at,
        {sql.seconds_between("last_seen", "resumed_at")} AS silent_seconds
    FROM (SELECT DISTINCT meter_id, time FROM meter_readings)
    QUALIFY coalesce(resumed_at, {sql.cutoff()}) > last_seen + INTERVAL 15 MINUTE"""
