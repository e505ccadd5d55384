"""Queries that ingest logger exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.ingest import check_lines
from wattloom.plans.ingest import import_exports, ingest_lines
from wattloom.plans.rollup import refresh_rollups
from wattloom.queries import sql
from wattloom.queries.rollups import DAILY_ROLLUP_SQL
from wattloom.queries.trial import as_of_after_all_readings
from wattloom.schemas import MEASURES, READINGS
from wattloom.session import new_scratch_path
from wattloom.sources.datasets import read_table
from wattloom.sources.mart import DAILY
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.reading_store import ReadingStore
from wattloom.sources.readings import FrameSource


def ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported lines, quarantine invalid ones, and return the accepted readings with their line IDs."""
    scratch_dir = new_scratch_path(spark, "ingest")
    ingest_lines(
        read_table(spark, data_dir, "reading_lines"),
        f"{scratch_dir}/readings",
        f"{scratch_dir}/quarantine",
    )
    return spark.read.parquet(f"{scratch_dir}/readings").select(
        "line_id", *READINGS.names
    )


def days_after_imports(readings: DataFrame, *batches: DataFrame) -> DataFrame:
    """Build a mart from the readings, import each batch of exported lines in order, and return the daily table."""
    spark = readings.sparkSession
    scratch_dir = new_scratch_path(spark, "installation")
    source = ReadingStore(spark, f"{scratch_dir}/readings")
    mart = ParquetMart(spark, f"{scratch_dir}/mart")
    source.append(readings)
    timestamps = reduce(
        DataFrame.union,
        (df.select("time") for df in (readings, *map(check_lines, batches))),
    )
    refresh_rollups(source, mart, as_of_after_all_readings(FrameSource(timestamps)))
    for batch in batches:
        import_exports(batch, source, mart, f"{scratch_dir}/quarantine")
    return mart.read(DAILY)


def import_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import new readings from the exported lines into an existing installation and return its daily table."""
    readings = read_table(spark, data_dir, "meter_readings")
    lines = read_table(spark, data_dir, "reading_lines")
    return days_after_imports(readings, lines)


def compact_reading_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the on-time and then the late readings to a store, compact its files, and return all rows."""
    store = ReadingStore(spark, new_scratch_path(spark, "readings"))
    for table_name in ("meter_readings", "late_readings"):
        store.append(read_table(spark, data_dir, table_name))
    store.compact()
    return store.all()


DELIVERED_READINGS_SQL = f"SELECT * FROM {sql.ALL_READINGS}"

_LOCAL_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
_NUMBER_PATTERN = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
_FIELDS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(READINGS.names[1:], start=2)
)

_VALIDATED_LINES = f"""(
    SELECT *, coalesce(len(fields) = 34 AND meter_id IS NOT NULL AND time IS NOT NULL
        AND len(list_filter(fields[6:], lambda field: NOT regexp_full_match(field, '{_NUMBER_PATTERN}'))) = 0,
            false) AS is_valid
    FROM (
        SELECT *, {_FIELDS}, try_cast(CASE
            WHEN regexp_full_match(fields[1], '{_LOCAL_TIMESTAMP_PATTERN}') THEN fields[1] || 'Z'
            WHEN regexp_full_match(fields[1], '{_LOCAL_TIMESTAMP_PATTERN}(Z|[+-][0-9][0-9]:[0-5][0-9])') THEN fields[1]
            END AS TIMESTAMPTZ) AS time
        FROM (
            SELECT *, list_transform(string_split(raw_line, ','), lambda field: nullif(trim(field, ' '), '')) AS fields
            FROM reading_lines)))"""

ACCEPTED_READINGS_SQL = f"""
    SELECT line_id, time, session_id, cycle_id, meter_id, coalesce(device_type, 'energy') AS device_type,
        {sql.format_each("try_cast({0} AS DOUBLE) AS {0}", MEASURES)}
    FROM {_VALIDATED_LINES} WHERE is_valid"""

FILE_TOTALS_SQL = f"""
    SELECT file_name, count(*) FILTER (is_valid) AS accepted, count(*) FILTER (NOT is_valid) AS rejected,
        min(time) FILTER (is_valid) AS first_time, max(time) FILTER (is_valid) AS last_time
    FROM {_VALIDATED_LINES} GROUP BY 1"""

DAYS_WITH_IMPORTED_READINGS_SQL = f"""
    WITH completed AS (
        FROM meter_readings UNION ALL
        SELECT * EXCLUDE (line_id) FROM ({ACCEPTED_READINGS_SQL}) ANTI JOIN meter_readings USING (meter_id, time)
        QUALIFY line_id = min(line_id) OVER (PARTITION BY meter_id, time))
    FROM (WITH meter_readings AS (FROM completed) FROM ({DAILY_ROLLUP_SQL}))"""
