"""Sources and isolated marts for trial runs of a job against a directory of exported tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from urllib.parse import urlparse
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from wattloom.functions import clock
from wattloom.plans.rollup import roll_up_days
from wattloom.session import run_concurrently, new_scratch_path
from wattloom.settings import DEFAULTS, HOUR
from wattloom.sources.datasets import read_table
from wattloom.sources.jdbc import Database
from wattloom.sources.mart import DAILY, HOURLY, JOB_STATE, SESSIONS
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.readings import FrameSource, ReadingSource

# Maps each export to the mart table it was taken from.
EXPORT_TO_TABLE = {
    "hourly_history": HOURLY,
    "daily_legacy": DAILY,
    "runtime_history": SESSIONS,
    "etl_state": JOB_STATE,
}


def parse_local_time(text: str) -> datetime:
    """Parse an ISO timestamp as local time in the default business time zone."""
    return datetime.fromisoformat(text).replace(tzinfo=ZoneInfo(DEFAULTS.zone))


def reading_source(spark: SparkSession, data_dir: str) -> FrameSource:
    """Return a job source backed by the exported readings."""
    return FrameSource(read_table(spark, data_dir, "meter_readings"))


def create_trial_mart(spark: SparkSession, data_dir: str, *exports: str) -> ParquetMart:
    """Create a mart in the shared scratch directory and restore the named exports into it."""
    mart = ParquetMart(spark, new_scratch_path(spark, "mart"))
    restore_tasks = [
        partial(mart.replace, EXPORT_TO_TABLE[name], read_table(spark, data_dir, name))
        for name in exports
    ]
    run_concurrently(spark, restore_tasks)
    return mart


def create_rolled_up_mart(spark: SparkSession, data_dir: str) -> ParquetMart:
    """Create a mart with the exported hourly rows and their daily and monthly rollups."""
    mart = create_trial_mart(spark, data_dir, "hourly_history")
    roll_up_days(mart, mart.stored_days(HOURLY, DEFAULTS.zone))
    return mart


def create_trial_database(spark: SparkSession, schema: str | None = None) -> Database:
    """Create an embedded Derby database. Requires local mode, as only the process that opened it can access it."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "an embedded database is invisible to executors; name a database server instead"
        )
    db_path = urlparse(new_scratch_path(spark, "derby")).path
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{db_path}.log")
    return Database(spark, f"jdbc:derby:{db_path};create=true", schema=schema)


def as_of_after_all_readings(source: ReadingSource) -> datetime:
    """Return an as-of timestamp by which every bucket containing a reading has closed."""
    return (source.latest() or clock.now()) + 2 * HOUR
