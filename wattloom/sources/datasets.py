"""Batch and streaming readers for exported tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom import schemas

TABLE_SCHEMAS = {
    "meter_readings": schemas.READINGS,
    "late_readings": schemas.LATE_READINGS,
    "reading_lines": schemas.READING_LINES,
    "hourly_history": schemas.BUCKETS,
    "daily_legacy": schemas.LEGACY_DAYS,
    "runtime_history": schemas.SESSIONS,
    "fill_requests": schemas.FILL_REQUESTS,
    "gap_worksheet": schemas.WORKSHEET,
    "etl_state": schemas.JOB_STATE,
}

BYTES_PER_TRIGGER = 64 * 2**30

# By default a file stream skips files that are a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_trigger: int | None = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files at ``path``, processing any backlog in micro-batches of ``bytes_per_trigger``.

    No file is skipped for its age or size. Files are read in arrival order, not event-time order, so for a job that
    drops data behind its watermark, pass None or feed the backlog with :func:`wattloom.streaming.replay.replay`.
    """
    rate_limit = (
        {} if bytes_per_trigger is None else {"maxBytesPerTrigger": bytes_per_trigger}
    )
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit)
        .parquet(path)
    )


def stream_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    bytes_per_trigger: int | None = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read exported tables as a single stream, using the declared schema of the first table."""
    pattern = "{" + ",".join(names) + "}.parquet"
    return stream_files(
        spark, f"{data_dir}/{pattern}", TABLE_SCHEMAS[names[0]], bytes_per_trigger
    )
