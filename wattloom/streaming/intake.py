"""Streaming ingestion jobs that load logger exports and deduplicate readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from wattloom.functions import clock, periods
from wattloom.operators import ingest
from wattloom.operators.joins import prefilter
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources import folders
from wattloom.sources.reading_store import ReadingStore
from wattloom.streaming.archive import BatchExtent, ReadingArchive
from wattloom.streaming.sinks import write_batch

# Deduplication shuffles a batch across all tasks, each writing one file per day. Longer backlogs are rebalanced first.
MAX_FILES_PER_TASK = 7

_FILE_TOTALS_SCHEMA = "file_name string, accepted long, rejected long, first_time timestamp, last_time timestamp"


def _sum_by_file(totals: DataFrame) -> DataFrame:
    return totals.groupBy("file_name").agg(
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def ingest_batch(
    lines: DataFrame, batch_id: int, location: str, settings: Settings = DEFAULTS
) -> None:
    """Validate a micro-batch and write its accepted readings, rejected lines and per-file totals."""
    validated_df = ingest.check_lines(lines)
    is_valid = col("reason").isNull()
    line_stats = validated_df.select(
        "file_name",
        is_valid.cast("long").alias("accepted"),
        (~is_valid).cast("long").alias("rejected"),
        when(is_valid, col("time")).alias("first_time"),
        when(is_valid, col("time")).alias("last_time"),
    )
    store = ReadingStore(lines.sparkSession, f"{location}/readings", settings.zone)
    store.add_batch(ingest.accepted_readings(validated_df), batch_id)
    write_batch(ingest.rejected_lines(validated_df), f"{location}/quarantine", batch_id)
    write_batch(_sum_by_file(line_stats), f"{location}/file_totals", batch_id)


def ingest_stream(
    lines: DataFrame, location: str, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a streaming job that writes the ``readings``, ``quarantine`` and ``file_totals`` tables under ``location``.

    The ``readings`` table is a :class:`ReadingStore`, which batch jobs can read by day.
    """
    return lines.writeStream.foreachBatch(
        lambda batch, batch_id: ingest_batch(batch, batch_id, location, settings)
    )


def read_file_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return each file's cumulative accepted and rejected line counts, and the time range of its accepted lines."""
    return _sum_by_file(
        folders.read_partitions(
            spark, f"{location}/file_totals", _FILE_TOTALS_SCHEMA, "batch_id"
        )
    )


def append_new_readings(
    batch: DataFrame, batch_id: int, archive: ReadingArchive
) -> None:
    """Deduplicate a batch, append the readings not already in ``archive``, and compact earlier days."""
    extent = BatchExtent.from_metrics(
        batch.agg(*BatchExtent.aggregates(archive.zone)).first().asDict(), archive.zone
    )
    incoming_df = batch.select(*archive.schema.names).distinct().alias("fresh")
    archived_df = archive.before_batch(batch_id, extent)
    existing_df = prefilter(
        archived_df, batch, ["meter_id", "time"], extent.rows
    ).alias("seen")
    join_conditions = [
        col(f"fresh.{name}").eqNullSafe(col(f"seen.{name}"))
        for name in archive.schema.names
    ]
    new_df = incoming_df.join(existing_df, join_conditions, "left_anti")
    if len(extent.days) > MAX_FILES_PER_TASK:
        new_df = new_df.withColumn(
            "day", periods.local_date("time", archive.zone)
        ).hint("rebalance", "day")
    written_extent = archive.add(new_df, batch_id)
    if written_extent.days:
        archive.compact(
            batch_id, written_extent.days, clock.local_date(extent.latest, archive.zone)
        )


def deduplicate(readings: DataFrame, archive: ReadingArchive) -> DataStreamWriter:
    """Build a streaming job that appends each distinct reading to ``archive`` once, however late duplicates arrive.

    Spark's built-in deduplication would keep every reading in its state store indefinitely. Here the output serves as
    the state: duplicates share a timestamp, so each batch is checked against only the hours it covers.
    """
    return readings.writeStream.foreachBatch(
        lambda batch, batch_id: append_new_readings(batch, batch_id, archive)
    )
