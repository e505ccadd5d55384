"""Track a stream's input, dropped and excluded readings using Spark's progress metrics.

Spark reports how many rows the watermark dropped, but counts them after each task has partially aggregated its readings
into buckets. To count the underlying *readings*, a windowed stream also reports its reading count per window. Windows
that the watermark had already closed then give the exact number dropped and the time ranges that need repair.

Per-batch metrics are stored in a journal alongside the stream's checkpoint.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import astuple, dataclass
from datetime import datetime
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    expr,
    inline,
    min_by,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions import clock
from wattloom.sources.journal import Journal, Record

log = logging.getLogger(__name__)

# Counts are exact for up to this many windows per batch, which is almost ten years of five-minute windows.
_MAX_WINDOWS = 1_000_000

# Spark retains progress for its last 100 batches, so this polling interval is short enough to see every batch.
_POLL_SECONDS = 5

_WINDOWS = "readings_by_window"
_SET_ASIDE = "readings_set_aside"
_PROGRESS_SCHEMA = "batch_id: long, readings: long, set_aside: long, dropped: array<struct<window_end: long, readings: long>>"


@dataclass(frozen=True)
class StreamReport:
    """Metrics for one run of a stream.

    Attributes:
        readings: Number of rows read from the source. A job that reads each batch twice counts them twice.
        dropped: Number of readings that arrived after one of their windows was emitted, and so are missing from it.
        set_aside: Number of readings excluded because their timestamp was too far ahead of their arrival time.
    """

    readings: int = 0
    dropped: int = 0
    set_aside: int = 0

    def __add__(self, other: StreamReport) -> StreamReport:
        return StreamReport(*map(sum, zip(astuple(self), astuple(other))))


def observe_window_counts(readings: DataFrame, window_end: Column) -> DataFrame:
    """Add an observed metric that counts readings by the end of their first window. A null end means no window."""
    window_counts = expr(
        f"approx_top_k(first_window_end, {_MAX_WINDOWS}, {_MAX_WINDOWS})"
    ).alias("windows")
    with_window_end = readings.withColumn("first_window_end", unix_micros(window_end))
    return with_window_end.observe(_WINDOWS, window_counts).drop("first_window_end")


def observe_excluded_count(readings: DataFrame, is_excluded: Column) -> DataFrame:
    """Add an observed metric that counts excluded readings."""
    return readings.observe(_SET_ASIDE, count_if(is_excluded).alias("readings"))


def _journal(spark: SparkSession, checkpoint_location: str) -> Journal:
    return Journal(spark, f"{checkpoint_location}/reports")


def _summarise_batch(progress: Mapping[str, Any], previous_record: Record) -> Record:
    """Build the journal record for one batch. Spark drops late rows using the previous batch's watermark."""
    observed_metrics = progress.get("observedMetrics", {})
    batch_id = progress["batchId"]
    watermark = progress.get("eventTime", {}).get("watermark")
    # If the previous batch has no record, for example after a crash, this batch's watermark gives an upper bound.
    late_data_watermark = (
        previous_record["watermark"]
        if previous_record.get("batch_id") == batch_id - 1
        else watermark
    )
    dropped_by_window = []
    if any(
        operator["numRowsDroppedByWatermark"] for operator in progress["stateOperators"]
    ):
        watermark_micros = clock.to_micros(datetime.fromisoformat(late_data_watermark))
        dropped_by_window = [
            {"window_end": window["item"], "readings": window["count"]}
            for window in observed_metrics.get(_WINDOWS, {}).get("windows", ())
            if window["item"] is not None and window["item"] <= watermark_micros
        ]
    return {
        "batch_id": batch_id,
        "watermark": watermark,
        "readings": progress["numInputRows"],
        "set_aside": observed_metrics.get(_SET_ASIDE, {}).get("readings", 0),
        "dropped": dropped_by_window,
    }


def follow(
    spark: SparkSession, query: StreamingQuery, checkpoint_location: str
) -> StreamReport:
    """Monitor a query until it terminates, recording each batch and warning about dropped or excluded readings."""
    journal = _journal(spark, checkpoint_location)
    (seq_num, record), report, last_batch_id, is_active = (
        journal.latest(),
        StreamReport(),
        -1,
        True,
    )
    while is_active:
        with suppress(StreamingQueryException):
            query.awaitTermination(_POLL_SECONDS)
        is_active = query.isActive
        for progress in (json.loads(update.json) for update in query.recentProgress):
            if (
                progress["batchId"] <= last_batch_id
                or "addBatch" not in progress["durationMs"]
            ):
                continue
            seq_num, record, last_batch_id = (
                seq_num + 1,
                _summarise_batch(progress, record),
                progress["batchId"],
            )
            journal.append(seq_num, record)
            dropped = sum(window["readings"] for window in record["dropped"])
            excluded = record["set_aside"]
            if dropped or excluded:
                log.warning(
                    "batch %d dropped %d late readings and set %d aside",
                    last_batch_id,
                    dropped,
                    excluded,
                )
            report += StreamReport(record["readings"], dropped, excluded)
    if error := query.exception():
        raise error
    return report


def get_dropped_reading_counts(
    spark: SparkSession, checkpoint_location: str
) -> DataFrame:
    """Return the number of late ``readings`` dropped per ``window_end``, across all runs of a stream."""
    return (
        _journal(spark, checkpoint_location)
        .history(_PROGRESS_SCHEMA)
        .groupBy("batch_id")
        .agg(min_by("dropped", "number").alias("dropped"))
        .select(inline("dropped"))
        .groupBy(timestamp_micros("window_end").alias("window_end"))
        .agg(F.sum("readings").alias("readings"))
    )
