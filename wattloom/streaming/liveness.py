"""Streaming jobs that monitor meter liveness: a status board and an outage log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wattloom.functions import clock, periods
from wattloom.functions.energy import KWH_PER_UNIT, is_on
from wattloom.session import checkpoint
from wattloom.settings import DEFAULTS, QUARTER_HOUR, Settings
from wattloom.sources import folders
from wattloom.streaming.clock_guard import drop_future_timestamps

_STATUS_BOARD_SCHEMA = "meter_id string, last_time timestamp, pt double, impep_kwh double, reading_count long, status string"
_ACTIVITY_INTERVALS_SCHEMA = (
    "meter_id string, first_seen timestamp, last_seen timestamp, batch_id long"
)


def status_board(
    readings: DataFrame,
    path: str,
    silence_timeout: timedelta = QUARTER_HOUR,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Build a streaming job that maintains a table of each meter's latest reading and status (on, off or silent).

    The timeout is relative to the latest event time across all meters, so a batch can change the status of meters it
    does not contain, and the whole table is rewritten each time. State is one row per meter; arrival order is irrelevant.
    """
    by_meter = drop_future_timestamps(readings, settings).groupBy("meter_id")
    meter_state = by_meter.agg(
        F.max(struct("time", "pt", "impep")).alias("latest"),
        count("*").alias("reading_count"),
    )

    def write_status_board(state_df: DataFrame, _: int) -> None:
        state_df = checkpoint(state_df)
        max_event_time = clock.collect_timestamp(state_df, F.max("latest.time"))
        if max_event_time is None:
            return
        status = (
            when(
                col("latest.time") < periods.instant(max_event_time - silence_timeout),
                "silent",
            )
            .when(is_on("latest.pt", settings.on_threshold), "on")
            .otherwise("off")
        )
        status_df = state_df.select(
            "meter_id",
            col("latest.time").alias("last_time"),
            "latest.pt",
            (col("latest.impep") * KWH_PER_UNIT).alias("impep_kwh"),
            "reading_count",
            status.alias("status"),
            lit("current").alias("board"),
        )
        # Use a partition overwrite so that the previous board stays readable until the new one is complete.
        folders.overwrite_partitions(status_df, path, "board")

    return meter_state.writeStream.outputMode("complete").foreachBatch(
        write_status_board
    )


def read_status_board(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`status_board`. It is empty until the first reading arrives."""
    return folders.read_partitions(spark, path, _STATUS_BOARD_SCHEMA, "board")


class OutageLog:
    """A table of per-meter outages, maintained from a stream.

    It stores activity intervals: runs of readings at most ``min_gap`` apart. An outage is the gap between two
    intervals. Each batch is pre-aggregated to its first and last reading per meter and ``min_gap`` time bucket, so
    meters that report very frequently do not cause skew.

    Each meter's latest interval is kept as state in two alternating partitions, so that a replayed batch can still
    read its input state. Earlier intervals are written once. Readings may arrive arbitrarily late: a late reading is
    stored as its own interval, which shortens, splits or closes the enclosing outage at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_gap: timedelta = QUARTER_HOUR,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.min_gap = min_gap
        self.settings = settings

    def follow(self, readings: DataFrame) -> DataStreamWriter:
        """Build a streaming job that maintains this log."""
        valid_readings = drop_future_timestamps(readings, self.settings)
        return valid_readings.select("meter_id", "time").writeStream.foreachBatch(
            self.add
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Batch IDs must be consecutive from 0, and the latest batch may be replayed."""
        prev_state = self._read(f"open-{(batch_id - 1) % 2}").filter(
            col("batch_id") == batch_id - 1
        )
        batch_intervals = batch.groupBy(
            "meter_id", periods.floor_to("time", self.min_gap)
        ).agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
        columns = ["meter_id", "first_seen", "last_seen"]
        intervals = self._merge(
            prev_state.select(*columns).unionByName(batch_intervals.select(*columns))
        )
        part_col = when(isnotnull("resumed_at"), f"final-{batch_id}").otherwise(
            f"open-{batch_id % 2}"
        )
        output_df = intervals.select(
            *columns,
            lit(batch_id).cast("long").alias("batch_id"),
            part_col.alias("part"),
        )
        folders.overwrite_partitions(output_df, self.path, "part")

    def outages(self) -> DataFrame:
        """Return all outages so far. Ongoing outages have a null ``resumed_at``.

        An ongoing outage is reported once the latest reading of any meter is ``min_gap`` plus the lag past its start.
        """
        state_df = self._read("open-")
        max_batch_id, latest_micros = state_df.agg(
            F.max("batch_id"), unix_micros(F.max("last_seen"))
        ).first()
        intervals = self._merge(
            self._read("final-").unionByName(
                state_df.filter(col("batch_id") == lit(max_batch_id))
            )
        )
        is_overdue = unix_micros("last_seen") < lit(latest_micros) - periods.micros(
            self.min_gap + self.settings.lag
        )
        outages = intervals.filter(isnotnull("resumed_at") | is_overdue).select(
            "meter_id", "last_seen", "resumed_at"
        )
        return outages.withColumn(
            "silent_seconds", periods.seconds_between("last_seen", "resumed_at")
        )

    def _read(self, prefix: str) -> DataFrame:
        return folders.read_partitions(
            self.spark,
            self.path,
            _ACTIVITY_INTERVALS_SCHEMA,
            "part",
            lambda part: part.startswith(prefix),
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge each meter's intervals that overlap or are at most ``min_gap`` apart."""
        meter_window = Window.partitionBy("meter_id").orderBy("first_seen", "last_seen")
        prev_max_end = F.max("last_seen").over(
            meter_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "resumes",
                periods.micros_between(prev_max_end, "first_seen")
                > periods.micros(self.min_gap),
            )
            .withColumn("spell", count_if("resumes").over(meter_window))
            .groupBy("meter_id", "spell")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .withColumn("resumed_at", lead("first_seen").over(meter_window))
            .drop("spell")
        )
