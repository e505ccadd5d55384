"""Archive of a stream's readings, laid out so that a micro-batch can read only the hours it affects.

Each batch is first written to ``day=2026-08-04/part=fresh/batch_id=17``, which a replay overwrites. An empty marker
file next to that directory encodes the batch's hours in its name, so a time range query opens only matching batches.

This creates one directory per batch and day. Once a day has closed, its batches are compacted into ``part=closed``,
sorted by time. Later batches are compacted into the much smaller ``part=late``, so late-arriving data never triggers a
rewrite of the whole day. A full rewrite is also avoided when one large batch, such as a backlog, holds most of the day:
that batch is simply renamed to ``part=closed``, with each of its files already sorted by time.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from wattloom.functions import clock, periods
from wattloom.functions.days import DayRanges, HourRanges
from wattloom.settings import HOUR
from wattloom.sources import folders
from wattloom.sources.journal import Journal
from wattloom.sources.partitions import Partition, PartitionedTable
from wattloom.sources.readings import (
    MAX_PUSHDOWN_RANGES,
    FrameSource,
    ReadingSource,
    TimeRange,
)
from wattloom.streaming.clock_guard import AHEAD_OF_CLOCK_COLUMN

log = logging.getLogger(__name__)

_FRESH, _CLOSED, _LATE = "fresh", "closed", "late"

# Sentinel batch_id for compacted readings, lower than any real batch ID.
_MERGED_BATCH_ID = "-1"

# A batch below this size for a day is cheap to rewrite and too small to justify keeping its own files.
MIN_KEPT_BYTES = 2**20

_HOURS_FILE_PATTERN = re.compile(r"_batch_(\d+)_hours_([\d_]+)")


@dataclass(frozen=True)
class BatchExtent:
    """Micro-batch statistics: the row count, the hours and days covered, and the latest event time."""

    rows: int
    hours: list[datetime]
    days: DayRanges
    latest: datetime | None

    @staticmethod
    def aggregates(zone: str, time_col: Column | str = "time") -> list[Column]:
        """Return the aggregate expressions for :meth:`from_metrics`. Rows with a null ``time_col`` are ignored."""
        return [
            count(time_col).alias("rows"),
            collect_set(unix_micros(periods.bucket_hour(time_col, zone))).alias(
                "hours"
            ),
            unix_micros(F.max(time_col)).alias("latest"),
        ]

    @classmethod
    def from_metrics(cls, metrics: Mapping[str, Any], zone: str) -> BatchExtent:
        """Build an extent from the results of :meth:`aggregates`."""
        hours = [
            clock.from_micros(start).astimezone(ZoneInfo(zone))
            for start in sorted(metrics["hours"])
        ]
        latest = clock.from_micros(metrics["latest"]) if hours else None
        return cls(
            metrics["rows"],
            hours,
            DayRanges.of((hour.date() for hour in hours), zone),
            latest,
        )


class ReadingArchive(ReadingSource):
    """The archive of a single stream. It is tied to that stream's checkpoint, which determines the batch IDs."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, zone: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.zone = zone
        self._compactions = Journal(spark, f"{path}/_compactions")

    def add(self, readings: DataFrame, batch_id: int) -> BatchExtent:
        """Write a micro-batch idempotently and return its extent.

        Readings flagged ``ahead_of_clock`` are quarantined (see :meth:`set_aside`) and excluded from the extent. A
        batch that :meth:`compact` has marked as settled needs no more work, so it is skipped with an empty extent.
        """
        if batch_id <= self._compactions.latest()[1].get("settled", -1):
            log.warning(
                "batch %d is already part of %s and is passed over", batch_id, self.path
            )
            return BatchExtent.from_metrics({"rows": 0, "hours": []}, self.zone)
        time_col = (
            when(~col(AHEAD_OF_CLOCK_COLUMN), col("time"))
            if AHEAD_OF_CLOCK_COLUMN in readings.columns
            else col("time")
        )
        observation = Observation()
        output_df = readings.observe(
            observation, *BatchExtent.aggregates(self.zone, time_col)
        ).select(
            *self.schema.names,
            coalesce(
                periods.local_date(time_col, self.zone).cast("string"),
                lit(AHEAD_OF_CLOCK_COLUMN),
            ).alias("day"),
            lit(_FRESH).alias("part"),
            lit(batch_id).alias("batch_id"),
        )
        table = self._open()
        table.overwrite(output_df.sortWithinPartitions(*table.levels, "time"))

        extent = BatchExtent.from_metrics(observation.get, self.zone)
        hours_by_day = defaultdict(list)
        for hour in extent.hours:
            hours_by_day[str(hour.date())].append(str(hour.hour))
        for day, hours in hours_by_day.items():
            folders.write_file(
                self.spark,
                f"{table.folder((day, _FRESH))}/_batch_{batch_id}_hours_{'_'.join(hours)}",
            )
        return extent

    def of_batch(self, batch_id: int, days: DayRanges) -> DataFrame:
        """Return the readings of the batch that was just added, given the ``days`` it covers."""
        return self._open().read(
            self.schema, [(str(day), _FRESH, str(batch_id)) for day in days]
        )

    def before_batch(self, batch_id: int, extent: BatchExtent) -> DataFrame:
        """Return readings from earlier batches, covering at least the hours in ``extent``."""
        table = self._open()
        ranges = [(start, start + HOUR) for start in map(clock.as_utc, extent.hours)]
        hours = HourRanges.touched_by(
            clock.coalesce_ranges(ranges, MAX_PUSHDOWN_RANGES), self.zone
        )
        earlier_partitions = (
            partition
            for partition in self._holding(table, hours)
            if int(partition[2]) < batch_id
        )
        return table.read(self.schema, earlier_partitions).filter(hours.covers("time"))

    def all(self) -> DataFrame:
        table = self._open()
        return table.read(
            self.schema, [(str(day),) for day in self._stored_days(table)]
        )

    def within(self, ranges: Sequence[TimeRange]) -> DataFrame:
        table = self._open()
        partitions = self._holding(table, HourRanges.touched_by(ranges, self.zone))
        return FrameSource(table.read(self.schema, partitions)).within(ranges)

    def set_aside(self) -> DataFrame:
        """Return readings quarantined for timestamps too far in the future. They are kept only for manual review."""
        table = self._open()
        return table.read(self.schema, filter(table.holds, [(AHEAD_OF_CLOCK_COLUMN,)]))

    def compact(
        self, batch_id: int, affected_days: DayRanges, open_day: date
    ) -> DayRanges:
        """Compact the days before ``open_day`` that have multiple batches, and return those days.

        Call this after all other processing of ``batch_id``, which wrote to ``affected_days``. Compacted readings lose
        their batch ID, so the batch is first recorded as settled, which makes replaying it a no-op.
        """
        table, (entry_id, last_entry) = self._open(), self._compactions.latest()
        prev_open_day = date.fromisoformat(last_entry.get("open_day", str(date.min)))
        # Recheck the days of the previous compaction in case it was interrupted.
        recheck_days = affected_days | DayRanges.of(
            map(date.fromisoformat, last_entry.get("days", ())), self.zone
        )
        candidates = (
            day
            for day in self._stored_days(table)
            if day < open_day and (day >= prev_open_day or day in recheck_days)
        )
        to_compact = [
            str(day) for day in candidates if len(table.values(str(day), _FRESH)) > 1
        ]
        if to_compact or open_day > prev_open_day:
            self._compactions.append(
                entry_id + 1,
                {"settled": batch_id, "open_day": str(open_day), "days": to_compact},
            )
        if to_compact:
            table.finish_swap()
            for day in to_compact:
                self._keep_main_batch(table, day)
            self._merge(table, to_compact)
        return DayRanges.of(map(date.fromisoformat, to_compact), self.zone)

    def _keep_main_batch(self, table: PartitionedTable, day: str) -> None:
        """Promote a large batch holding most of a day's data to ``part=closed``, unless that part already exists."""
        if table.values(day, _CLOSED):
            return
        batch_dirs = [
            table.folder((day, _FRESH, batch_id))
            for batch_id in table.values(day, _FRESH)
        ]
        sizes = {
            batch_dir: folders.folder_size(self.spark, batch_dir)
            for batch_dir in batch_dirs
        }
        largest_dir = max(batch_dirs, key=sizes.get)
        if sizes[largest_dir] >= max(MIN_KEPT_BYTES, sum(sizes.values()) / 2):
            folders.move(
                self.spark, largest_dir, table.folder((day, _CLOSED, _MERGED_BATCH_ID))
            )

    def _merge(self, table: PartitionedTable, days: list[str]) -> None:
        partitions = [(day, part) for day in days for part in table.values(day)]
        to_replace = [(day, part) for day, part in partitions if part != _CLOSED]
        is_late = col("day").isin([day for day, part in partitions if part == _CLOSED])
        compacted_df = (
            table.read(self.schema, to_replace)
            .withColumn("day", periods.local_date("time", self.zone).cast("string"))
            .withColumn("hour", periods.local_hour("time", self.zone))
            .hint("rebalance", "day", "hour")
            .drop("hour")
            .withColumns(
                {
                    "part": when(is_late, _LATE).otherwise(_CLOSED),
                    "batch_id": lit(_MERGED_BATCH_ID),
                }
            )
        )
        table.overwrite(
            compacted_df.sortWithinPartitions(*table.levels, "time"),
            to_replace,
            clear=True,
        )

    def _open(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, "day", "part", "batch_id")

    def _stored_days(self, table: PartitionedTable) -> list[date]:
        return [
            date.fromisoformat(day)
            for day in table.values()
            if day != AHEAD_OF_CLOCK_COLUMN
        ]

    def _holding(self, table: PartitionedTable, days: DayRanges) -> list[Partition]:
        """Prune partitions to the given days or hours. A batch without a marker file may contain any hour."""
        partitions = []
        partial_days = {str(day): hours for day, hours in days.partial_days().items()}
        for day in (str(day) for day in self._stored_days(table) if day in days):
            pruned_batches = set()
            if query_hours := partial_days.get(day):
                names = folders.names_in(self.spark, table.folder((day, _FRESH)))
                markers = [
                    match.groups()
                    for match in map(_HOURS_FILE_PATTERN.fullmatch, names)
                    if match
                ]
                matching = {
                    batch
                    for batch, hours in markers
                    if query_hours.intersection(map(int, hours.split("_")))
                }
                pruned_batches = {batch for batch, _ in markers} - matching
            for part in table.values(day):
                partitions += [
                    (day, part, batch)
                    for batch in table.values(day, part)
                    if batch not in pruned_batches
                ]
        return partitions
