"""A Parquet table of readings, partitioned by day for reads and by export for overwrites.

The layout is ``day=2026-08-04/export=NAME``, so a time range query lists files only for the days it covers. An
*export* is a set of readings ingested together: direct deliveries, a micro-batch, or a bundle of logger files. A file
may cover any days, and these can change between versions; see :mod:`wattloom.sources.bundles` for how it is replaced.

Direct deliveries and micro-batches are never reloaded, so their small files can be compacted. Each compaction creates
a new export that is excluded from later compactions. A reading is therefore rewritten at most once, and late-arriving
data never triggers a rewrite of the whole day.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from wattloom.functions import clock, periods
from wattloom.functions.days import DayRanges, HourRanges
from wattloom.schemas import READINGS
from wattloom.settings import DEFAULTS
from wattloom.sources import bundles, folders
from wattloom.sources.partitions import Partition, PartitionedTable
from wattloom.sources.readings import FrameSource, ReadingSource, TimeRange

# The export that holds directly delivered readings until they are compacted.
_DELIVERED = "delivered"

# Number of micro-batches between compactions: every four hours at one batch per 15 minutes.
BATCHES_PER_MERGE = 16

_LAYOUT_FILE = "_layout.json"


def is_reading_store(spark: SparkSession, path: str) -> bool:
    """Return whether a :class:`ReadingStore` has written to ``path``."""
    return folders.exists(spark, f"{path}/{_LAYOUT_FILE}")


class ReadingStore(ReadingSource):
    """Readings stored under ``path``, partitioned by local date in ``zone`` and read with ``schema``.

    Files that other programs append to the table root are treated as delivered readings, but every query opens them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone: str = DEFAULTS.zone,
        schema: StructType = READINGS,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.zone = zone
        self.schema = schema
        layout = folders.read_file(spark, f"{self.path}/{_LAYOUT_FILE}")
        if layout and (stored_zone := json.loads(layout)["zone"]) != zone:
            raise ValueError(
                f"{path} is partitioned by the days of {stored_zone}, not of {zone}"
            )

    def all(self) -> DataFrame:
        return self._with_loose_files(self._on(self._stored_days()))

    def within(self, ranges: Sequence[TimeRange]) -> DataFrame:
        days = self._stored_days(HourRanges.touched_by(ranges, self.zone))
        return FrameSource(self._with_loose_files(self._on(days))).within(ranges)

    def is_empty(self) -> bool:
        return self.latest() is None

    def earliest(self) -> datetime | None:
        return self._extreme(F.min, self._stored_days())

    def latest(self) -> datetime | None:
        return self._extreme(F.max, reversed(self._stored_days()))

    def apart_from(self, export: str, days: DayRanges) -> DataFrame:
        """Return the readings for ``days``, excluding those in ``export``."""
        table = self._open()
        partitions = [
            (day, name)
            for day in self._stored_days(days)
            for name in table.values(day)
            if name != export
        ]
        return self._with_loose_files(table.read(self.schema, partitions)).filter(
            days.covers("time")
        )

    def of_export(self, export: str, days: DayRanges) -> DataFrame:
        """Return the readings in ``export`` for ``days``."""
        table = self._open()
        return table.read(
            self.schema,
            filter(table.holds, ((day, export) for day in self._stored_days(days))),
        )

    def days_of(self, extents: DataFrame) -> DayRanges:
        """Return a superset of the days with readings from any version of the files in ``extents``."""
        return DayRanges.listed_in(
            bundles.recorded(self._open(), extents), col("day"), self.zone
        )

    def append(self, readings: DataFrame) -> None:
        """Append directly delivered readings."""
        self._declare(self.schema)
        output_df = self._laid_out(
            readings.select(*self.schema.names, lit(_DELIVERED).alias("export"))
        )
        output_df.write.mode("append").partitionBy("day", "export").parquet(self.path)

    def add_batch(self, readings: DataFrame, batch_id: int) -> None:
        """Add a micro-batch as an export of its own, so that a replay replaces its rows instead of adding them.

        A stream replays only its newest batch, so the ones before it are merged from time to time.
        """
        self._declare(readings.schema)
        if batch_id and batch_id % BATCHES_PER_MERGE == 0:
            self._merge(
                {
                    f"batch-{prior_id}"
                    for prior_id in range(batch_id - BATCHES_PER_MERGE, batch_id)
                }
            )
        self._open().overwrite(
            self._laid_out(readings.withColumn("export", lit(f"batch-{batch_id}")))
        )

    def compact(self, days: DayRanges | None = None) -> DayRanges:
        """Compact the files written by :meth:`append` for ``days`` (default: all) and return the compacted days.

        All rows and columns are preserved, including duplicates. Logger file exports are left unchanged.
        """
        self._open().finish_swap()
        return self._merge({_DELIVERED}, days)

    def replace_exports(self, readings: DataFrame, extents: DataFrame) -> None:
        """Replace all stored rows of the given files with ``readings``, which must have ``file_key`` and ``export``.

        ``extents`` lists each file by those two columns, along with every ``day`` it now has readings for, or a null
        ``day`` if it has none.
        """
        self._declare(readings.drop("export").schema)
        readings_with_day = readings.withColumn(
            "day", periods.local_date("time", self.zone)
        )
        bundles.replace_files(self._open(), readings_with_day, extents, "time")

    def replace_days(self, export: str, readings: DataFrame, days: DayRanges) -> None:
        """Replace all rows in ``export`` for ``days`` with ``readings``."""
        self._declare(self.schema)
        table = self._open()
        existing_partitions = list(
            filter(table.holds, ((day, export) for day in self._stored_days(days)))
        )
        export_df = readings.select(*self.schema.names, lit(export).alias("export"))
        table.overwrite(self._laid_out(export_df), existing_partitions, clear=True)

    def _open(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, "day", "export")

    def _declare(self, schema: StructType) -> None:
        """Prepare for a write: finish any pending swap, create the layout file if missing and extend the schema."""
        self._open().finish_swap()
        if not is_reading_store(self.spark, self.path):
            if self._stored_days():
                raise ValueError(
                    f"{self.path} holds a table that another program has partitioned"
                )
            folders.write_file(
                self.spark,
                f"{self.path}/{_LAYOUT_FILE}",
                json.dumps({"zone": self.zone}).encode(),
            )
        folders.extend_schema(self.spark, self.path, schema)

    def _merge(self, exports: set[str], days: DayRanges | None = None) -> DayRanges:
        """Compact ``exports`` into a new export, for each day on which they span multiple files."""
        table = self._open()
        to_compact: list[Partition] = []
        for day in self._stored_days(days):
            files = {
                (day, name): table.names_in((day, name))
                for name in exports.intersection(table.values(day))
            }
            if sum(map(len, files.values())) > 1:
                to_compact += [partition for partition, names in files.items() if names]
        if to_compact:
            df = table.read(
                folders.read_declared_schema(self.spark, self.path), to_compact
            )
            # Rebalancing coalesces small hours and splits large ones, so a skewed day does not end up in one task.
            keyed_df = df.select(
                struct("*").alias("row"),
                periods.bucket_hour("time", self.zone).alias("hour"),
            )
            export_col = lit(f"merged-{uuid.uuid4().hex}").alias("export")
            compacted_df = keyed_df.hint("rebalance", "hour").select(
                "row.*", export_col
            )
            table.overwrite(self._laid_out(compacted_df), to_compact, clear=True)
        return DayRanges.of(
            (date.fromisoformat(day) for day, _ in to_compact), self.zone
        )

    def _laid_out(self, readings: DataFrame) -> DataFrame:
        """Add the ``day`` column and sort each output file by time, so readers can skip out-of-range Parquet pages."""
        readings_with_day = readings.withColumn(
            "day", periods.local_date("time", self.zone)
        )
        return readings_with_day.sortWithinPartitions("day", "export", "time")

    def _stored_days(self, days: DayRanges | None = None) -> list[str]:
        return [
            day
            for day in self._open().values()
            if days is None or date.fromisoformat(day) in days
        ]

    def _on(self, days: Iterable[str]) -> DataFrame:
        return self._open().read(self.schema, [(day,) for day in days])

    def _with_loose_files(self, readings: DataFrame) -> DataFrame:
        paths = [
            f"{self.path}/{name}"
            for name in folders.names_in(self.spark, self.path)
            if name.endswith(".parquet")
        ]
        return (
            readings.unionByName(folders.read_folders(self.spark, self.schema, paths))
            if paths
            else readings
        )

    def _extreme(
        self, agg_func: Callable[[str], Column], days: Iterable[str]
    ) -> datetime | None:
        """Aggregate ``time`` over the first of ``days`` that has a data file, plus any unpartitioned files."""
        days_to_scan = next(([day] for day in days if self._on([day]).inputFiles()), [])
        return clock.collect_timestamp(
            self._with_loose_files(self._on(days_to_scan)), agg_func("time")
        )
