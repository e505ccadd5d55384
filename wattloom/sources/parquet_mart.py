"""Mart backed by partitioned Parquet directories, requiring neither a metastore nor a table format."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    current_timestamp,
    lit,
    pmod,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from wattloom.functions import clock, periods
from wattloom.functions.days import DayRanges
from wattloom.session import run_concurrently, shuffle_partitions
from wattloom.settings import DEFAULTS, HOUR
from wattloom.sources import folders
from wattloom.sources.journal import Journal, Record
from wattloom.sources.mart import (
    JOB_STATE,
    TABLES,
    TableUpsert,
    Mart,
    RowCounts,
    Table,
    assert_within_days,
)
from wattloom.sources.partitions import Partition, PartitionedTable

# Hour partition value for a day that is not split by hour.
_ALL_HOURS = "all"

# Column metadata key for the default value that Spark's Parquet reader uses when a file lacks the column.
_EXISTS_DEFAULT = "EXISTS_DEFAULT"


class _PartitionLayout(NamedTuple):
    """Partitions a write replaces (``stored``), days they may cover (``reach``), and days split by hour (``divided``)."""

    stored: list[Partition]
    reach: DayRanges | None
    divided: DayRanges


def _levels(table: Table) -> tuple[str, ...]:
    """Return the partition columns of a table, outermost first."""
    return ("day", "hour") if table.partition == "hour" else (table.partition,)


def _key_without_time(table: Table) -> list[str]:
    return [name for name in table.key if name != "bucket_start"]


def _added_column(table: Table, column: StructField) -> StructField:
    metadata = (
        {_EXISTS_DEFAULT: str(table.defaults[column.name])}
        if column.name in table.defaults
        else {}
    )
    return StructField(column.name, column.dataType, metadata=metadata)


class ParquetMart(Mart):
    """A mart with one directory per table under ``location``, partitioned by day or month in ``zone``.

    A write lists, reads and rewrites only the affected partitions, so its cost does not grow with history.

    The five-minute and hourly tables have partitions such as ``day=2026-08-04/hour=7``. A day first written in full, as
    in a backfill, gets a single ``hour=all`` partition instead, to avoid accumulating small files. A day that the next
    run will reprocess is still split by hour, so the lookback rewrites only the hours it covers.

    An interrupted write loses no existing rows; see :mod:`wattloom.sources.partitions`. Each watermark update is
    committed to a journal under ``etl_state/_history`` and then published to the ``etl_state`` table.
    """

    def __init__(
        self, spark: SparkSession, location: str, zone: str = DEFAULTS.zone
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.zone = zone

    def create_tables(self, tables: Sequence[Table] = TABLES) -> None:
        for table in tables:
            if not folders.exists(self.spark, self.path(table)):
                folders.write_declared_schema(
                    self.spark, self.path(table), table.schema
                )

    def finish_writes(self, tables: Sequence[Table]) -> list[str]:
        return [table.name for table in tables if self._open(table).finish_swap()]

    def add_missing_columns(self, table: Table) -> list[str]:
        """Add missing columns to the declared schema only. No data file is rewritten, and at most one is opened.

        Existing rows read the new columns as null or their default, even with a plain ``spark.read.parquet``.
        """
        declared_schema = folders.read_declared_schema(self.spark, self.path(table))
        stored_schema = declared_schema or self._oldest_schema(table)
        missing = [
            column for column in table.schema if column.name not in stored_schema.names
        ]
        if missing or not declared_schema:
            columns = {
                column.name: column
                for column in [
                    *stored_schema,
                    *(_added_column(table, field) for field in missing),
                ]
            }
            ordered_columns = [
                columns[name]
                for name in dict.fromkeys(table.schema.names + stored_schema.names)
            ]
            folders.write_declared_schema(
                self.spark, self.path(table), StructType(ordered_columns)
            )
        return [column.name for column in missing if column.name != table.partition]

    def read(self, table: Table, days: DayRanges | None = None) -> DataFrame:
        dataset = self._open(table)
        if table is JOB_STATE:
            state = folders.read_folders(
                self.spark, table.schema, [dataset.path] if dataset.values() else []
            )
            return state.select(*table.schema.names)
        if days is None:
            return self._read_partitions(table, [()] if dataset.values() else [])
        return self._read_partitions(table, self._layout(table, days).stored).filter(
            days.covers("bucket_start")
        )

    def stored_days(self, table: Table, zone: str) -> DayRanges:
        days = DayRanges.of(map(date.fromisoformat, self._open(table).values()), zone)
        return days.whole_months() if table.partition == "month" else days

    def upsert(self, table: Table, rows: DataFrame, days: DayRanges) -> int:
        layout = self._layout(table, days)
        existing = (
            self._read_partitions(table, layout.stored) if layout.stored else None
        )
        return self._write(
            table, rows.select(*table.schema.names), existing, days, layout, clear=False
        )

    def upsert_all(self, changes: Sequence[TableUpsert]) -> RowCounts:
        """Run the upserts concurrently, so straggler tasks in one write do not leave the cluster idle."""
        counts = run_concurrently(
            self.spark, [partial(self.upsert, *change) for change in changes]
        )
        return {change.table.name: count for change, count in zip(changes, counts)}

    def replace(
        self, table: Table, rows: DataFrame, days: DayRanges | None = None
    ) -> int:
        layout = self._layout(table, days)
        retained_rows = None
        if (
            layout.stored
            and days is not None
            and (table.partition == "month" or days.partial_days())
        ):
            retained_rows = self._read_partitions(table, layout.stored).filter(
                ~days.covers("bucket_start")
            )
        count = self._write(table, rows, retained_rows, days, layout, clear=True)
        if table is JOB_STATE:
            # A journal record without a watermark makes the newly restored table the source of truth again.
            for journal in map(
                self._journal, folders.names_in(self.spark, self._journal("").path)
            ):
                journal.append(
                    journal.latest()[0] + 1, {"updated_at": clock.now().isoformat()}
                )
        return count

    def watermark(self, job_name: str) -> datetime | None:
        return self._watermark_in(self._journal(job_name).latest()[1], job_name)

    def compare_and_set_watermark(
        self, job_name: str, expected: datetime | None, new: datetime | None
    ) -> bool:
        journal = self._journal(job_name)
        seq_no, record = journal.latest()
        if self._watermark_in(record, job_name) != expected:
            return False
        if new == expected:
            return True
        new_record = {
            "last_processed_until": new and new.isoformat(),
            "updated_at": clock.now().isoformat(),
        }
        if not journal.append(seq_no + 1, new_record):
            return False
        # If a later run commits concurrently, the table must still end up with that run's watermark.
        while (latest := journal.latest())[0] > seq_no:
            seq_no, record = latest
            self._show_watermark(job_name, self._watermark_in(record, job_name))
        return True

    def watermark_history(self, job_name: str) -> DataFrame:
        """Return a job's watermark updates: sequence ``number``, new value (null if cleared or restored) and time."""
        return self._journal(job_name).history(
            "last_processed_until: timestamp, updated_at: timestamp"
        )

    def path(self, table: Table) -> str:
        """Return the directory of a table."""
        return f"{self.location}/{table.name}"

    def _open(self, table: Table) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(table), *_levels(table))

    def _oldest_schema(self, table: Table) -> StructType:
        """Infer the schema from one file in the first partition, for a table with no declared schema."""
        for value in self._open(table).values():
            if files := self._read_partitions(table, [(value,)]).inputFiles():
                return self.spark.read.parquet(unquote(files[0])).schema
        return table.schema

    def _journal(self, job_name: str) -> Journal:
        return Journal(self.spark, f"{self.path(JOB_STATE)}/_history/{job_name}")

    def _watermark_in(self, record: Record, job_name: str) -> datetime | None:
        if "last_processed_until" in record:
            return record["last_processed_until"] and datetime.fromisoformat(
                record["last_processed_until"]
            )
        return (
            super().watermark(job_name)
            if job_name in self._open(JOB_STATE).values()
            else None
        )

    def _show_watermark(self, job_name: str, processed_until: datetime | None) -> None:
        state = self.spark.range(
            0, int(processed_until is not None), numPartitions=1
        ).select(
            lit(job_name).alias("job_name"),
            periods.instant(processed_until or clock.EPOCH).alias(
                "last_processed_until"
            ),
            current_timestamp().alias("updated_at"),
        )
        self._open(JOB_STATE).overwrite(
            state, [] if processed_until else [(job_name,)], clear=True
        )

    def _layout(self, table: Table, days: DayRanges | None) -> _PartitionLayout:
        """Return the layout of the partitions that overlap ``days``, or of all partitions if ``days`` is None."""
        dataset = self._open(table)
        outer_values, covered_days, partial_days = dataset.values(), None, {}
        if days is not None:
            if days.zone != self.zone:
                raise ValueError(
                    f"this mart is partitioned by the days of {self.zone}, not of {days.zone}"
                )
            covered_days = (
                days.whole_months()
                if table.partition == "month"
                else DayRanges(days.zone, days.spans)
            )
            outer_values, partial_days = [
                value
                for value in outer_values
                if date.fromisoformat(value) in covered_days
            ], days.partial_days()
        if table.partition != "hour":
            return _PartitionLayout(
                [(value,) for value in outer_values],
                covered_days,
                DayRanges(self.zone, ()),
            )

        partitions = []
        split_days = set(partial_days) | (days.open_days() if days else set())
        for value in outer_values:
            day = date.fromisoformat(value)
            for hour in dataset.values(value):
                (split_days.discard if hour == _ALL_HOURS else split_days.add)(day)
                if (
                    hour == _ALL_HOURS
                    or day not in partial_days
                    or int(hour) in partial_days[day]
                ):
                    partitions.append((value, hour))
        return _PartitionLayout(
            partitions, covered_days, DayRanges.of(split_days, self.zone)
        )

    def _read_partitions(self, table: Table, partitions: list[Partition]) -> DataFrame:
        rows = self._open(table).read(table.schema, partitions)
        return rows.fillna(dict(table.defaults)) if table.defaults else rows

    def _partition_columns(
        self, table: Table, layout: _PartitionLayout
    ) -> dict[str, Column]:
        if table.partition in table.schema.names:
            return {}
        day = periods.local_date("bucket_start", self.zone)
        if table.partition != "hour":
            return {
                table.partition: (
                    trunc(day, "month") if table.partition == "month" else day
                )
            }
        hour = periods.local_hour("bucket_start", self.zone).cast("string")
        return {
            "day": day,
            "hour": when(layout.divided.covers("bucket_start"), hour).otherwise(
                _ALL_HOURS
            ),
        }

    def _lay_out(
        self,
        table: Table,
        rows: DataFrame,
        days: DayRanges | None,
        layout: _PartitionLayout,
    ) -> DataFrame:
        """Repartition by the partition columns and a salt, to limit the file count while preserving parallelism.

        The fewer the partitions, the more salt buckets each one gets. Rebalancing then coalesces small buckets.
        """
        salts_per_day = (
            math.ceil(2 * shuffle_partitions(self.spark) / len(days)) if days else 1
        )
        num_salts = lit(salts_per_day)
        if days and layout.divided:
            hours_per_day = sum(
                (end - start) / HOUR for start, end in days.ranges()
            ) / len(days)
            num_salts = when(
                layout.divided.covers("bucket_start"),
                math.ceil(salts_per_day / hours_per_day),
            ).otherwise(num_salts)
        salt = pmod(xxhash64(*_key_without_time(table)), num_salts)
        partitioned = rows.withColumns(
            self._partition_columns(table, layout) | {"part": salt}
        )
        return partitioned.hint("rebalance", *_levels(table), "part")

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        existing: DataFrame | None,
        days: DayRanges | None,
        layout: _PartitionLayout,
        clear: bool,
    ) -> int:
        """Merge ``rows`` into ``existing`` by key, write the result, and return the count of ``rows``.

        With ``clear``, affected partitions that receive no rows are cleared. The merge reuses the shuffle that the
        file layout already requires, so ``rows`` are computed only once.
        """
        levels = _levels(table)
        sort_columns = ("part", *_key_without_time(table), table.key[0])
        merged = assert_within_days(rows, days).withColumn("is_new", lit(True))
        if existing is not None:
            # Existing rows are out of range only if the mart was built in another time zone, in which case they
            # would overwrite partitions that were not read.
            merged = merged.unionByName(
                assert_within_days(existing, layout.reach).withColumn(
                    "is_new", lit(False)
                )
            )
        merged = self._lay_out(table, merged, days, layout)
        # Sorting by meter improves compression and enables data skipping on reads.
        if existing is None:
            merged = merged.sortWithinPartitions(*levels, *sort_columns)
        else:
            has_new_row = F.max("is_new").over(
                Window.partitionBy(*levels, *sort_columns)
            )
            merged = merged.withColumn("replaced", has_new_row).filter(
                "is_new OR NOT replaced"
            )
        observation = Observation()
        observed = merged.observe(observation, count_if("is_new").alias("rows")).drop(
            "is_new", "part", "replaced"
        )
        self._open(table).overwrite(observed, layout.stored, clear=clear)
        return observation.get["rows"]
