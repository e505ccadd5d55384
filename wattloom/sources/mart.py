"""Definitions of the seven mart tables and the storage interface used by the jobs.

Writes are not atomic across tables. Instead, every write is idempotent and the watermark is committed last, so a run
that fails between or during writes can be rerun. Each table has one writer at a time. If two runs of a job do overlap,
only the first to finish updates the watermark.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from wattloom import schemas
from wattloom.functions import clock
from wattloom.functions.days import DayRanges


@dataclass(frozen=True, eq=False)
class Table:
    """A mart table definition.

    Attributes:
        partition: Smallest unit that a write replaces: a local ``hour``, ``day`` or ``month``, or a value of that column.
        defaults: Non-null default values for existing rows when a column is added to an older table.
    """

    name: str
    schema: StructType
    partition: str
    key: tuple[str, ...] = schemas.BUCKET_KEY
    defaults: Mapping[str, int] = field(default_factory=dict)


FIVE_MINUTE = Table("meter_agg_5min", schemas.BUCKETS, "hour")
HOURLY = Table("meter_agg_1h", schemas.BUCKETS, "hour")
DAILY = Table(
    "meter_agg_daily", schemas.DAYS, "day", defaults={"counter_reset_count": 0}
)
DAY_COUNTERS = Table("meter_counter_daily", schemas.DAY_COUNTERS, "day")
MONTHLY = Table("meter_agg_monthly", schemas.MONTHS, "month")
SESSIONS = Table(
    "meter_runtime_session",
    schemas.SESSIONS,
    "day",
    (*schemas.BUCKET_KEY, "device_type", "session_no"),
)
JOB_STATE = Table("etl_state", schemas.JOB_STATE, "job_name", ("job_name",))

AGGREGATE_TABLES = (FIVE_MINUTE, HOURLY, DAILY, DAY_COUNTERS, MONTHLY)
TABLES = (*AGGREGATE_TABLES, SESSIONS, JOB_STATE)

# Archive of hourly rows from before their energy was voided. Created by the job that voids them.
VOIDED_HOURS = Table("meter_agg_1h_voided", schemas.BUCKETS, "month")

RowCounts = dict[str, int]


class StaleRunError(RuntimeError):
    """Raised when a job's watermark differs from the expected value because another run updated it."""

    def __init__(
        self, job_name: str, current: datetime | None, requested: datetime | None
    ) -> None:
        super().__init__(
            f"another run has left the watermark of {job_name} at {current}; it was not set to {requested}"
        )


class TableUpsert(NamedTuple):
    """Rows to upsert into a table, and the days they cover."""

    table: Table
    rows: DataFrame
    days: DayRanges


def assert_within_days(rows: DataFrame, days: DayRanges | None) -> DataFrame:
    """Add a check that fails the write if a row is outside ``days``, since existing rows for other days were not read."""
    if days is None:
        return rows
    range_error = raise_error(lit("a row lies outside the days being written"))
    return rows.withColumn(
        "bucket_start",
        when(days.covers("bucket_start"), col("bucket_start")).otherwise(range_error),
    )


def get_job_watermark(job_state: DataFrame, job_name: str) -> datetime | None:
    """Return a job's watermark from a job state table, or None if the job has never run."""
    return clock.collect_timestamp(
        job_state.filter(col("job_name") == job_name), F.max("last_processed_until")
    )


class Mart(ABC):
    """Storage backend for the mart tables. Columns are always matched by name, and keys by exact string comparison."""

    @abstractmethod
    def create_tables(self, tables: Sequence[Table] = TABLES) -> None:
        """Create the tables that do not exist yet."""

    @abstractmethod
    def add_missing_columns(self, table: Table) -> list[str]:
        """Add the columns missing from a table with an older schema, and return their names."""

    @abstractmethod
    def read(self, table: Table, days: DayRanges | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``days``. The result is only valid until the next write to that table."""

    @abstractmethod
    def stored_days(self, table: Table, zone: str) -> DayRanges:
        """Return a superset of the days on which a table has data, without fetching any rows."""

    @abstractmethod
    def upsert(self, table: Table, rows: DataFrame, days: DayRanges) -> int:
        """Upsert ``rows``, fully replacing any existing row with the same key, and return their count.

        All rows must fall within ``days``, which avoids scanning the rest of the table.
        """

    @abstractmethod
    def replace(
        self, table: Table, rows: DataFrame, days: DayRanges | None = None
    ) -> int:
        """Overwrite ``days``, or the whole table, with ``rows`` and return their count."""

    @abstractmethod
    def compare_and_set_watermark(
        self, job_name: str, expected: datetime | None, new: datetime | None
    ) -> bool:
        """Atomically set a job's watermark if it equals ``expected``, returning True on success. None means unset."""

    def move_watermark(
        self, job_name: str, expected: datetime | None, new: datetime | None
    ) -> None:
        """Commit a run's watermark. Raise :class:`StaleRunError` if the stored value is no longer ``expected``."""
        expected, new = (
            timestamp and clock.as_utc(timestamp) for timestamp in (expected, new)
        )
        if not self.compare_and_set_watermark(job_name, expected, new):
            raise StaleRunError(job_name, self.watermark(job_name), new)

    def set_watermark(self, job_name: str, processed_until: datetime) -> None:
        """Advance a job's watermark without affecting other jobs. Use :meth:`move_watermark` to rewind it."""
        current = self.watermark(job_name)
        if current and current > clock.as_utc(processed_until):
            raise StaleRunError(job_name, current, processed_until)
        self.move_watermark(job_name, current, processed_until)

    def clear_watermark(self, job_name: str) -> None:
        """Clear a job's watermark, so its next run starts at the earliest reading."""
        self.move_watermark(job_name, self.watermark(job_name), None)

    def delete(self, table: Table, keys: DataFrame, days: DayRanges) -> None:
        """Delete the rows within ``days`` that match a row of ``keys`` on all of its columns."""
        self.replace(
            table,
            self.read(table, days)
            .join(keys, keys.columns, "left_anti")
            .to(table.schema),
            days,
        )

    def finish_writes(self, tables: Sequence[Table]) -> list[str]:
        """Complete writes interrupted by a crash and return their table names. Only a table's writer may call this."""
        return []

    def upsert_all(self, changes: Sequence[TableUpsert]) -> RowCounts:
        """Upsert into distinct tables and return row counts by table. No upsert may read another's target table."""
        return {change.table.name: self.upsert(*change) for change in changes}

    def watermark(self, job_name: str) -> datetime | None:
        """Return a job's watermark, or None if the job has never run."""
        return get_job_watermark(self.read(JOB_STATE), job_name)

    def apply_schema(self) -> dict[str, list[str]]:
        """Create missing tables and migrate existing ones to the current schema. Return the added columns by table."""
        self.create_tables()
        added_columns = {
            table.name: self.add_missing_columns(table) for table in TABLES
        }
        return {name: columns for name, columns in added_columns.items() if columns}
