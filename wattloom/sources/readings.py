"""Read-only sources of raw readings that jobs can query by time range."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattloom.functions import clock, periods
from wattloom.settings import DAY, DEFAULTS, MICROSECOND

TimeRange = tuple[datetime, datetime]

# A scan evaluates each range predicate per row, so above this limit it is cheaper to read the gaps as well.
MAX_PUSHDOWN_RANGES = 48


class ReadingSource(ABC):
    """A table of raw readings."""

    @abstractmethod
    def all(self) -> DataFrame:
        """Return all readings."""

    @abstractmethod
    def within(self, ranges: Sequence[TimeRange]) -> DataFrame:
        """Return the readings in any of the half-open time ranges, avoiding a full scan where the store supports it."""

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the readings from ``start`` (inclusive) to ``end`` (exclusive)."""
        return self.within([(start, end)])

    def around(self, ranges: Sequence[TimeRange], margin: timedelta) -> DataFrame:
        """Return a superset of the readings in ``ranges``, padded by ``margin`` to include snapshot candidates."""
        padded_ranges = [
            (start - margin, end + margin + MICROSECOND) for start, end in ranges
        ]
        return self.within(clock.coalesce_ranges(padded_ranges, MAX_PUSHDOWN_RANGES))

    def fetch(self, start: datetime, end: datetime) -> DataFrame:
        """Like :meth:`between`, for readings that will be scanned several times."""
        return self.between(start, end)

    def is_empty(self) -> bool:
        """Return whether the source has no readings."""
        return self.all().isEmpty()

    def earliest(self) -> datetime | None:
        """Return the earliest reading timestamp, or None if the source is empty."""
        return clock.collect_timestamp(self.all(), F.min("time"))

    def latest(self) -> datetime | None:
        """Return the latest reading timestamp, or None if the source is empty."""
        return clock.collect_timestamp(self.all(), F.max("time"))


class FrameSource(ReadingSource):
    """A reading source backed by any DataFrame, such as a Parquet directory or a catalog table.

    If the table is partitioned by reading date, pass that column as ``day_column`` and its time zone as ``day_zone``
    to enable partition pruning for time range queries.
    """

    def __init__(
        self,
        readings: DataFrame,
        day_column: str | None = None,
        day_zone: str = DEFAULTS.zone,
    ) -> None:
        self._readings = readings
        self._day_column = day_column
        self._day_zone = day_zone

    def all(self) -> DataFrame:
        return self._readings

    def within(self, ranges: Sequence[TimeRange]) -> DataFrame:
        ranges = clock.merge_ranges(ranges)
        time_bounds = [
            (periods.instant(start), periods.instant(end)) for start, end in ranges
        ]
        readings = self._readings.filter(periods.in_ranges(col("time"), time_bounds))
        if self._day_column is None:
            return readings
        zone = self._day_zone
        date_bounds = [
            (
                lit(clock.local_date(start, zone)),
                lit(clock.local_date(end - MICROSECOND, zone) + DAY),
            )
            for start, end in ranges
        ]
        return readings.filter(periods.in_ranges(col(self._day_column), date_bounds))
