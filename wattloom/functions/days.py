"""Ranges of local days or hours that determine which parts of a table a job reads, recomputes and overwrites."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit

from wattloom.functions import clock, periods
from wattloom.settings import DAY, HOUR, MICROSECOND


@dataclass(frozen=True)
class DayRanges:
    """A set of days in one time zone, stored as sorted, disjoint, non-adjacent ``(first, last)`` spans."""

    zone: str
    spans: tuple[tuple[date, date], ...]

    @classmethod
    def from_spans(cls, spans: Iterable[tuple[date, date]], zone: str) -> DayRanges:
        """Build from the union of inclusive spans, ignoring any that end before they start."""
        merged: list[tuple[date, date]] = []
        for first, last in sorted(span for span in spans if span[0] <= span[1]):
            if merged and first - merged[-1][1] <= DAY:
                merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
            else:
                merged.append((first, last))
        return cls(zone, tuple(merged))

    @classmethod
    def of(cls, dates: Iterable[date], zone: str) -> DayRanges:
        """Build from individual dates."""
        return cls.from_spans([(day, day) for day in dates], zone)

    @classmethod
    def between(cls, first: date, last: date, zone: str) -> DayRanges:
        """Return the days from ``first`` to ``last``, inclusive."""
        return cls.from_spans([(first, last)], zone)

    @classmethod
    def overlapping(cls, start: datetime, end: datetime, zone: str) -> DayRanges:
        """Return the days that overlap the half-open range ``[start, end)``."""
        if start >= end:
            return cls(zone, ())
        return cls.between(
            clock.local_date(start, zone),
            clock.local_date(end - MICROSECOND, zone),
            zone,
        )

    @classmethod
    def listed_in(cls, df: DataFrame, day: Column, zone: str) -> DayRanges:
        """Build from a date column. Only distinct dates are collected, so the driver gets at most one row per day."""
        date_rows = df.select(day.alias("day")).dropna().distinct().collect()
        return cls.of([row.day for row in date_rows], zone)

    @classmethod
    def of_buckets(cls, df: DataFrame, zone: str) -> DayRanges:
        """Build from the local dates of the ``bucket_start`` column."""
        return cls.listed_in(df, periods.local_date("bucket_start", zone), zone)

    def named_in(self, df: DataFrame, day: Column) -> DayRanges:
        """Intersect this set with the values of a date column. Other dates are filtered out before collecting."""
        bounds = [(lit(first), date_add(lit(last), 1)) for first, last in self.spans]
        matching_days = df.select(day.alias("day")).filter(
            periods.in_ranges(col("day"), bounds)
        )
        return DayRanges.listed_in(matching_days, col("day"), self.zone)

    def __len__(self) -> int:
        return sum((last - first).days + 1 for first, last in self.spans)

    def __iter__(self) -> Iterator[date]:
        return (
            first + offset * DAY
            for first, last in self.spans
            for offset in range((last - first).days + 1)
        )

    def __contains__(self, day: date) -> bool:
        return any(first <= day <= last for first, last in self.spans)

    def __or__(self, other: DayRanges) -> DayRanges:
        return DayRanges.from_spans(self.spans + other.spans, self.zone)

    def before(self, day: date) -> DayRanges:
        """Return the subset of days before ``day``."""
        return DayRanges.from_spans(
            [(first, min(last, day - DAY)) for first, last in self.spans], self.zone
        )

    def since(self, day: date) -> DayRanges:
        """Return the subset of days on or after ``day``."""
        return DayRanges.from_spans(
            [(max(first, day), last) for first, last in self.spans], self.zone
        )

    def whole_months(self) -> DayRanges:
        """Expand the spans to full calendar months."""
        month_spans = [
            (
                first.replace(day=1),
                last.replace(day=calendar.monthrange(last.year, last.month)[1]),
            )
            for first, last in self.spans
        ]
        return DayRanges.from_spans(month_spans, self.zone)

    def ranges(self) -> list[tuple[datetime, datetime]]:
        """Return the spans as half-open UTC datetime ranges."""
        return [
            (clock.midnight(first, self.zone), clock.midnight(last + DAY, self.zone))
            for first, last in self.spans
        ]

    def midnights(self) -> list[datetime]:
        """Return the distinct start and end timestamps of all days in the set, in ascending order."""
        return sorted(
            {
                clock.midnight(boundary, self.zone)
                for day in self
                for boundary in (day, day + DAY)
            }
        )

    def partial_days(self) -> dict[date, set[int]]:
        """Map each partially covered day to its covered local hours."""
        return {}

    def open_days(self) -> set[date]:
        """Return the days in which a later update is expected to overwrite some hours."""
        return set()

    def covers(self, time_column: str) -> Column:
        """Check whether a timestamp column falls on a day in this set."""

        def get_day_start(day: date, offset_days: int = 0) -> Column:
            return periods.midnight(
                date_add(lit(day.isoformat()).cast("date"), offset_days), self.zone
            )

        return periods.in_ranges(
            col(time_column),
            [
                (get_day_start(first), get_day_start(last, 1))
                for first, last in self.spans
            ],
        )


@dataclass(frozen=True)
class HourRanges(DayRanges):
    """Ranges of whole local hours, for updates that leave the rest of each day unchanged.

    ``open_since`` is the first of these hours that the next update will reprocess, if known.
    """

    stretches: tuple[tuple[datetime, datetime], ...]
    open_since: datetime | None = None

    @classmethod
    def touched_by(
        cls, ranges: Iterable[tuple[datetime, datetime]], zone: str
    ) -> HourRanges:
        """Return the hours that overlap any of the half-open ranges."""
        hour_ranges = clock.merge_ranges(
            (
                clock.floor_to(start, HOUR, zone),
                clock.floor_to(end - MICROSECOND, HOUR, zone) + HOUR,
            )
            for start, end in ranges
            if start < end
        )
        days = DayRanges.from_spans(
            (
                span
                for bounds in hour_ranges
                for span in DayRanges.overlapping(*bounds, zone).spans
            ),
            zone,
        )
        return cls(zone, days.spans, tuple(hour_ranges))

    def ranges(self) -> list[tuple[datetime, datetime]]:
        return list(self.stretches)

    def partial_days(self) -> dict[date, set[int]]:
        hours_by_day = {}
        for day in {
            clock.local_date(boundary, self.zone)
            for bounds in self.stretches
            for boundary in bounds
        }:
            day_start, day_end = clock.midnight(day, self.zone), clock.midnight(
                day + DAY, self.zone
            )
            all_hours = [
                day_start + offset * HOUR
                for offset in range((day_end - day_start) // HOUR)
            ]
            covered_hours = [
                hour
                for hour in all_hours
                if any(start <= hour < end for start, end in self.stretches)
            ]
            if 0 < len(covered_hours) < len(all_hours):
                hours_by_day[day] = {
                    hour.astimezone(ZoneInfo(self.zone)).hour for hour in covered_hours
                }
        return hours_by_day

    def open_days(self) -> set[date]:
        return (
            set(self.since(clock.local_date(self.open_since, self.zone)))
            if self.open_since
            else set()
        )

    def covers(self, time_column: str) -> Column:
        return periods.in_ranges(
            col(time_column),
            [tuple(map(periods.instant, bounds)) for bounds in self.stretches],
        )
