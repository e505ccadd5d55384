"""Driver-side date/time utilities for job control timestamps: the as-of time, watermark and cutoff."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone
from itertools import pairwise
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_micros

from wattloom.settings import DAY, MICROSECOND

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, never as system local time."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (as_utc(moment) - EPOCH) // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + epoch_micros * MICROSECOND


def collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate, such as the latest reading time. Return None if it is null."""
    epoch_micros = df.agg(unix_micros(agg_expr)).first()[0]
    return None if epoch_micros is None else from_micros(epoch_micros)


def floor_to(moment: datetime, interval: timedelta, zone: str) -> datetime:
    """Round ``moment`` down to a local-time ``interval`` boundary. The interval is an hour or a fraction of one."""
    moment = as_utc(moment)
    offset = moment.astimezone(ZoneInfo(zone)).utcoffset()
    return moment - (moment - EPOCH + offset) % interval


def local_date(moment: datetime, zone: str) -> date:
    """Return the date of ``moment`` in ``zone``."""
    return as_utc(moment).astimezone(ZoneInfo(zone)).date()


def midnight(day: date, zone: str) -> datetime:
    """Return the start of ``day`` in ``zone`` as a UTC datetime."""
    return as_utc(datetime.combine(day, time.min, ZoneInfo(zone)))


def merge_ranges(
    ranges: Iterable[tuple[datetime, datetime]],
) -> list[tuple[datetime, datetime]]:
    """Merge overlapping and adjacent ranges to keep filter predicates small over a long history."""
    merged: list[tuple[datetime, datetime]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def coalesce_ranges(
    ranges: Iterable[tuple[datetime, datetime]], target_count: int
) -> list[tuple[datetime, datetime]]:
    """Reduce to ``target_count`` ranges if possible by merging across the shortest gaps, each under a day."""
    merged = merge_ranges(ranges)
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(merged)),
        key=lambda gap: gap[1] - gap[0],
    )
    excess_count = max(len(merged) - target_count, 0)
    return merge_ranges(
        [
            *merged,
            *((start, end) for start, end in gaps[:excess_count] if end - start < DAY),
        ]
    )
