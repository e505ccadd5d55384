"""Business rules and job parameters."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@dataclass(frozen=True)
class Settings:
    """Per-site configuration. Derive variants with ``dataclasses.replace``.

    Attributes:
        zone: IANA name of the business time zone, which defines hour, day and month boundaries.
        peak_start_hour: Local start hour of the peak tariff band (inclusive).
        peak_end_hour: Local end hour of the peak tariff band (exclusive). The band never wraps past midnight.
        tolerance: Maximum time between a period boundary and the reading used as its counter snapshot.
        lag: How far behind the current time a scheduled run stops, to allow in-flight readings to arrive.
        lookback: How far before the watermark's hour a run starts reprocessing; at least one hour is used.
        chunk: Interval size that a dry run uses to count the backlog.
        backfill: How far before the current time the first run starts when the source is empty.
        on_threshold: Active power, in watts, above which a device is considered running.
        slice_width: Maximum time span of one meter's readings sorted by a single task. Does not affect
            results. By default it shrinks as ``spark.sql.shuffle.partitions`` grows.
        max_clock_lead: How far a reading's event time may be ahead of its arrival time. Streams advance by the latest
            event time, so they exclude and count readings beyond this limit. By default all timestamps are trusted.
        rollup_job: Name under which the rollup job stores its watermark.
        runtime_job: Name under which the runtime job stores its watermark.
    """

    zone: str = "Asia/Jakarta"
    peak_start_hour: int = 18
    peak_end_hour: int = 22
    tolerance: timedelta = FIVE_MINUTES
    lag: timedelta = QUARTER_HOUR
    lookback: timedelta = HOUR
    chunk: timedelta = HOUR
    backfill: timedelta = 30 * DAY
    on_threshold: float = 5.0
    slice_width: timedelta | None = None
    max_clock_lead: timedelta | None = None
    rollup_job: str = "meter_readings_wbp"
    runtime_job: str = "meter_runtime_daily"

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error
        for name in ("peak_start_hour", "peak_end_hour"):
            if not 0 <= getattr(self, name) <= 24:
                raise ValueError(f"{name} must be from 0 to 24")
        for name in ("tolerance", "lag", "lookback", "backfill"):
            if getattr(self, name) < timedelta(0):
                raise ValueError(f"{name} must not be negative")
        for name in ("chunk", "slice_width", "max_clock_lead"):
            if getattr(self, name) is not None and getattr(self, name) <= timedelta(0):
                raise ValueError(f"{name} must be positive")
        for name in ("rollup_job", "runtime_job"):
            if not re.fullmatch(r"[A-Za-z0-9_.-]+", getattr(self, name)):
                raise ValueError(
                    f"{name} may hold only letters, digits, '_', '.' and '-'"
                )


DEFAULTS = Settings()
