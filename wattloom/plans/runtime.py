"""Incremental runtime job that updates the session table for each closed day.

Sessions never cross midnight, so all pending days are computed in one pass. Each day is overwritten in full because a
different threshold may produce fewer sessions than before, or none.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wattloom.functions import clock, periods
from wattloom.functions.days import DayRanges
from wattloom.operators.runtime import runtime_rows
from wattloom.settings import DAY, DEFAULTS, Settings
from wattloom.sources.mart import SESSIONS, Mart
from wattloom.sources.readings import ReadingSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DroppedSessions:
    """Count and date range of the sessions that a rebuild deleted, or would delete in a dry run."""

    sessions: int
    first_day: date | None
    last_day: date | None


@dataclass(frozen=True)
class RuntimeReport:
    """Number of days processed and session rows produced by a run."""

    days: int
    sessions: int
    dropped: DroppedSessions | None = None


def _get_closed_days(
    source: ReadingSource,
    since: datetime | None,
    as_of: datetime | None,
    settings: Settings,
) -> DayRanges:
    """Return the closed days starting from ``since``, or from the earliest reading if ``since`` is None.

    An empty source yields no days, since a misconfigured source is more likely than every machine being idle.
    """
    if source.is_empty():
        return DayRanges(settings.zone, ())
    as_of = clock.as_utc(as_of or clock.now())
    first_day = clock.local_date(since or source.earliest(), settings.zone)
    open_day = clock.local_date(as_of - settings.lag, settings.zone)
    return DayRanges.between(first_day, open_day - DAY, settings.zone)


def _compute_sessions(
    source: ReadingSource, days: DayRanges, settings: Settings
) -> DataFrame:
    return runtime_rows(source.within(days.ranges()), settings)


def _advance_watermark(
    mart: Mart, expected_watermark: datetime | None, days: DayRanges, settings: Settings
) -> None:
    if days:
        _, end_of_last_day = days.ranges()[-1]
        mart.move_watermark(settings.runtime_job, expected_watermark, end_of_last_day)


def replace_days(
    source: ReadingSource,
    mart: Mart,
    days: DayRanges,
    settings: Settings = DEFAULTS,
    *,
    dry_run: bool = False,
) -> RuntimeReport:
    """Recompute ``days`` and overwrite them in the session table without advancing the watermark."""
    if not dry_run:
        mart.create_tables()
        mart.finish_writes([SESSIONS])
    if not days:
        return RuntimeReport(days=0, sessions=0)
    sessions = _compute_sessions(source, days, settings)
    if dry_run:
        return RuntimeReport(len(days), sessions.count())
    report = RuntimeReport(len(days), mart.replace(SESSIONS, sessions, days))
    log.info("%s stored %s", settings.runtime_job, report)
    return report


def recompute_day(
    source: ReadingSource,
    mart: Mart,
    day: date,
    settings: Settings = DEFAULTS,
    *,
    dry_run: bool = False,
) -> RuntimeReport:
    """Recompute a single day, open or closed, for example with a different ``settings.on_threshold``."""
    return replace_days(
        source,
        mart,
        DayRanges.between(day, day, settings.zone),
        settings,
        dry_run=dry_run,
    )


def refresh_sessions(
    source: ReadingSource,
    mart: Mart,
    as_of: datetime | None = None,
    settings: Settings = DEFAULTS,
    *,
    dry_run: bool = False,
) -> RuntimeReport:
    """Overwrite each day since the watermark that ended by ``as_of`` minus the lag, then advance the watermark."""
    watermark = mart.watermark(settings.runtime_job)
    days = _get_closed_days(source, watermark, as_of, settings)
    report = replace_days(source, mart, days, settings, dry_run=dry_run)
    if not dry_run:
        _advance_watermark(mart, watermark, days, settings)
    return report


def rebuild_sessions(
    source: ReadingSource,
    mart: Mart,
    as_of: datetime | None = None,
    settings: Settings = DEFAULTS,
    *,
    dry_run: bool = False,
) -> RuntimeReport:
    """Drop all sessions and recompute every closed day, typically after the threshold has changed.

    The watermark is cleared first so that, if the rebuild fails, the next scheduled run starts from the beginning.
    """
    day = periods.local_date("bucket_start", settings.zone)
    dropped = DroppedSessions(
        *mart.read(SESSIONS).agg(count("*"), F.min(day), F.max(day)).first()
    )
    days = _get_closed_days(source, None, as_of, settings)
    sessions = _compute_sessions(source, days, settings)
    if dry_run:
        return RuntimeReport(len(days), sessions.count(), dropped)
    mart.create_tables()
    mart.clear_watermark(settings.runtime_job)
    report = RuntimeReport(len(days), mart.replace(SESSIONS, sessions), dropped)
    _advance_watermark(mart, None, days, settings)
    log.info("%s rebuilt the session table: %s", settings.runtime_job, report)
    return report
