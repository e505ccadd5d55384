"""Streaming jobs that keep mart tables up to date and accept arbitrarily late readings.

Snapshots need readings from neighbouring periods and sessions need ordered readings, so these streams hold no
aggregation state. Each micro-batch is added to a reading archive, and the affected periods are recomputed from it with
the batch operators. Progress is driven by the maximum event time seen. The result is therefore independent of batch
boundaries and batch order, and replaying a batch is idempotent.

The cost of a batch depends on the hours it affects, not on the time of day: it reads only those hours and the minutes
around midnight from the archive. ``Settings.max_clock_lead`` prevents future timestamps from advancing the watermark.

The stream must have seen every reading in a period, so give it a dedicated mart and start it on the full history.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wattloom.functions import clock
from wattloom.functions.days import DayRanges
from wattloom.plans.repair import AffectedHours, recompute_hours
from wattloom.plans.runtime import replace_days
from wattloom.settings import DAY, DEFAULTS, HOUR, Settings
from wattloom.sources.mart import Mart
from wattloom.streaming.archive import ReadingArchive
from wattloom.streaming.clock_guard import AHEAD_OF_CLOCK_COLUMN, flag_future_timestamps


def _compute_cutoff(
    max_event_time: datetime, watermark: datetime | None, settings: Settings
) -> datetime:
    """Return the cutoff for closed periods: ``max_event_time`` minus the lag, but never before the watermark."""
    return (
        max(max_event_time - settings.lag, watermark)
        if watermark
        else max_event_time - settings.lag
    )


def roll_up_batch(
    batch: DataFrame,
    batch_id: int,
    archive: ReadingArchive,
    mart: Mart,
    settings: Settings,
) -> None:
    """Recompute the hours that a batch affects, and those that it closes for other meters."""
    extent = archive.add(batch, batch_id)
    if not extent.days:
        return
    watermark = mart.watermark(settings.rollup_job)
    cutoff = _compute_cutoff(extent.latest, watermark, settings)
    pending_readings = None
    if watermark and watermark < cutoff:
        pending_readings = archive.between(
            clock.floor_to(watermark, HOUR, settings.zone), cutoff
        )
    with AffectedHours(
        archive.of_batch(batch_id, extent.days), settings, pending_readings
    ) as affected_hours:
        recompute_hours(archive, mart, affected_hours, cutoff, settings)
    mart.move_watermark(settings.rollup_job, watermark, cutoff)
    archive.compact(batch_id, extent.days, clock.local_date(cutoff, settings.zone))


def _build_archive_writer(
    readings: DataFrame, archive: ReadingArchive, settings: Settings
) -> DataStreamWriter:
    return (
        flag_future_timestamps(readings, settings)
        .select(*archive.schema.names, AHEAD_OF_CLOCK_COLUMN)
        .writeStream
    )


def maintain_rollups(
    readings: DataFrame,
    archive: ReadingArchive,
    mart: Mart,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Build a streaming job that keeps the five aggregate tables up to date."""
    mart.create_tables()
    process_batch = partial(
        roll_up_batch, archive=archive, mart=mart, settings=settings
    )
    return _build_archive_writer(readings, archive, settings).foreachBatch(
        process_batch
    )


def close_days_of_batch(
    batch: DataFrame,
    batch_id: int,
    archive: ReadingArchive,
    mart: Mart,
    settings: Settings,
) -> None:
    """Write sessions for the days that a batch closes, and rewrite closed days that received late readings."""
    extent = archive.add(batch, batch_id)
    if not extent.days:
        return
    affected_days, zone = extent.days, settings.zone
    watermark = mart.watermark(settings.runtime_job)
    first_open_day = clock.local_date(
        _compute_cutoff(extent.latest, watermark, settings), zone
    )
    if watermark:
        affected_days |= DayRanges.between(
            clock.local_date(watermark, zone), first_open_day - DAY, zone
        )
    replace_days(archive, mart, affected_days.before(first_open_day), settings)
    mart.move_watermark(
        settings.runtime_job, watermark, clock.midnight(first_open_day, zone)
    )
    archive.compact(batch_id, extent.days, first_open_day)


def maintain_sessions(
    readings: DataFrame,
    archive: ReadingArchive,
    mart: Mart,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Build a streaming job that writes each day to the session table once it has closed.

    The archive needs only ``time``, ``meter_id``, ``device_type`` and ``pt``.
    """
    mart.create_tables()
    process_batch = partial(
        close_days_of_batch, archive=archive, mart=mart, settings=settings
    )
    return _build_archive_writer(readings, archive, settings).foreachBatch(
        process_batch
    )
