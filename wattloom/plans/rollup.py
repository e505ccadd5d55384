"""Incremental rollup job that keeps the five aggregate tables up to date.

Each run processes the entire pending range in one pass, regardless of its length. It also reprocesses the lookback
window before the watermark to pick up slightly late readings and finalize buckets that were open in the previous run.
Readings that arrive too late for the lookback window require :mod:`wattloom.plans.repair`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, timestamp_micros, unix_micros

from wattloom.functions import clock, periods
from wattloom.functions.days import DayRanges, HourRanges
from wattloom.functions.energy import null_to_zero
from wattloom.operators import rollups, snapshots
from wattloom.schemas import BUCKET_KEY
from wattloom.settings import DAY, DEFAULTS, FIVE_MINUTES, HOUR, MICROSECOND, Settings
from wattloom.sources.mart import (
    AGGREGATE_TABLES,
    DAILY,
    DAY_COUNTERS,
    FIVE_MINUTE,
    HOURLY,
    MONTHLY,
    TableUpsert,
    Mart,
    RowCounts,
    StaleRunError,
)
from wattloom.sources.readings import ReadingSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingRange:
    """The range to process in one run: buckets from ``start`` that end at or before ``cutoff``.

    ``readings`` covers ``start`` minus the snapshot tolerance through the run's ``as_of`` time. ``watermark`` is the
    stored watermark at the start of the run.
    """

    start: datetime
    cutoff: datetime
    readings: DataFrame
    watermark: datetime | None


def get_initial_watermark(
    source: ReadingSource, as_of: datetime, settings: Settings
) -> datetime:
    """Return a first run's start time: the earliest reading or, if none, ``as_of`` minus the backfill period."""
    return source.earliest() or as_of - settings.backfill


def lookback_start(changed_since: datetime, settings: Settings) -> datetime:
    """Return the first hour to recompute when data from ``changed_since`` onward may have changed."""
    hour = clock.floor_to(changed_since, HOUR, settings.zone)
    return clock.floor_to(hour - max(settings.lookback, HOUR), HOUR, settings.zone)


def get_pending_range(
    source: ReadingSource, mart: Mart, as_of: datetime, settings: Settings = DEFAULTS
) -> PendingRange | None:
    """Return the range pending at ``as_of``, based only on the stored watermark, or None if the mart is up to date."""
    as_of = clock.as_utc(as_of)
    cutoff = as_of - settings.lag
    watermark = mart.watermark(settings.rollup_job)
    if watermark and watermark >= cutoff:
        return None
    start = lookback_start(
        watermark or min(get_initial_watermark(source, as_of, settings), cutoff),
        settings,
    )
    return PendingRange(
        start,
        cutoff,
        source.fetch(start - settings.tolerance, as_of + MICROSECOND),
        watermark,
    )


def compute_closed_buckets(
    pending: PendingRange, settings: Settings = DEFAULTS
) -> list[TableUpsert]:
    """Build the upserts for the closed five-minute and hourly buckets in the pending range."""

    def in_closed_bucket(time_col: str, width: timedelta) -> Column:
        first_open_bucket = clock.floor_to(pending.cutoff, width, settings.zone)
        return periods.in_ranges(
            col(time_col),
            [(periods.instant(pending.start), periods.instant(first_open_bucket))],
        )

    five_minute = rollups.five_minute_rollup(
        pending.readings.filter(in_closed_bucket("time", FIVE_MINUTES)), settings
    )
    hourly = rollups.hourly_rollup(pending.readings, settings).filter(
        in_closed_bucket("bucket_start", HOUR)
    )
    hours = HourRanges.touched_by([(pending.start, pending.cutoff)], settings.zone)
    hours = replace(hours, open_since=lookback_start(pending.cutoff, settings))
    return [
        TableUpsert(FIVE_MINUTE, five_minute, hours),
        TableUpsert(HOURLY, hourly, hours),
    ]


def compute_midnight_counters(
    source: ReadingSource,
    mart: Mart,
    pending: PendingRange,
    settings: Settings = DEFAULTS,
) -> TableUpsert:
    """Build the counter upsert for every day that contains a pending reading or may use one as its closing snapshot.

    Stored rows identify the meters that reported earlier on those days, so for that earlier period only the readings
    around midnight are re-read.
    """
    zone = settings.zone
    tolerance = settings.tolerance
    fetch_start = pending.start - tolerance
    days = DayRanges.overlapping(fetch_start - MICROSECOND, pending.cutoff, zone)
    [(first_day, _)] = days.spans
    midnights = (clock.midnight(day, zone) for day in (first_day, first_day + DAY))
    windows = [
        (midnight - tolerance, min(midnight + tolerance + MICROSECOND, fetch_start))
        for midnight in midnights
    ]
    readings = source.within(
        [(start, end) for start, end in windows if start < end]
    ).unionByName(pending.readings)

    before_cutoff = pending.readings.filter(
        col("time") < periods.instant(pending.cutoff)
    )
    stored_keys = mart.read(DAY_COUNTERS, days).select(*BUCKET_KEY)
    meter_days = stored_keys.union(
        before_cutoff.select(periods.bucket_day("time", zone), "meter_id")
    ).distinct()
    return TableUpsert(
        DAY_COUNTERS, snapshots.day_counters(readings, settings, meter_days), days
    )


def upsert_pending(
    source: ReadingSource,
    mart: Mart,
    pending: PendingRange,
    settings: Settings = DEFAULTS,
) -> RowCounts:
    """Upsert the three tables derived directly from readings: five-minute, hourly and midnight counters."""
    return mart.upsert_all(
        [
            *compute_closed_buckets(pending, settings),
            compute_midnight_counters(source, mart, pending, settings),
        ]
    )


def _filter_to_changed_periods(
    df: DataFrame, changed: DataFrame | None, period: Column
) -> DataFrame:
    """Keep the rows of ``df`` that match ``changed`` on meter and ``period``, or all rows if ``changed`` is None."""
    if changed is None:
        return df
    changed_keys = changed.select("meter_id", period.alias("period")).distinct()
    return (
        df.withColumn("period", period)
        .join(changed_keys, ["meter_id", "period"], "left_semi")
        .drop("period")
    )


def roll_up_days(
    mart: Mart,
    days: DayRanges,
    settings: Settings = DEFAULTS,
    changed: DataFrame | None = None,
    months: DayRanges | None = None,
) -> RowCounts:
    """Recompute ``days`` from the hourly table, including estimates, then their months from the daily table.

    If ``changed`` (``meter_id``, ``bucket_start``) is provided, only the meter-days and meter-months of those rows are
    recomputed. ``months`` specifies additional days whose months are also recomputed.
    """
    mart.finish_writes(AGGREGATE_TABLES)
    row_counts = {DAILY.name: 0, MONTHLY.name: 0}
    if days:
        day = periods.bucket_day("bucket_start", settings.zone)
        # The hourly rows determine the output days. Five-minute rows are aggregated to one per day before the join.
        hourly = _filter_to_changed_periods(mart.read(HOURLY, days), changed, day)
        five_minute = mart.read(FIVE_MINUTE, days)
        row_counts[DAILY.name] = mart.upsert(
            DAILY, rollups.daily_rollup(hourly, five_minute, settings), days
        )
    if months := (days | (months or days)).whole_months():
        daily = _filter_to_changed_periods(
            mart.read(DAILY, months),
            changed,
            periods.bucket_month("bucket_start", settings.zone),
        )
        row_counts[MONTHLY.name] = mart.upsert(
            MONTHLY, rollups.monthly_rollup(daily, settings), months
        )
    return row_counts


def roll_up_range(
    mart: Mart, start: datetime, end: datetime, settings: Settings = DEFAULTS
) -> RowCounts:
    """Recompute the full days, then months, that have a stored hour overlapping the changed range or its lookback."""
    start = lookback_start(start, settings)
    end = clock.as_utc(end)
    hour = col("bucket_start")
    candidate_hours = mart.read(
        HOURLY, DayRanges.overlapping(start, end, settings.zone)
    )
    overlapping = candidate_hours.filter(
        (hour > periods.instant(start - HOUR)) & (hour < periods.instant(end))
    )
    return roll_up_days(
        mart, DayRanges.of_buckets(overlapping, settings.zone), settings
    )


def _upsert_and_roll_up(
    source: ReadingSource, mart: Mart, pending: PendingRange, settings: Settings
) -> RowCounts:
    row_counts = upsert_pending(source, mart, pending, settings)
    return row_counts | roll_up_days(
        mart,
        DayRanges.overlapping(pending.start, pending.cutoff, settings.zone),
        settings,
    )


def _reprocess_superseded_range(
    source: ReadingSource, mart: Mart, pending: PendingRange, settings: Settings
) -> None:
    """Reprocess a superseded run's range using the readings that were visible to the newer run.

    The superseded run may have overwritten the newer run's rows with stale ones that lack the latest readings and the
    next midnight's counters. Those rows are behind the watermark, so no scheduled run would reprocess them.
    """
    watermark = mart.watermark(settings.rollup_job)
    zone = settings.zone
    tolerance = settings.tolerance
    if watermark is None or watermark < pending.cutoff:
        return
    day_end = clock.midnight(clock.local_date(pending.cutoff, zone) + DAY, zone)
    readings = source.fetch(
        pending.start - tolerance,
        min(watermark + settings.lag, day_end + tolerance) + MICROSECOND,
    )
    log.warning(
        "%s was overtaken, and redoes %s to %s",
        settings.rollup_job,
        pending.start,
        pending.cutoff,
    )
    _upsert_and_roll_up(source, mart, replace(pending, readings=readings), settings)


def refresh_rollups(
    source: ReadingSource,
    mart: Mart,
    as_of: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> RowCounts:
    """Refresh the aggregate tables from the watermark up to ``as_of`` minus the lag, creating the mart if needed.

    The watermark is advanced last, so a failed run is safe to retry. A run superseded by a concurrent run leaves the
    watermark unchanged, reprocesses its own range as of the newer run's time and raises ``StaleRunError``. Returns the
    number of rows written per table.
    """
    mart.create_tables()
    pending = get_pending_range(source, mart, as_of or clock.now(), settings)
    if pending is None:
        mart.finish_writes(AGGREGATE_TABLES)
        log.info("%s is up to date", settings.rollup_job)
        return {table.name: 0 for table in AGGREGATE_TABLES}
    row_counts = _upsert_and_roll_up(source, mart, pending, settings)
    try:
        mart.move_watermark(settings.rollup_job, pending.watermark, pending.cutoff)
    except StaleRunError:
        _reprocess_superseded_range(source, mart, pending, settings)
        raise
    log.info(
        "%s covered %s to %s and wrote %s",
        settings.rollup_job,
        pending.start,
        pending.cutoff,
        row_counts,
    )
    return row_counts


def catch_up_rollups(
    source: ReadingSource, mart: Mart, settings: Settings = DEFAULTS
) -> RowCounts:
    """Run :func:`refresh_rollups` as of the latest reading. An empty source has nothing to process."""
    if latest := source.latest():
        return refresh_rollups(source, mart, latest, settings)
    mart.create_tables()
    return {table.name: 0 for table in AGGREGATE_TABLES}


def preview_backlog(
    source: ReadingSource,
    watermark: datetime | None,
    as_of: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the pending readings per chunk, including empty chunks. This is a dry run and writes nothing.

    Chunks start exactly at the watermark, and the last chunk is truncated at the cutoff.
    """
    as_of = clock.as_utc(as_of or clock.now())
    start = watermark or get_initial_watermark(source, as_of, settings)
    cutoff = as_of - settings.lag
    readings = source.between(start, cutoff)

    chunk_micros = periods.micros(settings.chunk)
    time_micros = unix_micros("time")
    counts = readings.groupBy(
        (time_micros - (time_micros - clock.to_micros(start)) % chunk_micros).alias(
            "id"
        )
    ).count()
    chunks = readings.sparkSession.range(
        clock.to_micros(start), clock.to_micros(cutoff), chunk_micros
    )
    window_start = timestamp_micros("id")
    return chunks.join(counts, "id", "left").select(
        window_start.alias("window_start"),
        least(
            periods.shift(window_start, settings.chunk), periods.instant(cutoff)
        ).alias("window_end"),
        null_to_zero("count").alias("reading_count"),
    )
