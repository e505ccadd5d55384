"""Corrections for readings that arrive or are withdrawn outside the rollup job's lookback window.

Such a reading affects its own buckets and, through a shared boundary snapshot, possibly the adjacent hour or day.
Only the affected meter-hours are replaced, so estimates elsewhere on the same day are preserved. Raw readings are
scanned only for those hours and the minutes around their day boundaries, regardless of how much of the day has elapsed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    unix_micros,
    when,
    xxhash64,
)

from wattloom.functions import clock, periods
from wattloom.functions.days import DayRanges, HourRanges
from wattloom.functions.energy import null_to_zero, total
from wattloom.operators import joins, rollups, snapshots
from wattloom.plans.rollup import roll_up_days
from wattloom.schemas import BUCKET_KEY
from wattloom.session import checkpoint, discard, stage, staging
from wattloom.settings import DEFAULTS, FIVE_MINUTES, HOUR, Settings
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
    Table,
)
from wattloom.sources.readings import MAX_PUSHDOWN_RANGES, ReadingSource

log = logging.getLogger(__name__)

# A meter's affected hours are encoded as one bitmask per block of this many hours.
_HOURS_PER_BLOCK = 64

# Size of one block in a broadcast table, excluding the meter id, and the size limit for that table.
_BYTES_PER_BLOCK = 80
MAX_BROADCAST_BYTES = 64 * 2**20


@dataclass(frozen=True)
class RepairResult:
    """Row counts written per table, and one row per hour whose sample count or energy changed."""

    written: RowCounts
    corrections: DataFrame


def _block_start_and_bitmask(hour: Column) -> tuple[Column, Column]:
    """Return the start of an hour's block in epoch microseconds, and a bitmask with only that hour's bit set."""
    epoch_micros = unix_micros(hour)
    micros_per_hour = periods.micros(HOUR)
    bit_index = (
        pmod(epoch_micros, _HOURS_PER_BLOCK * micros_per_hour) / micros_per_hour
    ).cast("int")
    return epoch_micros - bit_index * micros_per_hour, call_function(
        "shiftleft", lit(1).cast("long"), bit_index
    )


class AffectedHours:
    """The meter-hours that contain a changed reading, may use one as a snapshot, or contain ``pending_readings``.

    Pending readings are not new, but their buckets were still open. Use this class as a context manager to release the
    staged keys on exit.

    Rows are matched against bitmasks that each cover several days for one meter, so even a long backlog for a large
    fleet can be filtered map-side, without a shuffle.

    Attributes:
        keys: The ``bucket_start`` and ``meter_id`` of each affected hour.
        hours: The time ranges covering the affected hours.
        days: The days containing the affected hours.
    """

    def __init__(
        self,
        readings: DataFrame,
        settings: Settings,
        pending_readings: DataFrame | None = None,
    ) -> None:
        self._settings = settings
        hours = snapshots.explode_candidate_hours(
            readings.select("meter_id", "time"), settings
        ).select(*BUCKET_KEY)
        if pending_readings is not None:
            hours = hours.union(
                pending_readings.select(
                    periods.bucket_hour("time", settings.zone), "meter_id"
                )
            )
        self.keys = stage(hours.distinct())
        self._masks = stage(self._as_masks())
        size_aggs = F.count("*"), total(octet_length("mask_meter") + _BYTES_PER_BLOCK)
        self._mask_count, self._mask_bytes = self._masks.agg(*size_aggs).first()
        hour_starts = self.keys.select(unix_micros("bucket_start")).distinct().collect()
        ranges = [
            (start, start + HOUR)
            for start in (
                clock.from_micros(epoch_micros) for [epoch_micros] in hour_starts
            )
        ]
        self.hours = HourRanges.touched_by(
            clock.coalesce_ranges(ranges, MAX_PUSHDOWN_RANGES), settings.zone
        )
        self.days = DayRanges(settings.zone, self.hours.spans)

    def __enter__(self) -> AffectedHours:
        return self

    def __exit__(self, *_: object) -> None:
        discard(self.keys)
        discard(self._masks)

    def meter_days(self) -> DataFrame:
        """Return the affected meter-days, with ``at_midnight`` set if the day's first or last hour is affected."""
        zone = self._settings.zone
        hour = col("bucket_start")
        day = periods.bucket_day(hour, zone)
        next_day = periods.next_midnight(hour, zone)
        at_midnight = bool_or(
            (hour == day) | (periods.shift(hour, HOUR) >= next_day)
        ).alias("at_midnight")
        return self.keys.groupBy(day.alias("bucket_start"), "meter_id").agg(at_midnight)

    def select(self, buckets: DataFrame) -> DataFrame:
        """Filter hourly or five-minute rows to exactly those in an affected hour."""
        block_start, hour_bit = _block_start_and_bitmask(
            periods.bucket_hour("bucket_start", self._settings.zone)
        )
        masks = (
            broadcast(self._masks)
            if self._mask_bytes <= MAX_BROADCAST_BYTES
            else self._masks
        )
        same_block = (col("meter_id") == col("mask_meter")) & (
            block_start == col("block")
        )
        return buckets.join(
            masks, same_block & (hour_bit.bitwiseAND(col("own")) != 0), "left_semi"
        )

    def narrow(self, readings: DataFrame, *, with_snapshots: bool = False) -> DataFrame:
        """Prefilter readings to the affected hours, optionally including their snapshot candidates.

        This reduces work before :meth:`select`, and the result may contain extra rows.
        """
        if self._mask_count > joins.MAX_BROADCAST_KEYS:
            return readings
        block_start, hour_bit = _block_start_and_bitmask(
            periods.bucket_hour("time", self._settings.zone)
        )
        masks = self._masks.select(
            xxhash64("mask_meter", "block").alias("block_hash"), "own", "nearby"
        )
        filter_mask = col("own")
        if with_snapshots:
            filter_mask = when(
                snapshots.near_hour_boundary(self._settings), col("nearby")
            ).otherwise(filter_mask)
        same_block = xxhash64("meter_id", block_start) == col("block_hash")
        return readings.join(
            broadcast(masks),
            same_block & (hour_bit.bitwiseAND(filter_mask) != 0),
            "left_semi",
        )

    def _as_masks(self) -> DataFrame:
        """Build two bitmasks per meter and block.

        ``own`` marks the affected hours, and ``nearby`` marks the hours that may contain their snapshots.
        """
        padding = (self._settings.tolerance // HOUR + 1) * HOUR
        first_hour = periods.shift("bucket_start", -padding)
        last_hour = periods.shift("bucket_start", padding)
        block_start, hour_bit = _block_start_and_bitmask(col("hour"))
        affected_bit = when(col("hour") == col("bucket_start"), hour_bit).otherwise(0)
        return (
            periods.explode_time_steps(self.keys, "hour", first_hour, last_hour, HOUR)
            .groupBy(col("meter_id").alias("mask_meter"), block_start.alias("block"))
            .agg(bit_or(affected_bit).alias("own"), bit_or(hour_bit).alias("nearby"))
        )


def _find_stale_counter_days(
    mart: Mart, affected: AffectedHours, reported: DataFrame, settings: Settings
) -> DataFrame:
    """Return the meter-days whose midnight counter row is missing or may be stale.

    A new row is needed when ``reported``, the readings in the affected hours, includes the day's first reading. An
    existing row can only be changed by a reading near a day boundary. The rest of the day is therefore never scanned,
    and most streaming micro-batches have nothing to refresh.
    """
    join_keys = list(BUCKET_KEY)
    meter_days = affected.meter_days()
    stored_days = mart.read(DAY_COUNTERS, affected.days).select(
        *join_keys, lit(True).alias("stored")
    )
    reported_days = reported.select(
        periods.bucket_day("time", settings.zone), "meter_id", lit(False)
    )
    candidate_days = (
        stored_days.union(reported_days)
        .groupBy(*join_keys)
        .agg(F.max("stored").alias("stored"))
    )
    return (
        candidate_days.join(meter_days, join_keys)
        .filter("at_midnight OR NOT stored")
        .select(*join_keys)
    )


def recompute_hours(
    source: ReadingSource,
    mart: Mart,
    affected: AffectedHours,
    cutoff: datetime,
    settings: Settings = DEFAULTS,
) -> RowCounts:
    """Recompute the aggregates for the affected hours, limited to buckets closed by ``cutoff``."""
    hours, margin = affected.hours, settings.tolerance
    if not hours:
        return {table.name: 0 for table in AGGREGATE_TABLES}

    def filter_closed(buckets: DataFrame, width: timedelta) -> DataFrame:
        return affected.select(
            buckets.filter(col("bucket_start") <= periods.instant(cutoff - width))
        )

    readings = source.around(hours.ranges(), margin)
    hour_readings = affected.narrow(readings.filter(hours.covers("time")))
    padded_readings = affected.narrow(readings, with_snapshots=True)
    upserts = [
        TableUpsert(
            FIVE_MINUTE,
            filter_closed(
                rollups.five_minute_rollup(hour_readings, settings), FIVE_MINUTES
            ),
            hours,
        ),
        TableUpsert(
            HOURLY,
            filter_closed(rollups.hourly_rollup(padded_readings, settings), HOUR),
            hours,
        ),
    ]
    with staging() as stage_df:
        stale_keys = stage_df(
            _find_stale_counter_days(
                mart,
                affected,
                hour_readings.filter(col("time") < periods.instant(cutoff)),
                settings,
            )
        )
        if days := DayRanges.of_buckets(stale_keys, settings.zone):
            midnight_readings = source.around(
                [(midnight, midnight) for midnight in days.midnights()], margin
            )
            upserts.append(
                TableUpsert(
                    DAY_COUNTERS,
                    snapshots.day_counters(midnight_readings, settings, stale_keys),
                    days,
                )
            )
        written = mart.upsert_all(upserts)
    return (
        {DAY_COUNTERS.name: 0}
        | written
        | roll_up_days(mart, affected.days, settings, affected.keys)
    )


def drop_emptied_periods(
    source: ReadingSource,
    mart: Mart,
    withdrawn: DataFrame,
    settings: Settings = DEFAULTS,
) -> RowCounts:
    """Delete aggregate rows derived solely from ``withdrawn`` readings, which must already be removed from the source.

    Estimates and their daily and monthly rows are preserved. Call :func:`recompute_hours` afterwards to update the
    remaining rows. Returns the number of now-empty periods per table.
    """
    zone = settings.zone
    days = DayRanges.listed_in(withdrawn, periods.local_date("time", zone), zone)
    if not days:
        return {table.name: 0 for table in AGGREGATE_TABLES}
    bucket_fns = (periods.bucket_hour, periods.bucket_day, periods.bucket_month)
    to_hour, to_day, to_month = (partial(fn, zone=zone) for fn in bucket_fns)

    def delete_empty(
        table: Table,
        bucket_fn: Callable[[str], Column],
        remaining: DataFrame,
        day_ranges: DayRanges = days,
    ) -> RowCounts:
        withdrawn_keys, remaining_keys = (
            df.select(bucket_fn("time").alias("bucket_start"), "meter_id")
            for df in (withdrawn, remaining)
        )
        empty_keys = stage(
            withdrawn_keys.distinct().join(
                remaining_keys.distinct(), list(BUCKET_KEY), "left_anti"
            )
        )
        if count := empty_keys.count():
            mart.delete(table, empty_keys, day_ranges)
        discard(empty_keys)
        return {table.name: count}

    def read_buckets(table: Table, day_ranges: DayRanges = days) -> DataFrame:
        return mart.read(table, day_ranges).withColumnRenamed("bucket_start", "time")

    readings = source.within(days.ranges()).select("time", "meter_id")
    months = days.whole_months()
    dropped = delete_empty(FIVE_MINUTE, periods.bucket_5min, readings) | delete_empty(
        DAY_COUNTERS, to_day, readings
    )
    dropped |= delete_empty(
        HOURLY,
        to_hour,
        readings.union(
            read_buckets(HOURLY).filter("sample_count = 0").select(readings.columns)
        ),
    )
    dropped |= delete_empty(DAILY, to_day, read_buckets(HOURLY))
    return dropped | delete_empty(
        MONTHLY, to_month, read_buckets(DAILY, months), months
    )


def get_rollup_watermark(mart: Mart, settings: Settings) -> datetime:
    """Return the rollup job's watermark, which is the cutoff for corrections."""
    watermark = mart.watermark(settings.rollup_job)
    if watermark is None:
        raise ValueError(
            f"{settings.rollup_job} has never run on this mart, so there is nothing to correct"
        )
    return watermark


def repair_late_readings(
    source: ReadingSource, mart: Mart, late: DataFrame, settings: Settings = DEFAULTS
) -> RepairResult:
    """Correct the mart for ``late`` readings of any age. The readings must already be in the source.

    The watermark is unchanged, and buckets beyond it are left to the next scheduled run.
    """
    watermark = get_rollup_watermark(mart, settings)

    def read_hourly_metrics(prefix: str) -> DataFrame:
        hours = affected.select(mart.read(HOURLY, affected.hours))
        samples = col("sample_count")
        kwh = F.round("impep_delta", 4)
        return hours.select(
            *BUCKET_KEY, samples.alias(f"{prefix}_samples"), kwh.alias(f"{prefix}_kwh")
        )

    with AffectedHours(late, settings) as affected:
        old_metrics = checkpoint(read_hourly_metrics("old"))
        written = recompute_hours(source, mart, affected, watermark, settings)
        corrections = checkpoint(
            read_hourly_metrics("new")
            .join(old_metrics, list(BUCKET_KEY), "left")
            .select(
                *BUCKET_KEY,
                null_to_zero("old_samples").alias("old_samples"),
                "new_samples",
                "old_kwh",
                "new_kwh",
            )
            .filter(
                (col("old_samples") != col("new_samples"))
                | ~col("old_kwh").eqNullSafe(col("new_kwh"))
            )
        )
    log.info("repaired %d days and wrote %s", len(affected.days), written)
    return RepairResult(written, corrections)
