"""Select counter snapshots: the readings that represent a meter's counters at each hour boundary or midnight.

The snapshot is the latest reading at or before the boundary, falling back to the earliest reading after it. Either must
be within the tolerance. The whole reading is selected, even if its counters are null. Timestamp ties are broken by
ordering on the counters, nulls first.

Boundaries lie on a fixed grid, so a reading's candidate boundaries can be derived from its timestamp. This replaces a
range join with a filter that drops most readings and a single aggregation with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from wattloom.functions import periods
from wattloom.functions.energy import KWH_PER_UNIT, counter_delta, null_to_zero
from wattloom.schemas import ACTIVE_COUNTERS, BUCKET_KEY, COUNTERS
from wattloom.settings import DEFAULTS, HOUR, MICROSECOND, Settings


def reading_struct(counters: Sequence[str] = COUNTERS) -> Column:
    """Pack a reading's time and counters into a struct whose sort order is used for snapshot selection."""
    return struct("time", *counters)


def snapshot_at(
    boundary: Column | str, reading: Column, tolerance: timedelta
) -> Column:
    """Return an aggregate that selects the snapshot for ``boundary``, or null if no reading is within ``tolerance``."""
    offset = periods.micros_between(boundary, "time")
    tolerance_micros = periods.micros(tolerance)
    last_before = F.max(when(offset.between(-tolerance_micros, 0), reading))
    first_after = F.min(when(offset.between(1, tolerance_micros), reading))
    return coalesce(last_before, first_after)


def _candidate_hour_bounds(settings: Settings) -> tuple[Column, Column]:
    """Return a reading's first candidate hour start and an upper bound on its last, in epoch microseconds."""
    first_hour = unix_micros(
        periods.bucket_hour(
            periods.shift("time", -settings.tolerance - MICROSECOND), settings.zone
        )
    )
    return first_hour, unix_micros("time") + periods.micros(settings.tolerance)


def near_hour_boundary(settings: Settings) -> Column:
    """Return whether a reading is a snapshot candidate for an hour boundary."""
    first_hour, upper_bound = _candidate_hour_bounds(settings)
    return first_hour + periods.micros(HOUR) <= upper_bound


def explode_candidate_hours(
    readings: DataFrame, settings: Settings, *, near_boundary_only: bool = False
) -> DataFrame:
    """Explode each reading to one row per hour (``bucket_start``) that contains it or may use it as a snapshot."""
    if near_boundary_only:
        readings = readings.filter(near_hour_boundary(settings))
    hours = readings.withColumn(
        "bucket_start",
        explode(sequence(*_candidate_hour_bounds(settings), lit(periods.micros(HOUR)))),
    )
    return hours.withColumn("bucket_start", timestamp_micros("bucket_start"))


def explode_to_candidate_days(
    readings: DataFrame, settings: Settings, *, near_boundary_only: bool = False
) -> DataFrame:
    """Explode each reading to one row per local day (``bucket_start``) that contains it or may use it as a snapshot."""
    first_date = periods.local_date(
        periods.shift("time", -settings.tolerance - MICROSECOND), settings.zone
    )
    last_date = periods.local_date(
        periods.shift("time", settings.tolerance), settings.zone
    )
    if near_boundary_only:
        readings = readings.filter(first_date < last_date)
    days = readings.withColumn(
        "bucket_start", explode(sequence(unix_date(first_date), unix_date(last_date)))
    )
    return days.withColumn(
        "bucket_start",
        periods.midnight(date_from_unix_date("bucket_start"), settings.zone),
    )


def _aggregate_boundary_snapshots(
    candidates: DataFrame,
    bucket_end: Column,
    counters: Sequence[str],
    settings: Settings,
) -> DataFrame:
    reading = reading_struct(counters)
    return candidates.groupBy(*BUCKET_KEY).agg(
        snapshot_at("bucket_start", reading, settings.tolerance).alias("opening"),
        snapshot_at(bucket_end, reading, settings.tolerance).alias("closing"),
    )


def hour_snapshots(
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    counters: Sequence[str] = COUNTERS,
) -> DataFrame:
    """Return the ``opening`` and ``closing`` snapshots for each meter-hour that has at least one."""
    candidates = explode_candidate_hours(readings, settings, near_boundary_only=True)
    return _aggregate_boundary_snapshots(
        candidates, periods.shift("bucket_start", HOUR), counters, settings
    )


def day_snapshots(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ``opening`` and ``closing`` active counter snapshots for each meter-day that has at least one."""
    candidates = explode_to_candidate_days(readings, settings, near_boundary_only=True)
    return _aggregate_boundary_snapshots(
        candidates,
        periods.next_midnight("bucket_start", settings.zone),
        ACTIVE_COUNTERS,
        settings,
    )


def active_periods(readings: DataFrame, bucket: Column) -> DataFrame:
    """Return the ``sample_count`` for each meter and period with at least one reading."""
    return readings.groupBy(bucket.alias("bucket_start"), "meter_id").agg(
        count("*").alias("sample_count")
    )


def hourly_energy(
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    counters: Sequence[str] = ("impep",),
) -> DataFrame:
    """Compute the sample count and ``<counter>_delta`` for each meter-hour with a reading, without gauge aggregates."""
    hours = active_periods(readings, periods.bucket_hour("time", settings.zone))
    opening = col("opening")
    closing = col("closing")
    return hours.join(
        hour_snapshots(readings, settings, counters), list(BUCKET_KEY), "left"
    ).select(
        *hours.columns,
        *(
            counter_delta(opening, closing, name).alias(f"{name}_delta")
            for name in counters
        ),
    )


def day_counters(
    readings: DataFrame, settings: Settings = DEFAULTS, days: DataFrame | None = None
) -> DataFrame:
    """Return the active counters, in kWh, at the start and end of each meter-day with a reading.

    If ``days`` supplies the meter-days, ``readings`` only needs the rows within the tolerance of their boundaries.
    """
    if days is None:
        days = active_periods(readings, periods.bucket_day("time", settings.zone))
    return days.join(
        day_snapshots(readings, settings), list(BUCKET_KEY), "left"
    ).select(
        *BUCKET_KEY,
        *(
            (col(snapshot)[counter] * KWH_PER_UNIT).alias(f"{counter}_{suffix}")
            for counter in ACTIVE_COUNTERS
            for snapshot, suffix in (("opening", "start"), ("closing", "end"))
        ),
    )


def trace_boundary_snapshots(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the selected snapshot and its time offset for both boundaries of each meter-hour with a reading."""
    boundary_key = ["meter_id", "boundary"]
    hours = active_periods(readings, periods.bucket_hour("time", settings.zone))
    hour_bounds = array("bucket_start", periods.shift("bucket_start", HOUR))
    boundaries = hours.select(
        "meter_id", explode(hour_bounds).alias("boundary")
    ).distinct()
    snapshots = (
        explode_candidate_hours(readings, settings, near_boundary_only=True)
        .withColumnRenamed("bucket_start", "boundary")
        .filter(
            F.abs(periods.micros_between("boundary", "time"))
            <= periods.micros(settings.tolerance)
        )
        .groupBy(*boundary_key)
        .agg(
            count("*").alias("candidate_count"),
            snapshot_at(
                "boundary", reading_struct(ACTIVE_COUNTERS), settings.tolerance
            ).alias("snapshot"),
        )
    )
    return boundaries.join(snapshots, boundary_key, "left").select(
        *boundary_key,
        null_to_zero("candidate_count").alias("candidate_count"),
        col("snapshot.time").alias("snapshot_time"),
        periods.seconds_between("boundary", "snapshot.time").alias("offset_seconds"),
        *(
            (col("snapshot")[counter] * KWH_PER_UNIT).alias(f"{counter}_kwh")
            for counter in ACTIVE_COUNTERS
        ),
    )
