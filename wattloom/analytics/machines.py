"""Machine analytics: energy per session and per running hour, utilisation, concurrency and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    try_divide,
    when,
)

from wattloom.functions import periods
from wattloom.functions.energy import (
    KWH_PER_UNIT,
    null_to_zero,
    counter_increase,
    tariff_band,
    total,
)
from wattloom.operators.ordered import (
    as_of_join,
    choose_slice_width,
    cumulative_window,
    with_slice,
)
from wattloom.operators.runtime import machine_sessions
from wattloom.schemas import BUCKET_KEY, DEVICE_TYPES, MACHINE
from wattloom.settings import DEFAULTS, QUARTER_HOUR, Settings

_DEVICE_KEY = ("meter_id", "device_type")
_SESSION_KEY = (*BUCKET_KEY, "session_no")


def _aggregate_slices(
    readings: DataFrame, thresholds: Sequence[int], settings: Settings
) -> DataFrame:
    """Compute the boundary readings and per-threshold partial aggregates for each device and time slice."""
    watts = null_to_zero("pt")
    # Timestamp ties are ordered by ascending power: the lowest may stop a device, the highest sets its final state.
    per_timestamp = (
        readings.filter(col("device_type").isin(*DEVICE_TYPES))
        .groupBy(*_DEVICE_KEY, "time")
        .agg(
            F.min(watts).alias("lowest"),
            F.max(watts).alias("highest"),
            *(
                count_if(watts > threshold).alias(f"above_{index}")
                for index, threshold in enumerate(thresholds)
            ),
        )
    )

    def aggregate_for_threshold(index: int, threshold: int) -> Column:
        ends_on = col("highest") > threshold
        was_on = coalesce(
            (col("before") > threshold) & (col("lowest") > threshold), lit(False)
        )
        return struct(
            lit(threshold).alias("threshold_watts"),
            count_if(ends_on & ~was_on).alias("starts"),
            F.sum(f"above_{index}").alias("on_readings"),
            total(periods.micros_between("time", "next_time"), ends_on).alias(
                "on_micros"
            ),
        )

    slice_window = Window.partitionBy("slice", *_DEVICE_KEY, "day_end").orderBy("time")
    return (
        with_slice(per_timestamp, settings.slice_width)
        .withColumn("day_end", periods.next_midnight("time", settings.zone))
        .withColumns(
            {
                "before": lag("highest").over(slice_window),
                "next_time": lead("time").over(slice_window),
            }
        )
        .groupBy("slice", *_DEVICE_KEY, "day_end")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            min_by("lowest", "time").alias("first_watts"),
            max_by("highest", "time").alias("last_watts"),
            array(
                *(
                    aggregate_for_threshold(index, threshold)
                    for index, threshold in enumerate(thresholds)
                )
            ).alias("tallies"),
        )
    )


def threshold_sweep(
    readings: DataFrame,
    thresholds: Sequence[int] = (0, 5, 20, 50, 1000),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each device's start count, on-reading count and running time for each power-on threshold.

    Readings are sorted once per slice, and all thresholds share that sort.
    """
    slices = _aggregate_slices(readings, sorted(set(thresholds)), settings)

    # At slice boundaries, a device that was already on is not a new start, and one left on runs until the next reading.
    day_window = Window.partitionBy(*_DEVICE_KEY, "day_end").orderBy("slice")
    tail_micros = periods.micros_between(
        "last_time", coalesce(lead("first_time").over(day_window), "day_end")
    )
    threshold = col("threshold_watts")
    is_continuation = (col("before") > threshold) & (col("first_watts") > threshold)
    return (
        slices.withColumns(
            {"before": lag("last_watts").over(day_window), "tail": tail_micros}
        )
        .select("*", inline("tallies"))
        .groupBy(*_DEVICE_KEY, "threshold_watts")
        .agg(
            (F.sum("starts") - count_if(is_continuation)).alias("starts"),
            F.sum("on_readings").alias("on_readings"),
            (
                (F.sum("on_micros") + total("tail", col("last_watts") > threshold))
                / 1e6
            ).alias("running_seconds"),
        )
    )


def session_energy(
    readings: DataFrame,
    max_age: timedelta = QUARTER_HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each machine session's energy as the increase in the import counter from start to stop.

    Each endpoint uses the latest counter value no older than ``max_age``; if there is none, the energy is null.
    """
    counters = (
        readings.filter((col("device_type") == MACHINE) & col("impep").isNotNull())
        .groupBy("meter_id", "time")
        .agg(F.max("impep").alias("impep"))
    )
    endpoints = machine_sessions(readings, settings).select(
        *_SESSION_KEY, explode(array("start_time", "stop_time")).alias("time")
    )
    return (
        as_of_join(
            endpoints,
            counters,
            ["meter_id"],
            "impep",
            max_age=max_age,
            slice_width=settings.slice_width,
        )
        .groupBy(*_SESSION_KEY)
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("stop_time"),
            (
                counter_increase(min_by("impep", "time"), max_by("impep", "time"))
                * KWH_PER_UNIT
            ).alias("kwh"),
        )
    )


def energy_and_runtime(
    hourly: DataFrame, sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine energy and running time per meter-day. ``found_in`` indicates which inputs contain that meter-day."""
    day = periods.bucket_day("bucket_start", settings.zone).alias("bucket_start")
    combined = hourly.select(
        day, "meter_id", "impep_delta", lit(False).alias("is_session")
    ).unionByName(
        sessions.select(
            day, "meter_id", "running_seconds", lit(True).alias("is_session")
        ),
        allowMissingColumns=True,
    )
    kwh = F.sum("impep_delta")
    running_hours = total("running_seconds") / 3600
    found_in = when(bool_and("is_session"), "runtime_only").when(
        bool_or("is_session"), "both"
    )
    return combined.groupBy(*BUCKET_KEY).agg(
        kwh.alias("kwh"),
        count_if("is_session").cast("int").alias("session_count"),
        running_hours.alias("running_hours"),
        try_divide(kwh, running_hours).alias("kwh_per_running_hour"),
        found_in.otherwise("energy_only").alias("found_in"),
    )


def merge_sessions_across_midnight(
    sessions: DataFrame,
    max_delay: timedelta = QUARTER_HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge machine sessions that were split at midnight, keeping the key of each merged session's first segment.

    A day's last session, if still running, is merged with the next day's first if that starts within ``max_delay`` of
    midnight. Continuations are resolved on one row per meter-day, regardless of the number of sessions.
    """
    sessions = sessions.filter(col("device_type") == MACHINE)
    starts_early = (col("session_no") == 1) & (
        col("start_time") <= periods.shift("bucket_start", max_delay)
    )
    meter_days = sessions.groupBy(*BUCKET_KEY).agg(
        bool_or(starts_early).alias("starts_early"),
        F.max("session_no").alias("last_no"),
        max_by("still_running", "session_no").alias("ends_running"),
    )

    window = Window.partitionBy("meter_id").orderBy("bucket_start")
    continuation_day = when(
        col("ends_running"), periods.next_midnight("bucket_start", settings.zone)
    )
    was_running = lag(continuation_day).over(window) == col("bucket_start")
    is_continuation = coalesce(was_running & col("starts_early"), lit(False))
    has_only_continuation = col("continued") & (col("last_no") == 1)
    head_key = when(
        ~has_only_continuation,
        struct("bucket_start", col("last_no").alias("session_no")),
    )
    continuations = (
        meter_days.withColumn("continued", is_continuation)
        .withColumn(
            "head",
            last(head_key, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("continued")
        .select(*BUCKET_KEY, lit(1).alias("session_no"), "head")
    )

    return (
        sessions.join(continuations, list(_SESSION_KEY), "left")
        .groupBy(
            coalesce("head.bucket_start", "bucket_start").alias("bucket_start"),
            "meter_id",
            coalesce("head.session_no", "session_no").alias("session_no"),
        )
        .agg(
            min_by("start_time", "bucket_start").alias("start_time"),
            max_by("stop_time", "bucket_start").alias("stop_time"),
            max_by("still_running", "bucket_start").alias("still_running"),
            count("*").cast("int").alias("piece_count"),
            F.sum("running_seconds").alias("running_seconds"),
            F.max("pt_max").alias("pt_max"),
        )
    )


def _filter_positive_duration_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(
        (col("device_type") == MACHINE) & (col("stop_time") > col("start_time"))
    )


def hourly_utilisation(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each machine's running time and start count for every hour it ran, with the hour's tariff band."""
    return (
        periods.explode_hours(
            _filter_positive_duration_sessions(sessions),
            "hour_start",
            "start_time",
            "stop_time",
            settings.zone,
        )
        .groupBy(
            "hour_start",
            "meter_id",
            tariff_band("hour_start", settings).alias("tariff_band"),
        )
        .agg(
            (
                F.sum(periods.micros_in_hour("start_time", "stop_time", "hour_start"))
                / 1e6
            ).alias("running_seconds"),
            count_if(col("start_time") >= col("hour_start"))
            .cast("int")
            .alias("starts"),
        )
    )


def _aggregate_peak_concurrency(
    partials: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Merge consecutive partial concurrency aggregates into one per group. The output can be merged again.

    In each row, ``change`` is the net change in running machines and ``peak`` is the maximum relative to the initial
    count, first reached at ``first_at``. The time at that peak is ``peak_micros``, plus the gap from ``last_time`` to
    the next row's ``first_time`` if the row ends at its peak.
    """
    group_window = Window.partitionBy(*group_keys)
    time_window = group_window.orderBy("first_time")
    change, peak = col("change"), col("peak")
    gap_micros = when(
        change == peak,
        periods.micros_between("last_time", lead("first_time").over(time_window)),
    )
    concurrency_levels = partials.withColumns(
        {
            "level": F.sum(change).over(cumulative_window(time_window)) - change + peak,
            "held": col("peak_micros") + null_to_zero(gap_micros),
        }
    )
    is_at_peak = col("at_top")
    return (
        concurrency_levels.withColumn(
            "at_top", col("level") == F.max("level").over(group_window)
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("starts").alias("starts"),
            F.sum(change).alias("change"),
            F.max("level").alias("peak"),
            F.min(when(is_at_peak, col("first_at"))).alias("first_at"),
            total("held", is_at_peak).alias("peak_micros"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def daily_peak_concurrency(
    sessions: DataFrame, slice_width: timedelta | None = None
) -> DataFrame:
    """Return each day's peak number of concurrently running machines, its first occurrence and its total duration.

    Fleet-wide start and stop events are aggregated in two stages, per short time slice and then per day, so no
    single task has to sort a full day of events.
    """
    events = _filter_positive_duration_sessions(sessions).select(
        "bucket_start",
        stack(lit(2), "start_time", lit(1), "stop_time", lit(-1)).alias(
            "time", "change"
        ),
    )
    per_timestamp = events.groupBy("bucket_start", "time").agg(
        count_if(col("change") > 0).alias("starts"), F.sum("change").alias("change")
    )
    # Use narrower slices than for a meter: the fleet is a single series with events skewed towards shift changes.
    partials = with_slice(
        per_timestamp, slice_width or choose_slice_width(sessions.sparkSession) / 20
    ).withColumns(
        {
            "peak": col("change"),
            "peak_micros": lit(0),
            **dict.fromkeys(("first_at", "first_time", "last_time"), col("time")),
        }
    )
    return _aggregate_peak_concurrency(
        _aggregate_peak_concurrency(partials, ["slice", "bucket_start"]),
        ["bucket_start"],
    ).select(
        "bucket_start",
        col("starts").alias("session_count"),
        col("peak").alias("max_running"),
        "first_at",
        (col("peak_micros") / 1e6).alias("seconds_at_max"),
    )
