"""Windowed aggregates of the reading stream, emitted once when the watermark has passed them.

Readings may be out of order by up to ``settings.lag``; Spark drops later ones whose window has been emitted, and the
job's report counts them. Use :mod:`wattloom.streaming.marts` if late readings must never be dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, window

from wattloom.functions import periods
from wattloom.functions.energy import in_peak
from wattloom.operators.rollups import five_minute_rollup
from wattloom.settings import (
    DEFAULTS,
    FIVE_MINUTES,
    MICROSECOND,
    QUARTER_HOUR,
    Settings,
)
from wattloom.streaming.clock_guard import drop_future_timestamps
from wattloom.streaming.progress import observe_window_counts


def _format_interval(duration: timedelta) -> str:
    return f"{periods.micros(duration)} microseconds"


def _apply_watermark(
    readings: DataFrame, first_window_end: Column, settings: Settings
) -> DataFrame:
    observed_readings = observe_window_counts(
        drop_future_timestamps(readings, settings), first_window_end
    )
    return observed_readings.withWatermark("time", _format_interval(settings.lag))


def closed_five_minute_buckets(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five-minute rollup as a stream of finalised buckets."""
    bucket_end = periods.shift(periods.bucket_5min("time"), FIVE_MINUTES)
    return five_minute_rollup(
        _apply_watermark(readings, bucket_end, settings), settings
    )


def demand_alerts(
    readings: DataFrame,
    limit_watts: float,
    window_size: timedelta = QUARTER_HOUR,
    slide: timedelta = FIVE_MINUTES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit an alert per meter and sliding window that is fully in the peak band and has mean power above the limit."""
    first_window_end = periods.shift(
        periods.floor_to(periods.shift("time", -window_size), slide),
        slide + window_size,
    )
    # Filter on time only. Spark would push a pt filter below the watermark, which failed reads must also advance.
    window_stats = (
        _apply_watermark(
            readings, when(in_peak("time", settings), first_window_end), settings
        )
        .filter(in_peak("time", settings))
        .groupBy(
            "meter_id",
            window("time", _format_interval(window_size), _format_interval(slide)),
        )
        .agg(
            count("pt").alias("sample_count"),
            avg("pt").alias("pt_avg"),
            F.max("pt").alias("pt_max"),
        )
        .select(
            "meter_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "sample_count",
            "pt_avg",
            "pt_max",
        )
    )
    in_peak_band = in_peak("window_start", settings) & in_peak(
        periods.shift("window_end", -MICROSECOND), settings
    )
    return window_stats.filter(in_peak_band & (col("pt_avg") > limit_watts))
