"""Derive device runtime from active power readings.

Within a local day, a reading above the threshold marks a device as on until its next reading or midnight, regardless of
the gap length. Machines get one row per run of consecutive on-readings. Utilities switch too irregularly for individual
runs to be meaningful, so they get one row per day with the total runtime. Other device types are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, coalesce, col, lit, when

from wattloom.functions import periods
from wattloom.functions.energy import is_on
from wattloom.operators.ordered import find_runs
from wattloom.schemas import MACHINE, SESSIONS, UTILITY
from wattloom.settings import DEFAULTS, Settings

_DEVICE_DAY_KEY = ("bucket_start", "meter_id", "device_type")


def _find_on_runs(
    readings: DataFrame, settings: Settings, *device_types: str
) -> DataFrame:
    states = readings.filter(col("device_type").isin(*device_types)).select(
        periods.bucket_day("time", settings.zone).alias("bucket_start"),
        "meter_id",
        "device_type",
        "time",
        is_on("pt", settings.on_threshold).alias("is_on"),
        col("pt").alias("pt_max"),
    )
    on_runs = find_runs(
        states,
        _DEVICE_DAY_KEY,
        ["is_on"],
        measures={"pt_max": F.max},
        keep=col("is_on"),
        slice_width=settings.slice_width,
    )
    stop_time = coalesce(
        "next_time", periods.next_midnight("bucket_start", settings.zone)
    )
    return on_runs.withColumns(
        {
            # On-runs and off-runs alternate, so every second run is a session.
            "session_no": ceil(col("run_no") / 2).cast("int"),
            "stop_time": stop_time,
            "running_seconds": periods.seconds_between("start_time", stop_time),
            "still_running": col("next_time").isNull(),
            "sample_count": col("reading_count").cast("int"),
        }
    ).select(*SESSIONS.names)


def _aggregate_sessions(on_runs: DataFrame, session_no: Column) -> DataFrame:
    return on_runs.groupBy(*_DEVICE_DAY_KEY, session_no.alias("session_no")).agg(
        F.min("start_time").alias("start_time"),
        F.max("stop_time").alias("stop_time"),
        (F.sum(periods.micros_between("start_time", "stop_time")) / 1e6).alias(
            "running_seconds"
        ),
        bool_or("still_running").alias("still_running"),
        F.sum("sample_count").cast("int").alias("sample_count"),
        F.max("pt_max").alias("pt_max"),
    )


def machine_sessions(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per machine session, numbered from 1 each day. Sessions open at midnight are ``still_running``."""
    return _find_on_runs(readings, settings, MACHINE)


def utility_days(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per utility and day on which it ran, with its first start, last stop and total runtime."""
    return _aggregate_sessions(_find_on_runs(readings, settings, UTILITY), lit(1))


def runtime_rows(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the session table rows (machine sessions and daily utility totals) in one pass over the readings."""
    session_no = when(col("device_type") == MACHINE, col("session_no")).otherwise(1)
    return _aggregate_sessions(
        _find_on_runs(readings, settings, MACHINE, UTILITY), session_no
    )


def switch_log(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the start time and duration of each device's on and off states. The current state has a null duration.

    Unlike sessions, the log is not split at midnight and includes every utility transition, exposing short cycling.
    """
    states = readings.filter(col("device_type").isin(MACHINE, UTILITY)).select(
        "meter_id",
        "device_type",
        "time",
        is_on("pt", settings.on_threshold).alias("is_on"),
    )
    return find_runs(
        states, ["meter_id", "device_type"], ["is_on"], slice_width=settings.slice_width
    ).select(
        "meter_id",
        "device_type",
        col("run_no").alias("switch_no"),
        col("start_time").alias("time"),
        "is_on",
        periods.seconds_between("start_time", "next_time").alias("held_seconds"),
    )
