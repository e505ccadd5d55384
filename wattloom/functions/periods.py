"""Column expressions for time bucketing and local date/time fields.

All functions use epoch microseconds and explicit time zones, so results do not depend on the Spark session time zone
or the system time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    explode,
    floor,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from wattloom.functions import clock
from wattloom.settings import DAY, FIVE_MINUTES, HOUR, MICROSECOND


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def instant(moment: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(clock.to_micros(moment)))


def shift(time: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(time) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def in_ranges(value: Column, ranges: Sequence[tuple[Column, Column]]) -> Column:
    """Check whether a value is in any of the half-open ranges. Supports Parquet and JDBC predicate pushdown."""
    if not ranges:
        return lit(False)
    if len(ranges) == 1:
        start, end = ranges[0]
        return (value >= start) & (value < end)
    middle = len(ranges) // 2
    return in_ranges(value, ranges[:middle]) | in_ranges(value, ranges[middle:])


def floor_to(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval`` since the epoch."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, micros(interval)))


def ceil_to(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` up to a multiple of ``interval`` since the epoch."""
    return floor_to(shift(time, interval - MICROSECOND), interval)


def explode_time_steps(
    df: DataFrame,
    output_column: str,
    first: Column | str,
    last: Column | str,
    step: timedelta,
) -> DataFrame:
    """Explode each row into one per ``step`` from ``first`` through ``last``, with the time in ``output_column``."""
    start = unix_micros(first)
    stop = unix_micros(last)
    micros_array = when(start <= stop, sequence(start, stop, lit(micros(step))))
    return df.withColumn(output_column, explode(micros_array)).withColumn(
        output_column, timestamp_micros(output_column)
    )


def wall_micros(time: Column | str, zone: str) -> Column:
    """Return the wall-clock time in ``zone`` as microseconds since 1970-01-01 00:00 local time."""
    return unix_micros(from_utc_timestamp(time, zone))


def wall_clock(time: Column | str, zone: str) -> Column:
    """Return the wall-clock time in ``zone`` as a ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", wall_micros(time, zone), lit("1970-01-01").cast("timestamp_ntz")
    )


def local_hour(time: Column | str, zone: str) -> Column:
    """Return the local hour of day, from 0 to 23."""
    return (pmod(wall_micros(time, zone), micros(DAY)) / micros(HOUR)).cast("int")


def local_date(time: Column | str, zone: str) -> Column:
    """Return the date of a timestamp in ``zone``."""
    local_seconds = unix_seconds(from_utc_timestamp(time, zone))
    return date_from_unix_date(floor(local_seconds / DAY.total_seconds()).cast("int"))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday of a date, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def at_hour(day: Column | str, hour: Column | int, zone: str) -> Column:
    """Return the start timestamp of a local hour on the given date."""
    return to_utc_timestamp(
        timestamp_seconds((unix_date(day).cast("long") * 24 + hour) * 3600), zone
    )


def midnight(day: Column | str, zone: str) -> Column:
    """Return the start timestamp of ``day`` in ``zone``."""
    return at_hour(day, 0, zone)


def next_midnight(time: Column | str, zone: str) -> Column:
    """Return the end of the local day, accounting for 23- and 25-hour days at DST transitions."""
    return midnight(date_add(local_date(time, zone), 1), zone)


def bucket_5min(time: Column | str) -> Column:
    """Return the start of the five-minute bucket. No zone is needed, as UTC offsets are multiples of 15 minutes."""
    return floor_to(time, FIVE_MINUTES)


def bucket_hour(time: Column | str, zone: str) -> Column:
    """Return the start of the local hour. The hour repeated when DST ends produces two buckets."""
    return timestamp_micros(
        unix_micros(time) - pmod(wall_micros(time, zone), micros(HOUR))
    )


def bucket_day(time: Column | str, zone: str) -> Column:
    """Return the start of the local day."""
    return midnight(local_date(time, zone), zone)


def bucket_month(time: Column | str, zone: str) -> Column:
    """Return the start of the local calendar month."""
    return midnight(trunc(local_date(time, zone), "month"), zone)


def explode_hours(
    df: DataFrame, output_column: str, start: str, end: str, zone: str
) -> DataFrame:
    """Explode each row into one per local hour that overlaps its ``[start, end)`` interval."""
    return explode_time_steps(
        df, output_column, bucket_hour(start, zone), shift(end, -MICROSECOND), HOUR
    )


def micros_in_hour(
    start: Column | str, end: Column | str, hour_start: Column | str
) -> Column:
    """Return the microseconds of an interval that fall within the given hour. Assumes the two overlap."""
    return micros_between(
        greatest(start, hour_start), least(end, shift(hour_start, HOUR))
    )
