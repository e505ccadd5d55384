"""Prevent readings with future timestamps from advancing a stream's event-time clock.

A stream's clock is the maximum event time it has seen, and it never decreases. One meter reporting next year's date
would therefore close every period permanently and make all valid readings late. With ``Settings.max_clock_lead`` set,
readings whose event time exceeds their arrival time by more than that are excluded and counted in the stream's report.

The arrival time is ``arrived_at`` if present, and otherwise the start time of the micro-batch. Spark stores the batch
timestamp in the checkpoint, so a replayed batch flags the same readings as the original run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from wattloom.functions import periods
from wattloom.settings import Settings
from wattloom.streaming.progress import observe_excluded_count

AHEAD_OF_CLOCK_COLUMN = "ahead_of_clock"


def flag_future_timestamps(readings: DataFrame, settings: Settings) -> DataFrame:
    """Add the boolean ``ahead_of_clock`` column, which is always false if ``max_clock_lead`` is unset."""
    if settings.max_clock_lead is None:
        return readings.withColumn(AHEAD_OF_CLOCK_COLUMN, lit(False))
    arrival_time = coalesce(
        *{"arrived_at"}.intersection(readings.columns), current_timestamp()
    )
    is_future = coalesce(
        col("time") > periods.shift(arrival_time, settings.max_clock_lead), lit(False)
    )
    return observe_excluded_count(
        readings.withColumn(AHEAD_OF_CLOCK_COLUMN, is_future),
        col(AHEAD_OF_CLOCK_COLUMN),
    )


def drop_future_timestamps(readings: DataFrame, settings: Settings) -> DataFrame:
    """Drop readings timestamped too far in the future. Dropped rows are counted and remain in their source files."""
    return (
        flag_future_timestamps(readings, settings)
        .filter(~col(AHEAD_OF_CLOCK_COLUMN))
        .drop(AHEAD_OF_CLOCK_COLUMN)
    )
