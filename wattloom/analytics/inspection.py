"""Diagnostic queries over raw readings and tables: what data arrived, when, and how late."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    struct,
    translate,
    trim,
    when,
)

from wattloom.functions import periods
from wattloom.functions.energy import tariff_band
from wattloom.operators.joins import with_group_aggregates
from wattloom.settings import DEFAULTS, HOUR, QUARTER_HOUR, Settings


def label_buckets(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Label each reading with its wall-clock times, time buckets and tariff band, for manual time zone checks.

    Columns ending in ``_wib`` are wall-clock times in the business time zone.
    """
    zone = settings.zone
    buckets = {
        "would_save_5min": periods.bucket_5min("time"),
        "would_save_1h": periods.bucket_hour("time", zone),
        "would_save_daily": periods.bucket_day("time", zone),
    }
    return readings.select(
        "meter_id",
        "device_type",
        col("time").alias("raw_timestamptz"),
        periods.wall_clock("time", "UTC").alias("raw_wall_utc"),
        periods.wall_clock("time", zone).alias("raw_wall_wib"),
        *(
            column
            for name, start in buckets.items()
            for column in (
                start.alias(name),
                periods.wall_clock(start, zone).alias(f"{name}_wib"),
            )
        ),
        tariff_band("time", settings).alias("tariff_band"),
    )


def _latest_first_order() -> list[Column]:
    return [desc_nulls_last(name) for name in ("time", "pt", "impep")]


def _filter_candidate_readings(
    readings: DataFrame, count: int, meter_id: str | None
) -> DataFrame:
    if count < 1:
        raise ValueError("count must be at least 1")
    return (
        readings if meter_id is None else readings.filter(col("meter_id") == meter_id)
    )


def get_latest_per_meter(
    readings: DataFrame, count: int = 10, meter_id: str | None = None
) -> DataFrame:
    """Return the latest ``count`` readings per meter, or for ``meter_id`` only, with a 1-based ``recency`` rank.

    For counts up to 1,000, Spark pushes the per-meter limit down to each scan task, ahead of the shuffle.
    """
    recency = row_number().over(
        Window.partitionBy("meter_id").orderBy(*_latest_first_order())
    )
    return (
        _filter_candidate_readings(readings, count, meter_id)
        .withColumn("recency", recency)
        .filter(col("recency") <= count)
    )


def get_latest_readings(
    readings: DataFrame, count: int = 10, meter_id: str | None = None
) -> DataFrame:
    """Return the latest ``count`` readings across all meters, or for ``meter_id`` only, newest first."""
    return (
        _filter_candidate_readings(readings, count, meter_id)
        .orderBy(*_latest_first_order(), "meter_id", "device_type")
        .limit(count)
    )


def find_meter_id_aliases(readings: DataFrame) -> DataFrame:
    """Find meter ids that differ from their most frequent variant, ``main_id``, only in ASCII case or space padding.

    All jobs match ids exactly, so readings recorded under an alias are missing from the actual meter's results.
    """
    id_stats = readings.groupBy("meter_id").agg(
        F.count("*").alias("reading_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    main_id_aggregate = {"main": (F.min, struct(-col("reading_count"), "meter_id"))}
    normalised_id = translate(trim("meter_id"), ascii_uppercase, ascii_lowercase)
    return (
        with_group_aggregates(
            id_stats.withColumn("spelling", normalised_id),
            "spelling",
            main_id_aggregate,
            "meter_id",
        )
        .select(
            "meter_id",
            col("main.meter_id").alias("main_id"),
            "reading_count",
            "first_time",
            "last_time",
        )
        .filter(col("meter_id") != col("main_id"))
    )


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, meter count and ``time`` or ``bucket_start`` range."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        time_column = "time" if "time" in df.columns else "bucket_start"
        return df.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            count_distinct("meter_id").alias("meter_count"),
            F.min(time_column).alias("earliest"),
            F.max(time_column).alias("latest"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarise_table(name, df) for name, df in tables.items()),
    )


def lookback_coverage(
    late_readings: DataFrame,
    lookback_hours: Sequence[int] = (1, 2, 6, 24, 72),
    run_interval: timedelta = QUARTER_HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the late readings that the scheduled rollup would include or miss, per local day and lookback.

    Each reading is compared with the watermark set by the last run before its ``arrived_at``.
    """
    watermark = periods.shift(
        periods.floor_to("arrived_at", run_interval), -settings.lag
    )
    lateness_micros = periods.micros_between(
        "time", periods.bucket_hour(watermark, settings.zone)
    )
    lateness_counts = late_readings.groupBy(
        periods.bucket_day("time", settings.zone).alias("bucket_start"),
        "meter_id",
        ceil(lateness_micros / periods.micros(HOUR)).alias("hours_needed"),
    ).count()

    is_missed = col("hours_needed") > col("lookback_hours")
    outcomes = {
        "absorbed": ~is_missed,
        "missed": is_missed,
        "unknown_arrival": is_missed.isNull(),
    }
    return (
        lateness_counts.withColumn(
            "lookback_hours", explode(lit(sorted(set(lookback_hours))))
        )
        .groupBy("bucket_start", "lookback_hours")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            ),
            count_distinct(when(is_missed, col("meter_id"))).alias("meters_missed"),
        )
    )
