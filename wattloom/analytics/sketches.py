"""Percentiles and distinct counts of raw readings, from summaries whose size does not grow with the readings."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    kll_sketch_merge_double,
    least,
    lit,
    nanvl,
    percentile_approx,
    when,
    xxhash64,
)

from wattloom.functions import periods
from wattloom.functions.energy import is_on, tariff_band
from wattloom.schemas import PHASE_VOLTAGES
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources import folders

# A power percentile is off by at most one part in this many of the ranks.
RANK_ACCURACY = 1000

# KLL sketches of this size are hardly ever off by more than 0.5 percent of the ranks, and take some 15 kB.
KLL_SIZE = 600

# HyperLogLog sketches with two to this power of buckets have a standard error of 0.8 percent.
HLL_BITS = 14


def power_percentiles(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Approximate median, 95th and 99th percentile of power per meter and tariff band, which spikes do not distort."""
    percents = (50, 95, 99)
    quantiles = percentile_approx(
        "pt", [percent / 100 for percent in percents], RANK_ACCURACY
    )
    return (
        readings.filter(col("pt").isNotNull())
        .groupBy("meter_id", tariff_band("time", settings).alias("tariff_band"))
        .agg(
            count("*").alias("reading_count"),
            *(
                quantiles[index].alias(f"pt_p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def daily_voltage_summaries(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """One mergeable summary of the three phase voltages per meter-day: count, extremes and a quantile sketch."""
    day = periods.bucket_day("time", settings.zone).alias("bucket_start")
    # The sketch would skip NaN, which ranks above every number everywhere else.
    by_phase = [
        kll_sketch_agg_double(nanvl(phase, lit(math.inf)), KLL_SIZE)
        for phase in PHASE_VOLTAGES
    ]
    return (
        readings.filter(coalesce(*PHASE_VOLTAGES).isNotNull())
        .groupBy(day, "meter_id")
        .agg(
            sum(count(phase) for phase in PHASE_VOLTAGES).alias("value_count"),
            F.min(least(*PHASE_VOLTAGES)).alias("volts_min"),
            F.max(greatest(*PHASE_VOLTAGES)).alias("volts_max"),
            reduce(kll_sketch_merge_double, by_phase).alias("sketch"),
        )
    )


def store_daily_summaries(
    summaries: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write summaries to a table, replacing the days that they cover, and return the whole table."""
    days = summaries.withColumn(
        "day", periods.local_date("bucket_start", settings.zone)
    ).hint("rebalance", "day")
    folders.overwrite_partitions(days, path, "day")
    return folders.read_partitions(
        summaries.sparkSession, path, summaries.schema, "day"
    )


def monthly_voltage_percentiles(
    summaries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Exact extremes and approximate percentiles of each meter-month's voltage, from daily summaries alone."""
    month = periods.bucket_month("bucket_start", settings.zone).alias("bucket_start")
    sketch = kll_merge_agg_double("sketch", KLL_SIZE)
    return summaries.groupBy(month, "meter_id").agg(
        F.sum("value_count").alias("value_count"),
        F.min("volts_min").alias("volts_min"),
        F.max("volts_max").alias("volts_max"),
        *(
            kll_sketch_get_quantile_double(sketch, lit(percent / 100)).alias(
                f"volts_p{percent:02}"
            )
            for percent in (5, 50, 95)
        ),
    )


def active_meters(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Approximate numbers of running meters and of work cycles per hour, day and month.

    Readings are sketched once, by hour; days and months are unions of those sketches.
    """
    zone = settings.zone
    ids = {"meter_count": "meter_id", "cycle_count": "cycle_id"}
    hours = (
        readings.filter(is_on("pt", settings.on_threshold))
        .groupBy(periods.bucket_hour("time", zone).alias("hour"))
        .agg(
            count("*").alias("on_readings"),
            # Ids are hashed first because the sketch would ignore an empty one.
            *(
                hll_sketch_agg(
                    when(isnotnull(column), xxhash64(column)), HLL_BITS
                ).alias(name)
                for name, column in ids.items()
            ),
        )
    )
    return (
        hours.withColumns(
            {
                "day": periods.bucket_day("hour", zone),
                "month": periods.bucket_month("hour", zone),
            }
        )
        .unpivot(
            ["on_readings", *ids], ["hour", "day", "month"], "grain", "bucket_start"
        )
        .groupBy("grain", "bucket_start")
        .agg(
            F.sum("on_readings").alias("on_readings"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in ids),
        )
    )
