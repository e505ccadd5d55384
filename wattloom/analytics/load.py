"""Load analytics: fleet load curve, per-meter peak demand, weekly profiles and monthly load duration."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    median,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from wattloom.functions import periods
from wattloom.functions.energy import is_measured_hour, is_on, null_to_zero, tariff_band
from wattloom.operators.ordered import choose_slice_width, cumulative_window, with_slice
from wattloom.schemas import BUCKET_KEY
from wattloom.settings import (
    DEFAULTS,
    FIVE_MINUTES,
    MICROSECOND,
    QUARTER_HOUR,
    Settings,
)

# Floating-point tolerance in watts: demands within this distance count as the same peak.
DEMAND_TOLERANCE = 1e-6


def fleet_load_curve(
    readings: DataFrame,
    step: timedelta = FIVE_MINUTES,
    max_age: timedelta = QUARTER_HOUR,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the total power of all meters on a regular time grid from the first reading to the last.

    Each meter counts once per grid point, using its latest reading if that is less than ``max_age`` old.
    """
    readings = readings.filter(col("pt").isNotNull())
    latest_readings = readings.groupBy(
        periods.ceil_to("time", step).alias("first_mark"), "meter_id"
    ).agg(F.max(struct("time", "pt")).alias("reading"))
    replaced_at = lead("first_mark").over(
        Window.partitionBy("meter_id").orderBy("first_mark")
    )
    valid_until = least(replaced_at, periods.shift("reading.time", max_age))
    validity_intervals = latest_readings.withColumn(
        "last_valid", periods.shift(valid_until, -MICROSECOND)
    )
    totals = (
        periods.explode_time_steps(
            validity_intervals, "mark_time", "first_mark", "last_valid", step
        )
        .groupBy("mark_time")
        .agg(
            count("*").alias("meters_reporting"),
            count_if(is_on("reading.pt", settings.on_threshold)).alias("meters_on"),
            F.sum("reading.pt").alias("total_pt"),
        )
    )
    time_range = readings.agg(
        periods.ceil_to(F.min("time"), step).alias("first"), F.max("time").alias("last")
    )
    grid = periods.explode_time_steps(time_range, "mark_time", "first", "last", step)
    measures = (
        null_to_zero(name).alias(name)
        for name in ("meters_reporting", "meters_on", "total_pt")
    )
    return grid.join(totals, "mark_time", "left").select("mark_time", *measures)


def _power_aggregates() -> list[Column]:
    return [F.sum("pt").alias("pt_sum"), count("*").alias("pt_count")]


def _sum_full_slices_in_frame(
    readings: DataFrame, span: timedelta, width: timedelta
) -> DataFrame:
    """For each slice, sum the preceding slices that lie fully within the window frame of every timestamp in it."""
    frame_bounds = periods.micros(width - span), periods.micros(-width)
    preceding_window = (
        Window.partitionBy("meter_id")
        .orderBy(unix_micros("time"))
        .rangeBetween(*frame_bounds)
    )
    slices = readings.groupBy(
        "meter_id", periods.floor_to("time", width).alias("time")
    ).agg(*_power_aggregates())
    return slices.withColumns(
        {name: F.sum(name).over(preceding_window) for name in ("pt_sum", "pt_count")}
    )


def _trailing_means(
    readings: DataFrame, span: timedelta, slice_width: timedelta
) -> DataFrame:
    """Return ``demand`` (mean power over the trailing ``span``) and the ``reported`` demand per meter and timestamp.

    Spark recomputes a sliding frame for every row, which is quadratic for high-frequency meters. Instead, each
    timestamp emits an arrival event and, one span later, an expiry event. Within a time slice, a frame total is then
    two running sums: arrivals so far plus pending expiries. If slices are shorter than the span, the full slices in
    between are added as one extra arrival row at the start of the slice.
    """
    width = math.gcd(periods.micros(span), periods.micros(slice_width)) * MICROSECOND
    events = (
        readings.groupBy("meter_id", "time")
        .agg(*_power_aggregates(), F.max("active_power_demand").alias("reported"))
        .withColumn("expires", explode(lit([False, True])))
        .withColumn(
            "time",
            when(col("expires"), periods.shift("time", span)).otherwise(col("time")),
        )
    )
    if width < span:
        events = events.unionByName(
            _sum_full_slices_in_frame(readings, span, width), allowMissingColumns=True
        )

    is_expiry = col("expires")
    slice_window = Window.partitionBy("slice", "meter_id")
    forward_window = slice_window.orderBy("time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    backward_window = cumulative_window(slice_window.orderBy(desc("time"), is_expiry))

    def sum_over_frame(name: str) -> Column:
        arrival_sum = F.sum(when(is_expiry, None).otherwise(col(name))).over(
            forward_window
        )
        return arrival_sum + null_to_zero(
            F.sum(when(is_expiry, col(name))).over(backward_window)
        )

    return (
        with_slice(events, width)
        .withColumn("demand", sum_over_frame("pt_sum") / sum_over_frame("pt_count"))
        .filter(~is_expiry)
    )


def rolling_demand_peaks(
    readings: DataFrame, span: timedelta = QUARTER_HOUR, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each meter-day's peak trailing mean power, when it was first reached, and the meter-reported peak."""
    slice_width = settings.slice_width or choose_slice_width(readings.sparkSession)
    demands = _trailing_means(readings.filter(isnotnull("pt")), span, slice_width)
    demands = demands.withColumn(
        "bucket_start", periods.bucket_day("time", settings.zone)
    )

    def find_peak_candidates(df: DataFrame, *group_keys: str) -> DataFrame:
        window = Window.partitionBy(*group_keys)
        return (
            df.withColumns(
                {
                    "peak": F.max("demand").over(window),
                    "reported": F.max("reported").over(window),
                }
            )
            .filter(col("demand") >= col("peak") - DEMAND_TOLERANCE)
            .groupBy(*group_keys, "demand")
            .agg(F.min("time").alias("time"), F.max("reported").alias("reported"))
        )

    # Only rows near their slice's peak can be near the daily peak, so filtering per slice keeps the daily shuffle small.
    candidates = find_peak_candidates(
        find_peak_candidates(demands, "slice", "meter_id", "bucket_start"), *BUCKET_KEY
    )
    return candidates.groupBy(*BUCKET_KEY).agg(
        F.max("demand").alias("demand_max"),
        F.min("time").alias("demand_max_at"),
        tariff_band(F.min("time"), settings).alias("tariff_band"),
        F.max("reported").alias("reported_max"),
    )


def weekly_profile(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute measured energy statistics per meter, weekday and hour. Each group grows by one value per week."""
    weekday = periods.iso_weekday(
        periods.local_date("bucket_start", settings.zone)
    ).alias("weekday")
    hour = periods.local_hour("bucket_start", settings.zone).alias("local_hour")
    statistics = {
        "kwh_mean": avg,
        "kwh_median": median,
        "kwh_min": F.min,
        "kwh_max": F.max,
    }
    return (
        hourly.filter(is_measured_hour())
        .groupBy("meter_id", weekday, hour)
        .agg(
            count("*").cast("int").alias("day_count"),
            *(
                statistic("impep_delta").alias(name)
                for name, statistic in statistics.items()
            ),
        )
    )


def load_duration(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute p10, p50, p90 and peak hourly energy and the load factor per meter-month, from measured hours.

    Percentiles are exact and use the nearest-rank method; a month has at most 745 hours to sort.
    """
    monthly = (
        hourly.filter(is_measured_hour())
        .groupBy(
            periods.bucket_month("bucket_start", settings.zone).alias("bucket_start"),
            "meter_id",
        )
        .agg(
            sort_array(collect_list("impep_delta")).alias("curve"),
            avg("impep_delta").alias("mean"),
        )
    )
    hour_count = size("curve")
    peak = element_at("curve", -1)
    return monthly.select(
        *BUCKET_KEY,
        hour_count.alias("hour_count"),
        *(
            element_at("curve", ceil(hour_count * percentile / 100).cast("int")).alias(
                f"kwh_p{percentile}"
            )
            for percentile in (10, 50, 90)
        ),
        peak.alias("kwh_max"),
        when(peak > 0, col("mean") / peak).alias("load_factor"),
    )
