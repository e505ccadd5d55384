"""Impute off-peak hours that have no energy value.

A request specifies a meter, a list of days, the known total energy for those days, and a reference day (the habit
day). The total is split equally into daily quotas. The template consists of the habit day's off-peak hours before the
peak band that have positive energy. Each day's whole quota is distributed over the template hours that are missing on
that day, in proportion to their energy in the template.

Requests are a table, so any number of them are handled in one query plan and an invalid one never blocks the others.
When two requests target the same hour, the lower ``request_id`` takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from wattloom import schemas
from wattloom.functions import periods
from wattloom.functions.energy import (
    is_measured_hour,
    null_to_zero,
    is_plausible_frequency,
    is_plausible_power_factor,
)
from wattloom.functions.text import parse_dates
from wattloom.schemas import BUCKET_KEY, avg_column_names
from wattloom.settings import DEFAULTS, Settings

# Fallback values for an estimate whose habit hour has an implausible power factor or frequency.
TYPICAL_POWER_FACTOR = 0.95
NOMINAL_FREQUENCY = 50.0

KWH_DECIMALS = 4
ROUNDING_NUDGE = 1e-9

HABIT_KEY = ["meter_id", "habit_day"]


def round_kwh(kwh: Column) -> Column:
    """Round to four decimals, adding an epsilon so that decimal ties round up despite floating-point error."""
    return F.round(kwh + ROUNDING_NUDGE, KWH_DECIMALS)


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse ``day_list`` into the ``days`` array that the other functions expect, or null if any date is invalid."""
    return raw_requests.withColumn("days", parse_dates("day_list")).drop("day_list")


def template_end_hour(settings: Settings) -> int:
    """Return the exclusive upper bound on a template's local hours."""
    return min(settings.peak_start_hour, settings.peak_end_hour)


def get_habit_hours(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the meter, ``habit_day``, ``hour``, start and energy of every stored hour eligible for a template."""
    hour = periods.local_hour("bucket_start", settings.zone)
    kwh = col("impep_delta")
    is_usable = (
        (col("tariff_band") == schemas.OFF_PEAK)
        & (kwh > 0)
        & (hour < template_end_hour(settings))
    )
    return hourly.filter(is_usable).select(
        "meter_id",
        periods.local_date("bucket_start", settings.zone).alias("habit_day"),
        hour.alias("hour"),
        col("bucket_start").alias("habit_start"),
        kwh.alias("habit_kwh"),
    )


def within_hour_limits() -> Column:
    """Return whether ``hour`` lies within the limits of its request."""
    hour = col("hour")
    return (hour >= coalesce("from_hour", lit(0))) & (
        hour < coalesce("until_hour", lit(24))
    )


def build_templates(requests: DataFrame, habit_hours: DataFrame) -> DataFrame:
    """Join each request to the habit hours within its hour limits, giving one row per request and template hour."""
    return requests.join(habit_hours, HABIT_KEY).filter(within_hour_limits())


def explode_request_days(requests: DataFrame) -> DataFrame:
    """Explode ``days`` into one row per ``day`` and add the daily ``quota``."""
    quota = try_divide("total_kwh", size("days"))
    return (
        requests.withColumn("quota", quota)
        .withColumn("day", explode("days"))
        .drop("days")
    )


def select_first_claims(
    templates: DataFrame, hourly: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per requested missing hour, keeping the claim with the lowest ``request_id``."""
    claims = explode_request_days(templates)
    target_start = periods.at_hour("day", col("hour"), settings.zone).alias(
        "bucket_start"
    )
    first_claims = claims.groupBy(target_start, "meter_id").agg(
        F.min(struct("request_id", "habit_start", "habit_kwh", "day", "quota")).alias(
            "claim"
        )
    )
    existing = hourly.filter(col("impep_delta").isNotNull())
    return first_claims.join(existing, list(BUCKET_KEY), "left_anti").select(
        *BUCKET_KEY, "claim.*"
    )


def distribute_quotas(claims: DataFrame) -> DataFrame:
    """Add each hour's ``kwh``. A day's last hour absorbs the rounding remainder, so the day sums to its quota."""
    by_request_day = Window.partitionBy("request_id", "meter_id", "day")
    quota = col("quota")
    habit_kwh = col("habit_kwh")
    is_last = col("bucket_start") == F.max("bucket_start").over(by_request_day)
    share = round_kwh(quota * habit_kwh / F.sum(habit_kwh).over(by_request_day))
    remainder = round_kwh(quota - null_to_zero(F.sum("kwh").over(by_request_day)))
    return (
        claims.withColumn("kwh", when(~is_last, share))
        .withColumn("kwh", coalesce("kwh", remainder))
        .select(*BUCKET_KEY, "request_id", "habit_start", "habit_kwh", "kwh")
    )


def allocate(
    requests: DataFrame, hourly: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per hour to fill, with its ``request_id``, its habit hour's start and energy, and its ``kwh``.

    All templates come from the unmodified ``hourly`` input. Measured energy on a requested day never reduces the quota.
    """
    return distribute_quotas(
        select_first_claims(
            build_templates(requests, get_habit_hours(hourly, settings)),
            hourly,
            settings,
        )
    )


def build_estimated_hours(allocation: DataFrame, hourly: DataFrame) -> DataFrame:
    """Build full hourly rows for an allocation, based on their habit hours.

    Voltages are copied, currents and powers are scaled with the energy, and implausible power factors and frequencies
    are replaced. Null gauges stay null. A ``sample_count`` of 0 marks the row as an estimate.
    """
    habit_rows = hourly.withColumnRenamed("bucket_start", "habit_start")
    ratio = col("kwh") / col("habit_kwh")
    scaled_cols = [
        *avg_column_names(
            schemas.CURRENTS + schemas.ACTIVE_POWERS + schemas.REACTIVE_POWERS
        ),
        *schemas.MAX_COLUMNS,
    ]
    power_factors = {
        name: col(name) for name in avg_column_names(schemas.POWER_FACTORS)
    }
    frequency = col("frequency_avg")
    estimates = allocation.join(habit_rows, ["meter_id", "habit_start"]).withColumns(
        {
            "device_type": when(col("device_type") != "", col("device_type")).otherwise(
                schemas.MACHINE
            ),
            "sample_count": lit(0),
            "tariff_band": lit(schemas.OFF_PEAK),
            **{name: col(name) * ratio for name in scaled_cols},
            **{
                name: when(
                    ~is_plausible_power_factor(value), TYPICAL_POWER_FACTOR
                ).otherwise(value)
                for name, value in power_factors.items()
            },
            "frequency_avg": when(
                ~is_plausible_frequency(frequency), NOMINAL_FREQUENCY
            ).otherwise(frequency),
            **{f"{counter}_delta": lit(0.0) for counter in schemas.COUNTERS},
            "impep_delta": col("kwh"),
            "counter_reset": lit(False),
        }
    )
    return estimates.select(*schemas.BUCKETS.names)


def _date_error() -> Column:
    return when(col("days").isNull(), "bad_date").when(size("days") == 0, "no_days")


def summarise_requests(
    requests: DataFrame, hourly: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per request with its status, hours filled and skipped, and allocated and unallocated energy.

    ``status`` is ``bad_date``, ``no_days``, ``no_template`` or ``ok``. The quota of a day with no missing hours is left
    unallocated.
    """
    templates = build_templates(requests, get_habit_hours(hourly, settings))
    template_sizes = templates.groupBy("request_id").agg(
        count("*").alias("template_size")
    )
    fill_counts = (
        select_first_claims(templates, hourly, settings)
        .groupBy("request_id")
        .agg(count("*").alias("hours_won"), count_distinct("day").alias("days_won"))
    )
    day_count = null_to_zero(array_size("days"))
    status = (
        _date_error().when(col("template_size").isNull(), "no_template").otherwise("ok")
    )
    is_ok = status == "ok"
    total_kwh = col("total_kwh")
    template_hours = when(is_ok, col("template_size")).otherwise(0)
    hours_filled = null_to_zero("hours_won")
    days_filled = null_to_zero("days_won")
    return (
        requests.join(template_sizes, "request_id", "left")
        .join(fill_counts, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            day_count.alias("day_count"),
            template_hours.cast("int").alias("template_hours"),
            hours_filled.cast("int").alias("hours_filled"),
            (day_count * template_hours - hours_filled)
            .cast("int")
            .alias("hours_skipped"),
            when(is_ok, days_filled * round_kwh(total_kwh / day_count))
            .otherwise(0.0)
            .alias("kwh_placed"),
            when(is_ok, total_kwh * (day_count - days_filled) / day_count)
            .otherwise(total_kwh)
            .alias("kwh_unplaced"),
        )
    )


def suggest_habit_days(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the day with the most measured template hours per meter and weekday. Break ties by latest date."""
    measured = hourly.filter((col("sample_count") > 0) & ~col("counter_reset"))
    candidate_days = (
        get_habit_hours(measured, settings)
        .groupBy(*HABIT_KEY)
        .agg(
            count("*").cast("int").alias("template_hours"),
            F.sum("habit_kwh").alias("template_kwh"),
        )
    )
    return (
        candidate_days.groupBy(
            "meter_id", periods.iso_weekday("habit_day").alias("weekday")
        )
        .agg(
            F.max(struct("template_hours", "habit_day", "template_kwh")).alias("best"),
            count("*").cast("int").alias("candidate_days"),
        )
        .select(
            "meter_id",
            "weekday",
            "best.habit_day",
            "best.template_hours",
            "best.template_kwh",
            "candidate_days",
        )
    )


def build_habit_profiles(
    requests: DataFrame, hourly: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each request's template hours, with each hour's ``share`` of the template's energy.

    The template is applied only if ``status`` is ``ok``. Requests with ``bad_date`` or ``no_days`` fill nothing.
    """
    share = col("habit_kwh") / F.sum("habit_kwh").over(Window.partitionBy("request_id"))
    templates = build_templates(requests, get_habit_hours(hourly, settings))
    status = _date_error().otherwise("ok").alias("status")
    return templates.select(
        "request_id", *HABIT_KEY, "hour", "habit_kwh", share.alias("share"), status
    )


def backtest_habit_fill(
    hourly: DataFrame, days_back: int = 7, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest gap filling against measured hours and return the total absolute error per meter.

    The actual total of each day's template hours is distributed using the template from ``days_back`` days earlier, and
    evenly as a baseline. If ``habit_error_kwh`` is not below the baseline error, a single habit day is uninformative.
    """
    measured = hourly.filter(is_measured_hour())
    target_start = periods.at_hour(
        date_add("habit_day", days_back), col("hour"), settings.zone
    )
    actual = col("impep_delta")
    habit_kwh = col("habit_kwh")
    by_day = Window.partitionBy(*HABIT_KEY)
    estimates = {
        "habit": F.sum(actual).over(by_day) * habit_kwh / F.sum(habit_kwh).over(by_day),
        "even": avg(actual).over(by_day),
    }
    return (
        get_habit_hours(measured, settings)
        .withColumn("bucket_start", target_start)
        .join(measured, list(BUCKET_KEY))
        .withColumns(estimates)
        .groupBy("meter_id")
        .agg(
            count_distinct("habit_day").alias("days_tested"),
            count("*").alias("hours_tested"),
            F.sum(actual).alias("kwh"),
            *(
                F.sum(F.abs(col(method) - actual)).alias(f"{method}_error_kwh")
                for method in estimates
            ),
        )
    )
