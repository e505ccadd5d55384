"""Classify meters as machines or utilities from daily electrical features, to detect misconfigured device types."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from wattloom.functions import clock, periods
from wattloom.functions.energy import finite_or_null, is_on
from wattloom.schemas import BUCKET_KEY, DEVICE_TYPES, MACHINE, UTILITY
from wattloom.session import stage
from wattloom.settings import DAY, DEFAULTS, Settings

SEED = 7

# Fill value for missing features. Tree splits can isolate it, since real values are rarely negative.
MISSING_SENTINEL = -1.0


def _day_features(settings: Settings) -> list[Column]:
    """Build the daily feature aggregations over hourly rows. None uses the meter ID, declared type or sample counts."""
    hour = periods.local_hour("bucket_start", settings.zone)
    power = col("pt_avg")
    is_running = is_on(power, settings.on_threshold)

    def when_running(value: Column) -> Column:
        return when(is_running, value)

    def fraction_of_hours(condition: Column) -> Column:
        return avg(condition.cast("int"))

    return [
        # Reporting and operating schedule.
        count("*"),
        F.min(hour),
        F.max(hour),
        fraction_of_hours(is_running),
        *(
            try_divide(F.sum(when(hour.between(start, start + 5), power)), F.sum(power))
            for start in (0, 6, 12, 18)
        ),
        # Load magnitude and variability.
        avg(when_running(power)),
        try_divide(stddev_pop(power), avg(power)),
        avg(when_running(try_divide(power, "pt_max"))),
        try_divide(
            stddev_pop(when_running(col("pt_max"))), avg(when_running(col("pt_max")))
        ),
        # Load type: phases, power factor, reactive power and exported energy.
        fraction_of_hours(isnull("ub_avg")),
        avg(when_running(col("pft_avg"))),
        F.min(when_running(col("pft_avg"))),
        stddev_pop(when_running(col("pft_avg"))),
        try_divide(F.sum(when_running(col("qt_avg"))), F.sum(when_running(power))),
        try_divide(F.sum("expep_delta"), F.sum("impep_delta")),
    ]


def _with_scores(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add ``utils_score`` to ``scoring_df``, training on ``train_df`` with balanced class weights."""
    is_utility = col("device_type") == UTILITY
    utility_count, machine_count = train_df.agg(
        count_if(is_utility), count_if(~is_utility)
    ).first()
    if not (utility_count and machine_count):
        return scoring_df.withColumn("utils_score", lit(1.0 if utility_count else 0.0))
    balanced_count = (utility_count + machine_count) / 2
    labelled_df = train_df.withColumns(
        {
            "label": is_utility.cast("double"),
            "weight": when(is_utility, balanced_count / utility_count).otherwise(
                balanced_count / machine_count
            ),
        }
    )
    model = RandomForestClassifier(
        numTrees=20, maxDepth=7, weightCol="weight", seed=SEED
    ).fit(labelled_df)
    # Copy the model to drop its training summary, which holds the SparkSession and cannot always be sent to executors.
    return (
        model.copy()
        .transform(scoring_df)
        .withColumn("utils_score", vector_to_array(col("probability"))[1])
    )


def classify_days(
    hourly_df: DataFrame, first_day: date, last_day: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the declared and predicted device type of each meter-day from ``first_day`` through ``last_day``.

    A random forest is trained on all earlier days, using the declared types as labels. ``utils_score`` is the predicted
    probability of a utility, from 0 (machine) to 1 (utility).
    """
    start, end = (
        periods.instant(clock.midnight(day, settings.zone))
        for day in (first_day, last_day + DAY)
    )
    features = array(
        *(
            coalesce(finite_or_null(value.cast("double")), lit(MISSING_SENTINEL))
            for value in _day_features(settings)
        )
    )
    has_known_type = (col("sample_count") > 0) & col("device_type").isin(*DEVICE_TYPES)
    daily_df = stage(
        hourly_df.filter(has_known_type & (col("bucket_start") < end))
        .groupBy(
            periods.bucket_day("bucket_start", settings.zone).alias("bucket_start"),
            "meter_id",
        )
        .agg(F.max("device_type").alias("device_type"), features.alias("features"))
    ).withColumn("features", array_to_vector(col("features")))

    is_training_day = col("bucket_start") < start
    predicted_type = when(col("utils_score") >= 0.5, UTILITY).otherwise(MACHINE)
    scored_df = _with_scores(
        daily_df.filter(is_training_day), daily_df.filter(~is_training_day)
    )
    return scored_df.select(
        *BUCKET_KEY,
        "device_type",
        "utils_score",
        predicted_type.alias("predicted_type"),
    )
