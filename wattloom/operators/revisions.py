"""Compute monthly energy as of each round of readings, in a single pass over all rounds.

The snapshot selected from all readings up to a round is always one of the per-round snapshots. Each round is therefore
reduced to its own snapshots once, and a cumulative window over those gives each hour's energy as of every round. Only
the few hours revised by a later round have more than one version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from wattloom.functions import periods
from wattloom.functions.arrays import array_sum
from wattloom.functions.energy import counter_delta, in_peak, null_to_zero, total
from wattloom.operators.snapshots import hour_snapshots
from wattloom.schemas import BUCKET_KEY
from wattloom.settings import DEFAULTS, HOUR, Settings

_TARIFF_BAND_COLUMNS = ("wbp_kwh", "lwbp_kwh")


def _build_hourly_versions(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``kwh`` versions of each meter-hour with a reading, valid from ``round`` to ``until`` (exclusive)."""
    keyed_by_round = readings.withColumn("meter_id", struct("meter_id", "round"))
    round_snapshots = hour_snapshots(keyed_by_round, settings, ["impep"]).select(
        "bucket_start", "meter_id.*", "opening", "closing"
    )
    hours = readings.groupBy(
        periods.bucket_hour("time", settings.zone).alias("bucket_start"), "meter_id"
    )
    first_reported = hours.agg(
        F.min("round").alias("round"), lit(True).alias("reported")
    )

    round_window = Window.partitionBy(*BUCKET_KEY).orderBy("round")

    def select_snapshot(snapshot: Column, boundary: Column) -> Column:
        return coalesce(
            F.max(when(snapshot.time <= boundary, snapshot)).over(round_window),
            F.min(snapshot).over(round_window),
        )

    opening = select_snapshot(col("opening"), col("bucket_start"))
    closing = select_snapshot(col("closing"), periods.shift("bucket_start", HOUR))
    return (
        round_snapshots.unionByName(first_reported, allowMissingColumns=True)
        .withColumns(
            {
                "kwh": null_to_zero(counter_delta(opening, closing)),
                "reported": F.max("reported").over(round_window),
            }
        )
        .filter("reported")
        .withColumn("changed", ~col("kwh").eqNullSafe(lag("kwh").over(round_window)))
        .filter("changed")
        .select(
            *BUCKET_KEY, "round", lead("round").over(round_window).alias("until"), "kwh"
        )
    )


def energy_by_round(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute imported ``wbp_kwh`` and ``lwbp_kwh`` per meter-month from readings up to and including each ``round``.

    A meter-month has one row for the round of its first reading and one for each round that changes any of its hours.
    """
    is_peak = in_peak("bucket_start", settings)
    month = periods.bucket_month("bucket_start", settings.zone)
    months = (
        _build_hourly_versions(
            readings.select("meter_id", "time", "impep", "round"), settings
        )
        .groupBy(month.alias("month"), "meter_id", "round", "until")
        .agg(
            total("kwh", is_peak).alias("wbp_kwh"),
            total("kwh", ~is_peak).alias("lwbp_kwh"),
        )
        .groupBy(col("month").alias("bucket_start"), "meter_id")
        .agg(
            sort_array(
                collect_list(struct("round", "until", *_TARIFF_BAND_COLUMNS))
            ).alias("parts")
        )
    )

    def sum_energy_as_of(round_no: Column) -> Column:
        valid_parts = F.filter(
            "parts",
            lambda part: (part.round <= round_no)
            & (part.until.isNull() | (part.until > round_no)),
        )
        return struct(
            round_no.alias("round"),
            *(
                array_sum(valid_parts[band]).alias(band)
                for band in _TARIFF_BAND_COLUMNS
            ),
        )

    return months.select(
        *BUCKET_KEY, inline(transform(array_distinct("parts.round"), sum_energy_as_of))
    )
