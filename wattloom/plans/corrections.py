"""Pre-billing mart corrections for impossible hourly energy values, misspelt meter ids and changed peak hours."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from wattloom.analytics.inspection import find_meter_id_aliases
from wattloom.functions.days import DayRanges
from wattloom.functions.energy import KWH_PER_UNIT, tariff_band
from wattloom.operators.joins import prefilter, salted_lookup
from wattloom.plans.repair import AffectedHours, get_rollup_watermark, recompute_hours
from wattloom.plans.rollup import roll_up_days
from wattloom.session import discard, stage
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources import folders
from wattloom.sources.mart import (
    AGGREGATE_TABLES,
    FIVE_MINUTE,
    HOURLY,
    MONTHLY,
    VOIDED_HOURS,
    TableUpsert,
    Mart,
    RowCounts,
)
from wattloom.sources.readings import FrameSource, ReadingSource

log = logging.getLogger(__name__)

# Tolerance for floating-point rounding error when comparing energy with its limit.
_ROUNDING_TOLERANCE_KWH = 1e-6


@dataclass(frozen=True)
class CorrectionResult:
    """Row counts written per table, and the detected records: the original voided rows or the meter id aliases."""

    written: RowCounts
    found: DataFrame


def energy_limit(margin: float) -> Column:
    """Return an hour's maximum plausible kWh: sustained peak power times ``margin``, plus one counter unit."""
    return (
        when(col("pt_max") < 0, 0.0).otherwise(col("pt_max")) / 1000 * margin
        + KWH_PER_UNIT
    )


def void_hours(
    mart: Mart,
    margin: float = 1.5,
    days: DayRanges | None = None,
    settings: Settings = DEFAULTS,
) -> CorrectionResult:
    """Null out imported energy for measured hours above :func:`energy_limit`, optionally restricted to ``days``.

    Each voided hour becomes a fillable gap, and its original row is saved in ``meter_agg_1h_voided``. Estimates and
    hours without a peak power value are skipped. A rerun voids no further hours, but completes the daily and monthly
    rollups of an interrupted run. Watermarks are unchanged.
    """
    mart.create_tables([*AGGREGATE_TABLES, VOIDED_HOURS])
    exceeds_limit = (col("sample_count") > 0) & (
        col("impep_delta") > energy_limit(margin) + _ROUNDING_TOLERANCE_KWH
    )
    invalid_hours = stage(mart.read(HOURLY, days).filter(exceeds_limit))
    written = {VOIDED_HOURS.name: 0, HOURLY.name: 0}
    if affected_days := DayRanges.of_buckets(invalid_hours, settings.zone):
        nulled_hours = invalid_hours.withColumn("impep_delta", lit(None).cast("double"))
        written[VOIDED_HOURS.name] = mart.upsert(
            VOIDED_HOURS, invalid_hours, affected_days
        )
        written[HOURLY.name] = mart.upsert(HOURLY, nulled_hours, affected_days)
    quarantined = mart.read(VOIDED_HOURS, days)
    written |= roll_up_days(
        mart, DayRanges.of_buckets(quarantined, settings.zone), settings, quarantined
    )
    log.info("voiding wrote %s", written)
    return CorrectionResult(written, invalid_hours)


def _remap_to_main_id(readings: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Keep readings whose ``meter_id`` is in ``id_mapping`` and replace it with the mapped ``main_id``."""
    candidates = prefilter(readings, id_mapping, ["meter_id"], id_mapping.count())
    joined = salted_lookup(
        candidates, id_mapping.select("meter_id", "main_id"), "meter_id", "time"
    )
    return (
        joined.dropna(subset="main_id")
        .withColumn("meter_id", col("main_id"))
        .select(readings.columns)
    )


def merge_aliases(
    source: ReadingSource, mart: Mart, aliases_path: str, settings: Settings = DEFAULTS
) -> CorrectionResult:
    """Correct the mart up to its watermark by merging meter id aliases into their canonical ids.

    Readings are merged before snapshots are selected, so hours adjacent to an alias's readings can also change. Alias
    rows are deleted from the mart, and the alias mapping is written to ``aliases_path``. Source readings and watermarks
    are unchanged, so an alias that keeps reporting reappears on the next scheduled run.
    """
    watermark = get_rollup_watermark(mart, settings)
    aliases = stage(find_meter_id_aliases(source.all()))
    folders.overwrite_partitions(
        aliases.withColumn("list", lit("current")), aliases_path, "list"
    )

    remapped_readings = stage(_remap_to_main_id(source.all(), aliases))
    main_ids = aliases.select(col("main_id").alias("meter_id"), "main_id").distinct()
    with AffectedHours(remapped_readings, settings) as affected:
        main_readings = stage(
            _remap_to_main_id(
                source.around(affected.days.ranges(), settings.tolerance), main_ids
            )
        )
        written = recompute_hours(
            FrameSource(main_readings.unionByName(remapped_readings)),
            mart,
            affected,
            watermark,
            settings,
        )
    discard(main_readings)
    discard(remapped_readings)

    for table in AGGREGATE_TABLES if affected.days else ():
        days = affected.days.whole_months() if table is MONTHLY else affected.days
        mart.delete(table, aliases.select("meter_id"), days)
    log.info("merging aliases wrote %s", written)
    return CorrectionResult(written, aliases)


def restate_bands(mart: Mart, valid_from: date, settings: Settings) -> RowCounts:
    """Apply the peak hours in ``settings`` from ``valid_from`` onwards and recompute the daily and monthly rollups.

    In the stored buckets, including estimates, only ``tariff_band`` changes, and only days with an incorrect band are
    rewritten. Earlier periods and watermarks are unchanged. All days from ``valid_from`` are rolled up, so an
    interrupted run is safe to retry. Use the new peak hours for subsequent jobs, but the old ones when repairing
    earlier days. Returns the number of rows written per table.
    """
    expected_band = tariff_band("bucket_start", settings)
    upserts = []
    rollup_days = DayRanges(settings.zone, ())
    for table in (FIVE_MINUTE, HOURLY):
        days = mart.stored_days(table, settings.zone).since(valid_from)
        mislabelled = mart.read(table, days).filter(
            ~col("tariff_band").eqNullSafe(expected_band)
        )
        if affected_days := DayRanges.of_buckets(mislabelled, settings.zone):
            upserts.append(
                TableUpsert(
                    table,
                    mislabelled.withColumn("tariff_band", expected_band),
                    affected_days,
                )
            )
        rollup_days |= days
    written = (
        {FIVE_MINUTE.name: 0, HOURLY.name: 0}
        | mart.upsert_all(upserts)
        | roll_up_days(mart, rollup_days, settings)
    )
    log.info("restating the tariff bands wrote %s", written)
    return written
