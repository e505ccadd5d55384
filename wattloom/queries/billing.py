"""Queries for billing, energy trends and peak-band cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import billing
from wattloom.plans import ledger
from wattloom.queries import sql
from wattloom.session import new_scratch_path
from wattloom.sources.datasets import read_table


def monthly_bill(
    spark: SparkSession,
    data_dir: str,
    peak_rate: float = 1500.0,
    off_peak_rate: float = 1000.0,
) -> DataFrame:
    """Compute each meter's monthly bill by tariff band."""
    return billing.monthly_bill(
        read_table(spark, data_dir, "hourly_history"), peak_rate, off_peak_rate
    )


def billing_revisions(
    spark: SparkSession,
    data_dir: str,
    peak_rate: float = 1500.0,
    off_peak_rate: float = 1000.0,
) -> DataFrame:
    """Build the ledger of each meter-month's bill as of each arrival day, with adjustments for late readings."""
    path = new_scratch_path(spark, "ledger")
    on_time = read_table(spark, data_dir, "meter_readings")
    late = read_table(spark, data_dir, "late_readings")
    ledger.record_revisions(on_time, late, path, peak_rate, off_peak_rate)
    return ledger.read_ledger(spark, path)


def reactive_energy_charge(
    spark: SparkSession, data_dir: str, kvarh_rate: float = 1100.0
) -> DataFrame:
    """Compute each meter-month's reactive energy charge for a power factor below 0.85."""
    return billing.reactive_charge(
        read_table(spark, data_dir, "hourly_history"), kvarh_rate
    )


def monthly_energy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's month-over-month energy trend from the legacy daily and current hourly tables."""
    hourly = read_table(spark, data_dir, "hourly_history")
    legacy_daily = read_table(spark, data_dir, "daily_legacy")
    return billing.monthly_trend(hourly, legacy_daily)


def peak_window_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter-month's energy by tariff band for every possible peak window start hour."""
    return billing.peak_window_what_if(read_table(spark, data_dir, "hourly_history"))


def top_peak_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten meters by peak-band energy for each month."""
    return billing.top_peak_consumers(read_table(spark, data_dir, "hourly_history"))


def coincident_peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's share of the energy used in the fleet's monthly peak hour."""
    return billing.coincident_peak_shares(read_table(spark, data_dir, "hourly_history"))


_MONTH = sql.start_of("month", "bucket_start")

MONTHLY_BILL_SQL = f"""
    SELECT {_MONTH} AS bucket_start, meter_id,
        coalesce(sum(impep_delta) FILTER (tariff_band = 'WBP'), 0) AS wbp_kwh,
        coalesce(sum(impep_delta) FILTER (tariff_band = 'LWBP'), 0) AS lwbp_kwh,
        coalesce(sum(expep_delta), 0) AS export_kwh,
        coalesce(sum(impep_delta) FILTER (sample_count = 0), 0) AS estimated_kwh,
        CAST(count_if(impep_delta IS NULL) AS INTEGER) AS unknown_hours,
        CAST(count_if(counter_reset) AS INTEGER) AS reset_hours, 1500 * wbp_kwh + 1000 * lwbp_kwh AS amount
    FROM hourly_history GROUP BY 1, 2"""

REACTIVE_CHARGE_SQL = f"""
    SELECT {_MONTH} AS bucket_start, meter_id, sum(impep_delta) AS kwh, sum(q1eq_delta) AS kvarh,
        kwh / nullif(sqrt(kwh ** 2 + kvarh ** 2), 0) AS power_factor,
        greatest(kvarh - kwh * sqrt(1 - 0.85 ** 2) / 0.85, 0) AS excess_kvarh, 1100 * excess_kvarh AS amount
    FROM hourly_history WHERE {sql.IS_MEASURED} AND q1eq_delta IS NOT NULL GROUP BY 1, 2"""

MONTHLY_TREND_SQL = f"""
    WITH recent AS (
        SELECT {sql.start_of("day", "bucket_start")} AS bucket_start, meter_id, sum(impep_delta) AS kwh
        FROM hourly_history GROUP BY 1, 2),
    days AS (
        FROM recent UNION ALL
        SELECT bucket_start, meter_id, impep_total_kwh FROM daily_legacy
        ANTI JOIN recent USING (bucket_start, meter_id)),
    months AS (
        SELECT {_MONTH} AS bucket_start, meter_id, CAST(count(*) AS INTEGER) AS day_count,
            coalesce(sum(kwh), 0) AS total_kwh, total_kwh / day_count AS kwh_per_day
        FROM days GROUP BY 1, 2)
    SELECT m.*, p.kwh_per_day AS previous_kwh_per_day, m.kwh_per_day / nullif(p.kwh_per_day, 0) AS change_ratio
    FROM months m LEFT JOIN months p
        ON p.meter_id = m.meter_id AND p.bucket_start = {sql.start_of("month", "m.bucket_start - INTERVAL 1 HOUR")}"""

PEAK_WINDOWS_SQL = f"""
    SELECT {_MONTH} AS bucket_start, meter_id, CAST(opens AS INTEGER) AS start_hour,
        coalesce(sum(impep_delta) FILTER (hour BETWEEN opens AND opens + 3), 0) AS wbp_kwh,
        coalesce(sum(impep_delta) FILTER (hour NOT BETWEEN opens AND opens + 3), 0) AS lwbp_kwh
    FROM (SELECT *, {sql.hour_of("bucket_start")} AS hour, unnest(range(21)) AS opens FROM hourly_history)
    GROUP BY 1, 2, 3"""

TOP_PEAK_CONSUMERS_SQL = f"""
    WITH meters AS (
        SELECT {_MONTH} AS bucket_start, meter_id, round(sum(impep_delta), 4) AS wbp_kwh
        FROM hourly_history WHERE tariff_band = 'WBP' GROUP BY 1, 2 HAVING wbp_kwh > 0)
    SELECT bucket_start, CAST(row_number() OVER ranking AS INTEGER) AS place, meter_id, wbp_kwh, peak_share,
        sum(peak_share) OVER ranking AS running_share
    FROM (SELECT *, wbp_kwh / sum(wbp_kwh) OVER (PARTITION BY bucket_start) AS peak_share FROM meters)
    WINDOW ranking AS (PARTITION BY bucket_start ORDER BY wbp_kwh DESC, meter_id) QUALIFY place <= 10"""

COINCIDENT_PEAK_SQL = f"""
    WITH hours AS (
        SELECT {_MONTH} AS month, bucket_start AS hour, meter_id, impep_delta AS kwh
        FROM hourly_history WHERE impep_delta IS NOT NULL),
    peaks AS (
        SELECT month, hour AS peak_hour, round(sum(kwh), 4) AS fleet_kwh FROM hours GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY month ORDER BY fleet_kwh DESC, peak_hour) = 1)
    SELECT month AS bucket_start, meter_id, peak_hour, fleet_kwh,
        coalesce(sum(kwh) FILTER (hour = peak_hour), 0) AS meter_kwh, meter_kwh / nullif(fleet_kwh, 0) AS peak_share,
        max(kwh) AS own_peak_kwh
    FROM hours JOIN peaks USING (month) GROUP BY 1, 2, 3, 4"""

BILLING_REVISIONS_SQL = f"""
    WITH readings AS (
        SELECT *, DATE '-infinity' AS day FROM meter_readings UNION ALL
        SELECT * EXCLUDE (arrived_at), coalesce({sql.date_of("arrived_at")}, DATE 'infinity') FROM late_readings),
    known AS (
        SELECT r.* REPLACE (struct_pack(id := meter_id, day := rounds.day) AS meter_id)
        FROM readings r JOIN (SELECT DISTINCT day FROM readings) rounds ON r.day <= rounds.day),
    months AS (
        SELECT {sql.start_of("month", "bucket_start")} AS month, meter_id.id AS meter, meter_id.day AS day,
            round(coalesce(sum(impep_delta) FILTER ({sql.band("bucket_start")} = 'WBP'), 0), 4) AS wbp_kwh,
            round(coalesce(sum(impep_delta) FILTER ({sql.band("bucket_start")} = 'LWBP'), 0), 4) AS lwbp_kwh
        FROM {sql.hour_energy("known")} GROUP BY 1, 2, 3),
    revised AS (
        SELECT *, round(1500 * wbp_kwh + 1000 * lwbp_kwh, 2) AS amount FROM months
        QUALIFY [wbp_kwh, lwbp_kwh] IS DISTINCT FROM
            lag([wbp_kwh, lwbp_kwh]) OVER (PARTITION BY month, meter ORDER BY day))
    SELECT month AS bucket_start, meter AS meter_id, CAST(row_number() OVER rounds - 1 AS INTEGER) AS revision,
        CASE WHEN isfinite(day) THEN day END AS arrival_day, wbp_kwh, lwbp_kwh, amount,
        round(amount - lag(amount, 1, 0) OVER rounds, 2) AS adjustment
    FROM revised WINDOW rounds AS (PARTITION BY month, meter ORDER BY day)"""
