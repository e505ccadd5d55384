"""Every query that plain SQL can state gives what DuckDB gives, on realistic, awkward and empty tables."""

import pytest

from tests.compare import assert_same_rows, run_sql
from wattloom.queries import (
    audit,
    billing,
    counters,
    gapfill,
    ingest,
    inspection,
    load,
    machines,
    mart_jobs,
    models,
    quality,
    rollups,
    runtime,
    streams,
)
from wattloom.session import run_concurrently

QUERIES = [
    (rollups.agg_5min, rollups.FIVE_MINUTE_ROLLUP_SQL),
    (rollups.agg_1h, rollups.HOURLY_ROLLUP_SQL),
    (rollups.agg_daily, rollups.DAILY_ROLLUP_SQL),
    (rollups.agg_monthly, rollups.MONTHLY_ROLLUP_SQL),
    (rollups.counter_daily, rollups.DAY_COUNTERS_SQL),
    (mart_jobs.backfill_mart, mart_jobs.BACKFILL_TOTALS_SQL),
    (mart_jobs.refresh_mart, mart_jobs.REFRESHED_HOURS_SQL),
    (mart_jobs.refresh_mart_restart, rollups.DAILY_ROLLUP_SQL),
    (mart_jobs.backlog_profile, mart_jobs.BACKLOG_SQL),
    (mart_jobs.migrate_daily_table, mart_jobs.MIGRATED_DAYS_SQL),
    (mart_jobs.rollup_stored_range, mart_jobs.AFFECTED_DAYS_SQL),
    (mart_jobs.late_data_lookback, mart_jobs.HOURS_AFTER_LOOKBACK_SQL),
    (mart_jobs.repair_late_hours, mart_jobs.LATE_CORRECTIONS_SQL),
    (runtime.runtime_sessions, runtime.MACHINE_SESSIONS_SQL),
    (runtime.runtime_utils, runtime.UTILITY_DAYS_SQL),
    (runtime.runtime_daily, runtime.ALL_SESSIONS_SQL),
    (runtime.state_transitions, runtime.SWITCH_LOG_SQL),
    (runtime.refresh_runtime, runtime.REFRESHED_SESSIONS_SQL),
    (runtime.redo_runtime_day, runtime.RECOMPUTED_SESSIONS_SQL),
    (runtime.rebuild_runtime, runtime.REBUILT_SESSIONS_SQL),
    (gapfill.gap_fill_allocation, gapfill.ALLOCATION_SQL),
    (gapfill.gap_fill, gapfill.ESTIMATED_HOURS_SQL),
    (gapfill.gap_fill_rollup, gapfill.FILLED_DAYS_SQL),
    (gapfill.gap_fill_summary, gapfill.REQUEST_SUMMARY_SQL),
    (gapfill.gap_report, gapfill.MISSING_HOURS_SQL),
    (gapfill.worksheet_gap_fill, gapfill.WORKSHEET_FILL_SQL),
    (gapfill.draft_fill_requests, gapfill.DRAFTED_REQUESTS_SQL),
    (gapfill.choose_habit_day, gapfill.HABIT_DAYS_SQL),
    (gapfill.habit_profile, gapfill.HABIT_PROFILES_SQL),
    (gapfill.habit_fill_backtest, gapfill.HABIT_BACKTEST_SQL),
    (ingest.ingest_reading_lines, ingest.ACCEPTED_READINGS_SQL),
    (ingest.import_logger_files, ingest.DAYS_WITH_IMPORTED_READINGS_SQL),
    (ingest.compact_reading_store, ingest.DELIVERED_READINGS_SQL),
    (inspection.bucket_preview, inspection.BUCKET_LABELS_SQL),
    (inspection.newest_bucket_preview, inspection.LATEST_BUCKET_LABELS_SQL),
    (inspection.latest_readings, inspection.LATEST_READINGS_SQL),
    (inspection.table_extent, inspection.TABLE_EXTENTS_SQL),
    (inspection.lookback_coverage, inspection.LOOKBACK_COVERAGE_SQL),
    (inspection.meter_id_aliases, inspection.ID_ALIASES_SQL),
    (inspection.meter_groups_by_session, inspection.METER_GROUPS_SQL),
    (audit.counter_audit, audit.COUNTER_AUDIT_SQL),
    (audit.stale_stored_hours, audit.STALE_HOURS_SQL),
    (audit.boundary_snapshots, audit.BOUNDARY_TRACE_SQL),
    (audit.snapshot_tolerance_sweep, audit.TOLERANCE_SWEEP_SQL),
    (audit.daily_energy_other_zones, audit.ZONE_DAYS_SQL),
    (audit.energy_method_comparison, audit.ENERGY_METHODS_SQL),
    (counters.gap_energy_from_counters, counters.GAP_ENERGY_SQL),
    (counters.interpolated_hourly_energy, counters.INTERPOLATED_HOURS_SQL),
    (counters.counter_reset_events, counters.COUNTER_DECREASES_SQL),
    (counters.stuck_counters, counters.STUCK_COUNTER_PERIODS_SQL),
    (billing.monthly_bill, billing.MONTHLY_BILL_SQL),
    (billing.billing_revisions, billing.BILLING_REVISIONS_SQL),
    (billing.reactive_energy_charge, billing.REACTIVE_CHARGE_SQL),
    (billing.monthly_energy_trend, billing.MONTHLY_TREND_SQL),
    (billing.peak_window_what_if, billing.PEAK_WINDOWS_SQL),
    (billing.top_peak_consumers, billing.TOP_PEAK_CONSUMERS_SQL),
    (billing.coincident_peak_share, billing.COINCIDENT_PEAK_SQL),
    (load.fleet_load_curve, load.FLEET_LOAD_SQL),
    (load.rolling_demand_peak, load.DEMAND_PEAKS_SQL),
    (load.weekly_load_profile, load.WEEKLY_PROFILE_SQL),
    (load.load_duration_curve, load.LOAD_DURATION_SQL),
    (machines.runtime_threshold_sweep, machines.THRESHOLD_SWEEP_SQL),
    (machines.session_energy, machines.SESSION_ENERGY_SQL),
    (machines.machine_day_report, machines.ENERGY_AND_RUNTIME_SQL),
    (machines.runs_across_midnight, machines.MERGED_RUNS_SQL),
    (machines.hourly_utilisation, machines.HOURLY_UTILISATION_SQL),
    (machines.machines_running_at_once, machines.CONCURRENT_MACHINES_SQL),
    (quality.reading_quality_daily, quality.SCORECARD_SQL),
    (quality.power_quality_daily, quality.POWER_QUALITY_SQL),
    (quality.voltage_events, quality.VOLTAGE_EVENTS_SQL),
    (streams.stream_agg_5min, streams.CLOSED_BUCKETS_SQL),
    (streams.stream_dropped_readings, streams.DROPPED_READINGS_SQL),
    (streams.stream_demand_alerts, streams.DEMAND_ALERTS_SQL),
    (streams.stream_refresh_mart, streams.CLOSED_DAYS_WITH_LATE_READINGS_SQL),
    (streams.stream_day_counters, streams.COUNTERS_WITH_LATE_READINGS_SQL),
    (streams.stream_runtime, runtime.CLOSED_SESSIONS_SQL),
    (streams.stream_ingest_lines, ingest.FILE_TOTALS_SQL),
    (streams.stream_distinct_readings, streams.DISTINCT_READINGS_SQL),
    (streams.stream_meter_status, streams.STATUS_BOARD_SQL),
    (streams.stream_reading_outages, streams.OUTAGES_SQL),
    (models.tune_on_threshold, models.TUNED_THRESHOLDS_SQL),
    (models.clipped_hourly_baseline, models.CLIPPED_BASELINE_SQL),
    (models.energy_runtime_regression, models.RUNTIME_REGRESSION_SQL),
    (models.consumption_level_shift, models.LEVEL_SHIFTS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(spark, sample_dir, awkward_dir, empty_dir, query, sql):
    def on_sample_tables():
        assert assert_same_rows(query(spark, sample_dir), run_sql(sql, sample_dir)) > 0

    def on_awkward_tables():
        assert (
            assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir)) > 0
        )

    def on_empty_tables():
        assert_same_rows(query(spark, empty_dir), run_sql(sql, empty_dir))

    run_concurrently(spark, [on_sample_tables, on_awkward_tables, on_empty_tables])
