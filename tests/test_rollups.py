"""Test each rollup grain against hand-calculated examples and check that totals reconcile across grains."""

import math

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.rows import at, hour, hours, reading, readings, values
from wattloom.analytics.audit import reconcile_counters
from wattloom.operators import rollups, snapshots
from wattloom.settings import MINUTE, Settings
from wattloom.sources.datasets import read_table


def test_five_minute_delta_is_last_reading_minus_first(spark):
    samples = [
        ("17:55", 10.0, 1000.0, 50.0),
        ("17:57", None, 1010.0, 52.0),
        ("17:59:59", 30.0, 1030.0, 40.0),
        ("18:00", 40.0, 1040.0, 41.0),
        ("18:04", 60.0, 5.0, 44.0),
        ("18:05", 20.0, None, 45.0),
        ("18:09", 20.0, 25.0, 46.0),
        ("18:10", 70.0, 30.0, 47.0),
    ]
    df = readings(
        spark,
        (
            reading(time, pt=pt, impep=kwh, q1eq=kvarh, expep=0.0)
            for time, pt, kwh, kvarh in samples
        ),
    )
    columns = (
        "sample_count",
        "tariff_band",
        "pt_avg",
        "pt_max",
        "impep_delta",
        "q1eq_delta",
        "counter_reset",
    )
    assert values(rollups.five_minute_rollup(df), "bucket_start", *columns) == [
        (at("17:55"), 3, "LWBP", 20, 30, 3, 0, False),
        (at("18:00"), 2, "WBP", 50, 60, 0, 3, True),
        (at("18:05"), 2, "WBP", 20, 20, None, 1, False),
        (at("18:10"), 1, "WBP", 70, 70, 0, 0, False),
    ]


@pytest.fixture
def evening(spark):
    counters = {
        "16:56": 1000.0,
        "17:01": 1010.0,
        "17:30": 1100.0,
        "18:05": 1200.0,
        "18:55": 1500.0,
        "19:30": 20.0,
        "20:00": 50.0,
        "20:54:59": 90.0,
    }
    return readings(
        spark, (reading(time, impep=value) for time, value in counters.items())
    )


def test_hourly_rollup_prefers_earlier_snapshot_with_inclusive_tolerance(evening):
    assert values(
        rollups.hourly_rollup(evening),
        "bucket_start",
        "sample_count",
        "impep_delta",
        "counter_reset",
    ) == [
        (at("16:00"), 1, None, False),
        (at("17:00"), 2, 20, False),
        (at("18:00"), 2, 30, False),
        (at("19:00"), 1, 0, True),
        (at("20:00"), 2, None, False),
    ]


def test_daily_rollup_splits_energy_by_tariff_band(evening):
    columns = (
        "impep_wbp_kwh",
        "impep_lwbp_kwh",
        "impep_total_kwh",
        "sample_count",
        "hours_complete",
        "counter_reset_count",
    )
    assert values(rollups.daily_from_readings(evening), *columns) == [
        (30, 20, 50, 8, 5, 1)
    ]


def test_wide_tolerance_reuses_reading_for_multiple_boundaries(evening):
    hourly_df = rollups.hourly_rollup(evening, Settings(tolerance=90 * MINUTE))
    assert [kwh for _, kwh in values(hourly_df, "bucket_start", "impep_delta")] == [
        0,
        10,
        40,
        0,
        4,
    ]


def test_snapshot_does_not_skip_reading_with_null_counter(spark):
    df = readings(
        spark,
        [reading("09:58", impep=10.0), reading("09:59"), reading("10:59", impep=50.0)],
    )
    assert values(rollups.hourly_rollup(df), "impep_delta") == [(None,), (None,)]


def test_device_type_is_max_by_code_point(spark):
    types = {
        "a": ["energy", "Utils"],
        "b": ["energy", "genset"],
        "c": ["utils", "genset"],
        "d": [""],
        "e": ["utils", "é"],
    }
    df = readings(
        spark,
        (
            reading("10:30", meter_id=m, device_type=kind)
            for m in types
            for kind in types[m]
        ),
    )
    for rollup in (rollups.five_minute_rollup, rollups.hourly_rollup):
        assert values(rollup(df), "meter_id", "device_type") == [
            (meter, max(kinds)) for meter, kinds in types.items()
        ]


def test_nan_sorts_above_all_numbers(spark):
    df = readings(
        spark,
        [
            reading("10:00", pt=7.0, impep=math.nan),
            reading("10:01", pt=math.nan, impep=5.0),
        ],
    )
    [(peak, kwh, reset)] = values(
        rollups.five_minute_rollup(df), "pt_max", "impep_delta", "counter_reset"
    )
    assert math.isnan(peak) and (kwh, reset) == (0, True)


def test_daily_and_monthly_averages_are_weighted_by_sample_count(spark):
    hourly_df = hours(
        spark,
        [
            hour("10:00", 5.0, pt_avg=100.0, pt_max=150.0, pft_avg=0.9),
            hour("11:00", None, pft_avg=0.8),
            hour("18:00", 7.0, sample_count=20, pt_avg=50.0, pt_max=150.0, pft_avg=1.0),
            hour(
                "08-05 09:00",
                4.0,
                sample_count=0,
                pt_avg=160.0,
                pt_max=200.0,
                pft_avg=0.95,
            ),
        ],
    )
    five_minute_df = hours(
        spark, [hour("10:00", 0.0, ia_avg=3.0), hour("10:05", 0.0, ia_avg=8.0)]
    )
    daily_df = rollups.daily_rollup(hourly_df, five_minute_df)
    columns = (
        "sample_count",
        "impep_wbp_kwh",
        "impep_lwbp_kwh",
        "pt_avg",
        "pft_avg",
        "pft_min",
        "pt_max",
        "pt_max_at",
    )
    assert values(daily_df, "bucket_start", *columns, "hours_complete", "ia_max") == [
        (at("00:00"), 40, 7, 5, 50, 0.925, 0.8, 150, at("10:00"), 3, 8),
        (at("08-05 00:00"), 0, 0, 4, None, None, 0.95, 200, at("08-05 09:00"), 1, None),
    ]
    assert values(
        rollups.monthly_rollup(daily_df), "bucket_start", *columns, "days_complete"
    ) == [(at("08-01 00:00"), 40, 7, 9, 50, 0.925, 0.8, 200, at("08-05 09:00"), 2)]


def test_adjacent_days_share_midnight_counter(spark):
    rows = [
        reading("08-03 23:58", impep=1000.0),
        reading("12:00", impep=1500.0),
        reading("08-05 00:02", impep=1900.0),
    ]
    assert values(
        snapshots.day_counters(readings(spark, rows)),
        "bucket_start",
        "impep_start",
        "impep_end",
    ) == [
        (at("08-03 00:00"), None, 100),
        (at("08-04 00:00"), 100, 190),
        (at("08-05 00:00"), 190, None),
    ]


def test_reconciliation_passes_complete_day_and_flags_missing_snapshot(spark):
    full_day = [
        reading(at("00:00") + step * 30 * MINUTE, impep=step * 7.0, expep=0.0)
        for step in range(49)
    ]
    gap_day = [
        {**row, "meter_id": "holed"} for row in full_day if row["time"] != at("12:00")
    ]
    audit_df = reconcile_counters(readings(spark, full_day + gap_day)).filter(
        col("bucket_start") == lit(at("00:00"))
    )
    assert values(audit_df, "meter_id", "impep_diff_kwh", "status") == [
        ("holed", 2.8, "mismatch"),
        ("m", 0, "ok"),
    ]


@pytest.mark.parametrize("zone", ["Asia/Jakarta", "Europe/Berlin", "Asia/Kathmandu"])
def test_daily_from_readings_matches_rollup_of_finer_grains(spark, awkward_dir, zone):
    df = read_table(spark, awkward_dir, "meter_readings")
    settings = Settings(zone=zone)
    rollup_dfs = rollups.hourly_rollup(df, settings), rollups.five_minute_rollup(
        df, settings
    )
    assert_same_rows(
        rollups.daily_from_readings(df.repartition(5), settings),
        rollups.daily_rollup(*rollup_dfs, settings),
    )
