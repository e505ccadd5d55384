"""Tests for sessionization on a worked example and for the job that maintains the sessions table."""

from datetime import date

import pytest

from tests.rows import at, reading, readings, values
from wattloom.operators.runtime import runtime_rows
from wattloom.plans.runtime import (
    DroppedSessions,
    RuntimeReport,
    rebuild_sessions,
    recompute_day,
    refresh_sessions,
)
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.mart import SESSIONS
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.readings import FrameSource

POWER = {
    "08:00": 5.0,
    "08:10": 6.0,
    "08:20": 50.0,
    "08:30": None,
    "09:00": 0.0,
    "23:00": 20.0,
}
JOB = DEFAULTS.runtime_job


@pytest.fixture
def source(spark):
    rows = [reading(time, pt=watts) for time, watts in POWER.items()] + [
        reading("08-05 10:00", pt=90.0)
    ]
    return FrameSource(readings(spark, rows))


@pytest.fixture
def mart(spark, tmp_path):
    return ParquetMart(spark, str(tmp_path))


def test_runtime_has_one_row_per_machine_session_and_per_utility_day(spark):
    rows = [
        reading(time, pt=watts, device_type=kind)
        for time, watts in POWER.items()
        for kind in ("energy", "utils", "x")
    ]
    assert values(
        runtime_rows(readings(spark, rows)).drop("bucket_start", "meter_id")
    ) == [
        ("energy", 1, at("08:10"), at("08:30"), 1200, False, 2, 50),
        ("energy", 2, at("23:00"), at("08-05 00:00"), 3600, True, 1, 20),
        ("utils", 1, at("08:10"), at("08-05 00:00"), 4800, True, 3, 50),
    ]


def test_off_reading_at_same_timestamp_splits_session(spark):
    df = readings(
        spark,
        [reading("08:00", pt=9.0), reading("09:00", pt=9.0), reading("09:00", pt=0.0)],
    )
    assert values(runtime_rows(df), "session_no", "start_time", "stop_time") == [
        (1, at("08:00"), at("09:00")),
        (2, at("09:00"), at("08-05 00:00")),
    ]


def test_day_is_processed_only_after_lag_elapses(source, mart):
    assert refresh_sessions(source, mart, at("08-05 00:14:59")) == RuntimeReport(
        days=0, sessions=0
    )
    assert mart.watermark(JOB) is None
    assert refresh_sessions(source, mart, at("08-05 00:15")) == RuntimeReport(
        days=1, sessions=2
    )
    assert mart.watermark(JOB) == at("08-05 00:00")
    assert refresh_sessions(source, mart, at("08-07 03:00")) == RuntimeReport(
        days=2, sessions=1
    )
    assert refresh_sessions(source, mart, at("08-07 03:00")) == RuntimeReport(
        days=0, sessions=0
    )
    assert (mart.read(SESSIONS).count(), mart.watermark(JOB)) == (3, at("08-07 00:00"))


def test_rerun_after_uncommitted_watermark_is_idempotent(source, mart):
    recompute_day(source, mart, date(2026, 8, 4))
    refresh_sessions(source, mart, at("08-06 01:00"))
    assert mart.read(SESSIONS).count() == 3


def test_recompute_without_sessions_clears_day_and_preserves_watermark(source, mart):
    refresh_sessions(source, mart, at("08-06 01:00"))
    assert recompute_day(
        source, mart, date(2026, 8, 4), Settings(on_threshold=50)
    ) == RuntimeReport(days=1, sessions=0)
    assert values(mart.read(SESSIONS), "bucket_start") == [(at("08-05 00:00"),)]
    assert mart.watermark(JOB) == at("08-06 00:00")


def test_rebuild_drops_days_that_no_longer_have_readings(spark, source, mart):
    refresh_sessions(
        FrameSource(readings(spark, [reading("07-01 10:00", pt=9.0)])),
        mart,
        at("09-01 01:00"),
    )
    mart.set_watermark("other", at("12:00"))
    expected = RuntimeReport(
        1, 1, DroppedSessions(1, date(2026, 7, 1), date(2026, 7, 1))
    )

    assert (
        rebuild_sessions(
            source, mart, at("08-05 12:00"), Settings(on_threshold=20), dry_run=True
        )
        == expected
    )
    assert values(mart.read(SESSIONS), "start_time") == [(at("07-01 10:00"),)]
    assert mart.watermark(JOB) == at("09-01 00:00")

    assert (
        rebuild_sessions(source, mart, at("08-05 12:00"), Settings(on_threshold=20))
        == expected
    )
    assert values(mart.read(SESSIONS), "start_time") == [(at("08:20"),)]
    assert (mart.watermark(JOB), mart.watermark("other")) == (
        at("08-05 00:00"),
        at("12:00"),
    )


def test_dry_run_reports_counts_without_writing(source, mart, tmp_path):
    assert refresh_sessions(
        source, mart, at("08-06 01:00"), dry_run=True
    ) == RuntimeReport(days=2, sessions=3)
    assert not list(tmp_path.iterdir())


def test_empty_source_leaves_sessions_and_watermark_unchanged(spark, source, mart):
    refresh_sessions(source, mart, at("08-06 01:00"))
    mart.move_watermark(JOB, mart.watermark(JOB), at("00:00"))
    assert refresh_sessions(FrameSource(readings(spark, [])), mart) == RuntimeReport(
        days=0, sessions=0
    )
    assert (mart.read(SESSIONS).count(), mart.watermark(JOB)) == (3, at("00:00"))
