"""Tests for pre-billing corrections, the month-end close, and jobs with an empty input table."""

import math
from datetime import date

import pytest

from tests import awkward
from tests.compare import assert_same_rows, run_sql
from tests.marts import FailingMart, assert_mart_matches_full_recompute
from tests.rows import at, hour, hours, reading, readings, values
from wattloom.operators.gapfill import parse_requests
from wattloom.plans.corrections import merge_aliases, void_hours
from wattloom.plans.rollup import refresh_rollups, roll_up_days
from wattloom.queries import gapfill, mart_jobs, runtime
from wattloom.settings import DEFAULTS
from wattloom.sources.mart import DAILY, DAY_COUNTERS, HOURLY, MONTHLY, VOIDED_HOURS
from wattloom.sources.readings import FrameSource

JOB = DEFAULTS.rollup_job


@pytest.fixture
def mart(spark, tmp_path):
    return FailingMart(spark, str(tmp_path / "mart"))


def test_void_hours_archives_original_rows_and_resumes_after_failure(spark, mart):
    invalid_rows = [
        hour("08:00", 1.61, pt_max=1000.0),
        hour("09:00", 0.11, pt_max=-5000.0),
        hour("10:00", math.nan, pt_max=1.0),
    ]
    valid_rows = [
        hour("11:00", 1.6, pt_max=1000.0),
        hour("12:00", 2.0, pt_max=None),
        hour("13:00", 3.0, pt_max=1.0, sample_count=0),
        hour("14:00", 4.0, pt_max=math.nan),
        hour("14:00", 5.0, pt_max=9000.0, meter_id="other"),
    ]
    mart.replace(HOURLY, hours(spark, invalid_rows + valid_rows))
    roll_up_days(mart, mart.stored_days(HOURLY, DEFAULTS.zone))
    mart.table = DAILY
    with pytest.raises(OSError, match="stopped"):
        void_hours(mart)
    mart.table = None

    assert void_hours(mart).written == {
        VOIDED_HOURS.name: 0,
        HOURLY.name: 0,
        DAILY.name: 1,
        MONTHLY.name: 1,
    }
    assert_same_rows(mart.read(VOIDED_HOURS), hours(spark, invalid_rows))
    assert_same_rows(
        mart.read(HOURLY),
        hours(
            spark, [row | {"impep_delta": None} for row in invalid_rows] + valid_rows
        ),
    )
    assert values(mart.read(MONTHLY), "meter_id", "impep_total_kwh") == [
        ("m", 10.6),
        ("other", 5),
    ]
    assert mart.watermark(JOB) is None


def test_aliases_are_merged_into_canonical_meter_in_every_table(spark, tmp_path, mart):
    canonical_rows = [
        reading("08-03 23:00", impep=0.0),
        reading("00:30", impep=60.0),
        reading("01:00", impep=90.0),
    ]
    alias_rows = [
        reading("00:02", meter_id=" M", impep=50.0),
        reading("07-01 12:00", meter_id="M", impep=1.0),
    ]
    unaffected_rows = [reading("10:00", meter_id=meter) for meter in ("é", "É")]
    source = FrameSource(readings(spark, canonical_rows + alias_rows + unaffected_rows))
    refresh_rollups(source, mart, at("12:15"))
    for _ in range(2):
        merge_aliases(source, mart, str(tmp_path / "aliases"))
        assert_mart_matches_full_recompute(
            mart,
            readings(
                spark,
                canonical_rows
                + [row | {"meter_id": "m"} for row in alias_rows]
                + unaffected_rows,
            ),
        )
    assert values(mart.read(DAILY).filter("meter_id = 'm'"), "impep_total_kwh") == [
        (0,),
        (4,),
        (5,),
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "aliases")), "meter_id", "main_id"
    ) == [(" M", "m"), ("M", "m")]
    assert mart.watermark(JOB) == at("12:00")


@pytest.mark.parametrize(
    ("query", "sql", "empty"),
    [
        pytest.param(query, sql, table, id=f"{query.__name__}-{table}")
        for query, sql, tables in (
            (
                mart_jobs.refresh_mart,
                mart_jobs.REFRESHED_HOURS_SQL,
                "meter_readings hourly_history etl_state",
            ),
            (
                runtime.refresh_runtime,
                runtime.REFRESHED_SESSIONS_SQL,
                "meter_readings runtime_history etl_state",
            ),
            (
                gapfill.gap_fill_rollup,
                gapfill.FILLED_DAYS_SQL,
                "fill_requests hourly_history",
            ),
        )
        for table in tables.split()
    ],
)
def test_job_matches_reference_sql_with_one_empty_input_table(
    spark, tmp_path, query, sql, empty
):
    data_dir = awkward.write_tables(tmp_path, awkward.tables(seed=1) | {empty: []})
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))
