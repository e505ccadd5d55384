"""Contract tests for the mart behaviour that jobs depend on."""

import uuid
from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.rows import at, hour, hours, reading, readings, values
from wattloom.functions import periods
from wattloom.functions.days import DayRanges
from wattloom.plans.rollup import refresh_rollups
from wattloom.settings import DEFAULTS
from wattloom.sources.datasets import read_table
from wattloom.sources.mart import HOURLY, JOB_STATE, TABLES
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.readings import FrameSource


def august_days(first_day: int, last_day: int) -> DayRanges:
    return DayRanges.between(
        date(2026, 8, first_day), date(2026, 8, last_day), DEFAULTS.zone
    )


def test_parquet_tables_can_be_read_without_this_library(spark, tmp_path):
    mart = ParquetMart(spark, str(tmp_path))
    mart.create_tables()
    for table in TABLES:
        assert spark.read.parquet(mart.path(table)).schema == table.schema
    hourly_df = hours(spark, [hour("10:00", 1.0)])
    mart.replace(HOURLY, hourly_df)
    assert_same_rows(
        spark.read.parquet(mart.path(HOURLY))
        .filter("day = '2026-08-04'")
        .drop("day", "hour"),
        hourly_df,
    )


def test_upsert_does_not_rewrite_other_day_partitions(spark, tmp_path):
    mart = ParquetMart(spark, str(tmp_path))
    mart.replace(HOURLY, hours(spark, [hour("10:00", 1.0), hour("08-05 10:00", 1.0)]))
    files_before = set((tmp_path / HOURLY.name / "day=2026-08-05").rglob("*"))
    mart.upsert(HOURLY, hours(spark, [hour("11:00", 1.0)]), august_days(4, 4))
    assert set((tmp_path / HOURLY.name / "day=2026-08-05").rglob("*")) == files_before


def test_parquet_mart_rejects_day_ranges_in_another_time_zone(spark, tmp_path):
    with pytest.raises(ValueError, match="partitioned by the days of UTC"):
        ParquetMart(spark, str(tmp_path), "UTC").read(HOURLY, august_days(4, 4))


def test_upsert_in_wrong_time_zone_fails_without_data_loss(spark, tmp_path):
    stored_df = hours(spark, [hour("08-03 12:00", 1.0), hour("03:00", 1.0)])
    ParquetMart(spark, str(tmp_path)).replace(HOURLY, stored_df)
    utc_mart = ParquetMart(spark, str(tmp_path), "UTC")
    with pytest.raises(Exception, match="outside the days"):
        utc_mart.upsert(
            HOURLY,
            hours(spark, [hour("12:00", 1.0)]),
            DayRanges.of([date(2026, 8, 4)], "UTC"),
        )
    assert_same_rows(utc_mart.read(HOURLY), stored_df)


def test_partitioned_source_is_pruned_by_day(spark, tmp_path):
    df = readings(spark, map(reading, ["08-03 23:59", "00:00", "23:59", "08-05 00:00"]))
    df.withColumn("day", periods.local_date("time", DEFAULTS.zone)).write.partitionBy(
        "day"
    ).parquet(f"{tmp_path}/t")
    day_df = FrameSource(spark.read.parquet(f"{tmp_path}/t"), "day").between(
        at("00:00"), at("08-05 00:00")
    )
    for file in (tmp_path / "t" / "day=2026-08-05").glob("*.parquet"):
        file.write_text("made unreadable for the test")
    assert values(day_df, "time") == [(at("00:00"),), (at("23:59"),)]
