"""Tests for the incremental rollup job and the repair of late-arriving readings."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from tests.marts import FailingMart, assert_mart_matches_full_recompute
from tests.rows import at, hour, hours, reading, readings, values
from wattloom.operators import joins
from wattloom.plans.repair import repair_late_readings
from wattloom.plans.rollup import (
    preview_backlog,
    catch_up_rollups,
    get_pending_range,
    refresh_rollups,
    roll_up_range,
)
from wattloom.settings import DAY, DEFAULTS, HOUR, MINUTE, Settings
from wattloom.sources.datasets import read_table
from wattloom.sources.mart import (
    AGGREGATE_TABLES,
    DAILY,
    DAY_COUNTERS,
    FIVE_MINUTE,
    HOURLY,
    MONTHLY,
)
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.readings import FrameSource

JOB = DEFAULTS.rollup_job


def make_minute_readings(start: str, end: str) -> list[dict]:
    minutes = range((at(end) - at(start)) // MINUTE + 1)
    return [
        reading(at(start) + minute * MINUTE, impep=10.0 * minute) for minute in minutes
    ]


@pytest.fixture
def mart(spark, tmp_path):
    return ParquetMart(spark, str(tmp_path))


def test_refresh_covers_lookback_and_writes_only_closed_buckets(spark, mart):
    source = FrameSource(readings(spark, make_minute_readings("08:00", "12:30")))
    mart.set_watermark(JOB, at("10:07"))
    mart.set_watermark("other", at("01:00"))
    row_counts = refresh_rollups(source, mart, at("12:30"))

    assert row_counts == {
        FIVE_MINUTE.name: 39,
        HOURLY.name: 3,
        DAY_COUNTERS.name: 1,
        DAILY.name: 1,
        MONTHLY.name: 1,
    }
    assert values(mart.read(HOURLY), "bucket_start", "impep_delta") == [
        (at(f"{h:02}:00"), 60) for h in (9, 10, 11)
    ]
    assert values(mart.read(FIVE_MINUTE).agg(F.max("bucket_start"))) == [(at("12:10"),)]
    assert (mart.watermark(JOB), mart.watermark("other")) == (at("12:15"), at("01:00"))
    assert not any(refresh_rollups(source, mart, at("12:30")).values())


def test_late_day_refresh_rewrites_only_affected_partitions(spark, tmp_path, mart):
    source = FrameSource(readings(spark, make_minute_readings("08-02 00:00", "23:30")))
    refresh_rollups(source, mart, at("23:15"))
    files_before = set(tmp_path.rglob("*.parquet"))
    refresh_rollups(source, mart, at("23:30"))
    assert {
        str(file.parent.relative_to(tmp_path))
        for file in files_before ^ set(tmp_path.rglob("*.parquet"))
    } == {
        "meter_agg_5min/day=2026-08-04/hour=22",
        "meter_agg_5min/day=2026-08-04/hour=23",
        "meter_agg_1h/day=2026-08-04/hour=22",
        "meter_counter_daily/day=2026-08-04",
        "meter_agg_daily/day=2026-08-04",
        "meter_agg_monthly/month=2026-08-01",
        f"etl_state/job_name={JOB}",
    }


def test_refresh_reads_only_pending_range_and_previous_midnight(spark, mart):
    requested_ranges = []

    class SpySource(FrameSource):
        def within(self, ranges):
            requested_ranges.extend(
                (start, end.replace(microsecond=0)) for start, end in ranges
            )
            return super().within(ranges)

    mart.set_watermark(JOB, at("23:00"))
    refresh_rollups(
        SpySource(readings(spark, make_minute_readings("08-03 23:00", "23:30"))),
        mart,
        at("23:30"),
    )
    assert sorted(requested_ranges) == [
        (at("08-03 23:55"), at("00:05")),
        (at("21:55"), at("23:30")),
    ]
    assert values(mart.read(DAY_COUNTERS), "impep_start") == [(60,)]


def test_upsert_evaluates_input_once(spark, mart):
    mart.replace(HOURLY, hours(spark, [hour("10:00", 1.0), hour("11:00", 1.0)]))
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda meter_id: call_count.add(1) or meter_id
    ).asNondeterministic()
    updates_df = hours(spark, [hour("11:00", 2.0)]).withColumn(
        "meter_id", counting_udf("meter_id")
    )
    mart.upsert(HOURLY, updates_df, mart.stored_days(HOURLY, DEFAULTS.zone))
    assert call_count.value == 1 and values(mart.read(HOURLY), "impep_delta") == [
        (1,),
        (2,),
    ]


def test_catch_up_with_empty_source_leaves_watermark_unchanged(spark, mart):
    mart.set_watermark(JOB, at("10:07"))
    assert not any(catch_up_rollups(FrameSource(readings(spark, [])), mart).values())
    assert mart.watermark(JOB) == at("10:07")


def test_backlog_counts_readings_per_chunk_from_watermark(spark):
    source = FrameSource(readings(spark, make_minute_readings("08:00", "12:30")))
    assert values(preview_backlog(source, at("10:07"), at("12:30"))) == [
        (at("10:07"), at("11:07"), 60),
        (at("11:07"), at("12:07"), 60),
        (at("12:07"), at("12:15"), 8),
    ]
    assert preview_backlog(source, at("13:00"), at("12:30")).count() == 0


def test_refresh_without_new_readings_still_closes_open_buckets(spark, mart):
    source = FrameSource(readings(spark, make_minute_readings("10:00", "10:06")))
    assert refresh_rollups(source, mart, at("10:22"))[HOURLY.name] == 0
    refresh_rollups(source, mart, at("12:30"))
    assert values(mart.read(HOURLY), "bucket_start", "sample_count") == [
        (at("10:00"), 7)
    ]


def test_refresh_ignores_readings_after_as_of_time(spark, mart):
    source = FrameSource(
        readings(spark, [reading("10:00", impep=0.0), reading("11:03", impep=10.0)])
    )
    refresh_rollups(source, mart, at("11:02"), Settings(lag=MINUTE))
    assert values(mart.read(HOURLY), "impep_delta") == [(None,)]


def test_reading_just_after_midnight_sets_previous_day_end_counter(spark, mart):
    source = FrameSource(
        readings(
            spark,
            [reading("12:00", impep=1500.0), reading("08-05 00:02", impep=1900.0)],
        )
    )
    refresh_rollups(source, mart, at("13:00"))
    mart.set_watermark(JOB, at("08-05 01:30"))
    refresh_rollups(source, mart, at("08-05 02:00"))
    assert values(mart.read(DAY_COUNTERS), "impep_start", "impep_end") == [
        (190, None),
        (None, 190),
    ]


def test_empty_source_starts_one_backfill_period_back(spark, mart):
    source = FrameSource(readings(spark, []))
    assert (
        get_pending_range(source, mart, at("12:00")).start
        == at("12:00") - 30 * DAY - HOUR
    )
    assert not any(refresh_rollups(source, mart, at("12:00")).values())
    assert mart.watermark(JOB) == at("11:45")


def test_refresh_overwrites_estimates_only_for_hours_with_readings(spark, mart):
    mart.replace(
        HOURLY,
        hours(
            spark, [hour(start, 4.0, sample_count=0) for start in ("09:00", "10:00")]
        ),
    )
    refresh_rollups(FrameSource(readings(spark, [reading("10:30")])), mart, at("12:00"))
    assert values(mart.read(HOURLY), "bucket_start", "impep_delta") == [
        (at("09:00"), 4),
        (at("10:00"), None),
    ]
    assert values(mart.read(MONTHLY), "impep_total_kwh") == [(4,)]


def test_changed_range_recomputes_whole_days_and_their_months(spark, mart):
    starts = ["07-30 12:00", "07-31 01:00", "07-31 23:00", "08-01 05:00", "08-02 20:00"]
    mart.replace(HOURLY, hours(spark, (hour(start, 1.0) for start in starts)))
    assert roll_up_range(mart, at("08-01 00:20"), at("08-02 10:30")) == {
        DAILY.name: 2,
        MONTHLY.name: 2,
    }
    assert values(mart.read(MONTHLY), "bucket_start", "impep_total_kwh") == [
        (at("07-01 00:00"), 2),
        (at("08-01 00:00"), 1),
    ]
    assert mart.watermark(JOB) is None


@pytest.mark.parametrize(
    "settings",
    [
        DEFAULTS,
        Settings(zone="Europe/Berlin", tolerance=70 * MINUTE, lookback=2 * HOUR),
    ],
)
def test_incremental_runs_with_retries_match_full_recompute(
    spark, tmp_path, awkward_dir, settings
):
    readings_df = read_table(spark, awkward_dir, "meter_readings")
    source = FrameSource(readings_df)
    mart = FailingMart(spark, str(tmp_path), settings.zone)
    for elapsed_hours, failing_table in ((23.4, HOURLY), (49.1, MONTHLY)):
        as_of = source.earliest() + elapsed_hours * HOUR
        watermark = mart.watermark(JOB)
        mart.table = failing_table
        with pytest.raises(OSError, match="stopped"):
            refresh_rollups(source, mart, as_of, settings)
        assert mart.watermark(JOB) == watermark
        mart.table = None
        refresh_rollups(source, mart, as_of, settings)
    refresh_rollups(source, mart, source.latest() + DAY, settings)
    assert_mart_matches_full_recompute(mart, readings_df, settings)


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0])
def test_repaired_mart_matches_full_recompute(
    spark, mart, awkward_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    on_time_df = read_table(spark, awkward_dir, "meter_readings")
    late_df = read_table(spark, awkward_dir, "late_readings").drop("arrived_at")
    full_source = FrameSource(on_time_df.unionByName(late_df))
    refresh_rollups(FrameSource(on_time_df), mart, full_source.latest() + DAY)
    watermark = mart.watermark(JOB)

    repair_late_readings(full_source, mart, late_df)
    assert_mart_matches_full_recompute(mart, full_source.all())
    assert mart.watermark(JOB) == watermark


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0])
def test_repair_skips_other_meters_with_or_without_broadcast(
    spark, mart, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    on_time = [reading("00:03", meter_id=meter, ia=1.0, impep=5.0) for meter in "ab"]
    target_reading, other_reading = (
        reading("00:01", meter_id=meter, ia=99.0, impep=1.0) for meter in "ab"
    )
    refresh_rollups(FrameSource(readings(spark, on_time)), mart, at("12:00"))
    source = FrameSource(readings(spark, [*on_time, target_reading, other_reading]))
    repair = repair_late_readings(source, mart, readings(spark, [target_reading]))
    assert repair.written == {table.name: 1 for table in AGGREGATE_TABLES}
    assert_mart_matches_full_recompute(
        mart, readings(spark, [*on_time, target_reading])
    )


def test_repair_corrects_adjacent_hour_and_preserves_other_estimates(spark, mart):
    on_time = [
        reading("07:30"),
        reading("09:00", impep=0.0),
        reading("11:00", impep=90.0),
    ]
    late = [reading("10:02", impep=50.0)]
    mart.replace(
        HOURLY,
        hours(
            spark,
            [hour("07:00", 4.0, sample_count=0), hour("09:00", None, sample_count=1)],
        ),
    )
    mart.set_watermark(JOB, at("13:00"))
    repair = repair_late_readings(
        FrameSource(readings(spark, on_time + late)), mart, readings(spark, late)
    )
    assert values(repair.corrections.drop("meter_id")) == [
        (at("09:00"), 1, 1, None, 5),
        (at("10:00"), 0, 1, None, 4),
    ]
    assert values(mart.read(DAILY), "impep_total_kwh") == [(13,)]


def test_repair_fails_if_rollup_job_has_never_run(spark, mart):
    with pytest.raises(ValueError, match="never run"):
        repair_late_readings(
            FrameSource(readings(spark, [])), mart, readings(spark, [])
        )
