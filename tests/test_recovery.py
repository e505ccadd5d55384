"""Tests for mart crash recovery, concurrent runs and legacy schema migration."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from tests.compare import assert_same_rows
from tests.marts import (
    assert_mart_matches_full_recompute,
    data_files,
    meanwhile,
    stopping_mid_swap,
)
from tests.rows import at, create_df, hour, hours, reading, readings, values
from tests.test_marts import august_days
from wattloom import schemas
from wattloom.operators import rollups
from wattloom.operators.gapfill import parse_requests
from wattloom.plans.gapfill import upsert_estimates
from wattloom.plans.rollup import refresh_rollups
from wattloom.plans.runtime import refresh_sessions
from wattloom.settings import DEFAULTS
from wattloom.sources import folders
from wattloom.sources.journal import Journal
from wattloom.sources.mart import DAILY, HOURLY, JOB_STATE, MONTHLY, StaleRunError
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.partitions import ConcurrentWriteError, PartitionedTable
from wattloom.sources.readings import FrameSource


@pytest.fixture
def mart(spark, tmp_path):
    return ParquetMart(spark, str(tmp_path))


def stop(*_):
    raise OSError("stopped for the test")


def test_crash_between_delete_and_rename_preserves_estimates(spark, tmp_path, mart):
    mart.replace(
        HOURLY,
        hours(spark, [hour("02:00", 4.0, sample_count=0), hour("08-03 02:00", 1.0)]),
    )
    source = FrameSource(
        readings(spark, [reading("10:00", impep=0.0), reading("10:58", impep=30.0)])
    )
    with stopping_mid_swap(mart.path(HOURLY)):
        refresh_rollups(source, mart, at("12:00"))
    assert (
        not data_files(tmp_path / HOURLY.name / "day=2026-08-04")
        and mart.watermark(DEFAULTS.rollup_job) is None
    )

    expected = [(at("08-03 02:00"), 1), (at("02:00"), 4), (at("10:00"), 3)]
    assert values(mart.read(HOURLY), "bucket_start", "impep_delta") == expected
    refresh_rollups(source, ParquetMart(spark, str(tmp_path)), at("12:00"))
    assert (
        values(spark.read.parquet(mart.path(HOURLY)), "bucket_start", "impep_delta")
        == expected
    )
    assert values(mart.read(MONTHLY), "impep_total_kwh") == [(7,)]


def test_interrupted_write_is_atomic_and_applied_exactly_once(spark, mart):
    mart.replace(
        HOURLY, hours(spark, (hour(f"08-0{day} 10:00", 1.0) for day in (3, 4, 5)))
    )
    with stopping_mid_swap(mart.path(HOURLY)):
        mart.replace(
            HOURLY,
            hours(spark, [hour("08-05 10:00", 2.0), hour("08-06 10:00", 2.0)]),
            august_days(4, 6),
        )
    with stopping_mid_swap(mart.path(HOURLY)):
        mart.finish_writes([HOURLY])
    assert values(mart.read(HOURLY, august_days(3, 6)), "impep_delta") == [
        (1,),
        (2,),
        (2,),
    ]
    assert mart.read(HOURLY, august_days(4, 4)).count() == 0

    for _ in range(2):
        stored_df = mart.read(HOURLY, august_days(5, 5))
        mart.upsert(
            HOURLY,
            stored_df.withColumn("impep_delta", stored_df.impep_delta * 10),
            august_days(5, 5),
        )
    assert values(spark.read.parquet(mart.path(HOURLY)), "impep_delta") == [
        (1,),
        (2,),
        (200,),
    ]


def test_interrupted_gap_fill_is_recovered_by_rerun_not_by_unrelated_job(
    spark, tmp_path, mart
):
    mart.replace(HOURLY, hours(spark, [hour("08-03 09:00", 1.0), hour("10:00", 1.0)]))
    request = dict(
        request_id=1,
        meter_id="m",
        day_list="2026-08-04",
        total_kwh=6.0,
        habit_day=date(2026, 8, 3),
    )
    requests = parse_requests(create_df(spark, schemas.FILL_REQUESTS, [request]))
    with stopping_mid_swap(mart.path(HOURLY)):
        upsert_estimates(requests, mart)

    refresh_sessions(FrameSource(readings(spark, [])), mart)
    assert not data_files(tmp_path / HOURLY.name / "day=2026-08-04")
    assert upsert_estimates(requests, mart).written == {HOURLY.name: 0}
    assert values(spark.read.parquet(mart.path(HOURLY)), "impep_delta") == [
        (1,),
        (1,),
        (6,),
    ]


def test_overwrite_is_atomic_when_any_step_fails(spark, tmp_path, monkeypatch):
    def make_df(value: int, *partitions: str):
        return spark.range(value, value + 1, numPartitions=1).withColumn(
            "part", explode(lit(list(partitions)))
        )

    def inject_failure(step):
        return lambda *args: step(*args) if next(remaining_steps, None) else stop()

    old_rows = [(1,)] * 3
    new_rows = [(1,), (2,), (2,)]
    outcomes = []
    for fail_after in range(6):
        path, remaining_steps = str(tmp_path / str(fail_after)), iter(
            [True] * fail_after
        )
        PartitionedTable(spark, path, "part").overwrite(
            make_df(1, "kept", "replaced", "emptied")
        )
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            for name in ("write_file", "move", "overwrite_partitions"):
                patch.setattr(folders, name, inject_failure(getattr(folders, name)))
            patch.setattr(
                PartitionedTable, "_empty", inject_failure(PartitionedTable._empty)
            )
            target_partitions = [("replaced",), ("emptied",)]
            PartitionedTable(spark, path, "part").overwrite(
                make_df(2, "replaced", "added"), target_partitions, clear=True
            )

        table = PartitionedTable(spark, path, "part")
        outcomes.append(values(table.read(spark.range(0).schema, [()])))
        table.finish_swap()
        assert (
            values(spark.read.parquet(path), "id") == outcomes[-1]
            and not table.finish_swap()
        )
    assert outcomes == [old_rows] * 2 + [new_rows] * 4


def test_successful_and_rejected_writes_clean_up_staged_rows(spark, tmp_path, mart):
    mart.replace(HOURLY, hours(spark, [hour("10:00", 1.0)]))
    mart.upsert(
        HOURLY,
        hours(spark, [hour("10:00", 2.0), hour("08-05 10:00", 2.0)]),
        august_days(4, 5),
    )
    assert not list((tmp_path / HOURLY.name / "_swaps").iterdir())
    with pytest.raises(Exception, match="outside the days"):
        mart.upsert(HOURLY, hours(spark, [hour("08-09 10:00", 2.0)]), august_days(4, 4))
    assert not list((tmp_path / HOURLY.name / "_swaps").iterdir())


@pytest.mark.parametrize("day", [4, 5], ids=["stored day", "new day"])
def test_conflicting_upsert_fails_and_preserves_concurrently_written_estimates(
    spark, tmp_path, mart, day
):
    mart.replace(HOURLY, hours(spark, [hour("10:00", 1.0)]))
    measured_df = hours(spark, [hour("11:00", 2.0), hour("08-05 11:00", 2.0)])
    estimate_df = hours(spark, [hour(f"08-0{day} 02:00", 4.0, sample_count=0)])
    with meanwhile(
        lambda: mart.upsert(HOURLY, estimate_df, august_days(day, day))
    ), pytest.raises(ConcurrentWriteError):
        mart.upsert(HOURLY, measured_df, august_days(4, 5))
    assert values(mart.read(HOURLY), "impep_delta") == [(1,), (4,)]
    assert not list((tmp_path / HOURLY.name / "_swaps").iterdir())

    mart.upsert(HOURLY, measured_df, august_days(4, 5))
    assert values(mart.read(HOURLY), "impep_delta") == [(1,), (2,), (2,), (4,)]


def test_concurrent_writes_to_different_days_do_not_conflict(spark, mart):
    mart.replace(HOURLY, hours(spark, [hour("08-03 10:00", 1.0), hour("10:00", 1.0)]))
    with meanwhile(
        lambda: mart.upsert(
            HOURLY, hours(spark, [hour("08-03 02:00", 4.0)]), august_days(3, 3)
        )
    ):
        mart.upsert(HOURLY, hours(spark, [hour("11:00", 2.0)]), august_days(4, 4))
    assert values(mart.read(HOURLY), "impep_delta") == [(1,), (1,), (2,), (4,)]


def test_read_rejects_unexpected_partition_columns(spark, mart):
    hours(spark, [hour("10:00", 1.0)]).write.partitionBy("meter_id").parquet(
        mart.path(HOURLY)
    )
    with pytest.raises(ValueError, match="should be partitioned by day"):
        mart.read(HOURLY)


@pytest.mark.parametrize("declaration", ["old", "none", "cut short"])
def test_migration_modifies_no_data_files_and_reads_at_most_one(
    spark, tmp_path, mart, declaration
):
    legacy_rows = [
        {"bucket_start": at(f"08-0{day} 00:00"), "meter_id": "m", "pt_max": 8.0}
        for day in (1, 2)
    ]
    mart.replace(DAILY, create_df(spark, schemas.LEGACY_DAYS, legacy_rows))
    if declaration == "old":
        folders.write_declared_schema(spark, mart.path(DAILY), schemas.LEGACY_DAYS)
    elif declaration == "cut short":
        folders.write_file(spark, f"{mart.path(DAILY)}/_common_metadata", b"PAR1")
    original_contents = {
        file: file.read_bytes() for file in sorted(data_files(tmp_path))
    }
    for file in list(original_contents)[declaration != "old" :]:
        file.write_text("made unreadable for the test")
    files_before = data_files(tmp_path)

    assert len(mart.apply_schema()[DAILY.name]) == 13 and mart.apply_schema() == {}
    assert data_files(tmp_path) == files_before

    for file, content in original_contents.items():
        file.write_bytes(content)
    mart.upsert(
        DAILY,
        rollups.daily_rollup(hours(spark, [hour("10:00", 1.0, counter_reset=True)])),
        august_days(4, 4),
    )
    direct_read_df = spark.read.parquet(mart.path(DAILY)).drop("day")
    assert_same_rows(direct_read_df, mart.read(DAILY))
    actual = values(direct_read_df, "pt_max", "hours_complete", "counter_reset_count")
    assert actual == [(8, None, 0), (8, None, 0), (None, 1, 1)]


@pytest.mark.parametrize(
    ("job", "name", "reached"),
    [
        (refresh_rollups, DEFAULTS.rollup_job, "08-07 11:45"),
        (refresh_sessions, DEFAULTS.runtime_job, "08-07 00:00"),
    ],
)
def test_stale_run_cannot_rewind_watermark(spark, mart, job, name, reached):
    readings_df = readings(spark, [reading("10:00", pt=900.0)])

    class ConcurrentRunSource(FrameSource):
        def within(self, ranges):
            job(FrameSource(readings_df), mart, at("08-07 12:00"))
            return super().within(ranges)

    mart.set_watermark(name, at("00:00"))
    with pytest.raises(StaleRunError):
        job(ConcurrentRunSource(readings_df), mart, at("08-05 12:00"))
    assert mart.watermark(name) == at(reached)


def test_stale_run_leaves_mart_consistent_with_watermark(spark, mart):
    counters = {"00:00": 0.0, "10:00": 40.0, "08-05 00:00": 90.0}
    readings_df = readings(
        spark, (reading(time, impep=value) for time, value in counters.items())
    )

    class ConcurrentRunSource(FrameSource):
        def within(self, ranges):
            refresh_rollups(FrameSource(readings_df), mart, at("08-07 12:00"))
            return super().within(ranges)

    mart.set_watermark(DEFAULTS.rollup_job, at("00:00"))
    with pytest.raises(StaleRunError):
        refresh_rollups(ConcurrentRunSource(readings_df), mart, at("12:00"))
    assert_mart_matches_full_recompute(mart, readings_df)


def test_restoring_state_table_overrides_watermark_history(spark, mart):
    mart.set_watermark("job", at("12:00"))
    mart.replace(
        JOB_STATE,
        create_df(
            spark,
            schemas.JOB_STATE,
            [{"job_name": "job", "last_processed_until": at("09:00")}],
        ),
    )
    mart.move_watermark("job", at("09:00"), at("10:00"))
    history = values(mart.watermark_history("job"), "number", "last_processed_until")
    assert history == [(1, at("12:00")), (2, None), (3, at("10:00"))]
    assert mart.watermark_history("other").count() == 0


def test_journal_finds_latest_entry_and_rejects_duplicate_sequence_numbers(
    spark, tmp_path
):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, {})
    for number in range(1, 35):
        assert journal.append(number, {"value": number}) and not journal.append(
            number, {"value": -1}
        )
        assert journal.latest() == (number, {"value": number})
    assert values(journal.history("value: long")) == [
        (number, number) for number in range(1, 35)
    ]
