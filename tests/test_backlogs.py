"""Test that large backlogs and corrections avoid unnecessary recomputation, shuffles and writes."""

from hashlib import sha512

import pytest

from tests.marts import assert_mart_matches_full_recompute, data_files
from tests.rows import at, hour, hours, reading, readings, values
from tests.test_marts import august_days
from tests.test_scaling import shuffle_sizes
from wattloom.operators import joins
from wattloom.plans import repair, rollup
from wattloom.schemas import READINGS
from wattloom.session import configured
from wattloom.settings import DEFAULTS, HOUR, MINUTE, Settings
from wattloom.sources import folders
from wattloom.sources.mart import DAILY, FIVE_MINUTE, HOURLY
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.partitions import PartitionedTable
from wattloom.sources.readings import FrameSource
from wattloom.streaming import intake
from wattloom.streaming.archive import ReadingArchive


def test_filters_readings_when_affected_hours_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    late_rows = [reading(at("00:30") + i * 2 * HOUR) for i in range(70)]
    snapshot_rows = [reading("08-03 23:55"), reading("01:05")]
    unaffected_rows = [
        reading("08-03 23:54"),
        reading("01:06"),
        reading("00:30", meter_id="other"),
    ]
    readings_df = readings(spark, late_rows + snapshot_rows + unaffected_rows)
    with repair.AffectedHours(readings(spark, late_rows), DEFAULTS) as affected:
        assert values(affected.narrow(readings_df)) == values(
            readings(spark, late_rows)
        )
        assert values(affected.narrow(readings_df, with_snapshots=True)) == values(
            readings(spark, late_rows + snapshot_rows)
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_selects_only_affected_hours_with_half_hour_utc_offset(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(repair, "MAX_BROADCAST_BYTES", broadcast_bytes)
    starts = [at("00:30") + i * HOUR for i in range(200)]
    late_df = readings(spark, [reading(start + 30 * MINUTE) for start in starts[::3]])
    hourly_df = hours(
        spark,
        [hour(start, 1.0, meter_id=meter) for start in starts for meter in ("m", "M")],
    )
    with repair.AffectedHours(late_df, Settings(zone="Asia/Kolkata")) as affected:
        assert values(affected.select(hourly_df), "bucket_start", "meter_id") == [
            (start, "m") for start in starts[::3]
        ]


def create_random_df(spark, version):
    return spark.range(0, 90_000, numPartitions=3).selectExpr(
        "xxhash64(id) AS id", f"{version} AS version", "'a' AS k"
    )


def test_large_partition_overwrite_does_not_rewrite_staged_files(
    spark, tmp_path, monkeypatch
):
    PartitionedTable(spark, str(tmp_path), "k").overwrite(create_random_df(spark, 1))
    monkeypatch.setattr(
        folders,
        "overwrite_partitions",
        lambda *_: pytest.fail("the staged rows were copied"),
    )
    PartitionedTable(spark, str(tmp_path), "k").overwrite(
        create_random_df(spark, 2), [("a",)]
    )
    assert values(
        spark.read.parquet(str(tmp_path)).groupBy("k", "version").count()
    ) == [("a", 2, 90_000)]
    assert len(data_files(tmp_path)) == 3


@pytest.mark.parametrize(
    ("step", "file"),
    [("write_file", "_moving"), ("move", "part-00002"), ("move", "plan.json")],
)
def test_interrupted_large_overwrite_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, step, file
):
    def open_table():
        return PartitionedTable(spark, str(tmp_path), "k")

    def fail_on_file(session, path, *args, original_step=getattr(folders, step)):
        if path.rpartition("/")[2].startswith(file):
            raise OSError("stopped for the test")
        original_step(session, path, *args)

    open_table().overwrite(create_random_df(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders, step, fail_on_file)
        open_table().overwrite(create_random_df(spark, 2), [("a",)])
    assert values(
        open_table()
        .read(create_random_df(spark, 2).drop("k").schema, [()])
        .groupBy("version")
        .count()
    ) == [(2, 90_000)]
    assert open_table().finish_swap()
    assert values(spark.read.parquet(str(tmp_path)).groupBy("version").count()) == [
        (2, 90_000)
    ]


def test_lookback_across_midnight_does_not_rewrite_rest_of_backfilled_day(
    spark, tmp_path
):
    readings_df = readings(
        spark, map(reading, ["08-03 00:30", "10:00", "23:30", "08-05 00:30"])
    )
    source = FrameSource(readings_df)
    mart = ParquetMart(spark, str(tmp_path))
    table_path = tmp_path / FIVE_MINUTE.name
    rollup.refresh_rollups(source, mart, at("08-05 00:20"))
    initial_files = data_files(table_path / "day=2026-08-04")
    rollup.refresh_rollups(source, mart, at("08-05 03:00"))
    assert [
        file.parent.name
        for file, _ in initial_files.items() & data_files(table_path).items()
    ] == ["hour=10"]
    assert [file.parent.name for file in data_files(table_path / "day=2026-08-03")] == [
        "hour=all"
    ]
    assert_mart_matches_full_recompute(mart, readings_df)


def test_rolls_up_changed_days_without_shuffling_five_minute_rows(
    spark, tmp_path, monkeypatch
):
    mart = ParquetMart(spark, str(tmp_path))
    meters = [f"m{i}" for i in range(30)]
    upserts = {}
    changed_df = hours(
        spark, [hour("00:00", 1.0, meter_id=meter) for meter in meters[1:]]
    )
    samples = [(at("00:00") + i * 5 * MINUTE, i / 7) for i in range(288)]
    buckets = [
        hour(start, 1.0, meter_id=meter, ia_avg=amperes)
        for meter in meters
        for start, amperes in samples
    ]
    mart.replace(
        HOURLY, hours(spark, [hour("00:00", 1.0, meter_id=meter) for meter in meters])
    )
    mart.replace(FIVE_MINUTE, hours(spark, buckets))
    monkeypatch.setattr(
        mart, "upsert", lambda table, df, _: upserts.update({table: df})
    )
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        rollup.roll_up_days(mart, august_days(4, 4), changed=changed_df)
        assert sum(map(sum, shuffle_sizes(upserts[DAILY]))) < 4 * len(buckets)
    assert values(upserts[DAILY], "meter_id", "ia_max") == [
        (meter, 41) for meter in sorted(meters[1:])
    ]


def test_late_reading_does_not_rewrite_backlog_day_partition(spark, tmp_path):
    archive = ReadingArchive(spark, str(tmp_path), READINGS, DEFAULTS.zone)
    backlog = [
        reading("10:00", cycle_id=sha512(str(i).encode()).hexdigest())
        for i in range(20_000)
    ]
    intake.append_new_readings(readings(spark, backlog), 0, archive)
    initial_files = {file.name for file in data_files(tmp_path)}

    late_rows = [reading("11:00"), reading("08-05 10:00")]
    for batch_id in (1, 1, 2):
        intake.append_new_readings(
            readings(spark, [backlog[0], *late_rows]), batch_id, archive
        )
    assert initial_files < {file.name for file in data_files(tmp_path)}
    assert values(archive.all(), "time", "cycle_id") == values(
        readings(spark, backlog + late_rows), "time", "cycle_id"
    )
