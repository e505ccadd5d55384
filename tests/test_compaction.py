"""Test that compaction keeps tables with many small appends cheap to read. All logger lines are synthetic."""

import pytest

from tests.marts import data_files, meanwhile
from tests.rows import at, create_df, make_logger_line, reading, readings, values
from tests.test_marts import august_days
from wattloom import cli, schemas
from wattloom.plans.ingest import ingest_lines
from wattloom.settings import DEFAULTS
from wattloom.sources import reading_store
from wattloom.sources.partitions import ConcurrentWriteError, PartitionedTable
from wattloom.sources.reading_store import ReadingStore
from wattloom.streaming import intake
from wattloom.streaming.archive import ReadingArchive


@pytest.fixture
def distinct(spark, tmp_path):
    return ReadingArchive(spark, str(tmp_path), schemas.READINGS, DEFAULTS.zone)


@pytest.fixture
def store(spark, tmp_path):
    return ReadingStore(spark, str(tmp_path / "readings"))


def deliver(store, *times):
    store.append(readings(store.spark, map(reading, times)).coalesce(1))


def read_stored_timestamps(store):
    """Read all timestamps directly from the Parquet files, as an external reader would."""
    return [time for [time] in values(store.spark.read.parquet(store.path), "time")]


def test_appends_are_compacted_once_and_logger_files_can_still_be_reloaded(
    spark, tmp_path, store, capsys
):
    lines_df = create_df(
        spark,
        schemas.READING_LINES,
        [{"line_id": 1, "file_name": "log", "raw_line": make_logger_line()}],
    )
    ingest_lines(lines_df, store.path, str(tmp_path / "quarantine"))
    times = ["08-03 10:00", "09:00", "09:00", "23:59:59"]
    for time in times:
        deliver(store, time)
    assert not store.compact(august_days(3, 3)) and store.compact() == august_days(4, 4)
    compacted_files = data_files(tmp_path)
    assert (
        len(data_files(tmp_path / "readings" / "day=2026-08-04")) == 2
        and not store.compact()
    )

    deliver(store, "01:00")
    deliver(store, "02:00")
    cli.main(["compact", "--readings", store.path], spark)
    assert (
        "'merged_days': 1" in capsys.readouterr().out
        and compacted_files.items() <= data_files(tmp_path).items()
    )
    ingest_lines(
        lines_df.limit(0), store.path, str(tmp_path / "quarantine"), emptied=["log"]
    )
    assert read_stored_timestamps(store) == sorted(map(at, [*times, "01:00", "02:00"]))
    with pytest.raises(SystemExit, match="not a readings table"):
        cli.main(["compact", "--readings", str(tmp_path)], spark)


def test_interrupted_compaction_does_not_duplicate_readings(store, monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped for the test")

    deliver(store, "09:00")
    deliver(store, "10:00")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "_empty", raise_os_error)
        store.compact()
    assert store.all().count() == 2
    deliver(store, "11:00")
    assert read_stored_timestamps(store) == [at("09:00"), at("10:00"), at("11:00")]


def test_compaction_aborts_on_concurrent_append(store):
    deliver(store, "09:00")
    deliver(store, "10:00")
    with meanwhile(lambda: deliver(store, "11:00")), pytest.raises(
        ConcurrentWriteError
    ):
        store.compact()
    assert store.compact() and read_stored_timestamps(store) == [
        at("09:00"),
        at("10:00"),
        at("11:00"),
    ]


def test_streaming_compaction_preserves_all_columns_and_is_idempotent_on_replay(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(reading_store, "BATCHES_PER_MERGE", 2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        store.add_batch(
            readings(spark, [reading("10:00")]).selectExpr(
                "*", f"{batch_id} AS line_id"
            ),
            batch_id,
        )
    assert values(spark.read.parquet(store.path), "line_id") == [
        (line_id,) for line_id in range(5)
    ]
    assert len(data_files(tmp_path)) == 3


def test_deduplicates_after_compaction_and_batch_replay(spark, tmp_path, distinct):
    batches = [
        ["08:00"],
        ["09:00"],
        ["23:59", "08-05 00:10"],
        ["08:00", "23:59", "08-05 00:20"],
        [],
    ]
    for batch_id in (0, 1, 2, 2, 3, 4):
        intake.append_new_readings(
            readings(spark, map(reading, batches[batch_id])), batch_id, distinct
        )
    assert values(distinct.all(), "time") == sorted(
        {(at(time),) for batch in batches for time in batch}
    )
    assert len(data_files(tmp_path / "day=2026-08-04")) == 1


def test_deduplication_scans_only_hours_in_current_batch(spark, tmp_path, distinct):
    intake.append_new_readings(readings(spark, [reading("08:00")]), 0, distinct)
    original_contents = {file: file.read_bytes() for file in data_files(tmp_path)}
    for file in original_contents:
        file.write_text("made unreadable for the test")
    intake.append_new_readings(readings(spark, [reading("23:00")]), 1, distinct)
    intake.append_new_readings(
        readings(spark, [reading("23:00"), reading("23:30")]), 2, distinct
    )

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert values(distinct.all(), "time") == [
        (at(time),) for time in ("08:00", "23:00", "23:30")
    ]
