"""Tests for long-running streams: incremental reads, compaction, clock skew handling and dropped-reading metrics."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.marts import assert_mart_matches_full_recompute, data_files
from tests.rows import at, reading, readings, values
from tests.test_rollup_job import make_minute_readings
from tests.test_streaming import StreamHarness
from wattloom.functions import clock
from wattloom.functions.days import DayRanges
from wattloom.schemas import LATE_READINGS, READINGS
from wattloom.settings import DAY, DEFAULTS, HOUR, MINUTE, Settings
from wattloom.sources.mart import DAY_COUNTERS, HOURLY, SESSIONS
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.sources.partitions import PartitionedTable
from wattloom.streaming import liveness, marts, windows
from wattloom.streaming.archive import ReadingArchive
from wattloom.streaming.progress import StreamReport, get_dropped_reading_counts
from wattloom.streaming.sinks import append_to_parquet

CLOCK_LEAD_SETTINGS = Settings(max_clock_lead=10 * MINUTE)
FAR_FUTURE = at("12:00").replace(year=2226)


class SpyArchive(ReadingArchive):
    """An archive that records the time ranges requested (ends truncated to the second) and the batch IDs read."""

    def watch(self):
        self.ranges, self.batches = set(), set()

    def within(self, ranges):
        df = super().within(ranges)
        self.ranges |= {(start, end.replace(microsecond=0)) for start, end in ranges}
        self.batches |= {
            int(file.split("/")[-2].removeprefix("batch_id="))
            for file in df.inputFiles()
        }
        return df


@pytest.fixture
def archive(spark, tmp_path):
    archive = SpyArchive(spark, str(tmp_path / "archive"), READINGS, DEFAULTS.zone)
    archive.watch()
    return archive


@pytest.fixture
def mart(spark, tmp_path):
    return ParquetMart(spark, str(tmp_path / "mart"))


def test_end_of_day_batch_reads_only_affected_hours_and_midnight_margins(
    spark, archive, mart
):
    day_rows = make_minute_readings("08-03 23:50", "23:30")
    batches = [
        day_rows[:70],
        day_rows[70:600],
        day_rows[600:1300],
        day_rows[1300:-15],
        day_rows[-15:],
    ]
    batches += [
        [reading("03:30:30", impep=1.0), reading("23:31", impep=99_999.0)],
        [reading("08-06 12:00")],
    ]

    def process_batch(batch_id: int) -> None:
        archive.watch()
        marts.roll_up_batch(
            readings(spark, batches[batch_id]), batch_id, archive, mart, DEFAULTS
        )

    for batch_id in range(5):
        process_batch(batch_id)
    midnight_ranges = {
        (at("08-03 23:55"), at("00:05")),
        (at("23:55"), at("08-05 00:05")),
    }
    batch_hour_range = (at("22:55"), at("08-05 00:05"))
    assert archive.ranges == {
        *midnight_ranges,
        batch_hour_range,
        (at("23:00"), at("23:15")),
    } and archive.batches == {0, 3, 4}

    process_batch(5)
    assert archive.ranges == {
        *midnight_ranges,
        batch_hour_range,
        (at("23:00"), at("23:16")),
        (at("02:55"), at("04:05")),
    }
    process_batch(6)
    assert_mart_matches_full_recompute(mart, readings(spark, sum(batches[:6], [])))


def test_midday_batch_does_not_read_midnight_margins_or_rewrite_counters(
    spark, tmp_path, archive, mart
):
    marts.roll_up_batch(
        readings(spark, make_minute_readings("00:00", "12:15")),
        0,
        archive,
        mart,
        DEFAULTS,
    )
    counter_files = data_files(tmp_path / "mart" / DAY_COUNTERS.name)
    archive.watch()
    marts.roll_up_batch(
        readings(spark, make_minute_readings("12:16", "12:30")),
        1,
        archive,
        mart,
        DEFAULTS,
    )
    assert archive.ranges == {(at("11:55"), at("13:05")), (at("12:00"), at("12:15"))}
    assert data_files(tmp_path / "mart" / DAY_COUNTERS.name) == counter_files != {}


def test_day_counters_update_after_each_batch_across_midnight(spark, archive, mart):
    steps = [
        ([("12:00", 100), ("12:30", 110)], [(None, None)]),
        ([("08-05 00:03", 300)], [(None, 30)]),
        ([("08-05 00:30", 310)], [(None, 30), (30, None)]),
        ([("23:57", 290), ("00:05", 10)], [(1, 29), (29, None)]),
    ]
    for batch_id, (samples, expected) in enumerate(steps):
        batch_df = readings(
            spark, (reading(time, impep=float(impep)) for time, impep in samples)
        )
        marts.roll_up_batch(batch_df, batch_id, archive, mart, DEFAULTS)
        counters = values(
            mart.read(DAY_COUNTERS), "bucket_start", "impep_start", "impep_end"
        )
        assert [row[1:] for row in counters] == expected


def test_coalesce_ranges_merges_shortest_gaps_first_and_keeps_gaps_over_a_day():
    def make_hour_ranges(*start_hours: int) -> list[tuple]:
        return [
            (at("00:00") + hour * HOUR, at("01:00") + hour * HOUR)
            for hour in start_hours
        ]

    assert clock.coalesce_ranges(make_hour_ranges(0, 2, 9), 3) == make_hour_ranges(
        0, 2, 9
    )
    assert clock.coalesce_ranges(make_hour_ranges(9, 0, 2), 2) == clock.merge_ranges(
        make_hour_ranges(0, 1, 2, 9)
    )
    assert clock.coalesce_ranges(make_hour_ranges(0, 2, 50), 1) == clock.merge_ranges(
        make_hour_ranges(0, 1, 2, 50)
    )


def list_archive_parts(tmp_path, day_partition: str) -> list[str]:
    """Return the sorted `part` partition values of an archived day, one per data file."""
    return sorted(
        file.parent.parent.name.removeprefix("part=")
        for file in data_files(tmp_path / "archive" / day_partition)
    )


def test_closed_day_is_compacted_and_batch_replay_is_idempotent(
    spark, tmp_path, archive, mart
):
    harness = StreamHarness(
        spark, tmp_path, lambda stream: marts.maintain_sessions(stream, archive, mart)
    )
    rows = [
        reading(f"{hour:02}:00", pt=900.0 * (hour % 2)) for hour in (9, 7, 10, 8)
    ] + [reading("08-05 00:10")]
    for row in rows:
        harness.deliver([row])
    assert list_archive_parts(tmp_path, "day=2026-08-04") == ["fresh"] * 4

    rows += [reading("23:00", pt=900.0), reading("08-05 00:15")]
    harness.deliver(rows[-2:])
    [(compacted_file, mtime_ns)] = data_files(
        tmp_path / "archive" / "day=2026-08-04"
    ).items()
    times = pq.ParquetFile(compacted_file).read()["time"].to_pylist()
    assert (
        times == sorted(times)
        and list_archive_parts(tmp_path, "day=2026-08-05") == ["fresh"] * 2
    )

    files_before = data_files(tmp_path)
    harness.repeat_last_batch()
    marts.close_days_of_batch(readings(spark, rows[:1]), 0, archive, mart, DEFAULTS)
    assert data_files(tmp_path) == files_before

    for hour in range(1, 5):
        rows.append(reading(f"0{hour}:00", pt=900.0 * (hour % 2)))
        harness.deliver(rows[-1:])
    assert (
        list_archive_parts(tmp_path, "day=2026-08-04") == ["closed", "late"]
        and compacted_file.stat().st_mtime_ns == mtime_ns
    )
    assert_same_rows(archive.all(), readings(spark, rows))
    assert_same_rows(
        spark.read.parquet(archive.path).select(*READINGS.names), readings(spark, rows)
    )
    assert values(mart.read(SESSIONS), "start_time") == [
        (at(f"{hour:02}:00"),) for hour in (1, 3, 7, 9, 23)
    ]


@pytest.mark.parametrize("step", ["_commit", "_empty"])
def test_interrupted_compaction_does_not_lose_or_duplicate_readings(
    spark, tmp_path, archive, monkeypatch, step
):
    def inject_failure(*_):
        raise OSError("stopped for the test")

    rows = [reading("10:00"), reading("11:00"), reading("08-05 10:00")]
    open_day = date(2026, 8, 5)
    extents = [
        archive.add(readings(spark, [row]), batch_id)
        for batch_id, row in enumerate(rows[:2])
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, step, inject_failure)
        archive.compact(1, extents[1].days, open_day)
    archive.add(readings(spark, rows[1:2]), 1)
    assert_same_rows(
        archive.between(at("09:00"), at("12:00")), readings(spark, rows[:2])
    )

    archive.compact(2, archive.add(readings(spark, rows[2:]), 2).days, open_day)
    assert assert_same_rows(
        archive.all(), readings(spark, rows)
    ) and list_archive_parts(tmp_path, "day=2026-08-04") == ["closed"]
    assert not archive.compact(3, DayRanges(DEFAULTS.zone, ()), open_day + DAY)


def test_report_counts_dropped_readings_not_buckets(spark, tmp_path):
    output = str(tmp_path / "output")
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream: append_to_parquet(
            windows.closed_five_minute_buckets(stream), output
        ),
    )
    assert harness.deliver([reading("10:00"), reading("10:30")]) == StreamReport(
        readings=2
    )
    late_rows = [reading("10:01")] * 5 + [
        reading("10:14:59.999999", meter_id=meter) for meter in "ab"
    ]
    assert harness.deliver(
        [*late_rows, reading("10:15"), reading("11:00")]
    ) == StreamReport(readings=9, dropped=7)
    assert harness.deliver([reading("10:02"), reading("12:00")]) == StreamReport(
        readings=2, dropped=1
    )
    harness.repeat_last_batch()

    assert values(get_dropped_reading_counts(spark, str(harness.checkpoint))) == [
        (at("10:05"), 6),
        (at("10:15"), 2),
    ]
    emitted_count = sum(
        count for [count] in values(spark.read.parquet(output), "sample_count")
    )
    pending_count = 1
    assert emitted_count + pending_count + 8 == 2 + 9 + 2


def test_late_backlog_reading_that_is_aggregated_is_not_reported_as_dropped(
    spark, tmp_path
):
    output = str(tmp_path / "output")
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream: append_to_parquet(
            windows.closed_five_minute_buckets(stream), output
        ),
    )
    backlog = [
        ["09:00"],
        ["11:00"],
        ["08:00", "08:00", "10:00", "10:00", "10:00"],
        ["08-05 00:00"],
    ]
    report = harness.deliver(*(list(map(reading, times)) for times in backlog))
    emitted_count = sum(
        count for [count] in values(spark.read.parquet(output), "sample_count")
    )
    assert report == StreamReport(readings=8, dropped=2) and emitted_count == 5


def test_alerts_report_peak_readings_dropped_from_any_window(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream: append_to_parquet(
            windows.demand_alerts(stream, 1), str(tmp_path / "output")
        ),
    )
    harness.deliver([reading("19:15")])
    assert (
        harness.deliver(
            [reading(time, pt=9.0) for time in ("12:00", "18:10", "18:59", "19:00")]
        ).dropped
        == 2
    )


@pytest.mark.parametrize(
    ("maintain", "job", "watermark"),
    [
        (marts.maintain_rollups, DEFAULTS.rollup_job, "11:45"),
        (marts.maintain_sessions, DEFAULTS.runtime_job, "00:00"),
    ],
)
def test_max_clock_lead_quarantines_future_timestamps(
    spark, tmp_path, archive, mart, maintain, job, watermark
):
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream: maintain(stream, archive, mart, CLOCK_LEAD_SETTINGS),
    )
    valid_rows = [reading("10:00", pt=900.0), reading("12:00")]
    future_row = reading(FAR_FUTURE, meter_id="fast")
    assert harness.deliver([*valid_rows, future_row]) == StreamReport(
        readings=3, set_aside=1
    )
    assert harness.deliver([future_row]) == StreamReport(readings=1, set_aside=1)
    harness.repeat_last_batch()
    assert mart.watermark(job) == at(watermark) and mart.read(SESSIONS).count() == 0
    assert_same_rows(archive.all(), readings(spark, valid_rows))
    assert_same_rows(archive.set_aside(), readings(spark, [future_row, future_row]))


def test_future_timestamps_are_accepted_by_default(spark, tmp_path, archive, mart):
    harness = StreamHarness(
        spark, tmp_path, lambda stream: marts.maintain_rollups(stream, archive, mart)
    )
    assert harness.deliver([reading("12:00"), reading(FAR_FUTURE)]) == StreamReport(
        readings=2
    )
    assert mart.watermark(DEFAULTS.rollup_job) == FAR_FUTURE - DEFAULTS.lag
    assert mart.read(HOURLY).count() == 1 and archive.set_aside().count() == 0


def test_backlog_clock_lead_is_measured_against_arrival_time(spark, tmp_path):
    board_path = str(tmp_path / "board")
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream: liveness.status_board(
            stream, board_path, settings=CLOCK_LEAD_SETTINGS
        ),
        LATE_READINGS,
    )
    event_times = {
        "exact": "10:00",
        "at the limit": "10:10",
        "beyond": "10:10:00.000001",
        "fast": "17:00",
    }
    report = harness.deliver(
        [
            reading(time, meter_id=meter, arrived_at=at("10:00"))
            for meter, time in event_times.items()
        ]
    )
    statuses = values(
        liveness.read_status_board(spark, board_path), "meter_id", "status"
    )
    assert (
        statuses == [("at the limit", "off"), ("exact", "off")]
        and report.set_aside == 2
    )


def test_max_clock_lead_prevents_future_timestamps_from_advancing_watermark(
    spark, tmp_path
):
    output = str(tmp_path / "output")
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream: append_to_parquet(
            windows.closed_five_minute_buckets(stream, CLOCK_LEAD_SETTINGS), output
        ),
    )
    assert harness.deliver([reading("10:00"), reading(FAR_FUTURE)]).set_aside == 1
    assert harness.deliver([reading("10:01"), reading("11:00")]).dropped == 0
    assert values(spark.read.parquet(output), "bucket_start", "sample_count") == [
        (at("10:00"), 2)
    ]
