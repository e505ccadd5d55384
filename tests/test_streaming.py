"""Streaming results match a single batch run across multiple micro-batches, restarts and a replayed batch."""

import os
from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, run_sql
from tests.marts import assert_mart_matches_full_recompute
from tests.rows import (
    create_arrow_table,
    at,
    reading,
    readings,
    collect_records,
    values,
)
from wattloom.operators.ingest import accepted_readings, check_lines
from wattloom.queries import streams
from wattloom.queries.ingest import FILE_TOTALS_SQL
from wattloom.queries.runtime import CLOSED_SESSIONS_SQL
from wattloom.schemas import READING_LINES, READINGS
from wattloom.settings import DAY, DEFAULTS, MINUTE
from wattloom.sources.datasets import read_table, stream_tables
from wattloom.sources.mart import DAILY, SESSIONS
from wattloom.sources.parquet_mart import ParquetMart
from wattloom.streaming import intake, liveness, marts, windows
from wattloom.streaming.archive import ReadingArchive
from wattloom.streaming.progress import StreamReport
from wattloom.streaming.replay import replay
from wattloom.streaming.sinks import (
    STATE_STORE_PROVIDER_KEY,
    append_to_parquet,
    run_available_now,
    run_at_interval,
)


class StreamHarness:
    """Writes batches to a landing directory and restarts a streaming job from its checkpoint for each delivery."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        job: Callable[[DataFrame], DataStreamWriter],
        schema: StructType = READINGS,
    ):
        self.spark = spark
        self.job = job
        self.schema = schema
        self.landing = base_dir / "landing"
        self.checkpoint = base_dir / "checkpoint"
        self.landing.mkdir()

    def deliver(self, *batches: list[dict]) -> StreamReport:
        """Write one Parquet file per batch, with modification times one second apart, and run the job."""
        for file_index, rows in enumerate(
            batches, start=len(list(self.landing.iterdir()))
        ):
            pq.write_table(
                create_arrow_table(self.schema, rows),
                self.landing / f"{file_index}.parquet",
            )
            os.utime(self.landing / f"{file_index}.parquet", (file_index, file_index))
        return self._run()

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between the sink write and the checkpoint commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self._run()

    def deliver_in_parts(self, rows: list[dict]) -> None:
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        self.deliver([])
        self.deliver(rows[batch_size : 2 * batch_size])
        self.repeat_last_batch()
        self.deliver(rows[2 * batch_size :])

    def _run(self) -> StreamReport:
        stream = (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.landing))
        )
        return run_available_now(self.spark, self.job(stream), str(self.checkpoint))


def load_shuffled_rows(spark, data_dir: str, *tables: str) -> list[dict]:
    rows = [
        row
        for table in tables
        for row in collect_records(read_table(spark, data_dir, table))
    ]
    return Random(2).sample(rows, len(rows))


@pytest.fixture
def nearly_in_order(spark, awkward_dir) -> list[dict]:
    rng = Random(3)
    rows = collect_records(read_table(spark, awkward_dir, "meter_readings"))
    return sorted(rows, key=lambda row: row["time"] + rng.choice((0, 7, 15)) * MINUTE)


@pytest.mark.parametrize(
    ("transform", "sql"),
    [
        (windows.closed_five_minute_buckets, streams.CLOSED_BUCKETS_SQL),
        (
            lambda stream: windows.demand_alerts(stream, 30_000),
            streams.DEMAND_ALERTS_SQL,
        ),
    ],
    ids=["five_minute_buckets", "demand_alerts"],
)
def test_windows_are_appended_exactly_once(
    spark, tmp_path, awkward_dir, nearly_in_order, transform, sql
):
    output = str(tmp_path / "output")
    StreamHarness(
        spark, tmp_path, lambda stream: append_to_parquet(transform(stream), output)
    ).deliver_in_parts(nearly_in_order)
    assert_same_rows(spark.read.parquet(output), run_sql(sql, awkward_dir))


def test_running_stream_picks_up_new_files_and_restores_session_config(spark, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    batch_sizes = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_sizes.append(batch_df.count())
        if batch_id == 1:
            raise OSError("stopped for the test")
        readings(spark, [reading("11:00")] * 2).write.mode("append").parquet(
            landing_dir
        )

    session = spark.newSession()
    readings(spark, [reading("10:00")]).write.parquet(landing_dir)
    writer = (
        session.readStream.schema(READINGS)
        .parquet(landing_dir)
        .writeStream.foreachBatch(process_batch)
    )
    with pytest.raises(Exception, match="stopped for the test"):
        run_at_interval(session, writer, f"{tmp_path}/checkpoint", every=MINUTE / 120)
    assert (
        batch_sizes == [1, 2]
        and session.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    )


def test_replay_delivers_every_reading_once_in_time_order(spark, awkward_dir):
    source_df = read_table(spark, awkward_dir, "meter_readings").select("time")
    batches = []
    replay(
        source_df,
        lambda stream: stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(values(batch_df))
        ),
        4,
    )
    assert len(batches) == 4 and sum(batches, []) == values(source_df)


def test_failed_reads_and_off_peak_readings_close_alert_windows(spark, tmp_path):
    output = str(tmp_path / "output")
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda stream: append_to_parquet(windows.demand_alerts(stream, 100), output),
    )
    harness.deliver([reading("21:57", pt=500.0), reading("22:14:59.999999")])
    assert spark.read.parquet(output).count() == 0
    harness.deliver([reading("22:15")])
    assert values(spark.read.parquet(output), "window_start") == [(at("21:45"),)]


def test_rollups_handle_out_of_order_readings(spark, tmp_path, awkward_dir):
    archive = ReadingArchive(spark, str(tmp_path / "archive"), READINGS, DEFAULTS.zone)
    mart = ParquetMart(spark, str(tmp_path / "mart"))
    rows = load_shuffled_rows(spark, awkward_dir, "meter_readings", "late_readings")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: marts.maintain_rollups(stream, archive, mart)
    )
    harness.deliver_in_parts(rows)
    assert_same_rows(
        mart.read(DAILY),
        run_sql(streams.CLOSED_DAYS_WITH_LATE_READINGS_SQL, awkward_dir),
    )

    harness.deliver([reading("12:00", meter_id="closes every period of the others")])
    assert_mart_matches_full_recompute(mart, readings(spark, rows))


@pytest.mark.parametrize("shuffled", [False, True])
def test_sessions_are_written_for_closed_days(
    spark, tmp_path, awkward_dir, nearly_in_order, shuffled
):
    archive = ReadingArchive(spark, str(tmp_path / "archive"), READINGS, DEFAULTS.zone)
    mart = ParquetMart(spark, str(tmp_path / "mart"))
    rows = (
        load_shuffled_rows(spark, awkward_dir, "meter_readings")
        if shuffled
        else nearly_in_order
    )
    StreamHarness(
        spark, tmp_path, lambda stream: marts.maintain_sessions(stream, archive, mart)
    ).deliver_in_parts(rows)
    assert_same_rows(mart.read(SESSIONS), run_sql(CLOSED_SESSIONS_SQL, awkward_dir))


def test_deduplicates_across_batches(spark, tmp_path, awkward_dir):
    table = ReadingArchive(spark, str(tmp_path / "distinct"), READINGS, DEFAULTS.zone)
    rows = load_shuffled_rows(spark, awkward_dir, "meter_readings", "late_readings")
    StreamHarness(
        spark, tmp_path, lambda stream: intake.deduplicate(stream, table)
    ).deliver_in_parts(rows)
    assert_same_rows(table.all(), run_sql(streams.DISTINCT_READINGS_SQL, awkward_dir))


def test_long_backlog_is_deduplicated_into_one_file_per_day(spark, tmp_path):
    table = ReadingArchive(spark, str(tmp_path), READINGS, DEFAULTS.zone)
    backlog_df = readings(
        spark, (reading(at("00:00") + hours * 60 * MINUTE) for hours in range(24 * 10))
    )
    intake.append_new_readings(backlog_df.unionByName(backlog_df), 0, table)
    assert (
        assert_same_rows(table.all(), backlog_df)
        and len(table.all().inputFiles()) == 10
    )


def test_every_line_is_loaded_or_quarantined_once(spark, tmp_path, awkward_dir):
    output = str(tmp_path / "output")
    lines = load_shuffled_rows(spark, awkward_dir, "reading_lines")
    StreamHarness(
        spark,
        tmp_path,
        lambda stream: intake.ingest_stream(stream, output),
        READING_LINES,
    ).deliver_in_parts(lines)
    assert_same_rows(
        intake.read_file_totals(spark, output), run_sql(FILE_TOTALS_SQL, awkward_dir)
    )
    expected_df = accepted_readings(
        check_lines(read_table(spark, awkward_dir, "reading_lines"))
    )
    accepted_count = assert_same_rows(
        spark.read.parquet(f"{output}/readings").drop("day", "export"), expected_df
    )
    assert accepted_count + spark.read.parquet(f"{output}/quarantine").count() == len(
        lines
    )


def test_status_board_ignores_arrival_order(spark, tmp_path, awkward_dir):
    board_path = str(tmp_path / "board")
    harness = StreamHarness(
        spark, tmp_path, lambda stream: liveness.status_board(stream, board_path)
    )
    harness.deliver_in_parts(load_shuffled_rows(spark, awkward_dir, "meter_readings"))
    assert_same_rows(
        liveness.read_status_board(spark, board_path),
        run_sql(streams.STATUS_BOARD_SQL, awkward_dir),
    )


def test_outages_span_batches(spark, tmp_path, awkward_dir, nearly_in_order):
    outage_log = liveness.OutageLog(spark, str(tmp_path / "log"))
    StreamHarness(spark, tmp_path, outage_log.follow).deliver_in_parts(nearly_in_order)
    assert_same_rows(outage_log.outages(), run_sql(streams.OUTAGES_SQL, awkward_dir))


def test_outage_stays_open_until_meter_resumes_and_is_shortened_by_late_reading(
    spark, tmp_path
):
    outage_log = liveness.OutageLog(spark, str(tmp_path / "log"))
    harness = StreamHarness(spark, tmp_path, outage_log.follow)

    def deliver_and_get_outages(*rows: dict) -> list[tuple]:
        harness.deliver(list(rows))
        return values(
            outage_log.outages().filter("meter_id = 'm'"), "last_seen", "resumed_at"
        )

    assert (
        deliver_and_get_outages(reading("10:00"), reading("10:30", meter_id="other"))
        == []
    )
    assert deliver_and_get_outages(reading("10:31", meter_id="other")) == [
        (at("10:00"), None)
    ]
    assert deliver_and_get_outages(reading("11:00")) == [(at("10:00"), at("11:00"))]
    assert deliver_and_get_outages(reading("10:45"), reading("11:10")) == [
        (at("10:00"), at("10:45"))
    ]
    assert deliver_and_get_outages(reading("11:20")) == [(at("10:00"), at("10:45"))]


def test_clock_skew_on_one_meter_does_not_drop_readings_from_others(spark, tmp_path):
    outage_log = liveness.OutageLog(spark, str(tmp_path / "log"))
    harness = StreamHarness(spark, tmp_path, outage_log.follow)
    harness.deliver(
        [reading("08:00"), reading("10:00"), reading("17:00", meter_id="fast")]
    )
    harness.deliver([reading("10:10"), reading("10:20"), reading("09:00")])
    assert values(outage_log.outages(), "last_seen", "resumed_at") == [
        (at("08:00"), at("09:00")),
        (at("09:00"), at("10:00")),
        (at("10:20"), None),
    ]


def test_outages_are_independent_of_arrival_order_and_batch_size(
    spark, tmp_path, awkward_dir
):
    read_table(spark, awkward_dir, "meter_readings").repartition(4).write.parquet(
        f"{tmp_path}/meter_readings.parquet"
    )
    outage_log = liveness.OutageLog(spark, str(tmp_path / "log"))
    rate_limited_stream = stream_tables(
        spark, str(tmp_path), "meter_readings", bytes_per_trigger=1
    )
    run_available_now(
        spark, outage_log.follow(rate_limited_stream), str(tmp_path / "progress")
    )
    assert len(list((tmp_path / "progress" / "commits").glob("[0-9]*"))) == 4
    assert_same_rows(outage_log.outages(), run_sql(streams.OUTAGES_SQL, awkward_dir))


def test_replay_balances_batch_sizes_despite_outlier_timestamp(spark):
    rows = [reading(at("10:00") + minute * MINUTE) for minute in range(399)] + [
        reading(at("10:00") + 9000 * DAY)
    ]
    batch_sizes = []

    def record_batch_sizes(stream):
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )

    replay(readings(spark, rows), record_batch_sizes, min_batches=4)
    assert sum(batch_sizes) == 400 and batch_sizes == pytest.approx([100] * 4, abs=12)
