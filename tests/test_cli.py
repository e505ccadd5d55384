"""End-to-end tests of the command-line interface."""

import pytest

from tests.rows import at, create_df, make_logger_line, reading, readings, values
from wattloom import schemas
from wattloom.cli import main
from wattloom.settings import MINUTE
from wattloom.sources.mart import DAILY, SESSIONS
from wattloom.sources.parquet_mart import ParquetMart


def test_batch_commands_end_to_end(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        command_line = command.format(
            tmp=tmp_path,
            source=f"--readings {tmp_path}/raw",
            mart=f"--mart {tmp_path}/mart",
        )
        main(command_line.split(), spark)
        return capsys.readouterr().out

    times = [at("08:00") + step * 30 * MINUTE for step in range(5)]
    lines = [
        make_logger_line(time=time.isoformat(), pt="900", impep=str(10 * step))
        for step, time in enumerate(times)
    ]
    (tmp_path / "export.txt").write_text("\n".join(lines))
    mart = ParquetMart(spark, f"{tmp_path}/mart")

    assert "accepted=5" in run_cli(
        "ingest --exports {tmp}/export.txt --into {tmp}/raw --quarantine {tmp}/bad"
    )
    assert "2026-08-04 10:00:00" in run_cli("preview {source} --count 1 --meter m")
    run_cli("init {mart}")
    assert "reading_count" in run_cli(
        "rollup {source} {mart} --as-of 2026-08-04T06:00 --dry-run"
    )
    assert "'meter_agg_1h': 3" in run_cli(
        "rollup {source} {mart} --as-of 2026-08-04T06:00 --lag 30"
    )
    assert mart.watermark("meter_readings_wbp") == at("12:30")

    late_df = readings(spark, [reading("10:59", impep=70.0, pt=900.0)])
    late_df.write.parquet(f"{tmp_path}/late")
    late_df.write.mode("append").parquet(f"{tmp_path}/raw")
    run_cli("repair {source} {mart} --late {tmp}/late")
    assert "'meter_agg_daily': 1" in run_cli(
        "reroll {mart} --start 2026-08-04T00:00 --end 2026-08-05T00:00"
    )

    assert "sessions=1" in run_cli("runtime {source} {mart} --as-of 2026-08-06T00:00")
    assert "sessions=0" in run_cli(
        "runtime {source} {mart} --day 2026-08-04 --on-threshold 1000"
    )
    run_cli("runtime {source} {mart} --as-of 2026-08-06T00:00 --rebuild")
    assert mart.read(SESSIONS).count() == 1

    with pytest.raises(SystemExit, match="no_template"):
        run_cli(
            "fill {mart} --meter m --days 2026-08-01 --total-kwh 5 --habit-day 2026-01-01"
        )
    run_cli(
        "fill {mart} --meter m --days 2026-08-01 --total-kwh 5 --habit-day 2026-08-04"
    )
    request = {
        "request_id": 1,
        "meter_id": "m",
        "day_list": "2026-08-02",
        "total_kwh": 6.0,
        "habit_day": at("12:00").date(),
    }
    create_df(spark, schemas.FILL_REQUESTS, [request]).write.parquet(
        f"{tmp_path}/requests"
    )
    assert "|ok" in run_cli(
        "fill-many {mart} --requests {tmp}/requests --dry-run --report {tmp}/report"
    )
    assert values(spark.read.parquet(f"{tmp_path}/report"), "request_id", "status") == [
        (1, "ok")
    ]
    run_cli("fill-many {mart} --requests {tmp}/requests")

    assert "'gaps': 4" in run_cli("export-gaps {mart} --worksheet {tmp}/sheet")
    [worksheet_path] = (tmp_path / "sheet").glob("*.csv")
    (tmp_path / "done.csv").write_text(
        worksheet_path.read_text().replace('03","m","energy",""', '03","m","energy",8')
    )
    run_cli(
        "fill-worksheet {mart} --worksheet {tmp}/done.csv --habit-day 2026-08-04 --quarantine {tmp}/bad-rows"
    )
    assert [
        kwh for _, kwh in values(mart.read(DAILY), "bucket_start", "impep_total_kwh")
    ] == [5, 6, 8, 7]

    assert "'meter_agg_1h_voided': 1" in run_cli("void {mart} --margin 3")
    assert "'meter_agg_1h': 0" in run_cli(
        "merge-aliases {source} {mart} --aliases {tmp}/aliases"
    )
    assert "'meter_agg_daily': 4" in run_cli(
        "close {source} {mart} --requests {tmp}/requests"
    )
    assert "'meter_agg_daily': 4" in run_cli(
        "publish --tables {tmp}/mart --mart jdbc:derby:memory:site;create=true"
    )


def test_commands_that_revise_stored_data(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        command_line = command.format(
            tmp=tmp_path,
            source=f"--readings {tmp_path}/raw",
            mart=f"--mart {tmp_path}/mart",
        )
        main(command_line.split(), spark)
        return capsys.readouterr().out

    initial_rows = [
        reading("08:00", impep=0.0, pt=900.0),
        reading("08-05 08:30", pt=900.0),
        reading("08-05 08:45"),
    ]
    readings(spark, initial_rows).write.parquet(f"{tmp_path}/raw")
    run_cli("rollup {source} {mart} --as-of 2026-08-07T00:00")
    (tmp_path / "export.txt").write_text(
        make_logger_line(time=at("09:00").isoformat(), impep="40")
    )
    assert "imported=1" in run_cli(
        "import {mart} --exports {tmp}/export.txt --into {tmp}/raw --quarantine {tmp}/bad"
    )

    run_cli("runtime {source} {mart} --as-of 2026-08-07T00:00")
    run_cli("draft {mart} --requests {tmp}/drafts")
    run_cli("fill-many {mart} --requests {tmp}/drafts")
    run_cli(
        "restate {mart} --valid-from 2026-08-05 --peak-start-hour 8 --peak-end-hour 9"
    )
    daily_df = ParquetMart(spark, f"{tmp_path}/mart").read(DAILY)
    assert values(daily_df, "impep_wbp_kwh", "impep_lwbp_kwh") == [(0, 4), (1, 0)]

    late_rows = [reading("10:00", impep=60.0, arrived_at=at("08-06 12:00"))]
    create_df(spark, schemas.LATE_READINGS, late_rows).write.parquet(f"{tmp_path}/late")
    assert "2" in run_cli(
        "revise {source} --late {tmp}/late --ledger {tmp}/ledger --peak-rate 3 --off-peak-rate 2"
    )
    assert "[]" in run_cli("recover {mart}")
    assert "meter_runtime_daily" in run_cli(
        "watermark {mart} --to 2026-08-01T00:00+07:00"
    )
    assert ParquetMart(spark, f"{tmp_path}/mart").watermark("meter_readings_wbp") == at(
        "08-01 00:00"
    )


def test_stream_reports_dropped_and_quarantined_row_counts(spark, tmp_path, capsys):
    command = f"stream buckets --landing {tmp_path}/landing --into {tmp_path}/out --state {tmp_path}/state"
    for batch in (
        [reading("12:00"), reading(at("12:00").replace(year=2226))],
        [reading("10:01")] * 3,
    ):
        readings(spark, batch).write.mode("append").parquet(f"{tmp_path}/landing")
        main(f"{command} --max-clock-lead 10".split(), spark)
    main(f"dropped --state {tmp_path}/state".split(), spark)
    stdout = capsys.readouterr().out
    assert (
        "dropped=0, set_aside=1" in stdout
        and "dropped=3, set_aside=0" in stdout
        and "|3 " in stdout
    )


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("rollups", DAILY.name, 1),
        ("runtime", SESSIONS.name, 1),
        ("buckets", "", 1),
        ("alerts", "", 3),
        ("status", "", 1),
        ("outages", "", 2),
        ("distinct", "", 2),
    ],
)
def test_streaming_jobs_process_available_input(spark, tmp_path, job, table, rows):
    batch = [
        reading("19:00", pt=40_000.0),
        reading("19:00", pt=40_000.0),
        reading("08-05 01:00"),
    ]
    readings(spark, batch).write.parquet(f"{tmp_path}/landing")
    main(
        f"stream {job} --landing {tmp_path}/landing --into {tmp_path}/out --state {tmp_path}/state".split(),
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == rows


def test_invalid_settings_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main("init --mart unused --zone Mars/Olympus".split())
    assert "unknown time zone" in capsys.readouterr().err
