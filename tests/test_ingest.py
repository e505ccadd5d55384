"""Tests for logger file ingestion. All input lines, including the corrupted ones, are synthetic."""

from datetime import date

import pytest

from tests.marts import (
    FailingMart,
    assert_mart_matches_full_recompute,
    data_files,
    stopping_mid_swap,
)
from tests.rows import (
    at,
    create_df,
    hour,
    hours,
    make_logger_line,
    reading,
    readings,
    values,
)
from wattloom import schemas
from wattloom.operators.ingest import accepted_readings, check_lines, rejected_lines
from wattloom.plans.gapfill import import_worksheet
from wattloom.plans.ingest import (
    IngestReport,
    import_exports,
    ingest_lines,
    read_exports,
)
from wattloom.plans.rollup import refresh_rollups
from wattloom.settings import DEFAULTS
from wattloom.sources import bundles, folders
from wattloom.sources.mart import DAILY, DAY_COUNTERS, HOURLY
from wattloom.sources.reading_store import ReadingStore


def make_counter_line(time: str, impep: float, meter_id: str = "m") -> str:
    return make_logger_line(
        time=at(time).isoformat(), impep=str(impep), meter_id=meter_id
    )


class IngestHarness:
    """Test harness that writes logger files to a directory and loads them into the target tables."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.quarantine = str(folder / "bad")
        self.store = ReadingStore(spark, str(folder / "good"))
        self.mart = FailingMart(spark, str(folder / "mart"))

    def lines_of(self, file_name, lines):
        (self.folder / file_name).write_text("\n".join(lines))
        return read_exports(self.spark, str(self.folder / file_name))

    def ingest(self, file_name, *lines):
        return ingest_lines(
            self.lines_of(file_name, lines), self.store.path, self.quarantine
        )

    def take_in(self, file_name, *lines):
        return import_exports(
            self.lines_of(file_name, lines), self.store, self.mart, self.quarantine
        )

    def stored(self):
        """Return all stored counter values, then the quarantined lines, read directly from Parquet."""
        tables = {self.store.path: "impep", self.quarantine: "raw_line"}
        return [
            value
            for path, column in tables.items()
            for [value] in values(self.spark.read.parquet(path), column)
        ]


@pytest.fixture
def site(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def validate_raw_lines(spark, *lines: str | None):
    rows = (
        {"line_id": line_id, "file_name": "f", "raw_line": text}
        for line_id, text in enumerate(lines)
    )
    return check_lines(create_df(spark, schemas.READING_LINES, rows))


def test_parses_timestamps_and_defaults_to_utc(spark):
    times = [
        "2026-08-04T05:00:00Z",
        " 2026-08-04 05:00:00 ",
        "2026-08-04 12:00:00.000+07:00",
        "2026-08-04T01:30:00-03:30",
    ]
    parsed_df = accepted_readings(
        validate_raw_lines(spark, *(make_logger_line(time=time) for time in times))
    )
    assert values(parsed_df, "time") == [(at("12:00"),)] * 4


def test_trims_and_casts_fields(spark):
    parsed_df = accepted_readings(
        validate_raw_lines(
            spark,
            make_logger_line(
                meter_id=" Mé ", session_id=" ", pt=" -1.5E+2 ", q4eq="+7", ua="  "
            ),
        )
    )
    assert values(
        parsed_df, "meter_id", "device_type", "session_id", "pt", "q4eq", "ua"
    ) == [("Mé", "energy", None, -150, 7, None)]


@pytest.mark.parametrize(
    ("reason", "lines"),
    [
        ("blank", [None, "", "  "]),
        (
            "wrong_field_count",
            [
                make_logger_line() + ",",
                make_logger_line()[:-1],
                make_logger_line(pt="1,5"),
                "~" * 100_000,
            ],
        ),
        ("header", [",".join(schemas.READINGS.names)]),
        (
            "bad_time",
            [
                make_logger_line(time=time)
                for time in (
                    "",
                    "2026-08-04",
                    "2026-02-30 05:00:00",
                    "2026-08-04 05:00:60",
                )
            ],
        ),
        ("missing_meter_id", [make_logger_line(meter_id=" ")]),
        (
            "bad_number",
            [
                make_logger_line(q4eq=number)
                for number in ("NaN", "Infinity", "0x1F", "1d", "1e", "1\n", "\t1", "١")
            ],
        ),
    ],
)
def test_assigns_rejection_reasons(spark, reason, lines):
    assert values(validate_raw_lines(spark, *lines), "reason") == [(reason,)] * len(
        lines
    )


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    (tmp_path / "export.txt").write_text(
        "\n".join([make_logger_line(), "junk", make_logger_line(), ""])
    )
    report = ingest_lines(
        read_exports(spark, str(tmp_path / "export.txt")),
        f"{tmp_path}/good",
        f"{tmp_path}/bad",
    )
    assert report == IngestReport(accepted=2, rejected=1)
    assert spark.read.parquet(f"{tmp_path}/good").count() == 2
    rejected = values(
        spark.read.parquet(f"{tmp_path}/bad"), "file_name", "raw_line", "reason"
    )
    assert rejected == [("export.txt", "junk", "wrong_field_count")]


def test_ingest_is_idempotent_and_same_named_files_do_not_collide(spark, tmp_path):
    tables = [("good", "meter_id"), ("bad", "raw_line")]

    def ingest_and_collect() -> list[list[tuple]]:
        ingest_lines(
            read_exports(spark, f"{tmp_path}/logger-*"),
            f"{tmp_path}/good",
            f"{tmp_path}/bad",
        )
        return [
            values(spark.read.parquet(f"{tmp_path}/{table}"), column)
            for table, column in tables
        ]

    for logger in ("a", "b"):
        (tmp_path / f"logger-{logger}").mkdir()
        (tmp_path / f"logger-{logger}" / "export.txt").write_text(
            "\n".join([make_logger_line(meter_id=logger)] * 2 + [logger])
        )
        loaded = ingest_and_collect()
    assert (
        ingest_and_collect()
        == loaded
        == [[("a",), ("a",), ("b",), ("b",)], [("a",), ("b",)]]
    )


def test_reloading_changed_or_emptied_file_leaves_no_stale_rows(site):
    site.ingest("other.txt", make_counter_line("10:00", 9), "other junk")
    assert site.ingest(
        "log é 1%.txt",
        make_counter_line("08-03 10:00", 1),
        make_counter_line("10:00", 2),
        "junk",
    ) == IngestReport(2, 1)
    assert site.ingest(
        "log é 1%.txt", make_counter_line("08-05 10:00", 3)
    ) == IngestReport(1, 0)
    assert site.stored() == [3, 9, "other junk"]
    assert site.ingest("log é 1%.txt", "all bad") == IngestReport(0, 1)
    assert site.stored() == [9, "all bad", "other junk"]
    site.ingest("log é 1%.txt", make_counter_line("08-03 10:00", 4), "junk")
    assert site.ingest("log é 1%.txt") == IngestReport(0, 0)
    assert site.stored() == [9, "other junk"]
    assert site.store.earliest() == site.store.latest() == at("10:00")


def test_ingest_deletes_rows_of_files_marked_as_emptied(spark, site):
    lines_df = create_df(
        spark,
        schemas.READING_LINES,
        [{"file_name": name, "raw_line": make_logger_line()} for name in "ab"],
    )
    ingest_lines(lines_df, site.store.path, site.quarantine)
    ingest_lines(lines_df.limit(0), site.store.path, site.quarantine, emptied=["a"])
    assert values(spark.read.parquet(site.store.path), "file_name") == [("b",)]


def test_interrupted_reload_is_superseded_by_next_load(site):
    site.ingest(
        "log.txt", make_counter_line("08-03 10:00", 1), make_counter_line("10:00", 1)
    )
    with stopping_mid_swap(site.store.path):
        site.ingest(
            "log.txt",
            make_counter_line("10:00", 2),
            make_counter_line("08-05 10:00", 2),
        )
    assert values(site.store.all(), "impep") == [(2,), (2,)]
    site.ingest("log.txt", make_counter_line("08-06 10:00", 3))
    assert site.stored() == [3]


def test_range_read_prunes_partitions_and_reload_preserves_unrelated_files(site):
    for name in ("a.txt", "b.txt"):
        site.ingest(
            name,
            *(
                make_counter_line(f"08-0{day} {time}", day)
                for day in (3, 4, 5)
                for time in ("00:00", "23:59:59")
            ),
        )
    hour_df = site.store.between(at("23:00"), at("08-05 00:00"))
    assert {file.split("/")[-3] for file in hour_df.inputFiles()} == {"day=2026-08-04"}
    assert values(hour_df, "time") == [(at("23:59:59"),)] * 2

    files_before = data_files(site.folder / "good" / "day=2026-08-04")
    site.ingest("a.txt", make_counter_line("10:00", 7))
    assert len(files_before.items() & data_files(site.folder / "good").items()) == 1


def test_store_rejects_time_zone_mismatch_and_externally_written_table(spark, site):
    site.ingest("log.txt", make_logger_line())
    with pytest.raises(ValueError, match="days of Asia/Jakarta"):
        ReadingStore(spark, site.store.path, "UTC")
    (site.folder / "foreign" / "day=2026-08-04").mkdir(parents=True)
    with pytest.raises(ValueError, match="another program"):
        ReadingStore(spark, str(site.folder / "foreign")).append(readings(spark, []))


def test_corrected_worksheet_clears_stale_quarantine_rows(spark, site):
    def import_and_read_quarantine(file_name: str, amount: str) -> list[tuple]:
        (site.folder / file_name).write_text(
            f"{','.join(schemas.WORKSHEET.names)}\n2026-08-04,m,energy,{amount},,"
        )
        import_worksheet(
            spark, str(site.folder / file_name), date(2026, 8, 1), site.quarantine
        )
        return values(spark.read.parquet(site.quarantine), "kwh_lwbp")

    assert [
        import_and_read_quarantine("a.csv", "ten"),
        import_and_read_quarantine("b.csv", "six"),
        import_and_read_quarantine("a.csv", "10"),
        import_and_read_quarantine("b.csv", "6"),
    ] == [
        [("ten",)],
        [("six",), ("ten",)],
        [("six",)],
        [],
    ]


def test_mart_matches_full_recompute_after_imports_and_corrections(spark, site):
    base_rows = [
        reading("09:00", impep=0.0),
        reading("09:00", impep=0.0),
        reading("11:00", impep=90.0),
    ]
    site.store.append(readings(spark, base_rows[:2]))
    site.ingest("first load.txt", make_counter_line("11:00", 90))
    refresh_rollups(site.store, site.mart, at("08-09 00:00"))
    watermark = site.mart.watermark(DEFAULTS.rollup_job)

    site.take_in(
        "b.txt", make_counter_line("10:02", 60), make_counter_line("11:00", 95)
    )
    original_lines = [
        make_counter_line("09:00", 5),
        make_counter_line("10:02", 50),
        make_counter_line("07-31 23:58", 1, "typo"),
        "junk",
    ]
    report = site.take_in("a.txt", *original_lines)
    assert (report.lines, report.imported, report.withdrawn) == (
        IngestReport(3, 1),
        2,
        0,
    )
    imported_rows = [
        reading("10:02", impep=50.0),
        reading("07-31 23:58", impep=1.0, meter_id="typo"),
    ]
    assert_mart_matches_full_recompute(
        site.mart, readings(spark, base_rows + imported_rows)
    )
    files_before = data_files(site.folder / "mart")
    assert (
        site.take_in("a.txt", *original_lines).imported == 0
        and data_files(site.folder / "mart") == files_before
    )

    report = site.take_in("a.txt")
    assert (report.imported, report.withdrawn, set(report.dropped.values())) == (
        1,
        1,
        {1},
    )
    assert_mart_matches_full_recompute(
        site.mart, readings(spark, [*base_rows, reading("10:02", impep=60.0)])
    )
    assert (
        site.stored() == [0, 0, 60, 90]
        and site.mart.watermark(DEFAULTS.rollup_job) == watermark
    )


def test_later_import_completes_interrupted_import_and_preserves_estimates(spark, site):
    site.mart.replace(HOURLY, hours(spark, [hour("09:00", 4.0, sample_count=0)]))
    site.mart.set_watermark(DEFAULTS.rollup_job, at("08-09 00:00"))
    site.take_in("a.txt", make_counter_line("10:00", 0), make_counter_line("11:00", 30))
    assert values(site.mart.read(DAILY), "impep_total_kwh") == [(7,)]

    site.mart.table = DAILY
    with pytest.raises(OSError, match="stopped"):
        site.take_in("a.txt")
    site.mart.table = None
    assert site.take_in("unrelated.txt", "junk").withdrawn == 2
    assert values(site.mart.read(DAILY), "impep_total_kwh", "sample_count") == [(4, 0)]
    assert site.mart.read(DAY_COUNTERS).count() == 0


def create_file_lines_df(spark, lines_by_file):
    rows = (
        {"file_name": name, "raw_line": text}
        for name, lines in lines_by_file.items()
        for text in lines
    )
    return create_df(spark, schemas.READING_LINES, rows)


def test_bulk_correction_creates_one_partition_per_day_not_per_file(spark, site):
    meters = [f"m{i}" for i in range(12)]
    site.mart.set_watermark(DEFAULTS.rollup_job, at("08-09 00:00"))
    for time in ("08-03 10:30", "10:30"):
        lines_df = create_file_lines_df(
            spark,
            {meter: [make_counter_line(time, 1, meter), "junk"] for meter in meters},
        )
        report = import_exports(lines_df, site.store, site.mart, site.quarantine)
    assert (report.lines, report.imported, report.withdrawn) == (
        IngestReport(12, 12),
        12,
        12,
    )
    assert values(site.mart.read(DAILY), "bucket_start", "meter_id") == [
        (at("00:00"), name) for name in sorted(meters)
    ]
    assert len(list(site.folder.glob("good/_lines/day=*/export=*"))) == 2
    assert len(list(site.folder.glob("bad/export=*"))) == 1


def test_files_from_same_batch_can_be_replaced_individually(spark, site):
    batch_df = create_file_lines_df(
        spark,
        {
            name: [make_counter_line("10:00", kwh)] * 2 + [name]
            for kwh, name in enumerate("abc")
        },
    )
    ingest_lines(
        batch_df.selectExpr("*", "'north' AS hall"), site.store.path, site.quarantine
    )
    ingest_lines(
        create_file_lines_df(spark, {"a": [make_counter_line("08-05 10:00", 7)]}),
        site.store.path,
        site.quarantine,
        emptied=["b"],
    )
    assert site.stored() == [2, 2, 7, "c"]
    assert values(spark.read.parquet(site.quarantine), "hall") == [("north",)]

    files_before = data_files(site.folder / "good" / "day=2026-08-04")
    ingest_lines(
        create_file_lines_df(spark, {"a": ["junk"]}), site.store.path, site.quarantine
    )
    assert (
        site.stored() == [2, 2, "c", "junk"]
        and data_files(site.folder / "good" / "day=2026-08-04") == files_before
    )


def test_reload_replaces_file_stored_in_dedicated_partition(spark, site):
    ingest_lines(
        create_file_lines_df(spark, {"other": [make_counter_line("10:00", 9)]}),
        site.store.path,
        site.quarantine,
    )
    export_key = folders.safe_partition_value("f")
    original_df = validate_raw_lines(spark, make_counter_line("10:00", 1), "junk")
    accepted_readings(original_df).write.parquet(
        f"{site.store.path}/day=2026-08-04/export={export_key}"
    )
    rejected_lines(original_df).write.parquet(f"{site.quarantine}/export={export_key}")
    manifest_df = spark.createDataFrame(
        [(export_key, date(2026, 8, 4))], "export string, day date"
    )
    manifest_df.write.mode("append").parquet(f"{site.store.path}/_exports")
    assert site.stored() == [1, 9, "junk"]
    ingest_lines(
        create_file_lines_df(spark, {"f": [make_counter_line("08-05 10:00", 2)]}),
        site.store.path,
        site.quarantine,
    )
    assert site.stored() == [2, 9]


def test_output_file_count_scales_with_line_count_not_input_file_count(
    spark, site, monkeypatch
):
    monkeypatch.setattr(bundles, "LINES_PER_BUNDLE", 40)
    lines_df = create_file_lines_df(
        spark, {f"log-{i}": [make_counter_line("10:00", i), "junk"] for i in range(60)}
    )
    assert ingest_lines(lines_df, site.store.path, site.quarantine) == IngestReport(
        60, 60
    )
    assert site.stored() == [*range(60), *["junk"] * 60]
    assert [
        len(list(site.folder.glob(f"{table}/export=*/*.parquet")))
        for table in ("good/day=*", "bad")
    ] == [3, 3]
