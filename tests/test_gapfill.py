"""Tests for gap filling, using a worked example and a sequential reference implementation."""

import csv
import re
from datetime import date, datetime

import pytest

from tests.marts import FailingMart
from tests.rows import JAKARTA, at, create_df, hour, hours, collect_records, values
from wattloom import schemas
from wattloom.operators import components, gapfill, worksheet
from wattloom.operators.gapfill_in_order import allocate_in_order
from wattloom.plans.gapfill import (
    export_worksheet,
    fill_gaps,
    import_worksheet,
    preview_fill,
)
from wattloom.queries.gapfill import gap_fill_in_order
from wattloom.session import stage
from wattloom.settings import DAY, HOUR, Settings
from wattloom.sources.datasets import read_table
from wattloom.sources.mart import DAILY, HOURLY, MONTHLY
from wattloom.sources.worksheet import read_worksheet, write_worksheet

HABIT_DAY = date(2026, 8, 4)


def requests(spark, *overrides: dict):
    defaults = {
        "meter_id": "m",
        "day_list": "2026-08-01,2026-08-02",
        "total_kwh": 20.0,
        "habit_day": HABIT_DAY,
    }
    rows = [
        {"request_id": request_id, **defaults, **override}
        for request_id, override in enumerate(overrides, start=1)
    ]
    return gapfill.parse_requests(create_df(spark, schemas.FILL_REQUESTS, rows))


@pytest.fixture
def stored(spark):
    template_kwh = {
        "08:00": 2.0,
        "09:00": 2.0,
        "10:00": 4.0,
        "11:00": 0.0,
        "19:00": 5.0,
        "22:00": 3.0,
    }
    gauges = {
        "uab_avg": 400.0,
        "pt_avg": 2000.0,
        "pft_avg": 1.2,
        "pfa_avg": 0.7,
        "frequency_avg": 0.0,
        "device_type": "",
    }
    rows = [
        hour("07:00", 2.0, **gauges),
        *(hour(start, kwh) for start, kwh in template_kwh.items()),
    ]
    return hours(spark, [*rows, hour("08-01 10:00", 1.5), hour("08-01 09:00", None)])


@pytest.fixture
def mart(spark, tmp_path, stored):
    mart = FailingMart(spark, str(tmp_path / "mart"))
    mart.replace(HOURLY, stored)
    return mart


def test_allocates_exact_daily_quota_to_missing_hours(spark, stored):
    assert values(
        gapfill.allocate(requests(spark, {}), stored), "bucket_start", "kwh"
    ) == [
        (at("08-01 07:00"), 3.3333),
        (at("08-01 08:00"), 3.3333),
        (at("08-01 09:00"), 3.3334),
        (at("08-02 07:00"), 2),
        (at("08-02 08:00"), 2),
        (at("08-02 09:00"), 2),
        (at("08-02 10:00"), 4),
    ]


def test_estimate_copies_scales_and_sanitises_template_hour(spark, stored):
    allocation_df = gapfill.allocate(
        requests(spark, {"day_list": "2026-08-02", "total_kwh": 3.0, "until_hour": 8}),
        stored,
    )
    columns = (
        "uab_avg",
        "pt_avg",
        "ia_avg",
        "pft_avg",
        "pfa_avg",
        "pfb_avg",
        "frequency_avg",
        "device_type",
        "sample_count",
    )
    assert values(gapfill.build_estimated_hours(allocation_df, stored), *columns) == [
        (400, 3000, None, 0.95, 0.7, None, 50, "energy", 0)
    ]


def test_preview_reports_each_request(spark, mart):
    requests_df = requests(
        spark,
        {},
        {},
        {"day_list": "2026-08-01,soon"},
        {"day_list": " ,"},
        {"meter_id": "M"},
    )
    assert values(preview_fill(requests_df, mart)) == [
        (1, "ok", 2, 4, 7, 1, 20, 0),
        (2, "ok", 2, 4, 0, 8, 0, 20),
        (3, "bad_date", 0, 0, 0, 0, 0, 20),
        (4, "no_days", 0, 0, 0, 0, 0, 20),
        (5, "no_template", 2, 0, 0, 0, 0, 20),
    ]
    assert mart.read(DAILY).count() == 0


def test_fill_rolls_up_despite_invalid_requests_and_is_idempotent(spark, mart):
    requests_df = requests(
        spark,
        {"day_list": "x"},
        {},
        {"meter_id": "unknown", "day_list": "0001-01-01,9999-12-31"},
    )
    assert fill_gaps(requests_df, mart).written == {
        HOURLY.name: 7,
        DAILY.name: 2,
        MONTHLY.name: 1,
    }
    assert fill_gaps(requests_df, mart).written[HOURLY.name] == 0
    assert values(mart.read(DAILY), "bucket_start", "impep_lwbp_kwh") == [
        (at("08-01 00:00"), 11.5),
        (at("08-02 00:00"), 10),
    ]
    assert mart.read(HOURLY).count() == 15


def test_retry_completes_fill_interrupted_after_hourly_write(spark, mart):
    mart.table = DAILY
    with pytest.raises(OSError, match="stopped"):
        fill_gaps(requests(spark, {}), mart)
    mart.table = None
    fill_gaps(requests(spark, {}), mart)
    assert values(mart.read(MONTHLY), "impep_lwbp_kwh") == [(21.5,)]


def replay_fill_requests(
    raw_requests: list[dict], stored_hours: list[dict]
) -> list[tuple]:
    """Return the expected allocations by applying requests sequentially to an in-memory hourly table."""
    table, allocations = {}, []
    for row in stored_hours:
        local_time = row["bucket_start"].astimezone(JAKARTA)
        if row["impep_delta"] is not None:
            table[row["meter_id"], local_time.date(), local_time.hour] = (
                row["tariff_band"],
                row["impep_delta"],
            )
    for request in sorted(raw_requests, key=lambda row: row["request_id"]):
        meter, entries = request["meter_id"], {
            entry.strip(" ") for entry in request["day_list"].split(",")
        } - {""}
        try:
            days = [
                date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", entry)[0])
                for entry in entries
            ]
        except (TypeError, ValueError):
            continue
        end_hour = (
            18 if request["until_hour"] is None else min(request["until_hour"], 18)
        )
        reference_hours = {
            h: table.get((meter, request["habit_day"], h), ("", 0))
            for h in range(request["from_hour"] or 0, end_hour)
        }
        template = {
            h: kwh
            for h, (band, kwh) in reference_hours.items()
            if band == "LWBP" and kwh > 0
        }
        for day in days:
            remaining = quota = request["total_kwh"] / len(days)
            missing = [h for h in template if (meter, day, h) not in table]
            for h in missing:
                share = (
                    remaining
                    if h == missing[-1]
                    else quota * template[h] / sum(template[other] for other in missing)
                )
                kwh = round(share + 1e-9, 4)
                remaining -= kwh
                table[meter, day, h] = ("LWBP", kwh)
                allocations.append(
                    (
                        datetime(day.year, day.month, day.day, h, tzinfo=JAKARTA),
                        meter,
                        request["request_id"],
                        kwh,
                    )
                )
    return sorted(allocations)


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir", "empty_dir"])
def test_ordered_fill_matches_sequential_replay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = replay_fill_requests(
        *(
            collect_records(read_table(spark, data_dir, name))
            for name in ("fill_requests", "hourly_history")
        )
    )
    assert values(gap_fill_in_order(spark, data_dir)) == expected


def test_long_template_dependency_chain_resolves_in_few_passes(
    spark, stored, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        components, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    chain = [
        {
            "habit_day": HABIT_DAY + step * DAY,
            "day_list": str(HABIT_DAY + (step + 1) * DAY),
        }
        for step in range(50)
    ]
    premature_request = {
        "request_id": 0,
        "habit_day": date(2026, 8, 5),
        "day_list": "2026-07-20",
    }
    allocation_df = allocate_in_order(
        requests(spark, *chain, premature_request), stored
    )
    assert values(allocation_df.groupBy("request_id").sum("kwh")) == [
        (request_id, 20) for request_id in range(1, 51)
    ]
    assert len(staged_dfs) < 10


def test_fill_recomputes_only_affected_meter_days_despite_unrelated_requests(
    spark, mart, stored, monkeypatch
):
    mart.replace(
        HOURLY,
        stored.union(hours(spark, [hour("08-01 10:00", 1.0, meter_id="bystander")])),
    )
    unrelated_request = {
        "meter_id": "unknown",
        "day_list": ",".join(str(HABIT_DAY - 2 * step * DAY) for step in range(2000)),
    }
    span_counts, original_read = [], mart.read
    monkeypatch.setattr(
        mart,
        "read",
        lambda table, days: span_counts.append(len(days.spans))
        or original_read(table, days),
    )
    written = fill_gaps(requests(spark, {}, unrelated_request), mart).written
    assert (written[DAILY.name], written[MONTHLY.name], max(span_counts)) == (2, 1, 2)
    assert values(original_read(MONTHLY), "meter_id") == [("m",)]


def test_exported_worksheet_lists_gaps_with_blank_amounts(spark, tmp_path):
    measured_rows = [
        hour(at("00:00") + h * HOUR, 0.0) for h in (*range(1, 7), *range(8, 23))
    ]
    export_worksheet(
        hours(spark, [*measured_rows, hour("07:00", None)]), str(tmp_path / "sheet")
    )
    [file] = (tmp_path / "sheet").glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        schemas.WORKSHEET.names,
        ["2026-08-04", "m", "energy", "", "0,7,23", ""],
    ]


def test_hour_skipped_by_dst_is_not_a_gap(spark):
    dst_day_rows = [
        hour(datetime.fromisoformat("2026-03-29 00:00+01:00") + h * HOUR, 1.0)
        for h in range(22)
    ]
    gaps_df = worksheet.find_missing_off_peak_hours(
        hours(spark, dst_day_rows), Settings(zone="Europe/Berlin")
    )
    assert values(gaps_df, "jam_kosong") == [("23",)]


def test_worksheet_csv_round_trip_preserves_values(spark, awkward_dir, tmp_path):
    worksheet_df = read_table(spark, awkward_dir, "gap_worksheet")
    write_worksheet(worksheet_df, str(tmp_path / "sheet"))

    def normalise_rows(df):
        return sorted(
            tuple((cell or "").replace("\r\n", "\n") for cell in row.values())
            for row in collect_records(df)
        )

    assert normalise_rows(
        read_worksheet(spark, str(tmp_path / "sheet"))
    ) == normalise_rows(worksheet_df)


def test_import_keeps_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    # The invalid rows in this worksheet are synthetic.
    (tmp_path / "sheet.csv").write_bytes(
        b"\xef\xbb\xbftanggal,meter_id,device_type,kwh_lwbp,jam_kosong,catatan\r\n"
        b' 2026-08-01 , m ,energy, 4.5 ,"0,1","said ""fine"",\nthen left"\r\n'
        b"2026-08-01,m,energy,7,,\r\n"
        b"2026-08-02,m,energy,,,\r\n"
        b"01/08/2026,m,energy,3,,\r\n"
        b"2026-08-01,,energy,3,,\r\n"
        b'2026-08-01,m,energy,"3,5",,\r\n'
    )
    for _ in range(2):
        amounts_df = import_worksheet(
            spark, str(tmp_path / "sheet.csv"), HABIT_DAY, str(tmp_path / "bad")
        )
    assert values(amounts_df) == [("m", date(2026, 8, 1), 7, 2, HABIT_DAY)]
    assert values(spark.read.parquet(str(tmp_path / "bad")), "reason") == [
        ("bad_amount",),
        ("bad_date",),
        ("missing_meter_id",),
    ]
