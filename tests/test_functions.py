"""Tests for time buckets, tariff bands, day ranges, strict text parsing and settings validation."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import lit

from tests.rows import at, reading, readings, values
from wattloom.functions import clock, periods, text
from wattloom.functions.days import DayRanges
from wattloom.functions.energy import tariff_band
from wattloom.settings import DEFAULTS, HOUR, MINUTE, Settings


def parse_utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


@pytest.mark.parametrize(
    ("time", "five_minutes", "hour", "day", "month", "band"),
    [
        ("10:59:59", "10:55", "10:00", "07-30 17:00", "06-30 17:00", "LWBP"),
        ("11:00:00", "11:00", "11:00", "07-30 17:00", "06-30 17:00", "WBP"),
        ("14:59:59.999999", "14:55", "14:00", "07-30 17:00", "06-30 17:00", "WBP"),
        ("15:00:00", "15:00", "15:00", "07-30 17:00", "06-30 17:00", "LWBP"),
        ("17:00:00", "17:00", "17:00", "07-31 17:00", "07-31 17:00", "LWBP"),
    ],
)
def test_buckets_and_tariff_band_use_business_timezone(
    spark, time, five_minutes, hour, day, month, band
):
    zone = DEFAULTS.zone
    bucketed_df = readings(spark, [reading(parse_utc(f"2026-07-31 {time}"))]).select(
        periods.bucket_5min("time"),
        periods.bucket_hour("time", zone),
        periods.bucket_day("time", zone),
        periods.bucket_month("time", zone),
        tariff_band("time", DEFAULTS),
    )
    starts = [
        parse_utc(f"2026-{start}")
        for start in (f"07-31 {five_minutes}", f"07-31 {hour}", day, month)
    ]
    assert values(bucketed_df) == [(*starts, band)]


def test_repeated_dst_hour_produces_two_buckets_in_a_25_hour_day(spark):
    zone = "Europe/Berlin"
    readings_df = readings(
        spark,
        [
            reading(parse_utc("2023-10-29 00:30")),
            reading(parse_utc("2023-10-29 01:30")),
        ],
    )
    day_length = (
        periods.seconds_between(
            periods.bucket_day("time", zone), periods.next_midnight("time", zone)
        )
        / 3600
    )
    assert values(
        readings_df.select(
            periods.bucket_hour("time", zone),
            periods.local_hour("time", zone),
            day_length,
        )
    ) == [
        (parse_utc("2023-10-29 00:00"), 2, 25.0),
        (parse_utc("2023-10-29 01:00"), 2, 25.0),
    ]


@pytest.mark.parametrize(
    "zone", ["Asia/Jakarta", "Asia/Kathmandu", "America/Santiago", "UTC"]
)
def test_column_expressions_match_scalar_time_functions(spark, zone):
    timestamps = [
        parse_utc("1969-12-31 10:59:59.5"),
        *(parse_utc("2023-09-02 20:00") + step * 53 * MINUTE for step in range(30)),
    ]
    result_df = readings(spark, map(reading, timestamps)).select(
        "time",
        periods.bucket_hour("time", zone),
        periods.local_date("time", zone),
        periods.bucket_day("time", zone),
    )
    days = [clock.local_date(timestamp, zone) for timestamp in timestamps]
    assert values(result_df) == [
        (
            timestamp,
            clock.floor_to(timestamp, HOUR, zone),
            day,
            clock.midnight(day, zone),
        )
        for timestamp, day in zip(timestamps, days)
    ]


def test_naive_datetime_is_treated_as_utc():
    assert clock.as_utc(datetime(2026, 8, 4, 5)) == at("12:00")


def test_peak_band_does_not_wrap_past_midnight(spark):
    bands_df = readings(spark, [reading("23:00"), reading("01:00")]).select(
        tariff_band("time", Settings(peak_start_hour=22, peak_end_hour=2))
    )
    assert values(bands_df) == [("LWBP",), ("LWBP",)]


def test_day_ranges_merge_and_expand_to_whole_months():
    spans = [
        (date(2024, 1, 31), date(2024, 2, 1)),
        (date(2024, 2, 2), date(2024, 2, 2)),
        (date.max, date.max),
    ]
    days = DayRanges.from_spans(spans, "UTC")
    assert days.spans == ((date(2024, 1, 31), date(2024, 2, 2)), (date.max, date.max))
    assert (len(days), date(2024, 2, 2) in days, date(2024, 2, 3) in days) == (
        4,
        True,
        False,
    )
    assert len(days.whole_months()) == 31 + 29 + 31
    assert len(days.before(date(2024, 2, 1))) == 1


def test_range_ending_at_midnight_excludes_next_day():
    assert (
        len(DayRanges.overlapping(at("00:00"), at("08-05 00:00"), DEFAULTS.zone)) == 1
    )
    assert not DayRanges.overlapping(at("10:00"), at("10:00"), DEFAULTS.zone)


@pytest.mark.parametrize(
    ("typed", "dates"),
    [
        (" 2026-08-02 ,2026-08-01,, 2026-08-02,", [date(2026, 8, 1), date(2026, 8, 2)]),
        (" , ", []),
        ("2026-08-01,2026-02-30", None),
        ("2026-8-1", None),
        ("2026-08-01\n", None),
        ("0000-01-01", None),
    ],
)
def test_parses_date_lists(spark, typed, dates):
    assert spark.range(1).select(text.parse_dates(lit(typed))).first()[0] == dates


@pytest.mark.parametrize(
    "wrong",
    [
        {"zone": "Mars/Olympus"},
        {"peak_end_hour": 25},
        {"lag": -MINUTE},
        {"chunk": 0 * HOUR},
        {"rollup_job": "a/b"},
    ],
)
def test_settings_are_validated(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
