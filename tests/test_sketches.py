"""Approximate results stay within their stated error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, rand

from tests.rows import JAKARTA, at, reading, readings, collect_records, values
from wattloom.analytics import sketches
from wattloom.queries.load import approx_active_meters, approx_power_percentiles
from wattloom.queries.quality import approx_monthly_voltage_percentiles
from wattloom.sources.datasets import read_table

PERIOD_STARTS = {"hour": {}, "day": {"hour": 0}, "month": {"hour": 0, "day": 1}}


@pytest.fixture(params=["fleet_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def raw(spark, data_dir: str, *columns: str) -> list[dict]:
    return collect_records(
        read_table(spark, data_dir, "meter_readings").select(
            "time", "meter_id", *columns
        )
    )


def get_period_start(grain: str, row: dict):
    return (
        row["time"]
        .astimezone(JAKARTA)
        .replace(minute=0, second=0, microsecond=0, **PERIOD_STARTS[grain])
    )


def assert_near_rank(
    sorted_values: list[float], value: float, quantile: float, error: float
):
    tolerance = error * len(sorted_values) + 1
    assert bisect_left(sorted_values, value) < bisect_right(
        sorted_values, value
    ), "not one of the values"
    assert (
        bisect_left(sorted_values, value) + 1 - tolerance
        <= quantile * len(sorted_values)
        <= bisect_right(sorted_values, value) + tolerance
    )


def test_power_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in raw(spark, data_dir, "pt"):
        if row["pt"] is not None:
            groups[
                row["meter_id"],
                "WBP" if 18 <= get_period_start("hour", row).hour < 22 else "LWBP",
            ].append(row["pt"])
    result = collect_records(approx_power_percentiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        watts = sorted(groups[row["meter_id"], row["tariff_band"]])
        assert row["reading_count"] == len(watts)
        for percentile in (50, 95, 99):
            assert_near_rank(
                watts, row[f"pt_p{percentile}"], percentile / 100, error=0.002
            )


def test_monthly_voltage_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in raw(spark, data_dir, "ua", "ub", "uc"):
        for volts in (row["ua"], row["ub"], row["uc"]):
            if volts is not None:
                groups[get_period_start("month", row), row["meter_id"]].append(volts)
    result = collect_records(approx_monthly_voltage_percentiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        volts = sorted(groups[row["bucket_start"], row["meter_id"]])
        assert (row["value_count"], row["volts_min"], row["volts_max"]) == (
            len(volts),
            volts[0],
            volts[-1],
        )
        assert row["volts_p05"] <= row["volts_p50"] <= row["volts_p95"]
        for percentile in (5, 50, 95):
            assert_near_rank(
                volts, row[f"volts_p{percentile:02}"], percentile / 100, error=0.01
            )


def test_active_meters_and_cycles(spark, data_dir):
    groups = defaultdict(list)
    for row in raw(spark, data_dir, "pt", "cycle_id"):
        for grain in PERIOD_STARTS if (row["pt"] or 0) > 5 else ():
            groups[grain, get_period_start(grain, row)].append(row)
    result = collect_records(approx_active_meters(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        on_readings = groups[row["grain"], row["bucket_start"]]
        assert row["on_readings"] == len(on_readings)
        for estimate_col, id_col in (
            ("meter_count", "meter_id"),
            ("cycle_count", "cycle_id"),
        ):
            assert row[estimate_col] == pytest.approx(
                len({record[id_col] for record in on_readings} - {None}), rel=0.03
            )


def test_daily_sketch_size_is_bounded_for_high_frequency_readings(spark):
    phase_cols = (rand(1).alias(phase) for phase in ("ua", "ub", "uc"))
    readings_df = spark.range(300_000).select(
        lit(at("10:00")).alias("time"), lit("m").alias("meter_id"), *phase_cols
    )
    [summary] = collect_records(sketches.daily_voltage_summaries(readings_df))
    assert summary["value_count"] == 900_000 and len(summary["sketch"]) < 20_000


def test_monthly_percentiles_merge_incrementally_stored_daily_summaries(
    spark, tmp_path
):
    def store_summary(time: str, volts: float):
        summaries_df = sketches.daily_voltage_summaries(
            readings(spark, [reading(time, ua=volts)])
        )
        return sketches.store_daily_summaries(summaries_df, str(tmp_path))

    store_summary("08-04 10:00", 999.0)
    store_summary("08-04 10:00", 210.0)
    monthly_df = sketches.monthly_voltage_percentiles(
        store_summary("08-05 10:00", math.nan)
    )
    assert values(monthly_df, "value_count", "volts_min", "volts_p05") == [
        (2, 210, 210)
    ]
