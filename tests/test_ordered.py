"""Tests that time-sliced operators match a single pass over the full series for any slice width."""

from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.rows import at, reading, readings, collect_records, values
from wattloom.analytics import audit, counters, load, machines, quality
from wattloom.models.operating_states import operating_states
from wattloom.operators import ordered, runtime
from wattloom.settings import DAY, HOUR, MINUTE, Settings
from wattloom.sources.datasets import read_table

SLICE_WIDTHS = [timedelta(seconds=1), 7 * MINUTE, 400 * DAY]

TIME_SLICED_QUERIES = [
    runtime.runtime_rows,
    runtime.switch_log,
    machines.threshold_sweep,
    machines.session_energy,
    counters.interpolate_hours,
    counters.counter_falls,
    counters.stuck_stretches,
    quality.voltage_events,
    load.rolling_demand_peaks,
    audit.compare_energy_methods,
    operating_states,
]


@pytest.mark.parametrize(
    "operator", TIME_SLICED_QUERIES, ids=lambda operator: operator.__name__
)
def test_results_are_independent_of_slice_width(spark, awkward_dir, operator):
    readings_df = read_table(spark, awkward_dir, "meter_readings")
    expected = operator(readings_df).toArrow()
    for width in SLICE_WIDTHS:
        assert_same_rows(
            operator(readings_df.repartition(3), settings=Settings(slice_width=width)),
            expected,
        )


@pytest.mark.parametrize(
    ("partitions", "seconds"), [(200, 3600), (2000, 300), (50_000, 15), (10**7, 1)]
)
def test_slice_width_decreases_with_more_shuffle_partitions(spark, partitions, seconds):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    assert ordered.choose_slice_width(session) == timedelta(seconds=seconds)


def test_peak_concurrency_is_independent_of_slice_width(spark, awkward_dir):
    sessions_df = read_table(spark, awkward_dir, "runtime_history")
    expected = machines.daily_peak_concurrency(sessions_df).toArrow()
    for width in (*SLICE_WIDTHS, 3 * HOUR):
        assert_same_rows(machines.daily_peak_concurrency(sessions_df, width), expected)


@pytest.mark.parametrize("width", [*SLICE_WIDTHS, HOUR])
def test_find_runs_matches_reference_implementation(spark, awkward_dir, width):
    df = (
        read_table(spark, awkward_dir, "meter_readings")
        .select("meter_id", "time", "pft")
        .dropna()
    )
    expected = []
    for meter, series in groupby(
        sorted(tuple(row.values()) for row in collect_records(df)),
        key=lambda row: row[0],
    ):
        meter_runs = [
            (state, [row[1] for row in run])
            for state, run in groupby(series, key=lambda row: row[2])
        ]
        next_times = [times[0] for _, times in meter_runs[1:]] + [None]
        for run_no, ((state, times), next_time) in enumerate(
            zip(meter_runs, next_times), start=1
        ):
            if state > 0:
                expected.append(
                    (meter, run_no, state, times[0], times[-1], next_time, len(times))
                )

    runs_df = ordered.find_runs(
        df, ["meter_id"], ["pft"], keep=col("pft") > 0, slice_width=width
    )
    assert (
        values(
            runs_df,
            "meter_id",
            "run_no",
            "pft",
            "start_time",
            "end_time",
            "next_time",
            "reading_count",
        )
        == expected
    )


def test_as_of_join_matches_across_slices_within_max_age(spark):
    right_df = readings(
        spark, [reading("09:50", impep=1.0), reading("10:30", impep=2.0)]
    )
    left_df = readings(
        spark, map(reading, ["09:49", "09:50", "10:05", "10:05:01", "10:31"])
    ).select("meter_id", "time")
    joined_df = ordered.as_of_join(
        left_df, right_df, ["meter_id"], "impep", max_age=15 * MINUTE, slice_width=HOUR
    )
    assert values(joined_df, "time", "impep") == [
        (at("09:49"), None),
        (at("09:50"), 1),
        (at("10:05"), 1),
        (at("10:05:01"), None),
        (at("10:31"), 2),
    ]
