"""Test each report against small hand-calculated examples covering ties, nulls and boundaries."""

import math
from datetime import date, datetime

import pytest

from tests.awkward import write_tables
from tests.rows import at, hour, reading, values
from wattloom.queries import (
    audit,
    billing,
    counters,
    gapfill,
    inspection,
    load,
    machines,
    models,
    quality,
    runtime,
)
from wattloom.settings import DAY, DEFAULTS, HOUR

JUNE = at("06-01 00:00")
JULY = at("07-01 00:00")
AUGUST = at("08-01 00:00")
TODAY, TOMORROW = at("00:00"), at("08-05 00:00")
NAN = pytest.approx(math.nan, nan_ok=True)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables, all others being empty, and return its sorted rows without ``meter_id``."""

    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        result = query(spark, write_tables(tmp_path, tables))
        return values(result, *columns) if columns else values(result.drop("meter_id"))

    return run_query


def make_readings(
    column: str, points: list[tuple[str, float | None]], **overrides: object
) -> list[dict]:
    return [reading(time, **{column: value}, **overrides) for time, value in points]


def make_session(
    start: str | None,
    stop: str | None,
    session_no: int = 1,
    day: datetime = TODAY,
    **overrides: object,
) -> dict:
    seconds = (at(stop) - at(start)).total_seconds() if start and stop else 0.0
    defaults = {
        "meter_id": "m",
        "device_type": "energy",
        "running_seconds": seconds,
        "still_running": False,
    }
    times = {
        "bucket_start": day,
        "start_time": start and at(start),
        "stop_time": stop and at(stop),
    }
    return {
        **defaults,
        **times,
        "session_no": session_no,
        "sample_count": 1,
        **overrides,
    }


def test_monthly_bill(run):
    hourly = [
        hour("07-31 23:00", None),
        hour("08-01 00:00", 1.0, expep_delta=9.0),
        hour("17:00", 2.0, sample_count=0),
        hour("18:00", 4.0),
        hour("21:00", 0.0, counter_reset=True),
        hour("22:00", 50.0, tariff_band="lwbp"),
    ]
    assert run(billing.monthly_bill, hourly_history=hourly) == [
        (JULY, 0, 0, 0, 0, 1, 0, 0),
        (AUGUST, 4, 3, 9, 2, 0, 1, 9000),
    ]


def test_reactive_energy_charge(run):
    hourly = [
        hour("07-31 23:00", 4.0, q1eq_delta=0.0),
        hour("10:00", 3.0, q1eq_delta=4.0),
        hour("11:00", 100.0, q1eq_delta=None),
        hour("12:00", 100.0, q1eq_delta=0.0, sample_count=0),
    ]
    columns = ("bucket_start", "kwh", "kvarh", "power_factor", "excess_kvarh")
    assert run(billing.reactive_energy_charge, *columns, hourly_history=hourly) == [
        (JULY, 4, 0, 1, 0),
        (AUGUST, 3, 4, 0.6, pytest.approx(2.140767)),
    ]


def test_monthly_energy_trend(run):
    totals = {
        "04-30 00:00": 5.0,
        "06-01 00:00": None,
        "07-01 00:00": 6.0,
        "07-31 00:00": 99.0,
    }
    legacy = [
        {"bucket_start": at(day), "meter_id": "m", "impep_total_kwh": kwh}
        for day, kwh in totals.items()
    ]
    hourly = [hour("07-31 23:00", None), hour("10:00", 4.0), hour("11:00", 5.0)]
    assert run(
        billing.monthly_energy_trend, daily_legacy=legacy, hourly_history=hourly
    ) == [
        (at("04-01 00:00"), 1, 5, 5, None, None),
        (JUNE, 1, 0, 0, None, None),
        (JULY, 2, 6, 3, 0, None),
        (AUGUST, 1, 9, 9, 3, 3),
    ]


def test_peak_window_what_if(run):
    hourly = [
        hour("00:00", 1.0),
        hour("04:00", 2.0, sample_count=0),
        hour("19:00", None),
        hour("23:00", 4.0),
    ]
    expected_peak_kwh = [1, 2, 2, 2, 2, *[0] * 15, 4]
    assert run(billing.peak_window_what_if, hourly_history=hourly) == [
        (AUGUST, start, kwh, 7 - kwh) for start, kwh in enumerate(expected_peak_kwh)
    ]


def test_top_peak_consumers(run):
    hourly = [
        hour("18:00", 1.00001 if meter == "k" else 1.0, meter_id=meter)
        for meter in "abcdefghijkZ"
    ]
    hourly += [
        hour("21:00", 8.0, meter_id="z"),
        hour("22:00", 99.0, meter_id="y"),
        hour("19:00", None, meter_id="x"),
    ]
    columns = ("place", "meter_id", "peak_share", "running_share")
    assert run(billing.top_peak_consumers, *columns, hourly_history=hourly) == [
        (1, "z", 0.4, 0.4),
        *(
            (rank, meter, 0.05, round(0.35 + 0.05 * rank, 2))
            for rank, meter in enumerate("Zabcdefgh", start=2)
        ),
    ]


def test_coincident_peak_share(run):
    hourly = [
        hour("07-31 23:00", 0.0, meter_id="a"),
        hour("10:00", 1.0, meter_id="a"),
        hour("10:00", 3.0, meter_id="b", sample_count=0),
        hour("10:00", None, meter_id="d"),
        hour("11:00", 4.00001, meter_id="c"),
    ]
    assert run(billing.coincident_peak_share, hourly_history=hourly) == [
        (JULY, at("07-31 23:00"), 0, 0, None, 0),
        (AUGUST, at("10:00"), 4, 0, 0, 4.00001),
        (AUGUST, at("10:00"), 4, 1, 0.25, 1),
        (AUGUST, at("10:00"), 4, 3, 0.75, 3),
    ]


def test_runtime_threshold_sweep(run):
    rows = make_readings(
        "pt",
        [
            ("10:00", 20.0),
            ("10:10", 50.0),
            ("10:10", None),
            ("10:20", 0.0),
            ("23:00", 5.0),
        ],
    )
    assert run(
        machines.runtime_threshold_sweep,
        meter_readings=[*rows, reading("11:00", pt=9.0, device_type="x")],
    ) == [
        ("energy", 0, 3, 3, 4800),
        ("energy", 5, 2, 2, 1200),
        ("energy", 20, 1, 1, 600),
        ("energy", 50, 0, 0, 0),
        ("energy", 1000, 0, 0, 0),
    ]


def test_session_energy(run):
    points = [
        ("09:45", 0, 100),
        ("10:00", 9, None),
        ("10:30", 0, 120),
        ("10:30", 0, 130),
        ("11:00", 9, 130),
    ]
    points += [("11:10", 5, 7), ("23:44", 9, 10)]
    rows = [reading(time, pt=pt, impep=impep) for time, pt, impep in points]
    assert run(machines.session_energy, meter_readings=rows) == [
        (TODAY, 1, at("10:00"), at("10:30"), 3),
        (TODAY, 2, at("11:00"), at("11:10"), 0),
        (TODAY, 3, at("23:44"), TOMORROW, None),
    ]


def test_machine_day_report(run):
    hourly = [
        hour("10:00", 2.0),
        hour("11:00", 1.0, sample_count=0),
        hour("08-03 23:00", None),
    ]
    sessions = [
        make_session("10:00", "11:00"),
        make_session("12:00", "12:30", 2),
        make_session(None, None, day=TOMORROW),
    ]
    assert run(
        machines.machine_day_report, hourly_history=hourly, runtime_history=sessions
    ) == [
        (TODAY - DAY, None, 0, 0, None, "energy_only"),
        (TODAY, 3, 2, 1.5, 2, "both"),
        (TOMORROW, None, 1, 0, None, "runtime_only"),
    ]


def test_runs_across_midnight(run):
    sessions = [
        make_session(None, None),
        make_session("23:00", "08-05 00:00", 2, still_running=True, pt_max=7.0),
        make_session("08-05 00:15", "08-06 00:00", day=TOMORROW, still_running=True),
        make_session("08-06 00:15:01", "08-06 00:16", day=TOMORROW + DAY),
    ]
    assert run(machines.runs_across_midnight, runtime_history=sessions) == [
        (TODAY, 1, None, None, False, 1, 0, None),
        (TODAY, 2, at("23:00"), at("08-06 00:00"), True, 2, 3600 + 85_500, 7),
        (
            TOMORROW + DAY,
            1,
            at("08-06 00:15:01"),
            at("08-06 00:16"),
            False,
            1,
            59,
            None,
        ),
    ]


def test_hourly_utilisation(run):
    intervals = [
        ("17:00", "17:00:00.5"),
        ("17:30", "19:00"),
        ("20:00", "20:00"),
        ("21:00", None),
    ]
    sessions = [
        make_session(start, stop, session_no)
        for session_no, (start, stop) in enumerate(intervals, start=1)
    ]
    assert run(machines.hourly_utilisation, runtime_history=sessions) == [
        (at("17:00"), "LWBP", 1800.5, 2),
        (at("18:00"), "WBP", 3600, 0),
    ]


def test_machines_running_at_once(run):
    intervals = {
        "a": ("10:00", "11:00"),
        "b": ("11:00", "12:00"),
        "c": ("10:50", "11:05"),
        "d": ("11:59", "13:00"),
    }
    sessions = [
        make_session(*interval, meter_id=meter) for meter, interval in intervals.items()
    ]
    sessions += [
        make_session("10:00", "13:00", device_type="utils"),
        make_session(None, "13:00", meter_id="e"),
    ]
    assert run(machines.machines_running_at_once, runtime_history=sessions) == [
        (TODAY, 4, 2, at("10:50"), 960)
    ]


def test_state_transitions(run):
    rows = make_readings(
        "pt",
        [
            ("10:00", 5.0),
            ("10:05", None),
            ("23:00", 6.0),
            ("08-05 00:30", 7.0),
            ("08-05 01:00", 0.0),
        ],
    )
    assert run(
        runtime.state_transitions,
        "switch_no",
        "time",
        "is_on",
        "held_seconds",
        meter_readings=rows * 2,
    ) == [
        (1, at("10:00"), False, 13 * 3600),
        (2, at("23:00"), True, 7200),
        (3, at("08-05 01:00"), False, None),
    ]


def test_gap_energy_from_counters(run):
    points = [("17:15", 0.0), ("17:30", 5.0), ("17:30", 10.0), ("20:00", None)]
    points += [("08-05 18:10", 40.0), ("08-05 18:26", 1.0)]
    assert run(
        counters.gap_energy_from_counters, meter_readings=make_readings("impep", points)
    ) == [
        (at("17:30"), at("08-05 18:10"), 3, 4 * 3600 + 600, 1800 + 20 * 3600),
        (at("08-05 18:10"), at("08-05 18:26"), None, 960, 0),
    ]


def test_interpolated_hourly_energy(run):
    points = [
        ("16:30", 5.0),
        ("16:30", 10.0),
        ("17:10", 0.0),
        ("17:20", None),
        ("18:30", 50.0),
        ("19:00", 2.0),
    ]
    assert run(
        counters.interpolated_hourly_energy,
        meter_readings=make_readings("impep", points),
    ) == [
        (at("16:00"), "LWBP", 1, 1800),
        (at("17:00"), "LWBP", 2, 3600),
        (at("18:00"), "WBP", 1, 3600),
    ]


def test_counter_reset_events(run):
    points = [
        ("10:00", 50.0),
        ("10:01", 0.0),
        ("10:02", None),
        ("10:03", 1.0),
        ("10:03", 50.0),
        ("08-09 10:00", 7.0),
    ]
    assert run(
        counters.counter_reset_events, meter_readings=make_readings("q3eq", points)
    ) == [
        ("q3eq", at("10:01"), at("10:00"), 50, 0, True),
        ("q3eq", at("08-09 10:00"), at("10:03"), 50, 7, False),
    ]


def test_stuck_counters(run):
    points = [
        ("10:00", 2000.0),
        ("10:29", 2000.0),
        ("10:40", 1000.0),
        ("23:45", 1001.0),
        ("23:50", None),
    ]
    points += [("08-05 00:15", 2000.0)] * 2
    assert run(
        counters.stuck_counters, meter_readings=make_readings("pt", points, impep=8.0)
    ) == [(at("23:45"), at("08-05 00:15"), 8, 3, 1667)]


def test_fleet_load_curve(run):
    rows = make_readings(
        "pt", [("10:00", 5.0), ("10:00", 8.0), ("10:07", None), ("10:25", 5.0)]
    )
    assert run(
        load.fleet_load_curve,
        meter_readings=[*rows, reading("10:01", pt=-3.0, meter_id="solar")],
    ) == [
        (at("10:00"), 1, 1, 8),
        (at("10:05"), 2, 1, 5),
        (at("10:10"), 2, 1, 5),
        (at("10:15"), 1, 0, -3),
        (at("10:20"), 0, 0, 0),
        (at("10:25"), 1, 0, 5),
    ]


def test_rolling_demand_peak(run):
    points = [
        ("17:45", 0.0),
        ("18:00", 80.0),
        ("18:00", 100.0),
        ("23:50", 90.0),
        ("08-05 00:04", 10.0),
    ]
    rows = [*make_readings("pt", points), reading("12:00", active_power_demand=999.0)]
    assert run(load.rolling_demand_peak, meter_readings=rows) == [
        (TODAY, 90, at("18:00"), "WBP", None),
        (TOMORROW, 50, at("08-05 00:04"), "LWBP", None),
    ]


def test_weekly_load_profile(run):
    hourly = [
        hour(at("00:00") + 7 * week * DAY, kwh)
        for week, kwh in enumerate([0.0, 1.0, 2.0, 9.0, None])
    ]
    hourly += [
        hour("07-28 00:00", 50.0, sample_count=0),
        hour("07-21 00:00", 50.0, counter_reset=True),
    ]
    assert run(load.weekly_load_profile, hourly_history=hourly) == [
        (2, 0, 4, 3, 1.5, 0, 9)
    ]


def test_load_duration_curve(run):
    kwh_values = [10.0, 1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 5.0, 6.0, None]
    hourly = [
        hour("07-31 23:00", 0.0),
        *(hour(TODAY + offset * HOUR, kwh) for offset, kwh in enumerate(kwh_values)),
    ]
    assert run(load.load_duration_curve, hourly_history=hourly) == [
        (JULY, 1, 0, 0, 0, 0, None),
        (AUGUST, 10, 1, 3, 6, 10, 0.4),
    ]


def test_reading_quality_daily(run):
    rows = [
        *[reading("10:00", pt=1.0, pft=0.0, frequency=49.0)] * 3,
        reading("10:00", impep=1.0, pft=1.0, frequency=51.1),
        *[reading("10:04:59")] * 2,
        reading("10:05", pt=1.0, impep=1.0, device_type="Energy"),
    ]
    assert run(quality.reading_quality_daily, meter_readings=rows) == [
        (TODAY, 7, 3, 1, 2, 3, 5, 3, 1, 1)
    ]


def test_power_quality_daily(run):
    rows = [
        reading(
            "10:00",
            pt=6.0,
            ua=180.0,
            ub=210.0,
            uc=210.0,
            ia=0.0,
            ib=0.0,
            ic=0.0,
            pft=0.85,
        ),
        reading("10:01", pt=6.0, ua=220.0, ub=220.0, uc=220.0, ia=1.0, pft=0.84),
        reading("10:02", pt=6.0, ua=220.0, pft=0.0),
        reading("10:03", pt=5.0, ua=1.0, ub=2.0, uc=9.0, pft=0.1),
    ]
    assert run(quality.power_quality_daily, meter_readings=rows) == [
        (TODAY, 3, 0.05, 0.1, None, None, 1)
    ]


def test_voltage_events(run):
    points = [
        ("23:40", 198.0),
        ("23:50", 197.0),
        ("23:55", None),
        ("08-05 00:05", 150.0),
        ("08-05 00:21", 190.0),
    ]
    points += [("08-05 00:21", 243.0), ("08-05 00:22", 242.0)]
    assert run(quality.voltage_events, meter_readings=make_readings("ub", points)) == [
        ("ub", "sag", at("23:50"), at("08-05 00:05"), 2, 150),
        ("ub", "sag", at("08-05 00:21"), at("08-05 00:21"), 1, 190),
        ("ub", "swell", at("08-05 00:21"), at("08-05 00:21"), 1, 243),
    ]


def test_counter_audit(run):
    points = [
        ("00:05", 100.0),
        ("01:00", 130.0),
        ("08-05 00:00", 130.0),
        ("08-06 00:00", 20.0),
    ]
    assert run(
        audit.counter_audit, meter_readings=make_readings("impep", points, expep=0.0)
    ) == [
        (TODAY, 3, 3, 0, 0, 0, 0, "ok"),
        (TOMORROW, -11, 0, -11, 0, 0, 0, "mismatch"),
        (TOMORROW + DAY, None, 0, None, None, 0, None, "unknown"),
    ]


def test_boundary_snapshots(run):
    points = [
        ("10:05", 20.0),
        ("10:05", None),
        ("10:55", 30.0),
        ("10:55", 40.0),
        ("11:00:01", 50.0),
    ]
    assert run(
        audit.boundary_snapshots, meter_readings=make_readings("impep", points)
    ) == [
        (at("10:00"), 2, at("10:05"), 300, None, None),
        (at("11:00"), 3, at("10:55"), -300, 4, None),
        (at("12:00"), 0, None, None, None, None),
    ]


def test_snapshot_tolerance_sweep(run):
    rows = make_readings("impep", [("10:05", 0.0), ("10:55", 10.0), ("11:15", 40.0)])
    assert run(audit.snapshot_tolerance_sweep, meter_readings=rows) == [
        (2, 2, 0, 0),
        (5, 2, 1, 1),
        (15, 2, 1, 1),
        (45, 2, 2, 4),
        (90, 2, 2, 4),
    ]


def test_daily_energy_other_zones(run):
    midnight = datetime.fromisoformat("2026-10-25 00:00+02:00")
    rows = [
        reading(midnight + offset * HOUR, impep=10.0 * offset) for offset in range(25)
    ]
    assert run(audit.daily_energy_other_zones, meter_readings=rows) == [
        (
            "Asia/Kolkata",
            datetime.fromisoformat("2026-10-25 00:00+05:30"),
            21,
            21,
            0,
            0,
        ),
        ("Asia/Kolkata", datetime.fromisoformat("2026-10-26 00:00+05:30"), 4, 4, 0, 0),
        ("Europe/Berlin", midnight, 25, 25, 4, 20),
    ]


def test_energy_method_comparison(run):
    points = [
        ("10:00", 6000, 0),
        ("10:04", -500, 10),
        ("10:05", 4000, 15),
        ("11:00", None, 70),
        ("11:01", 9000, 60),
    ]
    rows = [reading(time, pt=pt, impep=impep) for time, pt, impep in points]
    assert run(audit.energy_method_comparison, meter_readings=rows) == [
        (TODAY, 7, 1, 1.4)
    ]


def test_stale_stored_hours(run):
    rows = make_readings(
        "impep",
        [
            ("08:00", 0.0),
            ("09:00", 10.0),
            ("10:00", 30.0),
            ("11:00", 60.0),
            ("12:30", 70.0),
        ],
    )
    hourly = [hour("08:00", 1.0, sample_count=1), hour("09:00", None, sample_count=1)]
    hourly += [hour("11:00", 5.0, sample_count=0)]
    state = [{"job_name": DEFAULTS.rollup_job, "last_processed_until": at("12:59")}]
    tables = {"meter_readings": rows, "hourly_history": hourly, "etl_state": state}
    actual = run(audit.stale_stored_hours, "bucket_start", "status", **tables)
    assert actual == [(at("09:00"), "stale"), (at("10:00"), "missing")]


def test_latest_readings(run):
    rows = make_readings(
        "pt", [("22:00", None), ("22:00", 1.0), ("21:59", 2.0), *[("10:00", 3.0)] * 9]
    )
    assert run(
        inspection.latest_readings, "recency", "pt", "tariff_band", meter_readings=rows
    ) == [
        (1, 1, "LWBP"),
        (2, None, "LWBP"),
        (3, 2, "WBP"),
        *((rank, 3, "LWBP") for rank in range(4, 11)),
    ]


@pytest.mark.parametrize(
    "query", [inspection.bucket_preview, inspection.newest_bucket_preview]
)
def test_bucket_preview(run, query):
    columns = (
        "raw_wall_utc",
        "would_save_5min",
        "would_save_1h_wib",
        "would_save_daily",
        "tariff_band",
    )
    assert run(
        query, *columns, meter_readings=[reading("00:00"), reading("21:59:59.999999")]
    ) == [
        (datetime(2026, 8, 3, 17), TODAY, datetime(2026, 8, 4), TODAY, "LWBP"),
        (
            datetime(2026, 8, 4, 14, 59, 59, 999_999),
            at("21:55"),
            datetime(2026, 8, 4, 21),
            TODAY,
            "WBP",
        ),
    ]


def test_table_extent(run):
    rows = [
        reading("10:00"),
        reading("10:00"),
        reading("11:00:00.000001", meter_id="m "),
    ]
    assert run(
        inspection.table_extent,
        meter_readings=rows,
        hourly_history=[hour("09:00", None)],
    ) == [
        ("hourly_history", 1, 1, at("09:00"), at("09:00")),
        ("meter_readings", 3, 2, at("10:00"), at("11:00:00.000001")),
        ("runtime_history", 0, 0, None, None),
    ]


def test_lookback_coverage(run):
    late_rows = [
        reading(time, arrived_at=at("12:14"))
        for time in ("10:00", "09:59", "09:59", "05:00", "04:59")
    ]
    assert run(
        inspection.lookback_coverage, late_readings=[*late_rows, reading("01:00")]
    ) == [
        (TODAY, 1, 1, 4, 1, 1),
        (TODAY, 2, 3, 2, 1, 1),
        (TODAY, 6, 4, 1, 1, 1),
        (TODAY, 24, 5, 0, 1, 0),
        (TODAY, 72, 5, 0, 1, 0),
    ]


def test_meter_id_aliases(run):
    rows = [
        reading("10:00", meter_id=meter)
        for meter in ("m", "m", " M ", "b", "B", "é", "É")
    ]
    assert run(
        inspection.meter_id_aliases, "meter_id", "main_id", meter_readings=rows
    ) == [(" M ", "m"), ("b", "B")]


def test_meter_groups_by_session(run):
    memberships = [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("Z", "2"),
        ("a", None),
        ("d", None),
        ("d", "1 "),
    ]
    rows = [
        reading("10:00", meter_id=meter, session_id=session_id)
        for meter, session_id in memberships
    ]
    columns = ("meter_id", "group_id", "group_size", "group_sessions")
    assert run(inspection.meter_groups_by_session, *columns, meter_readings=rows) == [
        ("Z", "Z", 3, 2),
        ("a", "a", 1, 0),
        ("b", "Z", 3, 2),
        ("c", "Z", 3, 2),
        ("d", "d", 1, 1),
    ]


def test_choose_habit_day(run):
    hourly = [
        hour("07-21 08:00", 1.0),
        hour("07-21 09:00", 1.0),
        hour("07-28 00:00", 2.0),
        hour("07-28 17:00", 3.0),
    ]
    hourly += [
        hour("08:00", 9.0),
        hour("09:00", 9.0, sample_count=0),
        hour("10:00", 0.0),
        hour("22:00", 9.0),
    ]
    assert run(gapfill.choose_habit_day, hourly_history=hourly) == [
        (2, date(2026, 7, 28), 2, 5, 3)
    ]


def test_habit_profile_flags_invalid_requests(run):
    hourly = [
        hour("08:00", 1.0),
        hour("09:00", 3.0),
        hour("10:00", 0.0),
        hour("22:00", 5.0),
    ]
    defaults = {"meter_id": "m", "total_kwh": 1.0, "habit_day": date(2026, 8, 4)}
    requests = [
        {**defaults, "request_id": 1, "day_list": "2026-08-01"},
        {**defaults, "request_id": 2, "day_list": "2026-02-30", "until_hour": 9},
        {**defaults, "request_id": 3, "day_list": " , ", "from_hour": 9},
    ]
    columns = ("request_id", "hour", "share", "status")
    assert run(
        gapfill.habit_profile, *columns, hourly_history=hourly, fill_requests=requests
    ) == [
        (1, 8, 0.25, "ok"),
        (1, 9, 0.75, "ok"),
        (2, 8, 1, "bad_date"),
        (3, 9, 1, "no_days"),
    ]


def test_habit_fill_backtest(run):
    hourly = [
        hour("07-28 08:00", 1.0),
        hour("07-28 09:00", 3.0),
        hour("07-28 10:00", 5.0),
    ]
    hourly += [
        hour("08:00", 0.0),
        hour("09:00", 8.0),
        hour("10:00", 7.0, sample_count=0),
    ]
    assert run(gapfill.habit_fill_backtest, hourly_history=hourly) == [(1, 2, 8, 4, 8)]


def test_energy_runtime_regression(run):
    points = {
        "line": [(0, 1.0), (1, 6.0), (2, 5.0), (3, None)],
        "flat": [(1, 1.0)] * 3,
        "few": [(1, 1.0), (2, 2.0)],
    }
    days = [
        (meter, TODAY + i * DAY, *point)
        for meter, series in points.items()
        for i, point in enumerate(series)
    ]
    hourly = [hour(day, kwh, meter_id=meter) for meter, day, _, kwh in days]
    sessions = [
        make_session(None, None, day=day, meter_id=meter, running_seconds=3600.0 * x)
        for meter, day, x, _ in days
    ]
    assert run(
        models.energy_runtime_regression,
        hourly_history=hourly,
        runtime_history=sessions,
    ) == [
        (2, None, None, None),
        (3, 2, 2, pytest.approx(math.sqrt(2))),
        (3, None, None, None),
    ]


def make_daily_levels(levels: list[float | None], **overrides: object) -> list[dict]:
    return [
        hour(AUGUST + offset * DAY, level, **overrides)
        for offset, level in enumerate(levels)
    ]


def test_consumption_level_shift(run):
    hourly = make_daily_levels([1.0] * 6 + [None] + [4.0] * 5) + make_daily_levels(
        [2.0] * 12, meter_id="steady"
    )
    assert run(
        models.consumption_level_shift,
        hourly_history=hourly + make_daily_levels([1.0] * 9, meter_id="new"),
    ) == [
        (11, date(2026, 8, 8), 1, 4),
        (12, date(2026, 8, 6), 2, 2),
    ]


def test_level_shift_picks_earliest_split_when_nan_causes_ties(run):
    hourly = make_daily_levels([1.0] * 6 + [4.0] * 5 + [math.nan]) + make_daily_levels(
        [math.nan] + [3.0] * 10, meter_id="early"
    )
    assert run(models.consumption_level_shift, hourly_history=hourly) == [
        (11, date(2026, 8, 6), NAN, 3),
        (12, date(2026, 8, 6), 1, NAN),
    ]


def test_nan_power_counts_as_on_and_keeps_initial_threshold(run):
    rows = make_readings("pt", [("10:00", 1.0), ("10:01", 100.0), ("10:02", math.nan)])
    assert run(models.tune_on_threshold, meter_readings=rows) == [(5, 2, 1)]


def test_interpolation_treats_nan_as_largest_counter_value(run):
    points = [
        ("08:00", 10.0),
        ("09:00", 20.0),
        ("09:30", 25.0),
        ("09:30", math.nan),
        ("11:00", 40.0),
        ("12:00", 70.0),
    ]
    assert run(
        counters.interpolated_hourly_energy,
        "bucket_start",
        "kwh",
        meter_readings=make_readings("impep", points),
    ) == [
        (at("08:00"), 1),
        (at("09:00"), NAN),
        (at("10:00"), 0),
        (at("11:00"), 3),
    ]


def test_nan_is_not_clamped_and_propagates_to_method_total(run):
    rows = [
        reading("10:00", pt=math.nan, impep=0.0),
        reading("10:01", pt=1.0, impep=10.0),
    ]
    rows += [reading("11:00", impep=30.0)]
    rows += [
        reading("08-05 10:00", pt=6000.0, impep=5.0),
        reading("08-05 10:01", impep=math.nan),
    ]
    assert run(audit.energy_method_comparison, meter_readings=rows) == [
        (TODAY, 3, 1, NAN),
        (TOMORROW, 0, NAN, 0.1),
    ]


def test_nan_habit_hour_counts_as_positive_and_is_included_in_template(run):
    habit_start = datetime.fromisoformat(f"{gapfill.WORKSHEET_HABIT_DAY} 08:00+07:00")
    hourly = [
        hour(habit_start + HOUR, kwh, meter_id=meter)
        for meter, kwh in (("m", 3.0), ("nan", math.nan))
    ]
    hourly += [hour(habit_start, 1.0, meter_id=meter) for meter in ("m", "nan")] + [
        hour("23:00", 2.0)
    ]
    kwh_by_meter = {"m": "1.00005", "nan": "4", "unknown": "5"}
    worksheet = [
        {"tanggal": "2026-08-04", "meter_id": meter, "kwh_lwbp": kwh}
        for meter, kwh in kwh_by_meter.items()
    ]
    assert run(
        gapfill.worksheet_gap_fill, hourly_history=hourly, gap_worksheet=worksheet
    ) == [
        (date(2026, 8, 4), 1.00005, 2, 2, 3.0001),
        (date(2026, 8, 4), 4, 2, 0, NAN),
        (date(2026, 8, 4), 5, 0, 0, 0),
    ]
