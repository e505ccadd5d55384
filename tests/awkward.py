"""Generators for small random tables full of edge cases that are rare in real data.

Timestamps fall on, or one microsecond from, every rule boundary, and values fall on thresholds. Rows include ties,
duplicates and nulls, ids differ only in case or whitespace, and the data is skewed: one meter has a third of all
readings. All data is synthetic, including the corrupted logger lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.rows import JAKARTA, create_arrow_table
from wattloom import schemas
from wattloom.settings import DAY, HOUR, MICROSECOND, MINUTE
from wattloom.sources.datasets import TABLE_SCHEMAS

METERS = ("press", "press ", "PRESS", "", 'hall-süd/炉-2,"B"', "pump")
BUSY_METER = "main"
TYPES = ("energy", "utils", "Energy", "utils ", "genset", "")


def _local(month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2023, month, day, hour, minute, tzinfo=JAKARTA).astimezone(
        timezone.utc
    )


def _random_or_default(
    rng: Random, default: object, alternatives: tuple, probability: float = 0.1
) -> object:
    return rng.choice(alternatives) if rng.random() < probability else default


def _default_device_type(meter_id: str) -> str:
    return "utils" if meter_id in ("pump", "PRESS") else "energy"


def _generate_readings(
    rng: Random, meter_id: str, count: int, step_minutes: tuple[int, ...]
) -> list[dict]:
    timestamp = _local(10, 29) + rng.randrange(200) * 5 * MINUTE
    counters = dict.fromkeys(schemas.COUNTERS, 500.0)
    watts, volts, is_stuck, rows = 0.0, 220.0, False, []
    for _ in range(count):
        timestamp += (
            _random_or_default(rng, rng.choice(step_minutes), (30, 60, 240, 700), 0.04)
            * MINUTE
        )
        watts = _random_or_default(
            rng,
            watts,
            (-40.0, 0.0, 5.0, 5.5, 20.0, 50.0, 1000.0, 1000.5, 30000.0, 45000.0),
            0.3,
        )
        volts = _random_or_default(
            rng, volts, (190.0, 198.0, 220.0, 220.0, 242.0, 250.0), 0.25
        )
        is_stuck = _random_or_default(rng, is_stuck, (True, False, False))
        for name, value in counters.items():
            counters[name] = (
                value
                if is_stuck
                else _random_or_default(rng, value + rng.randrange(9), (0.0, 3.0), 0.02)
            )
        measures = {
            **{name: rng.randrange(-1, 40) / 4 for name in schemas.MEASURES},
            **{
                name: _random_or_default(rng, volts, (0.0, 197.5, 230.0))
                for name in schemas.PHASE_VOLTAGES
            },
            **{
                name: _random_or_default(rng, value, (0.0,), 0.02)
                for name, value in counters.items()
            },
            "pt": watts,
            "pft": rng.choice((-0.5, 0.0, 0.5, 0.85, 1.0, 1.25)),
            "frequency": rng.choice((0.0, 49.0, 50.0, 51.0, 51.5)),
        }
        row = {
            "time": timestamp + rng.choice((0, 0, 0, 1, -1, 90_000_000)) * MICROSECOND,
            "session_id": (
                None if meter_id == "pump" else f"s{len(meter_id) + rng.randrange(2)}"
            ),
            "cycle_id": _random_or_default(rng, f"c{rng.randrange(30)}", (None, "")),
            "meter_id": meter_id,
            "device_type": _random_or_default(
                rng, _default_device_type(meter_id), TYPES
            ),
            **{
                name: _random_or_default(rng, value, (None,), 0.08)
                for name, value in measures.items()
            },
        }
        rows += [row] * _random_or_default(rng, 1, (2, 3))
    return rows


def _generate_hourly_rows(rng: Random) -> list[dict]:
    rows = []
    for meter_id in (*METERS, BUSY_METER):
        for day in rng.sample(range(38), rng.choice((3, 20, 34))):
            for hour in rng.sample(range(24), rng.choice((1, 8, 20, 24))):
                rows.append(
                    {
                        **{
                            name: _random_or_default(rng, rng.randrange(9) / 4, (None,))
                            for name in schemas.BUCKETS.names
                        },
                        "bucket_start": _local(9, 25, hour) + day * DAY,
                        "meter_id": meter_id,
                        "device_type": _random_or_default(
                            rng, _default_device_type(meter_id), TYPES
                        ),
                        "sample_count": _random_or_default(rng, 12, (0, 1)),
                        "tariff_band": _random_or_default(
                            rng,
                            "WBP" if 18 <= hour < 22 else "LWBP",
                            ("WBP", "LWBP", "x"),
                            0.05,
                        ),
                        "frequency_avg": rng.choice(
                            (None, 0.0, 49.0, 50.5, 51.0, 60.0)
                        ),
                        "impep_delta": _random_or_default(
                            rng,
                            rng.randrange(1, 5) / 2,
                            (None, None, 0.0, 9.0, 90.0),
                            0.25,
                        ),
                        "counter_reset": rng.random() < 0.05,
                    }
                )
    return rows


def _generate_sessions(rng: Random) -> list[dict]:
    rows = []
    for meter_id in (*METERS, BUSY_METER):
        for day in rng.sample(range(36), 30):
            midnight = _local(9, 25) + day * DAY
            session_count = rng.choice((1, 1, 2, 4))
            first_offset = rng.choice(
                (0 * MINUTE, 15 * MINUTE, 15 * MINUTE + MICROSECOND)
            )
            offsets = [
                first_offset,
                *sorted(
                    rng.randrange(1, 48) * 30 * MINUTE
                    for _ in range(2 * session_count - 1)
                ),
            ]
            for index in range(session_count):
                is_running = rng.random() < (0.7 if index == session_count - 1 else 0.1)
                start = midnight + offsets[2 * index]
                stop = midnight + (DAY if is_running else offsets[2 * index + 1])
                rows.append(
                    {
                        "bucket_start": midnight,
                        "meter_id": meter_id,
                        "device_type": _random_or_default(
                            rng, _default_device_type(meter_id), TYPES
                        ),
                        "session_no": index + 1,
                        "start_time": _random_or_default(rng, start, (None,)),
                        "stop_time": _random_or_default(rng, stop, (None, midnight)),
                        "running_seconds": (
                            3600.0
                            if meter_id == "pump"
                            else (stop - start).total_seconds()
                        ),
                        "still_running": is_running,
                        "sample_count": rng.randrange(1, 9),
                        "pt_max": _random_or_default(
                            rng, float(rng.randrange(900)), (None,)
                        ),
                    }
                )
    return rows


def _generate_legacy_days(rng: Random) -> list[dict]:
    return [
        {
            **{
                name: _random_or_default(rng, rng.randrange(3) * 1.5, (None,), 0.3)
                for name in schemas.LEGACY_DAYS.names
            },
            "bucket_start": _local(6, 20) + day * DAY,
            "meter_id": meter_id,
            "device_type": rng.choice(TYPES),
            "sample_count": rng.randrange(3),
        }
        for meter_id in METERS
        for day in rng.sample(range(105), rng.choice((2, 12)))
    ]


def _random_date(rng: Random) -> date:
    return date(2023, 10, 10) + timedelta(days=rng.randrange(10))


def _generate_fill_requests(rng: Random) -> list[dict]:
    edge_case_dates = (
        "",
        " ",
        "2023-02-30",
        "2023-10-5",
        "12/10/2023",
        "2023-10-12\n",
        "2023-11-20",
        "2023-09-30",
    )
    return [
        {
            "request_id": request_id,
            "meter_id": rng.choice(
                (*METERS, BUSY_METER, BUSY_METER, BUSY_METER, "unknown")
            ),
            "day_list": ",".join(
                _random_or_default(rng, f"{_random_date(rng)} ", edge_case_dates)
                for _ in range(rng.choice((0, 1, 1, 2, 3)))
            ),
            "total_kwh": _random_or_default(
                rng, rng.randrange(1, 999) / 10, (0.0, -7.5, 0.0001)
            ),
            "habit_day": _random_date(rng),
            "from_hour": rng.choice((None, None, -1, 6, 12)),
            "until_hour": rng.choice((None, None, 9, 15, 30)),
        }
        for request_id in rng.sample(range(-20, 400), 150)
    ]


def _generate_worksheet_rows(rng: Random) -> list[dict]:
    return [
        {
            "tanggal": _random_or_default(
                rng,
                f"{_random_date(rng)}",
                (None, "", " 2023-10-12 ", "2023-13-01", "1/10/23"),
                0.25,
            ),
            "meter_id": rng.choice((*METERS, BUSY_METER, None, "unknown")),
            "device_type": rng.choice(TYPES),
            "kwh_lwbp": _random_or_default(
                rng,
                f" {rng.randrange(99)}.5",
                (None, " ", "0", "7", "1,5", "-2", "1e3", "NaN"),
                0.4,
            ),
            "jam_kosong": rng.choice((None, "0,1,2", "all day")),
            "catatan": rng.choice(
                (
                    None,
                    'says "ok", twice',
                    "two\nlines",
                    "old\r\nstyle",
                    "ends in \\",
                    "#note",
                )
            ),
        }
        for _ in range(120)
    ]


def _generate_raw_lines(rng: Random, readings: list[dict]) -> list[dict]:
    invalid_timestamps = (
        "",
        "time",
        "2023-10-30",
        "2023-02-30 01:00:00",
        "2023-10-30 24:00:00",
        "2023-10-30 01:00:00.1234567",
    )
    edge_case_numbers = (
        "NaN",
        "-Infinity",
        "0x1F",
        "1f",
        "1,5",
        "1 2",
        "--",
        "\t1",
        " +1.5E+2 ",
        "-0",
        "1e-3",
        "  ",
    )
    lines = [None, "", "   ", ",".join(schemas.READINGS.names), "," * 33, "�~" * 3000]
    for row in rng.sample(readings, 200):
        tz = rng.choice((JAKARTA, timezone.utc, timezone(-210 * MINUTE)))
        timestamp = (
            row["time"]
            .astimezone(tz)
            .isoformat(rng.choice("T "))
            .replace("+00:00", rng.choice(("", "Z")))
        )
        string_fields = [
            (row[name] or "").replace(",", " ") for name in schemas.READINGS.names[1:5]
        ]
        numeric_fields = [
            _random_or_default(
                rng,
                "" if row[name] is None else str(row[name]),
                edge_case_numbers,
                0.02,
            )
            for name in schemas.MEASURES
        ]
        fields = [
            _random_or_default(rng, f" {timestamp}", invalid_timestamps),
            *string_fields,
            *numeric_fields,
        ]
        lines.append(",".join(fields[: _random_or_default(rng, 34, (9, 33))]))
    return [
        {"line_id": line_id, "file_name": f"export-{line_id % 7}", "raw_line": line}
        for line_id, line in enumerate(lines)
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, in no particular order."""
    rng = Random(seed)
    readings = [
        row
        for meter_id in METERS
        for row in _generate_readings(
            rng, meter_id, rng.choice((1, 200, 300)), (0, 5, 5, 10, 15)
        )
    ]
    readings += _generate_readings(rng, BUSY_METER, 500, (0, 0, 1, 1, 3))
    rng.shuffle(readings)
    on_time_rows = readings[150:]
    late_rows = readings[:200]
    delays = (0 * MINUTE, 75 * MINUTE, 2 * HOUR, 135 * MINUTE, 7 * HOUR, 4 * DAY)
    watermarks = {
        "meter_readings_wbp": _local(10, 30, 1),
        "meter_runtime_daily": _local(10, 30, 6),
        "retired job": _local(1, 1),
    }
    return {
        "meter_readings": on_time_rows,
        "late_readings": [
            {
                **row,
                "arrived_at": _random_or_default(
                    rng, row["time"] + rng.choice(delays), (None,)
                ),
            }
            for row in late_rows
        ],
        "reading_lines": _generate_raw_lines(rng, readings),
        "hourly_history": _generate_hourly_rows(rng),
        "daily_legacy": _generate_legacy_days(rng),
        "runtime_history": _generate_sessions(rng),
        "fill_requests": _generate_fill_requests(rng),
        "gap_worksheet": _generate_worksheet_rows(rng),
        "etl_state": [
            {"job_name": job, "last_processed_until": time, "updated_at": time}
            for job, time in watermarks.items()
        ],
    }


def write_tables(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write every table as Parquet and return the directory path. Tables not in ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
