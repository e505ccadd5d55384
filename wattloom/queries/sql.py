"""SQL fragments shared by the DuckDB reference queries.

The reference queries implement each rule as directly as possible, with range joins and whole-meter windows, and
support only the default settings. They share no logic with the Spark code, so they validate it independently.
"""

from __future__ import annotations

from collections.abc import Iterable

JAKARTA = "'Asia/Jakarta'"

IS_MEASURED = "sample_count > 0 AND impep_delta IS NOT NULL AND NOT counter_reset"


def format_each(template: str, names: Iterable[object]) -> str:
    """Substitute each name for ``{0}`` in the template and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def to_local_time(time: str, zone: str = JAKARTA) -> str:
    """Build SQL that converts a timestamp to local wall-clock time."""
    return f"timezone({zone}, {time})"


def date_of(time: str) -> str:
    """Build SQL for the local date of a timestamp."""
    return f"CAST({to_local_time(time)} AS DATE)"


def hour_of(time: str) -> str:
    """Build SQL for the local hour of a timestamp."""
    return f"CAST(hour({to_local_time(time)}) AS INTEGER)"


def start_of(unit: str, time: str, zone: str = JAKARTA) -> str:
    """Build SQL that truncates a timestamp to the start of its local day or month."""
    return f"timezone({zone}, CAST(date_trunc('{unit}', {to_local_time(time, zone)}) AS TIMESTAMP))"


def at_hour(day: str, hour: str | int) -> str:
    """Build SQL for the start timestamp of a local hour on the given date."""
    return f"timezone({JAKARTA}, CAST({day} AS TIMESTAMP) + to_hours({hour}))"


def floor_minutes(minutes: int, time: str) -> str:
    """Build SQL that floors a timestamp to a multiple of ``minutes``."""
    return f"({time} - to_microseconds(epoch_us({time}) % {minutes * 60_000_000}))"


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the number of seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def band(time: str) -> str:
    """Build SQL for the tariff band of a timestamp."""
    return f"CASE WHEN {hour_of(time)} BETWEEN 18 AND 21 THEN 'WBP' ELSE 'LWBP' END"


def counter_delta(counter: str, start_alias: str = "o", end_alias: str = "c") -> str:
    """Build SQL for a counter's energy delta between two rows, or 0 if the counter decreased."""
    scale = " * 0.1" if counter in ("impep", "expep") else ""
    start = f"{start_alias}.{counter}"
    end = f"{end_alias}.{counter}"
    return f"(CASE WHEN {end} < {start} THEN 0 ELSE ({end} - {start}){scale} END)"


def snapshots(readings: str, boundaries: str, tolerance: int = 5) -> str:
    """Build SQL that selects the snapshot reading for each ``meter_id`` and ``boundary`` in ``boundaries``."""
    sort_columns = ("r.time", "impep", "expep", "q1eq", "q2eq", "q3eq", "q4eq")
    return f"""(
        SELECT * FROM (
            SELECT b.boundary, r.*,
                count(*) OVER (PARTITION BY b.meter_id, b.boundary) AS candidate_count,
                bool_or(r.time <= b.boundary) OVER (PARTITION BY b.meter_id, b.boundary) AS has_earlier,
                row_number() OVER (
                    PARTITION BY b.meter_id, b.boundary ORDER BY {format_each("{0} NULLS FIRST", sort_columns)}) AS nth,
                count_if(r.time <= b.boundary) OVER (PARTITION BY b.meter_id, b.boundary) AS earlier
            FROM (SELECT DISTINCT meter_id, boundary FROM {boundaries}) b
            JOIN {readings} r ON r.meter_id = b.meter_id
                AND r.time BETWEEN b.boundary - INTERVAL {tolerance} MINUTE AND b.boundary + INTERVAL {tolerance} MINUTE
        ) WHERE nth = CASE WHEN has_earlier THEN earlier ELSE 1 END)"""


def hour_energy(
    readings: str, hour_start: str = floor_minutes(60, "time"), tolerance: int = 5
) -> str:
    """Build SQL for the sample count, peak power, counter deltas and reset flag of each meter-hour with readings."""
    counters = ("impep", "expep", "q1eq", "q2eq", "q3eq", "q4eq")
    boundaries = "(SELECT meter_id, unnest([bucket_start, bucket_start + INTERVAL 1 HOUR]) AS boundary FROM active)"
    return f"""(
        WITH active AS (
            SELECT {hour_start} AS bucket_start, meter_id, CAST(count(*) AS INTEGER) AS sample_count, max(pt) AS pt_max
            FROM {readings} GROUP BY ALL),
        snapshot AS {snapshots(readings, boundaries, tolerance)}
        SELECT h.*, {", ".join(f"{counter_delta(counter)} AS {counter}_delta" for counter in counters)},
            coalesce(c.impep < o.impep OR c.expep < o.expep, false) AS counter_reset
        FROM active h
        LEFT JOIN snapshot o ON o.meter_id = h.meter_id AND o.boundary = h.bucket_start
        LEFT JOIN snapshot c ON c.meter_id = h.meter_id AND c.boundary = h.bucket_start + INTERVAL 1 HOUR)"""


ALL_READINGS = "(SELECT * FROM meter_readings UNION ALL SELECT * EXCLUDE (arrived_at) FROM late_readings)"


def cutoff(readings: str = "meter_readings") -> str:
    """Build SQL for the cutoff timestamp, 15 minutes before the latest reading."""
    return f"(SELECT max(time) - INTERVAL 15 MINUTE FROM {readings})"


def watermark(job_name: str) -> str:
    """Build SQL for a job's stored watermark, falling back to the earliest reading time."""
    stored_watermark = f"(SELECT max(last_processed_until) FROM etl_state WHERE job_name = '{job_name}')"
    return f"coalesce({stored_watermark}, (SELECT min(time) FROM meter_readings))"
