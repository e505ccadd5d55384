"""Column groups and explicit schemas for every table. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of tariff_band: evening peak and off-peak (all remaining hours).
PEAK = "WBP"
OFF_PEAK = "LWBP"

# Values of device_type: a production machine, and a utility such as a pump or lighting.
MACHINE = "energy"
UTILITY = "utils"
DEVICE_TYPES = (MACHINE, UTILITY)

# Three-phase meter measurements. Gauges are instantaneous; counters increase monotonically until reset.
PHASE_VOLTAGES = ("ua", "ub", "uc")
VOLTAGES = ("uab", "ubc", "uca", *PHASE_VOLTAGES)
CURRENTS = ("ia", "ib", "ic")
ACTIVE_POWERS = ("pt", "pa", "pb", "pc")
REACTIVE_POWERS = ("qt", "qa", "qb", "qc")
POWER_FACTORS = ("pft", "pfa", "pfb", "pfc")
GAUGES = (
    *VOLTAGES,
    *CURRENTS,
    *ACTIVE_POWERS,
    *REACTIVE_POWERS,
    *POWER_FACTORS,
    "frequency",
)
ACTIVE_COUNTERS = ("impep", "expep")
REACTIVE_COUNTERS = ("q1eq", "q2eq", "q3eq", "q4eq")
COUNTERS = (*ACTIVE_COUNTERS, *REACTIVE_COUNTERS)
MEASURES = (*GAUGES, "active_power_demand", *COUNTERS)

# Columns of the aggregate tables.
BUCKET_KEY = ("bucket_start", "meter_id")
MAX_COLUMNS = ("pt_max", "active_power_demand_max")
BAND_ENERGIES = tuple(
    f"{counter}_{band}_kwh"
    for counter in ACTIVE_COUNTERS
    for band in ("wbp", "lwbp", "total")
)
ENERGY_TOTALS = (
    *BAND_ENERGIES,
    *(f"{counter}_total" for counter in REACTIVE_COUNTERS),
    "kvarh_total",
)


def avg_column_names(gauges: Iterable[str]) -> list[str]:
    """Return the ``_avg`` column name for each gauge."""
    return [f"{gauge}_avg" for gauge in gauges]


def _fields(data_type: type[DataType], *names: str) -> list[StructField]:
    return [StructField(name, data_type()) for name in names]


_KEY_FIELDS = _fields(TimestampType, "bucket_start") + _fields(StringType, "meter_id")
_ROLLUP_LEADING_FIELDS = (
    _KEY_FIELDS
    + _fields(StringType, "device_type")
    + _fields(IntegerType, "sample_count")
)
_PERIOD_MEASURE_FIELDS = _fields(
    DoubleType,
    *ENERGY_TOTALS,
    "pt_avg",
    *MAX_COLUMNS,
    "pft_avg",
    "pft_min",
    "frequency_avg",
)
_PERIOD_TRAILING_FIELDS = (
    _fields(IntegerType, "counter_reset_count")
    + _fields(TimestampType, "pt_max_at")
    + _fields(StringType, "pt_max_tariff_band")
)

READINGS = StructType(
    _fields(TimestampType, "time")
    + _fields(StringType, "session_id", "cycle_id", "meter_id", "device_type")
    + _fields(DoubleType, *MEASURES)
)
LATE_READINGS = StructType(READINGS.fields + _fields(TimestampType, "arrived_at"))
READING_LINES = StructType(
    _fields(LongType, "line_id") + _fields(StringType, "file_name", "raw_line")
)

BUCKETS = StructType(
    _ROLLUP_LEADING_FIELDS
    + _fields(StringType, "tariff_band")
    + _fields(
        DoubleType, *avg_column_names(VOLTAGES + CURRENTS + ACTIVE_POWERS), *MAX_COLUMNS
    )
    + _fields(
        DoubleType, *avg_column_names(REACTIVE_POWERS + POWER_FACTORS), "frequency_avg"
    )
    + _fields(DoubleType, *(f"{counter}_delta" for counter in COUNTERS))
    + _fields(BooleanType, "counter_reset")
)
DAYS = StructType(
    _ROLLUP_LEADING_FIELDS
    + _PERIOD_MEASURE_FIELDS
    + _fields(DoubleType, "uab_avg", "ia_avg", "ia_max")
    + _fields(IntegerType, "hours_complete")
    + _PERIOD_TRAILING_FIELDS
)
MONTHS = StructType(
    _ROLLUP_LEADING_FIELDS
    + _PERIOD_MEASURE_FIELDS
    + _fields(IntegerType, "days_complete")
    + _PERIOD_TRAILING_FIELDS
)
LEGACY_DAYS = StructType(
    _ROLLUP_LEADING_FIELDS
    + _fields(
        DoubleType, *BAND_ENERGIES, "pt_avg", *MAX_COLUMNS, "pft_avg", "frequency_avg"
    )
)
DAY_COUNTERS = StructType(
    _KEY_FIELDS
    + _fields(DoubleType, "impep_start", "impep_end", "expep_start", "expep_end")
)
SESSIONS = StructType(
    _KEY_FIELDS
    + _fields(StringType, "device_type")
    + _fields(IntegerType, "session_no")
    + _fields(TimestampType, "start_time", "stop_time")
    + _fields(DoubleType, "running_seconds")
    + _fields(BooleanType, "still_running")
    + _fields(IntegerType, "sample_count")
    + _fields(DoubleType, "pt_max")
)
JOB_STATE = StructType(
    _fields(StringType, "job_name")
    + _fields(TimestampType, "last_processed_until", "updated_at")
)

FILL_REQUESTS = StructType(
    _fields(LongType, "request_id")
    + _fields(StringType, "meter_id", "day_list")
    + _fields(DoubleType, "total_kwh")
    + _fields(DateType, "habit_day")
    + _fields(IntegerType, "from_hour", "until_hour")
)

# The worksheet's column headers are in Indonesian: date, meter, type, off-peak kWh, missing hours, notes.
WORKSHEET = StructType(
    _fields(
        StringType,
        "tanggal",
        "meter_id",
        "device_type",
        "kwh_lwbp",
        "jam_kosong",
        "catatan",
    )
)
