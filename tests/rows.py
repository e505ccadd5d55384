"""Helpers for building small test DataFrames and collecting results. Time strings are Jakarta local time in 2026."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom import schemas

JAKARTA = ZoneInfo("Asia/Jakarta")


def at(text: str | datetime) -> datetime:
    """Parse ``HH:MM[:SS]`` (on 4 August) or ``MM-DD HH:MM[:SS]`` to a UTC datetime. Datetimes pass through."""
    if isinstance(text, datetime):
        return text
    local_time = f"2026-{text}" if " " in text else f"2026-08-04 {text}"
    return (
        datetime.fromisoformat(local_time)
        .replace(tzinfo=JAKARTA)
        .astimezone(timezone.utc)
    )


def reading(time: str | datetime, **values: object) -> dict:
    """Build a reading for meter ``m``; omitted measures are null."""
    return {"time": at(time), "meter_id": "m", "device_type": "energy", **values}


def hour(start: str | datetime, kwh: float | None, **values: object) -> dict:
    """Build a measured hourly row for meter ``m``."""
    band = "WBP" if 18 <= at(start).astimezone(JAKARTA).hour < 22 else "LWBP"
    defaults = {
        "meter_id": "m",
        "device_type": "energy",
        "sample_count": 10,
        "tariff_band": band,
        "counter_reset": False,
    }
    return {"bucket_start": at(start), "impep_delta": kwh, **defaults, **values}


def make_logger_line(**fields: str) -> str:
    """Build a CSV logger line for meter ``m`` at noon; omitted fields are empty."""
    record = {"time": "2026-08-04T05:00:00Z", "meter_id": "m", **fields}
    return ",".join(record.get(name, "") for name in schemas.READINGS.names)


def create_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from row dictionaries; missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from row dictionaries."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of readings."""
    return create_df(spark, schemas.READINGS, rows)


def hours(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of hourly or five-minute rows."""
    return create_df(spark, schemas.BUCKETS, rows)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, converting timezone-aware timestamps to UTC."""
    arrow_table = df.toArrow()
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type) and field.type.tz
            else field
        )
        for field in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(utc_fields)).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, nulls last, with floats rounded to nine decimals."""
    tuples = [
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in collect_records(df.select(*columns) if columns else df)
    ]
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])
