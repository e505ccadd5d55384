"""Helpers for comparing Spark results with each other, DuckDB and brute-force references, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wattloom.sources.datasets import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
    return connection.sql(statement).to_arrow_table()


def _normalise_table(
    data: DataFrame | pa.Table,
) -> tuple[list[tuple[str, str]], list[tuple]]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    schema, columns = [], []
    for field, column in zip(table.schema, table.columns):
        is_timestamp = pa.types.is_timestamp(field.type)
        dtype = (
            ("instant" if field.type.tz else "wall time")
            if is_timestamp
            else str(field.type).removeprefix("large_")
        )
        schema.append((field.name, dtype))
        columns.append(
            (column.cast(pa.int64()) if is_timestamp else column).to_pylist()
        )

    sort_column_indices = sorted(
        range(len(schema)), key=lambda index: schema[index][1] == "double"
    )

    def sort_key(row: tuple) -> list[str]:
        values = (row[index] for index in sort_column_indices)
        return [
            f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
            for value in values
        ]

    return schema, sorted(zip(*columns), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> int:
    """Assert that column names, types and rows match within floating-point tolerance, and return the row count."""
    (actual_schema, actual_rows), (expected_schema, expected_rows) = _normalise_table(
        actual
    ), _normalise_table(expected)
    assert (
        actual_schema == expected_schema
    ), f"columns differ: {set(actual_schema) ^ set(expected_schema) or actual_schema}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for (name, _), a, b in zip(actual_schema, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert not mismatches, f"row {actual_row[:4]} differs: {mismatches}"
    return len(actual_rows)


def check_neighbour_recall(
    rows: list[dict], id_column: str, points: dict[str, np.ndarray], slack: float
) -> float:
    """Validate k-NN results; return the fraction within a relative ``slack`` of the exact distance at their rank."""
    matrix = np.array(list(points.values()))
    k = min(3, len(points) - 1)
    assert sorted((row[id_column], row["place"]) for row in rows) == [
        (point_id, rank + 1) for point_id in sorted(points) for rank in range(k)
    ]
    assert len({(row[id_column], row["neighbour_id"]) for row in rows}) == len(rows)
    exact_distances = {
        point_id: np.sort(np.linalg.norm(matrix - point, axis=1))[:4]
        for point_id, point in points.items()
    }
    for row in rows:
        assert row["neighbour_id"] != row[id_column]
        assert row["distance"] == pytest.approx(
            np.linalg.norm(points[row[id_column]] - points[row["neighbour_id"]])
        )
    return np.mean(
        [
            row["distance"]
            <= exact_distances[row[id_column]][row["place"]] * (1 + slack) + 1e-9
            for row in rows
        ]
        or [1]
    )
