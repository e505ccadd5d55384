"""Helpers for applying vectorised Arrow functions to Spark columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import DataType

from wattloom.session import expose_package_to_workers

# Maximum input bytes per function call, unless a single row is larger. Intermediate arrays take about 30 times more.
SLICE_BYTES = 1_250_000

# Size limit for a trained model, since the driver and every Python worker hold a full copy.
MAX_MODEL_BYTES = 256 * 2**20

# Spark's default of 64 MB is too large, because every task would buffer several times that amount.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20


def _split_batch(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > SLICE_BYTES:
        yield from _split_batch([column[:midpoint] for column in columns])
        yield from _split_batch([column[midpoint:] for column in columns])
    else:
        yield columns


def _release_arrow_memory() -> None:
    """Release unused Arrow memory. Executors keep idle Python workers alive, and each would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def configure_python_tasks(spark: SparkSession) -> None:
    """Make this package importable on Python workers, and lower the Arrow batch size unless it is already set."""
    expose_package_to_workers(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It must map Arrow arrays to one array of the same length."""
    configure_python_tasks(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(*batch_slice) for batch_slice in _split_batch(columns)]
        )
        _release_arrow_memory()
        return result

    return arrow_udf(apply_in_slices, return_type)


def summarise_batches(
    df: DataFrame, func: Callable[..., pa.StructArray], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch's columns and return its rows, such as partial counts for Spark to aggregate."""
    configure_python_tasks(df.sparkSession)

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch.columns):
                yield pa.RecordBatch.from_struct_array(func(*batch_slice))
            _release_arrow_memory()

    return df.mapInArrow(apply_in_slices, schema)


def fetch_model(
    model_df: DataFrame, row_bytes: Column, max_bytes: int, error_hint: str
) -> pa.Table:
    """Collect a stored model to the driver. Raise if it exceeds ``max_bytes``, since it cannot be truncated."""
    total_bytes = model_df.agg(F.sum(row_bytes)).first()[0] or 0
    if total_bytes > max_bytes:
        raise ValueError(
            f"the model takes {total_bytes} bytes, but only {max_bytes} may be broadcast; {error_hint}"
        )
    return model_df.toArrow()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names.

    The struct is evaluated once per row, however many downstream filters and projections use its fields.
    """
    fields = inline(array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``text``.

    ``select("row.*")`` restores the original row, regardless of any columns added in between.
    """
    return docs.select(F.struct("*").alias("row"), "text")
