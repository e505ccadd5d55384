"""Helpers for Parquet directories and small sidecar files on any file system that Spark supports."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Sequence
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, md5
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

_SUMMARY_FILE = "_common_metadata"

# Parquet footer metadata key from which Spark reads its JSON schema.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a directory or file exists."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def file_size(spark: SparkSession, file: str) -> int:
    """Return the size of a file in bytes."""
    file_system, path = resolve(spark, file)
    return file_system.getFileStatus(path).getLen()


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = resolve(spark, folder)
    return file_system.getContentSummary(path).getLength()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate the paths in the JVM, so a long listing takes one Py4J call instead of several per entry.
    children = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(children).mkString("\0")
    )
    return sorted(child.rpartition("/")[2] for child in listing.split("\0") if child)


def move(spark: SparkSession, location: str, target: str) -> None:
    """Move a directory or file within the same file system."""
    (file_system, source_path), (_, target_path) = resolve(spark, location), resolve(
        spark, target
    )
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {location} to {target}")


def write_file(spark: SparkSession, file: str, content: bytes = b"") -> None:
    """Write a small file."""
    file_system, path = resolve(spark, file)
    with closing(file_system.create(path)) as output:
        output.write(content)


def read_file(spark: SparkSession, file: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, path = resolve(spark, file)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as source:
        return bytes(source.readAllBytes())


def write_declared_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Write a table's schema to the Parquet summary file, which Spark prefers over data file footers.

    This keeps the table readable when it is empty, and exposes all columns even if older files lack some.
    """
    summary = io.BytesIO()
    pq.write_metadata(
        to_arrow_schema(schema).with_metadata({_SPARK_SCHEMA_KEY: schema.json()}),
        summary,
    )
    write_file(spark, f"{folder}/{_SUMMARY_FILE}", summary.getvalue())


def read_declared_schema(spark: SparkSession, folder: str) -> StructType | None:
    """Return the schema saved by :func:`write_declared_schema`, or None if it is missing or partially written."""
    try:
        return from_arrow_schema(
            pq.read_schema(
                io.BytesIO(read_file(spark, f"{folder}/{_SUMMARY_FILE}") or b"")
            )
        )
    except pa.ArrowInvalid:
        return None


def extend_schema(spark: SparkSession, folder: str, schema: StructType) -> StructType:
    """Add any new columns in ``schema`` to a table's declared schema and return the merged schema."""
    declared_schema = read_declared_schema(spark, folder) or StructType()
    if new_columns := [
        column for column in schema if column.name not in declared_schema.names
    ]:
        declared_schema = StructType([*declared_schema, *new_columns])
        write_declared_schema(spark, folder, declared_schema)
    return declared_schema


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values from a table's ``column=value`` directories, without listing data files.

    Raises ``ValueError`` if a directory uses another partition column, since its rows would be silently skipped.
    """
    names = [
        name
        for name in names_in(spark, folder)
        if "=" in name and not name.startswith(".")
    ]
    if unexpected_names := [
        name for name in names if not name.startswith(f"{column}=")
    ]:
        raise ValueError(
            f"{folder} should be partitioned by {column}, but holds {unexpected_names[0]}"
        )
    return [name.removeprefix(f"{column}=") for name in names]


def read_folders(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*paths)


def read_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    column: str,
    wanted: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Read the partitions whose value matches the ``wanted`` predicate (default: all). A missing table reads as empty."""
    values = filter(wanted, list_partition_values(spark, folder, column))
    return read_folders(
        spark, schema, [f"{folder}/{column}={value}" for value in values]
    )


def safe_partition_column(text: Column) -> Column:
    """Hash a string column into a fixed-length partition value that is never inferred as numeric."""
    return concat(lit("md5-"), md5(text))


def safe_partition_value(text: str) -> str:
    """Return the value that :func:`safe_partition_column` produces for a single string."""
    return f"md5-{hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()}"


def overwrite_partitions(rows: DataFrame, folder: str, *columns: str) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite.

    Spark swaps them in after the whole write succeeds, so ``rows`` may be derived from the partitions being replaced,
    and a task retried after executor loss still finds the old files. A crash during the swap can lose a partition, so
    use a :mod:`wattloom.sources.partitions` table for data that cannot be recomputed.
    """
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*columns).parquet(folder)
