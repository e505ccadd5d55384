"""Tables that store many logger files per partition while allowing each file to be replaced individually.

With one partition per file, load cost would scale with the file count, due to small Parquet files, listings and renames.
Instead, the files of a load are hashed into *bundles* of bounded size. A bundle is a value of the table's last partition
column, ``export``, and each row identifies its source file in ``file_key``.

The ``_exports`` manifest records the partitions of each file, so a reload finds the old rows without listing the table.
The reload rewrites only those partitions, dropping the old rows.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wattloom.sources import folders
from wattloom.sources.partitions import Partition, PartitionedTable

FILE_KEY = "file_key"

# Approximate upper bound on the rows from other files that are rewritten when one file is reloaded.
LINES_PER_BUNDLE = 500_000

_BUNDLE_PREFIX = "bundle-"


def assign_bundle(files: DataFrame, line_count: int) -> Column:
    """Return a column that maps ``file_key`` to a bundle name. Reloading the same ``files`` reuses the names."""
    [digest] = (
        files.select(FILE_KEY)
        .distinct()
        .agg(F.hex(bit_xor(xxhash64(FILE_KEY))))
        .first()
    )
    bundle_index = pmod(
        xxhash64(FILE_KEY), max(1, math.ceil(line_count / LINES_PER_BUNDLE))
    )
    return concat(lit(f"{_BUNDLE_PREFIX}{digest}-"), bundle_index.cast("string"))


def recorded(table: PartitionedTable, file_partitions: DataFrame) -> DataFrame:
    """Return a superset of the partitions that have held rows from any version of the files in ``file_partitions``."""
    spark = table.spark
    path = f"{table.path}/_exports"
    schema = file_partitions.select(FILE_KEY, *table.levels).schema
    manifest = folders.read_folders(spark, schema, [path] * folders.exists(spark, path))
    if len(table.levels) == 1 and (
        unbundled := [
            name for name in table.values() if not name.startswith(_BUNDLE_PREFIX)
        ]
    ):
        manifest = manifest.union(
            spark.createDataFrame([(name, name) for name in unbundled], schema)
        )
    return _with_file_key(manifest).join(file_partitions, FILE_KEY, "left_semi")


def replace_files(
    table: PartitionedTable,
    rows: DataFrame,
    file_partitions: DataFrame,
    *sort_columns: str,
) -> None:
    """Replace all stored rows of the given files with ``rows``, which must have ``file_key`` and the partition columns.

    ``file_partitions`` lists each file with every partition it now has rows in, or with a null partition value if it has
    none. The manifest is written first, so a later reload can find every row. Data files are sorted by ``sort_columns``.
    """
    table.finish_swap()
    levels = table.levels
    declared_schema = folders.extend_schema(
        table.spark, table.path, rows.drop(*levels).schema
    )
    schema = StructType([*declared_schema, *file_partitions.select(*levels).schema])

    def find_existing_partitions(df: DataFrame) -> set[Partition]:
        candidates = (
            tuple(map(str, row))
            for row in df.select(*levels).dropna().distinct().collect()
        )
        return set(filter(table.holds, candidates))

    def read_partitions(partitions: Collection[Partition]) -> DataFrame:
        paths = list(map(table.folder, partitions))
        return _with_file_key(
            folders.read_folders(table.spark, schema, paths, basePath=table.path)
        )

    affected: set[Partition] = set()
    if table.values():
        affected = find_existing_partitions(file_partitions)
        if (
            prior_partitions := find_existing_partitions(
                recorded(table, file_partitions)
            )
            - affected
        ):
            affected |= find_existing_partitions(
                read_partitions(prior_partitions).join(
                    file_partitions, FILE_KEY, "left_semi"
                )
            )
    if affected:
        rows = rows.unionByName(
            read_partitions(affected).join(file_partitions, FILE_KEY, "left_anti"),
            allowMissingColumns=True,
        )
    file_partitions.select(FILE_KEY, *levels).dropna().write.mode("append").parquet(
        f"{table.path}/_exports"
    )
    table.overwrite(
        rows.hint("rebalance", *levels).sortWithinPartitions(*levels, *sort_columns),
        affected,
        clear=True,
    )


def _with_file_key(rows: DataFrame) -> DataFrame:
    """Fill a null ``file_key`` from ``export``, since legacy tables have one partition per file, named by its key."""
    return rows.withColumn(FILE_KEY, coalesce(FILE_KEY, "export"))
