"""Crash-safe partition overwrites for plain Parquet tables.

Spark overwrites a partition by deleting the old directory and then renaming the new one. A crash between the two loses
the rows, and some, such as estimates, cannot be recomputed. Any write that replaces existing data therefore runs as a
three-step swap:

1. Stage: write the new partitions in full to a unique directory under ``_swaps``, which is hidden from other readers.
2. Commit: write a small plan file next to the staged data. This is the commit point.
3. Apply: load the staged partitions into the table and delete the staging directory. Small partitions are copied in a
   single job. Each large one is truncated and marked ``_moving``, then its staged files are renamed into place so
   that its rows are written only once.

While a plan file exists, reads use the staged data for its partitions, and the next write first retries step 3. The
table itself remains standard partitioned Parquet. Directories left under ``_swaps`` by a crashed run are never cleaned
up here; they can be deleted manually if they contain no ``plan.json``.

Step 1 can be slow. If another job writes to the same partitions in the meantime, step 3 would overwrite its changes,
so the write is aborted instead. This is a best-effort conflict check, not a lock: writes during step 3 go undetected.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from wattloom.session import run_concurrently
from wattloom.sources import folders

log = logging.getLogger(__name__)

# Partition column values, outermost first. A shorter tuple is a prefix that matches every partition under it.
Partition = tuple[str, ...]

_PLAN = "plan.json"

# Marker file in a staged partition: the old rows are deleted, and some new files may already be in the table.
_MOVING = "_moving"

# At or above this size, copying a partition costs more than running a separate job to truncate it.
MIN_MOVED_BYTES = 2**19


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted due to a conflicting write by another job. The aborted write changes nothing."""


class _PendingSwap(NamedTuple):
    """A committed but unfinished write, with the partitions that are still ``staged`` and those to truncate."""

    folder: str
    schema: StructType
    staged: set[Partition]
    emptied: set[Partition]

    @property
    def rows(self) -> str:
        return f"{self.folder}/rows"


def _prefixes(partitions: Iterable[Partition]) -> set[Partition]:
    return {
        partition[:length]
        for partition in partitions
        for length in range(1, len(partition) + 1)
    }


class PartitionedTable:
    """The current state of the table at ``path``, partitioned by ``levels``. Create a new instance for each use.

    Partition values must not require path escaping. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str, *levels: str) -> None:
        self.spark = spark
        self.path = path
        self.levels = levels
        self._swap = self._unfinished_swap()

    def values(self, *prefix: str) -> list[str]:
        """Return the partition values one level below ``prefix``, without listing data files."""
        existing = self._values_in(self.path, prefix)
        if self._swap is None:
            return existing
        retained = {
            value
            for value in existing
            if not self._swap.emptied & _prefixes([(*prefix, value)])
        }
        return sorted(
            retained
            | {
                staged[len(prefix)]
                for staged in self._swap.staged
                if staged[: len(prefix)] == prefix
            }
        )

    def holds(self, partition: Partition) -> bool:
        """Return whether a directory exists for the partition, in the table or in staging."""
        is_staged = self._swap is not None and partition in self._swap.staged
        return is_staged or folders.exists(self.spark, self.folder(partition))

    def names_in(self, partition: Partition) -> list[str]:
        """List the data files or subdirectories in a partition directory, ignoring staged data."""
        return [
            name
            for name in folders.names_in(self.spark, self.folder(partition))
            if name[0] not in "_."
        ]

    def folder(self, partition: Partition, root: str | None = None) -> str:
        """Return the directory path of a partition."""
        return "/".join(
            [
                root or self.path,
                *(f"{level}={value}" for level, value in zip(self.levels, partition)),
            ]
        )

    def read(self, schema: StructType, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given existing partitions, without the partition columns. No other directories are listed."""
        paths = [path for partition in partitions for path in self._sources(partition)]
        return folders.read_folders(
            self.spark, schema, paths, recursiveFileLookup="true"
        )

    def overwrite(
        self,
        df: DataFrame,
        existing_partitions: Collection[Partition] = (),
        *,
        clear: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, which may itself be derived from those partitions.

        ``existing_partitions`` lists the stored partitions affected. With ``clear``, any that receive no rows are
        truncated. If none are listed, no data can be lost and ``df`` is written without staging. Otherwise this raises
        :class:`ConcurrentWriteError` if another job modifies any of the partitions while ``df`` is being computed.
        """
        self.finish_swap()
        if not existing_partitions:
            folders.overwrite_partitions(df, self.path, *self.levels)
            return
        staging_dir = f"{self.path}/_swaps/{uuid.uuid4().hex}"
        file_system, staging_path = folders.resolve(self.spark, staging_dir)
        affected = set(existing_partitions)
        initial_contents = self._contents(affected)
        try:
            df.write.partitionBy(*self.levels).parquet(f"{staging_dir}/rows")
            staged = self._partitions_in(f"{staging_dir}/rows")
            added = {
                partition
                for partition in staged
                if affected.isdisjoint(_prefixes([partition]))
            }
            if (
                self._unfinished_swap()
                or self._contents(affected | added) != initial_contents
            ):
                raise ConcurrentWriteError(
                    f"another job has written to {self.path} meanwhile; run this one again"
                )
        except Exception:
            file_system.delete(staging_path, True)
            raise
        to_truncate = affected - _prefixes(staged) if clear else set()
        swap = _PendingSwap(
            staging_dir, df.drop(*self.levels).schema, staged, to_truncate
        )
        self._commit(swap)

        # New partitions replace nothing, so move them into place instead of copying.
        new_partitions = {
            partition for partition in staged if not self.holds(partition)
        }
        for partition in new_partitions:
            folders.move(
                self.spark, self.folder(partition, swap.rows), self.folder(partition)
            )
        self._apply(swap._replace(staged=staged - new_partitions))
        file_system.delete(staging_path, True)

    def finish_swap(self) -> bool:
        """Complete an earlier run's interrupted write and return whether one existed. Only the writer may call this."""
        if self._swap is None:
            return False
        log.warning(
            "finishing an interrupted write of %d partitions to %s",
            len(self._swap.staged),
            self.path,
        )
        self._apply(self._swap)
        self._swap = None
        return True

    def _contents(self, partitions: Iterable[Partition]) -> set[tuple[Partition, str]]:
        """List partition contents to detect conflicts. Spark never reuses file names, so any write changes them."""
        return {
            (partition, name)
            for partition in partitions
            for name in self.names_in(partition)
        }

    def _commit(self, swap: _PendingSwap) -> None:
        plan = {"schema": swap.schema.jsonValue(), "emptied": sorted(swap.emptied)}
        folders.write_file(
            self.spark, f"{swap.folder}/draft", json.dumps(plan).encode()
        )
        folders.move(self.spark, f"{swap.folder}/draft", f"{swap.folder}/{_PLAN}")

    def _apply(self, swap: _PendingSwap) -> None:
        """Apply a committed swap. Safe to retry: each staged file is either untouched or already in place."""
        to_move = set(filter(partial(self._is_moved, swap), swap.staged))
        if to_copy := swap.staged - to_move:
            schema = StructType(
                [
                    *swap.schema,
                    *(StructField(level, StringType()) for level in self.levels),
                ]
            )
            paths = [self.folder(partition, swap.rows) for partition in to_copy]
            staged_df = folders.read_folders(
                self.spark, schema, paths, basePath=swap.rows
            )
            folders.overwrite_partitions(staged_df, self.path, *self.levels)
        run_concurrently(
            self.spark,
            [partial(self._move_in, swap, partition) for partition in to_move],
        )
        run_concurrently(
            self.spark, [partial(self._empty, partition) for partition in swap.emptied]
        )
        # Remove the plan atomically before deleting any staged file, so that it never refers to incomplete data.
        folders.move(self.spark, f"{swap.folder}/{_PLAN}", f"{swap.folder}/finished")

    def _is_moving(self, swap: _PendingSwap, partition: Partition) -> bool:
        return folders.exists(
            self.spark, f"{self.folder(partition, swap.rows)}/{_MOVING}"
        )

    def _is_moved(self, swap: _PendingSwap, partition: Partition) -> bool:
        size = folders.folder_size(self.spark, self.folder(partition, swap.rows))
        return size >= MIN_MOVED_BYTES or self._is_moving(swap, partition)

    def _move_in(self, swap: _PendingSwap, partition: Partition) -> None:
        staged_dir = self.folder(partition, swap.rows)
        if not self._is_moving(swap, partition):
            self._empty(partition)
            folders.write_file(self.spark, f"{staged_dir}/{_MOVING}")
        for name in folders.names_in(self.spark, staged_dir):
            if name[0] not in "_.":
                folders.move(
                    self.spark,
                    f"{staged_dir}/{name}",
                    f"{self.folder(partition)}/{name}",
                )

    def _empty(self, partition: Partition) -> None:
        """Truncate a partition. The empty write is itself partitioned, or Spark would leave an empty data file."""
        writer = (
            self.spark.range(0).withColumn("none", col("id")).write.partitionBy("none")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.folder(partition)
        )

    def _unfinished_swap(self) -> _PendingSwap | None:
        for name in folders.names_in(self.spark, f"{self.path}/_swaps"):
            folder = f"{self.path}/_swaps/{name}"
            if plan_json := folders.read_file(self.spark, f"{folder}/{_PLAN}"):
                plan = json.loads(plan_json)
                staged = self._partitions_in(f"{folder}/rows")
                return _PendingSwap(
                    folder,
                    StructType.fromJson(plan["schema"]),
                    staged,
                    set(map(tuple, plan["emptied"])),
                )
        return None

    def _sources(self, partition: Partition) -> list[str]:
        """Return the directories that currently contain a partition's rows, accounting for any pending swap."""
        if self._swap is None:
            return [self.folder(partition)]
        if len(partition) < len(self.levels):
            return [
                path
                for value in self.values(*partition)
                for path in self._sources((*partition, value))
            ]
        if partition in self._swap.staged:
            target_dirs = [self.folder(partition)] * self._is_moving(
                self._swap, partition
            )
            return [self.folder(partition, self._swap.rows), *target_dirs]
        return (
            []
            if self._swap.emptied & _prefixes([partition])
            else [self.folder(partition)]
        )

    def _values_in(self, root: str, prefix: Partition) -> list[str]:
        return folders.list_partition_values(
            self.spark, self.folder(prefix, root), self.levels[len(prefix)]
        )

    def _partitions_in(self, root: str) -> set[Partition]:
        partitions: set[Partition] = {()}
        for _ in self.levels:
            partitions = {
                (*prefix, value)
                for prefix in partitions
                for value in self._values_in(root, prefix)
            }
        return partitions
