"""Size-balanced sharding using a fixed number of virtual slots.

Each document id hashes to a fixed slot. A small, versioned map assigns each slot to a shard. Rebalancing updates that
map, so only documents in the reassigned slots change shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from wattloom.sources import folders

SLOTS = 8192

# Cap the slot count because the slot map and per-slot totals are collected and broadcast.
MAX_SLOTS = 2**20


@dataclass(frozen=True)
class SlotMap:
    """One version of the assignment of virtual slots to ``shards`` shards."""

    version: int
    shards: int
    shard_of_slot: tuple[int, ...]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots whose shard assignment changed between ``previous`` and this version."""
        return np.flatnonzero(
            np.not_equal(self.shard_of_slot, previous.shard_of_slot)
        ).tolist()


class SlotMapStore:
    """Stores each slot map version as an immutable Parquet table under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def versions(self) -> list[int]:
        """Return the stored versions, oldest first."""
        if not folders.exists(self.spark, self.path):
            return []
        return sorted(
            row.version for row in self._table().select("version").distinct().collect()
        )

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version, defaulting to the latest. Return None if it does not exist."""
        versions = self.versions()
        version = max(versions, default=None) if version is None else version
        if version not in versions:
            return None
        row = self._table().where(col("version") == version).first()
        return SlotMap(version, row.shards, tuple(row.shard_of_slot))

    def next_version(self) -> int:
        """Return the next unused version number, skipping any taken by incomplete writes."""
        return (
            max(
                map(
                    int, folders.list_partition_values(self.spark, self.path, "version")
                ),
                default=0,
            )
            + 1
        )

    def save(self, slot_map: SlotMap) -> None:
        """Write a new version. Fails if the version already exists."""
        row = pa.table(
            {"shards": [slot_map.shards], "shard_of_slot": [slot_map.shard_of_slot]}
        )
        self.spark.createDataFrame(row).write.parquet(
            f"{self.path}/version={slot_map.version}"
        )

    def _table(self) -> DataFrame:
        return self.spark.read.schema(
            "shards long, shard_of_slot array<long>, version int"
        ).parquet(self.path)


def _document_size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _virtual_slot(slots: int) -> Column:
    doc_id = col("doc_id").cast("long")
    return pmod(
        when(doc_id.isNull(), xxhash64("text")).otherwise(xxhash64(doc_id)), slots
    ).cast("int")


def _compute_slot_stats(docs: DataFrame, slots: int) -> np.ndarray:
    """Return the total bytes and row count of each slot."""
    totals = np.zeros((2, slots), np.int64)
    for slot, *stats in (
        docs.groupBy(_virtual_slot(slots))
        .agg(F.sum(_document_size()), count("*"))
        .collect()
    ):
        totals[:, slot] = stats
    return totals


def balance_slots(
    slot_bytes: np.ndarray,
    shards: int,
    current: SlotMap | None = None,
    slack: float = 0.01,
) -> SlotMap:
    """Balance ``slot_bytes`` across shards. Return ``current`` itself if unchanged, otherwise its next version.

    Unassigned slots are greedily assigned to the least-loaded shard, largest first. Slots then move one at a time from
    the most-loaded shard to the least-loaded, until their loads differ by at most ``slack`` times the mean or no move
    would reduce the gap.
    """
    sizes = slot_bytes.tolist()
    assignments = list(current.shard_of_slot) if current else [shards] * len(sizes)
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    loads = np.zeros(shards, np.int64)

    def assign_slot(slot: int, shard: int) -> None:
        assignments[slot] = shard
        loads[shard] += sizes[slot]
        insort(shard_slots[shard], (sizes[slot], slot))

    for slot in sorted(
        range(len(sizes)), key=lambda slot: (assignments[slot] >= shards, -sizes[slot])
    ):
        fallback_shard = int(loads.argmin()) if sizes[slot] else slot % shards
        assign_slot(
            slot, assignments[slot] if assignments[slot] < shards else fallback_shard
        )

    while (gap := int(np.ptp(loads))) > slack * loads.mean():
        source = int(loads.argmax())
        target = int(loads.argmin())
        mid = bisect_left(shard_slots[source], (gap / 2, 0))
        size, slot = min(
            shard_slots[source][max(mid - 1, 0) : mid + 1],
            key=lambda entry: abs(gap - 2 * entry[0]),
        )
        if not 0 < size < gap:
            break
        shard_slots[source].remove((size, slot))
        loads[source] -= size
        assign_slot(slot, target)

    if current and (current.shards, current.shard_of_slot) == (
        shards,
        tuple(assignments),
    ):
        return current
    return SlotMap(current.version + 1 if current else 1, shards, tuple(assignments))


def _rebalance_with_row_counts(
    docs: DataFrame, store: SlotMapStore, shards: int, slots: int, slack: float
) -> tuple[SlotMap, np.ndarray]:
    current = store.load()
    slots = len(current.shard_of_slot) if current else slots
    if not 0 < shards <= slots <= MAX_SLOTS:
        raise ValueError(
            f"need 0 < shards <= slots <= {MAX_SLOTS}, not {shards} shards and {slots} slots"
        )
    slot_bytes, slot_rows = _compute_slot_stats(docs, slots)
    balanced = balance_slots(slot_bytes, shards, current, slack)
    if balanced is not current:
        balanced = replace(balanced, version=store.next_version())
        store.save(balanced)
    return balanced, slot_rows


def rebalance(
    docs: DataFrame,
    store: SlotMapStore,
    shards: int,
    slots: int = SLOTS,
    slack: float = 0.01,
) -> SlotMap:
    """Compute the bytes per slot and save a new slot map version if the latest one is unbalanced.

    ``slots`` applies only to the first version and should be 100 times the maximum expected shard count.
    """
    return _rebalance_with_row_counts(docs, store, shards, slots, slack)[0]


def shard_documents(
    docs: DataFrame,
    store: SlotMapStore,
    shards: int,
    slots: int = SLOTS,
    slack: float = 0.01,
) -> DataFrame:
    """Combine :func:`rebalance` and :func:`assign_shards`, computing slot statistics for both in one corpus scan."""
    return _apply_slot_map(
        docs, *_rebalance_with_row_counts(docs, store, shards, slots, slack)
    )


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``size``, ``virtual_slot``, ``shard`` and ``position`` columns.

    ``size`` is the UTF-8 byte length of the text plus one for a separator, so null or empty text has size 1.
    ``position`` is a contiguous, zero-based row index within the shard, ordered by slot, id and text hash. Tasks sort
    individual slots, never a whole shard. Rows with a null id are assigned a slot by text hash. Duplicate rows are
    preserved at adjacent positions. Documents are never split, so one that exceeds the target shard size causes skew.
    Empty input produces empty output.
    """
    return _apply_slot_map(
        docs, slot_map, _compute_slot_stats(docs, len(slot_map.shard_of_slot))[1]
    )


def _apply_slot_map(
    docs: DataFrame, slot_map: SlotMap, slot_rows: np.ndarray
) -> DataFrame:
    shard_of_slot = np.array(slot_map.shard_of_slot, np.int32)
    slots = len(shard_of_slot)
    slot_lookup = pd.DataFrame(
        {"virtual_slot": np.arange(slots, dtype=np.int32), "shard": shard_of_slot}
    )
    row_counts = pd.Series(slot_rows)
    slot_lookup["position"] = row_counts.groupby(shard_of_slot).cumsum() - row_counts
    slot_window = Window.partitionBy("virtual_slot").orderBy("doc_id", xxhash64("text"))
    return (
        docs.drop("shard", "position")
        .withColumns({"size": _document_size(), "virtual_slot": _virtual_slot(slots)})
        .join(
            broadcast(docs.sparkSession.createDataFrame(pa.table(slot_lookup))),
            "virtual_slot",
        )
        .withColumn("position", col("position") + row_number().over(slot_window) - 1)
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents to a new Parquet table partitioned by shard. Multiple tasks write each shard."""
    sharded_df = assign_shards(docs, slot_map).withColumn(
        "map_version", lit(slot_map.version)
    )
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
