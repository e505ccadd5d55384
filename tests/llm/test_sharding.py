"""Tests for slot maps, slot map versioning and shard assignment."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, repeat, xxhash64

from tests.llm.corpus import create_documents_df, collect_by_doc_id, table
from wattloom.llm import queries
from wattloom.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    balance_slots,
    rebalance,
    write_shards,
)


def shard_imbalance(sizes, slot_map):
    loads = np.bincount(slot_map.shard_of_slot, sizes, slot_map.shards)
    return np.ptp(loads) / loads.mean()


def assert_contiguous_positions(shards_and_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shards_and_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_assigns_and_rebalances_slots():
    initial_map = balance_slots(np.array([7, 5, 4, 3, 1, 0]), 2)
    assert initial_map == SlotMap(1, 2, (0, 1, 1, 0, 1, 1))
    assert balance_slots(np.array([7, 5, 4, 3, 1, 0]), 2, initial_map) is initial_map
    assert balance_slots(np.array([13, 5, 4, 3, 1, 0]), 2, initial_map) == SlotMap(
        2, 2, (0, 1, 1, 1, 1, 1)
    )


def test_resharding_keeps_data_movement_near_minimum():
    sizes = np.random.default_rng(1).lognormal(10, 1, 4096).astype(np.int64)
    initial_map = balance_slots(sizes, 16)
    scaled_up_map = balance_slots(sizes, 17, initial_map)
    scaled_down_map = balance_slots(sizes, 15, initial_map)
    assert (
        max(
            shard_imbalance(sizes, slot_map)
            for slot_map in (initial_map, scaled_up_map, scaled_down_map)
        )
        <= 0.01
    )
    assert sizes[scaled_up_map.moved_since(initial_map)].sum() < 1.5 * sizes.sum() / 17
    assert {
        initial_map.shard_of_slot[slot]
        for slot in scaled_down_map.moved_since(initial_map)
    } == {15}


def test_store_retains_all_versions_and_only_moved_slots_change_shard(spark, tmp_path):
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), repeat(lit("é"), col("id") % 97).alias("text")
    )
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    initial_map = rebalance(docs, store, 4, slots=512)
    assert rebalance(docs, store, 4) == initial_map
    updated_map = rebalance(docs, store, 5)
    assert store.versions() == [1, 2] and (
        store.load(1),
        store.load(),
        store.load(3),
    ) == (initial_map, updated_map, None)
    with pytest.raises(AnalysisException):
        store.save(updated_map)

    write_shards(docs, updated_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    before, after = (
        collect_by_doc_id(df, "virtual_slot", "shard")
        for df in (assign_shards(docs, initial_map), written_df)
    )
    assert {old[0] for old, new in zip(before, after) if old != new} == set(
        updated_map.moved_since(initial_map)
    )
    assert collect_by_doc_id(written_df, "text") == collect_by_doc_id(docs, "text")
    assert_contiguous_positions(collect_by_doc_id(written_df, "shard", "position"))


def test_store_skips_partially_written_version(spark, tmp_path):
    (tmp_path / "version=1" / "_temporary").mkdir(parents=True)
    store = SlotMapStore(spark, str(tmp_path))
    assert store.load() is None
    assert rebalance(
        create_documents_df(spark, ["a"]), store, 2, slots=4
    ).version == 2 and store.versions() == [2]


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(
    spark, tmp_path
):
    rows = [
        (None, None, "a"),
        (1, "", "b"),
        (2, "é", "c"),
        (2, "é", "c"),
        (3, "x" * 10**6, None),
    ]
    docs = table(spark, "doc_id long, text string, shard string", rows).withColumn(
        "position", lit("mine")
    )
    assigned_df = assign_shards(
        docs, rebalance(docs, SlotMapStore(spark, str(tmp_path)), 2)
    )
    actual = collect_by_doc_id(assigned_df, "size", "shard", "position")
    assert [(size, shard) for size, shard, _ in actual] == [
        (1, 1),
        (1, 1),
        (3, 1),
        (3, 1),
        (10**6 + 1, 0),
    ]
    assert_contiguous_positions(row[1:] for row in actual)


def test_assigns_slots_round_robin_for_empty_table(spark, tmp_path):
    docs = create_documents_df(spark, [])
    slot_map = rebalance(docs, SlotMapStore(spark, str(tmp_path)), 2, slots=4)
    assert (
        slot_map.shard_of_slot == (0, 1, 0, 1)
        and assign_shards(docs, slot_map).count() == 0
    )


def test_query_matches_reference_greedy_assignment(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir).withColumn(
        "hashed", xxhash64("doc_id")
    )
    slots = defaultdict(dict)
    for doc_id, text, id_hash in collect_by_doc_id(docs, "doc_id", "text", "hashed"):
        slots[id_hash % 8192][doc_id] = len(text.encode()) + 1
    shards = [{} for _ in range(16)]
    for slot in sorted(slots, key=lambda slot: (-sum(slots[slot].values()), slot)):
        min(shards, key=lambda slot_sizes: sum(slot_sizes.values()))[slot] = sum(
            slots[slot].values()
        )
    expected = [
        (doc_id, shard, position)
        for shard, slot_sizes in enumerate(shards)
        for position, doc_id in enumerate(
            doc_id for slot in sorted(slot_sizes) for doc_id in slots[slot]
        )
    ]
    assert collect_by_doc_id(
        queries.balanced_shards(spark, sample_dir), "doc_id", "shard", "slot"
    ) == sorted(expected)


def test_query_produces_16_balanced_shards(spark, sample_dir):
    texts = [
        text.encode()
        for text in collect_by_doc_id(queries.read_table(spark, sample_dir), "text")
    ]
    actual = collect_by_doc_id(
        queries.balanced_shards(spark, sample_dir),
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    assert [row[:2] for row in actual] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert_contiguous_positions(row[2:] for row in actual)
    loads = np.bincount([row[2] for row in actual], [row[0] for row in actual])
    assert len(loads) == 16 and np.ptp(loads) < 0.01 * loads.mean()
