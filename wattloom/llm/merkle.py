"""A Merkle tree manifest that commits to a dataset with one root hash and provides an inclusion proof for each row.

The leaves of a group, such as a language, form a tree whose root is the group's *subroot*. The subroots form a
top-level tree, which gives the manifest's *root*. Every tree is stored as aligned, fixed-height *blocks* in the layout
of :mod:`wattloom.llm.veb`. The roots of one *tier* of blocks are the leaves of the next, until one block remains.

A block is the unit of work, so a skewed group is spread across all tasks. Proofs are built top-down: each block
receives the proof of its own root and prepends the sibling hashes it holds. Only blocks are shuffled, never per-leaf
proofs. The text is read once and never shuffled.

The manifest directory contains the Parquet tables ``leaves``, ``subroots``, ``groups/tier=N``, ``top/tier=N`` and
``head``. ``head`` is written last, so its presence marks the manifest as complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattloom.llm.columns import make_arrow_udf, configure_python_tasks
from wattloom.llm.veb import DIGEST_BYTES, TreeLayout
from wattloom.operators.joins import prefilter, salted_lookup
from wattloom.session import discard, stage

# Blocks of 4,096 leaves take 150 KB, and three tiers of them hold 68 billion rows.
BLOCK = TreeLayout(fanout=8, height=4)

# Block size is capped because a task holds a block's leaves and their proofs in memory.
MAX_BLOCK_LEAVES = 2**16

EMPTY_ROOT = sha256().hexdigest()

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_BLOCK_SCHEMA = "tree string, block long, tier_leaves long, root string, nodes binary"
_BLOCK_KEY = ["tree", "block"]


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of ``fields``, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null.

    The encoding is unambiguous: null differs from the empty string, and field boundaries are preserved.
    """
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.left, node, step.right), 256)
    )


def _with_positions(nodes: DataFrame, sort_cols: Sequence[str], path: str) -> DataFrame:
    """Write ``nodes`` with their ``position`` within their ``tree`` and the tree's leaf count, ``tier_leaves``.

    Rows are range-partitioned by sort order and numbered per partition. Both steps are materialised before use, so a
    retried task sees the same ranges. A hash of each row's staged location spreads duplicates across partitions.
    """
    unsorted = stage(nodes)
    salted = unsorted.withColumn(
        "place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    partitioned = stage(
        salted.repartitionByRange("tree", *sort_cols, "place").withColumn(
            "part", spark_partition_id()
        )
    )
    tree_window = Window.partitionBy("tree")
    count = col("count")
    stats = partitioned.groupBy("tree", "part").count()
    stats = stats.select(
        "tree",
        "part",
        (F.sum(count).over(tree_window.orderBy("part")) - count).alias("earlier"),
        F.sum(count).over(tree_window).alias("tier_leaves"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("tree", "part").orderBy(*sort_cols, "place")
    )
    indexed = partitioned.join(stats, ["tree", "part"]).withColumn(
        "position", col("earlier") + row_number - 1
    )
    indexed = indexed.select(*nodes.columns, "position", "tier_leaves")
    indexed.write.parquet(path)
    discard(unsorted)
    discard(partitioned)
    return nodes.sparkSession.read.schema(indexed.schema).parquet(path)


def _net_surplus(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("doc_id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def _build_blocks(
    layout: TreeLayout, tier_leaves: pa.Array, leaves: pa.Array
) -> pa.Array:
    blocks = zip(tier_leaves.to_pylist(), leaves.to_pylist())
    return pa.array(
        [layout.fitted_to(count).build(digests) for count, digests in blocks],
        pa.binary(),
    )


def _read_siblings(
    layout: TreeLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            requested = batch["asked"][row].values
            count = batch["tier_leaves"][row].as_py()
            block_start = batch["block"][row].as_py() * layout.capacity
            local_positions = requested.field("position").to_numpy() - block_start
            steps = layout.fitted_to(count).siblings(
                batch["nodes"][row].as_py(), count - block_start, local_positions
            )
            parents = batch["above"].take(np.full(len(requested), row))
            yield pa.record_batch(
                {"asked": requested, "above": parents, "steps": steps}
            )


@dataclass(frozen=True)
class _Forest:
    """Merkle trees stored under ``path`` as ``tiers`` of blocks."""

    spark: SparkSession
    path: str
    layout: TreeLayout
    tiers: int

    @classmethod
    def grow(cls, leaves: DataFrame, path: str, layout: TreeLayout) -> _Forest:
        """Build and write trees from ``leaves``, with columns ``tree``, ``position``, ``tier_leaves`` and ``leaf``."""
        spark = leaves.sparkSession
        build_udf = make_arrow_udf(spark, partial(_build_blocks, layout), "binary")
        ordered_digests = unhex(
            array_join(sort_array(collect_list(struct("position", "leaf"))).leaf, "")
        )
        root = lower(F.hex(substring("nodes", 1, DIGEST_BYTES)))
        forest = cls(spark, path, layout, 0)
        while not forest.tiers or not leaves.isEmpty():
            blocks = leaves.groupBy(
                "tree", forest._block_of("position").alias("block"), "tier_leaves"
            )
            blocks = blocks.agg(ordered_digests.alias("nodes")).withColumn(
                "nodes", build_udf("tier_leaves", "nodes")
            )
            blocks.withColumn("root", root).write.parquet(f"{path}/tier={forest.tiers}")
            forest = cls(spark, path, layout, forest.tiers + 1)
            leaves = forest._blocks(forest.tiers - 1).filter(
                col("tier_leaves") > layout.capacity
            )
            leaves = leaves.select(
                "tree",
                col("block").alias("position"),
                (forest._block_of("tier_leaves - 1") + 1).alias("tier_leaves"),
                col("root").alias("leaf"),
            )
        return forest

    def roots(self) -> DataFrame:
        """Return the ``root`` of each ``tree`` and the ``tier`` at which it fits in a single block."""
        is_top = col("tier_leaves") <= self.layout.capacity
        top_blocks = (
            self._blocks(tier).filter(is_top).withColumn("tier", lit(tier))
            for tier in range(self.tiers)
        )
        return reduce(DataFrame.union, top_blocks).select("tree", "tier", "root")

    def block_roots(self) -> DataFrame:
        """Return the ``root`` for each ``tree`` and ``block`` in the lowest tier."""
        return self._blocks(0).select(*_BLOCK_KEY, "root")

    def leaves_in(self, leaves: DataFrame, blocks: DataFrame) -> DataFrame:
        """Filter ``leaves`` to the given lowest-tier ``blocks``. With few blocks, other leaves are not shuffled."""
        filtered = prefilter(
            leaves.withColumn("block", self._block_of("position")),
            blocks,
            _BLOCK_KEY,
            blocks.count(),
        )
        return filtered.join(blocks, _BLOCK_KEY, "left_semi")

    def prove(
        self,
        asked: DataFrame,
        roots: DataFrame,
        node_keys: DataFrame | None = None,
        tier: int = 0,
    ) -> DataFrame:
        """Add ``subroot`` and ``proof`` to the nodes in ``asked``, keyed by ``tree`` and ``position`` within a tier.

        ``roots`` holds the ``subroot``, ``proof`` and ``tier`` of the root of each ``tree``. ``node_keys`` optionally
        supplies the same trees and positions as ``asked`` from a source that is cheaper to read.
        """
        block = self._block_of("position")
        parents = roots.filter(col("tier") == tier).select(
            "tree", lit(0).alias("position"), "subroot", "proof"
        )
        if tier + 1 < self.tiers:
            block_roots = (
                (node_keys or asked).select("tree", block.alias("position")).distinct()
            )
            parents = parents.unionByName(self.prove(block_roots, roots, tier=tier + 1))
        parents = parents.select(
            "tree",
            col("position").alias("block"),
            struct("subroot", "proof").alias("above"),
        )
        blocks = (
            asked.groupBy("tree", block.alias("block"))
            .agg(collect_list(struct(*asked.columns)).alias("asked"))
            .join(self._blocks(tier).drop("root"), _BLOCK_KEY)
            .join(parents, _BLOCK_KEY)
        )
        fields = StructType.fromDDL(
            f"above struct<subroot: string, proof: {_PROOF_SCHEMA}>, steps {_PROOF_SCHEMA}"
        )
        schema = StructType([*StructType().add("asked", asked.schema), *fields])
        configure_python_tasks(self.spark)
        proofs = blocks.mapInArrow(partial(_read_siblings, self.layout), schema)
        return proofs.select(
            "asked.*", "above.subroot", concat("steps", "above.proof").alias("proof")
        )

    def _block_of(self, position_expr: str) -> Column:
        return expr(f"({position_expr}) div {self.layout.capacity}")

    def _blocks(self, tier: int) -> DataFrame:
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(f"{self.path}/tier={tier}")


class Manifest:
    """A manifest written to ``path`` by :func:`write_manifest`. Its ``root`` is the hash to publish."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        head = spark.read.parquet(f"{path}/head").first()
        layout = TreeLayout(head.fanout, head.block_height)
        self.spark = spark
        self.path = path
        self.root = head.root
        self.fields = head.fields
        self._groups = _Forest(spark, f"{path}/groups", layout, head.group_tiers)
        self._top = _Forest(spark, f"{path}/top", layout, head.top_tiers)
        self._leaves = spark.read.parquet(f"{path}/leaves").drop("tier_leaves")
        self._subroots = spark.read.parquet(f"{path}/subroots")

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``group``. Compare these across dataset versions to find changed groups."""
        group = when(col("name") != "", substr("name", lit(2)))
        return self._subroots.select(group.alias("group"), col("leaf").alias("subroot"))

    def proofs(self, condition: Column | None = None) -> DataFrame:
        """Return inclusion proofs for all leaves, or for those matching ``condition``.

        The columns are ``doc_id``, ``leaf``, ``position``, ``subroot`` and ``proof``. A proof has one step per level
        from the leaf through its subroot to the root, with the ``left`` and ``right`` siblings as hex strings.
        Use :func:`compute_root_from_proof` to check it without the manifest.
        """
        return self._proved(
            self._leaves if condition is None else self._leaves.filter(condition)
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``leaf`` and the signed ``surplus`` count of each extra or missing row in ``docs``."""
        actual = docs.select(
            "doc_id", leaf_digest(*self.fields).alias("leaf"), lit(1).alias("surplus")
        )
        return _net_surplus(
            actual.union(self._leaves.select("doc_id", "leaf", lit(-1)))
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return the :meth:`differences` of this version from a ``previous`` one, using only the two manifests.

        Blocks with equal roots have equal leaves and are skipped. An update changes one block, and appending higher ids
        changes only the last blocks. Inserting or deleting a row shifts all later blocks in its group.
        """
        if self.fields != previous.fields:
            raise ValueError(
                f"a manifest of {self.fields} cannot be compared with one of {previous.fields}"
            )
        new = self._groups.block_roots()
        old = previous._groups.block_roots()
        roots = new.withColumn("sign", lit(1)).union(old.withColumn("sign", lit(-1)))
        changed_blocks = stage(
            roots.groupBy(*_BLOCK_KEY, "root")
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )

        def get_candidate_leaves(sign: int, manifest: Manifest) -> DataFrame:
            leaves = manifest._groups.leaves_in(
                manifest._leaves, changed_blocks.filter(col("sign") == sign)
            )
            return leaves.select("doc_id", "leaf", lit(sign).alias("surplus"))

        return _net_surplus(
            get_candidate_leaves(1, self).union(get_candidate_leaves(-1, previous))
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`proofs` with a ``folded_root`` recomputed from ``docs`` and a ``verified`` flag.

        If any occurrence of a row is missing from ``docs``, the added row with the same id and smallest leaf hash is
        checked instead. If there is none, ``folded_root`` is null. Use :meth:`differences` to detect pure additions.
        """
        differences = stage(self.differences(docs)).withColumn("id", struct("doc_id"))
        replacements = (
            differences.filter("surplus > 0")
            .groupBy("id")
            .agg(F.min("leaf").alias("stand_in"))
        )
        missing = salted_lookup(
            differences.filter("surplus < 0"), replacements, "id", "leaf"
        )
        leaves = salted_lookup(
            self._leaves,
            missing.select("leaf", "surplus", "stand_in"),
            "leaf",
            "position",
        )
        actual = when(col("surplus").isNull(), col("leaf")).otherwise(col("stand_in"))
        proofs = self._proved(leaves, self._leaves).withColumn(
            "folded_root", compute_root_from_proof(actual, "proof")
        )
        return proofs.drop("surplus", "stand_in").withColumn(
            "verified", col("folded_root").eqNullSafe(self.root)
        )

    def _proved(
        self, leaves: DataFrame, node_keys: DataFrame | None = None
    ) -> DataFrame:
        empty_proof = array().cast(_PROOF_SCHEMA).alias("proof")
        top_root = self._top.roots().select(
            "tree", "tier", col("root").alias("subroot"), empty_proof
        )
        group_roots = self._top.prove(self._subroots, top_root).select(
            col("name").alias("tree"), "tier", col("leaf").alias("subroot"), "proof"
        )
        return self._groups.prove(leaves, group_roots, node_keys).drop("tree")


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str],
    group: str,
    layout: TreeLayout = BLOCK,
) -> Manifest:
    """Hash the ``fields`` of every row into one Merkle tree per ``group`` and write the manifest to a new ``path``.

    Leaves in a group are sorted by ``doc_id``, which must be one of the fields. Every ``layout.fanout`` consecutive
    nodes are hashed into a parent until one node remains. A shorter final run is hashed too, even a single node. In a
    single-leaf group, the leaf is the subroot. Subroots are combined into the root the same way, in bytewise group
    order. ``layout.height`` does not affect any hash.

    Nulls form their own group, which sorts first, as do null ids within a group. Rows with the same id are sorted by
    leaf hash, and duplicate rows each get a leaf. Text is hashed without truncation, and the empty string differs
    from null. Other columns are ignored. The root of an empty table is the hash of the empty byte string.
    """
    if (
        layout.fanout < 2
        or not 1 < layout.capacity <= MAX_BLOCK_LEAVES
        or "doc_id" not in fields
    ):
        raise ValueError(
            f"the fields must include doc_id, and a block must hold from 2 to {MAX_BLOCK_LEAVES} leaves"
        )
    tree_key = coalesce(concat(lit("="), col(group).cast("string")), lit(""))
    leaves = docs.select(
        tree_key.alias("tree"), "doc_id", leaf_digest(*fields).alias("leaf")
    )
    groups = _Forest.grow(
        _with_positions(leaves, ["doc_id", "leaf"], f"{path}/leaves"),
        f"{path}/groups",
        layout,
    )
    subroots = (
        groups.roots()
        .withColumnsRenamed({"tree": "name", "root": "leaf"})
        .withColumn("tree", lit(""))
    )
    top = _Forest.grow(
        _with_positions(subroots, ["name"], f"{path}/subroots"), f"{path}/top", layout
    )

    shape = {
        "fanout": layout.fanout,
        "block_height": layout.height,
        "group_tiers": groups.tiers,
        "top_tiers": top.tiers,
    }
    metadata_cols = {
        name: lit(value) for name, value in {"fields": list(fields), **shape}.items()
    }
    root = coalesce(F.max("root"), lit(EMPTY_ROOT))
    top.roots().agg(root.alias("root")).withColumns(metadata_cols).write.parquet(
        f"{path}/head"
    )
    return Manifest(docs.sparkSession, path)
