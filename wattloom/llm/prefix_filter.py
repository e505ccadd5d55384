"""Split hot buckets into small ones by prefix filtering, with no false negatives (Xiao et al., "PPJoin", 2008).

Templated pages collide on many bands, although few of them are near-duplicates. Sort each document's shingles by
ascending document frequency across the hot buckets. If two documents match, their first shared shingle must come early
in both, since enough shingles must follow it to reach the threshold. Each document therefore joins one bucket per
shingle in its prefix, and the template shingles, which sort last, produce no buckets. Two pages may still share a rare
shingle by chance. A short parity bitmap rules out most such pairs immediately, so their bucket is pruned.

Documents are processed in batches of bounded size. A batch emits one row per shingle and at most two per bucket: one
for its largest component in that bucket and one for all others. This avoids skew from shingles common to all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    ceil,
    col,
    collect_list,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from wattloom.functions.arrays import array_sum
from wattloom.llm import ragged
from wattloom.llm.columns import make_arrow_udf, summarise_batches
from wattloom.llm.shingles import (
    SimilarityConfig,
    build_bitmaps,
    build_hashed_shingle_sets,
    difference_lower_bounds,
)
from wattloom.session import shuffle_partitions

# Maximum size in blocks of a bucket collected into one row for bitmap filtering, and the size of each bitmap in bytes.
_GATHERED_BLOCKS = 8
_BITMAP_BYTES = 64

_PAIR_BATCH_SIZE = 2**16

_SHINGLE_COUNTS_SCHEMA = "batch long, shingle long, holders long"
_MEMBER_TYPE = "struct<doc_id: long, label: long, weight: int, size: long, reach: long, bitmap: binary>"
_GROUPS_SCHEMA = f"batch long, bin long, main boolean, members array<{_MEMBER_TYPE}>"


def _count_shingle_frequencies(
    similarity: SimilarityConfig, number: pa.Scalar, docs: pa.ListScalar
) -> pa.StructArray:
    """Compute the document frequency of each shingle within a batch."""
    _, shingle_ids, hashes = build_hashed_shingle_sets(
        docs.values.field("text"), similarity.shingle_words
    )
    batch_ids = np.full(len(hashes), number.as_py())
    return ragged.to_struct_array(
        batch=batch_ids, shingle=hashes.view(np.int64), holders=np.bincount(shingle_ids)
    )


def _in_largest_component(buckets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that belong to the component with the most entries in their bucket."""
    group_ids, groups = ragged.factorize_rows(np.column_stack([buckets, labels]))
    largest_first = np.lexsort((groups[:, 1], -np.bincount(group_ids)))
    _, first_indices = np.unique(groups[largest_first, 0], return_index=True)
    return np.isin(group_ids, largest_first[first_indices])


def _build_prefix_buckets(
    similarity: SimilarityConfig,
    number: pa.Scalar,
    docs: pa.ListScalar,
    shared: pa.ListScalar,
) -> pa.StructArray:
    """Group a batch's documents by prefix bucket.

    ``shared`` holds the document frequencies of the batch's shingles that occur in more than one document. A member's
    ``reach`` is the size of the largest document it can match if the bucket's shingle is the first one they share.
    """
    docs, shared = docs.values, shared.values
    offsets, shingle_ids, hashes = build_hashed_shingle_sets(
        docs.field("text"), similarity.shingle_words
    )
    hashes = hashes.view(np.int64)
    doc_freqs = (
        shared.field("holders")
        .take(pc.index_in(hashes, shared.field("shingle")))
        .fill_null(1)
        .to_numpy()
    )
    rarest_first = np.lexsort((hashes, doc_freqs))
    doc_indices, ranks = ragged.distinct_pairs(
        ragged.offsets_to_parent_indices(offsets), np.argsort(rarest_first)[shingle_ids]
    )
    size = np.diff(offsets)[doc_indices]
    suffix_size = offsets[doc_indices + 1] - np.arange(len(doc_indices))
    shingles = rarest_first[ranks]
    labels = docs.field("label").to_numpy()[doc_indices]

    prefix_indices = np.flatnonzero(
        similarity.reached_by(suffix_size, size) & (doc_freqs[shingles] > 1)
    )
    buckets = hashes[shingles[prefix_indices]]
    group_ids, groups = ragged.factorize_rows(
        np.column_stack(
            [buckets, _in_largest_component(buckets, labels[prefix_indices])]
        )
    )
    prefix_indices = prefix_indices[np.argsort(group_ids)]
    members = ragged.to_struct_array(
        **{
            name: docs.field(name).take(doc_indices[prefix_indices])
            for name in ("doc_id", "label", "weight")
        },
        size=size[prefix_indices],
        reach=similarity.largest_partner(
            size[prefix_indices], suffix_size[prefix_indices]
        ),
        bitmap=build_bitmaps(offsets, hashes[shingle_ids], _BITMAP_BYTES).take(
            doc_indices[prefix_indices]
        ),
    )
    member_lists = ragged.to_list_array(
        ragged.parent_indices_to_offsets(group_ids, len(groups)), members
    )
    batch_ids = np.full(len(groups), number.as_py())
    return ragged.to_struct_array(
        batch=batch_ids, bin=groups[:, 0], main=groups[:, 1] > 0, members=member_lists
    )


def _apply_bitmap_filter(
    similarity: SimilarityConfig, whole: pa.Array, lists: pa.ListArray
) -> pa.ListArray:
    """Drop members whose bitmaps rule out any match in another component, for lists that hold a ``whole`` bucket."""
    offsets, members = ragged.unnest(lists)
    list_indices = ragged.offsets_to_parent_indices(offsets)
    label = members.field("label").to_numpy()
    size = members.field("size").to_numpy()
    keep_mask = ~whole.to_numpy(zero_copy_only=False)[list_indices]
    probes = np.flatnonzero(~keep_mask)
    n_targets = offsets[list_indices[probes] + 1] - probes - 1
    for batch in np.array_split(
        np.arange(len(probes)), n_targets.sum() // _PAIR_BATCH_SIZE + 1
    ):
        left = np.repeat(probes[batch], n_targets[batch])
        right = ragged.ranges(probes[batch] + 1, n_targets[batch])
        total_size = size[left] + size[right]
        min_diff = difference_lower_bounds(members.field("bitmap"), left, right)
        is_candidate = (label[left] != label[right]) & similarity.reached_by(
            total_size - min_diff, total_size + min_diff
        )
        keep_mask[left[is_candidate]] = keep_mask[right[is_candidate]] = True
    return ragged.to_list_array(
        ragged.parent_indices_to_offsets(list_indices[keep_mask], len(lists)),
        members.filter(keep_mask),
    )


def _flat_map_rows(
    function: Callable[..., pa.StructArray], *columns: pa.Array
) -> pa.StructArray:
    return pa.concat_arrays([function(*row) for row in zip(*columns)])


def _compute_partner_bounds(groups: DataFrame, block_bytes: int) -> DataFrame:
    """Compute each group's output bucket (``venue``) and bounds on its candidates from other components.

    ``partner_size`` is a lower bound on their size and ``partner_reach`` an upper bound on their reach.

    A large component shares many buckets with the same few outside documents. Buckets that it dominates, and in which
    it has the same lowest id, are merged into one output bucket so those pairs are compared once, not once per bucket.
    """
    bucket_window = Window.partitionBy("bin")
    component_window = Window.partitionBy("bin", "label")
    largest = col("largest")
    total_weight = col("total")
    outside_largest = ~col("label").eqNullSafe(largest.label)

    def compute_bound(agg_func: Callable[..., Column], name: str) -> Column:
        outside_bound = agg_func(when(outside_largest, col(name))).over(bucket_window)
        return (
            when(outside_largest, agg_func(name).over(bucket_window))
            .otherwise(outside_bound)
            .alias(f"partner_{name}")
        )

    is_dominated = (largest.weight > block_bytes) & (2 * largest.weight > total_weight)
    return (
        groups.select(
            "batch",
            "bin",
            "main",
            when(col("main"), col("members")[0].label).alias("label"),
            array_sum("members.weight").alias("weight"),
            array_min("members.doc_id").alias("least"),
            array_min("members.size").alias("size"),
            array_max("members.reach").alias("reach"),
        )
        .withColumn("total", F.sum("weight").over(bucket_window))
        .withColumns(
            {
                "weight": F.sum("weight").over(component_window),
                "least": F.min("least").over(component_window),
            }
        )
        .withColumn(
            "largest",
            F.max(when(col("main"), struct("weight", "least", "label"))).over(
                bucket_window
            ),
        )
        .select(
            "batch",
            "bin",
            "main",
            compute_bound(F.min, "size"),
            compute_bound(F.max, "reach"),
            when(is_dominated, xxhash64(largest.least))
            .otherwise(col("bin"))
            .alias("venue"),
            ceil(total_weight / block_bytes).alias("blocks"),
        )
    )


def split_hot_buckets(
    hot_docs: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rebucket documents so every matching pair across components shares a bucket where at most one is a ``loner``.

    ``hot_docs`` is a materialised table of ``doc_id``, ``text``, component ``label`` and ``weight`` in bytes. The
    ``loner`` flag marks members that can only match a smaller document through that bucket. ``salt`` spreads the
    members of a large bucket across tasks.
    """

    def map_batches(
        df: DataFrame, function: Callable[..., pa.StructArray], schema: str
    ) -> DataFrame:
        return summarise_batches(
            df, partial(_flat_map_rows, partial(function, similarity)), schema
        )

    batch_count = math.ceil(
        (hot_docs.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    by_batch = hot_docs.groupBy(pmod(xxhash64("doc_id"), batch_count).alias("batch"))
    batches = by_batch.agg(
        collect_list(struct("doc_id", "label", "weight", "text")).alias("docs")
    )
    shared_shingles = (
        map_batches(batches, _count_shingle_frequencies, _SHINGLE_COUNTS_SCHEMA)
        .withColumn("holders", F.sum("holders").over(Window.partitionBy("shingle")))
        .filter("holders > 1")
        .groupBy("batch")
        .agg(collect_list(struct("shingle", "holders")).alias("shared"))
    )
    groups = stage(
        map_batches(
            batches.join(shared_shingles, "batch"),
            _build_prefix_buckets,
            _GROUPS_SCHEMA,
        )
    )

    def has_partner(member: Column) -> Column:
        return (member.reach >= col("partner_size")) & (
            member["size"] <= col("partner_reach")
        )

    is_whole_bucket = col("blocks") <= _GATHERED_BLOCKS
    bitmap_filter_udf = make_arrow_udf(
        hot_docs.sparkSession,
        partial(_apply_bitmap_filter, similarity),
        f"array<{_MEMBER_TYPE}>",
    )
    n_salts = least(F.max("blocks"), lit(shuffle_partitions(hot_docs.sparkSession)))
    return (
        groups.join(
            _compute_partner_bounds(groups, block_bytes), ["batch", "bin", "main"]
        )
        .withColumn("members", F.filter("members", has_partner))
        .filter(F.size("members") > 0)
        .groupBy("bin", "venue", "blocks", when(~is_whole_bucket, col("batch")))
        .agg(flatten(collect_list("members")).alias("members"))
        .select(
            "venue", "blocks", inline(bitmap_filter_udf(is_whole_bucket, "members"))
        )
        .groupBy(col("venue").alias("bin"), "doc_id", "label", "weight")
        .agg(
            bool_and(col("reach") < col("size")).alias("loner"),
            pmod(xxhash64("doc_id"), n_salts).alias("salt"),
        )
    )
