"""Near-duplicate document clustering with HyperMinHash.

1. Sketch the word shingles of each document. Deduplicate identical texts, keeping the lowest id.
2. Assign documents that match on a band of registers to the same LSH bucket (the ``bin`` column). Only documents that
   share a bucket are candidate pairs.
3. Compare each document with the *pivot* (lowest id) of each of its buckets. This takes linear time and merges a group
   of near-identical copies into one connected component, regardless of the group's size.
4. In buckets that still span several components, compare the remaining pairs, skipping those within the largest
   component. Hot buckets, such as those of templated pages, are first replaced by the smaller buckets from
   :mod:`wattloom.llm.prefix_filter`, which introduces no false negatives.

Steps 3 and 4 are partitioned into *tiles* of bounded size, so a large bucket is spread over many tasks and its pairs
are never materialised as rows. Within a tile, pairs are pruned using a similarity estimate from the sketches and an
upper bound from the parity bitmaps. Texts are fetched only for the remaining candidates, whose shingle sets are
compared exactly. Members of a large bucket carry a ``salt`` to avoid skew in joins on that bucket or its pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
)

from wattloom.llm import hyperminhash, ragged
from wattloom.llm.columns import (
    make_arrow_udf,
    summarise_batches,
    sanitised_text,
    with_struct_fields,
)
from wattloom.llm.prefix_filter import split_hot_buckets
from wattloom.llm.shingles import (
    SimilarityConfig,
    build_hashed_shingle_sets,
    difference_lower_bounds,
    parities,
    build_shingle_sets,
    split_words,
)
from wattloom.operators.components import find_component_roots
from wattloom.operators.joins import broadcast_if_small, salted_lookup
from wattloom.session import shuffle_partitions, stage, staging

# Approximate limits on one side of a tile: document count or text bytes, whichever is reached first.
BLOCK_DOCUMENTS = 128
BLOCK_BYTES = 2**20

# Prune a pair on its estimated similarity only if the estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5

_PAIR_BATCH_SIZE = 8192


def _sketch_texts(similarity: SimilarityConfig, strings: pa.Array) -> pa.StructArray:
    offsets, shingle_ids, hashes = build_hashed_shingle_sets(
        strings, similarity.shingle_words
    )
    registers = hyperminhash.sketch(
        hashes[shingle_ids], ragged.offsets_to_parent_indices(offsets), len(strings)
    )
    return ragged.to_struct_array(
        n_shingles=np.diff(offsets), registers=hyperminhash.to_binary(registers)
    )


def _compute_band_keys(similarity: SimilarityConfig, stored: pa.Array) -> pa.ListArray:
    keys = hyperminhash.band_keys(
        hyperminhash.from_binary(stored), similarity.band_width
    )
    return ragged.to_list_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())


def _iter_tile_pairs(
    offsets: np.ndarray, entries: pa.StructArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, target) index pairs that share a tile and belong to different components.

    Pairs of two probes are ordered by label, because entry order is not deterministic across task retries.
    """
    label, is_probe, is_target = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("label", "probe", "target")
    )
    probes = np.flatnonzero(is_probe)
    tile_indices = ragged.offsets_to_parent_indices(offsets)[probes]
    starts = offsets[tile_indices]
    sizes = np.diff(offsets)[tile_indices]
    for batch in np.array_split(
        np.arange(len(probes)), sizes.sum() // _PAIR_BATCH_SIZE + 1
    ):
        left = np.repeat(probes[batch], sizes[batch])
        right = ragged.ranges(starts[batch], sizes[batch])
        mask = (
            is_target[right]
            & (label[left] != label[right])
            & (~is_probe[right] | (label[left] < label[right]))
        )
        yield left[mask], right[mask]


def _filter_candidates(
    similarity: SimilarityConfig, bands: pa.Array, tiles: pa.ListArray
) -> pa.ListArray:
    """Return each tile's documents that remain in a pair after sketch filtering. Probes list their ``partners``."""
    offsets, entries = ragged.unnest(tiles)
    tile_indices = ragged.offsets_to_parent_indices(offsets)
    doc_id, label, size = (
        entries.field(name).to_numpy() for name in ("doc_id", "label", "n_shingles")
    )
    registers = hyperminhash.from_binary(entries.field("registers"))
    keys = hyperminhash.band_keys(registers, similarity.band_width)
    is_earlier_band = np.arange(keys.shape[1]) < bands.to_numpy()[tile_indices, None]
    candidate_pairs = []
    for left, right in _iter_tile_pairs(offsets, entries):
        # Compare a pair that shares several buckets only in the first one.
        should_compare = ~((keys[left] == keys[right]) & is_earlier_band[left]).any(
            axis=1
        )
        should_compare &= similarity.reached_by(
            np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        )
        left = left[should_compare]
        right = right[should_compare]
        estimate, n_registers = hyperminhash.jaccard(
            registers[left], registers[right], size[left], size[right]
        )
        std_error = np.sqrt(
            similarity.threshold * (1 - similarity.threshold) / n_registers
        )
        is_candidate = (
            estimate + _STANDARD_ERRORS * std_error + 1 / n_registers
            >= similarity.threshold
        )
        total_size = size[left] + size[right]
        min_diff = difference_lower_bounds(entries.field("parities"), left, right)
        is_candidate &= similarity.reached_by(
            total_size - min_diff, total_size + min_diff
        )
        candidate_pairs.append(np.stack([left[is_candidate], right[is_candidate]]))
    left, right = np.hstack(candidate_pairs)
    partners = ragged.to_list_array(
        ragged.parent_indices_to_offsets(left, len(entries)), doc_id[right]
    )
    paired_indices = np.union1d(left, right)
    rows = ragged.to_struct_array(
        doc_id=doc_id, label=label, salt=entries.field("salt"), partners=partners
    ).take(paired_indices)
    return ragged.to_list_array(
        ragged.parent_indices_to_offsets(tile_indices[paired_indices], len(tiles)), rows
    )


def _verify_candidates(
    similarity: SimilarityConfig, tiles: pa.ListArray
) -> pa.StructArray:
    """Verify candidates on full shingle sets and map each merged component to the lowest connected label in its tile.

    Entries within a tile must be sorted by ``doc_id``.
    """
    tile_offsets, entries = ragged.unnest(tiles)
    doc_id = entries.field("doc_id").to_numpy()
    initial_label = entries.field("label").to_numpy()
    partner_offsets, partners = ragged.unnest(entries.field("partners"))
    partners = partners.to_numpy()
    tile_indices = ragged.offsets_to_parent_indices(tile_offsets)
    offsets, shingle_ids, shingles = build_shingle_sets(
        split_words(entries.field("text")), similarity.shingle_words
    )
    size = np.diff(offsets)
    label = initial_label.copy()
    last_seen_in = np.full(len(shingles), -1)
    for probe in np.flatnonzero(np.diff(partner_offsets)):
        tile = slice(*tile_offsets[tile_indices[probe] : tile_indices[probe] + 2])
        targets = tile.start + np.searchsorted(
            doc_id[tile], partners[partner_offsets[probe] : partner_offsets[probe + 1]]
        )
        targets = targets[label[targets] != label[probe]]
        last_seen_in[shingle_ids[offsets[probe] : offsets[probe + 1]]] = probe
        in_probe = (
            last_seen_in[shingle_ids[ragged.ranges(offsets[targets], size[targets])]]
            == probe
        )
        overlap = ragged.sum_per_list(
            in_probe, ragged.lengths_to_offsets(size[targets])
        )
        matched_labels = label[
            np.append(
                targets[
                    similarity.reached_by(
                        overlap, size[probe] + size[targets] - overlap
                    )
                ],
                probe,
            )
        ]
        label[tile][np.isin(label[tile], matched_labels)] = matched_labels.min()
    _, edges = ragged.factorize_rows(
        np.column_stack([initial_label, label])[label != initial_label]
    )
    return ragged.to_struct_array(node=edges[:, 0], root=edges[:, 1])


def _text_digest() -> Column:
    return unhex(sha2(sanitised_text(), 256))


def _select_docs_with_digest(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        sanitised_text().alias("text"),
        _text_digest().alias("digest"),
    )


def sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_rows`` and its text's ``n_shingles``, SHA-256 ``digest`` and ``registers``."""
    sketch_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_sketch_texts, similarity),
        "n_shingles long, registers binary",
    )
    return (
        with_struct_fields(_select_docs_with_digest(docs), sketch_udf("text"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_rows"),
            F.max(struct("n_shingles", "digest", "registers")).alias("fullest"),
        )
        .select("doc_id", "n_rows", "fullest.*")
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct text with its lowest ``doc_id``, excluding null ids and texts without words."""
    return (
        sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), any_value("registers").alias("registers"))
    )


def _explode_salts(rows: DataFrame, max_salt: Column | str = "last_salt") -> DataFrame:
    return rows.withColumn("salt", explode(sequence(lit(0), max_salt)))


def _build_bucket_members(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``bin``, ``salt`` and the bucket's ``pivot`` and ``size`` for each non-pivot bucket member.

    A bucket is salted if it exceeds one task's share of the documents. Each band has at most as many such buckets as
    there are tasks, so they are safe to broadcast.
    """
    spark = sketches.sparkSession
    band_keys_udf = make_arrow_udf(
        spark, partial(_compute_band_keys, similarity), "array<long>"
    )
    entries = _deduplicate_sketches(sketches).select(
        "doc_id", explode(band_keys_udf("registers")).alias("bin")
    )
    shared_buckets = (
        entries.groupBy("bin")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    n_salts = ceil(
        col("size") / max(sketches.count() / shuffle_partitions(spark), BLOCK_DOCUMENTS)
    )
    # Seed the salt with the pivot so both uses of shared_buckets need the same columns and Spark computes it once.
    skewed_buckets = shared_buckets.select(
        "bin", col("pivot").alias("seed"), n_salts.alias("salts")
    ).filter("salts > 1")
    salt = coalesce(pmod(xxhash64("doc_id", "seed"), "salts"), lit(0))
    salted = entries.join(broadcast(skewed_buckets), "bin", "left").select(
        "doc_id", "bin", salt.alias("salt")
    )
    return salted.join(
        _explode_salts(shared_buckets, n_salts - 1), ["bin", "salt"]
    ).filter(col("doc_id") != col("pivot"))


def _get_candidate_ids(members: DataFrame) -> DataFrame:
    """Return the ids of documents that share a bucket, with the highest salt each needs as a pivot (``last_salt``)."""
    join_keys = members.select(
        stack(lit(2), "doc_id", lit(0).cast("long"), "pivot", "salt").alias(
            "doc_id", "salt"
        )
    )
    return join_keys.groupBy("doc_id").agg(F.max("salt").alias("last_salt"))


def _build_candidate_docs(
    docs: DataFrame, sketches: DataFrame, ids: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the text, sketch and parity bitmap of each candidate, so later steps avoid rescanning the corpus."""
    bitmap = make_arrow_udf(docs.sparkSession, partial(parities, similarity), "binary")(
        "text"
    )
    weight = least(
        greatest(octet_length("text"), lit(BLOCK_BYTES // BLOCK_DOCUMENTS)),
        lit(BLOCK_BYTES),
    )
    return (
        _select_docs_with_digest(
            docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
        )
        .dropDuplicates(["doc_id", "digest"])
        .join(sketches.join(ids, "doc_id"), ["doc_id", "digest"])
        .withColumns({"parities": bitmap, "weight": weight})
        .select(
            "doc_id",
            "last_salt",
            "n_shingles",
            "registers",
            "parities",
            "text",
            "weight",
        )
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per document, containing the document and the pivots of its buckets."""
    is_probe = col("doc_id") == col("tile")
    entries = stack(lit(2), "doc_id", lit(0).cast("long"), "pivot", "salt").alias(
        "seated", "salt"
    )
    return (
        members.select(col("doc_id").alias("tile"), entries)
        .groupBy("tile", col("seated").alias("doc_id"))
        .agg(F.max("salt").alias("salt"))
        .withColumns(
            {
                "band": lit(0),
                "label": col("doc_id"),
                "probe": is_probe,
                "target": ~is_probe,
            }
        )
    )


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each document's component ``label``, defaulting to its own id if it has no edges."""
    return rows.join(roots, col("doc_id") == col("node"), "left").withColumn(
        "label", coalesce("root", "doc_id")
    )


def _get_hot_bucket_docs(members: DataFrame, candidate_docs: DataFrame) -> DataFrame:
    """Return the documents in hot buckets that still span several components."""
    hot_members = members.filter(col("size") > BLOCK_DOCUMENTS)
    has_multiple_components = F.min("label") != F.max("label")
    buckets = hot_members.groupBy("bin").agg(
        has_multiple_components.alias("mixed"), F.max("salt").alias("last_salt")
    )
    return (
        hot_members.join(
            _explode_salts(buckets.filter("mixed")), ["bin", "salt"], "left_semi"
        )
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(candidate_docs.select("doc_id", "weight", "text"), "doc_id")
    )


def _get_unresolved_buckets(
    members: DataFrame, hot_docs: DataFrame, prefix_members: DataFrame
) -> DataFrame:
    """Union the members of non-hot buckets with those of the prefix buckets built from ``hot_docs``.

    Two members flagged ``loner`` need not be compared in that bucket. The flag is set for all ``hot_docs`` outside
    their prefix buckets.
    """
    hot_doc_flags = broadcast_if_small(
        hot_docs.select("doc_id", lit(True).alias("loner"))
    )
    small_buckets = members.filter(col("size") <= BLOCK_DOCUMENTS).join(
        hot_doc_flags, "doc_id", "left"
    )
    small_buckets = small_buckets.withColumns(
        {"loner": isnotnull("loner"), "band": pmod("bin", hyperminhash.BUCKETS)}
    )
    return prefix_members.withColumn("band", lit(0)).union(
        small_buckets.select(*prefix_members.columns, "band")
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except within its largest component or between ``loner`` members.

    Each bucket is hash-partitioned into three types of block: largest component, ``loner`` members and the rest. A tile
    pairs two blocks of different types, or a ``rest`` block with itself or another ``rest`` block. A bucket that fits
    in one block becomes a single tile.
    """
    label = col("label")
    weight = col("weight")
    block = col("block")
    other_block = col("other")
    largest = F.max(struct(weight, label, "lonely"))
    remaining_loner_weight = F.sum("lonely") - largest.lonely
    weights_by_type = {
        "rest": F.sum(weight) - largest.weight - remaining_loner_weight,
        "class": largest.weight,
        "loners": remaining_loner_weight,
    }
    block_counts = [
        ceil(type_weight / BLOCK_BYTES).alias(block_type)
        for block_type, type_weight in weights_by_type.items()
    ]
    loner_weight = F.sum(weight * col("loner").cast("int"))
    bucket_flags = [
        (F.sum(weight) <= BLOCK_BYTES).alias("small"),
        (F.sum(weight) == F.sum("lonely")).alias("all_loners"),
    ]
    unresolved_buckets = (
        members.groupBy("bin", "label")
        .agg(
            F.sum(weight).alias("weight"),
            loner_weight.alias("lonely"),
            F.max("salt").alias("salt"),
        )
        .groupBy("bin")
        .agg(
            largest.label.alias("largest"),
            F.max("salt").alias("last_salt"),
            *bucket_flags,
            *block_counts,
        )
        .filter("rest + loners > 0 AND NOT all_loners")
    )

    # Number the "rest" blocks between the other two types so each block's partners form a contiguous range.
    n_largest_blocks = col("class")
    n_rest_blocks = col("rest")
    n_loner_blocks = col("loners")
    doc_hash = xxhash64("doc_id")
    in_largest = label == col("largest")
    is_loner = col("loner")
    block_id = (
        when(in_largest, pmod(doc_hash, n_largest_blocks))
        .when(
            is_loner, n_largest_blocks + n_rest_blocks + pmod(doc_hash, n_loner_blocks)
        )
        .otherwise(n_largest_blocks + pmod(doc_hash, n_rest_blocks))
    )
    first_partner = when(in_largest, n_largest_blocks).otherwise(0)
    last_partner = (
        n_largest_blocks
        + n_rest_blocks
        + when(is_loner & ~in_largest, 0).otherwise(n_loner_blocks)
        - 1
    )
    block_id, first_partner, last_partner = (
        when(col("small"), 0).otherwise(index)
        for index in (block_id, first_partner, last_partner)
    )
    return (
        members.join(_explode_salts(unresolved_buckets), ["bin", "salt"])
        .withColumn("block", block_id)
        .withColumn("other", explode(sequence(first_partner, last_partner)))
        .select(
            struct(
                "bin",
                least(block, other_block).alias("low"),
                greatest(block, other_block).alias("high"),
            ).alias("tile"),
            "doc_id",
            lit(0).cast("long").alias("salt"),
            "band",
            "label",
            (block >= other_block).alias("probe"),
            (block <= other_block).alias("target"),
        )
    )


def _find_verified_edges(
    tiles: DataFrame, candidate_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges (``node``, ``root``) between the probe and target components of each tile."""
    return_type = (
        "array<struct<doc_id: long, label: long, salt: long, partners: array<long>>>"
    )
    filter_udf = make_arrow_udf(
        tiles.sparkSession, partial(_filter_candidates, similarity), return_type
    )
    entry = struct(
        "doc_id",
        "label",
        "salt",
        "probe",
        "target",
        "n_shingles",
        "registers",
        "parities",
    )
    candidates = (
        tiles.join(_explode_salts(candidate_docs), ["doc_id", "salt"])
        .groupBy("tile", "band")
        .agg(collect_list(entry).alias("seats"))
        .select("tile", inline(filter_udf("band", "seats")))
    )
    tiles_with_text = (
        candidates.join(_explode_salts(candidate_docs), ["doc_id", "salt"])
        .groupBy("tile")
        .agg(
            sort_array(
                collect_list(struct("doc_id", "label", "partners", "text"))
            ).alias("seats")
        )
    )
    return summarise_batches(
        tiles_with_text.select("seats"),
        partial(_verify_candidates, similarity),
        "node long, root long",
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the document sketches with ``component_id`` and ``kept`` columns added."""
    sketches = stage(sketch_documents(docs, similarity))
    with staging() as stage_temp:
        members = stage_temp(_build_bucket_members(sketches, similarity))
        candidate_docs = stage_temp(
            _build_candidate_docs(
                docs,
                sketches,
                broadcast_if_small(stage_temp(_get_candidate_ids(members))),
                similarity,
            )
        )
        roots = broadcast_if_small(
            find_component_roots(
                _find_verified_edges(
                    _build_pivot_tiles(members), candidate_docs, similarity
                ),
                "node",
                "root",
            )
        )
        members = stage_temp(
            members.join(
                _with_component_labels(candidate_docs, roots).select(
                    "doc_id", "label", "weight"
                ),
                "doc_id",
            )
        )
        hot_docs = stage_temp(_get_hot_bucket_docs(members, candidate_docs))
        prefix_members = stage_temp(
            split_hot_buckets(hot_docs, similarity, BLOCK_BYTES, stage_temp)
        )
        remaining_edges = _find_verified_edges(
            _remaining_tiles(
                _get_unresolved_buckets(members, hot_docs, prefix_members)
            ),
            candidate_docs,
            similarity,
        )
        merged_roots = find_component_roots(remaining_edges, "node", "root").toDF(
            "label", "merged_root"
        )

    doc_id = col("doc_id")
    roots_by_digest = (
        _with_component_labels(_deduplicate_sketches(sketches), roots)
        .join(broadcast_if_small(merged_roots), "label", "left")
        .select("digest", coalesce("merged_root", "label").alias("root"))
    )
    component_id = when(doc_id.isNotNull(), coalesce("root", doc_id))
    return salted_lookup(sketches, roots_by_digest, "digest", doc_id).withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the lowest id in the connected component, and ``kept`` is true for the document with that id.

    A text shorter than the shingle size counts as one shingle. Null, empty and wordless texts have no shingles and
    never match. Rows with the same id are treated as one document, using the text with the most shingles and breaking
    ties by highest digest. Rows with a null id collapse to one row with a null ``component_id`` and ``kept`` true.
    Other columns are ignored, and empty input gives an empty result. Very long texts are compared in full, in one task.

    Copies, and pages that differ by shingles unique to each, take linear time. Two cases require an all-pairs
    comparison, though only of sketches and distributed over tiles: a large component against documents just below the
    similarity threshold, and documents that are just below the threshold with each other and have no rare shingles.
    """
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each component, with all its columns unchanged.

    Rows with the same id are deduplicated to one row with the text selected by ``find_near_duplicates``. Rows with a
    null id or no words are never removed as near-duplicates.
    """
    duplicates = stage(
        _assign_components(docs, similarity)
        .filter("NOT kept OR n_rows > 1")
        .select("doc_id", "digest", "kept")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).to(docs.schema)
    deduplicated_docs = (
        docs.select(struct("*").alias("row"), "doc_id", _text_digest().alias("digest"))
        .join(
            broadcast_if_small(duplicates.filter("kept")),
            ["doc_id", "digest"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return unique_docs.union(deduplicated_docs.select("row.*"))
