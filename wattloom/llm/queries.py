"""Corpus operators exposed as ``(spark, data_dir)`` queries over a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``benchmark`` (``item_id``,
``text``), ``labels`` (``doc_id``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``). Each query returns one row
per document or vector. Long results such as token ids are reported as SHA-256 digests, so that two runs can be compared
cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wattloom.llm import byte_bpe, language, merkle, pii, secrets, sharding, toxicity
from wattloom.llm.clustering import cluster_vectors
from wattloom.llm.decontamination import find_contamination
from wattloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from wattloom.llm.quality import evaluate_documents
from wattloom.llm.revisits import resolve_revisits
from wattloom.llm.token_counts import count_tokens
from wattloom.llm.transducer import WordTokenizer
from wattloom.llm.warc import parse_records
from wattloom.session import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"

# Document columns hashed into the manifest, in this order.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Flag the 25% of document ids that are excluded from training and reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def _array_digest(values: Column | str) -> Column:
    return sha2(array_join(values, ","), 256)


def _span_summary_columns(
    spans_col: str, base_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, plus all spans in ``spans_col`` as a string."""

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return [
        *(
            (size(base_spans) - size(array_remove(base_spans.kind, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        _array_digest(format_spans(base_spans)).alias("base_sha256"),
        array_join(format_spans(spans_col), ",").alias("spans"),
    ]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0
), item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS gram
    FROM items
), doc_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS gram
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM doc_windows JOIN item_windows USING (gram))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, linking documents that share 80% of their word bigrams."""
    return find_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a position within it (``slot``), balancing shards by size in bytes.

    The slot map is stored in ``map_dir``, or a new scratch directory by default. ``grown_shard`` is null because with
    this strategy the assignment after adding a shard depends on the data, not on the id alone.
    """
    docs = read_table(spark, data_dir)
    store = sharding.SlotMapStore(
        spark, map_dir or new_scratch_path(spark, "slot-maps")
    )
    checksummed = docs.select(
        "doc_id", "text", coalesce(crc32("text"), lit(0)).alias("text_crc32")
    )
    return sharding.shard_documents(checksummed, store, num_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def round_trip_digests(docs: DataFrame, vocabulary: byte_bpe.Vocabulary) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and its ``token_ids``."""
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _array_digest("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level BPE vocabulary."""
    vocabulary = byte_bpe.Vocabulary.load(
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return round_trip_digests(read_table(spark, data_dir), vocabulary).drop("token_ids")


def revisited_pages(records: DataFrame) -> DataFrame:
    """Return the outcome, merged headers and payload digest of every revisit in the raw WARC ``record`` column."""
    header_lines = transform(
        "http_headers", lambda header: concat_ws(": ", header["name"], header["value"])
    )
    summary_columns = {
        "http_headers": array_join(header_lines, "\n"),
        "payload_bytes": length("payload").cast("long"),
        "payload_sha256": sha2("payload", 256),
    }
    return (
        resolve_revisits(parse_records(records))
        .withColumns(summary_columns)
        .drop("payload")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of unobfuscated PII, plus all ``spans``, including obfuscated ones."""
    plain_spans = F.filter("pii_spans", lambda span: ~span.disguised)
    return pii.find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *_span_summary_columns("pii_spans", plain_spans, pii.PII_TYPES),
        (size("pii_spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    docs = read_table(spark, data_dir)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    passages = transform(
        "passages", lambda passage: concat_ws(":", passage.start, passage.end)
    )
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        array_join(passages, ",").alias("passages"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality filters."""
    return evaluate_documents(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir)
    model = language.train(docs.filter(~held_out()))
    return language.identify_language(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and word-level BPE tokens, and flag documents over the context ``limit``."""
    tokenizer = WordTokenizer.load(resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir), tokenizer).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def verified_documents(
    docs: DataFrame, replica: DataFrame, manifest_dir: str | None = None
) -> DataFrame:
    """Build a manifest with one Merkle tree per language and verify ``replica`` against each document's proof.

    The manifest is written to ``manifest_dir``, or a new scratch directory by default.
    """
    path = manifest_dir or new_scratch_path(docs.sparkSession, "manifest")
    manifest = merkle.write_manifest(docs, path, MANIFEST_FIELDS, group="lang")
    siblings = array_join(
        transform("proof", lambda step: concat(step.left, step.right)), ""
    )
    return manifest.verify(replica).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).alias("root"),
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three k-means iterations (k=16) on the 64-dimensional embeddings and return assignments and inertia."""
    result = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), clusters=16, dimensions=64, rounds=3
    )
    clusters = result.clusters().withColumn(
        "centroid_sha256", _array_digest("centroid")
    )
    return result.assignments.join(broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _nearest_centroid_sql(centroids: str) -> str:
    return f"""
        SELECT vec_id, point, cluster, centroid,
            list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
        FROM points, {centroids} QUALIFY row_number() OVER (PARTITION BY draw ORDER BY distance, cluster) = 1"""


def _update_centroids_sql(centroids: str) -> str:
    return f"""
        SELECT cluster, coalesce(mean, centroid) AS centroid FROM {centroids} LEFT JOIN (
            SELECT cluster, list(value ORDER BY axis) AS mean FROM (
                SELECT cluster, axis, floor(sum(point[axis]) / count(*))::BIGINT AS value
                FROM ({_nearest_centroid_sql(centroids)}), range(1, 65) axes(axis) GROUP BY ALL)
            GROUP BY cluster) USING (cluster)"""


EMBEDDING_CLUSTERS_SQL = f"""
WITH points AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point,
        row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS draw
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), seeds AS (SELECT draw::INTEGER AS cluster, point AS centroid FROM points WHERE draw < 16),
moved_once AS ({_update_centroids_sql("seeds")}),
moved_twice AS ({_update_centroids_sql("moved_once")}),
moved_thrice AS ({_update_centroids_sql("moved_twice")})
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM ({_nearest_centroid_sql("moved_thrice")})
"""


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return per-document counts and a digest of the three base rules' findings, plus the ``spans`` of all rules.

    The ledger is stored in ``ledger_dir``, where later scans can reuse it, or a new scratch directory by default.
    """
    ledger = secrets.Ledger(
        spark, ledger_dir or new_scratch_path(spark, "secret-ledger")
    )
    base_spans = F.filter(
        "secrets",
        lambda span: span.rule.isin(*(rule.name for rule in secrets.BASE_RULES)),
    )
    findings = ledger.scan(read_table(spark, data_dir)).findings
    return findings.select(
        "doc_id", *_span_summary_columns("secrets", base_spans, secrets.SECRET_TYPES)
    )
