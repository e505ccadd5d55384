"""Split long texts into chunk rows that can be processed in parallel.

Texts are keyed by ``doc_id`` and content digest rather than by a generated row number. This allows null or duplicate
ids, and ensures that a retried task produces identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    unhex,
)

from wattloom.llm.columns import sanitised_text


def split_by_size(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split documents into those with at most ``max_bytes`` of text and the rest.

    Both results contain ``doc_id`` and ``text``, with null text replaced by an empty string.
    """
    is_long = coalesce(octet_length("text"), lit(0)) > max_bytes
    return tuple(
        docs.filter(condition).select("doc_id", sanitised_text().alias("text"))
        for condition in (~is_long, is_long)
    )


def explode_and_repartition(docs: DataFrame, chunks: Column) -> DataFrame:
    """Explode ``chunks`` into hash-partitioned rows with ``number`` and ``chunk`` columns.

    Duplicate rows are collapsed into one and counted in ``copies``.
    """
    return (
        docs.withColumn("digest", unhex(sha2("text", 256)))
        .select("doc_id", "digest", posexplode(chunks).alias("number", "chunk"))
        .groupBy("doc_id", "digest", "number", "chunk")
        .agg(count("*").alias("copies"))
    )


def aggregate_chunks(chunks_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``doc_id`` and the ``aggregates`` over its chunks for each original row, restoring duplicates."""
    return (
        chunks_df.groupBy("doc_id", "digest", "copies")
        .agg(*aggregates)
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("digest", "copies")
    )
