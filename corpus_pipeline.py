"""Turn raw documents into token ids: language filtering, near-deduplication, decontamination, PII masking, encoding.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with ``documents.parquet``
and ``benchmark.parquet``. All but the last preserve the schema of ``docs``, including extra columns. Empty input gives
empty output, and nulls in columns that a stage does not use have no effect. Texts are never truncated, regardless of
length. Duplicate rows are treated identically; only the near-duplicate stage deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from wattloom.llm import byte_bpe, language
from wattloom.llm.columns import pack_rows
from wattloom.llm.decontamination import remove_contaminated_documents
from wattloom.llm.near_duplicates import remove_near_duplicates
from wattloom.llm.pii import redact_personal_data
from wattloom.llm.queries import (
    BYTE_BPE_FILE,
    held_out,
    read_table,
    round_trip_digests,
    resolve_tokenizer_path,
)
from wattloom.session import discard, stage


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or cannot be confidently classified as a language in ``lang``.

    Documents with a null ``lang`` are classified like any other. If no document is labelled, nothing is dropped.
    """
    return language.filter_identified(docs, language.train(docs.filter(~held_out())))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group that shares 80% of its five-word shingles, and one row per duplicate id."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote the benchmark. They are removed in full, as the answer is often near the question."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and update ``n_chars`` where the text changed. No rows are dropped."""
    row, text = col("row"), col("text")
    masked_row = row.withField("text", text)
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(text != row.text, masked_row).otherwise(row)
    return redact_personal_data(pack_rows(docs)).select(inline(array(output_row)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``token_ids``, token count and round-trip digests of every row. A null text has no tokens."""
    vocabulary = byte_bpe.Vocabulary.load(resolve_tokenizer_path(BYTE_BPE_FILE))
    return round_trip_digests(docs, vocabulary)


STAGES = [
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Each intermediate result is written to the shared directory and read back by the next stage.

    Each result is deleted once the next is written, so the directory holds at most two copies of the corpus.
    """
    *cleaning_stages, final_stage = (transform for _, transform in STAGES)
    docs = source_df = read_table(spark, sf_dir)
    for transform in cleaning_stages:
        previous_df = docs
        docs = stage(transform(spark, docs, sf_dir))
        if previous_df is not source_df:
            discard(previous_df)
    return final_stage(spark, docs, sf_dir)
