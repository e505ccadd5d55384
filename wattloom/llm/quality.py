"""Rule-based quality filtering for documents and their source hosts.

A host whose documents mostly fail the rules is rejected entirely, since its other documents are seldom better. Failure
rates are noisy for hosts with few documents, so each rate is shrunk towards the mean across hosts. The strength of this
beta prior is estimated from the between-host variance (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_extract,
    rtrim,
    size,
    struct,
    trim,
    var_samp,
    when,
)

from wattloom.llm import ragged
from wattloom.llm.columns import make_arrow_udf, sanitised_text, with_struct_fields
from wattloom.llm.words import NOT_SPACE, TextBatch, WordBatch, byte_class
from wattloom.operators.joins import salted_lookup
from wattloom.session import stage

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_REPEAT_WINDOW = 3
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Minimum and maximum prior strength, in pseudo-documents. Without a cap, indistinguishable hosts would make it infinite.
_PRIOR_DOCUMENTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed per host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    mean_word_chars: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = texts.words(texts.data != ord("\n"))
    distinct_lines = TextBatch.of(lines.vocabulary)
    has_words = (
        ragged.sum_per_list(distinct_lines.among(NOT_SPACE), distinct_lines.offsets) > 0
    )[lines.ids]
    doc_indices, _ = ragged.distinct_pairs(
        ragged.offsets_to_parent_indices(lines.offsets)[has_words], lines.ids[has_words]
    )
    return ragged.sum_per_list(has_words, lines.offsets) - np.bincount(
        doc_indices, minlength=len(texts)
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    doc_indices, starts, ngrams = words.windows(_REPEAT_WINDOW)
    ngram_ids, _ = ragged.factorize_rows(
        np.column_stack([doc_indices.astype(ngrams.dtype), ngrams])
    )
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return ragged.sum_per_list(
        ragged.interval_mask(len(words.ids), starts, starts + _REPEAT_WINDOW),
        words.offsets,
    )


def _compute_metrics(strings: pa.Array) -> pa.StructArray:
    texts = TextBatch.of(strings)
    in_word = texts.among(NOT_SPACE)
    words = texts.words(in_word)
    return ragged.to_struct_array(
        n_words=words.counts,
        word_chars=ragged.sum_per_list(in_word & texts.first_bytes(), texts.offsets),
        n_symbols=ragged.sum_per_list(texts.among(_SYMBOLS), texts.offsets),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
    )


def check_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and failed rules for each text, replacing any existing columns with the same names.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    - ``failed_rules`` and ``base_failed``: the failed rule names, and whether the text is too short or too repetitive.

    Null or empty texts score 0 on every metric and fail as too short. Very long texts are processed in full, in one task.
    """
    n_words = col("n_words")
    min_mean_chars, max_mean_chars = rules.mean_word_chars
    failure_conditions = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
        "repeated_lines": col("n_dup_lines") > rules.max_dup_lines_per_word * n_words,
        "word_length": ~col("word_chars").between(
            min_mean_chars * n_words, max_mean_chars * n_words
        ),
    }
    metrics_udf = make_arrow_udf(docs.sparkSession, _compute_metrics, _METRICS_SCHEMA)
    return with_struct_fields(docs, metrics_udf(sanitised_text())).withColumns(
        {
            "base_failed": failure_conditions["too_short"]
            | failure_conditions["repetitive"],
            "failed_rules": array_compact(
                array(
                    *(
                        when(condition, name)
                        for name, condition in failure_conditions.items()
                    )
                )
            ),
        }
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, without port or ``www.``. Return ``""`` for null."""
    pattern = (
        r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return coalesce(
        rtrim(regexp_extract(lower(trim(url)), pattern, 1), lit(".")), lit("")
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates from ``host_docs`` and ``host_failures``, and return ``(alpha, beta)``.

    Uses the method of moments with hosts weighted equally, so a very large host cannot dominate the prior. Sampling
    variance is subtracted first. Falls back to the minimum prior strength when there is insufficient data.
    """
    rate = col("host_failures") / col("host_docs")
    mean, variance, sampling_factor = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("host_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_DOCUMENTS
    mean, strength = mean or 0.0, min_strength
    if variance is not None and 0 < mean < 1 and sampling_factor < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
            1 - sampling_factor
        )
        strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    checked_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the document count, failure count, smoothed failure rate and ``host_kept`` for each non-empty ``host``."""
    host_stats = stage(
        checked_docs.filter(col("host") != "")
        .groupBy("host")
        .agg(
            count("*").alias("host_docs"),
            count_if(size("failed_rules") > 0).alias("host_failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = F.round(
        (col("host_failures") + alpha) / (col("host_docs") + alpha + beta), 9
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= rules.max_host_failure_rate,
        }
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, the columns from ``check_documents`` and ``evaluate_hosts``, and a ``kept`` flag for each row.

    ``source_col`` names a column of URLs or hostnames. A document is kept if it passes every rule and its host is kept.
    Documents without a host are evaluated on the document rules alone and have null host metrics. Duplicate rows are
    counted and evaluated separately, other columns are ignored, and empty input gives an empty result. Texts are never
    shuffled.
    """
    docs_with_host = docs.select(
        "doc_id", "text", extract_host(col(source_col)).alias("host")
    )
    checked_docs = stage(check_documents(docs_with_host, rules).drop("text"))
    return salted_lookup(
        checked_docs,
        evaluate_hosts(checked_docs, rules),
        "host",
        struct("doc_id", "word_chars"),
    ).withColumn("kept", (size("failed_rules") == 0) & coalesce("host_kept", lit(True)))
