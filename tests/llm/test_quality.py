"""Tests for quality metrics against a reference implementation and for host-level filtering."""

import re
from collections import Counter
from statistics import mean, variance

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_by_doc_id,
    generate_random_strings,
    table,
)
from wattloom.llm import queries
from wattloom.llm.quality import (
    check_documents,
    extract_host,
    fit_beta_prior,
    evaluate_documents,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference(spark):
    unique_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    texts = (
        EDGE_CASE_TEXTS
        + generate_random_strings(
            1, ["a ", "b ", "é", "#", "\n", "\n", "\r", " "], 2000, 90
        )
        + [TextGenerator(1).text(100_000)]
    )
    texts += map(" ".join, boundary_cases)
    actual = collect_by_doc_id(
        check_documents(create_documents_df(spark, texts)), *MEASURES
    )
    assert actual == [reference_quality_metrics(text) for text in texts]
    assert [row[-1] for row in actual[-4:]] == [True, False, False, True]


def test_extracts_normalised_host(spark):
    cases = {
        "HTTPS://user@WWW.Example.org.:8080/a@b?c": "example.org",
        "//blog.example.org": "blog.example.org",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        " src7 ": "src7",
        None: "",
    }
    assert collect_by_doc_id(
        create_documents_df(spark, cases).withColumn("host", extract_host(col("text"))),
        "host",
    ) == list(cases.values())


def test_recovers_beta_prior_despite_large_outlier_host(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 60, 4000)
    hosts = [
        *zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
        ),
        (10**7, 9 * 10**6),
    ]
    assert fit_beta_prior(
        table(spark, "host_docs long, host_failures long", hosts)
    ) == pytest.approx((2, 8), rel=0.15)


def test_drops_passing_documents_from_low_quality_host_but_not_small_sample_host(spark):
    generator = TextGenerator(2)
    outcomes = {
        f"https://site{number}.example/": (2 + number % 3, 27) for number in range(40)
    }
    outcomes |= {
        "http://spam.example/a": (25, 2),
        "https://WWW.spam.example/b": (25, 2),
    }
    outcomes |= {"small.example": (2, 1), None: (9, 1)}
    rows = [
        (
            source,
            (
                generator.text(80).replace(" ", "| ")
                if i < n_failing
                else generator.text(80)
            ),
        )
        for source, (n_failing, n_passing) in outcomes.items()
        for i in range(n_failing + n_passing)
    ]
    docs = table(
        spark,
        "doc_id long, source string, text string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    actual = collect_by_doc_id(
        evaluate_documents(docs),
        "host",
        "host_docs",
        "host_failures",
        "host_failure_rate",
        "kept",
    )
    by_host = {row[0]: row[1:] for row in actual}
    assert [row[-1] for row in actual] == [
        "|" not in text and "spam" not in str(source) for source, text in rows
    ]
    assert (
        by_host["spam.example"][:2] == (54, 50)
        and 0.5 < by_host["spam.example"][2] < 50 / 54
    )
    assert (
        by_host["small.example"][:2] == (3, 2)
        and 0.1 < by_host["small.example"][2] < 0.5
    )
    assert by_host[""] == (None, None, None, True)


def test_smoothed_rates_and_filtering_match_reference_method_of_moments(spark):
    rng = np.random.default_rng(4)
    valid_text = " ".join(f"word{i}" for i in range(60))
    failures_by_host = {
        f"h{host}": (rng.random(rng.integers(1, 30)) < rng.beta(2, 3)).tolist()
        for host in range(60)
    }
    rows = [
        (host, failed)
        for host, outcomes in failures_by_host.items()
        for failed in outcomes
    ]
    docs = [
        (doc_id, host, "too short" if failed else valid_text)
        for doc_id, (host, failed) in enumerate(rows)
    ]

    rates = [mean(outcomes) for outcomes in failures_by_host.values()]
    prior_mean = mean(rates)
    mean_inverse_size = mean(
        1 / len(outcomes) for outcomes in failures_by_host.values()
    )
    between_host_variance = (
        variance(rates) - prior_mean * (1 - prior_mean) * mean_inverse_size
    ) / (1 - mean_inverse_size)
    prior_strength = prior_mean * (1 - prior_mean) / between_host_variance - 1
    smoothed_rates = {
        host: (sum(outcomes) + prior_mean * prior_strength)
        / (len(outcomes) + prior_strength)
        for host, outcomes in failures_by_host.items()
    }
    expected = [
        (
            pytest.approx(smoothed_rates[host]),
            not failed and smoothed_rates[host] <= 0.5,
        )
        for host, failed in rows
    ]

    result = evaluate_documents(
        table(spark, "doc_id long, source string, text string", docs)
    )
    assert (
        collect_by_doc_id(result, "host_failure_rate", "kept") == expected
        and max(smoothed_rates.values()) > 0.5
    )


def test_handles_nulls_duplicates_column_name_collisions_and_empty_table(spark):
    valid_text = TextGenerator(3).text(80)
    rows = [
        (None, "a", valid_text),
        (1, "a", valid_text),
        (1, "a", valid_text),
        (2, "a", None),
        (3, None, ""),
    ]
    docs = table(spark, "doc_id long, source string, text string", rows)
    docs = docs.withColumns(
        {name: lit("mine") for name in ("host", "kept", "salt", "n_words")}
    )
    actual = collect_by_doc_id(evaluate_documents(docs), "kept", "host_failure_rate")
    assert actual == [*[(True, 0.25)] * 3, (False, 0.25), (False, None)]
    assert evaluate_documents(docs.limit(0)).count() == 0


def test_query_matches_reference_and_agrees_with_labels(spark, sample_dir):
    expected = [
        reference_quality_metrics(text)
        for text in collect_by_doc_id(queries.read_table(spark, sample_dir), "text")
    ]
    result = queries.host_quality(spark, sample_dir)
    assert collect_by_doc_id(result, *MEASURES) == expected
    labelled_df = result.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    actual = collect_by_doc_id(labelled_df, "base_failed", "kept", "quality")
    assert not any(failed and kept for failed, kept, _ in actual)
    assert (
        np.mean([kept == label for failed, kept, label in actual if not failed]) >= 0.98
    )
