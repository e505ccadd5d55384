"""Tests for benchmark decontamination, checked against a brute-force search and worked examples."""

import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_by_doc_id,
    table,
)
from wattloom import session
from wattloom.llm import decontamination, queries, ragged
from wattloom.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)

QUESTION = "Which of these rivers flows through three capitals and two seas?"


def create_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        n = min(len(item), 10)
        ngrams = (
            {tuple(item[start : start + n]) for start in range(len(item) - n + 1)}
            if item
            else set()
        )
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 1200])
def test_hits_match_brute_force_with_single_and_multiple_blocks(spark, block_bytes):
    generator = TextGenerator(1)
    items = list(
        enumerate(
            generator.text(length)
            for length in (30, 25, 11, 10, 9, 3, 2, 40, 12, 15, 18)
        )
    )
    items += [
        (2, items[0][1]),
        items[1],
        (20, None),
        (21, "?!"),
        (None, "Ünïcödé ΟΔΟΣ"),
        (22, "漢字かな"),
    ]
    texts = list(EDGE_CASE_TEXTS) + [generator.text(30_000) + " " + items[7][1]]
    for _, item in items[:11]:
        prefix_words = item.split()[:9]
        texts += [
            item,
            f"{generator.text(20)} {item.upper().replace(' ', ', ')}. {items[3][1]}",
            " ".join(prefix_words),
        ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        block_bytes=block_bytes,
    )
    expected = [reference_contamination(text, items) for text in texts]
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == expected
    assert sum(n_hit > 0 for _, n_hit, _ in expected) > 20


def test_five_block_benchmark_keeps_at_most_two_staged_corpus_copies(
    spark, monkeypatch, tmp_path
):
    copy_counts = []

    def stage_and_count_copies(df):
        staged_df = session.stage(df)
        copy_counts.append(len(list(tmp_path.iterdir())))
        return staged_df

    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(decontamination, "stage", stage_and_count_copies)
    items = [letter * 1000 for letter in "abcde"]
    result_df = find_contamination(
        create_documents_df(spark, items),
        create_benchmark_df(spark, enumerate(items)),
        block_bytes=1200,
    )
    assert (
        collect_by_doc_id(result_df, "n_hit") == [1] * 5
        and copy_counts == [1, 2, 2, 2]
        and len(list(tmp_path.iterdir())) == 1
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    halves = ["Which of these rivers flows", "through three capitals and two seas"]
    result_df = find_contamination(
        create_documents_df(spark, halves).coalesce(1),
        create_benchmark_df(spark, [(1, QUESTION)]),
    )
    assert collect_by_doc_id(result_df, "n_hit") == [0, 0]


def test_hits_are_verified_even_if_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        ragged, "hash_rows", lambda rows: np.zeros(len(rows), np.uint64)
    )
    ngram_index = decontamination._WindowIndex.of(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "c b a d"]}), 3
    )
    starts, stops, _ = ngram_index.occurrences(
        decontamination._split_words(pa.array(["b a c b a b c"]))
    )
    assert sorted(zip(starts, stops)) == [(2, 5), (4, 7)]


def test_document_and_span_removal_preserve_other_columns(spark):
    rows = [
        (1, f"Süß: {QUESTION} The Danube.", "mine"),
        (2, "Nothing to see.", None),
        (2, "Nothing to see.", None),
        (None, None, "empty"),
    ]
    docs = table(spark, "doc_id long, text string, n_hit string", rows).withColumns(
        {"row": lit(1), "hits": lit(2)}
    )
    benchmark_df = create_benchmark_df(spark, [(1, QUESTION)])
    filtered_df = remove_contaminated_documents(docs, benchmark_df)
    spans_removed_df = remove_contaminated_spans(docs, benchmark_df)
    assert filtered_df.columns == spans_removed_df.columns == docs.columns
    assert collect_by_doc_id(filtered_df, "doc_id", "text", "n_hit") == [
        rows[3],
        rows[1],
        rows[2],
    ]
    assert collect_by_doc_id(spans_removed_df, "doc_id", "text", "n_hit") == [
        rows[3],
        (1, "Süß: ? The Danube.", "mine"),
        rows[1],
        rows[2],
    ]
    result_df = find_contamination(docs, benchmark_df)
    assert collect_by_doc_id(result_df, "n_hit", "row", "hits") == [
        (0, 1, 2),
        (11, 1, 2),
        *[(0, 1, 2)] * 2,
    ]


def test_drops_document_when_span_removal_creates_new_match(spark):
    benchmark_df = create_benchmark_df(
        spark, [(1, QUESTION), (2, "name the largest moon")]
    )
    nested_text = QUESTION.replace("flows", "flows (name the largest moon)")
    result_df = remove_contaminated_spans(
        create_documents_df(
            spark, [nested_text, "Name the largest moon", "name the moon"]
        ),
        benchmark_df,
    )
    assert collect_by_doc_id(result_df, "doc_id", "text") == [
        (1, ""),
        (2, "name the moon"),
    ]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, QUESTION)])
        ).count()
        == 0
    )
    result_df = find_contamination(
        create_documents_df(spark, [QUESTION]), create_benchmark_df(spark, [])
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids", "spans") == [
        (11, 0, [], [])
    ]


def test_query_matches_sql_and_does_not_shuffle_corpus(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(
        result_df, connection.sql(queries.CONTAMINATION_SQL).to_arrow_table()
    )
    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
