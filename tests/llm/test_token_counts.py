"""Tests for token counts, using the tokenizers library as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    generate_unicode_texts,
    collect_by_doc_id,
    generate_random_strings,
    table,
)
from wattloom.llm import queries, transducer
from wattloom.llm.token_counts import (
    count_tokens_per_text,
    count_tokens,
    cumulative_token_counts,
    build_state_maps,
)
from wattloom.llm.transducer import START_STATE, Transducer, WordTokenizer
from wattloom.llm.words import code_points

TEXT_FRAGMENTS = [*"'''  \n\u00a0strevmldSRE1½.!<|>éİΣ漢😀\u0301\u0323\u1100\u1161"]
TEXT_FRAGMENTS += ["the", "ing", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.load(queries.resolve_tokenizer_path(queries.WORD_BPE_FILE))


@pytest.fixture(scope="module")
def expected_counts():
    reference_tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_BPE_FILE)
    )
    return lambda texts: [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


@pytest.mark.parametrize("chunk_chars", [1, 5, 192])
def test_counts_are_independent_of_chunk_size(tokenizer, expected_counts, chunk_chars):
    texts = (
        EDGE_CASE_TEXTS[1:]
        + generate_random_strings(1, TEXT_FRAGMENTS, 30 * chunk_chars, 20)
        + generate_random_strings(2, "etaoinshr", chunk_chars, 60)
    )
    assert count_tokens_per_text(
        tokenizer, texts, chunk_chars
    ).tolist() == expected_counts(texts)


def test_counts_match_reference_for_all_unicode_characters(tokenizer, expected_counts):
    texts = generate_unicode_texts()
    assert count_tokens_per_text(tokenizer, texts).tolist() == expected_counts(texts)


def test_handles_long_words_with_ambiguous_chunk_start_states(
    tokenizer, expected_counts
):
    texts = [
        "b" + "a" * 100_001,
        "x" + "!" * 9_999,
        "ha" * 20_000 + "h",
        "abc" * 9_001,
        *generate_random_strings(3, "aab", 3, 30_000),
    ]
    assert count_tokens_per_text(tokenizer, texts).tolist() == expected_counts(texts)


def test_prefix_scan_matches_sequential_processing(tokenizer):
    state_machine = tokenizer.transducer
    chunks = code_points(("b" + "a" * 700 + TextGenerator(1).text(400))[:2000]).reshape(
        -1, 20
    )
    targets, counts = build_state_maps(state_machine, chunks)
    state = np.array([START_STATE])
    sequential_counts = []
    for chunk in chunks:
        state, count = state_machine.run(state, chunk[None])
        sequential_counts.append(count[0])
    assert (
        targets.shape[1] > 1
        and cumulative_token_counts(targets, counts).tolist()
        == np.cumsum(sequential_counts).tolist()
    )


def test_counts_are_unaffected_by_state_cache_eviction(
    tokenizer, expected_counts, monkeypatch
):
    monkeypatch.setattr(transducer, "_MAX_STATES", 10)
    monkeypatch.setitem(
        vars(tokenizer), "transducer", Transducer(tokenizer, table_bits=6)
    )
    for seed in range(3):
        texts = generate_random_strings(seed, TEXT_FRAGMENTS, 50, 200)
        assert count_tokens_per_text(tokenizer, texts).tolist() == expected_counts(
            texts
        )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="lower-casing"):
        WordTokenizer.load(queries.resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("section_chars", [7, 65_536])
def test_long_texts_are_counted_in_sections(
    spark, tokenizer, expected_counts, section_chars
):
    texts = (
        EDGE_CASE_TEXTS
        + generate_random_strings(4, TEXT_FRAGMENTS, 300, 60)
        + [TextGenerator(2).text(40_000), "a😀" * 40_000]
    )
    actual = collect_by_doc_id(
        count_tokens(create_documents_df(spark, texts), tokenizer, section_chars),
        "n_bytes",
        "n_tokens",
    )
    assert actual == list(
        zip((len((text or "").encode()) for text in texts), expected_counts(texts))
    )


def test_handles_duplicates_null_ids_column_name_collisions_and_empty_table(
    spark, tokenizer
):
    rows = [
        *[(None, "one two three")] * 2,
        (1, "one two three"),
        (1, "four five"),
        (2, "a"),
        (2, "a"),
    ]
    docs = table(spark, "doc_id long, text string", rows).withColumns(
        {"n_tokens": lit("x"), "copies": lit(9)}
    )
    actual = collect_by_doc_id(
        count_tokens(docs, tokenizer, section_chars=4), "doc_id", "n_tokens"
    )
    assert sorted(actual, key=repr) == [
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 1),
        (None, 3),
        (None, 3),
    ]
    assert count_tokens(docs.limit(0), tokenizer).count() == 0


def test_query_flags_documents_over_the_limit(spark, sample_dir, expected_counts):
    counts = expected_counts(
        collect_by_doc_id(queries.read_table(spark, sample_dir), "text")
    )
    actual = collect_by_doc_id(
        queries.document_token_counts(spark, sample_dir), "n_tokens", "over_limit"
    )
    assert actual == [(count, count > 2048) for count in counts]
