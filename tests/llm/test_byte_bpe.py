"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    generate_unicode_texts,
    collect_by_doc_id,
    generate_random_strings,
    table,
)
from wattloom.llm import byte_bpe, queries
from wattloom.llm.words import TextBatch

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"'''   \n\t\u00a0\u3000strevmld1٣.!é漢😀",
    "the",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.load(
        queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    )


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return lambda texts: [encoding.encode_ordinary(text or "") for text in texts]


def test_pre_tokens_match_reference_regex():
    texts = generate_random_strings(1, TEXT_FRAGMENTS, 20_000, 12)
    batch = TextBatch.of(pa.array(texts))
    pre_tokens = (
        TextBatch(batch.data, np.flatnonzero(byte_bpe.pre_token_boundaries(batch)))
        .to_arrow()
        .to_pylist()
    )
    assert pre_tokens == [
        match.encode() for text in texts for match in regex.findall(PATTERN, text)
    ]


def test_encode_matches_tiktoken_across_characters_and_word_lengths(
    vocabulary, expected_ids
):
    texts = (
        generate_unicode_texts()
        + generate_random_strings(2, "aab", 300, 120)
        + generate_random_strings(3, "etaoinshr", 300, 120)
        + ["-" * 5001]
    )
    batch = TextBatch.of(pa.array(texts))
    assert vocabulary.encode(
        batch, byte_bpe.pre_token_boundaries(batch)
    ).to_pylist() == expected_ids(texts)


@pytest.mark.parametrize(
    ("chunk", "overlap"),
    [(3, 1), (12, 12), (40, 16), (byte_bpe.CHUNK_CHARS, byte_bpe.OVERLAP_CHARS)],
)
def test_token_ids_are_independent_of_chunking_and_decode_losslessly(
    spark, vocabulary, expected_ids, chunk, overlap
):
    texts = (
        EDGE_CASE_TEXTS
        + generate_random_strings(4, TEXT_FRAGMENTS, 1500, 70)
        + [TextGenerator(1).text(chunk * 5), "a😀" * chunk * 2]
    )
    texts += [
        "a" * (3 * chunk + 1),
        " " * (2 * chunk + overlap) + "end",
        "x " * chunk + "y" * overlap,
    ]
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, texts), vocabulary, chunk, overlap
    )
    actual = collect_by_doc_id(
        byte_bpe.decode(encoded_df, vocabulary), "token_ids", "decoded"
    )
    assert actual == list(
        zip(expected_ids(texts), ((text or "").encode() for text in texts))
    )


def test_stitches_prose_chunks_but_not_single_word_chunks(
    spark, vocabulary, expected_ids
):
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    for text, should_stitch in (
        ("We'll see that it's all in step again before long, surely", True),
        ("z" * 60, False),
    ):
        columns = [text[:45], text[3:]], [None, text[3:45]], [text[3:45], None]
        first, second = byte_bpe._encode_chunks(
            broadcast_vocabulary, *map(pa.array, columns)
        ).to_pylist()
        assert (first["stitched"], second["stitched"]) == (should_stitch, True)
        assert not should_stitch or [
            first["token_ids"] + second["token_ids"]
        ] == expected_ids([text])


def test_encode_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, vocabulary, expected_ids
):
    long_text = TextGenerator(2).text(50)
    other_text = TextGenerator(3).text(50)
    rows = [
        (None, long_text),
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (1, other_text),
        (2, "short"),
        (2, "short"),
    ]
    docs = table(spark, "doc_id long, text string", rows).withColumns(
        {"token_ids": lit(1), "chunk": lit(2)}
    )
    actual = collect_by_doc_id(
        byte_bpe.encode(docs, vocabulary, 64, 32), "doc_id", "token_ids"
    )
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *expected_ids([text])) for doc_id, text in rows), key=repr
    )
    assert (
        byte_bpe.decode(byte_bpe.encode(docs.limit(0), vocabulary), vocabulary).count()
        == 0
    )


def test_decode_handles_partial_utf8_and_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    tokens_df = table(
        spark,
        "doc_id long, token_ids array<int>",
        enumerate([[lead_byte_id], None, [], [lead_byte_id, 10**6], [-1], [None]]),
    )
    decoded_df = byte_bpe.decode(tokens_df.withColumn("decoded", lit(0)), vocabulary)
    assert collect_by_doc_id(decoded_df, "decoded") == [
        b"\xc3",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_query_returns_token_id_and_text_digests(spark, sample_dir, expected_ids):
    texts = collect_by_doc_id(queries.read_table(spark, sample_dir), "text")
    assert collect_by_doc_id(
        queries.byte_bpe_round_trip(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )
        for ids, text in zip(expected_ids(texts), texts)
    ]
