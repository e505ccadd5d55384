"""Byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk that starts mid-word splits
its first characters incorrectly, but soon resynchronises with the pre-tokenisation of the full text. Adjacent chunks
are stitched at a pre-token boundary of the later chunk, near the end of their overlap. Both can compute that position
from the overlap alone, and the earlier chunk verifies that it has a boundary there too. The first chunk is always
correct, so the rest are correct by induction.

A text that fits in one chunk needs no stitching and is encoded without a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from wattloom.llm import chunks, ragged
from wattloom.llm.columns import make_arrow_udf, with_struct_fields
from wattloom.llm.merges import NO_RANK, merge_word, merge_words
from wattloom.llm.words import TextBatch

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512

# The vocabulary is broadcast, so its file size is capped.
MAX_FILE_BYTES = 64 * 2**20

# Number of trailing pre-tokens in a chunk that may change depending on the text that follows.
_UNSTABLE_TAIL_LENGTH = 3

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_MAX_BULK_MERGE_LENGTH = 48

_ENCODED_CHUNK_SCHEMA = "token_ids array<int>, stitched boolean"


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each token to its merge rank, which is also its id. Every single byte is a token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """Index of mergeable token pairs and their ranks, with a trailing ``NO_RANK`` sentinel for all other pairs."""
        ranks = self.ranks
        merge_ranks = {
            ranks[token[:split_at]] * len(self._tokens) + ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        return pd.Index(list(merge_ranks), np.int64), np.array(
            [*merge_ranks.values(), NO_RANK], np.int32
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pairs
        return ranks[
            pairs.get_indexer(left.astype(np.int64) * len(self._tokens) + right)
        ]

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. An exact vocabulary match takes precedence over BPE merging."""
        vocab_ids = pc.index_in(words, self._tokens).fill_null(-1).to_numpy()
        is_short = pc.binary_length(words).to_numpy() <= _MAX_BULK_MERGE_LENGTH
        known_idx, short_idx, long_idx = map(
            np.flatnonzero,
            (vocab_ids >= 0, (vocab_ids < 0) & is_short, (vocab_ids < 0) & ~is_short),
        )
        byte_ids = np.array(
            [self.ranks[bytes([value])] for value in range(256)], np.int32
        )
        short_words = TextBatch.of(words.take(short_idx))
        long_word_ids = [
            [
                self.ranks[token]
                for token in merge_word(
                    word, lambda pair: self.ranks.get(pair[0] + pair[1])
                )
            ]
            for word in words.take(long_idx).to_pylist()
        ]
        encoded = [
            ragged.to_list_array(np.arange(len(known_idx) + 1), vocab_ids[known_idx]),
            ragged.to_list_array(
                *merge_words(
                    byte_ids[short_words.data], short_words.offsets, self._pair_ranks
                )
            ),
            pa.array(long_word_ids, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([known_idx, short_idx, long_idx]))
        )

    def encode(self, texts: TextBatch, boundaries: np.ndarray) -> pa.ListArray:
        """Encode each text to token ids, given its pre-token boundaries. Each distinct pre-token is merged once."""
        words = TextBatch(texts.data, np.flatnonzero(boundaries))
        dict_encoded = words.to_arrow().dictionary_encode()
        offsets, ids = ragged.unnest(
            self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ragged.to_list_array(
            offsets[np.searchsorted(words.offsets, texts.offsets)], ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
        offsets, ids = ragged.unnest(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        has_unknown = (
            ragged.sum_per_list(
                tokens.is_null().to_numpy(zero_copy_only=False), offsets
            )
            > 0
        )
        token_batch = TextBatch.of(tokens)
        return pc.if_else(
            has_unknown,
            None,
            TextBatch(token_batch.data, token_batch.offsets[offsets]).to_arrow(),
        ).cast(pa.binary())


def pre_token_boundaries(texts: TextBatch) -> np.ndarray:
    r"""Return a boolean mask of the bytes that start a pre-token, plus a trailing true value marking the end.

    Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    data, size = texts.data, len(texts.data)
    is_letter, is_digit, is_space = texts.bytes_in(r"\p{L}", r"\p{N}", r"\s")
    is_text_edge = np.zeros(size + 3, bool)
    is_text_edge[texts.offsets] = True
    is_boundary = is_text_edge[: size + 1].copy()
    for class_mask in (is_letter, is_digit, is_space):
        is_boundary[1:-1] |= class_mask[1:] != class_mask[:-1]

    # Split off the last whitespace character before a word. A space prefixes the word; any other is its own pre-token.
    last_spaces = np.flatnonzero(
        is_space & is_boundary[1:] & ~is_text_edge[1 : size + 1]
    )
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces = last_spaces - is_continuation_byte
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset in range(1, len(contraction)):
            starts = starts[~is_text_edge[starts + offset]]
            starts = starts[data[starts + offset] == contraction[offset]]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True
    return is_boundary


def _last_stable_boundaries(texts: TextBatch, boundaries: np.ndarray) -> np.ndarray:
    """Return the byte offset within each text of the last boundary that appending more text cannot change."""
    positions = np.flatnonzero(boundaries)
    start_idx, end_idx = np.searchsorted(
        positions, [texts.offsets[:-1], texts.offsets[1:]]
    )
    return (
        positions[np.maximum(end_idx - _UNSTABLE_TAIL_LENGTH, start_idx)]
        - texts.offsets[:-1]
    )


def _encode_chunks(shared: Broadcast, *strings: pa.Array) -> pa.StructArray:
    """Encode each chunk between its two stitch points, and flag whether its boundaries align with the next chunk's.

    ``strings`` holds the chunks, their overlaps with the previous chunk (heads) and those with the next (tails).
    """
    texts, heads, tails = map(TextBatch.of, strings)
    boundaries = pre_token_boundaries(texts)
    tail_bytes = np.diff(tails.offsets)
    starts = texts.offsets[:-1] + _last_stable_boundaries(
        heads, pre_token_boundaries(heads)
    )
    stops = (
        texts.offsets[1:]
        - tail_bytes
        + _last_stable_boundaries(tails, pre_token_boundaries(tails))
    )
    is_aligned = boundaries[stops] & (
        stops <= texts.offsets[:-1] + _last_stable_boundaries(texts, boundaries)
    )

    keep_mask = np.ones(len(boundaries), bool)
    keep_mask[ragged.ranges(texts.offsets[:-1], starts - texts.offsets[:-1])] = False
    keep_mask[ragged.ranges(stops, texts.offsets[1:] - stops)] = False
    trimmed_texts = TextBatch(
        texts.data[keep_mask[:-1]], ragged.lengths_to_offsets(stops - starts)
    )
    ids = shared.value.encode(trimmed_texts, boundaries[keep_mask])
    return ragged.to_struct_array(
        token_ids=ids, stitched=is_aligned | (tail_bytes == 0)
    )


def _encode_short(shared: Broadcast, strings: pa.Array) -> pa.ListArray:
    """Encode texts that fit in a single chunk and therefore have no overlaps."""
    empty_overlaps = pa.repeat("", len(strings))
    return _encode_chunks(shared, strings, empty_overlaps, empty_overlaps).field(
        "token_ids"
    )


def _reencode_unstitched(
    shared: Broadcast, id_lists: pa.ListArray, stitched: pa.Array
) -> pa.ListArray:
    """Re-encode texts that failed to stitch, without chunking. The ids of ``stitched`` texts are unchanged."""
    texts = TextBatch.of(shared.value.decode(pc.if_else(stitched, None, id_lists)))
    return pc.if_else(
        stitched,
        id_lists,
        shared.value.encode(texts, pre_token_boundaries(texts)).cast(id_lists.type),
    )


def _encode_with_optional_decode(
    shared: Broadcast,
    to_ids: Callable[..., pa.ListArray],
    and_back: bool,
    *columns: pa.Array,
) -> pa.Array:
    ids = to_ids(shared, *columns)
    return ragged.to_struct_array(
        token_ids=ids, **{"decoded": shared.value.decode(ids)} if and_back else {}
    )


def _decode(shared: Broadcast, id_lists: pa.ListArray) -> pa.StructArray:
    return ragged.to_struct_array(decoded=shared.value.decode(id_lists))


def _add_chunk_overlap(segments: Column, overlap: int) -> Column:
    """Extend each disjoint segment with the start of the next, and attach its head and tail overlaps."""

    def build_chunk(segment: Column, index: Column) -> Column:
        head = when(index > 0, substring(segment, 1, overlap))
        tail = substring(get(segments, index + 1), 1, overlap)
        return struct(
            concat_ws("", segment, tail).alias("text"),
            head.alias("head"),
            tail.alias("tail"),
        )

    return transform(segments, build_chunk)


def _encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int,
    overlap: int,
    and_back: bool,
) -> DataFrame:
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    encode_chunks_udf = make_arrow_udf(
        spark, partial(_encode_chunks, broadcast_vocab), _ENCODED_CHUNK_SCHEMA
    )

    def apply_encoder(
        df: DataFrame, to_ids: Callable[..., pa.ListArray], *columns: str
    ) -> DataFrame:
        return_type = (
            "token_ids array<int>, decoded binary"
            if and_back
            else "token_ids array<int>"
        )
        encode_udf = make_arrow_udf(
            spark,
            partial(_encode_with_optional_decode, broadcast_vocab, to_ids, and_back),
            return_type,
        )
        return df.select("doc_id", inline(array(encode_udf(*columns))))

    short_df, long_df = chunks.split_by_size(docs, chunk_chars + overlap)
    segments = regexp_extract_all(
        "text", lit(rf"(?s).{{1,{chunk_chars}}}+(?:.{{0,{overlap}}}+\z)?"), 0
    )
    chunks_df = chunks.explode_and_repartition(
        long_df.withColumn("cuts", segments), _add_chunk_overlap(col("cuts"), overlap)
    )
    encoded_chunks_df = with_struct_fields(
        chunks_df, encode_chunks_udf("chunk.text", "chunk.head", "chunk.tail")
    )
    ids = col("token_ids")
    stitched = col("stitched")
    reassembled_df = chunks.aggregate_chunks(
        encoded_chunks_df,
        flatten(sort_array(collect_list(struct("number", ids))).token_ids).alias(
            "token_ids"
        ),
        bool_and(stitched).alias("stitched"),
    )
    return apply_encoder(short_df, _encode_short, "text").union(
        apply_encoder(reassembled_df, _reencode_unstitched, "token_ids", "stitched")
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row. Special-token strings are encoded as ordinary text.

    The ids do not depend on the chunk or overlap size. If adjacent chunks fail to align, for example inside a word
    longer than their overlap, the text is re-encoded without chunking. A null or empty text has no tokens.
    Duplicate rows and rows with a null id each produce an output row. Other columns are ignored.
    """
    return _encode_documents(
        docs, vocabulary, chunk_chars, overlap_chars, and_back=False
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    return _encode_documents(
        docs, vocabulary, CHUNK_CHARS, OVERLAP_CHARS, and_back=True
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column with that name.

    The column is binary because a token list may end mid-character. A null or empty list decodes to empty bytes, and
    a list with a null or unknown id decodes to null.
    """
    spark = df.sparkSession
    decode_udf = make_arrow_udf(
        spark,
        partial(_decode, spark.sparkContext.broadcast(vocabulary)),
        "decoded binary",
    )
    return with_struct_fields(df, decode_udf("token_ids"))
