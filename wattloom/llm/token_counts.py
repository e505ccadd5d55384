"""Exact token counting without materializing tokens.

Texts are split into chunks, and the tokenizer's transducer processes thousands of them in a vectorized batch. A chunk's
*state map* gives the exit state and emitted token count for each possible entry state. Map composition is associative,
so a prefix scan computes the cumulative count at the end of every chunk in a logarithmic number of steps.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, regexp_extract_all

from wattloom.llm import ragged
from wattloom.llm.chunks import aggregate_chunks, explode_and_repartition, split_by_size
from wattloom.llm.columns import make_arrow_udf
from wattloom.llm.transducer import START_STATE, Transducer, WordTokenizer
from wattloom.llm.words import code_points

CHUNK_CHARS = 192

# Longer texts are split into sections of about this length and distributed across tasks.
SECTION_CHARS = 65_536

# This many preceding characters are almost always enough to predict a chunk's entry state.
_LOOK_BACK = 16


def build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry state index and the token count for each consecutive chunk and entry state.

    Entry states are indexed per chunk, and the first chunk's are all ``START_STATE``. Each map starts with the state
    predicted from the preceding characters. States are added until every exit state of a chunk is an entry state of the
    next. An unpredicted state is run speculatively on a growing number of subsequent chunks, because it recurs in long
    runs of a repeated character.
    """
    chunk_indices = np.arange(len(chunks))
    entry_states = np.full(len(chunks), START_STATE)
    entry_states[1:], _ = transducer.run(entry_states[1:], chunks[:-1, -_LOOK_BACK:])
    entries, exits, counts = maps = np.stack(
        [entry_states, *transducer.run(entry_states, chunks)]
    )[:, :, None]
    lookahead = 1
    while True:
        matches = exits[:-1, :, None] == entries[1:, None, :]
        unmatched = ~matches.any(axis=2)
        sources = np.flatnonzero(unmatched.any(axis=1))
        if not len(sources):
            return np.pad(matches.argmax(axis=2), [(0, 1), (0, 0)]), counts
        source = sources[np.maximum(np.searchsorted(sources, chunk_indices) - 1, 0)]
        rerun_indices = np.flatnonzero(
            (chunk_indices > source) & (chunk_indices <= source + lookahead)
        )
        entry_states = exits[
            source[rerun_indices], unmatched[source[rerun_indices]].argmax(axis=1)
        ]
        entries, exits, counts = maps = np.concatenate([maps, maps[:, :, :1]], axis=2)
        maps[:, rerun_indices, -1] = entry_states, *transducer.run(
            entry_states, chunks[rerun_indices]
        )
        lookahead = min(8 * lookahead, len(chunks))


def cumulative_token_counts(next_states: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk, using a prefix scan that doubles its stride at each step."""
    next_states = next_states.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(next_states):
        entry_indices = next_states[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_indices, axis=1
        )
        next_states[stride:] = np.take_along_axis(
            next_states[stride:], entry_indices, axis=1
        )
        stride *= 2
    return counts[:, 0]


def count_tokens_per_text(
    tokenizer: WordTokenizer, texts: list[str], chunk_chars: int = CHUNK_CHARS
) -> np.ndarray:
    """Count the tokens in each text. Texts are padded with spaces to a chunk boundary so one scan covers the batch."""
    padded = [
        text + " " * (chunk_chars - len(text) % chunk_chars)
        for text in map(tokenizer.symbols, texts)
    ]
    tokenizer.transducer.trim()
    maps = build_state_maps(
        tokenizer.transducer, code_points("".join(padded)).reshape(-1, chunk_chars)
    )
    chunk_offsets = ragged.lengths_to_offsets(
        [len(text) // chunk_chars for text in padded]
    )
    return np.diff(np.pad(cumulative_token_counts(*maps), (1, 0))[chunk_offsets])


def _count_tokens_batch(shared: Broadcast, strings: pa.Array) -> pa.Array:
    return pa.array(count_tokens_per_text(shared.value, strings.to_pylist()))


def count_tokens(
    docs: DataFrame, tokenizer: WordTokenizer, section_chars: int = SECTION_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row. Each special token string counts as one token.

    Long texts are split at whitespace, where the transducer state is known, so their section counts can be summed. Null
    or empty text has zero bytes and zero tokens. Duplicate rows and rows with a null id each produce an output row.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    count_udf = make_arrow_udf(
        spark,
        partial(_count_tokens_batch, spark.sparkContext.broadcast(tokenizer)),
        "long",
    )
    short_df, long_df = split_by_size(docs, section_chars)
    sections_df = explode_and_repartition(
        long_df,
        regexp_extract_all("text", lit(rf"(?s).{{1,{section_chars}}}+[^ \n]*+"), 0),
    )
    return short_df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    ).union(
        aggregate_chunks(
            sections_df, F.sum(octet_length("chunk")), F.sum(count_udf("chunk"))
        )
    )
