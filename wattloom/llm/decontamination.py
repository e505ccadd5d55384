"""Detect and remove benchmark contamination in a training corpus.

The hashes of all benchmark word windows (n-grams) are broadcast. Each task hashes the windows of its documents, looks
them up, and verifies every match word by word, so hash collisions cause no false positives. The corpus is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattloom.llm import ragged
from wattloom.llm.columns import make_arrow_udf, pack_rows, sanitised_text
from wattloom.llm.words import TextBatch, WordBatch, byte_class, find_true_runs
from wattloom.session import discard, stage

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The resulting index is about ten times as large.
BLOCK_BYTES = 16 * 2**20

# After ASCII lowercasing, a word is a run of ASCII digits, a-z and non-ASCII characters.
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_HITS_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " spans: array<struct<start: int, end: int, first_word: long, n_words: long>>>"
)
_ITEM_GROUPS = 1024


def _split_words(strings: pa.Array) -> WordBatch:
    texts = TextBatch.of(pc.ascii_lower(strings))
    return texts.words(texts.among(_WORD_BYTES))


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index from distinct word windows, sorted by hash, to the benchmark items that contain them."""

    vocabulary: pa.Array
    windows: np.ndarray
    lengths: np.ndarray
    hashes: pd.Index
    hash_offsets: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, size: int) -> _WindowIndex:
        words = _split_words(block["text"].combine_chunks())
        text_indices, _, all_windows = words.windows(size, pad_short=True)
        window_codes, windows = ragged.factorize_rows(all_windows)
        hashes = ragged.hash_rows(windows)
        order = np.argsort(hashes)
        distinct_hashes, hash_counts = np.unique(hashes, return_counts=True)
        item_ids = (
            block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        window_indices, item_indices = ragged.distinct_pairs(
            np.argsort(order)[window_codes], item_ids.indices.to_numpy()[text_indices]
        )
        return cls(
            vocabulary=words.vocabulary,
            windows=windows[order],
            lengths=np.unique((windows >= 0).sum(axis=1)),
            hashes=pd.Index(distinct_hashes),
            hash_offsets=ragged.lengths_to_offsets(hash_counts),
            item_ids=item_ids.dictionary,
            items=item_indices.astype(np.int32),
            item_offsets=ragged.parent_indices_to_offsets(window_indices, len(windows)),
        )

    def occurrences(self, words: WordBatch) -> np.ndarray:
        """Return the start word, exclusive end word and window index of every verified match, as three rows."""
        ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        run_starts, run_ends = find_true_runs(ids >= 0, words.offsets)
        size = self.windows.shape[1]
        all_windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(ids, (0, size)), size
        )
        matches = [np.zeros((3, 0), np.int64)]
        for length in self.lengths:
            starts = ragged.ranges(
                run_starts, np.maximum(run_ends - run_starts - length + 1, 0)
            )
            candidates = all_windows[starts]
            candidates[:, length:] = -1
            slots = self.hashes.get_indexer(ragged.hash_rows(candidates))
            hash_matches = np.flatnonzero(slots >= 0)
            hash_matches, window_indices = _explode_positions(
                hash_matches, slots[hash_matches], self.hash_offsets
            )
            is_verified = (
                candidates[hash_matches] == self.windows[window_indices]
            ).all(axis=1)
            starts = starts[hash_matches[is_verified]]
            matches.append(
                np.stack([starts, starts + length, window_indices[is_verified]])
            )
        return np.hstack(matches)

    def items_by_text(
        self, text_indices: np.ndarray, windows: np.ndarray, text_count: int
    ) -> pa.ListArray:
        """Return, for each text, the ids of the benchmark items that contain any of its matched windows."""
        text_indices, positions = _explode_positions(
            *ragged.distinct_pairs(text_indices, windows), self.item_offsets
        )
        text_indices, item_indices = ragged.distinct_pairs(
            text_indices, self.items[positions]
        )
        return ragged.to_list_array(
            ragged.parent_indices_to_offsets(text_indices, text_count),
            self.item_ids.take(item_indices),
        )


def _explode_positions(
    labels: np.ndarray, list_indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode the selected lists into parallel arrays of repeated labels and flat element positions."""
    lengths = offsets[list_indices + 1] - offsets[list_indices]
    return np.repeat(labels, lengths), ragged.ranges(offsets[list_indices], lengths)


def _scan_benchmark_block(
    shared: Broadcast, strings: pa.Array, earlier: pa.ListArray
) -> pa.StructArray:
    """Match texts against one benchmark block and merge the hits with the spans from earlier blocks."""
    words = _split_words(strings)
    match_starts, match_ends, windows = shared.value.occurrences(words)
    hit_mask = ragged.interval_mask(len(words.ids), match_starts, match_ends)
    offsets, spans = ragged.unnest(earlier)
    span_starts = (
        words.offsets[ragged.offsets_to_parent_indices(offsets)]
        + spans.field("first_word").to_numpy()
    )
    hit_mask[ragged.ranges(span_starts, spans.field("n_words").to_numpy())] = True
    starts, ends = find_true_runs(hit_mask, words.offsets)
    first_word = starts - words.offsets[words.text_of(starts)]
    return ragged.to_struct_array(
        n_words=words.counts,
        n_hit=ragged.sum_per_list(hit_mask, words.offsets),
        item_ids=shared.value.items_by_text(
            words.text_of(match_starts), windows, len(strings)
        ),
        spans=words.spans(starts, ends, first_word=first_word, n_words=ends - starts),
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more tables, each exceeding ``block_bytes`` by at most its last item."""
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    items_df = (
        benchmark.select(col("item_id").cast("string"), sanitised_text().alias("text"))
        .distinct()
        .withColumns(
            {
                "size": item_bytes,
                "group": pmod(xxhash64("item_id", "text"), _ITEM_GROUPS),
            }
        )
    )
    group_starts, total_bytes = [0] * _ITEM_GROUPS, 0
    for group, group_bytes in sorted(items_df.groupBy("group").sum("size").collect()):
        group_starts[group], total_bytes = total_bytes, total_bytes + group_bytes
    offset_in_group = F.sum("size").over(
        Window.partitionBy("group").orderBy("item_id", "text")
    ) - col("size")
    block = floor(
        (get(lit(np.array(group_starts)), col("group").cast("int")) + offset_in_group)
        / block_bytes
    )
    blocks_df = items_df.select("item_id", "text", block.alias("block"))
    for block_index in range(total_bytes // block_bytes + 1):
        yield blocks_df.where(col("block") == block_index).toArrow()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``benchmark`` (``item_id``, ``text``).

    Matching ignores ASCII case, spacing and punctuation. A window is ``window_words`` consecutive words of an item,
    or the whole item if it is shorter. A document word counts as a hit if it falls inside a matched window. The
    following columns are added, replacing any with the same name:

    - ``n_words`` and ``n_hit``: the total and matched word counts of the document.
    - ``item_ids``: the ids of the items with a matched window, as sorted strings.
    - ``spans``: the runs of matched words, with ``start`` and ``end`` in code points (zero-based, end exclusive).

    A null or empty text has no words, in either input. An item with a null id produces hits but is not listed, and
    duplicate items count once. Each row of ``docs`` produces one row, whatever its id. An empty benchmark has no hits.

    A benchmark larger than ``block_bytes`` is broadcast in blocks, each requiring another pass over the corpus.
    The result does not depend on the block size, and at most two copies of the corpus are staged at a time.
    Even a very long text is scanned in a single task, without chunking.
    """
    spark = docs.sparkSession
    hits = col("hits")
    annotated_df = docs.select(
        struct("*").alias("row"), lit(None).cast(_HITS_SCHEMA).alias("hits")
    )
    staged_df = None
    for block_index, block in enumerate(_blocks(benchmark, block_bytes)):
        if block_index:
            annotated_df = stage(annotated_df)
            if staged_df is not None:
                discard(staged_df)
            staged_df = annotated_df
        broadcast_index = spark.sparkContext.broadcast(
            _WindowIndex.of(block, window_words)
        )
        scan_udf = make_arrow_udf(
            spark, partial(_scan_benchmark_block, broadcast_index), _HITS_SCHEMA
        )
        item_ids = array_compact(
            array_union(hits.item_ids, coalesce("earlier_items", array()))
        )
        annotated_df = (
            annotated_df.select("row", "row.text", "hits")
            .select(
                "row",
                hits.item_ids.alias("earlier_items"),
                scan_udf(sanitised_text(), hits.spans).alias("hits"),
            )
            .select(
                "row", hits.withField("item_ids", sort_array(item_ids)).alias("hits")
            )
        )
    passthrough_fields = col("row").dropFields(*annotated_df.select("hits.*").columns)
    return annotated_df.select(
        passthrough_fields.alias("row"), explode(array(hits)).alias("hits")
    ).select("row.*", "hits.*")


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` with no hits, unchanged. See ``find_contamination`` for options and edge cases."""
    return (
        find_contamination(pack_rows(docs), benchmark, **options)
        .where(col("n_hit") == 0)
        .select("row.*")
    )


def _remove_spans(strings: pa.Array, span_lists: pa.ListArray) -> pa.Array:
    def remove_from_text(text: str, spans: list[dict]) -> str:
        bounds = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            len(text),
        ]
        return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

    return pa.array(
        map(
            remove_from_text, strings.fill_null("").to_pylist(), span_lists.to_pylist()
        ),
        pa.string(),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove contaminated spans from ``text``. A null text stays null, and other columns are unchanged.

    Removing a span makes the words around it adjacent, which can create a new match if one item was quoted inside
    another. Modified texts are therefore rescanned and dropped if they still match, so the result has no hits.
    """
    row = col("row")
    text = col("text")
    is_contaminated = col("n_hit") > 0
    cleaned_text = make_arrow_udf(docs.sparkSession, _remove_spans, "string")(
        when(is_contaminated, sanitised_text()), "spans"
    )
    cleaned_df = find_contamination(pack_rows(docs), benchmark, **options).select(
        row, when(is_contaminated, cleaned_text).alias("text")
    )
    updated_row = when(text.isNull(), row).otherwise(row.withField("text", text))
    return remove_contaminated_documents(cleaned_df, benchmark, **options).select(
        inline(array(updated_row))
    )
