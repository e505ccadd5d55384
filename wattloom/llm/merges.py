"""Byte-pair encoding (BPE): merge the lowest-ranked adjacent pair, leftmost first, until no ranked pair remains."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

from wattloom.llm import ragged

NO_RANK = np.iinfo(np.int32).max

_SINGLE_BYTES = [bytes([value]) for value in range(256)]


def merge_word(
    word: bytes,
    get_rank: Callable[[tuple[bytes, bytes]], int | None],
    suffix: bytes = b"",
) -> list[bytes]:
    """Tokenize one word, appending the end-of-word ``suffix`` to its last byte. A heap keeps long words fast."""
    tokens = [_SINGLE_BYTES[value] for value in word]
    if tokens:
        tokens[-1] += suffix
    prev_idx = list(range(-1, len(tokens)))
    next_idx = list(range(1, len(tokens) + 1))
    heap = [
        (rank, i, pair)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if (rank := get_rank(pair)) is not None
    ]
    heapq.heapify(heap)
    tokens.append(b"")
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = next_idx[left]
        if (tokens[left], tokens[right]) != pair:
            continue
        tokens[left], tokens[right] = pair[0] + pair[1], b""
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        for i in (prev_idx[left], left):
            pair = (tokens[i], tokens[next_idx[i]])
            if pair[0] and pair[1] and (rank := get_rank(pair)) is not None:
                heapq.heappush(heap, (rank, i, pair))
    return [token for token in tokens if token]


def merge_words(
    ids: np.ndarray,
    offsets: np.ndarray,
    get_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a batch of short words, returning offsets and token ids. Each token's id must equal its rank.

    Words with the same token count form a matrix. Each merge moves a row to the matrix with one column fewer.
    """
    lengths = np.diff(offsets)
    width = int(lengths.max(initial=0))
    merged = ids.copy()
    pair_ranks = get_ranks(ids[:-1], ids[1:])
    counts = lengths.copy()
    word_idx = np.zeros(0, np.int64)
    tokens = np.zeros((0, width), np.int32)
    ranks = np.zeros((0, width), np.int32)
    for width in range(width, 0, -1):
        new_word_idx = np.flatnonzero(lengths == width)
        flat_idx = offsets[new_word_idx, None] + np.arange(width)
        word_idx = np.concatenate([word_idx, new_word_idx])
        tokens = np.vstack([tokens, ids[flat_idx]])
        ranks = np.vstack(
            [
                ranks,
                np.pad(
                    pair_ranks[flat_idx[:, :-1]],
                    [(0, 0), (0, 1)],
                    constant_values=NO_RANK,
                ),
            ]
        )

        merge_pos = ranks.argmin(axis=1)
        new_ids = ranks[np.arange(len(word_idx)), merge_pos]
        done = new_ids == NO_RANK
        counts[word_idx[done]] = width
        merged[offsets[word_idx[done], None] + np.arange(width)] = tokens[done]

        keep = ~done[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
        word_idx = word_idx[~done]
        merge_pos = merge_pos[~done]
        new_ids = new_ids[~done]
        tokens = tokens[keep].reshape(len(word_idx), width - 1)
        ranks = ranks[keep].reshape(len(word_idx), width - 1)
        rows = np.arange(len(word_idx))
        tokens[rows, merge_pos], ranks[rows, merge_pos] = new_ids, NO_RANK
        for left in (merge_pos - 1, merge_pos):
            paired = rows[(left >= 0) & (left < width - 2)]
            ranks[paired, left[paired]] = get_ranks(
                tokens[paired, left[paired]], tokens[paired, left[paired] + 1]
            )
    return (
        ragged.lengths_to_offsets(counts),
        merged[ragged.ranges(offsets[:-1], counts)],
    )
