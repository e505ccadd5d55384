"""Word shingle sets and the Jaccard similarity threshold for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm import hyperminhash, ragged
from wattloom.llm.words import NOT_SPACE, TextBatch, WordBatch, hash_strings

_PARITY_BYTES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for matching two documents as near-duplicates.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. Words are split on ASCII whitespace and compared ignoring ASCII case. LSH banding has a false
    negative rate of at most ``miss_rate`` for pairs at the threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def band_width(self) -> int:
        """The number of registers per LSH band."""
        return hyperminhash.band_width(self.threshold, self.miss_rate)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def reached_by(
        self, numerator: np.ndarray | Column, denominator: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether ``numerator / denominator`` is at least the threshold, using integer arithmetic."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that matches a set of ``size`` shingles, given ``overlap`` shared ones."""
        return (
            overlap * self._ratio.denominator // self._ratio.numerator + overlap - size
        )


def split_words(strings: pa.Array) -> WordBatch:
    """Split a batch of texts into words, as defined by :class:`SimilarityConfig`."""
    texts = TextBatch.of(pc.ascii_lower(strings))
    return texts.words(texts.among(NOT_SPACE))


def build_shingle_sets(
    words: WordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets and members of each text's set of shingle ids, and the word ids of each shingle."""
    text_indices, _, windows = words.windows(shingle_size, pad_short=True)
    shingle_ids, shingles = ragged.factorize_rows(windows)
    text_indices, members = ragged.distinct_pairs(text_indices, shingle_ids)
    return (
        ragged.parent_indices_to_offsets(text_indices, len(words.texts)),
        members,
        shingles,
    )


def build_hashed_shingle_sets(
    strings: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sets like :func:`build_shingle_sets`, but return shingle hashes that are stable across batches."""
    words = split_words(strings)
    offsets, members, shingles = build_shingle_sets(words, shingle_size)
    return (
        offsets,
        members,
        ragged.hash_rows(np.pad(hash_strings(words.vocabulary), (0, 1))[shingles]),
    )


def build_bitmaps(offsets: np.ndarray, hashes: np.ndarray, width: int) -> pa.Array:
    """Build a ``width``-byte bitmap per set by XORing one bit per member (Sandes et al., "Bitmap Filter", 2020)."""
    num_sets, (byte, bit) = len(offsets) - 1, np.divmod(
        (hashes % (8 * width)).astype(np.int64), 8
    )
    bitmaps = np.zeros(num_sets * width, np.uint8)
    np.bitwise_xor.at(
        bitmaps,
        ragged.offsets_to_parent_indices(offsets) * width + byte,
        (1 << bit).astype(np.uint8),
    )
    return (
        TextBatch(bitmaps, np.arange(num_sets + 1) * width).to_arrow().cast(pa.binary())
    )


def parities(similarity: SimilarityConfig, strings: pa.Array) -> pa.Array:
    """Return the parity bitmap of each text's shingle set. See :func:`build_bitmaps`."""
    offsets, members, hashes = build_hashed_shingle_sets(
        strings, similarity.shingle_words
    )
    return build_bitmaps(offsets, hashes[members], _PARITY_BYTES)


def difference_lower_bounds(
    parity_bitmaps: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each pair's symmetric difference size. Shared shingles cancel out in :func:`parities`."""
    bitmaps = (
        TextBatch.of(parity_bitmaps)
        .data.view(np.uint64)
        .reshape(len(parity_bitmaps), -1)
    )
    return np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1, dtype=np.int64)
