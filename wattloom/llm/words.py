"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from wattloom.llm.ragged import (
    to_list_array,
    to_struct_array,
    parent_indices_to_offsets,
    lengths_to_offsets,
    ranges,
)

_LAST_LETTER_PLANE = 3


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match a character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def unicode_class(pattern: str) -> np.ndarray:
    """Build a code point lookup table for a letter, digit or whitespace class, using ``tokenizers``' Unicode data."""
    candidates = np.arange(_LAST_LETTER_PLANE + 1 << 16, dtype=np.uint32)
    characters = candidates.tobytes().decode("utf-32-le", "ignore")
    lookup = np.zeros(sys.maxunicode + 1, bool)
    for run, _ in Split(Regex(f"{pattern}+"), "removed", invert=True).pre_tokenize_str(
        characters
    ):
        lookup[code_points(run)] = True
    return lookup


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each maximal run of true values, splitting runs at list boundaries."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    true_runs = np.flatnonzero(mask[boundaries[:-1]])
    return boundaries[true_runs], boundaries[true_runs + 1]


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as concatenated UTF-8 bytes with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBatch:
        """Create a view of an Arrow string array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def first_bytes(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return self.data & 0xC0 != 0x80

    def among(self, lookup: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that match a byte class lookup table."""
        return np.frombuffer(bytearray(self.data).translate(lookup), bool)

    def bytes_in(self, *patterns: str) -> Iterator[np.ndarray]:
        """Yield one mask per Unicode character class, marking every byte of each matching character."""
        non_ascii = np.flatnonzero(self.data >= 0x80)
        characters = code_points(self.data[non_ascii].tobytes().decode())[
            np.cumsum(self.data[non_ascii] >= 0xC0) - 1
        ]
        for lookup in map(unicode_class, patterns):
            mask = self.among(lookup[:256])
            mask[non_ascii] = lookup[characters]
            yield mask

    def words(self, mask: np.ndarray) -> WordBatch:
        """Tokenize the texts, treating each run of bytes selected by ``mask`` as a word."""
        starts, ends = find_true_runs(mask, self.offsets)
        encoded = (
            TextBatch(self.data[mask], lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        offsets = np.searchsorted(starts, self.offsets)
        return WordBatch(
            self, encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, flattened and dictionary-encoded as ``ids`` into a per-batch ``vocabulary``."""

    texts: TextBatch
    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(
        self, size: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start position and word IDs of every sliding window of ``size`` words.

        With ``pad_short``, a text with at least one but fewer than ``size`` words yields one window padded with -1.
        """
        counts = self.counts
        window_counts = np.maximum(counts - size + 1, np.minimum(counts, pad_short))
        text_indices = np.repeat(np.arange(len(counts)), window_counts)
        starts = ranges(self.offsets[:-1], window_counts)
        word_ids = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.ids, (0, size)), size
        )[starts]
        short_texts = np.flatnonzero((window_counts > 0) & (counts < size))
        padded_rows = lengths_to_offsets(window_counts)[short_texts]
        word_ids[padded_rows] = np.where(
            np.arange(size) < counts[short_texts, None], word_ids[padded_rows], -1
        )
        return text_indices, starts, word_ids

    def spans(
        self, starts: np.ndarray, stops: np.ndarray, **extra_fields: np.ndarray
    ) -> pa.ListArray:
        """Convert sorted word ranges to per-text lists of ``start``/``end`` code point offsets and ``extra_fields``."""
        text_indices = self.text_of(starts)
        continuation_offsets = np.flatnonzero(~self.texts.first_bytes())
        text_start, start, end = (
            position - np.searchsorted(continuation_offsets, position)
            for position in (
                self.texts.offsets[text_indices],
                self.byte_starts[starts],
                self.byte_ends[stops - 1],
            )
        )
        fields = to_struct_array(
            start=(start - text_start).astype(np.int32),
            end=(end - text_start).astype(np.int32),
            **extra_fields,
        )
        return to_list_array(
            parent_indices_to_offsets(text_indices, len(self.texts)), fields
        )


def extract_letter_words(strings: pa.Array) -> WordBatch:
    """Extract lowercased runs of letters and combining marks, preserving character positions."""
    texts = TextBatch.of(pc.utf8_lower(strings))
    return texts.words(*texts.bytes_in(r"[\p{L}\p{M}]"))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across batches and processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
