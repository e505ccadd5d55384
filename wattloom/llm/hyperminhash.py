"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017) and LSH banding.

Each hash maps to one of 256 buckets and a value between 0 and 1. Each bucket stores its minimum in floating-point form:
6 bits for the count of leading zeros, plus one, and the 10 mantissa bits that follow the first set bit. The register
of an empty bucket is 0. A sketch takes 512 bytes, a quarter of a MinHash signature with as many 64-bit values.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from wattloom.llm.ragged import hash_rows, splitmix64
from wattloom.llm.words import TextBatch

BUCKETS = 256
MANTISSA_BITS = 10

_POINT_BITS = 53


def sketch(hashes: np.ndarray, set_indices: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one row of registers per set from the 64-bit hash and set index of each element."""
    unit_hashes = (hashes >> (64 - _POINT_BITS) | 1) * 2.0**-_POINT_BITS
    bucket_minima = np.ones(num_sets * BUCKETS)
    np.minimum.at(
        bucket_minima,
        set_indices * BUCKETS + (hashes % BUCKETS).astype(np.int64),
        unit_hashes,
    )
    fraction, exponent = np.frexp(bucket_minima)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    return ((1 - exponent).astype(np.uint16) << MANTISSA_BITS | mantissa).reshape(
        num_sets, BUCKETS
    )


def to_binary(registers: np.ndarray) -> pa.Array:
    """Serialise each sketch to one binary value."""
    data = registers.astype("<u2").view(np.uint8).ravel()
    return (
        TextBatch(data, np.arange(len(registers) + 1) * 2 * BUCKETS)
        .to_arrow()
        .cast(pa.binary())
    )


def from_binary(serialised: pa.Array) -> np.ndarray:
    """Deserialise binary sketches into rows of registers."""
    return TextBatch.of(serialised).data.view("<u2").reshape(-1, BUCKETS)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. For a given count of leading zeros, the probability
    that two values get the same register is their joint density times the width of a mantissa step.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    bounds = 2.0 ** -np.arange(32)
    survival_probs = np.exp(-np.outer(left_rate + right_rate, bounds))
    expected_step = (np.diff(survival_probs, axis=1) * bounds[1:]).sum(
        axis=1
    ) / 2**MANTISSA_BITS
    return BUCKETS * expected_step * left_rate * right_rate / (left_rate + right_rate)


def jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count for each pair of non-empty sets."""
    num_matching = np.count_nonzero((left == right) & (left != 0), axis=1)
    num_occupied = np.count_nonzero(left | right, axis=1)
    return (
        num_matching - expected_collisions(left_sizes, right_sizes)
    ) / num_occupied, num_occupied


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest band width with a false negative rate of at most ``miss_rate`` at ``threshold``, or else 1."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


@cache
def _densification_probe_order() -> np.ndarray:
    """Return a matrix whose column ``b`` is the fixed pseudorandom probe sequence used to fill empty bucket ``b``."""
    return np.argsort(
        splitmix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS), axis=0
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones (Shrivastava, 2017), so that short texts do not match on empty bands."""
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in _densification_probe_order():
        if not len(rows):
            break
        fill_values = registers[rows, probe_buckets[buckets]]
        dense[rows, buckets] = fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return an LSH key for each band of ``width`` registers. The key modulo ``BUCKETS`` is the band index."""
    num_bands = BUCKETS // width
    hashes = hash_rows(
        _densify(registers)[:, : num_bands * width].reshape(-1, num_bands, width)
    )
    return (hashes * BUCKETS + np.arange(num_bands, dtype=np.uint64)).view(np.int64)
