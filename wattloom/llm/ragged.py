"""NumPy helpers for ragged arrays stored as flat values. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_to_offsets(parent_indices: np.ndarray, num_lists: int) -> np.ndarray:
    """Convert parent indices to offsets. The values must be sorted by parent index."""
    return lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, or count its true values for boolean input. An empty list sums to 0."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the ``(left, right)`` pairs. Values must be below 2**31."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows, returning a code for each row and the distinct rows in code order."""
    num_rows, num_cols = matrix.shape
    if not num_rows:
        return np.zeros(0, np.int32), matrix
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    encoded = pa.Array.from_buffers(
        pa.binary(num_cols * matrix.itemsize), num_rows, buffers
    ).dictionary_encode()
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1],
        matrix.dtype,
        len(encoded.dictionary) * num_cols,
    )
    return encoded.indices.to_numpy(), distinct.reshape(-1, num_cols)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash along the last axis."""
    hashes = np.zeros(matrix.shape[:-1], np.uint64)
    for column in np.moveaxis(matrix, -1, 0):
        hashes = splitmix64(hashes ^ column.astype(np.uint64))
    return hashes


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flat values of an Arrow list array. Null lists are treated as empty."""
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )
