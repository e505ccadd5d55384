"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The half-open range ``[start, stop)``, with the cumulative scores before and after it."""

    start: int
    stop: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the scores in the segment."""
        return self.after - self.before


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal segments with a positive score, from left to right.

    These are the highest-scoring segment and, recursively, the highest-scoring segments on either side of it. Each
    positive score starts a segment, which is merged with earlier ones as long as that increases the sum.
    """
    prefix_sums = np.concatenate(([0], np.cumsum(scores, dtype=np.float64)))
    positives = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    nearest_lower: list[int] = []
    for start, before, after in zip(
        positives.tolist(),
        prefix_sums[positives].tolist(),
        prefix_sums[positives + 1].tolist(),
    ):
        stop, idx = start + 1, len(segments) - 1
        while True:
            while idx >= 0 and segments[idx].before >= before:
                idx = nearest_lower[idx]
            if idx < 0 or segments[idx].after >= after:
                break
            start = segments[idx].start
            before = segments[idx].before
            merge_idx = idx
            idx = nearest_lower[idx]
            del segments[merge_idx:], nearest_lower[merge_idx:]
        segments.append(Segment(start, stop, before, after))
        nearest_lower.append(idx)
    return segments
