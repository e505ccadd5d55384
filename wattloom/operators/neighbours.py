"""Approximate nearest neighbour search using randomly rotated space-filling curves.

Points that are close in space are often close on a Z-order curve, and neighbours missed by one curve are likely to be
found on another with a different rotation and shift (Liao, Lopez and Leutenegger, ICDE 2001). Spark sorts the points
along several curves. Each point is compared with the others in its fixed-size block, and the nearest candidates across
all curves are kept.

The cost per point is independent of local density, so a large share of near-duplicate points causes neither task skew
nor a quadratic number of pairs. Reported distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
)

from wattloom.session import stage

BLOCK_SIZE = 1024
CURVES = 24

_BLOCKS_PER_TASK = 256

_CANDIDATES_SCHEMA = "id string, neighbour_id string, distance double"

Batches = Iterator[pd.DataFrame]


def _make_z_order_encoder(
    bits: int = 12,
) -> Callable[[pd.Series, pd.Series], pd.Series]:
    """Build a function that maps curve IDs and vectors (with norm at most 1) to binary Z-order sort keys."""

    def encode(curves: pd.Series, vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors.to_numpy())
        curve_ids = curves.to_numpy()
        dimensions = points.shape[1]
        cells = np.empty(points.shape, dtype=np.uint16)
        for curve_id in np.unique(curve_ids):
            rng = np.random.default_rng(curve_id)
            rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
            scaled_points = (
                points[curve_ids == curve_id] @ rotation
                + 1
                + rng.uniform(0, 2, dimensions)
            ) / 4
            cells[curve_ids == curve_id] = np.clip(
                scaled_points * 2**bits, 0, 2**bits - 1
            )
        interleaved = np.hstack([(cells >> bit) & 1 for bit in reversed(range(bits))])
        return pd.Series(
            [row.tobytes() for row in np.packbits(interleaved.astype(bool), axis=1)]
        )

    return encode


def _make_block_search(count: int, block_size: int) -> Callable[[Batches], Batches]:
    """Build a function that finds each point's ``count`` nearest neighbours within its block of a sorted partition."""

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id")
        ids = block["id"].to_numpy()
        points = np.stack(block["vector"].to_numpy())
        centred = points - points.mean(axis=0)
        # Squared distances, minus a per-row constant that does not affect the ranking.
        scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(scores, np.inf)
        row_indices = np.arange(len(ids))
        neighbour_indices = []
        for _ in range(min(count, len(ids) - 1)):
            neighbour_indices.append(scores.argmin(axis=1))
            scores[row_indices, neighbour_indices[-1]] = np.inf
        left = np.tile(row_indices, len(neighbour_indices))
        right = np.array(neighbour_indices, dtype=int).ravel()
        distances = np.linalg.norm(points[left] - points[right], axis=1)
        return pd.DataFrame(
            {"id": ids[left], "neighbour_id": ids[right], "distance": distances}
        )

    def search_partition(batches: Batches) -> Batches:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pd.concat([buffer, batch])
            # Merge the remainder into the last block so that no block is too small to yield good neighbours.
            while len(buffer) >= 2 * block_size:
                yield search_block(buffer.iloc[:block_size])
                buffer = buffer.iloc[block_size:]
        if buffer is not None:
            yield search_block(buffer)

    return search_partition


def nearest_neighbours(
    points: DataFrame,
    id_column: str,
    vector_column: str,
    count: int,
    block_size: int = BLOCK_SIZE,
    num_curves: int = CURVES,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each point.

    Each output row has a ``neighbour_id``, its ``distance`` and its 1-based rank in ``place``.

    IDs must be unique strings and vectors must have a norm of at most 1. On each of the ``num_curves`` curves, a point
    is compared with about ``block_size`` others, regardless of input size. Increasing either parameter improves
    accuracy at a proportional cost.
    """
    points = stage(
        points.select(col(id_column).alias("id"), col(vector_column).alias("vector"))
    )
    num_partitions = num_curves * (
        points.count() // (block_size * _BLOCKS_PER_TASK) + 1
    )
    position = pandas_udf(_make_z_order_encoder(), "binary")("curve", "vector")
    encoded = points.withColumn(
        "curve", explode(lit(list(range(num_curves))))
    ).withColumn("position", position)
    sort_keys = ["curve", "position", "id"]
    points = (
        encoded.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("id", "vector")
    )

    candidates = points.mapInPandas(
        _make_block_search(count, block_size), _CANDIDATES_SCHEMA
    )
    # Each point has at most count * num_curves candidates.
    top_k = F.slice(
        sort_array(collect_set(struct("distance", "neighbour_id"))), 1, count
    )
    return (
        candidates.groupBy(col("id").alias(id_column))
        .agg(top_k.alias("best"))
        .select(id_column, posexplode("best"))
        .select(
            id_column,
            (col("pos") + 1).alias("place"),
            "col.neighbour_id",
            "col.distance",
        )
    )
