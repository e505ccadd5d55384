"""K-means over integer-quantised embeddings, so results are reproducible across runs and Spark clusters.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Every task assigns its vectors and
pre-aggregates them by cluster, so an iteration shuffles one partial sum per task and cluster, and skewed cluster sizes
add no cost. The vectors themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    floor,
    forall,
    format_string,
    lit,
    posexplode,
    raise_error,
    sha2,
    sqrt,
    transform,
    when,
)

from wattloom.functions.arrays import array_sum
from wattloom.llm import ragged
from wattloom.llm.columns import (
    make_arrow_udf,
    configure_python_tasks,
    with_struct_fields,
)
from wattloom.llm.vantage_tree import VantageTree
from wattloom.session import discard, stage

# Centroids are collected and broadcast, so their total number of components is capped (64 MB).
MAX_CENTROID_VALUES = 2**23

# Limit on the vector norm, so that the squared distance between two vectors fits in 64 bits.
MAX_LENGTH = 1.5e9

# Maximum number of candidate centroid components that a search holds in memory at once.
_MAX_BATCH_VALUES = 2**20


@dataclass(frozen=True)
class Clustering:
    """The result of :func:`cluster_vectors`.

    Attributes:
        centroids: Integer matrix with one row per cluster.
        assignments: ``vec_id``, ``cluster`` and squared ``distance`` of every valid vector.
    """

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return each ``cluster`` with its ``centroid``, ``size`` and ``cluster_inertia``, plus total ``inertia``."""
        sizes, inertia = np.zeros((2, len(self.centroids)), np.int64)
        for cluster, *totals in (
            self.assignments.groupBy("cluster")
            .agg(count("*"), F.sum("distance"))
            .collect()
        ):
            sizes[cluster], inertia[cluster] = totals
        summary = {
            "cluster": np.arange(len(sizes), dtype=np.int32),
            "centroid": _as_lists(self.centroids),
            "size": sizes,
            "cluster_inertia": inertia,
            "inertia": np.full(len(sizes), sum(inertia.tolist()), np.int64),
        }
        return self.assignments.sparkSession.createDataFrame(pa.table(summary))


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    return ragged.to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _as_matrix(lists: pa.ListArray, dimensions: int) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def quantise(vectors: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``point`` for each valid ``embedding``, quantising components as ``floor(scale * x)``.

    A vector is valid if it has exactly ``dimensions`` components, none of them null, NaN or infinite. If its scaled
    norm exceeds ``MAX_LENGTH``, distances could overflow, so the job fails with an error asking for a smaller scale.
    """
    embedding = col("embedding").cast("array<double>")
    is_valid = (F.size(embedding) == dimensions) & forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    within_limit = (
        sqrt(array_sum(transform(embedding, lambda x: x * x))) * scale <= MAX_LENGTH
    )
    overflow_error = raise_error(
        format_string(
            "vector %s is too long for exact distances; lower the scale", "vec_id"
        )
    )
    point = when(
        within_limit, transform(embedding, lambda x: floor(x * scale).cast("int"))
    ).otherwise(overflow_error)
    return vectors.filter(is_valid).select("vec_id", point.alias("point"))


def _init_centroids(
    points: DataFrame, clusters: int, dimensions: int, seed: int
) -> np.ndarray:
    """Select the points with the smallest hashes of ``<seed>:<vec_id>`` as the initial centroids."""
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    # Stage before collecting, so the per-partition top-k rows are merged on an executor instead of the driver.
    sample_df = stage(
        points.select(sample_key.alias("draw"), "point")
        .orderBy(asc_nulls_last("draw"), "point")
        .limit(clusters)
    )
    rows = sorted(
        (row.draw is None, row.draw, row.point) for row in sample_df.collect()
    )
    discard(sample_df)
    return np.array([point for *_, point in rows], np.int64).reshape(-1, dimensions)


def _search_in_batches(
    tree: VantageTree, points: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield vectors with their nearest clusters and distances, in batches to bound memory use."""
    dimensions = tree.centroids.shape[1]
    batch_size = max(_MAX_BATCH_VALUES // (dimensions * tree.members.shape[1]), 1)
    for start in range(0, len(points), batch_size):
        vectors = _as_matrix(points[start : start + batch_size], dimensions)
        nearest = tree.nearest(vectors)
        yield vectors, nearest.cluster, nearest.distance


def _sum_by_cluster(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = shared.value
    totals = np.zeros_like(tree.centroids)
    sizes = np.zeros(len(tree.centroids), np.int64)
    for batch in batches:
        for vectors, clusters, _ in _search_in_batches(tree, batch["point"]):
            counts = np.bincount(clusters, minlength=len(sizes))
            totals += ragged.sum_per_list(
                vectors[np.argsort(clusters)], ragged.lengths_to_offsets(counts)
            )
            sizes += counts
    non_empty = np.flatnonzero(sizes)
    yield pa.record_batch(
        {
            "cluster": non_empty,
            "size": sizes[non_empty],
            "totals": _as_lists(totals[non_empty]),
        }
    )


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its vectors, rounded down. Empty clusters keep their centroid."""
    broadcast_tree = points.sparkSession.sparkContext.broadcast(
        VantageTree.over(centroids)
    )
    sums = (
        points.select("point")
        .mapInArrow(
            partial(_sum_by_cluster, broadcast_tree),
            "cluster long, size long, totals array<long>",
        )
        .select("cluster", "size", posexplode("totals").alias("axis", "total"))
        .groupBy("cluster", "axis")
        .agg(F.sum("total"), F.sum("size"))
        .toArrow()
    )
    broadcast_tree.destroy()
    cluster, axis, total, size = (column.to_numpy() for column in sums.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, axis] = total // size
    return new_centroids


def _find_nearest_centroids(shared: Broadcast, points: pa.ListArray) -> pa.StructArray:
    batches = _search_in_batches(shared.value, points)
    return pa.concat_arrays(
        [
            ragged.to_struct_array(cluster=cluster, distance=distance)
            for _, cluster, distance in batches
        ]
    )


def assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest ``cluster`` and its squared ``distance`` to points from :func:`quantise`.

    Both columns are null if there are no centroids.
    """
    spark = points.sparkSession
    return_type = "struct<cluster: int, distance: long>"
    if not len(centroids):
        return with_struct_fields(points, lit(None).cast(return_type))
    find_nearest = partial(
        _find_nearest_centroids,
        spark.sparkContext.broadcast(VantageTree.over(centroids)),
    )
    return with_struct_fields(
        points, make_arrow_udf(spark, find_nearest, return_type)("point")
    )


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    scale: float = 64,
    seed: int = 1,
) -> Clustering:
    """Run k-means on ``embedding`` for up to ``rounds`` iterations, then assign each ``vec_id`` to its final cluster.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order. Distance
    ties go to the lowest cluster id, and an empty cluster keeps its centroid. Iteration stops early on convergence,
    which does not affect the result.

    Vectors that :func:`quantise` rejects, such as null or empty ones, are dropped. Every other row is counted and
    assigned, including duplicates and rows with a null id. During initialisation, null ids sort last and rows with the
    same id are ordered by their components, ascending. With fewer vectors than ``clusters``, every vector becomes a
    centroid, and an empty input has no centroids. Other columns are ignored.
    """
    if (
        min(clusters, dimensions, scale) <= 0
        or clusters * dimensions > MAX_CENTROID_VALUES
    ):
        raise ValueError(
            f"need a positive scale, and from 1 to {MAX_CENTROID_VALUES} components in all centroids"
        )
    configure_python_tasks(vectors.sparkSession)
    points = stage(quantise(vectors, dimensions, scale))
    centroids = _init_centroids(points, clusters, dimensions, seed)
    for _ in range(rounds if len(centroids) else 0):
        previous_centroids = centroids
        centroids = _update_centroids(points, centroids)
        if np.array_equal(previous_centroids, centroids):
            break
    assignments = stage(assign_clusters(points, centroids).drop("point"))
    discard(points)
    return Clustering(centroids, assignments)
