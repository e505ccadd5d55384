"""Tests for k-means with vantage-point trees, checked against a brute-force nearest-centroid search."""

import math
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from wattloom.llm import queries
from wattloom.llm.clustering import cluster_vectors
from wattloom.llm.vantage_tree import VantageTree


def nearest(point, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )[::-1]


def reference_kmeans(rows, clusters, dimensions, iterations):
    """Return the centroids and (id, cluster, distance) for each valid row, using arbitrary-precision integers."""
    points = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    seed_candidates = sorted(
        points,
        key=lambda row: (
            row[0] is None,
            sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    centroids = [point for _, point in seed_candidates[:clusters]]
    for _ in range(iterations):
        members_by_cluster = [[] for _ in centroids]
        for _, point in points:
            members_by_cluster[nearest(point, centroids)[0]].append(point)
        centroids = [
            [sum(axis) // len(members) for axis in zip(*members)] or centroid
            for members, centroid in zip(members_by_cluster, centroids)
        ]
    return centroids, [(vec_id, *nearest(point, centroids)) for vec_id, point in points]


def create_vectors_df(spark, rows):
    ids = [row[0] for row in rows]
    embeddings = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def assert_matches_reference(df, rows, clusters, dimensions, iterations=3):
    expected_centroids, expected_assignments = reference_kmeans(
        rows, clusters, dimensions, iterations
    )
    result = cluster_vectors(df, clusters, dimensions, iterations)
    assert result.centroids.tolist() == expected_centroids
    assert sorted(map(tuple, result.assignments.collect()), key=repr) == sorted(
        expected_assignments, key=repr
    )
    return result


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 6), (2, 3), (3, 2), (64, 20), (2, 10**9)]
)
@pytest.mark.parametrize("count", [1, 2, 3, 4, 16, 57, 300])
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    count, dimensions, spread
):
    rng = np.random.default_rng(count)
    centroids, points = (
        rng.integers(-spread, spread, (size, dimensions)) for size in (count, 400)
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    result = VantageTree.over(centroids).nearest(points)
    assert (result.cluster == distances.argmin(axis=1)).all() and (
        result.distance == distances.min(axis=1)
    ).all()


def test_collinear_tie_breaking_is_robust_to_sqrt_rounding():
    steps = np.random.default_rng(0).permutation(200)
    direction = np.array([1_000_003, 999_331, 7])
    result = VantageTree.over(2 * steps[:, None] * direction).nearest(
        (2 * np.arange(199) + 1)[:, None] * direction
    )
    cluster_ids = np.argsort(steps)
    assert (result.cluster == np.minimum(cluster_ids[:-1], cluster_ids[1:])).all()


def test_search_prunes_most_centroids_on_low_rank_data():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-300, 300, (2000, 3)) @ rng.integers(-5, 5, (3, 64))
    points = centroids[rng.integers(0, 2000, 500)] + rng.integers(-9, 9, (500, 64))
    assert VantageTree.over(centroids).nearest(points).compared.mean() < 2000 / 20


def test_clusters_match_brute_force_with_edge_cases_and_conflicting_columns(spark):
    rows = list(
        enumerate((np.random.default_rng(2).integers(-4, 4, (300, 3)) / 100).tolist())
    )
    rows += [
        (None, [1.0, 2.0, 3.0]),
        (None, [0.0, -0.0, -1e-9]),
        (7, [9.0, 9.0, 9.0]),
        *[(8, [0.5, 0.5, 0.5])] * 150,
    ]
    rows += [
        (400, None),
        (401, []),
        (402, [1.0, 2.0]),
        (403, [1.0] * 4),
        (404, [1.0, None, 1.0]),
    ]
    rows += [
        (405, [math.nan, 0.0, 0.0]),
        (406, [0.0, -math.inf, 0.0]),
        (407, [2e7, 0.0, 0.0]),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("point", "cluster", "distance", "draw")
    }
    result = assert_matches_reference(
        create_vectors_df(spark, rows).repartition(6).withColumns(conflicting_columns),
        rows,
        clusters=16,
        dimensions=3,
    )
    summary = result.clusters().collect()
    assert sum(row.size for row in summary) == 454
    assert {row.inertia for row in summary} == {
        sum(row.cluster_inertia for row in summary)
    }


def test_duplicate_initial_centroids_preserve_empty_clusters(spark):
    rows = [(vec_id, [0.25, -0.25]) for vec_id in range(5)]
    result = assert_matches_reference(
        create_vectors_df(spark, rows), rows, clusters=16, dimensions=2
    )
    assert [row.size for row in result.clusters().collect()] == [5, 0, 0, 0, 0]


def test_returns_no_clusters_without_valid_vectors(spark, tmp_path):
    for index, rows in enumerate(([], [(1, None)])):
        create_vectors_df(spark, rows).write.parquet(
            f"{tmp_path}/{index}/embeddings.parquet"
        )
        assert queries.embedding_clusters(spark, f"{tmp_path}/{index}").collect() == []


def test_rejects_inputs_too_large_for_exact_computation(spark):
    with pytest.raises(Exception, match="vector 1 is too long"):
        cluster_vectors(
            create_vectors_df(spark, [(1, [1e30])]), clusters=2, dimensions=1
        )
    with pytest.raises(ValueError):
        cluster_vectors(create_vectors_df(spark, []), clusters=10**6, dimensions=64)


def test_query_matches_sql_and_brute_force(spark, sample_dir):
    result_df = queries.embedding_clusters(spark, sample_dir)
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert_same_rows(
        result_df, connection.sql(queries.EMBEDDING_CLUSTERS_SQL).to_arrow_table()
    )
    _, expected_assignments = reference_kmeans(
        connection.sql("SELECT vec_id, embedding FROM embeddings").fetchall(), 16, 64, 3
    )
    assert sorted(
        result_df.select("vec_id", "cluster", "distance").collect()
    ) == sorted(expected_assignments)
