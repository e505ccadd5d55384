"""Tests comparing connected components and nearest neighbours with brute-force results."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.compare import check_neighbour_recall
from tests.rows import collect_records, values
from wattloom.operators.components import find_component_roots
from wattloom.operators.neighbours import nearest_neighbours


def test_finds_component_roots_in_chain_star_and_cycle_graphs(spark):
    nodes = [f"n{i}" for i in Random(5).sample(range(700), 700)]
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, *cycle]),
        ("alone", "alone"),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a string, b string"), "a", "b"
    )
    assert values(roots_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )


def search(spark, vectors: np.ndarray, **options) -> tuple[list[dict], str, dict]:
    points = {f"p{i}": vector for i, vector in enumerate(vectors)}
    points_df = spark.createDataFrame(
        [(point_id, vector.tolist()) for point_id, vector in points.items()],
        "id string, v array<double>",
    )
    return (
        collect_records(nearest_neighbours(points_df, "id", "v", 3, **options)),
        "id",
        points,
    )


@pytest.mark.parametrize("size", [0, 1, 2, 4, 300])
def test_neighbour_search_is_exact_for_small_inputs(spark, size):
    vectors = np.random.default_rng(1).dirichlet(np.ones(24), size)
    assert check_neighbour_recall(*search(spark, vectors), slack=0) == 1


def test_multi_block_search_maintains_recall_with_duplicate_points(spark):
    rng = np.random.default_rng(1)
    dispersed = rng.dirichlet(np.full(24, 5.0), 3000)
    clustered = rng.dirichlet(np.arange(1, 25) * 1e4, 1000)
    duplicates = np.tile(dispersed[0], (2000, 1))
    assert (
        check_neighbour_recall(
            *search(
                spark, np.vstack([dispersed, clustered, duplicates]), block_size=128
            ),
            slack=0.1,
        )
        > 0.95
    )
