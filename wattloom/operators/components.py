"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
increases, and the number of passes grows with the logarithm of the component size, not with its diameter. Each step
uses a salted minimum per node, so the edges of a high-degree node are never collected in a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    stack,
    when,
)

from wattloom.operators.joins import with_group_aggregates
from wattloom.session import discard, stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )
    centre = col("centre")
    min_neighbour = col("least")
    return (
        with_group_aggregates(
            symmetric_edges,
            "centre",
            {"least": (F.min, "neighbour")},
            spread_by="neighbour",
        )
        .filter(col("neighbour") > centre)
        .select(
            col("neighbour").alias("node"), least(min_neighbour, centre).alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    root_changed = col("root") != col("least")
    return with_group_aggregates(
        edges, "node", {"least": (F.min, "root")}, spread_by="root"
    ).select(
        when(root_changed, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        not endpoints.groupBy("end")
        .agg((F.max("points") * count("*")).alias("edges"))
        .filter("edges > 1")
        .count()
    )


def find_component_roots(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked ``node`` to the smallest node (``root``) in its component. Roots themselves are omitted."""
    edges = stage(
        links.filter(col(left) != col(right))
        .select(greatest(left, right).alias("node"), least(left, right).alias("root"))
        .distinct()
    )
    while not _has_converged(edges):
        previous_edges = edges
        edges = stage(_small_star(_large_star(edges)).distinct())
        discard(previous_edges)
    return edges
