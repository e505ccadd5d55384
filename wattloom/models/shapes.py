"""Similarity search and clustering of load shapes: the share of energy used in each of the 24 local hours."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, transform

from wattloom.functions import periods
from wattloom.functions.arrays import array_sum, distance
from wattloom.functions.energy import finite_or_null, is_measured_hour, total
from wattloom.operators.neighbours import nearest_neighbours
from wattloom.schemas import BUCKET_KEY
from wattloom.session import stage
from wattloom.settings import DEFAULTS, Settings

SEED = 7


@dataclass(frozen=True)
class ShapeClusters:
    """Each meter-day's cluster and distance from its centroid, and each cluster's mean shape and size."""

    days: DataFrame
    library: DataFrame


def _compute_load_shapes(
    hourly: DataFrame, group_cols: list[Column | str], settings: Settings
) -> DataFrame:
    """Compute total ``kwh`` and the normalised ``shape`` per group, from measured hours with positive energy."""
    return (
        hourly.filter(is_measured_hour() & (finite_or_null("impep_delta") > 0))
        .withColumn("hour", periods.local_hour("bucket_start", settings.zone))
        .groupBy(*group_cols)
        .agg(
            array(
                *(total("impep_delta", col("hour") == hour) for hour in range(24))
            ).alias("shape")
        )
        .withColumn("kwh", array_sum("shape"))
        .withColumn("shape", transform("shape", lambda energy: energy / col("kwh")))
    )


def find_similar_meters(
    hourly: DataFrame, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each meter's ``k`` nearest neighbours by overall load shape, as candidate sources of a habit day."""
    shapes = _compute_load_shapes(hourly, ["meter_id"], settings).select(
        "meter_id", "shape"
    )
    return nearest_neighbours(shapes, "meter_id", "shape", k)


def _assign_clusters(shapes: DataFrame, max_clusters: int) -> DataFrame:
    # Spark's k-means fails unless initialisation finds k distinct points. Each init step finds at least one more.
    k = shapes.select("shape").distinct().limit(max_clusters).count()
    if k < 2:
        return shapes.withColumn("cluster_no", lit(0))
    features = shapes.withColumn("features", array_to_vector(col("shape")))
    k_means = KMeans(
        k=k,
        initSteps=max_clusters,
        maxIter=20,
        tol=1e-3,
        seed=SEED,
        predictionCol="cluster_no",
    )
    return k_means.fit(features).transform(features)


def cluster_days(
    hourly: DataFrame, max_clusters: int = 8, settings: Settings = DEFAULTS
) -> ShapeClusters:
    """Group meter-days by load shape into at most ``max_clusters`` clusters using k-means."""
    day = periods.bucket_day("bucket_start", settings.zone).alias("bucket_start")
    shapes = stage(_compute_load_shapes(hourly, [day, "meter_id"], settings))
    assigned = _assign_clusters(shapes, max_clusters)

    # Recompute the centroids, because the model's centres come from the second-to-last assignment.
    centroids = stage(
        assigned.groupBy("cluster_no").agg(
            count("*").alias("day_count"),
            array(*(avg(col("shape")[hour]) for hour in range(24))).alias("mean_shape"),
        )
    )
    # Safe to broadcast: there is only one row per cluster.
    days = assigned.join(broadcast(centroids), "cluster_no").select(
        *BUCKET_KEY,
        col("kwh").alias("day_kwh"),
        "cluster_no",
        distance("shape", "mean_shape").alias("distance"),
    )
    return ShapeClusters(days, centroids)
