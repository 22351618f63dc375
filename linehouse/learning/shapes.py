"""Cluster price series by the shape of their movement using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    max_by,
    min_by,
)

from linehouse.analytics.movement import with_previous_odds
from linehouse.functions.prices import implied_probability
from linehouse.schemas import SERIES_KEYS
from linehouse.session import checkpoint_with_metrics
from linehouse.sources.tables import Store, Table

FEATURES = ("drift", "swing", "largest_step")
CLUSTERS = Table(
    "clusters",
    {"cluster_id": "int", **dict.fromkeys(FEATURES, "double"), "n_series": "bigint"},
)

_SHAPES_PER_TASK = 250_000
_MAX_ITERATIONS = 300


def compute_line_shapes(snapshots: DataFrame, min_quotes: int = 3) -> DataFrame:
    """Compute the net change, range and largest single step in implied probability for each series."""
    return (
        with_previous_odds(snapshots)
        .groupBy(*SERIES_KEYS)
        .agg(
            (
                max_by(implied_probability(), "snapshot_time")
                - min_by(implied_probability(), "snapshot_time")
            ).alias("drift"),
            (F.max(implied_probability()) - F.min(implied_probability())).alias(
                "swing"
            ),
            F.max(
                F.abs(implied_probability() - implied_probability("previous_odds"))
            ).alias("largest_step"),
            count("*").alias("n_quotes"),
        )
        .filter(col("n_quotes") >= min_quotes)
        .drop("n_quotes")
    )


def cluster_lines(snapshots: DataFrame, store: Store, k: int = 5) -> DataFrame:
    """Assign each line a ``cluster_id``, numbered by ascending drift, and save the centroids and cluster sizes."""
    return cluster_shapes(compute_line_shapes(snapshots), store, k)


def cluster_shapes(shapes: DataFrame, store: Store, k: int = 5) -> DataFrame:
    """Cluster precomputed shape features, as described in ``cluster_lines``."""
    shapes, (n_shapes,) = checkpoint_with_metrics(shapes, count("*"))
    centroids = _fit_centroids(shapes, n_shapes, k)
    assigned = shapes.withColumn("cluster_id", _nearest_centroid(centroids))
    centroid = lit(centroids)[col("cluster_id")]
    sizes = assigned.groupBy("cluster_id").agg(count("*").alias("n_series"))
    store.replace(
        CLUSTERS,
        sizes.withColumns({name: centroid[axis] for axis, name in enumerate(FEATURES)}),
    )
    return assigned


def _fit_centroids(shapes: DataFrame, n_shapes: int, k: int) -> list[list[float]]:
    """Run k-means on the distinct shapes, weighted by their counts, with a convergence tolerance of 1e-4.

    The shapes are repartitioned and sorted by their features, so the seeded initialization does not depend on
    the input partitioning.
    """
    shape_counts = (
        shapes.groupBy(*FEATURES)
        .count()
        .repartition(1 + n_shapes // _SHAPES_PER_TASK, *FEATURES)
    )
    points, (n_points, fallback_point) = checkpoint_with_metrics(
        shape_counts.sortWithinPartitions(*FEATURES),
        count("*"),
        F.max(array(*FEATURES)),
    )
    if n_points < 2:
        # Spark's k-means fails with fewer than two distinct points.
        return [fallback_point or [0.0] * len(FEATURES)]
    estimator = KMeans(
        k=k, seed=1, weightCol="count", maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(
        points.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    if model.summary.numIter == _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The centres have not settled after {_MAX_ITERATIONS} steps"
        )
    return sorted(centroid.round(12).tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum((col(name) - value) ** 2 for name, value in zip(FEATURES, centroid))

    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
