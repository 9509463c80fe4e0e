"""K-means customer segmentation on order count and revenue."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from millrace.folders import materialize

# Convergence threshold for centroid movement, in standard deviations.
_TOLERANCE = 2e-3

Point = tuple[float, ...]


def fit_segments(
    totals_df: DataFrame,
    num_segments: int,
    seed: int = 0,
    initial_iterations: int = 100,
) -> DataFrame:
    """Add a ``segment`` column by clustering on ``total_orders`` and ``total_revenue``.

    Both measures are heavy-tailed, so they are log-transformed and standardised first. Segments
    are numbered by ascending centroid revenue, and none is empty if there are enough distinct
    rows. If k-means hasn't converged after ``initial_iterations``, it is refined until it does.
    """
    totals_df = materialize(totals_df)
    log_features = [log1p(greatest("total_revenue", lit(0.0))), log1p("total_orders")]
    coordinates = _standardise(totals_df, log_features)
    # Many customers share a point. Deduplicate so that it can't be sampled as two centroids.
    points_df = totals_df.groupBy(array(*coordinates).alias("point")).agg(
        count("*").alias("weight")
    )
    centroids = sorted(
        _fit_centroids(points_df, num_segments, seed, initial_iterations)
    )
    return totals_df.withColumn(
        "segment", _nearest_centroid(coordinates, centroids)["centre"]
    )


def _standardise(df: DataFrame, measures: list[Column]) -> list[Column]:
    """Scale each measure to zero mean and unit variance. Constant measures become 0."""
    moments = df.agg(*(struct(F.mean(m), stddev_pop(m)) for m in measures)).first()
    return [
        (measure - mean) / stddev if stddev else lit(0.0)
        for measure, (mean, stddev) in zip(measures, moments)
    ]


def _nearest_centroid(coordinates: list[Column], centroids: list[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``centre``)."""
    distances = (
        sum((x - value) ** 2 for x, value in zip(coordinates, c)) for c in centroids
    )
    candidates = array(
        *(struct(distance, lit(i)) for i, distance in enumerate(distances))
    )
    return array_min(candidates.cast("array<struct<distance: double, centre: int>>"))


def _fit_centroids(
    points_df: DataFrame, k: int, seed: int, iterations: int
) -> list[Point]:
    """Return the k-means centroids, or the points themselves if there are at most ``k``."""
    first_rows = points_df.take(k + 1)
    if len(first_rows) <= k:
        return [tuple(row.point) for row in first_rows]
    features_df = points_df.select(
        array_to_vector(col("point")).alias("features"), "weight"
    )
    kmeans = KMeans(
        k=k, weightCol="weight", maxIter=iterations, tol=_TOLERANCE, seed=seed
    )
    return _refine_centroids(
        points_df, [tuple(c.tolist()) for c in kmeans.fit(features_df).clusterCenters()]
    )


def _refine_centroids(points_df: DataFrame, centroids: list[Point]) -> list[Point]:
    """Run Lloyd's algorithm until the centroids converge and no cluster is empty.

    An empty cluster is reseeded at the point farthest from its nearest centroid. Each iteration
    reduces the sum of squared distances, so the loop terminates.
    """
    coordinates = [col("point")[axis] for axis in range(len(centroids[0]))]
    weight = col("weight")
    mean = array(*(F.sum(x * weight) / F.sum(weight) for x in coordinates)).alias(
        "mean"
    )
    farthest_point = F.max(struct("nearest.distance", "point")).alias("worst")
    while True:
        assigned_df = points_df.withColumn(
            "nearest", _nearest_centroid(coordinates, centroids)
        )
        clusters = (
            assigned_df.groupBy("nearest.centre").agg(mean, farthest_point).collect()
        )
        new_centroids = list(centroids)
        for cluster in clusters:
            new_centroids[cluster.centre] = tuple(cluster.mean)
        if empty_clusters := set(range(len(centroids))) - {
            cluster.centre for cluster in clusters
        }:
            new_centroids[min(empty_clusters)] = tuple(
                max(cluster.worst for cluster in clusters).point
            )
        elif max(map(math.dist, centroids, new_centroids)) <= _TOLERANCE:
            return centroids
        centroids = new_centroids
