"""Deterministic k-means that converges to a fixed point with no empty clusters.

MLlib's KMeans guarantees neither: its initialization depends on partitioning, and it may return fewer clusters.
The points stay distributed; each iteration is one aggregation that collects only the centroids.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    expr,
    lit,
    ln,
    pmod,
    posexplode,
    xxhash64,
)

Centroid = Sequence[float]

# Centroid movement below this threshold is just floating-point rounding error in the sums.
_CONVERGENCE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000


def kmeans(points: DataFrame, vector_col: str, k: int) -> DataFrame:
    """Add each point's `cluster` and its `distance` from that cluster's centroid.

    `vector_col` must hold equal-length arrays of doubles. Produces `k` clusters, or one per distinct
    vector if there are fewer. `points` is read once per iteration, so it should be materialized.
    """
    k = min(k, points.select(vector_col).distinct().count())
    centroids: list[Centroid] = []
    for _ in range(_MAX_ITERATIONS):
        while len(centroids) < k:
            centroids.append(_sample_next_centroid(points, vector_col, centroids))
        new_centroids = _compute_centroids(
            _assign_clusters(points, vector_col, centroids), vector_col
        )
        if len(new_centroids) == k and np.allclose(
            new_centroids, centroids, rtol=0, atol=_CONVERGENCE_TOLERANCE
        ):
            return _assign_clusters(points, vector_col, centroids)
        centroids = new_centroids
    raise RuntimeError(f"K-means did not come to rest in {_MAX_ITERATIONS} steps.")


def _assign_clusters(
    points: DataFrame, vector_col: str, centroids: Sequence[Centroid]
) -> DataFrame:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_distance = f"aggregate(zip_with({vector_col}, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x)"
    distances = expr(
        f"transform(array({centroids_sql})::array<array<double>>, centre -> sqrt({squared_distance}))"
    )
    min_distance = array_min(distances)
    return points.withColumns(
        {"cluster": array_position(distances, min_distance), "distance": min_distance}
    )


def _sample_next_centroid(
    points: DataFrame, vector_col: str, centroids: Sequence[Centroid]
) -> Centroid:
    """Sample a point, weighted by its squared distance from the nearest centroid (k-means++)."""
    weight = coalesce(F.pow("distance", 2), lit(1.0))
    return (
        _assign_clusters(points, vector_col, centroids)
        .orderBy((weight / _exponential_variate(vector_col)).desc())
        .first()[vector_col]
    )


def _exponential_variate(vector_col: str) -> Column:
    """Return a deterministic, exponentially distributed value derived from the vector's hash."""
    return -ln((pmod(xxhash64(vector_col), lit(2**40)) + 0.5) / 2**40)


def _compute_centroids(assignments: DataFrame, vector_col: str) -> list[Centroid]:
    """Return the centroid of each non-empty cluster, in cluster order."""
    coordinates = assignments.select(
        "cluster", posexplode(vector_col).alias("axis", "value")
    )
    centroids: dict[int, list[float]] = {}
    for cluster, _, mean in sorted(
        coordinates.groupBy("cluster", "axis").avg("value").collect()
    ):
        centroids.setdefault(cluster, []).append(mean)
    return list(centroids.values())
