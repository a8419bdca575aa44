"""k-means clustering that runs to convergence and produces no empty clusters."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distances below this tolerance are treated as floating-point rounding error.
_CONVERGENCE_TOLERANCE = 1e-12


def k_means(points: DataFrame, dimensions: int, clusters: int) -> DataFrame:
    """Cluster rows by the ``point`` array, adding ``cluster`` and the ``distance`` to its centroid.

    Unlike MLlib, this guarantees that each point is assigned to the nearest cluster mean, and that
    there are fewer than ``clusters`` clusters only if there are fewer distinct points. Missing
    clusters are seeded at the point with the largest distance times ``seed_weight``. Each iteration
    aggregates ``points`` once and collects only the centroids and seed candidates.
    """
    mean = F.expr(
        f"array({', '.join(f'avg(point[{axis}])' for axis in range(dimensions))})"
    )
    seed = F.expr(
        f"max(struct(distance * seed_weight, point)) FILTER (WHERE distance > {_CONVERGENCE_TOLERANCE})"
    )

    centroids = [[0.0] * dimensions]
    while True:
        assigned = _assign_clusters(points, centroids)
        stats = (
            assigned.groupBy("cluster")
            .agg(mean.alias("mean"), seed.alias("seed"))
            .collect()
        )
        means = [row.mean for row in sorted(stats)]
        seeds = [row.seed for row in stats if row.seed]
        if len(means) < clusters and seeds:
            means.append(max(seeds).point)
        elif len(means) in (0, len(centroids)) and _has_converged(means, centroids):
            return assigned
        centroids = means


def _has_converged(
    means: Sequence[Sequence[float]], centroids: Sequence[Sequence[float]]
) -> bool:
    return all(
        math.dist(mean, centroid) <= _CONVERGENCE_TOLERANCE
        for mean, centroid in zip(means, centroids)
    )


def _assign_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    arrays = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in row)})" for row in centroids
    )
    squared_diffs = "zip_with(point, centre, (a, b) -> (a - b) * (a - b))"
    distance = f"sqrt(reduce({squared_diffs}, 0D, (a, b) -> a + b))"
    distances = f"transform(array({arrays}), centre -> {distance})"
    return points.withColumn("distances", F.expr(distances)).selectExpr(
        "* EXCEPT (distances)",
        "array_position(distances, array_min(distances)) AS cluster",
        "array_min(distances) AS distance",
    )
