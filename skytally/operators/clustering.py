"""K-means whose result does not depend on how the points are partitioned.

Spark's own initialisation samples each partition, so a rerun on another cluster can produce
different labels and assignments. Here the initial centroids come from a histogram of the points,
whose size is bounded by its grid, and are then refined by Lloyd's algorithm over all the points.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by

MAX_PASSES = 100
_RESTARTS = 8
# Floating-point sums depend on summation order, so centroids are rounded well above that noise.
_DECIMALS = 8


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    def squared_distance_sql(centroid: np.ndarray) -> str:
        diffs = (
            f"(`{name}` - double('{value}'))" for name, value in zip(features, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})")


def nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each row's point."""
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _cluster_histogram(cells: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs over the histogram cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, weights = cells[:0], counts
        while len(centroids) < k and weights.any():
            centroids = np.vstack(
                [centroids, rng.choice(cells, p=weights / weights.sum())]
            )
            weights = counts * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_PASSES):
            members = (
                np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)].T
                * counts
            )
            members = members[members.any(axis=1)]
            centroids, previous = (
                members @ cells / members.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    runs = (run_kmeans() for _ in range(_RESTARTS))
    return min(
        runs, key=lambda centroids: counts @ squared_distances(centroids).min(axis=1)
    )


def _mean_point(features: Sequence[str]) -> Column:
    return F.array(*(F.round(F.avg(name), _DECIMALS) for name in features))


def _build_histogram(points: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return the `size` and `mean` of each non-empty grid cell, in a deterministic order.

    Cells are half a standard deviation wide and values are clipped at four standard deviations,
    giving at most 17 cells per feature.
    """
    bin_exprs = (
        f"int(rint(2 * greatest(-4, least(4, `{name}`))))" for name in features
    )
    cell = F.expr(f"array({', '.join(bin_exprs)})")
    cells = aggregate_by(points, [cell], size=F.count("*"), mean=_mean_point(features))
    return sorted(cells.collect())


def _collect_cluster_stats(
    points: DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    previous: np.ndarray | None,
) -> list[Row]:
    """Collect each non-empty cluster's `mean`, its maximum squared distance to the centroid
    (`gap`), and the number of points reassigned to it (`moved`).
    """
    previous_cluster = (
        F.lit(-1) if previous is None else nearest_centroid(features, previous)
    )
    clusters = aggregate_by(
        points.withColumn("cluster", nearest_centroid(features, centroids)),
        ["cluster"],
        mean=_mean_point(features),
        gap=F.max(F.array_min(_squared_distances(features, centroids))),
        moved=F.count_if(F.col("cluster") != previous_cluster),
    )
    return sorted(clusters.collect())


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> list[float]:
    min_distance = F.array_min(_squared_distances(features, centroids))
    return list(
        points.select(*features).orderBy(min_distance.desc(), *features).first()
    )


def fit_centroids(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.01,
    max_passes: int = MAX_PASSES,
) -> np.ndarray:
    """Fit `k` centroids to a small number of standardised `features`.

    Returns fewer than `k` only if there are fewer distinct points. When points are assigned with
    `nearest_centroid`, at most the fraction `tolerance` is nearer to another cluster's mean than to
    its own. Raises RuntimeError if this is not reached within `max_passes`.
    """
    histogram = _build_histogram(points, features)
    if not histogram:
        return np.zeros((1, len(features)))
    _, counts, cells = map(np.array, zip(*histogram))
    centroids = _cluster_histogram(cells, counts, k)
    previous = None

    for _ in range(max_passes):
        clusters = _collect_cluster_stats(points, features, centroids, previous)
        nothing_to_split = max(row.gap for row in clusters) < 10 ** (2 - 2 * _DECIMALS)
        has_all_clusters = len(clusters) == k or nothing_to_split
        converged = sum(row.moved for row in clusters) <= tolerance * counts.sum()
        if has_all_clusters and converged and len(previous) == len(clusters):
            # Each iteration measures convergence of the previous centroids, so return those.
            return previous
        means = [row.mean for row in clusters]
        if not has_all_clusters:
            means.append(_find_farthest_point(points, features, centroids))
        centroids, previous = np.array(means), centroids
    raise RuntimeError(f"The clusters have not settled after {max_passes} passes.")
