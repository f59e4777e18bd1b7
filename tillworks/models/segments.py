"""Sales-weighted k-means clustering of products by their time-of-day sales profile.

Centroids are initialised on a coarse, fixed-size histogram of the profiles. They start close to
convergence, so k-means usually needs only one or two iterations over all products.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    struct,
)

from tillworks.functions.calendar import OFF_PEAK, TIME_SEGMENTS, time_segment
from tillworks.runtime import checkpoint

SHARE_COLUMNS = ("morning_share", "mid_day_share", "evening_share", "off_peak_share")

# Three shares determine the fourth and sum to at most 1, so the histogram has at most 2,925 bins.
_GRID_STEPS = 24
_NUM_RESTARTS = 12
_ITERATIONS_PER_RESTART = 15
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 100


def product_time_segments(fact: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each product's sales shares by time of day and its zero-based `segment`.

    Fewer than `n_segments` segments are used only if there are fewer distinct profiles.
    """
    profiles = checkpoint(_build_profiles(fact))
    centroids = _init_centroids(profiles, n_segments)
    for _ in range(_MAX_ITERATIONS):
        updated = _update_centroids(profiles, centroids, n_segments)
        if (
            updated.shape == centroids.shape
            and np.abs(updated - centroids).max(initial=0) < _CONVERGENCE_TOLERANCE
        ):
            return profiles.withColumn("segment", _nearest_centroid(centroids))
        centroids = updated
    raise RuntimeError(f"The segments did not settle within {_MAX_ITERATIONS} passes")


def _build_profiles(fact: DataFrame) -> DataFrame:
    shares = [
        (count_if(col("part_of_day") == daypart) / count("*")).alias(share)
        for share, daypart in zip(
            SHARE_COLUMNS, [*TIME_SEGMENTS, OFF_PEAK], strict=True
        )
    ]
    return (
        fact.filter(col("producto_id").isNotNull())
        .withColumn("part_of_day", time_segment(col("hora")))
        .groupBy("producto_id")
        .agg(count("*").alias("transactions"), *shares)
    )


def _mean_profile() -> Column:
    means = [
        expr(f"sum({share} * transactions) / sum(transactions)")
        for share in SHARE_COLUMNS
    ]
    return array(*means).alias("centre")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    if not len(centroids):
        return lit(0)
    candidates = [
        struct(
            sum(
                (col(share) - coord) ** 2
                for share, coord in zip(SHARE_COLUMNS, centroid)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids.tolist())
    ]
    return array_min(array(*candidates))["segment"]


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray, n_segments: int
) -> np.ndarray:
    """Run one k-means iteration. If a cluster is empty, split one that has distinct profiles."""
    profile = array(*SHARE_COLUMNS)
    clusters = sorted(
        profiles.groupBy(_nearest_centroid(centroids).alias("segment"))
        .agg(
            _mean_profile(),
            F.min(profile).alias("lowest"),
            F.max(profile).alias("highest"),
        )
        .collect()
    )
    updated = [cluster.centre for cluster in clusters]
    splittable = [
        i for i, cluster in enumerate(clusters) if cluster.lowest != cluster.highest
    ]
    if len(clusters) < n_segments and splittable:
        updated[splittable[0]] = clusters[splittable[0]].lowest
        updated.append(clusters[splittable[0]].highest)
    return np.array(updated).reshape(-1, len(SHARE_COLUMNS))


def _init_centroids(profiles: DataFrame, n_segments: int) -> np.ndarray:
    """Return the centroids from the best of several k-means++ runs on the profile histogram."""
    bins = sorted(
        profiles.groupBy(
            *[floor(col(share) * _GRID_STEPS) for share in SHARE_COLUMNS[:-1]]
        )
        .agg(_mean_profile(), F.sum("transactions").alias("weight"))
        .collect()
    )
    points = np.array([row.centre for row in bins]).reshape(-1, len(SHARE_COLUMNS))
    if len(points) <= n_segments:
        return points
    weights = np.array([row.weight for row in bins], float)
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, seed_weights = points[:0], weights
        while len(centroids) < n_segments:
            centroids = np.vstack(
                [centroids, rng.choice(points, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_ITERATIONS_PER_RESTART):
            labels = squared_distances(centroids).argmin(axis=1)
            for segment in np.unique(labels):
                in_cluster = labels == segment
                centroids[segment] = np.average(
                    points[in_cluster], axis=0, weights=weights[in_cluster]
                )
        return centroids

    runs = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    best = min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return best[np.argsort(-best[:, 0])]
