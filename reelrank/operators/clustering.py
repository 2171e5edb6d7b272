"""User segmentation with k-means on L2-normalised user factors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, expr, sqrt, transform

from reelrank import defaults
from reelrank.functions.vectors import dot, is_nonzero
from reelrank.kernels.arrays import to_matrix
from reelrank.operators.model import get_vector_dimension
from reelrank.runtime import cached, task_count

# Clustering has converged once at most this fraction of users is closer to another centroid.
_MAX_REASSIGNED_FRACTION = 0.015
# Unit vectors closer than this differ only by single-precision rounding error.
_DIRECTION_TOLERANCE = 1e-6
_SCHEMA = (
    "user_id bigint, features array<double>, segment int, distance double, nearest int"
)


def cluster_users(
    user_factors: DataFrame, n_segments: int = 20, seed: int = defaults.SEED
) -> DataFrame:
    """Return each user's ``segment`` and their ``distance`` to the segment mean.

    MLlib's k-means does most of the work. It may stop early or leave segments empty, so further
    iterations refine its centroids and reseed empty segments with the farthest users. The result
    has fewer than ``n_segments`` segments only if there are fewer distinct unit vectors.
    """
    users = (
        user_factors.filter(is_nonzero())
        .repartition(task_count(user_factors.sparkSession), "user_id")
        .withColumn("length", sqrt(dot("features", "features")))
        .select(
            "user_id",
            transform("features", lambda x: x / col("length")).alias("features"),
        )
    )
    with cached(users):
        centroids = means = np.zeros((1, get_vector_dimension(users)))
        if centroids.size:
            initial = (
                _init_centroids(users, n_segments, seed)
                if n_segments > 1
                else centroids
            )
            centroids, means = _refine_centroids(users, initial, n_segments)
    return _assign_segments(users, centroids, means).select(
        "user_id", "segment", "distance"
    )


def _init_centroids(users: DataFrame, n_segments: int, seed: int) -> np.ndarray:
    points = users.select(array_to_vector(col("features")).alias("features"))
    return np.array(
        KMeans(k=n_segments, seed=seed, maxIter=15).fit(points).clusterCenters()
    )


def _refine_centroids(
    users: DataFrame, centroids: np.ndarray, n_segments: int
) -> tuple[np.ndarray, ...]:
    """Iterate to convergence and return the centroids used for assignment and the segment means."""
    means, _ = _run_lloyd_iteration(users, centroids, centroids)
    while True:
        if len(means) < n_segments:
            seeds = _find_farthest_vectors(users, means, n_segments - len(means))
            if seeds or len(means) < len(centroids):
                centroids = np.vstack((means, *seeds))
                means, _ = _run_lloyd_iteration(users, centroids, centroids)
                continue
        next_means, reassigned_fraction = _run_lloyd_iteration(users, centroids, means)
        if reassigned_fraction <= _MAX_REASSIGNED_FRACTION:
            return centroids, means
        centroids, means = means, next_means


def _run_lloyd_iteration(
    users: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, float]:
    """Reassign each user to the nearest of ``means``.

    Return the new means of the non-empty clusters and the fraction of users reassigned.
    """
    mean = array(*(expr(f"avg(features[{i}])") for i in range(means.shape[1])))
    reassigned = count_if(col("nearest") != col("segment"))
    cluster_stats = (
        _assign_segments(users, centroids, means)
        .groupBy("nearest")
        .agg(mean, reassigned, F.count("*"))
    )
    _, new_means, n_reassigned, sizes = zip(*sorted(cluster_stats.collect()))
    return np.array(new_means), sum(n_reassigned) / sum(sizes)


def _find_farthest_vectors(
    users: DataFrame, means: np.ndarray, count: int
) -> list[list[float]]:
    """Return up to ``count`` distinct vectors that are farthest from their nearest mean."""
    outliers = _assign_segments(users, means, means).filter(
        col("distance") > _DIRECTION_TOLERANCE
    )
    distinct = outliers.select("distance", "features").distinct()
    return [
        row.features
        for row in distinct.orderBy(desc("distance"), "features").take(count)
    ]


def _assign_segments(
    users: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add ``segment`` (nearest centroid), ``distance`` to its mean and the ``nearest`` mean."""

    def find_nearest(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
        relative_distances = np.vecdot(targets, targets) - 2 * points @ targets.T
        return relative_distances.argmin(axis=1).astype(np.int32)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["features"])
            segment = find_nearest(points, centroids)
            distance = np.linalg.norm(points - means[segment], axis=1)
            yield pa.record_batch(
                [*batch.columns, segment, distance, find_nearest(points, means)],
                names=[*batch.column_names, "segment", "distance", "nearest"],
            )

    return users.mapInArrow(assign, _SCHEMA)
