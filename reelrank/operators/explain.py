"""Recommendation explanations based on the most similar movie that the user liked."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from reelrank.functions.ratings import is_like
from reelrank.functions.vectors import is_nonzero
from reelrank.kernels.arrays import offsets_in_runs, to_matrix
from reelrank.operators.model import FactorModel
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import checkpoint, task_count

BUCKET_ROWS = 1_000_000

_BATCH_CELLS = 1 << 18
_SCHEMA = "user_id bigint, position bigint, movie_id bigint, because_movie_id bigint, similarity double"


def explain_lists(
    recommendations: DataFrame, ratings: DataFrame, model: FactorModel
) -> DataFrame:
    """Add ``because_movie_id``, the user's liked movie most similar to each recommendation.

    Ties go to the lower id. Both ``because_movie_id`` and ``similarity`` are null where cosine
    similarity is undefined. Recommendations and likes are bucketed by user, and the bucket count
    scales with the data. Both are shuffled without vectors, and each bucket receives one copy of
    each vector it needs. Likes are deduplicated, so even a hot user adds at most one row per movie.
    """
    likes = ratings.filter(is_like()).select("user_id", "movie_id").distinct()
    entries = recommendations.select("user_id", "position", "movie_id")
    rows = checkpoint(entries.unionByName(likes, allowMissingColumns=True))
    n_tasks = task_count(ratings.sparkSession)
    n_buckets = max(n_tasks, math.ceil(rows.count() / BUCKET_ROWS))
    rows = rows.withColumn("bucket", pmod(xxhash64("user_id"), n_buckets).cast("int"))
    bucket_movies = rows.select("bucket", "movie_id").distinct()
    vectors = skew_aware_join(
        bucket_movies, model.movie_factors.filter(is_nonzero()), "movie_id"
    )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # Both sides share lineage; toDF assigns new attribute ids to avoid ambiguous columns.
        return df.toDF(*df.columns).repartitionById(n_tasks, "bucket").groupBy("bucket")

    return (
        group_by_bucket(rows)
        .cogroup(group_by_bucket(vectors))
        .applyInArrow(_explain_bucket, _SCHEMA)
    )


def _explain_bucket(rows: pa.Table, vectors: pa.Table) -> pa.Table:
    rows = rows.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    user_ids = rows["user_id"].to_numpy()
    movie_ids = rows["movie_id"].to_numpy()
    is_entry = rows["position"].is_valid().to_numpy()
    nearest_ids = np.zeros_like(movie_ids)
    similarity = np.full(len(rows), np.nan)
    if len(vectors):
        vectors = vectors.sort_by("movie_id")
        vector_ids = vectors["movie_id"].to_numpy()
        matrix = to_matrix(vectors["features"])
        vector_idx = np.searchsorted(vector_ids, movie_ids)
        has_vector = np.isin(movie_ids, vector_ids)
        likes = np.flatnonzero(has_vector & ~is_entry)
        entries = np.flatnonzero(
            has_vector & is_entry & np.isin(user_ids, user_ids[likes])
        )
        start, end = (
            np.searchsorted(user_ids[likes], user_ids[entries], s)
            for s in ("left", "right")
        )
        batch_ids = np.cumsum(end - start) * matrix.shape[1] // _BATCH_CELLS
        for batch in np.split(
            np.arange(len(entries)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            entry_idx = entries[batch]
            n_likes = end[batch] - start[batch]
            like_idx = likes[start[batch].repeat(n_likes) + offsets_in_runs(n_likes)]
            nearest_idx, similarity[entry_idx] = _find_nearest_liked(
                matrix[vector_idx[entry_idx]], matrix[vector_idx[like_idx]], n_likes
            )
            nearest_ids[entry_idx] = movie_ids[like_idx[nearest_idx]]
    is_undefined = np.isnan(similarity)
    return (
        rows.select(["user_id", "position", "movie_id"])
        .append_column("because_movie_id", pa.array(nearest_ids, mask=is_undefined))
        .append_column("similarity", pa.array(similarity, mask=is_undefined))
        .filter(is_entry)
    )


def _find_nearest_liked(
    recommended: np.ndarray, liked: np.ndarray, n_likes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index and cosine similarity of the nearest liked vector per recommendation.

    Each recommended vector is compared with its own ``n_likes`` consecutive rows of ``liked``.
    Ties go to the first row.
    """
    squared_norms = np.vecdot(recommended, recommended).repeat(n_likes) * np.vecdot(
        liked, liked
    )
    cosines = np.vecdot(recommended.repeat(n_likes, axis=0), liked) / np.sqrt(
        squared_norms
    )
    starts = np.cumsum(n_likes) - n_likes
    max_cosines = np.maximum.reduceat(cosines, starts)
    max_idx = np.flatnonzero(cosines == max_cosines.repeat(n_likes))
    return max_idx[np.searchsorted(max_idx, starts)], max_cosines
