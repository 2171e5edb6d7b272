"""Nearest-neighbour search over user and movie vectors by cosine similarity.

Cosine similarity is undefined for zero vectors, so they are excluded as queries and candidates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    xxhash64,
)

from reelrank import defaults
from reelrank.functions.ratings import is_like
from reelrank.functions.vectors import is_nonzero
from reelrank.kernels.arrays import to_matrix, normalise_rows
from reelrank.operators.catalogue import deduplicate_movies
from reelrank.operators.directory import get_user_history
from reelrank.operators.relational import skew_aware_join, top_n_per_group
from reelrank.operators.search import (
    CandidateIndex,
    SearchConfig,
    merge_matches,
    search_cells,
)
from reelrank.runtime import materialise, run_concurrently, task_count

_MAX_CENTROID_SCORES = 1 << 20
_ROUNDING_TOLERANCE = 1e-7


def find_similar_movies(
    movie_factors: DataFrame, movies: DataFrame, n: int = 10
) -> DataFrame:
    """Return each catalogue movie's ``n`` most similar other catalogue movies, with titles."""
    catalogue_factors = movie_factors.filter(is_nonzero()).join(
        deduplicate_movies(movies), "movie_id"
    )
    column_mapping = {"movie_id": "neighbour_id", "title": "neighbour_title"}
    matches = CandidateIndex(
        catalogue_factors.withColumnsRenamed(column_mapping)
    ).search(
        _with_self_exclusion(catalogue_factors, "movie_id"),
        SearchConfig("movie_id", "neighbour_id", n, cosine=True),
    )
    return matches.withColumnRenamed("score", "similarity")


def find_similar_users(
    user_factors: DataFrame, user_ids: DataFrame, n: int = 10
) -> DataFrame:
    """Return the exact ``n`` nearest neighbours among all users for each of ``user_ids``.

    Uses a brute-force scan if all users fit in one task. Otherwise the cell index prunes every
    cell that provably contains no nearer user.
    """
    users = user_factors.filter(is_nonzero())
    queries = users.join(user_ids.select("user_id"), "user_id", "left_semi")
    config = SearchConfig("user_id", "neighbour_id", n, cosine=True)
    index = CandidateIndex(users.withColumnRenamed("user_id", "neighbour_id"))
    if index.fits_in_a_task:
        matches = index.search(_with_self_exclusion(queries, "user_id"), config)
    else:
        matches = _search_nearby_cells(users, queries, config, reach=1.0)
    return matches.withColumnRenamed("score", "similarity")


def find_approx_similar_users(
    user_factors: DataFrame, n: int = 10, reach: float = 0.45
) -> DataFrame:
    """Return ``n`` approximate nearest neighbours per user, probing only a few cells for each.

    ``reach`` trades compute for recall, and 1 is exact. A true neighbour is missed only if it lies
    almost directly across a cell boundary, which is rare in more than a few dimensions.
    """
    users = user_factors.filter(is_nonzero())
    config = SearchConfig("user_id", "neighbour_id", n, cosine=True)
    return _search_nearby_cells(users, None, config, reach).withColumnRenamed(
        "score", "similarity"
    )


def recommend_from_neighbours(
    neighbours: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend unseen catalogue movies, ranked by how many of a user's ``neighbours`` liked them.

    Neighbour likes and user histories are shuffled as sets of movie ids, bounded by the catalogue
    size. They are exploded only after the last shuffle, within each user's partition.
    """
    neighbour_pairs = materialise(neighbours.select("user_id", "neighbour_id"))
    catalogue_ratings = skew_aware_join(
        ratings, movies.select("movie_id").distinct(), "movie_id", "left_semi"
    )

    def collect_movie_sets(df: DataFrame, key: str) -> DataFrame:
        users = materialise(
            neighbour_pairs.select(col(key).alias("user_id")).distinct()
        )
        by_user = get_user_history(df.select("user_id", "movie_id"), users).groupBy(
            "user_id"
        )
        return by_user.agg(collect_set("movie_id")).toDF(key, "movies")

    likes, seen = run_concurrently(
        ratings.sparkSession,
        lambda: materialise(
            collect_movie_sets(catalogue_ratings.filter(is_like()), "neighbour_id")
        ),
        lambda: collect_movie_sets(catalogue_ratings, "user_id").withColumn(
            "is_seen", lit(True)
        ),
    )
    votes = (
        skew_aware_join(neighbour_pairs, likes, "neighbour_id")
        .select("user_id", "movies", lit(False).alias("is_seen"))
        .unionByName(seen)
        .repartition(task_count(ratings.sparkSession), "user_id")
        .withColumn("movie_id", explode("movies"))
        .groupBy("user_id", "movie_id")
        .agg(count("*").alias("n_votes"), F.max("is_seen").alias("is_seen"))
        .filter("NOT is_seen")
    )
    recommendations = top_n_per_group(
        votes, ["user_id"], [desc("n_votes"), "movie_id"], n
    )
    return recommendations.select("user_id", "position", "movie_id", "n_votes")


def _with_self_exclusion(
    vectors: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    return vectors.select(key, "features", array(key).alias("excluded"), *extra_columns)


def _search_nearby_cells(
    users: DataFrame, queries: DataFrame | None, config: SearchConfig, reach: float
) -> DataFrame:
    """Search an inverted-file index that groups users by nearest of sqrt(n) / 4 sampled centroids.

    Each query first searches its own cell, which gives an upper bound on the neighbour distance.
    It then probes only the cells whose boundary lies within ``reach`` times that distance.
    If ``queries`` is None, all users are queried. The centroids are broadcast, as even ten billion
    users need only 25,000.
    """
    n_cells = math.ceil(math.sqrt(users.count()) / 4)
    sample = users.orderBy(xxhash64("user_id")).limit(n_cells).toArrow()["features"]
    centroids = users.sparkSession.sparkContext.broadcast(
        np.unique(normalise_rows(to_matrix(sample)), axis=0) if n_cells else None
    )
    assignments = materialise(_assign_nearest_cell(users, centroids))
    # Ties are broken by lowest id, so only the first k + 1 identical vectors can be selected.
    candidates = materialise(
        top_n_per_group(
            assignments, ["_cell", "features"], ["user_id"], config.k + 1
        ).select(col("user_id").alias("neighbour_id"), "features", "_cell")
    )
    if queries is not None:
        assignments = materialise(
            assignments.join(queries.select("user_id"), "user_id", "left_semi")
        )
    own_cell_matches = search_cells(
        _with_self_exclusion(assignments, "user_id", "_cell"), candidates, config
    )
    own_cell_matches = materialise(merge_matches(own_cell_matches, config))

    kth_scores = own_cell_matches.filter(col("position") == config.k).select(
        "user_id", "score"
    )
    bounded_queries = assignments.join(kth_scores, "user_id", "left").select(
        *assignments.columns, coalesce("score", lit(-math.inf)).alias("floor")
    )
    probes = materialise(_explode_probe_cells(bounded_queries, centroids, reach))
    probe_matches = search_cells(
        _with_self_exclusion(probes, "user_id", "_cell", "floor"), candidates, config
    )
    return merge_matches(own_cell_matches.unionByName(probe_matches), config)


def _assign_nearest_cell(users: DataFrame, centroids: Broadcast) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, similarities in _iter_centroid_similarities(
            batches, centroids.value
        ):
            yield batch.append_column("_cell", pa.array(similarities.argmax(axis=1)))

    repartitioned = users.repartition(task_count(users.sparkSession), "user_id")
    return repartitioned.mapInArrow(
        assign_cells, "user_id bigint, features array<float>, _cell bigint"
    )


def _explode_probe_cells(
    queries: DataFrame, centroids: Broadcast, reach: float
) -> DataFrame:
    """Return one row per query and other cell that may hold a match scoring at least ``floor``."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, similarities in _iter_centroid_similarities(
            batches, centroids.value
        ):
            own_cells = batch["_cell"].to_numpy()
            radius = reach * _cosine_to_distance(batch["floor"].to_numpy())
            # The boundary between two cells is the hyperplane halfway between their centroids.
            centroid_distances = _cosine_to_distance(
                centroids.value[own_cells] @ centroids.value.T
            )
            similarity_gaps = similarities.max(axis=1, keepdims=True) - similarities
            probe_mask = similarity_gaps <= radius[:, None] * centroid_distances
            probe_mask[np.arange(len(own_cells)), own_cells] = False
            row_indices, cell_ids = np.nonzero(probe_mask)
            column_index = batch.schema.get_field_index("_cell")
            yield batch.take(row_indices).set_column(
                column_index, "_cell", pa.array(cell_ids)
            )

    return queries.mapInArrow(generate_probes, queries.schema)


def _iter_centroid_similarities(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of each batch with the cosine similarities of their rows to all centroids."""
    for batch in batches:
        chunk_size = max(1, _MAX_CENTROID_SCORES // len(centroids))
        for offset in range(0, len(batch), chunk_size):
            chunk = batch.slice(offset, chunk_size)
            yield chunk, normalise_rows(to_matrix(chunk["features"])) @ centroids.T


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance between unit vectors, padded so no cell is wrongly pruned."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0)) + _ROUNDING_TOLERANCE
