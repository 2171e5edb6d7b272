"""Batch top-N recommendations.

``users`` is always a table of ``user_id`` and ``features``. Recommendations are ranked by
``predicted_rating`` with ties broken by lowest id, and ``position`` is 1-based.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from reelrank import defaults
from reelrank.functions.ratings import is_like, total
from reelrank.kernels.arrays import find_runs, to_lists
from reelrank.operators.catalogue import deduplicate_movies, explode_genres
from reelrank.operators.directory import get_user_history
from reelrank.operators.fold_in import fold_in, filter_cold_start_rows
from reelrank.operators.model import FactorModel
from reelrank.operators.profile import count_raters_per_movie
from reelrank.operators.relational import (
    skew_aware_join,
    with_size_stats,
    add_row_numbers,
)
from reelrank.operators.search import CandidateIndex, PostProcessor, SearchConfig
from reelrank.runtime import materialise

NESTED_SCHEMA = "user_id bigint, recommendations array<struct<movie_id: bigint, predicted_rating: double>>"

_INITIAL_SAMPLE_USERS = 256


def recommend_top_movies(
    users: DataFrame,
    movies: DataFrame | CandidateIndex,
    n: int = defaults.N_RECOMMENDATIONS,
    seen: DataFrame | None = None,
    shelf: str | None = None,
) -> DataFrame:
    """Return each user's top ``n`` ``movies``, excluding the user-movie pairs in ``seen``.

    Columns of ``movies`` other than ``features`` pass through.
    """
    recommendations = _ensure_candidate_index(movies).search(
        users, SearchConfig("user_id", "movie_id", n, shelf=shelf), seen
    )
    return recommendations.withColumnRenamed("score", "predicted_rating")


def recommend_top_movies_nested(
    users: DataFrame,
    movies: DataFrame | CandidateIndex,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Return :func:`recommend_top_movies` results as one ranked ``recommendations`` array per user."""
    config = SearchConfig("user_id", "movie_id", n)
    return _ensure_candidate_index(movies).search(
        users, config, finish=PostProcessor(_nest_recommendations, NESTED_SCHEMA)
    )


def listed_factors(movie_factors: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep only the factors of movies in the catalogue."""
    return movie_factors.join(
        movies.select("movie_id").distinct(), "movie_id", "left_semi"
    )


def filter_users_with_history(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Keep only users with at least one row in ``ratings``, whether usable or not."""
    return users.join(ratings.select("user_id").distinct(), "user_id", "left_semi")


def explode_recommendations(nested: DataFrame) -> DataFrame:
    """Explode the arrays into rows of ``user_id``, ``position`` and a ``recommendation`` struct."""
    exploded = nested.select("user_id", posexplode("recommendations"))
    position = (col("pos") + 1).cast("long")
    return exploded.select(
        "user_id", position.alias("position"), col("col").alias("recommendation")
    )


def flatten_recommendations(exploded: DataFrame) -> DataFrame:
    """Flatten the ``recommendation`` struct into top-level columns."""
    return exploded.select("user_id", "position", "recommendation.*")


def recommend_unseen_movies(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top catalogue movies for each user in the model, excluding pairs in ``ratings``."""
    catalogue_factors = model.movie_factors.join(deduplicate_movies(movies), "movie_id")
    return recommend_top_movies(model.user_factors, catalogue_factors, n, seen=ratings)


def recommend_by_genre(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` unseen movies per genre for each user in the model."""
    factors_with_genre = model.movie_factors.join(explode_genres(movies), "movie_id")
    recommendations = recommend_top_movies(
        model.user_factors, factors_with_genre, n, seen=ratings, shelf="genre"
    )
    return recommendations.select(
        "user_id", "genre", "position", "movie_id", "predicted_rating"
    )


def newcomer_recommendations(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
    reg_param: float = defaults.REG_PARAM,
) -> DataFrame:
    """Return the top unseen catalogue movies for cold-start users, using folded-in vectors."""
    rating_triples = ratings.select("user_id", "movie_id", "rating")
    history = filter_cold_start_rows(rating_triples, model.user_factors, "user_id")
    new_user_factors = materialise(
        fold_in(model, history, "user", reg_param).drop("n_ratings", "loss")
    )
    seen = get_user_history(history, new_user_factors)
    return recommend_top_movies(
        new_user_factors, listed_factors(model.movie_factors, movies), n, seen
    )


def recommend_users_for_movies(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, n: int = 100
) -> DataFrame:
    """Return each catalogue movie's top ``n`` users by predicted rating, excluding its raters."""
    top_users = CandidateIndex(model.user_factors).search(
        listed_factors(model.movie_factors, movies),
        SearchConfig("movie_id", "user_id", n),
        ratings,
    )
    return top_users.withColumnRenamed("score", "predicted_rating")


def recommend_popular_movies(
    user_ids: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Return the most-liked unseen catalogue movies, as a fallback for users without a vector.

    ``user_ids`` must be distinct. Movies are ranked once globally, and each user gets the top
    ``n`` that are not in their history.
    """
    like_counts = count_raters_per_movie(ratings.filter(is_like())).withColumnRenamed(
        "n_raters", "n_fans"
    )
    popularity = materialise(deduplicate_movies(movies).join(like_counts, "movie_id"))
    with_sort_key = popularity.withColumn("order", struct(-col("n_fans"), "movie_id"))
    ranked_movies = materialise(
        add_row_numbers(with_sort_key, "order", "place").drop("order")
    )

    users = with_size_stats(user_ids.select("user_id"))
    history = skew_aware_join(
        get_user_history(ratings, users),
        ranked_movies.select("movie_id", "place"),
        "movie_id",
    )
    seen_ranks_by_user = history.groupBy("user_id").agg(
        collect_set("place").alias("seen")
    )
    seen_ranks = coalesce("seen", array())
    candidate_ranks = sequence(lit(1).cast("long"), size(seen_ranks) + n)
    recommendations = users.join(seen_ranks_by_user, "user_id", "left").select(
        "user_id",
        posexplode(F.slice(array_except(candidate_ranks, seen_ranks), 1, n)).alias(
            "pos", "place"
        ),
    )
    position = (col("pos") + 1).cast("long").alias("position")
    return skew_aware_join(recommendations, ranked_movies, "place").select(
        "user_id", position, "movie_id", "title", "n_fans"
    )


def recommend_approx_top_movies(
    model: FactorModel,
    n: int = defaults.N_RECOMMENDATIONS,
    recall: float = 0.97,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return approximate top-N lists by scoring only movies in a sampled user's exact top N.

    Few movies appear in any top-N list, so the candidates are a small part of the catalogue. The
    fraction of sampled recommendations whose movie occurs only once is the Good-Turing estimate of
    the miss rate. The sample grows until that estimate meets the ``recall`` target or all users
    are included.
    """
    full_index = CandidateIndex(model.movie_factors)
    sample_fraction = _INITIAL_SAMPLE_USERS / max(1, model.user_factors.count())
    uniform_hash = shiftrightunsigned(xxhash64("user_id", lit(seed)), 11) / 2.0**53
    while True:
        sample = model.user_factors.filter(uniform_hash < sample_fraction)
        movie_counts = materialise(
            recommend_top_movies(sample, full_index, n).groupBy("movie_id").count()
        )
        n_entries, n_singletons = movie_counts.agg(
            total("count"), count_if(col("count") == 1)
        ).first()
        if n_singletons < (1 - recall) * n_entries or sample_fraction >= 1:
            candidates = model.movie_factors.join(movie_counts, "movie_id", "left_semi")
            return recommend_top_movies(model.user_factors, candidates, n)
        sample_fraction *= 4


def _ensure_candidate_index(movies: DataFrame | CandidateIndex) -> CandidateIndex:
    return movies if isinstance(movies, CandidateIndex) else CandidateIndex(movies)


def _nest_recommendations(recommendations: pa.Table) -> pa.Table:
    starts, lengths = find_runs(recommendations["user_id"].to_numpy())
    fields = [recommendations[name].combine_chunks() for name in ("movie_id", "score")]
    entries = pa.StructArray.from_arrays(fields, ["movie_id", "predicted_rating"])
    nested = to_lists(entries, lengths)
    return pa.table(
        {"user_id": recommendations["user_id"].take(starts), "recommendations": nested}
    )
