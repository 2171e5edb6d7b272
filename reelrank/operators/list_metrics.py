"""Ranking, diversity and exposure metrics for a model's top-N recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    posexplode_outer,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from reelrank import defaults
from reelrank.functions.ratings import has_both_ids, is_like
from reelrank.operators.catalogue import deduplicate_movies, explode_genres
from reelrank.operators.model import FactorModel
from reelrank.operators.profile import count_raters_per_movie
from reelrank.operators.recommend import listed_factors, recommend_top_movies
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import materialise, task_count

_PAIR_KEY = ["user_id", "movie_id"]


def ranking_metrics(
    model: FactorModel,
    training: DataFrame,
    test: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Compute precision, recall and NDCG for each user in the model who liked a movie in ``test``.

    Movies in a user's ``training`` rows are excluded from their recommendations.
    """
    relevant = materialise(test.filter(is_like()).select(_PAIR_KEY).distinct())
    eval_users = model.user_factors.join(
        relevant.groupBy("user_id").agg(count("*").alias("n_relevant")), "user_id"
    )
    recommendations = recommend_top_movies(
        eval_users.drop("n_relevant"), model.movie_factors, n, seen=training
    )
    hits = (
        recommendations.join(relevant, _PAIR_KEY, "left_semi")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_hits"), F.sum(_discount(col("position"))).alias("gain")
        )
    )
    ideal_positions = sequence(lit(1), least("n_relevant", lit(n)))
    ideal_dcg = aggregate(
        ideal_positions, lit(0.0), lambda acc, pos: acc + _discount(pos)
    )
    return (
        eval_users.join(hits, "user_id", "left")
        .fillna(0, ["n_hits", "gain"])
        .select(
            "user_id",
            "n_relevant",
            "n_hits",
            (col("n_hits") / n).alias(f"precision_at_{n}"),
            (col("n_hits") / col("n_relevant")).alias(f"recall_at_{n}"),
            (col("gain") / ideal_dcg).alias(f"ndcg_at_{n}"),
        )
    )


def recommendation_exposure(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Count the top-N lists that contain each catalogue movie, alongside its number of raters."""
    exposure = (
        recommend_top_movies(
            model.user_factors, listed_factors(model.movie_factors, movies), n
        )
        .groupBy("movie_id")
        .agg(count("*").alias("n_lists"), F.min("position").alias("best_position"))
    )
    n_users = model.user_factors.agg(count("*")).scalar()
    return (
        deduplicate_movies(movies)
        .join(exposure, "movie_id", "left")
        .join(count_raters_per_movie(ratings), "movie_id", "left")
        .fillna(0, ["n_lists", "n_raters"])
        .withColumn("list_share", try_divide("n_lists", n_users))
        .select("movie_id", "n_lists", "best_position", "list_share", "n_raters")
    )


def top_list_quality(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Compute quality metrics for each user's unfiltered top-N recommendations.

    Reports the counts of seen movies, movies missing from the catalogue and distinct genres, plus
    the mean number of raters per movie.
    """
    genres = (
        explode_genres(movies)
        .groupBy("movie_id")
        .agg(collect_list("genre").alias("genres"))
    )
    movie_metadata = materialise(
        model.movie_factors.select("movie_id")
        .join(
            deduplicate_movies(movies).withColumn("listed", lit(True)),
            "movie_id",
            "left",
        )
        .join(genres, "movie_id", "left")
        .join(count_raters_per_movie(ratings), "movie_id", "left")
        .select(
            "movie_id", "listed", "genres", zeroifnull("n_raters").alias("n_raters")
        )
    )
    seen = (
        ratings.filter(has_both_ids())
        .select(_PAIR_KEY)
        .distinct()
        .withColumn("seen", lit(1))
    )
    recommendations = (
        recommend_top_movies(model.user_factors, model.movie_factors, n)
        .join(seen, _PAIR_KEY, "left")
        .repartition(task_count(ratings.sparkSession), "user_id")
    )
    # Exploding yields one row per genre. Non-genre metrics use only the first to avoid overcounting.
    is_first_row = zeroifnull("genre_no") == 0
    metrics = (
        skew_aware_join(recommendations, movie_metadata, "movie_id")
        .select("*", posexplode_outer("genres").alias("genre_no", "genre"))
        .groupBy("user_id", "genre")
        .agg(
            count_if(is_first_row).alias("n_entries"),
            count_if(is_first_row & isnotnull("seen")).alias("n_seen"),
            count_if(is_first_row & isnull("listed")).alias("n_unlisted"),
            F.sum(when(is_first_row, col("n_raters"))).alias("n_raters"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_seen").alias("n_seen"),
            F.sum("n_unlisted").alias("n_unlisted"),
            count("genre").alias("n_genres"),
            (F.sum("n_raters") / F.sum("n_entries")).alias("mean_raters"),
        )
    )
    all_user_metrics = model.user_factors.select("user_id").join(
        metrics, "user_id", "left"
    )
    return all_user_metrics.fillna(0, ["n_seen", "n_unlisted", "n_genres"])


def _discount(position: Column) -> Column:
    return 1 / log2(position + 1)
