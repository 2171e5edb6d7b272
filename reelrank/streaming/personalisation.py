"""Streaming jobs that update recommendations and user vectors between full training runs.

Both jobs keep a compact summary of each user's rating history as state, so a micro-batch
processes only the users it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    struct,
)

from reelrank import defaults
from reelrank.functions.ratings import has_both_ids
from reelrank.operators.fold_in import (
    add_moments,
    moment_terms,
    solve_moments,
    sum_moments,
)
from reelrank.operators.model import FactorModel, get_vector_dimension
from reelrank.operators.recommend import (
    NESTED_SCHEMA,
    explode_recommendations,
    flatten_recommendations,
    listed_factors,
    recommend_top_movies_nested,
)
from reelrank.operators.relational import skew_aware_join
from reelrank.operators.sampling import filter_usable_ratings
from reelrank.operators.search import CandidateIndex
from reelrank.sources.versions import KeyedTable
from reelrank.streaming.runner import (
    RunningJob,
    deduplicate_events,
    create_initial_state_stream,
    start,
)

_VECTORS_SCHEMA = "user_id bigint, n_ratings bigint, loss double, features array<float>"


def refresh_unseen_recommendations(
    feed: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    output_path: str,
    interval: str | None = None,
    n: int = defaults.N_RECOMMENDATIONS,
) -> RunningJob:
    """Upsert unseen-movie recommendations into ``lists`` when a user in the model rates a movie.

    Per-user state holds the factor vector and seen candidates, so it is bounded by catalogue size.
    """
    spark = feed.sparkSession
    table = KeyedTable(spark, f"{output_path}/lists", ["user_id"], NESTED_SCHEMA)
    index = CandidateIndex(listed_factors(model.movie_factors, movies))
    candidates = index.candidates.select("movie_id", col("movie_id").alias("seen"))

    def build_initial_state() -> DataFrame:
        rated_candidates = skew_aware_join(
            ratings.select("user_id", "movie_id"), candidates, "movie_id"
        )
        seen_by_user = rated_candidates.groupBy("user_id").agg(
            collect_set("seen").alias("seen")
        )
        return model.user_factors.join(seen_by_user, "user_id", "left").select(
            "user_id", struct("features", "seen").alias("before")
        )

    previously_seen = coalesce("before.seen", array().cast("array<bigint>"))
    active_users = (
        feed.filter(has_both_ids())
        .join(candidates, "movie_id", "left")
        .select("user_id", "seen", lit(True).alias("has_rated"))
        .unionByName(
            create_initial_state_stream(spark, build_initial_state, output_path),
            allowMissingColumns=True,
        )
        .groupBy("user_id")
        .agg(
            F.max("before").alias("before"),
            collect_set("seen").alias("since"),
            F.max("has_rated").alias("has_rated"),
        )
        .filter(col("has_rated") & isnotnull("before"))
        .select(
            "user_id",
            "before.features",
            concat(previously_seen, "since").alias("excluded"),
        )
    )

    def upsert_recommendations(users: DataFrame, batch_id: int) -> None:
        recommendations = recommend_top_movies_nested(users, index, n)
        # Left join so users with no unseen movies still get a row to overwrite their stale list.
        table.upsert(
            users.select("user_id").join(recommendations, "user_id", "left"), batch_id
        )

    query = start(active_users, upsert_recommendations, output_path, interval)
    return RunningJob(
        query, lambda: flatten_recommendations(explode_recommendations(table.read()))
    )


def update_user_vectors(
    feed: DataFrame,
    movie_factors: DataFrame,
    ratings: DataFrame,
    output_path: str,
    interval: str | None = None,
    reg_param: float = defaults.REG_PARAM,
) -> RunningJob:
    """Refit a user's vector in ``user_vectors`` as they add ratings, with movie factors fixed.

    Per-user state holds the second moments of all their ratings; its size depends only on the rank.
    """
    spark = feed.sparkSession
    rank = max(1, get_vector_dimension(movie_factors))
    table = KeyedTable(
        spark, f"{output_path}/user_vectors", ["user_id"], _VECTORS_SCHEMA
    )

    def build_initial_state() -> DataFrame:
        ratings_with_factors = skew_aware_join(
            filter_usable_ratings(ratings), movie_factors, "movie_id"
        )
        return sum_moments(ratings_with_factors, "user_id", rank)

    events = deduplicate_events(filter_usable_ratings(feed)).join(
        movie_factors, "movie_id"
    )
    terms = (
        moment_terms(events, "user_id", rank)
        .withColumn("has_rated", lit(True))
        .unionByName(
            create_initial_state_stream(spark, build_initial_state, output_path),
            allowMissingColumns=True,
        )
    )
    moments = add_moments(terms, "user_id", rank, F.max("has_rated").alias("has_rated"))

    def upsert_vectors(user_moments: DataFrame, batch_id: int) -> None:
        table.upsert(solve_moments(user_moments, "user_id", rank, reg_param), batch_id)

    return RunningJob(
        start(moments.filter("has_rated"), upsert_vectors, output_path, interval),
        table.read,
    )
