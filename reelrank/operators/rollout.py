"""Rollout metrics: per-user model comparison and uptake of served recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from reelrank import defaults
from reelrank.functions.ratings import is_usable, rmse
from reelrank.operators.feed import PAIR_KEY
from reelrank.operators.model import FactorModel
from reelrank.operators.recommend import listed_factors, recommend_top_movies_nested
from reelrank.operators.relational import skew_aware_join, union_all
from reelrank.runtime import materialise, run_concurrently

_HOUR_MICROS = 3_600_000_000


def compare_models_by_user(
    saved_model: FactorModel,
    delivered_model: FactorModel,
    movies: DataFrame,
    feed: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Compare the recommendations and RMSE of two models for each user in either model.

    ``held_by`` indicates which models contain the user. ``n_kept`` counts the catalogue movies in
    both top-``n`` lists. Both RMSEs cover the ``n_compared`` events that both models can score.
    """

    def get_top_movie_ids(
        model: FactorModel, other: FactorModel, output_col: str
    ) -> DataFrame:
        common_users = model.user_factors.join(
            other.user_factors, "user_id", "left_semi"
        )
        top_movies = recommend_top_movies_nested(
            common_users, listed_factors(model.movie_factors, movies), n
        )
        movie_ids = coalesce("recommendations.movie_id", array()).alias(output_col)
        return model.user_factors.join(top_movies, "user_id", "left").select(
            "user_id", movie_ids
        )

    def compute_user_rmse() -> DataFrame:
        scored = saved_model.predict(_get_usable_events(feed)).withColumnRenamed(
            "prediction", "earlier"
        )
        return (
            delivered_model.predict(scored)
            .groupBy("user_id")
            .agg(
                count("*").alias("n_compared"),
                rmse("earlier").alias("saved_rmse"),
                rmse().alias("delivered_rmse"),
            )
        )

    old_recs, new_recs, user_rmse = run_concurrently(
        feed.sparkSession,
        lambda: get_top_movie_ids(saved_model, delivered_model, "old"),
        lambda: get_top_movie_ids(delivered_model, saved_model, "new"),
        compute_user_rmse,
    )
    held_by = (
        when(isnull("new"), "saved").when(isnull("old"), "delivered").otherwise("both")
    )
    return (
        old_recs.join(new_recs, "user_id", "full")
        .join(user_rmse, "user_id", "left")
        .select(
            "user_id",
            held_by.alias("held_by"),
            array_size(array_intersect("old", "new")).cast("long").alias("n_kept"),
            zeroifnull("n_compared").alias("n_compared"),
            "saved_rmse",
            "delivered_rmse",
        )
    )


def compute_recommendation_uptake(
    requests: DataFrame,
    recs: DataFrame,
    feed: DataFrame,
    ratings: DataFrame,
    max_hours: int = 168,
) -> DataFrame:
    """Aggregate the ratings after each served request, split by whether the movie was recommended.

    ``requests`` has ``request_id``, ``user_id`` and ``requested_at``, and ``recs`` has ``user_id``
    and ``movie_id``. An event is attributed to its user's latest request if that request is less
    than ``max_hours`` old, with ties broken by the higher id. A *hit* is a rating of a recommended
    movie, and it is *new* if ``ratings`` has no row for that user and movie.
    """
    rec_pairs = materialise(recs.select(PAIR_KEY).distinct())
    rated = skew_aware_join(
        ratings.select(PAIR_KEY), rec_pairs, PAIR_KEY, "left_semi"
    ).distinct()
    flagged_recs = rec_pairs.join(
        rated.withColumn("was_rated", lit(True)), PAIR_KEY, "left"
    )
    flagged_recs = materialise(
        flagged_recs.select(*PAIR_KEY, isnull("was_rated").alias("is_new"))
    )

    served_users = materialise(requests.select("user_id").distinct())
    events = skew_aware_join(
        _get_usable_events(feed), served_users, "user_id", "left_semi"
    )
    attributed_events = materialise(
        _attribute_events_to_requests(events, requests, max_hours)
    )
    is_hit = isnotnull("is_new")
    request_metrics = (
        skew_aware_join(attributed_events, flagged_recs, PAIR_KEY, "left")
        .groupBy("request_id")
        .agg(
            count("*").alias("n_events"),
            count_if(is_hit).alias("n_hits"),
            count_if("is_new").alias("n_new_hits"),
            avg(when(is_hit, col("rating"))).alias("mean_hit_rating"),
            avg(when(~is_hit, col("rating"))).alias("mean_other_rating"),
        )
    )
    uptake = requests.select("request_id", "user_id").join(
        request_metrics, "request_id", "left"
    )
    return uptake.fillna(0, ["n_events", "n_hits", "n_new_hits"])


def _get_usable_events(feed: DataFrame) -> DataFrame:
    return (
        feed.filter(is_usable())
        .select("event_id", *PAIR_KEY, "rating", "rated_at")
        .distinct()
    )


def _attribute_events_to_requests(
    events: DataFrame, requests: DataFrame, max_hours: int
) -> DataFrame:
    """Match events to requests with an as-of join, partitioned by user and hour.

    Each hour is seeded with the latest request from earlier hours and processed independently, so a
    very active user's rows do not all end up in one task.
    """
    request_time = unix_micros("requested_at").alias("at")
    timeline = (
        requests.select(
            "user_id", request_time, struct(request_time, "request_id").alias("request")
        )
        .unionByName(
            events.select(
                *PAIR_KEY, "rating", unix_micros("rated_at").alias("at")
            ).dropna(),
            allowMissingColumns=True,
        )
        .withColumn("hour", expr(f"at div {_HOUR_MICROS}"))
    )
    user_window = Window.partitionBy("user_id").orderBy("hour")
    preceding_hours = user_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_requests = (
        timeline.groupBy("user_id", "hour")
        .agg(F.max("request").alias("request"))
        .withColumn("request", F.max("request").over(preceding_hours))
        .withColumns(dict.fromkeys(("at", "movie_id", "rating"), lit(None)))
    )
    # The default range frame includes requests with the same timestamp as the event.
    latest_request = F.max("request").over(
        Window.partitionBy("user_id", "hour").orderBy("at")
    )
    return (
        union_all([timeline, carryover_requests])
        .withColumn("request", latest_request)
        .filter(isnotnull("movie_id"))
        .filter(col("at") - col("request.at") < max_hours * _HOUR_MICROS)
        .select("request.request_id", *PAIR_KEY, "rating")
    )
