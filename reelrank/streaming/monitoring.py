"""Streaming jobs that maintain metrics for the rating feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    unix_micros,
)

from reelrank import defaults
from reelrank.functions.dates import utc_date
from reelrank.functions.ratings import is_like, is_usable, sparsity_pct, total
from reelrank.operators.model import FactorModel
from reelrank.operators.profile import explode_by_side
from reelrank.operators.relational import top_n_per_group
from reelrank.sources.key_index import KeyIndex
from reelrank.sources.versions import StoredTable
from reelrank.streaming.runner import (
    RunningJob,
    deduplicate_events,
    create_initial_state_stream,
    start,
)

_SPARSITY_SCHEMA = (
    "n_ratings bigint, n_users bigint, n_movies bigint, sparsity_pct double"
)
_ERROR_SCHEMA = (
    "rated_on date, n_events bigint, n_scored bigint, squared_error double, rmse double"
)
_TRENDING_SCHEMA = "window_start date, position bigint, movie_id bigint, n_fans bigint"


def track_sparsity(
    feed: DataFrame, ratings: DataFrame, output_path: str, interval: str | None = None
) -> RunningJob:
    """Maintain ``sparsity``: the exact matrix size and sparsity for ``ratings`` plus all events.

    A single deduplication emits the first occurrence of each event id, user and movie. Each
    micro-batch adds these first occurrences to the published counts.
    """
    table = StoredTable(feed.sparkSession, f"{output_path}/sparsity", _SPARSITY_SCHEMA)
    side = col("side")

    def build_initial_state() -> DataFrame:
        rating_count = ratings.agg(
            lit("history").alias("side"), count("*").alias("n_ratings")
        )
        return (
            explode_by_side(ratings)
            .distinct()
            .unionByName(rating_count, allowMissingColumns=True)
        )

    keys = expr(
        "stack(3, 'event', event_id, 1L, 'user', user_id, 0L, 'movie', movie_id, 0L)"
    )
    distinct_keys = (
        feed.select(keys.alias("side", "entity_id", "n_ratings"))
        .unionByName(
            create_initial_state_stream(
                feed.sparkSession, build_initial_state, output_path
            )
        )
        .dropDuplicates(["side", "entity_id"])
    )

    def update_sparsity(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.select(
            "n_ratings",
            (side == "user").cast("long").alias("n_users"),
            (side == "movie").cast("long").alias("n_movies"),
        )
        counts = table.read().select(increments.columns).unionByName(increments)
        totals = counts.agg(*(total(name).alias(name) for name in increments.columns))
        table.replace(totals.select("*", sparsity_pct()), batch_id)

    return RunningJob(
        start(distinct_keys, update_sparsity, output_path, interval), table.read
    )


def track_prediction_error(
    feed: DataFrame, model: FactorModel, output_path: str, interval: str | None = None
) -> RunningJob:
    """Maintain ``daily_error``: the model's RMSE and coverage by the UTC date of ``rated_at``.

    The table stores additive aggregates, so late events are added to the totals for their date.
    """
    table = StoredTable(feed.sparkSession, f"{output_path}/daily_error", _ERROR_SCHEMA)
    events = deduplicate_events(feed.filter(is_usable() & isnotnull("rated_at")))
    user_index = KeyIndex(model.user_factors, "user_id")

    def update_daily_error(batch_df: DataFrame, batch_id: int) -> None:
        batch_model = FactorModel(
            user_index.rows_for(batch_df), model.movie_factors, model.rank
        )
        increments = batch_model.predict(batch_df, keep_cold=True).select(
            utc_date("rated_at").alias("rated_on"),
            lit(1).alias("n_events"),
            isnotnull("prediction").cast("long").alias("n_scored"),
            ((col("rating") - col("prediction")) ** 2).alias("squared_error"),
        )
        daily_metrics = (
            increments.unionByName(table.read().drop("rmse"))
            .groupBy("rated_on")
            .agg(*(total(name).alias(name) for name in increments.columns[1:]))
            .withColumn("rmse", sqrt(try_divide("squared_error", "n_scored")))
        )
        table.replace(daily_metrics, batch_id)

    return RunningJob(
        start(events, update_daily_error, output_path, interval), table.read
    )


def track_trending_movies(
    feed: DataFrame,
    output_path: str,
    interval: str | None = None,
    n: int = defaults.N_RECOMMENDATIONS,
    window_days: int = 7,
    max_delay_hours: int = 24,
) -> RunningJob:
    """Maintain ``trending``: the movies liked by the most distinct users in daily sliding windows.

    A like is counted if ``received_at`` is at most ``max_delay_hours`` after ``rated_at``. This
    uses only the event's own timestamps, so unlike a watermark it is independent of arrival order.
    """
    table = StoredTable(feed.sparkSession, f"{output_path}/trending", _TRENDING_SCHEMA)
    delay_micros = unix_micros("received_at") - unix_micros("rated_at")
    event_date = utc_date("rated_at")
    window_starts = array(
        *(date_sub(event_date, offset) for offset in range(window_days))
    )
    like_counts = (
        feed.filter(is_like() & (delay_micros <= max_delay_hours * 3_600_000_000))
        .select(explode(window_starts).alias("window_start"), "movie_id", "user_id")
        .dropDuplicates(["window_start", "movie_id", "user_id"])
        .groupBy("window_start", "movie_id")
        .agg(count("*").alias("n_fans"))
    )

    def update_rankings(updated_counts: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so only the previous top N and the updated movies need ranking.
        candidates = (
            updated_counts.unionByName(table.read().drop("position"))
            .groupBy("window_start", "movie_id")
            .agg(F.max("n_fans").alias("n_fans"))
        )
        rankings = top_n_per_group(
            candidates, ["window_start"], [desc("n_fans"), "movie_id"], n
        )
        table.replace(
            rankings.select("window_start", "position", "movie_id", "n_fans"), batch_id
        )

    return RunningJob(
        start(like_counts, update_rankings, output_path, interval), table.read
    )
