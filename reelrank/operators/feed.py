"""Operators for rating events, which may arrive late or be delivered more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnull, struct, when

from reelrank.functions.ratings import is_usable

PAIR_KEY = ["user_id", "movie_id"]


def union_with_feed(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Union ratings with deduplicated events. Rows sharing an ``event_id`` must be identical."""
    events = feed.select("event_id", *ratings.columns).distinct()
    return ratings.unionByName(events.drop("event_id"))


def get_latest_ratings(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the usable row with the highest precedence per user-movie pair across both inputs.

    ``outcome`` is ``inserted`` if only the feed has the pair, ``updated`` if an event supersedes
    its existing ratings, and otherwise ``kept``.
    """
    usable = feed.unionByName(
        ratings.drop("event_id"), allowMissingColumns=True
    ).filter(is_usable())
    return _with_outcome(
        usable.groupBy(PAIR_KEY).agg(
            F.max(precedence()).alias("winner"),
            bool_or(isnull("event_id")).alias("is_rated"),
        )
    )


def get_rating_upserts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to insert or update when merging ``incoming`` into ``current``.

    Both inputs are results of :func:`get_latest_ratings`.
    """
    was_rated = (col("outcome") != "inserted").alias("was_rated")
    stored = current.select(*PAIR_KEY, precedence().alias("stored"), was_rated)
    has_changed = (col("winner") > col("stored")) | (
        col("is_rated") != col("was_rated")
    )
    return _with_outcome(
        incoming.join(stored, PAIR_KEY, "left")
        .withColumn("winner", greatest(precedence(), "stored"))
        .withColumn("is_rated", greatest(col("outcome") != "inserted", "was_rated"))
        .filter(isnull("stored") | has_changed)
    )


def precedence() -> Column:
    """Return the sort key used to select the latest rating.

    On equal timestamps, an event outranks a stored rating because a null ``event_id`` sorts first.
    """
    return struct("rated_at", "event_id", "rating")


def _with_outcome(latest: DataFrame) -> DataFrame:
    outcome = when(~col("is_rated"), "inserted").when(isnull("winner.event_id"), "kept")
    fields = "winner.event_id", "winner.rating", "winner.rated_at"
    return latest.select(
        *PAIR_KEY, *fields, outcome.otherwise("updated").alias("outcome")
    )
