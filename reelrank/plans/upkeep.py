"""Incremental updates to the stored user directory and ratings table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelrank.operators.directory import assign_new_user_ids
from reelrank.operators.feed import PAIR_KEY, get_latest_ratings, get_rating_upserts
from reelrank.operators.sampling import filter_unusable_ratings
from reelrank.runtime import run_concurrently
from reelrank.sources.dataset import SCHEMAS
from reelrank.sources.versions import KeyedTable, StoredTable


def register_users(
    signups: DataFrame, ratings: DataFrame, directory_path: str
) -> DataFrame:
    """Append new users to the stored directory and return all its rows with an ``is_new`` flag.

    The append is atomic, so a rerun never assigns a second id to the same name.
    """
    table = StoredTable(signups.sparkSession, directory_path, SCHEMAS["user_directory"])
    existing_users = table.read().select("user_id", "user_name")
    new_users = assign_new_user_ids(signups, existing_users, ratings)
    table.append(new_users)
    return existing_users.withColumn("is_new", lit(False)).unionByName(
        new_users.withColumn("is_new", lit(True))
    )


def merge_rating_feed(
    ratings: DataFrame, feed: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert events into the table of latest ratings per user and movie, and return the table.

    The result always equals a single merge of all ``ratings`` and feeds so far, with ``outcome`` as
    defined by :func:`reelrank.operators.feed.get_latest_ratings`. Later runs therefore need only
    the new ratings. Only changed rows are written, so replaying a feed writes no rows.
    """
    spark = ratings.sparkSession
    table = KeyedTable(spark, table_path, PAIR_KEY)
    quarantine = KeyedTable(spark, quarantine_path, ["event_id"])

    def merge() -> None:
        incoming = get_latest_ratings(ratings, feed)
        table.upsert(
            get_rating_upserts(table.read(), incoming) if table.exists() else incoming
        )

    run_concurrently(
        spark,
        merge,
        lambda: quarantine.upsert(filter_unusable_ratings(feed).distinct()),
    )
    return table.read()
