"""User directory operators. Names match exactly, and a shared name resolves to its lowest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    trim,
    zeroifnull,
)

from reelrank import defaults
from reelrank.operators.relational import (
    skew_aware_join,
    with_size_stats,
    add_row_numbers,
    top_n_per_group,
    union_all,
)


def build_name_index(directory: DataFrame) -> DataFrame:
    """Map each ``user_name`` to its lowest ``user_id``, ignoring rows where either is null."""
    return (
        _filter_complete_rows(directory)
        .groupBy("user_name")
        .agg(F.min("user_id").alias("user_id"))
    )


def resolve_names(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``n_matches``, the number of ids that match the row's ``user_name``."""
    matches = (
        _filter_complete_rows(directory)
        .distinct()
        .groupBy("user_name")
        .agg(F.min("user_id").alias("user_id"), count("*").alias("n_matches"))
    )
    return skew_aware_join(df, matches, "user_name", "left").select(
        *df.columns, "user_id", zeroifnull("n_matches").alias("n_matches")
    )


def lookup_requested_names(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_name_index` for the names in ``requests``."""
    names = with_size_stats(requests.select("user_name").distinct())
    return with_size_stats(
        build_name_index(directory).join(names, "user_name", "left_semi")
    )


def lookup_requested_users(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values that the names in ``requests`` resolve to."""
    return lookup_requested_names(requests, directory).select("user_id").distinct()


def get_user_history(ratings: DataFrame, users: DataFrame | int) -> DataFrame:
    """Return all ratings for a single user id or a DataFrame of users."""
    if isinstance(users, int):
        return ratings.filter(col("user_id") == users)
    return skew_aware_join(ratings, users.select("user_id"), "user_id", "left_semi")


def get_recent_history(
    ratings: DataFrame, users: DataFrame | int, n: int = defaults.PREVIEW_ROWS
) -> DataFrame:
    """Return the latest ``n`` ratings for each user, with their ``position``."""
    order = [desc("rated_at"), "movie_id", "rating"]
    return top_n_per_group(get_user_history(ratings, users), ["user_id"], order, n)


def assign_new_user_ids(
    signups: DataFrame, directory: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Create directory rows for the non-blank signup names that have no id yet.

    Ids are consecutive in name order, starting after the maximum in ``directory`` and ``ratings``.
    """
    names = signups.filter(trim("user_name") != "").select("user_name").distinct()
    new_names = skew_aware_join(
        names, build_name_index(directory), "user_name", "left_anti"
    )
    existing_ids = union_all(df.select("user_id") for df in (directory, ratings))
    max_id = existing_ids.agg(zeroifnull(F.max("user_id"))).scalar()
    numbered = add_row_numbers(new_names, "user_name", "place")
    return numbered.select((col("place") + max_id).alias("user_id"), "user_name")


def find_directory_conflicts(directory: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the users who share a name, with their rating counts.

    ``reachable`` is true if any of the user's names resolves to their id.
    """
    entries = _filter_complete_rows(directory).distinct()
    names = entries.groupBy("user_name").agg(
        F.min("user_id").alias("resolves_to"), count("*").alias("n_ids")
    )
    reachable = names.select(
        col("resolves_to").alias("user_id"), lit(True).alias("reachable")
    )
    user_stats = (
        ratings.select("user_id")
        .unionByName(reachable, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.max("reachable").alias("reachable"),
            count_if(isnull("reachable")).alias("n"),
        )
    )
    conflicts = with_size_stats(
        skew_aware_join(
            entries, with_size_stats(names.filter(col("n_ids") > 1)), "user_name"
        )
    )
    return skew_aware_join(conflicts, user_stats, "user_id", "left").select(
        "user_name",
        "user_id",
        "resolves_to",
        isnotnull("reachable").alias("reachable"),
        zeroifnull("n").alias("n_ratings"),
    )


def _filter_complete_rows(directory: DataFrame) -> DataFrame:
    is_complete = isnotnull("user_id") & isnotnull("user_name")
    return directory.filter(is_complete).select("user_id", "user_name")
