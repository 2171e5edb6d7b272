"""Operators for the movie catalogue, where ids may be missing or duplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    row_number,
    struct,
    when,
    zeroifnull,
)

from reelrank.functions.text import split_genres
from reelrank.operators.relational import skew_aware_join, top_n_per_group


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Return one row per non-null ``movie_id``, keeping the title that sorts first."""
    return _drop_null_ids(movies).groupBy("movie_id").agg(F.min("title").alias("title"))


def number_catalogue_entries(movies: DataFrame) -> DataFrame:
    """Assign a zero-based ``entry_no`` within each movie id, ordered by title with nulls last."""
    movie_window = Window.partitionBy("movie_id").orderBy(asc_nulls_last("title"))
    entry_no = row_number().over(movie_window).cast("long") - 1
    return _drop_null_ids(movies).select(
        "movie_id", entry_no.alias("entry_no"), "title"
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` and ``genre`` pairs across all catalogue rows."""
    genre = explode(split_genres("genres")).alias("genre")
    return _drop_null_ids(movies).select("movie_id", genre).distinct()


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join ratings to the catalogue. Duplicate catalogue ids yield one row per match."""
    return skew_aware_join(ratings, movies, "movie_id", "left")


def attach_titles(candidates: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``, returning one row per catalogue match and dropping unmatched candidates."""
    joined = skew_aware_join(candidates, movies.select("movie_id", "title"), "movie_id")
    return joined.select(*candidates.columns, "title")


def diff_catalogues(old: DataFrame, new: DataFrame, ratings: DataFrame) -> DataFrame:
    """Classify each movie as added, removed, changed or the same, and count its ratings.

    Duplicate ids are resolved by keeping the first row ordered by title, then genres.
    """

    def deduplicate(movies: DataFrame, struct_name: str) -> DataFrame:
        order = [asc_nulls_last("title"), asc_nulls_last("genres")]
        deduplicated = top_n_per_group(_drop_null_ids(movies), ["movie_id"], order, 1)
        return deduplicated.select(
            "movie_id", struct("title", "genres").alias(struct_name)
        )

    outcome = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") == col("new"), "same")
        .otherwise("changed")
    )
    return (
        deduplicate(old, "old")
        .join(deduplicate(new, "new"), "movie_id", "full")
        .join(ratings.groupBy("movie_id").count(), "movie_id", "left")
        .withColumn("shown", coalesce("new", "old"))
        .select(
            "movie_id",
            outcome.alias("outcome"),
            "shown.*",
            zeroifnull("count").alias("n_ratings"),
        )
    )


def _drop_null_ids(movies: DataFrame) -> DataFrame:
    return movies.filter(isnotnull("movie_id"))
