"""Size, sparsity and summary statistics for the rating matrix.

Sparsity metrics include every row, and a null id counts as one additional user or movie.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from reelrank import defaults
from reelrank.functions.dates import utc_month
from reelrank.functions.ratings import has_both_ids, is_usable, sparsity_pct, total
from reelrank.operators.catalogue import deduplicate_movies, explode_genres
from reelrank.operators.relational import skew_aware_join

NO_GENRE = "(none)"


def preview_table(df: DataFrame, n: int = defaults.PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns so that the result is deterministic."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(n)


def explode_by_side(ratings: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot both ids into ``side`` and ``entity_id``, so one scan aggregates users and movies."""
    sides = stack(lit(2), lit("user"), "user_id", lit("movie"), "movie_id")
    return ratings.select(sides.alias("side", "entity_id"), *columns)


def count_ratings_per_id(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` per ``side`` and ``entity_id``, including null ids."""
    return (
        explode_by_side(ratings)
        .groupBy("side", "entity_id")
        .agg(count("*").alias("n_ratings"))
    )


def count_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Count the distinct users per ``movie_id`` as ``n_raters``."""
    n_raters = count_distinct("user_id").alias("n_raters")
    return ratings.filter(has_both_ids()).groupBy("movie_id").agg(n_raters)


def compute_matrix_sparsity(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_ratings``, ``n_users``, ``n_movies`` and ``sparsity_pct``."""
    return (
        count_ratings_per_id(ratings)
        .agg(*_matrix_size_aggregates())
        .select("*", sparsity_pct())
    )


def build_dataset_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the sparsity metrics plus row counts for the catalogue and its join with the ratings.

    The join cardinality is derived from per-movie row counts, without running the row-level join.
    """
    catalogue_counts = movies.groupBy(
        lit("movie").alias("side"), col("movie_id").alias("entity_id")
    ).agg(count("*").alias("n_listed"))
    n_movie_ratings = when(col("side") == "movie", col("n_ratings"))
    return (
        count_ratings_per_id(ratings)
        .join(catalogue_counts, ["side", "entity_id"], "left")
        .agg(
            *_matrix_size_aggregates(),
            total(n_movie_ratings * coalesce("n_listed", lit(1))).alias(
                "n_joined_rows"
            ),
            total(when(isnull("n_listed"), n_movie_ratings)).alias("n_unmatched"),
        )
        .select(
            "n_ratings",
            "n_users",
            "n_movies",
            sparsity_pct(),
            movies.agg(count("*")).scalar().alias("n_catalogue_rows"),
            "n_joined_rows",
            "n_unmatched",
        )
    )


def compute_sparsity_by_month(ratings: DataFrame) -> DataFrame:
    """Compute cumulative matrix size and sparsity at the end of each UTC month with ratings.

    Each id is counted only in its first month, so running sums give exact distinct counts.
    """
    dated_ratings = ratings.filter(isnotnull("rated_at")).withColumn(
        "month_start", utc_month("rated_at")
    )
    first_seen = (
        explode_by_side(dated_ratings, "month_start")
        .groupBy("side", "entity_id")
        .agg(F.min("month_start").alias("month_start"))
    )
    monthly_counts = (
        first_seen.unionByName(
            dated_ratings.groupBy("month_start").count(), allowMissingColumns=True
        )
        .groupBy("month_start")
        .agg(F.sum("count").alias("n_ratings"), *_matrix_size_aggregates()[1:])
    )
    # Only one row per calendar month remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("month_start")
    running_totals = (
        F.sum(name).over(cumulative_window).alias(name)
        for name in monthly_counts.columns[1:]
    )
    return monthly_counts.select("month_start", *running_totals).select(
        "*", sparsity_pct()
    )


def compute_sparsity_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute matrix size and sparsity per genre, using ``NO_GENRE`` for movies without one."""
    genres = explode_genres(movies)
    genre = coalesce("genre", lit(NO_GENRE)).alias("genre")
    movie_counts = (
        ratings.groupBy("movie_id")
        .count()
        .join(genres, "movie_id", "left")
        .groupBy(genre)
        .agg(F.sum("count").alias("n_ratings"), count("*").alias("n_movies"))
    )
    user_counts = (
        skew_aware_join(
            ratings.select("movie_id", "user_id"), genres, "movie_id", "left"
        )
        .select(genre, "user_id")
        .distinct()
        .groupBy("genre")
        .agg(count("*").alias("n_users"))
    )
    sizes = movie_counts.join(user_counts, "genre")
    return sizes.select("genre", "n_ratings", "n_users", "n_movies", sparsity_pct())


def summarise_user_activity(ratings: DataFrame) -> DataFrame:
    """Return each user's rating and movie counts, mean and median rating, and rating time range.

    The exact median is computed from a histogram of the user's rating values. On a discrete star
    scale, the histogram stays small regardless of the user's row count.
    """
    usable_ratings = ratings.filter(is_usable())
    user_window = Window.partitionBy("user_id")
    histogram = (
        usable_ratings.groupBy("user_id", col("rating").cast("double").alias("value"))
        .agg(
            count("*").alias("n"),
            F.min("rated_at").alias("first"),
            F.max("rated_at").alias("last"),
        )
        .withColumn("up_to", F.sum("n").over(user_window.orderBy("value")))
        .withColumn("half", F.sum("n").over(user_window) / 2)
    )
    # The midpoint falls inside one bin or exactly between two, whose values are then averaged.
    is_median_bin = col("half").between(col("up_to") - col("n"), col("up_to"))
    summary = histogram.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum(col("value") * col("n")) / F.sum("n")).alias("mean_rating"),
        avg(when(is_median_bin, col("value"))).alias("median_rating"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )
    movie_counts = usable_ratings.groupBy("user_id").agg(
        count_distinct("movie_id").alias("n_movies")
    )
    return summary.join(movie_counts, "user_id").select(
        "user_id", "n_ratings", "n_movies", *summary.columns[2:]
    )


def summarise_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count, user count and mean rating of each catalogue or rated movie.

    The mean uses only each user's latest rating of the movie.
    """
    rating_stats = (
        ratings.filter(is_usable())
        .groupBy("movie_id", "user_id")
        .agg(count("*").alias("n"), F.max(struct("rated_at", "rating")).alias("vote"))
        .groupBy("movie_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_users"),
            avg("vote.rating").alias("mean_vote"),
        )
    )
    return (
        deduplicate_movies(movies)
        .select("movie_id", lit(True).alias("listed"), "title")
        .join(rating_stats, "movie_id", "full")
        .fillna({"listed": False, "n_ratings": 0, "n_users": 0})
    )


def _matrix_size_aggregates() -> list[Column]:
    """Return rating, user and movie count aggregates for input with one row per ``side`` and id."""
    is_user = col("side") == "user"
    is_movie = col("side") == "movie"
    return [
        total(when(is_movie, col("n_ratings"))).alias("n_ratings"),
        count_if(is_user).alias("n_users"),
        count_if(is_movie).alias("n_movies"),
    ]
