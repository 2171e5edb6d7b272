"""Data quality checks to run on ratings before model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from reelrank.functions.ratings import has_both_ids, is_finite, total
from reelrank.operators.profile import count_ratings_per_id
from reelrank.operators.relational import union_by_side, skew_aware_join, union_all

STAR_SCALE = [half_stars / 2 for half_stars in range(1, 11)]


def build_ratings_quality_report(
    ratings: DataFrame, movies: DataFrame, user_directory: DataFrame
) -> DataFrame:
    """Return one row per ``fault`` type, with the count and fraction of affected rows."""

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("n_ratings")))

    def aggregate_checks(row_counts: DataFrame, **checks: Column) -> DataFrame:
        totals = row_counts.agg(*(count.alias(name) for name, count in checks.items()))
        return totals.unpivot([], list(checks), "fault", "n_rows")

    n_ratings = F.count("*").alias("n_ratings")
    n_duplicates = total(col("n_ratings") - 1)
    value_checks = aggregate_checks(
        ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(n_ratings),
        null_user=count_rows_where(isnull("user_id")),
        null_movie=count_rows_where(isnull("movie_id")),
        null_time=count_rows_where(isnull("rated_at")),
        no_rating=count_rows_where(~is_finite("rating")),
        off_scale=count_rows_where(
            is_finite("rating") & ~col("rating").isin(STAR_SCALE)
        ),
        exact_copy=n_duplicates,
    )
    pair_checks = aggregate_checks(
        ratings.filter(has_both_ids()).groupBy("user_id", "movie_id").agg(n_ratings),
        repeated_pair=n_duplicates,
    )
    known_ids = union_by_side(
        user_directory.select("user_id"), movies.select("movie_id")
    ).distinct()
    foreign_key_checks = aggregate_checks(
        count_ratings_per_id(ratings)
        .filter(isnotnull("entity_id"))
        .join(known_ids, ["side", "entity_id"], "left_anti"),
        unlisted_movie=count_rows_where(col("side") == "movie"),
        unlisted_user=count_rows_where(col("side") == "user"),
    )
    failure_rate = try_divide("n_rows", ratings.agg(F.count("*")).scalar())
    return union_all([value_checks, pair_checks, foreign_key_checks]).withColumn(
        "share", failure_rate
    )


def validate_rating_files(
    files: DataFrame, lines: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count each file's parsed ``lines`` that are malformed, invalid or reference unknown movies.

    ``files`` has one column, the join key to ``lines``. Files with no lines report zero counts.
    """
    catalogue_ids = movies.select("movie_id", lit(True).alias("listed")).distinct()
    counts = (
        skew_aware_join(lines, catalogue_ids, "movie_id", "left")
        .groupBy(files.columns)
        .agg(
            F.count("*").alias("n_lines"),
            count_if(~col("has_header_width")).alias("n_wrong_width"),
            count_if(isnull("user_id")).alias("n_bad_user"),
            count_if(isnull("movie_id")).alias("n_bad_movie"),
            count_if(isnull("rating")).alias("n_bad_rating"),
            count_if("accepted").alias("n_accepted"),
            count_if(col("accepted") & isnull("listed")).alias("n_unlisted"),
        )
    )
    return files.join(counts, files.columns, "left").fillna(0, counts.columns[1:])
