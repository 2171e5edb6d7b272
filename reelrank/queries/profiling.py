"""Queries that profile the ratings data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelrank.functions.ratings import count_distinct_with_null
from reelrank.operators import catalogue, graph, profile, quality, sketches
from reelrank.plans import profiling
from reelrank.runtime import new_work_folder
from reelrank.sources.dataset import Dataset


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return the matrix size, sparsity and catalogue join counts."""
    return profiling.profile_dataset(
        Dataset(spark, data_dir), new_work_folder(spark, "profile")
    )


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 ratings in a deterministic order."""
    return profile.preview_table(Dataset(spark, data_dir).ratings)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ratings to the catalogue to add title and genres, keeping unmatched ratings."""
    data = Dataset(spark, data_dir)
    return catalogue.enrich_ratings(data.ratings, data.movies)


def count_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings rows, including null ratings and duplicates."""
    return Dataset(spark, data_dir).ratings.agg(count("*").alias("n_ratings"))


def count_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users in the ratings, counting null as one value."""
    return Dataset(spark, data_dir).ratings.agg(
        count_distinct_with_null("user_id").alias("n_users")
    )


def count_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct movies in the ratings, counting null as one value."""
    return Dataset(spark, data_dir).ratings.agg(
        count_distinct_with_null("movie_id").alias("n_movies")
    )


def sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and sparsity percentage of the rating matrix."""
    return profile.compute_matrix_sparsity(Dataset(spark, data_dir).ratings)


def sparsity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative size and sparsity of the rating matrix by month."""
    return profile.compute_sparsity_by_month(Dataset(spark, data_dir).ratings)


def sparsity_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matrix size and sparsity per genre, to show where training data is scarce."""
    data = Dataset(spark, data_dir)
    return profile.compute_sparsity_by_genre(data.ratings, data.movies)


def approx_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, distinct movies and sparsity, per month and overall."""
    return sketches.estimate_sparsity(Dataset(spark, data_dir).ratings)


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and movies that each account for at least 0.5% of all ratings."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).ratings)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's ratings: count, mean, median and time range."""
    return profile.summarise_user_activity(Dataset(spark, data_dir).ratings)


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rater count and mean rating, using the latest rating per user."""
    data = Dataset(spark, data_dir)
    return profile.summarise_movie_ratings(data.ratings, data.movies)


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings with each of nine data quality issues that break or bias training."""
    data = Dataset(spark, data_dir)
    return quality.build_ratings_quality_report(
        data.ratings, data.movies, data.directory
    )


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; predictions across them are meaningless."""
    return graph.connected_components(Dataset(spark, data_dir).ratings)


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's k-core, where every user and movie has at least ten neighbours."""
    return graph.find_k_core(Dataset(spark, data_dir).ratings)
