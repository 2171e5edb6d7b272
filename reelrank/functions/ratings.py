"""Predicates and metrics over the columns ``user_id``, ``movie_id`` and ``rating``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    conv,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    negative,
    sqrt,
    substring,
    try_divide,
)

from reelrank import defaults


def is_finite(value: Column | str) -> Column:
    """True for a finite number; false for null, NaN and positive or negative infinity."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return isnotnull(value) & (F.abs(value) < float("inf"))


def has_both_ids() -> Column:
    """True when both ``user_id`` and ``movie_id`` are non-null."""
    return isnotnull("user_id") & isnotnull("movie_id")


def is_usable() -> Column:
    """True when the row is valid for training: both ids are non-null and the rating is finite."""
    return has_both_ids() & is_finite("rating")


def is_like(threshold: float = defaults.LIKE_THRESHOLD) -> Column:
    """True when the row is valid and its rating is at least ``threshold``."""
    return is_usable() & (col("rating") >= threshold)


def pair_hash(salt: str, seed: int) -> Column:
    """Return the first 32 bits of ``MD5('<salt>:<seed>:<user_id>:<movie_id>')`` as a long.

    MD5 is used because any other system can reproduce it. ``salt`` keeps hashes that share
    a seed independent of each other.
    """
    hash_input = concat(lit(f"{salt}:{seed}:"), "user_id", lit(":"), "movie_id")
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("long")


def is_training(
    seed: int = defaults.SEED, train_percent: int = defaults.TRAIN_PERCENT
) -> Column:
    """True for the training split: about ``train_percent`` percent of all user-movie pairs."""
    return pair_hash("split", seed) % 100 < train_percent


def fold_number(seed: int = defaults.SEED, n_folds: int = defaults.N_FOLDS) -> Column:
    """Return the zero-based cross-validation fold of the row's user-movie pair."""
    return (pair_hash("fold", seed) % n_folds).cast("int")


def count_distinct_with_null(column: str) -> Column:
    """Count distinct values, treating null as a value."""
    return count_distinct(column) + least(count_if(isnull(column)), lit(1))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def rmse(prediction: Column | str = "prediction") -> Column:
    """Compute the root mean squared error against ``rating``, skipping null predictions."""
    error = col("rating").cast("double") + negative(prediction)
    return sqrt(avg(error * error))


def sparsity_pct() -> Column:
    """Compute rating matrix sparsity in percent from ``n_ratings``, ``n_users`` and ``n_movies``.

    Every row counts as a filled cell, so duplicate ratings lower it. Returns null for empty input.
    """
    n_cells = col("n_users").cast("double") * col("n_movies")
    return (100 * (1 - try_divide("n_ratings", n_cells))).alias("sparsity_pct")
