"""Deterministic train/test splits and folds based on a hash of the user-movie pair.

A row's assignment never depends on partitioning or on other rows, and duplicates of a pair stay
together, which prevents leakage from the training set into the test set.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when, xxhash64

from reelrank import defaults
from reelrank.functions.ratings import fold_number, is_training, is_usable, total
from reelrank.runtime import cached, materialise


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with non-null user and movie ids and a finite rating."""
    return ratings.filter(is_usable())


def filter_unusable_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows unusable for training, with the first failed check as ``reason``."""
    reason = when(isnull("user_id"), "no_user").when(isnull("movie_id"), "no_movie")
    return ratings.filter(~is_usable()).withColumn(
        "reason", reason.otherwise("no_rating")
    )


def label_split(
    ratings: DataFrame,
    seed: int = defaults.SEED,
    train_percent: int = defaults.TRAIN_PERCENT,
) -> DataFrame:
    """Return the usable rows with a ``split`` column set to ``train`` or ``test``."""
    split = when(is_training(seed, train_percent), "train").otherwise("test")
    return filter_usable_ratings(ratings).withColumn("split", split)


def split_ratings(
    ratings: DataFrame,
    seed: int = defaults.SEED,
    train_percent: int = defaults.TRAIN_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Split the usable rows into a training set and a test set."""
    usable = filter_usable_ratings(ratings)
    is_train_row = is_training(seed, train_percent)
    return usable.filter(is_train_row), usable.filter(~is_train_row)


def materialise_split(
    ratings: DataFrame,
    seed: int = defaults.SEED,
    train_percent: int = defaults.TRAIN_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Materialise the ids and ratings of :func:`split_ratings` to avoid rehashing on each read."""
    df = ratings.select("user_id", "movie_id", "rating")
    labelled = materialise(label_split(df, seed, train_percent))
    return tuple(
        labelled.filter(col("split") == name).drop("split")
        for name in ("train", "test")
    )


@contextmanager
def cached_split(
    ratings: DataFrame,
    seed: int = defaults.SEED,
    train_percent: int = defaults.TRAIN_PERCENT,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the same split as :func:`materialise_split`, cached only within the ``with`` block."""
    usable = filter_usable_ratings(ratings).select("user_id", "movie_id", "rating")
    with cached(
        usable.withColumn("trains", is_training(seed, train_percent))
    ) as labelled:
        yield labelled.filter("trains").drop("trains"), labelled.filter(
            "NOT trains"
        ).drop("trains")


def fingerprint_ratings(ratings: DataFrame) -> str:
    """Compute an order-independent fingerprint of the usable rows, including duplicates."""
    row_hash = xxhash64("user_id", "movie_id", "rating").cast("decimal(20)")
    n_rows, hash_sum = (
        filter_usable_ratings(ratings).agg(count("*"), total(row_hash)).first()
    )
    return f"rows{n_rows}-{int(hash_sum) % 2**64:016x}"


def assign_folds(
    training: DataFrame, seed: int = defaults.SEED, n_folds: int = defaults.N_FOLDS
) -> DataFrame:
    """Add a 0-based cross-validation ``fold`` column to a training set."""
    return training.withColumn("fold", fold_number(seed, n_folds))
