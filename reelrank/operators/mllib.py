"""Interoperability with MLlib's ``ALS``, whose ids are limited to 32 bits."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from reelrank import defaults
from reelrank.functions.ratings import is_usable
from reelrank.kernels.arrays import to_matrix, to_vectors
from reelrank.kernels.least_squares import Evidence, solve
from reelrank.operators.model import FactorModel
from reelrank.operators.relational import skew_aware_join, add_row_numbers
from reelrank.runtime import (
    cached,
    get_core_count,
    materialise,
    run_concurrently,
    task_count,
)

# Users with more rows than this are salted across several MLlib user ids.
MAX_USER_ROWS = 20_000
# Target maximum rows per MLlib block, since a task holds a whole block in memory.
MAX_BLOCK_ROWS = 20_000_000

_LOWEST_ID, _HIGHEST_ID = -(2**31), 2**31 - 1


def fit_with_mllib(
    ratings: DataFrame,
    rank: int = defaults.RANK,
    reg_param: float = defaults.REG_PARAM,
    iterations: int = defaults.ITERATIONS,
    seed: int = defaults.SEED,
) -> FactorModel:
    """Fit the objective of :func:`reelrank.operators.als.fit_model` with MLlib, as a cross-check.

    Ids are mapped to 32-bit indices for the fit and restored afterwards. MLlib processes all rows
    of an index in one task, so very active users are salted across several indices. Each such
    user's single vector is solved after the fit, from their mean rating of each movie. Movies are
    not salted, so all rows of a movie still go to one task.
    """
    spark = ratings.sparkSession
    estimator = ALS(
        rank=rank, regParam=reg_param, maxIter=iterations, nonnegative=True, seed=seed
    )
    with cached(
        ratings.filter(is_usable()).select("user_id", "movie_id", "rating")
    ) as usable_ratings:
        user_index, movie_index, indexed_ratings = index_ratings(usable_ratings)
        salted_users = user_index.filter("n_numbers > 1").select("user_id")
        grouped_pairs = skew_aware_join(
            usable_ratings, salted_users, "user_id", "left_semi"
        ).groupBy("user_id", "movie_id")
        # Each iteration shuffles a user's vector to every movie block in which they rated, so
        # use only as many movie blocks as the core count and memory limit require.
        min_blocks = math.ceil(usable_ratings.count() / MAX_BLOCK_ROWS)
        estimator.setNumUserBlocks(max(min_blocks, task_count(spark)))
        estimator.setNumItemBlocks(max(min_blocks, get_core_count(spark)))
        als_model, mean_ratings = run_concurrently(
            spark,
            lambda: estimator.fit(indexed_ratings),
            lambda: materialise(
                grouped_pairs.agg(count("*").alias("n"), avg("rating").alias("mean"))
            ),
        )

    def solve_user(user_rows: pa.Table) -> pa.Table:
        weights, ratings = (
            user_rows[name].to_numpy().astype(float) for name in ("n", "mean")
        )
        row_indices = np.arange(len(user_rows))
        evidence = Evidence(
            row_indices * 0,
            row_indices,
            weights,
            ratings,
            to_matrix(user_rows["features"]),
        )
        vector = to_vectors(solve(evidence, 1, reg_param))
        return pa.table({"user_id": user_rows["user_id"][:1], "features": vector})

    movie_factors = movie_index.join(
        als_model.itemFactors.toDF("item", "features"), "item"
    )
    unsalted_user_factors = user_index.filter("n_numbers = 1").join(
        als_model.userFactors.toDF("user", "features"), "user"
    )
    salted_user_factors = (
        skew_aware_join(mean_ratings, movie_factors, "movie_id")
        .groupBy("user_id")
        .applyInArrow(solve_user, "user_id bigint, features array<float>")
    )
    return FactorModel(
        unsalted_user_factors.select(salted_user_factors.columns).union(
            salted_user_factors
        ),
        movie_factors,
        rank,
    )


def index_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the user index, the movie index and the ratings keyed by ``user`` and ``item``."""
    user_index, movie_index = run_concurrently(
        ratings.sparkSession,
        lambda: _build_id_index(ratings, "user_id", "user", MAX_USER_ROWS),
        lambda: _build_id_index(ratings, "movie_id", "item", 2**62).drop("n_numbers"),
    )
    # Salt by row id so that exact duplicates are also spread across indices.
    with_row_ids = ratings.withColumn("place", monotonically_increasing_id())
    salted_user = col("user") + pmod(xxhash64("place"), col("n_numbers"))
    indexed_ratings = skew_aware_join(
        skew_aware_join(with_row_ids, user_index, "user_id"), movie_index, "movie_id"
    )
    return (
        user_index,
        movie_index,
        indexed_ratings.select(salted_user.alias("user"), "item", "rating"),
    )


def map_ids_to_int32(ids: DataFrame) -> DataFrame:
    """Map each distinct ``full_id`` outside the int32 range to an unused 32-bit ``id``.

    The lowest unused values are assigned in ``full_id`` order, so row order does not matter.
    """
    full_id = col("full_id")
    is_out_of_range = ~full_id.between(_LOWEST_ID, _HIGHEST_ID)
    n_ids, n_out_of_range = ids.agg(count("*"), count_if(is_out_of_range)).first()
    if n_ids > 2**32:
        raise ValueError(f"{n_ids} ids cannot be told apart in 32 bits")
    used_ids = ids.filter(full_id.between(_LOWEST_ID, _LOWEST_ID + n_ids)).select(
        full_id.alias("id")
    )
    candidate_ids = ids.sparkSession.range(
        _LOWEST_ID, _LOWEST_ID + n_out_of_range + used_ids.count()
    )
    unused_ids = add_row_numbers(
        candidate_ids.join(used_ids, "id", "left_anti"), "id", "place"
    )
    out_of_range_ids = add_row_numbers(
        ids.filter(is_out_of_range).select(full_id), "full_id", "place"
    )
    return out_of_range_ids.join(unused_ids, "place").select(
        col("id").cast("int"), full_id
    )


def _build_id_index(df: DataFrame, key: str, name: str, max_rows: int) -> DataFrame:
    """Assign each id ``n_numbers`` consecutive indices, one per ``max_rows`` rows.

    Column ``name`` holds the first index. Each partition allocates from its own disjoint range.
    """
    range_size = _HIGHEST_ID // int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # monotonically_increasing_id has the partition id in the upper bits, the offset in the lower 33.
    partition_id = shiftright("serial", 33)
    offset = col("serial") % 2**33
    overflow_error = raise_error(
        lit(f"Too many values of {key} for MLlib's 32-bit ids")
    )
    checked_offset = when(
        offset + col("n_numbers") > range_size, overflow_error
    ).otherwise(offset)
    return materialise(
        df.groupBy(key)
        .agg(ceil(count("*") / max_rows).alias("n_numbers"))
        .sortWithinPartitions(key)
        .withColumn("piece", explode(sequence(lit(1), "n_numbers")))
        .withColumn("serial", monotonically_increasing_id())
        .filter("piece = 1")
        .select(
            key, (partition_id * range_size + checked_offset).alias(name), "n_numbers"
        )
    )
