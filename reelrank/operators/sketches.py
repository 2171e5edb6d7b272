"""Data profiling with mergeable sketches, which shuffle kilobytes of state instead of every id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    regexp_replace,
    when,
)

from reelrank.functions.dates import utc_month
from reelrank.functions.ratings import sparsity_pct
from reelrank.operators.profile import explode_by_side

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def estimate_sparsity(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users, movies and sparsity for each UTC month, ``undated`` and ``all``.

    The ratings are read once; overall metrics come from merging the monthly HyperLogLog sketches.
    """
    count_cols = {"user_id": "n_users", "movie_id": "n_movies"}
    monthly_sketches = ratings.groupBy(utc_month("rated_at").alias("month")).agg(
        count("*").alias("n_ratings"),
        *(
            hll_sketch_agg(key, _HLL_LOG_REGISTERS).alias(f"{key}_sketch")
            for key in count_cols
        ),
        *(F.max(isnull(key).cast("int")).alias(f"{key}_null") for key in count_cols),
    )
    month = regexp_replace(col("month").cast("string"), "-01$", "")
    periods = array(coalesce(month, lit("undated")), lit("all"))
    estimates = (
        (
            hll_sketch_estimate(hll_union_agg(f"{key}_sketch")) + F.max(f"{key}_null")
        ).alias(name)
        for key, name in count_cols.items()
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("n_ratings").alias("n_ratings"), *estimates)
        .select("*", sparsity_pct())
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the users and movies with at least ``min_share`` of all rows, and their counts.

    A frequent-items sketch finds a few hundred candidates with no false negatives, regardless of
    row order. Exact counts are then computed only for those candidates.
    """
    user_ids, movie_ids = (
        [entity_id for entity_id in candidate_ids if entity_id is not None]
        for candidate_ids in ratings.freqItems(
            ["user_id", "movie_id"], min_share
        ).first()
    )
    entity_id = col("entity_id")
    is_candidate = when(col("side") == "user", entity_id.isin(user_ids)).otherwise(
        entity_id.isin(movie_ids)
    )
    return (
        explode_by_side(ratings)
        .filter(is_candidate)
        .groupBy("side", "entity_id")
        .agg(count("*").alias("n_ratings"))
        .filter(col("n_ratings") / ratings.agg(count("*")).scalar() >= min_share)
    )
