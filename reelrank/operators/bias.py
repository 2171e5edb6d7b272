"""A baseline for factor models: ``rating = global mean + user bias + movie bias``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reelrank import defaults
from reelrank.operators.relational import union_by_side, skew_aware_join
from reelrank.operators.sampling import filter_usable_ratings
from reelrank.runtime import cached, checkpoint, materialise, task_count


def fit_biases(
    ratings: DataFrame, damping: float = 10.0, iterations: int = defaults.ITERATIONS
) -> DataFrame:
    """Fit movie and user biases by alternately setting each to its damped mean residual.

    Duplicate user-movie pairs are aggregated first, so a user has at most one row per movie. The
    pairs then stay partitioned by user, so an iteration shuffles only partial sums per movie.
    """
    usable = filter_usable_ratings(ratings)
    global_mean = lit(usable.agg(avg("rating")).first()[0]).cast("double")
    pairs = (
        usable.groupBy("user_id", "movie_id")
        .agg(count("*").alias("n"), F.sum(col("rating") - global_mean).alias("excess"))
        .repartition(task_count(ratings.sparkSession), "user_id")
        .sortWithinPartitions("user_id")
    )
    user_window = Window.partitionBy("user_id")

    def residual(other_bias: Column | float) -> Column:
        return col("excess") - col("n") * other_bias

    def compute_biases(
        df: DataFrame, key: str, other_bias: Column | float
    ) -> DataFrame:
        bias = F.sum(residual(other_bias)) / (F.sum("n") + damping)
        return df.groupBy(key).agg(F.sum("n").alias("n_ratings"), bias.alias("bias"))

    def with_movie_bias(movie_biases: DataFrame) -> DataFrame:
        return skew_aware_join(
            pairs, movie_biases.select("movie_id", "bias"), "movie_id"
        )

    user_bias = F.sum(residual(col("bias"))).over(user_window) / (
        F.sum("n").over(user_window) + damping
    )
    with cached(pairs):
        movie_biases = materialise(compute_biases(pairs, "movie_id", 0.0))
        for _ in range(iterations - 1):
            pairs_with_biases = with_movie_bias(movie_biases).withColumn(
                "user_bias", user_bias
            )
            movie_biases = materialise(
                compute_biases(pairs_with_biases, "movie_id", col("user_bias"))
            )
        user_biases = checkpoint(
            compute_biases(with_movie_bias(movie_biases), "user_id", col("bias"))
        )
    return union_by_side(user_biases, movie_biases).select(
        "side", "entity_id", "n_ratings", global_mean.alias("global_mean"), "bias"
    )
