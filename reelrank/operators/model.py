"""The factor model: a vector per user and per movie, whose dot product predicts a rating."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, posexplode, size, when

from reelrank.functions.ratings import has_both_ids
from reelrank.functions.vectors import dot
from reelrank.operators.relational import union_by_side, skew_aware_join, overlay


class FactorModel:
    """Factor tables with one row per id: ``(user_id, features)`` and ``(movie_id, features)``."""

    def __init__(
        self, user_factors: DataFrame, movie_factors: DataFrame, rank: int | None = None
    ):
        self.user_factors = user_factors.select("user_id", "features")
        self.movie_factors = movie_factors.select("movie_id", "features")
        self._rank = rank

    @property
    def rank(self) -> int:
        """The dimension of the factor vectors, or 0 for an empty model."""
        if self._rank is None:
            self._rank = get_vector_dimension(
                self.movie_factors
            ) or get_vector_dimension(self.user_factors)
        return self._rank

    def predict(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add the unclipped ``prediction`` to rows that have ``user_id`` and ``movie_id``.

        Cold-start rows (no user or movie vector) are dropped, or get null with ``keep_cold``.
        """
        how = "left" if keep_cold else "inner"
        scored = join_vectors(
            pairs, self.user_factors, self.movie_factors, self.rank, how
        )
        return scored.select(*pairs.columns, "prediction")

    def cold_pairs(self, ratings: DataFrame) -> DataFrame:
        """Return the pairs that :meth:`predict` drops, with the ``missing`` side and ``n_rows``."""
        pairs = ratings.filter(has_both_ids()).select("user_id", "movie_id")
        for side, factors in (
            ("user", self.user_factors),
            ("movie", self.movie_factors),
        ):
            known_ids = factors.select(f"{side}_id", lit(True).alias(f"has_{side}"))
            pairs = skew_aware_join(pairs, known_ids, f"{side}_id", "left")
        missing_side = when(col("has_movie"), "user").when(col("has_user"), "movie")
        return (
            pairs.filter(isnull("has_user") | isnull("has_movie"))
            .groupBy(
                "user_id", "movie_id", missing_side.otherwise("both").alias("missing")
            )
            .agg(count("*").alias("n_rows"))
        )

    def updated_with(self, updates: "FactorModel") -> "FactorModel":
        """Return a copy of this model with the vectors from ``updates`` upserted by id."""
        return FactorModel(
            overlay(self.user_factors, updates.user_factors, ["user_id"]),
            overlay(self.movie_factors, updates.movie_factors, ["movie_id"]),
            self._rank,
        )

    def vectors(self) -> DataFrame:
        """Return the union of both factor tables as ``side``, ``entity_id`` and ``features``."""
        return union_by_side(self.user_factors, self.movie_factors)

    def weights(self) -> DataFrame:
        """Explode the vectors into rows of ``side``, ``entity_id``, ``component`` and ``weight``."""
        entries = posexplode("features").alias("component", "weight")
        return self.vectors().select("side", "entity_id", entries)


def join_vectors(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, rank: int, how: str = "inner"
) -> DataFrame:
    """Add ``user_vector``, ``movie_vector``, their ``prediction`` and both sides' other columns."""
    # Join users first: that join shuffles, so run it while the rows are still narrow.
    for side, factors in (("user", users), ("movie", movies)):
        vectors = factors.withColumnRenamed("features", f"{side}_vector")
        pairs = skew_aware_join(pairs, vectors, f"{side}_id", how, stored=True)
    return pairs.withColumn("prediction", dot("user_vector", "movie_vector", rank))


def get_vector_dimension(factors: DataFrame) -> int:
    """Return the length shared by all ``features`` vectors, or 0 if the table is empty."""
    first_row = factors.select(size("features")).first()
    return first_row[0] if first_row else 0
