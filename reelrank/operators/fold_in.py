"""Fit vectors for cold-start users or movies against the other side's factors, without retraining.

A least-squares fit needs only the second moments of ``z = (fixed factor vector, rating)``. They
are plain sums, so Spark pre-aggregates them, a stream can keep them as state, and memory per user
does not depend on the number of ratings.

The moment matrix is symmetric, so only half of its wrapped diagonals are needed: diagonal ``d``
holds the sums of ``z[i] * z[(i + d) % width]``. Diagonals are summed in *bands* of limited width.
Typical serving ranks need only one band.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    sort_array,
    struct,
)

from reelrank import defaults
from reelrank.kernels.arrays import to_matrix, to_vectors
from reelrank.kernels.least_squares import solve_normal_equations
from reelrank.operators.model import FactorModel
from reelrank.operators.relational import skew_aware_join, with_size_stats
from reelrank.operators.sampling import filter_usable_ratings

# An aggregate with more sums than this no longer uses whole-stage codegen.
_SUMS_PER_BAND = 90
_SOLVE_BATCH_CELLS = 1 << 20


def fold_in(
    model: FactorModel,
    ratings: DataFrame,
    side: str,
    reg_param: float = defaults.REG_PARAM,
) -> DataFrame:
    """Fit vectors for the ids of ``side`` (``user`` or ``movie``) that are missing from the model.

    Only ratings with a vector on the other side are used. The result has the id, ``n_ratings``,
    the regularised mean ``loss`` and ``features``.
    """
    factors = {"user_id": model.user_factors, "movie_id": model.movie_factors}
    key = f"{side}_id"
    known_factors = factors.pop(key)
    fixed_key, fixed_factors = factors.popitem()
    usable = filter_usable_ratings(ratings).select("user_id", "movie_id", "rating")
    examples = skew_aware_join(
        filter_cold_start_rows(usable, known_factors, key),
        fixed_factors,
        fixed_key,
        stored=True,
    )
    rank = max(1, model.rank)
    return solve_moments(sum_moments(examples, key, rank), key, rank, reg_param)


def filter_cold_start_rows(
    ratings: DataFrame, factors: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose ``key`` is not null and has no vector in ``factors``.

    Only distinct ids are anti-joined with the factors. Usually few remain, so they are broadcast
    and the ratings are filtered without a shuffle.
    """
    ids = (
        ratings.select(key)
        .dropna()
        .distinct()
        .join(factors.select(key), key, "left_anti")
    )
    return with_size_stats(
        skew_aware_join(ratings, with_size_stats(ids), key, "left_semi", stored=True)
    )


def sum_moments(examples: DataFrame, key: str, rank: int) -> DataFrame:
    """Aggregate ``rating`` and ``features`` into ``n_ratings`` and ``sums`` per key and band."""
    return add_moments(moment_terms(examples, key, rank), key, rank)


def moment_terms(examples: DataFrame, key: str, rank: int) -> DataFrame:
    """Compute each row's contribution to its key's moments, for batch or streaming input."""
    width, per_band, n_bands = _band_layout(rank)
    band = explode(sequence(lit(0), lit(n_bands - 1))) if n_bands > 1 else lit(0)
    # Non-nullable scalar columns keep the generated code small enough for the JVM to compile.
    left = (f"coalesce(double(z[{i}]), 0D) AS a{i}" for i in range(width))
    right = (
        f"coalesce(double(z[(band * {per_band} + {i}) % {width}]), 0D) AS b{i}"
        for i in range(width)
    )
    products = (
        f"a{i} * b{(i + d) % width}" for d in range(per_band) for i in range(width)
    )
    return (
        examples.withColumns({"z": concat("features", array("rating")), "band": band})
        .selectExpr(key, "band", *left, *right)
        .selectExpr(
            key, "band", "1L AS n_ratings", f"array({', '.join(products)}) AS sums"
        )
    )


def add_moments(
    terms: DataFrame, key: str, rank: int, *extra_aggs: Column
) -> DataFrame:
    """Sum moment terms or partial sums per key and band, also computing any ``extra_aggs``."""
    width, per_band, _ = _band_layout(rank)
    sums = ", ".join(f"sum(sums[{cell}])" for cell in range(width * per_band))
    return terms.groupBy(key, "band").agg(
        F.sum("n_ratings").alias("n_ratings"),
        expr(f"array({sums})").alias("sums"),
        *extra_aggs,
    )


def solve_moments(
    moments: DataFrame, key: str, rank: int, reg_param: float
) -> DataFrame:
    """Solve regularised non-negative least squares for each key in :func:`sum_moments` output."""
    if reg_param <= 0:
        raise ValueError("reg_param must be positive")
    width, _, n_bands = _band_layout(rank)
    if n_bands > 1:
        bands = sort_array(collect_list(struct("band", "sums")))
        moments = moments.groupBy(key, "n_ratings").agg(
            flatten(bands["sums"]).alias("sums")
        )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _SOLVE_BATCH_CELLS // width**2)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield _solve_batch(batch.slice(start, chunk_size), width, reg_param)

    schema = f"{key} bigint, n_ratings bigint, loss double, features array<float>"
    return moments.select(key, "n_ratings", "sums").mapInArrow(solve, schema)


def _band_layout(rank: int) -> tuple[int, int, int]:
    """Return the width of ``z``, the number of diagonals per band and the number of bands."""
    width = rank + 1
    n_diagonals = width // 2 + 1
    per_band = min(n_diagonals, max(1, _SUMS_PER_BAND // width))
    return width, per_band, math.ceil(n_diagonals / per_band)


def _solve_batch(batch: pa.RecordBatch, width: int, reg_param: float) -> pa.RecordBatch:
    means = to_matrix(batch["sums"]) / batch["n_ratings"].to_numpy()[:, None]
    diagonal, row = np.divmod(np.arange(means.shape[1]), width)
    column = (row + diagonal) % width
    moments = np.empty((len(batch), width, width))
    moments[:, row, column] = moments[:, column, row] = means

    gram = moments[:, :-1, :-1]
    rhs = moments[:, :-1, -1]
    mean_squared_rating = moments[:, -1, -1]
    vectors = solve_normal_equations(gram, rhs, np.full(len(batch), reg_param))
    # At the optimum the quadratic terms sum to dot(rhs, vectors), which simplifies the loss.
    loss = mean_squared_rating - np.vecdot(rhs, vectors)
    result = batch.drop_columns("sums").append_column("loss", pa.array(loss))
    return result.append_column("features", to_vectors(vectors))
