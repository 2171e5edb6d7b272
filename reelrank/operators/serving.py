"""Build recommendation lists with titles from each user's candidate pool and serve requests.

A user's *pool* is their top ``pool_size`` movies, including those already rated. Each catalogue row
for a pool movie is one *entry*, so movies missing from the catalogue are dropped and duplicate ids
produce multiple entries. A list is either the top ``n`` entries or a uniform sample of ``n``.
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when, xxhash64, zeroifnull

from reelrank import defaults
from reelrank.kernels.arrays import find_runs
from reelrank.kernels.selection import sample_without_replacement
from reelrank.operators.catalogue import number_catalogue_entries
from reelrank.operators.directory import lookup_requested_names
from reelrank.operators.model import FactorModel
from reelrank.operators.relational import skew_aware_join
from reelrank.operators.search import CandidateIndex, PostProcessor, SearchConfig
from reelrank.runtime import materialise, run_concurrently

TOP_MODE = "0"
SHUFFLED_MODE = "1"

_ENTRY_SCHEMA = "list_id bigint, position bigint, movie_id bigint, entry_no bigint, predicted_rating double"


class ListServer:
    """Serves recommendations from movie factors and a catalogue, indexed once for many batches."""

    def __init__(
        self,
        movie_factors: DataFrame,
        movies: DataFrame,
        n: int = defaults.N_RECOMMENDATIONS,
        pool_size: int = defaults.CANDIDATE_POOL_SIZE,
        seed: int = defaults.SEED,
    ):
        self._n = n
        self._pool_size = pool_size
        self._seed = seed
        self._titles = number_catalogue_entries(movies)
        self._index = CandidateIndex(
            movie_factors.join(
                movies.groupBy("movie_id").count(), "movie_id", "left"
            ).select("movie_id", "features", zeroifnull("count").alias("n_entries"))
        )

    def top(self, users: DataFrame) -> DataFrame:
        """Return the top entries for each user, given ``user_id`` and ``features``."""
        return self._lists(users, "user_id", lit(False), self._top_depth)

    def shuffled(self, users: DataFrame) -> DataFrame:
        """Sample entries in random order. Sampling is deterministic for a given seed and user."""
        return self._lists(users, "user_id", lit(True), self._pool_size)

    def answer(self, validated: DataFrame) -> DataFrame:
        """Answer each request in the output of :func:`validate_requests`.

        The input is read several times. A request that cannot be served gets one row with position
        0 and the reason in ``status``. Top lists are ranked once per user. Shuffled lists are
        seeded by request id, so each new request gets a fresh sample.
        """
        is_ok = col("status") == "ok"
        top_requests = validated.filter(is_ok & (col("list_mode") == TOP_MODE))
        shuffled_requests = validated.filter(
            is_ok & (col("list_mode") == SHUFFLED_MODE)
        )
        top_recs = self.top(top_requests.select("user_id", "features").distinct())
        recs = self._lists(
            shuffled_requests, "request_id", lit(True), self._pool_size
        ).unionByName(
            skew_aware_join(
                top_requests.select("request_id", "user_id"), top_recs, "user_id"
            ).drop("user_id")
        )
        status = when(is_ok & isnull("position"), "no_candidates").otherwise(
            col("status")
        )
        return validated.join(recs, "request_id", "left").select(
            "request_id",
            zeroifnull("position").alias("position"),
            "user_id",
            status.alias("status"),
            "movie_id",
            "title",
            "predicted_rating",
        )

    @cached_property
    def _top_depth(self) -> int:
        """The number of movies to rank for a top list, capped at the pool size.

        Only movies missing from the catalogue are skipped, so ``n`` plus their count is enough.
        """
        n_uncatalogued = self._index.candidates.filter(col("n_entries") == 0).count()
        return min(self._pool_size, self._n + n_uncatalogued)

    def _lists(
        self, queries: DataFrame, key: str, is_shuffled: Column, depth: int
    ) -> DataFrame:
        draw_seed = when(is_shuffled, xxhash64(key, lit(self._seed))).alias("draw_seed")
        entries = self._index.search(
            queries.select(col(key).alias("list_id"), draw_seed, "features"),
            SearchConfig("list_id", "movie_id", depth),
            finish=PostProcessor(partial(_pick_entries, n=self._n), _ENTRY_SCHEMA),
        )
        return skew_aware_join(entries, self._titles, ["movie_id", "entry_no"]).select(
            col("list_id").alias(key),
            "position",
            "movie_id",
            "title",
            "predicted_rating",
        )


def answer_requests(
    requests: DataFrame,
    directory: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    model: FactorModel,
    n: int = defaults.N_RECOMMENDATIONS,
    pool_size: int = defaults.CANDIDATE_POOL_SIZE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Answer a batch of requests with columns ``request_id``, ``user_name`` and ``list_mode``."""
    validated, server = run_concurrently(
        requests.sparkSession,
        lambda: validate_request_batch(requests, directory, ratings, model),
        lambda: ListServer(model.movie_factors, movies, n, pool_size, seed),
    )
    return server.answer(validated)


def validate_request_batch(
    requests: DataFrame, directory: DataFrame, ratings: DataFrame, model: FactorModel
) -> DataFrame:
    """Run :func:`validate_requests` on only this batch's accounts and materialise the result."""
    names = lookup_requested_names(requests, directory)
    requested_users = names.select("user_id").distinct()
    raters, factors = (
        df.join(requested_users, "user_id", "left_semi")
        for df in (ratings.select("user_id").distinct(), model.user_factors)
    )
    return materialise(
        validate_requests(requests, build_account_index(names, raters, factors))
    )


def build_account_index(
    names: DataFrame, ratings: DataFrame, user_factors: DataFrame
) -> DataFrame:
    """Enrich a name index with the ``has_history`` and ``features`` columns needed for serving."""
    raters = ratings.select("user_id").distinct().withColumn("has_history", lit(True))
    return skew_aware_join(
        names, raters.join(user_factors, "user_id", "left"), "user_id", "left"
    )


def validate_requests(requests: DataFrame, account_index: DataFrame) -> DataFrame:
    """Deduplicate requests, look up users and set ``status`` to the first failure or ``ok``."""
    is_valid_mode = col("list_mode").isin(TOP_MODE, SHUFFLED_MODE)
    status = (
        when(isnull("user_id"), "unknown_user")
        .when(isnull("has_history"), "no_history")
        .when(isnull("features"), "not_in_model")
        .when(is_valid_mode, "ok")
        .otherwise("bad_mode")
    )
    deduplicated = requests.select("request_id", "user_name", "list_mode").distinct()
    return skew_aware_join(deduplicated, account_index, "user_name", "left").select(
        "request_id", "list_mode", "user_id", status.alias("status"), "features"
    )


def _pick_entries(pools: pa.Table, n: int) -> pa.Table:
    """Select up to ``n`` entries per pool by index, without exploding to one row per entry."""
    pool_starts, _ = find_runs(pools["list_id"].to_numpy())
    n_entries = pools["n_entries"].to_numpy()
    entry_ends = np.cumsum(n_entries)
    entry_starts = entry_ends - n_entries
    pool_sizes = np.add.reduceat(n_entries, pool_starts)

    seeds = pools["draw_seed"].take(pool_starts)
    sampled_offsets = sample_without_replacement(
        seeds.fill_null(0).to_numpy(), pool_sizes, n
    )
    offsets = np.where(
        seeds.is_valid().to_numpy()[:, None], sampled_offsets, np.arange(n)
    )
    pool_idx, positions = np.nonzero(np.arange(n) < pool_sizes[:, None])
    entry_idx = entry_starts[pool_starts[pool_idx]] + offsets[pool_idx, positions]
    row_idx = np.searchsorted(entry_ends, entry_idx, side="right")
    return pa.table(
        {
            "list_id": pools["list_id"].take(row_idx),
            "position": positions + 1,
            "movie_id": pools["movie_id"].take(row_idx),
            "entry_no": entry_idx - entry_starts[row_idx],
            "predicted_rating": pools["score"].take(row_idx),
        }
    )
