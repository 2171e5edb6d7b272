"""Exact top-k search by dot product or cosine similarity, used to score all recommendations.

Scores are computed as matrix products inside tasks and only the top k are emitted as rows, so the
query-candidate cross join is never materialised. Small candidate sets are broadcast and queries
are scored within their partitions. Larger candidate sets are split into shards of bounded size,
every shard is searched, and the per-shard results are merged.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from reelrank.kernels.ranking import (
    SearchConfig,
    build_candidate_groups,
    is_passthrough_column,
    rank_queries,
)
from reelrank.operators.relational import skew_aware_join, top_n_per_group
from reelrank.runtime import materialise, task_count

# Maximum size of the candidate data per task, whether broadcast or sharded.
MAX_CANDIDATE_BYTES = 64 << 20
# Maximum number of queries per tile (one query bucket paired with one candidate shard).
MAX_TILE_QUERIES = 50_000
# Target number of merged result rows per post-processing call.
FINISH_ROWS = 500_000

_ROW_OVERHEAD_BYTES = 64


class PostProcessor(NamedTuple):
    """A function that reduces complete ranked lists within a task, and its output schema."""

    function: Callable[[pa.Table], pa.Table]
    schema: str


class CandidateIndex:
    """A reusable set of search candidates, sized once and broadcast if small enough."""

    def __init__(self, candidates: DataFrame):
        self.candidates = candidates
        self._n_shards = max(
            1, math.ceil(_estimate_total_bytes(candidates) / MAX_CANDIDATE_BYTES)
        )

    @property
    def fits_in_a_task(self) -> bool:
        return self._n_shards == 1

    def search(
        self,
        queries: DataFrame,
        config: SearchConfig,
        excluded_pairs: DataFrame | None = None,
        finish: PostProcessor | None = None,
    ) -> DataFrame:
        """Rank the candidates for each query. Query keys must be unique.

        ``excluded_pairs`` has the two key columns and may contain nulls and duplicates. Exclusions
        are applied before the top-k limit, so excluded candidates never use up result positions.
        """
        if self.fits_in_a_task:
            return self._search_broadcast(queries, config, excluded_pairs, finish)
        n_queries = max(1, queries.count())
        ranked = self._search_shards(queries, n_queries, config, excluded_pairs)
        if finish is None:
            return ranked
        n_groups = math.ceil(n_queries * config.k / FINISH_ROWS)
        sort_keys = [(config.query_key, "ascending"), ("position", "ascending")]
        return (
            ranked.withColumn("_group", _bucket(config.query_key, n_groups))
            .groupBy("_group")
            .applyInArrow(
                lambda table: finish.function(table.sort_by(sort_keys)), finish.schema
            )
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return self.candidates.sparkSession.sparkContext.broadcast(
            self.candidates.toArrow()
        )

    def _search_broadcast(
        self,
        queries: DataFrame,
        config: SearchConfig,
        exclusions: DataFrame | None,
        finish: PostProcessor | None,
    ) -> DataFrame:
        broadcast_candidates = self._shared

        def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            candidate_groups = build_candidate_groups(
                broadcast_candidates.value, config
            )
            for batch in batches:
                for ranked in rank_queries(pa.table(batch), candidate_groups, config):
                    yield from (
                        finish.function(ranked) if finish else ranked
                    ).to_batches()

        queries = queries.repartition(
            task_count(queries.sparkSession), config.query_key
        )
        if exclusions is not None:
            queries = self._with_exclusions(
                queries, config, exclusions, [config.query_key]
            )
        schema = finish.schema if finish else _result_schema(queries, self.candidates)
        return queries.mapInArrow(rank_batches, schema)

    def _search_shards(
        self,
        queries: DataFrame,
        n_queries: int,
        config: SearchConfig,
        exclusions: DataFrame | None,
    ) -> DataFrame:
        n_buckets = math.ceil(n_queries / MAX_TILE_QUERIES)
        shard = _bucket(config.candidate_key, self._n_shards)
        candidates = self.candidates.withColumns(
            {"_shard": shard, "_lane": _explode_range(n_buckets)}
        )
        queries = queries.withColumns(
            {
                "_shard": _explode_range(self._n_shards),
                "_lane": _bucket(config.query_key, n_buckets),
            }
        )
        if exclusions is not None:
            exclusions = exclusions.withColumn("_shard", shard)
            queries = self._with_exclusions(
                queries, config, exclusions, [config.query_key, "_shard"]
            )
        return merge_matches(_search_tiles(queries, candidates, config, []), config)

    def _with_exclusions(
        self,
        queries: DataFrame,
        config: SearchConfig,
        exclusions: DataFrame,
        join_keys: list[str],
    ) -> DataFrame:
        """Add an ``excluded`` array of distinct candidate ids, bounded by the size of one shard."""
        key = config.candidate_key
        exclusions = exclusions.select(*join_keys, key)
        if self.fits_in_a_task:
            ids = exclusions.sparkSession.createDataFrame(
                self._shared.value.select([key])
            )
            exclusions = exclusions.join(broadcast(ids), key, "left_semi")
        else:
            exclusions = skew_aware_join(
                exclusions, self.candidates.select(key), key, "left_semi"
            )
        excluded_ids = exclusions.groupBy(join_keys).agg(
            collect_set(key).alias("excluded")
        )
        return queries.join(excluded_ids, join_keys, "left")


def search_cells(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig
) -> DataFrame:
    """Compare each query only with the candidates that share its ``_cell``.

    Large cells are split into tiles, each of which returns its own top k; :func:`merge_matches`
    combines them. Both inputs are read twice, so they should be cheap to recompute.
    """
    shard_counts = candidates.groupBy("_cell").agg(
        ceil(F.sum(_estimate_row_bytes(candidates)) / MAX_CANDIDATE_BYTES).alias(
            "_shards"
        )
    )
    bucket_counts = queries.groupBy("_cell").agg(
        ceil(F.count("*") / MAX_TILE_QUERIES).alias("_lanes")
    )
    tiling = materialise(shard_counts.join(bucket_counts, "_cell"))
    n_shards = col("_shards")
    n_buckets = col("_lanes")
    queries = skew_aware_join(queries, tiling, "_cell").withColumns(
        {
            "_shard": _explode_range(n_shards),
            "_lane": _bucket(config.query_key, n_buckets),
        }
    )
    candidates = skew_aware_join(candidates, tiling, "_cell").withColumns(
        {
            "_shard": _bucket(config.candidate_key, n_shards),
            "_lane": _explode_range(n_buckets),
        }
    )
    return _search_tiles(queries, candidates, config, ["_cell"])


def merge_matches(matches: DataFrame, config: SearchConfig) -> DataFrame:
    """Merge the top-k results of disjoint candidate sets into an overall ranking."""
    order_by = [desc("score"), config.candidate_key]
    return top_n_per_group(
        matches, [config.query_key, *config.shelf_columns], order_by, config.k
    )


def _search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    config: SearchConfig,
    cell_keys: list[str],
) -> DataFrame:
    tile_keys = [*cell_keys, "_shard", "_lane"]
    schema = _result_schema(queries, candidates)
    empty_result = to_arrow_schema(schema).empty_table()

    def rank_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        results = list(
            rank_queries(
                tile_queries, build_candidate_groups(tile_candidates, config), config
            )
        )
        return pa.concat_tables(results) if results else empty_result

    n_partitions = task_count(queries.sparkSession)
    # toDF assigns new attribute ids, avoiding ambiguous columns if both sides come from one table.
    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, *tile_keys).groupBy(tile_keys)
        for df in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(rank_tile, schema)


def _estimate_total_bytes(candidates: DataFrame) -> int:
    return candidates.agg(F.sum(_estimate_row_bytes(candidates))).collect()[0][0] or 0


def _estimate_row_bytes(candidates: DataFrame) -> Column:
    string_cols = [name for name, dtype in candidates.dtypes if dtype == "string"]
    string_bytes = octet_length(concat_ws("", *string_cols))
    return size("features") * 8 + string_bytes + _ROW_OVERHEAD_BYTES


def _bucket(key: str, n_buckets: Column | int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets))


def _explode_range(count: Column | int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count) - 1))


def _result_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    fields = [*queries.schema, StructField("position", LongType()), *candidates.schema]
    passthrough = [
        StructField(f.name, f.dataType) for f in fields if is_passthrough_column(f.name)
    ]
    return StructType([*passthrough, StructField("score", DoubleType())])
