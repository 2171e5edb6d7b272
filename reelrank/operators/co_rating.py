"""Item-item similarity from rating co-occurrence, without a trained model.

The co-occurrence counts are the matrix product ``X'X`` of the binary rating matrix. A self-join
would produce a row for every pair of movies per user. Instead, movies are hashed into *blocks* and
users into *shards*, and a task counts one *tile* (two blocks) for one shard in a dense array.
Tiles are summed across shards in *strips* of rows, whose height shrinks as the shard count grows.
This bounds the size of every group, regardless of skew in user activity or movie popularity.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from reelrank.functions.ratings import has_both_ids, total
from reelrank.kernels.arrays import PackedColumns, list_lengths, list_values
from reelrank.kernels.selection import top_k_per_row
from reelrank.operators.relational import skew_aware_join, top_n_per_group
from reelrank.runtime import checkpoint, materialise, task_count

BLOCK_MOVIES = 1024
SHARD_ROWS = 5_000_000
STRIP_CELLS = 1 << 23

_INCREMENT_BATCH_SIZE = 1 << 16
_COUNTS = PackedColumns(counts=np.int32)
_STRIP_KEY = ["row_block", "column_block", "strip"]
_STRIP_SCHEMA = f"row_block bigint, column_block bigint, strip bigint, width bigint, {_COUNTS.schema}"
_OVERLAP_SCHEMA = (
    "movie_id bigint, neighbour_id bigint, n_shared bigint, jaccard double"
)


class _Tiling(NamedTuple):
    n_blocks: int
    n_shards: int
    strip_rows: int


def find_co_rated_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return each movie's top ``n`` neighbours by Jaccard similarity of their distinct raters."""
    interactions = ratings.filter(has_both_ids()).select("user_id", "movie_id")
    rating_counts = materialise(interactions.groupBy("movie_id").count())
    n_movies, n_rows = rating_counts.agg(count("*"), total("count")).first()
    n_blocks = max(1, math.ceil(n_movies / BLOCK_MOVIES))
    # Use enough shards to give every task a tile, even for a small catalogue.
    tasks_per_tile = task_count(ratings.sparkSession) / math.comb(n_blocks + 1, 2)
    n_shards = math.ceil(max(n_rows / SHARD_ROWS, tasks_per_tile))
    tiling = _Tiling(
        n_blocks, n_shards, max(1, STRIP_CELLS // (n_shards * BLOCK_MOVIES))
    )
    block = pmod(xxhash64("movie_id"), tiling.n_blocks).alias("block")
    index = row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1
    movies = materialise(
        rating_counts.select("movie_id", block).withColumn("index", index)
    )

    baskets = checkpoint(
        skew_aware_join(interactions, movies, "movie_id")
        .groupBy("user_id", "block")
        .agg(collect_set("index").alias("indexes"))
    )
    raters = baskets.select("block", explode("indexes").alias("index")).groupBy(
        "block", "index"
    )
    movies = movies.join(raters.agg(count("*").alias("n_raters")), ["block", "index"])
    candidates = _top_neighbours_by_strip(
        _count_tiles(baskets, tiling), movies, tiling, n
    )
    ranked = top_n_per_group(
        candidates, ["movie_id"], [desc("jaccard"), "neighbour_id"], n
    )
    return ranked.select("movie_id", "position", "neighbour_id", "n_shared", "jaccard")


def _count_tiles(baskets: DataFrame, tiling: _Tiling) -> DataFrame:
    """Return each shard's co-occurrence counts as strips.

    The matrix is symmetric, so only upper-triangular tiles are counted; the rest are transposes.
    """

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((0, 0), np.int32)
        for batch in batches:
            counts = _accumulate_co_occurrences(counts, batch)
            row_block = batch["row_block"][0]
            column_block = batch["column_block"][0]
        yield _split_into_strips(row_block, column_block, counts, tiling.strip_rows)
        if row_block != column_block:
            yield _split_into_strips(
                column_block, row_block, counts.T, tiling.strip_rows
            )

    n_tasks = task_count(baskets.sparkSession)
    tile = expr("column_block * (column_block + 1) div 2 + row_block")
    shard = pmod(xxhash64("user_id"), tiling.n_shards)
    return (
        baskets.groupBy("user_id")
        .agg(collect_list(struct("block", "indexes")).alias("blocks"))
        .select(
            "user_id",
            inline("blocks").alias("row_block", "rows"),
            inline("blocks").alias("column_block", "columns"),
        )
        .filter("row_block <= column_block")
        .withColumn("unit", tile * tiling.n_shards + shard)
        .withColumn("task", (col("unit") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "unit")
        .applyInArrow(count_tile, _STRIP_SCHEMA)
    )


def _accumulate_co_occurrences(counts: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Increment the count for each (row movie, column movie) pair rated by the same user."""
    rows = list_values(batch["rows"]).astype(np.int64)
    columns = list_values(batch["columns"])
    shape = np.maximum(counts.shape, (rows.max() + 1, columns.max() + 1))
    counts = np.pad(counts, [(0, padding) for padding in shape - counts.shape])
    n_rows = list_lengths(batch["rows"])
    n_columns = list_lengths(batch["columns"])
    widths = n_columns.repeat(n_rows)
    ends = np.cumsum(n_columns).repeat(n_rows)
    splits = np.searchsorted(
        np.cumsum(widths), np.arange(0, widths.sum(), _INCREMENT_BATCH_SIZE)[1:]
    )
    for row, end, width in zip(
        *(np.split(array, splits) for array in (rows, ends, widths))
    ):
        column_idx = columns.take(
            (end - np.cumsum(width)).repeat(width) + np.arange(width.sum())
        )
        np.add.at(
            counts.ravel(), (row * shape[1]).repeat(width) + column_idx, np.int32(1)
        )
    return counts


def _split_into_strips(
    row_block: pa.Scalar, column_block: pa.Scalar, counts: np.ndarray, strip_rows: int
) -> pa.RecordBatch:
    heights = np.diff(np.arange(0, len(counts), strip_rows), append=len(counts))
    return pa.record_batch(
        {
            "row_block": pa.repeat(row_block, len(heights)),
            "column_block": pa.repeat(column_block, len(heights)),
            "strip": np.arange(len(heights)),
            "width": np.full(len(heights), counts.shape[1]),
            **_COUNTS.pack(counts=(counts, heights * counts.shape[1])),
        }
    )


def _top_neighbours_by_strip(
    strips: DataFrame, movies: DataFrame, tiling: _Tiling, n: int
) -> DataFrame:
    """Sum each strip across shards and keep its top ``n`` neighbours per movie."""
    sorted_movies = sort_array(collect_list(struct("movie_id", "n_raters")))
    blocks = materialise(movies.groupBy("block").agg(sorted_movies.alias("movies")))
    row_blocks, column_blocks = (
        blocks.select("block", "movies.movie_id", "movies.n_raters").toDF(
            f"{side}_block", f"{side}_ids", f"{side}_raters"
        )
        for side in ("row", "column")
    )
    strip_metadata = row_blocks.selectExpr(
        "*",
        f"explode(sequence(0L, (size(row_ids) - 1) div {tiling.strip_rows})) AS strip",
        f"explode(sequence(0L, {tiling.n_blocks - 1}L)) AS column_block",
    ).join(column_blocks, "column_block")

    def rank_strip(partials: pa.Table, metadata: pa.Table) -> pa.Table:
        return (
            _rank_strip(partials, metadata, tiling.strip_rows, n)
            if len(partials)
            else pa.table({})
        )

    n_tasks = task_count(strips.sparkSession)
    grouped_counts, grouped_metadata = (
        df.repartition(n_tasks, *_STRIP_KEY).groupBy(_STRIP_KEY)
        for df in (strips, strip_metadata)
    )
    return grouped_counts.cogroup(grouped_metadata).applyInArrow(
        rank_strip, _OVERLAP_SCHEMA
    )


def _rank_strip(
    partials: pa.Table, metadata: pa.Table, strip_rows: int, n: int
) -> pa.Table:
    start = metadata["strip"][0].as_py() * strip_rows
    row_ids = list_values(metadata["row_ids"])[start : start + strip_rows]
    row_raters = list_values(metadata["row_raters"])[start : start + strip_rows]
    column_ids = list_values(metadata["column_ids"])
    n_shared = np.zeros((len(row_ids), len(column_ids)), np.int64)
    for i, width in enumerate(partials["width"].to_pylist()):
        shard_counts = _COUNTS.values(partials.slice(i, 1), "counts").reshape(-1, width)
        n_shared[: len(shard_counts), :width] += shard_counts
    jaccard = n_shared / (
        row_raters[:, None] + list_values(metadata["column_raters"]) - n_shared
    )
    jaccard[(n_shared == 0) | (row_ids[:, None] == column_ids)] = -np.inf
    row, _, column = top_k_per_row(jaccard, n)
    return pa.table(
        {
            "movie_id": row_ids[row],
            "neighbour_id": column_ids[column],
            "n_shared": n_shared[row, column],
            "jaccard": jaccard[row, column],
        }
    )
