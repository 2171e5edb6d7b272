"""Relational operators that handle data skew."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.runtime import checkpoint, estimate_size_bytes, materialise, task_count

# Keys that account for at least this fraction of the rows are salted.
_HOT_KEY_SHARE = 0.001
# Hot key hashes by query plan. A stale entry can leave a join skewed but never changes its result.
_hot_key_cache: dict[int, list[int]] = {}
_MAX_CACHED_PLANS = 256
# Maximum dimension size per shuffle partition for a shuffle hash join.
_MAX_HASHED_BYTES = 16 << 20
# Maximum partition count when repartitioning a stored dimension to stay within that size.
_MAX_HASHED_SHARES = 1000


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` without sending all rows of a hot key to one task.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A dimension within the session's
    broadcast threshold is broadcast. If only the facts are that small, their keys filter the
    dimension before any shuffle. Otherwise a single-pass sketch detects the hot keys, their fact
    rows are salted and their few dimension rows are replicated for every salt. Unlike AQE skew
    join handling, this also works alongside aggregations and in streaming micro-batches.

    The salted join uses a shuffle hash join. It falls back to a sort-merge join only if a dimension
    partition may be too large, because a sort can spill and a hash table cannot. The size of a
    ``stored`` dimension is known, so it is first split into more, smaller partitions.
    """
    keys = [on] if isinstance(on, str) else on
    if _is_broadcastable(dimension):
        return facts.join(broadcast(dimension), keys, how)
    if _is_broadcastable(facts):
        pruned_dim = (
            dimension if how == "inner" else dimension.join(facts, keys, "left_semi")
        )
        return facts.join(pruned_dim, keys, how)
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = estimate_size_bytes(dimension)
    fits_hash_join = n_bytes <= n_partitions * _MAX_HASHED_BYTES
    should_repartition = (
        stored
        and not fits_hash_join
        and n_bytes <= _MAX_HASHED_SHARES * _MAX_HASHED_BYTES
    )
    is_hot = _is_hot(facts, keys)
    n_salts = task_count(facts.sparkSession)
    if should_repartition:
        n_partitions = math.ceil(n_bytes / _MAX_HASHED_BYTES)
        n_salts = max(n_salts, n_partitions)
    # Salting by input partition also spreads out exact duplicate rows.
    salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    replicated = dimension.withColumn("_salt", explode(all_salts))
    salted, keys = facts.withColumn("_salt", salt), [*keys, "_salt"]
    if should_repartition:
        salted, replicated = (
            df.repartition(n_partitions, *keys) for df in (salted, replicated)
        )
    if fits_hash_join or should_repartition:
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, keys, how).drop("_salt")


def with_size_stats(df: DataFrame) -> DataFrame:
    """Return ``df`` with size statistics that are reliable enough for :func:`skew_aware_join`.

    The optimiser assumes that filters and aggregates do not reduce size, so it overestimates a
    small result derived from a large table and shuffles the other side of a join unnecessarily.
    """
    # Estimating the size caches that estimate in the plan, so materialise a new DataFrame.
    return df if _is_broadcastable(df) else materialise(df.select("*"))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        df.withColumn("position", position)
        .where(col("position") <= n)
        .withColumn("position", col("position").cast("long"))
    )


def add_row_numbers(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers, ordered by a unique column.

    To avoid a single-partition sort, each range partition is numbered independently and offset by
    the row count of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable across both reads.
    partitioned = checkpoint(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id())
    )
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = [0]
    for partition_id in range(max(row_counts, default=0)):
        offsets.append(offsets[-1] + row_counts.get(partition_id, 0))
    offset = lit(offsets).cast("array<bigint>")[col("_range")]
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(order_by))
    return partitioned.withColumn(output_col, offset + local_row_number).drop("_range")


def overlay(existing: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing rows that match on ``keys``."""
    return updates.unionByName(existing.join(updates.select(keys), keys, "left_anti"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_by_side(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a per-user and a per-movie table into one keyed by ``side`` and ``entity_id``."""
    return union_all(
        df.select(
            lit(side).alias("side"), col(f"{side}_id").alias("entity_id"), "*"
        ).drop(f"{side}_id")
        for side, df in (("user", users), ("movie", movies))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small driver-local DataFrame that can be read without running Spark tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _is_hot(facts: DataFrame, keys: list[str]) -> Column:
    """Build a predicate that matches every hot key, including null, and at most 1,000 keys.

    Results are cached by query plan, so repeated joins on the same table and keys reuse one sketch.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hashed = facts.selectExpr(f"{key_hash} AS key")
    plan_hash = hashed._jdf.queryExecution().optimizedPlan().semanticHash()
    if (hashes := _hot_key_cache.get(plan_hash)) is None:
        if len(_hot_key_cache) >= _MAX_CACHED_PLANS:
            _hot_key_cache.clear()
        hashes = _hot_key_cache[plan_hash] = hashed.freqItems(
            ["key"], _HOT_KEY_SHARE
        ).first()[0]
    return expr(
        f"{key_hash} IN ({', '.join(f'{h}L' for h in hashes)})" if hashes else "false"
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimiser's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
