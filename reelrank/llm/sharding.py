"""Split documents into contiguous, size-balanced shards using global prefix sums of byte sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from reelrank.llm.columns import unique_column_name, text_bytes
from reelrank.llm.running_totals import RunningTotals
from reelrank.runtime import checkpoint

# Per-record overhead in bytes, for a 64-bit length field.
RECORD_OVERHEAD = 8


def assign_shards(
    docs: DataFrame, n_shards: int, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each document's ``size`` in bytes, and its zero-based ``shard`` and ``slot`` within it.

    Documents are ordered by the numeric or string columns in ``order``, and the total byte range is
    split evenly. Each document is assigned to the shard containing its midpoint, so every shard is
    within one document of the mean size. ``docs`` is read twice and shuffled once, and no task has
    to hold a whole shard.

    Null text is treated as empty and null keys sort first. Ties are broken by a hash of the text,
    and duplicate rows each get their own slot. A shard is empty if there are too few documents or
    a single document spans it.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    docs = docs.drop("shard", "slot").withColumn(
        "size", octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD
    )
    digest_col, end_col, row_col, first_row_col = (
        unique_column_name(docs, name) for name in ("digest", "end", "row", "first")
    )
    sort_keys = [*order, digest_col]
    docs = docs.withColumn(digest_col, xxhash64(text_bytes()))
    sizes_df = checkpoint(docs.select(*dict.fromkeys([*sort_keys, "size"])))
    prefix_sums = RunningTotals(
        sizes_df, sort_keys, {end_col: col("size"), row_col: lit(1)}
    )

    twice_midpoint = (2 * col(end_col) - col("size")).cast("decimal(20)")
    shard_id = call_function(
        "div", twice_midpoint * n_shards, lit(2 * max(1, prefix_sums.totals[end_col]))
    )

    def with_shard_id(df: DataFrame) -> DataFrame:
        return prefix_sums.add_to(df).withColumn("shard", shard_id.cast("int"))

    # One row per shard, so the lookup table is small enough to broadcast.
    first_row = struct("shard", F.min(row_col).alias(row_col)).alias(first_row_col)
    first_rows_df = checkpoint(
        with_shard_id(sizes_df).groupBy("shard").agg(first_row).select(first_row_col)
    )
    return (
        with_shard_id(docs)
        .join(broadcast(first_rows_df), col("shard") == col(first_row_col)["shard"])
        .withColumn("slot", col(row_col) - col(first_row_col)[row_col])
        .drop(digest_col, end_col, row_col, first_row_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new Parquet directory and return a manifest.

    Each shard is a partition directory whose files, sorted by name, hold its documents in slot
    order. The manifest has ``shard``, ``n_documents`` and ``n_bytes`` for each non-empty shard.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        sharded_df.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .groupBy("shard")
        .agg(count("*").alias("n_documents"), F.sum("size").alias("n_bytes"))
    )
