"""Connected components for graphs with 64-bit node ids."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by, pmod, xxhash64

from reelrank.kernels.arrays import uniform
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import materialise

# Target number of edges that one task contracts at a time.
BUCKET_EDGES = 200_000


def label_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in the edge list (``a``, ``b``).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the node
    with the lowest random priority reachable within any of its edge buckets. The number of
    iterations therefore grows with the logarithm of the graph's size rather than its diameter.
    ``edges`` is read several times, so it should be materialised.
    """
    labels, seed = None, 0
    while True:
        seed += 1
        n_buckets = max(1, math.ceil(edges.count() / BUCKET_EDGES))
        merge_targets = materialise(_find_merge_targets(edges, n_buckets, seed))
        if labels is None:
            labels = merge_targets.toDF("node", "label")
        else:
            labels = materialise(_remap_nodes(labels, "label", merge_targets))
        if n_buckets == 1:
            return labels
        edges = materialise(
            _remap_nodes(_remap_nodes(edges, "a", merge_targets), "b", merge_targets)
            .filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )


def union_edges(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find forest and return the updated roots.

    ``root`` maps each node to the lowest node in its component.
    """
    root = root.copy()
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_merge_targets(edges: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    def contract_bucket(bucket: pa.Table) -> pa.Table:
        endpoints = np.concatenate((bucket["a"].to_numpy(), bucket["b"].to_numpy()))
        nodes, index = np.unique(endpoints, return_inverse=True)
        priority = uniform(nodes, seed)[:, -1]
        order = np.argsort(priority)
        roots = order[
            union_edges(np.arange(len(nodes)), *np.argsort(order)[index].reshape(2, -1))
        ]
        columns = nodes[order], nodes[roots], priority[roots]
        return pa.table(columns, names=["source", "target", "priority"])

    return (
        edges.withColumn("bucket", pmod(xxhash64("a", "b"), n_buckets))
        .groupBy("bucket")
        .applyInArrow(contract_bucket, "source bigint, target bigint, priority double")
        .groupBy("source")
        .agg(min_by("target", "priority").alias("target"))
    )


def _remap_nodes(df: DataFrame, column: str, merge_targets: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        df, merge_targets.withColumnRenamed("source", column), column, "left"
    )
    return joined.withColumn(column, coalesce("target", column)).select(df.columns)
