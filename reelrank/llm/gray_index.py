"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical index in Gray order.

Neighbours in Gray order share most of their leading bits. Each index node covers a range of
fingerprints and stores the bits they all share. If two nodes have opposite values for such a bit,
every pair below them differs in it. These differences accumulate during traversal, and a node pair
is pruned as soon as it exceeds the maximum distance (Tang et al., EDBT 2015).

Fingerprints within distance ``k`` are equal in at least one of ``k + 1`` blocks. The index is built
once per block, with that block rotated into the prefix, so a prefix mismatch also prunes a pair.

The upper levels are DataFrames, traversed with joins. Their leaves are fixed-size *pages*, and the
levels inside a page are traversed within a task. A dense cluster is therefore spread over many tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
)

from reelrank.kernels.arrays import list_values
from reelrank.llm.running_totals import RunningTotals
from reelrank.operators.components import union_edges
from reelrank.runtime import checkpoint, task_count

# Node fanout above the pages and within a page, and the number of levels per page.
UPPER_FANOUT = 16
PAGE_FANOUT = 4
PAGE_LEVELS = 7
# Number of node pairs that a task expands per batch.
PAIR_BATCH_SIZE = 1 << 14


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in the ``node`` column.

    Two fingerprints are connected if and only if a path joins them in steps of Hamming distance at
    most ``max_distance``. Each task returns a spanning forest instead of all matching pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    block_bits = 64 // (max_distance + 1)
    rotations = [block * block_bits for block in range(max_distance + 1)]
    prefix_mask = -1 << (64 - block_bits)
    pages, n_pages = _build_pages(fingerprints, rotations)

    def find_page_edges(page_pair: pa.Table) -> pa.Table:
        ranks = list_values(page_pair.sort_by("node")["ranks"]).view(np.uint64)
        codes = (ranks ^ (ranks >> 1)).view(np.int64)
        root = _connect_pages(codes, max_distance, prefix_mask)
        non_roots = np.flatnonzero(root != np.arange(len(root)))
        rotation = np.full(len(non_roots), page_pair["turn"][0].as_py(), np.int32)
        return pa.table(
            {"turn": rotation, "a": codes[non_roots], "b": codes[root[non_roots]]}
        )

    return (
        _find_candidate_page_pairs(
            pages.drop("ranks"), n_pages, max_distance, prefix_mask
        )
        .withColumn("node", explode(array_distinct(array("a", "b"))))
        .join(pages.select("turn", "node", "ranks"), ["turn", "node"])
        .repartition(task_count(fingerprints.sparkSession), "turn", "a", "b")
        .groupBy("turn", "a", "b")
        .applyInArrow(find_page_edges, "turn int, a bigint, b bigint")
        .select(*(_rotate_left(col(side), -col("turn")).alias(side) for side in "ab"))
    )


def _build_pages(
    fingerprints: DataFrame, rotations: list[int]
) -> tuple[DataFrame, int]:
    """Return pages of sorted Gray ranks and the number of pages per rotation.

    Each page includes the bitwise AND (``every``) and bitwise OR (``some``) of its codes.
    """
    codes = (
        fingerprints.select("node", explode(lit(rotations)).alias("turn"))
        .select("turn", _rotate_left(col("node"), col("turn")).alias("code"))
        .withColumn("rank", col("code"))
    )
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    gray_order = RunningTotals(codes, ["turn", "rank"], {"row": lit(1)})
    n_codes = max(1, gray_order.totals["row"] // len(rotations))
    page_size = PAGE_FANOUT**PAGE_LEVELS
    pages = (
        gray_order.add_to(codes)
        .groupBy("turn", expr(f"(row - 1) % {n_codes} div {page_size}").alias("node"))
        .agg(
            bit_and("code").alias("every"),
            bit_or("code").alias("some"),
            sort_array(collect_list("rank")).alias("ranks"),
        )
    )
    return checkpoint(pages), math.ceil(n_codes / page_size)


def _find_candidate_page_pairs(
    nodes: DataFrame, n_nodes: int, max_distance: int, prefix_mask: int
) -> DataFrame:
    """Return the node pairs ``a <= b`` that survive pruning at this level and all levels above."""
    if n_nodes == 1:
        return nodes.selectExpr("turn", "node AS a", "node AS b")
    parents = nodes.groupBy("turn", expr(f"node div {UPPER_FANOUT}").alias("node")).agg(
        bit_and("every").alias("every"), bit_or("some").alias("some")
    )
    pairs = _find_candidate_page_pairs(
        parents, math.ceil(n_nodes / UPPER_FANOUT), max_distance, prefix_mask
    )
    for side in "ab":
        first_child = col(side) * UPPER_FANOUT
        children = explode(sequence(first_child, first_child + UPPER_FANOUT - 1))
        node_masks = nodes.toDF("turn", side, f"every_{side}", f"some_{side}")
        pairs = pairs.withColumn(side, children).join(node_masks, ["turn", side])
    differing_bits = expr("(every_a & ~some_b) | (every_b & ~some_a)")
    return (
        pairs.filter(col("a") <= col("b"))
        .filter(bit_count(differing_bits) <= max_distance)
        .filter(differing_bits.bitwiseAND(prefix_mask) == 0)
        .select("turn", "a", "b")
    )


def _connect_pages(
    codes: np.ndarray, max_distance: int, prefix_mask: int
) -> np.ndarray:
    """Compare one page with itself, or a full page with the one that follows it in ``codes``.

    Returns, for each code, the lowest index in its connected component.
    """
    levels = [(codes, codes)]
    for _ in range(PAGE_LEVELS):
        and_masks, or_masks = levels[-1]
        offsets = np.arange(0, len(and_masks), PAGE_FANOUT)
        levels.append(
            (
                np.bitwise_and.reduceat(and_masks, offsets),
                np.bitwise_or.reduceat(or_masks, offsets),
            )
        )

    child_pairs = np.indices((PAGE_FANOUT, PAGE_FANOUT)).reshape(2, 1, -1)
    root = np.arange(len(codes))
    stack = [(PAGE_LEVELS, np.array([[0], [len(levels[-1][0]) - 1]]))]
    while stack:
        level, parents = stack.pop()
        and_masks, or_masks = levels[level - 1]
        pairs = (parents[:, :, None] * PAGE_FANOUT + child_pairs).reshape(2, -1)
        a, b = pairs = pairs[:, (pairs[0] <= pairs[1]) & (pairs[1] < len(and_masks))]
        differing_bits = (and_masks[a] & ~or_masks[b]) | (and_masks[b] & ~or_masks[a])
        is_within_distance = (
            np.bitwise_count(differing_bits.view(np.uint64)) <= max_distance
        )
        pairs = pairs[:, is_within_distance & (differing_bits & prefix_mask == 0)]
        if level == 1:
            root = union_edges(root, *pairs)
        else:
            batch_starts = range(0, pairs.shape[1], PAIR_BATCH_SIZE)
            stack += [
                (level - 1, pairs[:, start : start + PAIR_BATCH_SIZE])
                for start in batch_starts
            ]
    return root


def _rotate_left(value: Column, bits: Column) -> Column:
    """Rotate a 64-bit value left. Shifts are modulo 64, so a negative ``bits`` rotates right."""
    wrapped = call_function("shiftrightunsigned", value, -bits)
    return call_function("shiftleft", value, bits).bitwiseOR(wrapped)
