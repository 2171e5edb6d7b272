"""Find near-duplicate vectors with an IVF-PQ index and verify them by exact cosine similarity.

Each distinct vector is a member of one inverted list and probes some others. If two vectors within
the search radius are in different lists, one of them is within half the radius of the boundary
between those lists. Probing that far and allowing for quantisation error guarantees full recall.

Long lists are split into tiles of members and queries. Each tile returns neighbour counts and a
spanning forest instead of all pairs, so a dense cluster is spread over many tasks with small output.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from reelrank.kernels.arrays import PackedColumns, list_values, to_lists, to_matrix
from reelrank.llm.columns import sample_by_hash
from reelrank.llm.groups import with_group_representative
from reelrank.llm.product_quantiser import Quantiser, normalise_vectors, fit_quantiser
from reelrank.operators.components import union_edges
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import checkpoint, materialise, task_count

# Target number of members per inverted list for the largest label.
LIST_ROWS = 256
# Average number of members (and of queries) per tile, and rows per NumPy batch.
TILE_ROWS = 4096
STEP_ROWS = 256

_INVERTED_LIST_KEY = ["label", "length", "cell"]
_CODES = PackedColumns(code=np.uint8)


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    max_sample: int = 32_768,
    probe_factor: float = 1.0,
) -> DataFrame:
    """Group near-duplicate rows of ``vec_id``, ``embedding`` and ``label`` within each label.

    Returns, per input row, ``vec_id``, ``n_links`` (the number of other rows with cosine similarity
    of at least ``min_cosine``), ``component_id`` (the smallest id in its connected component) and
    ``kept`` (whether that id is its own). The index holds every vector but is fitted on at most
    ``max_sample``, with at most one inverted list per eight sampled vectors. A ``probe_factor``
    below 1 probes fewer lists and may reduce recall.

    A row matches nothing if its label is null, or its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different dimensions never match. Duplicate rows match each
    other and all appear in the output. A row with a null id is marked ``kept`` only if every id in
    its group is null.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    embeddings = vectors.select("vec_id", "label", "embedding")
    distinct_vectors = checkpoint(
        embeddings.filter(_is_comparable())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumns(
            {"length": size("embedding"), "node": monotonically_increasing_id()}
        )
    )
    radius = math.sqrt(2 - 2 * min_cosine)
    quantiser = _fit_quantiser_on_sample(distinct_vectors, max_sample, radius)
    index = checkpoint(_index(distinct_vectors, quantiser, probe_factor * radius / 2))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, quantiser, min_cosine)

    tile_key = [*_INVERTED_LIST_KEY, "query_block", "member_block"]
    matches = materialise(
        _assign_tiles(index)
        .repartition(task_count(vectors.sparkSession), *tile_key)
        .groupBy(tile_key)
        .applyInArrow(search, "node bigint, root bigint, n_found bigint")
    )
    edges = matches.filter("node != root").selectExpr("node AS a", "root AS b")
    nodes = distinct_vectors.select(
        "node", "first", "copies", _embedding_digest()
    ).join(
        matches.groupBy("node").agg(F.sum("n_found").alias("n_found")), "node", "left"
    )
    n_links = coalesce("n_found", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component_id = coalesce("leader", "vec_id")
    digests = materialise(embeddings.select("vec_id", _embedding_digest()))
    return skew_aware_join(
        digests, with_group_representative(nodes, edges), "digest", "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row is not comparable."""
    hashes = [
        xxhash64(lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    ]
    return when(_is_comparable(), struct(*hashes)).alias("digest")


def _fit_quantiser_on_sample(
    distinct_vectors: DataFrame, max_sample: int, radius: float
) -> Quantiser:
    """Fit a quantiser on sampled vectors with the dimension of the largest (label, length) group."""
    group_sizes = distinct_vectors.groupBy("label", "length").count()
    largest_group = group_sizes.orderBy(desc("count"), "length").first()
    if largest_group is None:
        return fit_quantiser(np.ones((1, 1)), 1, radius)
    eligible_vectors = distinct_vectors.filter(col("length") == largest_group["length"])
    sample = sample_by_hash(eligible_vectors, max_sample, "label", "embedding")
    sample_table = sample.select(
        "embedding", xxhash64("embedding").alias("draw")
    ).toArrow()
    n_lists = max(1, min(largest_group["count"] // LIST_ROWS, len(sample_table) // 8))
    return fit_quantiser(
        normalise_vectors(to_matrix(sample_table.sort_by("draw")["embedding"])),
        n_lists,
        radius,
    )


def _index(
    distinct_vectors: DataFrame, quantiser: Quantiser, probe_radius: float
) -> DataFrame:
    """Add each vector's assigned list (``home``), ``probes``, PQ ``code`` and quantisation ``error``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(batches):
            points = quantiser.project(normalise_vectors(to_matrix(batch["embedding"])))
            assigned_cells, is_probed = quantiser.probe(points, probe_radius)
            codes, errors = quantiser.encode(points, assigned_cells)
            index_columns = {
                "home": assigned_cells.astype(np.int32),
                "probes": to_lists(
                    is_probed.nonzero()[1].astype(np.int32), is_probed.sum(axis=1)
                ),
                **_CODES.pack(code=(codes, np.full(*codes.shape))),
                "error": errors,
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | index_columns
            )

    index_schema = f"home int, probes array<int>, {_CODES.schema}, error double"
    input_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in distinct_vectors.dtypes
    )
    return distinct_vectors.mapInArrow(encode, f"{input_schema}, {index_schema}")


def _batch_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most ``STEP_ROWS`` rows whose vectors have the same dimension."""
    for batch in batches:
        for dimension in batch["length"].unique():
            rows = batch.filter(pc.equal(batch["length"], dimension))
            yield from (
                rows.slice(start, STEP_ROWS) for start in range(0, len(rows), STEP_ROWS)
            )


def _assign_tiles(index: DataFrame) -> DataFrame:
    """Explode each vector into one row per tile in which it is a query, a member or both."""
    probes = index.withColumn("cell", explode("probes"))
    is_assigned_cell = col("cell") == col("home")
    block_counts = probes.groupBy(_INVERTED_LIST_KEY).agg(
        ceil(count("*") / TILE_ROWS).alias("query_blocks"),
        ceil(count_if(is_assigned_cell) / TILE_ROWS).alias("member_blocks"),
    )
    assigned_query_block = pmod(xxhash64("node"), col("query_blocks"))
    assigned_member_block = pmod(xxhash64("node"), col("member_blocks"))
    is_member = is_assigned_cell & (col("member_block") == assigned_member_block)

    def list_block_ids(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    query_blocks = when(is_member, list_block_ids("query_blocks")).otherwise(
        array(assigned_query_block)
    )
    return (
        skew_aware_join(
            probes,
            materialise(block_counts.filter("member_blocks > 0")),
            _INVERTED_LIST_KEY,
        )
        .withColumn("member_block", explode(list_block_ids("member_blocks")))
        .withColumn("query_block", explode(query_blocks))
        .withColumns(
            {
                "is_member": is_member,
                "is_query": col("query_block") == assigned_query_block,
            }
        )
        .drop("first", "query_blocks", "member_blocks")
    )


def _search_tile(tile: pa.Table, quantiser: Quantiser, min_cosine: float) -> pa.Table:
    """Return each vector that has a match in the tile, with its component root and neighbour count."""
    node, copies, assigned_cells, error = (
        tile[name].to_numpy() for name in ("node", "copies", "home", "error")
    )
    members, all_queries = (
        np.flatnonzero(tile[flag]) for flag in ("is_member", "is_query")
    )
    unit_vectors = normalise_vectors(to_matrix(tile["embedding"]))
    codes = _CODES.values(tile, "code").reshape(len(tile), -1)[members]
    cell = tile["cell"][0].as_py()
    radius = math.sqrt(2 - 2 * min_cosine)
    probes = tile["probes"].take(members).combine_chunks()
    is_probing = np.zeros((len(members), len(quantiser.centres)), bool)
    is_probing[pc.list_parent_indices(probes), list_values(probes)] = True

    n_neighbours = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for queries in np.array_split(all_queries, len(all_queries) // STEP_ROWS + 1):
        points = quantiser.project(unit_vectors[queries])
        is_candidate = (
            quantiser.lower_bounds(points, cell, codes, error[members]) <= radius
        )
        # If two vectors probe each other's lists, count the pair once, with the lower node id as the query.
        is_candidate &= ~is_probing[:, assigned_cells[queries]] | (
            node[queries] < node[members, None]
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        a, b = members[row_mask], queries[column_mask]
        is_match = is_candidate[np.ix_(row_mask, column_mask)] & (
            unit_vectors[a] @ unit_vectors[b].T >= min_cosine
        )
        n_neighbours[a] += is_match @ copies[b]
        n_neighbours[b] += copies[a] @ is_match
        match_rows, match_columns = is_match.nonzero()
        root = union_edges(root, a[match_rows], b[match_columns])
    has_match = n_neighbours > 0
    return pa.table(
        {
            "node": node[has_match],
            "root": node[root[has_match]],
            "n_found": n_neighbours[has_match],
        }
    )
