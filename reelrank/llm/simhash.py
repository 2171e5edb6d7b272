"""Near-duplicate detection using SimHash (Charikar, 2002) and a Gray-order index.

Only fingerprints are shuffled, and they are deduplicated first, so large groups of exact duplicates
add no search cost. The search is exact: it finds every pair within the Hamming distance threshold.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from reelrank.llm.columns import unique_column_name, text_bytes
from reelrank.llm.gray_index import find_hamming_edges
from reelrank.llm.groups import with_group_representative
from reelrank.llm.row_functions import map_rows, iter_word_batches
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import materialise

_HASH_SEED = 42


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, including the document's own.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows each get
    a result. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    return skew_aware_join(
        fingerprints_df, _group_fingerprints(fingerprints_df, max_distance), "node"
    ).select(
        "identity.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate each :func:`simhash_groups` component to a single row with the smallest id.

    Ties on id are broken by a hash of the text.
    """
    groups_df = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    key_col, row_number_col, representative_col = (
        unique_column_name(docs, name) for name in ("identity", "copy", "leader")
    )
    representatives_df = groups_df.filter(col("first") == col("leader")).select(
        col("leader").alias(representative_col)
    )
    return (
        docs.withColumn(key_col, _document_key())
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(representatives_df, col(key_col) == col(representative_col), "left_semi")
        .drop(key_col, row_number_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for batch in iter_word_batches(text.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + batch
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return int(
            np.uint64(xxh64_intdigest(b" ".join(words), _HASH_SEED)).view(np.int64)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _document_key() -> Column:
    """Build a sort key that orders by id, nulls last, with a text hash as the tiebreaker."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("digest")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_fn = partial(fingerprint, shingle_words=shingle_words)
    fingerprint_col = map_rows(lambda: fingerprint_fn, "bigint", text_bytes())
    return materialise(
        docs.select(_document_key().alias("identity"), fingerprint_col.alias("node"))
    )


def _group_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its ``first`` document and representative (``leader``)."""
    distinct_df = materialise(
        fingerprints_df.groupBy("node").agg(F.min("identity").alias("first"))
    )
    return with_group_representative(
        distinct_df, find_hamming_edges(distinct_df, max_distance)
    )
