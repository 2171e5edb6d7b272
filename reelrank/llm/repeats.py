"""Exact substring deduplication (Lee et al., 2022) using a sharded suffix array.

The suffix array is built with prefix-free parsing. Suffixes that share their first ``min_bytes``
bytes end their first phrase with the same trigger, so the array can be partitioned by trigger and
each shard sorted independently:

1. Sort the parse as compact entries without text. This resolves every phrase that recurs with the
   same continuation, and every trigger that ends only one phrase. The more repetitive the corpus,
   the fewer entries remain.
2. Fetch the bytes of the unresolved phrases. Each shard builds suffix arrays for its dictionary
   and its parse, combines them into corpus order and compares adjacent suffixes.
3. Join the repeated suffixes back to their documents and remove the duplicate spans.

As in other prefix-free parsers, phrases are identified by fingerprints. A false match requires a
collision in both the 64-bit fingerprint and 32 additional bits of the trigger hash.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from reelrank.llm import parse_entries
from reelrank.llm.columns import unique_column_name, text_bytes
from reelrank.llm.prefix_free import find_repeated_suffixes
from reelrank.llm.row_functions import merge_spans, remove_spans, map_rows
from reelrank.operators.relational import skew_aware_join, union_all
from reelrank.runtime import checkpoint, materialise, task_count

# Bytes of input text per parse bucket. A task sorts one bucket at a time.
BUCKET_BYTES = 16 << 20
# Average phrases per suffix array shard, and the count above which a trigger is treated as skewed.
SHARD_PHRASES = 8_000
MAX_TRIGGER_PHRASES = 16_000

_REMOVAL_RESULT_TYPE = "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary, text: string>"


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings never cross document
    boundaries, may overlap, and are matched against the original input. Adds ``removed_spans``
    (maximal byte ranges, end exclusive), ``kept_bytes`` (the remaining bytes) and ``clean_text``
    (those bytes decoded, dropping partially removed characters). The texts are shuffled once.

    Null text is treated as empty and stays null. Rows with a null id are excluded from matching
    and keep their text. Rows with the same id and text count as one document and get the same
    result. Different texts with the same id are ordered by hash.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    entries_df = checkpoint(_sort_parse(docs, min_bytes))
    shared_df = entries_df.filter(col("state") == parse_entries.SHARED)
    partitioned_docs = _PartitionedDocuments(docs)

    trigger_counts = shared_df.groupBy("trigger").count()
    hot_keys = materialise(
        trigger_counts.filter(col("count") > MAX_TRIGGER_PHRASES).select("trigger")
    )
    non_skewed_df = partitioned_docs.contexts(
        skew_aware_join(shared_df, hot_keys, "trigger", "left_anti"), min_bytes
    )
    repeat_dfs = [
        entries_df.filter(col("state") == parse_entries.REPEAT).drop(
            "state", "trigger"
        ),
        _sort_suffixes(
            non_skewed_df, math.ceil(shared_df.count() / SHARD_PHRASES), min_bytes
        ),
    ]
    if not hot_keys.isEmpty():
        skewed_df = partitioned_docs.contexts(
            skew_aware_join(shared_df, hot_keys, "trigger", "left_semi"), min_bytes
        )
        repeat_dfs.append(_sort_skewed_suffixes(skewed_df, min_bytes))
    return partitioned_docs.without(union_all(repeat_dfs), min_bytes)


class _PartitionedDocuments:
    """Documents partitioned once by join key, for reuse in every join that needs their text.

    Each join reads all columns, because Spark only reuses a shuffle between identical plans.
    """

    def __init__(self, docs: DataFrame):
        self._key = unique_column_name(docs, "document")
        self._spans = unique_column_name(docs, "spans")
        self._n_tasks = task_count(docs.sparkSession)
        keyed_df = docs.withColumn(self._key, struct(*_document_key_columns()))
        self._docs = keyed_df.repartition(self._n_tasks, self._key)

    def contexts(self, entries_df: DataFrame, depth: int) -> DataFrame:
        """Add ``context``, the text covering the first ``depth`` bytes of each entry's suffixes."""
        spans_col = self._spans
        fields = "doc_id", "variant", "start", "count", "trigger"

        def extract_contexts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [memoryview(text.as_buffer()) for text in batch["text"]]
                entries = pa.RecordBatch.from_struct_array(
                    pc.list_flatten(batch[spans_col])
                )
                row_indices = pc.list_parent_indices(batch[spans_col])
                for offset in range(0, len(entries), SHARD_PHRASES):
                    chunk, chunk_rows = entries.slice(
                        offset, SHARD_PHRASES
                    ), row_indices.slice(offset, SHARD_PHRASES)
                    locations = zip(
                        *(
                            column.to_pylist()
                            for column in (chunk_rows, *chunk.columns[2:4])
                        )
                    )
                    contexts = [
                        texts[row][start : start + count - 1 + depth]
                        for row, start, count in locations
                    ]
                    yield chunk.append_column(
                        "context", pa.array(contexts, pa.binary())
                    )

        joined_df = self._joined(entries_df, fields, "inner")
        safe_names = [
            c if c in ("text", spans_col) else f"_{i}"
            for i, c in enumerate(joined_df.columns)
        ]
        schema = f"{parse_entries.SPAN_SCHEMA}, trigger int, context binary"
        return joined_df.toDF(*safe_names).mapInArrow(extract_contexts, schema)

    def without(self, repeats_df: DataFrame, depth: int) -> DataFrame:
        """Remove ``depth`` bytes at each repeated suffix and add the results as new columns."""
        spans_col = col(self._spans)
        affected_text = when(spans_col.isNotNull(), text_bytes())
        remove_fn = partial(_remove_repeated_spans, depth=depth)
        return (
            self._joined(repeats_df, ("start", "count"), "left")
            .withColumn(
                self._spans,
                map_rows(
                    lambda: remove_fn, _REMOVAL_RESULT_TYPE, affected_text, self._spans
                ),
            )
            .withColumn("removed_spans", spans_col["spans"])
            .withColumn("kept_bytes", coalesce(spans_col["kept"], text_bytes()))
            .withColumn("clean_text", coalesce(spans_col["text"], "text"))
            .drop(self._key, self._spans)
        )

    def _joined(
        self, spans_df: DataFrame, fields: tuple[str, ...], how: str
    ) -> DataFrame:
        spans_by_doc = spans_df.groupBy(
            struct("doc_id", "variant").alias(self._key)
        ).agg(collect_set(struct(*fields)).alias(self._spans))
        return self._docs.join(spans_by_doc, self._key, how)


def _document_key_columns() -> list:
    return [col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")]


def _sort_parse(docs: DataFrame, depth: int) -> DataFrame:
    texts_df = docs.filter(isnotnull("doc_id")).select(
        *_document_key_columns(), text_bytes().alias("text")
    )
    n_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = _round_up_bucket_count(docs, math.ceil(n_bytes / BUCKET_BYTES))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parse_entries.parse_documents(batches, depth, n_buckets)

    cells_df = texts_df.mapInArrow(parse_batches, parse_entries.CELL_SCHEMA)
    return _group_by_bucket(cells_df).applyInArrow(
        parse_entries.sort_bucket, parse_entries.RESOLVED_SCHEMA
    )


def _sort_suffixes(contexts_df: DataFrame, n_shards: int, depth: int) -> DataFrame:
    """Find repeated suffix spans by sharding on trigger and building a suffix array per shard."""

    def sort_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "variant", "start")]
        )
        row_indices, offsets = find_repeated_suffixes(
            shard["context"].to_pylist(), depth
        )
        spans = {
            name: shard[name].to_numpy()[row_indices]
            for name in ("doc_id", "variant", "start")
        }
        spans["start"] += offsets
        return pa.table(
            parse_entries.merge_adjacent_spans(spans | {"count": np.ones_like(offsets)})
        )

    sharded_df = contexts_df.withColumn(
        "bucket", pmod("trigger", _round_up_bucket_count(contexts_df, n_shards))
    )
    return _group_by_bucket(sharded_df).applyInArrow(
        sort_shard, parse_entries.SPAN_SCHEMA
    )


def _sort_skewed_suffixes(contexts_df: DataFrame, depth: int) -> DataFrame:
    """Find repeated suffix spans with Spark's native sort, for triggers too large for one task.

    Suffixes are first sorted within salted groups, and only the earliest occurrence in each group
    is compared across groups.
    """
    offsets = explode(sequence(lit(0), length("context") - depth))
    start = (col("start") + col("offset")).alias("start")
    suffixes_df = contexts_df.withColumn("offset", offsets).select(
        struct("doc_id", "variant", start).alias("at"),
        substring("context", col("offset") + 1, depth).alias("prefix"),
    )
    salt = pmod(xxhash64("at"), task_count(contexts_df.sparkSession))
    is_duplicate = col("at") != F.min("at").over(Window.partitionBy("prefix", "group"))
    return (
        suffixes_df.withColumn("group", salt)
        .withColumn("is_repeat", is_duplicate)
        .withColumn("group", when(col("is_repeat"), col("group")))
        .withColumn("is_repeat", col("is_repeat") | is_duplicate)
        .filter("is_repeat")
        .select("at.*", lit(1).alias("count"))
    )


def _remove_repeated_spans(
    text: bytes | None, repeats: list[dict] | None, depth: int
) -> tuple:
    if repeats is None:
        return [], None, None
    ends = (min(len(text), run["start"] + run["count"] - 1 + depth) for run in repeats)
    spans = merge_spans([(run["start"], end) for run, end in zip(repeats, ends)])
    kept_bytes = remove_spans(text, spans)
    return spans, kept_bytes, kept_bytes.decode(errors="ignore")


def _round_up_bucket_count(df: DataFrame, n_buckets: int) -> int:
    """Round ``n_buckets`` up to a positive multiple of the task count to balance the tasks."""
    n_tasks = task_count(df.sparkSession)
    return n_tasks * max(1, math.ceil(n_buckets / n_tasks))


def _group_by_bucket(df: DataFrame) -> GroupedData:
    return df.repartitionById(task_count(df.sparkSession), "bucket").groupBy("bucket")
