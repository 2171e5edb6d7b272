"""Detect and remove benchmark passages in training documents.

Each task builds a suffix automaton from the benchmark items and scans its documents map-side,
without a shuffle. Matching is case-insensitive for ASCII letters and treats non-alphanumeric ASCII
characters as word separators.
"""

import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    md5,
    struct,
    unhex,
)

from reelrank.llm.columns import unique_column_name, text_bytes
from reelrank.llm.row_functions import (
    merge_spans,
    remove_spans,
    map_rows,
    iter_word_batches,
)
from reelrank.llm.suffix_automaton import SuffixAutomaton
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import materialise

# Maximum benchmark text per automaton. An automaton needs about 100x its text size in memory.
MAX_PART_BYTES = 2 << 20

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(rb"[^ ]+")
_OUTPUT_COLUMNS = (
    "n_words",
    "n_hit",
    "longest_match",
    "hit_spans",
    "item_ids",
    "clean_text",
)

BenchmarkItem = tuple[object, bytes]


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, or drop the document.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``, so 0 drops every
    contaminated document. Documents without a match, including those with null text, are unchanged.
    """
    result_col = unique_column_name(docs, "found")
    return (
        _scan_documents(docs, benchmark, window_words, result_col)
        .filter(col(result_col)["n_hit"] <= max_coverage * col(result_col)["n_words"])
        .withColumn("text", coalesce(col(result_col)["clean_text"], "text"))
        .drop(result_col)
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Annotate documents with their n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Each word in a matching window is a *hit*. Adds ``n_words``, ``n_hit``, ``hit_spans`` (word
    ranges), ``item_ids`` (distinct and sorted), ``clean_text`` (the text without those spans)
    and ``longest_match`` (the length of the longest word sequence shared with an item).

    Null text has no words. An item without words matches nothing; an item with a null id matches
    but is omitted from ``item_ids``. Items are deduplicated. Each document is scanned independently.
    """
    result_col = unique_column_name(docs, "found")
    return (
        _scan_documents(docs, benchmark, window_words, result_col)
        .withColumns({name: col(result_col)[name] for name in _OUTPUT_COLUMNS})
        .withColumn("clean_text", coalesce("clean_text", "text"))
        .drop(result_col)
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, result_col: str
) -> DataFrame:
    """Scan ``docs`` against the whole benchmark and add the results as the struct ``result_col``.

    A benchmark too large for one automaton is split into parts, with one corpus pass per part.
    Earlier passes keep only their matches, which the final pass merges with its own.
    """
    result_type = (
        "struct<n_words: bigint, n_hit: bigint, longest_match: bigint, "
        "hit_spans: array<struct<start: bigint, end: bigint>>, "
        f"item_ids: array<{benchmark.schema['item_id'].dataType.simpleString()}>, "
        "clean_text: string>"
    )

    def scan(items: list[BenchmarkItem], *previous_cols: str) -> Column:
        return map_rows(
            partial(_build_scanner, items, window_words),
            result_type,
            text_bytes(),
            *previous_cols,
        )

    digest = unhex(md5(text_bytes())).alias("digest")
    parts = _parts(benchmark)
    part, previous_matches = next(parts), None
    for next_part in parts:
        matches = docs.select(digest, scan(part).alias("found"))
        part = next_part
        previous_matches = _merge_findings(matches, previous_matches)
    if previous_matches is None:
        return docs.withColumn(result_col, scan(part))
    return (
        skew_aware_join(
            docs.select(digest, struct("*").alias("row")), previous_matches, "digest"
        )
        .select("row.*", col("found").alias(result_col))
        .withColumn(result_col, scan(part, result_col))
    )


def _parts(benchmark: DataFrame) -> Iterator[list[BenchmarkItem]]:
    """Yield the distinct items in one or more parts. Only a single-item part can exceed the size limit."""
    part, n_bytes = [], 0
    for item_id, text in (
        benchmark.select("item_id", text_bytes()).distinct().toLocalIterator()
    ):
        if part and n_bytes + len(text) > MAX_PART_BYTES:
            yield part
            part, n_bytes = [], 0
        part.append((item_id, bytes(text)))
        n_bytes += len(text) + 1
    yield part


def _merge_findings(
    matches: DataFrame, previous_matches: DataFrame | None
) -> DataFrame:
    """Merge the current and previous passes' matches into one row per text digest."""
    match_fields = struct(
        "found.longest_match", "found.hit_spans", "found.item_ids"
    ).alias("found")
    matches = matches.select("digest", match_fields)
    merged = struct(
        F.max("found.longest_match").alias("longest_match"),
        flatten(collect_set("found.hit_spans")).alias("hit_spans"),
        flatten(collect_set("found.item_ids")).alias("item_ids"),
    )
    all_matches = (
        matches if previous_matches is None else matches.unionByName(previous_matches)
    )
    return materialise(all_matches.groupBy("digest").agg(merged.alias("found")))


def _build_scanner(
    items: list[BenchmarkItem], window_words: int
) -> Callable[..., tuple]:
    tokenised_items = [
        (item_id, text.translate(_NORMALISATION_TABLE).split())
        for item_id, text in items
    ]
    automaton = SuffixAutomaton(tokenised_items, window_words)

    def scan(text: bytes, previous: dict | None = None) -> tuple:
        normalised = text.translate(_NORMALISATION_TABLE)
        n_words, longest, spans, item_ids = automaton.scan(
            chain.from_iterable(iter_word_batches(normalised))
        )
        if previous:
            spans = merge_spans(
                spans + [tuple(span.values()) for span in previous["hit_spans"]]
            )
            longest = max(longest, previous["longest_match"])
            item_ids = item_ids.union(previous["item_ids"])
        n_hit = sum(end - start for start, end in spans)
        clean_text = _remove_word_spans(text, normalised, spans) if spans else None
        return n_words, n_hit, longest, spans, sorted(item_ids - {None}), clean_text

    return scan


def _remove_word_spans(
    text: bytes, normalised: bytes, spans: list[tuple[int, int]]
) -> str:
    """Remove each span from ``text``, from the start of its first word to the end of its last."""
    first_words = {start for start, _ in spans}
    last_words = {end - 1 for _, end in spans}
    starts, ends = [], []
    for index, word in zip(range(spans[-1][1]), _WORD_PATTERN.finditer(normalised)):
        if index in first_words:
            starts.append(word.start())
        if index in last_words:
            ends.append(word.end())
    return remove_spans(text, list(zip(starts, ends))).decode(errors="replace")
