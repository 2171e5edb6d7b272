"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents in pseudorandom order. A document's *virtual finish time* is its
source's cumulative word count through that document, divided by the source's share of the mix.
Ordering by finish time keeps every prefix of the stream, not only the whole, in the target
proportions (Demers, Keshav and Shenker, 1989).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelrank.llm.running_totals import RunningTotals, with_running_sums
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import checkpoint, materialise

Weights = DataFrame | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    position_column: str = "position",
) -> DataFrame:
    """Return the documents selected by :func:`plan_mix`, with one row per stream position."""
    positions = _compute_stream_positions(
        _count_document_words(docs), weights, budget_ratio, max_epochs, seed
    )
    selected = materialise(
        positions.filter(size("positions") > 0).select("identity", "positions")
    )
    keyed_docs = docs.drop(position_column).select(
        _document_key(), struct("*").alias("row")
    )
    position = explode("positions").alias(position_column)
    return skew_aware_join(keyed_docs, selected, "identity").select("row.*", position)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to positions in a stream of ``budget_ratio`` times the corpus word count.

    ``weights`` maps sources to weights, or is a DataFrame of ``source`` and ``weight``. The budget
    is split by weight, but no source is read more than ``max_epochs`` times; any shortfall is
    redistributed to the others. Returns, per input row, ``doc_id``, ``source``, ``size`` in words,
    the source's ``source_size`` and ``target``, and the document's zero-based stream ``positions``.

    Null text has no words, and a null source is treated like any other. A source without words or
    without a positive weight has target 0 and is skipped. Different texts with the same id, even a
    null id, are different documents. Rows with the same id, source and text all count towards the
    sizes, are selected together and share their positions. Ties in finish time are broken by source,
    so the result is deterministic.
    """
    word_counts = materialise(_count_document_words(docs))
    positions = materialise(
        _compute_stream_positions(word_counts, weights, budget_ratio, max_epochs, seed)
    )
    return skew_aware_join(word_counts, positions, "identity").select(
        "identity.doc_id",
        "identity.source",
        "size",
        "source_size",
        "target",
        "positions",
    )


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources = materialise(docs.select("source").distinct())
    ranked = with_running_sums(sources, [isnull("source"), "source"], rank=lit(1))
    weight_index = ((col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", get(lit(list(pattern)), weight_index).alias("weight")
    )


def _document_key() -> Column:
    """Return a null-safe join key of document id, source and text hash."""
    return struct("doc_id", "source", xxhash64("text").alias("digest")).alias(
        "identity"
    )


def _count_document_words(docs: DataFrame) -> DataFrame:
    n_words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
    return docs.select(_document_key(), n_words.cast("long").alias("size"))


def _compute_stream_positions(
    word_counts: DataFrame,
    weights: Weights,
    budget_ratio: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return ``source_size``, ``target`` and ``positions`` for each distinct ``identity``."""
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError(
            "budget_ratio must not be negative, and max_epochs must be at least 1"
        )
    doc_sizes = materialise(
        word_counts.select("identity.*", "size")
        .groupBy("doc_id", "digest", _source_key())
        .agg(F.sum("size").alias("size"))
    )
    budget = budget_ratio * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
    sources = _compute_source_targets(doc_sizes, weights, budget, max_epochs)

    queued = checkpoint(
        skew_aware_join(doc_sizes, sources, "origin")
        .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        .withColumn("draw", xxhash64("doc_id", "digest", "epoch", lit(seed)))
    )
    queue_order = ["queue", "epoch", "draw", "doc_id", "digest"]
    # Finish times are scaled so that every source reaches its target at time 1.
    finish_time = try_divide(col("queued") - col("queued_before"), col("target"))
    scheduled = checkpoint(
        with_running_sums(queued, queue_order, queued=col("size"))
        .withColumn("finish", coalesce(finish_time, lit(float("inf"))))
        .drop("queued", "queued_before")
    )
    stream = with_running_sums(
        scheduled, ["finish", *queue_order], sent=col("size"), place=lit(1)
    )
    is_selected = (col("target") > 0) & (col("sent") - col("size") / 2 <= budget)
    document_key = struct("doc_id", "origin.source", "digest").alias("identity")
    return stream.groupBy(document_key, "source_size", "target").agg(
        sort_array(collect_list(when(is_selected, col("place") - 1))).alias("positions")
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _build_weight_table(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    sources = lit(list(weights)).cast("array<string>")
    values = lit(list(weights.values())).cast("array<double>")
    return spark.range(1).select(
        inline(arrays_zip(sources, values)).alias("source", "weight")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, ``queue`` number and the word count of preceding queues.

    Uses water-filling: targets are ``min(capacity, level * weight)`` at the level where they sum to
    the budget. Sources saturate in order of ``capacity / weight``. Assuming that exactly the sources
    before a given one are saturated gives a lower bound on the level; the true level is the highest
    such bound.
    """
    if not isinstance(weights, DataFrame):
        weights = _build_weight_table(doc_sizes.sparkSession, weights)
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    sources = materialise(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy(_source_key()).agg(F.sum(weight).alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", coalesce(weight.cast("double"), lit(0.0)))
    )
    saturation_order = RunningTotals(
        sources,
        [weight == 0, try_divide(capacity, weight), "origin"],
        {"queue": lit(1), "supplied": capacity, "weighed": weight},
    )
    sources = materialise(
        saturation_order.add_to(sources).withColumn(
            "queued_before", col("supplied") - capacity
        )
    )
    remaining_weight = (
        greatest(saturation_order.totals["weighed"] - col("weighed"), lit(0.0)) + weight
    )
    lower_bound = (budget - col("queued_before")) / remaining_weight
    level = sources.filter(weight > 0).agg(F.max(lower_bound)).first()[0] or 0.0
    target = least(capacity.cast("double"), weight * level)
    return sources.select(
        "origin", "source_size", "queue", "queued_before", target.alias("target")
    )
