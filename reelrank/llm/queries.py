"""Compact reports that run each corpus operator over a full table in a data directory.

Reports contain counts and digests instead of text, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from reelrank.llm.columns import text_bytes
from reelrank.llm.decontamination import find_contamination
from reelrank.llm.embedding_dedup import group_similar_embeddings
from reelrank.llm.mixing import plan_mix, assign_round_robin_weights
from reelrank.llm.pii import find_pii, fit_pii_detector
from reelrank.llm.pii_candidates import PII_KINDS
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.sharding import assign_shards
from reelrank.llm.simhash import simhash_groups
from reelrank.llm.token_counts import count_tokens
from reelrank.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
SOURCE_WEIGHTS = (3, 1, 2)
N_SHARDS = 24
TOXICITY_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, which is expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    n_sampled_words = col("size") * size("positions")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        get("positions", 0).alias("first_position"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document by deduplicating 100-byte substrings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = length(text_bytes()).cast("long")
    return remove_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot across 24 shards.

    ``law`` is the balancing metric. ``grown_shard`` is null, as adding a shard moves all boundaries.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the ``certain`` spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_pii(docs, fit_pii_detector(docs))
    certain_spans = F.filter("pii_spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("pii_spans")).alias("spans"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links and group within its label, at cosine similarity >= 0.98."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte count and token count, using the default tokenizer."""
    n_bytes = length(text_bytes()).cast("long").alias("n_bytes")
    docs_with_counts = count_tokens(read_table(spark, data_dir, "documents"))
    return docs_with_counts.select("doc_id", n_bytes, "n_tokens")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on ``data_dir``, holding out one fifth of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % TOXICITY_FOLDS == 0


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind, then start."""

    def with_sort_key(span: Column) -> Column:
        entry = concat_ws(":", span["kind"], span["start"], span["end"]).alias("entry")
        return struct(
            array_position(lit(list(PII_KINDS)), span["kind"]), span["start"], entry
        )

    return array_join(sort_array(transform(spans, with_sort_key))["entry"], ",")
