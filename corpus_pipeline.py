"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the output of the previous stage, and the data directory. All but the
last preserve the schema of the ``documents`` table. See the operators' docstrings for how nulls,
ties and duplicate rows are handled; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.columns import unique_column_name
from reelrank.llm.decontamination import decontaminate
from reelrank.llm.mixing import mix_sources, assign_round_robin_weights
from reelrank.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_table, toxicity_model
from reelrank.llm.sharding import assign_shards
from reelrank.llm.simhash import drop_near_duplicates
from reelrank.llm.toxicity import drop_toxic
from reelrank.runtime import new_work_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that shares an n-gram with a benchmark item.

    The answer often appears near a leaked question, so removing only the match is not enough.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_coverage=0.0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their weights. A document appears once per time it is sampled.

    Only proportions are preserved. To preserve order too, shard ``mix_sources`` output by position.
    """
    position_column = unique_column_name(docs, "position")
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(docs, weights, position_column=position_column).drop(
        position_column
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards, adding the ``size``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
