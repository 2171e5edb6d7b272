"""Test the skew-aware relational operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id, when

from reelrank.operators.relational import (
    skew_aware_join,
    add_row_numbers,
    create_local_dataframe,
    top_n_per_group,
)
from reelrank.runtime import materialise
from tests.helpers import assert_same_rows


@pytest.fixture
def skewed_facts(spark):
    """Return rows where a third are duplicates of one hot key and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 5000)
    return spark.range(0, 24_000, numPartitions=8).select(key.cast("long").alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, skewed_facts, how):
    rows = [(7, "a"), (7, "b"), (10, "c"), (None, "d")]
    dimension = create_local_dataframe(spark, rows, "key bigint, value string")
    expected = skewed_facts.join(dimension, "key", how).toArrow()
    assert_same_rows(skew_aware_join(skewed_facts, dimension, "key", how), expected)


def test_salted_join_spreads_hot_and_null_keys(
    spark, as_if_huge, session_settings, skewed_facts
):
    session_settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    joined = skew_aware_join(skewed_facts, spark.range(100).toDF("key"), "key", "left")
    partition_sizes = (
        joined.groupBy(spark_partition_id()).count().toArrow()["count"].to_pylist()
    )
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 24_000 / 6


def test_rows_are_numbered_consecutively_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    names = spark.range(5000).select(md5(col("id").cast("string")).alias("name"))
    numbered = add_row_numbers(names, "name", "number").toArrow().sort_by("name")
    assert numbered["number"].to_pylist() == list(range(1, 5001))


def test_small_materialised_table_has_one_partition_and_is_broadcast(
    skewed_facts, capsys
):
    counts = materialise(skewed_facts.groupBy("key").count())
    skew_aware_join(skewed_facts, counts, "key").explain()
    assert counts.rdd.getNumPartitions() == 1
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_top_n_per_group_limits_rows_before_shuffle(skewed_facts, capsys):
    top_n_per_group(
        skewed_facts.withColumn("v", F.hash("key")), ["key"], ["v"], 3
    ).explain()
    assert "3, Partial" in capsys.readouterr().out
