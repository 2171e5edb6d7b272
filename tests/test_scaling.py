"""Test plan properties that keep runtime, memory and shuffles proportional to the rating count."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from reelrank.operators import mllib
from reelrank.operators.fold_in import fold_in
from reelrank.operators.model import FactorModel
from reelrank.operators.recommend import newcomer_recommendations
from reelrank.plans import training
from reelrank.queries import evaluation, recommending
from reelrank.queries.training import select_best_model
from reelrank.runtime import get_core_count
from reelrank.sources.dataset import Dataset


def get_salted_join_types(df, capsys) -> set[str]:
    df.explain()
    return set(re.findall(r"(\w+Join) \[[^]]*_salt", capsys.readouterr().out))


def make_skewed_ratings(spark, n_rows: int = 20_000):
    """Generate ratings for seven movies with timestamps spread across 2023."""
    return spark.range(n_rows).selectExpr(
        "id DIV 5 AS user_id",
        "id % 7 AS movie_id",
        "float(1 + id % 4) AS rating",
        "timestamp_seconds(1672531200 + id % 365 * 86400) AS rated_at",
    )


def attach_read_counter(ratings):
    """Return the instrumented ratings DataFrame and an accumulator that counts rows read."""
    n_read = ratings.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    return ratings.mapInArrow(count_rows, ratings.schema), n_read


def test_model_promotion_reads_and_splits_ratings_once(spark, tmp_path):
    training.fit_and_save(
        make_skewed_ratings(spark, 500), str(tmp_path), rank=2, iterations=1
    )
    ratings, n_read = attach_read_counter(make_skewed_ratings(spark, 500))
    assert (
        training.retrain_and_promote(ratings, str(tmp_path), rank=2).first().n_compared
        > 0
    )
    assert n_read.value == 500


def count_fit_jobs(spark, path, **options) -> int:
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(path))
    try:
        training.fit_and_save(
            make_skewed_ratings(spark, 500), str(path), rank=2, **options
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(path)))


def test_model_refresh_does_not_replan_after_every_stage(
    spark, session_settings, tmp_path
):
    session_settings({"spark.sql.adaptive.enabled": "true"})
    assert 0 < count_fit_jobs(spark, tmp_path) < 14


def test_mllib_fit_limits_item_block_count(spark, session_settings, monkeypatch):
    session_settings({"spark.sql.shuffle.partitions": str(3 * get_core_count(spark))})
    original_fit, block_counts = mllib.ALS.fit, []

    def fit_and_record_blocks(estimator, df):
        block_counts.append(
            (estimator.getNumUserBlocks(), estimator.getNumItemBlocks())
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(mllib.ALS, "fit", fit_and_record_blocks)
    cores = get_core_count(spark)
    mllib.fit_with_mllib(make_skewed_ratings(spark, 20 * cores), iterations=1)
    assert block_counts == [(3 * cores, cores)]
    monkeypatch.setattr(mllib, "MAX_BLOCK_ROWS", 10)
    mllib.fit_with_mllib(make_skewed_ratings(spark, 20 * cores), iterations=1)
    assert block_counts[1] == (3 * cores, 2 * cores)


def test_overall_rmse_uses_shuffled_hash_join(spark, awkward_dir, as_if_huge, capsys):
    assert get_salted_join_types(
        evaluation.overall_rmse(spark, awkward_dir), capsys
    ) == {"ShuffledHashJoin"}


def test_factors_too_large_for_hash_table_use_sort_merge_join(
    spark, awkward_dir, as_if_huge, monkeypatch, capsys
):
    monkeypatch.setattr("reelrank.operators.relational._MAX_HASHED_BYTES", 1)
    assert get_salted_join_types(
        evaluation.overall_rmse(spark, awkward_dir), capsys
    ) == {"SortMergeJoin"}


@pytest.mark.parametrize("side", ["user", "movie"])
def test_fold_in_uses_shuffled_hash_join(spark, awkward_dir, as_if_huge, capsys, side):
    data = Dataset(spark, awkward_dir)
    assert get_salted_join_types(fold_in(data.model, data.ratings, side), capsys) == {
        "ShuffledHashJoin"
    }


def test_calibration_uses_shuffled_hash_join(spark, awkward_dir, as_if_huge, capsys):
    calibration = evaluation.prediction_calibration(spark, awkward_dir)
    assert get_salted_join_types(calibration, capsys) == {"ShuffledHashJoin"}


def test_error_quantiles_use_shuffled_hash_join(spark, awkward_dir, as_if_huge, capsys):
    quantiles = evaluation.error_quantiles(spark, awkward_dir)
    assert get_salted_join_types(quantiles, capsys) == {"ShuffledHashJoin"}


def test_new_user_recommendations_use_shuffled_hash_join(
    spark, awkward_dir, as_if_huge, capsys
):
    recs = recommending.recommend_for_new_users(spark, awkward_dir)
    assert get_salted_join_types(recs, capsys) == {"ShuffledHashJoin"}


def make_constant_model(spark, n_users: int) -> FactorModel:
    """Build a model that predicts 2 for the first `n_users` users and all seven movies."""
    user_factors, movie_factors = (
        spark.range(n).selectExpr(f"id AS {key}", "array(1F, 1F) AS features")
        for key, n in (("user_id", n_users), ("movie_id", 7))
    )
    return FactorModel(user_factors, movie_factors)


@pytest.fixture
def as_if_many_users(session_settings, monkeypatch):
    """Lower broadcast and per-partition hash table limits so a few thousand vectors exceed both."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "5000"})
    monkeypatch.setattr("reelrank.operators.relational._MAX_HASHED_BYTES", 2_000)


def test_hot_user_is_spread_across_extra_partitions(
    spark, as_if_many_users, monkeypatch
):
    monkeypatch.setattr("reelrank.operators.relational.task_count", lambda _: 8)
    hot_user_pairs = spark.range(0, 4_000, numPartitions=40).selectExpr(
        "id DIV 4000 AS user_id", "id % 7 AS movie_id"
    )
    scored = make_constant_model(spark, 20_000).predict(hot_user_pairs)
    partition_sizes = [
        row["count"] for row in scored.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000
    assert len(partition_sizes) > 16


def test_fold_in_does_not_shuffle_ratings_of_known_users(
    spark, as_if_many_users, monkeypatch
):
    monkeypatch.setattr(
        "reelrank.operators.relational._is_hot",
        lambda *_: pytest.fail("Ratings were shuffled"),
    )
    vectors = fold_in(
        make_constant_model(spark, 3_990), make_skewed_ratings(spark), "user"
    )
    assert sorted(row[:2] for row in vectors.collect()) == [
        (n, 5) for n in range(3_990, 4_000)
    ]


def test_collecting_new_user_recommendations_does_not_rescan_ratings(
    spark, as_if_many_users
):
    ratings, n_read = attach_read_counter(make_skewed_ratings(spark))
    model = make_constant_model(spark, 3_999)
    recs = newcomer_recommendations(model, ratings, model.movie_factors)
    n_read_before = n_read.value
    assert sorted(row[:3] for row in recs.collect()) == [(3_999, 1, 1), (3_999, 2, 2)]
    assert n_read.value == n_read_before == 2 * 20_000
