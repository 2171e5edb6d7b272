"""Test that every training job clearly outperforms the mean-rating baseline."""

from statistics import fmean

from pyspark.sql.functions import avg, count, lit

from reelrank.functions.ratings import rmse
from reelrank.operators.sampling import split_ratings
from reelrank.queries import training
from reelrank.sources.dataset import Dataset


def test_tuned_model_beats_baseline(spark, medium_dir):
    report = training.train_and_save_model(spark, medium_dir).collect()
    (chosen,) = [row for row in report if row.chosen]
    train, test = split_ratings(Dataset(spark, medium_dir).ratings)
    scored = test.join(train, "user_id", "left_semi").join(
        train, "movie_id", "left_semi"
    )
    mean_rating = train.agg(avg("rating")).first()[0]
    n_scored, baseline_rmse = scored.agg(count("*"), rmse(lit(mean_rating))).first()
    assert (len(report), chosen.n_scored) == (15, n_scored)
    assert chosen.holdout_rmse < 0.85 * baseline_rmse


def test_cross_validation_beats_baseline_at_serving_reg_param(spark, medium_dir):
    rows = training.cross_validate_regularisation(spark, medium_dir).collect()
    folds = [row for row in rows if row.reg_param == 0.1]
    assert (len(rows), len(folds)) == (30, 10)
    assert fmean(row.rmse for row in folds) < 0.85 * fmean(
        row.baseline_rmse for row in folds
    )


def test_backtest_beats_baseline_in_every_quarter(spark, medium_dir):
    rows = training.temporal_backtest(spark, medium_dir).collect()
    assert [row.rmse < 0.85 * row.baseline_rmse for row in rows] == [True] * 3


def test_retrained_model_includes_feed_and_beats_baseline(spark, medium_dir):
    row = training.retrain_and_promote(spark, medium_dir).first()
    data = Dataset(spark, medium_dir)
    n_history, n_feed = (
        split_ratings(df)[0].count() for df in (data.ratings, data.feed.distinct())
    )
    assert row.n_train == n_history + n_feed > n_history
    assert row.new_rmse < 0.85 * row.baseline_rmse
