"""Jobs that train or update the saved model."""

import logging
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from reelrank import defaults
from reelrank.operators.als import fit_model
from reelrank.operators.evaluation import compare_models, holdout_error
from reelrank.operators.fold_in import fold_in
from reelrank.operators.model import FactorModel
from reelrank.operators.relational import union_by_side, create_local_dataframe
from reelrank.operators.sampling import (
    cached_split,
    fingerprint_ratings,
    materialise_split,
    filter_unusable_ratings,
)
from reelrank.operators.tuning import (
    FOLD_SCORE_SCHEMA,
    FoldScore,
    Grid,
    cross_validate,
    rank_settings,
    refit,
)
from reelrank.plans.ingest import set_aside
from reelrank.runtime import cached, materialise, run_concurrently
from reelrank.sources.model_store import ModelStore
from reelrank.sources.versions import StoredTable, publish_table

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "model_rank int, reg_param double, cv_rmse double, chosen boolean, n_train bigint, "
    "n_test bigint, n_scored bigint, holdout_rmse double"
)
_PROMOTION_SCHEMA = (
    "n_train bigint, n_compared bigint, baseline_rmse double, saved_rmse double, "
    "new_rmse double, promoted boolean"
)


def quarantine_unusable_ratings(ratings: DataFrame, output_path: str) -> DataFrame:
    """Publish the rows excluded from training to the ``unusable_ratings`` table and count them."""
    return set_aside(
        filter_unusable_ratings(ratings), f"{output_path}/unusable_ratings"
    )


def run_resumable_cross_validation(
    training: DataFrame, grid: Grid, scores_path: str, parallelism: int | None = None
) -> list[FoldScore]:
    """Score every hyperparameter setting on every fold, saving scores after each batch of fits.

    A restart skips fits that already have a stored score. Scores are keyed by a fingerprint of the
    training rows and by the grid's folds, iterations and seed, so scores from another dataset or
    experiment in ``scores_path`` are never reused.
    """
    spark = training.sparkSession
    experiment_key = f"folds{grid.n_folds}-iterations{grid.iterations}-seed{grid.seed}"
    settings = set(product(grid.ranks, grid.reg_params))
    with cached(training.select("user_id", "movie_id", "rating")) as ratings:
        table = StoredTable(
            spark, f"{scores_path}/{fingerprint_ratings(ratings)}/{experiment_key}"
        )
        stored = map(FoldScore._make, table.read().collect() if table.exists() else [])
        scores = [
            score for score in stored if (score.model_rank, score.reg_param) in settings
        ]
        for batch_scores in cross_validate(ratings, grid, tuple(scores), parallelism):
            table.append(create_local_dataframe(spark, batch_scores, FOLD_SCORE_SCHEMA))
            scores += batch_scores
            log.info("Cross-validation has %d scores", len(scores))
    return scores


def train_and_save(
    ratings: DataFrame,
    model_path: str,
    output_path: str,
    grid: Grid = Grid(),
    train_percent: int = defaults.TRAIN_PERCENT,
) -> DataFrame:
    """Tune on the training split, refit the best model, evaluate it on the test split and save it.

    Publishes and returns the ``training_report``, with one row per setting. The model is saved
    last, so an interrupted run saves no model. A restart reuses the fold scores stored so far.
    """
    spark = ratings.sparkSession
    store = ModelStore(spark, model_path)
    quarantine_unusable_ratings(ratings, output_path)
    training, test = materialise_split(ratings, grid.seed, train_percent)
    scores = run_resumable_cross_validation(
        training, grid, f"{output_path}/fold_scores"
    )
    best, *others = rank_settings(scores)
    model = fit_model(
        training, best.model_rank, best.reg_param, grid.iterations, grid.seed
    )

    n_test, n_scored, rmse = holdout_error(model, test).first()
    counts = training.count(), n_test, n_scored
    rows = [
        (*best[:3], True, *counts, rmse),
        *((*s[:3], False, *counts, None) for s in others),
    ]
    report = create_local_dataframe(spark, rows, _REPORT_SCHEMA)
    published_report = publish_table(report, f"{output_path}/training_report")
    store.save(model, reg_param=best.reg_param, holdout_rmse=rmse, grid=asdict(grid))
    return published_report


def fit_and_save(
    ratings: DataFrame,
    model_path: str,
    run_id: str | None = None,
    rank: int = defaults.RANK,
    reg_param: float = defaults.REG_PARAM,
    seed: int = defaults.SEED,
    **fit_options: object,
) -> FactorModel:
    """Fit a model with the given hyperparameters on all usable ratings and save it.

    If the saved model already has this ``run_id``, treat the run as a restart and skip fitting.
    ``fit_options`` are passed to :func:`reelrank.operators.als.fit_model`.
    """
    store = ModelStore(ratings.sparkSession, model_path)
    latest = store.latest()
    if (
        run_id is not None
        and latest is not None
        and latest.notes.get("run_id") == run_id
    ):
        return store.load(latest)
    model = fit_model(ratings, rank, reg_param, seed=seed, **fit_options)
    return store.save(model, reg_param=reg_param, run_id=run_id)


def retrain_and_promote(
    ratings: DataFrame,
    model_path: str,
    rank: int = defaults.RANK,
    reg_param: float = defaults.REG_PARAM,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Fit a challenger on the training split and save it only if it beats the saved model's RMSE.

    Returns one row with both RMSEs, measured on the test rows that both models can score.
    """
    spark = ratings.sparkSession
    store = ModelStore(spark, model_path)
    champion = store.load()
    with cached_split(ratings, seed) as (training, test):
        n_train, mean_rating = training.agg(count("*"), avg("rating")).first()
        challenger = fit_model(training, rank, reg_param, seed=seed)
        metrics = compare_models(champion, challenger, test, mean_rating).first()
    promoted = metrics.n_compared > 0 and metrics.new_rmse < metrics.saved_rmse
    if promoted:
        store.save(challenger, reg_param=reg_param, holdout_rmse=metrics.new_rmse)
    return create_local_dataframe(
        spark, [(n_train, *metrics, promoted)], _PROMOTION_SCHEMA
    )


def warm_start_refit(
    ratings: DataFrame,
    model: FactorModel,
    model_path: str,
    reg_param: float = defaults.REG_PARAM,
    iterations: int = defaults.ITERATIONS,
) -> DataFrame:
    """Continue training ``model``, save the result and return the convergence metrics."""
    refitted_model, convergence = refit(model, ratings, reg_param, iterations)
    ModelStore(ratings.sparkSession, model_path).save(
        refitted_model, reg_param=reg_param
    )
    return convergence


def fold_in_new_entities(
    ratings: DataFrame,
    model: FactorModel,
    model_path: str,
    reg_param: float = defaults.REG_PARAM,
) -> DataFrame:
    """Fold new users and movies into ``model``, save the result and return the new vectors."""
    spark = ratings.sparkSession
    new_user_factors, new_movie_factors = run_concurrently(
        spark,
        lambda: materialise(fold_in(model, ratings, "user", reg_param)),
        lambda: materialise(fold_in(model, ratings, "movie", reg_param)),
    )
    updated_model = model.updated_with(FactorModel(new_user_factors, new_movie_factors))
    ModelStore(spark, model_path).save(updated_model, reg_param=reg_param)
    return union_by_side(new_user_factors, new_movie_factors)
