"""Queries for data splitting, model training, hyperparameter tuning and model persistence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelrank import defaults
from reelrank.operators import sampling, tuning
from reelrank.operators.als import fit_model
from reelrank.operators.bias import fit_biases
from reelrank.operators.feed import union_with_feed
from reelrank.operators.mllib import fit_with_mllib
from reelrank.operators.profile import count_ratings_per_id
from reelrank.operators.relational import create_local_dataframe
from reelrank.plans import application, training
from reelrank.runtime import cached, checkpoint, new_work_folder, run_concurrently
from reelrank.sources.dataset import Dataset
from reelrank.sources.model_store import ModelStore


def install_model(data: Dataset) -> ModelStore:
    """Save the dataset's pretrained model to a new model store and return the store."""
    store = ModelStore(data.spark, new_work_folder(data.spark, "model"))
    store.save(data.model)
    return store


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label usable ratings as train or test in a 70/30 split and quarantine the other rows."""
    ratings = Dataset(spark, data_dir).ratings
    training.quarantine_unusable_ratings(ratings, new_work_folder(spark, "split"))
    return sampling.label_split(ratings)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training rating to a cross-validation fold."""
    return sampling.assign_folds(_load_training_set(spark, data_dir).drop("rated_at"))


def fit_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie factors on all usable ratings and return them with rating counts."""
    ratings = Dataset(spark, data_dir).ratings
    model, rating_counts, _ = run_concurrently(
        spark,
        lambda: fit_model(ratings),
        lambda: checkpoint(
            count_ratings_per_id(sampling.filter_usable_ratings(ratings))
        ),
        lambda: training.quarantine_unusable_ratings(
            ratings, new_work_folder(spark, "fit")
        ),
    )
    return rating_counts.join(model.vectors(), ["side", "entity_id"])


def fit_mllib_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit MLlib ALS on the training set and return the factors with their original 64-bit ids."""
    return fit_with_mllib(_load_training_set(spark, data_dir)).vectors()


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and spread of ten-fold validation RMSE for each of the 15 parameter sets."""
    param_scores = _rank_hyperparameters(_load_training_set(spark, data_dir))
    return create_local_dataframe(spark, param_scores, tuning.SETTING_SCHEMA)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the full training set with the best of the 15 parameter sets; return the factors."""
    with cached(_load_training_set(spark, data_dir).drop("rated_at")) as ratings:
        best_params = _rank_hyperparameters(ratings)[0]
        model = fit_model(ratings, best_params.model_rank, best_params.reg_param)
    param_columns = {
        "model_rank": lit(best_params.model_rank),
        "reg_param": lit(best_params.reg_param),
    }
    return model.vectors().withColumns(param_columns)


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the full grid; return one row per parameter set."""
    work_dir = new_work_folder(spark, "training")
    return training.train_and_save(
        Dataset(spark, data_dir).ratings, f"{work_dir}/model", work_dir
    )


def train_or_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application with the pretrained model installed; return a one-row run summary."""
    model_path = install_model(Dataset(spark, data_dir)).path
    summary = application.train_or_load(
        spark, data_dir, model_path, new_work_folder(spark, "run")
    )
    return summary.select(
        "action",
        "n_user_vectors",
        "n_movie_vectors",
        "sparsity_pct",
        "n_requests",
        "n_answered",
    )


def cross_validate_regularisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each regularisation value on each fold at the default rank, in a resumable run."""
    grid = tuning.Grid(ranks=(defaults.RANK,))
    path = new_work_folder(spark, "scores")
    scores = training.run_resumable_cross_validation(
        _load_training_set(spark, data_dir), grid, path
    )
    return create_local_dataframe(spark, scores, tuning.FOLD_SCORE_SCHEMA).drop(
        "model_rank"
    )


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction error for each of the last three quarters, training on earlier data."""
    return tuning.temporal_backtest(Dataset(spark, data_dir).ratings)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger on the ratings and feed, and evaluate it against the pretrained model."""
    data = Dataset(spark, data_dir)
    model_path = install_model(data).path
    return training.retrain_and_promote(
        union_with_feed(data.ratings, data.feed), model_path
    )


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the pretrained model; return the objective and error at each step."""
    data = Dataset(spark, data_dir)
    return training.warm_start_refit(
        data.ratings, data.model, new_work_folder(spark, "model")
    )


def fold_in_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold new users and movies into the pretrained model and return their factors."""
    data = Dataset(spark, data_dir)
    return training.fold_in_new_entities(
        data.ratings, data.model, new_work_folder(spark, "model")
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline rating bias for each user and movie."""
    return fit_biases(Dataset(spark, data_dir).ratings)


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the pretrained model; return its rank and user and movie vector counts."""
    model = install_model(Dataset(spark, data_dir)).load()
    vector_counts = model.vectors().groupBy("side").agg(count("*").alias("n_vectors"))
    return vector_counts.withColumn("model_rank", lit(model.rank))


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pretrained model from a model store and return all its weights."""
    return install_model(Dataset(spark, data_dir)).load().weights()


def _load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_ratings(Dataset(spark, data_dir).ratings)[0]


def _rank_hyperparameters(ratings: DataFrame) -> list[tuning.SettingScore]:
    path = new_work_folder(ratings.sparkSession, "scores")
    return tuning.rank_settings(
        training.run_resumable_cross_validation(ratings, tuning.Grid(), path)
    )
