"""Streaming recommendation serving from a static or continuously retrained model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from reelrank import defaults
from reelrank.operators.directory import build_name_index
from reelrank.operators.serving import (
    ListServer,
    build_account_index,
    validate_requests,
)
from reelrank.plans.training import fit_and_save
from reelrank.runtime import cached, checkpoint, run_concurrently
from reelrank.sources.dataset import SCHEMAS, Dataset
from reelrank.sources.key_index import KeyIndex
from reelrank.sources.model_store import ModelStore
from reelrank.sources.versions import StoredTable
from reelrank.streaming.runner import RunningJob, deduplicate_events, start

_ANSWER_SCHEMA = (
    "request_id bigint, position bigint, user_id bigint, status string, movie_id bigint, "
    "title string, predicted_rating double, model_version bigint"
)


class LiveRecommender:
    """Serves requests from the model in ``model_path``, which is loaded once.

    :meth:`retrain_on` starts a second stream that trains new models. Each one is fully loaded
    alongside the active model and then swapped in atomically, so serving never blocks on training
    and a micro-batch never mixes model versions. On a busy cluster, set ``spark.scheduler.mode``
    to ``FAIR`` so that training does not starve serving of cores.
    """

    def __init__(
        self,
        data: Dataset,
        model_path: str,
        output_path: str,
        n: int = defaults.N_RECOMMENDATIONS,
        pool_size: int = defaults.CANDIDATE_POOL_SIZE,
    ):
        self._data = data
        self._output_path = output_path
        self._n = n
        self._pool_size = pool_size
        self._store = ModelStore(data.spark, model_path)
        self._answers = StoredTable(
            data.spark, f"{output_path}/answers", _ANSWER_SCHEMA
        )
        self._events = StoredTable(
            data.spark, f"{output_path}/new_ratings", SCHEMAS["ratings"]
        )
        self._in_service = self._prepare()

    def answer(self, requests: DataFrame, interval: str | None = None) -> RunningJob:
        """Append each request's response to ``answers`` once, tagged with its ``model_version``."""

        def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._use_pool("answering")
            version, account_index, server = self._in_service
            with cached(
                validate_requests(batch_df, account_index.rows_for(batch_df))
            ) as validated_df:
                responses_df = server.answer(validated_df).withColumn(
                    "model_version", version
                )
                self._answers.append(responses_df, batch_id)

        unique_requests = requests.dropDuplicates(["request_id"])
        query = start(
            unique_requests, serve_batch, f"{self._output_path}/answering", interval
        )
        return RunningJob(query, self._answers.read)

    def retrain_on(
        self,
        feed: DataFrame,
        interval: str | None = None,
        reg_param: float = defaults.REG_PARAM,
        iterations: int = defaults.WARM_ITERATIONS,
    ) -> StreamingQuery:
        """Retrain on all ratings after each micro-batch of events and deploy the new model.

        Training warm-starts from the saved factors. It scans the full history, so ``interval``
        should be hours rather than seconds. Each model swap also reloads the user directory and
        the movie catalogue.
        """

        def retrain(batch_df: DataFrame, batch_id: int) -> None:
            self._use_pool("training")
            self._events.append(batch_df, batch_id)
            previous_model = self._store.load()
            fit_and_save(
                self._ratings(),
                self._store.path,
                f"{self._output_path}#{batch_id}",
                previous_model.rank or defaults.RANK,
                reg_param,
                iterations=iterations,
                start=previous_model,
            )
            self._in_service = self._prepare()

        events = deduplicate_events(feed).select(self._data.ratings.columns)
        return start(events, retrain, f"{self._output_path}/retraining", interval)

    def _ratings(self) -> DataFrame:
        return self._data.table("ratings").unionByName(self._events.read())

    def _prepare(self) -> tuple[Column, KeyIndex, ListServer]:
        data, version = self._data, self._store.latest()
        model = self._store.load(version)
        name_index = build_name_index(data.table("user_directory"))
        accounts_df = build_account_index(
            name_index, self._ratings(), model.user_factors
        )
        account_index, server = run_concurrently(
            data.spark,
            lambda: KeyIndex(checkpoint(accounts_df), "user_name"),
            lambda: ListServer(
                model.movie_factors, data.table("movies"), self._n, self._pool_size
            ),
        )
        return lit(version.number if version else 0).cast("long"), account_index, server

    def _use_pool(self, name: str) -> None:
        self._data.spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
