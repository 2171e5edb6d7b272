"""Spark runtime helpers for shared storage, caching, checkpointing and parallelism."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Without this, a cached result keeps one partition per shuffle partition, regardless of its size.
_CACHE_COALESCING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# With any lower byte limit, Spark recomputes the size of the whole Arrow batch after every row.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}
_conf_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="reelrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set, for calls that copy the session conf."""
    with _conf_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def _disable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution (AQE), even if it is explicitly enabled."""
    key = "spark.sql.adaptive.enabled"
    with _conf_lock:
        original_value = spark.conf.get(key, None)
        spark.conf.set(key, "false")
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block, unless it is already cached."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    with session_defaults(df.sparkSession, _CACHE_COALESCING_CONF):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class CheckpointQueue:
    """Checkpoints multi-shuffle plans serially in the background while the caller builds the next.

    Each plan must set explicit partition counts. AQE is disabled because there is nothing to adapt
    and replanning after each stage takes as long as running a small stage. This also lets the
    checkpoint preserve its partitioning. Shuffle files are cleaned up as soon as the checkpoint
    is written, so that they do not accumulate.
    """

    def __init__(self) -> None:
        self._running: Future | None = None

    def add(self, df: DataFrame, short_rows: bool = False) -> DataFrame:
        """Start checkpointing ``df`` asynchronously.

        Until :meth:`wait` returns, only plans added to this queue later may read the result.

        Set ``short_rows`` if all rows sent to Python are small. Arrow batches are then limited
        by row count alone, which is faster.
        """
        spark = df.sparkSession
        query_execution = df._jdf.queryExecution()
        with _disable_adaptive_execution(spark):
            query_execution.executedPlan()
        get_shared_folder(spark)
        # Even a lazy checkpoint can trigger jobs. Wait for the previous checkpoint so that they
        # do not read shuffle files that are about to be cleaned up.
        self.wait()
        checkpointed_df = df.checkpoint(eager=False)

        def write_checkpoint() -> None:
            if short_rows:
                for key, value in _ARROW_BATCH_CONF.items():
                    spark.sparkContext.setLocalProperty(key, value)
            checkpointed_df._jdf.logicalPlan().rdd().doCheckpoint()
            query_execution.toRdd().cleanShuffleDependencies(False)

        pool = ThreadPoolExecutor(1)
        self._running = pool.submit(inheritable_thread_target(spark)(write_checkpoint))
        pool.shutdown(wait=False)
        return checkpointed_df

    def wait(self) -> None:
        """Block until all checkpoints are written, re-raising any failure."""
        if self._running is not None:
            self._running.result()


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with accurate size statistics.

    Caching first replaces the optimiser's estimate with the actual size in bytes, so downstream
    joins broadcast the result exactly when it is small enough.
    """
    with cached(df):
        return checkpoint(df)


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage.

    AQE sizes partitions by bytes and would coalesce such a stage into too few tasks.
    """
    key = "spark.sql.shuffle.partitions"
    if _is_local(spark) and spark.conf.get(key, None) is None:
        return get_core_count(spark)
    return max(get_core_count(spark), int(spark.conf.get(key)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: measured for files and caches, else conservative."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
