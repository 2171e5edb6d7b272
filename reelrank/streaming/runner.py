"""Helpers for running streaming queries with a ``foreachBatch`` handler."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelrank.runtime import cached, session_defaults, task_count
from reelrank.sources.versions import VersionedFolder

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningJob(NamedTuple):
    """A started streaming query and a function that reads the current snapshot of its output."""

    query: StreamingQuery
    output: Callable[[], DataFrame]

    def final_output(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.output()


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handle_batch`` with each batch's new or updated rows and its id.

    The last batch may be replayed after a restart, so the handler must use the batch id to make
    its writes idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch may report a sort order on columns it no longer has, which breaks caching in
        # Spark 4.1. Any projection clears the stale ordering.
        with cached(batch_df.withColumn("_batch_id", lit(batch_id))) as cached_df:
            # Counting commits the batch's state exactly once, regardless of what the handler
            # reads, and gives the optimiser accurate size statistics.
            cached_df.count()
            handle_batch(cached_df.drop("_batch_id"), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(task_count(stream.sparkSession))
    }
    with session_defaults(stream.sparkSession, _STATE_DEFAULTS | shuffle_conf):
        return writer.start(checkpointLocation=f"{output_path}/checkpoint")


def create_initial_state_stream(
    spark: SparkSession, build_initial_state: Callable[[], DataFrame], output_path: str
) -> DataFrame:
    """Create a stream that emits the rows of ``build_initial_state()`` once, in the first batch.

    Passing historical data through the same aggregation as the events seeds the state store. The
    cost of later batches depends only on their size, and restarts do not rescan the history.
    """
    state_dir = VersionedFolder(spark, f"{output_path}/initial_state")
    if state_dir.latest() is None:
        state_df = build_initial_state()
        with state_dir.publish(schema=state_df.schema.jsonValue()) as path:
            state_df.write.parquet(path)
    version = state_dir.latest()
    return spark.readStream.schema(
        StructType.fromJson(version.notes["schema"])
    ).parquet(version.path)


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``event_id``, regardless of how late duplicates arrive."""
    return feed.dropDuplicates(["event_id"])
