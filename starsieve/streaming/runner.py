"""Run streaming queries with micro-batch ids that are stable across restarts."""

import json
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsieve.sources.storage import Location, is_local

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: Shared directory for progress and state. A query restarted with the same
            checkpoint resumes where it stopped.
        interval: Processing-time trigger interval, such as ``"10 seconds"``, for a query that runs
            until stopped. If unset, the query processes the available data and terminates.
    """

    checkpoint: str | Location
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, calling ``write_batch(df, batch_id)`` for each micro-batch.

        After a failure, Spark replays the last batch with the same rows and the same id.
        Batch ids include the query id, so they never collide between queries that share a table.
        """
        query_id: Future[str] = Future()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", str(self.checkpoint))
            .trigger(**trigger)
            .foreachBatch(
                lambda df, epoch_id: write_batch(df, f"{query_id.result()}-{epoch_id}")
            )
        )
        with _state_store_defaults(stream.sparkSession):
            query = writer.start()
        query_id.set_result(query.id)
        return query

    def stream_id(self, spark: SparkSession) -> str:
        """Read the query id, which prefixes every batch id, from the checkpoint metadata."""
        return json.loads((Location(spark, self.checkpoint) / "metadata").read_text())[
            "id"
        ]


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup.

    Late messages must not be dropped, so state never expires and is kept on disk, not on the heap.
    """
    defaults = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # AQE does not coalesce stateful partitions, and the default 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
