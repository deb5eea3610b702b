"""Helpers that create the tables, topics and checkpoints for a single run of a plan."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from starsieve.jobs.load import LoadDestination
from starsieve.sources.archives import message_portions
from starsieve.sources.dataset import Dataset
from starsieve.sources.storage import Location, new_workspace, shared_folder
from starsieve.sources.tables import AppendTable, SnapshotTable
from starsieve.sources.topics import FolderTopic
from starsieve.streaming.runner import StreamRun

# Number of batches the archived messages are split into for a replay.
NUM_REPLAY_BATCHES = 3


def new_table(spark: SparkSession, label: str) -> AppendTable:
    return AppendTable(spark, new_workspace(spark, label))


def new_snapshot(spark: SparkSession, label: str) -> SnapshotTable:
    return SnapshotTable(spark, new_workspace(spark, label))


def new_destination(
    spark: SparkSession, error_detail: bool = False, keep: Sequence[str] = ()
) -> LoadDestination:
    return LoadDestination(
        new_table(spark, "typed"), new_table(spark, "errors"), error_detail, keep
    )


def new_run(spark: SparkSession) -> StreamRun:
    """Create a run that reads a topic from the beginning and stops once it is consumed."""
    return StreamRun(new_workspace(spark, "progress"))


def table_sizes(destination: LoadDestination) -> DataFrame:
    """Return a single row with the row counts of the typed and error tables."""
    n_errors = destination.error_table.read().select(count("*")).scalar()
    typed_count = destination.table.read().agg(count("*").alias("n_typed"))
    return typed_count.withColumn("n_errors", n_errors)


@dataclass(frozen=True)
class TopicReplay:
    """An initially empty topic, the message batches to publish, and the run that consumes them."""

    topic: FolderTopic
    portions: list[Location]
    run: StreamRun

    def feed(self, start_query: Callable[[StreamRun], StreamingQuery]) -> None:
        """Simulate scheduled runs: publish each batch, resume the query and await termination."""
        if not self.portions:
            start_query(self.run).awaitTermination()
        for batch in self.portions:
            self.topic.add_segment(batch)
            start_query(self.run).awaitTermination()


@contextmanager
def replay_messages(data: Dataset) -> Iterator[TopicReplay]:
    """Yield a replay of all archived review messages and delete its topic on exit."""
    with message_portions(data, NUM_REPLAY_BATCHES) as batches, shared_folder(
        data.spark
    ).draft() as temp_dir:
        yield TopicReplay(
            FolderTopic(data.spark, temp_dir / "topic"), batches, new_run(data.spark)
        )
