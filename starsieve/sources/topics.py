"""Message topics. Each record has a ``message_id``, a ``publish_time`` and a binary ``payload``."""

from __future__ import annotations

import secrets
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    shiftleft,
    try_validate_utf8,
    when,
)

from starsieve.functions.text import strip
from starsieve.sources.files import WATCH_OPTIONS
from starsieve.sources.storage import Location, unique_name

DELIVERY_COLUMNS = "message_id bigint, publish_time timestamp, payload binary"


class FolderTopic:
    """A topic backed by Parquet files in a shared directory; no broker is required.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file stream source.
    """

    def __init__(self, spark: SparkSession, path: str | Location, **options: object):
        self.spark = spark
        self.folder = Location(spark, path)
        self.options = options

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``payload`` column. All messages become visible atomically."""
        message_id = monotonically_increasing_id().bitwiseXOR(secrets.randbits(63))
        records = messages.select(
            message_id.alias("message_id"),
            current_timestamp().alias("publish_time"),
            "payload",
        )
        with self.folder.draft() as staging:
            records.write.parquet(staging.path)
            self.add_segment(staging)

    def add_segment(self, segment_dir: Location) -> None:
        """Move a fully written Parquet directory of records into the topic."""
        segment_dir.move_to(self.folder.make_folder() / f"segment-{unique_name()}")

    def read(self) -> DataFrame:
        """Read all records published so far."""
        reader = self.spark.read.schema(DELIVERY_COLUMNS)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def read_stream(self) -> DataFrame:
        """Read the topic from the beginning as an unbounded stream."""
        if not self.folder.exists():
            self.folder.make_folder()
        reader = self.spark.readStream.schema(DELIVERY_COLUMNS)
        return reader.options(**WATCH_OPTIONS | self.options).parquet(self.folder.path)


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options``."""

    def __init__(self, spark: SparkSession, servers: str, name: str, **options: object):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **options}

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(col("payload").alias("value")).write.format("kafka")
        writer.options(**self.options, topic=self.name).save()

    def read(self) -> DataFrame:
        return self.deliveries(
            self.spark.read.load(format="kafka", **self._read_options())
        )

    def read_stream(self) -> DataFrame:
        return self.deliveries(
            self.spark.readStream.load(format="kafka", **self._read_options())
        )

    @staticmethod
    def deliveries(records: DataFrame) -> DataFrame:
        """Map Kafka records to the topic schema, deriving ids from partition and offset."""
        message_id = shiftleft(col("partition").cast("bigint"), 48) + col("offset")
        return records.select(
            message_id.alias("message_id"),
            col("timestamp").alias("publish_time"),
            coalesce("value", lit(b"")).alias("payload"),
        )

    def _read_options(self) -> dict[str, object]:
        return {"startingOffsets": "earliest", **self.options, "subscribe": self.name}


Topic = FolderTopic | KafkaTopic
TopicName = str | Location | Topic


def open_topic(spark: SparkSession, topic: TopicName) -> Topic:
    """Open a topic by directory path or by URL, such as ``kafka://host:9092/name?option=value``."""
    if isinstance(topic, Topic):
        return topic
    url = urlsplit(str(topic))
    if url.scheme == "kafka":
        options = dict(parse_qsl(url.query))
        return KafkaTopic(spark, url.netloc, url.path.lstrip("/"), **options)
    return FolderTopic(spark, topic)


def publish_lines(lines: DataFrame, topic: Topic) -> None:
    """Publish each ``line`` as one message, trimmed of whitespace but not validated.

    Lines with invalid UTF-8 are passed through unchanged so that the consumer can reject them.
    """
    line = col("line")
    message = when(is_valid_utf8(line), strip(line)).otherwise(line)
    topic.publish(lines.select(message.cast("binary").alias("payload")))


def read_topic(topic: Topic) -> DataFrame:
    """Stream the topic, decoding each payload into ``message`` (null for invalid UTF-8)."""
    return topic.read_stream().withColumn(
        "message", try_validate_utf8(col("payload").cast("string"))
    )
