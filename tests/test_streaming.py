"""Streaming job tests for restarts, failures and out-of-order data. All messages are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from starsieve import StreamRun, ingest_arriving_files, ingest_stream, replay_and_ingest
from starsieve.sources.tables import AppendTable, open_table
from starsieve.sources.topics import FolderTopic, KafkaTopic, open_topic
from starsieve.streaming.load import validate_stream
from tests.support.build import (
    NOON,
    REVIEW_SCHEMA,
    publish_messages,
    fail_once,
    make_review_line,
)
from tests.support.compare import assert_rows


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, tmp_path / "topic")


@pytest.fixture
def tables(spark, tmp_path):
    return AppendTable(spark, tmp_path / "typed"), AppendTable(
        spark, tmp_path / "errors"
    )


@pytest.fixture
def run(tmp_path):
    return StreamRun(tmp_path / "progress")


def count_table_rows(tables):
    return [table.read().count() for table in tables]


def assert_query_fails(query):
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        query.awaitTermination()


def test_running_stream_ingests_messages_incrementally(spark, tmp_path, topic, tables):
    run = StreamRun(tmp_path / "progress", interval="100 milliseconds")
    query = ingest_stream(spark, topic, REVIEW_SCHEMA, *tables, run)
    try:
        assert count_table_rows(tables) == [0, 0]
        for n in (1, 2):
            publish_messages(topic, (n, 0, make_review_line()), (-n, 0, "{"))
            query.processAllAvailable()
            assert count_table_rows(tables) == [n, n]
    finally:
        query.stop()


@pytest.mark.parametrize("failing, after_call", [(0, False), (0, True), (1, True)])
def test_crash_recovery_writes_rows_exactly_once(
    spark, topic, tables, run, monkeypatch, failing, after_call
):
    publish_messages(
        topic, (1, 0, make_review_line()), (1, 0, make_review_line()), (2, 0, "{")
    )
    fail_once(monkeypatch, tables[failing], "append", after_call)
    assert_query_fails(ingest_stream(spark, topic, REVIEW_SCHEMA, *tables, run))
    publish_messages(topic, (3, 0, make_review_line()))
    for _ in range(2):
        ingest_stream(spark, topic, REVIEW_SCHEMA, *tables, run).awaitTermination()
        assert count_table_rows(tables) == [3, 1]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, tables, run):
    topic = FolderTopic(spark, tmp_path / "topic", maxBytesPerTrigger=1)
    for message_id in range(3):
        publish_messages(topic, (message_id, 0, make_review_line()))
    query = ingest_stream(spark, topic, REVIEW_SCHEMA, *tables, run)
    query.awaitTermination()
    assert (query.lastProgress["batchId"], count_table_rows(tables)) == (2, [3, 0])


def test_stream_writes_to_catalog_tables(spark, topic, run):
    tables = [
        open_table(spark, f"catalog:streamed_{name}") for name in ("reviews", "errors")
    ]
    for n in (1, 2):
        publish_messages(topic, (n, 0, make_review_line()), (-n, 0, "{"))
        ingest_stream(spark, topic, REVIEW_SCHEMA, *tables, run).awaitTermination()
        assert count_table_rows(tables) == [n, n]


def test_streams_with_separate_checkpoints_append_to_same_table(
    spark, tmp_path, topic, tables
):
    publish_messages(topic, (1, 0, make_review_line()))
    for name in ("one", "two"):
        run = StreamRun(tmp_path / name)
        ingest_stream(spark, topic, REVIEW_SCHEMA, *tables, run).awaitTermination()
    assert count_table_rows(tables) == [2, 0]


def test_replay_publishes_or_ingests_only_when_its_topic_is_set(
    spark, tmp_path, topic, tables, run
):
    file = tmp_path / "feed.json"
    file.write_bytes(
        f"\u3000{make_review_line()}\x1f\r\n\n".encode() + b' {"\xff":1}\n'
    )
    job_args = (spark, REVIEW_SCHEMA, *tables, run)
    assert (
        replay_and_ingest(*job_args, input_path=str(file), publish_topic=topic) is None
    )
    assert not tables[0].exists()
    payloads = [(make_review_line().encode(),), (b"",), (b' {"\xff":1}',)]
    assert_rows(topic.read().select("payload"), payloads)
    assert topic.read().select("message_id").distinct().count() == 3
    replay_and_ingest(
        *job_args, input_path=str(file), read_topic=topic
    ).awaitTermination()
    assert count_table_rows(tables) == [1, 2]


def test_landed_file_or_folder_is_ingested_once_regardless_of_age(
    spark, tmp_path, tables, run
):
    landing_dir = tmp_path / "landing zone"
    for name in ("a+b c%.json", "big.json/part-0", "_uploading.json"):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(make_review_line() + "\n")
        if name.startswith("big"):
            os.utime(landing_dir / name, (1e9, 1e9))
        ingest_arriving_files(
            spark, str(landing_dir), REVIEW_SCHEMA, *tables, run
        ).awaitTermination()
    assert_rows(
        tables[0].read().select("source_file"), [("a+b c%.json",), ("big.json",)]
    )


def test_kafka_topic_parses_uri_and_converts_records(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/reviews?maxOffsetsPerTrigger=10"
    )
    assert topic.name == "reviews"
    assert topic.options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "10",
    }
    records = spark.createDataFrame(
        [(0, 7, NOON, b"{}"), (1, 7, NOON, None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert_rows(
        KafkaTopic.deliveries(records), [(7, NOON, b"{}"), (2**48 + 7, NOON, b"")]
    )
