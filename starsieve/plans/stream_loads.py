"""Streaming ingestion of the archived messages and feeds into new tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from starsieve.functions.text import percent_decode
from starsieve.jobs.load import LoadDestination
from starsieve.jobs.recovery import recover_rejects
from starsieve.operators.validation import get_valid_rows
from starsieve.plans.workspace import (
    new_destination,
    new_run,
    new_snapshot,
    new_table,
    replay_messages,
    table_sizes,
)
from starsieve.reports import panels
from starsieve.rules import STREAM_RULES, Rules
from starsieve.sources import topics
from starsieve.sources.archives import delivered_files, text_files
from starsieve.sources.dataset import Dataset
from starsieve.sources.files import scan_json_lines
from starsieve.sources.storage import new_workspace, shared_folder
from starsieve.streaming import load, reviews


def ingest_reviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review topic and return the typed table."""
    return _load_topic(Dataset(spark, data_dir)).table.read()


def ingest_stream_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review topic, preserving nulls in optional fields, and return the typed table."""
    return _load_topic(
        Dataset(spark, data_dir), STREAM_RULES.keeping_nulls()
    ).table.read()


def stream_load_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review topic and return the row counts of the typed and error tables."""
    return table_sizes(_load_topic(Dataset(spark, data_dir)))


def stream_error_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message delivery the streaming load rejects, with its id and first error."""
    destination = _load_topic(
        Dataset(spark, data_dir), error_detail=True, keep=["message_id"]
    )
    columns = ["message_id", "error_code", "field_path", "id", "error_message"]
    return destination.error_table.read().select(*columns)


def ingest_any_schema_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each check-in line as a message, ingest the topic and return the typed table."""
    dataset = Dataset(spark, data_dir)
    destination = new_destination(spark)
    schema = dataset.schema("checkin")
    with shared_folder(spark).draft() as temp_dir:
        topic = topics.FolderTopic(spark, temp_dir / "topic")
        topic.publish(
            dataset.lines("checkin").select(col("line").cast("binary").alias("payload"))
        )
        query = load.ingest_stream(
            spark,
            topic,
            schema,
            destination.table,
            destination.error_table,
            new_run(spark),
        )
        query.awaitTermination()
    return destination.table.read()


def publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review files to a new topic and return its messages."""
    topic = topics.FolderTopic(spark, new_workspace(spark, "topic"))
    with text_files(Dataset(spark, data_dir), "review") as files:
        topics.publish_lines(scan_json_lines(spark, files), topic)
    return topic.read().select(
        col("payload").cast("string").alias("message"),
        octet_length("payload").cast("bigint").alias("n_bytes"),
    )


def replay_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the review files through a topic and return the typed table."""
    dataset = Dataset(spark, data_dir)
    destination = new_destination(spark)
    schema = dataset.schema("review")
    with text_files(dataset, "review") as files, shared_folder(
        spark
    ).draft() as temp_dir:
        query = load.replay_and_ingest(
            spark,
            schema,
            destination.table,
            destination.error_table,
            new_run(spark),
            input_path=files,
            publish_topic=temp_dir / "topic",
            read_topic=temp_dir / "topic",
        )
        query.awaitTermination()
    return destination.table.read()


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review files as they land, half after a query restart, and return the typed table."""
    dataset = Dataset(spark, data_dir)
    destination = new_destination(spark)
    run = new_run(spark)
    schema = dataset.schema("review")
    with delivered_files(dataset, "review") as files, shared_folder(
        spark
    ).draft() as temp_dir:
        landing_dir = (temp_dir / "landing").make_folder()
        file_names = list(files)
        midpoint = len(file_names) // 2
        for batch in (file_names[:midpoint], file_names[midpoint:]):
            for name in batch:
                files[name].move_to(landing_dir / name)
            load.ingest_arriving_files(
                spark,
                landing_dir.path,
                schema,
                destination.table,
                destination.error_table,
                run,
            ).awaitTermination()
    return destination.table.read().withColumn(
        "source_file", percent_decode(col("source_file"))
    )


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review topic, deduplicating identical reviews, and return the typed table."""
    dataset = Dataset(spark, data_dir)
    destination = new_destination(spark)
    schema = dataset.schema("review")
    with replay_messages(dataset) as replay:
        validated = load.validate_stream(replay.topic, schema)
        replay.feed(
            lambda run: reviews.load_distinct(validated, schema, destination, run)
        )
    return destination.table.read()


def stream_upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's new and edited reviews into the stored reviews and return the result."""
    dataset = Dataset(spark, data_dir)
    error_table = new_table(spark, "errors")
    target = reviews.CurrentReviews(spark, new_workspace(spark, "current-reviews"))
    target.start_with(dataset.reviews)
    with replay_messages(dataset) as replay:
        validated = load.validate_stream(replay.topic, dataset.schema("review"))
        replay.feed(
            lambda run: reviews.upsert_reviews(validated, target, error_table, run)
        )
    return target.read()


def stream_enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's valid reviews enriched with business name, location and categories."""
    dataset = Dataset(spark, data_dir)
    table = new_table(spark, "enriched")
    listings = reviews.listing_lookup(dataset.businesses)
    with replay_messages(dataset) as replay:
        validated = load.validate_stream(
            replay.topic, dataset.schema("review"), keep=["message_id"]
        )
        valid_reviews = get_valid_rows(validated).select(
            "message_id", "review_id", "business_id", "stars", "date"
        )
        replay.feed(
            lambda run: reviews.enrich_reviews(valid_reviews, listings, table, run)
        )
    return table.read()


def recover_rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews quarantined by the streaming load that pass the batch conversion rules."""
    dataset = Dataset(spark, data_dir)
    recovered = new_table(spark, "recovered")
    destination = _load_topic(dataset, error_detail=True, keep=["message_id"])
    unrecoverable = new_snapshot(spark, "still-quarantined")
    recover_rejects(
        destination.error_table, dataset.schema("review"), recovered, unrecoverable
    )
    return recovered.read()


def live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business details over stored and streamed reviews, with a separate streamed count."""
    dataset = Dataset(spark, data_dir)
    combined = panels.with_streamed(dataset.reviews, _load_topic(dataset).table.read())
    return panels.business_details(
        dataset.businesses, combined, n_streamed=col("streamed")
    )


def _load_topic(
    dataset: Dataset,
    rules: Rules = STREAM_RULES,
    error_detail: bool = False,
    keep: Sequence[str] = (),
) -> LoadDestination:
    destination = new_destination(dataset.spark)
    load.ingest_stream(
        dataset.spark,
        dataset.review_topic(),
        dataset.schema_document("review"),
        destination.table,
        destination.error_table,
        new_run(dataset.spark),
        rules=rules,
        error_detail=error_detail,
        keep=keep,
    ).awaitTermination()
    return destination
