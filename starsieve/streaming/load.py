"""Streaming ingestion of messages or incoming files into a typed table and an error table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsieve.jobs.load import LoadDestination
from starsieve.operators.validation import validate
from starsieve.rules import BATCH_RULES, STREAM_RULES, Rules
from starsieve.schema import Schema, SchemaDocument
from starsieve.sources.files import scan_json_lines, watch_json_lines
from starsieve.sources.tables import TableName, open_table
from starsieve.sources.topics import Topic, TopicName, open_topic, publish_lines
from starsieve.streaming.runner import StreamRun


def validate_stream(
    topic: Topic, schema: Schema, rules: Rules = STREAM_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Validate every record in a topic. This is stateless, so late data is never dropped."""
    return validate(topic.read_stream(), "payload", schema, rules, keep)


def append_stream(
    validated_df: DataFrame, destination: LoadDestination, run: StreamRun
) -> StreamingQuery:
    """Append a stream of validated rows to a typed table and an error table.

    The two writes of a micro-batch are not atomic. After a failure between them, the batch is
    replayed and written only to the table that has not yet committed it.
    """
    destination.create(validated_df)
    return run.start(validated_df, destination.append)


def ingest_stream(
    spark: SparkSession,
    topic: TopicName,
    schema_document: SchemaDocument,
    table: TableName,
    error_table: TableName,
    run: StreamRun,
    *,
    rules: Rules = STREAM_RULES,
    error_detail: bool = False,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Ingest a topic, routing every record, including redeliveries, to one of the two tables.

    The default rules reject messages with a null number and store null strings as ``None``.
    Pass ``STREAM_RULES.keeping_nulls()`` to preserve nulls in the schema's optional fields.
    """
    schema = Schema.parse(schema_document)
    destination = LoadDestination(
        open_table(spark, table), open_table(spark, error_table), error_detail, keep
    )
    validated_df = validate_stream(open_topic(spark, topic), schema, rules, keep)
    return append_stream(validated_df, destination, run)


def replay_and_ingest(
    spark: SparkSession,
    schema_document: SchemaDocument,
    table: TableName,
    error_table: TableName,
    run: StreamRun,
    *,
    input_path: str | None = None,
    publish_topic: TopicName | None = None,
    read_topic: TopicName | None = None,
    rules: Rules = STREAM_RULES,
    error_detail: bool = False,
) -> StreamingQuery | None:
    """Backfill files through the streaming path.

    If ``input_path`` and ``publish_topic`` are set, publish the files' lines. If ``read_topic`` is
    set, start ingesting that topic and return the query. Pass the same topic for both to ingest
    the published lines.
    """
    schema = Schema.parse(schema_document)
    if input_path and publish_topic:
        publish_lines(
            scan_json_lines(spark, input_path), open_topic(spark, publish_topic)
        )
    if not read_topic:
        return None
    return ingest_stream(
        spark,
        read_topic,
        schema,
        table,
        error_table,
        run,
        rules=rules,
        error_detail=error_detail,
    )


def ingest_arriving_files(
    spark: SparkSession,
    input_dir: str,
    schema_document: SchemaDocument,
    table: TableName,
    error_table: TableName,
    run: StreamRun,
    *,
    rules: Rules = BATCH_RULES,
    error_detail: bool = False,
) -> StreamingQuery:
    """Ingest each new JSON Lines file in ``input_dir`` once, with its name as ``source_file``."""
    schema = Schema.parse(schema_document)
    keep = ["source_file"]
    destination = LoadDestination(
        open_table(spark, table), open_table(spark, error_table), error_detail, keep
    )
    validated_df = validate(
        watch_json_lines(spark, input_dir), "line", schema, rules, keep
    )
    return append_stream(validated_df, destination, run)
