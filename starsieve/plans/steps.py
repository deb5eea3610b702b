"""Plans that run each load step in isolation, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from starsieve.functions.json_values import as_full_text, is_object, get_member
from starsieve.operators import validation
from starsieve.operators.stacking import stack
from starsieve.operators.validation import DOC, ERROR, RAW
from starsieve.plans.workspace import (
    new_destination,
    new_run,
    new_table,
    replay_messages,
    table_sizes,
)
from starsieve.rules import STREAM_RULES
from starsieve.sources import files, topics
from starsieve.sources.archives import text_files
from starsieve.sources.dataset import Dataset
from starsieve.sources.storage import materialize
from starsieve.streaming import load

_ERROR_COLUMNS = (f"{ERROR}.error_code", f"{ERROR}.field_path")


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the review files, including blank and malformed lines."""
    with text_files(Dataset(spark, data_dir), "review") as path:
        return materialize(files.scan_json_lines(spark, path), "lines")


def parse_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review line into a normalised JSON document, or report its error code."""
    parsed_df = validation.parse_json_records(
        Dataset(spark, data_dir).lines("review"), "line"
    )
    document = when(isnull(ERROR), as_full_text(col(DOC)))
    return parsed_df.select(
        "line_id", document.alias("document"), f"{ERROR}.error_code"
    )


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap each review message that is a JSON object and flag whether it had an envelope."""
    messages_df = Dataset(spark, data_dir).spread_table("review_messages")
    envelope_key = STREAM_RULES.envelope_key
    parsed_df = validation.json_objects(messages_df, "payload")
    parsed_df = validation.unwrap_envelope(
        parsed_df.withColumn("wrapped", is_object(get_member(col(DOC), envelope_key))),
        envelope_key,
    )
    return parsed_df.select(
        "message_id", "wrapped", as_full_text(col(DOC)).alias("document")
    )


def enforce_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check-in line's parse error or first missing required field, if any."""
    dataset = Dataset(spark, data_dir)
    parsed_df = validation.parse_json_records(dataset.lines("checkin"), "line")
    return validation.enforce_required(parsed_df, dataset.schema("checkin")).select(
        "line_id", *_ERROR_COLUMNS
    )


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all missing required fields per check-in line, including those in structs and arrays."""
    dataset = Dataset(spark, data_dir)
    parsed_df = validation.json_objects(
        dataset.lines("checkin").select("line_id", "line"), "line"
    )
    return validation.missing_required_fields(parsed_df, dataset.schema("checkin"))


def project_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each review line to the schema, returning convertible values and the first error."""
    validated_df = _validate_lines(Dataset(spark, data_dir), "review")
    return validated_df.select("*", *_ERROR_COLUMNS).drop(ERROR, RAW)


def route_valid_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each business line with the ``output`` it is routed to: valid or error."""
    validated_df = _validate_lines(Dataset(spark, data_dir), "business")
    valid_df, rejected_df = validation.route_valid_errors(
        materialize(validated_df.select("line_id", ERROR), "verdicts")
    )
    routed_df = stack(
        "output", {"valid": valid_df, "error": rejected_df.select("line_id")}
    )
    return routed_df.select("line_id", "output")


def build_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an error row for each rejected check-in line, omitting the processing timestamp."""
    rejected_df = validation.get_rejected_rows(
        _validate_lines(Dataset(spark, data_dir), "checkin")
    )
    return validation.build_error_rows(rejected_df, detail=True, keep=["line_id"]).drop(
        "timestamp"
    )


def create_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the business schema, load the stored businesses and read it back."""
    dataset = Dataset(spark, data_dir)
    table = new_table(spark, "businesses")
    schema = dataset.schema("business")
    table.create(schema.struct_type(), schema.required_names)
    table.append(dataset.businesses)
    return table.read()


def append_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid business lines to a copy of the businesses table and read it back."""
    dataset = Dataset(spark, data_dir)
    table = new_table(spark, "businesses")
    table.append(dataset.businesses)
    table.append(
        validation.get_valid_rows(_validate_lines(dataset, "business")).drop("line_id")
    )
    return table.read()


def append_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rejected reviews to a copy of the error table and return its ids and messages."""
    dataset = Dataset(spark, data_dir)
    table = new_table(spark, "errors")
    rejected_df = validation.get_rejected_rows(_validate_lines(dataset, "review"))
    table.append(dataset.table("load_errors"))
    table.append(validation.build_error_rows(rejected_df))
    return table.read().drop("timestamp")


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery from the review topic. The message is null if it is not valid UTF-8."""
    messages_df = topics.read_topic(Dataset(spark, data_dir).review_topic())
    return _materialize_stream(messages_df.drop("payload"))


def validate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery from the review topic. The error code is null for valid messages."""
    dataset = Dataset(spark, data_dir)
    validated_df = load.validate_stream(
        dataset.review_topic(), dataset.schema("review"), keep=["message_id"]
    )
    return _materialize_stream(validated_df.select("message_id", *_ERROR_COLUMNS))


def append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the validated review stream in micro-batches and return both tables' row counts."""
    dataset = Dataset(spark, data_dir)
    destination = new_destination(spark)
    with replay_messages(dataset) as replay:
        validated_df = load.validate_stream(replay.topic, dataset.schema("review"))
        replay.feed(lambda run: load.append_stream(validated_df, destination, run))
    return table_sizes(destination)


def _validate_lines(dataset: Dataset, feed: str) -> DataFrame:
    return validation.validate(
        dataset.lines(feed), "line", dataset.schema(feed), keep=["line_id"]
    )


def _materialize_stream(stream: DataFrame) -> DataFrame:
    table = new_table(stream.sparkSession, "drained")
    table.create(stream.schema)
    new_run(stream.sparkSession).start(stream, table.append).awaitTermination()
    return table.read()
