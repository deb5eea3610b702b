"""Plans that convert individual fields of the raw feeds to show how the coercion rules behave.

Lines that are not JSON objects are skipped, and envelopes are not unwrapped.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from starsieve.functions import conversions
from starsieve.functions.json_values import json_kind, get_member
from starsieve.operators.validation import DOC, convert_field, json_objects
from starsieve.rules import BATCH_RULES, STREAM_RULES, Rules
from starsieve.schema import Field
from starsieve.sources.dataset import Dataset

_STREAM_FIELD_RULES = replace(STREAM_RULES, envelope_key=None)
_BATCH_AND_STREAM_COLUMNS = (
    "batch_value",
    "batch_failed",
    "stream_value",
    "stream_failed",
)
_FIRST_VISIT = Field("first_visit", "BOOLEAN")
_CHECKED_IN_AT = Field("checked_in_at", "TIMESTAMP")


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ``group_size`` to an integer under the batch and stream rules."""
    converted_df = _convert_batch_and_stream(
        _read_checkins(spark, data_dir), Field("group_size", "INTEGER")
    )
    return converted_df.select("line_id", *_BATCH_AND_STREAM_COLUMNS)


def coerce_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the FLOAT, NUMERIC and BIGNUMERIC fields to doubles, one row per line and field."""
    field_types = {"distance_km": "FLOAT", "amount": "NUMERIC", "points": "BIGNUMERIC"}
    result_struct = struct(
        col("batch_value").alias("value"), "batch_failed", "stream_failed"
    )
    parsed_df = _read_checkins(spark, data_dir)
    for name, declared_type in field_types.items():
        parsed_df = _convert_batch_and_stream(
            parsed_df, Field(name, declared_type)
        ).withColumn(name, result_struct)
    unpivoted_df = parsed_df.unpivot("line_id", list(field_types), "field", "verdict")
    return unpivoted_df.select("line_id", "field", "verdict.*")


def coerce_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ``first_visit`` to a boolean under the strict batch and lenient stream rules."""
    converted_df = _convert_batch_and_stream(
        _read_checkins(spark, data_dir), _FIRST_VISIT
    )
    return converted_df.select("line_id", "batch_value", "batch_failed", "stream_value")


def coerce_boolean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ``first_visit`` to a boolean, accepting only true and false."""
    return _get_conversion_results(
        _read_checkins(spark, data_dir), _FIRST_VISIT, BATCH_RULES
    )


def coerce_boolean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ``first_visit`` to a boolean, treating any value other than true as false."""
    return _get_conversion_results(
        _read_checkins(spark, data_dir), _FIRST_VISIT, _STREAM_FIELD_RULES
    )


def coerce_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ``note`` from any JSON type to a string under the batch and stream rules."""
    converted_df = _convert_batch_and_stream(
        _read_checkins(spark, data_dir), Field("note", "STRING")
    )
    return converted_df.select("line_id", "batch_value", "stream_value")


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ``checked_in_at`` from epoch seconds or text to a timestamp under both rule sets."""
    converted_df = _convert_batch_and_stream(
        _read_checkins(spark, data_dir), _CHECKED_IN_AT
    )
    return converted_df.select("line_id", *_BATCH_AND_STREAM_COLUMNS)


def coerce_timestamp_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``checked_in_at`` as epoch seconds and include its JSON type."""
    value = get_member(col(DOC), _CHECKED_IN_AT.name)
    return _read_checkins(spark, data_dir).select(
        "line_id",
        json_kind(value).alias("kind"),
        conversions.epoch_to_timestamp(value).alias("value"),
    )


def coerce_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``checked_in_at`` from text under both rule sets and include its JSON type."""
    value = get_member(col(DOC), _CHECKED_IN_AT.name)
    return _read_checkins(spark, data_dir).select(
        "line_id",
        json_kind(value).alias("kind"),
        conversions.text_to_timestamp(value).alias("batch_value"),
        conversions.text_to_timestamp(value, plain_only=True).alias("stream_value"),
    )


def coerce_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ``local_time`` to a timestamp without time zone under the batch and stream rules."""
    converted_df = _convert_batch_and_stream(
        _read_checkins(spark, data_dir), Field("local_time", "DATETIME")
    )
    return converted_df.select("line_id", *_BATCH_AND_STREAM_COLUMNS)


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ``visit_day`` to a date. The batch and stream rules are identical for dates."""
    return _get_conversion_results(
        _read_checkins(spark, data_dir), Field("visit_day", "DATE"), BATCH_RULES
    )


def coerce_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce ``slot``, which has the unrecognised type TIME, to a string under both rule sets."""
    converted_df = _convert_batch_and_stream(
        _read_checkins(spark, data_dir), Field("slot", "TIME")
    )
    return converted_df.select("line_id", "batch_value", "stream_value")


def split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business line's ``categories`` as an array, whether sent as an array or string."""
    return _conform_field(Dataset(spark, data_dir), "business", "categories")


def conform_nested_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform ``venue`` to its declared schema, or report the first validation error."""
    return _conform_field(Dataset(spark, data_dir), "checkin", "venue")


def conform_repeated_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform ``purchases`` to an array of structs, or report the first error's indexed path."""
    return _conform_field(Dataset(spark, data_dir), "checkin", "purchases")


def conform_repeated_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each element of ``guest_ratings`` under the batch and stream rules."""
    field = Dataset(spark, data_dir).schema("checkin").field("guest_ratings")
    return _convert_batch_and_stream(_read_checkins(spark, data_dir), field).select(
        "line_id",
        "batch_value",
        col("batch_field_path").alias("batch_error_path"),
        "stream_value",
        col("stream_field_path").alias("stream_error_path"),
    )


def _read_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_objects(Dataset(spark, data_dir).lines("checkin"), "line")


def _convert_batch_and_stream(parsed_df: DataFrame, field: Field) -> DataFrame:
    batch_df = convert_field(parsed_df, field, BATCH_RULES, "batch_")
    return convert_field(batch_df, field, _STREAM_FIELD_RULES, "stream_")


def _get_conversion_results(
    parsed_df: DataFrame, field: Field, rules: Rules
) -> DataFrame:
    return convert_field(parsed_df, field, rules).select("line_id", "value", "failed")


def _conform_field(dataset: Dataset, feed: str, name: str) -> DataFrame:
    parsed_df = json_objects(dataset.lines(feed), "line")
    converted_df = convert_field(
        parsed_df, dataset.schema(feed).field(name), BATCH_RULES
    )
    return converted_df.select(
        "line_id", col("value").alias(name), "error_code", "field_path"
    )
