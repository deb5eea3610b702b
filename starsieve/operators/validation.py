"""Schema validation of raw JSON records for both batch and streaming DataFrames.

Every step is a projection, so a load needs no shuffle and no Python worker. Three internal columns
are passed between steps: ``_raw``, the original text or bytes; ``_doc``, the parsed object; and
``_error``, the row's first validation error, or null.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starsieve.functions import json_values
from starsieve.functions.binding import let
from starsieve.functions.conform import build_error, field_outcomes, find_missing_paths
from starsieve.rules import (
    BAD_ENCODING,
    BATCH_RULES,
    MALFORMED_JSON,
    MISSING_REQUIRED,
    NOT_AN_OBJECT,
    Rules,
)
from starsieve.schema import Field, Schema, SchemaError

RAW = "_raw"
DOC = "_doc"
ERROR = "_error"

# Column metadata key for a typed column's declared mode.
_MODE = "mode"

_ERROR_TYPE = "struct<error_code: string, field_path: string, error_message: string>"

# Spark resolves one nested lambda per iteration, so deeply nested records exceed the default limit.
_ANALYZER_MAX_ITERATIONS_KEY = "spark.sql.analyzer.maxIterations"
_ITERATIONS_PER_LEVEL = 20


def validate(
    df: DataFrame,
    json_col: str,
    schema: Schema,
    rules: Rules = BATCH_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse, unwrap, validate and convert the JSON in ``json_col``; see :func:`project_to_schema`."""
    return project_to_schema(parse_json_records(df, json_col), schema, rules, keep)


def parse_json_records(df: DataFrame, json_col: str) -> DataFrame:
    """Parse a string or binary column, which must hold exactly one strict JSON object in UTF-8.

    The column is renamed to ``_raw``. ``_doc`` holds the parsed object when ``_error`` is null.
    Duplicate keys keep their last value. Spark only supports this through a session config, which
    this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parse_expr, doc_expr, error_expr = _build_parse_expressions()
    parsed_df = df.withColumnRenamed(json_col, RAW).withColumn(DOC, parse_expr)
    return parsed_df.withColumn(DOC, doc_expr).withColumn(ERROR, error_expr)


@cache
def _build_parse_expressions() -> tuple[Column, Column, Column]:
    text = col(RAW).cast("string")
    is_valid_utf8 = F.is_valid_utf8(text)
    error = (
        when(isnotnull(DOC), build_error(NOT_AN_OBJECT))
        .when(is_valid_utf8, build_error(MALFORMED_JSON))
        .otherwise(build_error(BAD_ENCODING))
    )
    return (
        when(is_valid_utf8, json_values.parse_with_sentinel(text)),
        json_values.unwrap_parsed(col(DOC)),
        when(~json_values.is_object(col(DOC)), error.cast(_ERROR_TYPE)),
    )


def json_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Return the records that parse as JSON objects, replacing ``json_col`` with ``_doc``."""
    parsed_df = block_filter_pushdown(parse_json_records(df, json_col).drop(RAW))
    return parsed_df.filter(isnull(ERROR)).drop(ERROR)


def unwrap_envelope(parsed_df: DataFrame, key: str) -> DataFrame:
    """Replace each document with the object under ``key``, if any. Only one level is unwrapped."""
    return parsed_df.withColumn(DOC, json_values.unwrap(col(DOC), key))


def check_fields(
    parsed_df: DataFrame, schema: Schema, rules: Rules, checks_col: str
) -> DataFrame:
    """Validate each top-level field independently, adding the struct column ``checks_col``.

    The struct holds each field's typed ``value`` and first ``failure`` under the field's name. The
    parsed documents are retained so they can be reused with other schemas or rule sets.
    """
    conf = parsed_df.sparkSession.conf
    required_iterations = _ITERATIONS_PER_LEVEL * max(map(len, schema.paths()))
    if required_iterations > int(conf.get(_ANALYZER_MAX_ITERATIONS_KEY)):
        conf.set(_ANALYZER_MAX_ITERATIONS_KEY, required_iterations)
    return parsed_df.withColumn(checks_col, field_outcomes(DOC, schema, rules))


def first_error(schema: Schema, checks_col: str) -> Column:
    """Return the existing error, or else the first :func:`check_fields` error in ``checks_col``."""
    field_results = col(checks_col)
    return coalesce(
        col(ERROR), *(field_results[name]["failure"] for name in schema.names)
    )


def typed_columns(schema: Schema, checks_col: str) -> list[Column]:
    """Return the typed columns from the :func:`check_fields` results in ``checks_col``."""
    field_results = col(checks_col)
    return [
        field_results[field.name]["value"].alias(
            field.name, metadata={_MODE: field.mode}
        )
        for field in schema.fields
    ]


def required_columns(validated_df: DataFrame) -> list[str]:
    """Return the names of the REQUIRED columns, which are never null in valid rows."""
    return [
        column.name
        for column in validated_df.schema
        if column.metadata.get(_MODE) == "REQUIRED"
    ]


def project_to_schema(
    parsed_df: DataFrame,
    schema: Schema,
    rules: Rules = BATCH_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project documents to the ``keep`` columns, the schema's declared fields and ``_error``.

    Unknown keys are dropped. A row is rejected with its first error in depth-first schema order,
    and ``_raw`` is populated only for rejected rows.
    """
    reserved_names = {name.lower() for name in (*keep, RAW, ERROR)}
    conflicts = [name for name in schema.names if name.lower() in reserved_names]
    if conflicts:
        raise SchemaError(
            f"the load itself uses the column name {', '.join(conflicts)}"
        )
    checked_df = check_fields(parsed_df, schema, rules, "_checks")
    validated_df = checked_df.withColumn(ERROR, first_error(schema, "_checks"))
    rejected_raw = when(isnotnull(ERROR), col(RAW)).alias(RAW)
    return block_filter_pushdown(
        validated_df.select(
            *keep, *typed_columns(schema, "_checks"), ERROR, rejected_raw
        )
    )


def enforce_required(parsed_df: DataFrame, schema: Schema) -> DataFrame:
    """Reject documents that are missing a required field at any depth, without converting types.

    This is a cheap pre-check for a feed. Empty strings, 0 and false count as present, and a nested
    field is required only when its parent is an object.
    """
    first_missing_path = get(find_missing_paths(schema.fields, col(DOC), lit("")), 0)
    error = let(
        first_missing_path,
        lambda path: when(isnotnull(path), build_error(MISSING_REQUIRED, path)),
    )
    return parsed_df.withColumn(ERROR, coalesce(col(ERROR), error))


def missing_required_fields(parsed_df: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per document and missing ``field_path``; see :func:`enforce_required`."""
    missing_paths = find_missing_paths(schema.fields, col(DOC), lit(""))
    return parsed_df.withColumn("field_path", explode(missing_paths)).drop(DOC)


def convert_field(
    parsed_df: DataFrame, field: Field, rules: Rules, prefix: str = ""
) -> DataFrame:
    """Convert one field, adding ``value``, ``failed``, ``error_code`` and ``field_path``.

    The new column names start with ``prefix``. The value is null if any part fails to convert.
    """
    field_result = col("_checks")[field.name]
    error = field_result["failure"]
    columns = {
        "value": when(isnull(error), field_result["value"]),
        "failed": isnotnull(error),
        "error_code": error["error_code"],
        "field_path": error["field_path"],
    }
    checked_df = check_fields(parsed_df, Schema((field,)), rules, "_checks")
    return checked_df.withColumns(
        {prefix + name: c for name, c in columns.items()}
    ).drop("_checks")


def route_valid_errors(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames. Each row goes to exactly one of them."""
    return get_valid_rows(validated_df), get_rejected_rows(validated_df)


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnull(ERROR)).drop(ERROR, RAW)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnotnull(ERROR))


def build_error_rows(
    rejected_df: DataFrame, detail: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Build error table rows with ``id``, ``error_message`` and the processing ``timestamp``.

    The id is a non-negative hash of the raw bytes, so a redelivered record gets the same id.
    ``detail`` adds ``error_code``, ``field_path``, the ``raw`` input and the ``keep`` columns.
    """
    columns = [
        shiftrightunsigned(xxhash64(RAW), 1).alias("id"),
        f"{ERROR}.error_message",
        current_timestamp().alias("timestamp"),
    ]
    if detail:
        # Invalid UTF-8 in a string column would make the table unreadable for other tools.
        is_string = dict(rejected_df.dtypes)[RAW] == "string"
        raw = make_valid_utf8(RAW) if is_string else col(RAW)
        columns += [
            f"{ERROR}.error_code",
            f"{ERROR}.field_path",
            raw.alias("raw"),
            *keep,
        ]
    return rejected_df.select(*columns)


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier that prevents filter pushdown, leaving the rows unchanged.

    A pushed-down filter inlines the expression for each column it references, so filtering on
    parsed columns would parse every record several times.
    """
    return df.select(inline(array(struct("*"))))
