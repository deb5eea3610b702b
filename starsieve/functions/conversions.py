"""Conversions from JSON values to Spark scalar types.

Every conversion returns null for null or invalid input, never raises, and is independent of the
session time zone. The regex patterns are needed because Spark's casts are too permissive: they
accept a ``d`` suffix on a number, a bare year, or trailing text after a date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    isnotnull,
    lit,
    regexp_extract,
    rint,
    schema_of_variant,
    timestamp_micros,
    translate,
    try_variant_get,
    unix_seconds,
    when,
)

from starsieve.functions.binding import let
from starsieve.functions.json_values import (
    as_text,
    as_full_text,
    is_boolean,
    is_string,
    decode_oversized_number,
)

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_FRACTION_PATTERN = r"(?:\.[0-9]++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{1,2}:[0-9]{1,2})"

_PLAIN_DATETIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_LOCAL_DATETIME_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_FRACTION_PATTERN})?\z"
)
_ZONED_DATETIME_PATTERN = (
    rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}{_FRACTION_PATTERN}{_TIMEZONE_PATTERN}\z"
)

# Epoch seconds at the start of year 1 and at the end of year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800

_MAX_BIGINT = 2**63 - 1


def to_string(value: Column) -> Column:
    """Return strings unchanged, booleans as ``True`` or ``False``, and other values as JSON."""

    def capitalize_boolean(text: Column) -> Column:
        is_json_boolean = text.isin("true", "false") & is_boolean(value)
        return when(is_json_boolean, translate(text, "tf", "TF")).otherwise(text)

    return as_full_text(value, capitalize_boolean)


def to_integer(value: Column) -> Column:
    """Convert a number (truncated toward zero), boolean (1 or 0) or integer string to bigint."""

    def convert(spark_type: Column) -> Column:
        parsed = _extract_numeric_text(value, _INTEGER_PATTERN).try_cast("bigint")
        exact = try_variant_get(value, "$", "bigint")
        return when(spark_type == "STRING", parsed).when(spark_type != "DOUBLE", exact)

    # The cast clamps the double 2**63 to the maximum bigint. No double equals that, so reject it.
    truncated = let(
        _numeric_to_double(value).try_cast("bigint"), lambda n: when(n < _MAX_BIGINT, n)
    )
    return coalesce(let(schema_of_variant(value), convert), truncated)


def to_float(value: Column) -> Column:
    """Convert a number, boolean (1 or 0) or decimal string to double."""
    return coalesce(
        _numeric_to_double(value),
        _extract_numeric_text(value, _DECIMAL_PATTERN).try_cast("double"),
    )


def to_boolean(value: Column, lenient: bool = False) -> Column:
    """Parse a boolean or case-insensitive true/false string; if lenient, other values are false."""

    def parse(text: Column) -> Column:
        is_false = isnotnull(text) if lenient else text.rlike(r"(?i)\Afalse\z")
        return when(text.rlike(r"(?i)\Atrue\z"), True).when(is_false, False)

    return let(as_text(value), parse)


def to_date(value: Column) -> Column:
    """Parse a string that contains only a valid calendar date."""
    return _text_if_matches(value, rf"\A{_DATE_PATTERN}\z").try_cast("date")


def to_datetime(value: Column, plain_only: bool = False) -> Column:
    """Parse a datetime string without a time zone as ``timestamp_ntz``."""
    pattern = _PLAIN_DATETIME_PATTERN if plain_only else _LOCAL_DATETIME_PATTERN
    return _text_if_matches(value, pattern).try_cast("timestamp_ntz")


def epoch_to_timestamp(value: Column) -> Column:
    """Interpret a number or boolean as Unix epoch seconds, rounded to the nearest microsecond."""

    def from_seconds(seconds: Column) -> Column:
        whole_seconds = floor(seconds)
        micros = whole_seconds * 1_000_000 + rint((seconds - whole_seconds) * 1e6).cast(
            "bigint"
        )
        return when(_is_in_timestamp_range(seconds), timestamp_micros(micros))

    return let(_numeric_to_double(value), from_seconds)


def text_to_timestamp(value: Column, plain_only: bool = False) -> Column:
    """Parse a timestamp string, assuming UTC unless it specifies a time zone."""
    naive = to_datetime(value, plain_only)
    in_utc = concat(naive.cast("string"), lit("Z")).cast("timestamp")
    if plain_only:
        return in_utc
    zoned = _text_if_matches(value, _ZONED_DATETIME_PATTERN).try_cast("timestamp")
    return coalesce(
        in_utc,
        let(zoned, lambda ts: when(_is_in_timestamp_range(unix_seconds(ts)), ts)),
    )


def to_timestamp(value: Column, plain_only: bool = False) -> Column:
    """Convert epoch seconds or a string to a timestamp within years 1 to 9999."""
    return coalesce(epoch_to_timestamp(value), text_to_timestamp(value, plain_only))


def _numeric_to_double(value: Column) -> Column:
    """Convert a number or boolean to double; return null for a string."""
    as_double = try_variant_get(value, "$", "double")
    return when(is_string(value), decode_oversized_number(value)).otherwise(as_double)


def _is_in_timestamp_range(seconds: Column) -> Column:
    return (seconds >= _MIN_EPOCH_SECONDS) & (seconds < _MAX_EPOCH_SECONDS_EXCLUSIVE)


def _text_if_matches(value: Column, pattern: str) -> Column:
    return let(as_text(value), lambda text: when(text.rlike(pattern), text))


def _extract_numeric_text(value: Column, number_pattern: str) -> Column:
    padded_pattern = rf"(?U)\A\s*+({number_pattern})\s*+\z"
    return regexp_extract(_text_if_matches(value, padded_pattern), padded_pattern, 1)
