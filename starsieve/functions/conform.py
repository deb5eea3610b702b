"""Expressions that convert JSON values to their schema types and report validation errors.

Each field, at any depth, produces a result struct with its typed ``value`` and its first error in
``failure``, which is null if the value is valid.

Results are computed inside higher-order functions to keep them out of whole-stage codegen, where
as few as nine fields generate a method too large for the JIT compiler.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    named_struct,
    struct,
    substring,
    transform,
    when,
)

from starsieve.functions import conversions, json_values
from starsieve.functions.binding import let
from starsieve.functions.json_values import as_array, as_text, as_full_text, is_missing
from starsieve.functions.text import split_list
from starsieve.rules import (
    BAD_VALUE,
    EXPECTED_ARRAY,
    EXPECTED_RECORD,
    MISSING_REQUIRED,
    Rules,
)
from starsieve.schema import Field, Schema

# Placeholder for nulls in string columns when nulls are not preserved.
NULL_TEXT = "None"

# Maximum number of characters of an invalid value to include in an error message.
MAX_QUOTED_CHARS = 50


@lru_cache(maxsize=64)
def field_outcomes(column: str, schema: Schema, rules: Rules) -> Column:
    """Return a struct with the result for each top-level field of the parsed object in ``column``.

    Cached because building the expression takes thousands of JVM calls.
    """
    document = col(column)
    if rules.envelope_key is not None:
        document = json_values.unwrap(document, rules.envelope_key)
    return _conform_fields(schema.fields, document, lit(""), rules)


def build_error(code: str, path: Column | None = None, *details: Column) -> Column:
    """Build a validation error struct of ``error_code``, ``field_path`` and ``error_message``."""
    if path is None:
        path = lit(None).cast("string")
        message = lit(code)
    else:
        message = concat(lit(f"{code}: "), path, *details)
    return struct(
        lit(code).alias("error_code"),
        path.alias("field_path"),
        message.alias("error_message"),
    )


def find_missing_paths(
    fields: tuple[Field, ...], value: Column, prefix: Column
) -> Column:
    """Return the paths of all missing required fields, at any depth, in schema order.

    No type conversion is performed. Non-object values produce an empty array.
    """

    def missing_in_field(field: Field, member: Column) -> Iterator[Column]:
        path = concat(prefix, lit(field.name))

        def missing_in_element(item: Column, index: Column) -> Column:
            return find_missing_paths(
                field.fields, item, format_string("%s[%d].", path, index)
            )

        if field.required:
            yield when(is_missing(member), array(path)).otherwise(empty_array)
        if field.is_record and field.repeated:
            yield coalesce(
                flatten(transform(as_array(member), missing_in_element)), empty_array
            )
        elif field.is_record:
            yield find_missing_paths(field.fields, member, concat(path, lit(".")))

    def collect_missing(members: Column) -> Column:
        missing = [
            paths
            for field in fields_to_check
            for paths in missing_in_field(field, members[field.name])
        ]
        return when(isnotnull(members), concat(*missing)).otherwise(empty_array)

    empty_array = array().cast("array<string>")
    fields_to_check = [field for field in fields if _has_required_field(field)]
    if not fields_to_check:
        return empty_array
    return let(
        json_values.as_members(value, [field.name for field in fields_to_check]),
        collect_missing,
    )


def _has_required_field(field: Field) -> bool:
    return field.required or any(map(_has_required_field, field.fields))


def _conform_fields(
    fields: tuple[Field, ...], value: Column, prefix: Column, rules: Rules
) -> Column:
    """Return a struct of per-field results, or null if the value is not an object."""

    def conform_members(members: Column) -> Column:
        results = [
            _field(f, members[f.name], concat(prefix, lit(f.name)), rules).alias(f.name)
            for f in fields
        ]
        return when(isnotnull(members), struct(*results))

    return let(json_values.as_members(value, [f.name for f in fields]), conform_members)


def _field(field: Field, value: Column, path: Column, rules: Rules) -> Column:
    """Convert and validate a field of any type and mode, returning its result struct."""
    null_error = _error_if_null(field, value, path, rules)
    if field.repeated:
        return _conform_array(field, value, path, rules, null_error)
    if field.is_record:
        return _conform_record(field, value, path, rules, null_error)
    converted = _convert_scalar(
        field.type, value, rules.keeping_nulls() if field.required else rules
    )
    return let(
        converted, lambda typed: _build_result(typed, when(isnull(typed), null_error))
    )


def _error_if_null(field: Field, value: Column, path: Column, rules: Rules) -> Column:
    """Return the error to report, if any, when a field converts to null."""
    if field.repeated:
        type_error = build_error(EXPECTED_ARRAY, path)
    elif field.is_record:
        type_error = build_error(EXPECTED_RECORD, path)
    else:
        snippet = substring(
            coalesce(as_full_text(value), lit("null")), 1, MAX_QUOTED_CHARS
        )
        type_error = build_error(BAD_VALUE, path, lit(f" ({field.type}): "), snippet)

    if field.required:
        return when(is_missing(value), build_error(MISSING_REQUIRED, path)).otherwise(
            type_error
        )
    allows_null = rules.keep_nulls or (
        field.type in ("DATE", "RECORD") and not field.repeated
    )
    return when(~is_missing(value), type_error) if allows_null else type_error


def _conform_record(
    field: Field, value: Column, path: Column, rules: Rules, null_error: Column
) -> Column:
    def combine_results(results: Column) -> Column:
        typed = struct(*(results[f.name]["value"].alias(f.name) for f in field.fields))
        first_error = coalesce(*(results[f.name]["failure"] for f in field.fields))
        return when(isnotnull(results), _build_result(typed, first_error)).otherwise(
            _build_result(lit(None), null_error)
        )

    prefix = concat(path, lit("."))
    return let(
        _conform_fields(field.fields, value, prefix, rules.keeping_nulls()),
        combine_results,
    )


def _conform_array(
    field: Field, value: Column, path: Column, rules: Rules, null_error: Column
) -> Column:
    element_field = replace(field, mode="NULLABLE")

    def conform_element(item: Column, index: Column) -> Column:
        item_path = concat(path, lit("["), index.cast("string"), lit("]"))
        if element_field.is_record:
            return _conform_record(
                element_field,
                item,
                item_path,
                rules,
                build_error(EXPECTED_RECORD, item_path),
            )
        return _field(element_field, item, item_path, rules)

    def combine_results(results: Column) -> Column:
        first_error = get(F.filter(results["failure"], isnotnull), 0)
        return _build_result(
            results["value"], when(isnull(results), null_error).otherwise(first_error)
        )

    elements = as_array(value)
    if field.name in rules.split_fields and not field.is_record:
        split_items = split_list(as_text(value)).cast("array<variant>")
        elements = coalesce(
            elements, when(json_values.json_kind(value) == "string", split_items)
        )
    return let(transform(elements, conform_element), combine_results)


def _convert_scalar(declared_type: str, value: Column, rules: Rules) -> Column:
    match declared_type:
        case "INTEGER":
            return conversions.to_integer(value)
        case "FLOAT" | "NUMERIC" | "BIGNUMERIC":
            return conversions.to_float(value)
        case "TIMESTAMP":
            return conversions.to_timestamp(value, rules.plain_times_only)
        case "DATETIME":
            return conversions.to_datetime(value, rules.plain_times_only)
        case "DATE":
            return conversions.to_date(value)
        case "BOOLEAN":
            flag = conversions.to_boolean(value, rules.lenient_booleans)
            return (
                flag
                if rules.keep_nulls
                else when(is_missing(value), False).otherwise(flag)
            )
        case _:
            treat_as_string = declared_type == "STRING" or rules.unknown_as_string
            text = (
                conversions.to_string(value) if treat_as_string else as_full_text(value)
            )
            return text if rules.keep_nulls else coalesce(text, lit(NULL_TEXT))


def _build_result(value: Column, first_error: Column) -> Column:
    return named_struct(lit("value"), value, lit("failure"), first_error)
