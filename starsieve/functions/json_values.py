"""Expressions for parsed JSON values stored as VARIANT.

VARIANT distinguishes cases that a typed ``from_json`` conflates: a missing key, a null, and values
of the wrong JSON type, such as ``4.0`` versus ``"4.0"``.

It cannot represent numbers beyond the limits of a double or arbitrarily deep nesting. These rare
values are *escaped* before parsing: their source text is wrapped in a marker-delimited string.
:func:`as_full_text`, :func:`decode_oversized_number` and :func:`json_kind` recognize the markers.
"""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    concat_ws,
    create_map,
    greatest,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_entries,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType, VariantType

from starsieve.functions.binding import let, named

# Randomized so that input data cannot predict or forge the key.
_SENTINEL = f"seal{secrets.token_hex(8)}"

# Start and end markers for an escaped value, and placeholders for its quotes and backslashes.
_SHELF, _SHELF_END, _QUOTE, _BACKSLASH = (_SENTINEL + suffix for suffix in "<>qx")

# Containers nested deeper are escaped to avoid a stack overflow in Spark's VARIANT functions.
MAX_DEPTH = 400

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"

# Matches the start of a number that may not fit in a 38-digit decimal or a double.
_OVERSIZED_NUMBER_PATTERN = r"-?(?:[\d.]{39}|[\d.]{16,}+[eE]|[\d.]++[eE][-+]?\d{3})"
_OVERSIZED_PREFILTER_PATTERN = r"\d(?:[\d.]{15}|[eE][-+]?\d{3})"
_NEXT_OVERSIZED_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|(?!{_OVERSIZED_NUMBER_PATTERN})[-+.\w]++|[^-+.\w"]++)*+)({_NUMBER_PATTERN})(?![-+.\w]|\s*+:)'

_NEXT_BRACKET_PATTERN = rf'(?s)(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+(?:[\[\]{{}}]|.*+)'

_SURROGATE_PATTERN = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_NEXT_UNPAIRED_SURROGATE_PATTERN = rf"\G((?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|(?!{_SURROGATE_PATTERN})\\.)*+){_SURROGATE_PATTERN}"

# Maps Spark type names to JSON type names. All unlisted types except STRING are numeric.
_JSON_TYPE_NAMES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}

_FULL_PRECISION_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``[<text>,<sentinel>]``, returning null if it is not valid JSON.

    Spark's parser stops after the first complete value, so on its own it accepts trailing text
    and drops the second of two concatenated records. The sentinel is the array's second element
    only if the text was exactly one value, so a single parse is enough.
    """
    sentinel = lit(f',{{"{_SENTINEL}":0}}')
    sanitized = _escape_oversized_numbers(_replace_unpaired_surrogates(text))
    may_exceed_depth = (octet_length(text) > 2 * MAX_DEPTH) & (
        regexp_count(text, lit(r"[\[{]")) > MAX_DEPTH
    )
    depth_limited = let(
        sanitized, lambda json_text: _extract_deep_containers(json_text, sentinel)
    )
    elements = when(may_exceed_depth, depth_limited).otherwise(
        concat(sanitized, sentinel)
    )
    return try_parse_json(concat(lit("["), elements, lit("]")))


def unwrap_parsed(parsed: Column) -> Column:
    """Extract the value from :func:`parse_with_sentinel`; null unless it was the entire input."""
    has_sentinel = isnotnull(try_variant_get(parsed, f"$[1].{_SENTINEL}", "variant"))
    return when(has_sentinel, try_variant_get(parsed, "$[0]", "variant"))


def to_lossless_json(names: Iterable[str]) -> Column:
    """Serialize the named columns to a JSON object that round-trips exactly through a load."""
    return to_json(struct(*map(named, names)), _FULL_PRECISION_OPTIONS)


def as_members(value: Column, names: Iterable[str]) -> Column:
    """Return the named members as a struct, matched case-sensitively; null for non-objects."""
    return value.try_cast(
        StructType([StructField(name, VariantType()) for name in names])
    )


def as_entries(value: Column) -> Column:
    """Return an object's entries as an array of ``key``/``value`` structs; null for non-objects."""
    return map_entries(try_variant_get(value, "$", "map<string,variant>"))


def as_array(value: Column) -> Column:
    """Return an array's elements; null for non-arrays."""
    return try_variant_get(value, "$", "array<variant>")


def as_text(value: Column) -> Column:
    """Return strings unchanged and other non-null values as compact JSON with sorted keys."""
    return try_variant_get(value, "$", "string")


def as_full_text(
    value: Column, transform: Callable[[Column], Column] = lambda text: text
) -> Column:
    """Like :func:`as_text`, but restore escaped values; apply ``transform`` if there are none."""

    def unescape(text: Column) -> Column:
        restored = replace(
            replace(text, lit(_QUOTE), lit('"')), lit(_BACKSLASH), lit("\\")
        )
        unescaped = regexp_replace(restored, f'"?{_SHELF}|{_SHELF_END}"?', "")
        may_have_markers = substring(text, 1, 1).isin("[", "{", _SHELF[0])
        return when(may_have_markers & text.contains(_SENTINEL), unescaped).otherwise(
            transform(text)
        )

    return let(as_text(value), unescape)


def decode_oversized_number(value: Column) -> Column:
    """Decode an escaped number to the nearest double; return null for any other value."""
    number_text = regexp_extract(
        as_text(value), rf"\A{_SHELF}({_NUMBER_PATTERN}){_SHELF_END}", 1
    )
    return number_text.try_cast("double")


def get_member(value: Column, name: str) -> Column:
    """Return the named member, or null if it is absent or the value is not an object."""
    return as_members(value, [name])[name]


def unwrap(value: Column, envelope_key: str) -> Column:
    """Return the object under ``envelope_key`` if there is one, otherwise the value itself."""
    payload = get_member(value, envelope_key)
    return when(is_object(payload), payload).otherwise(value)


def is_missing(value: Column) -> Column:
    """Check whether the key is absent or its value is null."""
    return isnull(value) | is_variant_null(value)


def is_object(value: Column) -> Column:
    return isnotnull(try_variant_get(value, "$", "struct<>"))


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def is_boolean(value: Column) -> Column:
    return schema_of_variant(value) == "BOOLEAN"


def json_kind(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPE_NAMES.items() for type_name in pair)
    )
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    first_char = regexp_extract(as_text(value), rf"\A{_SHELF}(.)", 1)
    unescaped_type = (
        when(~as_text(value).startswith(_SHELF), "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
    )
    json_type = let(
        spark_type,
        lambda name: when(name == "STRING", unescaped_type).otherwise(type_map[name]),
    )
    return when(isnotnull(value), coalesce(json_type, lit("number")))


def _replace_unpaired_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escape sequences with the Unicode replacement character.

    Otherwise two such keys collide after Spark parses them, and reading the object raises an error.
    """
    sanitized = regexp_replace(
        text, _NEXT_UNPAIRED_SURROGATE_PATTERN, "$1\N{REPLACEMENT CHARACTER}"
    )
    return when(text.contains("\\u"), sanitized).otherwise(text)


def _escape_oversized_numbers(text: Column) -> Column:
    escaped = regexp_replace(
        text, _NEXT_OVERSIZED_NUMBER_PATTERN, f'$1"{_SHELF}$2{_SHELF_END}"'
    )
    return when(text.rlike(_OVERSIZED_PREFILTER_PATTERN), escaped).otherwise(text)


def _extract_deep_containers(text: Column, sentinel: Column) -> Column:
    """Escape deeply nested containers, then append the sentinel and those containers in layers.

    Each layer holds ``MAX_DEPTH`` nesting levels, with an empty array as a placeholder for deeper
    content. The layers are parsed only to validate their syntax.
    """

    def escape_segment(segment: Column) -> Column:
        normalized = translate(segment["text"], "\t\r\n", "   ")
        escaped = replace(
            replace(normalized, lit("\\"), lit(_BACKSLASH)), lit('"'), lit(_QUOTE)
        )
        start_marker = when(segment["before"] == 0, f'"{_SHELF}')
        end_marker = when(segment["after"] == 0, f'{_SHELF_END}"')
        wrapped = concat_ws("", start_marker, escaped, end_marker)
        return when(segment["layer"] == 0, segment["text"]).otherwise(wrapped)

    def render_layer_segment(segment: Column) -> Column:
        comma = when(segment["before"] < segment["layer"], ",")
        placeholder = when(segment["after"] > segment["layer"], "[]")
        return when(
            segment["layer"] > 0, concat_ws("", comma, segment["text"], placeholder)
        )

    def assemble(segments: Column) -> Column:
        layers = F.transform(sort_array(segments), render_layer_segment)
        return concat_ws("", F.transform(segments, escape_segment), sentinel, layers)

    return let(_split_by_depth_layer(text), assemble)


def _split_by_depth_layer(text: Column) -> Column:
    """Split the text at each ``layer`` change, recording the layers ``before`` and ``after``."""

    def build_boundary(offset: Column, prev_layer: Column, layer: Column) -> Column:
        return struct(
            offset.alias("at"), prev_layer.alias("before"), layer.alias("layer")
        )

    def build_state(offset: Column, depth: Column, boundaries: Column) -> Column:
        return struct(
            offset.alias("at"), depth.alias("depth"), boundaries.alias("cuts")
        )

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        is_opening = right(chunk, lit(1)).isin("[", "{").cast("int")
        offset = acc["at"] + octet_length(chunk)
        depth = acc["depth"] + 2 * is_opening - 1
        old_layer, new_layer = (
            greatest((d - 1) / MAX_DEPTH, zero).cast("int")
            for d in (acc["depth"], depth)
        )
        with_boundary = array_append(
            acc["cuts"], build_boundary(offset - is_opening, old_layer, new_layer)
        )
        return build_state(
            offset,
            depth,
            when(old_layer != new_layer, with_boundary).otherwise(acc["cuts"]),
        )

    def build_segment(start: Column, end: Column) -> Column:
        length = coalesce(end["at"], octet_length(text)) - start["at"]
        return struct(
            *(start[name].alias(name) for name in ("layer", "at", "before")),
            end["layer"].alias("after"),
            substring(text.cast("binary"), start["at"] + 1, length)
            .cast("string")
            .alias("text"),
        )

    def finish(acc: Column) -> Column:
        return zip_with(
            acc["cuts"], F.slice(acc["cuts"], 2, size(acc["cuts"])), build_segment
        )

    zero = lit(0)
    initial_state = build_state(
        zero, zero, array(build_boundary(zero, zero, zero))
    ).cast(
        "struct<at: int, depth: int, cuts: array<struct<at: int, before: int, layer: int>>>"
    )
    return aggregate(
        regexp_extract_all(text, lit(_NEXT_BRACKET_PATTERN), 0),
        initial_state,
        scan_chunk,
        finish,
    )
