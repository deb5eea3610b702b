"""Infer an initial schema document for a new feed from all of its lines.

Spark's built-in inference widens a field to string on a single mismatch. A load can route that
line to the error table instead, so this module picks the type that matches nearly all values.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    rint,
    size,
    struct,
    try_element_at,
    try_variant_get,
    when,
)

from starsieve.functions import conversions
from starsieve.functions.binding import let
from starsieve.functions.json_values import as_text, json_kind
from starsieve.functions.measures import total
from starsieve.operators.validation import json_objects
from starsieve.quality.census import count_values
from starsieve.rules import BATCH_RULES
from starsieve.schema import Field, Schema, SchemaError

# Value shapes compatible with each type, narrowest type first.
_TYPE_EVIDENCE = {
    "RECORD": ("object",),
    "BOOLEAN": ("boolean",),
    "DATE": ("date",),
    "DATETIME": ("date", "datetime"),
    "INTEGER": ("integer", "whole_epoch"),
    "FLOAT": ("integer", "whole_epoch", "float", "fractional_epoch"),
    "TIMESTAMP": ("date", "datetime", "instant", "whole_epoch", "fractional_epoch"),
}

# Range of plausible epoch seconds, from the year 2000 to the year 2100.
_EPOCH_RANGE = (946_684_800, 4_102_444_800)

# Fraction of bad values tolerated without widening a type or making a field nullable.
_NOISE_FRACTION = 0.03

_IDENTIFIER = re.compile(r"(?i:(\A|_)(id|key))\Z|[a-z](Id|ID)\Z")

# Maximum columns per table. Less frequent keys beyond this limit are reported as omitted.
MAX_FIELDS = 10_000


class SchemaInferenceError(SchemaError):
    """Raised when the feed contains no fields to infer a schema from."""


def profile_fields(lines: DataFrame, min_fit: float = 0.75) -> DataFrame:
    """Return value counts and the inferred ``type`` for each key ``path`` in a feed.

    A type must match at least ``min_fit`` of the non-null, non-array values; otherwise the field
    falls back to STRING. Quoted digits count as text, so postal codes keep their leading zeros.
    """

    def count_shapes(*shapes: str) -> Column:
        return total(when(col("shape").isin(*shapes), col("n")))

    counts = count_values(
        json_objects(lines, "line"), _classify_value, enter_arrays=True
    )
    per_path = counts.groupBy("path").agg(
        (total("n") - count_shapes("null")).alias("n_values"),
        count_shapes("array").alias("n_arrays"),
        *(count_shapes(*shapes).alias(name) for name, shapes in _TYPE_EVIDENCE.items()),
    )
    n_non_array = col("n_values") - col("n_arrays")
    threshold = greatest(
        lit(1),
        n_non_array * min_fit,
        greatest(*_TYPE_EVIDENCE) - n_non_array * _NOISE_FRACTION,
    )
    candidates = [
        when(
            col(name) >= threshold,
            struct(lit(name).alias("type"), col(name).alias("n")),
        )
        for name in _TYPE_EVIDENCE
    ]
    inferred = coalesce(
        *candidates, struct(lit("STRING").alias("type"), n_non_array.alias("n"))
    )
    return per_path.select(
        "path",
        inferred["type"].alias("type"),
        "n_values",
        "n_arrays",
        inferred["n"].alias("n_fitting"),
    )


def infer_schema(
    lines: DataFrame,
    profile: DataFrame | None = None,
    required_share: float = 1 - _NOISE_FRACTION,
) -> Schema:
    """Infer a schema from a feed's lines, with fields in source order.

    Every key is declared, however rare, unless :func:`flag_omitted_fields` reports it. A key is
    REQUIRED if it is non-null in at least ``required_share`` of its parent objects. If the combined
    null rate of such sibling keys exceeds that tolerance, missing values are considered normal for
    the feed, and of the keys that have any, only identifiers stay REQUIRED. Pass the result of
    :func:`profile_fields` as ``profile`` if it is already available.
    """
    profile = profile_fields(lines) if profile is None else profile
    by_frequency = profile.orderBy(size("path") > 0, desc("n_values"), "path")
    stats_by_path = {
        tuple(row["path"]): row for row in by_frequency.take(MAX_FIELDS + 1)
    }
    fields = (
        _SchemaBuilder(stats_by_path, required_share).members(())
        if stats_by_path
        else ()
    )
    if not fields:
        raise SchemaInferenceError("the feed has no JSON object with a key in it")
    return Schema(_sort_fields(fields, _key_positions(lines, Schema(fields))))


def flag_omitted_fields(profile: DataFrame, schema: Schema) -> DataFrame:
    """Return :func:`profile_fields` rows per key, with ``left_out`` set if the schema omits it.

    Inference omits empty keys and case-insensitive duplicates of a more frequent key, since neither
    can name a column; keys that conflict with their parent's mode; and keys beyond ``MAX_FIELDS``.
    Keys nested under an omitted key or a non-record field are not flagged.
    """

    def walk_records(
        fields: tuple[Field, ...], parent: tuple
    ) -> Iterator[tuple[list, list]]:
        yield list(parent), [field.name for field in fields]
        for record in (field for field in fields if field.is_record):
            element = (None,) if record.repeated else ()
            yield from walk_records(record.fields, (*parent, record.name, *element))

    ddl = "parent array<string>, declared array<string>"
    records = profile.sparkSession.createDataFrame(
        list(walk_records(schema.fields, ())), ddl
    )
    keys = profile.filter(size("path") > 0)
    with_parent = keys.withColumn(
        "parent", F.slice("path", 1, greatest(size("path") - 1, lit(0)))
    )
    is_declared = array_contains("declared", try_element_at("path", lit(-1)))
    return with_parent.join(broadcast(records), "parent", "left").select(
        *profile.columns, coalesce(~is_declared, lit(False)).alias("left_out")
    )


def dotted_path() -> Column:
    """Format a field profile's ``path`` in dot notation, such as ``venue.areas[].seats``."""
    return F.replace(array_join("path", ".", "[]"), lit(".[]"), lit("[]"))


def _key_positions(lines: DataFrame, schema: Schema) -> dict[str, float]:
    """Return each key's mean ordinal position in the raw lines, since parsing loses key order."""
    names = sorted({path[-1] for path in schema.paths()})
    raw_keys = regexp_extract_all("line", lit(r'"([^"]*+)"\s*+:'))
    keys = lines.select(posexplode(raw_keys).alias("place", "name"))
    return dict(
        keys.filter(col("name").isin(names)).groupBy("name").avg("place").collect()
    )


def _sort_fields(
    fields: tuple[Field, ...], positions: dict[str, float]
) -> tuple[Field, ...]:
    ordered = sorted(fields, key=lambda field: positions.get(field.name, math.inf))
    return tuple(
        replace(field, fields=_sort_fields(field.fields, positions))
        for field in ordered
    )


class _SchemaBuilder:
    """Builds nested fields from per-path statistics ordered by descending frequency."""

    def __init__(self, stats_by_path: dict[tuple, Row], required_share: float):
        self.found = stats_by_path
        self.required_share = required_share
        self.keys_under = defaultdict(list)
        for path in stats_by_path:
            if path and path[-1]:
                self.keys_under[path[:-1]].append(path)

    def members(self, parent: tuple) -> tuple[Field, ...]:
        n_parents = self.found[parent]["n_fitting"]
        fields, null_rates = {}, {}
        for path in self.keys_under[parent]:
            if (name := path[-1].lower()) not in fields:
                fill_rate = self.found[path]["n_values"] / n_parents
                fields[name] = self._field(path, fill_rate)
                null_rates[name] = 1 - fill_rate if fields[name].required else 0
        if sum(null_rates.values()) > 1 - self.required_share:
            for name, null_rate in null_rates.items():
                if null_rate and not _IDENTIFIER.search(fields[name].name):
                    fields[name] = replace(fields[name], mode="NULLABLE")
        return tuple(fields.values())

    def _field(self, path: tuple, fill_rate: float) -> Field:
        name, stats = path[-1], self.found[path]
        mode = "REQUIRED" if fill_rate >= self.required_share else "NULLABLE"
        is_splittable = name in BATCH_RULES.split_fields and stats["type"] == "STRING"
        if stats["n_arrays"] * 2 > stats["n_values"] or is_splittable:
            mode, path = "REPEATED", (*path, None)
        field_type = self.found[path]["type"] if path in self.found else "STRING"
        if field_type != "RECORD":
            return Field(name, field_type, mode)
        subfields = self.members(path)
        return Field(name, "RECORD" if subfields else "STRING", mode, subfields)


def _classify_value(value: Column) -> Column:
    """Return the value's JSON kind, refined into subtypes for numbers and strings."""

    def classify_number(number: Column) -> Column:
        is_integer = (number == rint(number)) & (F.abs(number) < 2.0**63)
        is_epoch = number.between(*_EPOCH_RANGE)
        return (
            when(is_integer & is_epoch, "whole_epoch")
            .when(is_epoch, "fractional_epoch")
            .when(is_integer, "integer")
            .otherwise("float")
        )

    string_shape = (
        when(isnotnull(conversions.to_boolean(value)), "boolean")
        .when(~as_text(value).like("____-%"), "string")
        .when(isnotnull(conversions.to_date(value)), "date")
        .when(isnotnull(conversions.to_datetime(value)), "datetime")
        .when(isnotnull(conversions.text_to_timestamp(value)), "instant")
        .otherwise("string")
    )

    def refine_kind(kind: Column) -> Column:
        number_shape = let(try_variant_get(value, "$", "double"), classify_number)
        return (
            when(kind == "number", number_shape)
            .when(kind == "string", string_shape)
            .otherwise(kind)
        )

    return let(json_kind(value), refine_kind)
