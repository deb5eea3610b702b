"""Schemaless profiling that counts every key in a raw feed, at any nesting depth."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    parse_json,
    posexplode_outer,
    replace,
    sequence,
    size,
    to_json,
    transform,
    when,
)

from starsieve.functions.json_values import as_array, as_entries, json_kind
from starsieve.operators.validation import DOC, json_objects
from starsieve.schema import Schema
from starsieve.sources.storage import materialize

# Nesting levels flattened per pass. Only more deeply nested values need another pass.
_LEVELS_PER_PASS = 4


def count_values(
    docs: DataFrame, classify: Callable[[Column], Column], enter_arrays: bool = False
) -> DataFrame:
    """Count values (``n``) per ``path`` and ``shape``, the label returned by ``classify``.

    A path is an array of keys. It is empty for the document root, and null denotes any array
    element. ``classify`` must label containers as ``object`` and ``array``.
    """
    root_path = array().cast("array<string>")
    values = docs.select(
        root_path.alias("path"), col(DOC).alias("value"), lit(1).alias("n")
    )
    pass_results = []
    while True:
        leaves = materialize(_count_leaves(values, classify, enter_arrays), "census")
        pass_results.append(leaves)
        nested = leaves.filter(isnotnull("deeper"))
        if nested.isEmpty():
            return _count_with_containers(reduce(DataFrame.unionByName, pass_results))
        values = nested.select("path", parse_json("deeper").alias("value"), "n")


def field_census(lines: DataFrame, schema: Schema) -> DataFrame:
    """Count lines per key ``path`` and JSON ``kind``. Keys not ``declared`` are dropped on load.

    Paths are JSON pointers, such as ``/attributes/BusinessParking/lot``. Arrays are not traversed.
    """
    counts = count_values(json_objects(lines, "line"), json_kind).filter(
        size("path") > 0
    )
    segments = transform(
        "path", lambda key: concat(lit("/"), _escape_pointer_token(key))
    )
    declared_paths = array(*(lit(list(path)) for path in schema.paths()))
    return counts.select(
        array_join(segments, "").alias("path"),
        col("shape").alias("kind"),
        col("n").alias("n_lines"),
        array_contains(declared_paths, counts["path"]).alias("declared"),
    )


def _count_leaves(
    values: DataFrame, classify: Callable[[Column], Column], enter_arrays: bool
) -> DataFrame:
    """Count leaf values, returning containers not yet flattened as JSON text in ``deeper``.

    A container is counted through its first leaf. ``first_from`` is the depth of the outermost
    value that a leaf represents.
    """
    path = col("path")
    value = col("value")
    position = col("position")
    entries = as_entries(value)
    if enter_arrays:
        empty_keys = array().cast("array<string>").alias("key")
        entries = coalesce(
            entries, arrays_zip(empty_keys, as_array(value).alias("value"))
        )
    child_columns = {
        "path": when(position >= 0, array_append(path, col("entry.key"))).otherwise(
            path
        ),
        "value": coalesce("entry.value", value),
        "first_from": when(position > 0, size(path) + 1).otherwise(col("first_from")),
    }
    values = values.withColumn("first_from", size(path))
    for _ in range(_LEVELS_PER_PASS):
        exploded = values.select(
            "*", posexplode_outer(entries).alias("position", "entry")
        )
        values = exploded.withColumns(child_columns).drop("position", "entry")
    nested_json = when(size(entries) > 0, to_json(value)).alias("deeper")
    grouped = values.groupBy(
        "path", "first_from", classify(value).alias("shape"), nested_json
    )
    return grouped.agg(F.sum("n").alias("n"))


def _count_with_containers(leaves: DataFrame) -> DataFrame:
    depth = col("depth")
    is_leaf = depth == size("path")
    container_kind = when(isnull(get("path", depth)), "array").otherwise("object")
    return (
        leaves.withColumn("depth", explode(sequence("first_from", size("path"))))
        .filter(~is_leaf | isnull("deeper"))
        .groupBy(
            F.slice("path", 1, depth).alias("path"),
            when(is_leaf, col("shape")).otherwise(container_kind).alias("shape"),
        )
        .agg(F.sum("n").alias("n"))
    )


def _escape_pointer_token(key: Column) -> Column:
    return replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))
