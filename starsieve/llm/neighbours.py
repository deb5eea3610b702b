"""Shared helpers for near-duplicate search: size-bounded tiling and connected components."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starsieve.llm.execution import Batches, map_batches, write_to_staging
from starsieve.operators.components import connected_components
from starsieve.operators.skew import HotKeys, lookup_join, with_group_aggregate

_TILE_KEYS = ("cell", "probe_share", "member_share")

_RESULTS_PER_BATCH = 256


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
    tile_side: int,
) -> DataFrame:
    """Apply ``compare(probes, members)`` so each probe-member pair in a cell is compared once.

    ``df`` must have a numeric ``cell``, ``is_probe`` and a ``node`` that is unique among the probes
    and among the members of a cell. Every member must also be a probe of its cell. Cells with more
    than ``tile_side`` probes or members are split into tiles of about that size per side and
    distributed across tasks. No pairs are skipped, and each task holds only one tile at a time.
    """
    is_probe = col("is_probe")
    counts = df.groupBy("cell").agg(
        count_if(is_probe).alias("n_probes"), count_if(~is_probe).alias("n_members")
    )
    cells = write_to_staging(counts.filter("n_probes > 1 AND n_members > 0"), "cells")
    hot_keys = HotKeys.from_counts(cells, "cell", col("n_probes"))
    n_own_buckets = ceil(
        when(is_probe, col("n_probes")).otherwise(col("n_members")) / tile_side
    )
    n_other_buckets = ceil(
        when(is_probe, col("n_members")).otherwise(col("n_probes")) / tile_side
    )
    own_bucket = pmod(xxhash64("node"), n_own_buckets)
    other_bucket = col("other_share")
    tiled_df = (
        lookup_join(df, cells, "cell", hot=hot_keys)
        .withColumn("other_share", explode(sequence(lit(0), n_other_buckets - 1)))
        .withColumn("probe_share", when(is_probe, own_bucket).otherwise(other_bucket))
        .withColumn("member_share", when(is_probe, other_bucket).otherwise(own_bucket))
        .drop("n_probes", "n_members", "other_share")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "is_probe")
    )

    def compare_partition(batches: Batches) -> Batches:
        results = []
        for tile in _iter_tiles(batches):
            n_members = tile["is_probe"].false_count
            members = tile[:n_members]
            probes = tile[n_members:]
            if members and probes and (result := compare(probes, members)):
                results.append(result)
            if len(results) == _RESULTS_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    return map_batches(tiled_df, compare_partition, schema)


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's component.

    Used as edges, the result preserves connectivity with one row per node, however dense the graph.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``first_id`` in each node's connected component."""
    non_roots = connected_components(edges)
    roots = non_roots.select(col("component").alias("node"), "component").distinct()
    connected_df = non_roots.union(roots).join(nodes.select("node", "first_id"), "node")
    hot_keys = HotKeys.find(non_roots, "component")
    min_ids = with_group_aggregate(
        connected_df, hot_keys, F.min("first_id"), "least_id"
    ).select("node", "least_id")
    labelled_df = nodes.join(min_ids, "node", "left")
    return labelled_df.withColumn(
        "component_id", coalesce("least_id", "first_id")
    ).drop("least_id")


def _iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile. The input must be sorted by tile key."""
    chunks, current_key = [], None
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEYS])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = keys[start].tolist()
            if chunks and key != current_key:
                yield _whole(chunks)
                chunks = []
            chunks.append(batch[start:stop])
            current_key = key
    if chunks:
        yield _whole(chunks)


def _whole(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    return chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
