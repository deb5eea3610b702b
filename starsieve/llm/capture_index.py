"""Merge the sorted runs produced by archive writers into a globally sorted capture index.

Captures are range-partitioned by key into partitions of bounded size. Each partition receives a
slice of every run and does a k-way merge with a loser tree, which avoids sorting again.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, lit

from starsieve.llm.execution import Batches, map_batches, compute_partition_offsets
from starsieve.operators.skew import get_shuffle_partitions

# File and offset break ties to give a total order, and let one URL's captures span partitions.
CAPTURE_ORDER = ("url_key", "timestamp", "file", "offset")


def merge_runs(runs_df: DataFrame, captures_per_partition: int = 200_000) -> DataFrame:
    """Merge sorted runs by ``CAPTURE_ORDER``, adding partition id ``part`` and local ``position``.

    The sort columns must not contain nulls. Run boundaries are detected where the key decreases,
    so the result is correct for any partitioning or arrival order. Unsorted input is only slower.
    """

    def merge_partition(batches: Batches) -> Batches:
        if not (input_batches := list(batches)):
            return
        captures = pa.Table.from_batches(input_batches)
        keys = list(zip(*(captures[name].to_pylist() for name in CAPTURE_ORDER)))
        run_boundaries = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
        runs = [range(*bounds) for bounds in pairwise([0, *run_boundaries, len(keys)])]
        merged = captures.take(list(loser_tree_merge(keys, runs)))
        partition_ids = np.full(len(keys), TaskContext.get().partitionId())
        positions = np.arange(len(keys))
        indexed = merged.append_column("part", [partition_ids]).append_column(
            "position", [positions]
        )
        yield from indexed.to_batches()

    n_partitions = max(
        get_shuffle_partitions(runs_df),
        math.ceil(runs_df.count() / captures_per_partition),
    )
    partitioned_df = runs_df.repartitionByRange(n_partitions, *CAPTURE_ORDER)
    return map_batches(
        partitioned_df,
        merge_partition,
        f"{runs_df.schema.toDDL()}, part bigint, position bigint",
    )


def loser_tree_merge(keys: Sequence, runs: Sequence[range]) -> Iterator[int]:
    """Yield the indices of all ``runs`` in ascending key order. Each run must already be sorted.

    Each internal node stores the run that lost its comparison. When the winning run advances, only
    the comparisons on its path to the root are repeated. Ties go to the earlier run.
    """
    if not runs:
        return
    cursors = [iter(run) for run in runs]
    k = len(runs)
    heads = [next(cursor, None) for cursor in cursors]

    def precedes(left: int, right: int) -> bool:
        if heads[left] is None or heads[right] is None:
            return heads[right] is None
        return (keys[heads[left]], left) < (keys[heads[right]], right)

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        pair = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = pair if precedes(*pair) else reversed(pair)
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(cursors[winner], None)
        node = k + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def with_global_rank(index_df: DataFrame) -> DataFrame:
    """Add a zero-based global ``rank`` to a materialized result of :func:`merge_runs`."""
    offsets_df = broadcast(
        compute_partition_offsets(index_df.select("part", lit(1).alias("size")))
    )
    ranked_df = index_df.join(offsets_df, "part").withColumn(
        "rank", col("part_start") + col("position")
    )
    return ranked_df.drop("part", "part_start", "position")


def summarize_capture_history(index_df: DataFrame) -> DataFrame:
    """Summarize the capture history of each ``url_key`` in a :func:`with_global_rank` result.

    A URL's history is the ``n_captures`` rows starting at ``first_rank``, oldest first. The rows
    stay in the index, so a history never has to fit into a single value.
    """
    return index_df.groupBy("url_key").agg(
        F.min("rank").alias("first_rank"),
        count("*").alias("n_captures"),
        count_distinct("payload_digest").alias("n_versions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
