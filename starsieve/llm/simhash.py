"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

Hamming distances are computed from each distinct fingerprint to 64 fixed fingerprints, the pivots.
By the triangle inequality, two fingerprints within ``k`` bits differ by at most ``k`` in every
pivot distance. Pairs that exceed this bound are pruned, and the rest are verified.

The distances also provide blocking keys. The first pivot is zero and the next 32 each have one pair
of bits set. The distance to such a pivot minus the distance to zero (a contrast) depends only on
that bit pair, so flipping ``k`` bits changes at most ``k`` of the 32 contrasts. The contrasts are
split into ``k + 3`` groups, and near-duplicates must agree on at least three. Each combination of
three groups yields one blocking key (``cell``), and only fingerprints that share a key are
compared. Blocking introduces no false negatives.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, explode, lit, struct
from xxhash import xxh64_intdigest

from starsieve.llm.arrays import binary_as_rows, rows_as_binary
from starsieve.llm.documents import document_key, valid_utf8_text
from starsieve.llm.execution import prepare_workers, write_to_staging
from starsieve.llm.neighbours import (
    compare_in_tiles,
    find_local_components,
    with_component_id,
)
from starsieve.operators.skew import HotKeys, lookup_join

HASH_SEED = 42

_N_CONTRASTS = 32
_AGREEING_GROUPS = 3

_PIVOTS = np.array(
    [
        0,
        *(0b11 << 2 * pair for pair in range(_N_CONTRASTS)),
        *(xxh64_intdigest(b"pivot", seed) for seed in range(31)),
    ],
    np.uint64,
)

_SHINGLES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and group ``component_id``.

    Text is ASCII-lowercased and split on ASCII whitespace, and each shingle of ``shingle_words``
    words is hashed with XXH64; a shorter text is a single shingle. A fingerprint bit is set if it
    is set in more than half of the hashes. Null texts and texts without words have fingerprint
    zero, which is matched like any other.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Duplicate input rows each produce an output row.
    """
    fingerprints = write_to_staging(
        _fingerprint_documents(documents, shingle_words), "fingerprints"
    )
    nodes = compute_pivot_distances(fingerprints, col("key.doc_id"))
    groups = with_component_id(
        nodes, find_fingerprint_edges(nodes, max_distance, tile_size)
    )
    hot_keys = HotKeys.from_counts(nodes, "node", col("n_rows"))
    labelled = lookup_join(
        fingerprints, groups.select("node", "component_id"), "node", hot=hot_keys
    )
    return labelled.select(
        "key.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_size: int = 512,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving the input schema.

    The row with the smallest id is kept (nulls last), with ties broken by text hash. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    nodes = compute_pivot_distances(
        _fingerprint_documents(documents, shingle_words), _dedup_sort_key(col("key"))
    )
    groups = with_component_id(
        nodes, find_fingerprint_edges(nodes, max_distance, tile_size)
    )
    representatives = groups.filter("first_id = component_id").select(
        col("first_id").alias("rank")
    )
    rows = documents.select(
        _dedup_sort_key(document_key()).alias("rank"), struct("*").alias("row")
    )
    return (
        rows.join(representatives, "rank", "left_semi")
        .dropDuplicates(["rank"])
        .select("row.*")
    )


def compute_pivot_distances(df: DataFrame, row_id: Column) -> DataFrame:
    """Return ``first_id``, ``n_rows`` and ``distances`` per distinct fingerprint in ``node``."""

    @arrow_udf("binary")
    def distances_udf(fingerprints: pa.Array) -> pa.Array:
        return rows_as_binary(
            np.bitwise_count(_to_uint64(fingerprints)[:, None] ^ _PIVOTS)
        )

    prepare_workers(df.sparkSession)
    nodes = df.groupBy("node").agg(
        F.min(row_id).alias("first_id"), count("*").alias("n_rows")
    )
    return write_to_staging(
        nodes.withColumn("distances", distances_udf("node")), "pivot-table"
    )


def find_fingerprint_edges(
    pivot_distances: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges that yield the same connected components as the full similarity graph.

    ``pivot_distances`` is the output of :func:`compute_pivot_distances`.
    """
    if not 0 <= max_distance <= _N_CONTRASTS - _AGREEING_GROUPS:
        raise ValueError(
            f"max_distance must be from 0 to {_N_CONTRASTS - _AGREEING_GROUPS}"
        )

    def compare_tile(
        probes: pa.RecordBatch, members: pa.RecordBatch
    ) -> pa.RecordBatch | None:
        probe_dists, member_dists = (
            binary_as_rows(batch["distances"]).view(np.int8)
            for batch in (probes, members)
        )
        i, j = np.nonzero(
            np.abs(probe_dists[:, None] - member_dists).max(axis=2) <= max_distance
        )
        left = _to_uint64(probes["node"])[i]
        right = _to_uint64(members["node"])[j]
        is_match = (left < right) & (np.bitwise_count(left ^ right) <= max_distance)
        if not is_match.any():
            return None
        nodes, roots = find_local_components(
            left[is_match].view(np.int64), right[is_match].view(np.int64)
        )
        return pa.record_batch({"node": nodes, "root": roots})

    blocked = pivot_distances.select(
        "node", "distances", explode(_blocking_keys(max_distance)).alias("cell")
    )
    probes_and_members = blocked.withColumn(
        "is_probe", explode(array(lit(True), lit(False)))
    )
    return compare_in_tiles(
        probes_and_members, compare_tile, "node bigint, root bigint", tile_size
    )


def _blocking_keys(max_distance: int) -> Column:
    """Hash ``distances`` into one blocking key per combination of contrast groups."""
    n_groups = max_distance + _AGREEING_GROUPS
    group_ids = np.arange(_N_CONTRASTS) % n_groups
    group_combinations = combinations(range(n_groups), _AGREEING_GROUPS)
    mask = np.array([np.isin(group_ids, groups) for groups in group_combinations]).T
    weights = np.random.default_rng(0).integers(2**63, size=mask.shape) * mask

    @arrow_udf("array<bigint>")
    def blocking_keys_udf(distances: pa.Array) -> pa.Array:
        matrix = binary_as_rows(distances).astype(np.int64)
        hashes = (matrix[:, 1 : 1 + _N_CONTRASTS] - matrix[:, :1]) @ weights
        offsets = np.arange(len(hashes) + 1, dtype=np.int32) * hashes.shape[1]
        return pa.ListArray.from_arrays(offsets, hashes.ravel())

    return blocking_keys_udf("distances")


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``key`` and its fingerprint as ``node``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    prepare_workers(documents.sparkSession)
    fingerprint = fingerprint_udf(valid_utf8_text().cast("binary"))
    return documents.select(document_key().alias("key"), fingerprint.alias("node"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles], ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _dedup_sort_key(key: Column) -> Column:
    return struct(key["doc_id"].isNull().alias("lacks_id"), key.alias("key"))
