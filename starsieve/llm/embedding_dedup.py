"""Near-duplicate detection for embeddings, using product quantization with exact reranking.

Identical vectors are deduplicated first. Each distinct vector is encoded into one inverted (IVF)
list and probes its nearest lists. Distance table lookups on the codes prune the candidates, and
cosine similarity is computed in double precision for the rest. Pruning accounts for each code's
stored quantization error, so a pair is missed only if neither vector probes the other's list.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from starsieve.llm.arrays import binary_as_rows, rows_as_binary
from starsieve.llm.documents import digest
from starsieve.llm.execution import prepare_workers, write_to_staging
from starsieve.llm.neighbours import (
    compare_in_tiles,
    find_local_components,
    with_component_id,
)
from starsieve.llm.quantizer import Quantizer
from starsieve.operators.skew import HotKeys, lookup_join

_IVF_LIST_FACTOR = 2
_SAMPLES_PER_LIST = 16

# Allows for rounding error in the single-precision distance lookups.
_ROUNDING_TOLERANCE = 1e-4


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    training_values: int = 2**22,
    tile_side: int = 1024,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row, with:

    * ``vec_id``: the input id.
    * ``n_links``: the number of other rows linked to this one.
    * ``component_id``: the smallest id in the row's connected component.
    * ``kept``: whether ``vec_id`` equals ``component_id``.

    ``recall`` is the target recall for pairs exactly at the threshold; 1 makes the search
    exhaustive. The quantizer is fitted on a sample of at most ``training_values`` scalar values
    and then indexes every row. It uses ``2 * sqrt(n)`` lists for ``n`` vectors, if the sample is
    large enough.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are not linked to each other, while duplicate rows are. A row
    with a null id is linked as usual but is never kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    content = when(
        is_finite & exists(vector, lambda value: value != 0), vector.cast("string")
    )
    hashed_df = embeddings.select(
        col("vec_id").cast("bigint"), vector, digest(content).alias("digest")
    )
    distinct_df = (
        hashed_df.dropna(subset="digest")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("n_rows"))
    )
    nodes = write_to_staging(
        distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    quantizer = _fit_quantizer(nodes, threshold, recall, training_values)
    quantizer_bc = embeddings.sparkSession.sparkContext.broadcast(quantizer)
    compare = partial(_compare_tile, quantizer_bc, threshold)
    schema = "node bigint, root bigint, n_near bigint"
    edges = write_to_staging(
        compare_in_tiles(
            _assign_ivf_lists(nodes, quantizer_bc), compare, schema, tile_side
        ),
        "links",
    )

    degrees = edges.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    components = with_component_id(
        nodes.drop("embedding"), edges.select("node", "root")
    )
    hot_keys = HotKeys.from_counts(nodes, "digest", col("n_rows"))
    valid_df = hashed_df.select("vec_id", "digest").dropna(subset="digest")
    labelled_df = lookup_join(
        valid_df, components.join(degrees, "node", "left"), "digest", hot=hot_keys
    )
    invalid_df = hashed_df.filter(col("digest").isNull()).select("vec_id")
    component_id = coalesce("component_id", "vec_id")
    return labelled_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "vec_id",
        (zeroifnull(col("n_rows") - 1) + zeroifnull("n_near")).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _fit_quantizer(
    nodes: DataFrame, threshold: float, recall: float, training_values: int
) -> Quantizer:
    n_nodes, max_dim = nodes.agg(count("*"), F.max(size("embedding"))).first()
    if not n_nodes:
        return Quantizer.fit([np.ones(1)], 1, threshold, recall)
    target_size = _SAMPLES_PER_LIST * math.ceil(_IVF_LIST_FACTOR * math.sqrt(n_nodes))
    sample_size = max(1, min(target_size, n_nodes, training_values // max_dim))
    bucket = pmod(xxhash64("digest"), lit(n_nodes))
    sample_df = (
        nodes.filter(bucket < 2 * sample_size + 100)
        .orderBy("digest")
        .limit(sample_size)
        .select("embedding")
    )
    sample = [
        _l2_normalize(vector) for vector in sample_df.toArrow()["embedding"].to_numpy()
    ]
    return Quantizer.fit(
        sample, math.ceil(sample_size / _SAMPLES_PER_LIST), threshold, recall
    )


def _assign_ivf_lists(nodes: DataFrame, quantizer: Broadcast) -> DataFrame:
    """Return an encoded member row for each vector's own list and a probe row per list searched."""

    @arrow_udf("lists array<int>, code binary, error float")
    def index_vectors(vectors: pa.Array) -> pa.Array:
        points = quantizer.value.points(
            [_l2_normalize(v) for v in vectors.to_numpy(zero_copy_only=False)]
        )
        list_ids = quantizer.value.probes(points).astype(np.int32)
        codes, errors = quantizer.value.encode(points, list_ids[:, 0])
        fields = [pa.array(list(list_ids)), rows_as_binary(codes), pa.array(errors)]
        return pa.StructArray.from_arrays(fields, ["lists", "code", "error"])

    prepare_workers(nodes.sparkSession)
    indexed_df = nodes.select(
        "node", "n_rows", "embedding", index_vectors("embedding").alias("entry")
    )
    entries = write_to_staging(
        indexed_df.select("*", "entry.*").drop("entry"), "vector-index"
    )
    members = entries.withColumns({"cell": col("lists")[0], "is_probe": lit(False)})
    probes = entries.drop("code", "error").withColumn("cell", explode("lists"))
    return members.unionByName(
        probes.withColumn("is_probe", lit(True)), allowMissingColumns=True
    )


def _compare_tile(
    shared: Broadcast, threshold: float, probes: pa.RecordBatch, members: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Return the local component root and linked row count for each matched vector in a tile."""
    results = []
    probe_dims, member_dims = (
        batch["embedding"].value_lengths().to_numpy() for batch in (probes, members)
    )
    for dim in np.intersect1d(probe_dims, member_dims):
        queries = probes.filter(probe_dims == dim)
        candidates = members.filter(member_dims == dim)
        j, i = _find_similar_pairs(shared.value, threshold, queries, candidates)
        if len(i):
            left = queries["node"].to_numpy()[i]
            right = candidates["node"].to_numpy()[j]
            nodes, roots = find_local_components(left, right)
            n_near = np.zeros(len(nodes), np.int64)
            np.add.at(
                n_near, np.searchsorted(nodes, left), candidates["n_rows"].to_numpy()[j]
            )
            np.add.at(
                n_near, np.searchsorted(nodes, right), queries["n_rows"].to_numpy()[i]
            )
            results.append(
                pa.record_batch({"node": nodes, "root": roots, "n_near": n_near})
            )
    return pa.concat_batches(results) if results else None


def _find_similar_pairs(
    quantizer: Quantizer,
    threshold: float,
    probes: pa.RecordBatch,
    members: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member and probe indices of similar pairs. Only one tile reports each pair."""
    queries = _l2_normalize(_to_matrix(probes["embedding"]))
    distances = quantizer.squared_distances(
        binary_as_rows(members["code"]),
        members["cell"][0].as_py(),
        quantizer.points(queries),
    )
    radii = math.sqrt(2 - 2 * threshold) + members["error"].to_numpy()
    is_candidate = distances <= radii[:, None] ** 2 + _ROUNDING_TOLERANCE
    member_idx = np.flatnonzero(is_candidate.any(axis=1))
    probe_idx = np.flatnonzero(is_candidate.any(axis=0))
    cosines = (
        _l2_normalize(_to_matrix(members["embedding"])[member_idx])
        @ queries[probe_idx].T
    )

    # If two vectors probe each other's lists, report the pair once, with the smaller node as probe.
    assigned_lists = _to_matrix(probes["lists"])[probe_idx, 0]
    is_mutual = np.zeros(cosines.shape, bool)
    for probed_lists in _to_matrix(members["lists"])[member_idx].T:
        is_mutual |= probed_lists[:, None] == assigned_lists
    is_smaller_node = (
        probes["node"].to_numpy()[probe_idx]
        < members["node"].to_numpy()[member_idx, None]
    )
    j, i = np.nonzero(
        is_candidate[np.ix_(member_idx, probe_idx)]
        & (cosines >= threshold)
        & (is_smaller_node | ~is_mutual)
    )
    return member_idx[j], probe_idx[i]


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length in double precision, rescaling first so squares cannot overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
