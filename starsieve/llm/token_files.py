"""Grammar-compressed shard files of token ids, sorted by ``doc_id`` and supporting random access.

A dataset directory contains ``shards/`` and a Parquet ``manifest``. Each shard file has the header
line ``REPAIR 1`` followed by seven arrays in NumPy's ``.npy`` format: the terminals, rules,
expansion lengths and sequence of its :class:`~starsieve.llm.grammar.Grammar`, then its document
ids, null mask and document offsets.

Each task attempt writes uniquely named files, and only files in the manifest are read. A lost
executor can therefore leave orphaned files, but never an incorrect or duplicate shard.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, xxhash64

from starsieve.llm.arrays import (
    ID_BYTES,
    ID_TYPE,
    binary_array,
    buffers,
    byte_lengths,
    portions,
)
from starsieve.llm.documents import select_id_and_text
from starsieve.llm.execution import (
    Batches,
    create_file,
    map_batches,
    open_file,
    compute_partition_offsets,
    store,
)
from starsieve.llm.grammar import Grammar
from starsieve.llm.tokenization import encoder_for, broadcast_tokenizer
from starsieve.operators.skew import lookup_join, get_shuffle_partitions
from starsieve.sources.storage import Location, unique_name

_MAGIC = b"REPAIR 1\n"


@dataclass(frozen=True)
class Shard:
    """Concatenated token ids of whole documents, delimited by consecutive offsets in ``bounds``."""

    grammar: Grammar
    doc_ids: pa.Array
    bounds: np.ndarray

    def to_bytes(self) -> bytes:
        grammar, stream = self.grammar, io.BytesIO()
        is_null = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        for array in (
            grammar.terminals,
            grammar.rules,
            grammar.lengths,
            grammar.sequence,
        ):
            np.save(stream, array)
        for array in (self.doc_ids.fill_null(0).to_numpy(), is_null, self.bounds):
            np.save(stream, array)
        return _MAGIC + stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        stream = io.BytesIO(data)
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("this is not a shard of token ids")
        grammar = Grammar(*(np.load(stream) for _ in range(4)))
        doc_ids, is_null, offsets = (np.load(stream) for _ in range(3))
        return cls(grammar, pa.array(doc_ids, mask=is_null), offsets)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 2**22,
) -> None:
    """Tokenize each text, append ``end_id`` and write shards to a new directory on shared storage.

    A shard holds whole documents, up to about ``shard_bytes`` of text. A null or empty text encodes
    to just ``end_id``. Null ids sort first, and rows with duplicate ids are all written, ordered by
    text hash. Empty input produces a manifest with no shards.
    """
    output_dir = Location(documents.sparkSession, path)
    shards_uri = (output_dir / "shards").make_folder().uri()
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        attempt_id = unique_name()
        position = 0
        for batch in batches:
            for row_slice in portions(byte_lengths(batch["text"]), shard_bytes):
                encoded = encoder_for(tokenizer.value).encode_texts(
                    batch["text"][row_slice], end_id
                )
                offsets, data = buffers(encoded)
                ids = data.view(ID_TYPE)
                doc_ids = batch["doc_id"][row_slice]
                filename = f"{partition_id:07d}-{position:012d}-{attempt_id}.repair"
                with create_file(shards_uri, filename) as file:
                    file.write(
                        Shard(
                            Grammar.compress(ids), doc_ids, offsets // ID_BYTES
                        ).to_bytes()
                    )
                entry = {
                    "file": [filename],
                    "part": [partition_id],
                    "position": [position],
                    "size": [len(ids)],
                }
                doc_id_list = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
                yield pa.record_batch(entry | {"doc_ids": doc_id_list})
                position += len(ids)

    sort_keys = ("doc_id", "edition")
    texts = select_id_and_text(documents).withColumn("edition", xxhash64("text"))
    partitioned = texts.repartitionByRange(get_shuffle_partitions(texts), *sort_keys)
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys)
    schema = (
        "file string, part bigint, position bigint, size bigint, doc_ids array<bigint>"
    )
    store(
        map_batches(sorted_texts, write_partition, schema), str(output_dir / "manifest")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and token ``ids``."""
    shards_uri, manifest = _open_token_dataset(spark, path)

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = _read_shard(shards_uri, entry["file"])
            ids = binary_array(
                shard.bounds * ID_BYTES, shard.grammar.expand(0, shard.bounds[-1])
            )
            starts = entry["start"] + shard.bounds[:-1].astype(np.int64)
            yield pa.record_batch(
                {"doc_id": shard.doc_ids, "start": starts, "ids": ids}
            )

    start = (col("part_start") + col("position")).alias("start")
    files = manifest.join(compute_partition_offsets(manifest), "part").select(
        "file", start
    )
    partitioned = files.repartition(get_shuffle_partitions(files), "file")
    return map_batches(
        partitioned, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def read_token_spans(spans: DataFrame, path: str) -> DataFrame:
    """Read the token ``ids`` of each span, specified by ``doc_id``, ``offset`` and ``length``.

    Only the requested ranges are decompressed. Spans are clamped to their document's bounds, a null
    offset or length is treated as 0, and spans with an unknown or null id are dropped.
    """
    shards_uri, manifest = _open_token_dataset(spans.sparkSession, path)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            span_tokens = []
            for filename, file_spans in groupby(batch.to_pylist(), itemgetter("file")):
                shard = _read_shard(shards_uri, filename)
                for span in file_spans:
                    doc_start, doc_end = shard.bounds[
                        span["slot"] : span["slot"] + 2
                    ].tolist()
                    start = doc_start + (span["offset"] or 0)
                    endpoints = (start, start + max(span["length"] or 0, 0))
                    span_tokens.append(
                        shard.grammar.expand(
                            *(min(max(e, doc_start), doc_end) for e in endpoints)
                        )
                    )
            ids = pa.array([ids.tobytes() for ids in span_tokens], pa.binary())
            yield batch.drop_columns(["file", "slot"]).append_column("ids", ids)

    doc_locations = manifest.select(
        "file", posexplode("doc_ids").alias("slot", "doc_id")
    )
    requests = spans.select(
        *(col(name).cast("bigint") for name in ("doc_id", "offset", "length"))
    )
    by_file = lookup_join(requests, doc_locations, "doc_id").hint("rebalance", "file")
    schema = "doc_id bigint, offset bigint, length bigint, ids binary"
    return map_batches(by_file.sortWithinPartitions("file"), read_partition, schema)


def _open_token_dataset(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    dataset_dir = Location(spark, path)
    return (dataset_dir / "shards").uri(), spark.read.parquet(
        str(dataset_dir / "manifest")
    )


def _read_shard(shards_uri: str, filename: str) -> Shard:
    with open_file(shards_uri, filename) as file:
        return Shard.from_bytes(file.read())
