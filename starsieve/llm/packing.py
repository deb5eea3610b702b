"""Online, bounded-space bin packing of documents into training sequences.

Each task keeps a fixed number of windows open and assigns each segment to the best-fitting one.
If none fits, the fullest window is emitted to make room. Windows still open when the tasks finish
are merged in a small second stage. The texts are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    inline,
    lit,
    octet_length,
    rpad,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsieve.llm.arrays import ID_BYTES, byte_lengths, portions
from starsieve.llm.documents import select_id_and_text
from starsieve.llm.execution import Batches, map_batches, write_to_staging
from starsieve.llm.tokenization import encoder_for, broadcast_tokenizer

# Number of tasks whose open windows are merged together. Bounds the memory used by each merge.
_TASKS_PER_MERGE = 64

# Sequence ids hold the writer (task or merge group) in the high bits and a counter in the low bits.
_IDS_PER_WRITER = 2**32

_WINDOWS_PER_BATCH = 1024

_SEGMENT_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_WINDOW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "is_open": pa.bool_(),
        "ids": pa.binary(),
        "pieces": pa.list_(_SEGMENT_TYPE),
    }
)
_WINDOW_DDL = from_arrow_schema(_WINDOW_SCHEMA).simpleString()


class DocumentSegment(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES


@dataclass
class PackingWindow:
    room: int
    pieces: list[DocumentSegment] = field(default_factory=list)
    is_open: bool = False

    def fill(self, segment: DocumentSegment) -> DocumentSegment:
        """Append as much of the segment as fits and return the remainder."""
        n_added = min(self.room, segment.length)
        self.pieces.append(segment._replace(ids=segment.ids[: n_added * ID_BYTES]))
        self.room -= n_added
        return segment._replace(
            start=segment.start + n_added, ids=segment.ids[n_added * ID_BYTES :]
        )


@dataclass(frozen=True)
class SequencePacker:
    """Best-fit packer that keeps up to ``open_windows`` windows of ``capacity`` tokens open.

    A window is closed with at most ``max_gap`` unused tokens; a larger gap is filled by splitting
    the segment that did not fit. With ``max_gap = capacity``, only documents longer than a window
    are split.
    """

    capacity: int = 1024
    open_windows: int = 64
    max_gap: int = 8

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1:
            raise ValueError("capacity and open_windows must be at least 1")

    def pack(self, segments: Iterable[DocumentSegment]) -> Iterator[PackingWindow]:
        """Yield windows as they close, then the remaining windows with ``is_open`` set."""
        active_windows = []
        free_space = attrgetter("room")
        for segment in segments:
            while segment.length:
                best_fit_idx = bisect_left(
                    active_windows, segment.length, key=free_space
                )
                if best_fit_idx < len(active_windows):
                    window = active_windows.pop(best_fit_idx)
                elif (
                    len(active_windows) < self.open_windows
                    or segment.length >= self.capacity
                ):
                    window = PackingWindow(self.capacity)
                else:
                    window = active_windows.pop(0)
                    if window.room <= self.max_gap:
                        yield window
                        continue
                segment = window.fill(segment)
                if window.room:
                    insort(active_windows, window, key=free_space)
                else:
                    yield window
        for window in active_windows:
            window.is_open = True
            yield window

    def merge(self, segments: list[DocumentSegment]) -> Iterator[PackingWindow]:
        """Pack leftover segments longest first, then repack windows with gaps over ``max_gap``."""
        segments_to_repack = []
        for window in self.pack(
            sorted(segments, key=attrgetter("length"), reverse=True)
        ):
            if window.room > self.max_gap:
                segments_to_repack += window.pieces
            else:
                yield window
        yield from SequencePacker(self.capacity, 1, self.max_gap).pack(
            segments_to_repack
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    pad_id: int = 0,
    packer: SequencePacker = SequencePacker(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them into sequences.

    Returns one row per sequence, with:

    * ``sequence_id``: unique, but not consecutive and not stable across partitionings.
    * ``ids``: the ``n_tokens`` token ids, padded with ``pad_id`` to the packer's capacity unless
      ``n_tokens`` is a power of two.
    * ``pieces``: the segments in order, each with ``doc_id``, ``start`` in its document,
      ``length``, the document's ``doc_tokens`` and ``offset`` in the sequence.

    Every token belongs to exactly one segment. Null or empty text produces only ``end_id``. Rows
    with a null or duplicate ``doc_id`` are packed as separate documents. Empty input produces no
    sequences.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Iterator[DocumentSegment]:
        for batch in batches:
            for row_slice in portions(byte_lengths(batch["text"])):
                encoded = encoder_for(tokenizer.value).encode_texts(
                    batch["text"][row_slice], end_id
                )
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice].to_pylist(), encoded.to_pylist()
                ):
                    yield DocumentSegment(
                        doc_id, 0, len(ids) // ID_BYTES, memoryview(ids)
                    )

    def pack_partition(batches: Batches) -> Batches:
        return _windows_to_batches(
            packer.pack(tokenize_batches(batches)), 2 * TaskContext.get().partitionId()
        )

    def merge_open_windows(group_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        segments = [
            DocumentSegment(
                row["doc_id"], row["start"], row["doc_tokens"], memoryview(row["ids"])
            )
            for row in sorted_table.to_pylist()
        ]
        merged_batches = _windows_to_batches(
            packer.merge(segments), 2 * group_key[0].as_py() + 1
        )
        return pa.Table.from_batches(merged_batches, _WINDOW_SCHEMA)

    windows = write_to_staging(
        map_batches(select_id_and_text(documents), pack_partition, _WINDOW_DDL),
        "windows",
    )
    merge_group = expr(f"sequence_id div {2 * _IDS_PER_WRITER * _TASKS_PER_MERGE}")
    leftover_segments = explode_segments(windows.where("is_open")).withColumn(
        "merge_group", merge_group
    )
    merged_df = leftover_segments.groupBy("merge_group").applyInArrow(
        merge_open_windows, _WINDOW_DDL
    )

    n_tokens = (octet_length("ids") / ID_BYTES).cast("bigint")
    padded_ids = rpad(
        "ids", packer.capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        windows.where(~col("is_open"))
        .unionByName(merged_df)
        .select(
            "sequence_id",
            n_tokens.alias("n_tokens"),
            when(bit_count(n_tokens) == 1, col("ids"))
            .otherwise(padded_ids)
            .alias("ids"),
            "pieces",
        )
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, each with its own slice of ``ids``."""
    segments = sequences.select("sequence_id", inline("pieces"), "ids")
    first_byte = col("offset") * ID_BYTES + 1
    n_bytes = col("length") * ID_BYTES
    return segments.withColumn(
        "ids", substring("ids", first_byte.cast("int"), n_bytes.cast("int"))
    )


def _windows_to_batches(windows: Iterator[PackingWindow], writer_id: int) -> Batches:
    rows = map(_window_to_row, count(writer_id * _IDS_PER_WRITER), windows)
    while batch_rows := list(islice(rows, _WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _WINDOW_SCHEMA)


def _window_to_row(sequence_id: int, window: PackingWindow) -> dict:
    segments, offset = [], 0
    for segment in window.pieces:
        segments.append(
            (segment.doc_id, segment.start, segment.length, segment.doc_tokens, offset)
        )
        offset += segment.length
    ids = b"".join(segment.ids for segment in window.pieces)
    return {
        "sequence_id": sequence_id,
        "is_open": window.is_open,
        "ids": ids,
        "pieces": segments,
    }
