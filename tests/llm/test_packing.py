import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starsieve.llm import queries
from starsieve.llm.packing import SequencePacker, DocumentSegment, pack_documents
from starsieve.llm.queries import BYTE_TOKENIZER
from starsieve.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    make_dataframe,
    pack_token_ids,
    make_edge_case_rows,
    token_ids,
)


def make_pieces(*lengths: int) -> list[DocumentSegment]:
    return [
        DocumentSegment(i, 0, n, memoryview(pack_token_ids(list(range(n)))))
        for i, n in enumerate(lengths)
    ]


def layout(windows) -> list[list[tuple[int, int]]]:
    return [
        [(segment.doc_id, segment.length) for segment in window.pieces]
        for window in windows
    ]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = SequencePacker(capacity=10, open_windows=2, max_gap=10)
    assert layout(packer.pack(make_pieces(5, 7, 2, 6))) == [
        [(1, 7), (2, 2)],
        [(3, 6)],
        [(0, 5)],
    ]


def test_packer_splits_segment_to_fill_large_gap():
    packer = SequencePacker(capacity=10, open_windows=1, max_gap=1)
    assert layout(packer.pack(make_pieces(7, 6))) == [[(0, 7), (1, 3)], [(1, 3)]]


@given(
    st.lists(st.integers(1, 60)),
    st.integers(1, 20),
    st.integers(1, 4),
    st.integers(0, 3),
)
def test_merge_preserves_tokens_and_leaves_at_most_one_large_gap(
    lengths, capacity, n_open, max_gap
):
    windows = list(
        SequencePacker(capacity, n_open, max_gap).merge(make_pieces(*lengths))
    )
    packed_tokens = [
        (segment.doc_id, segment.start + offset, token_id)
        for window in windows
        for segment in window.pieces
        for offset, token_id in enumerate(np.frombuffer(segment.ids, "<u4"))
    ]
    assert sorted(packed_tokens) == [
        (i, pos, pos) for i, n in enumerate(lengths) for pos in range(n)
    ]
    assert all(
        sum(s.length for s in w.pieces) + w.room == capacity and w.room >= 0
        for w in windows
    )
    assert sum(window.room > max_gap for window in windows) <= 1


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    packer = SequencePacker(capacity=96, open_windows=2)
    token_counts = Counter()
    sequences = pack_documents(
        make_dataframe(spark, make_edge_case_rows()), path, 50256, 9, packer
    ).collect()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for segment in sequence.pieces:
            assert segment.offset == offset
            for pos, token_id in enumerate(
                ids[offset : offset + segment.length], segment.start
            ):
                token_counts[segment.doc_id, segment.doc_tokens, pos, token_id] += 1
            offset += segment.length
        assert offset == sequence.n_tokens
        assert ids[offset:] == [9] * (0 if offset.bit_count() == 1 else 96 - offset)
    docs_with_eos = [
        (doc_id, [*token_ids(BYTE_TOKENIZER, text), 50256])
        for doc_id, text in make_edge_case_rows()
    ]
    assert token_counts == Counter(
        (i, len(ids), *token) for i, ids in docs_with_eos for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_power_of_two_length_is_not_padded_and_empty_input_yields_no_sequences(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    (sequence,) = pack_documents(
        make_dataframe(spark, [(1, None), (2, "")]), path, 5
    ).collect()
    assert sequence.ids == pack_token_ids([5, 5])
    assert pack_documents(make_dataframe(spark, []), path, 5).collect() == []
