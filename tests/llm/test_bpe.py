import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starsieve.llm import bpe, queries, tokenization
from starsieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from starsieve.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    make_dataframe,
    pack_token_ids,
    sort_rows,
    make_edge_case_rows,
    make_sentence,
    token_ids,
    tokenizer,
    collect_tuples,
)

FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003\u1680\u205f\u3000\x1faZé\u0301Σ日7'!",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request):
    return request.param, Encoder(tokenizer(request.param).to_str())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    name, word_encoder = encoder
    actual = word_encoder.encode_texts(
        pa.array(texts, pa.string()), end_id=7
    ).to_pylist()
    assert actual == [pack_token_ids([*token_ids(name, text), 7]) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    name, word_encoder = encoder
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 2000)
    for text in (make_sentence(seed % 3, 300) for seed in range(6)):
        assert word_encoder.encode_texts(pa.array([text])).to_pylist() == [
            pack_token_ids(token_ids(name, text))
        ]


def test_rejects_context_dependent_tokenizer():
    config = json.loads(tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="independently"):
        Encoder(json.dumps(config))


@pytest.mark.parametrize("broadcast_words", [0, 500, 2**19])
def test_encoding_matches_reference_tokenizer_and_round_trips(spark, broadcast_words):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode_documents(
        make_dataframe(spark, make_edge_case_rows()), path, broadcast_words
    )
    assert collect_tuples(
        encoded.withColumn("text", bpe.decode_ids(spark, col("ids"), path))
    ) == sort_rows(
        (doc_id, pack_token_ids(token_ids(BYTE_TOKENIZER, text)), text or "")
        for doc_id, text in make_edge_case_rows()
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    id_lists = [
        [],
        [99_999, 15496],
        list(range(50_257)),
        token_ids(BYTE_TOKENIZER, "日本語")[1:],
    ]
    df = spark.createDataFrame(
        [(None,), *((pack_token_ids(ids),) for ids in id_lists)], "ids binary"
    )
    decoded = df.select(
        bpe.decode_ids(spark, col("ids"), resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    expected = [
        tokenizer(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert [text for (text,) in decoded.collect()] == ["", *expected]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode_documents(
            make_dataframe(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )
