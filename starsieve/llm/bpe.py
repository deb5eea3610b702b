"""BPE encoding using a table of distinct words, and decoding using a vocabulary table.

Spark splits the texts into words and counts them, so each distinct word is tokenized only once.
Two joins then map the token ids back to the word positions:

* Common words are broadcast in a table of bounded size. They include every potential hot key and
  account for the vast majority of occurrences.
* Only occurrences of the remaining rare words need a shuffle join with the word table.
"""

import json
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    collect_set,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    struct,
)

from starsieve.llm.arrays import (
    ID_BYTES,
    ID_TYPE,
    buffers,
    byte_lengths,
    concat_groups,
    portions,
)
from starsieve.llm.documents import document_key, select_id_and_text
from starsieve.llm.execution import (
    Batches,
    map_batches,
    prepare_workers,
    write_to_staging,
    store,
)
from starsieve.llm.tokenization import encoder_for, broadcast_tokenizer
from starsieve.sources.storage import Location, shared_folder

# Each word includes its leading whitespace. Trailing whitespace counts as a separate word.
_WORD_PATTERN = r"(?U)\s*\S+|\s+"

# Longer words are never broadcast, so capping the word count also bounds the broadcast size.
_MAX_COMMON_WORD_BYTES = 64

_WORDS_PER_CHUNK = 2**19

# Bytes that map to themselves in byte-level vocabularies. The rest map to code points from U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


def build_word_table(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``word`` with its frequency (``n_uses``) and token ``ids``."""
    tokenizer = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            ids = encoder_for(tokenizer.value).encode_words(batch["word"])
            yield batch.append_column("ids", ids)

    words_df = select_id_and_text(documents_df).select(explode(_words()).alias("word"))
    counts_df = words_df.groupBy("word").agg(F.count("*").alias("n_uses"))
    return map_batches(counts_df, encode, "word string, n_uses bigint, ids binary")


def encode_documents(
    documents_df: DataFrame, tokenizer_path: str, max_broadcast_words: int = 2**19
) -> DataFrame:
    """Tokenize each row's full ``text`` and return its ``doc_id`` and token ``ids``.

    No special tokens are added, and nothing is truncated or padded. Null or empty text produces no
    tokens. Rows with a null or duplicate ``doc_id`` are encoded independently, like any other row.
    ``max_broadcast_words`` caps the number of broadcast words and does not affect the result.
    """
    spark = documents_df.sparkSession
    texts_df = select_id_and_text(documents_df).select(
        document_key().alias("key"), "text"
    )
    with shared_folder(spark).draft() as staging_dir:
        words_df = store(
            build_word_table(documents_df, tokenizer_path), str(staging_dir / "words")
        )
        is_common = _is_common(words_df, max_broadcast_words)
        common_df = words_df.filter(is_common)
        lookup_table = (
            common_df.toArrow()
            .sort_by([("n_uses", "descending")])
            .select(["word", "ids"])
        )
        rare_occurrences_df = (
            texts_df.select("key", posexplode(_words()).alias("position", "word"))
            .join(broadcast(common_df.select("word")), "word", "left_anti")
            .join(words_df.filter(~is_common), "word")
        )
        rare_ids_df = write_to_staging(
            rare_occurrences_df.select("key", "position", "ids"), "rare-words"
        )

    # Each task has few words per document, so partial aggregation would only enlarge the shuffle.
    by_document = rare_ids_df.repartition("key").groupBy("key")
    rare_df = by_document.agg(collect_set(struct("position", "ids")).alias("rare"))
    lookup = spark.sparkContext.broadcast(lookup_table)
    joined_df = _encode_common_words(
        texts_df.select("key", _words().alias("words")), lookup
    ).join(rare_df, "key", "left")
    return _merge_rare_words(
        joined_df.select("key.doc_id", "n_words", "outline", "rare"), lookup
    )


def build_vocab_table(spark: SparkSession, tokenizer_path: str) -> pa.Table:
    """Return each token ``id`` of a byte-level vocabulary with its raw bytes (``piece``)."""
    config = json.loads(Location(spark, tokenizer_path).read_text())
    if (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError("only byte-level vocabularies can be decoded")
    code_points = count(0x100)
    char_to_byte = {
        chr(byte if byte in _PRINTABLE_BYTES else next(code_points)): byte
        for byte in range(256)
    }
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {added["id"]: added["content"] for added in config["added_tokens"]}
    token_bytes = [
        (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
        for token in tokens.values()
    ]
    return pa.table({"id": pa.array(tokens.keys(), pa.uint32()), "piece": token_bytes})


def decode_ids(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Decode token ``ids`` to text, including special tokens.

    Each task looks up its ids in the broadcast :func:`build_vocab_table` result, which has one row
    per vocabulary entry. This preserves token order, whereas an explode and join would shuffle all
    tokens to reassemble the texts. Null decodes to an empty string, unknown ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_workers(spark)
    vocabulary = spark.sparkContext.broadcast(build_vocab_table(spark, tokenizer_path))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab_ids, token_bytes = (
            column.combine_chunks() for column in vocabulary.value.columns
        )
        for batch in batches:
            for row_slice in portions(byte_lengths(batch)):
                offsets, data = buffers(batch[row_slice])
                indices = pc.index_in(pa.array(data.view(ID_TYPE)), vocab_ids)
                texts = concat_groups(
                    token_bytes.take(indices).fill_null(b""), offsets // ID_BYTES
                )
                yield pa.array(
                    [text.decode(errors="replace") for text in texts.to_pylist()]
                )

    return decode(coalesce(ids, lit(b"")))


def _words() -> Column:
    return regexp_extract_all("text", lit(_WORD_PATTERN), 0)


def _is_common(words_df: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` of the most frequent words.

    Uses a histogram with a few hundred buckets, because a top-k would collect k words per task.
    """
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    frequency_bucket = floor(8 * log2("n_uses"))
    histogram = words_df.filter(is_short).groupBy(frequency_bucket).count().collect()
    for bucket, n_words in sorted(histogram, reverse=True):
        limit -= n_words
        if limit < 0:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _encode_common_words(texts_df: DataFrame, lookup: Broadcast) -> DataFrame:
    """Dictionary-encode each document's ``words`` as indices into the common-word lookup table.

    The compressed indices (``outline``), a third of the text's size, feed the rare-word join.
    """

    def encode_batches(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            word_indices = pc.index_in(batch["words"].flatten(), lookup.value["word"])
            n_words = batch["words"].value_lengths()
            indices_by_doc = np.split(
                word_indices.fill_null(0).to_numpy(), n_words.to_numpy().cumsum()[:-1]
            )
            compressed = [
                compressor.compress(_encode_byte_planes(indices))
                for indices in indices_by_doc
            ]
            yield pa.record_batch(
                {"key": batch["key"], "n_words": n_words, "outline": compressed}
            )

    output_schema = (
        "key struct<doc_id: bigint, edition: bigint>, n_words int, outline binary"
    )
    return map_batches(texts_df, encode_batches, output_schema)


def _merge_rare_words(encoded_df: DataFrame, lookup: Broadcast) -> DataFrame:
    """Merge the ``rare`` words into each document's word indices and resolve them to token ids."""

    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        decompress = zstandard.ZstdDecompressor().decompress
        indices = np.concatenate(
            [
                _decode_byte_planes(decompress(blob))
                for blob in batch["outline"].to_pylist()
            ]
        )
        offsets = np.r_[0, batch["n_words"].to_numpy().cumsum()]
        rare_words = batch["rare"].flatten()
        n_rare = batch["rare"].value_lengths().fill_null(0)
        rare_positions = (
            np.repeat(offsets[:-1], n_rare.to_numpy())
            + rare_words.field("position").to_numpy()
        )
        indices[rare_positions] = len(lookup.value) + np.arange(len(rare_words))
        ids = pa.concat_arrays(
            [*lookup.value["ids"].chunks, rare_words.field("ids")]
        ).take(indices)
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": concat_groups(ids, offsets)}
        )

    def merge_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in portions(batch["n_words"].to_numpy(), _WORDS_PER_CHUNK):
                yield merge_batch(batch[row_slice])

    return map_batches(encoded_df, merge_batches, "doc_id bigint, ids binary")


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Split int32 values into byte planes, lowest byte first, so small values compress well."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _decode_byte_planes(byte_planes: bytes) -> np.ndarray:
    return np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.flatten().view("<i4")
