"""Executor-side tokenization using the ``tokenizers`` library and a per-word cache.

BPE never merges across the start of whitespace, so a text's token ids are the concatenated ids of
its words, where each word includes its leading whitespace. Most words are cache hits, which makes
word-level encoding many times faster than encoding whole texts, with identical results.
"""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starsieve.llm.arrays import ID_BYTES, ID_TYPE, binary_array, buffers, concat_groups
from starsieve.sources.storage import Location

# Maximum size of each worker's cache of words and their token ids.
_MEMORY_BYTES = 2**26

# The tokenizers library slows down on larger batches of words.
_WORDS_PER_CALL = 256

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

_VALIDATION_TEXT = "One of the  words,\n\nand it's 12 345 more \t in\n the end. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the URI of a tokenizer file in a local directory, defaulting to ``TOKENIZER_DIR``."""
    return "file://" + os.path.abspath(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents (a few megabytes) so executors need no local copy."""
    return spark.sparkContext.broadcast(Location(spark, path).read_text())


class Encoder:
    """Encodes text without adding special tokens, truncating or padding.

    Raises ``ValueError`` if the tokenizer does not encode words independently of each other.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)
        expected = self._tokenizer.encode(
            _VALIDATION_TEXT, add_special_tokens=False
        ).ids
        _, actual = buffers(self.encode_texts(pa.array([_VALIDATION_TEXT])))
        if actual.view(ID_TYPE).tolist() != expected:
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    def encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each word, bypassing the cache."""
        ids = [np.zeros(0, ID_TYPE)]
        counts = [np.zeros(1, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return binary_array(
            np.concatenate(counts).cumsum() * ID_BYTES, np.concatenate(ids)
        )

    def encode_texts(
        self, texts: pa.Array, end_id: int | None = None
    ) -> pa.BinaryArray:
        """Return the token ids of each text, appending ``end_id`` if provided."""
        words, text_offsets = _split_words(texts)
        dict_array = words.dictionary_encode()
        ids = concat_groups(
            self._recall(dict_array.dictionary).take(dict_array.indices), text_offsets
        )
        if end_id is None:
            return ids
        return pc.binary_join_element_wise(
            ids, end_id.to_bytes(ID_BYTES, "little"), b""
        )

    def _recall(self, distinct_words: pa.Array) -> pa.BinaryArray:
        """Look up token ids in the cache, calling :meth:`encode_words` only for cache misses."""
        match_indices = pc.index_in(self._words, distinct_words)
        hit_indices = np.flatnonzero(
            match_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = hit_indices
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._uses[hit_indices] += 1
        self._words, self._ids, self._uses = (
            pa.concat_arrays([self._words, uncached_words]),
            pa.concat_arrays([self._ids, self.encode_words(uncached_words)]),
            np.pad(self._uses, (0, len(uncached_words))),
        )
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget_rarer_half()
        return ids

    def _forget_rarer_half(self) -> None:
        keep_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._words, self._ids = self._words.take(keep_indices), self._ids.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder, reusing its word cache across tasks."""
    return Encoder(definition)


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts without copying bytes, returning the words and each text's offset into them.

    A word starts at a space or newline that definitely does not follow other whitespace. Skipping
    an ambiguous boundary is safe because the tokenizer splits its input again.
    """
    text_offsets, data = buffers(texts)
    is_separator = (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        is_separator & (data[1:-1] > ord(" ")) & ~_MULTIBYTE_SPACE_MASK[data[:-2]]
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array(word_offsets, data), np.searchsorted(word_offsets, text_offsets)
