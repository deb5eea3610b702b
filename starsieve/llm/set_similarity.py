"""An exact Jaccard similarity self-join on word sets, using only DataFrame functions.

Each set's words are sorted by ascending frequency. Two sets that meet the threshold must share a
word in their prefixes (their rarest few words), so only prefix words are used as join keys.
Candidate pairs are then pruned by length and positional filters (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008) and a bitmap filter (Sandes et al., "Bitmap Filter",
2017). The remaining pairs are verified against the actual words.

The join only identifies sets that have a similar *earlier* set, so the row count for a group of
near-duplicates is linear in its size rather than quadratic.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    bit_count,
    bool_or,
    call_function,
    col,
    crc32,
    equal_null,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    substring,
    transform,
    try_sum,
    when,
    xxhash64,
    zeroifnull,
)

from starsieve.llm.execution import FAST_WRITE_OPTIONS, write_to_staging
from starsieve.operators.skew import HotKeys, broadcast_if_small

# Words are counted in hash buckets, with each count stored as one byte. The table must stay small
# because every word does a random-access lookup and query plans embed copies of it.
_N_BUCKETS = 2**18

# CRC32 is the fastest way to convert a byte to a number, so each frequency level is stored as the
# byte whose checksum has that level as its low byte.
_LEVEL_BYTES = np.argsort(
    [zlib.crc32(bytes([byte])) % 256 for byte in range(256)]
).astype(np.uint8)

# Bitmaps saturate for large sets and lose selectivity. To compensate, each multiple of this many
# words extends a set's prefix by one word and requires a pair to share one more prefix word.
_WORDS_PER_EXTRA_MATCH = 100

# At or above this frequency level (128 occurrences), a word's postings are split by overlap band.
_BANDED_LEVEL = 14

# Join postings on these token bits, which sort in fewer passes. Collisions only add candidates.
_KEY_MASK = 2**40 - 1

# A 64-bit bitmap suffices for sets that may differ by up to this many words. Larger sets use 128.
_NARROW_BITMAP_SLACK = 12


@dataclass(frozen=True)
class WordFrequencySketch:
    """Approximate log-scale word frequencies in a 256 KB lookup table.

    Hash collisions overestimate frequencies. This can add candidates but never loses a match,
    because the join is exact under any consistent global word ordering.

    ``levels`` wraps the table in a single-element array. Spark prints a bare binary literal in full
    in every plan description and retains those megabytes, but does not print one inside an array.
    """

    levels: Column
    total: int

    @classmethod
    def count(cls, df: DataFrame, words: Column) -> WordFrequencySketch:
        """Build a sketch by counting ``words`` across all rows.

        Each group packs eight buckets into four sums, two per sum. More groups would not fit in
        the CPU cache, and each additional sum adds work for every word.
        """
        bucket = col("bucket")
        buckets = df.select(explode(words).alias("word")).select(
            F.hash("word").bitwiseAND(_N_BUCKETS - 1).alias("bucket")
        )
        # Bits 0, 8, 16 and 24 flag a group's first four buckets, and bits 32 to 56 the other four.
        bit_offset = shiftleft(bucket.bitwiseAND(7), 3)
        bucket_flags = buckets.select(
            shiftright(bucket, 3).alias("group"),
            call_function("shiftleft", lit(1).cast("bigint"), bit_offset).alias("mark"),
        )
        sums = (
            try_sum(shiftright("mark", 8 * n).bitwiseAND(2**32 + 1)) for n in range(4)
        )
        group_ids, *sum_columns = (
            bucket_flags.groupBy("group").agg(*sums).toArrow().columns
        )
        # try_sum returns null on overflow; treat those buckets as having the maximum count.
        packed = np.column_stack(
            [column.fill_null(2**63 - 1).to_numpy() for column in sum_columns]
        )
        counts = np.zeros((_N_BUCKETS // 8, 8), np.int64)
        counts[group_ids.to_numpy()] = np.hstack([packed % 2**32, packed // 2**32])
        # Subtract the noise floor caused by many rare words colliding in each bucket.
        levels = (
            2 * np.log2(np.maximum(counts - np.quantile(counts, 0.25), 1))
        ).astype(np.uint8)
        return cls(array(lit(_LEVEL_BYTES[levels].tobytes())), int(counts.sum()))

    def uses(self, word: Column) -> Column:
        """Estimate the word's frequency, rounded up to the next level."""
        return F.pow(2.0, (self._level(word).bitwiseAND(255) + 1) / 2)

    def tokens(self, words: Column) -> Column:
        """Encode distinct non-empty words as integer tokens, sorted rarest first.

        Each token holds the frequency level in its high byte, followed by a 56-bit hash.
        """

        def to_token(word: Column) -> Column:
            level = shiftleft(self._level(word), 56)
            return level.bitwiseOR(shiftrightunsigned(xxhash64(word), 8))

        # Spark skips codegen for a lambda and its inputs, so use only one and apply it first.
        return sort_array(
            array_except(transform(words, to_token), array(to_token(lit(""))))
        )

    def _level(self, word: Column) -> Column:
        """Return an integer whose low byte is the word's frequency level."""
        bucket_from_end = F.hash(word).bitwiseOR(-_N_BUCKETS)
        # A non-constant index stops constant folding from unwrapping the table from its array.
        table = self.levels[octet_length(word).bitwiseAND(0)]
        return crc32(substring(table, bucket_from_end, 1))


class JaccardJoin:
    """A Jaccard self-join that applies ``threshold`` in integer arithmetic to avoid rounding."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        self._part, self._whole = (lit(value).cast("bigint") for value in ratio)

    def profiles(self, sets: DataFrame) -> DataFrame:
        """Replace ``tokens`` with the columns the filters need: ``size``, a bitmap and ``prefix``.

        ``bits`` is the XOR of the bitmap's two halves. The upper half, ``high_bits``, requires an
        extra pass over the tokens and is null for small sets.
        """
        tokens, size = col("tokens"), F.size("tokens")
        is_large = self._may_differ(size) > _NARROW_BITMAP_SLACK
        profile_columns = {
            "size": size,
            "bits": _token_bitmap(tokens, 0),
            "high_bits": when(is_large, _token_bitmap(tokens, 64)),
            "prefix": F.slice(tokens, 1, self._prefix_length(size)),
        }
        return sets.withColumns(profile_columns).drop("tokens")

    def later_matches(
        self, sets: DataFrame, fetch_words: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the ``place`` of each set that is similar to a set with a smaller ``place``.

        ``sets`` is a materialized table with a unique ``set_id``, a unique ``place`` and the
        columns from :meth:`profiles`. ``fetch_words`` receives a subset of the ``place`` values
        with reassigned ``set_id`` values, and adds each one's distinct ``words`` as a
        space-delimited string.
        """
        filter_columns = ("set_id", "size", "bits", "high_bits")
        postings = sets.select(
            *filter_columns, posexplode("prefix").alias("position", "token")
        )
        n_postings = sets.agg(F.sum(self._prefix_length(col("size")))).first()[0]
        hot_keys = HotKeys.find(postings, "token", n_postings or 0)
        pruned = write_to_staging(
            self._with_partner(postings, hot_keys), "postings", FAST_WRITE_OPTIONS
        )
        locations, candidate_postings = _assign_ordered_ids(
            sets.select("set_id", "place"), pruned
        )
        words = write_to_staging(fetch_words(locations), "words", FAST_WRITE_OPTIONS)

        # Nearly every member of a group matches the earliest set for one of its tokens. Only the
        # unmatched sets are then compared with all earlier sets.
        earliest_aggs = (
            min_by(name, "set_id").alias(name) for name in (*filter_columns, "position")
        )
        earliest_postings = candidate_postings.groupBy("token").agg(*earliest_aggs)
        salted = hot_keys.scatter(candidate_postings, col("set_id"))
        initial_pairs = self._candidates(
            salted, hot_keys.replicate(earliest_postings), hot_keys
        )
        matched = write_to_staging(self._verified(initial_pairs, words), "matches")
        unmatched = candidate_postings.join(
            broadcast_if_small(matched.select("set_id")), "set_id", "left_anti"
        )
        remaining_pairs = self._candidates(
            hot_keys.replicate(unmatched), salted, hot_keys
        )
        return matched.union(self._verified(remaining_pairs, words)).select("place")

    def _may_differ(self, size: Column) -> Column:
        return floor(size * (self._whole - self._part) / self._whole)

    def _prefix_length(self, size: Column) -> Column:
        return (self._may_differ(size) + 1 + _extra_matches(size)).cast("int")

    def _with_partner(self, postings: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Drop postings with no candidate match (the majority). Hot keys bypass this filter."""
        non_hot = self._banded(postings.filter(~hot_keys.contain_row()))
        is_candidate = _block_filter_inference(
            self._may_match() & (col("a.set_id") != col("b.set_id"))
        )
        join_condition = (col("a.token") == col("b.token")) & is_candidate
        matched = non_hot.alias("a").join(
            non_hot.alias("b"), join_condition, "left_semi"
        )
        return matched.unionByName(postings.filter(hot_keys.contain_row()))

    def _banded(self, postings: DataFrame) -> DataFrame:
        """Give frequent words one join key per overlap band to reduce join fan-out.

        A posting's size and position bound its possible overlap, usually to a single band. The
        posting is replicated to every band in that range, so two similar sets always join in the
        band of their actual overlap.
        """
        size, token = col("size"), col("token")
        min_overlap = size - self._may_differ(size)
        max_overlap = size - col("position") + _extra_matches(size)
        band_range = sequence(
            *(floor(3 * log1p(overlap)) for overlap in (min_overlap, max_overlap))
        )
        bands = when(token >= _BANDED_LEVEL << 56, band_range).otherwise(lit([0]))
        exploded = postings.withColumn("band", explode(bands))
        join_key = token.bitwiseXOR(col("band")).bitwiseAND(_KEY_MASK)
        return exploded.withColumn("token", join_key).drop("band")

    def _may_match(self) -> Column:
        """Build the length, positional and bitmap filters for a token's postings ``a``, ``b``."""
        size_a, size_b = col("a.size"), col("b.size")
        length_filter = self._whole * least(size_a, size_b) >= self._part * greatest(
            size_a, size_b
        )
        min_suffix_length = least(
            size_a - col("a.position"), size_b - col("b.position")
        )
        positional_filter = self._suffices(
            min_suffix_length + _extra_matches(least(size_a, size_b)), size_a + size_b
        )
        folded_xor = col("a.bits").bitwiseXOR(col("b.bits"))
        high_xor = zeroifnull(col("a.high_bits").bitwiseXOR(col("b.high_bits")))
        low_xor = folded_xor.bitwiseXOR(high_xor)
        scaled_max_distance = (self._whole - self._part) * (size_a + size_b)
        folded_bitmap_filter, full_bitmap_filter = (
            (self._whole + self._part) * distance <= scaled_max_distance
            for distance in (
                bit_count(folded_xor),
                bit_count(low_xor) + bit_count(high_xor),
            )
        )
        return (
            folded_bitmap_filter
            & full_bitmap_filter
            & length_filter
            & positional_filter
        )

    def _suffices(self, overlap: Column, sum_of_sizes: Column) -> Column:
        return (self._whole + self._part) * overlap >= self._part * sum_of_sizes

    def _candidates(
        self, later: DataFrame, earlier: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        joined = later.alias("a").join(earlier.alias("b"), hot_keys.join_keys)
        pairs = joined.filter(
            self._may_match() & (col("b.set_id") < col("a.set_id"))
        ).select(
            col("a.set_id").alias("set_id"),
            col("b.set_id").alias("other_id"),
            _extra_matches(least("a.size", "b.size")).alias("extra"),
        )
        match_counts = pairs.groupBy("set_id", "other_id", "extra").count()
        return match_counts.filter(col("count") > col("extra")).select(
            "set_id", "other_id"
        )

    def _verified(self, candidates: DataFrame, words: DataFrame) -> DataFrame:
        other_words = words.select(
            col("set_id").alias("other_id"), col("words").alias("others")
        )
        pairs = candidates.join(other_words, "other_id").join(words, "set_id")
        tokenized = pairs.withColumns(
            {name: split(name, " ") for name in ("words", "others")}
        )
        overlap = F.size(array_intersect("words", "others"))
        is_similar = self._suffices(overlap, F.size("words") + F.size("others"))
        # Aggregate first: a filter would be pushed into the join and re-split the words per use.
        flagged = tokenized.groupBy("set_id", "place").agg(
            bool_or(is_similar).alias("is_similar")
        )
        return flagged.filter("is_similar").select("set_id", "place")


def _assign_ordered_ids(
    locations: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Renumber sets that have postings in ``place`` order and return their locations and postings.

    An integer id is much cheaper to shuffle, compare and aggregate than a multi-field ``place``.
    """
    ids = write_to_staging(
        postings.select("set_id").distinct(), "ids", FAST_WRITE_OPTIONS
    )
    matched = write_to_staging(
        locations.join(broadcast_if_small(ids), "set_id"), "places", FAST_WRITE_OPTIONS
    )
    ordered = matched.withColumnRenamed("set_id", "old_id").sort("place")
    numbered = write_to_staging(
        ordered.withColumn("set_id", monotonically_increasing_id()), "places"
    )
    id_mapping = broadcast_if_small(numbered.drop("place"))
    remapped = postings.withColumnRenamed("set_id", "old_id").join(id_mapping, "old_id")
    return numbered.drop("old_id"), write_to_staging(
        remapped.drop("old_id"), "postings", FAST_WRITE_OPTIONS
    )


def _block_filter_inference(condition: Column) -> Column:
    """Stop Spark inferring filters from a condition, so both join sides can reuse one shuffle."""
    return equal_null(condition, lit(True))


def _array_literal(values: Iterable[int], element_type: str) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _extra_matches(size: Column) -> Column:
    return floor(size / _WORDS_PER_EXTRA_MATCH)


def _token_bitmap(tokens: Column, first_bit: int) -> Column:
    """Build a 128-bit XOR bitmap and fold the bits from ``first_bit`` upward into 64 bits.

    Each token flips one bit, so the Hamming distance between two bitmaps is at most the size of
    their sets' symmetric difference.
    """
    bit_values = [1 << bit for bit in range(63)] + [-(2**63)]
    masks = _array_literal(
        (bit_values[bit % 64] if bit >= first_bit else 0 for bit in range(128)),
        "bigint",
    )
    return aggregate(
        tokens,
        lit(0).cast("bigint"),
        lambda acc, token: acc.bitwiseXOR(masks[token.bitwiseAND(127)]),
    )
