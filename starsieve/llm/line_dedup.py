"""Corpus-wide removal of exact and near-duplicate lines.

Text is split into lines on line feeds, and into words on ASCII whitespace. A line is removed if
the Jaccard similarity between its word set and that of any earlier line reaches the threshold,
even if the earlier line is also removed. Lines are ordered by ``doc_id`` (nulls first), then by
line number. Exact duplicates are dropped before the similarity join, keeping the first occurrence.
Everything runs in the JVM.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    contains,
    equal_null,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starsieve.llm.documents import document_key, text_or_empty, with_updated_text
from starsieve.llm.execution import FAST_WRITE_OPTIONS, write_to_staging
from starsieve.llm.set_similarity import JaccardJoin, WordFrequencySketch
from starsieve.operators import skew

# ASCII whitespace that can occur within a line, excluding the space character.
_OTHER_WHITESPACE = "\t\v\f\r"


def dedupe_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate lines and report which ones were removed from each document.

    Each row has ``doc_id``, the deduplicated ``text`` and the original line count, ``n_lines``.
    ``exact_copies`` and ``near_copies`` list the zero-based line numbers of the exact and near
    duplicates. Blank lines are always kept, and null text is treated as empty. Texts that share
    an id are ordered by hash. Rows with the same id and text count as one document and all get
    the same result.
    """
    return _dedupe_document_lines(documents, col("doc_id"), threshold)


def drop_duplicate_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate lines as in :func:`dedupe_lines`, preserving the input columns.

    Documents that lose all their words to deduplication are dropped.
    """
    deduped_df = _dedupe_document_lines(
        documents, struct("*").alias("document"), threshold
    )
    is_unchanged = size("exact_copies") + size("near_copies") == 0
    return with_updated_text(deduped_df.filter(is_unchanged | col("text").rlike(r"\S")))


def _dedupe_document_lines(
    documents: DataFrame, passthrough_col: Column, threshold: float
) -> DataFrame:
    # Text is always split before use, which already replaces invalid UTF-8 bytes with U+FFFD.
    texts = documents.select(
        passthrough_col, document_key().alias("key"), text_or_empty().alias("text")
    )
    line_no = col("place.line_no")
    is_exact = col("is_exact")
    duplicates = _find_duplicate_lines(texts, JaccardJoin(threshold))
    duplicates_by_doc = duplicates.groupBy("place.key").agg(
        collect_set(when(is_exact, line_no)).alias("exact_copies"),
        collect_set(when(~is_exact, line_no)).alias("near_copies"),
    )
    exact_line_nos, near_line_nos = (
        coalesce(sort_array(name), array()) for name in ("exact_copies", "near_copies")
    )
    # Use a shuffle hash join on the short line number lists to avoid sorting the texts.
    annotated_df = texts.join(
        duplicates_by_doc.hint("shuffle_hash"), "key", "left"
    ).select(
        texts.columns[0],
        exact_line_nos.alias("exact_copies"),
        near_line_nos.alias("near_copies"),
        explode(array(split("text", "\n"))).alias("lines"),
    )
    line_nos = sequence(lit(0), size("lines") - 1)
    retained_line_nos = array_except(line_nos, concat("exact_copies", "near_copies"))
    return annotated_df.select(
        texts.columns[0],
        array_join(transform(retained_line_nos, lambda n: col("lines")[n]), "\n").alias(
            "text"
        ),
        size("lines").cast("bigint").alias("n_lines"),
        "exact_copies",
        "near_copies",
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its corpus position in ``place``."""
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    starts_with_word = col("line") >= "!"
    non_blank_df = lines.filter(
        starts_with_word | (ltrim("line", lit(f" {_OTHER_WHITESPACE}")) != "")
    )
    return non_blank_df.select(struct("key", "line_no").alias("place"), "line")


def _split_line() -> Column:
    """Split ``line`` into words. The result may contain empty strings.

    Whitespace is normalized to spaces first, as splitting on one literal character is fastest.
    """
    line = col("line")
    encoded = line.cast("binary")
    has_other_whitespace = greatest(
        *(contains(encoded, lit(char.encode())) for char in _OTHER_WHITESPACE)
    )
    normalized = when(
        has_other_whitespace, regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(line)
    return split(normalized, " ")


def _find_duplicate_lines(texts: DataFrame, jaccard_join: JaccardJoin) -> DataFrame:
    """Return the position (``place``) of each duplicate line, with an ``is_exact`` flag."""
    lines = _explode_lines(texts)
    line = col("line")
    is_duplicate = col("is_copy")
    # Count whole lines along with their words. The counts are only used to order words and salt
    # hot lines, so a fast split on spaces is sufficient.
    sketch = WordFrequencySketch.count(lines, concat(split(line, " "), array(line)))

    def flag_and_stage_lines(df: DataFrame, is_hot: Column) -> DataFrame:
        """Stage exact duplicates, and first occurrences with their profile (``line`` if hot)."""
        needs_profile = ~is_duplicate & isnull("salt")
        tokenized_df = _flag_exact_duplicates(df, is_hot).select(
            when(needs_profile, monotonically_increasing_id()).alias("set_id"),
            "place",
            is_duplicate,
            when(~is_duplicate & ~needs_profile, line).alias("line"),
            when(needs_profile, sketch.tokens(_split_line()))
            .otherwise(array())
            .alias("tokens"),
        )
        return write_to_staging(
            jaccard_join.profiles(tokenized_df), "lines", FAST_WRITE_OPTIONS
        )

    # Salting leaves a hot line with one row per input partition; a second pass deduplicates those.
    first_pass_df = flag_and_stage_lines(lines, _is_hot_line(sketch))
    second_pass_df = flag_and_stage_lines(
        first_pass_df.filter(line.isNotNull()).select("place", line), lit(False)
    )
    combined_df = first_pass_df.union(
        second_pass_df.withColumn("set_id", bitwise_not("set_id"))
    )
    near_duplicates = jaccard_join.later_matches(
        combined_df.filter(isnotnull("set_id")), partial(_with_words, texts)
    )
    exact_duplicates = combined_df.filter(is_duplicate).select(
        "place", lit(True).alias("is_exact")
    )
    return exact_duplicates.union(near_duplicates.withColumn("is_exact", lit(False)))


def _is_hot_line(sketch: WordFrequencySketch) -> Column:
    """Check if ``line`` is frequent enough to cause skew, counting an extra row per 100 bytes."""
    weighted_count = sketch.uses(col("line")) * (1 + octet_length("line") / 100)
    return weighted_count >= max(skew.MIN_HOT_ROWS, sketch.total / 100_000)


def _flag_exact_duplicates(lines: DataFrame, is_hot: Column) -> DataFrame:
    """Set ``is_copy`` on lines that duplicate an earlier line with the same salt.

    Returns one row per ``place`` and ``salt``. Hot lines are salted with their input partition id;
    all other lines have a null salt.
    """
    salted_df = lines.withColumn("salt", when(is_hot, spark_partition_id()))
    partitioned_df = salted_df.withColumn(
        "group", xxhash64("line", "salt")
    ).repartition("group")
    line_window = Window.partitionBy("group", "salt", "line").orderBy("place")
    lagged_df = partitioned_df.withColumn("previous", lag("place").over(line_window))
    distinct_df = lagged_df.filter(~equal_null("previous", "place"))
    return distinct_df.select(
        "place", "line", "salt", isnotnull("previous").alias("is_copy")
    )


def _with_words(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``words`` to each requested ``set_id`` and ``place``, splitting only the texts needed."""
    entries = collect_list(struct("set_id", "place")).alias("wanted")
    entries_by_doc = wanted.groupBy("place.key").agg(entries)
    joined_df = texts.join(
        skew.broadcast_if_small(entries_by_doc, wanted.count()), "key"
    )
    split_df = joined_df.select("wanted", split("text", "\n").alias("lines"))
    requested_lines = split_df.select(inline("wanted"), "lines").select(
        "set_id", "place", get("lines", col("place.line_no")).alias("line")
    )
    words = concat_ws(" ", array_except(_split_line(), lit([""])))
    return requested_lines.distinct().select("set_id", "place", words.alias("words"))
