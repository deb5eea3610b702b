"""Quality filtering: remove lines that fail a rule, then check how much text each document lost."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    split,
    struct,
    transform,
    when,
)

from starsieve.llm.documents import valid_utf8_text, with_updated_text
from starsieve.llm.execution import prepare_workers

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = "#*$%&|<>"

# Common link and button labels, matched only when they make up the entire line.
MENU_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that identify a short line as a legal or technical notice.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

# Longer lines are treated as prose, even if they contain a boilerplate phrase.
_MAX_BOILERPLATE_BYTES = 160

# Punctuation is dense if there is more than one match per this many characters.
_MIN_CHARS_PER_MARK = 30

_SENTENCE_END_PATTERN = r"""[.!?…؟।]["')\]»”’]*(?:\s|\z)|[。！？]"""

_STATISTIC_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def is_navigation(line: Column) -> Column:
    """Check if a line is a menu or breadcrumb of short items, or a standalone menu label."""
    label_pattern = rf"(?i)\A\W*(?:{'|'.join(MENU_LABELS)})\W*\z"
    return _has_dense_punctuation(line, r" [|>»›·•] ") | (
        _is_short(line) & line.rlike(label_pattern)
    )


def is_boilerplate(line: Column) -> Column:
    """Check if a line is short and contains a legal or technical notice."""
    return _is_short(line) & line.rlike(rf"(?i)©|{'|'.join(BOILERPLATE_PHRASES)}")


def is_badly_punctuated(line: Column) -> Column:
    """Check if a line has no sentence terminator or has dense runs such as ``!!`` or ``###``."""
    return ~line.rlike(_SENTENCE_END_PATTERN) | _has_dense_punctuation(
        line, f"[!?{SYMBOLS}][!?{SYMBOLS}]+"
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class QualityRules:
    """Line-level rules and document-level thresholds for quality filtering.

    A line fails on the first matching rule in ``line_rules``. A document fails the base rules if
    it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them are in
    repeated trigrams. It is also rejected if failed lines account for more than
    ``max_loss_percent`` of its characters.
    """

    line_rules: Mapping[str, Callable[[Column], Column]] = field(
        default_factory=LINE_RULES.copy
    )
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 30


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document against the quality rules independently, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. Returns one row per input row,
    with ``doc_id`` and:

    * For the original text: ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
      ``n_dup_lines``, the non-blank lines that duplicate an earlier line; ``n_repeat_words``, the
      words in repeated trigrams; and ``base_failed``.
    * ``failed_lines``: the zero-based ``line_no`` and the ``rule`` of each removed line. Blank
      lines never fail.
    * ``text``: the cleaned text.
    * ``kept``: whether the document passed.

    Null text is treated as empty: all counts are 0, and it fails the minimum word count.
    """
    return _evaluate_rules(documents, col("doc_id"), rules)


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass :func:`evaluate_documents`, with the input columns and cleaned text."""
    return with_updated_text(
        _evaluate_rules(documents, struct("*").alias("document"), rules).filter("kept")
    )


def _evaluate_rules(
    documents: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    def evaluate_line(line: Column, line_no: Column) -> Column:
        failed_rule = when(~line.rlike(r"\S"), lit(None).cast("string"))
        for name, predicate in rules.line_rules.items():
            failed_rule = failed_rule.when(predicate(line), name)
        return struct(
            line_no.alias("line_no"), failed_rule.alias("rule"), line.alias("line")
        )

    prepare_workers(documents.sparkSession)
    texts = documents.select(passthrough_col, valid_utf8_text().alias("text"))
    lines = transform(split("text", "\n"), evaluate_line)
    # The explode blocks pushdown of later filters, which would evaluate the rules twice.
    annotated_df = texts.select("*", explode(array(lines)).alias("lines"))
    stats_df = annotated_df.select("*", _text_statistics(col("text")).alias("counts"))

    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    failed_lines = F.filter("lines", lambda line: line["rule"].isNotNull())
    passed_lines = F.filter("lines", lambda line: line["rule"].isNull())
    removed_chars, total_chars = (
        length(t).cast("bigint") for t in (array_join(failed_lines["line"], ""), "text")
    )
    return stats_df.select(
        texts.columns[0],
        "counts.*",
        base_failed.alias("base_failed"),
        (
            ~base_failed & (100 * removed_chars <= rules.max_loss_percent * total_chars)
        ).alias("kept"),
        transform(failed_lines, lambda line: line.dropFields("line")).alias(
            "failed_lines"
        ),
        array_join(passed_lines["line"], "\n").alias("text"),
    )


def _is_short(line: Column) -> Column:
    return octet_length(line) <= _MAX_BOILERPLATE_BYTES


def _has_dense_punctuation(line: Column, pattern: str) -> Column:
    return regexp_count(line, lit(pattern)) > greatest(
        lit(1), length(line) / _MIN_CHARS_PER_MARK
    )


def _text_statistics(text: Column) -> Column:
    @arrow_udf(", ".join(f"{name} bigint" for name in _STATISTIC_FIELDS))
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        counts = [_compute_statistics(text.as_py()) for text in texts]
        return pa.array(counts, pa.struct(dict.fromkeys(_STATISTIC_FIELDS, pa.int64())))

    return compute_batch_statistics(text)


def _compute_statistics(text: str) -> tuple[int, ...]:
    encoded = text.encode()
    words = encoded.split()
    n_spaces = len(encoded) - len(b"".join(words))
    n_symbols = len(encoded) - len(encoded.translate(None, SYMBOLS.encode()))
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        n_dup_lines,
        _count_repeated_trigram_words(words),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})
