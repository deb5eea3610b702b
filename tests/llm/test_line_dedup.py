import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from starsieve.llm import execution
from starsieve.llm.line_dedup import dedupe_lines, drop_duplicate_lines
from starsieve.llm.set_similarity import WordFrequencySketch
from starsieve.operators import skew
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_dataframe,
    sort_rows,
    make_sentence,
    collect_tuples,
    drop_near_duplicate_lines,
)


def make_near_duplicate_lines(seed: int) -> list[str]:
    """Generate lines of 1 to 450 words, mostly edited copies above and below the thresholds."""
    rng, lines = random.Random(seed), []
    for _ in range(900):
        if lines and rng.random() < 0.8:
            words = rng.choice(lines).split()
            for _ in range(rng.randint(0, 1 + len(words) // 4)):
                index = rng.randrange(len(words) + 1)
                words[index : index + rng.randint(0, 1)] = rng.choice(
                    [[], [f"w{rng.randrange(3000)}"]]
                )
        else:
            size = rng.choice([1, 4, 5, 9, 20, 99, 110, 210, 450])
            words = [f"w{word_id}" for word_id in rng.sample(range(6 * size), size)]
        lines.append(" ".join(words))
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_removes_near_duplicates_and_keeps_first_occurrence(spark, threshold):
    lines = make_near_duplicate_lines(int(float(threshold) * 100))
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = dedupe_lines(
        make_dataframe(spark, list(enumerate(texts))[::-1]), float(threshold)
    )
    expected = drop_near_duplicate_lines(texts, Fraction(threshold))
    assert sorted(collect_tuples(result, "doc_id", "text")) == list(enumerate(expected))


def test_skewed_lines_and_words_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 200)
    base = make_sentence(1, 14)
    texts = [f"Home page\n{base} u{i} v{i % 2} w{i % 5}" for i in range(1200)]
    result = dedupe_lines(make_dataframe(spark, list(enumerate(texts))))
    assert sorted(collect_tuples(result, "doc_id", "text")) == list(
        enumerate(drop_near_duplicate_lines(texts))
    )


def test_handles_edge_cases_without_python_udfs(spark):
    long_line = make_sentence(2, 40_000)
    rows = [
        (1, None),
        (2, "a b c d\n\n \t\na b c d\n\nd\tc b  a e\r\nA B C D"),
        *[(3, "only here")] * 2,
        (None, "first of all"),
        (4, f"first of all\n{long_line}"),
        (5, f"{long_line} more"),
    ]
    result = dedupe_lines(make_dataframe(spark, rows))
    assert collect_tuples(result) == sort_rows(
        [
            (1, "", 1, [], []),
            (2, "a b c d\n\n \t\n\nA B C D", 7, [3], [5]),
            *[(3, "only here", 1, [], [])] * 2,
            (None, "first of all", 1, [], []),
            (4, long_line, 2, [0], []),
            (5, "", 1, [], [0]),
        ]
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic corrupted texts.
    rows = [(1, b"caf\xe9 one\nok"), (2, b"caf\xff one\n\xc3")]
    corrupt_df = spark.createDataFrame(rows, "doc_id bigint, text binary")
    result = dedupe_lines(
        corrupt_df.withColumn("text", corrupt_df["text"].cast("string"))
    )
    assert collect_tuples(result, "doc_id", "text") == [
        (1, "caf\ufffd one\nok"),
        (2, "\ufffd"),
    ]


def test_preserves_schema_and_drops_documents_emptied_by_dedup(spark):
    rows = [(1, "a b", 3), (2, "a b\nc", 5), (3, "b a\n", 4), (4, None, None)]
    documents = make_dataframe(
        spark, rows, "doc_id bigint, text string, n_chars bigint"
    )
    result = drop_duplicate_lines(documents)
    assert result.dtypes == documents.dtypes
    assert collect_tuples(result) == [
        (*row, *CONFLICTING_COLUMNS) for row in [(1, "a b", 3), (2, "c", 1), (4, "", 0)]
    ]


def test_orders_words_by_frequency_in_one_interpreted_pass(spark):
    df = make_dataframe(
        spark, [(n, " ".join([f"w{n}"] * 2 ** (n % 9))) for n in range(90)]
    )
    sketch = WordFrequencySketch.count(df, split("text", " "))
    tokenized = df.select("doc_id", sketch.tokens(split("text", " ")).alias("tokens"))
    frequency_buckets = {
        n: [token >> 56 for token in tokens] for n, tokens in tokenized.collect()
    }
    assert frequency_buckets == {n: [2 * (n % 9)] for n in range(90)}
    assert (
        tokenized._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("lambdafunction")
        == 1
    )


def test_matches_lines_sharing_only_frequent_words_at_every_length(spark):
    texts, frequent_lines = [], []
    for size in range(4, 260):
        shared_words = [f"s{size}-{n}" for n in range(size)]
        unique_words = [f"o{size}-{n}" for n in range(size // 4)]
        texts += [" ".join(shared_words), " ".join(shared_words + unique_words)][
            :: (-1) ** size
        ]
        frequent_lines.append(" ".join(shared_words))
    # Repeat the shared words often enough for them to count as frequent.
    texts += [" ".join(frequent_lines)] * 130
    result = dedupe_lines(make_dataframe(spark, list(enumerate(texts)))).filter(
        F.size("near_copies") > 0
    )
    assert sorted(collect_tuples(result, "doc_id")) == [
        (n,) for n in range(1, 2 * len(frequent_lines), 2)
    ]


def test_scans_corpus_four_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    rows = [(n, f"Home page\n{make_sentence(n // 2, 20)} u{n}") for n in range(20)]
    source = spark.sparkContext.parallelize(rows, 2).map(count_row)
    result = dedupe_lines(spark.createDataFrame(source, "doc_id bigint, text string"))
    expected = drop_near_duplicate_lines([text for _, text in rows])
    assert sorted(collect_tuples(result, "doc_id", "text")) == list(enumerate(expected))
    assert rows_read.value == 4 * len(rows)


@pytest.mark.parametrize("broadcast_rows", [0, skew.MAX_BROADCAST_ROWS])
def test_finds_duplicates_across_skewed_and_non_skewed_lines(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 200)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    header = make_sentence(3, 12)
    footer = make_sentence(4, 64)
    texts = [
        f"{header} early",
        *[f"{header}\n{make_sentence(n, 9)}\n{footer}" for n in range(10, 130)],
    ]
    texts += [f"{footer} and some later words"]
    # Each row is duplicated across different tasks, and the first has a null id.
    ids = [None, *range(1, len(texts))]
    result = dedupe_lines(make_dataframe(spark, list(zip(ids, texts))[::-1] * 2))
    expected = list(zip(ids, drop_near_duplicate_lines(texts))) * 2
    assert collect_tuples(result, "doc_id", "text") == sort_rows(expected)


def test_query_plans_do_not_inline_word_counts(spark, monkeypatch, capsys):
    original_store, plan_lengths = execution.store, []

    def explain_and_store(df, *destination):
        df.explain("formatted")
        plan_lengths.append(len(capsys.readouterr().out))
        return original_store(df, *destination)

    monkeypatch.setattr(execution, "store", explain_and_store)
    texts = [f"Home page\n{make_sentence(n // 2, 20)} u{n}" for n in range(20)]
    result = execution.write_to_staging(
        dedupe_lines(make_dataframe(spark, list(enumerate(texts)))), "result"
    )
    assert sorted(collect_tuples(result, "doc_id", "text")) == list(
        enumerate(drop_near_duplicate_lines(texts))
    )
    assert 0 < max(plan_lengths) < 50_000
