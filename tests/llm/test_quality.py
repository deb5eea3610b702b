from collections import Counter

from starsieve.llm import queries
from starsieve.llm.quality import clean_documents, evaluate_documents
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    WORD,
    make_dataframe,
    sort_rows,
    make_edge_case_rows,
    make_sentence,
    collect_tuples,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = sum(
        any(trigram_counts[t] > 1 for t in trigrams[max(i - 2, 0) : i + 1])
        for i in range(len(words))
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(WORD.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    half_repeated = (
        f"{make_sentence(1, 25)} {make_sentence(2, 50)} {make_sentence(1, 25)}"
    )
    rows = [
        *make_edge_case_rows(),
        (60, "a <b>\n \n \na <b>\na <b> "),
        (61, half_repeated),
    ]
    actual = collect_tuples(
        evaluate_documents(make_dataframe(spark, rows)), *BASE_COLUMNS, "base_failed"
    )
    assert actual == sort_rows(expected_base_metrics(*row) for row in rows)


def test_reports_first_failed_rule_per_line(spark):
    rule_by_line = {
        "Home | News | Sport | Contact us.": "navigation",
        "Start > Shop > Shoes": "navigation",
        " Read more... ": "navigation",
        "© 2020 Invented Ltd.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "a heading that ends no sentence": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today.": "punctuation",
        "": None,
        'She said: "It costs $5 & more!!"': None,
        "これは文です。": None,
        "A sentence ends. Then it is cut": None,
        f"The privacy policy was debated: {make_sentence(1, 40)}": None,
    }
    (row,) = evaluate_documents(
        make_dataframe(spark, [(1, "\n".join(rule_by_line))])
    ).collect()
    assert list(map(tuple, row.failed_lines)) == [
        x for x in enumerate(rule_by_line.values()) if x[1]
    ]
    assert row.text == "\n".join(
        line for line, rule in rule_by_line.items() if not rule
    )


def test_rejects_documents_when_cleaning_removes_too_much_text(spark):
    body = make_sentence(1, 100)
    texts = [
        body,
        f"Menu\n{body}",
        f"{body}\n{make_sentence(2, 60)[:-1]}",
        make_sentence(3, 49),
        f"{body}\n{body}",
        None,
    ]
    rows = [(i, text, -1) for i, text in enumerate(texts)] + [(None, body, None)] * 2
    documents = make_dataframe(
        spark, rows, "doc_id bigint, text string, n_chars bigint"
    )
    cleaned = clean_documents(documents)
    assert cleaned.dtypes == documents.dtypes
    assert collect_tuples(cleaned) == sort_rows(
        (i, body, len(body), *CONFLICTING_COLUMNS) for i in (0, 1, None, None)
    )
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
