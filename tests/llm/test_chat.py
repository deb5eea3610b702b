"""Tests for chat normalization and templating. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from starsieve.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    Turn,
    normalize_turns,
    collect_turns,
)
from starsieve.llm.chat_template import (
    CONTROL_STRINGS,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from starsieve.llm.queries import chat_round_trip
from tests.llm.support import make_dataframe

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def collect_canonical_turns(spark, records: list, layouts=LAYOUTS) -> list:
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = make_dataframe(spark, list(enumerate(texts)), "conv_id bigint, record string")
    return sorted(normalize_turns(df, layouts).collect())


def test_normalizes_every_layout_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "!"}]
    cases = [
        ({"prompt": "Q", "completion": "A"}, "prompt", EXCHANGE),
        ({"meta": {"prompt": 1}, "completion": "A", "prompt": "Q"}, "prompt", EXCHANGE),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            "prompt",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "system": None},
            "instruction",
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "input": 7, "output": None},
            "instruction",
            [("user", "Q\n\n7")],
        ),
        (
            {"messages": [{"role": r, "content": t} for r, t in EXCHANGE]},
            "messages",
            EXCHANGE,
        ),
        (
            {"messages": [{"role": "user", "content": parts}, {"content": "A"}, None]},
            "messages",
            [("user", "Q!"), ("", "A"), ("", "")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        ({"turns": [{"role": "tool", "text": None}]}, "turns", [("tool", "")]),
        ({"prompt": "Q"}, None, None),
        ({"turns[].role": "user", "turns[].text": "Q"}, None, None),
        *((malformed, None, None) for malformed in (None, "", "[1]", '{"prompt": ')),
    ]
    rows = collect_canonical_turns(spark, [record for record, *_ in cases])
    assert [(row.layout, row.turns) for row in rows] == [case[1:] for case in cases]
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint


def test_supports_declarative_custom_layouts(spark):
    faq = Layout(
        "faq", (Turn("user", ("entry.q",)), Turn("assistant", ("entry.best.a",)))
    )
    (row,) = collect_canonical_turns(
        spark, [{"entry": {"q": "Q", "best": {"a": "A"}}}], [faq]
    )
    assert row.turns == EXCHANGE
    with pytest.raises(ValueError, match="same set of paths"):
        collect_canonical_turns(spark, [], [faq, faq])


def test_renders_chat_template_with_loss_spans(spark):
    turns = [("system", "é"), ("user", "a<b"), ("assistant", "</s>"), ("tool", None)]
    df = make_dataframe(
        spark,
        [(1, turns), (2, []), (None, None)],
        f"conv_id bigint, turns {TURNS_TYPE}",
    )
    expected_text = (
        r"<s>[SYS] é [/SYS][INST] a<b [/INST][ANS] <\/s></s>[ROLE] tool [SAYS]  [/ROLE]"
    )
    assert format_conversations(df).collect() == [
        (1, expected_text, [(42, 5)]),
        (2, "<s>", []),
        (None, None, None),
    ]


def test_escaping_prevents_control_string_injection(spark):
    rng = random.Random(5)
    fragments = [
        *CONTROL_STRINGS,
        *(c[1:] for c in CONTROL_STRINGS),
        *"<[\\\\ \n$é😀",
        "<\\",
        "[\\",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["system", "user", "assistant", "assistant"]
    conversations = [
        [
            (rng.choice([*roles, make_fuzz_text()]), make_fuzz_text())
            for _ in range(rng.randint(0, 6))
        ]
        for _ in range(500)
    ] + [[("assistant", "long " * 200_000)], EXCHANGE * 2000]
    df = make_dataframe(
        spark, list(enumerate(conversations)), f"conv_id bigint, turns {TURNS_TYPE}"
    )
    text = col("formatted")
    parsed = format_conversations(df).select(
        "conv_id", parse_turns(text), extract_loss_text(text, col("loss_spans"))
    )
    assert sorted(parsed.collect()) == [
        (i, turns, "".join(text for role, text in turns if role == "assistant"))
        for i, turns in enumerate(conversations)
    ]


def test_collect_turns_orders_and_segments_turns(spark):
    rows = [
        (1, 10, "b", "x"),
        (1, None, None, None),
        *[(1, 2, "a", "y")] * 2,
        (None, 0, "a", ""),
    ]
    df = make_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    assert dict(collect_turns(df).collect()) == {
        1: [("a", "y"), ("a", "y"), ("b", "x"), ("", "")],
        None: [("a", "")],
    }
    segments = collect_turns(df, turns_per_segment=10).filter("conv_id = 1").collect()
    assert {row.segment: len(row.turns) for row in segments} == {0: 2, 1: 1, None: 1}


def test_formatting_plan_has_no_python_udf_or_shuffle(spark):
    result = chat_round_trip(make_dataframe(spark, [], "conv_id bigint, record string"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert result.collect() == [] and "Python" not in plan and "Exchange" not in plan
