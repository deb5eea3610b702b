"""Validator tests on hand-written records. Invalid records are synthetic and intentional."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from starsieve.functions.json_values import MAX_DEPTH
from starsieve.operators.validation import (
    ERROR,
    build_error_rows,
    route_valid_errors,
    validate,
)
from starsieve.rules import BATCH_RULES, STREAM_RULES
from starsieve.schema import Field, Schema, SchemaError
from tests.support import build, plain
from tests.support.compare import collect_rows

BAD_VALUE_ERROR = "BAD_VALUE at x"
SAME_AS_BATCH = object()
ITEM_FIELDS = (Field("sku", "STRING", "REQUIRED"), Field("qty", "INTEGER"))

# Cases per field: (JSON input, expected batch value or error, expected stream value or error).
CASES = {
    Field("x", "INTEGER"): [
        ("4.9", 4, SAME_AS_BATCH),
        ("-4.9", -4, SAME_AS_BATCH),
        ('" +04\\u00a0"', 4, SAME_AS_BATCH),
        ("true", 1, SAME_AS_BATCH),
        ("9223372036854775807", 2**63 - 1, SAME_AS_BATCH),
        ('"-9223372036854775808"', -(2**63), SAME_AS_BATCH),
        ("9223372036854775808", BAD_VALUE_ERROR, SAME_AS_BATCH),
        ("9.223372036854775808e18", BAD_VALUE_ERROR, SAME_AS_BATCH),
        ("1e999", BAD_VALUE_ERROR, SAME_AS_BATCH),
        ('"4.0"', BAD_VALUE_ERROR, SAME_AS_BATCH),
        ("[1]", BAD_VALUE_ERROR, SAME_AS_BATCH),
        ("null", None, BAD_VALUE_ERROR),
    ],
    Field("x", "NUMERIC"): [
        ('" 1.5e2 "', 150.0, SAME_AS_BATCH),
        ("false", 0.0, SAME_AS_BATCH),
        ("0.1000000000000000055511151231257827", 0.1, SAME_AS_BATCH),
        ('"1.5d"', BAD_VALUE_ERROR, SAME_AS_BATCH),
        ('"NaN"', BAD_VALUE_ERROR, SAME_AS_BATCH),
        ("null", None, BAD_VALUE_ERROR),
    ],
    Field("x", "BOOLEAN"): [
        ('"TRUE"', True, SAME_AS_BATCH),
        ("false", False, SAME_AS_BATCH),
        ("1", BAD_VALUE_ERROR, False),
        ('" true"', BAD_VALUE_ERROR, False),
        ("null", None, False),
    ],
    Field("x", "BOOLEAN", "REQUIRED"): [
        ("false", False, SAME_AS_BATCH),
        ("null", "MISSING_REQUIRED at x", SAME_AS_BATCH),
    ],
    Field("x", "STRING", "REQUIRED"): [
        ('""', "", SAME_AS_BATCH),
        ("null", "MISSING_REQUIRED at x", SAME_AS_BATCH),
    ],
    Field("x", "STRING"): [
        ("12", "12", SAME_AS_BATCH),
        ("false", "False", SAME_AS_BATCH),
        ('"false"', "false", SAME_AS_BATCH),
        ('{"b": 1, "a": [true]}', '{"a":[true],"b":1}', SAME_AS_BATCH),
        ("null", None, "None"),
    ],
    Field("x", "TIME"): [
        ('" noon "', " noon ", SAME_AS_BATCH),
        ("true", "true", "True"),
        ("null", None, "None"),
    ],
    Field("x", "TIMESTAMP"): [
        (
            "1700000000.5",
            datetime(2023, 11, 14, 22, 13, 20, 500_000, UTC),
            SAME_AS_BATCH,
        ),
        ("-0.0000014", datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC), SAME_AS_BATCH),
        ("253402300799", datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC), SAME_AS_BATCH),
        ("253402300800", BAD_VALUE_ERROR, SAME_AS_BATCH),
        ("-62135596801", BAD_VALUE_ERROR, SAME_AS_BATCH),
        ("1e300", BAD_VALUE_ERROR, SAME_AS_BATCH),
        ('"1700000000"', BAD_VALUE_ERROR, SAME_AS_BATCH),
        ('"2018-7-7 2:9:1"', datetime(2018, 7, 7, 2, 9, 1, tzinfo=UTC), SAME_AS_BATCH),
        (
            '"2018-07-07T02:00:00+02:00"',
            datetime(2018, 7, 7, tzinfo=UTC),
            BAD_VALUE_ERROR,
        ),
        ("null", None, BAD_VALUE_ERROR),
    ],
    Field("x", "DATETIME"): [
        ('"2018-7-7 2:9:1"', datetime(2018, 7, 7, 2, 9, 1), SAME_AS_BATCH),
        (
            '"2018-07-07T22:09:11.25"',
            datetime(2018, 7, 7, 22, 9, 11, 250_000),
            BAD_VALUE_ERROR,
        ),
        ('"2018-07-07"', datetime(2018, 7, 7), BAD_VALUE_ERROR),
        ('"2018-07-07 22:09:11Z"', BAD_VALUE_ERROR, SAME_AS_BATCH),
        ('"2018-02-30 00:00:00"', BAD_VALUE_ERROR, SAME_AS_BATCH),
        ("1700000000", BAD_VALUE_ERROR, SAME_AS_BATCH),
    ],
    Field("x", "DATE"): [
        ('"2018-7-7"', date(2018, 7, 7), SAME_AS_BATCH),
        ('"2018"', BAD_VALUE_ERROR, SAME_AS_BATCH),
        ('"2018-07-07 maybe"', BAD_VALUE_ERROR, SAME_AS_BATCH),
        ("null", None, SAME_AS_BATCH),
    ],
    Field("x", "INTEGER", "REPEATED"): [
        ('[1, "2"]', [1, 2], SAME_AS_BATCH),
        ("[]", [], SAME_AS_BATCH),
        ("[1, null]", [1, None], "BAD_VALUE at x[1]"),
        ('"12"', "EXPECTED_ARRAY at x", SAME_AS_BATCH),
        ("null", None, "EXPECTED_ARRAY at x"),
    ],
    Field("categories", "STRING", "REPEATED"): [
        ('" a,\\tb, ,a"', ["a", "b", "a"], "EXPECTED_ARRAY at categories"),
        ('""', [], "EXPECTED_ARRAY at categories"),
        ('[" a,b", null]', [" a,b", None], [" a,b", "None"]),
    ],
    Field("x", "RECORD", "REPEATED", ITEM_FIELDS): [
        ('[{"sku": "a", "other": 1}]', [{"sku": "a", "qty": None}], SAME_AS_BATCH),
        ('[{"sku": "a"}, {"qty": "?"}]', "MISSING_REQUIRED at x[1].sku", SAME_AS_BATCH),
        ("[null]", "EXPECTED_RECORD at x[0]", SAME_AS_BATCH),
    ],
    Field(
        "x", "RECORD", "NULLABLE", (Field("items", "RECORD", "REPEATED", ITEM_FIELDS),)
    ): [
        ("null", None, SAME_AS_BATCH),
        ("{}", {"items": None}, SAME_AS_BATCH),
        ('"{}"', "EXPECTED_RECORD at x", SAME_AS_BATCH),
        (
            '{"items": [{"sku": 1, "qty": "?"}]}',
            "BAD_VALUE at x.items[0].qty",
            SAME_AS_BATCH,
        ),
    ],
}


def get_conversion_results(spark, field, texts, rules=BATCH_RULES):
    """Return the converted field value or an error description for each input text."""
    validated_df = validate(
        build.lines(spark, *texts), "line", Schema((field,)), rules, ["line_id"]
    )
    return [
        (
            " at ".join(filter(None, (error["error_code"], error["field_path"])))
            if (error := row[ERROR])
            else row[field.name]
        )
        for row in collect_rows(validated_df.orderBy("line_id"))
    ]


@pytest.mark.parametrize("field", CASES, ids=lambda field: f"{field.type}-{field.mode}")
def test_conversions(spark, field):
    texts = [f'{{"{field.name}": {value}}}' for value, _, _ in CASES[field]]
    assert get_conversion_results(spark, field, texts) == [
        batch for _, batch, _ in CASES[field]
    ]
    expected_stream = [
        batch if stream is SAME_AS_BATCH else stream
        for _, batch, stream in CASES[field]
    ]
    assert get_conversion_results(spark, field, texts, STREAM_RULES) == expected_stream


def test_record_must_be_single_strict_json_object(spark):
    cases = {
        "": "MALFORMED_JSON",
        '{"id":': "MALFORMED_JSON",
        "{'id':'a'}": "MALFORMED_JSON",
        '{"id":"a"} x': "MALFORMED_JSON",
        '{"id":"a"}{"id":"b"}': "MALFORMED_JSON",
        '{"id":"a"},{"id":"b"}': "MALFORMED_JSON",
        '{"id":"a"},0] x': "MALFORMED_JSON",
        '{"id":"a","n":NaN}': "MALFORMED_JSON",
        '\ufeff{"id":"a"}': "MALFORMED_JSON",
        "[1]": "NOT_AN_OBJECT",
        "null": "NOT_AN_OBJECT",
        '{"ID":"a"}': "MISSING_REQUIRED at id",
        '{"id":"a","id":null}': "MISSING_REQUIRED at id",
        '\t{"id":"a","id":"b","extra":1}\r': "b",
        '{"id":"a","body":{"id":"b"}}': "a",
    }
    assert get_conversion_results(
        spark, Field("id", "STRING", "REQUIRED"), cases
    ) == list(cases.values())


def test_stream_rules_unwrap_body_envelope_once(spark):
    cases = {
        '{"id":"a","body":{"id":"b"}}': "b",
        '{"id":"a","body":"{}"}': "a",
        '{"id":"a","body":{}}': "MISSING_REQUIRED at id",
        '{"body":{"body":{"id":"c"}}}': "MISSING_REQUIRED at id",
    }
    field = Field("id", "STRING", "REQUIRED")
    assert get_conversion_results(spark, field, cases, STREAM_RULES) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "name", ["a.b", "a b", "`", 'it\'s "?" [0]', "line", "value", "é"]
)
def test_supports_arbitrary_field_names(spark, name):
    field = Field(name, "RECORD", "NULLABLE", (Field(name, "INTEGER"),))
    assert get_conversion_results(spark, field, [json.dumps({name: {name: "1"}})]) == [
        {name: 1}
    ]


def test_supports_records_nested_15_levels_deep(spark):
    field, valid, invalid = Field("x", "INTEGER"), 1, "?"
    for _ in range(15):
        field, valid, invalid = (
            Field("x", "RECORD", "REPEATED", (field,)),
            [{"x": valid}],
            [{"x": invalid}],
        )
    texts = [json.dumps({"x": value}) for value in (valid, invalid)]
    assert get_conversion_results(spark, field, texts) == [
        valid,
        "BAD_VALUE at " + "x[0]." * 15 + "x",
    ]


def nested(depth, core="1"):
    return '{"x":' * depth + core + "}" * depth


def test_deeply_nested_json_is_preserved_as_string_or_dropped_if_undeclared(spark):
    many_brackets = "[" + ",".join(['{"a":"[["}'] * 1000) + "]"
    branched_json = nested(
        MAX_DEPTH - 3,
        f'[{nested(900, json.dumps(["]", chr(34), chr(92)]))},[[1e400]],2]',
    )
    values = [
        many_brackets,
        branched_json,
        *map(nested, (MAX_DEPTH - 1, MAX_DEPTH, 990, 50_000)),
    ]
    texts = [f'{{"x":{value},"y":"é"}}' for value in values]
    assert get_conversion_results(spark, Field("x", "STRING"), texts) == values
    bracket_string = json.dumps("[" * 1000)
    actual = get_conversion_results(
        spark, Field("y", "STRING"), [*texts, bracket_string]
    )
    assert actual == ["é"] * len(values) + ["NOT_AN_OBJECT"]


def test_malformed_deeply_nested_json_is_rejected_without_failing_job(spark):
    fragments = [
        "",
        "tru",
        "1,",
        "[1}",
        "1[]",
        "[][]",
        '"\t"',
        "'a'",
        "{[]:1}",
        '"open',
    ]
    texts = [
        nested(depth, core)
        for core in fragments
        for depth in (MAX_DEPTH, 2 * MAX_DEPTH, 5000)
    ]
    texts += [nested(5000)[:-1], nested(5000) + "}", nested(5000) + " x"]
    texts += ["[" * 50_000, "]" * 999 + "[" * 999]
    assert get_conversion_results(spark, Field("y", "STRING"), texts) == [
        "MALFORMED_JSON"
    ] * len(texts)


def test_preserves_arbitrary_precision_numbers(spark):
    literals = [
        "1234567890" * 4,
        "-" + "9" * 1001,
        "1e400",
        "1E-400",
        "1." + "0" * 50 + "1",
    ]
    texts = [f'{{"a":"1e400 \\" 1e400","x":{number} }}' for number in literals]
    malformed = ["{1e400:1}", '{"x":01e400}', '{"x":1e400e1}', '{"x":1e400 1}']
    assert get_conversion_results(
        spark, Field("x", "TIME"), [*texts, '{"x":[1e400,"1e400"]}', *malformed]
    ) == [
        *literals,
        '[1e400,"1e400"]',
        *["MALFORMED_JSON"] * 4,
    ]
    assert (
        get_conversion_results(spark, Field("a", "STRING"), texts)
        == ['1e400 " 1e400'] * 5
    )
    assert get_conversion_results(spark, Field("x", "NUMERIC"), texts) == list(
        map(float, literals)
    )
    assert get_conversion_results(spark, Field("x", "INTEGER"), texts) == [
        BAD_VALUE_ERROR,
        BAD_VALUE_ERROR,
        BAD_VALUE_ERROR,
        0,
        1,
    ]


def test_unpaired_surrogates_are_replaced_without_failing_job(spark):
    cases = {
        "😀\ud83d\n\ude00😀": "😀?\n?😀",
        "\\ud800 \\\ud800": "\\ud800 \\?",
        "😀\n" * 50_000 + "\ud800": "😀\n" * 50_000 + "?",
    }
    texts = [
        json.dumps({"x": value, "\ud800": 1, "\ud801": 2, "?": 3}) for value in cases
    ]
    expected = [
        text.replace("?", "\N{REPLACEMENT CHARACTER}") for text in cases.values()
    ]
    assert get_conversion_results(spark, Field("x", "STRING"), texts) == expected


def test_field_name_conflicting_with_passthrough_column_raises(spark):
    with pytest.raises(SchemaError):
        get_conversion_results(spark, Field("LINE_ID", "STRING"), ["{}"])


def test_error_row_truncates_first_invalid_value_to_50_characters(spark):
    line = json.dumps(
        {"cool": "?"} | json.loads(build.make_review_line(stars="★" * 80, cool="?"))
    )
    _, rejected_df = route_valid_errors(
        validate(build.lines(spark, line), "line", build.REVIEW_SCHEMA)
    )
    start_time = datetime.now(UTC)
    [error] = collect_rows(build_error_rows(rejected_df))
    assert list(error) == ["id", "error_message", "timestamp"]
    assert error["error_message"] == "BAD_VALUE: stars (INTEGER): " + "★" * 50
    assert start_time <= error["timestamp"] <= datetime.now(UTC)


TEXTS = st.text(" \t+-.e0123456789", max_size=6) | st.from_regex(
    r"[012]\d{3}-[01]?\d-[0-3]?\d([ T][012]?\d:[0-6]?\d:[0-6]?\d(\.\d{1,8})?(Z|[+-]0\d:30)?)?",
    fullmatch=True,
    alphabet="0123456789-: T.Z+",
)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**20), 10**20) | TEXTS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from(["sku", "qty"]), inner),
    max_leaves=4,
)


@pytest.mark.parametrize("field", CASES, ids=lambda field: f"{field.type}-{field.mode}")
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(VALUES, min_size=60, max_size=60),
    junk=st.lists(st.text('{}[]",:x1 \\', max_size=9), min_size=30, max_size=30),
    streaming=st.booleans(),
)
def test_validation_matches_reference_on_generated_input(
    spark, field, values, junk, streaming
):
    texts = (
        [json.dumps({field.name: value}) for value in values]
        + junk
        + ["{}" + j for j in junk]
    )
    rules, reference_rules = (
        (STREAM_RULES, plain.STREAM) if streaming else (BATCH_RULES, plain.BATCH)
    )
    reference_results = [
        plain.verdict(text, [field.definition()], reference_rules) for text in texts
    ]
    expected = [
        r.row[field.name] if r.row else " at ".join(filter(None, r[1:]))
        for r in reference_results
    ]
    assert get_conversion_results(spark, field, texts, rules) == expected
