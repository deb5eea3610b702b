"""Small synthetic edge-case datasets, including deliberately corrupt rows."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

# JSON values tested against every field of every feed.
_VALUE_TABLE = r"""
    null | true | false | 0 | -7 | 4.0 | -4.9 | 1e2 | 9223372036854775808 | 1700000000.25
    -86400.5 | 1700000000000 | "" | " " | "None" | "TRUE" | "fAlse" | " true" | "yes" | "true\n"
    "+05" | "\u00a012\t" | "4.0" | "-.5" | "5." | "1.5e2" | "1.5d" | "12,50" | "1_000" | "NaN"
    "Infinity" | "0x1F" | "\u0663" | "99999999999999999999" | "1 2"
    "2024-2-29" | "2023-02-29" | "0000-01-01" | "0001-01-01" | "2025" | "2024-01-05\n"
    "1582-10-10" | "2024-10-6 2:30:0" | "2024-03-01T10:00:00" | "2024-03-01 10:00:00.1234567"
    "2024-03-01 24:00:00" | "2024-03-01 23:59:60" | "2024-03-01 10:00" | "2024-03-01  10:00:00"
    "0001-1-1 0:0:0" | "9999-12-31 23:59:59" | " 2024-03-01 10:00:00" | "2024-03-01T10:00:00Z"
    "2024-03-01 10:00:00.5-05:30" | "0001-01-01T00:00:00+02:00"
    "\u3000a,\tb\u001c, ,a" | "😀\\\"" | "{}" | [] | {} | [null] | [1,"2",true] | [1,null,"x"]
    [[1]] | [" a ",null,7] | [{"sku":"","qty":"3","x":1},{"sku":7}] | [{"sku":"a"},{"qty":"x"}]
    {"b":1,"a":[true,null]} | {"code":"c","categories":"x, y","areas":[{"seats":"8"},{}]}
    {"code":false,"categories":[null],"areas":[{"seats":1},{"seats":"many"}]}
    {"code":1,"areas":[7]} | {"RestaurantsTakeOut":"True","BusinessParking":{"lot":1}}
    {"BusinessParking":{},"Monday":24}
"""
VALUES = [
    value
    for row in _VALUE_TABLE.strip().splitlines()
    for value in row.strip().split(" | ")
]

# Sorted by code point; UTF-16 ordering would reverse them.
HIGH_CODE_POINT_CHARS = ("\uffff", "😀")

FILE_NAMES = [
    "plain.json",
    "_hidden.json",
    ".dot",
    "a b+c%20=[1]:é*.json",
    "packed.json.gz",
    "é" * 100,
]

GOOD = {
    "business": {
        "business_id": "b1",
        "name": "Corner",
        "categories": "Pizza",
        "review_count": 1,
    },
    "review": {
        "review_id": "r1",
        "user_id": "u1",
        "business_id": "b1",
        "stars": 4,
        "date": "2024-05-01 10:00:00",
        "text": "fine",
        "useful": 1,
        "funny": 0,
        "cool": 0,
    },
    "checkin": {
        "checkin_id": "c1",
        "business_id": "b1",
        "group_size": 2,
        "distance_km": 1.5,
        "amount": 2,
        "points": 3,
        "checked_in_at": 1700000000,
        "local_time": "2024-05-01 10:00:00",
        "guest_ratings": [],
        "purchases": [],
    },
}


def _make_lines(valid_record: dict, fields: list[dict]) -> list[str]:
    line = json.dumps(valid_record)
    deeply_nested = '{"a/b~":' * 11 + "[1]" + "}" * 11
    malformed = [
        "",
        " \t",
        line[:-1],
        line + line,
        f"{line},{line}",
        f"{line}]",
        f"{line},1] x",
    ]
    malformed += [
        line.replace('"', "'"),
        line[:-1] + ",}",
        line[:-1] + ',"x":NaN}',
        '{"x":"\t"}',
    ]
    edge_cases = [
        "null",
        "7",
        f"[{line}]",
        json.dumps(line),
        "{}",
        line.upper(),
        f" {line}\t",
    ]
    edge_cases += [
        f"\u00a0{line}\u3000",
        f"\x1e{line}",
        line[:-1] + f',"":1,"deep":{deeply_nested}}}',
    ]
    edge_cases += [f"\ufeff{line}"]
    wrapped = [
        f'{{"body":{line}}}',
        f'{{"body":{{"body":{line}}}}}',
        line[:-1] + ',"body":"x"}',
    ]
    # Append the field as a duplicate key; the last value must take precedence.
    overridden = [
        line[:-1] + f',"{field["name"]}":{value}}}'
        for field in fields
        for value in VALUES
    ]
    return [*reversed(edge_cases), line, line, *malformed, *wrapped, *overridden]


def _make_messages(lines: list[str], rng: random.Random) -> list[tuple]:
    valid_payload = json.dumps(GOOD["review"]).encode()
    payloads = [line.encode() for line in lines]
    payloads += [
        b"\xef\xbb\xbf" + valid_payload,
        valid_payload.replace(b"fine", b"\xff"),
        valid_payload.replace(b",", b",\n"),
    ]
    payloads += [
        valid_payload.replace(b"fine", b"\xed\xa0\x80"),
        valid_payload + b"\n" + valid_payload,
    ]
    for i in range(400):
        review = {
            "review_id": f"r{i % 40}",
            "user_id": f"u{i % 60}",
            "business_id": f"b{i % 9}",
        }
        payloads.append(
            json.dumps(GOOD["review"] | review | {"stars": rng.randint(0, 3)}).encode()
        )
    start = datetime(2024, 5, 2, tzinfo=UTC)
    messages = [
        (
            i,
            start
            + timedelta(minutes=30 * rng.randrange(30), microseconds=rng.randrange(2)),
            payload,
        )
        for i, payload in enumerate(payloads)
    ]
    messages += rng.choices(messages, k=200)
    return rng.sample(messages, len(messages))


def _make_business(rng: random.Random) -> tuple:
    """Generate a business row. Rows sharing a "t"-prefixed ID need nested columns to break ties."""
    choice = rng.choice
    edge_case_coords = [
        (None, 3.0),
        (0.0, -0.0),
        (90.0, -180.0),
        (90.5, None),
        (-0.0, 0.02),
        (0.0, 0.02),
    ]
    near_zero_coords = rng.randint(-4, 4) / 64, rng.randint(-4, 4) / 64
    random_scalars = (
        choice([f"b{rng.randrange(45)}", choice(["B1", "", *HIGH_CODE_POINT_CHARS])]),
        choice(
            [
                None,
                "",
                " ",
                "Café",
                " CAFÉ ",
                "Inn",
                "Mill",
                "\tMill",
                *HIGH_CODE_POINT_CHARS,
            ]
        ),
        choice([None, "", "1 Way", "1 WAY ", "2 Way", "3 Way"]),
        choice([None, "", "Oskelby", "oskelby ", "Varnimouth"]),
        choice([None, "", "OS", "VL"]),
        None,
        *choice([choice(edge_case_coords), near_zero_coords]),
        choice([None, 0.0, 3.5, 3.7, 5.0]),
        choice([None, -1, 3, 3]),
        choice([None, 0, 1, 2]),
    )
    tied_scalars = (
        f"t{rng.randrange(12)}",
        "Tie",
        None,
        "Oskelby",
        "OS",
        None,
        None,
        None,
        4.0,
        1,
        1,
    )
    parking = choice([None, {}, {"lot": False}, {"lot": True}])
    duplicate_categories = ["Restaurants", None, "Nightlife", "Restaurants"]
    monday_hours = choice(
        [
            None,
            "0:0-0:0",
            "18:00-2:05",
            "24:0-1:0",
            "9:60-10:0",
            "9:0-17:0\n",
            "ask",
            "",
        ]
    )
    return (
        *choice([random_scalars, random_scalars, tied_scalars]),
        choice([None, {"BusinessParking": parking}]),
        choice([None, [], [None], [""], ["Restaurants"], duplicate_categories]),
        choice([None, {"Monday": monday_hours, "Sunday": "23:59-0:0"}, {}]),
    )


def _make_review(rng: random.Random) -> tuple:
    choice = rng.choice
    # The second timestamp falls in a DST gap in the test session's time zone.
    timestamps = [
        datetime(2024, 1, 1),
        datetime(2023, 10, 1, 2, 30),
        datetime(2023, 1, 1),
    ] * 5
    offset = timedelta(
        days=choice([0, 1, -7, 90, -90]), microseconds=choice([0, 0, -1])
    )
    return (
        f"r{rng.randrange(250)}",
        choice([f"u{rng.randrange(30)}", "U1", ""]),
        choice(
            [
                f"b{rng.randrange(50)}",
                f"t{rng.randrange(12)}",
                choice(["b1", "", "😀", "\uffff"]),
            ]
        ),
        choice([0, 1, 2, 4, 5, 5, 99]),
        choice([*timestamps, datetime(1970, 1, 1)]) + offset,
        choice([None, "", "None", "good soup\nslow bar", "BAD SOUP", "😀", "\uffff"]),
        *(choice([None, -2, 0, 3]) for _ in range(3)),
    )


def _make_load_error(rng: random.Random) -> tuple:
    messages = [
        None,
        "",
        "BAD_VALUE",
        "BAD_VALUE\n",
        "BAD_VALUE:",
        "BAD_VALUE: ",
        "BAD_VALUE:x",
    ]
    messages += [
        "BAD_VALUE: a[1].b (DATE): c: d\ne",
        "EXPECTED_ARRAY: a\nb",
        "BAD_VALUES: a",
        "x: y",
    ]
    timestamps = [
        None,
        datetime(2024, 1, 1, 23, 59, tzinfo=UTC),
        datetime(2024, 1, 2, tzinfo=UTC),
    ]
    return rng.randrange(25), rng.choice(messages), rng.choice(timestamps)


def _make_saved_filter(filter_id: int, rng: random.Random) -> tuple:
    def sample_values(*choices):
        return rng.choice(
            [None, None, [], rng.choices([*choices, None], k=rng.randint(1, 3))]
        )

    dates = [None, None, date(2023, 1, 1), date(2024, 1, 1)]
    return (
        filter_id,
        sample_values("Oskelby", ""),
        sample_values("OS", "VL"),
        sample_values("Restaurants", "Nightlife", ""),
        sample_values(1, 5, 99),
        rng.choice(dates),
        rng.choice(dates),
    )
