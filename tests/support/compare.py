"""Helpers for comparing DataFrames with Python rows, and brute-force reference implementations."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

REVIEW_ORDER = (
    "date",
    "useful",
    "funny",
    "cool",
    "stars",
    "text",
    "user_id",
    "business_id",
)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows(df: DataFrame, expected: Iterable[dict | tuple]) -> None:
    """Assert rows match, ignoring order but counting duplicates. Tuples follow `df.columns`."""
    columns = df.columns
    expected_rows = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in expected
    ]
    if expected_rows:
        assert list(expected_rows[0]) == columns
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, row in zip(actual_rows, expected_rows):
        assert _values_match(actual_row, row), f"got {actual_row}\nfor {row}"
    assert len(actual_rows) == len(expected_rows)


def group_rows(rows: Iterable, key: str | Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def mean(rows: Iterable[dict], column: str) -> float | None:
    values = [row[column] for row in rows if row[column] is not None]
    return sum(values) / len(values) if values else None


def latest_reviews(reviews: Iterable[dict]) -> list[dict]:
    def recency_key(review: dict) -> list:
        return [(review[name] is not None, review[name]) for name in REVIEW_ORDER]

    return [
        max(versions, key=recency_key)
        for versions in group_rows(reviews, "review_id").values()
    ]


def find_connected_components(
    nodes: Iterable, is_adjacent: Callable[[object, object], bool]
) -> list[list]:
    """Find connected components by brute-force pairwise comparison."""
    unvisited, components = list(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            by_adjacency = group_rows(unvisited, lambda other: is_adjacent(node, other))
            component += by_adjacency.get(True, [])
            unvisited = by_adjacency.get(False, [])
        components.append(component)
    return components


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(_values_match(a[name], b[name]) for name in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b


def _sort_key(row: dict) -> tuple:
    def normalize_timezone(value):
        return (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    floats = [value for value in row.values() if isinstance(value, float)]
    return [
        repr(0.0 if isinstance(v, float) else normalize_timezone(v))
        for v in row.values()
    ], floats
