"""Helpers for reading a dataset directory as Python rows and DuckDB views."""

import json

import duckdb
import pyarrow.parquet as pq

from starsieve.plans.sql import definition
from tests.support import plain


def get_accepted_rows(validated: list, *passthrough_columns: str) -> list[dict]:
    """Return valid typed rows from (source, validation result) pairs, with passthrough columns."""
    return [
        {name: source[name] for name in passthrough_columns} | result.row
        for source, result in validated
        if result.row
    ]
