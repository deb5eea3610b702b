"""Deduplication of append-only tables to the latest row per key.

The latest row is selected with an aggregation, so duplicates are reduced before the shuffle no
matter how many a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

# Columns that determine the latest version of a review, in priority order.
REVIEW_PRECEDENCE = (
    "date",
    "useful",
    "funny",
    "cool",
    "stars",
    "text",
    "user_id",
    "business_id",
)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` values for each key. Nulls sort lowest.

    The remaining columns break ties in schema order, so the result never depends on row order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *precedence)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*precedence, *tiebreak_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def get_latest_businesses(businesses_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per business, using the highest ``review_count`` as counts only grow.

    If ``columns`` are given, only those and the id are returned. Columns later in the schema are
    pruned from the scan, since they could only break ties between rows with identical output.
    """
    if not columns:
        return deduplicate_by_key(businesses_df, ["business_id"], ["review_count"])
    all_cols = businesses_df.columns
    tiebreak_cols = all_cols[: 1 + max(all_cols.index(name) for name in columns)]
    required_cols = [
        name
        for name in all_cols
        if name in (*tiebreak_cols, "business_id", "review_count")
    ]
    return get_latest_businesses(businesses_df.select(*required_cols)).select(
        "business_id", *columns
    )


def get_latest_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return the latest version of each review, breaking ties by vote counts."""
    return deduplicate_by_key(reviews_df, ["review_id"], REVIEW_PRECEDENCE)


def deduplicate_business_export(export_df: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_id`` per business, as later lines are corrections."""
    return deduplicate_by_key(export_df, ["business_id"], ["line_id"]).drop("line_id")
