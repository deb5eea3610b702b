"""Builders for small synthetic inputs defined inline in tests."""

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsieve.schema import Field, Schema
from starsieve.sources.dataset import TABLE_COLUMNS
from starsieve.sources.topics import DELIVERY_COLUMNS, FolderTopic

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

REVIEW = {
    "review_id": "r",
    "user_id": "u",
    "business_id": "b",
    "stars": 4,
    "date": datetime(2025, 3, 1, 11),
    "text": "fine",
    "useful": 0,
    "funny": 0,
    "cool": 0,
}

REVIEW_SCHEMA = Schema(
    (
        *(
            Field(name, "STRING", "REQUIRED")
            for name in ("review_id", "user_id", "business_id")
        ),
        Field("stars", "INTEGER", "REQUIRED"),
        Field("date", "DATETIME", "REQUIRED"),
        Field("text", "STRING"),
        *(Field(name, "INTEGER") for name in ("useful", "funny", "cool")),
    )
)


def make_review_line(**overrides) -> str:
    return json.dumps(REVIEW | overrides, default=str)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with nulls."""
    return spark.createDataFrame(rows, StructType.fromDDL(TABLE_COLUMNS[name]))


def reviews(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    return table(spark, "reviews", [REVIEW | overrides for overrides in row_overrides])


def lines(spark: SparkSession, *texts: str) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")


def publish_messages(topic: FolderTopic, *messages: tuple[int, float, str]) -> None:
    """Publish messages to a topic. Each is an (ID, minutes after NOON, text) tuple."""
    rows = [
        (i, NOON + timedelta(minutes=minutes), text.encode())
        for i, minutes, text in messages
    ]
    with topic.folder.draft() as draft:
        topic.spark.createDataFrame(rows, DELIVERY_COLUMNS).coalesce(1).write.parquet(
            draft.path
        )
        topic.add_segment(draft)


def fail_once(
    monkeypatch, target: object, method: str, after_call: bool = False
) -> None:
    """Patch a method to raise OSError on its next call, running it first if `after_call` is set."""
    original = getattr(target, method)

    def inject_failure(*args, **kwargs):
        monkeypatch.setattr(target, method, original)
        if after_call:
            original(*args, **kwargs)
        raise OSError("made-up outage")

    monkeypatch.setattr(target, method, inject_failure)
