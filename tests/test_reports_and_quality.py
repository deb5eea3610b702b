"""Report and quality check tests for behaviour and query plans that full-table comparisons miss."""

import json
from collections import Counter
from datetime import date, datetime
from functools import reduce

import pytest
from pyspark.sql.functions import col, lit, when
from starsieve.quality.drafting import infer_schema, profile_fields, flag_omitted_fields
from starsieve.quality.feeds import sample_rejects
from starsieve.reports import estimates, trends
from starsieve.reports.filters import ReportFilter, filter_report
from starsieve.schema import Field, Schema
from starsieve.sources.dataset import Dataset
from tests.support import build
from tests.support.compare import assert_rows, physical_plan, collect_rows


def test_outlier_rating_is_excluded_from_rolling_average_after_90_days(spark):
    reviews = build.reviews(
        spark, {"stars": 2**63 - 1, "date": datetime(2020, 1, 1)}, {"stars": 3}
    )
    latest = trends.business_rating_history(reviews).filter("n_to_date = 2")
    assert_rows(latest.select("avg_to_date", "n_90d", "avg_90d"), [(2.0**62, 1, 3.0)])


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    n = col("id")
    business = (
        when(n % 3 == 0, "b").when(n % 190 == 1, "warm").otherwise(n.cast("string"))
    )
    reviews = spark.range(300_000).select(
        business.alias("business_id"),
        when(n % 199 == 0, "busy").otherwise(n.cast("string")).alias("user_id"),
        lit("2020-01-01").cast("timestamp_ntz").alias("date"),
    )
    businesses = build.table(spark, "businesses", [{"business_id": "b"}])
    exact = reviews.filter("business_id = 'b'").select("user_id").distinct().count()
    baseline_df = estimates.approx_distinct_reviewers(businesses, reviews).drop(
        "n_reviews"
    )
    with_duplicates_df = estimates.approx_distinct_reviewers(
        businesses, reviews.union(reviews).repartition(3)
    )
    assert all(
        abs(row["approx_reviewers"] - exact) < 0.03 * exact
        for row in collect_rows(baseline_df)
    )
    assert_rows(with_duplicates_df.drop("n_reviews"), collect_rows(baseline_df))

    approx_counts = {
        key: n for _, key, n in estimates.approx_most_reviewed(reviews).collect()
    }
    assert approx_counts.keys() - {"warm"} == {"b", "busy"}
    assert (
        abs(approx_counts["b"] - 100_000) <= 750
        and abs(approx_counts["busy"] - 1_508) <= 750
    )


def test_business_filters_are_pushed_down_and_apply_to_latest_version(spark, tmp_path):
    versions = [("left", "A", 1), ("left", "B", 2), ("came", "B", 1), ("came", "A", 2)]
    rows = [
        {"business_id": i, "city": c, "state": "S", "review_count": n}
        for i, c, n in versions
    ]
    build.table(spark, "businesses", rows).write.parquet(
        f"{tmp_path}/businesses.parquet"
    )
    filtered_df = ReportFilter(cities=["A"], states=["S"]).businesses(
        Dataset(spark, str(tmp_path)).businesses
    )
    assert "EqualTo(city,A), EqualTo(state,S)" in physical_plan(filtered_df)
    assert physical_plan(filtered_df).count("Exchange hashpartitioning") == 1
    assert_rows(filtered_df.select("business_id", "review_count"), [("came", 2)])


def test_reject_sampling_is_deterministic_and_uniform(spark):
    lines = build.lines(spark, *["{"] * 400)

    def sample_line_ids(lines, seed):
        return {
            row["line_id"]
            for row in collect_rows(
                sample_rejects(lines, build.REVIEW_SCHEMA, 200, seed)
            )
        }

    assert (
        sample_line_ids(lines, 7)
        == sample_line_ids(lines.repartition(3), 7)
        != sample_line_ids(lines, 8)
    )
    quartile_counts = Counter(line_id // 100 for line_id in sample_line_ids(lines, 7))
    assert len(quartile_counts) == 4 and min(quartile_counts.values()) >= 35


def test_schema_inference_uses_dominant_type(spark):
    record = {
        "id": 1,
        "zip": "04123",
        "at": "2025-01-01T10:00:00Z",
        "tags": [{"weight": 0.5}],
    }
    records = [record | {"id": i, "open": i % 2 == 0 or None} for i in range(99)]
    records.append(
        record | {"id": "?", "zip": None, "tags": "none", "refund": 1, "ID": {"a": 1}}
    )
    lines = build.lines(spark, "{", *map(json.dumps, records))
    profile_df = profile_fields(lines)
    inferred_schema = infer_schema(lines, profile_df)
    omitted_df = flag_omitted_fields(profile_df, inferred_schema).filter("left_out")
    assert_rows(omitted_df.select("path", "n_values"), [(["ID"], 1)])
    assert set(inferred_schema.fields) == {
        Field("id", "INTEGER", "REQUIRED"),
        Field("zip", "STRING", "REQUIRED"),
        Field("at", "TIMESTAMP", "REQUIRED"),
        Field("open", "BOOLEAN"),
        Field("refund", "INTEGER"),
        Field("tags", "RECORD", "REPEATED", (Field("weight", "FLOAT", "REQUIRED"),)),
    }


def get_nested_field(schema: Schema, path: tuple[str, ...]) -> Field:
    return reduce(lambda parent, name: Schema(parent.fields).field(name), path, schema)
