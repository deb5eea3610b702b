"""Approximate aggregates from mergeable sketches, whose size does not grow with the table.

Sketches are merged in two stages, so no single task receives one from every task of a large scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping_id,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    length,
    lit,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    xxhash64,
    year,
)

from starsieve.functions.measures import total
from starsieve.operators.skew import lookup_join
from starsieve.operators.versions import get_latest_businesses
from starsieve.reports.panels import VOTES

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 retained hashes: exact up to that many users, with a 0.8 percent standard error beyond.
_LOG_SKETCH_SIZE = 14

# A quantile sketch of this size has a normalized rank error of about 0.03 percent.
_QUANTILE_SKETCH_SIZE = 4000

_MERGE_GROUPS = 64


def approx_distinct_reviewers(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct reviewers per state and year, with ``level`` subtotals.

    Subtotals are unions of the finest-grained sketches. A theta sketch depends only on its set of
    users, so duplicates and row order do not affect the estimate.
    """
    review_years = reviews.select(
        "business_id", "user_id", year(to_date("date")).alias("year")
    )
    sketches = (
        lookup_join(
            review_years, get_latest_businesses(businesses, "state"), "business_id"
        )
        .groupBy("state", "year", _merge_group())
        .agg(
            count("*").alias("n_reviews"),
            theta_sketch_agg(xxhash64("user_id"), _LOG_SKETCH_SIZE).alias("users"),
        )
    )
    n_reviewers = theta_sketch_estimate(theta_union_agg("users", _LOG_SKETCH_SIZE))
    aggregates = [
        total("n_reviews").alias("n_reviews"),
        n_reviewers.alias("approx_reviewers"),
    ]
    level = lit(["state_year", "state", "year"])[grouping_id().cast("int")]
    grouped = sketches.groupingSets(
        [["state", "year"], ["state"], ["year"]], "state", "year"
    )
    grand_total = sketches.agg(lit("all").alias("level"), *aggregates)
    return (
        grouped.agg(level.alias("level"), *aggregates)
        .unionByName(grand_total, allowMissingColumns=True)
        .select("level", "state", "year", "n_reviews", "approx_reviewers")
    )


def approx_engagement_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of votes and text length, per star rating and ``metric``."""
    text_length = length("text").cast("bigint").alias("text_length")
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch"), lit(list(QUANTILES.values()))
    )
    return (
        reviews.unpivot("stars", [*VOTES, text_length], "metric", "value")
        .filter(isnotnull("value"))
        .groupBy("stars", "metric", _merge_group())
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("stars", "metric")
        .agg(
            total("n").alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def approx_most_reviewed(reviews: DataFrame, share: float = 0.005) -> DataFrame:
    """Find the businesses and users with roughly ``share`` or more of all reviews, by ``kind``.

    Every id with at least that share is returned, and none with less than half of it. A
    frequent-items sketch with m counters has an error of at most 3.5 / m of its input size,
    which here is under a quarter of ``share``.
    """
    n_counters = lit(int(16 / share))
    top_k = lit(int(2 / share))
    ids = reviews.select(
        col("business_id").alias("business"), col("user_id").alias("user")
    )
    sketch = call_function("approx_top_k_accumulate", col("id"), n_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_counters)
    frequent_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        ids.unpivot([], ["business", "user"], "kind", "id")
        .groupBy("kind", _merge_group())
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("kind")
        .agg(F.sum("n").alias("n"), frequent_items.alias("frequent"))
        .select("kind", "n", inline("frequent").alias("id", "approx_reviews"))
        .filter(col("approx_reviews") >= col("n") * share * 0.75)
        .drop("n")
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group")
