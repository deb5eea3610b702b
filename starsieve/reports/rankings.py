"""Top-N rankings per group.

Spark applies the window group limit both before and after the shuffle, so each task shuffles only
a few rows per group, regardless of the group's size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
)

from starsieve.functions.listings import distinct_categories
from starsieve.operators.versions import get_latest_businesses, get_latest_reviews
from starsieve.reports.panels import VOTES


def top_businesses(
    businesses: DataFrame, reviews: DataFrame, top_n: int = 5, min_reviews: int = 5
) -> DataFrame:
    """Return the top-rated businesses per city and category with at least ``min_reviews``."""
    review_stats = (
        reviews.groupBy("business_id")
        .agg(count("*").alias("n_reviews"), avg("stars").alias("avg_review_stars"))
        .filter(col("n_reviews") >= min_reviews)
    )
    group_cols = ("state", "city", "category")
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("avg_review_stars"), desc("n_reviews"), "business_id"
    )
    return (
        get_latest_businesses(businesses, "name", "city", "state", "categories")
        .join(review_stats, "business_id")
        .withColumn("category", explode(distinct_categories()))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            *group_cols,
            "position",
            "business_id",
            "name",
            "n_reviews",
            "avg_review_stars"
        )
    )


def top_reviews_per_business(reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most-voted reviews per business, using the latest version of each review."""
    # Summing three bigints can overflow, so use decimals to keep the ordering correct.
    votes = sum(coalesce(name, lit(0)).cast("decimal(19,0)") for name in VOTES)
    rank_window = Window.partitionBy("business_id").orderBy(
        desc("votes"), desc("date"), "review_id"
    )
    return (
        get_latest_reviews(reviews)
        .withColumn("votes", votes)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .withColumn("votes", col("votes").try_cast("bigint"))
        .select(
            "business_id", "position", "review_id", "votes", "stars", "date", "text"
        )
    )
