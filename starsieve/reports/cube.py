"""Precomputed aggregates for every combination of dashboard filters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    to_date,
    when,
    year,
)

from starsieve.functions.listings import distinct_categories
from starsieve.functions.measures import (
    merge_partial_means,
    partial_means,
    pooled_mean,
    total,
)
from starsieve.operators.versions import get_latest_businesses

# Bit set in a row's level when the dimension is rolled up.
LEVEL_BITS = {"state": 8, "category": 4, "stars": 2, "year": 1}


def dashboard_cube(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute review count, business count and mean stars, cubed by state, category, stars and year.

    A plain cube would count a review once per category when category is rolled up, and would
    need a distinct count over 16 copies of every row. Instead, stars and year are rolled up
    within each business, leaving one row per business per cell, so a plain count is enough.
    """
    aggregates = [total("n_reviews").alias("n_reviews"), *merge_partial_means("rating")]
    base_grain = (
        reviews.withColumn("rating", col("stars"))
        .groupBy("business_id", "stars", year(to_date("date")).alias("year"))
        .agg(
            lit(0).alias("level"),
            count("*").alias("n_reviews"),
            *partial_means("rating")
        )
    )
    latest = get_latest_businesses(businesses, "state", "categories")
    per_business = (
        _add_rollup_rows(
            _add_rollup_rows(base_grain.repartition("business_id"), "stars"), "year"
        )
        .groupBy("business_id", "level", "stars", "year")
        .agg(*aggregates)
        .join(latest, "business_id")
    )

    null_category = array(lit(None).cast("string"))
    categories = when(
        array_size(distinct_categories()) > 0, distinct_categories()
    ).otherwise(null_category)
    category_bit = when(col("position") == 0, LEVEL_BITS["category"]).otherwise(0)
    per_state = (
        per_business.select(
            "*",
            posexplode(concat(null_category, categories)).alias("position", "category"),
        )
        .withColumn("level", col("level") + category_bit)
        .groupBy("level", *LEVEL_BITS)
        .agg(count("*").alias("n_businesses"), *aggregates)
    )
    return (
        _add_rollup_rows(per_state, "state")
        .groupBy("level", *LEVEL_BITS)
        .agg(
            total("n_reviews").alias("n_reviews"),
            total("n_businesses").alias("n_businesses"),
            pooled_mean("rating").alias("avg_stars"),
        )
    )


def _add_rollup_rows(df: DataFrame, dimension: str) -> DataFrame:
    """Return each row plus a copy with ``dimension`` set to null and its level bit set."""
    bit = col("bit")
    exploded = df.withColumn("bit", explode(lit([0, LEVEL_BITS[dimension]])))
    rollup_columns = {
        "level": col("level") + bit,
        dimension: when(bit == 0, col(dimension)),
    }
    return exploded.withColumns(rollup_columns).drop("bit")
