"""Batch job that refreshes the dashboard tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, lit, substring_index

from starsieve.functions.listings import distinct_categories
from starsieve.functions.measures import partial_means, pooled_mean, total
from starsieve.functions.times import period_start
from starsieve.operators.concurrency import for_each
from starsieve.operators.stacking import stack
from starsieve.operators.versions import get_latest_businesses
from starsieve.reports import panels
from starsieve.sources.storage import Location, materialize
from starsieve.sources.tables import SnapshotTable

# Panels that share the schema (label, n, avg_value).
CHART_PANELS = ("totals", "state", "category", "month", "rating", "engagement")


class Dashboard:
    """A folder with one table per panel: the charts, ``city_map`` and ``business_details``."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.folder = Location(spark, path)

    def table(self, panel: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.folder / panel)

    def refresh(self, businesses: DataFrame, reviews: DataFrame) -> None:
        """Overwrite each panel. Readers see its previous snapshot until the new one is complete."""
        columns = (*panels.DETAILS, "latitude", "longitude", "categories")
        latest_businesses = materialize(
            get_latest_businesses(businesses, *columns), "listings"
        )
        cities = (
            panels.places_of(latest_businesses)
            .filter(col("level") == "city")
            .drop("level")
        )
        business_charts = _build_business_charts(latest_businesses)
        review_charts = _build_review_charts(reviews)
        panel_dfs = {
            "business_details": panels.details_of(latest_businesses, reviews),
            "city_map": cities,
            **business_charts,
            **review_charts,
            "totals": business_charts["totals"].unionByName(review_charts["totals"]),
        }
        for_each(
            self.spark,
            panel_dfs,
            lambda panel: self.table(panel).replace(panel_dfs[panel]),
        )

    def read_charts(self) -> DataFrame:
        """Union all stored chart tables, with a ``panel`` column identifying each row's source."""
        return stack(
            "panel", {panel: self.table(panel).read() for panel in CHART_PANELS}
        )


def _build_business_charts(businesses: DataFrame) -> dict[str, DataFrame]:
    """Build the business charts. The input must have one row per business."""
    metrics = count("*").alias("n"), avg("stars").alias("avg_value")
    business_categories = businesses.withColumn("label", explode(distinct_categories()))
    return {
        "totals": businesses.agg(lit("businesses").alias("label"), *metrics),
        "state": businesses.groupBy(col("state").alias("label")).agg(*metrics),
        "category": business_categories.groupBy("label").agg(*metrics),
    }


def _build_review_charts(reviews: DataFrame) -> dict[str, DataFrame]:
    """Build the review charts in a single pass over the reviews."""
    group_keys = period_start("date", "month").alias("month"), col("stars").alias(
        "rating"
    )
    metrics = count("*").alias("n"), *partial_means("stars", *panels.VOTES)
    partials = materialize(reviews.groupBy(*group_keys).agg(*metrics), "review-sums")
    vote_stats = [
        _aggregate_overall(partials, vote, f"n_{vote}", vote) for vote in panels.VOTES
    ]
    return {
        "totals": _aggregate_overall(partials, "reviews"),
        "month": _aggregate_by_label(
            partials, substring_index(col("month").cast("string"), "-", 2)
        ),
        "rating": _aggregate_by_label(partials, col("rating").cast("string")),
        "engagement": reduce(DataFrame.unionByName, vote_stats),
    }


def _aggregate_overall(
    partials: DataFrame, label: str, count_col: str = "n", mean_col: str = "stars"
) -> DataFrame:
    return partials.agg(
        lit(label).alias("label"),
        total(count_col).alias("n"),
        pooled_mean(mean_col).alias("avg_value"),
    )


def _aggregate_by_label(partials: DataFrame, label: Column) -> DataFrame:
    return partials.groupBy(label.alias("label")).agg(
        total("n").alias("n"), pooled_mean("stars").alias("avg_value")
    )
