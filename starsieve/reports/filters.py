"""Dashboard filters: apply a single filter to the tables, or evaluate saved filters in bulk."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_size,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starsieve.functions.listings import distinct_categories
from starsieve.functions.times import start_of_day, period_start
from starsieve.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small, lookup_join
from starsieve.operators.versions import get_latest_businesses
from starsieve.reports.panels import details_of
from starsieve.sources.storage import materialize


@dataclass(frozen=True)
class ReportFilter:
    """Filter conditions for a report. All are optional, and those set are combined with AND.

    Cities, states and categories filter businesses, and therefore their reviews. Ratings and the
    date range from ``start`` (inclusive) to ``end`` (exclusive) filter only reviews.
    """

    cities: Sequence[str] = ()
    states: Sequence[str] = ()
    categories: Sequence[str] = ()
    ratings: Sequence[int] = ()
    start: date | None = None
    end: date | None = None

    @property
    def narrows_businesses(self) -> bool:
        return bool(self.cities or self.states or self.categories)

    def businesses(self, businesses: DataFrame) -> DataFrame:
        """Return the businesses whose latest version matches the filter.

        A filtered scan finds the businesses with any matching version, and only those are
        deduplicated.
        """
        if not self.narrows_businesses:
            return get_latest_businesses(businesses)
        candidate_ids = broadcast_if_small(
            self._listings(businesses).select("business_id")
        )
        versions = businesses.join(candidate_ids, "business_id", "left_semi")
        return self._listings(
            get_latest_businesses(versions.select(*businesses.columns))
        )

    def _listings(self, df: DataFrame) -> DataFrame:
        if self.cities:
            df = df.filter(col("city").isin(*self.cities))
        if self.states:
            df = df.filter(col("state").isin(*self.states))
        if self.categories:
            df = df.filter(arrays_overlap("categories", lit(list(self.categories))))
        return df

    def reviews(self, reviews: DataFrame) -> DataFrame:
        """Filter reviews by rating and date, ignoring the business conditions."""
        if self.ratings:
            reviews = reviews.filter(col("stars").isin(*self.ratings))
        if self.start:
            reviews = reviews.filter(col("date") >= start_of_day(self.start))
        if self.end:
            reviews = reviews.filter(col("date") < start_of_day(self.end))
        return reviews


def filter_report(
    businesses: DataFrame, reviews: DataFrame, report_filter: ReportFilter
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables, keeping all columns so that any report can use the result.

    Reviews of unknown businesses are kept unless the filter has a business condition.
    """
    filtered_businesses = report_filter.businesses(businesses)
    filtered_reviews = report_filter.reviews(reviews)
    if report_filter.narrows_businesses:
        filtered_businesses = materialize(filtered_businesses, "selected")
        business_ids = filtered_businesses.select("business_id")
        if business_ids.count() <= MAX_BROADCAST_ROWS:
            filtered_reviews = filtered_reviews.join(
                broadcast(business_ids), "business_id"
            )
        else:
            filtered_reviews = lookup_join(
                filtered_reviews, business_ids, "business_id"
            )
    return filtered_businesses, filtered_reviews.select(*reviews.columns)


def filtered_business_details(
    businesses: DataFrame, reviews: DataFrame, report_filter: ReportFilter
) -> DataFrame:
    """Return the filtered details table, including businesses with no matching reviews."""
    return details_of(
        report_filter.businesses(businesses), report_filter.reviews(reviews)
    )


def saved_filter_metrics(
    businesses: DataFrame, reviews: DataFrame, filters: DataFrame
) -> DataFrame:
    """Compute summary metrics for each saved filter, including those that match nothing.

    Filters are joined to businesses on their filter values, then by business to daily review
    counts, so the work is not repeated per filter. Filters without a business condition use the
    global aggregates. The business and review tables are each scanned once.
    """
    listings = get_latest_businesses(businesses, "city", "state", "stars", "categories")
    listings = materialize(
        listings.withColumnRenamed("stars", "listed_stars"), "listings"
    )
    matches = _matching_businesses(
        listings, _explode_narrowest_facet(filters.filter(_has_business_filter()))
    )
    metrics = struct(
        count("*").alias("total_businesses"),
        avg("listed_stars").alias("avg_business_stars"),
    ).alias("figures")
    global_metrics = listings.agg(metrics).scalar()
    unfiltered_metrics = filters.filter(~_has_business_filter()).select(
        "filter_id", global_metrics
    )
    matched_metrics = matches.groupBy("filter_id").agg(metrics)
    business_metrics = matched_metrics.union(unfiltered_metrics).select(
        "filter_id", "figures.*"
    )
    n_reviews = F.sum("count")
    sum_stars = F.sum(col("stars").cast("double") * col("count"))
    review_metrics = (
        _candidate_reviews(reviews, filters, matches)
        .filter(isnull("start_date") | (col("day") >= col("start_date")))
        .filter(isnull("end_date") | (col("day") < col("end_date")))
        .groupBy("filter_id")
        .agg(
            n_reviews.alias("total_reviews"),
            (sum_stars / n_reviews).alias("avg_review_stars"),
        )
    )
    count_cols = ["total_businesses", "total_reviews"]
    return (
        filters.join(business_metrics, "filter_id", "left")
        .join(review_metrics, "filter_id", "left")
        .select("filter_id", *count_cols, "avg_business_stars", "avg_review_stars")
        .fillna(0, count_cols)
    )


def _candidate_reviews(
    reviews: DataFrame, filters: DataFrame, matches: DataFrame
) -> DataFrame:
    """Join each filter to the daily ``count`` of matching reviews, ignoring its date range."""
    day = period_start("date", "day").alias("day")
    daily = materialize(
        reviews.groupBy("business_id", "stars", day).count(), "daily-reviews"
    )
    matched_counts = daily.join(matches, "business_id").filter(
        ~_is_set("ratings") | array_contains("ratings", col("stars"))
    )

    ratings = array_distinct("ratings").cast("array<string>")
    rating_key = explode(when(_is_set("ratings"), ratings).otherwise(lit(["any"])))
    global_counts = (
        daily.groupBy("stars", "day")
        .agg(F.sum("count").alias("count"))
        .withColumn("rating", explode(array(col("stars").cast("string"), lit("any"))))
        .join(
            filters.filter(~_has_business_filter()).withColumn("rating", rating_key),
            "rating",
        )
    )
    return matched_counts.unionByName(global_counts, allowMissingColumns=True)


def _explode_narrowest_facet(filters: DataFrame) -> DataFrame:
    """Explode each filter to a row per ``value`` of ``facet``, its narrowest business condition."""
    facet = values = lit(None)
    for name in ("categories", "states", "cities"):
        facet = when(_is_set(name), name).otherwise(facet)
        values = when(_is_set(name), array_distinct(name)).otherwise(values)
    return filters.withColumn("facet", facet).withColumn("value", explode(values))


def _matching_businesses(listings: DataFrame, exploded_filters: DataFrame) -> DataFrame:
    """Return one row per matching (filter, business) pair."""
    listings = listings.withColumn("listed_in", distinct_categories()).drop(
        "categories"
    )
    facets = create_map(
        *(lit("cities"), array("city")),
        *(lit("states"), array("state")),
        *(lit("categories"), col("listed_in")),
    )
    first_shared_category = array_min(array_intersect("listed_in", "categories"))
    return (
        listings.select("*", explode(facets).alias("facet", "value"))
        .withColumn("value", explode("value"))
        .join(broadcast_if_small(exploded_filters), ["facet", "value"])
        .filter(~_is_set("states") | array_contains("states", col("state")))
        .filter(~_is_set("categories") | isnotnull(first_shared_category))
        .filter(
            (col("facet") != "categories") | (col("value") == first_shared_category)
        )
    )


def _has_business_filter() -> Column:
    return _is_set("cities") | _is_set("states") | _is_set("categories")


def _is_set(array_col: str) -> Column:
    return coalesce(array_size(array_col), lit(0)) > 0
