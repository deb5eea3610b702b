"""Plans that build reports from the stored businesses and reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsieve.jobs.dashboard import Dashboard
from starsieve.plans.workspace import new_snapshot
from starsieve.reports import (
    competitors,
    cube,
    estimates,
    filters,
    panels,
    places,
    profiles,
    rankings,
    trends,
)
from starsieve.reports.filters import ReportFilter
from starsieve.sources.dataset import Dataset
from starsieve.sources.storage import new_workspace

WELL_RATED_NIGHTS_OUT = ReportFilter(
    cities=("Varnimouth", "Oskelby", "Drevenholt"),
    states=("VL", "OS", "KR"),
    categories=("Restaurants", "Nightlife"),
    ratings=(4, 5),
    start=date(2022, 1, 1),
    end=date(2024, 1, 1),
)

RECENT_COMPLAINTS = ReportFilter(
    states=("VL", "OS", "BX"),
    categories=("Restaurants", "Shopping"),
    ratings=(1, 2),
    start=date(2023, 1, 1),
)


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total businesses, total reviews and mean review stars."""
    return panels.key_metrics(*_stored(spark, data_dir))


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business counts and mean coordinates per state and per city."""
    return panels.geo_distribution(Dataset(spark, data_dir).businesses)


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review volume and mean stars by day, week, month and year."""
    return panels.review_trend(Dataset(spark, data_dir).reviews)


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the business count, mean listed stars and pie chart share per category."""
    return panels.category_breakdown(Dataset(spark, data_dir).businesses)


def rating_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share per star rating, for reviews and for businesses."""
    return panels.rating_breakdown(*_stored(spark, data_dir))


def engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean useful, funny and cool votes overall, per star rating and per category."""
    return panels.engagement_metrics(*_stored(spark, data_dir))


def business_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's listed rating and review count with the observed values."""
    return panels.business_details(*_stored(spark, data_dir))


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurants and nightlife in three cities and their 4-5 star reviews from 2022-2023."""
    businesses_df, reviews_df = filters.filter_report(
        *_stored(spark, data_dir), WELL_RATED_NIGHTS_OUT
    )
    stars = col("stars").cast("double")
    review_ratings_df = reviews_df.select(
        lit("review").alias("kind"), "business_id", "review_id", stars, "date"
    )
    business_ratings_df = businesses_df.select(
        lit("business").alias("kind"), "business_id", stars
    )
    return review_ratings_df.unionByName(business_ratings_df, allowMissingColumns=True)


def filtered_business_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the details table for recent low ratings of restaurants and shops in three states."""
    return filters.filtered_business_details(
        *_stored(spark, data_dir), RECENT_COMPLAINTS
    )


def saved_filter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key metrics for each saved dashboard filter."""
    dataset = Dataset(spark, data_dir)
    return filters.saved_filter_metrics(
        dataset.businesses, dataset.reviews, dataset.table("report_filters")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard tables and read back the chart panels."""
    dashboard = Dashboard(spark, new_workspace(spark, "dashboard"))
    dashboard.refresh(*_stored(spark, data_dir))
    return dashboard.read_charts()


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the metrics cube over state, category, rating and year."""
    cube_df = cube.dashboard_cube(*_stored(spark, data_dir))
    return new_snapshot(spark, "cube").replace(cube_df).read()


def category_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review volume and stars per category, with a year-over-year comparison."""
    return trends.category_review_trend(*_stored(spark, data_dir))


def review_trend_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily review series, smoothed over trailing 7- and 28-day windows."""
    return trends.review_trend_rolling(Dataset(spark, data_dir).reviews)


def business_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's cumulative and 90-day rolling rating as of every review."""
    return trends.business_rating_history(Dataset(spark, data_dir).reviews)


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reviewer retention, with cohorts defined by the month of first review."""
    return trends.reviewer_cohort_retention(Dataset(spark, data_dir).reviews)


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business's five nearest same-category competitors within 5 km, with both ratings."""
    return competitors.nearest_competitors(Dataset(spark, data_dir).businesses)


def geo_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review volume, distinct reviewers, stars and votes per city."""
    return places.geo_review_metrics(*_stored(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses per grid cell at three zoom levels."""
    return places.geo_grid_density(Dataset(spark, data_dir).businesses)


def map_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses into contiguous market areas using only their coordinates."""
    return places.map_market_areas(Dataset(spark, data_dir).businesses)


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated businesses per city and category."""
    return rankings.top_businesses(*_stored(spark, data_dir))


def top_reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most-voted reviews per business."""
    return rankings.top_reviews_per_business(Dataset(spark, data_dir).reviews)


def reviewer_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise activity, ratings and votes received per user."""
    return profiles.reviewer_engagement(Dataset(spark, data_dir).reviews)


def amenity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate businesses and their review ratings by take-out and parking options."""
    return profiles.amenity_breakdown(*_stored(spark, data_dir))


def opening_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise opening hours and unparseable entries per state and weekday."""
    return profiles.opening_hours_profile(Dataset(spark, data_dir).businesses)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer counts per state and year, with subtotals."""
    return estimates.approx_distinct_reviewers(*_stored(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of votes and text length per star rating."""
    return estimates.approx_engagement_quantiles(Dataset(spark, data_dir).reviews)


def approx_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: businesses and users that account for at least 0.5% of all reviews."""
    return estimates.approx_most_reviewed(Dataset(spark, data_dir).reviews)


def _stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.businesses, dataset.reviews
