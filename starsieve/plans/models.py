"""Plans that train and apply models on the stored reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsieve.models import (
    categories,
    fair_ratings,
    predictions,
    recommendations,
    topics,
)
from starsieve.plans.workspace import new_snapshot
from starsieve.sources.dataset import Dataset

# Train/test split date: models train on earlier reviews, and the rest are held out for testing.
CUTOFF = date(2024, 1, 1)


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business ratings adjusted for reviewer bias and low review counts."""
    return fair_ratings.bias_adjusted_ratings(Dataset(spark, data_dir).reviews)


def predict_review_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out review's star rating from its text, alongside the actual rating."""
    reviews_df = Dataset(spark, data_dir).spread_table("reviews")
    return predictions.predict_review_stars(reviews_df, CUTOFF)


def predict_useful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out review is voted useful, alongside its label."""
    return predictions.predict_useful_reviews(Dataset(spark, data_dir).reviews, CUTOFF)


def suggest_business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each reviewed business based on its name and reviews."""
    dataset = Dataset(spark, data_dir)
    return categories.suggest_business_categories(
        dataset.businesses, dataset.spread_table("reviews")
    )


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviews before the cutoff, then write and return ten recommendations per reviewer."""
    train_df, _ = predictions.split_by_date(Dataset(spark, data_dir).reviews, CUTOFF)
    recommendations_df = recommendations.recommend_businesses(train_df)
    return new_snapshot(spark, "recommendations").replace(recommendations_df).read()


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from reviews, with the review count and mean stars per topic."""
    return topics.review_topics(Dataset(spark, data_dir).spread_table("reviews"))
