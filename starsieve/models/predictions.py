"""Predict the ratings and usefulness of new reviews with models trained on earlier ones."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    struct,
    when,
)

from starsieve.functions.text import extract_words
from starsieve.functions.times import start_of_day
from starsieve.operators.skew import HotKeys, lookup_join
from starsieve.sources.storage import materialize

_WORD_BUCKETS = 2**16

# Additive smoothing. Most buckets are empty, so the default of 1 would overwhelm rare ratings.
_WORD_SMOOTHING = 0.03

# Number of reviews at which a user's or business's history weighs as much as the base rate.
_PRIOR_REVIEWS = {"user_id": 8, "business_id": 40}

# Shorter texts are placeholders, such as "None", so their length carries no signal.
_MIN_TEXT_LENGTH = 10


def split_by_date(reviews: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split reviews into those before ``cutoff`` and those on or after it."""
    before_cutoff = col("date") < start_of_day(cutoff)
    return reviews.filter(before_cutoff), reviews.filter(~before_cutoff)


def predict_review_stars(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Predict the star rating of each review on or after ``cutoff`` from its text.

    A bag-of-words naive Bayes model is trained on the earlier reviews in one pass. The prediction
    is the expected rating under that model. Ratings outside 1 to 5 are excluded.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS, binary=True
    )
    tokenized = reviews.filter(col("stars").between(1, 5)).withColumn(
        "words", extract_words(col("text"))
    )
    train_df, test_df = split_by_date(hashing_tf.transform(tokenized), cutoff)

    ratings = sorted(
        row["stars"] for row in train_df.select("stars").distinct().collect()
    )
    expected_stars = lit(3.0)
    if ratings:
        model = NaiveBayes(labelCol="stars", smoothing=_WORD_SMOOTHING).fit(train_df)
        test_df = model.transform(test_df).withColumn(
            "chances", vector_to_array("probability")
        )
        expected_stars = sum(
            col("chances")[i] * stars for i, stars in enumerate(ratings)
        )
    prediction = least(greatest(expected_stars, lit(1.0)), lit(5.0))
    return test_df.select(
        "review_id", "date", "stars", prediction.alias("predicted_stars")
    )


def predict_useful_reviews(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each review on or after ``cutoff`` gets a useful vote.

    Fits a logistic regression on review length, stars, and the historical useful rates of the user
    and business. Votes on reviews from ``cutoff`` onward never leak into the model.
    """
    labelled = reviews.filter(isnotnull("useful")).select(
        "review_id",
        "date",
        "stars",
        *_PRIOR_REVIEWS,
        coalesce(length("text"), lit(0)).alias("length"),
        (col("useful") >= 1).alias("is_useful"),
    )
    labelled = materialize(labelled, "voted")
    train_df, test_df = split_by_date(labelled, cutoff)
    label = col("is_useful").cast("double")
    base_rate = train_df.agg(avg(label)).first()[0]
    output_columns = ["review_id", "date", "is_useful"]
    if base_rate in (None, 0, 1):
        fallback_probability = lit(0.5 if base_rate is None else base_rate)
        return test_df.select(
            *output_columns, fallback_probability.alias("probability")
        )

    history_stats = struct(count("*").alias("n"), F.sum(label).alias("useful"))
    enriched = labelled
    for key in _PRIOR_REVIEWS:
        history = train_df.groupBy(key).agg(history_stats.alias(f"{key}_record"))
        enriched = lookup_join(
            enriched, history, key, "left", HotKeys.find(labelled, key)
        )
    features = _build_features(base_rate, in_records=col("date") < start_of_day(cutoff))
    examples = materialize(
        enriched.select(*output_columns, features.alias("features")), "examples"
    )
    examples = examples.withColumns(
        {"features": array_to_vector("features"), "label": label}
    )

    train_df, test_df = split_by_date(examples, cutoff)
    model = LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4).fit(train_df)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(test_df).select(*output_columns, probability)


def _build_features(base_rate: float, in_records: Column) -> Column:
    """Build a review's features, using leave-one-out target encoding to avoid label leakage."""
    own_count = in_records.cast("int")
    own_useful = (in_records & col("is_useful")).cast("int")
    has_text = col("length") >= _MIN_TEXT_LENGTH
    features = [
        has_text.cast("double"),
        when(has_text, log("length")).otherwise(0.0),
        when(col("stars").between(1, 5), col("stars") - 3.0).otherwise(0.0),
    ]
    for key, prior_weight in _PRIOR_REVIEWS.items():
        history = col(f"{key}_record")
        smoothed_useful = history["useful"] - own_useful + prior_weight * base_rate
        rate = smoothed_useful / (history["n"] - own_count + prior_weight)
        log_odds_ratio = log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))
        features.append(coalesce(log_odds_ratio, lit(0.0)))
    return array(*features)
