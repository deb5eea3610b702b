"""Tests for which inputs may affect model output. All review data is synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode, spark_partition_id
from starsieve.models import topics as topic_model
from starsieve.models.categories import suggest_business_categories
from starsieve.models.predictions import predict_review_stars, predict_useful_reviews
from starsieve.models.topics import review_topics
from tests.support import build
from tests.support.compare import assert_rows, collect_rows

CUTOFF = date(2024, 1, 1)
BEFORE_CUTOFF = {"date": datetime(2023, 12, 31, 23, 59, 59)}


def test_predicted_stars_depend_only_on_full_review_text(spark):
    training_rows = [
        BEFORE_CUTOFF | {"text": "great soup", "stars": 5},
        BEFORE_CUTOFF | {"text": "vile soup", "stars": 1},
    ]
    texts = ["great", "GREAT", None, "", "soup " * 20_000 + "vile"]
    scoring_rows = [
        {"review_id": str(i), "text": text, "stars": i + 1}
        for i, text in enumerate(texts)
    ]
    result = predict_review_stars(
        build.reviews(spark, *training_rows * 30, *scoring_rows), CUTOFF
    )
    lower, upper, null, empty, long = (
        r["predicted_stars"] for r in collect_rows(result.sort("review_id"))
    )
    assert lower == upper > 4
    assert null == empty == pytest.approx(3)
    assert long < 2


@pytest.mark.parametrize("votes, expected", [([], 0.5), ([0, 0], 0.0), ([3], 1.0)])
def test_probability_is_constant_without_both_label_classes(spark, votes, expected):
    reviews = build.reviews(spark, {}, *(BEFORE_CUTOFF | {"useful": n} for n in votes))
    assert_rows(
        predict_useful_reviews(reviews, CUTOFF).select("probability"), [(expected,)]
    )


def test_category_suggestion_ignores_own_business_categories(spark):
    text_by_category = {"Bakery": "crust and loaf", "Garage": "brakes and tyres"}
    listings = [
        (f"{category}{i}", [category], text)
        for category, text in text_by_category.items()
        for i in range(12)
    ]
    listings += [
        ("mislabelled", ["Garage"], "unheard-of unique loaf"),
        ("blank", None, "tyres"),
    ]
    businesses = build.table(
        spark,
        "businesses",
        [{"business_id": b, "categories": c} for b, c, _ in listings],
    )
    reviews = build.reviews(
        spark, *({"business_id": b, "text": text} for b, _, text in listings)
    )
    expected = [(b, True, categories[0]) for b, categories, _ in listings[:-2]]
    expected += [("mislabelled", True, "Bakery"), ("blank", False, "Garage")]
    assert_rows(suggest_business_categories(businesses, reviews), expected)


def test_topics_separate_two_vocabularies(spark):
    text_by_stars = {1: "brakes tyres clutch engine", 5: "crust loaf pastry scone"}
    rows = [
        {"stars": stars, "text": text} for stars, text in text_by_stars.items()
    ] * 15
    topics = review_topics(build.reviews(spark, *rows), 2)
    terms_by_topic = {
        (row["avg_stars"], row["n_reviews"]): row["terms"]
        for row in collect_rows(topics)
    }
    top_terms = {
        key: set(terms.split(", ")[:4]) for key, terms in terms_by_topic.items()
    }
    assert top_terms == {
        (stars, 15): set(text.split()) for stars, text in text_by_stars.items()
    }


def test_term_counts_are_exact_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(topic_model, "_WORDS_PER_TASK", 500)
    businesses = [f"b{n // 2}" for n in range(4000)] + ["chain"] * 300 + [None] * 3
    rows = [
        (b, [f"w{(n + k) % 11}" for k in range(5)]) for n, b in enumerate(businesses)
    ]
    tokens_df = spark.createDataFrame(rows, "business_id string, words array<string>")
    vocabulary_df = tokens_df.select(explode("words").alias("word")).distinct()
    buckets = dict(
        vocabulary_df.select("word", topic_model._hash_bucket("word")).collect()
    )

    counts_df = topic_model._count_terms_per_business(tokens_df).withColumn(
        "task", spark_partition_id()
    )
    actual = counts_df.select(
        "business_id", "bucket", "size", "count", "task"
    ).collect()

    review_counts = Counter(filter(None, businesses))
    term_counts = Counter(
        (business, buckets[word]) for business, words in rows for word in words
    )
    expected = [
        (b, bucket, review_counts.get(b), count)
        for (b, bucket), count in term_counts.items()
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert max(Counter(row[4] for row in actual).values()) <= 2 * 500


def test_topics_are_fitted_on_all_reviews_with_bounded_partition_size(
    spark, monkeypatch
):
    original_fit = topic_model.KMeans.fit
    partition_sizes = []

    def spy_fit(estimator, vectors):
        partition_sizes.extend(
            n for _, n in vectors.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, vectors)

    monkeypatch.setattr(topic_model.KMeans, "fit", spy_fit)
    monkeypatch.setattr(topic_model, "_WORDS_PER_TASK", 200)
    text_by_stars = {1: "brakes tyres clutch engine", 5: "crust loaf pastry scone"}
    rows = [
        {"stars": stars, "text": text} for stars, text in text_by_stars.items()
    ] * 200
    topics = collect_rows(review_topics(build.reviews(spark, *rows).coalesce(1), 2))
    assert {(row["avg_stars"], row["n_reviews"]) for row in topics} == {
        (1, 200),
        (5, 200),
    }
    assert sum(partition_sizes) == len(rows)
    assert max(partition_sizes) <= 200 // 4
