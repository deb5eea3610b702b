"""Suggest a category for each business from the words in its name and reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    first,
    lit,
    pmod,
    transform,
    when,
    zip_with,
)

from starsieve.functions.listings import distinct_categories
from starsieve.functions.text import extract_words
from starsieve.operators.skew import lookup_join
from starsieve.operators.versions import get_latest_businesses
from starsieve.sources.storage import materialize

# Feature hashing bounds the model size at about _N_FOLDS * _WORD_BUCKETS rows.
_WORD_BUCKETS = 2**16
_N_FOLDS = 4

# Sentinel bucket assigned to every business, so its category rates are the category priors.
_ALL_BUSINESSES_KEY = -1

# Smoothing strength: the prior counts as this many businesses using a word in every review.
_PRIOR_BUSINESSES = 2.0


def suggest_business_categories(
    businesses: DataFrame, reviews: DataFrame, n_candidates: int = 20
) -> DataFrame:
    """Suggest one of the most frequent categories per reviewed business, and flag if it lists any.

    For each word, the model estimates the rate of each candidate among businesses using that word.
    A business's scores sum these rates over its words, weighted by their deviation from the priors
    so that uninformative words have almost no effect. Each fold of businesses is scored by a model
    trained on the other folds, so a suggestion is an independent check on a listed category.
    """
    review_counts = reviews.groupBy("business_id").agg(count("*").alias("n_reviews"))
    listings = get_latest_businesses(businesses, "name", "categories").join(
        review_counts, "business_id"
    )
    listings = materialize(
        listings.withColumn("categories", distinct_categories()), "reviewed"
    )
    category_counts = (
        listings.select(explode("categories").alias("category"))
        .groupBy("category")
        .count()
    )
    top_categories = category_counts.orderBy(desc("count"), "category").take(
        n_candidates
    )
    candidates = [row["category"] for row in top_categories]
    if not candidates:
        null_suggestion = lit(None).cast("string").alias("suggested")
        return listings.select(
            "business_id", lit(False).alias("labelled"), null_suggestion
        )

    label_flags = [
        coalesce(array_contains("categories", name), lit(False)) for name in candidates
    ]
    listings = listings.withColumn(
        "lists", array(*label_flags).cast("array<int>")
    ).withColumns(
        {
            "labelled": array_max("lists") == 1,
            "fold": pmod(F.hash("business_id"), _N_FOLDS),
        }
    )
    word_weights = materialize(_compute_word_weights(listings, reviews), "word-usage")
    model = _compute_out_of_fold_scores(
        word_weights.filter("labelled"), len(candidates)
    )
    weighted_sums = [
        F.sum(col("weight") * col("votes")[i]) for i in range(len(candidates))
    ]
    scores = (
        word_weights.join(broadcast(model), ["fold", "word"], "left")
        .groupBy("business_id", "labelled")
        .agg(array(*weighted_sums).alias("scores"))
    )
    best_position = coalesce(
        array_position("scores", array_max("scores")), lit(1)
    ).cast("int")
    suggested = element_at(lit(candidates), best_position)
    return scores.select("business_id", "labelled", suggested.alias("suggested"))


def _compute_word_weights(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute a ``weight`` per business and word. The name weighs as much as all reviews combined."""
    business_columns = ["business_id", "labelled", "fold", "lists"]

    def explode_hashed_words(
        df: DataFrame, text_column: str, weight: Column
    ) -> DataFrame:
        word = explode(array_distinct(extract_words(col(text_column))))
        bucket = pmod(F.hash("word", lit(text_column)), _WORD_BUCKETS)
        exploded = df.select(
            *business_columns, weight.alias("weight"), word.alias("word")
        )
        return exploded.withColumn("word", bucket)

    review_texts = lookup_join(
        reviews.select("business_id", "text"), listings, "business_id"
    )
    return (
        listings.select(
            *business_columns,
            lit(1.0).alias("weight"),
            lit(_ALL_BUSINESSES_KEY).alias("word"),
        )
        .unionByName(explode_hashed_words(listings, "name", lit(1.0)))
        .unionByName(explode_hashed_words(review_texts, "text", 1 / col("n_reviews")))
        .groupBy(*business_columns, "word")
        .agg(F.sum("weight").alias("weight"))
    )


def _compute_out_of_fold_scores(
    word_weights: DataFrame, n_candidates: int
) -> DataFrame:
    """Compute candidate scores (``votes``) per ``fold`` and ``word`` from the other folds."""
    category_columns = [f"listing_{i}" for i in range(n_candidates)]
    fold_totals = word_weights.groupBy("word", col("fold").alias("source")).agg(
        F.sum("weight").alias("users"),
        *(
            F.sum(col("weight") * col("lists")[i]).alias(c)
            for i, c in enumerate(category_columns)
        ),
    )
    other_folds = array_remove(lit(list(range(_N_FOLDS))), col("source"))
    out_of_fold_totals = (
        fold_totals.withColumn("fold", explode(other_folds))
        .groupBy("fold", "word")
        .agg(
            F.sum("users").alias("users"),
            array(*map(F.sum, category_columns)).alias("listing"),
        )
    )

    total_weight = col("users")
    sentinel_rates = when(
        col("word") == _ALL_BUSINESSES_KEY,
        transform("listing", lambda n: n / total_weight),
    )
    priors = first(sentinel_rates, ignorenulls=True).over(Window.partitionBy("fold"))
    smoothed_rates = zip_with(
        "listing",
        "overall",
        lambda n, p: (n + _PRIOR_BUSINESSES * p) / (total_weight + _PRIOR_BUSINESSES),
    )
    squared_diffs = zip_with(
        "shares", "overall", lambda rate, p: (rate - p) * (rate - p)
    )
    importance = aggregate(squared_diffs, lit(1e-9), lambda acc, x: acc + x)
    return (
        out_of_fold_totals.withColumn("overall", priors)
        .withColumn("shares", smoothed_rates)
        .withColumn("say", importance)
        .select(
            "fold", "word", transform("shares", lambda p: p * col("say")).alias("votes")
        )
    )
