"""Topic modelling for reviews using k-means clustering."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    nullif,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from starsieve.functions.conform import NULL_TEXT
from starsieve.functions.text import extract_words
from starsieve.sources.storage import materialize

# Feature hashing avoids having to store or prune a vocabulary.
_WORD_BUCKETS = 2**17

_MAX_ITERATIONS = 15
_N_TOP_TERMS = 8

# Weight factor for a word with no within-business correlation; full correlation gives 1.
_MIN_CORRELATION = 0.003

# Shrinkage halves the correlation of a word used by this many businesses, downweighting proper names.
_PRIOR_BUSINESSES = 10

# Target number of words per task for counting and clustering, regardless of table size.
_WORDS_PER_TASK = 2**21


def review_topics(reviews: DataFrame, n_topics: int = 10, seed: int = 7) -> DataFrame:
    """Return each ``topic`` with its top ``terms``, review count, review share and mean stars.

    Reviews are clustered by the cosine similarity of their weighted word vectors, using every
    review in each iteration. No words are dropped; each is weighted by its inverse document
    frequency and within-business correlation, which separates topical words from generic phrasing.
    Reviews with no words, or with only the null-text placeholder, get a null topic.
    """
    text = nullif("text", lit(NULL_TEXT))
    tokenized = reviews.select(
        "business_id", "stars", array_distinct(extract_words(text)).alias("words")
    )
    tokenized = materialize(tokenized, "review-words")
    documents = tokenized.filter(size("words") > 0)
    empty_reviews = tokenized.filter(size("words") == 0)
    topics = empty_reviews.select("stars", lit(None).cast("int").alias("topic"))
    terms = [""]
    if n_documents := documents.count():
        clustered, terms = _cluster_reviews(
            documents, _compute_word_weights(documents, n_documents), n_topics, seed
        )
        topics = topics.union(clustered)
    return topics.groupBy("topic", get(lit(terms), "topic").alias("terms")).agg(
        count("*").alias("n_reviews"),
        (count("*") / tokenized.count()).alias("share"),
        avg("stars").alias("avg_stars"),
    )


def _hash_bucket(word: Column | str) -> Column:
    """Return the ``HashingTF`` bucket of a word's hash.

    Words are pre-hashed because ``HashingTF`` matches the SQL hash for numbers but not strings.
    """
    return pmod(F.hash(F.hash(word)), _WORD_BUCKETS).alias("bucket")


def _tasks_needed(documents: DataFrame) -> int:
    return 1 + documents.agg(F.sum(size("words"))).first()[0] // _WORDS_PER_TASK


def _compute_word_weights(documents: DataFrame, n_documents: int) -> np.ndarray:
    """Compute each bucket's inverse document frequency times its within-business correlation."""
    term_count = col("count")
    review_count = col("size")
    business_terms = _count_terms_per_business(documents)
    doc_freq = least(F.sum(term_count), lit(n_documents)) / (n_documents + 1)
    recurrence = F.sum(
        try_divide(term_count * (term_count - 1.0), review_count - 1)
    ) / F.sum(term_count)
    shrinkage = count("*") / (count("*") + _PRIOR_BUSINESSES)
    correlation = greatest(
        shrinkage * (recurrence - doc_freq) / (1 - doc_freq), lit(_MIN_CORRELATION)
    )
    bucket_weights = (
        business_terms.groupBy("bucket")
        .agg((-log(doc_freq) * correlation).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(_WORD_BUCKETS)
    weights[bucket_weights["bucket"].to_numpy()] = bucket_weights["weight"].to_numpy()
    return weights


def _count_terms_per_business(documents: DataFrame) -> DataFrame:
    """Return the term ``count`` per business and ``bucket``, with the review count as ``size``.

    The result has nearly one row per word, too many to shuffle when they span several tasks. In
    that case, reviews are repartitioned by business before their arrays are exploded. Businesses
    too large for one task skip the repartition, since their words aggregate to relatively few rows.
    """
    n_tasks = _tasks_needed(documents)
    if n_tasks == 1:
        return _count_terms_without_repartition(documents)
    business_id = col("business_id")
    n_words = F.sum(size("words"))
    word_totals = documents.groupBy(business_id.alias("large_id")).agg(
        n_words.alias("n_words")
    )
    large_businesses = materialize(
        word_totals.filter(col("n_words") > _WORDS_PER_TASK), "large-businesses"
    )
    small_business_docs, large_business_docs = (
        documents.join(
            broadcast(large_businesses), business_id.eqNullSafe(col("large_id")), how
        )
        for how in ("left_anti", "left_semi")
    )
    n_tasks = max(n_tasks, documents.sparkSession.sparkContext.defaultParallelism)
    return _count_terms_with_repartition(small_business_docs, n_tasks).unionByName(
        _count_terms_without_repartition(large_business_docs)
    )


def _count_terms_without_repartition(documents: DataFrame) -> DataFrame:
    return (
        documents.select("business_id", explode("words").alias("word"))
        .groupBy("business_id", _hash_bucket("word"))
        .count()
        .join(
            documents.groupBy("business_id").agg(count("*").alias("size")),
            "business_id",
            "left",
        )
    )


def _count_terms_with_repartition(documents: DataFrame, n_tasks: int) -> DataFrame:
    business_id = col("business_id")
    # Reviews with a null business ID get a null size, so they contribute no recurrence.
    review_count = when(
        business_id.isNotNull(), count("*").over(Window.partitionBy(business_id))
    )
    return (
        documents.select(business_id, transform("words", _hash_bucket).alias("buckets"))
        .repartition(n_tasks, business_id)
        .withColumn("size", review_count)
        .select(business_id, "size", explode("buckets").alias("bucket"))
        .groupBy(business_id, "size", "bucket")
        .count()
    )


def _cluster_reviews(
    documents: DataFrame, weights: np.ndarray, n_topics: int, seed: int
) -> tuple[DataFrame, list[str]]:
    """Return the ``stars`` and ``topic`` of each review, and the top terms of each topic."""
    hashing_tf = HashingTF(
        numFeatures=_WORD_BUCKETS, inputCol="hashes", outputCol="buckets"
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="buckets", outputCol="features"
    )
    hashed = documents.withColumn(
        "hashes", transform("words", lambda word: F.hash(word))
    )
    vectors = scaler.transform(hashing_tf.transform(hashed))
    model = KMeans(
        k=n_topics,
        maxIter=_MAX_ITERATIONS,
        distanceMeasure="cosine",
        predictionCol="topic",
        seed=seed,
    ).fit(scaler.transform(hashing_tf.transform(_repartition_if_large(hashed))))
    top_buckets = [
        [
            bucket
            for bucket in np.argsort(-centroid)[:_N_TOP_TERMS].tolist()
            if centroid[bucket] > 0
        ]
        for centroid in model.clusterCenters()
    ]
    word_by_bucket = _get_most_frequent_words(
        documents, {bucket for buckets in top_buckets for bucket in buckets}
    )
    terms = [
        ", ".join(word_by_bucket[bucket] for bucket in buckets)
        for buckets in top_buckets
    ]
    return model.transform(vectors).select("stars", "topic"), terms


def _repartition_if_large(hashed: DataFrame) -> DataFrame:
    """Select ``hashes``, repartitioning if the partitions would be too large for training."""
    hashes = hashed.select("hashes")
    n_tasks = _tasks_needed(hashed)
    if n_tasks <= hashes.rdd.getNumPartitions():
        return hashes
    # KMeans zips two evaluations of its input, so row order must be deterministic after the shuffle.
    return hashes.repartition(n_tasks).sortWithinPartitions("hashes")


def _get_most_frequent_words(documents: DataFrame, buckets: set[int]) -> dict[int, str]:
    words = documents.select(explode("words").alias("word")).filter(
        _hash_bucket("word").isin(buckets)
    )
    counts = words.groupBy("word").count()
    most_frequent = max_by("word", struct("count", "word"))
    return dict(counts.groupBy(_hash_bucket("word")).agg(most_frequent).collect())
