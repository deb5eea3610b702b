"""Business ratings adjusted for reviewer bias and small sample sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from starsieve.operators.caching import cached
from starsieve.operators.skew import HotKeys, lookup_join
from starsieve.sources.storage import materialize

# Checkpoint the biases at this interval to keep query plans short and recovery cheap.
_ITERATIONS_PER_CHECKPOINT = 3


def bias_adjusted_ratings(
    reviews: DataFrame, n_iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return each business's raw mean and adjusted rating (global mean plus business bias).

    A rating from 1 to 5 is modelled as the global mean plus a business bias plus a user bias.
    Each iteration fits the business biases and then the user biases, shrinking both toward zero
    as if there were ``damping`` additional neutral ratings.
    """
    valid_reviews = reviews.filter(col("stars").between(1, 5)).select(
        "user_id", "business_id", "stars"
    )
    user_ids = _assign_numeric_ids(valid_reviews, "user")
    business_ids = _assign_numeric_ids(valid_reviews, "business")
    indexed = valid_reviews
    for id_mapping, key in ((user_ids, "user_id"), (business_ids, "business_id")):
        indexed = lookup_join(
            indexed, id_mapping, key, hot=HotKeys.find(valid_reviews, key)
        )
    pairs = indexed.groupBy("user", "business").agg(
        count("*").alias("n"), F.sum("stars").alias("stars")
    )
    ratings = _fit_biases(materialize(pairs, "pairs"), n_iterations, damping)
    return business_ids.join(ratings, "business").drop("business")


def _assign_numeric_ids(reviews: DataFrame, entity: str) -> DataFrame:
    """Map each ID to a numeric surrogate key, which joins and aggregates much faster than text."""
    ids = reviews.select(f"{entity}_id").distinct()
    return materialize(ids.withColumn(entity, monotonically_increasing_id()), "numbers")


def _fit_biases(pairs: DataFrame, n_iterations: int, damping: float) -> DataFrame:
    """Fit the biases from the count ``n`` and sum of ``stars`` per user-business pair.

    The pairs are partitioned once by user and once by business, with hot keys salted, so each
    iteration shuffles only partial sums and biases.
    """
    n_pairs, mean = pairs.agg(count("*"), F.sum("stars") / F.sum("n")).first()
    global_mean = lit(mean).cast("double")
    residual = col("stars") - col("n") * (global_mean + col("effect"))
    bias = F.sum(residual) / (F.sum("n") + damping)

    hot_users, hot_businesses = (
        HotKeys.find(pairs, key, n_pairs) for key in ("user", "business")
    )
    by_user = hot_users.scatter(pairs, col("business")).repartition(
        *hot_users.join_keys
    )
    by_business = hot_businesses.scatter(pairs, col("user")).repartition(
        *hot_businesses.join_keys
    )

    def update_biases(
        with_bias: DataFrame,
        hot_keys: HotKeys,
        partitioned: DataFrame,
        checkpoint: bool,
    ) -> DataFrame:
        """Fit one side's biases with the other's fixed, and join them to the partitioned pairs."""
        biases = with_bias.groupBy(hot_keys.key).agg(bias.alias("effect"))
        if checkpoint:
            biases = materialize(biases, "effects")
        return partitioned.join(
            hot_keys.replicate(biases).hint("shuffle_hash"), hot_keys.join_keys
        )

    with cached(by_user), cached(by_business):
        with_bias = pairs.withColumn("effect", lit(0.0))
        for iteration in range(1, n_iterations):
            with_bias = update_biases(
                with_bias, hot_businesses, by_business, checkpoint=False
            )
            with_bias = update_biases(
                with_bias,
                hot_users,
                by_user,
                checkpoint=iteration % _ITERATIONS_PER_CHECKPOINT == 0,
            )
        ratings = with_bias.groupBy("business").agg(
            F.sum("n").alias("n_reviews"),
            (F.sum("stars") / F.sum("n")).alias("avg_stars"),
            (global_mean + bias).alias("adjusted_stars"),
        )
        return materialize(ratings, "ratings")
