"""Recommend businesses to each reviewer based on user-business interactions.

Users are clustered into communities (*circles*) that review the same places, usually by location
or interest. A business's score for a user is its share of their community's reviews, smoothed
toward its global popularity. Community members share one ranking, so each user's exact top
businesses are found without a user-business cross join or a self-join of a user's reviews.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    row_number,
    struct,
)

from starsieve.operators.ranking import rank_order, rank_in_groups, explode_ranks
from starsieve.operators.skew import HotKeys, lookup_join, with_group_aggregate
from starsieve.sources.storage import materialize

_USER, _BUSINESS = "user_id", "business_id"

# The global popularity prior weighs as much as this many reviews from a user's community.
PRIOR_VISITS = 100.0


class VisitGraph:
    """Bipartite graph of distinct user-business pairs, with the degree of both endpoints."""

    def __init__(self, reviews: DataFrame):
        visits = materialize(reviews.select(_USER, _BUSINESS).distinct(), "pairs")
        self.size = visits.count()
        self._hot = {
            key: HotKeys.find(visits, key, self.size) for key in (_USER, _BUSINESS)
        }
        for key, hot_keys in self._hot.items():
            visits = with_group_aggregate(visits, hot_keys, count("*"), f"{key}_visits")
        self.visits = materialize(visits, "visits")

    def user_circles(self, n_iterations: int = 1) -> DataFrame:
        """Return each user's ``n_visits``, community (``circle``) and its total ``circle_visits``.

        Uses label propagation. Each user's initial label is the most popular business they
        reviewed. Each iteration propagates labels from users to businesses and back.
        """
        most_popular = F.max(struct(f"{_BUSINESS}_visits", _BUSINESS))[_BUSINESS]
        initial_labels = self.visits.groupBy(_USER).agg(
            most_popular.alias("circle"), count("*").alias("n_visits")
        )
        users = _with_circle_visits(initial_labels)
        for _ in range(n_iterations):
            users = self._follow(
                self._follow(users, _USER, _BUSINESS), _BUSINESS, _USER
            )
        return users

    def visits_with(self, members: DataFrame, key: str) -> DataFrame:
        return lookup_join(self.visits, members, key, hot=self._hot[key])

    def _follow(
        self, members: DataFrame, source_key: str, target_key: str
    ) -> DataFrame:
        """Assign each target node to the community that maximizes observed minus expected edges."""
        n_visits = col(f"{target_key}_visits").alias("n_visits")
        grouped = self.visits_with(members, source_key).groupBy(
            target_key, n_visits, "circle", "circle_visits"
        )
        excess_visits = col("count") - col("n_visits") * (
            col("circle_visits") / self.size
        )
        best_community = F.max(struct(excess_visits, "circle"))["circle"].alias(
            "circle"
        )
        return _with_circle_visits(
            grouped.count().groupBy(target_key, "n_visits").agg(best_community)
        )


def recommend_businesses(reviews: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` highest-scoring businesses that each user has not reviewed."""
    graph = VisitGraph(reviews)
    return rank_unreviewed_businesses(graph, graph.user_circles(), top_k)


def rank_unreviewed_businesses(
    graph: VisitGraph, users: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's top unreviewed businesses, given the community assignments.

    For a user with n reviews, only the first ``top_k + n`` entries of two rankings are needed:
    their community's, and the global one for businesses that the community never reviewed.
    """
    prior = col(f"{_BUSINESS}_visits") * PRIOR_VISITS / graph.size
    community_key = concat(lit("circle "), "circle")
    global_key = lit("overall")
    community_weights = (
        graph.visits_with(users, _USER)
        .groupBy(community_key.alias("list"), _BUSINESS)
        .agg((count("*") + F.max(prior)).alias("weight"))
    )
    global_weights = graph.visits.groupBy(global_key.alias("list"), _BUSINESS).agg(
        F.max(prior).alias("weight")
    )
    join_key = concat_ws(" ", "rank", "list").alias("slot")
    weights = materialize(community_weights.unionByName(global_weights), "lists")
    ranked = rank_in_groups(weights, "list", "weight", _BUSINESS).select(
        join_key, _BUSINESS, "weight"
    )

    user_lists = users.withColumn("list", explode(array(community_key, global_key)))
    candidate_ranks = explode_ranks(user_lists, col("n_visits") + top_k).select(
        _USER, "circle_visits", join_key
    )
    score = col("weight") / (col("circle_visits") + PRIOR_VISITS)
    user_window = Window.partitionBy(_USER).orderBy(*rank_order("score", _BUSINESS))
    return (
        lookup_join(candidate_ranks, ranked, "slot")
        .groupBy(_USER, _BUSINESS)
        .agg(F.max(score).alias("score"))
        .join(graph.visits, [_USER, _BUSINESS], "left_anti")
        .select(
            _USER, row_number().over(user_window).alias("position"), _BUSINESS, "score"
        )
        .filter(col("position") <= top_k)
    )


def _with_circle_visits(members: DataFrame) -> DataFrame:
    members = materialize(members, "circles")
    hot_keys = HotKeys.find(members, "circle")
    return with_group_aggregate(members, hot_keys, F.sum("n_visits"), "circle_visits")
