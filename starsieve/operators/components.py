"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and the number of iterations is logarithmic in the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from starsieve.operators.skew import HotKeys, with_group_aggregate
from starsieve.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable from it.

    ``edges`` must have two columns of the same orderable type. Only nodes connected to a smaller
    node are returned; every other node is the root of its own component.
    """
    links = edges.select(
        greatest(*edges.columns).alias("high"),
        least(*edges.columns).alias("low"),
        lit(True).alias("moved"),
    )
    links = links.filter(col("high") != col("low")).distinct()
    while True:
        links = materialize(links, "links")
        n_links, any_changed = links.agg(count("*"), F.max("moved")).first()
        if not any_changed:
            return links.select(
                col("high").alias("node"), col("low").alias("component")
            )
        neighbours = _symmetrize_edges(links)
        hot_keys = HotKeys.find(neighbours, "node", 2 * n_links)
        links = _small_star(_large_star(neighbours, hot_keys), hot_keys)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "other")
    )


def _large_star(neighbours: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = with_group_aggregate(
        neighbours, hot_keys, F.min("other"), "smallest"
    )
    return with_min_neighbour.filter(col("other") > col("node")).select(
        col("other").alias("node"),
        least("node", "smallest").alias("other"),
        (col("smallest") < col("node")).alias("moved"),
    )


def _small_star(smaller_neighbours: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_aggregate(
        smaller_neighbours, hot_keys, F.min("other"), "smallest"
    )
    is_min_neighbour = col("other") == col("smallest")
    edges = with_min_neighbour.select(
        when(is_min_neighbour, col("node")).otherwise(col("other")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
