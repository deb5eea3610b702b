"""Tests for operators on skewed data, where one key accounts for a third of the rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, when

from starsieve.operators.components import connected_components
from starsieve.operators.ranking import rank_order, rank_in_groups, explode_ranks
from starsieve.operators.skew import SALT, HotKeys, lookup_join, with_group_aggregate
from tests.support.compare import assert_rows, find_connected_components, collect_rows


@pytest.fixture(scope="module")
def facts(spark):
    """Return 90,000 rows, a third with the same hot key and a few with a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") > 9, (col("id") % 500).cast("string")
    )
    return spark.range(90_000, numPartitions=16).withColumn("key", key)


def test_detects_only_hot_key(facts):
    assert HotKeys.find(facts, "key").values == ("hot",)
    assert HotKeys.find(facts.filter("key != 'hot'"), "key").values == ()
    assert HotKeys.find(facts.limit(100), "key").values == ()


def test_salting_distributes_hot_key_evenly(facts):
    salted_df = HotKeys.find(facts, "key").scatter(facts, col("id"))
    assert salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] < 3_000


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("known", [["hot", "7", "7", "unused"], ["7"]])
def test_salted_join_matches_unsalted_join(spark, facts, how, known):
    lookup = spark.createDataFrame(list(enumerate(known)), "value int, key string")
    assert_rows(
        lookup_join(facts, lookup, "key", how),
        collect_rows(facts.join(lookup, "key", how)),
    )


def test_group_aggregate_matches_window_aggregate(facts):
    result = with_group_aggregate(
        facts, HotKeys.find(facts, "key"), F.sum("id"), "total"
    )
    expected = facts.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_rows(result, collect_rows(expected))


def test_rank_in_groups_matches_row_number(facts):
    scored_df = facts.dropna().withColumn("score", (col("id") % 7) / 2)
    rank = row_number().over(
        Window.partitionBy("key").orderBy(*rank_order("score", "id"))
    )
    expected = scored_df.select("id", rank.cast("bigint").alias("rank"))
    assert_rows(
        rank_in_groups(scored_df, "key", "score", "id").select("id", "rank"),
        collect_rows(expected),
    )


def test_explode_ranks_splits_large_range_across_partitions(spark):
    ranks = explode_ranks(spark.createDataFrame([(1,), (80_001,)], "n int"), col("n"))
    assert_rows(ranks, [(n, rank) for n in (1, 80_001) for rank in range(1, n + 1)])
    assert (
        ranks.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 30_000
    )


def test_long_chain_is_single_component(spark):
    chain = spark.range(300).select("id", (col("id") + 1).alias("next"))
    assert_rows(connected_components(chain), [(node, 0) for node in range(1, 301)])


def test_star_graph_with_max_id_hub_is_single_component(spark):
    star = spark.range(30_000).withColumn("hub", lit(30_000).cast("bigint"))
    assert_rows(connected_components(star), [(node, 0) for node in range(1, 30_001)])


@pytest.mark.parametrize("seed", range(3))
def test_connected_components_match_reference_on_random_graph(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)] + [
        (3, 3),
        (4, None),
    ]
    edge_set = set(edges)
    components = find_connected_components(
        range(150), lambda a, b: (a, b) in edge_set or (b, a) in edge_set
    )
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )
