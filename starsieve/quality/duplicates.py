"""Detect duplicate listings of the same business under different ids."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    when,
)

from starsieve.operators.components import connected_components
from starsieve.operators.skew import HotKeys, with_group_aggregate
from starsieve.operators.versions import get_latest_businesses
from starsieve.sources.storage import materialize


def duplicate_listing_clusters(businesses: DataFrame) -> DataFrame:
    """Return each business with the minimum id and the size of its duplicate cluster.

    Listings match when they agree on any two of name, address with city, and coordinates. Clusters
    are the connected components of those matches. Listings that share a pair of match keys are
    linked only to the one with the minimum id, so the edge count is linear rather than quadratic.
    """
    latest = get_latest_businesses(
        businesses, "name", "address", "city", "latitude", "longitude"
    )
    pair_hashes = [
        unhex(sha2(concat(*pair), 256)) for pair in combinations(_build_match_keys(), 2)
    ]
    listings = materialize(
        latest.select("business_id", array(*pair_hashes).alias("pairs")), "traits"
    )

    keyed = listings.select("business_id", explode("pairs").alias("pair")).dropna()
    edges = with_group_aggregate(
        keyed, HotKeys.find(keyed, "pair"), F.min("business_id"), "first"
    )
    members = connected_components(edges.select("business_id", "first"))
    members = members.toDF("business_id", "cluster_id")

    roots = members.select(
        col("cluster_id").alias("business_id"), "cluster_id"
    ).distinct()
    hot_keys = HotKeys.find(members, "cluster_id")
    clustered = with_group_aggregate(
        members.unionByName(roots), hot_keys, count("*"), "cluster_size"
    )
    return listings.join(clustered, "business_id", "left").select(
        "business_id",
        coalesce("cluster_id", "business_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_match_keys() -> list[Column]:
    """Build JSON match keys for name, address and coordinates, each null if unusable."""
    name, address, city = (
        lower(trim(column)) for column in ("name", "address", "city")
    )
    # Adding zero normalizes -0.0 to 0.0, so equal coordinates produce the same key.
    latitude = col("latitude") + 0.0
    longitude = col("longitude") + 0.0
    has_coordinates = F.abs(latitude) + F.abs(longitude) > 0

    def build_key(is_usable: Column, **parts: Column) -> Column:
        return when(is_usable, to_json(struct(*(c.alias(n) for n, c in parts.items()))))

    return [
        build_key(name != "", name=name),
        build_key((address != "") & (city != ""), address=address, city=city),
        build_key(has_coordinates, latitude=latitude, longitude=longitude),
    ]
