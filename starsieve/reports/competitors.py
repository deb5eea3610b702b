"""Nearest-neighbour search for businesses that share a category."""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    count,
    explode,
    floor,
    least,
    lit,
    radians,
    row_number,
    sin,
    sqrt,
    struct,
    xxhash64,
)

from starsieve.functions.listings import distinct_categories, has_valid_coordinates
from starsieve.operators.skew import lookup_join
from starsieve.operators.versions import get_latest_businesses
from starsieve.sources.storage import materialize

EARTH_RADIUS_M = 6_371_000

# The search radius grows by this factor on each iteration.
_RADIUS_GROWTH_FACTOR = 8


def nearest_competitors(
    businesses: DataFrame, n: int = 5, max_distance_m: int = 5000
) -> DataFrame:
    """Return up to ``n`` same-category competitors per geolocated business, ranked by distance.

    Great-circle distances are rounded to metres, and ties are broken by id. Coordinates of (0, 0)
    are treated as missing. The radius starts at a few metres and expands only for businesses with
    fewer than ``n`` matches, which avoids generating all pairs in dense areas.
    """
    latest = get_latest_businesses(
        businesses, "latitude", "longitude", "stars", "categories"
    )
    geolocated = latest.filter(
        has_valid_coordinates() & ((col("latitude") != 0) | (col("longitude") != 0))
    )
    exploded = geolocated.withColumn("category", explode(distinct_categories())).drop(
        "categories"
    )
    query_points = materialize(exploded, "offers")

    # Only the first n + 1 listings per category and location can be among any business's nearest n.
    location_window = Window.partitionBy("category", "latitude", "longitude").orderBy(
        "business_id"
    )
    pruned = query_points.withColumn("nth", row_number().over(location_window)).filter(
        col("nth") <= n + 1
    )
    candidates = materialize(pruned.drop("nth"), "rivals")

    results = []
    for exponent in range(
        int(math.log(max(max_distance_m / 2, 1), _RADIUS_GROWTH_FACTOR)), 0, -1
    ):
        nearest = _find_nearest_within(
            query_points,
            candidates,
            n,
            max_distance_m // _RADIUS_GROWTH_FACTOR**exponent,
        )
        n_found = count("*").over(Window.partitionBy("business_id"))
        complete = (
            nearest.withColumn("n_found", n_found)
            .filter(col("n_found") == n)
            .drop("n_found")
        )
        results.append(materialize(complete, "competitors"))
        query_points = query_points.join(results[-1], "business_id", "left_anti")
    return reduce(
        DataFrame.union,
        results,
        _find_nearest_within(query_points, candidates, n, max_distance_m),
    )


def _find_nearest_within(
    query_points: DataFrame, candidates: DataFrame, n: int, radius_m: int
) -> DataFrame:
    """Find up to ``n`` nearest candidates within ``radius_m`` of each query point.

    A 3D grid avoids special cases at the poles and the antimeridian. Each point probes 8 cells.
    """
    axes = [axis / (2 * radius_m + 2) for axis in _cartesian_coordinates()]

    def hash_cell(*offsets: float) -> Column:
        return xxhash64(
            "category", *(floor(axis + offset) for axis, offset in zip(axes, offsets))
        )

    nearby_cells = array(
        *(hash_cell(*offsets) for offsets in product((-0.5, 0.5), repeat=3))
    )
    candidates_by_cell = candidates.select(
        hash_cell(0, 0, 0).alias("cube"), struct("*").alias("rival")
    )
    joined = lookup_join(
        query_points.withColumn("cube", explode(nearby_cells)),
        candidates_by_cell,
        "cube",
    )
    pairs = joined.filter(
        "category = rival.category AND business_id != rival.business_id"
    ).select(
        "business_id",
        col("rival.business_id").alias("competitor_id"),
        _distance_m(col("rival")).alias("distance_m"),
        "stars",
        col("rival.stars").alias("competitor_stars"),
    )
    distance_window = Window.partitionBy("business_id").orderBy(
        "distance_m", "competitor_id"
    )
    return (
        pairs.filter(col("distance_m") <= radius_m)
        .distinct()
        .select(
            "business_id",
            row_number().over(distance_window).alias("position"),
            *pairs.columns[1:],
        )
        .filter(col("position") <= n)
    )


def _cartesian_coordinates() -> list[Column]:
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return [
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_M * sin(latitude),
    ]


def _distance_m(other: Column) -> Column:
    lat_term, lon_term = (
        sin(radians(other[c] - col(c)) / 2) ** 2 for c in ("latitude", "longitude")
    )
    haversine = (
        lat_term + cos(radians("latitude")) * cos(radians(other["latitude"])) * lon_term
    )
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return F.round(EARTH_RADIUS_M * central_angle).cast("bigint")
