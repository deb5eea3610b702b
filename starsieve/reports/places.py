"""Geographic reports for the map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from starsieve.functions.listings import grid_cell, has_valid_coordinates
from starsieve.functions.measures import partial_means, pooled_mean, total
from starsieve.operators.components import connected_components
from starsieve.operators.skew import lookup_join
from starsieve.operators.versions import get_latest_businesses
from starsieve.reports.panels import VOTES
from starsieve.sources.storage import materialize

# Adjacency is symmetric, so only four of a grid cell's eight neighbors need an offset.
_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def geo_review_metrics(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count businesses, reviews and unique reviewers and average stars and votes by state/city."""
    metric_cols = ("stars", *VOTES)
    locations = get_latest_businesses(businesses, "state", "city")
    per_reviewer = (
        lookup_join(
            reviews.select("business_id", "user_id", *metric_cols),
            locations,
            "business_id",
        )
        .groupBy("state", "city", "user_id")
        .agg(count("*").alias("n_reviews"), *partial_means(*metric_cols))
    )
    return (
        per_reviewer.unionByName(locations, allowMissingColumns=True)
        .groupBy("state", "city")
        .agg(
            count("business_id").alias("n_businesses"),
            total("n_reviews").alias("n_reviews"),
            count("user_id").alias("n_reviewers"),
            *(pooled_mean(name).alias(f"avg_{name}") for name in metric_cols),
        )
    )


def geo_grid_density(
    businesses: DataFrame, resolutions: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Aggregate businesses per non-empty grid cell at each resolution (``cells_per_degree``)."""
    listings = get_latest_businesses(
        businesses, "latitude", "longitude", "stars", "is_open"
    )
    return (
        listings.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .groupBy("cells_per_degree", *grid_cell(col("cells_per_degree")))
        .agg(
            count("*").alias("n_businesses"),
            count_if(col("is_open") == 1).alias("n_open"),
            avg("stars").alias("avg_stars"),
        )
    )


def map_market_areas(businesses: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Cluster non-empty grid cells that share a side or corner into market areas.

    Each area is identified by its smallest business ID. The graph's nodes are cells, so its size
    is bounded by the grid rather than by the number of businesses.
    """
    coordinate_cols = ("latitude", "longitude")
    cell_stats = (
        get_latest_businesses(businesses, *coordinate_cols)
        .filter(has_valid_coordinates())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(
            F.min("business_id").alias("node"),
            count("*").alias("n_businesses"),
            *partial_means(*coordinate_cols),
        )
    )
    cells = materialize(cell_stats, "cells")
    neighbor_coords = [
        struct(
            (col("cell_y") + dy).alias("cell_y"), (col("cell_x") + dx).alias("cell_x")
        )
        for dy, dx in _NEIGHBOR_OFFSETS
    ]
    neighbors = cells.select(
        col("node").alias("neighbour"), inline(array(*neighbor_coords))
    )
    edges = cells.join(neighbors, ["cell_y", "cell_x"]).select("node", "neighbour")
    return (
        cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("area_id"))
        .agg(
            count("*").alias("n_cells"),
            total("n_businesses").alias("n_businesses"),
            *(pooled_mean(name).alias(f"avg_{name}") for name in coordinate_cols),
        )
    )
