"""Reports on reviewer engagement and on nested business attributes and opening hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    pmod,
    split,
    when,
)

from starsieve.functions.measures import partial_means, pooled_mean, total
from starsieve.functions.times import period_start
from starsieve.operators.versions import get_latest_businesses
from starsieve.reports.panels import VOTES

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Maps each amenity to the path of its nested boolean column.
AMENITIES = {
    "take_out": "attributes.RestaurantsTakeOut",
    "garage": "attributes.BusinessParking.garage",
    "street": "attributes.BusinessParking.street",
    "validated": "attributes.BusinessParking.validated",
    "lot": "attributes.BusinessParking.lot",
    "valet": "attributes.BusinessParking.valet",
}

_MINUTES_PER_DAY = 24 * 60
_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]"


def reviewer_engagement(reviews: DataFrame) -> DataFrame:
    """Compute activity counts, active period, and average stars and votes for each user."""
    return reviews.groupBy("user_id").agg(
        count("*").alias("n_reviews"),
        count_distinct("business_id").alias("n_businesses"),
        count_distinct(period_start("date", "month")).alias("n_active_months"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(avg(name).alias(f"avg_{name}") for name in ("stars", *VOTES)),
    )


def amenity_breakdown(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate businesses and their review ratings by amenity and answer (yes, no or unknown)."""
    review_stats = reviews.groupBy("business_id").agg(
        count("*").alias("n_reviews"), *partial_means("stars")
    )
    listings = get_latest_businesses(businesses, "attributes").join(
        review_stats, "business_id", "left"
    )
    flags = [col(path).alias(amenity) for amenity, path in AMENITIES.items()]
    answer = when(col("flag"), "yes").when(~col("flag"), "no").otherwise("unknown")
    return (
        listings.unpivot(review_stats.columns, flags, "amenity", "flag")
        .groupBy("amenity", answer.alias("answer"))
        .agg(
            count("*").alias("n_businesses"),
            total("n_reviews").alias("n_reviews"),
            pooled_mean("stars").alias("avg_review_stars"),
        )
    )


def opening_hours_profile(businesses: DataFrame) -> DataFrame:
    """Count listed, invalid and 24-hour entries and average minutes open by state and weekday."""
    hours = get_latest_businesses(businesses, "state", "hours").select(
        "state", "hours.*"
    )
    return (
        hours.unpivot("state", list(WEEKDAYS), "weekday", "entry")
        .withColumn("minutes", _minutes_open(col("entry")))
        .groupBy("state", "weekday")
        .agg(
            count("entry").alias("n_listed"),
            (count("entry") - count("minutes")).alias("n_unreadable"),
            count_if(col("minutes") == _MINUTES_PER_DAY).alias("n_all_day"),
            avg("minutes").alias("avg_minutes"),
        )
    )


def _minutes_open(time_range: Column) -> Column:
    """Return the minutes in a range like ``18:0-2:0`` (may cross midnight), or null if invalid."""
    parts = split(time_range, "[:-]").cast("array<int>")
    minutes = (parts[2] - parts[0]) * 60 + parts[3] - parts[1]
    return when(
        time_range.rlike(rf"\A{_TIME_PATTERN}-{_TIME_PATTERN}\z"),
        pmod(minutes - 1, _MINUTES_PER_DAY) + 1,
    )
