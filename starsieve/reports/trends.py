"""Time series reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    explode,
    isnotnull,
    last,
    lit,
    month,
    months_between,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    year,
)
from pyspark.sql.window import WindowSpec

from starsieve.functions.listings import distinct_categories
from starsieve.functions.measures import partial_means, pooled_mean, total
from starsieve.functions.times import (
    MICROS_PER_HOUR,
    period_start,
    to_wall_clock_micros,
)
from starsieve.operators.skew import HotKeys
from starsieve.operators.versions import get_latest_businesses
from starsieve.sources.storage import materialize

# Generate the date spine in chunks of this many days, so no single row holds the whole range.
_CALENDAR_CHUNK_DAYS = 1000


def category_review_trend(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute review count and average stars per category and month, with prior-year values."""
    monthly = reviews.groupBy(
        "business_id", period_start("date", "month").alias("month")
    ).agg(count("*").alias("n_reviews"), *partial_means("stars"))
    trend = (
        monthly.join(get_latest_businesses(businesses, "categories"), "business_id")
        .withColumn("category", explode(distinct_categories()))
        .groupBy("category", "month")
        .agg(
            total("n_reviews").alias("n_reviews"),
            pooled_mean("stars").alias("avg_stars"),
        )
    )
    month_index = year("month") * 12 + month("month")
    prior_year_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-12, -12)
    )
    return trend.select(
        "*",
        coalesce(F.max("n_reviews").over(prior_year_window), lit(0)).alias(
            "prior_n_reviews"
        ),
        F.max("avg_stars").over(prior_year_window).alias("prior_avg_stars"),
    )


def review_trend_rolling(
    reviews: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Build a gap-filled daily series of count and average stars over trailing ``window_days``.

    Each day's sums are exploded to every day whose window includes them, avoiding a global sort.
    """
    by_day = reviews.groupBy(period_start("date", "day").alias("day"))
    daily = materialize(
        by_day.agg(count("*").alias("n"), *partial_means("stars")), "daily"
    )
    first_day, last_day = (
        daily.select(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    chunk_offsets = sequence(
        lit(0), date_diff(last_day, "day"), lit(_CALENDAR_CHUNK_DAYS)
    )
    offset = col("offset")
    date_spine = (
        daily.filter(col("day") == first_day)
        .withColumn("offset", explode(chunk_offsets))
        .withColumn(
            "offset", explode(sequence(offset, offset + _CALENDAR_CHUNK_DAYS - 1))
        )
        .select(date_add("day", offset).alias("day"))
    )
    exploded = daily.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    metrics = [total(when(col("age") == 0, col("n"))).alias("n_reviews")]
    for days in window_days:
        n_reviews, sum_stars, n_stars = (
            when(col("age") < days, col(name)) for name in ("n", "sum_stars", "n_stars")
        )
        metrics.append(total(n_reviews).alias(f"n_{days}d"))
        metrics.append(
            try_divide(F.sum(sum_stars), F.sum(n_stars)).alias(f"avg_stars_{days}d")
        )
    return (
        exploded.withColumn("day", date_add("day", "age"))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(*metrics)
        .filter(col("day") <= last_day)
    )


def business_rating_history(reviews: DataFrame, recent_days: int = 90) -> DataFrame:
    """Compute cumulative and trailing review count and average stars per business and review date.

    Trailing metrics are the current running sums minus those ``recent_days`` earlier.

    A hot business would not fit in one window partition, so it is salted into buckets (``lane``)
    by hour modulo ``recent_days``. Timestamps ``recent_days`` apart therefore share a bucket. The
    other buckets' contribution to the running sums is computed from hourly totals and inserted as
    an offset row at the start of each hour.
    """
    lookback_micros = recent_days * 24 * MICROS_PER_HOUR
    hot_keys = HotKeys.find(reviews, "business_id")
    event_micros = to_wall_clock_micros(col("date"))
    hour = event_micros - pmod(event_micros, MICROS_PER_HOUR)
    bucket = when(hot_keys.contain_row(), pmod(hour, lookback_micros)).alias("lane")
    # Use exact decimal sums, or one extreme rating would corrupt every later difference.
    aggs = [
        count("*").alias("n"),
        F.sum(col("stars").cast("decimal(19,0)")).alias("stars"),
    ]

    business_sums = _running_sums(
        Window.partitionBy("business_id").orderBy("tick"), lookback_micros
    )
    bucket_window = Window.partitionBy("business_id", "lane").orderBy("tick")
    bucket_sums = _running_sums(bucket_window, lookback_micros)

    by_hour = reviews.filter(hot_keys.contain_row()).groupBy(
        "business_id", bucket, hour.alias("tick")
    )
    offsets = struct(
        *((business_sums[name] - bucket_sums[name]).alias(name) for name in bucket_sums)
    )
    offset_rows = by_hour.agg(*aggs).select(
        "business_id", "lane", "tick", offsets.alias("elsewhere")
    )
    per_timestamp = reviews.groupBy("business_id", "date").agg(*aggs)

    running_totals = (
        per_timestamp.select("*", bucket, event_micros.alias("tick"))
        .unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(
            {**bucket_sums, "elsewhere": last("elsewhere", True).over(bucket_window)}
        )
        .filter(isnotnull("n"))
    )
    n_to_date, stars_to_date, n_lagged, stars_lagged = (
        col(name) + coalesce(col("elsewhere")[name], lit(0)) for name in bucket_sums
    )
    recent_stars = (stars_to_date - stars_lagged).cast("double")
    return running_totals.select(
        "business_id",
        "date",
        n_to_date.alias("n_to_date"),
        (stars_to_date.cast("double") / n_to_date).alias("avg_to_date"),
        (n_to_date - n_lagged).alias(f"n_{recent_days}d"),
        try_divide(recent_stars, n_to_date - n_lagged).alias(f"avg_{recent_days}d"),
    )


def _running_sums(window: WindowSpec, lag: int) -> dict[str, Column]:
    """Compute running sums of ``n`` and ``stars``, current and ``lag`` earlier, in linear time."""
    return {
        f"{name}_{suffix}": coalesce(
            F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, -offset)),
            lit(0),
        )
        for suffix, offset in (("now", 0), ("then", lag))
        for name in ("n", "stars")
    }


def reviewer_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute user retention by ``cohort`` (month of first review) and ``months_since`` then.

    Reviews are pre-aggregated by user and month, so window partitions hold at most a row per month.
    """
    monthly = reviews.groupBy(
        "user_id", period_start("date", "month").alias("month")
    ).count()
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    activity = (
        monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort", months_since)
        .agg(
            F.max(count("*")).over(Window.partitionBy("cohort")).alias("cohort_size"),
            count("*").alias("n_active"),
            F.sum("count").alias("n_reviews"),
        )
    )
    return activity.withColumn("retention", col("n_active") / col("cohort_size"))
