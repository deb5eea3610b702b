"""Partial aggregates that can be computed per business, then rolled up by city or category."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide


def partial_means(*columns: str) -> list[Column]:
    """Return the ``sum_<column>`` and ``n_<column>`` aggregates used by :func:`pooled_mean`.

    Sums use doubles, as Spark's built-in mean does, so extreme values cannot overflow them.
    """
    sums = [F.sum(col(name).cast("double")).alias(f"sum_{name}") for name in columns]
    return sums + [count(name).alias(f"n_{name}") for name in columns]


def merge_partial_means(*columns: str) -> list[Column]:
    """Sum :func:`partial_means` across rows, keeping the same column names."""
    names = [f"{prefix}_{name}" for prefix in ("sum", "n") for name in columns]
    return [F.sum(name).alias(name) for name in names]


def mean_of_partials(column: str) -> Column:
    """Compute the mean from a single row of :func:`partial_means`; null if the count is zero."""
    return try_divide(f"sum_{column}", f"n_{column}")


def pooled_mean(column: str) -> Column:
    """Compute the overall mean from a group's :func:`partial_means`; null if the count is zero."""
    return try_divide(F.sum(f"sum_{column}"), F.sum(f"n_{column}"))


def total(counts: Column | str) -> Column:
    """Sum the counts, returning 0 if there are none."""
    return coalesce(F.sum(counts), lit(0))
