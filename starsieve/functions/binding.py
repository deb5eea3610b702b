"""Helpers for quoting column names and binding values within an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, col


def named(name: str) -> Column:
    """Reference a column by its exact name, treating dots and backticks literally."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas or across CASE branches.
    Aggregating an empty array passes the initial value directly to the finish function, without
    wrapping it in an array or copying it.
    """
    return aggregate(array(), value, lambda acc, _: acc, body)
