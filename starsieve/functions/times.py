"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000


def start_of_day(day: date) -> Column:
    """Return the start of a day as ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a ``timestamp_ntz`` or date to its day, week (starting Monday), month or year."""
    if grain not in ("day", "week", "month", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    day = to_date(timestamp)
    return day if grain == "day" else trunc(day, grain)


def to_wall_clock_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970, treating every day as 24 hours."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as ``timestamp_ntz``."""
    elapsed = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + elapsed


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))
