"""Edge-case tests for string and date/time column expressions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from starsieve.functions import text, times
from tests.support.compare import collect_rows


def evaluate(spark, expression):
    return collect_rows(spark.range(1).select(expression.alias("value")))[0]["value"]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    padding = " \t\r\n\x0b\x0c\x1c\x1f\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
    inner = f"\N{ZERO WIDTH SPACE}a{padding}à"
    assert evaluate(spark, text.strip(lit(padding + inner + padding))) == inner
    assert evaluate(spark, text.strip(lit(padding))) == ""


def test_extract_words_supports_unicode_scripts(spark):
    assert evaluate(spark, text.extract_words(lit("Café, СУП & 3 teas!"))) == [
        "café",
        "суп",
        "teas",
    ]


@pytest.mark.parametrize(
    "grain, start",
    [
        ("day", date(2023, 1, 1)),
        ("week", date(2022, 12, 26)),
        ("month", date(2023, 1, 1)),
        ("year", date(2023, 1, 1)),
    ],
)
def test_period_start_truncates_sunday_night_to_grain(spark, grain, start):
    timestamp = lit("2023-01-01 23:59:59").cast("timestamp_ntz")
    assert evaluate(spark, times.period_start(timestamp, grain)) == start


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        times.period_start("date", "fortnight")


@pytest.mark.parametrize(
    "clock",
    [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        # DST ends during this hour in the test session's time zone.
        datetime(2024, 4, 6, 16, 45),
        datetime.max,
    ],
)
def test_timestamp_arithmetic_has_microsecond_precision(spark, clock):
    instant = lit(f"{clock}Z").cast("timestamp")
    expected_hour = clock.replace(minute=0, second=0, microsecond=0, tzinfo=UTC)
    expected_micros = (clock - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert evaluate(spark, times.to_utc_ntz(instant)) == clock
    assert evaluate(spark, times.truncate_to_utc_hour(instant)) == expected_hour
    assert (
        evaluate(spark, times.to_wall_clock_micros(times.to_utc_ntz(instant)))
        == expected_micros
    )
