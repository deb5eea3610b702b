"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    url_decode,
)

# All Unicode whitespace (the highest is U+3000), plus the information separators U+001C to U+001F.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITESPACE))


def split_list(text: Column) -> Column:
    """Split on commas into stripped, non-empty items, preserving order and duplicates."""
    return array_remove(transform(split(text, ","), strip), "")


def extract_words(text: Column) -> Column:
    """Tokenize text in any script into lowercase words. Null text produces an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI path, treating plus signs literally."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
