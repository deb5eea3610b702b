"""URL parsing expressions. Each component is empty for a null URL or one without ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    reverse,
    split,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end of the URL."""
    return _part(url, 2)


def strip_scheme_and_fragment(url: Column) -> Column:
    """Remove the scheme name and fragment. Return null if the URL has no host."""
    return when(
        _part(url, 1) != "", concat(lit("://"), host(url), path(url), _part(url, 3))
    )


def sort_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together, e.g. ``org,example,www)/a?b``."""
    reversed_host = array_join(reverse(split(host(url), r"\.")), ",")
    return concat(reversed_host, lit(")"), path(url), _part(url, 3))


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)
