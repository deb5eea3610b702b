"""URL allow and block rules, with blocks propagated to a page's aliases.

Redirects and canonical links indicate that two URLs refer to the same page. Their connected
components form alias groups. A URL that matches a rule gets that rule's verdict, so an explicit
allow always holds. Any other URL is blocked if a rule blocks one of its aliases, crawled or not.
"""

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    struct,
    when,
)

from starsieve.llm import urls
from starsieve.llm.documents import valid_utf8_text
from starsieve.llm.execution import prepare_workers, write_to_staging
from starsieve.operators.components import connected_components
from starsieve.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"

# Only pages that match this pattern are parsed for links.
_ALIAS_PREFILTER_PATTERN = r"""(?i)<(?:link|meta)\s[^<>]*(?:canonical|refresh)"""

_TAG_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script>|\Z)|<(link|meta)\s([^<>]*)",
    re.I | re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_REFRESH_PATTERN = re.compile(r"""[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.I)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


def evaluate_urls(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The longest rule takes precedence, and allow wins ties. For a page blocked through an alias,
    ``blocked_alias`` is its lexicographically smallest blocked alias. Aliases come from
    :func:`extract_declared_aliases` and ``redirects``, a crawler table of ``url`` and ``target``.

    A null URL, or one without ``://``, has an empty host and path, no aliases, and is allowed.
    Duplicate rows are preserved.
    """
    pairs = extract_declared_aliases(pages)
    if redirects is not None:
        pairs = pairs.union(redirects.select("url", "target"))
    edges = pairs.select(
        *(
            urls.strip_scheme_and_fragment(col(name)).alias(name)
            for name in pairs.columns
        )
    )
    blocked_aliases = write_to_staging(
        _find_blocked_aliases(connected_components(edges.dropna()), rules), "aliases"
    )

    evaluated = _apply_url_rules(
        pages.select("page_id", valid_utf8_text("url").alias("url")), "url", rules
    )
    # Pages that aliases cannot affect use their page ID as a dummy join key to avoid skew.
    alias_key = when(col("rule").isNull(), urls.strip_scheme_and_fragment(col("url")))
    keyed = evaluated.withColumn(
        "node", coalesce(alias_key, col("page_id").cast("string"), lit(""))
    )
    alias_verdict = when(col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    verdict = coalesce("verdict", alias_verdict).alias("verdict")
    joined = lookup_join(keyed, blocked_aliases, "node", "left")
    return joined.select("page_id", "host", "path", "rule", verdict, "blocked_alias")


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Return a (``url``, ``target``) row for each canonical link and meta refresh in ``html``.

    Relative targets are resolved. Malformed targets and tags in comments or scripts are ignored.
    """

    @arrow_udf("array<string>")
    def extract_targets(page_urls: pa.Array, html_texts: pa.Array) -> pa.Array:
        targets = [
            list(_extract_alias_targets(url.as_py(), text.as_py()))
            for url, text in zip(page_urls, html_texts)
        ]
        return pa.array(targets, pa.list_(pa.string()))

    prepare_workers(pages.sparkSession)
    sanitized = pages.select(
        valid_utf8_text("url").alias("url"), valid_utf8_text("html").alias("html")
    )
    candidates = sanitized.filter(col("html").rlike(_ALIAS_PREFILTER_PATTERN))
    return candidates.select(
        "url", explode_outer(extract_targets("url", "html")).alias("target")
    )


def _find_blocked_aliases(components: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Map each ``node`` in a component with a blocked URL to the smallest ``blocked_alias``."""
    roots = components.select(col("component").alias("node"), "component").distinct()
    members = components.union(roots)
    blocked = _apply_url_rules(members, "node", rules).filter(col("verdict") == BLOCK)
    blocked_components = blocked.groupBy("component").agg(
        F.min(concat("host", "path")).alias("blocked_alias")
    )
    return lookup_join(members, blocked_components, "component").select(
        "node", "blocked_alias"
    )


def _apply_url_rules(
    df: DataFrame, url_column: str, rules: Sequence[UrlRule]
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, and the matching ``rule`` and ``verdict``, if any."""
    host, path = col("host"), col("path")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict, str(rule))
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        outcome = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(host_matches & path.startswith(rule.path), outcome)
    parsed = df.withColumns(
        {"host": urls.host(col(url_column)), "path": urls.path(col(url_column))}
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def _extract_alias_targets(url: str, html_text: str) -> Iterator[str]:
    for tag, attribute_text in _TAG_PATTERN.findall(html_text):
        attributes = {
            name.lower(): html.unescape("".join(value_groups))
            for name, *value_groups in reversed(
                _ATTRIBUTE_PATTERN.findall(attribute_text)
            )
        }
        target = None
        if (
            tag.lower() == "link"
            and "canonical" in attributes.get("rel", "").lower().split()
        ):
            target = attributes.get("href")
        elif (
            tag.lower() == "meta"
            and attributes.get("http-equiv", "").lower() == "refresh"
        ):
            refresh_match = _REFRESH_PATTERN.match(attributes.get("content", ""))
            target = refresh_match and refresh_match[1]
        if target:
            try:
                yield urljoin(url, target.strip())
            except ValueError:
                continue
