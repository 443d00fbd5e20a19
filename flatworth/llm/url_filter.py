"""Allow or block pages by URL, applying host and path rules first and then a blocklist of individual URLs.

The blocklist may be far too large to broadcast. Its Bloom filter uses two bytes per entry and rules out nearly all
pages without a shuffle; only candidate matches are joined to the blocklist itself. Only Spark built-ins are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from flatworth.llm.bloom import BlockedBloomFilter
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import Measured, pin

_HOST_PATTERN = r"://([^/?#]*)"
_PATH_PATTERN = r"://[^/?#]*([^?#]*)"
_QUERY_PATTERN = r"://[^?#]*\??([^#]*)"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class Blocklist:
    """Distinct canonical URLs and their Bloom filter."""

    entries: Measured
    bloom: BlockedBloomFilter

    @classmethod
    def of(cls, df: DataFrame, bits_per_url: float = 16) -> Blocklist:
        """Build a blocklist from the ``url`` column, dropping duplicates, nulls and URLs without a host."""
        urls = (
            df.select(canonical_url(col("url")).alias("canonical_url"))
            .dropna()
            .distinct()
        )
        entries = pin(urls.withColumn("listed", lit(True)))
        return cls(
            entries, BlockedBloomFilter.of(entries, "canonical_url", bits_per_url)
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Look up each row's ``canonical_url``, adding ``bloom_hit`` and the exact membership flag ``listed``."""
        probed_df = self.bloom.probe(df, "canonical_url", "bloom_hit")
        verified_df = join_lookup(
            probed_df.where("bloom_hit"), self.entries, ["canonical_url"]
        )
        combined_df = verified_df.unionByName(
            probed_df.where(~col("bloom_hit")), allowMissingColumns=True
        )
        return combined_df.fillna({"listed": False})


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return translate(
        _extract_url_part(url, _HOST_PATTERN),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL has no ``://``."""
    return _extract_url_part(url, _PATH_PATTERN)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Removes the scheme, user info, ``www.`` or ``m.`` prefix, default port, repeated and trailing slashes, ``.``
    segments, tracking parameters and fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        url_host(url), r"^(.*@)?((www|m)\.(?=[^.]+\.[^.]))?|\.?(:80|:443)?\z", ""
    )
    path = regexp_replace(url_path(url), r"/\.?(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, _QUERY_PATTERN), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def evaluate_urls(
    pages: DataFrame, rules: Sequence[UrlRule], blocklist: Blocklist
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` per row of ``pages`` (``page_id``, ``url``).

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is blocked when its
    ``canonical_url`` is ``listed``; ``bloom_hit`` shows whether a blocklist lookup was needed. A null or empty URL,
    or one without ``://``, has an empty host and path and is allowed. URLs may be any length, null and duplicate
    ids are preserved, extra columns are ignored, and empty input gives empty output.
    """
    url = col("url").cast("string")
    url_parts = [
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    ]
    checked_df = blocklist.check(pages.select("page_id", *url_parts)).withColumn(
        "fit", _longest_matching_rule(rules)
    )
    verdict = coalesce("fit.verdict", when(col("listed"), "block").otherwise("allow"))
    return checked_df.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "canonical_url",
        "bloom_hit",
        "listed",
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    case_expr = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = dotted_host.endswith(f".{host.lower()}") & col("path").startswith(
            path
        )
        case_expr = case_expr.when(
            is_match,
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
    return case_expr
