"""Tests for URL rules, canonicalization and Bloom filter false-positive handling. All URLs are synthetic."""

from pyspark.sql.functions import col

from flatworth.llm.url_filter import Blocklist, UrlRule, canonical_url, evaluate_urls
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, frame, get_physical_plan

PAGE = {"page_id": "bigint", "url": "string"}
RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("allow", "net", "/es/"),
]


def make_pages_df(spark, urls, page_id=None):
    return add_conflicting_columns(frame(spark, PAGE, [(page_id, url) for url in urls]))


def test_longest_matching_rule_applies_with_blocklist_fallback(spark):
    long_path = "/" + "x" * 100_000
    expected = {
        "HTTP://Blog.EXAMPLE.com/en/1?q=/#x": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?a=http://b.net/es/": ("example.com", "", None, "allow"),
        "x://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "https://É.example.net:80/es/": ("É.example.net:80", "/es/", None, "allow"),
        "https://www.example.org/listed/?utm_source=a": (
            "www.example.org",
            "/listed/",
            None,
            "block",
        ),
        f"https://example.org{long_path}": ("example.org", long_path, None, "allow"),
        **dict.fromkeys(
            ["example.org/listed", "", "://", None], ("", "", None, "allow")
        ),
    }
    blocklist = Blocklist.of(
        make_pages_df(
            spark,
            ["http://example.org/listed"] * 2 + ["https://example.com/EN/", None, ""],
        )
    )
    result_df = evaluate_urls(
        make_pages_df(spark, list(expected) * 2), RULES, blocklist
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"), list(expected.values()) * 2
    )
    assert "Python" not in get_physical_plan(result_df)


def test_canonical_url_normalizes_variants(spark):
    expected = {
        "HTTPS://user@WWW.Example.org.:443//a/./b/?utm_medium=x&z=1&&a=2#top": "example.org/a/b?a=2&z=1",
        "http://m.example.org/?ref=x": "example.org",
        "http://m.example/A?reference=1": "m.example/A?reference=1",
        "http://example.org:8080/a.": "example.org:8080/a.",
        "no address": None,
    }
    assert_same_rows(
        make_pages_df(spark, expected).select("url", canonical_url(col("url"))),
        expected.items(),
    )


def test_bloom_false_positives_are_bounded_and_never_block(spark, either_size):
    urls = [f"http://example.org/{i}" for i in range(6000)]
    for bits, false_positive_range in (2, range(500, 4000)), (16, range(20)):
        blocklist = Blocklist.of(make_pages_df(spark, urls[:2000]), bits)
        rows = evaluate_urls(
            make_pages_df(spark, urls + urls[:1] * 3000), [], blocklist
        ).collect()
        assert len(rows) == 9000 and all(
            (row.verdict == "block") == (int(row.path[1:]) < 2000) for row in rows
        )
        assert (
            sum(row.bloom_hit and not row.listed for row in rows)
            in false_positive_range
        )


def test_handles_empty_inputs(spark):
    empty_blocklist = Blocklist.of(make_pages_df(spark, []))
    assert evaluate_urls(make_pages_df(spark, []), RULES, empty_blocklist).isEmpty()
    assert (
        evaluate_urls(
            make_pages_df(spark, ["http://example.org/"], 1), RULES, empty_blocklist
        )
        .first()
        .verdict
        == "allow"
    )
