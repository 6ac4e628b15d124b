"""Tests for URL filtering. All sites and pages in this module are fictional."""

import re
from collections import Counter

import pytest

from oddspend.llm import queries
from oddspend.llm.url_filters import RULE_SCHEMA, classify_urls
from oddspend.session import MAX_GROUP_ROWS
from tests.support import data_dir, read_arrow, override_conf

PAGE_SCHEMA = "page_id long, url string, html string"


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (h + p, verdict)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_report_applies_longest_matching_rule(spark):
    input_dir = data_dir("sf0.01")
    rules = spark.sql(queries.URL_RULES).collect()
    expected = [
        (row["page_id"], *reference_url_verdict(row["url"], rules))
        for row in read_arrow(input_dir, "pages").to_pylist()
    ]
    assert Counter(
        row[:5] for row in queries.url_verdicts(spark, input_dir).collect()
    ) == Counter(expected)


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "HTTP://WWW.Example.COM/en/a?b#c",
        "x://net/es/",
    ]
    urls += [
        "http://a.www.example.com/en/",
        "http://badexample.com/en/",
        "http://example.com/EN/",
        "http://.net/fr/",
    ]
    urls += [
        "http://example.com:80/en/",
        "http://É.net?/es/",
        "a?u=http://b.net/es/\n://c",
        "x://" + "a." * 20_000,
    ]
    rows = [(i // 2 or None, url, None) for i, url in enumerate(urls + urls[-3:])]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS address", "4 AS targets"
    )
    rules_df = spark.sql(queries.URL_RULES)
    expected = Counter(
        (page_id, *reference_url_verdict(url, rules_df.collect()))
        for page_id, url, _ in rows
    )
    assert (
        Counter(row[:5] for row in classify_urls(pages_df, rules_df).collect())
        == expected
    )
    assert classify_urls(pages_df.limit(0), rules_df.limit(0)).collect() == []


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
        ("block", None, "/"),
    ]
    pages = [
        (
            1,
            "https://mirror.test/a",
            '<LINK href="http://bad.test/x?p=1&amp;q=2" rel="canonical">',
        ),
        (
            2,
            "https://mirror.test/dir/b",
            "<meta http-equiv=refresh content='0; URL=../a'>",
        ),
        (3, "http://MIRROR.test:80/dir/b?utm_source=feed&utm_medium=rss#top", ""),
        (4, "https://good.test/c", '<link rel=canonical href="//mirror.test/a">'),
        (5, "https://short.test/0", None),
        (
            6,
            "https://other.test/",
            '<!-- <link rel="canonical" href="http://bad.test/"> --><link href="//bad.test/">',
        ),
        (
            7,
            "https://other.test/d",
            '<link rel="canonical" href="/e"><link rel="canonical" href="http://[">',
        ),
        (
            8,
            "https://bad.test/old",
            '<link rel="canonical" href="https://moved.test/">',
        ),
        (9, "https://moved.test", ""),
    ]
    redirect_chain = [f"https://short.test/{i}" for i in range(40)] + [
        "https://mirror.test/a"
    ]
    redirect_rows = [
        *zip(redirect_chain, redirect_chain[1:]),
        (redirect_chain[7], redirect_chain[0]),
        (None, redirect_chain[0]),
    ]
    redirects_df = spark.createDataFrame(redirect_rows, "url string, target string")
    with override_conf(spark, {MAX_GROUP_ROWS: 25}):
        verdicts_df = classify_urls(
            spark.createDataFrame(pages, PAGE_SCHEMA),
            spark.createDataFrame(rules, RULE_SCHEMA),
            redirects_df,
        )
    blocked_via_mirror = ("block", "http://bad.test/x?p=1&q=2")
    assert {
        row.page_id: (row.verdict, row.blocked_by) for row in verdicts_df.collect()
    } == {
        **dict.fromkeys([1, 2, 3, 5], blocked_via_mirror),
        **dict.fromkeys([4, 6, 7], ("allow", None)),
        8: ("block", None),
        9: ("block", "https://bad.test/old"),
    }


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(
            spark.createDataFrame([], PAGE_SCHEMA),
            spark.createDataFrame([("deny", "a", "/")], RULE_SCHEMA),
        )
