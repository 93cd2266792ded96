from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, queries_sql, urls
from tests.llm.support import is_jvm_only
from tests.support import assert_matches_sql, assert_rows, table


@pytest.fixture(scope="module")
def reputation(spark):
    """Return host reputation for a synthetic crawl with one spam domain and many benign ones.

    One of the benign domains contains a single high-volume spam host.
    """
    rng = Random(7)
    hosts = {f"h{h}.fair{d}.test": (30, 0.1) for d in range(12) for h in range(4)}
    hosts |= {f"h{h}.spam.test": (30, 0.95) for h in range(12)}
    hosts |= {
        "huge.fair0.test": (5000, 1),
        "unlucky.fair1.test": (1, 1),
        "new.spam.test": (1, 1),
    }
    rows = [
        (f"http://{host}/", rng.random() < bad_rate)
        for host, (n_pages, bad_rate) in hosts.items()
        for _ in range(n_pages)
    ]
    unlabelled_urls = [
        "http://unseen.spam.test",
        "http://me@A.shop.co.uk.:80/",
        "http://10.0.0.1/",
    ]
    rows += [(url, None) for url in unlabelled_urls] + [(None, True), ("no host", True)]
    return urls.compute_host_reputation(
        table(spark, "url string, site boolean", rows), F.col("site")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, reputation):
    expected = {
        "HTTP://W.Example.NET/en/A?x=/de/": (
            "w.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/x": ("example.net", "", None, "allow"),
        "http://example.com/de/#://a.org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        f"a://{'b.' * 100_000}net/": ("b." * 100_000 + "net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(
        spark, "page_id long, url string, host int", [(1, url, 0) for url in expected]
    )
    classified_df = urls.classify_urls(pages, reputation, queries.URL_RULES)
    assert is_jvm_only(classified_df)
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"), expected.values()
    )


def test_single_bad_page_blocks_host_only_in_low_reputation_domain(spark, reputation):
    expected = {
        "new.spam.test": "block",
        "unlucky.fair1.test": "allow",
        "huge.fair0.test": "block",
        "h0.fair0.test": "allow",
        "h0.spam.test": "block",
        "h1.spam.test": "allow",
    }
    pages = table(
        spark, "page_id long, url string", [(0, f"http://{host}/") for host in expected]
    )
    classified_df = urls.classify_urls(
        pages, reputation, [urls.UrlRule("allow", "h1.spam.test")]
    )
    assert_rows(classified_df.select("host", "verdict"), expected.items())


def test_unlabelled_hosts_inherit_parent_domain_reputation(reputation):
    sites = {row.site: row for row in reputation.collect()}
    assert sites["unseen.spam.test"].bad_rate > 0.8 > sites["10.0.0.1"].bad_rate
    assert sites["a.shop.co.uk"][:4] == ("a.shop.co.uk", "shop.co.uk", "co.uk", 0)
    assert sites["10.0.0.1"].domain == "10.0.0.1" and "" not in sites
    assert all(0 <= row.least_bad_rate < row.bad_rate < 1 for row in sites.values())


def test_empty_input_returns_no_verdicts(spark):
    pages = table(spark, "page_id long, url string", [])
    assert (
        urls.classify_urls(
            pages, urls.compute_host_reputation(pages, F.lit(True))
        ).count()
        == 0
    )


def test_extract_visible_text_strips_markup_and_scripts(spark):
    html = '<head><title>t</title></head><script>"</p>"</script><p>a &amp;lt; <b>b<!-- c --></p>'
    assert spark.range(1).select(urls.extract_visible_text(F.lit(html))).first()[
        0
    ].split() == [
        "a",
        "&lt;",
        "b",
    ]


def test_url_verdicts_matches_reference_sql(spark, tables, corpus):
    classified_df = queries.url_verdicts(spark, tables).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(classified_df, corpus, queries_sql.URL_RULE_MATCHES)
