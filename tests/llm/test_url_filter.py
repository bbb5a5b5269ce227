from __future__ import annotations

from topictrends.llm.url_filter import RULES, judge_urls


def by_hand(url, rules):
    """The contract in plain Python: test every rule."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([i for i, c in enumerate(rest) if c in "/?#"] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    best = None
    for rule, verdict in rules:
        rule_host, rule_path = rule[: rule.index("/")], rule[rule.index("/") :]
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
            best = max(best or (0,), (len(rule), len(rule_host), verdict == "block", rule, verdict))
    return host, path, best and best[3], best[4] if best else "allow"


URLS = [
    "https://a.Example.ORG/en/12?x=1", "https://example.org/en/2", "http://example.org/es/", "http://notexample.org/es/",
    "http://example.org", "http://example.org?q=/es/", "ftp://org/", "http://x.com/fr/1", "http://x.com/de/1", "http://com/de",
    "no scheme", "", None, "://", "http:///path", "http://x.net/a#b", "a://b://example.org/es/", "http://é.com/fr/ü", "http://x.com/" + "a/" * 5000,
]


def test_matches_testing_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "html") for i, u in enumerate(URLS * 2)] + [(None, URLS[0], None)], "page_id long, url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert len(got) == 2 * len(URLS) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == by_hand(URLS[(r.page_id or 0) % len(URLS)], RULES)


def test_ties_go_to_the_longer_host_then_to_a_block(spark):
    rules = [("b.com/", "allow"), ("com/abc", "block"), ("b.com/ab", "allow"), ("b.com/ab", "block"), (None, "block"), ("com", "block")]
    pages = spark.createDataFrame([(1, "http://b.com/abc"), (2, "http://b.com/x")], "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"))
    assert {r.page_id: (r.rule, r.verdict) for r in got.collect()} == {1: ("b.com/ab", "block"), 2: ("b.com/", "allow")}


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://b.com/abc")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [(1, "b.com", "/abc", None, "allow")]
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).collect() == []
