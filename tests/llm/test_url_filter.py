"""The cascade against plain string comparison with every rule.  The URLs are made up for the test."""

from __future__ import annotations

import random
import re

from panelflow.llm.url_filter import RULES, judge, judged_pages


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule, verdict in rules:
        domain, slash, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith(slash + start):
            fits.append((len(rule), rule, verdict))
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def check(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS keys", "2 AS hit", "3 AS rule")
    found = judge(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain(r["url"], rules), r["url"]


def test_standing_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "http://ORG/", "https://a.Example.org/es/x?y#z", "https://example.org/es", "x://example.org/en/12",
        "https://notexample.org/es/", "http://a.com/fr/#/de/", "http://com/de/", "http://b.com?/de/", "http://b.com/u://c.org/", "h\n://é.org/é",
        "http://..org//", "http://user@a.com:80/de/", "http://a.com/de/"]
    check(spark, urls * 2, list(RULES))


def test_many_rules(spark):
    rng = random.Random(4)
    name = lambda: ".".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 5)))
    start = lambda: "/" + "".join(rng.choice("xyz/") for _ in range(rng.randrange(4)))
    rules = {name() + start(): rng.choice(["allow", "block"]) for _ in range(900)}
    check(spark, [f"http://{name()}{start()}{start()}" for _ in range(3000)], list(rules.items()))


def test_query_and_no_rows(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url")
    found = judged_pages(spark, odd).collect()
    assert len(found) == pages.count() and {r["verdict"] for r in found} == {"allow", "block"}
    urls = dict(pages.collect())
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == plain(urls[r["page_id"]], RULES) for r in found)
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    assert judge(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge(pages, rules.limit(0)).collect()} == {"allow"}
