"""Address rules and aliases against plain loops. All pages are made up for the test."""

import random
import re

from rigsync.llm import addresses

PAGES = "page_id long, url string, html string, rule string, key string"
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def rules(spark):
    return spark.createDataFrame(RULES, "verdict string, host string, path string")


def plain_rule(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.lower()
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_aliases_match_plain_loops(spark):
    dice = random.Random(8)
    hosts = ["a.org", "b.org", "WWW.example.com", "example.com", "x.example.com", "x.net", "net", "notexample.com", "q.io:80"]
    paths = ["", "/", "/en/1", "/en", "/es/2?x=1", "/fr/3", "/de/4#top", "?q=/es/"]
    urls = [f"http{dice.choice(['', 's'])}://{h}{p}" for h in hosts for p in paths]
    odd = [None, "", "no address", "://", "http://", "http:///es/", "ftp://net/es/://x", "http://" + "a." * 3000 + "net/es/"]
    pairs = [(dice.choice(urls), dice.choice(urls)) for _ in range(14)]
    pages = [(i, u, None, "own", "own") for i, u in enumerate(urls + odd + urls[:5])]
    redirects = spark.createDataFrame([*pairs, (None, urls[0]), (urls[0], None)], "source string, target string")
    got = addresses.judge_addresses(spark.createDataFrame(pages, PAGES).repartition(3), rules(spark), redirects).collect()

    same = lambda u: re.sub(r"#.*", "", (lambda h, p: h + (p or "/") + u.partition("://")[2][len(h) + len(p):])(*plain_rule(u)[:2]))
    group = {same(u): {same(u)} for pair in pairs for u in pair}
    for a, b in pairs:
        joined = group[same(a)] | group[same(b)]
        for x in joined:
            group[x] = joined
    bad = {same(u) for pair in pairs for u in pair if plain_rule(u)[3] == "block"}
    assert len(got) == len(pages)
    reasons = set()
    for r in got:
        url = pages[r["page_id"]][1]
        host, path, rule, verdict = plain_rule(url)
        alias = bool(url in urls and group.get(same(url), set()) & bad)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == (verdict or ("block" if alias else "allow")), url
        reasons.add(r["reason"])
    assert reasons == {"rule", "alias", "default"}


def test_canonical_links_and_refresh_tags_link_pages(spark):
    pages = [
        (1, "http://mirror.org/1", '<head><LINK href="https://x.net/es/1" data-x="a" rel="canonical"></head>', "", ""),
        (2, "http://mirror.org/2", "<meta http-equiv='Refresh' content='0; URL=/1?a=1&amp;b=2'>", "", ""),
        (3, "http://mirror.org/1?a=1&b=2#part", "<link rel=canonical href=//x.net/fr/2>", "", ""),
        (4, "http://other.org/a/b", "<link rel='canonical' href='c'><link rel='stylesheet' href='http://net/es/'>", "", ""),
        (5, "http://other.org/a/c", "<link " * 50000, "", ""),
        (6, "http://good.com/", "<link rel='canonical' href='http://net/es/'>", "", ""),
        (7, None, "<link rel='canonical' href='/x'>", "", ""),
    ]
    got = addresses.judge_addresses(spark.createDataFrame(pages, PAGES), rules(spark)).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], PAGES)
    assert addresses.judge_addresses(none, rules(spark)).count() == 0
    page = spark.createDataFrame([(1, "http://a.com/", None, "", "")], PAGES)
    assert addresses.judge_addresses(page, rules(spark).limit(0)).first()["verdict"] == "allow"
