"""Address rules and host scores against plain Python over made-up pages."""

import random

import numpy as np
import pytest

from placelake.llm import url_filter


def address(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def best_rule(host, path):
    fits = [(len(rule), rule, verdict) for rule, verdict in url_filter.RULES
            for domain, _, start in [rule.partition("/")]
            if f".{host}".endswith(f".{domain}") and path.startswith(f"/{start}")]
    return max(fits)[1:] if fits else (None, None)


def test_addresses_and_rules(spark):
    urls = [None, "", "no address", "http://", "HTTP://A.Example.COM/en/x?y#z", "https://www.example.com/en/",
            "https://www.example.com/en", "http://example.com?a=/en/", "http://notexample.com/en/1", "ftp://com/",
            "http://com", "http://x.net/es/1", "http://x.net/fr/", "http://x.net/de/", "http://ÉCOLE.net/es/",
            "http://a.org/x://b.com/en/", "a\nb://x.com/\n?", "http://x.com:80/en/", "http://u@x.com/",
            "http://" + "a." * 3000 + "com/" + "x/" * 5000]
    rows = [(i, u, None, "clash") for i, u in enumerate(urls)] + [(0, urls[5], "", "clash"), (None, urls[4], "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    got = url_filter.judged_pages(pages, rules).collect()
    expected = []
    for page, url, *_ in rows:
        host, path = address(url)
        rule, verdict = best_rule(host, path)
        expected.append((page, host, path, rule, verdict))
    key = lambda r: (r[0] is None, r[0], r[1])
    for row, want in zip(sorted(got, key=key), sorted(expected, key=key), strict=True):
        assert tuple(row[:4]) == want[:4]
        if want[4]:
            assert row["verdict"] == want[4]
    assert {r["verdict"] for r in got if r["host"] == ""} == {"allow"}
    assert url_filter.judged_pages(pages.limit(0), rules).count() == 0
    assert url_filter.judged_pages(pages, rules.limit(0)).where("rule IS NOT NULL").count() == 0


def test_links_of_pages(spark):
    html = """<A class="x" HREF='http://B.org/1'>b</a> <a href=//c.org>c</a><a href="/own">o</a><a href="mailto:x@y.z">m</a>
              <a name="none">n</a><a\nhref = "other.html">o</a><link href="http://d.org/style.css">"""
    pages = spark.createDataFrame([("a.org", html), ("a.org", html), ("", html), ("z.org", None)], "host string, html string")
    assert {tuple(r) for r in url_filter.host_links(pages).collect()} == {
        ("a.org", "b.org", 2), ("a.org", "c.org", 2), ("a.org", "a.org", 4)}


def test_scores_equal_solving_the_equations(spark):
    pick, size = random.Random(1), 30
    links = {(pick.randrange(size), pick.randrange(size)): pick.randrange(1, 9) for _ in range(90)}
    counts = np.zeros((size, size))
    for (a, b), n in links.items():
        counts[a, b] = n
    seeds = {"trust": np.zeros(size), "distrust": np.zeros(size)}
    seeds["trust"][[1, 2, 3]] = seeds["distrust"][[4, 5]] = 1
    expected = {}
    for kind, flow in (("trust", counts), ("distrust", counts.T)):
        flow = flow + np.diag(flow.sum(1) == 0)
        flow = flow / flow.sum(1, keepdims=True)
        expected[kind] = np.linalg.solve(np.eye(size) - 0.85 * flow.T, 0.15 * seeds[kind])
    rows = [(f"h{a}", f"h{b}", n) for (a, b), n in links.items()]
    given = [(f"h{i}", int(seeds["trust"][i]), int(seeds["distrust"][i])) for i in range(size)]
    got = url_filter.host_scores(spark.createDataFrame(rows, "source string, target string, n long"),
                                 spark.createDataFrame(given, "host string, trust int, distrust int"))
    got = {r["host"]: r for r in got.collect()}
    for i in range(size):
        for kind in expected:
            assert (got[f"h{i}"][kind] if f"h{i}" in got else 0) == pytest.approx(expected[kind][i], abs=0.01)


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    link = '<a href="http://{}/">x</a>'.format
    pages = [(1, "http://bad.net/es/", link("bad.net")), (2, "http://friend.org/", link("bad.net") + link("friend.org")),
             (3, "http://good.com/", link("site.org")), (4, "http://site.org/", link("site.org")),
             (5, "http://alone.org/", ""), (6, "http://bad.net/de/", "")]
    got = url_filter.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                  spark.createDataFrame(url_filter.RULES, "rule string, verdict string"))
    assert {r["page_id"] for r in got.collect() if r["verdict"] == "block"} == {1, 2, 6}
