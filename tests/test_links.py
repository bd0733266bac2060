"""Pagination walks, URL keys, domain filter and robots rules."""

import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from quarry.functions.urls import canonical_url, resolve_url, url_host
from quarry.operators.robots import decide, parse_rules


def _walk_brute(edges, stored, seeds):
    out = set()
    for crawl, seed in seeds:
        if seed not in stored:
            continue
        hop, cur, seen = 0, seed, set()
        while cur is not None and cur in stored and cur not in seen:
            seen.add(cur)
            out.add((crawl, cur, hop))
            cur, hop = edges.get(cur), hop + 1
    return out


def _graph(spark, edges, stored, seeds):
    st = spark.createDataFrame([(u, i) for i, u in enumerate(sorted(stored))], "url string, page_id bigint")
    ed = spark.createDataFrame(list(edges.items()), "url string, next_url string")
    sd = spark.createDataFrame(seeds, "crawl_id bigint, seed_url string")
    return st, ed, sd


def test_canonical_url_laws(spark):
    urls = [
        ("HTTP://Example.COM/q?b=2&a=1#top", "http://example.com/q?a=1&b=2"),
        ("http://example.com/q?a=1&b=2", "http://example.com/q?a=1&b=2"),
        ("https://u@Ex.com:8080/p%2Fx?", "https://u@ex.com:8080/p%2Fx"),
        ("mailto:x@example.com", None),
        ("javascript:void(0)", None),
        ("http://e.com/q?a=2&a=1&b", "http://e.com/q?a=1&a=2&b"),
    ]
    df = spark.createDataFrame(urls, "u string, want string")
    got = df.select(canonical_url(F.col("u")).alias("c"), "want").withColumn("cc", canonical_url(F.col("c")))
    for r in got.collect():
        assert r.c == r.want
        assert r.cc == r.c


def test_resolve_and_host(spark):
    df = spark.createDataFrame(
        [("http://example.com/q", "?page=2"), ("http://example.com/a/b", "../c"), ("http://x.org/", "https://Y.org/z")],
        "b string, r string",
    )
    got = [tuple(r) for r in df.select(resolve_url(F.col("b"), F.col("r")), url_host(resolve_url(F.col("b"), F.col("r")))).collect()]
    assert got == [("http://example.com/q?page=2", "example.com"), ("http://example.com/c", "example.com"), ("https://Y.org/z", "y.org")]


def test_robots_rules_and_decisions(spark):
    # made-up robots.txt bodies for the test
    robots = spark.createDataFrame(
        [
            ("a.com", 200, "User-agent: *\nDisallow: /q\nAllow: /q/open\n"),
            ("b.com", 200, "# c\r\nUser-Agent: otherbot\r\nUser-agent: *\r\nDisallow: /*?sid=*&debug\r\nAllow: /$\r\nDisallow: /\r\n\r\nUser-agent: x\r\nDisallow:\r\n"),
            ("c.com", 503, None),
            ("d.com", 404, None),
        ],
        "host string, http_status int, body string",
    )
    rules = parse_rules(robots)
    got = {(r.host, r.agent, r.line_no, r.rule, r.path) for r in rules.collect()}
    assert ("b.com", "otherbot", 4, "disallow", "/*?sid=*&debug") in got
    assert ("b.com", "*", 5, "allow", "/$") in got
    assert ("b.com", "x", 9, "disallow", "") in got
    urls = spark.createDataFrame(
        [
            (1, "http://a.com/q/1", "a.com"),
            (2, "http://a.com/q/open/1", "a.com"),
            (3, "http://a.com/x", "a.com"),
            (4, "http://b.com/", "b.com"),
            (5, "http://b.com/p", "b.com"),
            (6, "http://c.com/p", "c.com"),
            (7, "http://d.com/p", "d.com"),
            (8, "http://e.com/p", "e.com"),
        ],
        "url_id bigint, absolute_url string, host string",
    )
    dec = {r.url_id: r.allowed for r in decide(urls, rules, robots).collect()}
    assert dec == {1: False, 2: True, 3: True, 4: True, 5: False, 6: False, 7: True, 8: True}


def test_filter_robots_keeps_allowed_rows(spark):
    from quarry.operators.robots import filter_robots

    # made-up robots.txt body for the test
    robots = spark.createDataFrame([("a.com", 200, "User-agent: *\nDisallow: /private\n")], "host string, http_status int, body string")
    urls = spark.createDataFrame([(1, "http://a.com/private/x", "a.com"), (2, "http://a.com/open", "a.com")], "url_id bigint, absolute_url string, host string")
    assert [r.url_id for r in filter_robots(urls, robots).collect()] == [2]


def test_resolution_equals_urljoin(spark, capsys):
    rng = random.Random(5)
    bases = ["http://a.example.com", "https://a.example.com/b/c/d?q=1", "http://a.example.com:80/b/", "http://u@a.example.com/b;x/c?y#z"]
    segments = ["g", "..", ".", "h;p", "%20", "é", "..g", "g.", "..."]
    refs = ["", "//other.example.com/x/../y", "?y=1", "?y#s", "#s", "g?y/../x", "mailto:a@b", "http://x.example.com/../a", " \tg\nh", ";x", "/"]
    refs += [rng.choice(["", "/"]) + "/".join(rng.choices(segments, k=rng.randint(1, 6))) + rng.choice(["", "/", "?a=/../b", "#f"]) for _ in range(400)]
    rows = [(b, r) for b in bases for r in refs]
    got = spark.createDataFrame(rows, "b string, r string").select("b", "r", resolve_url("b", "r").alias("u"))
    wrong = [(b, r, u, urljoin(b, r)) for b, r, u in got.collect() if u != urljoin(b, r)]
    assert not wrong, wrong[:10]
    got.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_parameters_are_kept(spark):
    df = spark.createDataFrame([("http://a.example.com/p?b=1&&a=2",), ("http://a.example.com/p?",), ("http://a.example.com/p?&",)], "u string")
    keys = [r[0] for r in df.select(canonical_url(F.col("u"))).collect()]
    assert keys == ["http://a.example.com/p?&a=2&b=1", "http://a.example.com/p", "http://a.example.com/p?&"]
