"""URL verdicts against a direct reading of the rules."""

import random

import pytest

from trendscore.llm import url_filters as uf


def judge(url, rules, default="allow"):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut], rest[cut:]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fit = [(len(h) + len(p), len(h), v == "block", p, h + p, v) for h, p, v in rules
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[-2:] if fit else (None, default)))


def test_default_rules_and_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "https://A.Example.NET/en/x?q=/de/", "http://a.example.net/de/", "http://net/",
            "http://xnet/", "http://a.net", "http://a.net?x/", "ftp://b.example.com/de/#top", "http://org/fr/a://b", "x\ny://Q.org/fr/\nz",
            "http://example.com.:80/de/", "http://ÀB.org/fr/", "http://a..net/"]
    rows = [(i // 2, u, "clash") for i, u in enumerate(u for u in urls for _ in "12")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = uf.judge_urls(pages, spark.createDataFrame(uf.DEFAULT_RULES, uf.RULES)).collect()
    want = [(i, *judge(u, uf.DEFAULT_RULES)) for i, u, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_random_nested_rules_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(uf, "RANGE_ROWS", 40)
    rng = random.Random(3)
    name = lambda: ".".join(rng.choice(["a", "b", "ab", "a-b", ""]) for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "/".join(rng.choice("xy") for _ in range(rng.randint(0, 3)))
    rules = [(name(), path(), rng.choice(["allow", "block"])) for _ in range(60)] + [(None, "/", "block"), ("a", None, "block")]
    hot = "http://a.b/x"  # one page in three
    rows = [(i, hot if i % 3 == 0 else f"http://{name()}{path()}") for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r[0]: tuple(r[1:]) for r in uf.judge_urls(pages, spark.createDataFrame(rules, uf.RULES)).collect()}
    assert got == {i: judge(u, [r for r in rules if None not in r]) for i, u in rows}


@pytest.mark.parametrize("empty", ["pages", "rules"])
def test_empty_tables(spark, empty):
    pages = spark.createDataFrame([] if empty == "pages" else [(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame([] if empty == "rules" else uf.DEFAULT_RULES, uf.RULES)
    got = [tuple(r) for r in uf.judge_urls(pages, rules).collect()]
    assert got == ([] if empty == "pages" else [(1, "a.net", "/", None, "allow")])
