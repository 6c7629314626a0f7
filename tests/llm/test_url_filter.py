import random

import pytest
from pyspark.sql import functions as F

from gridflow.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def plain_verdict(url, rules):
    """Host, path, longest rule and verdict, by trying all rules."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = []
    for rule in rules:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules[rule] if rule else "allow"


URLS = [None, "", "no scheme/net/", "http://", "http://A.Example.NET/en/x?y=/de/#z", "http://example.net", "https://net/",
        "http://xnet/", "http://a.b.example.com/de/", "http://example.com/de", "http://x.org/fr/a#b", "http://example.net?/en/",
        "ftp://É.net/", "http://example.net/EN/", "http://u://net/", "http://a.net/\nb", "http://example.net/en/", "http://..net/"]


@pytest.mark.parametrize("most_shapes", [64, 1])
def test_verdicts_equal_plain_form(spark, monkeypatch, most_shapes):
    monkeypatch.setattr(url_filter, "MOST_SHAPES", most_shapes)
    rng = random.Random(3)
    names = ["a", "b", "net", "org", "example", "com"]
    rules = RULES | {".".join(rng.choices(names, k=rng.randint(1, 3))) + "/" + rng.choice(["", "en/", "d"]): rng.choice(["block", "allow"])
                     for _ in range(60)}
    urls = URLS + ["http://" + ".".join(rng.choices(names, k=rng.randint(1, 5))) + "/" + rng.choice(["", "en/1", "de", "fr/"])
                   for _ in range(2000)]
    for listed in (RULES, rules):
        pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls + urls[:5])], "page_id long, url string, rule string")
        table = spark.createDataFrame([*listed.items(), (None, "block"), ("x/", None)], "rule string, verdict string")
        rows = url_filter.judge_urls(pages, table).orderBy("page_id").collect()
        assert [tuple(r[c] for c in ("host", "path", "rule", "verdict")) for r in rows] == [
            plain_verdict(u, listed) for u in urls + urls[:5]]


def test_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id")).alias("key"))
    listed = keys.where(F.xxhash64("key") % 7 == 0)
    cascade = url_filter.Cascade(listed, keys, 20_000)
    assert len(cascade.levels) > 2
    assert keys.where(cascade.holds(F.col("key")) != (F.xxhash64("key") % 7 == 0)).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, none).collect()] == [(None, "allow")]
    table = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    assert url_filter.judge_urls(pages.limit(0), table).count() == 0
