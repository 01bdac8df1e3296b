from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from transitlake.llm import urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "com/en/")]


def pages(spark, addresses):
    return spark.createDataFrame([(n, url, "x", "x") for n, url in enumerate(addresses)], "page_id long, url string, host string, rule string")


@pytest.mark.parametrize(
    ("url", "host", "path", "rule"),
    [
        ("http://WWW.Example.com/en/a?b=/c", "www.example.com", "/en/a", "www.example.com/en/"),
        ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("https://example.com/EN/#top", "example.com", "/EN/", "com/"),
        ("//x://other.com/en/b://c", "other.com", "/en/b://c", "com/en/"),
        ("http://telecom/", "telecom", "/", None),
        ("http://a.com?x=/", "a.com", "", None),
        ("a.com/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        ("http://É.COM/\nline", "É.com", "/\nline", "com/"),
    ],
)
def test_rules(spark, url, host, path, rule):
    row = urls.judge_urls(pages(spark, [url, url]), RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == (dict((r, v) for v, r in RULES)[rule] if rule else "allow")


def test_models_match_the_definition(spark):
    """Witten-Bell smoothing, written as the recursion over ever shorter contexts."""
    addresses = [("aab/aab", True, False), ("abba?", True, False), ("", False, True), ("aabb", False, True), ("é", False, False), ("xaab", False, False)]
    docs = spark.createDataFrame(addresses, "url string, allow boolean, block boolean")
    found = {r.run: r for r in urls.likelihood_ratios(urls._run_counts(docs)).collect()}
    followers = defaultdict(Counter), defaultdict(Counter)
    runs = Counter()
    for url, *kinds in addresses:
        data = bytes(urls.CONTEXT) + url.encode() + b"\0"
        for at in range(urls.CONTEXT, len(data)):
            runs[data[at - urls.CONTEXT : at + 1]] += 1
            for which in range(2):
                for size in range(urls.CONTEXT + 1):
                    followers[which][data[at - size : at]][data[at]] += kinds[which]

    def likelihood(which, context, byte):
        seen = +followers[which][context]
        shorter = likelihood(which, context[1:], byte) if context else 1 / 256
        kinds = max(1, len(seen))
        return (seen[byte] + kinds * shorter) / (seen.total() + kinds)

    assert len(found) == len(runs)
    for run, count in runs.items():
        row = found[int.from_bytes(run, "big")]
        expected = math.log(likelihood(0, run[:-1], run[-1])) - math.log(likelihood(1, run[:-1], run[-1]))
        assert row.seen == count and row.ratio == pytest.approx(expected)


def test_rare_and_frequent_runs_give_one_score(spark, monkeypatch):
    addresses = pages(spark, [f"http://{'shop' if n % 3 else 'news'}{n}.org/{n * n}" for n in range(200)])
    addresses = addresses.select("url", F.col("page_id").alias("row"), (F.col("page_id") % 3 > 0).alias("allow"), (F.col("page_id") % 3 == 0).alias("block"))
    ratios = urls.likelihood_ratios(urls._run_counts(addresses)).cache()
    scores = []
    for limit in (1 << 40, 100, 0):
        monkeypatch.setattr(urls, "FREQUENT_RUNS", limit)
        scores.append({r.row: round(r.score, 9) for r in urls._scores(addresses, ratios).collect()})
    assert len(scores[0]) == 200 and scores[0] == scores[1] == scores[2]


def test_held_out_addresses(spark):
    """Made-up addresses: the spelling of the path tells the two kinds apart, and no rule fits those on .org."""
    kinds = ["recipes/soup", "casino-win/bonus"]
    addresses = [f"http://{'com' if n % 3 else 'org'}{n}.{'com' if n % 3 else 'org'}/{'ab'[n % 2]}/{kinds[n % 2]}{n * 7919 % 1000}" for n in range(3000)]
    rows = urls.judge_urls(pages(spark, addresses), [("allow", "com/a/"), ("block", "com/b/")]).collect()
    judged = [r for r in rows if r.rule is None]
    assert len(rows) == 3000 and len(judged) == 1000
    assert sum((r.verdict == "allow") == (r.page_id % 2 == 0) for r in judged) > 990


def test_one_kind_or_none(spark):
    addresses = ["http://a.com/", "http://b.org/", None, "http://b.org/"]
    assert {r.verdict for r in urls.judge_urls(pages(spark, addresses), [("block", "com/")]).collect()} == {"block"}
    assert {r.verdict for r in urls.judge_urls(pages(spark, addresses), []).collect()} == {"allow"}
    assert urls.judge_urls(pages(spark, []), RULES).count() == 0
