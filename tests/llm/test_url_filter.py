import random
from collections import defaultdict
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from ratewise.llm.url_filter import host_reputation, judge_urls, with_domains

SCHEMA = "page_id long, url string, bad boolean, host string, verdict string"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, b, "x", "y") for i, (u, b) in enumerate(rows)], SCHEMA)


def slow_shares(groups, prior):
    """``{group: (share, weight)}`` from ``{group: (n, bad)}`` and each group's prior share."""
    used = {g: v for g, v in groups.items() if v[0]}
    chance = {g: prior[g] * (1 - prior[g]) for g in used}
    seen = sum((bad - n * prior[g]) ** 2 / n for g, (n, bad) in used.items())
    slope = sum(chance[g] * (n - 1) for g, (n, _) in used.items())
    alike = (seen - sum(chance.values())) / slope if slope else 0
    weight = min(1000, max(1, 1 / alike - 1)) if alike > 0 else 1000
    return {g: ((weight * prior[g] + bad) / (weight + n), weight) for g, (n, bad) in groups.items()}


def test_reputation_matches_plain_python(spark):
    rng = random.Random(2)
    hosts = [f"{a}.{b}.{c}" for c in ("com", "org", "co.uk") for b in ("one", "two", "six") for a in "abcd"]
    rows = [(h, rng.choice([None, rng.random() < i % 9 / 9])) for i, h in enumerate(hosts) for _ in range(40)]
    sums = [defaultdict(lambda: [0, 0]) for _ in range(3)]
    for host, bad in rows:
        suffix = "co.uk" if host.endswith("co.uk") else host.split(".")[-1]
        for level, name in zip(sums, (suffix, host.split(".", 1)[1], host)):
            level[name][0] += bad is not None
            level[name][1] += bool(bad)
    n, bad = map(sum, zip(*sums[0].values()))
    top = slow_shares(sums[0], dict.fromkeys(sums[0], (bad + 1) / (n + 2)))
    middle = slow_shares(sums[1], {d: top[d.split(".", 1)[1]][0] for d in sums[1]})
    want = slow_shares(sums[2], {h: middle[h.split(".", 1)[1]][0] for h in sums[2]})
    got = host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()
    assert len(got) == len(hosts)
    for r in got:
        share, weight = want[r["host"]]
        low = share - NormalDist().inv_cdf(0.95) * (share * (1 - share) / (weight + r["n"] + 1)) ** 0.5
        assert (r["share"], r["low"]) == pytest.approx((share, low), abs=1e-6)


def test_rules_come_first_and_reputation_decides_the_rest(spark):
    rows = [("https://Sub.Example.NET/de/1?a=/en/", None), ("http://example.net/en/2#x", None),
            ("http://m.example.com/de/", None), ("http://a.org/fr/x", None), ("http://notexample.com/de/", None),
            ("http://example.net", None), (None, None), ("mailto:x", None), ("", None)]
    rows += [("http://spam.test/1", True)] * 60 + [("http://fine.info/1", False)] * 300
    rows += [("http://fine.info/1", True)] * 5 + [("http://once.info/", True)]
    got = judge_urls(pages(spark, rows), F.col("bad")).orderBy("page_id").collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {
        "page_id", "url", "bad", "host", "path", "rule", "verdict"}
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got[:9]] == [
        ("sub.example.net", "/de/1", "net/", "block"), ("example.net", "/en/2", "example.net/en/", "allow"),
        ("m.example.com", "/de/", "example.com/de/", "block"), ("a.org", "/fr/x", "org/fr/", "allow"),
        ("notexample.com", "/de/", None, "allow"), ("example.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    verdicts = {r["host"]: r["verdict"] for r in got[9:]}
    assert verdicts == {"spam.test": "block", "fine.info": "allow", "once.info": "allow"}


def test_registered_domains(spark):
    hosts = ["a.b.co.uk", "b.com", "com", "", "10.0.0.1", "u@a.b.de:80", "..", "x.co"]
    got = with_domains(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert [(r["domain"], r["suffix"]) for r in got] == [
        ("b.co.uk", "co.uk"), ("b.com", "com"), ("com", "com"), ("", ""), ("10.0.0.1", ""), ("b.de", "de"),
        ("..", ""), ("x.co", "co")]


def test_no_pages_and_no_labels(spark):
    assert judge_urls(pages(spark, []), F.col("bad")).count() == 0
    assert judge_urls(pages(spark, [("http://a.b/c", None)]), F.col("bad"), rules={}).first()["verdict"] == "allow"
