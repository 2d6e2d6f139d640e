"""Mixing, sharding and URL verdicts against the laws that they promise."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import mixing, sharding, url_filter

DOCS = "doc_id bigint, text string, source string, size string"


def documents(spark, sources=7, each=60):
    rows = [(s * each + k, " ".join(["x"] * (1 + (k * 37 + s) % 90)), None if s == 0 else f"s{s}", "-") for s in range(sources) for k in range(each * (1 + 5 * (s == 3)))]
    return spark.createDataFrame([(k, *x[1:]) for k, x in enumerate(rows)], DOCS)


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[k % len(weights)] for k, x in enumerate(order)}
    full, left = {}, dict(weight)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        share = {x: rest * w / sum(left.values()) for x, w in left.items()}
        above = [x for x in share if share[x] > most * sizes[x]]
        if not above:
            return share | full
        for x in above:
            full[x] = most * sizes[x]
            del left[x]


@pytest.mark.parametrize("block", [mixing.BLOCK, 8])
def test_mix_meets_its_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    docs = documents(spark)
    rows = mixing.mixed_copies(docs).collect()
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for x in rows:
        sizes[x.source] += x.size
        taken[x.source] += x.taken
        target[x.source] = x.target
        largest[x.source] = max(largest[x.source], x.size)
        assert x.taken == x.copies * x.size <= 3 * x.size
    expected = plain_targets(sizes)
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= largest[source] / 2 + 1e-6
    again = mixing.mixed_copies(docs.repartition(5, "text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixed_documents_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", None), (2, "", None, None), (None, "x y", "b", None), (3, "x", "b", None), (3, "x", "b", None)], DOCS)
    assert mixing.mixed_copies(docs).count() == 5
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_are_balanced_and_in_order(spark, tmp_path):
    docs = documents(spark)
    rows = sorted(sharding.balanced_shards(docs, 5).collect(), key=lambda x: x.doc_id)
    total, largest = sum(x["size"] for x in rows), max(x["size"] for x in rows)
    places = [(x.shard, x.slot) for x in rows]
    assert places == sorted(places)
    for shard in range(5):
        own = [x for x in rows if x.shard == shard]
        assert [x.slot for x in own] == list(range(len(own)))
        assert abs(sum(x["size"] for x in own) - total / 5) < largest
    sharding.write_shards(docs, f"{tmp_path}/shards", 5)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted((x.shard, x.slot) for x in written.select("shard", "slot").collect()) == places


def test_shards_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "é", None, None), (1, None, None, None), (1, "", None, None), (2, "y" * 100_000, None, None)], DOCS)
    found = [(x.doc_id, x["size"], x.text_crc32) for x in sharding.balanced_shards(docs, 3).collect()]
    assert sorted(found, key=str) == sorted([(None, 3, zlib.crc32("é".encode())), (1, 1, 0), (1, 1, 0), (2, 100_001, zlib.crc32(b"y" * 100_000))], key=str)
    assert sharding.balanced_shards(docs.limit(0), 3).count() == 0


URLS = [
    ("https://www.Example.com/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/", "allow"), ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("x://a.com/", "a.com", "/", "com/", "allow"), ("x://a.com", "a.com", "", None, None), ("http://net/es/x", "net", "/es/x", "net/es/", "block"),
    ("http://a.net#/es/", "a.net", "", None, None), ("http://hornet/es/", "hornet", "/es/", None, None), (None, "", "", None, None), ("/en/ a.com", "", "", None, None),
    ("a://b://c/", "b:", "//c/", None, None), ("http://ÄB.com:80/q\n/r", "Äb.com:80", "/q\n/r", None, None),
]


def test_url_rules(spark):
    pages = spark.createDataFrame([(x[0], k, "old") for k, x in enumerate(URLS)], "url string, page_id int, host string")
    labelled = spark.createDataFrame([], "host string, bad boolean")
    found = sorted(url_filter.judge_urls(pages, labelled, url_filter.PAGE_RULES).collect(), key=lambda x: x.page_id)
    assert [(x.url, x.host, x.path, x.rule, x.verdict) for x in found] == [(*x[:4], x[4] or "allow") for x in URLS]


def test_reputation_is_shrunk_to_the_level_above(spark):
    seen = {"bad.one.org": (50, 50), "new.one.org": (1, 1), "good.one.org": (0, 80), "a.two.org": (2, 60), "b.two.org": (1, 60), "c.two.co.uk": (3, 90)}
    rows = [(host, k < bad) for host, (bad, count) in seen.items() for k in range(count)] + [(None, True), ("x.org", None)]
    found = {x.host: x for x in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert set(found) == set(seen)
    assert found["bad.one.org"].low > 0.5 > found["new.one.org"].low
    assert found["good.one.org"].rate < found["new.one.org"].rate < 1
    assert all(x.low <= x.rate <= x.high for x in found.values())
    level = url_filter._levels(F.lit("a.b.two.co.uk:80"))
    assert tuple(spark.range(1).select(level["domain"], level["suffix"]).first()) == ("two.co.uk", "co.uk")


def test_short_documents_make_up_for_the_last_long_one(spark):
    docs = [(k, "a", "w " * n) for k, n in enumerate([900, 700, *range(1, 40)])] + [(k, "b", "w " * 50) for k in range(100, 150)]
    for x in mixing.mixed_copies(spark.createDataFrame(docs, "doc_id long, source string, text string")).groupBy("source").agg(
            {"taken": "sum", "target": "max"}).collect():
        assert abs(x["sum(taken)"] - x["max(target)"]) <= {"a": 5, "b": 25}[x["source"]]
