"""Searches over vectors equal plain comparisons of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import embedding_dedup, topk

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def near_copies(seed, groups=40, width=16):
    """Random vectors with near and exact copies."""
    rng = np.random.default_rng(seed)
    out = []
    for size in rng.integers(1, 12, groups):
        first = rng.normal(size=width)
        out += [first + rng.normal(size=width) * rng.choice([0, 0.1, 0.25]) for _ in range(size)]
    return np.array(out, np.float32)


def rows_of(vectors):
    return [(k, [float(y) for y in x], 0) for k, x in enumerate(vectors)]


def classes(vectors, start=0):
    """Id, links, class and whether it is kept of each vector, from all cosines; ids count from ``start``."""
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = units @ units.T >= 0.95
    lowest = np.arange(len(units))
    for _ in units:
        lowest = np.where(linked, lowest, len(units)).min(1)
    return [(start + k, int(linked[k].sum()) - 1, start + int(lowest[k]), bool(lowest[k] == k)) for k in range(len(units))]


@pytest.mark.parametrize("tile", [topk.TILE, 5])
def test_top_products_equal_all_products(spark, monkeypatch, tile):
    monkeypatch.setattr(topk, "TILE", tile)
    vectors = near_copies(1)
    table = spark.createDataFrame(rows_of(vectors), SCHEMA)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # a small table would go to one task
    before = {x: spark.conf.get(x) for x in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    pairs = topk._paired(*[topk.usable(table, "vec_id", "embedding")] * 2).select(F.spark_partition_id()).distinct().count()
    for name, value in before.items():
        spark.conf.set(name, value)
    assert (pairs > 1) == (tile == 5)
    found = topk.top_products(table.where("vec_id % 7 = 0"), table, k=5).collect()
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    expected = []
    for q in range(0, len(vectors), 7):
        scores = sorted((-int(whole[q] @ x), k) for k, x in enumerate(whole) if k != q)[:5]
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == expected


def test_top_products_of_odd_rows(spark):
    rows = [(0, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, None, 0), (4, [float("nan"), 1.0], 0), (5, [None, 1.0], 0),
            (6, [3.0], 0), (None, [1.0, 1.0], 0), (7, [float("inf"), 0.0], 0), (8, [1e30, 1e30], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = topk.top_products(table.where("vec_id = 0"), table, k=3).collect()
    score = 1024 * 1024 * 5
    assert sorted(map(tuple, found)) == [(0, 1, 8, 2**63 - 1), (0, 2, 1, score), (0, 3, 2, score)]
    assert topk.top_products(table.limit(0), table).count() == 0


@pytest.mark.parametrize("block", [2048, 5])
def test_near_duplicates_equal_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "ROOTS", 1)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    vectors = near_copies(2)
    found = embedding_dedup.duplicate_classes(spark.createDataFrame(rows_of(vectors), SCHEMA), deviations=np.inf).collect()
    assert sorted(map(tuple, found)) == classes(vectors)


def test_few_links_are_missed_where_vectors_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ROOTS", 1)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(4000, 8)) @ rng.normal(size=(8, 128))).astype(np.float32)
    found = embedding_dedup.duplicate_classes(spark.createDataFrame(rows_of(vectors), SCHEMA)).agg({"n_links": "sum"}).first()[0]
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = int((units @ units.T >= 0.95).sum()) - len(units)
    assert links > 500 and 0.99 * links <= found <= links


def test_near_duplicates_of_all_widths(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ROOTS", 1)
    rows, expected = [], []
    for seed, groups, width in ((2, 40, 16), (3, 30, 12), (4, 4, 8), (5, 3, 5)):
        vectors = near_copies(seed, groups, width)
        expected += classes(vectors, len(rows))
        rows += [(k, x, 0) for k, (_, x, _) in enumerate(rows_of(vectors), len(rows))]
    assert sorted(map(tuple, embedding_dedup.duplicate_classes(spark.createDataFrame(rows, SCHEMA), deviations=np.inf).collect())) == expected


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [5.0, 0.0], 0), (3, [0.0, 0.0], 0), (4, [0.0, 0.0], 0), (5, None, 0), (6, [float("nan"), 1.0], 0),
            (7, [1.0, None], 0), (8, [1.0, 0.0], 0), (9, [-1.0, 0.0], 0)]
    found = embedding_dedup.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    links = {1: (2, 1), 2: (2, 1), 8: (2, 1)}
    assert sorted(map(tuple, found)) == [(k, *links.get(k, (0, k)), links.get(k, (0, k))[1] == k) for k in range(1, 10)]
    empty = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.duplicate_classes(empty).count() == 0
