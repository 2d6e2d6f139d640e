"""The ranked search against scores worked out one by one."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def plain_ranking(queries, docs, k):
    counts = {n: Counter(plain_terms(text)) for n, (_, text) in enumerate(docs)}
    full = sum(1 for x in counts.values() if x)
    words = sum(x.total() for x in counts.values())
    holding = Counter(term for x in counts.values() for term in x)
    for item, text in queries:
        scores = []
        for n, found in counts.items():
            score = 0
            for term in plain_terms(text):
                if found[term]:
                    norm = 100 - 75 + 75 * found.total() * full // words
                    weight = math.floor(1000 * math.log((2 * full + 2) / (2 * holding[term] + 1)))
                    score += weight * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * norm))
            if score > 0:
                scores.append((-score, docs[n][0] is None, docs[n][0] or 0))
        yield from ((item, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scores)[:k], 1))


def frames(spark, queries, docs):
    return spark.createDataFrame(queries, "item_id bigint, text string"), spark.createDataFrame(docs, "doc_id bigint, text string")


@pytest.mark.parametrize(("width", "block"), [(ranking.WIDTH, ranking.QUERY_WORDS), (4, 20)])
def test_ranking_equals_all_scores(spark, monkeypatch, width, block):
    monkeypatch.setattr(ranking, "QUERY_WORDS", block)
    monkeypatch.setattr(ranking, "WIDTH", width)
    random = np.random.default_rng(5)
    names = [f"w{x}" for x in range(60)] + ["Ñu", "ñU", "é", "E3"]

    def text(size):
        return " ".join(names[min(int(x), 63)] for x in random.exponential(12, size))

    docs = [(int(random.integers(0, 150)), text(random.integers(0, 60))) for _ in range(200)]  # some ids repeat
    docs += [(None, text(30)), (None, None), (900, None), (901, "--"), (902, docs[0][1]), (903, docs[0][1]), (904, text(9000))]
    queries = [(n, text(random.integers(1, 12))) for n in range(20)] + [(3, "w1"), (50, None), (51, "unknown"), (52, "")]
    found = ranking.rank_documents(*frames(spark, queries, docs)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_ranking(queries, docs, 10)))


def test_ranking_of_empty_tables(spark):
    queries, docs = frames(spark, [(1, "a")], [(1, "a b"), (2, "c")])
    assert ranking.rank_documents(queries.limit(0), docs).count() == 0
    assert ranking.rank_documents(queries, docs.limit(0)).count() == 0
    assert ranking.rank_documents(queries, docs).columns == ["item_id", "rank", "doc_id", "score"]


def test_few_documents_need_an_exact_score(monkeypatch):
    """A task that has good documents already skips those whose bound is lower."""
    search = ranking._Search([np.array([0])], [b"a"], np.array([1000]), 100, 1000, 1)
    seen = []
    merged = search._merged
    monkeypatch.setattr(search, "_merged", lambda held, docs, score: seen.extend(docs.tolist()) or merged(held, docs, score))
    counts = np.arange(100, 0, -1)
    batch = ranking.pa.RecordBatch.from_pydict({
        "doc": np.arange(100), "length": np.full(100, 10), "terms": ranking.pa.array([[0]] * 100, ranking.pa.list_(ranking.pa.int32())),
        "counts": ranking.pa.array([[int(x)] for x in counts], ranking.pa.list_(ranking.pa.int32()))})
    (found,) = search.run([batch])
    assert found.column(1).to_pylist() == [0] and seen == [0]
