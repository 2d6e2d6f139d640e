"""Near-copy classes equal those of a brute-force comparison of all pairs of small documents."""

import random
import re

import pytest

from strata.llm import jaccard
from strata.llm.components import connected_components


def shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    first = {}
    for x, (key, _) in zip(label, rows):
        first[x] = min(first.get(x, key), key)
    return sorted((key, len(s), first[x]) for x, s, (key, _) in zip(label, sets, rows))


def near_copies(seed, groups=12, copies=9):
    """Made-up texts: copies of a few originals with some words changed, and a line that many share."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    shared = " ".join(rng.choices(words, k=12))
    rows = []
    for _ in range(groups):
        text = rng.choices(words, k=rng.choice([4, 6, 40, 120]))
        for _ in range(copies):
            changed = [rng.choice(words) if rng.random() < 0.02 else w for w in text]
            rows.append((len(rows), " ".join(changed) + (f"\n{shared}" if rng.random() < 0.5 else "")))
    return rows


def classes(spark, rows, schema="doc_id bigint, text string"):
    found = jaccard.jaccard_classes(spark.createDataFrame(rows, schema))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = near_copies(seed)
    assert classes(spark, rows) == expected(rows)


def test_small_blocks_give_the_same_classes(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 3)
    monkeypatch.setattr(jaccard, "COLUMNS", 16)
    rows = near_copies(3, groups=5, copies=14)
    assert classes(spark, rows) == expected(rows)


def test_odd_rows(spark):
    long = " ".join(f"x{k}" for k in range(300_000))
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two three four"), (7, "one\ttwo three\nfour"),
        (8, "É e f g h i"), (9, "é e f g h i"), (10, long), (11, long + " end"), (12, "a b"), (13, "a b"),
    ]
    assert classes(spark, rows) == expected(rows)


def test_empty_table_and_other_columns(spark):
    assert classes(spark, []) == []
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (2, "a b c d e f", "y"), (None, "z", None)],
                                 "doc_id bigint, text string, node string")
    kept = jaccard.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(1, "a b c d e f", "x"), (None, "z", None)], key=str)


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert dict(map(tuple, found.collect())) == {**{k: 0 for k in range(41)}, 90: 90, 95: 90, 100: 90}
