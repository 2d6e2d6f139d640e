"""Manifests against trees that are hashed level by level."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def plain_hash(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return plain_hash("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def plain_tree(nodes):
    """The last node, and the siblings of each first one, level by level."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf].append("".join(nodes[x] for x in run if x != k))
        nodes, under = [plain_hash("".join(nodes[k] for k in run)) for run in runs], [[leaf for k in run for leaf in under[k]] for run in runs]
    return nodes[0], ["".join(x) for x in paths]


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, plain_leaf(row), row))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: plain_tree([leaf for *_, leaf, _ in sorted(groups[x], key=lambda y: y[:3])]) for x in names}
    root, above = plain_tree([trees[x][0] for x in names])
    for name, more in zip(names, above, strict=True):
        for (*_, leaf, row), path in zip(sorted(groups[name], key=lambda y: y[:3]), trees[name][1], strict=True):
            yield row[0], leaf, trees[name][0], root, path + more


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 16, "a": 17, "é": 257, "z": 300, "Z": 2} | {f"s{k}": 1 for k in range(14)}
    rows = [(None if k == 3 else 7 * k % size if k % 50 else 5, name, f"Text {k}") for name, size in sizes.items() for k in range(size)]
    docs = spark.createDataFrame([(*x, "-") for x in rows], "doc_id bigint, source string, text string, leaf string")
    found = manifest.merkle_manifest(docs, COLUMNS, levels=levels, changed=F.upper("text"))
    found = found.withColumns({"path": manifest.siblings(F.col("witness")), "folded": manifest.folded(F.col("leaf"), F.col("witness")),
                               "bad": manifest.folded(manifest.row_hash(F.col("changed")), F.col("witness"))}).collect()
    assert sorted(str((x.doc_id, x.leaf, x.subroot, x.root, x.path)) for x in found) == sorted(map(str, plain_manifest(rows)))
    assert all(x.folded == x.root != x.bad for x in found)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id bigint, source string, text string")
    (row,) = manifest.merkle_manifest(docs, COLUMNS).collect()
    assert row.leaf == row.subroot == row.root == plain_hash("1:1--") and row.witness == []
    assert manifest.merkle_manifest(docs.limit(0), COLUMNS).count() == 0
