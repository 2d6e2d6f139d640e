"""A Merkle manifest of a table: one hash for all rows, one for each group, and a proof for every row.

The rows of a group are the leaves of a tree, in the order of their id. Every 16 consecutive nodes become
their hash, until one is left; the groups' last nodes are joined in the same way into the root.

Trees are built by appending. A node that is appended opens a subtree, to which a partial witness is
attached: the siblings on either side of its leaves' path so far. Each time a run of siblings is complete, it
extends the witnesses of all subtrees in it. Tasks do so for aligned blocks of leaves. The blocks' hashes are
then appended to the next tree, and their witnesses extend those of the leaves on the way back, so no task
ever holds more than a block.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.store import saved

#: Siblings that are hashed together, and levels of a block: a task holds at most WIDTH**LEVELS leaves.
WIDTH, LEVELS = 16, 3
WITNESS = "array<struct<before: string, after: string>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 over the columns' text: its length in bytes, a colon and itself; a dash for a missing value."""
    texts = [x.cast("string") for x in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and a witness lead to. It equals the manifest's root only if the leaf's row is unchanged."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(witness: Column) -> Column:
    """All hashes of a witness as one text, from the leaf's siblings up."""
    return F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), "")


def appended(nodes: list[str], levels: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The hash of a tree with so many levels, and each node's witness, from appending the nodes one by one."""
    witness: list[list[tuple[str, str]]] = [[] for _ in nodes]
    open_runs: list[list[tuple[str, int]]] = [[] for _ in range(levels + 1)]  # subtrees without a parent: hash and first leaf

    def complete(level: int, end: int) -> None:
        run, open_runs[level] = open_runs[level], []
        text = "".join(x for x, _ in run)
        firsts = [x for _, x in run]
        for k, (start, stop) in enumerate(zip(firsts, [*firsts[1:], end], strict=True)):
            sides = text[: 64 * k], text[64 * (k + 1) :]
            for leaf in range(start, stop):
                witness[leaf].append(sides)
        open_runs[level + 1].append((sha256(text.encode()).hexdigest(), firsts[0]))

    for leaf, node in enumerate(nodes):
        open_runs[0].append((node, leaf))
        for level in range(levels):
            if len(open_runs[level]) == WIDTH:
                complete(level, leaf + 1)
    for level in range(levels):
        if open_runs[level]:
            complete(level, len(nodes))
    return open_runs[levels][0][0], witness


def _append_block(block: pa.Table, levels: int) -> tuple[pa.Table, str, list[list[tuple[str, str]]]]:
    """The block's rows in order, its hash and its nodes' witnesses. A block that is a whole tree ends at its last node."""
    block = block.sort_by("place")
    size = block["size"][0].as_py()
    if size <= WIDTH**levels:
        levels = next(k for k in range(levels + 1) if WIDTH**k >= size)
    return block, *appended(block["node"].to_pylist(), levels)


def _block_hash(block: pa.Table, levels: int) -> pa.Table:
    block, node, _ = _append_block(block, levels)
    tree, place, size = (block[x][0].as_py() for x in ("tree", "block", "size"))
    return pa.table({"tree": [tree], "place": pa.array([place], pa.int64()), "size": pa.array([-(-size // WIDTH**levels)], pa.int64()), "node": [node]})


def _block_witnesses(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The block's rows with their witnesses, extended by that of the block itself."""
    block, _, own = _append_block(block, levels)
    more = [(x["before"], x["after"]) for x in above["witness"][0].as_py()]
    steps = [step for witness in own for step in (*witness, *more)]
    sides = [pa.array([x[k] for x in steps], pa.string()) for k in (0, 1)]
    ends = np.cumsum([0, *(len(x) + len(more) for x in own)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))
    return block.drop_columns(["block"]).append_column("subroot", pa.array([above["subroot"][0].as_py()] * len(own), pa.string())).append_column("witness", lists)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, the row's number in its ``tree`` from 0, and ``size``, the tree's number of rows. No task holds a whole tree."""
    rows = saved(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "leaves")
    counts = rows.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    counts = counts.select("tree", "part", (F.sum("rows").over(whole.orderBy("part")) - F.col("rows")).alias("before"), F.sum("rows").over(whole).alias("size"))
    number = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return saved(rows.withColumn("number", number).join(counts, ["tree", "part"]).withColumn(
        "place", F.col("before") + F.col("number") - 1).drop("part", "number", "before"), "places")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {WIDTH**levels}"))


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the hashes of their blocks, of the blocks' blocks and so on, until each tree has one node."""
    largest, stages = nodes.agg(F.max("size")).first()[0] or 0, [nodes]
    while True:
        blocks = _blocks(stages[-1].select("tree", "place", "size", "node"), levels).groupBy("tree", "block")
        hashes = blocks.applyInArrow(lambda block: _block_hash(block, levels), "tree string, place bigint, size bigint, node string")
        stages.append(saved(hashes, "blocks"))
        largest = -(-largest // WIDTH**levels)
        if largest <= 1:
            return stages


def _witnessed(stages: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The first stage's nodes with their witnesses, given those of the last stage's nodes."""
    for nodes in reversed(stages[:-1]):
        schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in nodes.schema) + f", subroot string, witness {WITNESS}"
        upper = above.select("tree", "place", "subroot", "witness").groupBy("tree", "place")
        above = _blocks(nodes, levels).groupBy("tree", "block").cogroup(upper).applyInArrow(lambda block, one: _block_witnesses(block, one, levels), schema)
    return above


def merkle_manifest(docs: DataFrame, columns: list[str], group: str = "source", id_column: str = "doc_id", levels: int = LEVELS, **kept: Column) -> DataFrame:
    """The manifest of a table: each row's id, ``leaf``, ``subroot`` of its group, ``root``, ``witness`` and the ``kept`` columns.

    A leaf is the hash of the given columns (``row_hash``). Leaves are in the order of the id, missing ids first,
    and rows that repeat an id in the order of their hashes; groups are in the order of their UTF-8 bytes, a
    missing one first. A witness lists the siblings on the way to the root (``folded``). Other columns don't matter.
    Tasks hold blocks of 16 to the power of ``levels`` rows; the result doesn't depend on it.
    """
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # a dash sorts before all others
    leaves = _placed(docs.select(tree.alias("tree"), F.col(id_column).alias("id"), row_hash(*map(F.col, columns)).alias("node"),
                                 F.struct(F.lit(0), *[x.alias(name) for name, x in kept.items()]).alias("kept")), ["id", "node"])
    groups = _grown(leaves, levels)
    subroots = _placed(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    joined = _grown(subroots, levels)
    top = joined[-1].select("tree", "place", F.lit("").alias("subroot"), F.array().cast(WITNESS).alias("witness"), "node")
    root = top.select("node").first()
    named = _witnessed(joined, top, levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "witness")
    return _witnessed(groups, saved(named, "subroots"), levels).select(
        F.col("id").alias(id_column), F.col("node").alias("leaf"), "subroot", F.lit(root and root.node).cast("string").alias("root"), "witness",
        *[F.col(f"kept.{name}") for name in kept])


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the folder's ``documents``, and what its proofs say once every fifth text has lost its capitals."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_hash(*map(F.col, columns[:-1]), small))
    rows = merkle_manifest(docs, columns, changed=changed)
    return rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")), 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
