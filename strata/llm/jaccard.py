"""Documents linked by the Jaccard similarity of their word shingles, without comparing all pairs.

The incidence matrix of documents by shingles, times its own transpose, holds the number of shingles
that any two documents share. It is computed in blocks, and only where a pair can reach the threshold:

1.  Texts with the same set of shingles become one row of the matrix.
2.  Two sets can only reach the threshold if they share one of their rarest shingles (about a quarter
    of each set), so a first product uses those columns alone. Rarity comes from a sketch of fixed
    size that counts the shingles of all documents; it decides the amount of work, never the result.
3.  Rows that share rare shingles are gathered in groups, and groups are cut into blocks of bounded
    size. Pairs inside a group are counted as matrix products, the few across groups by a join. Pairs
    whose count is below the least that their sizes allow are discarded.
4.  A second product over all shingles of the remaining rows gives the exact similarities.

Sets and shingles are compared by 64-bit hashes: among a billion different texts, the chance that any
two are taken for one is about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shingles import mix, shingle_sets
from strata.llm.store import hand_over_by_size, merged_array, saved, sorted_groups

#: Two documents are linked if they share at least this many hundredths of their joint shingles.
PERCENT = 75
#: Rows of the matrix, and shingles in them, that a block holds on average.
BLOCK_ROWS, BLOCK_SHINGLES = 512, 500_000
#: Columns multiplied at a time.
COLUMNS = 2048
#: Groups that share this many rare shingles are merged.
TIED = 8
_SLOTS, _BITS = 1 << 20, 1 << 23


def jaccard_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links. Missing texts and texts without
    words have no shingles and are linked with nothing. Rows that repeat an id are kept. A row without
    an id takes part in links, but never names a component. Other columns are ignored.
    """
    hand_over_by_size(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = docs.select("text")
    described = saved(_described(docs, _rarity(texts), percent), "shingle_sets")
    shared = saved(_shared(described), "shared_shingles")
    blocks = saved(_candidates(saved(_grouped(shared), "shingle_groups"), percent), "similar_blocks")
    links = _links(texts, blocks, percent)
    rows = described.groupBy("node").agg(F.min("id").alias("first_id"))
    classes = connected_components(links).join(rows, "node")
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = classes.join(names, "component").select("node", "component_id")
    label = rows.join(linked, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    empty, full = described.where("size = 0"), described.where("size > 0")
    return (
        full.join(label, "node").select("id", F.col("size").alias("n_shingles"), "component_id")
        .union(empty.select("id", "size", "id")).withColumnRenamed("id", id_column)
    )


def one_of_each_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that name their class, with all columns; the rest are near copies of one of these.

    Rows with the same id stand for one document and stay or go together. Rows without an id stay.
    """
    classes = jaccard_classes(docs, id_column, text_column)
    copies = classes.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct()
    return docs.join(copies, id_column, "left_anti")


def _slots(hashes: np.ndarray, count: int) -> np.ndarray:
    return (hashes & np.uint64(count - 1)).astype(np.int64)


def _set_hash(found: np.ndarray) -> int:
    return int(mix(np.array([mix(found ^ np.uint64(len(found))).sum()], np.uint64)).view(np.int64)[0])


def _prefix(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of its rarest shingles a set must show for every similar set to share one of them."""
    return size - -(-percent * size // 100) + 1


def _rarity(texts: DataFrame) -> np.ndarray:
    """For each slot of shingle hashes, how common they are, on a logarithmic scale."""

    def count(batches) -> np.ndarray:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for found in _joined(shingle_sets(batch.column(0))):
                counts += np.bincount(_slots(found, _SLOTS), minlength=_SLOTS)
        return counts

    counts = merged_array(texts, count, np.add, np.zeros(_SLOTS, np.int64))
    return np.minimum(65_535, 1024 * np.log2(1.0 + counts)).astype(np.uint16)


def _joined(sets: Iterator[np.ndarray], at_once: int = 1 << 20) -> Iterator[np.ndarray]:
    held, size = [], 0
    for found in sets:
        held.append(found)
        size += len(found)
        if size >= at_once:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _described(docs: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """Per document: hash and size of its set, and the set's rarest shingles, once in each task."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, rarest = [], [], []
            for found in shingle_sets(batch.column(1)):
                node = _set_hash(found)
                nodes.append(node)
                sizes.append(len(found))
                if node in seen or not len(found):
                    rarest.append(found[:0])
                else:
                    seen.add(node)
                    order = np.argsort(rarity[_slots(found, _SLOTS)], kind="stable")
                    rarest.append(found[order[: _prefix(len(found), percent)]])
            ends = np.cumsum([0, *map(len, rarest)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint64), *rarest]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["id", "node", "size", "rarest"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {kind}, node bigint, size bigint, rarest array<bigint>")


def _shared(described: DataFrame) -> DataFrame:
    """Rare shingles of at least two sets, with each of these sets and the first of them as centre."""
    rows = described.select(F.explode("rarest").alias("shingle"), "node", "size")
    ordered = rows.repartition("shingle").sortWithinPartitions("shingle", "node")
    return ordered.mapInArrow(_with_centres, "shingle bigint, node bigint, size bigint, centre bigint")


def _with_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    centre: list | None = None  # shingle, node and size of the first row of the run that a batch ends in
    last, told = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle, node, size = (x.to_numpy() for x in batch.columns)
        if centre:
            shingle, node, size = (np.concatenate(([x], y)) for x, y in zip(centre, (shingle, node, size), strict=True))
        same = shingle[1:] == shingle[:-1]
        fresh = np.concatenate(([True], ~(same & (node[1:] == node[:-1]))))
        if last is not None and len(fresh) > 1 and shingle[1] == last[0] and node[1] == last[1]:
            fresh[1] = False
        shingle, node, size = shingle[fresh], node[fresh], size[fresh]
        starts = np.concatenate(([True], shingle[1:] != shingle[:-1]))
        first = np.flatnonzero(starts)
        run = np.cumsum(starts) - 1
        out = np.bincount(run)[run] > 1
        if centre and told:
            out[0] = False
        last = (shingle[-1], node[-1])
        told = bool(np.count_nonzero(run == run[-1]) > 1 or (told and len(first) == 1))
        centre = [x[first[-1]] for x in (shingle, node, size)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[out]) for x in (shingle, node, size, node[first][run])], ["shingle", "node", "size", "centre"]
        )


def _most_frequent(votes: DataFrame, of: str, choice: str, least: int = 1) -> DataFrame:
    counted = votes.groupBy(of, choice).agg(F.count("*").alias("votes")).where(F.col("votes") >= least)
    return counted.groupBy(of).agg(F.max_by(choice, F.struct("votes", choice)).alias(choice))


def _followed(choice: DataFrame, of: str, to: str) -> DataFrame:
    """Replace each choice by the choice of the one chosen."""
    following = choice.select(F.col(of).alias(to), F.col(to).alias("next"))
    return choice.join(following, to, "left").select(of, F.coalesce("next", to).alias(to))


def _grouped(shared: DataFrame) -> DataFrame:
    """The rows of ``shared`` with a group for each set; similar sets are nearly always in one group."""
    first = saved(_followed(_most_frequent(shared, "node", "centre"), "node", "centre").withColumnRenamed("centre", "group"), "first_groups")
    rows = shared.select("shingle", "node", "size").join(first, "node")
    among = rows.select("shingle", "group").distinct()
    lowest = among.groupBy("shingle").agg(F.min("group").alias("lower"), F.count("*").alias("n")).where("n > 1")
    ties = among.join(lowest, "shingle").where("group > lower")
    # written first, so that the join below is free to split a group that holds many of the rows
    merged = saved(_followed(_most_frequent(ties, "group", "lower", TIED), "group", "lower"), "merged_groups")
    return rows.join(merged, "group", "left").select(
        "shingle", "node", "size", F.coalesce("lower", "group").alias("group")
    )


def _candidates(grouped: DataFrame, percent: int) -> DataFrame:
    """Blocks of sets that may be similar: columns ``block`` and ``node``."""
    sets = grouped.select("group", "node", "size").distinct()
    cuts = sets.groupBy("group").agg(F.count("*").alias("n"), F.sum("size").alias("all")).where("n > 1").select(
        "group", F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("all") / BLOCK_SHINGLES)).cast("int").alias("cuts")
    )
    cuts = saved(cuts, "group_cuts")
    own = F.pmod(F.xxhash64("node"), "cuts").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    inside = (
        grouped.join(cuts, "group").withColumn("own", own).withColumn("other", other)
        .select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "node", "size", "shingle")
        .repartition("block").sortWithinPartitions("block", "node")
    )

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, node, size, shingle in sorted_groups(batches):
            nodes, first, row = np.unique(node, return_index=True, return_inverse=True)
            if len(nodes) < 2:
                continue
            enough = _product(row, shingle, len(nodes)) >= _least_shared(size[first], percent)
            np.fill_diagonal(enough, False)
            if len(kept := nodes[enough.any(1)]):
                yield pa.RecordBatch.from_pydict({"block": pa.array(np.full(len(kept), block[0])), "node": pa.array(kept)})

    return inside.mapInArrow(possible, "block bigint, node bigint").union(_across(grouped, percent))


def _least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    """How many rare shingles each pair of sets has in common at least, if it reaches the threshold."""
    joint, rest = size[:, None] + size, size - _prefix(size, percent)
    return np.maximum(1, -(-percent * joint // (100 + percent)) - np.maximum(rest[:, None], rest))


def _across(grouped: DataFrame, percent: int) -> DataFrame:
    """Blocks of two sets from different groups that share enough rare shingles."""
    among = grouped.select("shingle", "group").distinct()
    left, right = (grouped.select("shingle", F.col("group").alias(f"g{k}"), F.col("node").alias(f"n{k}"), F.col("size").alias(f"s{k}")) for k in (1, 2))
    ties = among.withColumnRenamed("group", "g1").join(among.withColumnRenamed("group", "g2"), "shingle").where("g1 < g2")
    pairs = ties.join(left, ["shingle", "g1"]).join(right, ["shingle", "g2"]).where(
        f"100 * least(s1, s2) >= {percent} * greatest(s1, s2)"
    )
    rest = F.ceil(percent * F.greatest("s1", "s2") / 100) - 1
    needed = F.ceil(percent * (F.col("s1") + F.col("s2")) / (100 + percent)) - rest
    enough = pairs.groupBy("n1", "n2", "s1", "s2").agg(F.count("*").alias("shared")).where(F.col("shared") >= needed)
    return enough.select(F.xxhash64("n1", "n2").alias("block"), F.explode(F.array("n1", "n2")).alias("node"))


def _product(row: np.ndarray, shingle: np.ndarray, rows: int) -> np.ndarray:
    """Shingles that each two rows share: the incidence matrix times its transpose, some columns at a time."""
    _, column, count = np.unique(shingle, return_inverse=True, return_counts=True)
    often = count > 1
    column, row = (np.cumsum(often) - 1)[column][often[column]], row[often[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((rows, rows), np.float32)
    for start in range(0, int(often.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        part = np.zeros((rows, min(COLUMNS, int(often.sum()) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared


def _links(texts: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links between sets that reach the threshold: as many as join each block's similar sets."""

    def mark(batches) -> np.ndarray:
        marks = np.zeros(_BITS, bool)
        for batch in batches:
            marks[_slots(batch.column(0).to_numpy().view(np.uint64), _BITS)] = True
        return np.packbits(marks)

    wanted = merged_array(blocks.select("node"), mark, np.bitwise_or, np.zeros(_BITS // 8, np.uint8))

    def wanted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = np.unpackbits(wanted).view(bool), set()
        for batch in batches:
            nodes, sets = [], []
            for found in shingle_sets(batch.column(0)):
                node = _set_hash(found)
                if marks[node & (_BITS - 1)] and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, node, packed in sorted_groups(batches):
            node, first = np.unique(node, return_index=True)
            if len(node) < 2:
                continue
            sets = [np.frombuffer(packed[k], np.uint64) for k in first.tolist()]
            size = np.array([len(x) for x in sets])
            shared = _product(np.repeat(np.arange(len(sets)), size), np.concatenate(sets), len(sets)).astype(np.int64)
            similar = 100 * shared >= percent * (size[:, None] + size - shared)
            np.fill_diagonal(similar, True)
            lowest = _lowest_reached(similar)
            if (moved := lowest != np.arange(len(node))).any():
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[lowest[moved]])], ["a", "b"])

    # dealt out first, so that sets are sorted for this only where no texts are read
    sets = texts.mapInArrow(wanted_sets, "node bigint, shingles binary").repartition("node").dropDuplicates(["node"])
    rows = blocks.distinct().join(sets, "node").select("block", "node", "shingles")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a bigint, b bigint")


def _lowest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a small symmetric matrix of links, the first row that it reaches."""
    lowest = np.arange(len(linked))
    while True:
        lower = np.where(linked, lowest, len(linked)).min(1)
        lower = lower[lower]
        if (lower == lowest).all():
            return lowest
        lowest = lower


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document of the folder's ``documents`` table."""
    return jaccard_classes(spark.read.parquet(f"{folder}/documents.parquet"))
