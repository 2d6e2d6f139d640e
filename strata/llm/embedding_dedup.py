"""Near duplicates among embeddings, found with product quantisation.

Unit vectors are sorted into coarse lists by their nearest centre. What remains of a vector is cut into
subspaces and stored as one code for each. A vector meets its own list and those that a neighbour can
have fallen into: lists whose border is near. There, a table of distances to all codes gives estimates
for the whole list, and a stored error for each vector tells how far its estimate can be off, so no link
within a list is missed. Pairs that may reach the threshold are compared exactly.

Equal vectors count as one in this search. Large lists are cut into blocks, and a block returns sums
and just enough links to join its groups, so groups of copies never become lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.store import saved, sorted_groups
from strata.llm.topk import usable

#: Vectors with at least this cosine are linked.
COSINE = 0.95
#: Vectors that the index is fitted on, about, or so many for each list if that is more; it then holds all of them.
SAMPLE, EACH = 20_000, 20
#: There is a list for each so many roots of the number of vectors; a list is cut into blocks of so many vectors.
ROOTS, BLOCK = 4, 2048
SUBSPACES, CODES = 8, 256
#: A list is searched if its border is within this many standard deviations of where a neighbour at the
#: threshold lies, seen across the border. One is the distance over the root of the number of dimensions that
#: the vectors vary in.
DEVIATIONS = 3.5


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of clusters, by k-means from different points."""
    found = np.unique(points, axis=0)
    centres = found[np.random.default_rng(7).permutation(len(found))[:count]]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *(_squares(points[k : k + 4096], centres).argmin(1) for k in range(0, len(points), 4096))])


@dataclass
class Index:
    """Centres of the lists, and the codes' values in each subspace."""

    centres: np.ndarray
    codes: list[np.ndarray]
    parts: list[slice]
    dimensions: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Index:
        """An index for unit vectors like those of the sample."""
        centres = _centres(sample, lists)
        rest = sample - centres[_nearest(sample, centres)]
        bounds = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int).tolist()
        parts = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        spread = np.linalg.eigvalsh(rest.T @ rest)
        varied = float(spread.sum() ** 2 / max((spread**2).sum(), 1e-300))  # as many equal directions vary as much
        return cls(centres, [_centres(rest[:, x], CODES) for x in parts], parts, max(1.0, varied))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and error of each vector."""
        home = _nearest(vectors, self.centres)
        rest = vectors - self.centres[home]
        codes = np.stack([_nearest(rest[:, x], values) for x, values in zip(self.parts, self.codes, strict=True)], 1).astype(np.uint8)
        shown = np.concatenate([values[codes[:, k]] for k, values in enumerate(self.codes)], 1)
        return home, codes, np.sqrt(((rest - shown) ** 2).sum(1))

    def reached(self, vectors: np.ndarray, home: np.ndarray, distance: float) -> np.ndarray:
        """For each vector and list, whether the border between its own list and that one is within the distance."""
        squares, apart = _squares(vectors, self.centres), np.sqrt(_squares(self.centres, self.centres))
        own = squares[np.arange(len(home)), home]
        return squares - own[:, None] <= 2 * distance * apart[home]

    def estimates(self, queries: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to a list's vectors as its codes show them, summed from tables."""
        rest, out = queries - self.centres[home], np.zeros((len(queries), len(codes)))
        for k, (part, values) in enumerate(zip(self.parts, self.codes, strict=True)):
            out += _squares(rest[:, part], values)[:, codes[:, k]]
        return np.sqrt(out)


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(-1, width)


def duplicate_classes(vectors: DataFrame, cosine: float = COSINE, id_column: str = "vec_id", vector_column: str = "embedding",
                      deviations: float = DEVIATIONS) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked from the given cosine on. ``deviations`` sets how far lists are searched; with infinity no
    link is missed. ``component_id`` is the smallest id that links reach,
    and ``kept`` marks the vector that has it. Vectors that are missing, zero, or hold a missing or
    non-finite component link with nothing, nor do rows without an id; vectors only meet others of their
    width. Rows that repeat an id count each. Other columns are ignored.
    """
    everything = vectors.select(F.col(id_column).cast("long").alias("id"))
    good = usable(vectors, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    same = saved(good.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "different_vectors")
    width = F.size("vector")
    sizes = {x.width: x["count"] for x in same.groupBy(width.alias("width")).count().collect()}
    if not sizes:
        return _result(everything.withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("id")}), id_column)
    parts = [_compared(some, _fitted(some, sizes[x]), x, cosine, deviations) for x in sorted(sizes) for some in [same.where(width == x)]]
    links = saved(reduce(DataFrame.union, parts), "vector_links")
    counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = connected_components(links.where("a != b").select("a", "b"))
    found = same.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    linked = good.join(found, "vector").select("id", "n_links", "component_id")
    rest = vectors.select(F.col(id_column).cast("long").alias("id")).exceptAll(good.select("id"))
    return _result(linked.union(rest.select("id", F.lit(0).cast("long"), "id")), id_column)


def _fitted(same: DataFrame, different: int) -> Index:
    """An index for so many different vectors of one width."""
    lists = max(1, round(different**0.5 / ROOTS))
    part = min(1.0, max(SAMPLE, EACH * lists) / different)
    sample = same.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < part * 1_000_000).select("vector").toPandas()["vector"]
    sample = np.array(sample.tolist()) if len(sample) else np.array([same.first().vector])
    return Index.fit(_units(sample), lists)


def _result(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(F.col("id").alias(id_column), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _units(vectors: np.ndarray) -> np.ndarray:
    # scaled first, as squares of very large or small components leave the range of doubles
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _compared(same: DataFrame, index: Index, width: int, cosine: float, deviations: float) -> DataFrame:
    """For each vector and block, ``links`` to others of the block and one vector ``b`` that it is joined to."""
    lists, distance = len(index.centres), float(np.sqrt(2 - 2 * cosine))
    border = distance * min(1.0, deviations / np.sqrt(index.dimensions))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _units(batch.column(0).flatten().to_numpy().reshape(-1, width))
            home, codes, error = index.encode(units)
            near = index.reached(units, home, border)
            near[np.arange(len(home)), home] = True
            row, to = np.nonzero(near)
            packed = [pa.array([x.tobytes() for x in y], pa.binary()) for y in (units, codes, np.packbits(near, axis=1))]
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(to), pa.array(home[row]), *(x.take(take) for x in (batch.column(1), batch.column(2), pa.array(error), *packed))],
                ["list", "home", "node", "copies", "error", "unit", "codes", "near"],
            )

    kinds = "list bigint, home bigint, node bigint, copies bigint, error double, unit binary, codes binary, near binary"
    placed = saved(same.select("vector", "node", "copies").mapInArrow(place, kinds), "vector_lists")
    cuts = placed.where("list = home").groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("cuts"))
    # a list's own vectors meet in pairs of blocks; those of other lists visit each of its blocks
    own = F.when(F.col("home") == F.col("list"), F.pmod(F.xxhash64("node"), "cuts").cast("int")).otherwise(-1)
    rows = placed.join(F.broadcast(cuts), "list").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    low = F.when(F.col("own") < 0, F.col("other")).otherwise(F.least("own", "other"))
    rows = rows.withColumns({"low": low, "high": F.greatest("own", "other")}).select(
        "list", "low", "high", "own", "home", "node", "copies", "error", "unit", "codes", "near"
    )
    ordered = rows.repartition("list", "low", "high").sortWithinPartitions("list", "low", "high", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, low, high, own, home, node, copies, error, unit, codes, near in sorted_groups(batches, 3):
            at, low, high = int(at[0]), int(low[0]), int(high[0])
            units = np.frombuffer(b"".join(unit), np.float64).reshape(-1, width)
            base = np.flatnonzero(own == high)
            if not len(base):
                continue
            shown = np.frombuffer(b"".join(codes[base]), np.uint8).reshape(len(base), -1)
            searched = np.unpackbits(np.frombuffer(b"".join(near[base]), np.uint8).reshape(len(base), -1), axis=1, count=lists).view(bool)
            # two blocks of a list: one is searched from the other. Otherwise all search the one block.
            queries = np.flatnonzero(own == low) if low != high else np.arange(len(node))
            found = [np.empty((2, 0), np.int64)]
            for some in np.array_split(queries, len(queries) // 512 + 1):
                close = index.estimates(units[some], at, shown) <= distance + error[base] + 1e-6
                if low == high:
                    # each pair once: within the block by order; with another list, not where that list does it
                    inside = own[some] == low
                    close &= ~inside[:, None] | (some[:, None] < base)
                    close &= inside[:, None] | (home[some] > at)[:, None] | ~searched[:, home[some]].T
                a, b = np.nonzero(close)
                for k in range(0, len(a), 1 << 16):
                    x, y = some[a[k : k + (1 << 16)]], base[b[k : k + (1 << 16)]]
                    linked = np.einsum("ij,ij->i", units[x], units[y]) >= cosine
                    found.append(np.stack([x[linked], y[linked]]))
            yield _summed(*np.concatenate(found, 1), node, copies)

    return ordered.mapInArrow(compare, "a bigint, b bigint, links bigint")


def _summed(a: np.ndarray, b: np.ndarray, node: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
    """For each vector that has links, given by their places, their number and one vector that it is joined to."""
    links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    some = np.flatnonzero(links)
    joined = _joined_to(a, b, len(node))
    return pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[joined[some]]), pa.array(links[some].astype(np.int64))], ["a", "b", "links"])


def _joined_to(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of some rows, the first one that the links between them reach."""
    lowest = np.arange(size)
    while True:
        lower = lowest.copy()
        np.minimum.at(lower, a, lowest[b])
        np.minimum.at(lower, b, lowest[a])
        lower = lower[lower]
        if (lower == lowest).all():
            return lowest
        lowest = lower


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the folder's ``embeddings``."""
    return duplicate_classes(spark.read.parquet(f"{folder}/embeddings.parquet"))
