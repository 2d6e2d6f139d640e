"""Exact search for the vectors with the highest inner products, as products of tiles.

Queries and candidates are packed into tiles, each a small matrix in one row. The tiles are dealt over a
grid: its rows are groups of queries, its columns groups of candidates, and a task multiplies the tiles
that meet in a cell. It keeps each query's best rows of a tile and merges the tiles that it has seen. The
tasks' short lists are then merged in two steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 10
#: Rows of a tile, and tiles of queries or candidates that a cell of the grid has on average.
TILE, CELL = 2048, 4
#: Components are scaled by this number and rounded down.
SCALE = 1024
#: Whole numbers up to here are exact in double precision.
_EXACT = 2.0**53
_LISTS = 32


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors as doubles, without rows that lack an id or hold a missing or non-finite component."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def _tiles(rows: DataFrame) -> DataFrame:
    """Vectors in tiles of equal width: their ids and whole-number components, packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(1).value_lengths().to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                for start in range(0, part.num_rows, TILE):
                    some = part.slice(start, TILE)
                    whole = np.floor(SCALE * some.column(1).flatten().to_numpy())
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([int(width)], pa.int32()), "ids": pa.array([some.column(0).to_numpy().tobytes()], pa.binary()),
                        "values": pa.array([whole.tobytes()], pa.binary()),
                    })

    return rows.mapInArrow(pack, "width int, ids binary, values binary")


def top_products(queries: DataFrame, candidates: DataFrame, k: int = K, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query; all of them, if there are fewer.

    Components count as ``floor(1024 * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties to the smaller id. A query is not its own candidate. Vectors without an id, or with
    a missing or non-finite component, take no part; vectors only meet others of their width. Rows that
    repeat an id count each. A score outside the range of long stands as the nearest long.
    """
    pairs = _paired(*(usable(x, id_column, vector_column) for x in (queries, candidates)))
    best = pairs.mapInArrow(lambda batches: _best(batches, k), "query_id bigint, vec_id bigint, score bigint")
    order = [F.desc("score"), F.asc("vec_id")]
    lists = best.withColumn("list", F.pmod(F.xxhash64("vec_id"), F.lit(_LISTS)))
    few = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "list").orderBy(*order))).where(F.col("rank") <= k)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _paired(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every tile of queries beside every tile of candidates of its width, spread over the cells of a grid."""
    rows, columns = (max(1, -(-x.count() // (CELL * TILE))) for x in (queries, candidates))
    dealt = lambda count: F.pmod(F.xxhash64("ids"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = _tiles(queries).select("*", dealt(rows).alias("row"), every(columns).alias("column"))
    right = _tiles(candidates).select("*", dealt(columns).alias("column"), every(rows).alias("row"))
    right = right.withColumnsRenamed({"ids": "ids2", "values": "values2"})
    return left.join(right, ["width", "row", "column"]).select("width", "ids", "values", "ids2", "values2")


def _best(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best candidates of each query over all pairs of tiles that the task sees."""
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for width, *packed in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            q_ids, c_ids = (np.frombuffer(x, np.int64) for x in packed[::2])
            q, c = (np.frombuffer(x, np.float64).reshape(len(y), width) for x, y in zip(packed[1::2], (q_ids, c_ids), strict=True))
            found = _select(_scores(q, c), q_ids, c_ids, k)
            held.append(found)
            size += found.shape[1]
            if size > 1 << 20:
                held = [_merge(held, k)]
                size = held[0].shape[1] - (1 << 20)
    if held:
        q, c, s = _merge(held, k)
        yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(c), pa.array(s)], ["query_id", "vec_id", "score"])


def _scores(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact inner products as whole numbers, by a matrix product where doubles hold every sum."""
    largest = np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * max(1, q.shape[1])
    if largest < _EXACT:
        return (q @ c.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (q, c)]
    limits = np.iinfo(np.int64)
    return np.clip(whole[0] @ whole[1].T, limits.min, limits.max).astype(np.int64)


def _select(scores: np.ndarray, q_ids: np.ndarray, c_ids: np.ndarray, k: int) -> np.ndarray:
    """Query, candidate and score of all rows that can be among the ``k`` best: those from the k-th score up."""
    own = q_ids[:, None] == c_ids
    scores[own] = np.iinfo(np.int64).min
    kept = ~own
    if k < len(c_ids):
        kept &= scores >= np.partition(scores, len(c_ids) - k, axis=1)[:, [len(c_ids) - k]]
    rows, columns = np.nonzero(kept)
    return _merge([np.stack([q_ids[rows], c_ids[columns], scores[rows, columns]])], k)


def _merge(parts: list[np.ndarray], k: int) -> np.ndarray:
    query, candidate, score = np.concatenate(parts, axis=1)
    order = np.lexsort((candidate, ~score, query))
    query = query[order]
    starts = np.concatenate(([True], query[1:] != query[:-1])) if len(query) else np.zeros(0, bool)
    first = np.flatnonzero(starts)
    rank = np.arange(len(query)) - first[np.cumsum(starts) - 1] if len(query) else np.zeros(0, int)
    kept = order[rank < k]
    return np.stack([x[kept] for x in np.concatenate(parts, axis=1)])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best of all ``embeddings`` for each one whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(vectors.where("vec_id % 100 = 0"), vectors)
