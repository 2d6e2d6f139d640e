"""The best documents for each query of a set, with an upper bound for every document before any exact score.

1.  One pass counts the queries' terms in every document; document frequencies and lengths come from these
    counts. A term's impact on a document is what one occurrence of it in a query adds to the score.
2.  A document's impacts fold into a sketch of fixed width: each term has a coordinate by its hash, which
    holds the largest impact among its terms. The coordinates of a query's terms, added up, are never
    below the document's score.
3.  Each task scores the documents with the highest bounds first, and stops at the first bound below the
    query's k-th best score so far. Only the tasks' short lists are merged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.store import saved

K = 10
#: Coordinates of a document's sketch, and documents bounded at a time.
WIDTH, TILE = 2048, 512
#: Words of the queries that are searched together. A larger set takes further passes.
QUERY_WORDS = 1_000_000
#: Keeps letters, digits and all bytes of characters beyond ASCII, A to Z in lower case; the rest becomes a space.
_WORD_BYTES = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)).lower()
_NO_ID = 2**63 - 1


def terms(text: bytes | None) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII in a UTF-8 text, with A to Z in lower case."""
    return (text or b"").translate(_WORD_BYTES).split()


def rank_documents(queries: DataFrame, docs: DataFrame, k: int = K, query_id: str = "item_id", query_text: str = "text",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each query, as the query's id, ``rank`` from 1, the document's id and ``score``.

    Scores are those of BM25 with b = 0.75, in whole numbers. Only scores above 0 count, so a query has fewer
    documents, or none, if few share a weighty term with it. Equal scores rank by the smaller id; documents
    without an id come after those. Rows that repeat an id count each, also among the queries.
    """
    found = [_rank(block, docs, k, id_column, text_column) for block in _blocks(queries.select(query_id, F.encode(query_text, "UTF-8")))]
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item bigint, rank int, doc bigint, score bigint")]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_column), "score")


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The queries' ids and terms, in blocks of bounded size."""
    block, size = [], 0
    for item, text in queries.toLocalIterator():
        block.append((item, terms(text)))
        size += len(block[-1][1])
        if size >= QUERY_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _rank(queries: list[tuple[int | None, list[bytes]]], docs: DataFrame, k: int, id_column: str, text_column: str) -> DataFrame:
    number = {term: n for n, term in enumerate(dict.fromkeys(x for _, words in queries for x in words))}
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("doc"), F.encode(text_column, "UTF-8").alias("text"))
    counts = saved(rows.mapInArrow(lambda batches: _counted(batches, number), "doc bigint, length bigint, terms array<int>, counts array<int>"), "terms")
    documents, words = counts.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(number), np.int64)
    for term, found in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the queries
        holding[term] = found
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in holding.tolist()], np.int64)
    search = _Search([np.array([number[x] for x in words], np.int64) for _, words in queries], list(number), weights, documents, words, k)
    best = counts.mapInArrow(search.run, "query int, doc bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    items = docs.sparkSession.createDataFrame([(n, item) for n, (item, _) in enumerate(queries)], "query int, item bigint")
    return best.join(items, "query").select("item", "rank", F.nullif("doc", F.lit(_NO_ID)).alias("doc"), "score")


def _counted(batches: Iterable[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's length in terms, and how often it holds which of the numbered terms."""
    for batch in batches:
        lengths, found = [], []
        for text in batch.column(1):
            words = terms(text.as_py())
            known = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
            lengths.append(len(words))
            found.append(np.unique(known[known >= 0], return_counts=True))
        ends = np.cumsum([0, *(len(x) for x, _ in found)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *(x[k] for x in found)]).astype(np.int32)) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc", "length", "terms", "counts"])


class _Search:
    """A set of queries, and what is known about their terms."""

    def __init__(self, queries: list[np.ndarray], names: list[bytes], weights: np.ndarray, documents: int, words: int, k: int) -> None:
        self.queries, self.weights, self.documents, self.words, self.k = queries, weights, documents, words, k
        self.place = np.array([zlib.crc32(x) % WIDTH for x in names], np.int64)

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's best documents among all that the task sees."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.queries]
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                self._search(batch.slice(start, TILE), best)
        counts = [len(x) for x, _ in best]
        columns = [np.repeat(np.arange(len(best), dtype=np.int32), counts), *(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*best, strict=True))]
        if sum(counts):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query", "doc", "score"])

    def _search(self, batch: pa.RecordBatch, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        docs, length = (batch.column(k).to_numpy() for k in (0, 1))
        term, count = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
        size = batch.column(2).value_lengths().to_numpy().astype(np.int64)
        ends, row = np.cumsum(size), np.repeat(np.arange(len(docs)), size)
        if not len(term):
            return
        norm = 100 - 75 + 75 * length * self.documents // self.words
        impact = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[row]))
        sketch = np.zeros((WIDTH, len(docs)), np.int64)
        np.maximum.at(sketch, (self.place[term], row), impact)
        asked = np.zeros(len(self.weights), np.int64)
        for n, query in enumerate(self.queries):
            bound = sketch[self.place[query]].sum(0)
            least = best[n][1][-1] if len(best[n][1]) == self.k else 1
            rows = np.flatnonzero(bound >= least)
            if not len(rows):
                continue
            rows = rows[np.argsort(-bound[rows], kind="stable")]
            np.add.at(asked, query, 1)
            done, step = 0, self.k
            while done < len(rows) and bound[rows[done]] >= least:
                some = rows[done : done + step]
                long = size[some]
                firsts = np.cumsum(long) - long
                at = np.arange(long.sum()) + np.repeat(ends[some] - long - firsts, long)
                score = np.add.reduceat(asked[term[at]] * impact[at], firsts)
                best[n] = self._merged(best[n], docs[some[score > 0]], score[score > 0])
                least = best[n][1][-1] if len(best[n][1]) == self.k else 1
                done, step = done + step, 2 * step
            asked[query] = 0

    def _merged(self, held: tuple[np.ndarray, np.ndarray], docs: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        docs, score = np.append(held[0], docs), np.append(held[1], score)
        order = np.lexsort((docs, -score))[: self.k]
        return docs[order], score[order]


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best of all ``documents`` for each item of ``benchmark``."""
    return rank_documents(*(spark.read.parquet(f"{folder}/{x}.parquet") for x in ("benchmark", "documents")))
