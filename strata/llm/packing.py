"""Documents packed into training sequences of one length, with similar documents next to each other.

Each document's token counts are hashed into a vector and projected to a few dimensions. A Hilbert curve
through that space gives every document a key, and documents with near keys are alike. Laid end to end in
the order of the key, they are cut into sequences at equal steps, so only the last sequence is not full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.store import hand_over_by_size, saved
from strata.llm.tokens import END, WordEncoder

#: Tokens of a sequence.
LENGTH = 2048
#: Length of a hashed vector, dimensions of the curve and its steps in each: two to the power of BITS.
HASHED, DIMENSIONS, BITS = 4096, 4, 12
PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of cells given as whole-number coordinates, one row each; neighbours on the curve touch."""
    x = cells.T.astype(np.int64)
    for bit in (1 << k for k in range(bits - 1, 0, -1)):  # turn and mirror the smaller cubes as the curve runs through them
        for k in range(len(x)):
            inverted = (x[k] & bit) > 0
            swapped = np.where(inverted, 0, (x[0] ^ x[k]) & (bit - 1))
            x[0] ^= np.where(inverted, bit - 1, swapped)
            x[k] ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << k for k in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
    key = np.zeros_like(flip)
    for shift in range(bits - 1, -1, -1):
        for row in x ^ flip:
            key = key << 1 | row >> shift & 1
    return key


def _projection() -> np.ndarray:
    return np.random.default_rng(0).normal(size=(HASHED, DIMENSIONS))


def _encoded(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """The ids of every text, 16 bits each where the vocabulary allows, and the document's place in the few dimensions."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, projection = WordEncoder.load(tokenizer), _projection()
        for batch in batches:
            ids, places = [], []
            for found in encoder.encode(batch.column(2)):
                vector = np.sqrt(np.bincount(found * np.uint32(2654435761) >> np.uint32(20), minlength=HASHED))
                places.append(vector @ projection / max(1.0, np.sqrt(len(found))))
                ids.append(np.append(found, np.uint32(end)))
            width = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype(width).tobytes() for x in ids], pa.binary()),
                 pa.array(places, pa.list_(pa.float64()))], ["row", "doc_id", "doc_tokens", "ids", "place"])

    return saved(docs.mapInArrow(encode, "row bigint, doc_id bigint, doc_tokens bigint, ids binary, place array<double>"), "ids")


def _positions(encoded: DataFrame) -> DataFrame:
    """Each row's first position when all documents are laid end to end along the curve."""
    axes = [F.col("place")[k] for k in range(DIMENSIONS)]
    centre = encoded.agg(*[f(x) for x in axes for f in (F.avg, F.stddev)]).first()

    @F.pandas_udf("bigint")
    def key(place: pd.Series) -> pd.Series:
        points = np.array(place.tolist()).reshape(-1, DIMENSIONS)
        spread = (points - np.array(centre[::2])) / np.array([x or 1.0 for x in centre[1::2]])
        return pd.Series(hilbert_key(np.floor((1 << BITS) * 0.5 * (1 + np.tanh(0.8 * spread)) * (1 - 1e-9)), BITS))

    order = ["key", "doc_id", "row"]
    rows = encoded.select(key("place").alias("key"), "doc_id", "row", "doc_tokens").repartitionByRange(*order)
    rows = saved(rows.withColumn("part", F.spark_partition_id()), "curve")
    totals = rows.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # one row for each task
    inside = F.sum("doc_tokens").over(Window.partitionBy("part").orderBy(*order)) - F.col("doc_tokens")
    return rows.withColumn("inside", inside).join(totals.select("part", before.alias("before")), "part").select("row", (F.col("before") + F.col("inside")).alias("position"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text", end: int = END) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens; each document ends with the id ``end``.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before it), ``ids`` (packed, 32 bits each),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Only the last sequence can be shorter.
    ``tokenizer`` is a file that ``WordEncoder`` takes. Missing texts count as empty and have their end alone.
    Rows without an id, and those that repeat one, are documents of their own. Other columns don't matter.
    """
    hand_over_by_size(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    encoded = _encoded(rows, tokenizer, end)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc, tokens, packed, position in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                ids = np.frombuffer(packed, np.uint16 if len(packed) == 2 * tokens else np.uint32).astype("<u4")
                cuts = [0, *range(length - position % length, tokens, length), tokens]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    pieces.append((doc, a, ids[a:b].tobytes(), tokens, *divmod(position + a, length)))
            names = [x.split()[0] for x in PIECES.split(", ")]
            types = [pa.binary() if x == "ids" else pa.int64() for x in names]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*pieces, strict=True) if pieces else [[]] * len(names), types, strict=True)], names)

    placed = encoded.drop("place").join(_positions(encoded), "row").select("doc_id", "doc_tokens", "ids", "position")
    return placed.mapInArrow(cut, PIECES).withColumnRenamed("doc_id", id_column)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and all its ``ids``, packed, 32 bits each."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda all_ids, x: F.concat(all_ids, x["ids"])).alias("ids"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the folder's ``documents`` goes, with a checksum of its ids in place of them.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment names in TOKENIZER_DIR.
    """
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
