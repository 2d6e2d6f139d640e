"""A training mix that takes from each source a target number of words, in whole documents.

Every document of a source gets the same expected number of copies: its source's target divided by
the source's size. The fractions are rounded by pivotal sampling: two documents meet, and words move at
random from one to the other until one of them has a whole number of copies. What one gives in words
the other gets, so the source's total stays as it was, while each document's expected copies stay fair.

Documents meet in blocks of bounded size; each block leaves at most one fraction, and these meet in
further levels until one is left for each source. That one is rounded to the nearer whole number. It
may be long, so documents of its last block, largest first, gain or lose a copy where that brings the
source nearer to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.store import saved

#: Sources in the order of their code points weigh this, over and over.
WEIGHTS = (5, 2, 1)
#: The most copies of a document, on average over its source.
MOST = 3
#: Documents of a block, on average.
BLOCK = 4000
SEED = 7


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """One row per source with ``number``, ``source_size``, ``documents`` and ``target``.

    All sizes are shared out by weight. A target stops at ``most`` times its source's size, and the
    excess is shared by weight among the rest, until none is above. ``sizes`` has ``source`` and
    ``size``; a missing source is one of its own and comes last.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    number = F.row_number().over(order)
    weight = F.element_at(F.array(*(F.lit(float(x)) for x in weights)), (F.pmod(number - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sources.withColumns({"number": number, "weight": weight, "limit": most * F.col("source_size")})
    # those with the lowest limit for their weight stop first; the others share what these leave
    stops = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, rest = stops.rowsBetween(Window.unboundedPreceding, -1), stops.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = left / F.sum("weight").over(rest)
    shared = sources.withColumn("share", share).withColumn("full", F.col("share") * F.col("weight") >= F.col("limit"))
    common = F.max(F.when(~F.col("full"), F.col("share"))).over(Window.partitionBy())
    return shared.withColumn("common", common).select(
        "source", "number", "source_size", "documents",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).cast("double").alias("target"),
    )


def _settle(block: pa.Table) -> pa.Table:
    """Move words between the documents of a block until all but one have a whole number of copies.

    Large documents come first, so that the one left over is likely to be small.
    """
    block = block.take(pc.sort_indices(block, [("size", "descending"), ("id", "ascending")]))
    size, part = block["size"].to_numpy(), block["part"].to_numpy().copy()
    seed = [SEED, *(int(block[x][0].as_py()) for x in ("number", "level", "block"))]
    chance = np.random.default_rng(seed).random(len(size))
    open_row = -1
    for row in range(len(size)):
        if open_row < 0:
            open_row = row
            continue
        a, b = open_row, row
        give, take = min(part[a] * size[a], (1 - part[b]) * size[b]), min((1 - part[a]) * size[a], part[b] * size[b])
        # the chances keep both documents' expected copies
        if chance[row] * (give + take) < take:
            words, low, high = give, a, b
        else:
            words, low, high = take, b, a
        emptied = words >= part[low] * size[low]
        filled = words >= (1 - part[high]) * size[high]
        part[low] = 0.0 if emptied else part[low] - words / size[low]
        part[high] = 1.0 if filled else part[high] + words / size[high]
        open_row = next((x for x in (a, b) if 0.0 < part[x] < 1.0), -1)
    if open_row >= 0 and block["blocks"][0].as_py() == 1:
        _round_last(part, size, open_row)
    return block.set_column(block.schema.get_field_index("part"), "part", pa.array(part))


def _round_last(part: np.ndarray, size: np.ndarray, last: int) -> None:
    """Round the last open document of a source, and let others make up for the words this adds or takes."""
    over = (np.round(part[last]) - part[last]) * size[last]
    part[last] = np.round(part[last])
    for row in np.flatnonzero(size < 2 * abs(over)):
        change = size[row] * (1 - 2 * part[row])
        if row != last and abs(over + change) < abs(over):
            part[row] = 1 - part[row]
            over += change


def mixed_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST, id_column: str = "doc_id",
                 text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns the id, ``source``, ``size`` (words of the text; none if it is missing), ``source_size``,
    ``target``, ``copies`` and ``taken``, the words of all copies. Rows without words take the whole
    part of their source's copies. Rows that repeat an id are documents of their own. The result
    depends on the rows alone, not on their order or partitions. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = saved(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size")), "word_counts")
    targets = saved(source_targets(sizes, weights, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    known = known.withColumn("whole", F.floor(rate)).withColumn("part", F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0))
    blocks = F.ceil(F.col("documents") / BLOCK)
    state = known.withColumns({"blocks": blocks, "level": F.lit(0), "block": F.pmod(F.xxhash64("id", "size"), blocks)})
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    settled = state.where(~is_open)
    rest = state.where(is_open)
    count = None
    while count != 0:
        rest = saved(rest.groupBy("number", "block").applyInArrow(_settle, state.schema), "settled")
        settled = settled.union(rest.where(~is_open | (F.col("blocks") == 1)))
        rest = rest.where(is_open & (F.col("blocks") > 1)).withColumns({
            "level": F.col("level") + 1, "block": F.floor(F.col("block") / BLOCK), "blocks": F.ceil(F.col("blocks") / BLOCK),
        })
        count = rest.count()
    copies = (F.col("whole") + F.round("part")).cast("long")
    return settled.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with all columns of ``docs``.

    Rows that share an id, and those without one, all take the most copies that any of them got.
    """
    copies = mixed_copies(docs, id_column=id_column, **settings).groupBy(F.col(id_column).alias("id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"))  # keeps the columns' names apart from those here
    taken = rows.join(copies.where("copies > 0"), F.col("row")[id_column].eqNullSafe(F.col("id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over the folder's ``documents`` table."""
    mix = mixed_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
