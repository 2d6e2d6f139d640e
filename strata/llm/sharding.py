"""Contiguous shards of nearly equal byte size, cut at equal steps of a global running sum.

Only totals per partition are combined across partitions; rows are never gathered in one task. All
steps are DataFrame operations on a table of ids and sizes, so texts are read once and not moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.store import saved

SHARDS = 16


def balanced_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Shard and place of every row of ``docs``, in the order of the id.

    Returns the id, ``size`` (UTF-8 bytes of the text, and one for its end), ``text_crc32``, ``shard``
    from 0 and ``slot``, the row's place in its shard from 0. A missing text counts as empty. Rows
    without an id come first; rows that repeat an id follow one another. A shard's size misses an
    equal share by less than its largest row. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    order = ["id", "text_crc32", "size"]
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    rows = saved(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    placed = rows.withColumns({"end": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)), "row": F.row_number().over(inside)})
    # a row belongs where its middle lies
    middle = F.expr(f"(2 * (bytes_before + end) - size) * {shards} div (2 * all_bytes)")
    placed = placed.join(starts, "part").select(
        "id", "size", "text_crc32", F.least(middle, F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row")).alias("place"),
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``docs`` as Parquet, one folder per shard; a large shard has several files. Ids must be unique."""
    places = balanced_shards(docs, shards, id_column, text_column).select(id_column, "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, id_column)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the folder's ``documents`` table, balanced by bytes."""
    return balanced_shards(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
