"""Row changes on partitioned tables that leave the files of other partitions alone.

A change first finds the partitions that hold rows to change, reading only the columns that the
condition needs. Their rows alone are written to a new folder, without a shuffle, then the catalog is
pointed at these folders, partition by partition. No old file is overwritten or removed. A partition that
loses all rows stays in the catalog with a folder that is still to be made: if it were dropped, the next
append would write beside its old files and bring their rows back.

Readers see each partition either as it was or as it becomes. A job that fails while the partitions are
repointed leaves some of them changed: repeat a delete, or an update whose new values do not depend on
the old ones. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.tables import _fresh_folder, _q, delete_where, update_where

#: Names the folder of a rewritten partition; the partition's own values stay in the catalog.
_LABEL = "_partition_label"


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def save_partitioned(df: DataFrame, name: str, by: Sequence[str]) -> None:
    """Create an external Parquet table from ``df``, partitioned by the columns ``by``, which come last in it."""
    folder = _fresh_folder(df.sparkSession, name, None)
    df.write.format("parquet").partitionBy(*by).option("path", folder).saveAsTable(name)


def update_partitions(spark: SparkSession, name: str, predicate: str | Column,
                      assignments: Mapping[str, str | Column]) -> int:
    """Set columns on rows where ``predicate`` is true. Returns the number of partitions written.

    Partition columns cannot be assigned, as their rows would have to move: delete and append these.
    """
    fixed = {c.lower() for c in partition_columns(spark, name)} & {c.lower() for c in assignments}
    if fixed:
        raise ValueError(f"cannot assign partition columns {sorted(fixed)}")
    return _rewrite(spark, name, predicate, lambda rows: update_where(rows, predicate, assignments))


def delete_from_partitions(spark: SparkSession, name: str, predicate: str | Column) -> int:
    """Remove rows where ``predicate`` is true. Returns the number of partitions that had any."""
    return _rewrite(spark, name, predicate, lambda rows: delete_where(rows, predicate))


def _rewrite(spark: SparkSession, name: str, predicate: str | Column, change: Callable[[DataFrame], DataFrame]) -> int:
    by = partition_columns(spark, name)
    if not by:
        raise ValueError(f"table {name} is not partitioned")
    table = spark.table(name)
    values = F.struct(*[F.col(c) for c in by])
    label = F.sha2(F.to_json(values), 256)
    # one row per partition, as many as the catalog lists at most
    found = table.where(predicate).select(*by).distinct().select(
        values.alias("values"), label.alias("label"), F.array(*[F.col(c).cast("string") for c in by]).alias("texts")).collect()
    if not found:
        return 0
    kinds = [table.schema[c].dataType for c in by]
    chosen = [F.struct(*[F.lit(v).cast(k).alias(c) for v, k, c in zip(row["values"], kinds, by)]) for row in found]
    folder = _fresh_folder(spark, name, None)
    changed = change(table.where(values.isin(*chosen))).withColumn(_LABEL, label).drop(*by)
    changed.write.partitionBy(_LABEL).parquet(folder)
    for row in found:
        partition = ", ".join(f"`{c}` = {_literal(v)}" for c, v in zip(by, row["texts"]))
        spark.sql(f"ALTER TABLE {_q(name)} PARTITION ({partition}) SET LOCATION '{folder}/{_LABEL}={row['label']}'")
    spark.catalog.refreshTable(name)
    return len(found)


def _literal(text: str | None) -> str:
    return "null" if text is None else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
