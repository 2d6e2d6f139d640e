"""Batch readers over files, folders, globs and tables.

All of them return lazy DataFrames, so filters and column selections made afterwards reach
the scan (``PushedFilters`` and a narrowed ``ReadSchema`` for Parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import schema

# CSV writer and reader options that keep string values exactly as they are: the writer
# would otherwise trim white space, and RFC 4180 doubles a quote inside a quoted field.
EXACT_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def scan_csv_typed(spark: SparkSession, path: str | list[str], ddl: str) -> DataFrame:
    """Read CSV files with a header line, binding columns to ``ddl`` by position.

    The header of each file is skipped and its names are ignored, so files whose header
    spelling differs from the schema still load. A value that does not parse reads NULL.
    """
    return spark.read.options(**EXACT_CSV_OPTIONS).csv(path, schema=schema(ddl), header=True, mode="PERMISSIVE")


def scan_csv_untyped(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files taking column names from the header; every column is a string.

    A field without any text reads NULL and a pair of quotes reads as empty text. Spark only tells
    them apart if NULL has a sign of its own, so a field of one zero character reads NULL too.
    """
    return spark.read.options(**EXACT_CSV_OPTIONS, nullValue="\0").csv(path, header=True, inferSchema=False)


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One ``value`` row per line of every file, line breaks removed."""
    return spark.read.text(path)


def scan_json(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read JSON lines in place, inferring the schema from all lines."""
    return spark.read.option("primitivesAsString", "false").json(path)


def file_inventory(df: DataFrame) -> DataFrame:
    """One row per data file behind ``df``: its path, byte size and row count.

    Built from the hidden ``_metadata`` column, so only files that hold a current row of
    the table are listed; logs, checkpoints and staging files are never scanned.
    """
    return (
        df.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_size"),
        )
        .groupBy("file_path", "file_size")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A given table of the data folder, by name."""
    return spark.read.parquet(table_path(spark, data_dir, name))
