"""Structured Streaming building blocks: file and table sources, append and complete sinks,
triggers and exactly-once restarts.

A stream's progress lives in its checkpoint folder, which must sit outside the folder it
watches. Restarting a query with the same checkpoint reads only files (or table appends)
it has not processed yet, so reruns with nothing new add nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.schemas import schema
from strata.sources.files import EXACT_CSV_OPTIONS

# How a query is triggered: as soon as possible, on a fixed interval, or once over the backlog.
DEFAULT, INTERVAL, AVAILABLE_NOW = "default", "interval", "available_now"
STRICT_INT = r"^-?[0-9]+$"
# By default a file source skips files dated a week before the newest one it has seen. With this
# option it takes all; the driver then remembers the path of every file it has read.
ANY_AGE = {"maxFileAge": "36500d"}


def list_in_few_tasks(spark: SparkSession) -> None:
    """Have Spark check the files it is about to read in a few tasks per core, not one task for each file.

    This is a setting of the session. Checking a file takes much less time than starting a task.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


def stream_csv(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read CSV files as they land in ``path``, binding columns to ``ddl`` by position and
    skipping each file's header line. String values keep their exact text.

    Files are read whatever their date, so moved and restored files count too.
    """
    list_in_few_tasks(spark)
    reader = spark.readStream.options(**EXACT_CSV_OPTIONS, **ANY_AGE).option("header", "true").schema(schema(ddl))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def _after_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of file parts that follow each other, without the first line of parts that start a file."""
    last = None
    for batch in batches:
        part, starts = batch["part"].to_numpy(), batch["starts"].to_numpy(zero_copy_only=False)
        if len(part):
            new = np.append(part[0] != last, part[1:] != part[:-1])
            last = part[-1]
            yield batch.select(["value"]).filter(pa.array(~(new & starts)))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files as they land in ``path``, from line 2 on, as ``value``.

    Line 1 goes whatever it holds, also nothing. Spark's CSV header option would skip the first line
    that is not blank instead. Lines of a file part reach a task in order, which tells line 1.
    """
    list_in_few_tasks(spark)
    start = F.col("_metadata.file_block_start")
    lines = spark.readStream.options(**ANY_AGE).text(path)
    lines = lines.select("value", F.xxhash64("_metadata.file_path", start).alias("part"), (start == 0).alias("starts"))
    return lines.mapInArrow(_after_first_lines, "value string")


def stream_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table's existing rows, then its appends, as a stream."""
    return spark.readStream.options(**ANY_AGE).table(name)


def strict_int(col: str, type_name: str = "int"):
    """``col`` as an integer only when it is an optional minus and digits in range, else NULL."""
    c = F.col(col)
    return F.when(c.rlike(STRICT_INT), c.try_cast(type_name))


def _writer(df: DataFrame, checkpoint: str, trigger: str, interval: str, query_name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if trigger == AVAILABLE_NOW:
        w = w.trigger(availableNow=True)
    elif trigger == INTERVAL:
        w = w.trigger(processingTime=interval)
    elif trigger != DEFAULT:
        raise ValueError(f"unknown trigger {trigger!r}")
    return w


def stream_append(df: DataFrame, table: str, path: str, checkpoint: str, trigger: str = AVAILABLE_NOW,
                  interval: str = "2 minutes", query_name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet table ``table`` stored at ``path`` and start it.

    With ``available_now`` the query drains the backlog and stops by itself; call
    ``awaitTermination``. Otherwise it runs until stopped.
    """
    w = _writer(df, checkpoint, trigger, interval, query_name)
    return w.format("parquet").outputMode("append").option("path", path).option("compression", "zstd").toTable(table)


def run_available_now(df: DataFrame, table: str, path: str, checkpoint: str,
                      query_name: str | None = None) -> StreamingQuery:
    """Drain everything available into ``table`` and wait for the query to end."""
    q = stream_append(df, table, path, checkpoint, AVAILABLE_NOW, query_name=query_name)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def stream_complete(df: DataFrame, table: str, folder: str, checkpoint: str, trigger: str = AVAILABLE_NOW,
                    interval: str = "2 minutes", query_name: str | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the whole result of a streaming aggregate.

    After each micro-batch the full result is written to a folder named by the batch id,
    and the attempt, then the table is pointed at it. Readers never see a partial or empty
    result, also while a micro-batch is replayed.
    """
    w = _writer(df, checkpoint, trigger, interval, query_name)
    return w.outputMode("complete").foreachBatch(lambda result, batch_id: publish(result, table, folder, batch_id)).start()


def publish(result: DataFrame, table: str, folder: str, batch_id: int) -> None:
    """Write ``result`` to a new folder below ``folder``, then point ``table`` at it."""
    spark = result.sparkSession
    quoted = ".".join(f"`{part}`" for part in table.split("."))
    target = f"{folder.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
    result.write.parquet(target)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{target}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{target}'")


def stream_batches(df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything available to ``process``, micro-batch by micro-batch, and wait for the end.

    After a failure the last micro-batch may be handed over again, with the same rows and number.
    """
    q = _writer(df, checkpoint, AVAILABLE_NOW, "", None).foreachBatch(process).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def stream_dedup(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows seen before, in this micro-batch, an earlier one or an earlier run.

    The seen rows are checkpointed state that never expires (there is no watermark), so
    the state store should be RocksDB for large feeds, and the shuffle partition count is
    fixed by the first run of the checkpoint.
    """
    return df.dropDuplicates(columns) if columns else df.dropDuplicates()


def _batch_started(progress) -> datetime:
    return datetime.fromisoformat(progress["timestamp"].replace("Z", "+00:00"))


def drain(query: StreamingQuery, landed_by: datetime | None = None, poll_seconds: float = 0.2) -> None:
    """Process everything landed so far, then stop a query started with a running trigger.

    With ``landed_by``, the time by which every file to process had landed, the query is
    stopped as soon as a micro-batch that started at or after it has finished: that batch
    read every file landed before it. A processing-time query thus stops without waiting for
    its next interval. Without it, ``processAllAvailable`` decides; a source with a bound on
    files per micro-batch needs that, as one micro-batch does not read all of its files.
    """
    if landed_by is None:
        query.processAllAvailable()
    else:
        while query.isActive:
            if query.exception():
                raise query.exception()
            p = query.lastProgress
            if p and not query.status.get("isTriggerActive") and _batch_started(p) >= landed_by:
                break
            query.awaitTermination(poll_seconds)
    query.stop()
    if query.exception():
        raise query.exception()
