"""Small JSON metadata records in a folder: one file per numbered record.

Used for table versions and feed schema versions: a few hundred bytes each, read and written
on the driver through the cluster's file system API. A record is created only if absent, so
two writers cannot both claim the same number.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, p: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def read_records(spark: SparkSession, folder: str) -> list[dict]:
    """Every record in ``folder``, in number order; empty if the folder does not exist."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    io = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.endswith(".json") and not name.startswith((".", "_")):
            stream = fs.open(st.getPath())
            try:
                out.append((name, json.loads(io.toString(stream, "UTF-8"))))
            finally:
                stream.close()
    return [r for _, r in sorted(out)]


def write_record(spark: SparkSession, folder: str, number: int, record: dict) -> None:
    """Create record ``number``; fails if it already exists.

    The record is written under another name first, so a crash never leaves half of one.
    """
    fs, path = _fs(spark, f"{folder.rstrip('/')}/{number:020d}.json")
    _, unfinished = _fs(spark, f"{folder.rstrip('/')}/_{number:020d}-{uuid.uuid4().hex}")
    stream = fs.create(unfinished, False)
    try:
        stream.write(bytearray(json.dumps(record).encode("utf-8")))
    finally:
        stream.close()
    hadoop, gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context.rename(fs.makeQualified(unfinished), fs.makeQualified(path), no_overwrite)
