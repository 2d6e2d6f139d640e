"""Writers for Parquet folders, including a replacement that never loses the data."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet folder. The default mode refuses an existing folder; ``overwrite``
    replaces it (do not overwrite a folder ``df`` reads from: use ``rewrite_dataset``)."""
    df.write.mode(mode).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Complete a replacement of the folder ``path`` that stopped between its two renames.

    The old folder is then aside and the new rows, complete, wait under the same token.
    """
    fs, folder = _fs(spark, path)
    if fs.exists(folder):
        return
    for found in fs.globStatus(_fs(spark, f"{path.rstrip('/')}.replaced-*")[1]) or []:
        staging = f"{path.rstrip('/')}.staging-{found.getPath().getName().rsplit('-', 1)[1]}"
        if fs.exists(_fs(spark, f"{staging}/_SUCCESS")[1]):
            fs.rename(_fs(spark, staging)[1], folder)
            return


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a folder that ``rewrite_dataset`` may be replacing: all old ones or all new ones."""
    finish_rewrite(spark, path)
    return spark.read.parquet(path)


def rewrite_dataset(spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame]) -> str:
    """Replace the Parquet folder ``path`` with ``transform`` of its own rows.

    The new rows are written completely to a sibling staging folder first, while the old
    rows stay readable. Then two renames swap the folders: the old one moves aside and the
    staged one takes its name. A stop before the first leaves the old rows in place. After a
    stop between the two, the next ``read_dataset`` or ``rewrite_dataset`` makes the second, as
    both folders carry the same token. The old rows are kept, not deleted, in the folder whose
    path is returned.
    """
    token = uuid.uuid4().hex[:12]
    staging, aside = (f"{path.rstrip('/')}.{kind}-{token}" for kind in ("staging", "replaced"))
    transform(read_dataset(spark, path)).write.mode("errorifexists").parquet(staging)
    fs, src = _fs(spark, path)
    (_, old), (_, new), (_, marker) = (_fs(spark, x) for x in (aside, staging, f"{staging}/_SUCCESS"))
    if not fs.exists(marker):
        raise OSError(f"the staged rows in {staging} were not committed; {path} is unchanged")
    if not fs.rename(src, old):
        raise OSError(f"could not move {path} aside; it is unchanged and the new rows are in {staging}")
    if not fs.rename(new, src):
        fs.rename(old, src)
        raise OSError(f"could not move {staging} into place; {path} is unchanged")
    return aside
