"""Intermediate results that outlive lost executors, and arrays summed over all partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.session import new_run_dir


def hand_over_by_size(spark: SparkSession, size: str = "4m") -> None:
    """Have the session give rows to Python in batches of a few MB. By default it counts rows, however long their texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that no later job repeats its work.

    The folder stays when the job ends; it may be cleared when no job runs.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged_array(
    df: DataFrame, collect: Callable[[Iterable[pa.RecordBatch]], np.ndarray], merge: np.ufunc, empty: np.ndarray
) -> np.ndarray:
    """One array of a fixed size from all rows: each task makes its own and a tree of tasks merges them.

    The tree is as deep as it takes for no more than a few arrays to reach the driver, however many tasks there are.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"part": pa.array([collect(batches).tobytes()], pa.binary())})

    parts = df.mapInArrow(make, "part binary").rdd.map(lambda row: np.frombuffer(row.part, empty.dtype))
    count = parts.getNumPartitions()
    return parts.treeReduce(merge, depth=max(2, math.ceil(math.log(count, 4)))) if count else empty


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: int = 1) -> Iterator[list[np.ndarray]]:
    """Columns of each group of rows that agree in the first columns, from batches sorted by those.

    Only the group at the end of a batch is held back, for its rows in the next one.
    """
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [x.to_numpy(zero_copy_only=False) for x in batch.columns]
        if held:
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        changes = np.zeros(len(columns[0]) - 1, bool)
        for key in columns[:keys]:
            changes |= key[1:] != key[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield [x[start:end] for x in columns]
        held = [x[cuts[-1] :] for x in columns]
    if held:
        yield held
