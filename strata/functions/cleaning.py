"""Row cleaning shared by batch and streaming jobs: exact-repeat removal and NULL filling.

Both are plain DataFrame -> DataFrame functions built from JVM expressions, so they stay
inside whole-stage code generation and apply unchanged to a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

UNKNOWN = "Unknown"


def drop_duplicates(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keep one of each identical row, comparing all columns or ``subset``.

    NULL equals NULL and NaN equals NaN. On a stream the seen rows are kept as state
    for the life of the checkpoint, since no watermark bounds them.
    """
    return df.dropDuplicates(list(subset)) if subset is not None else df.dropDuplicates()


def row_hashes(columns: Iterable[str]) -> list[Column]:
    """Two 64-bit hashes that together tell different rows apart, NULLs and their places included.

    Much shorter than a row of the feeds, so rows can be compared without moving all their columns.
    """
    parts = [part for c in columns for part in (F.isnull(c), F.col(c))]  # a hash passes over NULL
    return [F.xxhash64(F.lit(start), *parts) for start in (1, 2)]


def _filled(c: str, dtype) -> Column:
    col = F.col(c)
    if isinstance(dtype, StringType):
        return F.coalesce(col, F.lit(UNKNOWN))
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(col.isNull() | F.isnan(col), F.lit(0).cast(dtype)).otherwise(col)
    if isinstance(dtype, IntegralType):
        return F.coalesce(col, F.lit(0).cast(dtype))
    return col


def fill_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """NULL strings become 'Unknown'; NULL or NaN numbers become 0.

    Empty and white-space strings, and columns of other types such as timestamps, are
    left as they are. One projection, so the order and types of columns are unchanged.
    """
    wanted = None if columns is None else {c.lower() for c in columns}
    exprs = []
    for field in df.schema.fields:
        if wanted is None or field.name.lower() in wanted:
            exprs.append(_filled(field.name, field.dataType).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)
