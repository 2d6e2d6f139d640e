"""Audit columns: the processing time at which a layer touched a row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_timestamp(df: DataFrame, name: str, clock: datetime | None = None) -> DataFrame:
    """Add processing time as column ``name``.

    ``current_timestamp()`` is fixed per query, so a stream gets one value per micro-batch.
    ``clock`` replaces it with a constant, which makes output reproducible in tests.
    """
    value = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return df.withColumn(name, value)
