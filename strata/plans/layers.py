"""The silver and gold refinements of traffic and road rows.

Each is a pure DataFrame -> DataFrame function, used both by the batch reports and by the
streaming layer jobs, so the two always clean rows the same way.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from strata.functions.audit import audit_timestamp
from strata.functions.cleaning import drop_duplicates, fill_nulls
from strata.functions.roads import road_category_name, road_type
from strata.functions.traffic import electric_vehicle_count, motor_vehicle_count, vehicle_intensity


def clean_traffic(df: DataFrame) -> DataFrame:
    """Drop exact repeats, then fill NULLs and add the electric and motor vehicle counts.

    Repeats go before filling, so rows that differ only by NULL versus 0 both stay.
    """
    return (
        drop_duplicates(df)
        .transform(fill_nulls)
        .transform(electric_vehicle_count)
        .transform(motor_vehicle_count)
    )


def silver_traffic(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Bronze traffic -> silver: clean, count vehicles, stamp ``Transformed_Time``."""
    return clean_traffic(df).transform(lambda d: audit_timestamp(d, "Transformed_Time", clock))


def gold_traffic(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Silver traffic -> gold: add ``Vehicle_Intensity`` and ``Load_Time``; one row per row."""
    return vehicle_intensity(df).transform(lambda d: audit_timestamp(d, "Load_Time", clock))


def clean_roads(df: DataFrame) -> DataFrame:
    """Drop exact repeats, fill NULLs and name each road category and road type."""
    return drop_duplicates(df).transform(fill_nulls).transform(road_category_name).transform(road_type)


def gold_roads(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Silver roads -> gold: add ``Load_Time``; one row per row."""
    return audit_timestamp(df, "Load_Time", clock)
