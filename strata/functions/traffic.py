"""Derived columns of traffic counts: vehicle totals and vehicle intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Motor vehicle classes added to the electric count; pedal cycles are not motor vehicles.
MOTOR_CLASSES = [
    "Two_wheeled_motor_vehicles",
    "Cars_and_taxis",
    "Buses_and_coaches",
    "LGV_Type",
    "HGV_Type",
]


def electric_vehicle_count(df: DataFrame) -> DataFrame:
    """``Electric_Vehicles_Count`` = EV_Car + EV_Bike, an INT; overflow fails the job."""
    return df.withColumn("Electric_Vehicles_Count", F.col("EV_Car") + F.col("EV_Bike"))


def motor_vehicle_count(df: DataFrame) -> DataFrame:
    """``Motor_Vehicles_Count`` = electric count plus the five motor classes, an INT."""
    total = F.col("Electric_Vehicles_Count")
    for c in MOTOR_CLASSES:
        total = total + F.col(c)
    return df.withColumn("Motor_Vehicles_Count", total)


def vehicle_intensity(df: DataFrame) -> DataFrame:
    """``Vehicle_Intensity`` = motor vehicles per km of link, unrounded; NULL at zero length."""
    return df.withColumn(
        "Vehicle_Intensity",
        F.try_divide(F.col("Motor_Vehicles_Count").cast("double"), F.col("Link_length_km")),
    )
