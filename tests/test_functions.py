"""Column transforms on small rows built here, odd values included."""

import math
from datetime import datetime

import pytest

from strata.functions.audit import audit_timestamp
from strata.functions.cleaning import drop_duplicates, fill_nulls
from strata.functions.roads import road_category_name, road_type
from strata.functions.traffic import electric_vehicle_count, motor_vehicle_count, vehicle_intensity
from strata.plans.layers import clean_roads, clean_traffic


def test_fill_nulls_strings_numbers_and_nan(spark):
    df = spark.createDataFrame(
        [("a", None, 1.5, datetime(2024, 1, 1)), (None, 3, float("nan"), None), ("", None, None, None), ("  ", 4, None, None)],
        "s STRING, i INT, d DOUBLE, t TIMESTAMP",
    )
    rows = fill_nulls(df).collect()
    assert [r.s for r in rows] == ["a", "Unknown", "", "  "]
    assert [r.i for r in rows] == [0, 3, 0, 4]
    assert [r.d for r in rows] == [1.5, 0.0, 0.0, 0.0]
    assert [r.t for r in rows] == [datetime(2024, 1, 1), None, None, None]
    assert fill_nulls(df).dtypes == df.dtypes


def test_repeats_removed_before_filling(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 0), (None, 0)], "a INT, b INT")
    out = sorted(tuple(r) for r in fill_nulls(drop_duplicates(df)).collect())
    assert out == [(0, 0), (1, 0), (1, 0)]


TRAFFIC_COUNTS_DDL = (
    "EV_Car INT, EV_Bike INT, Two_wheeled_motor_vehicles INT, Cars_and_taxis INT, "
    "Buses_and_coaches INT, LGV_Type INT, HGV_Type INT, Pedal_cycles INT, Link_length_km DOUBLE"
)


def _traffic_row(**kw):
    base = dict(EV_Car=1, EV_Bike=2, Two_wheeled_motor_vehicles=3, Cars_and_taxis=4,
                Buses_and_coaches=5, LGV_Type=6, HGV_Type=7, Pedal_cycles=100, Link_length_km=2.0)
    base.update(kw)
    return tuple(base.values())


def test_vehicle_counts_and_intensity(spark):
    df = spark.createDataFrame([_traffic_row(), _traffic_row(Link_length_km=0.0), _traffic_row(Link_length_km=-0.0)], TRAFFIC_COUNTS_DDL)
    out = df.transform(electric_vehicle_count).transform(motor_vehicle_count).transform(vehicle_intensity).collect()
    assert out[0].Electric_Vehicles_Count == 3
    assert out[0].Motor_Vehicles_Count == 28
    assert math.isclose(out[0].Vehicle_Intensity, 14.0)
    assert out[1].Vehicle_Intensity is None and out[2].Vehicle_Intensity is None


def test_int_overflow_fails(spark):
    df = spark.createDataFrame([_traffic_row(EV_Car=2**31 - 1, EV_Bike=1)], TRAFFIC_COUNTS_DDL)
    with pytest.raises(Exception):
        df.transform(electric_vehicle_count).collect()


def test_road_category_and_type_match_exactly(spark):
    codes = ["TA", "TM", "PA", "PM", "M", "ta", " PA", "B", "Unknown", None]
    df = spark.createDataFrame([(c,) for c in codes], "Road_Category STRING")
    out = df.transform(road_category_name).transform(road_type).collect()
    names = [r.Road_Category_Name for r in out]
    assert names[:5] == ["Class A Trunk Road", "Class A Trunk Motor", "Class A Principal road",
                         "Class A Principal Motorway", "Class B road"]
    assert names[5:] == ["NA"] * 5
    assert [r.Road_Type for r in out] == ["Major"] * 4 + ["Minor"] + ["NA"] * 5


def test_clean_roads_fills_before_naming(spark):
    df = spark.createDataFrame([(1, None, "TA"), (1, None, "TA"), (2, 5, None)], "Road_ID BIGINT, Region_ID INT, Road_Category STRING")
    out = sorted((r.Road_ID, r.Region_ID, r.Road_Category, r.Road_Type) for r in clean_roads(df).collect())
    assert out == [(1, 0, "TA", "Major"), (2, 5, "Unknown", "NA")]


def test_clean_traffic_counts_filled_values(spark):
    df = spark.createDataFrame([_traffic_row(EV_Car=None, HGV_Type=None)], TRAFFIC_COUNTS_DDL)
    row = clean_traffic(df).collect()[0]
    assert row.Electric_Vehicles_Count == 2
    assert row.Motor_Vehicles_Count == 2 + 3 + 4 + 5 + 6


def test_audit_timestamp_clock(spark):
    clock = datetime(2024, 5, 1, 12, 0)
    df = spark.createDataFrame([(1,), (2,)], "a INT")
    assert {r.Load_Time for r in audit_timestamp(df, "Load_Time", clock).collect()} == {clock}
    assert audit_timestamp(df, "Load_Time").where("Load_Time IS NULL").count() == 0
