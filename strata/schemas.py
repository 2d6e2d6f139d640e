"""Schemas of the feeds and of the tables each layer adds to them.

Every column is nullable. Feed schemas bind CSV columns by position, so their order matters.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Hourly traffic count feed: the 24 columns of a landed traffic CSV, in file order.
TRAFFIC_FEED_DDL = (
    "Record_ID BIGINT, Count_point_id INT, Direction_of_travel STRING, Year INT, "
    "Count_date STRING, hour INT, Region_id INT, Region_name STRING, "
    "Local_authority_name STRING, Road_name STRING, Road_Category_ID INT, "
    "Start_junction_road_name STRING, End_junction_road_name STRING, Latitude DOUBLE, "
    "Longitude DOUBLE, Link_length_km DOUBLE, Pedal_cycles INT, "
    "Two_wheeled_motor_vehicles INT, Cars_and_taxis INT, Buses_and_coaches INT, "
    "LGV_Type INT, HGV_Type INT, EV_Car INT, EV_Bike INT"
)

# Road statistics feed: the 8 columns of a landed roads CSV, in file order.
ROAD_FEED_DDL = (
    "Road_ID BIGINT, Road_Category_Id INT, Road_Category STRING, Region_ID INT, "
    "Region_Name STRING, Total_Link_Length_Km DOUBLE, Total_Link_Length_Miles DOUBLE, "
    "All_Motor_Vehicles DOUBLE"
)

# Header line written above road statistics in landed files; it differs from the schema names.
ROAD_FILE_HEADER = (
    "Road ID,Road category id,Road category,Region id,Region name,"
    "Total link length km,Total link length miles,All motor vehicles"
)

# Country population feed with its fixed streaming schema.
COUNTRY_DDL = "Country STRING, Citizens INT"

# Employment records, the input of the table-change examples.
EMPLOYMENT_DDL = (
    "Education_Level STRING, Line_Number BIGINT, Employed INT, Unemployed INT, "
    "Industry STRING, Gender STRING, Date_Inserted STRING, dense_rank INT"
)

# Employment as a typed table with length limits and a DATE column.
EMPLOYMENT_TYPED_DDL = (
    "Education_Level VARCHAR(50), Line_Number BIGINT, Employed INT, Unemployed INT, "
    "Industry VARCHAR(50), Gender VARCHAR(10), Date_Inserted DATE, dense_rank INT"
)


# Flat column types used in the feeds' declarations, by their SQL names.
_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "long": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def sql_type(name: str) -> DataType:
    """A flat Spark type from its SQL name; VARCHAR(n) and CHAR(n) read as strings."""
    key = name.strip().lower()
    if key.startswith(("varchar", "char")):
        return StringType()
    return _TYPES[key]


def schema(ddl: str) -> StructType:
    """A flat schema from ``'name TYPE, name TYPE, ...'``, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, _, typ = part.strip().partition(" ")
        fields.append(StructField(name, sql_type(typ), True))
    return StructType(fields)


def names(ddl: str) -> list[str]:
    return [f.name for f in schema(ddl).fields]


TRAFFIC_FEED_COLUMNS = names(TRAFFIC_FEED_DDL)
ROAD_FEED_COLUMNS = names(ROAD_FEED_DDL)
EMPLOYMENT_COLUMNS = names(EMPLOYMENT_DDL)
