"""Road classification: the category name of a road code and the road type it implies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Road category codes and their names, matched exactly (case and white space matter).
# The irregular labels are the feed's own published names.
CATEGORY_NAMES = {
    "TA": "Class A Trunk Road",
    "TM": "Class A Trunk Motor",
    "PA": "Class A Principal road",
    "PM": "Class A Principal Motorway",
    "M": "Class B road",
}
NOT_APPLICABLE = "NA"


def road_category_name(df: DataFrame, code: str = "Road_Category") -> DataFrame:
    """``Road_Category_Name`` from the category code; any other code gives 'NA'."""
    name = None
    for k, v in CATEGORY_NAMES.items():
        cond = F.col(code) == F.lit(k)
        name = F.when(cond, F.lit(v)) if name is None else name.when(cond, F.lit(v))
    return df.withColumn("Road_Category_Name", name.otherwise(F.lit(NOT_APPLICABLE)))


def road_type(df: DataFrame) -> DataFrame:
    """``Road_Type``: 'Major' for Class A names, 'Minor' for Class B names, else 'NA'."""
    name = F.col("Road_Category_Name")
    return df.withColumn(
        "Road_Type",
        F.when(name.contains("Class A"), F.lit("Major"))
        .when(name.contains("Class B"), F.lit("Minor"))
        .otherwise(F.lit(NOT_APPLICABLE)),
    )
