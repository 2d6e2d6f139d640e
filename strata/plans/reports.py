"""Batch reports over the traffic and road tables.

Each report is a function of ``(spark, data_dir)`` reading the tables named in the folder,
plus, where its result can be stated in SQL, a reference query over the same tables used by
the tests to check it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.traffic import vehicle_intensity
from strata.operators.relational import count_rows, filter_by_parameter, limit_rows
from strata.plans.surveys import SITE_COLUMNS, site_register
from strata.plans.layers import clean_roads, clean_traffic
from strata.schemas import ROAD_FEED_COLUMNS, ROAD_FEED_DDL, TRAFFIC_FEED_COLUMNS, TRAFFIC_FEED_DDL, schema
from strata.sources.files import load


def _sql_filled(ddl: str) -> str:
    """SQL select list filling NULL strings with 'Unknown' and NULL/NaN numbers with 0."""
    out = []
    for f in schema(ddl).fields:
        t = f.dataType.simpleString()
        if t == "string":
            out.append(f"coalesce({f.name}, 'Unknown') AS {f.name}")
        elif t == "double":
            out.append(f"CASE WHEN {f.name} IS NULL OR isnan({f.name}) THEN 0.0 ELSE {f.name} END AS {f.name}")
        else:
            out.append(f"coalesce({f.name}, 0) AS {f.name}")
    return ",\n       ".join(out)


def traffic_intensity_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor vehicles per km of link for each distinct hourly count, cleaned as in silver and gold."""
    feed = load(spark, data_dir, "traffic_counts").select(*TRAFFIC_FEED_COLUMNS)
    return clean_traffic(feed).transform(vehicle_intensity)


TRAFFIC_INTENSITY_SQL = f"""
WITH distinct_rows AS (
  SELECT DISTINCT {", ".join(TRAFFIC_FEED_COLUMNS)} FROM traffic_counts
), filled AS (
  SELECT {_sql_filled(TRAFFIC_FEED_DDL)}
  FROM distinct_rows
), electric AS (
  SELECT *, EV_Car + EV_Bike AS Electric_Vehicles_Count FROM filled
), motor AS (
  SELECT *, Electric_Vehicles_Count + Two_wheeled_motor_vehicles + Cars_and_taxis
            + Buses_and_coaches + LGV_Type + HGV_Type AS Motor_Vehicles_Count
  FROM electric
)
SELECT *, CASE WHEN Link_length_km = 0 THEN NULL
               ELSE CAST(Motor_Vehicles_Count AS DOUBLE) / Link_length_km END AS Vehicle_Intensity
FROM motor
"""


def road_classification_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct road rows, filled, with each road's category name and road type."""
    feed = load(spark, data_dir, "road_stats").select(*ROAD_FEED_COLUMNS)
    return clean_roads(feed)


ROAD_CLASSIFICATION_SQL = f"""
WITH distinct_rows AS (
  SELECT DISTINCT {", ".join(ROAD_FEED_COLUMNS)} FROM road_stats
), filled AS (
  SELECT {_sql_filled(ROAD_FEED_DDL)}
  FROM distinct_rows
), named AS (
  SELECT *, CASE Road_Category WHEN 'TA' THEN 'Class A Trunk Road'
                               WHEN 'TM' THEN 'Class A Trunk Motor'
                               WHEN 'PA' THEN 'Class A Principal road'
                               WHEN 'PM' THEN 'Class A Principal Motorway'
                               WHEN 'M' THEN 'Class B road'
                               ELSE 'NA' END AS Road_Category_Name
  FROM filled
)
SELECT *, CASE WHEN contains(Road_Category_Name, 'Class A') THEN 'Major'
               WHEN contains(Road_Category_Name, 'Class B') THEN 'Minor'
               ELSE 'NA' END AS Road_Type
FROM named
"""


def traffic_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of traffic rows, repeats and rows with NULLs included."""
    return count_rows(load(spark, data_dir, "traffic_counts"))


TRAFFIC_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM traffic_counts"


def traffic_preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` traffic rows for a quick look, in no particular order."""
    return limit_rows(load(spark, data_dir, "traffic_counts"), n)


def traffic_by_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Traffic rows of one year, with table name and year bound as parameters."""
    view = "traffic_counts"
    load(spark, data_dir, view).createOrReplaceTempView(view)
    return filter_by_parameter(spark, view, "Year", year)


TRAFFIC_BY_YEAR_SQL = "SELECT * FROM traffic_counts WHERE Year = 2023"


def count_point_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of count points, settled from all hourly counts."""
    return site_register(load(spark, data_dir, "traffic_counts"))


def _most_frequent_sql(column: str) -> str:
    text = column.endswith("name")
    value = f"nullif(trim({column}, ' '), '')" if text else f"CASE WHEN NOT isnan({column}) THEN {column} END" if column[:2] in ("La", "Lo", "Li") else column
    return f"""(SELECT Count_point_id, arg_min(v, (-n, v)) AS {column}, (count(*) > 1)::INT AS differs FROM (
  SELECT Count_point_id, {value} AS v, count(*) AS n FROM traffic_counts GROUP BY ALL) WHERE v IS NOT NULL GROUP BY Count_point_id) AS t_{column}"""


COUNT_POINT_REGISTER_SQL = f"""
SELECT sites.Count_point_id, {", ".join(SITE_COLUMNS)}, count_rows,
       {" + ".join(f"coalesce(t_{x}.differs, 0)" for x in SITE_COLUMNS)} AS conflicting_columns
FROM (SELECT Count_point_id, count(*) AS count_rows FROM traffic_counts WHERE Count_point_id IS NOT NULL GROUP BY 1) AS sites
{" ".join(f"LEFT JOIN {_most_frequent_sql(x)} ON t_{x}.Count_point_id = sites.Count_point_id" for x in SITE_COLUMNS)}
"""
