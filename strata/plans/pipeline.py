"""The incremental bronze -> silver -> gold pipeline over traffic counts and road statistics.

Six streaming stages, each an ``availableNow`` query with its own checkpoint, run in order:

  bronze traffic   landed CSV -> ``<env>_bronze.raw_traffic``   + Extract_Time
  bronze roads     landed CSV -> ``<env>_bronze.raw_roads``
  silver traffic   raw_traffic -> ``<env>_silver.silver_traffic``: repeats dropped (with
                   state), NULLs filled, vehicle counts, Transformed_Time
  silver roads     raw_roads -> ``<env>_silver.silver_roads``: repeats dropped, filled, classified
  gold traffic     silver_traffic -> ``<env>_gold.gold_traffic``: intensity, Load_Time
  gold roads       silver_roads -> ``<env>_gold.gold_roads``: Load_Time

Each stage reads only what it has not seen, so a refresh costs in proportion to what
landed since the last one, and a refresh with nothing new adds nothing. Tables are external
Parquet tables under ``<root>/<env>/<layer>/<table>``; checkpoints under
``<root>/<env>/_checkpoints/<table>``, outside every watched folder.

A reset layer starts again with new folders and checkpoints, whose names end in the number of
the reset, and is filled again from the layer before it. The layers after it must be reset too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.audit import audit_timestamp
from strata.operators.tables import create_layers, reset_layer
from strata.plans.layers import clean_roads, gold_roads, gold_traffic, silver_traffic
from strata.schemas import ROAD_FEED_DDL, TRAFFIC_FEED_DDL
from strata.sources.records import read_records, write_record
from strata.streaming.streams import run_available_now, stream_csv, stream_table

LAYERS = ("bronze", "silver", "gold")
# Layer tables in pipeline order: (layer, table).
LAYER_TABLES = [
    ("bronze", "raw_traffic"),
    ("bronze", "raw_roads"),
    ("silver", "silver_traffic"),
    ("silver", "silver_roads"),
    ("gold", "gold_traffic"),
    ("gold", "gold_roads"),
]


class LayerOutdated(RuntimeError):
    """A layer still holds rows made from a layer that was reset since."""


@dataclass(frozen=True)
class Environment:
    """Where one environment's landing folders, tables and checkpoints live."""

    env: str
    root: str
    traffic_landing: str
    roads_landing: str
    # Bound on files per bronze micro-batch for large backlogs. Micro-batch boundaries are
    # part of silver traffic's meaning (a row repeated in a later micro-batch stays), so
    # the default takes every waiting file in one micro-batch.
    max_files_per_trigger: int | None = None

    def table(self, layer: str, name: str) -> str:
        return f"{self.env}_{layer}.{name}"

    def folder(self, name: str, reset: int = 0) -> str:
        """A layer's folder, or another one of the environment, since the reset of that number."""
        return f"{self.root.rstrip('/')}/{self.env}/{name}" + (f"-{reset}" if reset else "")

    def setup(self, spark: SparkSession) -> None:
        create_layers(spark, self.env, self.root, LAYERS)


def last_resets(spark: SparkSession, e: Environment) -> dict[str, int]:
    """The number of each layer's last reset, counted over the environment; 0 if there was none."""
    resets = read_records(spark, e.folder("_resets"))
    return {layer: max((r["reset"] for r in resets if layer in r["layers"]), default=0) for layer in LAYERS}


def reset_layers(spark: SparkSession, e: Environment, layers: Sequence[str] = ("silver", "gold")) -> DataFrame:
    """Drop the namespaces of ``layers`` with their tables and recreate them empty.

    The next run of their stages fills them again from the layer before. Until the layers after
    them are reset as well, the stages refuse to run, as those would get all rows a second time.
    The old data files stay. A job that fails before the end has reset nothing: its tables come
    back with the next refresh. Returns one row per namespace with its number of tables.
    """
    reset = len(read_records(spark, e.folder("_resets"))) + 1
    counts = [reset_layer(spark, f"{e.env}_{layer}", e.folder(layer, reset)).collect()[0] for layer in layers]
    write_record(spark, e.folder("_resets"), reset, {"reset": reset, "layers": list(layers)})
    return spark.createDataFrame(counts, "namespace STRING, table_count BIGINT")


def _append(spark: SparkSession, e: Environment, df: DataFrame, layer: str, name: str):
    _check_resets(spark, e)
    resets = last_resets(spark, e)
    return run_available_now(df, e.table(layer, name), f"{e.folder(layer, resets[layer])}/{name}",
                             e.folder(f"_checkpoints/{name}", resets[layer]), query_name=f"{e.env}_{name}")


def _check_resets(spark: SparkSession, e: Environment) -> None:
    resets = last_resets(spark, e)
    for source, layer in pairwise(LAYERS):
        if resets[source] > resets[layer]:
            raise LayerOutdated(f"{source} was reset after {layer}; reset {layer} too, or it gets all rows a second time")


def bronze_traffic(spark: SparkSession, e: Environment, clock: datetime | None = None):
    """Landed traffic CSV files -> bronze raw_traffic, 24 columns by position + Extract_Time."""
    rows = stream_csv(spark, e.traffic_landing, TRAFFIC_FEED_DDL, e.max_files_per_trigger)
    return _append(spark, e, audit_timestamp(rows, "Extract_Time", clock), "bronze", "raw_traffic")


def bronze_roads(spark: SparkSession, e: Environment):
    """Landed road CSV files -> bronze raw_roads, 8 columns by position, no timestamp."""
    rows = stream_csv(spark, e.roads_landing, ROAD_FEED_DDL, e.max_files_per_trigger)
    return _append(spark, e, rows, "bronze", "raw_roads")


def silver_traffic_stage(spark: SparkSession, e: Environment, clock: datetime | None = None):
    """bronze raw_traffic -> silver_traffic."""
    rows = stream_table(spark, e.table("bronze", "raw_traffic"))
    return _append(spark, e, silver_traffic(rows, clock), "silver", "silver_traffic")


def silver_roads_stage(spark: SparkSession, e: Environment):
    """bronze raw_roads -> silver_roads."""
    rows = stream_table(spark, e.table("bronze", "raw_roads"))
    return _append(spark, e, clean_roads(rows), "silver", "silver_roads")


def gold_traffic_stage(spark: SparkSession, e: Environment, clock: datetime | None = None):
    """silver_traffic -> gold_traffic."""
    rows = stream_table(spark, e.table("silver", "silver_traffic"))
    return _append(spark, e, gold_traffic(rows, clock), "gold", "gold_traffic")


def gold_roads_stage(spark: SparkSession, e: Environment, clock: datetime | None = None):
    """silver_roads -> gold_roads."""
    rows = stream_table(spark, e.table("silver", "silver_roads"))
    return _append(spark, e, gold_roads(rows, clock), "gold", "gold_roads")


def refresh(spark: SparkSession, e: Environment) -> None:
    """Carry newly landed files through all six stages, each after the previous ends."""
    e.setup(spark)
    bronze_traffic(spark, e)
    bronze_roads(spark, e)
    refine(spark, e)


def refine(spark: SparkSession, e: Environment) -> None:
    """Carry new bronze rows through silver and gold, or all of them after a reset, without reading landed files."""
    silver_traffic_stage(spark, e)
    silver_roads_stage(spark, e)
    gold_traffic_stage(spark, e)
    gold_roads_stage(spark, e)


def read_layer(spark: SparkSession, e: Environment, layer: str, name: str) -> DataFrame:
    """A layer table as written: read by path, so only committed stream output is seen."""
    return spark.read.parquet(f"{e.folder(layer, last_resets(spark, e)[layer])}/{name}")


def _row_count(spark: SparkSession, e: Environment, layer: str, name: str) -> DataFrame:
    try:
        rows = read_layer(spark, e, layer, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.range(0)  # not filled since its reset
    return rows.agg(F.count(F.lit(1)).alias("row_count"))


def layer_row_counts(spark: SparkSession, e: Environment) -> DataFrame:
    """One row per layer table with its row count, repeated rows included."""
    parts = [
        _row_count(spark, e, layer, name).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name in LAYER_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def region_year_totals(gold: DataFrame) -> DataFrame:
    """Gold traffic rows, motor and electric vehicles per (Region_name, Year), as BIGINT."""
    return gold.groupBy("Region_name", "Year").agg(
        F.count(F.lit(1)).alias("count_rows"),
        F.sum(F.col("Motor_Vehicles_Count").cast("bigint")).alias("total_motor_vehicles"),
        F.sum(F.col("Electric_Vehicles_Count").cast("bigint")).alias("total_electric_vehicles"),
    )


def road_type_length_totals(silver_roads: DataFrame) -> DataFrame:
    """Silver road rows, total length and motor traffic per (Road_Type, Region_Name)."""
    return silver_roads.groupBy("Road_Type", "Region_Name").agg(
        F.count(F.lit(1)).alias("road_rows"),
        F.sum("Total_Link_Length_Km").alias("total_length_km"),
        F.sum("All_Motor_Vehicles").alias("total_motor_vehicles"),
    )
