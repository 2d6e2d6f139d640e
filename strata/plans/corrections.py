"""Traffic totals per region and year that stay right while counts and their revisions land.

A record's latest revision replaces all of its earlier rows, wherever they were counted. Three sets of
rows are kept under one folder, each only ever added to:

  rows      the figures of every different row read so far, without its other columns
  changes   what each micro-batch added to and took back from each region and year
  totals    the sums of the changes, written anew after each micro-batch; the table points at the last

A micro-batch reads back only the rows of records that it touches. If a failure makes Spark repeat
one, its rows and changes are written a second time under the same number and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import fill_nulls
from strata.functions.traffic import electric_vehicle_count, motor_vehicle_count
from strata.schemas import TRAFFIC_FEED_COLUMNS, TRAFFIC_FEED_DDL
from strata.streaming.streams import publish, stream_batches, stream_csv

REVISION_FEED_DDL = f"revision_no INT, {TRAFFIC_FEED_DDL}"
GROUP = ("Region_id", "Year")
TOTALS = ("record_rows", "total_motor_vehicles", "total_electric_vehicles")


def row_figures(feed: DataFrame) -> DataFrame:
    """The different rows of a feed, cleaned as silver cleans them, with what the totals need.

    ``row_key`` tells the rows of a record apart; ``revision_no`` is NULL for first counts.
    """
    rows = fill_nulls(feed, TRAFFIC_FEED_COLUMNS).transform(electric_vehicle_count).transform(motor_vehicle_count)
    return rows.select(
        "Record_ID", "revision_no", F.xxhash64(*TRAFFIC_FEED_COLUMNS).alias("row_key"), *GROUP,
        F.lit(1).cast("long").alias("record_rows"), F.col("Motor_Vehicles_Count").cast("long").alias("total_motor_vehicles"),
        F.col("Electric_Vehicles_Count").cast("long").alias("total_electric_vehicles"),
    ).distinct()


def standing_rows(rows: DataFrame) -> DataFrame:
    """The rows that count: of a revised record its latest revision, of others each different row once."""
    figures = F.struct(*GROUP, *TOTALS)
    latest = rows.where("revision_no IS NOT NULL").groupBy("Record_ID").agg(F.max_by(figures, F.struct("revision_no", "row_key")).alias("row"))
    first = rows.where("revision_no IS NULL").drop("batch").distinct().join(latest, "Record_ID", "left_anti")
    return first.select(*GROUP, *TOTALS).union(latest.select("row.*"))


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(*[F.sum(x).alias(x) for x in TOTALS])


def keep_totals(spark: SparkSession, counts: str, revisions: str, table: str, folder: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Bring ``table`` up to date with the CSV files landed in the folders ``counts`` and ``revisions``.

    Reads what landed since the last run, in one micro-batch or, with a bound on files, in several. After
    each, the table holds the totals of all rows read so far: one row per region and year that has any.
    """

    def apply(feed: DataFrame, batch: int) -> None:
        row_figures(feed).withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{folder}/rows")
        known = spark.read.parquet(f"{folder}/rows").where(F.col("batch") <= batch)
        touched = known.join(known.where(F.col("batch") == batch).select("Record_ID").distinct(), "Record_ID", "left_semi")
        before = standing_rows(touched.where(F.col("batch") < batch))
        back = before.select(*GROUP, *[(-F.col(x)).alias(x) for x in TOTALS])
        change = _sums(standing_rows(touched).union(back)).withColumn("batch", F.lit(batch))
        change.coalesce(1).write.mode("append").parquet(f"{folder}/changes")
        changes = spark.read.parquet(f"{folder}/changes").where(F.col("batch") <= batch).dropDuplicates(["batch", *GROUP])
        publish(_sums(changes).where("record_rows > 0"), table, f"{folder}/totals", batch)

    first = stream_csv(spark, counts, TRAFFIC_FEED_DDL, max_files_per_trigger).withColumn("revision_no", F.lit(None).cast("int"))
    stream_batches(first.unionByName(stream_csv(spark, revisions, REVISION_FEED_DDL, max_files_per_trigger)), apply, checkpoint)
