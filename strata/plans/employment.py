"""Table-change jobs over employment records: saves, typed inserts, updates, deletes,
upserts, and appends that enforce or evolve the schema.

Each job runs in a namespace and folder of its own under the shared work folder, starts
from the employment table of the data folder, and returns the target table afterwards.
Refusals the job is meant to show (a save over an existing table, a schema-changing
overwrite, an append with an unknown column) are made and checked to fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.changes import normalized_action, upsert_source
from strata.operators.partitions import delete_from_partitions, save_partitioned, update_partitions
from strata.operators.relational import rename_column
from strata.operators.tables import (
    SchemaMismatch,
    append_rows,
    create_table_as,
    create_typed_table,
    delete_where,
    insert_values,
    merge_upsert,
    replace_table,
    save_table,
    update_where,
)
from strata.schemas import EMPLOYMENT_COLUMNS, EMPLOYMENT_TYPED_DDL
from strata.session import new_run_database
from strata.sources.files import load

EMPLOYMENT_COLUMN_LIST = ", ".join(EMPLOYMENT_COLUMNS)


def _expect_failure(action, *errors) -> None:
    """Run ``action``, which must be refused with one of ``errors``."""
    try:
        action()
    except errors:
        return
    raise AssertionError("the write was expected to be refused but succeeded")


def _employment_table(spark: SparkSession, data_dir: str, label: str) -> str:
    db, _ = new_run_database(spark, label)
    name = f"{db}.employment"
    save_table(load(spark, data_dir, "employment"), name)
    return name


def employment_column_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment with Line_Number renamed LNo in place."""
    return rename_column(load(spark, data_dir, "employment"), "line_number", "LNo")


EMPLOYMENT_COLUMN_RENAME_SQL = """
SELECT Education_Level, Line_Number AS LNo, Employed, Unemployed, Industry, Gender,
       Date_Inserted, dense_rank
FROM employment
"""


def employment_save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save employment as a table, refuse a second save, overwrite it with the 'Female' rows,
    then refuse an overwrite that would change the schema."""
    db, _ = new_run_database(spark, "save")
    name = f"{db}.employment"
    rows = load(spark, data_dir, "employment")
    save_table(rows, name)
    _expect_failure(lambda: save_table(rows, name), FileExistsError)
    save_table(rows.where(F.col("Gender") == "Female"), name, mode="overwrite")
    untyped = rows.withColumn("Employed", F.col("Employed").cast("string"))
    _expect_failure(lambda: save_table(untyped, name, mode="overwrite"), SchemaMismatch)
    return spark.table(name)


EMPLOYMENT_SAVE_TABLE_SQL = "SELECT * FROM employment WHERE Gender = 'Female'"


def employment_create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register employment as a temporary view and create employment_copy from a query over it."""
    db, folder = new_run_database(spark, "ctas")
    load(spark, data_dir, "employment").createOrReplaceTempView("employment")
    name = f"{db}.employment_copy"
    create_table_as(spark, name, "SELECT * FROM employment", f"{folder}/employment_copy")
    _expect_failure(lambda: create_table_as(spark, name, "SELECT * FROM employment", f"{folder}/again"), Exception)
    return spark.table(name)


EMPLOYMENT_CREATE_TABLE_AS_SQL = "SELECT * FROM employment"

def employment_typed_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append employment by position into a typed table, quarantining rows that do not fit."""
    db, folder = new_run_database(spark, "typed")
    name = f"{db}.employment_typed"
    create_typed_table(spark, name, EMPLOYMENT_TYPED_DDL, f"{folder}/employment_typed")
    insert_values(load(spark, data_dir, "employment"), name, f"{db}.employment_quarantine")
    return spark.table(name)


EMPLOYMENT_TYPED_INSERT_SQL = """
SELECT Education_Level, Line_Number, Employed, Unemployed, Industry, Gender,
       CAST(Date_Inserted AS DATE) AS Date_Inserted, dense_rank
FROM employment
WHERE coalesce(length(Education_Level), 0) <= 50
  AND coalesce(length(Industry), 0) <= 50
  AND coalesce(length(Gender), 0) <= 10
  AND (Date_Inserted IS NULL
       OR (regexp_matches(Date_Inserted, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           AND try_strptime(Date_Inserted, '%Y-%m-%d') IS NOT NULL))
"""


def employment_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set Industry to 'Finance' where Education_Level is exactly 'PhD'; staged, then swapped."""
    name = _employment_table(spark, data_dir, "update")
    replace_table(update_where(spark.table(name), F.col("Education_Level") == "PhD",
                               {"Industry": F.lit("Finance")}), name)
    return spark.table(name)


EMPLOYMENT_UPDATE_WHERE_SQL = """
SELECT Education_Level, Line_Number, Employed, Unemployed,
       CASE WHEN Education_Level = 'PhD' THEN 'Finance' ELSE Industry END AS Industry,
       Gender, Date_Inserted, dense_rank
FROM employment
"""


def employment_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows whose dense_rank is 2; staged, then swapped."""
    name = _employment_table(spark, data_dir, "delete")
    replace_table(delete_where(spark.table(name), F.col("dense_rank") == 2), name)
    return spark.table(name)


EMPLOYMENT_DELETE_WHERE_SQL = "SELECT * FROM employment WHERE dense_rank IS DISTINCT FROM 2"


def partitioned_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment partitioned by education and gender: PhD rows move to 'Finance', and women's rows of rank 2 go.

    Only the partitions that hold such rows are written anew.
    """
    name = f"{new_run_database(spark, 'partitioned')[0]}.employment"
    save_partitioned(load(spark, data_dir, "employment"), name, ["Education_Level", "Gender"])
    update_partitions(spark, name, "Education_Level = 'PhD'", {"Industry": F.lit("Finance")})
    delete_from_partitions(spark, name, "Gender = 'Female' AND dense_rank = 2")
    return spark.table(name).select(*EMPLOYMENT_COLUMNS)


PARTITIONED_TABLE_CHANGES_SQL = f"""
SELECT {EMPLOYMENT_COLUMN_LIST} FROM ({EMPLOYMENT_UPDATE_WHERE_SQL})
WHERE (Gender = 'Female' AND dense_rank = 2) IS NOT TRUE
"""


def _batch_upserts(spark: SparkSession, data_dir: str, batch: int) -> DataFrame:
    changes = load(spark, data_dir, "employment_changes")
    return changes.where((F.col("batch_no") == batch) & (normalized_action() == "upsert"))


def employment_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batch 1's upsert changes into employment by Line_Number."""
    name = _employment_table(spark, data_dir, "merge")
    source = _batch_upserts(spark, data_dir, 1).select(*EMPLOYMENT_COLUMNS)
    replace_table(merge_upsert(spark.table(name), source, "Line_Number"), name)
    return spark.table(name)


def _merge_sql(source: str, columns: list[str], target_extra: str = "") -> str:
    cols = ", ".join(columns)
    tcols = ", ".join(f"t.{c}" for c in columns if c in EMPLOYMENT_COLUMNS)
    return f"""
WITH src AS ({source}),
matched AS (
  SELECT {", ".join(f"s.{c}" for c in columns)}
  FROM employment t JOIN src s ON t.Line_Number = s.Line_Number
),
kept AS (
  SELECT {tcols}{target_extra}
  FROM employment t
  WHERE t.Line_Number IS NULL OR t.Line_Number NOT IN (SELECT Line_Number FROM src WHERE Line_Number IS NOT NULL)
),
inserted AS (
  SELECT {cols} FROM src s
  WHERE s.Line_Number IS NULL OR s.Line_Number NOT IN (SELECT Line_Number FROM employment WHERE Line_Number IS NOT NULL)
)
SELECT * FROM matched UNION ALL SELECT * FROM kept UNION ALL SELECT * FROM inserted
"""


EMPLOYMENT_MERGE_UPSERT_SQL = _merge_sql(
    f"SELECT {EMPLOYMENT_COLUMN_LIST} FROM employment_changes "
    "WHERE batch_no = 1 AND lower(trim(action)) = 'upsert'",
    EMPLOYMENT_COLUMNS,
)


def merge_with_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batch 7, which carries Max_Salary_USD, into employment, adding that column."""
    name = _employment_table(spark, data_dir, "evolve")
    columns = EMPLOYMENT_COLUMNS + ["Max_Salary_USD"]
    source = upsert_source(_batch_upserts(spark, data_dir, 7), "Line_Number", columns)
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (Max_Salary_USD INT)")
    spark.catalog.refreshTable(name)
    replace_table(merge_upsert(spark.table(name), source, "Line_Number"), name)
    return spark.table(name)


MERGE_WITH_SCHEMA_EVOLUTION_SQL = _merge_sql(
    f"""SELECT {EMPLOYMENT_COLUMN_LIST}, Max_Salary_USD FROM (
          SELECT *, row_number() OVER (PARTITION BY Line_Number ORDER BY change_id DESC) AS rn
          FROM employment_changes
          WHERE batch_no = 7 AND lower(trim(action)) = 'upsert')
        WHERE Line_Number IS NULL OR rn = 1""",
    EMPLOYMENT_COLUMNS + ["Max_Salary_USD"],
    target_extra=", CAST(NULL AS INTEGER) AS Max_Salary_USD",
)


def _later_upserts(spark: SparkSession, data_dir: str, with_action_filter: bool) -> DataFrame:
    changes = load(spark, data_dir, "employment_changes").where(F.col("batch_no") >= 7)
    if with_action_filter:
        changes = changes.where(normalized_action() == "upsert")
    return changes.select(*EMPLOYMENT_COLUMNS, "Max_Salary_USD")


def append_reject_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuse an append carrying Max_Salary_USD, which the table lacks."""
    name = _employment_table(spark, data_dir, "extra")
    source = _later_upserts(spark, data_dir, with_action_filter=False)
    try:
        append_rows(source, name)
    except SchemaMismatch as e:
        if "max_salary_usd" not in str(e).lower():
            raise
    else:
        raise AssertionError("append with an extra column was not refused")
    return spark.table(name)


def append_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append employment's first six columns; the other two read NULL."""
    name = _employment_table(spark, data_dir, "narrow")
    append_rows(load(spark, data_dir, "employment").select(*EMPLOYMENT_COLUMNS[:6]), name)
    return spark.table(name)


APPEND_MISSING_COLUMNS_SQL = f"""
SELECT * FROM employment
UNION ALL
SELECT {", ".join(EMPLOYMENT_COLUMNS[:6])}, CAST(NULL AS VARCHAR) AS Date_Inserted,
       CAST(NULL AS INTEGER) AS dense_rank
FROM employment
"""


def _all_strings(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def append_reject_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuse an append whose numeric columns arrive as strings."""
    name = _employment_table(spark, data_dir, "types")
    try:
        append_rows(_all_strings(load(spark, data_dir, "employment")), name)
    except SchemaMismatch:
        pass
    else:
        raise AssertionError("append with string numbers was not refused")
    return spark.table(name)


def append_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append upserts of batches 7 on with schema merging: the table gains Max_Salary_USD."""
    name = _employment_table(spark, data_dir, "mergeschema")
    append_rows(_later_upserts(spark, data_dir, with_action_filter=True), name, merge_schema=True)
    return spark.table(name)


APPEND_MERGE_SCHEMA_SQL = f"""
SELECT *, CAST(NULL AS INTEGER) AS Max_Salary_USD FROM employment
UNION ALL
SELECT {EMPLOYMENT_COLUMN_LIST}, Max_Salary_USD FROM employment_changes
WHERE batch_no >= 7 AND lower(trim(action)) = 'upsert'
"""

APPEND_REJECTED_SQL = "SELECT * FROM employment"


def overwrite_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite employment with all-string rows: refused without schema replacement, then
    done with it, replacing rows and schema together."""
    name = _employment_table(spark, data_dir, "overwrite")
    strings = _all_strings(load(spark, data_dir, "employment"))
    _expect_failure(lambda: save_table(strings, name, mode="overwrite"), SchemaMismatch)
    save_table(strings, name, mode="overwrite", overwrite_schema=True)
    return spark.table(name)


OVERWRITE_SCHEMA_SQL = "SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in EMPLOYMENT_COLUMNS) + " FROM employment"


def parquet_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write traffic to a new folder; a second default-mode write is refused; an overwrite
    with count point 900017's rows replaces the folder."""
    from strata.session import new_run_dir
    from strata.sources.sinks import write_parquet

    folder = f"{new_run_dir(spark, 'modes')}/traffic"
    rows = load(spark, data_dir, "traffic_counts")
    write_parquet(rows, folder)
    _expect_failure(lambda: write_parquet(rows, folder), Exception)
    write_parquet(rows.where(F.col("Count_point_id") == 900017), folder, mode="overwrite")
    return spark.read.parquet(folder)


PARQUET_WRITE_MODES_SQL = "SELECT * FROM traffic_counts WHERE Count_point_id = 900017"
