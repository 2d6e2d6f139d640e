"""Version-history jobs over employment: replaying the weekly change batches, listing
history, reading as of a version or time, restoring, expiring and compacting, and the
step-by-step create / insert / update / delete examples.

Every job builds its versioned table in a fresh folder under the shared work folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.changes import quarantined_changes, replay_batches
from strata.operators.history import VersionedTable, RetentionTooShort
from strata.schemas import EMPLOYMENT_COLUMNS
from strata.session import new_run_dir
from strata.sources.files import load

KEY = "Line_Number"
SALARY = "Max_Salary_USD"
# When the employment table was first made; its change batches follow.
CREATED_AT = datetime(2022, 1, 1, tzinfo=timezone.utc)
EMPLOYMENT_COLUMN_LIST = ", ".join(EMPLOYMENT_COLUMNS)


def replayed_employment(spark: SparkSession, data_dir: str, through_batch: int | None = None) -> VersionedTable:
    """Employment as version 0, then one version per change batch, in batch order.

    Invalid changes are written to ``<root>/quarantine`` with their reason.
    """
    root = f"{new_run_dir(spark, 'replay')}/employment"
    table = VersionedTable.create(spark, root, load(spark, data_dir, "employment"), committed_at=CREATED_AT)
    changes = load(spark, data_dir, "employment_changes")
    if through_batch is not None:
        changes = changes.where(F.col("batch_no") <= through_batch)
    quarantined_changes(changes, KEY).write.mode("errorifexists").parquet(f"{root}/quarantine")
    replay_batches(table, changes, KEY, EMPLOYMENT_COLUMNS + [SALARY], evolve_columns=[SALARY])
    return table


def employment_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employment table's rows after all twelve change batches."""
    return replayed_employment(spark, data_dir).read()


def change_batch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows the replay rejects, with the reason."""
    return quarantined_changes(load(spark, data_dir, "employment_changes"), KEY)


CHANGE_BATCH_QUARANTINE_SQL = """
SELECT change_id, batch_no,
       CASE WHEN action IS NULL OR lower(trim(action)) NOT IN ('upsert', 'delete') THEN 'unknown_action'
            ELSE 'null_key' END AS reason
FROM employment_changes
WHERE action IS NULL OR lower(trim(action)) NOT IN ('upsert', 'delete') OR Line_Number IS NULL
"""


def replay_sql(through_batch: int, with_salary: bool) -> str:
    """Reference SQL for the replayed table's rows after ``through_batch`` batches."""
    salary_out = ", Max_Salary_USD" if with_salary else ""
    salary_kept = ", CAST(NULL AS INTEGER) AS Max_Salary_USD" if with_salary else ""
    return f"""
WITH valid AS (
  SELECT * FROM employment_changes
  WHERE lower(trim(action)) IN ('upsert', 'delete') AND Line_Number IS NOT NULL
    AND batch_no <= {through_batch}
), win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_no, Line_Number ORDER BY change_id DESC) AS rn
    FROM valid) WHERE rn = 1
), last_change AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Line_Number ORDER BY batch_no DESC) AS rn2
    FROM win) WHERE rn2 = 1
), deletes AS (
  SELECT DISTINCT Line_Number FROM win WHERE lower(trim(action)) = 'delete'
), original AS (
  SELECT Line_Number, count(*) AS c0 FROM employment WHERE Line_Number IS NOT NULL GROUP BY Line_Number
), upserted AS (
  SELECT l.*, CASE WHEN d.Line_Number IS NULL THEN greatest(coalesce(o.c0, 0), 1) ELSE 1 END AS copies
  FROM last_change l
  LEFT JOIN deletes d ON l.Line_Number = d.Line_Number
  LEFT JOIN original o ON l.Line_Number = o.Line_Number
  WHERE lower(trim(l.action)) = 'upsert'
), expanded AS (
  SELECT {EMPLOYMENT_COLUMN_LIST}{salary_out}, unnest(generate_series(1, copies)) AS copy_no FROM upserted
)
SELECT {EMPLOYMENT_COLUMN_LIST}{salary_kept} FROM employment
WHERE Line_Number IS NULL OR Line_Number NOT IN (SELECT Line_Number FROM win)
UNION ALL
SELECT {EMPLOYMENT_COLUMN_LIST}{salary_out} FROM expanded
"""


EMPLOYMENT_CHANGE_REPLAY_SQL = replay_sql(12, with_salary=True)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the replayed table with time, operation and row counts."""
    return replayed_employment(spark, data_dir).history()


def employment_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed table's whole history as periods: which rows were valid from which version to which."""
    return replayed_employment(spark, data_dir).periods()


def version_changes(spark: SparkSession, data_dir: str, version: int = 7) -> DataFrame:
    """Rows that one version of the replayed table added and removed."""
    return replayed_employment(spark, data_dir).version_changes(version)


VERSION_CHANGES_SQL = f"""
WITH v7 AS ({replay_sql(7, with_salary=True)}),
     v6 AS ({replay_sql(6, with_salary=True)})
SELECT *, 'added' AS _change FROM (SELECT * FROM v7 EXCEPT ALL SELECT * FROM v6)
UNION ALL
SELECT *, 'removed' AS _change FROM (SELECT * FROM v6 EXCEPT ALL SELECT * FROM v7)
"""


def read_version(spark: SparkSession, data_dir: str, version: int = 6) -> DataFrame:
    """The replayed table as it was at a version number."""
    return replayed_employment(spark, data_dir).read(version)


READ_VERSION_SQL = replay_sql(6, with_salary=False)


def read_timestamp(spark: SparkSession, data_dir: str,
                   ts: datetime = datetime(2022, 2, 15, tzinfo=timezone.utc)) -> DataFrame:
    """The replayed table as of the latest version committed at or before ``ts``."""
    return replayed_employment(spark, data_dir).read_at(ts)


READ_TIMESTAMP_SQL = replay_sql(7, with_salary=True)


def restore_version(spark: SparkSession, data_dir: str, version: int = 3) -> DataFrame:
    """Restore version 3 of the replayed table as a new version; the current rows after."""
    table = replayed_employment(spark, data_dir)
    table.restore(version)
    return table.read()


RESTORE_VERSION_SQL = replay_sql(3, with_salary=False)

# Evaluation time and retention of the replayed table's expiry examples.
RETENTION_NOW = datetime(2022, 3, 20, tzinfo=timezone.utc)
RETENTION_HOURS = 168


def retention_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions an expiry with 168 hours' retention at 2022-03-20 would remove."""
    return replayed_employment(spark, data_dir).retention_preview(RETENTION_HOURS, RETENTION_NOW)


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the replayed table with 168 hours' retention; which versions stay readable."""
    table = replayed_employment(spark, data_dir)
    before = table.read().groupBy().count().collect()[0][0]
    table.expire(RETENTION_HOURS, force=False, now=RETENTION_NOW)
    after = table.read().groupBy().count().collect()[0][0]
    if before != after:
        raise AssertionError("expiry changed the current rows")
    rows = [(e["version"], table.readable(e["version"])) for e in table.entries()]
    return spark.createDataFrame(rows, "version BIGINT, readable BOOLEAN")


EXPIRE_HISTORY_SQL = """
WITH versions AS (
  SELECT 0 AS version, CAST(NULL AS TIMESTAMPTZ) AS committed_at
  UNION ALL SELECT DISTINCT batch_no, committed_at FROM employment_changes
), keep AS (
  SELECT max(version) AS k FROM versions WHERE committed_at <= TIMESTAMPTZ '2022-03-13 00:00:00+00'
)
SELECT CAST(version AS BIGINT) AS version, version >= k AS readable FROM versions, keep
"""


def compact_table(spark: SparkSession, data_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact the replayed table's files as a new OPTIMIZE version; its rows afterwards."""
    table = replayed_employment(spark, data_dir)
    table.optimize(target_bytes)
    return table.read()


COMPACT_TABLE_SQL = EMPLOYMENT_CHANGE_REPLAY_SQL


def _batch_rows(spark: SparkSession, data_dir: str, batch: int) -> DataFrame:
    return load(spark, data_dir, "employment_changes").where(F.col("batch_no") == batch).select(*EMPLOYMENT_COLUMNS)


def dml_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table, insert employment, set PhD rows' industry to Finance, delete
    rank-2 rows: versions 0 to 3."""
    rows = load(spark, data_dir, "employment")
    empty = spark.createDataFrame([], rows.schema)
    table = VersionedTable.create(spark, f"{new_run_dir(spark, 'dml')}/employment", empty)
    table.append(rows, "WRITE")
    table.update(F.col("Education_Level") == "PhD", {"Industry": F.lit("Finance")})
    table.delete(F.col("dense_rank") == 2)
    return table.read()


DML_SCENARIO_SQL = """
SELECT Education_Level, Line_Number, Employed, Unemployed,
       CASE WHEN Education_Level = 'PhD' THEN 'Finance' ELSE Industry END AS Industry,
       Gender, Date_Inserted, dense_rank
FROM employment WHERE dense_rank IS DISTINCT FROM 2
"""


def restore_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append batch 1's Networking rows, change them to PhD, then restore version 1."""
    rows = load(spark, data_dir, "employment")
    table = VersionedTable.create(spark, f"{new_run_dir(spark, 'restore')}/employment", rows)
    table.append(_batch_rows(spark, data_dir, 1).where(F.col("Industry") == "Networking"))
    table.update(F.col("Industry") == "Networking", {"Education_Level": F.lit("PhD")})
    table.restore(1)
    return table.read()


RESTORE_SCENARIO_SQL = f"""
SELECT * FROM employment
UNION ALL
SELECT {EMPLOYMENT_COLUMN_LIST} FROM employment_changes WHERE batch_no = 1 AND Industry = 'Networking'
"""


def retention_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions from a query and four inserts, a Networking -> 'Phd' update and a 'Phd'
    delete, then expiry of all history with zero retention (refused without force)."""
    load(spark, data_dir, "employment").createOrReplaceTempView("employment_rows")
    table = VersionedTable.create(spark, f"{new_run_dir(spark, 'retention')}/employment",
                                  spark.sql(f"SELECT {EMPLOYMENT_COLUMN_LIST} FROM employment_rows"))
    for b in range(1, 5):
        table.append(_batch_rows(spark, data_dir, b))
    table.update(F.col("Industry") == "Networking", {"Education_Level": F.lit("Phd")})
    table.delete(F.col("Education_Level") == "Phd")
    try:
        table.expire(0)
    except RetentionTooShort:
        pass
    else:
        raise AssertionError("zero retention without force was not refused")
    table.expire(0, force=True)
    return table.read()


RETENTION_SCENARIO_SQL = f"""
WITH v4 AS (
  SELECT * FROM employment
  UNION ALL
  SELECT {EMPLOYMENT_COLUMN_LIST} FROM employment_changes WHERE batch_no BETWEEN 1 AND 4
)
SELECT * FROM v4
WHERE NOT coalesce(Industry = 'Networking', false) AND NOT coalesce(Education_Level = 'Phd', false)
"""


def compaction_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three inserts, a delete of rank 2, rank 3 set to 99, then compaction."""
    first = _batch_rows(spark, data_dir, 1)
    empty = spark.createDataFrame([], first.schema)
    table = VersionedTable.create(spark, f"{new_run_dir(spark, 'compaction')}/employment", empty)
    for b in range(1, 4):
        table.append(_batch_rows(spark, data_dir, b))
    table.delete(F.col("dense_rank") == 2)
    table.update(F.col("dense_rank") == 3, {"dense_rank": F.lit(99)})
    table.optimize()
    return table.read()


COMPACTION_SCENARIO_SQL = f"""
SELECT Education_Level, Line_Number, Employed, Unemployed, Industry, Gender, Date_Inserted,
       CASE WHEN dense_rank = 3 THEN 99 ELSE dense_rank END AS dense_rank
FROM employment_changes
WHERE batch_no BETWEEN 1 AND 3 AND dense_rank IS DISTINCT FROM 2
"""
