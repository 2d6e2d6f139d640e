"""Tables in the session catalog: namespaces, typed tables, saves, staged replacement,
row changes (update, delete, upsert) and schema enforcement or evolution on append.

Every table made here is an external Parquet table whose data lives in a folder of its own.
A change never overwrites the folder it reads: the new rows are written to a fresh folder,
then the table is pointed at it with ``ALTER TABLE ... SET LOCATION``, a catalog-only step.
Readers therefore see the old rows or the new rows, never a partial write, and a failed job
leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType


class SchemaMismatch(ValueError):
    """A write whose columns or types do not fit the target table."""


class DuplicateMatch(ValueError):
    """An upsert in which one target row matches several source rows."""


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {name} has no location")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _fresh_folder(spark: SparkSession, name: str, base: str | None) -> str:
    if base is None and table_exists(spark, name):
        base = table_location(spark, name).rsplit("/", 1)[0]
    elif base is None:
        db = name.split(".")[0] if "." in name else spark.catalog.currentDatabase()
        base = spark.catalog.getDatabase(db).locationUri
    return f"{base.rstrip('/')}/{name.split('.')[-1]}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- namespaces and typed tables


def create_layers(spark: SparkSession, env: str, root: str,
                  layers: Iterable[str] = ("bronze", "silver", "gold")) -> list[str]:
    """Create the ``<env>_<layer>`` namespaces at ``<root>/<env>/<layer>``; idempotent."""
    made = []
    for layer in layers:
        ns = f"{env}_{layer}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(ns)} LOCATION '{root.rstrip('/')}/{env}/{layer}'")
        made.append(ns)
    return made


def reset_layer(spark: SparkSession, namespace: str, location: str) -> DataFrame:
    """Drop a namespace with every table in it, then recreate it empty.

    Dropping a namespace or table that does not exist is not an error. Only catalog entries go:
    a catalog deletes the folder of a namespace that it drops, so the namespace first moves to a
    new, empty one. Give a ``location`` without old files if its tables are to be filled again.
    Returns one row: the namespace and the number of tables it holds afterwards.
    """
    if spark.catalog.databaseExists(namespace):
        spark.sql(f"ALTER DATABASE {_q(namespace)} SET LOCATION '{location.rstrip('/')}-dropped-{uuid.uuid4().hex[:12]}'")
    spark.sql(f"DROP DATABASE IF EXISTS {_q(namespace)} CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(namespace)} LOCATION '{location}'")
    n = sum(1 for t in spark.catalog.listTables(namespace) if not t.isTemporary)
    return spark.createDataFrame([(namespace, n)], "namespace STRING, table_count BIGINT")


def create_typed_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Create an empty external Parquet table with declared types, VARCHAR limits included."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)} ({ddl}) USING parquet LOCATION '{location}'")


# ---------------------------------------------------------------- saves and replacement


def _same_schema(a: StructType, b: StructType) -> bool:
    if len(a.fields) != len(b.fields):
        return False
    return all(x.name.lower() == y.name.lower() and x.dataType == y.dataType for x, y in zip(a.fields, b.fields))


def save_table(df: DataFrame, name: str, location: str | None = None, mode: str = "error",
               overwrite_schema: bool = False) -> None:
    """Create a table from ``df``, or in ``overwrite`` mode replace its rows.

    The default mode refuses an existing table. An overwrite keeps the table's schema: rows
    of another schema are refused unless ``overwrite_schema`` is set, which replaces both.
    """
    spark = df.sparkSession
    exists = table_exists(spark, name)
    if not exists or mode == "ignore":
        if exists:
            return
        folder = location or _fresh_folder(spark, name, None)
        df.write.format("parquet").option("path", folder).saveAsTable(name)
        return
    if mode in ("error", "errorifexists"):
        raise FileExistsError(f"table {name} already exists")
    if mode == "append":
        append_rows(df, name)
        return
    if mode != "overwrite":
        raise ValueError(f"unknown save mode {mode!r}")
    target = spark.table(name).schema
    if not overwrite_schema and not _same_schema(df.schema, target):
        raise SchemaMismatch(
            f"overwrite would change the schema of {name} from {target.simpleString()} "
            f"to {df.schema.simpleString()}; use overwrite_schema to replace it"
        )
    replace_table(df, name, keep_schema=not overwrite_schema)


def replace_table(df: DataFrame, name: str, keep_schema: bool = True) -> str:
    """Write ``df`` to a fresh folder, then point table ``name`` at it.

    ``df`` may read the table itself: its current files are never touched.
    Returns the new folder. Partitioned tables are refused: their partitions have folders of their own.
    """
    spark = df.sparkSession
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise SchemaMismatch(f"table {name} is partitioned; change its partitions instead")
    folder = _fresh_folder(spark, name, None)
    if keep_schema:
        target = spark.table(name).schema
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
        df.write.mode("errorifexists").parquet(folder)
        spark.sql(f"ALTER TABLE {_q(name)} SET LOCATION '{folder}'")
    else:
        df.write.mode("errorifexists").parquet(folder)
        # The old entry moves aside until the new one stands, so a crash in between loses neither.
        aside = f"{name}_replaced_{uuid.uuid4().hex[:12]}"
        spark.sql(f"ALTER TABLE {_q(name)} RENAME TO {_q(aside)}")
        spark.sql(f"CREATE TABLE {_q(name)} USING parquet LOCATION '{folder}'")
        spark.sql(f"DROP TABLE {_q(aside)}")
    spark.catalog.refreshTable(name)
    return folder


def create_table_as(spark: SparkSession, name: str, query: str, location: str) -> DataFrame:
    """``CREATE TABLE name USING parquet LOCATION ... AS query``; fails if it exists."""
    spark.sql(f"CREATE TABLE {_q(name)} USING parquet LOCATION '{location}' AS {query}")
    return spark.table(name)


# ---------------------------------------------------------------- row changes


def update_where(df: DataFrame, predicate: str | Column, assignments: Mapping[str, str | Column]) -> DataFrame:
    """Set columns on rows where ``predicate`` is true; NULL keeps the row unchanged.

    One projection, so every assignment sees the row as it was, including an assignment
    to the column the predicate tests.
    """
    pred = F.coalesce(F.expr(predicate) if isinstance(predicate, str) else predicate, F.lit(False))
    lowered = {k.lower(): (F.expr(v) if isinstance(v, str) else v) for k, v in assignments.items()}
    unknown = set(lowered) - {c.lower() for c in df.columns}
    if unknown:
        raise ValueError(f"cannot assign missing columns {sorted(unknown)}")
    out = []
    for f in df.schema.fields:
        if f.name.lower() in lowered:
            new = lowered[f.name.lower()].cast(f.dataType)
            out.append(F.when(pred, new).otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def delete_where(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~F.coalesce(pred, F.lit(False)))


def merge_upsert(target: DataFrame, source: DataFrame, key: str, check_unique: bool = True) -> DataFrame:
    """Upsert ``source`` into ``target`` on equal, non-NULL ``key`` values.

    Matched target rows take all source values (a source NULL overwrites); unmatched target
    rows stay, repeats included; unmatched source rows, NULL keys included, are inserted.
    A target row matching several source rows is an error, checked with one aggregation
    over the source keys that the target holds.

    Plan: target LEFT OUTER JOIN source keeps or replaces every target row, and source
    LEFT ANTI JOIN the target's keys gives the inserts. Both joins let adaptive execution
    split a key that holds a large share of the target (a full outer join cannot be split),
    and no row crosses the driver.
    """
    cols = target.columns
    src = source.select(*[F.col(c) for c in cols])
    # Only the target keys that the source names matter below; there are at most as many as source rows.
    source_keys = src.select(key).where(F.col(key).isNotNull()).distinct()
    matched_keys = target.select(key).join(source_keys, key, "left_semi").distinct()
    if check_unique:
        repeated = src.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
        dup = repeated.join(matched_keys, key, "left_semi").limit(1).collect()
        if dup:
            raise DuplicateMatch(f"target rows with {key}={dup[0][0]} match several source rows")
    renamed = src.where(F.col(key).isNotNull()).select(
        *[F.col(c).alias(f"_src_{c}") for c in cols]).withColumn("_in_source", F.lit(True))
    kept_or_replaced = target.join(renamed, F.col(key) == F.col(f"_src_{key}"), "left").select(
        *[F.when(F.col("_in_source"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    )
    inserted = src.join(matched_keys.withColumnRenamed(key, "_matched"), F.col(key) == F.col("_matched"), "left_anti")
    return kept_or_replaced.unionByName(inserted)


# ---------------------------------------------------------------- appends with schema checks


def _by_name(schema: StructType) -> dict[str, object]:
    return {f.name.lower(): f for f in schema.fields}


def append_rows(df: DataFrame, name: str, merge_schema: bool = False) -> None:
    """Append ``df`` to table ``name``, matching columns by name, ignoring case.

    Refused, writing nothing: a source column the table lacks (unless ``merge_schema``, which
    adds it to the table first), or a source column whose type differs from the table's.
    Table columns the source lacks are filled with NULL.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    tcols = _by_name(target)
    extra = [f for f in df.schema.fields if f.name.lower() not in tcols]
    mismatched = [
        f.name for f in df.schema.fields
        if f.name.lower() in tcols and f.dataType != tcols[f.name.lower()].dataType
    ]
    if mismatched:
        raise SchemaMismatch(f"column types differ from table {name}: {', '.join(mismatched)}")
    if extra and not merge_schema:
        raise SchemaMismatch(f"table {name} has no column {', '.join(f.name for f in extra)}")
    if extra:
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {_q(name)} ADD COLUMNS ({added})")
        spark.catalog.refreshTable(name)
        target = spark.table(name).schema
    src = _by_name(df.schema)
    out = []
    for f in target.fields:
        if f.name.lower() in src:
            out.append(F.col(src[f.name.lower()].name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    df.select(*out).write.insertInto(name)
    spark.catalog.refreshTable(name)


# ---------------------------------------------------------------- typed inserts with a quarantine

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_LENGTH = re.compile(r"^(?:var)?char\((\d+)\)$")


def declared_length(field) -> int | None:
    """The VARCHAR(n) or CHAR(n) limit of a table column, from its catalog metadata."""
    m = _LENGTH.match(field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", ""))
    return int(m.group(1)) if m else None


def misfit_reason(columns: list, target: StructType) -> Column:
    """Why a row, bound to ``target`` by position, cannot be inserted; NULL when it fits.

    A string longer than its column's declared length in characters, a DATE that is not a
    valid YYYY-MM-DD date, or a value that does not convert to a numeric column's type.
    """
    reason = None
    for src, f in zip(columns, target.fields):
        c = F.col(src)
        limit = declared_length(f)
        checks = []
        if limit is not None:
            checks.append((F.length(c) > limit, f"{f.name} longer than {limit} characters"))
        if isinstance(f.dataType, DateType):
            as_text = c.cast("string")
            bad = c.isNotNull() & (~as_text.rlike(ISO_DATE) | F.try_to_date(as_text, "yyyy-MM-dd").isNull())
            checks.append((bad, f"{f.name} is not a YYYY-MM-DD date"))
        elif not isinstance(f.dataType, StringType):
            checks.append((c.isNotNull() & c.try_cast(f.dataType).isNull(), f"{f.name} does not fit {f.dataType.simpleString()}"))
        for cond, msg in checks:
            reason = F.when(cond, F.lit(msg)) if reason is None else reason.when(cond, F.lit(msg))
    return reason if reason is not None else F.lit(None).cast("string")


def insert_values(df: DataFrame, table: str, quarantine: str) -> None:
    """Append ``df`` to typed ``table`` binding columns by position.

    Rows that break a declared length, the DATE type or a numeric type are written to the
    ``quarantine`` table with their original values and a ``reason`` instead. Each row is
    checked once; the two writes read the source twice rather than caching it.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    if len(df.columns) != len(target.fields):
        raise SchemaMismatch(f"{len(df.columns)} columns for the {len(target.fields)} of {table}")
    checked = df.withColumn("_reason", misfit_reason(df.columns, target))
    bad = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    if table_exists(spark, quarantine):
        append_rows(bad, quarantine)
    else:
        save_table(bad, quarantine)
    good = checked.where(F.col("_reason").isNull())
    good.select(*[F.col(a).cast(f.dataType).alias(f.name) for a, f in zip(df.columns, target.fields)]).write.insertInto(table)
    spark.catalog.refreshTable(table)

