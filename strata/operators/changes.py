"""Ordered change batches (upsert or delete by key) applied to a versioned table.

Each batch becomes one version. Within a batch only the latest valid change per key applies;
invalid changes (unknown action, NULL key) are quarantined with a reason instead.

All new batches are applied by one job. The table is read once, for the rows of the touched keys.
A window over each key's changes in batch order then says what every batch replaces: the table's
rows for the first one, the row of the batch before for all others. A key has at most one change
per batch there, however many rows the table holds for it.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.operators.history import COUNT, VERSION, VersionedTable, aligned, net_counts
from strata.session import new_run_dir

UPSERT, DELETE = "upsert", "delete"


def normalized_action(col: str = "action"):
    return F.lower(F.trim(F.col(col)))


def quarantined_changes(changes: DataFrame, key: str, id_col: str = "change_id",
                        batch_col: str = "batch_no") -> DataFrame:
    """Rejected change rows with a reason: 'unknown_action' first, else 'null_key'."""
    act = normalized_action()
    reason = (
        F.when(act.isNull() | ~act.isin(UPSERT, DELETE), F.lit("unknown_action"))
        .when(F.col(key).isNull(), F.lit("null_key"))
    )
    return changes.select(id_col, batch_col, reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_changes_flag(key: str):
    return F.coalesce(normalized_action().isin(UPSERT, DELETE) & F.col(key).isNotNull(), F.lit(False))


def winning_changes(changes: DataFrame, key: str, columns: list[str], id_col: str = "change_id",
                    within: tuple[str, ...] = ()) -> DataFrame:
    """The valid change with the highest id per key (and per ``within``), as ``key, _action`` and ``columns``."""
    payload = F.struct(normalized_action().alias("_action"), *[F.col(c) for c in columns if c != key])
    win = changes.where(valid_changes_flag(key)).groupBy(key, *within).agg(F.max_by(payload, F.col(id_col)).alias("_w"))
    return win.select(key, *within, "_w.*")


def _pending(table: VersionedTable, changes: DataFrame, key: str, batch_col: str, time_col: str,
             evolve_columns: list[str]) -> list[dict]:
    """The batches that the table does not hold yet, each with the version it will make.

    The batch list (number, commit time and newly filled columns) is all that reaches the driver.
    """
    carries = [(valid_changes_flag(key) & (normalized_action() == UPSERT) & F.col(c).isNotNull()).alias(f"_v{i}") for i, c in enumerate(evolve_columns)]
    batches = changes.select(batch_col, time_col, *carries).groupBy(batch_col).agg(
        F.unix_micros(F.min(time_col)).alias("t"), *[F.max(f"_v{i}").alias(f"_v{i}") for i in range(len(evolve_columns))],
    ).orderBy(batch_col).collect()
    done, schema, versions = table.applied_tags(), table.schema_of(), []
    for b in batches:
        tag = f"{batch_col}={b[0]}"
        if tag in done:
            continue
        have = {f.name.lower() for f in schema.fields}
        new = [changes.schema[c] for i, c in enumerate(evolve_columns) if b[f"_v{i}"] and c.lower() not in have]
        schema = StructType(list(schema.fields) + new)
        # collected as a number, since collected timestamps follow the time zone of the driver
        committed = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=b["t"])
        versions.append({"batch": b[0], "operation": "MERGE", "schema": schema, "committed_at": committed, "tag": tag})
    return versions


def replay_batches(table: VersionedTable, changes: DataFrame, key: str, payload_columns: list[str],
                   batch_col: str = "batch_no", time_col: str = "committed_at",
                   evolve_columns: list[str] = (), id_col: str = "change_id") -> list[int]:
    """Apply every batch that the table does not hold yet, in order; one version each, one job for all.

    An upsert gives every row with its key the change's values, or inserts one row when no row has it;
    a delete removes every row with the key. A column of ``evolve_columns`` joins the table's schema
    with the first batch in which a valid upsert carries a value in it.
    """
    versions = _pending(table, changes, key, batch_col, time_col, list(evolve_columns))
    if not versions:
        return []
    numbers = table.spark.createDataFrame(
        [(v.pop("batch"), n) for n, v in enumerate(versions, table.current_version() + 1)],
        StructType([changes.schema[batch_col], StructField(VERSION, LongType())]))
    return _apply(table, changes.join(F.broadcast(numbers), batch_col), versions, key, payload_columns, id_col)  # one row per batch


def apply_batch(table: VersionedTable, batch: DataFrame, key: str, payload_columns: list[str],
                operation: str = "MERGE", committed_at: datetime | None = None, tag: str | None = None,
                evolve_columns: list[str] = (), id_col: str = "change_id") -> int:
    """Apply one batch of changes to ``table`` as one new version, as ``replay_batches`` does."""
    rows = batch.withColumns({"_batch": F.lit(0), "_time": F.current_timestamp()})
    (version,) = _pending(table, rows, key, "_batch", "_time", list(evolve_columns))
    version = {"operation": operation, "schema": version["schema"], "committed_at": committed_at, "tag": tag}
    numbered = batch.withColumn(VERSION, F.lit(table.current_version() + 1).cast("bigint"))
    return _apply(table, numbered, [version], key, payload_columns, id_col)[0]


def _apply(table: VersionedTable, changes: DataFrame, versions: list[dict], key: str, payload_columns: list[str], id_col: str) -> list[int]:
    """Commit the versions whose changes these are, numbered by ``_version``."""
    spark, first, schema = table.spark, table.current_version() + 1, versions[-1]["schema"]
    cols = [f.name for f in schema.fields]
    wanted = [c for c in payload_columns if c.lower() in {x.lower() for x in cols}]
    wins = _stored(winning_changes(changes, key, wanted, id_col, (VERSION,)), "winning_changes")
    touched = _stored(table.signed_rows()[0].join(wins.select(key).distinct(), key, "left_semi"), "touched_rows")

    by_key = Window.partitionBy(key).orderBy(VERSION)
    held = touched.groupBy(key).agg(F.sum(COUNT).alias("_held"))
    was_deleted = F.max(F.col("_action") == DELETE).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    copies = F.when(was_deleted, 1).otherwise(F.greatest(F.coalesce("_held", F.lit(0)), F.lit(1)))
    steps = wins.join(held, key, "left").withColumns({
        "_copies": F.when(F.col("_action") == UPSERT, copies).otherwise(0).cast("bigint"),
        "_until": F.lead(VERSION).over(by_key), "_begins": F.row_number().over(by_key) == 1,
    }).withColumnRenamed(VERSION, "_since")
    target = StructType([*schema.fields, StructField(COUNT, LongType()), StructField(VERSION, LongType())])

    def change(df: DataFrame, count: Column, version: str) -> DataFrame:
        return aligned(df.withColumns({COUNT: count, VERSION: F.col(version)}), target)

    upserts = steps.where("_copies > 0")
    added = change(upserts, F.col("_copies"), "_since")
    replaced = change(upserts.where("_until is not null"), -F.col("_copies"), "_until")
    removed = change(touched.join(steps.where("_begins").select(key, "_since"), key), -F.col(COUNT), "_since")
    table.commit_changes(net_counts(added.unionByName(replaced).unionByName(removed), [*cols, VERSION]), versions)
    return list(range(first, first + len(versions)))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Rows written to the work folder and read back, so that they are computed once."""
    path = f"{new_run_dir(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_source(changes: DataFrame, key: str, columns: list[str], id_col: str = "change_id") -> DataFrame:
    """Upsert rows of a change set as a merge source: one row per non-NULL key, the latest
    change winning, plus every NULL-key upsert row."""
    ups = changes.where(normalized_action() == UPSERT)
    keyed = winning_changes(ups, key, columns, id_col).select(*columns)
    null_keys = ups.where(F.col(key).isNull()).select(*columns)
    return keyed.unionByName(null_keys)
