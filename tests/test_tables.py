"""Catalog tables, row changes, schema checks and folder writes, on rows built here."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from strata.operators.tables import (
    DuplicateMatch,
    SchemaMismatch,
    append_rows,
    delete_where,
    merge_upsert,
    replace_table,
    reset_layer,
    save_table,
    table_location,
    update_where,
)
from strata.session import new_run_database, new_run_dir
from strata.sources import sinks
from strata.sources.sinks import rewrite_dataset, write_parquet

SCHEMA = "k BIGINT, v STRING, n INT"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_update_sees_old_row_and_null_predicate_keeps(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, None, 2)], SCHEMA)
    out = update_where(df, F.col("v") == "a", {"v": F.lit("b"), "n": F.when(F.col("v") == "a", 100).otherwise(0)})
    assert bag(out) == Counter([(1, "b", 100), (2, None, 2)])


def test_delete_null_predicate_keeps_row(spark):
    df = spark.createDataFrame([(1, "a", 2), (2, "b", None), (3, "c", 2)], SCHEMA)
    assert bag(delete_where(df, F.col("n") == 2)) == Counter([(2, "b", None)])


def test_merge_upsert_semantics(spark):
    target = spark.createDataFrame([(1, "t1", 1), (1, "t1", 1), (2, "t2", 2), (None, "tn", 0)], SCHEMA)
    source = spark.createDataFrame([(1, None, 5), (3, "s3", 3), (None, "sn", 9)], SCHEMA)
    out = merge_upsert(target, source, "k")
    assert bag(out) == Counter({(1, None, 5): 2, (2, "t2", 2): 1, (None, "tn", 0): 1, (3, "s3", 3): 1, (None, "sn", 9): 1})
    unique = spark.createDataFrame([(1, "x", 5), (3, "s3", 3)], SCHEMA)
    once = merge_upsert(target, unique, "k")
    assert bag(merge_upsert(once, unique, "k")) == bag(once)
    with pytest.raises(DuplicateMatch):
        merge_upsert(target, spark.createDataFrame([(2, "a", 1), (2, "b", 1)], SCHEMA), "k")


def test_save_replace_and_schema_rules(spark):
    db, _ = new_run_database(spark, "tables")
    name = f"{db}.t"
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    save_table(rows, name)
    with pytest.raises(FileExistsError):
        save_table(rows, name)
    replace_table(spark.table(name).where("k = 1"), name)
    assert bag(spark.table(name)) == Counter([(1, "a", 1)])
    with pytest.raises(SchemaMismatch):
        save_table(rows.withColumn("n", F.col("n").cast("string")), name, mode="overwrite")
    with pytest.raises(SchemaMismatch, match="extra"):
        append_rows(rows.withColumn("extra", F.lit(1)), name)
    append_rows(rows.select(F.col("K"), "v"), name)
    assert bag(spark.table(name)) == Counter([(1, "a", 1), (1, "a", None), (2, "b", None)])
    append_rows(rows.withColumn("extra", F.lit(7)), name, merge_schema=True)
    assert spark.table(name).columns == ["k", "v", "n", "extra"]
    assert spark.table(name).where("extra IS NULL").count() == 3
    save_table(rows.select([F.col(c).cast("string") for c in rows.columns]), name, mode="overwrite", overwrite_schema=True)
    assert [t for _, t in spark.table(name).dtypes] == ["string"] * 3


def test_reset_layer(spark):
    db, folder = new_run_database(spark, "layer")
    save_table(spark.createDataFrame([(1, "a", 1)], SCHEMA), f"{db}.t")
    files = table_location(spark, f"{db}.t")
    out = reset_layer(spark, db, f"{folder}/again").collect()[0]
    assert out.table_count == 0 and out.namespace == db
    assert spark.read.parquet(files).count() == 1  # only the catalog forgets the table


def test_write_modes_and_rewrite_in_place(spark):
    folder = f"{new_run_dir(spark, 'folder')}/data"
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (2, "b", 2)], SCHEMA)
    write_parquet(rows, folder)
    with pytest.raises(Exception):
        write_parquet(rows, folder)
    aside = rewrite_dataset(spark, folder, lambda d: d.where("k = 2"))
    assert bag(spark.read.parquet(folder)) == Counter({(2, "b", 2): 2})
    assert bag(spark.read.parquet(aside)) == bag(rows)


def test_typed_insert_quarantines_misfits(spark):
    from datetime import date

    from strata.operators.tables import create_typed_table, insert_values

    db, folder = new_run_database(spark, "typed")
    create_typed_table(spark, f"{db}.t", "name VARCHAR(3), day DATE, n INT", f"{folder}/t")
    rows = spark.createDataFrame(
        [("abc", "2021-02-28", "1"), ("abcd", "2021-02-28", "2"), ("ab", "2021-02-30", "3"),
         ("ab", "28/02/2021", "4"), ("ab", None, "x"), (None, None, None)],
        "a STRING, b STRING, c STRING")
    insert_values(rows, f"{db}.t", f"{db}.t_rejected")
    assert bag(spark.table(f"{db}.t")) == Counter([("abc", date(2021, 2, 28), 1), (None, None, None)])
    reasons = sorted(r.reason for r in spark.table(f"{db}.t_rejected").collect())
    assert reasons == ["day is not a YYYY-MM-DD date", "day is not a YYYY-MM-DD date",
                       "n does not fit int", "name longer than 3 characters"]


def test_a_rewrite_that_stops_leaves_the_old_or_the_new_rows(spark, monkeypatch):
    plain = sinks._fs
    for steps, expected in ((0, [1, 2]), (1, [2]), (2, [2])):
        folder = f"{new_run_dir(spark, 'stopped')}/rows"
        spark.createDataFrame([(1,), (2,)], "k INT").write.parquet(folder)

        class Stopping:
            """A file system that fails after some renames."""

            done = 0

            def __init__(self, fs):
                self.fs = fs

            def __getattr__(self, name):
                return getattr(self.fs, name)

            def rename(self, old, new):
                if Stopping.done == steps:
                    raise KeyboardInterrupt
                Stopping.done += 1
                return self.fs.rename(old, new)

        with monkeypatch.context() as m:
            m.setattr(sinks, "_fs", lambda spark, path: (lambda fs, p: (Stopping(fs), p))(*plain(spark, path)))
            try:
                rewrite_dataset(spark, folder, lambda d: d.where("k = 2"))
            except KeyboardInterrupt:
                pass
        assert sorted(r.k for r in sinks.read_dataset(spark, folder).collect()) == expected
