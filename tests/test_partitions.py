"""Updates and deletes on partitioned tables, on rows built here."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.partitions import delete_from_partitions, save_partitioned, update_partitions
from strata.operators.tables import SchemaMismatch, append_rows, replace_table
from strata.session import new_run_database

ROWS = [
    (1, "a", "it's 50%/\\ done", 2020), (1, "a", "it's 50%/\\ done", 2020), (2, "b", "it's 50%/\\ done", 2021),
    (3, "a", None, 2020), (4, None, None, 2020), (5, "b", "x", None), (6, "a", "y", 2020), (7, "b", "007", 2021), (8, "c", "7", 2021),
]


@pytest.fixture
def table(spark):
    name = f"{new_run_database(spark, 'partitions')[0]}.t"
    save_partitioned(spark.createDataFrame(ROWS, "k INT, v STRING, place STRING, year INT"), name, ["place", "year"])
    return name


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def files(spark, name):
    """The data files of each partition."""
    rows = spark.table(name).select("place", "year", F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {(r.place, r.year, r.file) for r in rows}


def test_update_rewrites_only_partitions_with_matching_rows(spark, table):
    before = files(spark, table)
    assert update_partitions(spark, table, "v = 'a'", {"k": "k + 10"}) == 3
    assert bag(spark.table(table)) == Counter((k + 10 if v == "a" else k, v, p, y) for k, v, p, y in ROWS)
    changed = {("it's 50%/\\ done", 2020), (None, 2020), ("y", 2020)}
    after = files(spark, table)
    assert {x for x in before if x[:2] not in changed} == {x for x in after if x[:2] not in changed}
    assert not {x for x in before if x[:2] in changed} & after


def test_delete_empties_partitions_and_keeps_all_old_files(spark, table):
    before = files(spark, table)
    assert delete_from_partitions(spark, table, F.col("k").isin(1, 3, 5, 7)) == 4
    left = [x for x in ROWS if x[0] not in (1, 3, 5, 7)]
    assert bag(spark.table(table)) == Counter(left)
    folder = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first().data_type.removeprefix("file:")
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names) == len(before)
    assert delete_from_partitions(spark, table, "k = 1") == 0


def test_changed_partitions_take_appends_and_further_changes(spark, table):
    delete_from_partitions(spark, table, "k IN (1, 6)")
    update_partitions(spark, table, "k = 3", {"v": "'z'"})
    new = [(9, "n", "y", 2020), (10, "n", None, 2020)]
    append_rows(spark.createDataFrame(new, spark.table(table).schema), table)
    update_partitions(spark, table, "v = 'n'", {"k": "-k"})
    expected = [(k, "z" if k == 3 else v, p, y) for k, v, p, y in ROWS if k not in (1, 6)]
    assert bag(spark.table(table)) == Counter(expected + [(-k, *rest) for k, *rest in new])


def test_other_partitions_are_not_read(spark, table):
    broken = next(file for place, year, file in files(spark, table) if (place, year) == ("x", None))
    with open(broken.removeprefix("file:"), "w") as f:
        f.write("not a Parquet file")  # deliberately broken for this test
    assert update_partitions(spark, table, "place = 'y'", {"k": "k + 1"}) == 1
    assert bag(spark.table(table).where("place = 'y'")) == Counter([(7, "a", "y", 2020)])


def test_refusals(spark, table):
    with pytest.raises(ValueError, match="partition columns"):
        update_partitions(spark, table, "k = 1", {"Place": "'x'"})
    with pytest.raises(SchemaMismatch, match="partitioned"):
        replace_table(spark.table(table), table)
    plain = f"{table}_plain"
    spark.range(2).write.saveAsTable(plain)
    with pytest.raises(ValueError, match="not partitioned"):
        delete_from_partitions(spark, plain, "id = 1")
