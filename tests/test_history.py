"""Versioned tables against a plain Python model of every version, on rows built here."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from strata.operators.changes import apply_batch, quarantined_changes, replay_batches
from strata.operators.history import HistoryExists, RetentionTooShort, VersionError, VersionedTable
from strata.session import new_run_dir

SCHEMA = "k BIGINT, name STRING, n INT"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_random_changes_reproduce_every_version(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1, 2, 3, None]), rng.choice(["a", "b", None, ""]), rng.choice([0, 1, None])) for _ in range(12)]
    rows += rows[:3]  # exact repeats
    table = VersionedTable.create(spark, f"{new_run_dir(spark, 'prop')}/t", spark.createDataFrame(rows, SCHEMA))
    states = [Counter(rows)]
    for step in range(6):
        current = Counter(states[-1])
        op = step % 3
        if op == 0:
            extra = [(rng.choice([2, 4, None]), rng.choice(["a", "c"]), rng.choice([1, 2])) for _ in range(4)]
            table.append(spark.createDataFrame(extra, SCHEMA))
            current.update(extra)
        elif op == 1:
            table.update(F.col("k") == 2, {"n": F.col("n") + 10, "k": F.lit(20)})
            nxt = Counter()
            for (k, name, n), c in current.items():
                nxt[(20, name, None if n is None else n + 10) if k == 2 else (k, name, n)] += c
            current = nxt
        else:
            table.delete(F.col("name") == "a")
            current = Counter({r: c for r, c in current.items() if r[1] != "a"})
        states.append(+current)
    for v, expected in enumerate(states):
        assert bag(table.read(v)) == expected, f"version {v}"
    hist = sorted(table.history().collect(), key=lambda r: r.version)
    assert [h.row_count for h in hist] == [sum(s.values()) for s in states]
    table.restore(1)
    states.append(states[1])
    expected, last = Counter(), len(states) - 1
    for row in set().union(*states):
        counts = [s[row] for s in states]
        starts = [v for v in range(last + 1) if v == 0 or counts[v] != counts[v - 1]]
        for start, end in zip(starts, [*starts[1:], None]):
            if counts[start]:
                expected[(*row, counts[start], start, None if end is None else end - 1)] += 1
    assert bag(table.periods()) == expected


def test_restore_expire_optimize(spark):
    rows = [(1, "x", 1), (2, "y", 2), (2, "y", 2)]
    table = VersionedTable.create(spark, f"{new_run_dir(spark, 'ops')}/t", spark.createDataFrame(rows, SCHEMA))
    table.update(F.col("k") == 2, {"name": F.lit("z")})
    table.restore(0)
    assert bag(table.read()) == Counter(rows)
    assert bag(table.read(1)) == Counter([(1, "x", 1), (2, "z", 2), (2, "z", 2)])
    changes = bag(table.version_changes(1))
    assert changes == Counter({(2, "z", 2, "added"): 2, (2, "y", 2, "removed"): 2})
    before = bag(table.read())
    v = table.optimize(target_bytes=1 << 30)
    assert bag(table.read()) == before
    assert table.history().where(F.col("version") == v).collect()[0].rows_added == 0
    assert len(table.data_files()) == 1
    with pytest.raises(RetentionTooShort):
        table.expire(0)
    assert table.reclaimable_folders() == []
    table.expire(0, force=True, now=datetime.now(timezone.utc) + timedelta(seconds=5))
    assert bag(table.read()) == before
    reclaimable = table.reclaimable_folders()
    assert len(reclaimable) == 3 and table.data_files()[0] not in reclaimable
    with pytest.raises(VersionError):
        table.read(0)
    with pytest.raises(VersionError):
        table.read(99)


def test_adopt_refuses_second_time(spark):
    folder = f"{new_run_dir(spark, 'adopt')}/plain"
    spark.createDataFrame([(1, "a", None)], SCHEMA).write.parquet(folder)
    table = VersionedTable.adopt(spark, folder)
    assert bag(table.read(0)) == Counter([(1, "a", None)])
    with pytest.raises(HistoryExists):
        VersionedTable.adopt(spark, folder)


def test_adopted_table_leaves_out_files_added_to_the_folder_later(spark):
    folder = f"{new_run_dir(spark, 'adopt')}/plain"
    spark.createDataFrame([(1, "a b", 1), (2, "50%", 2)], SCHEMA).write.partitionBy("name").parquet(folder)
    table = VersionedTable.adopt(spark, folder)
    spark.createDataFrame([(3, "c", 3)], SCHEMA).write.mode("append").partitionBy("name").parquet(folder)
    assert bag(table.read(0).select("k", "name", "n")) == Counter([(1, "a b", 1), (2, "50%", 2)])
    table.delete("k = 1")
    table.optimize()
    assert bag(table.read().select("k", "name", "n")) == Counter([(2, "50%", 2)])
    assert table.history().first().row_count == 2
    assert table.reclaimable_folders() == []


CHANGES = "change_id BIGINT, batch_no INT, action STRING, k BIGINT, name STRING, n INT, extra INT"


def test_apply_batch_upsert_delete_and_evolution(spark):
    table = VersionedTable.create(
        spark, f"{new_run_dir(spark, 'batch')}/t",
        spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 2), (None, "c", 3)], SCHEMA))
    batch = spark.createDataFrame([
        (1, 1, "UPSERT ", 1, "a1", 10, None),     # two rows with key 1 both change
        (2, 1, "upsert", 1, "a2", 11, 5),        # later change to key 1 wins, brings extra
        (3, 1, " Delete", 2, None, None, None),   # deletes key 2
        (4, 1, "upsert", 9, "new", 9, None),     # inserts key 9 once
        (5, 1, "truncate", 3, "x", 0, None),     # unknown action: ignored
        (6, 1, "upsert", None, "nokey", 0, None),  # NULL key: ignored
    ], CHANGES)
    apply_batch(table, batch, "k", ["k", "name", "n", "extra"], evolve_columns=["extra"])
    assert [f.name for f in table.schema_of()] == ["k", "name", "n", "extra"]
    assert bag(table.read()) == Counter({(1, "a2", 11, 5): 2, (9, "new", 9, None): 1, (None, "c", 3, None): 1})
    reasons = {r.change_id: r.reason for r in quarantined_changes(batch, "k").collect()}
    assert reasons == {5: "unknown_action", 6: "null_key"}


def applied(rows, batch):
    """A batch applied row by row; of several changes to a key the one with the highest id counts."""
    last = {k: (action, name, n) for _, action, k, name, n in sorted(batch)}
    out = Counter({row: c for row, c in rows.items() if row[0] not in last})
    for k, (action, name, n) in last.items():
        if action == "upsert":
            out[(k, name, n)] += max(1, sum(c for row, c in rows.items() if row[0] == k))
    return out


def test_batches_replayed_together_equal_batches_applied_alone(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 2, 3, None]), rng.choice("ab"), rng.choice([0, 1])) for _ in range(14)]
    batches = [[(20 * b + i, rng.choice(["upsert", "upsert", "delete"]), rng.randint(1, 6), rng.choice("ab"), rng.choice([0, 1])) for i in range(5)] for b in range(7)]
    states = [Counter(rows)]
    for batch in batches:
        states.append(applied(states[-1], batch))
    day = datetime(2024, 5, 1, tzinfo=timezone.utc)
    changes = spark.createDataFrame([(b, day + timedelta(days=b), *x) for b, batch in enumerate(batches) for x in batch],
                                    "batch_no INT, committed_at TIMESTAMP, change_id BIGINT, action STRING, k BIGINT, name STRING, n INT")
    table = VersionedTable.create(spark, f"{new_run_dir(spark, 'replay')}/t", spark.createDataFrame(rows, SCHEMA), committed_at=day)
    assert replay_batches(table, changes.where("batch_no < 3"), "k", ["k", "name", "n"]) == [1, 2, 3]
    assert replay_batches(table, changes, "k", ["k", "name", "n"]) == [4, 5, 6, 7]
    assert replay_batches(table, changes, "k", ["k", "name", "n"]) == []
    for version, state in enumerate(states):
        assert bag(table.read(version)) == state, f"version {version}"
    for e, before, after in zip(table.entries()[1:], states, states[1:]):
        assert (e["rows_added"], e["rows_removed"]) == ((after - before).total(), (before - after).total())
    assert bag(table.read_at(day + timedelta(days=3, hours=1))) == states[4]


def test_rows_that_did_not_change_are_not_shuffled(spark):
    rows = spark.range(1000).selectExpr("id AS k", "'x' AS name", "1 AS n")
    table = VersionedTable.create(spark, f"{new_run_dir(spark, 'plan')}/t", rows)
    table.delete("k = 7")
    kept, _, _ = table.read()._jdf.queryExecution().executedPlan().toString().partition("LeftSemi")
    assert "LeftAnti" in kept and "Exchange hashpartitioning(k" not in kept.split("LeftAnti")[0]
    assert table.read().count() == 999


def test_hot_rows_expand_in_chunks(spark, monkeypatch):
    from strata.operators import history

    monkeypatch.setattr(history, "CHUNK", 3)
    counted = spark.createDataFrame([("a", 7), ("b", 3), ("c", 1), ("d", 10)], "k STRING, _n BIGINT")
    got = Counter(r.k for r in history.expand(counted, ["k"]).collect())
    assert got == Counter({"a": 7, "b": 3, "c": 1, "d": 10})
