"""Versioned tables: numbered, timestamped changes kept beside the data, with reads as of a
version or a time, restore, retention and compaction.

A table's history is three ordinary Parquet tables under ``<root>/_history``:

* ``baselines``  full copies of the rows of some versions, the first among them.
* ``changes``    the net change of every other version, partitioned by ``_version``: rows with a
  signed number of copies ``_n``. An update is one removal plus one addition, so repeated rows
  need no key.
* ``audit``      one row per version: when, what operation, the schema after it, and its counts.

Version ``v`` is the latest baseline at or before it plus the changes since. Rows that no change
removed go from the baseline to the result as they are; only the few whose hash is among the
removed ones are summed with the changes. Changes add up, so a restore is the negated sum of the
changes since, and touches no baseline.

Rows are written first, under a commit id of their own, and the audit last, so a failed commit
leaves no visible version. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import math
import uuid
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

COUNT, VERSION, COMMIT = "_n", "_version", "_commit"
MIN_RETENTION_HOURS = 168
AUDIT = ("version BIGINT, committed_us BIGINT, operation STRING, commit STRING, is_base BOOLEAN, schema_json STRING, "
         "rows_added BIGINT, rows_removed BIGINT, row_count BIGINT, tag STRING")


class VersionError(LookupError):
    """A version or time that does not exist or can no longer be read."""


class HistoryExists(FileExistsError):
    """A folder that already has version history."""


class RetentionTooShort(ValueError):
    """An expiry below the minimum retention without the force flag."""


def _utc(ts: datetime) -> datetime:
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def micros(ts: datetime | None) -> int:
    """A time, or now, as microseconds since 1970."""
    return int(round(_utc(ts or datetime.now(timezone.utc)).timestamp() * 1_000_000))


# Rows repeated more often than this are cut into chunks of at most this many copies, and
# the chunks are spread over tasks before they are repeated, so one very frequent row does
# not make one task write a large share of the output.
CHUNK = 1_000_000


def expand(df: DataFrame, cols: list[str]) -> DataFrame:
    """Repeat each row ``_n`` times (``_n`` > 0).

    Rows with up to ``CHUNK`` copies are repeated in place by a generator (no shuffle).
    Rarer hot rows are first split into chunks, which an exchange hashed on the row and its
    chunk number spreads over tasks; that exchange only carries the few rows above the
    threshold, and being deterministic it gives the same rows when a task is retried.
    """
    n = F.col(COUNT)
    small = df.where(n <= CHUNK).select(*cols, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("_copy"))
    chunks = F.sequence(F.lit(0), ((n - 1) / CHUNK).cast("long"))
    big = (
        df.where(n > CHUNK)
        .select(*cols, n, F.explode(chunks).alias("_chunk"))
        .repartition("_chunk", *cols)
        .select(*cols, F.explode(F.sequence(
            F.lit(1), F.least(F.lit(CHUNK), n - F.col("_chunk") * CHUNK).cast("int"))).alias("_copy"))
    )
    return small.unionByName(big).select(*cols)


def net_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sum ``_n`` per distinct row over ``cols`` and keep rows whose sum is not zero."""
    return df.groupBy(*cols).agg(F.sum(COUNT).alias(COUNT)).where(F.col(COUNT) != 0)


def aligned(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the columns and types of ``schema``; columns it lacks read NULL."""
    have = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(have[f.name.lower()]).cast(f.dataType) if f.name.lower() in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def union_schema(a: StructType, b: StructType) -> StructType:
    """``a`` followed by the columns of ``b`` it lacks."""
    names = {f.name.lower() for f in a.fields}
    return StructType(list(a.fields) + [f for f in b.fields if f.name.lower() not in names])


def signed(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn(COUNT, F.lit(sign).cast("bigint"))


def _with(schema: StructType, *more: str) -> StructType:
    types = {COUNT: LongType(), VERSION: LongType(), COMMIT: StringType()}
    return reduce(lambda s, name: s.add(name, types[name]), more, StructType(list(schema.fields)))


class VersionedTable:
    """A table with version history, rooted at a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.meta = f"{self.root}/_history"
        self._cache: dict[str, list[dict]] = {}

    # ------------------------------------------------------------ creation

    @classmethod
    def exists(cls, spark: SparkSession, root: str) -> bool:
        return bool(cls(spark, root).entries())

    @classmethod
    def create(cls, spark: SparkSession, root: str, df: DataFrame, operation: str = "CREATE",
               committed_at: datetime | None = None, tag: str | None = None) -> "VersionedTable":
        """Start history at ``root`` with ``df``'s rows as version 0."""
        if cls.exists(spark, root):
            raise HistoryExists(f"{root} already has version history")
        table = cls(spark, root)
        commit = table._write_baseline(df)
        rows = table._baseline(commit, df.schema).count()
        table._record([(0, micros(committed_at), operation, commit, True, df.schema.json(), rows, 0, rows, tag)])
        return table

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, committed_at: datetime | None = None) -> "VersionedTable":
        """Start history for an existing Parquet folder: its rows are copied once, as version 0.

        The folder's own files stay as they are, and files that other jobs add to it later do not
        belong to the table.
        """
        return cls.create(spark, path, spark.read.parquet(path), "CONVERT", committed_at)

    # ------------------------------------------------------------ audit

    def _small_table(self, name: str, schema: str) -> list[dict]:
        """The rows of a table with one row per version or expiry; read once per object."""
        if name not in self._cache:
            try:
                rows = self.spark.read.schema(schema).parquet(f"{self.meta}/{name}").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._cache[name] = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
        return self._cache[name]

    def entries(self) -> list[dict]:
        """The audit, one dict per version in version order.

        Kept current by this object's own commits; call ``refresh`` to see commits made elsewhere.
        """
        return list(self._small_table("audit", AUDIT))

    def _expiries(self) -> list[dict]:
        return self._small_table("expiries", "version BIGINT, commit STRING")

    def refresh(self) -> None:
        self._cache.clear()

    def _record(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, AUDIT).coalesce(1).write.mode("append").parquet(f"{self.meta}/audit")
        self.refresh()

    def current_version(self) -> int:
        return self.entries()[-1]["version"]

    def _entry(self, version: int) -> dict:
        for e in self.entries():
            if e["version"] == version:
                return e
        raise VersionError(f"version {version} does not exist; versions are 0 to {self.current_version()}")

    def schema_of(self, version: int | None = None) -> StructType:
        e = self.entries()[-1] if version is None else self._entry(version)
        return StructType.fromJson(json.loads(e["schema_json"]))

    def oldest_readable(self) -> int:
        return max((x["version"] for x in self._expiries()), default=0)

    def applied_tags(self) -> set[str]:
        return {e["tag"] for e in self.entries() if e["tag"]}

    # ------------------------------------------------------------ stored rows

    def _baseline(self, commit: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.meta}/baselines/{COMMIT}={commit}")

    def _write_baseline(self, df: DataFrame) -> str:
        commit = uuid.uuid4().hex
        df.write.parquet(f"{self.meta}/baselines/{COMMIT}={commit}")
        return commit

    def changes(self, after: int, through: int, schema: StructType | None = None) -> DataFrame:
        """The changes of the versions after one and up to another: rows with ``_n`` and ``_version``."""
        schema = schema or self.schema_of(through)
        commits = {e["commit"] for e in self.entries() if after < e["version"] <= through and not e["is_base"]}
        if not commits:
            return self.spark.createDataFrame([], _with(schema, COUNT, VERSION))
        stored = self.spark.read.schema(_with(schema, COUNT, COMMIT, VERSION)).parquet(f"{self.meta}/changes")
        return stored.where(F.col(COMMIT).isin(*commits) & (F.col(VERSION) > after) & (F.col(VERSION) <= through)).drop(COMMIT)

    def _plan(self, version: int) -> tuple[StructType, DataFrame, list[dict], int]:
        """Schema and baseline to read ``version`` from, the versions to add, and the baseline's version."""
        self._entry(version)
        floor = self.oldest_readable()
        if version < floor:
            raise VersionError(f"version {version} has expired; the oldest readable version is {floor}")
        bases = {e["version"]: e["commit"] for e in self.entries() if e["is_base"]} | {x["version"]: x["commit"] for x in self._expiries()}
        base = max(v for v in bases if v <= version)
        later = [e for e in self.entries() if base < e["version"] <= version]
        schema = self.schema_of(version)
        return schema, self._baseline(bases[base], schema), later, base

    # ------------------------------------------------------------ reads

    def signed_rows(self, version: int | None = None) -> tuple[DataFrame, StructType]:
        """The baseline's rows and all later changes, each with its signed ``_n``, not summed yet."""
        version = self.current_version() if version is None else version
        schema, base, later, since = self._plan(version)
        rows = signed(base, 1)
        return (rows.unionByName(self.changes(since, version, schema).drop(VERSION)) if later else rows), schema

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version with that version's schema, repeated rows kept."""
        version = self.current_version() if version is None else version
        schema, base, later, since = self._plan(version)
        cols = [f.name for f in schema.fields]
        if not later:
            return base
        changes = self.changes(since, version, schema)
        if all(e["rows_removed"] == 0 for e in later):
            return base.unionByName(expand(changes, cols))
        key = F.xxhash64(*cols).alias("_key")
        removed = changes.where(F.col(COUNT) < 0).select(key).distinct()
        keyed = base.select(*cols, key)
        moved = signed(keyed.join(removed, "_key", "left_semi").drop("_key"), 1).unionByName(changes.drop(VERSION))
        left = keyed.join(removed, "_key", "left_anti").select(*cols)
        return left.unionByName(expand(net_counts(moved, cols).where(F.col(COUNT) > 0), cols))

    def read_at(self, ts: datetime) -> DataFrame:
        """The rows of the latest version committed at or before ``ts``."""
        return self.read(self.version_at(ts))

    def version_at(self, ts: datetime) -> int:
        ok = [e["version"] for e in self.entries() if e["committed_us"] <= micros(ts)]
        if not ok:
            raise VersionError(f"no version was committed at or before {ts}")
        return max(ok)

    def history(self) -> DataFrame:
        """One row per version: time, operation, rows added and removed, and row count."""
        return self.spark.createDataFrame([tuple(e.values()) for e in self.entries()], AUDIT).select(
            "version", F.timestamp_micros("committed_us").alias("committed_at"), "operation", "rows_added", "rows_removed", "row_count")

    def _net_changes(self, version: int) -> DataFrame:
        """The rows that a version added or removed, with the signed number of their copies."""
        self._entry(version)
        if version == 0:
            return signed(self.read(0), 1)
        schema = self.schema_of(version)
        return net_counts(self.changes(version - 1, version, schema), [f.name for f in schema.fields])

    def version_changes(self, version: int) -> DataFrame:
        """Rows version ``version`` added and removed against the one before, as ``_change``."""
        diff = self._net_changes(version)
        change = F.when(F.col(COUNT) > 0, F.lit("added")).otherwise(F.lit("removed"))
        cols = [c for c in diff.columns if c != COUNT]
        return expand(diff.withColumn("_change", change).withColumn(COUNT, F.abs(COUNT)), cols + ["_change"])

    def periods(self) -> DataFrame:
        """From which version to which each row was valid, over all readable versions.

        One row per distinct table row and unbroken run of versions that hold it equally often:
        the row, ``copies``, ``valid_from`` and ``valid_to``, which is NULL while the run lasts.
        Columns that a version did not have yet read NULL. All changes are read at once.
        """
        first, last, schema = self.oldest_readable(), self.current_version(), self.schema_of()
        cols = [f.name for f in schema.fields]
        start = signed(aligned(self.read(first), schema), 1).withColumn(VERSION, F.lit(first).cast("bigint"))
        rows = start.unionByName(self.changes(first, last, schema)).withColumnRenamed(VERSION, "valid_from")
        by_version = Window.partitionBy(*cols).orderBy("valid_from")
        return net_counts(rows, cols + ["valid_from"]).select(
            *cols, F.sum(COUNT).over(by_version).alias("copies"), "valid_from",
            (F.lead("valid_from").over(by_version) - 1).alias("valid_to")).where("copies > 0")

    # ------------------------------------------------------------ commits

    def commit_changes(self, changes: DataFrame, versions: list[dict]) -> None:
        """Commit net changes, rows with ``_n`` and ``_version``, for one or more new versions at once.

        ``versions`` has for each of them, in order, ``operation``, ``schema`` (after it),
        ``committed_at`` and ``tag``. All changes are written by one job.
        """
        commit, first = uuid.uuid4().hex, self.current_version() + 1
        folder = f"{self.meta}/changes/{COMMIT}={commit}"
        changes.write.partitionBy(VERSION).parquet(folder)
        n = F.col(COUNT)
        stored = self.spark.read.schema(_with(StructType(), COUNT, VERSION)).parquet(folder)
        counts = {r[0]: (r[1], r[2]) for r in stored.groupBy(VERSION).agg(
            F.sum(F.when(n > 0, n).otherwise(0)), F.sum(F.when(n < 0, -n).otherwise(0))).collect()}
        rows, total = [], self.entries()[-1]["row_count"]
        for version, v in enumerate(versions, first):
            added, removed = counts.get(version, (0, 0))
            total += added - removed
            rows.append((version, micros(v.get("committed_at")), v["operation"], commit, False, v["schema"].json(), added, removed, total, v.get("tag")))
        self._record(rows)

    def _commit(self, diff: DataFrame, operation: str, schema: StructType, committed_at: datetime | None, tag: str | None = None) -> int:
        version = self.current_version() + 1
        self.commit_changes(diff.withColumn(VERSION, F.lit(version).cast("bigint")),
                            [{"operation": operation, "schema": schema, "committed_at": committed_at, "tag": tag}])
        return version

    # ------------------------------------------------------------ operations

    def append(self, df: DataFrame, operation: str = "WRITE", committed_at: datetime | None = None,
               tag: str | None = None) -> int:
        schema = self.schema_of()
        return self._commit(signed(aligned(df, schema), 1), operation, schema, committed_at, tag)

    def update(self, predicate, assignments: dict, committed_at: datetime | None = None) -> int:
        """Set columns where ``predicate`` is true; only matching rows enter the change."""
        from strata.operators.tables import update_where

        hit, schema = self._matching(predicate)
        new = update_where(hit, predicate, assignments)
        diff = net_counts(new.unionByName(hit.withColumn(COUNT, -F.col(COUNT))), [f.name for f in schema.fields])
        return self._commit(diff, "UPDATE", schema, committed_at)

    def delete(self, predicate, committed_at: datetime | None = None) -> int:
        """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
        hit, schema = self._matching(predicate)
        return self._commit(hit.withColumn(COUNT, -F.col(COUNT)), "DELETE", schema, committed_at)

    def _matching(self, predicate) -> tuple[DataFrame, StructType]:
        """The distinct current rows that a predicate is true for, with ``_n``; only these are summed."""
        rows, schema = self.signed_rows()
        hit = rows.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
        return net_counts(hit, [f.name for f in schema.fields]), schema

    def restore(self, version: int, committed_at: datetime | None = None) -> int:
        """Make ``version``'s rows and schema current again, as a new version that undoes the changes since."""
        self._plan(version)  # raises for versions that cannot be read
        current = self.current_version()
        both = union_schema(self.schema_of(version), self.schema_of(current))
        since = net_counts(self.changes(version, current, both), [f.name for f in both.fields])
        return self._commit(since.withColumn(COUNT, -F.col(COUNT)), "RESTORE", self.schema_of(version), committed_at)

    def stored_bytes(self) -> int:
        """Bytes of the files that a read of the current version scans."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        paths = [jvm.org.apache.hadoop.fs.Path(x) for x in self.data_files()]
        found = [(p.getFileSystem(conf), p) for p in paths]
        return sum(fs.getContentSummary(p).getLength() for fs, p in found if fs.exists(p))

    def optimize(self, target_bytes: int = 128 * 1024 * 1024, committed_at: datetime | None = None) -> int:
        """Write the current rows as a baseline of ceil(bytes / target) files, as a new version.

        The rows are unchanged, so the version adds and removes nothing.
        """
        files, last = max(1, math.ceil(self.stored_bytes() / target_bytes)), self.entries()[-1]
        commit = self._write_baseline(self.read().repartition(files))
        self._record([(last["version"] + 1, micros(committed_at), "OPTIMIZE", commit, True, last["schema_json"], 0, 0, last["row_count"], None)])
        return last["version"] + 1

    def retention_cutoff(self, retention_hours: float, now: datetime | None = None) -> int | None:
        """The latest version committed before the retention period, if any."""
        cutoff = _utc(now or datetime.now(timezone.utc)) - timedelta(hours=retention_hours)
        return max((e["version"] for e in self.entries() if e["committed_us"] <= micros(cutoff)), default=None)

    def retention_preview(self, retention_hours: float = MIN_RETENTION_HOURS,
                          now: datetime | None = None) -> DataFrame:
        """Versions an expiry would make unreadable, with their commit times; changes nothing."""
        keep = self.retention_cutoff(retention_hours, now)
        return self.history().where((F.col("version") < (-1 if keep is None else keep)) & (F.col("version") >= self.oldest_readable())).select("version", "committed_at")

    def expire(self, retention_hours: float = MIN_RETENTION_HOURS, force: bool = False,
               now: datetime | None = None) -> int | None:
        """Make versions older than the retention unreadable, keeping current rows.

        The latest version committed at or before ``now - retention`` is written out as a baseline,
        so it and later versions read without the expired changes. Retention under 168 hours is
        refused unless ``force``. Returns the new oldest version.
        """
        if retention_hours < MIN_RETENTION_HOURS and not force:
            raise RetentionTooShort(
                f"retention of {retention_hours} hours is under {MIN_RETENTION_HOURS}; pass force=True"
            )
        keep = self.retention_cutoff(retention_hours, now)
        if keep is None or keep <= self.oldest_readable():
            return keep
        entry = self._entry(keep)
        commit = entry["commit"] if entry["is_base"] else self._write_baseline(self.read(keep))
        self.spark.createDataFrame([(keep, commit)], "version BIGINT, commit STRING").coalesce(1).write.mode("append").parquet(f"{self.meta}/expiries")
        self.refresh()
        return keep

    # ------------------------------------------------------------ folders

    def data_files(self, version: int | None = None) -> list[str]:
        """Folders holding the files a read of ``version`` scans."""
        version = self.current_version() if version is None else version
        _, _, later, since = self._plan(version)
        commits = {e["version"]: e["commit"] for e in self.entries() if e["is_base"]} | {x["version"]: x["commit"] for x in self._expiries()}
        return [self._folder(commits[since], None)] + [self._folder(e["commit"], e["version"]) for e in later]

    def _folder(self, commit: str, version: int | None) -> str:
        return f"{self.meta}/baselines/{COMMIT}={commit}" if version is None else f"{self.meta}/changes/{COMMIT}={commit}/{VERSION}={version}"

    def reclaimable_folders(self) -> list[str]:
        """Data folders that no readable version needs any more, after an expiry.

        The library never deletes them itself; a storage lifecycle rule or an operator can.
        """
        needed = {x for e in self.entries() if self.readable(e["version"]) for x in self.data_files(e["version"])}
        every = {self._folder(e["commit"], None if e["is_base"] else e["version"]) for e in self.entries()}
        return sorted((every | {self._folder(x["commit"], None) for x in self._expiries()}) - needed)

    def readable(self, version: int) -> bool:
        return self.oldest_readable() <= version <= self.current_version()
