"""Ingestion of CSV files whose headers drift over time: schema inference, hints, schema
versions, and four policies for new columns (add, rescue, fail, ignore).

Columns bind by header name, not position: each file's header (trimmed, ignoring case) says
which field holds which column, so reordered or re-spelled headers still load correctly.

Plan. The landing folder is streamed as lines of text, from which one aggregate takes each
file's header. Files with the same header are then read together by Spark's CSV reader, which
splits large files over tasks. Only a path, a time
and a header per file reach the driver. Type inference is one aggregate over all groups.

Streaming. With ``availableNow``, each micro-batch is written to its own ``ingest_batch=<id>``
partition, overwritten whole, so a replayed batch (after a failure or a schema-change restart)
never duplicates rows. In the add-new-columns mode a micro-batch with new columns records the
new schema versions and stops the query; the runner restarts it, the batch replays with the
wider schema, and no line is lost or read twice.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.schemas import sql_type
from strata.sources.files import EXACT_CSV_OPTIONS
from strata.sources.records import read_records, write_record
from strata.streaming.streams import ANY_AGE, list_in_few_tasks

INT_RE = r"^-?[0-9]+$"
DOUBLE_RE = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NARROWEST_FIRST = ["int", "bigint", "double", "string"]
HINT_TYPES = {"int": "int", "integer": "int", "long": "bigint", "bigint": "bigint",
              "double": "double", "string": "string"}
BATCH_COLUMN = "ingest_batch"
RESCUED = "_rescued_data"

ADD_NEW_COLUMNS, RESCUE, FAIL_ON_NEW_COLUMNS, NONE = "addNewColumns", "rescue", "failOnNewColumns", "none"


class SchemaChanged(RuntimeError):
    """Files brought new columns; new schema versions were recorded and the stream stopped."""


class NewColumnsError(ValueError):
    """A file brought a column outside the schema in fail-on-new-columns mode."""


def norm(name: str) -> str:
    return name.strip().lower()


def parse_hints(hints: str | None) -> dict[str, str]:
    """``'Citizens LONG, Rank INT'`` -> ``{'citizens': 'bigint', 'rank': 'int'}``."""
    out = {}
    for part in (hints or "").split(","):
        if part.strip():
            name, typ = part.strip().rsplit(" ", 1)
            out[norm(name)] = HINT_TYPES[typ.strip().lower()]
    return out


# ---------------------------------------------------------------- schema versions


class SchemaStore:
    """A feed's schema versions, numbered from 0, kept beside the stream."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = f"{location.rstrip('/')}/_schemas"

    def versions(self) -> list[dict]:
        return read_records(self.spark, self.folder)

    def latest(self) -> list[tuple[str, str]] | None:
        v = self.versions()
        return [tuple(c) for c in v[-1]["columns"]] if v else None

    def add(self, columns: list[tuple[str, str]]) -> int:
        version = len(self.versions())
        write_record(self.spark, self.folder, version, {"version": version, "columns": [list(c) for c in columns]})
        return version

    def history(self) -> DataFrame:
        """One row per version and column: version, position (from 1), name and type."""
        rows = [(v["version"], i + 1, n, t) for v in self.versions() for i, (n, t) in enumerate(v["columns"])]
        return self.spark.createDataFrame(rows, "version INT, position INT, column_name STRING, data_type STRING")


# ---------------------------------------------------------------- files and headers


@dataclass(frozen=True)
class LandedFile:
    """A landed file, the fields of its first line, and no fewer fields than any of its lines has."""

    path: str
    header: tuple[str, ...]
    most_fields: int


def list_files(df: DataFrame) -> DataFrame:
    """The files behind a folder's frame and when they landed, without reading them."""
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("landed"))


def landed_files(spark: SparkSession, files: DataFrame) -> list[LandedFile]:
    """The files of a file list with their headers, in landing order; empty files are left out."""
    paths = [unquote(r.file) for r in files.collect()]
    return read_headers(file_lines(spark.read.text(paths))) if paths else []


def file_lines(text: DataFrame) -> DataFrame:
    """The lines of text files with their file, its landing time and the place of their file part."""
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("landed"),
                       F.col("_metadata.file_block_start").alias("at"), "value")


def read_headers(lines: DataFrame) -> list[LandedFile]:
    """The files behind ``lines`` with their headers, in landing order; empty files are left out."""
    # a file's first block is read in order by one task, so the first row that is found is line 1
    header = F.first(F.when(F.col("at") == 0, F.col("value")), ignorenulls=True)
    commas = F.length("value") - F.length(F.replace("value", F.lit(",")))
    found = lines.groupBy("landed", "file").agg(header.alias("header"), (F.max(commas) + 1).alias("most")).collect()
    return [LandedFile(unquote(r.file), tuple(next(csv.reader([r.header]), ())), r.most) for r in sorted(found, key=lambda r: (r.landed, r.file))]


def new_names(header: tuple[str, ...], known: set[str]) -> list[str]:
    """Names of ``header`` not in ``known``, trimmed, first spelling, in header order."""
    out, seen = [], set(known)
    for h in header:
        if h.strip() and norm(h) not in seen:
            out.append(h.strip())
            seen.add(norm(h))
    return out


# ---------------------------------------------------------------- parsing


@dataclass(frozen=True)
class Group:
    """Files with one header, as read by Spark: a text column ``f<position>`` per header field, and
    ``line``, the whole line if it has another number of fields."""

    rows: DataFrame
    header: tuple[str, ...]
    most_fields: int

    def text(self, name: str) -> Column:
        """The text of column ``name``; NULL if it is empty or the files lack it."""
        at = next((i for i, h in enumerate(self.header) if norm(h) == norm(name)), None)
        return F.lit(None).cast("string") if at is None else F.nullif(F.col(f"f{at}"), F.lit(""))


def read_groups(spark: SparkSession, files: list[LandedFile]) -> list[Group]:
    """The files' data lines, read together where the headers are equal. Lines without any text are skipped."""
    same = defaultdict(list)
    for f in files:
        same[f.header].append(f)
    return [
        Group(
            spark.read.options(**EXACT_CSV_OPTIONS, header="true", columnNameOfCorruptRecord="line")
            .schema(", ".join(f"f{i} STRING" for i in range(len(header))) + ", line STRING")
            .csv([f.path for f in group]),
            header, max(f.most_fields for f in group))
        for header, group in same.items()
    ]


def convert(raw: Column, type_name: str) -> Column:
    """Strict conversion: integers are an optional minus and digits in range; doubles plain
    decimals; anything else reads NULL."""
    if type_name in ("int", "bigint"):
        return F.when(raw.rlike(INT_RE), raw.try_cast(type_name))
    if type_name == "double":
        return F.when(raw.rlike(DOUBLE_RE), raw.try_cast("double"))
    return raw


def typed(group: Group, columns: list[tuple[str, str]], rescue: bool = False) -> DataFrame:
    values = [convert(group.text(n), t).cast(t).alias(n) for n, t in columns]
    return group.rows.select(*values, *([rescued_data(group, columns).alias(RESCUED)] if rescue else []))


def rescued_data(group: Group, columns: list[tuple[str, str]]) -> Column:
    """JSON object of the values a fixed schema cannot hold: fields of header columns outside
    the schema (keyed by the header as written), schema values that do not convert, and fields
    beyond the header (keyed ``_c<position>``). NULL when nothing is rescued."""
    types, used, found = {norm(n): t for n, t in columns}, set(), []
    for i, name in enumerate(group.header):
        raw = F.nullif(F.col(f"f{i}"), F.lit(""))
        lost = raw.isNotNull()
        if norm(name) in types and norm(name) not in used:
            lost &= convert(raw, types[norm(name)]).isNull()
            used.add(norm(name))
        found.append(F.when(lost, F.struct(F.lit(name).alias("k"), raw.alias("v"))))
    entries = F.array(*found)
    width = len(group.header)
    if group.most_fields > width:
        names = [f"f{i}" for i in range(group.most_fields)]
        line = F.from_csv("line", ", ".join(f"{n} STRING" for n in names), EXACT_CSV_OPTIONS)
        beyond = F.transform(F.slice(F.array(*[line[n] for n in names]), width + 1, len(names)), lambda v, i: F.when(
            v != "", F.struct(F.concat(F.lit("_c"), (i + width).cast("string")).alias("k"), v.alias("v"))))
        entries = F.concat(entries, F.when(F.col("line").isNotNull(), beyond).otherwise(F.array()))
    entries = F.filter(entries, lambda e: e.isNotNull())
    # objects of one entry each, joined without their braces, as two header fields may share a name
    body = F.array_join(F.transform(entries, lambda e: F.regexp_extract(F.to_json(F.create_map(e["k"], e["v"])), r"(?s)^\{(.*)\}$", 1)), ",")
    return F.when(F.size(entries) > 0, F.concat(F.lit("{"), body, F.lit("}")))


def infer_types(groups: list[Group], names: list[str]) -> dict[str, str]:
    """The narrowest of int, bigint, double, string converting every non-empty value."""
    if not names:
        return {}
    texts = reduce(DataFrame.union, [g.rows.select(*[g.text(n).alias(f"c{i}") for i, n in enumerate(names)]) for g in groups])
    row = texts.agg(*[
        F.bool_and(F.col(f"c{i}").isNull() | convert(F.col(f"c{i}"), t).isNotNull()).alias(f"c{i}_{t}")
        for i in range(len(names)) for t in NARROWEST_FIRST[:-1]
    ]).first()
    return {n: next((t for t in NARROWEST_FIRST[:-1] if row[f"c{i}_{t}"] in (True, None)), "string") for i, n in enumerate(names)}


def infer_schema(spark: SparkSession, files: list[LandedFile], hints: str | None = None) -> list[tuple[str, str]]:
    """Columns in order of first appearance over the files in landing order, each typed as the
    narrowest type converting all its values; hints override types by name, ignoring case."""
    names: list[str] = []
    for f in files:
        names += new_names(f.header, {norm(n) for n in names})
    types, hinted = infer_types(read_groups(spark, files), names), parse_hints(hints)
    return [(n, hinted.get(norm(n), types[n])) for n in names]


# ---------------------------------------------------------------- the ingestion job


def table_schema(columns: list[tuple[str, str]], rescue: bool = False) -> StructType:
    fields = [StructField(n, sql_type(t), True) for n, t in columns]
    if rescue:
        fields.append(StructField(RESCUED, sql_type("string"), True))
    return StructType(fields)


def read_ingested(spark: SparkSession, path: str, store: SchemaStore, rescue: bool = False) -> DataFrame:
    """The ingested table with the latest schema version; older rows read NULL in newer columns."""
    schema = table_schema(store.latest(), rescue)
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, sql_type("bigint"), True)])
    return spark.read.schema(full).parquet(path).select(*[f.name for f in schema.fields])


def _record_new_columns(spark: SparkSession, store: SchemaStore, files: list[LandedFile]) -> list[str]:
    """A schema version for each file that brings new columns, typed by that file's values; their names."""
    columns, added = store.latest(), []
    for f in files:
        if names := new_names(f.header, {norm(n) for n, _ in columns}):
            types = infer_types(read_groups(spark, [f]), names)
            columns = columns + [(n, types[n]) for n in names]
            store.add(columns)
            added += names
    return added


def ingest(spark: SparkSession, landing: str, schema_location: str, path: str, checkpoint: str,
           mode: str = ADD_NEW_COLUMNS, hints: str | None = None,
           schema: list[tuple[str, str]] | None = None, max_files_per_trigger: int | None = None) -> SchemaStore:
    """Ingest every file landed in ``landing`` and not yet processed into the table at ``path``.

    The first run takes ``schema`` if given, else infers one from the files landed so far
    (with ``hints``), and stores it as version 0; later runs reuse the stored schema.
    ``mode`` decides what a new column does: ``addNewColumns`` widens the table with a new
    schema version, ``rescue`` keeps it in ``_rescued_data``, ``failOnNewColumns`` raises
    naming it and writes nothing of that micro-batch, ``none`` drops it.
    """
    list_in_few_tasks(spark)
    store = SchemaStore(spark, schema_location)
    if store.latest() is None:
        store.add(list(schema) if schema else infer_schema(spark, landed_files(spark, list_files(spark.read.format("binaryFile").load(landing))), hints))
    state: dict = {}

    def process(batch: DataFrame, batch_id: int) -> None:
        files, columns = read_headers(batch), store.latest()
        known = {norm(n) for n, _ in columns}
        if mode == FAIL_ON_NEW_COLUMNS and (new := [(n, f.path) for f in files for n in new_names(f.header, known)]):
            state["new_column"] = new[0][0]
            raise NewColumnsError(f"new column {new[0][0]!r} in {new[0][1]}")
        if mode == ADD_NEW_COLUMNS and (added := _record_new_columns(spark, store, files)):
            state["evolved"] = True
            raise SchemaChanged(f"new columns {added}; restart to continue")
        empty = spark.createDataFrame([], table_schema(columns, mode == RESCUE))
        rows = reduce(DataFrame.union, [typed(g, columns, mode == RESCUE) for g in read_groups(spark, files)] or [empty])
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    reader = spark.readStream.options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    while True:  # each restart follows a new schema version, so files with finitely many columns end it
        state.clear()
        q = (
            file_lines(reader.text(landing)).writeStream
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(process)
            .start()
        )
        try:
            q.awaitTermination()
        except StreamingQueryException:
            pass
        if q.exception() is None:
            return store
        if state.get("evolved"):
            continue
        if "new_column" in state:
            raise NewColumnsError(f"new column {state['new_column']} is not in the schema") from q.exception()
        raise q.exception()
