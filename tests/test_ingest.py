"""Drift-aware ingestion over small files written here, checked against a plain Python
reading of the same files."""

import csv
import io
import json
import os
from collections import Counter

import pytest

from strata.session import new_run_dir
from strata.streaming import ingest as I

# Made-up feed files: reordered and re-spelled headers, a new column, a value that is
# not an integer, a quoted name with a comma, and a field beyond the header.
FIRST = [
    ("a.csv", "Country,Citizens\nAlba,5\n\"Bree, Upper\",7\n", 1_600_000_000),
    ("b.csv", " country , CITIZENS\nCato,N/A\n\nDov,12\n", 1_600_000_100),
]
LATER = [
    ("c.csv", "Citizens,Country,Continent\n3,Esk,North\n4,Fen,\n", 1_600_000_200),
    ("d.csv", "Country,Citizens,Continent,Capital_Distance_Km\nGil,1,South,12.5,extra\n", 1_600_000_300),
]


def write_file(folder, name, text, mtime):
    folder = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(os.path.join(folder, name), (mtime, mtime))


def python_rows(files, columns):
    """Brute force: each file read with the csv module, values placed by header name."""
    out = Counter()
    for _, text, _ in files:
        reader = list(csv.reader(io.StringIO(text)))
        header = [h.strip().lower() for h in reader[0]]
        for fields in reader[1:]:
            if not fields:
                continue
            row = []
            for name, typ in columns:
                i = header.index(name.lower()) if name.lower() in header else -1
                v = fields[i] if 0 <= i < len(fields) and fields[i] != "" else None
                if v is not None and typ in ("int", "bigint"):
                    v = int(v) if v.lstrip("-").isdigit() else None
                elif v is not None and typ == "double":
                    try:
                        v = float(v)
                    except ValueError:
                        v = None
                row.append(v)
            out[tuple(row)] += 1
    return out


class Run:
    def __init__(self, spark, label):
        root = new_run_dir(spark, label)
        self.landing, self.schemas = f"{root}/landing", f"{root}/schemas"
        self.path, self.checkpoint = f"{root}/table", f"{root}/checkpoint"

    def land(self, files):
        for name, text, mtime in files:
            write_file(self.landing, name, text, mtime)

    def ingest(self, spark, mode, **kw):
        return I.ingest(spark, self.landing, self.schemas, self.path, self.checkpoint, mode, **kw)


def test_infer_then_add_new_columns(spark):
    r = Run(spark, "add")
    r.land(FIRST)
    store = r.ingest(spark, I.ADD_NEW_COLUMNS, hints="citizens long")
    assert store.latest() == [("Country", "string"), ("Citizens", "bigint")]
    r.land(LATER)
    store = r.ingest(spark, I.ADD_NEW_COLUMNS, hints="citizens long")
    versions = [v["columns"] for v in store.versions()]
    assert versions == [
        [["Country", "string"], ["Citizens", "bigint"]],
        [["Country", "string"], ["Citizens", "bigint"], ["Continent", "string"]],
        [["Country", "string"], ["Citizens", "bigint"], ["Continent", "string"], ["Capital_Distance_Km", "double"]],
    ]
    got = Counter(tuple(x) for x in I.read_ingested(spark, r.path, store).collect())
    assert got == python_rows(FIRST + LATER, store.latest())
    assert len(I.ingest(spark, r.landing, r.schemas, r.path, r.checkpoint).versions()) == 3


def test_inference_without_hints(spark):
    r = Run(spark, "infer")
    r.land(FIRST)
    assert r.ingest(spark, I.NONE).latest() == [("Country", "string"), ("Citizens", "string")]


def test_rescue_and_ignore(spark):
    fixed = [("Country", "string"), ("Citizens", "bigint")]
    r, g = Run(spark, "rescue"), Run(spark, "ignore")
    r.land(FIRST + LATER)
    g.land(FIRST + LATER)
    rescued = I.read_ingested(spark, r.path, r.ingest(spark, I.RESCUE, schema=fixed), rescue=True).collect()
    by_country = {x.Country: (x.Citizens, json.loads(x._rescued_data) if x._rescued_data else None) for x in rescued}
    assert by_country["Cato"] == (None, {" CITIZENS": "N/A"})
    assert by_country["Esk"] == (3, {"Continent": "North"})
    assert by_country["Fen"] == (4, None)
    assert by_country["Gil"] == (1, {"Continent": "South", "Capital_Distance_Km": "12.5", "_c4": "extra"})
    ignored = I.read_ingested(spark, g.path, g.ingest(spark, I.NONE, schema=fixed))
    assert Counter(tuple(x) for x in ignored.collect()) == python_rows(FIRST + LATER, fixed)


def test_a_large_file_is_read_by_several_tasks(spark):
    r = Run(spark, "large")
    r.land([("big file, 50%.csv", "Country,Citizens\n" + "Alba,1\n" * 40_000, 1_600_000_000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        (group,) = I.read_groups(spark, I.landed_files(spark, I.list_files(spark.read.format("binaryFile").load(r.landing))))
        assert group.rows.rdd.getNumPartitions() > 3
        assert group.rows.count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_headers_come_from_the_streamed_lines(spark):
    """Parts of a large file reach several tasks; only the first part holds the header."""
    r = Run(spark, "headers")
    r.land([("b.csv", "Country,Citizens\n" + "Alba,1,x\n" * 20_000, 1_600_000_100), ("a, 50%.csv", "Citizens\n", 1_600_000_200), ("c.csv", "", 1_600_000_300)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        found = I.read_headers(I.file_lines(spark.read.text(r.landing)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(f.path.rsplit("/", 1)[1], f.header, f.most_fields) for f in found] == [("b.csv", ("Country", "Citizens"), 3), ("a, 50%.csv", ("Citizens",), 1)]


def test_a_repeated_header_is_a_data_line(spark):
    r = Run(spark, "repeated")
    r.land([("a.csv", "Country,Citizens\nCountry,Citizens\n\nAlba,5\n", 1_600_000_000)])
    found = I.read_ingested(spark, r.path, r.ingest(spark, I.NONE, schema=[("Country", "string"), ("Citizens", "bigint")]))
    assert Counter(map(tuple, found.collect())) == Counter([("Country", None), ("Alba", 5)])


def test_fail_on_new_columns_keeps_table_and_schema(spark):
    fixed = [("Country", "string"), ("Citizens", "bigint")]
    r = Run(spark, "fail")
    r.land(FIRST)
    store = r.ingest(spark, I.FAIL_ON_NEW_COLUMNS, schema=fixed)
    r.land(LATER)
    with pytest.raises(I.NewColumnsError, match="Continent"):
        r.ingest(spark, I.FAIL_ON_NEW_COLUMNS, schema=fixed)
    assert len(store.versions()) == 1
    assert Counter(tuple(x) for x in I.read_ingested(spark, r.path, store).collect()) == python_rows(FIRST, fixed)
