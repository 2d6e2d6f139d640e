"""File streams read files whatever their date."""

import os

import pytest

from strata.sources.records import read_records, write_record
from strata.streaming import ingest
from strata.streaming.streams import run_available_now, stream_csv

YEARS = 8 * 365 * 86_400


def land(folder, name, text, age=0):
    path = folder / name
    path.write_text(text)
    then = path.stat().st_mtime - age
    os.utime(path, (then, then))


def test_country_stream_reads_a_file_older_than_those_before(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    land(landing, "new.csv", "Country,Citizens\nA,1\n")
    rows = lambda: run_available_now(stream_csv(spark, str(landing), "Country STRING, Citizens INT"), "old_files", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    rows()
    land(landing, "old.csv", "Country,Citizens\nB,2\n", YEARS)
    rows()
    assert sorted(x.Country for x in spark.read.parquet(f"{tmp_path}/table").collect()) == ["A", "B"]
    spark.sql("DROP TABLE old_files")


def test_ingestion_reads_a_file_older_than_those_before(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    where = [str(landing), f"{tmp_path}/schemas", f"{tmp_path}/table", f"{tmp_path}/checkpoint"]
    land(landing, "new.csv", "Country,Citizens\nA,1\n")
    ingest.ingest(spark, *where)
    land(landing, "old.csv", "Country,Citizens\nB,2\n", YEARS)
    store = ingest.ingest(spark, *where)
    assert sorted(map(tuple, ingest.read_ingested(spark, where[2], store).collect())) == [("A", 1), ("B", 2)]


def test_a_record_is_never_replaced(spark, tmp_path):
    write_record(spark, f"{tmp_path}/records", 0, {"a": 1})
    with pytest.raises(Exception, match="exist"):
        write_record(spark, f"{tmp_path}/records", 0, {"a": 2})
    assert read_records(spark, f"{tmp_path}/records") == [{"a": 1}]
