"""Operators leave columns alone whose names they use themselves, and the folder jobs return what they promise."""

import os

from pyspark.sql import functions as F

from strata.llm import mixing, secret_scan, url_filter

NAMES = ["_known", "known", "row", "_id", "id", "_copies", "copies", "_copy", "col", "_blocked", "blocked", "secrets"]


def test_clashing_names(spark):
    docs = spark.createDataFrame([(1, "password=made4test x", "a"), (2, None, "b")], "doc_id bigint, text string, source string")
    docs = docs.select("*", *[F.lit(f"old {x}").alias(x) for x in NAMES])
    for rows in (mixing.mixed_documents(docs), secret_scan.mask_secrets(docs)):
        assert rows.columns == docs.columns
        assert all(x[name] == f"old {name}" for x in rows.collect() for name in NAMES)
    assert secret_scan.mask_secrets(docs).where("doc_id = 1").first().text == "[SECRET] x"
    assert len(secret_scan.scan_secrets(docs).where("doc_id = 1").first().secrets) == 1
    pages = docs.withColumn("url", F.lit("http://a.org/"))
    judged = url_filter.judge_urls(pages, spark.createDataFrame([("a.org", True)] * 60, "host string, bad boolean")).first()
    assert judged.verdict == "block" and judged._blocked == "old _blocked" and judged.row == "old row"


def test_mix_of_a_folder_has_its_columns_in_order(spark):
    mix = mixing.document_mix(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert mix.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]


def test_reviews_block_some_hosts_and_allow_others(spark):
    verdicts = url_filter.page_verdicts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("rule is null")
    assert {x.verdict for x in verdicts.select("verdict").distinct().collect()} == {"allow", "block"}
