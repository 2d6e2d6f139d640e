"""What each stage of the corpus pipeline does to its documents."""

import os

import corpus_pipeline
from strata.llm.store import saved
from strata.llm.toxicity import is_held_out


def test_stages_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {"": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = saved(stage(spark, docs, folder), name)
    full, clean, different, masked, mixed, pieces = results.values()
    assert all(x.columns == full.columns for x in (clean, different, masked, mixed))
    assert clean.exceptAll(full).isEmpty() and different.exceptAll(clean).isEmpty()
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out()).where("toxic = 1")
    assert clean.join(toxic, "doc_id").count() < full.join(toxic, "doc_id").count()
    texts = different.where("text rlike '[^ ]'").select("text")
    assert texts.count() == texts.distinct().count() < clean.where("text rlike '[^ ]'").count()
    assert masked.count() == different.count() and masked.where("contains(text, '[SECRET]')").count() > 0
    assert masked.where("text rlike 'AKIA[A-Z0-9]{12}'").isEmpty()
    assert mixed.select("doc_id").distinct().exceptAll(masked.select("doc_id")).isEmpty()
    assert pieces.count() == mixed.count()
