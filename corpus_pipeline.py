"""From raw documents to training input: five stages, each of which works on what the one before it kept.

1. ``toxicity`` drops documents that a model learned from the labelled ones takes for toxic.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``secrets`` masks credentials and random keys in the texts.
4. ``mixture`` takes documents, some of them several times, until the sources have their shares.
5. ``pieces`` writes the texts as ids of a SentencePiece vocabulary.

All stages but the last return the columns of ``documents``. Each result is written as a table, so an
executor lost later on costs no more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.jaccard import one_of_each_class
from strata.llm.mixing import mixed_documents
from strata.llm.pieces import encode_texts, piece_model_path
from strata.llm.secret_scan import mask_secrets
from strata.llm.store import saved
from strata.llm.toxicity import fit_toxicity, is_held_out


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out())
    return fit_toxicity(docs, labels).score(docs).where("predicted = 0").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_class(docs).select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_texts(docs, piece_model_path())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixture", mixture),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
