"""Toxicity of texts: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are densities of two lexicons (listed insults and threats, and words or beginnings of words
that labelled texts show to be toxic), how many of these stand near a word that addresses the reader, and
the rates of capitals, exclamation and disguised words. The second lexicon, the trees and the calibration
are learned from different texts, from a sample of the labelled rows of bounded size. With too few toxic
or other texts for that, the listed insults and threats alone decide.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from strata.llm.store import hand_over_by_size, saved

#: Labelled rows that a model is fitted on, about; all of them if there are fewer.
SAMPLE = 20_000
#: A label has this share of the sample at least, if it has so many rows.
RARE = 0.1
#: A label with at most so many texts has them dealt evenly over the folds, in this order.
FEW, FOLDS = 200, (4, 8, 0, 5, 9, 1, 6, 2, 7, 3)
#: Toxic and other texts that the trees, and the calibration, need at least.
NEEDED = 5
#: A text is toxic from this score on.
TOXIC = 0.7
#: Without trees, a text is toxic from this share of insults, threats and addressed ones among its words on.
DENSE = 0.01
#: Words between an insult and an address that still belong together.
NEAR = 5

#: Insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot idiots idiotic moron morons moronic imbecile stupid dumb dumbass fool foolish loser losers clown clowns jerk creep
    scum trash garbage filth vermin worthless pathetic disgusting despicable coward bastard asshole bitch slut whore retard
    dummkopf trottel versager abschaum arschloch widerlich wertlos erbärmlich blödmann schwachkopf
    imbécile crétin débile minable ordure racaille connard salaud pourriture
    idiota estúpido estúpida imbécil escoria patético patética asqueroso asquerosa payaso gilipollas
""".split())
#: Threats and wishes of harm in the same languages.
THREATS = frozenset("""
    kill murder strangle slaughter lynch rape exterminate umbringen ermorden vergewaltigen verrecke
    tuer égorger crève matar violar degollar muérete
""".split())
#: Words that address the reader.
ADDRESSES = frozenset("""
    you your yours yourself u ur du dich dir dein deine deinen euch tu toi ton vous votre tú ti usted ustedes vosotros
""".split())
#: Signs that stand for letters in disguised words.
_DISGUISE = str.maketrans("013457@$!€", "oieastasie")
#: A word or beginning is learned if it is in this share of the toxic texts (and in a few at least), and so
#: many times more frequent there than in others.
SUPPORT, FEWEST, TIMES = 0.02, 4, 50
_WORD, _INNER_SIGNS = re.compile(r"[^\W_]+"), re.compile(r"(?<=[^\W\d_])[*.\-_](?=[^\W\d_])|(?<=[^\W\d_])[0134578@$!€*](?=[^\W\d_])")
FEATURES = ("insults", "threats", "learned", "learned_weight", "strongest", "listed", "addressed", "disguised", "disguise_rate", "capitals", "shouted", "exclamations", "signs")


def _terms(word: str) -> tuple[str, ...]:
    """A word and its beginnings of four and five letters."""
    return (word, word[:4] + "*", word[:5] + "*")


def features(text: str | None, learned: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for a text; zeros without words. ``learned`` has weights of terms."""
    text = text or ""
    words = _WORD.findall(text)
    if not words:
        return [0.0] * len(FEATURES)
    low = text.lower()
    plain = _WORD.findall(low)
    different = set(plain)
    weights = {x: max(found) for x in different if (found := [learned[t] for t in _terms(x) if t in learned])}
    bad = (INSULTS | THREATS) & different | weights.keys()
    at = [k for k, x in enumerate(plain) if x in bad] if bad else []
    addressed = sum(1 for k in at if not ADDRESSES.isdisjoint(plain[max(0, k - NEAR) : k + NEAR + 1]))
    inner = len(_INNER_SIGNS.findall(low))
    disguised = 0
    if inner:
        for token in low.split():
            if _INNER_SIGNS.search(token):
                shown = token.translate(_DISGUISE)
                disguised += any(re.sub(r"[\W_]", "", x) in INSULTS for x in (shown, token)) and not INSULTS & set(_WORD.findall(token))
    count, letters = len(plain), max(1, sum(map(len, words)))
    insults = sum(1 for k in at if plain[k] in INSULTS)
    threats = sum(1 for k in at if plain[k] in THREATS)
    return [
        insults / count, threats / count, sum(1 for k in at if plain[k] in weights) / count, sum(weights.values()), max(weights.values(), default=0.0), float(np.log1p(len(at))), addressed / count, float(np.log1p(disguised)), inner / count,
        sum([x[0].isupper() for x in words]) / count, sum(map(str.isupper, words)) / count,
        text.count("!") / count, (len(text) - letters - text.count(" ")) / len(text),
    ]


def _features(learned: dict[str, float]):
    @F.pandas_udf(ArrayType(DoubleType()))
    def values(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: features(x, learned))

    return values


@F.pandas_udf(ArrayType(StringType()))
def _all_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda x: list({t for word in _WORD.findall((x or "").lower()) for t in _terms(word)}))


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Weights (log of the ratio of frequencies) of terms that mark toxic texts; ``texts`` has ``text`` and ``label``."""
    sizes = texts.agg(F.sum("label"), F.count("*")).first()
    toxic, others = sizes[0] or 0.0, sizes[1] - (sizes[0] or 0.0)
    counts = texts.select("label", F.explode(_all_terms("text")).alias("term")).groupBy("term").agg(F.sum("label").alias("a"), F.count("*").alias("n"))
    ratio = (F.col("a") + 0.5) / (toxic + 1) / ((F.col("n") - F.col("a") + 0.5) / (others + 1))
    # each text has few terms, so few can be in so large a share of the texts
    found = counts.where((F.col("a") >= max(FEWEST, SUPPORT * toxic)) & (ratio >= TIMES)).select("term", F.log(ratio))
    return dict(map(tuple, found.collect()))


def training_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """Texts and labels of about ``size`` labelled documents, with a ``fold`` from 0 to 9 for equal texts.

    A rare label has more of its rows taken; ``weight`` makes up for that. ``labels`` has ``doc_id`` and
    ``toxic``; rows without either are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("label"))
    counts = dict(map(tuple, known.groupBy("label").count().collect()))
    part = min(1.0, size / max(1, sum(counts.values())))
    parts = {label: min(1.0, max(part, RARE * size / n)) for label, n in counts.items()}
    taken = F.coalesce(*(F.when(F.col("label") == label, x) for label, x in parts.items()), F.lit(part))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < taken * 1_000_000).withColumn("weight", part / taken)
    # at most about SAMPLE rows of three numbers
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = saved(rows.select("label", "weight", F.xxhash64("text").alias("key"), "text"), "toxicity_sample")
    few = texts.groupBy("label").agg(F.array_sort(F.collect_set("key")).alias("keys")).where(F.size("keys") <= FEW).orderBy(F.desc("label")).collect()
    folds: dict[int, int] = {}
    for row in few:
        for k, key in enumerate(row["keys"]):
            folds.setdefault(key, FOLDS[k % 10])
    fold = F.pmod("key", F.lit(10))
    if folds:
        fold = F.coalesce(F.create_map(*(F.lit(x).cast("long") for pair in folds.items() for x in pair))[F.col("key")], fold)
    return texts.select("label", "weight", fold.alias("fold"), "text")


class ToxicityModel:
    """Scores texts; made by ``fit_toxicity``."""

    def __init__(self, stages: PipelineModel | None, learned: dict[str, float]) -> None:
        self.stages, self.learned = stages, learned

    def score(self, docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
        """``docs`` (or the columns to keep) with ``score`` from 0 to 1 and ``predicted``, 1 from TOXIC on.

        Missing and empty texts are scored by features of zero. Columns of these names are replaced.
        """
        hand_over_by_size(docs.sparkSession)
        kept = [c for c in keep or docs.columns if c not in ("score", "predicted")]
        if not self.stages:
            values = _features({})(text_column)
            dense = sum(F.get("values", F.lit(FEATURES.index(x))) for x in ("insults", "threats", "addressed"))
            # a disguised insult is meant as one, however long the text is
            found = dense + DENSE * F.expm1(F.get("values", F.lit(FEATURES.index("disguised"))))
            rows = docs.select(F.struct(*kept).alias("row"), values.alias("values")).select("row", found.alias("found"))
            # reaches TOXIC where that share reaches DENSE
            scored = rows.select("row.*", (F.col("found") / (F.col("found") + DENSE * (1 / TOXIC - 1))).alias("score"))
        else:
            rows = docs.select(F.struct(*kept).alias("row"), _features(self.learned)(text_column).alias("values"))
            raw, calibrated = self.stages.stages
            scored = raw.transform(rows.select("row", array_to_vector("values").alias("features")))
            scored = calibrated.transform(scored.select("row", F.get(vector_to_array("probability"), F.lit(1)).alias("raw")))
            # calibration makes steps; a hundredth of the trees' own score keeps the order within them
            scored = scored.select("row.*", (0.99 * F.col("calibrated") + 0.01 * F.col("raw")).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn the lexicon from two fifths of the sample, fit trees on two more and calibrate them on the last.

    If one of the last two parts has fewer toxic or other texts than NEEDED, the fixed lexicon decides.
    """
    texts = training_sample(docs, labels)
    learned = learn_lexicon(texts.where("fold < 4"))
    values = array_to_vector(_features(learned)("text")).alias("features")
    sample = saved(texts.where("fold >= 4").select("label", "weight", values, (F.col("fold") >= 8).alias("later")), "toxicity_features").coalesce(2).cache()
    counts = {(x.later, x.label): x["count"] for x in sample.groupBy("later", "label").count().collect()}
    if len(counts) < 4 or min(counts.values()) < NEEDED:
        sample.unpersist()
        return ToxicityModel(None, learned)
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight").fit(sample.where("not later"))
    raw = trees.transform(sample.where("later")).select("label", "weight", F.get(vector_to_array("probability"), F.lit(1)).alias("raw"))
    calibrated = IsotonicRegression(featuresCol="raw", predictionCol="calibrated", weightCol="weight").fit(raw)
    sample.unpersist()
    return ToxicityModel(PipelineModel([trees, calibrated]), learned)


def is_held_out(id_column: str = "doc_id"):
    """Whether a document's labels are kept for testing: a third of all, by the checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for every text of the folder's ``documents``, learned from ``labels`` that are not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    scored = fit_toxicity(docs, labels.where(~is_held_out())).score(docs, keep=["doc_id"])
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
