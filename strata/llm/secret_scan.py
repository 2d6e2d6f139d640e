"""Secrets in texts: known forms of credentials, and strings that are too random to be words.

Known forms are regular expressions. Other candidates are long strings of digits and letters: hexadecimal
in either case, letters of one case, as in base 32, or of both, as in base 64. A window slides over each; its Shannon entropy is kept up to date from the counts of its
characters, of which a step changes two. A candidate is reported if some window is as mixed as random
keys of its class are, unless it is on the allow list. Random identifiers, such as UUIDs, look the same
and are reported too. All steps are SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters in a window.
WINDOW = 20


@dataclass(frozen=True)
class Form:
    """A known form: matches of a pattern, where a group of them has a least length."""

    kind: str
    pattern: str
    group: int
    least: int


#: Known forms in the order in which equal starts are listed.
FORMS = (
    Form("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    Form("hex", "[0-9a-f]{32,}", 0, 32),
)


@dataclass(frozen=True)
class Alphabet:
    """Strings of one class of characters, and the entropy in bits from which a window counts as random."""

    kind: str
    pattern: str
    characters: str
    bits: float


_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A run of letters and digits, with one of each at least. Signs may stand on both sides.
_PART = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])"
#: Short groups joined by signs, as in licence keys. Digits and letters meet three times or more, which
#: sets them apart from titles in addresses, such as ``the-2nd-edition-of-2021``.
_GROUPS = r"(?<![A-Za-z0-9+_-])(?![A-Za-z0-9+_-]*[A-Za-z0-9]{20})(?=(?:[A-Za-z0-9+_-]*?(?:[0-9][A-Za-z]|[A-Za-z][0-9])){3})"
#: Of random keys of 20 characters, 9 in 10 or more have a window above the limit of their class. Words
#: can have one too; they are told by their form. Characters without capitals stand for both cases.
ALPHABETS = (
    Alphabet("entropy_hex", rf"{_PART}[0-9A-Fa-f]{{{WINDOW},}}+(?![A-Za-z0-9])", "0123456789abcdef", 2.9),
    Alphabet("entropy_one_case", rf"(?:{_PART}(?![0-9A-Fa-f]++(?![A-Za-z0-9]))(?:[0-9a-z]{{{WINDOW},}}+|[0-9A-Z]{{{WINDOW},}}+)"
             rf"|{_GROUPS}(?:[0-9a-z+_-]{{{WINDOW},}}+|[0-9A-Z+_-]{{{WINDOW},}}+))(?![A-Za-z0-9])={{0,6}}", _LOWER + _DIGITS + "+_-=", 3.35),
    Alphabet("entropy_base64", rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{{{WINDOW},}}={{0,2}}",
             _UPPER + _LOWER + _DIGITS + "+/_-=", 3.7),
)
#: Random looking strings that are no secrets: paths without long parts, words joined by signs, placeholders, runs of the alphabet.
ALLOWED = r"(?i)^(?!.*[a-z0-9]{20})[a-z]*(?:/[a-z0-9_.-]*+){3,}+$|^(?:[a-z]++[_+-])++[a-z]*\d*$|example|placeholder|changeme|xxxx|012345678|abcdefgh"
_WORDS = r"(?:[A-Z]++[a-z]++|[a-z]{2,}+|[A-Z]{2,}+|[A-Za-z](?![A-Za-z0-9]))*+[0-9]*+"
#: Words, also in camel case, and numbers, where digits only end a part.
WORDS = rf"^(?:{_WORDS}[+/_-]++)*+{_WORDS}$"


def _found(text: Column, pattern: str) -> Column:
    """All matches with their places: the pieces between matches and the matches add up to the text."""
    matches, between = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["0"])
        end = begin + F.length(pair["1"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["1"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("0"), matches.alias("1"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda x: x["spans"])).otherwise(start["spans"])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is computed once, however often the expression names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _random(candidate: Column, characters: str, bits: float) -> Column:
    """Whether a window of the candidate has at least that entropy.

    With n of WINDOW characters alike, entropy is log2(WINDOW) minus the sum of n log2(n) / WINDOW.
    """
    candidate = candidate if characters != characters.lower() else F.lower(candidate)
    indexes = F.transform(F.split(candidate, ""), lambda x: F.instr(F.lit(characters), x) - 1)
    weight = F.array(*(F.lit(0.0 if n < 2 else n * math.log2(n)) for n in range(WINDOW + 1)))
    start = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def step(places: Column, state: Column, at: Column) -> Column:
        new, old = F.get(places, at), F.when(at >= WINDOW, F.get(places, at - WINDOW)).otherwise(-1)
        more, fewer = F.get(state["counts"], new), F.get(state["counts"], old)
        counts = F.transform(state["counts"], lambda n, k: n + (k == new).cast("int") - (k == old).cast("int"))
        change = F.when(new == old, 0.0).otherwise(
            F.get(weight, more + 1) - F.get(weight, more) + F.coalesce(F.get(weight, fewer - 1) - F.get(weight, fewer), F.lit(0.0))
        )
        total = state["sum"] + change
        return F.struct(counts.alias("counts"), total.alias("sum"), F.when(at >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    steps = F.sequence(F.lit(0), F.length(candidate) - 1)
    least = _with(indexes, lambda places: F.aggregate(steps, start, lambda state, at: step(places, state, at), lambda x: x["least"]))
    return math.log2(WINDOW) - least / WINDOW >= bits


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of structs ``kind``, ``start``, ``end`` by start.

    Places are in characters, the end is exclusive. Matches of known forms do not overlap within a
    kind. Random strings are added where no known form lies. A missing text has no secrets. A column
    of ``docs`` named ``secrets`` is replaced; all others stay.
    """
    return _scanned(docs, text_column).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"], "secrets")


def _scanned(docs: DataFrame, text_column: str) -> DataFrame:
    """The rows of ``docs`` as ``row``, and their ``secrets``."""
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    known = [_spans(F.filter(_found(text, x.pattern), _long_enough(x)), place, x.kind) for place, x in enumerate(FORMS)]
    rows = docs.select(F.struct("*").alias("row")).withColumn("known", F.concat(*known))
    more = [_spans(F.filter(_found(text, x.pattern), _unknown(x)), place, x.kind) for place, x in enumerate(ALPHABETS, len(FORMS))]
    ordered = F.array_sort(F.concat("known", *more))
    return rows.select("row", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))


def _long_enough(form: Form) -> Callable[[Column], Column]:
    return lambda s: F.length(F.regexp_extract(s["match"], form.pattern, form.group)) >= form.least


def _unknown(alphabet: Alphabet) -> Callable[[Column], Column]:
    """Whether a candidate is random, not on the allow list and clear of known forms."""

    def test(s: Column) -> Column:
        met = F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        free = ~s["match"].rlike(ALLOWED) & ~s["match"].rlike(WORDS) & ~met
        return F.when(free, _random(s["match"], alphabet.characters, alphabet.bits)).otherwise(False)

    return test


def _spans(found: Column, place: int, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret, or run of overlapping ones, replaced by a mask; missing texts stay so."""
    text = F.col("row")[text_column]
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def cut(state: Column, span: Column) -> Column:
        piece = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        more = F.when(span["start"] >= state["at"], F.concat(state["pieces"], F.array(piece))).otherwise(state["pieces"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.alias("pieces"))

    def whole(state: Column) -> Column:
        return F.concat_ws(mask, F.concat(state["pieces"], F.array(F.substring(text, state["at"] + 1, F.length(text)))))

    masked = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, whole)).otherwise(text)
    return _scanned(docs, text_column).select(*[masked.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document of the folder's ``documents`` table."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = [x.kind for x in FORMS]
    known = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(_count(k).alias(f"n_{k}") for k in kinds),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
