"""URL verdicts from listed rules and, where none fits, from the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones, shrunk towards the share of its
registered domain, that in turn towards its public suffix, and that towards all pages. Each level is a
beta-binomial model whose prior comes from the level above; its strength is fitted by moments, so it is
low where children differ and high where they are alike. A host is blocked when its rate of bad pages
lies above the limit with high posterior probability, so one bad page does not block a new host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.store import saved
from strata.plans.reviews import settled_reviews

#: A host is blocked if its share of bad pages is above LIMIT by Z posterior standard deviations.
LIMIT, Z = 0.5, 1.645
#: Second-level labels under which two-letter country domains register names.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


#: The rules that apply to crawled pages.
PAGE_RULES = (
    Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"), Rule("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(host: Column) -> dict[str, Column]:
    """The registered domain and the public suffix of a host."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:\d*$", ""), r"\.")
    shared = (F.size(labels) > 2) & (F.length(F.get(labels, F.size(labels) - 1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SHARED_LABELS)
    last = lambda n: F.concat_ws(".", F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), F.lit(n)))
    return {"domain": F.when(shared, last(3)).otherwise(last(2)), "suffix": F.when(shared, last(2)).otherwise(last(1))}


def _shrunk(level: DataFrame, key: str, above: str | None) -> DataFrame:
    """Posterior mean and strength of each key, given the rates (``prior``) of the level above it.

    The prior's strength follows from how much the keys' rates differ beyond binomial noise.
    """
    mean = F.col("bad") / F.col("pages")
    spread = level.where("pages > 1").agg(
        F.sum(F.col("pages") * (mean - F.col("prior")) ** 2).alias("between"),
        F.sum(F.col("prior") * (1 - F.col("prior"))).alias("noise"),
        F.sum((F.col("pages") - 1) * F.col("prior") * (1 - F.col("prior"))).alias("scale"),
    )
    # the intraclass correlation r of the keys gives a prior worth 1 / r - 1 pages
    alike = F.coalesce((F.col("between") - F.col("noise")) / F.nullif("scale", F.lit(0.0)), F.lit(0.0))
    strength = spread.select((1 / F.least(F.greatest(alike, F.lit(0.001)), F.lit(0.5)) - 1).alias("strength"))
    weight = F.col("pages") + F.col("strength")
    return level.crossJoin(F.broadcast(strength)).select(
        key, *([above] if above else []), ((F.col("bad") + F.col("strength") * F.col("prior")) / weight).alias("rate"), weight.alias("weight")
    )


def host_reputation(labelled: DataFrame, host_column: str = "host", bad_column: str = "bad") -> DataFrame:
    """Posterior of each host's share of bad pages: ``host``, ``rate``, ``low`` and ``high``.

    ``bad`` is true or false for a labelled page; rows without a label or a host are left out.
    """
    pages = labelled.select(F.coalesce(host_column, F.lit("")).alias("host"), F.col(bad_column).cast("int").alias("bad"))
    hosts = pages.where("bad is not null and host != ''").groupBy("host").agg(F.sum("bad").alias("bad"), F.count("*").alias("pages"))
    hosts = saved(hosts.withColumns(_levels(F.col("host"))), "host_counts")  # read again for each level
    sums = [F.sum("bad").alias("bad"), F.sum("pages").alias("pages")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    # one bad and one good page more, so that no prior is certain
    everything = suffixes.agg(((F.sum("bad") + 1) / (F.sum("pages") + 2)).alias("prior"))
    suffix_rates = saved(_shrunk(suffixes.crossJoin(F.broadcast(everything)), "suffix", None), "suffix_rates")
    domain_rates = saved(_shrunk(domains.join(suffix_rates.select("suffix", F.col("rate").alias("prior")), "suffix"), "domain", "suffix"), "domain_rates")
    rates = _shrunk(hosts.join(domain_rates.select("domain", F.col("rate").alias("prior")), "domain"), "host", "domain")
    error = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return rates.select("host", "rate", (F.col("rate") - Z * error).alias("low"), (F.col("rate") + Z * error).alias("high"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = (), url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's ``reputation``.

    The longest fitting rule decides; without one the host's reputation does, and hosts that no
    labelled page is known of are allowed. ``labelled`` has the columns ``host`` and ``bad``. Missing
    urls and urls without ``://`` have an empty host and path, which no rule fits. Columns of ``pages``
    with these names are replaced; repeated rows are judged alike.
    """
    added = ["host", "path", "rule", "verdict", "reputation"]
    judged = pages.select(F.struct("*").alias("row"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for x in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = F.concat(F.lit("."), "host").endswith("." + x.host) & F.col("path").startswith(x.path)
        rule, verdict = F.when(fits, x.host + x.path).otherwise(rule), F.when(fits, x.verdict).otherwise(verdict)
    known = host_reputation(labelled).select("host", F.col("rate").alias("reputation"), (F.col("low") > LIMIT).alias("blocked"))
    return judged.join(known, "host", "left").select(
        *[F.col("row")[c].alias(c) for c in pages.columns if c not in added], "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"), "reputation",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for every url of the folder's ``pages`` table, with reputations from people's reviews of pages."""
    reviewed = settled_reviews(spark.read.parquet(f"{folder}/url_reviews.parquet"))
    labelled = reviewed.select("host", (F.col("outcome") == "bad").alias("bad"))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, labelled, PAGE_RULES).drop("url")
