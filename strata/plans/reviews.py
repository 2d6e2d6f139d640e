"""People's reviews of web pages, settled into one outcome per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import load


def settled_reviews(reviews: DataFrame) -> DataFrame:
    """One row per reviewed page: ``url``, ``host``, the latest ``outcome`` and ``review_count``.

    A review counts if its outcome is good or bad, whatever its case and surrounding spaces, and its url is
    not blank. The review with the highest number is the latest. A url may lack its scheme, and a host's port
    does not belong to it. One partial and one final aggregate, so a page with very many reviews is no burden.
    """
    outcome, url = F.lower(F.trim("outcome")), F.trim("url")
    counting = reviews.select(url.alias("url"), outcome.alias("outcome"), "review_id").where("outcome in ('good', 'bad') and url != ''")
    pages = counting.groupBy("url").agg(F.max_by("outcome", "review_id").alias("outcome"), F.count("*").alias("review_count"))
    host = F.lower(F.regexp_extract("url", r"(?s)^(?:[hH][tT][tT][pP][sS]?://)?([^/?#:]*)", 1))
    return pages.select("url", host.alias("host"), "outcome", "review_count")


def page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewed page's settled outcome, for learning which sites to trust."""
    return settled_reviews(load(spark, data_dir, "url_reviews"))


PAGE_REVIEWS_SQL = r"""
SELECT trim(url) AS url,
       lower(regexp_extract(trim(url), '^(?i:https?://)?([^/?#:]*)', 1)) AS host,
       arg_max(lower(trim(outcome)), review_id) AS outcome, count(*) AS review_count
FROM url_reviews
WHERE lower(trim(outcome)) IN ('good', 'bad') AND trim(url) <> ''
GROUP BY trim(url)
"""
