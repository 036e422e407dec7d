"""How far the articles of each saved link list got on their way into the
collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import null_if_empty, ws_trim
from bibliospark.plans.crawl import ok_fetch
from bibliospark.plans.extraction import extract_acm_articles, extract_sd_articles
from bibliospark.sources.tables import read_table

#: How far a URL got; the furthest counts.
UNTRIED, FAILED, STORED, LOADED = range(4)


def _doi(column: str):
    return null_if_empty(F.lower(ws_trim(column)))


def page_dois(pages: DataFrame) -> DataFrame:
    """(url, doi) of every stored page that names one. IEEE pages go by their URL."""
    articles = extract_acm_articles(pages).unionByName(extract_sd_articles(pages)).select("url", "doi")
    return articles.union(pages.where(ok_fetch() & (F.col("site") == "ieee")).select("url", "url"))


def crawl_losses(url_lists: DataFrame, attempts: DataFrame, pages: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per link list: its distinct URLs, and how many of them are in
    the collection, only stored, only failed, or were never tried.

    Pages are parsed where they are read. After that only URLs and DOIs move,
    and repeated fetches of a URL are reduced before they do."""
    collected = articles.select(_doi("doi").alias("doi")).where("doi IS NOT NULL").distinct()
    loaded = page_dois(pages).select("url", _doi("doi").alias("doi")).join(collected, "doi", "left_semi")
    seen = (
        attempts.select("url", F.lit(FAILED).alias("stage"))
        .union(pages.select("url", F.when(ok_fetch(), STORED).otherwise(FAILED)))
        .union(loaded.select("url", F.lit(LOADED)))
        .groupBy("url").agg(F.max("stage").alias("stage"))
    )
    listed = url_lists.select("list_name", ws_trim("url").alias("url")).distinct()
    stage = F.coalesce("stage", F.lit(UNTRIED))
    return listed.join(seen, "url", "left").groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_urls"), F.count_if(stage == LOADED).alias("n_loaded"),
        F.count_if(stage == STORED).alias("n_stored"), F.count_if(stage == FAILED).alias("n_failed"),
        F.count_if(stage == UNTRIED).alias("n_untried"))


def crawl_losses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_losses(*[read_table(spark, data_dir, name) for name in ("url_lists", "fetch_attempts", "web_pages", "articles")])
