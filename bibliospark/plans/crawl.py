"""Crawl bookkeeping over the stored page fetches and saved link lists:
which URLs still need a fetch, which fetch of a URL is current, and how the
crawl went per site. All are grouped aggregates; the "latest fetch" pick is
a max_by aggregate, so a URL fetched many times is reduced map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.functions.text import ws_trim
from bibliospark.plans import sqltext as q
from bibliospark.sources.tables import read_table, run_dir

PAGE_COLUMNS = ["page_id", "site", "kind", "fetched_at", "status", "html"]


def ok_fetch(df: DataFrame | None = None):
    """A successful fetch: status 200 with a stored body."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """One row per URL: its latest fetch (ties to the larger page_id), with
    the number of fetches seen. Failed fetches count and can be latest. Pages
    are compared without their bodies, and only with URLs fetched repeatedly."""
    repeated = (
        pages.groupBy("url")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("latest"), F.count(F.lit(1)).alias("n_fetches"))
        .where("n_fetches > 1")
    )
    return (
        pages.join(repeated, "url", "left")
        .where(F.col("latest").isNull() | (F.col("page_id") == F.col("latest.page_id")))
        .select("url", *PAGE_COLUMNS, F.coalesce("n_fetches", F.lit(1)).cast("long").alias("n_fetches"))
    )


def latest_page_per_url_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated page table and return it."""
    out = out_dir or run_dir(spark, "latest_pages")
    latest_page_per_url(read_table(spark, data_dir, "web_pages")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LATEST_PAGE_PER_URL_SQL = """
SELECT url, page_id, site, kind, fetched_at, status, html, n_fetches
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS r,
             count(*) OVER (PARTITION BY url)::BIGINT AS n_fetches
      FROM web_pages)
WHERE r = 1
"""


def pending_urls(url_lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Listed URLs (trimmed, otherwise exact) without a successful fetch, with
    how often they were listed and their first (list, position)."""
    listed = url_lists.select(ws_trim("url").alias("url"), "list_name", "pos")
    fetched = pages.where(ok_fetch()).select("url").distinct()
    return (
        listed.join(fetched, "url", "left_anti")
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("n_listed"), F.min(F.struct("list_name", "pos")).alias("f"))
        .select("url", "n_listed", F.col("f.list_name").alias("first_list"), F.col("f.pos").alias("first_pos"))
    )


def pending_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_urls(read_table(spark, data_dir, "url_lists"), read_table(spark, data_dir, "web_pages"))


PENDING_URLS_SQL = f"""
WITH l AS (SELECT {q.trim_ws('url')} AS url, list_name, pos FROM url_lists),
f AS (SELECT DISTINCT url FROM web_pages WHERE status = 200 AND html IS NOT NULL)
SELECT url, count(*)::BIGINT AS n_listed, arg_min(list_name, (list_name, pos)) AS first_list,
       arg_min(pos, (list_name, pos)) AS first_pos
FROM l WHERE url NOT IN (SELECT url FROM f)
GROUP BY url
"""


def page_fetch_summary(pages: DataFrame) -> DataFrame:
    """Per (site, kind): fetches, successes, failures, empty bodies, distinct
    URLs and the fetch time range."""
    return pages.groupBy("site", "kind").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(ok_fetch(), 1)).alias("n_ok"),
        F.count(F.when(F.col("status") != 200, 1)).alias("n_failed"),
        F.count(F.when((F.col("status") == 200) & F.col("html").isNull(), 1)).alias("n_empty"),
        F.countDistinct("url").alias("n_urls"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def page_fetch_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_fetch_summary(read_table(spark, data_dir, "web_pages"))


PAGE_FETCH_SUMMARY_SQL = """
SELECT site, kind, count(*)::BIGINT AS n_fetches,
       count(*) FILTER (WHERE status = 200 AND html IS NOT NULL)::BIGINT AS n_ok,
       count(*) FILTER (WHERE status <> 200)::BIGINT AS n_failed,
       count(*) FILTER (WHERE status = 200 AND html IS NULL)::BIGINT AS n_empty,
       count(DISTINCT url)::BIGINT AS n_urls, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM web_pages GROUP BY site, kind
"""


def fetch_recoveries(attempts: DataFrame) -> DataFrame:
    """URLs that were fetched after at least two failures in a row: how often,
    after how many failures at most, and the longest time from the first of
    them to the success, in seconds."""
    success = F.coalesce(F.col("status") == 200, F.lit(False))
    before = Window.partitionBy("url").orderBy("attempted_at", "attempt_id").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("attempted_at").cast("double")
    runs = (
        attempts.select("url", "attempted_at", "attempt_id", success.alias("ok"))
        .withColumn("run", F.coalesce(F.sum(F.col("ok").cast("int")).over(before), F.lit(0)))
        .groupBy("url", "run")
        .agg(F.count_if(~F.col("ok")).alias("failures"), F.max(F.when(F.col("ok"), at)).alias("end"), F.min(at).alias("start"))
    )
    return runs.where("failures >= 2 AND end IS NOT NULL").groupBy("url").agg(
        F.count(F.lit(1)).alias("n_recoveries"), F.max("failures").alias("max_failures"),
        F.max(F.col("end") - F.col("start")).alias("max_wait_seconds"))


def fetch_recoveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_recoveries(read_table(spark, data_dir, "fetch_attempts"))
