"""Cheap estimates for large collections: distinct authors per year,
SJR quantiles per quartile group, and the most mentioned categories.

Distinct counts use HyperLogLog++ and quantiles Spark's
Greenwald-Khanna-style sketch; both are mergeable partial aggregates, so
memory per group is fixed however many rows a group holds. Heavy hitters
are exact counts with a partial aggregate, which costs one row per
category per task and is both cheaper and tighter than a sketch here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.functions.text import int_text, is_titled, sjr_score, split_tokens
from bibliospark.plans.article_reports import titled_with_year
from bibliospark.sources.files import read_parquet_or_empty
from bibliospark.sources.tables import read_table, run_dir

# Relative standard deviation of the HyperLogLog++ sketch (2^14 registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 100_000
HEAVY_HITTER_SHARE = 0.02
# Stored author sketches have 2^15 registers: a relative standard deviation of 0.6 %, in 32 KB a year.
STORED_REGISTERS_LOG2 = 15
SKETCH_SCHEMA = "year int, authors binary, version int"


def approx_distinct_authors_per_year(articles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct author names per publication year."""
    return (
        articles.where(is_titled("title"))
        .select(int_text("year").alias("year"), F.explode(split_tokens("authors")).alias("author"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct("author", rsd).alias("n_authors"))
    )


def approx_distinct_authors_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_authors_per_year(read_table(spark, data_dir, "articles"))


def approx_sjr_quantiles_by_quartile(rankings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated 25th, 50th and 75th SJR percentiles per quartile group."""
    q = F.percentile_approx(sjr_score().cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        rankings.select(F.nullif(F.col("quartile"), F.lit("")).alias("quartile"), "sjr")
        .where(sjr_score().isNotNull())
        .groupBy("quartile")
        .agg(q.alias("p"))
        .select("quartile", F.col("p")[0].alias("p25"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p75"))
    )


def approx_sjr_quantiles_by_quartile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_sjr_quantiles_by_quartile(read_table(spark, data_dir, "rankings"))


def category_heavy_hitters(rankings: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Category tokens holding at least `share` of all category mentions.

    The number of all mentions is a subquery of one row."""
    mentions = rankings.select(F.explode(split_tokens("categories")).alias("category"))
    total = mentions.agg(F.count(F.lit(1))).scalar()
    counts = mentions.groupBy("category").agg(F.count(F.lit(1)).alias("n_mentions"))
    return counts.where(F.col("n_mentions") >= F.lit(share) * total)


def approx_category_heavy_hitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_heavy_hitters(read_table(spark, data_dir, "rankings"))


# -- stored sketches that later batches are merged into -----------------------------

def _current_sketches(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of the summaries: one row per year."""
    stored = read_parquet_or_empty(spark, store, SKETCH_SCHEMA)
    newest = stored.agg(F.max("version").alias("version"))
    return stored.join(F.broadcast(newest), "version").select("year", "authors", "version")


def merge_author_sketches(articles: DataFrame, store: str) -> None:
    """Merge a batch of articles into the stored summaries of each year's
    authors, without reading earlier articles.

    Every merge appends a whole new version as one small file, so a stopped
    merge leaves the version before it in force. Merging a batch again changes
    nothing but the version."""
    spark = articles.sparkSession
    before = _current_sketches(spark, store)
    names = titled_with_year(articles, F.explode_outer(split_tokens("authors")).alias("author"))
    batch = names.groupBy("year").agg(F.hll_sketch_agg("author", F.lit(STORED_REGISTERS_LOG2)).alias("authors"))
    version = (before.agg(F.max("version")).first()[0] or 0) + 1
    merged = before.drop("version").unionByName(batch).groupBy("year").agg(F.hll_union_agg("authors").alias("authors"))
    merged.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(store)


def authors_by_year(spark: SparkSession, store: str) -> DataFrame:
    """Estimated distinct authors of each year, and of it and all earlier ones together."""
    until = Window.orderBy("year")  # one row a year
    return _current_sketches(spark, store).select(
        "year", F.hll_sketch_estimate("authors").alias("n_authors"),
        F.hll_sketch_estimate(F.hll_union_agg("authors").over(until)).alias("n_authors_to_date"))


def author_sketches_per_year_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the articles in three batches and estimate authors from the stored summaries alone."""
    store = store or os.path.join(run_dir(spark, "author_sketches"), "years")
    articles = read_table(spark, data_dir, "articles")
    for batch in range(3):
        merge_author_sketches(articles.where(F.pmod(F.xxhash64("doc_id"), F.lit(3)) == batch), store)
    return authors_by_year(spark, store)
