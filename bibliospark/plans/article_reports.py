"""Counting reports over the article collection.

Each report is a lazy plan: filter, explode packed lists into tokens, and a
grouped count whose partial aggregation runs before the shuffle, so a hot
key (one publisher holds about a tenth of the rows) costs one small row per
map task, not a skewed reduce. Reports read only the columns they need, and
Catalyst prunes the Parquet scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import int_text, is_titled, split_tokens, token_set, ws_trim
from bibliospark.plans import sqltext as q
from bibliospark.sources.tables import read_table


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def titled_with_year(articles: DataFrame, *cols: str) -> DataFrame:
    """Titled rows with a readable year, as (year, *cols)."""
    return (
        articles.where(is_titled("title"))
        .select(int_text("year").alias("year"), *cols)
        .where(F.col("year").isNotNull())
    )


# -- articles per year (the flagship report) --------------------------------

def articles_per_year(articles: DataFrame) -> DataFrame:
    """Titled articles per publication year, ascending; copies each count."""
    return (
        titled_with_year(articles)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy("year")
    )


def articles_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_per_year(_articles(spark, data_dir))


ARTICLES_PER_YEAR_SQL = f"""
SELECT year, count(*)::BIGINT AS n_articles
FROM (SELECT {q.int_text('year')} AS year FROM articles WHERE {q.titled()})
WHERE year IS NOT NULL
GROUP BY year ORDER BY year
"""


# -- articles per country token ----------------------------------------------

def country_tokens(articles: DataFrame, *cols: str) -> DataFrame:
    """One row per (titled article, country token); repeats within a row stay."""
    return articles.where(is_titled("title")).select(
        *cols, F.explode(split_tokens("countries")).alias("country")
    )


def articles_per_country(articles: DataFrame) -> DataFrame:
    """Titled articles per country token, count ascending. An article counts
    in full for each of its countries; spellings are not merged."""
    return (
        country_tokens(articles)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy("n_articles", "country")
    )


def articles_per_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_per_country(_articles(spark, data_dir))


ARTICLES_PER_COUNTRY_SQL = f"""
SELECT country, count(*)::BIGINT AS n_articles
FROM (SELECT unnest({q.tokens('countries')}) AS country FROM articles WHERE {q.titled()})
GROUP BY country ORDER BY n_articles, country
"""


def articles_per_country_year(articles: DataFrame) -> DataFrame:
    """Titled articles per (country token, year); rows without a year drop."""
    return (
        country_tokens(articles, int_text("year").alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )


def articles_per_country_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_per_country_year(_articles(spark, data_dir))


ARTICLES_PER_COUNTRY_YEAR_SQL = f"""
SELECT country, year, count(*)::BIGINT AS n_articles
FROM (SELECT {q.int_text('year')} AS year, unnest({q.tokens('countries')}) AS country
      FROM articles WHERE {q.titled()})
WHERE year IS NOT NULL
GROUP BY country, year
"""


# -- publisher, type and access ---------------------------------------------

def articles_per_publisher_year(articles: DataFrame) -> DataFrame:
    """Titled articles per (publisher, year). The hot publisher is absorbed
    by the partial aggregate before the shuffle."""
    return (
        titled_with_year(articles, "publisher")
        .where(F.col("publisher").isNotNull() & (F.col("publisher") != ""))
        .groupBy("publisher", "year")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )


def articles_per_publisher_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_per_publisher_year(_articles(spark, data_dir))


ARTICLES_PER_PUBLISHER_YEAR_SQL = f"""
SELECT publisher, year, count(*)::BIGINT AS n_articles
FROM (SELECT publisher, {q.int_text('year')} AS year FROM articles WHERE {q.titled()})
WHERE year IS NOT NULL AND publisher IS NOT NULL AND publisher <> ''
GROUP BY publisher, year
"""


def articles_per_type(articles: DataFrame) -> DataFrame:
    """Titled articles per stored document type; '' and NULL are one group."""
    return (
        articles.where(is_titled("title"))
        .select(F.nullif(F.col("type"), F.lit("")).alias("type"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy(F.col("n_articles").desc(), F.col("type").asc_nulls_last())
    )


def articles_per_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_per_type(_articles(spark, data_dir))


ARTICLES_PER_TYPE_SQL = f"""
SELECT nullif(type, '') AS type, count(*)::BIGINT AS n_articles
FROM articles WHERE {q.titled()}
GROUP BY 1 ORDER BY n_articles DESC, type NULLS LAST
"""


def open_access_share_by_year(articles: DataFrame) -> DataFrame:
    """Per year: titled articles, how many are marked open access, and the share."""
    is_open = F.lower(ws_trim("access")) == "open access"
    return (
        titled_with_year(articles, F.coalesce(is_open, F.lit(False)).alias("is_open"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_articles"),
            F.sum(F.col("is_open").cast("long")).alias("n_open"),
        )
        .withColumn("open_share", F.col("n_open").cast("double") / F.col("n_articles"))
    )


def open_access_share_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_access_share_by_year(_articles(spark, data_dir))


OPEN_ACCESS_SHARE_BY_YEAR_SQL = f"""
SELECT year, count(*)::BIGINT AS n_articles, sum(is_open::INTEGER)::BIGINT AS n_open,
       sum(is_open::INTEGER)::DOUBLE / count(*) AS open_share
FROM (SELECT {q.int_text('year')} AS year,
             coalesce(lower({q.trim_ws('access')}) = 'open access', false) AS is_open
      FROM articles WHERE {q.titled()})
WHERE year IS NOT NULL
GROUP BY year
"""


# -- people and places -------------------------------------------------------

def author_article_counts(articles: DataFrame) -> DataFrame:
    """Titled articles per author name with first and last publication year."""
    return (
        articles.where(is_titled("title"))
        .select(int_text("year").alias("year"), F.explode(token_set("authors")).alias("author"))
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("n_articles"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def author_article_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_article_counts(_articles(spark, data_dir))


AUTHOR_ARTICLE_COUNTS_SQL = f"""
SELECT author, count(*)::BIGINT AS n_articles, min(year) AS first_year, max(year) AS last_year
FROM (SELECT {q.int_text('year')} AS year, unnest({q.token_set('authors')}) AS author
      FROM articles WHERE {q.titled()})
GROUP BY author
"""


def university_article_counts(articles: DataFrame) -> DataFrame:
    """Titled articles per university token; a row counts once per token."""
    return (
        articles.where(is_titled("title"))
        .select(F.explode(token_set("universities")).alias("university"))
        .groupBy("university")
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy(F.col("n_articles").desc(), "university")
    )


def university_article_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return university_article_counts(_articles(spark, data_dir))


UNIVERSITY_ARTICLE_COUNTS_SQL = f"""
SELECT university, count(*)::BIGINT AS n_articles
FROM (SELECT unnest({q.token_set('universities')}) AS university FROM articles WHERE {q.titled()})
GROUP BY university ORDER BY n_articles DESC, university
"""


def unordered_pairs(sorted_distinct):
    """Every pair (a, b) with a before b in a sorted distinct array, as an
    array of structs. Pairs are formed inside one row's own list only."""
    return F.flatten(
        F.transform(
            sorted_distinct,
            lambda x, i: F.transform(
                F.slice(sorted_distinct, i + 2, F.greatest(F.size(sorted_distinct) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )


def country_collaboration_pairs(articles: DataFrame) -> DataFrame:
    """Titled articles per unordered pair of distinct country tokens."""
    pairs = (
        articles.where(is_titled("title"))
        .select(token_set("countries").alias("cs"))
        .where(F.size("cs") >= 2)
        .select(F.explode(unordered_pairs(F.col("cs"))).alias("p"))
    )
    return (
        pairs.select(F.col("p.a").alias("country_a"), F.col("p.b").alias("country_b"))
        .groupBy("country_a", "country_b")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )


def country_collaboration_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_collaboration_pairs(_articles(spark, data_dir))


COUNTRY_COLLABORATION_PAIRS_SQL = f"""
WITH c AS (SELECT {q.token_set('countries')} AS cs FROM articles WHERE {q.titled()}),
t AS (SELECT cs, unnest(range(1, len(cs) + 1)) AS i FROM c WHERE len(cs) >= 2),
p AS (SELECT cs[i] AS country_a, unnest(cs[i + 1:]) AS country_b FROM t)
SELECT country_a, country_b, count(*)::BIGINT AS n_articles FROM p GROUP BY 1, 2
"""
