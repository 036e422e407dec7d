"""Typing, validating and de-duplicating the stored collections.

All jobs here are single-pass column transformations, except the copy
finder, which groups rows by their whole content; the grouping key is a
content hash so the shuffle moves small keys, and copies are counted with a
partial aggregate before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import (
    SJR_TYPE,
    digits_only,
    empty_if_null,
    int_text,
    is_blank,
    null_if_empty,
    sjr_score,
    split_tokens,
    token_set,
    ws_trim,
)
from bibliospark.operators.stable_ids import content_hash
from bibliospark.plans import sqltext as q
from bibliospark.sources.tables import TABLE_SCHEMAS, read_table, run_dir, shared_dir

TYPED_ARTICLES_SCHEMA = (
    "id string, title string, abstract string, type string, access string, date_text string, "
    "year int, month int, month_name string, day int, doi string, publisher string, "
    "authors array<string>, locations array<string>, universities array<string>, countries array<string>"
)
TYPED_RANKINGS_SCHEMA = (
    f"id string, source_id bigint, title string, issn string, sjr {SJR_TYPE}, quartile string, "
    "year int, categories array<string>"
)
REASONS_SCHEMA = "doc_id string, reasons array<string>"


def _names(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


# -- typing ------------------------------------------------------------------------

def normalize_articles(articles: DataFrame) -> DataFrame:
    """Typed articles: integer date parts, NULL for '', packed lists as sorted
    token sets, NULL locations as []."""
    return articles.select(
        F.col("doc_id").alias("id"),
        *[null_if_empty(c).alias(c) for c in ("title", "abstract", "type", "access", "date_text")],
        int_text("year").alias("year"),
        int_text("month").alias("month"),
        null_if_empty("month_name").alias("month_name"),
        int_text("day").alias("day"),
        null_if_empty("doi").alias("doi"),
        null_if_empty("publisher").alias("publisher"),
        token_set("authors").alias("authors"),
        empty_if_null("locations").alias("locations"),
        token_set("universities").alias("universities"),
        token_set("countries").alias("countries"),
    )


def normalize_articles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed articles partitioned by year; return the written table.

    Rows are brought together by year before the write, large years in several
    tasks and small ones in a common task, so no year gets a file from every
    task; sorted by year, a task keeps one open file at a time."""
    out = out_dir or run_dir(spark, "typed_articles")
    typed = normalize_articles(read_table(spark, data_dir, "articles"))
    typed.hint("rebalance", "year").sortWithinPartitions("year").write.mode("overwrite").partitionBy("year").parquet(out)
    return spark.read.schema(TYPED_ARTICLES_SCHEMA).parquet(out).select(*_names(TYPED_ARTICLES_SCHEMA))


NORMALIZE_ARTICLES_SQL = f"""
SELECT doc_id AS id, nullif(title, '') AS title, nullif(abstract, '') AS abstract,
       nullif(type, '') AS type, nullif(access, '') AS access, nullif(date_text, '') AS date_text,
       {q.int_text('year')} AS year, {q.int_text('month')} AS month, nullif(month_name, '') AS month_name,
       {q.int_text('day')} AS day, nullif(doi, '') AS doi, nullif(publisher, '') AS publisher,
       {q.token_set('authors')} AS authors, coalesce(locations, []) AS locations,
       {q.token_set('universities')} AS universities, {q.token_set('countries')} AS countries
FROM articles
"""


def normalize_rankings(rankings: DataFrame) -> DataFrame:
    """Typed rank records: exact decimal SJR from decimal-comma text, integer
    year, '' as NULL, categories as an ordered token list."""
    return rankings.select(
        F.col("doc_id").alias("id"),
        "source_id",
        null_if_empty("title").alias("title"),
        null_if_empty("issn").alias("issn"),
        sjr_score().alias("sjr"),
        null_if_empty("quartile").alias("quartile"),
        int_text("year", signed=False).alias("year"),
        empty_if_null(split_tokens("categories")).alias("categories"),
    )


def normalize_rankings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "typed_rankings")
    normalize_rankings(read_table(spark, data_dir, "rankings")).write.mode("overwrite").parquet(out)
    return spark.read.schema(TYPED_RANKINGS_SCHEMA).parquet(out)


NORMALIZE_RANKINGS_SQL = f"""
SELECT doc_id AS id, source_id, nullif(title, '') AS title, nullif(issn, '') AS issn,
       {q.sjr()} AS sjr, nullif(quartile, '') AS quartile, {q.int_text('year', signed=False)} AS year,
       coalesce({q.tokens('categories')}, []) AS categories
FROM rankings
"""


# -- validation -------------------------------------------------------------------

def _reasons(*named_conditions) -> F.Column:
    """Names of the conditions that hold, in the order given (alphabetical)."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in named_conditions])
    return F.filter(arr, lambda x: x.isNotNull())


def article_reasons(articles: DataFrame) -> DataFrame:
    """Every article with the list of reasons it is invalid (maybe empty)."""
    y = ws_trim("year")
    year_num = F.when(digits_only("year"), y.try_cast("double"))
    reasons = _reasons(
        ("bad_year", (y != "") & (~digits_only("year") | (year_num < 1900) | (year_num > 2100))),
        ("no_authors", F.size(token_set("authors")) == 0),
        ("no_title", is_blank("title")),
        ("no_year", F.col("year").isNull() | (y == "")),
    )
    return articles.withColumn("reasons", reasons)


def split_valid(df: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write rows without reasons to the clean table and the rest, with their
    reasons, to the quarantine; returns the quarantine. `df` is read twice,
    the second time only the columns that the reasons need."""
    df.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    bad = df.where(F.size("reasons") > 0).select("doc_id", "reasons")
    bad.write.mode("overwrite").parquet(quarantine_path)
    return bad.sparkSession.read.schema(REASONS_SCHEMA).parquet(quarantine_path)


def quarantine_invalid_articles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "article_validation")
    checked = article_reasons(read_table(spark, data_dir, "articles"))
    return split_valid(checked, os.path.join(out, "clean"), os.path.join(out, "quarantine"))


QUARANTINE_INVALID_ARTICLES_SQL = f"""
WITH t AS (SELECT doc_id, {q.trim_ws('year')} AS y, year, title, authors FROM articles),
r AS (SELECT doc_id, list_filter([
        CASE WHEN y <> '' AND (NOT regexp_full_match(y, '[0-9]+') OR TRY_CAST(y AS DOUBLE) < 1900
                               OR TRY_CAST(y AS DOUBLE) > 2100) THEN 'bad_year' END,
        CASE WHEN len({q.token_set('authors')}) = 0 THEN 'no_authors' END,
        CASE WHEN title IS NULL OR {q.trim_ws('title')} = '' THEN 'no_title' END,
        CASE WHEN year IS NULL OR y = '' THEN 'no_year' END], lambda x: x IS NOT NULL) AS reasons
      FROM t)
SELECT doc_id, reasons FROM r WHERE len(reasons) > 0
"""


def ranking_reasons(rankings: DataFrame) -> DataFrame:
    """Every rank record with the list of reasons it is invalid (maybe empty)."""
    reasons = _reasons(
        ("bad_quartile", ~F.coalesce(ws_trim("quartile").isin("Q1", "Q2", "Q3", "Q4"), F.lit(False))),
        ("bad_sjr", sjr_score().isNull()),
        ("bad_year", ~F.coalesce(digits_only("year"), F.lit(False))),
        ("no_source_id", F.col("source_id").isNull()),
        ("no_title", is_blank("title")),
    )
    return rankings.withColumn("reasons", reasons)


def validate_rankings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "ranking_validation")
    checked = ranking_reasons(read_table(spark, data_dir, "rankings"))
    return split_valid(checked, os.path.join(out, "clean"), os.path.join(out, "quarantine"))


VALIDATE_RANKINGS_SQL = f"""
WITH r AS (SELECT doc_id, list_filter([
        CASE WHEN NOT coalesce({q.trim_ws('quartile')} IN ('Q1','Q2','Q3','Q4'), false) THEN 'bad_quartile' END,
        CASE WHEN {q.sjr()} IS NULL THEN 'bad_sjr' END,
        CASE WHEN NOT coalesce(regexp_full_match({q.trim_ws('year')}, '[0-9]+'), false) THEN 'bad_year' END,
        CASE WHEN source_id IS NULL THEN 'no_source_id' END,
        CASE WHEN title IS NULL OR {q.trim_ws('title')} = '' THEN 'no_title' END], lambda x: x IS NOT NULL) AS reasons
      FROM rankings)
SELECT doc_id, reasons FROM r WHERE len(reasons) > 0
"""


# -- copies -----------------------------------------------------------------------

def copy_groups(articles: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per distinct content (every column but the id): first id, copies, ids.

    Equality is exact, NULL equal to NULL, lists element by element; it is
    decided on a SHA-256 of the content rendered as JSON.
    """
    content = [c for c in articles.columns if c != id_col]
    return articles.groupBy(content_hash(articles, content).alias("_h")).agg(
        F.min(id_col).alias("first_doc_id"),
        F.count(F.lit(1)).alias("n_copies"),
        F.array_sort(F.collect_list(id_col)).alias("doc_ids"),
    )


def duplicate_documents(articles: DataFrame) -> DataFrame:
    """Groups of two or more documents identical except for their id."""
    return copy_groups(articles).where(F.col("n_copies") >= 2).select("first_doc_id", "n_copies", "doc_ids")


def duplicate_documents_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find copies and write the collection keeping one document per group
    (the one with the smallest id); returns the groups of copies."""
    out = out_dir or run_dir(spark, "deduplicated_articles")
    articles = read_table(spark, data_dir, "articles")
    shared_dir(spark)
    groups = duplicate_documents(articles).checkpoint()
    copies = groups.select(F.explode("doc_ids").alias("doc_id"), "first_doc_id").where("doc_id != first_doc_id")
    articles.join(copies, "doc_id", "left_anti").write.mode("overwrite").parquet(out)
    return groups


_CONTENT_COLS = [c.strip().split(" ")[0] for c in TABLE_SCHEMAS["articles"].split(",") if not c.strip().startswith("doc_id")]

DUPLICATE_DOCUMENTS_SQL = f"""
SELECT min(doc_id) AS first_doc_id, count(*)::BIGINT AS n_copies, list_sort(list(doc_id)) AS doc_ids
FROM articles
GROUP BY {", ".join(_CONTENT_COLS)}
HAVING count(*) >= 2
"""
