"""Articles with the rank that their journal held in the year of publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import collapse_ws, int_text, sjr_score
from bibliospark.plans import sqltext as q
from bibliospark.sources.tables import read_table, shared_dir

QUARTILES = ["Q1", "Q2", "Q3", "Q4"]


def _journal(name: str):
    """Journal names are equal whatever their case and white space."""
    return F.nullif(F.lower(collapse_ws(name)), F.lit(""))


def journal_year_ranks(rankings: DataFrame) -> DataFrame:
    """The best quartile and the highest score per journal name and year."""
    return (
        rankings.select(_journal("title").alias("journal"), int_text("year", signed=False).alias("year"),
                        F.when(F.col("quartile").isin(QUARTILES), F.col("quartile")).alias("quartile"), sjr_score().alias("sjr"))
        .where("journal IS NOT NULL AND year IS NOT NULL")
        .groupBy("journal", "year")
        .agg(F.min("quartile").alias("best_quartile"), F.max("sjr").alias("max_sjr"))
    )


def articles_with_journal_rank(articles: DataFrame, rankings: DataFrame) -> DataFrame:
    """Every article with best_quartile and max_sjr of its journal in its year,
    NULL where no rank record has one.

    Journals are known by name. The ranks are stored before the join, so that
    Spark knows their size and can divide the articles of a large journal.
    Articles without a journal or a year look for their own doc_id after a
    space, with which no name begins; this spreads them over the tasks.
    """
    shared_dir(articles.sparkSession)
    ranks = journal_year_ranks(rankings).checkpoint()
    year = int_text("year")
    own = F.concat(F.lit(" "), F.col("doc_id"))
    keyed = articles.select("doc_id", year.alias("year"), F.when(year.isNotNull(), _journal("publisher")).alias("journal"))
    keyed = keyed.withColumns({"journal": F.coalesce("journal", own), "rank_year": F.coalesce("year", F.lit(0))})
    ranks = ranks.withColumnRenamed("year", "rank_year")
    return keyed.join(ranks, ["journal", "rank_year"], "left").select("doc_id", "year", "best_quartile", "max_sjr")


def articles_with_journal_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_with_journal_rank(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "rankings"))


def _journal_sql(name: str) -> str:
    return "nullif(lower(" + q.trim_ws(rf"regexp_replace({name}, '[\s\p{{Z}}\x{{85}}\x{{0B}}]+', ' ', 'g')") + "), '')"


ARTICLES_WITH_JOURNAL_RANK_SQL = f"""
WITH r AS (SELECT {_journal_sql('title')} AS journal, {q.int_text('year', signed=False)} AS year,
                  min(quartile) FILTER (WHERE quartile IN ('Q1', 'Q2', 'Q3', 'Q4')) AS best_quartile, max({q.sjr()}) AS max_sjr
           FROM rankings GROUP BY 1, 2),
a AS (SELECT doc_id, {q.int_text('year')} AS year, {_journal_sql('publisher')} AS journal FROM articles)
SELECT doc_id, a.year, best_quartile, max_sjr FROM a LEFT JOIN r ON a.journal = r.journal AND a.year = r.year
"""
