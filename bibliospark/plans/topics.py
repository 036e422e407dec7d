"""Words that set a year's articles apart from the whole collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.operators.topk import top_k_per_group
from bibliospark.plans import sqltext as q
from bibliospark.plans.article_reports import titled_with_year
from bibliospark.sources.tables import read_table

LEAST_LETTERS = 4
#: Words in fewer than one of so many articles of a year are left out.
RARE = 100


def _words(text: str) -> Column:
    """Runs of letters of any script, with their combining marks, in lower case."""
    runs = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"\p{L}[\p{L}\p{M}]*+"), F.lit(0))
    letters = lambda w: F.length(F.regexp_replace(w, r"\p{M}", ""))
    return F.transform(F.filter(runs, lambda w: (F.length(w) >= LEAST_LETTERS) & (letters(w) >= LEAST_LETTERS)), F.lower)


def topic_words_per_year(articles: DataFrame, k: int = 20) -> DataFrame:
    """For each year the k words whose share of the year's titled articles is
    highest in proportion to their share of all: year, rank, word, n_articles
    (of the year) and lift, the ratio of the shares.

    An article has a word once, in title or abstract. Ranks compare exact
    fractions, by decimals that hold for words in up to three billion articles;
    equal ones go by code point. Words are counted per task before they are
    shuffled."""
    rows = titled_with_year(articles, F.array_distinct(F.concat(_words("title"), _words("abstract"))).alias("words"))
    per_year = titled_with_year(articles).groupBy("year").agg(F.count(F.lit(1)).alias("in_year"))
    sizes = per_year.withColumn("in_all", F.sum("in_year").over(Window.partitionBy()))  # one row a year
    counts = rows.select("year", F.explode("words").alias("word")).groupBy("year", "word").agg(F.count(F.lit(1)).alias("n_articles"))
    counts = counts.withColumn("total", F.sum("n_articles").over(Window.partitionBy("word"))).join(sizes, "year")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = counts.where(F.col("n_articles") * RARE >= F.col("in_year")).select(
        "year", "word", "n_articles", (exact("n_articles") / exact("total")).alias("share"),
        (F.col("n_articles") * F.col("in_all") / (F.col("in_year") * F.col("total"))).alias("lift"))
    best = top_k_per_group(scored, ["year"], [F.desc("share"), F.asc("word")], k, "word")
    return best.select("year", "rank", "word", "n_articles", "lift")


def topic_words_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_words_per_year(read_table(spark, data_dir, "articles"))


_RUNS = r"regexp_extract_all(coalesce({}, ''), '\p{{L}}[\p{{L}}\p{{M}}]*')"
TOPIC_WORDS_PER_YEAR_SQL = rf"""
WITH titled AS (
  SELECT {q.int_text('year')} AS year,
         list_distinct(list_transform(list_filter(list_concat({_RUNS.format('title')}, {_RUNS.format('abstract')}),
                       lambda w: length(regexp_replace(w, '\p{{M}}', '', 'g')) >= 4), lambda w: lower(w))) AS words
  FROM articles WHERE {q.titled()}),
years AS (SELECT year, count(*) AS in_year, sum(count(*)) OVER () AS in_all FROM titled WHERE year IS NOT NULL GROUP BY year),
counts AS (SELECT year, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY word) AS total
           FROM (SELECT year, unnest(words) AS word FROM titled WHERE year IS NOT NULL) GROUP BY year, word)
SELECT year, rank::INTEGER AS rank, word, n AS n_articles, (n * in_all)::DOUBLE / (in_year * total)::DOUBLE AS lift
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n::DOUBLE / total::DOUBLE DESC, word) AS rank
      FROM counts JOIN years USING (year) WHERE n * 100 >= in_year)
WHERE rank <= 20
"""
