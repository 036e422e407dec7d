"""Reports over the journal rank records: years, quartiles, subject categories
and SJR scores.

Category mentions are skewed (one name sits in about a third of the rows), so
every report aggregates partially before its shuffle, and the one ranking
report that needs per-group ordering (top journals) trims each group in a
salted first pass before the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.functions.text import int_text, is_titled, sjr_score, split_tokens
from bibliospark.operators.topk import top_k_per_group
from bibliospark.plans import sqltext as q
from bibliospark.sources.tables import read_table

# The categories the project's bar chart compares by default.
DEFAULT_CATEGORIES = [
    "Marketing (Q1)",
    "Computer Networks and Communications (Q1)",
    "Information Systems (Q1)",
]
# The category whose yearly trend the project charts by default.
DEFAULT_TREND_CATEGORY = "Immunology (Q1)"

QUARTILE_SUFFIX = r" \((Q[1-4])\)$"


def _rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rankings")


def category_tokens(rankings: DataFrame, *cols) -> DataFrame:
    """One row per (record, category token), the '(Qn)' suffix kept."""
    return rankings.select(*cols, F.explode(split_tokens("categories")).alias("category"))


# -- years ---------------------------------------------------------------------

def rankings_per_year(rankings: DataFrame) -> DataFrame:
    """Titled rank records per year, ascending, rows without a year dropped."""
    return (
        rankings.where(is_titled("title"))
        .select(int_text("year").alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy("year")
    )


def rankings_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings_per_year(_rankings(spark, data_dir))


RANKINGS_PER_YEAR_SQL = f"""
SELECT year, count(*)::BIGINT AS n_articles
FROM (SELECT {q.int_text('year')} AS year FROM rankings WHERE {q.titled()})
WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""


# -- quartiles ------------------------------------------------------------------

def quartile_counts(rankings: DataFrame) -> DataFrame:
    """Titled records per stored quartile; '' and NULL form one NULL group."""
    return (
        rankings.where(is_titled("title"))
        .select(F.nullif(F.col("quartile"), F.lit("")).alias("quartile"))
        .groupBy("quartile")
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy(F.col("quartile").asc_nulls_first())
    )


def quartile_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quartile_counts(_rankings(spark, data_dir))


QUARTILE_COUNTS_SQL = f"""
SELECT nullif(quartile, '') AS quartile, count(*)::BIGINT AS n_articles
FROM rankings WHERE {q.titled()} GROUP BY 1 ORDER BY quartile NULLS FIRST
"""


def quartile_share(rankings: DataFrame) -> DataFrame:
    """Quartile groups with their percent of all titled records, one decimal,
    halves rounded away from zero in exact integer arithmetic. The window
    runs over the handful of aggregated groups, not over the records."""
    counts = quartile_counts(rankings)
    total = F.sum("n_articles").over(Window.partitionBy())
    tenths = F.floor((F.col("n_articles") * 2000 + total) / (total * 2))
    return counts.select(
        "quartile", "n_articles", (tenths.cast("double") / 10).alias("pct")
    ).orderBy(F.col("quartile").asc_nulls_first())


def quartile_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quartile_share(_rankings(spark, data_dir))


QUARTILE_SHARE_SQL = f"""
WITH c AS (SELECT nullif(quartile, '') AS quartile, count(*)::BIGINT AS n_articles
           FROM rankings WHERE {q.titled()} GROUP BY 1),
t AS (SELECT sum(n_articles)::BIGINT AS total FROM c)
SELECT quartile, n_articles, ((2000 * n_articles + total) // (2 * total))::DOUBLE / 10 AS pct
FROM c, t ORDER BY quartile NULLS FIRST
"""


def sjr_stats_by_quartile(rankings: DataFrame) -> DataFrame:
    """Per quartile group: records, scored records, min, max and mean SJR."""
    return (
        rankings.select(
            F.nullif(F.col("quartile"), F.lit("")).alias("quartile"), sjr_score().alias("sjr")
        )
        .groupBy("quartile")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("sjr").alias("n_scored"),
            F.min("sjr").alias("min_sjr"),
            F.max("sjr").alias("max_sjr"),
            F.avg("sjr").cast("double").alias("avg_sjr"),
        )
    )


def sjr_stats_by_quartile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sjr_stats_by_quartile(_rankings(spark, data_dir))


SJR_STATS_BY_QUARTILE_SQL = f"""
SELECT quartile, count(*)::BIGINT AS n_rows, count(sjr)::BIGINT AS n_scored,
       min(sjr) AS min_sjr, max(sjr) AS max_sjr, avg(sjr)::DOUBLE AS avg_sjr
FROM (SELECT nullif(quartile, '') AS quartile, {q.sjr()} AS sjr FROM rankings)
GROUP BY quartile
"""


# -- categories -------------------------------------------------------------------

def distinct_categories(rankings: DataFrame) -> DataFrame:
    """Distinct category tokens of titled records, suffix included."""
    return category_tokens(rankings.where(is_titled("title"))).distinct()


def distinct_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_categories(_rankings(spark, data_dir))


DISTINCT_CATEGORIES_SQL = f"""
SELECT DISTINCT unnest({q.tokens('categories')}) AS category FROM rankings WHERE {q.titled()}
"""


def selected_category_counts(rankings: DataFrame, categories=None) -> DataFrame:
    """Token occurrences of the listed categories over all records (no title
    filter), most frequent first; a category that never occurs has no row."""
    values = list(categories or DEFAULT_CATEGORIES)
    return (
        category_tokens(rankings)
        .where(F.col("category").isin(values))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy(F.col("n_articles").desc(), "category")
    )


def selected_category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return selected_category_counts(_rankings(spark, data_dir))


SELECTED_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*)::BIGINT AS n_articles
FROM (SELECT unnest({q.tokens('categories')}) AS category FROM rankings)
WHERE category IN ({", ".join("'" + c + "'" for c in DEFAULT_CATEGORIES)})
GROUP BY category ORDER BY n_articles DESC, category
"""


def category_trend(rankings: DataFrame, text: str = DEFAULT_TREND_CATEGORY, exact: bool = False) -> DataFrame:
    """Titled records per year whose category text contains `text` as a
    substring or, if `exact`, as one whole category; a record counts once and
    an unreadable year is its own group."""
    named = F.array_contains(split_tokens("categories"), text) if exact else F.col("categories").contains(text)
    return (
        rankings.where(is_titled("title") & named)
        .select(int_text("year", signed=False).alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def category_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_trend(_rankings(spark, data_dir))


CATEGORY_TREND_SQL = f"""
SELECT {q.int_text('year', signed=False)} AS year, count(*)::BIGINT AS n_articles
FROM rankings WHERE {q.titled()} AND contains(categories, '{DEFAULT_TREND_CATEGORY}')
GROUP BY 1 ORDER BY year NULLS FIRST
"""


def _titled_categories(rankings: DataFrame) -> DataFrame:
    return category_tokens(rankings.where(is_titled("title")), int_text("year", signed=False).alias("year"))


def category_year_counts(rankings: DataFrame) -> DataFrame:
    """Titled records per (category token, year), NULL year kept."""
    return (
        _titled_categories(rankings)
        .groupBy("category", "year")
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy(F.col("year").asc_nulls_first(), "category")
    )


def category_year_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_year_counts(_rankings(spark, data_dir))


CATEGORY_YEAR_COUNTS_SQL = f"""
SELECT category, year, count(*)::BIGINT AS n_articles
FROM (SELECT {q.int_text('year', signed=False)} AS year, unnest({q.tokens('categories')}) AS category
      FROM rankings WHERE {q.titled()})
GROUP BY category, year ORDER BY year NULLS FIRST, category
"""


def category_year_pivot(rankings: DataFrame, categories=None) -> DataFrame:
    """The stacked-bar matrix: a row per year, a column per category, cells
    as in category_year_counts; absent cells are NULL. Without a category list
    a job first finds all categories; pass the list to skip it."""
    tokens = _titled_categories(rankings)
    if categories is None:
        categories = [r.category for r in tokens.select("category").distinct().orderBy("category").collect()]
    counts = tokens.groupBy("year", "category").agg(F.count(F.lit(1)).alias("n_articles"))
    return counts.groupBy("year").pivot("category", categories).agg(F.sum("n_articles")).orderBy(F.col("year").asc_nulls_first())


def category_year_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_year_pivot(_rankings(spark, data_dir))


def category_quartile_mix(rankings: DataFrame) -> DataFrame:
    """Category tokens split into subject and quartile suffix, counted per
    (subject, quartile) over all records; a token without a suffix keeps its
    whole text and a NULL quartile."""
    suffix = F.regexp_extract("category", QUARTILE_SUFFIX, 1)
    has = F.col("category").rlike(QUARTILE_SUFFIX)
    return (
        category_tokens(rankings)
        .select(
            F.when(has, F.regexp_replace("category", QUARTILE_SUFFIX, "")).otherwise(F.col("category")).alias("category"),
            F.when(has, suffix).alias("quartile"),
        )
        .groupBy("category", "quartile")
        .agg(F.count(F.lit(1)).alias("n_tokens"))
    )


def category_quartile_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_quartile_mix(_rankings(spark, data_dir))


CATEGORY_QUARTILE_MIX_SQL = f"""
SELECT CASE WHEN m THEN regexp_replace(tok, ' \\((Q[1-4])\\)$', '') ELSE tok END AS category,
       CASE WHEN m THEN regexp_extract(tok, ' \\((Q[1-4])\\)$', 1) END AS quartile,
       count(*)::BIGINT AS n_tokens
FROM (SELECT tok, regexp_matches(tok, ' \\((Q[1-4])\\)$') AS m
      FROM (SELECT unnest({q.tokens('categories')}) AS tok FROM rankings))
GROUP BY 1, 2
"""


# -- journals -----------------------------------------------------------------------

def journal_rank_history(rankings: DataFrame) -> DataFrame:
    """Per (journal, year): records, best quartile, highest SJR and a title."""
    quart = F.when(F.col("quartile").isin("Q1", "Q2", "Q3", "Q4"), F.col("quartile"))
    return (
        rankings.where(F.col("source_id").isNotNull())
        .select(
            "source_id",
            int_text("year", signed=False).alias("year"),
            quart.alias("q"),
            sjr_score().alias("sjr"),
            F.nullif(F.col("title"), F.lit("")).alias("title"),
        )
        .where(F.col("year").isNotNull())
        .groupBy("source_id", "year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("q").alias("best_quartile"),
            F.max("sjr").alias("max_sjr"),
            F.min("title").alias("title"),
        )
    )


def journal_rank_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_rank_history(_rankings(spark, data_dir))


JOURNAL_RANK_HISTORY_SQL = f"""
SELECT source_id, year, count(*)::BIGINT AS n_rows,
       min(CASE WHEN quartile IN ('Q1','Q2','Q3','Q4') THEN quartile END) AS best_quartile,
       max(sjr) AS max_sjr, min(nullif(title, '')) AS title
FROM (SELECT source_id, quartile, title, {q.int_text('year', signed=False)} AS year, {q.sjr()} AS sjr
      FROM rankings WHERE source_id IS NOT NULL)
WHERE year IS NOT NULL
GROUP BY source_id, year
"""


def journal_quartile_changes(rankings: DataFrame) -> DataFrame:
    """Journals whose best quartile differs from the one of the year before;
    years without a quartile have no change into or out of them."""
    by_year = Window.partitionBy("source_id").orderBy("year")  # a journal has few years
    return (
        journal_rank_history(rankings)
        .where(F.col("best_quartile").isNotNull())
        .select(
            "source_id", "year", F.lag("best_quartile").over(by_year).alias("previous_quartile"),
            F.col("best_quartile").alias("quartile"), F.lag("year").over(by_year).alias("_before"),
        )
        .where("_before = year - 1 AND previous_quartile != quartile")
        .drop("_before")
    )


def journal_quartile_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_quartile_changes(_rankings(spark, data_dir))


JOURNAL_QUARTILE_CHANGES_SQL = f"""
WITH h AS ({JOURNAL_RANK_HISTORY_SQL})
SELECT b.source_id, b.year, a.best_quartile AS previous_quartile, b.best_quartile AS quartile
FROM h a JOIN h b ON a.source_id = b.source_id AND b.year = a.year + 1 AND a.best_quartile <> b.best_quartile
"""


def top_journals_per_category_year(rankings: DataFrame, k: int = 10) -> DataFrame:
    """For each (category, year), the k journals with the highest SJR score.

    A journal's score is its best SJR in that category and year (a partial
    aggregate), and the ranking runs in two passes: journals are first cut
    to k per (category, year, salt), so a category present in a third of the
    rows never sorts in one task.
    """
    per_journal = (
        rankings.select(
            "source_id",
            int_text("year", signed=False).alias("year"),
            sjr_score().alias("sjr"),
            F.explode(split_tokens("categories")).alias("token"),
        )
        .where(F.col("source_id").isNotNull() & F.col("year").isNotNull() & F.col("sjr").isNotNull())
        .select(
            F.regexp_replace("token", QUARTILE_SUFFIX, "").alias("category"),
            "year",
            "source_id",
            "sjr",
        )
        .groupBy("category", "year", "source_id")
        .agg(F.max("sjr").alias("sjr"))
    )
    ranked = top_k_per_group(
        per_journal,
        keys=["category", "year"],
        order=[F.col("sjr").desc(), F.col("source_id").asc()],
        k=k,
        salt_col="source_id",
    )
    return ranked.select("category", "year", "rank", "source_id", "sjr")


def top_journals_per_category_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_journals_per_category_year(_rankings(spark, data_dir))


TOP_JOURNALS_PER_CATEGORY_YEAR_SQL = f"""
WITH t AS (
  SELECT source_id, {q.int_text('year', signed=False)} AS year, {q.sjr()} AS sjr,
         unnest({q.tokens('categories')}) AS tok
  FROM rankings WHERE source_id IS NOT NULL),
j AS (
  SELECT regexp_replace(tok, ' \\((Q[1-4])\\)$', '') AS category, year, source_id, max(sjr) AS sjr
  FROM t WHERE year IS NOT NULL AND sjr IS NOT NULL GROUP BY 1, 2, 3),
r AS (
  SELECT category, year, source_id, sjr,
         row_number() OVER (PARTITION BY category, year ORDER BY sjr DESC, source_id) AS rank
  FROM j)
SELECT category, year, rank::INTEGER AS rank, source_id, sjr FROM r WHERE rank <= 10
"""
