"""Match author names that are written with an initial to full names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import token_set
from bibliospark.plans import sqltext as q
from bibliospark.sources.tables import read_table


def author_name_resolution(articles: DataFrame) -> DataFrame:
    """One row per author name: the full name it stands for and, for a name
    with an initial ('T. Ulrasa'), how many full names it could stand for.

    An initial is resolved only if exactly one full name has the same rest and
    begins with the same letter; case and accents count. Full names are counted
    by initial and rest before the match, so a common surname makes no pairs."""
    names = articles.select(F.explode(token_set("authors")).alias("name")).distinct()
    parts = names.select(
        "name",
        F.regexp_extract("name", r"(?U)^\S+", 0).alias("given"),
        F.regexp_extract("name", r"(?Us)^\S+\s+(.*)$", 1).alias("rest"),
    ).withColumn("initial", F.substring("given", 1, 1))
    dot = F.lit(".")
    full = parts.where((F.col("rest") != "") & ~F.contains("given", dot)).groupBy("initial", "rest").agg(
        F.count(F.lit(1)).alias("n"), F.min("name").alias("candidate"))
    is_short = (F.length("given") == 2) & F.endswith("given", dot)
    return parts.join(full, ["initial", "rest"], "left").select(
        "name",
        F.when(~is_short, F.col("name")).when(F.col("n") == 1, F.col("candidate")).alias("full_name"),
        F.when(is_short, F.coalesce("n", F.lit(0))).cast("long").alias("n_candidates"),
    )


def author_name_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_name_resolution(read_table(spark, data_dir, "articles"))


_WS = r"[\s\p{Z}\x{85}\x{0B}]"
AUTHOR_NAME_RESOLUTION_SQL = f"""
WITH names AS (SELECT DISTINCT unnest({q.tokens('authors')}) AS name FROM articles),
parts AS (SELECT name, regexp_replace(name, '(?s){_WS}.*$', '') AS given,
                 CASE WHEN regexp_matches(name, '{_WS}') THEN regexp_replace(name, '(?s)^.*?{_WS}+', '') ELSE '' END AS rest FROM names)
SELECT s.name, CASE WHEN NOT short THEN s.name WHEN n = 1 THEN candidate END AS full_name,
       CASE WHEN short THEN n END AS n_candidates
FROM (SELECT p.name, any_value(length(p.given) = 2 AND p.given LIKE '%.') AS short, count(f.name) AS n, min(f.name) AS candidate
      FROM parts p LEFT JOIN parts f
        ON p.rest = f.rest AND p.given[1] = f.given[1] AND f.rest <> '' AND NOT contains(f.given, '.')
      GROUP BY p.name) s
"""
