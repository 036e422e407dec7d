"""Resolving affiliation country spellings to ISO 3166 alpha-3 codes.

Spellings are matched once per distinct value, never per article row. An
exact match of the folded spelling with a code, name or alias wins; otherwise
the country with the shortest name that contains the spelling as whole words;
ties go to the smaller code. All these spellings of a country are listed
beforehand, so the match is an equi-join. There is no edit distance, so 'Iran'
never becomes 'Iraq'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.fold import fold
from bibliospark.functions.text import int_text, is_titled, split_tokens
from bibliospark.plans import sqltext as q
from bibliospark.plans.article_reports import articles_per_country
from bibliospark.sources.tables import read_table


# Every piece of a folded name that neither begins nor ends within a word.
_WHOLE_WORDS = r"""
flatten(transform(
    filter(sequence(1, length(name)), i -> i = 1 OR NOT substring(name, i - 1, 1) RLIKE '\\p{L}'),
    i -> transform(
        filter(sequence(i, length(name)), j -> j = length(name) OR NOT substring(name, j + 1, 1) RLIKE '\\p{L}'),
        j -> substring(name, i, j - i + 1))))
"""


def country_keys(country_codes: DataFrame) -> DataFrame:
    """Each folded spelling that names a country, with the code it stands for."""
    given = F.concat(F.array("iso_alpha3", "name"), F.coalesce("aliases", F.array().cast("array<string>")))
    exact = country_codes.select(
        F.explode(given).alias("key"), F.lit(0).alias("inexact"), F.lit(0).alias("length"), "iso_alpha3"
    ).withColumn("key", fold("key"))
    names = country_codes.select("iso_alpha3", fold("name").alias("name")).where("name != ''")
    parts = names.select(F.explode(F.expr(_WHOLE_WORDS)).alias("key"), F.lit(1), F.length("name"), "iso_alpha3")
    best = F.min(F.struct("inexact", "length", "iso_alpha3"))
    return exact.union(parts).where("key != ''").groupBy("key").agg(best.alias("best")).select("key", "best.iso_alpha3")


def resolve_spellings(df: DataFrame, spelling_col: str, country_codes: DataFrame, out_col: str = "iso_alpha3") -> DataFrame:
    """Add `out_col`, the ISO code of each row's spelling, or NULL."""
    keys = country_keys(country_codes).select(F.col("key").alias("_fold"), F.col("iso_alpha3").alias(out_col))
    return df.withColumn("_fold", fold(spelling_col)).join(keys, "_fold", "left").drop("_fold")


def country_spellings(articles: DataFrame) -> DataFrame:
    """Distinct country tokens of all articles rows."""
    return articles.select(F.explode(split_tokens("countries")).alias("spelling")).distinct()


def country_name_resolution(articles: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Every distinct country spelling with its ISO alpha-3 code or NULL."""
    return resolve_spellings(country_spellings(articles), "spelling", country_codes)


def country_name_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_name_resolution(
        read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "country_codes")
    )


def country_map_table(articles: DataFrame, country_codes: DataFrame) -> DataFrame:
    """The world-map table: per-country counts with each spelling's code.
    Two spellings of a country stay two rows; unresolved ones keep NULL."""
    counts = articles_per_country(articles)
    return (
        resolve_spellings(counts, "country", country_codes, out_col="iso_alpha")
        .orderBy("n_articles", "country")
    )


def country_map_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_map_table(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "country_codes"))


def articles_per_iso_country_year(articles: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Distinct titled articles per (ISO country, year); spellings and aliases
    of one country merge, and an article naming a country twice counts once."""
    tokens = (
        articles.where(is_titled("title"))
        .select("doc_id", int_text("year").alias("year"), F.explode(split_tokens("countries")).alias("spelling"))
        .where(F.col("year").isNotNull())
    )
    resolved = resolve_spellings(tokens.select("spelling").distinct(), "spelling", country_codes).where(
        F.col("iso_alpha3").isNotNull()
    )
    return (
        tokens.join(resolved, "spelling")
        .select("doc_id", "iso_alpha3", "year")
        .distinct()
        .groupBy("iso_alpha3", "year")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )


def articles_per_iso_country_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_per_iso_country_year(
        read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "country_codes")
    )


def publisher_country_matrix(articles: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Titled articles per publisher and ISO country. An article counts once
    for each country it names, in whatever spellings. Articles with the same
    publisher and the same list of countries are counted before their lists
    are taken apart, so only such groups are shuffled, not articles."""
    groups = (
        articles.where(is_titled("title") & is_titled("publisher"))
        .groupBy("publisher", "countries")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lists = articles.select("countries").distinct().select("countries", F.explode(split_tokens("countries")).alias("spelling"))
    codes = resolve_spellings(lists, "spelling", country_codes).where("iso_alpha3 IS NOT NULL").select("countries", "iso_alpha3")
    return (
        groups.join(codes.distinct(), "countries")
        .groupBy("publisher", "iso_alpha3")
        .agg(F.sum("n").alias("n_articles"))
    )


def publisher_country_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publisher_country_matrix(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "country_codes"))


def _fold_sql(e: str) -> str:
    return q.trim_ws(rf"regexp_replace(strip_accents(lower({e})), '[\s\p{{Z}}\x{{85}}\x{{0B}}]+', ' ', 'g')")


_RESOLVE_SQL = f"""
c AS (SELECT iso_alpha3 AS iso, {_fold_sql('name')} AS nf,
             list_transform(list_concat([iso_alpha3, name], aliases), lambda x: {_fold_sql('x')}) AS ks
      FROM country_codes),
f AS (SELECT spelling, {_fold_sql('spelling')} AS sf FROM s),
m AS (SELECT f.spelling, c.iso, list_contains(c.ks, f.sf) AS ex, length(c.nf) AS nlen
      FROM f JOIN c ON f.sf <> '' AND (list_contains(c.ks, f.sf)
           OR CASE WHEN contains(c.nf, f.sf)
                   THEN regexp_matches(c.nf, '(^|[^\\pL])\\Q' || f.sf || '\\E($|[^\\pL])') ELSE false END)),
b AS (SELECT spelling, iso, row_number() OVER (PARTITION BY spelling
             ORDER BY CASE WHEN ex THEN 0 ELSE 1 END, CASE WHEN ex THEN 0 ELSE nlen END, iso) AS r FROM m),
res AS (SELECT s.spelling, b.iso AS iso_alpha3 FROM s LEFT JOIN b ON s.spelling = b.spelling AND b.r = 1)
"""

COUNTRY_NAME_RESOLUTION_SQL = f"""
WITH s AS (SELECT DISTINCT unnest({q.tokens('countries')}) AS spelling FROM articles),
{_RESOLVE_SQL}
SELECT spelling, iso_alpha3 FROM res
"""

COUNTRY_MAP_TABLE_SQL = f"""
WITH cnt AS (SELECT country, count(*)::BIGINT AS n_articles
             FROM (SELECT unnest({q.tokens('countries')}) AS country FROM articles WHERE {q.titled()})
             GROUP BY country),
s AS (SELECT country AS spelling FROM cnt),
{_RESOLVE_SQL}
SELECT cnt.country, cnt.n_articles, res.iso_alpha3 AS iso_alpha
FROM cnt JOIN res ON cnt.country = res.spelling
ORDER BY n_articles, country
"""

ARTICLES_PER_ISO_COUNTRY_YEAR_SQL = f"""
WITH t AS (SELECT doc_id, {q.int_text('year')} AS year, unnest({q.tokens('countries')}) AS spelling
           FROM articles WHERE {q.titled()}),
s AS (SELECT DISTINCT spelling FROM t WHERE year IS NOT NULL),
{_RESOLVE_SQL}
SELECT iso_alpha3, year, count(DISTINCT doc_id)::BIGINT AS n_articles
FROM t JOIN res USING (spelling)
WHERE year IS NOT NULL AND iso_alpha3 IS NOT NULL
GROUP BY iso_alpha3, year
"""

PUBLISHER_COUNTRY_MATRIX_SQL = f"""
WITH t AS (SELECT doc_id, publisher, unnest({q.tokens('countries')}) AS spelling
           FROM articles WHERE {q.titled()} AND {q.titled('publisher')}),
s AS (SELECT DISTINCT spelling FROM t),
{_RESOLVE_SQL}
SELECT publisher, iso_alpha3, count(DISTINCT doc_id)::BIGINT AS n_articles
FROM t JOIN res USING (spelling)
WHERE iso_alpha3 IS NOT NULL
GROUP BY publisher, iso_alpha3
"""
