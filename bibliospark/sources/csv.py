"""CSV exchange formats of the warehouse loads.

All files are comma-separated with a header row, every field in '"' quotes
and inner quotes doubled; values keep their white space, and a field may
span lines. Readers take columns by position with a fixed schema, so
repeated or misspelt header names do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import SJR_TYPE, int_text, null_if_empty

FLAT_LOCATION_COLUMNS = 12
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "enforceSchema": "true", "mode": "PERMISSIVE"}

FLAT_ARTICLE_COLUMNS = (
    ["_id", "title", "abstract", "type", "access", "date", "year", "month", "month_name", "day", "doi",
     "publisher", "authors"]
    + [f"locations_{i}" for i in range(FLAT_LOCATION_COLUMNS)]
    + ["universities", "countries"]
)
FLAT_INT_COLUMNS = {"year", "month", "day"}

# The wide export: the flat columns, then 17 more; 'title' and 'doi' repeat
# earlier names in the file header and are read as title_1 and doi_1.
WIDE_EXTRA_COLUMNS = [
    ("references", "string"), ("indexation", "string"), ("latitude", "int"), ("longtitude", "int"),
    ("abstract_", "string"), ("journal_name", "string"), ("title_1", "string"), ("date_publication", "int"),
    ("impact_factor", SJR_TYPE), ("authors_country", "string"), ("citations", "int"), ("issn", "string"),
    ("downloads", "int"), ("authors_university", "string"), ("topic", "string"), ("authors_name", "string"),
    ("doi_1", "string"),
]

RANKING_CSV_HEADER = ["_id", "Sourceid", "Title", "Issn", "SJR", "SJR Best Quartile", "Year", "Categories"]


def _all_strings(names) -> str:
    return ", ".join(f"`{n}` string" for n in names)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_strings(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read CSV files by position as text columns named `names`."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(_all_strings(names)).csv(path)


# -- flat article export --------------------------------------------------------------

def flat_articles(articles: DataFrame) -> DataFrame:
    """The 27-column layout: locations spread over 12 columns, other fields
    as stored. Rows with more than 12 locations do not fit."""
    locs = [F.get(F.col("locations"), i).alias(f"locations_{i}") for i in range(FLAT_LOCATION_COLUMNS)]
    return articles.select(
        F.col("doc_id").alias("_id"), "title", "abstract", "type", "access", F.col("date_text").alias("date"),
        "year", "month", "month_name", "day", "doi", "publisher", "authors", *locs, "universities", "countries",
    )


def fitted_locations(articles: DataFrame) -> DataFrame:
    """The articles with at most 12 locations each: the last one of a longer
    list holds all that are left, joined by semicolons."""
    kept = FLAT_LOCATION_COLUMNS - 1
    rest = F.array_join(F.slice("locations", kept + 1, F.greatest(F.size("locations") - kept, F.lit(0))), ";")
    return articles.withColumn("locations", F.when(
        overflows(articles), F.concat(F.slice("locations", 1, kept), F.array(rest))).otherwise(F.col("locations")))


def overflows(articles: DataFrame):
    return F.coalesce(F.size("locations"), F.lit(0)) > FLAT_LOCATION_COLUMNS


def export_articles_csv(articles: DataFrame, path: str, rejects_path: str) -> None:
    """Write the flat CSV, and the doc_ids of rows that do not fit to a
    JSON-lines reject output, for which only ids and locations are read again."""
    write_csv(flat_articles(articles.where(~overflows(articles))), path)
    articles.where(overflows(articles)).select("doc_id").write.mode("overwrite").json(rejects_path)


def read_flat_article_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the flat export back typed: integer date parts from trimmed
    digit-only text, '' as NULL, other text unchanged."""
    raw = read_csv_strings(spark, path, FLAT_ARTICLE_COLUMNS)
    return raw.select(*[
        (int_text(c, signed=False) if c in FLAT_INT_COLUMNS else null_if_empty(c)).alias(c)
        for c in FLAT_ARTICLE_COLUMNS
    ])


# -- ranking export --------------------------------------------------------------------

def _strict_int(c: str, dtype: str = "int"):
    col = F.col(c)
    return F.when(col.rlike(r"^[0-9]+$"), col.try_cast(dtype))


def _strict_decimal_comma(c: str):
    t = F.replace(F.replace(F.col(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast(SJR_TYPE))


def read_rankings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the 8-column rank export by position: text as stored ('' as
    NULL, no trimming), an exact decimal score from decimal-comma text."""
    names = ["id", "source_id", "title", "issn", "sjr", "quartile", "year", "categories"]
    raw = read_csv_strings(spark, path, names)
    return raw.select(
        null_if_empty("id").alias("id"),
        F.col("source_id").try_cast("bigint").alias("source_id"),
        null_if_empty("title").alias("title"),
        null_if_empty("issn").alias("issn"),
        _strict_decimal_comma("sjr").alias("sjr"),
        null_if_empty("quartile").alias("quartile"),
        _strict_int("year").alias("year"),
        null_if_empty("categories").alias("categories"),
    )


# -- wide article export --------------------------------------------------------------

WIDE_ARTICLE_COLUMNS = FLAT_ARTICLE_COLUMNS + [n for n, _ in WIDE_EXTRA_COLUMNS]


def read_wide_article_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the 44-column wide export by position; the repeated title and
    doi columns become title_1 and doi_1, numbers are typed, '' is NULL."""
    raw = read_csv_strings(spark, path, WIDE_ARTICLE_COLUMNS)
    types = dict(WIDE_EXTRA_COLUMNS)
    out = []
    for c in WIDE_ARTICLE_COLUMNS:
        if c in FLAT_INT_COLUMNS or types.get(c) == "int":
            out.append(int_text(c, signed=True).alias(c))
        elif types.get(c) == SJR_TYPE:
            out.append(_strict_decimal_comma(c).alias(c))
        else:
            out.append(null_if_empty(c).alias(c))
    return raw.select(*out)
