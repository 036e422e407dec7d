"""Cleaning raw publisher records into one article shape, and loading them
into the article collection.

Each cleaner is a single select of built-in expressions over its raw table:
one output row per input row, no filter, no de-duplication, no shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.affiliations import (
    affiliation_countries,
    affiliation_universities,
    clean_locations,
    clean_names,
)
from bibliospark.functions.dates import citation_date, month_name, parse_date_parts
from bibliospark.functions.text import int_text, null_if_empty
from bibliospark.operators.stable_ids import with_stable_ids
from bibliospark.sources.files import parquet_exists, read_json_records, write_json_records
from bibliospark.sources.tables import read_table, run_dir, shared_dir

# The common article shape every cleaner produces.
CLEAN_COLUMNS = [
    "title", "abstract", "type", "access", "date_text", "year", "month", "month_name", "day",
    "doi", "publisher", "authors", "locations", "universities", "countries",
]
CLEAN_SCHEMA = (
    "title string, abstract string, type string, access string, date_text string, year int, "
    "month int, month_name string, day int, doi string, publisher string, authors array<string>, "
    "locations array<string>, universities array<string>, countries array<string>"
)
COLLECTION_SCHEMA = "id string, source string, " + CLEAN_SCHEMA


def _text(*names):
    return [null_if_empty(n).alias(n) for n in names]


def _affiliations(locations_col: str = "locations"):
    loc = F.col(locations_col)
    return [
        loc.alias("locations"),
        affiliation_universities(loc).alias("universities"),
        affiliation_countries(loc).alias("countries"),
    ]


def clean_acm(raw: DataFrame) -> DataFrame:
    """ACM records: the date text is parsed with the first matching layout,
    author placeholders and profile links are removed, and universities and
    countries are derived from the cleaned affiliation lines."""
    parts = parse_date_parts("date")
    step = raw.select(
        *_text("title", "abstract", "type", "access"),
        null_if_empty("date").alias("date_text"),
        parts.alias("_d"),
        *_text("doi", "publisher"),
        clean_names("authors", drop_boilerplate=True, cut_lines=True).alias("authors"),
        clean_locations("locations", drop_profile_link=True).alias("locations"),
    )
    return step.select(
        "title", "abstract", "type", "access", "date_text",
        F.col("_d.year").alias("year"), F.col("_d.month").alias("month"),
        month_name(F.col("_d.month")).alias("month_name"), F.col("_d.day").alias("day"),
        "doi", "publisher", "authors", *_affiliations(),
    )


def clean_sd(raw: DataFrame) -> DataFrame:
    """ScienceDirect records: the date comes from the citation line, the
    publisher is the journal."""
    d = citation_date("date")
    step = raw.select(
        *_text("title", "abstract", "type", "access"),
        d.alias("_d"),
        *_text("doi", "publisher"),
        clean_names("authors").alias("authors"),
        clean_locations("locations", drop_profile_link=True).alias("locations"),
    )
    return step.select(
        "title", "abstract", "type", "access",
        F.col("_d.date_text").alias("date_text"), F.col("_d.year").alias("year"),
        F.col("_d.month").alias("month"), F.col("_d.month_name").alias("month_name"),
        F.col("_d.day").alias("day"),
        "doi", "publisher", "authors", *_affiliations(),
    )


def clean_ieee(raw: DataFrame) -> DataFrame:
    """IEEE records: date parts are kept and the date text rebuilt from them;
    access is unknown; countries are derived again from the affiliations."""
    year = int_text("year", signed=False)
    day = int_text("day", signed=False)
    mname = null_if_empty("month_name")
    step = raw.select(
        *_text("title", "abstract", "type"),
        F.lit(None).cast("string").alias("access"),
        year.alias("year"), F.col("month").cast("int").alias("month"), mname.alias("month_name"),
        day.alias("day"),
        *_text("doi", "publisher"),
        clean_names("authors").alias("authors"),
        clean_locations("locations", drop_profile_link=False).alias("locations"),
    )
    date_text = F.nullif(
        F.concat_ws(" ", F.col("day").cast("string"), F.col("month_name"), F.col("year").cast("string")),
        F.lit(""),
    )
    return step.select(
        "title", "abstract", "type", "access", date_text.alias("date_text"),
        "year", "month", "month_name", "day", "doi", "publisher", "authors", *_affiliations(),
    )


CLEANERS = {"acm": ("acm_raw", clean_acm), "sd": ("sd_raw", clean_sd), "ieee": ("ieee_raw", clean_ieee)}


def _clean_job(spark: SparkSession, data_dir: str, source: str, out_dir: str | None = None) -> DataFrame:
    table, cleaner = CLEANERS[source]
    out = out_dir or run_dir(spark, f"clean_{source}")
    write_json_records(cleaner(read_table(spark, data_dir, table)), out)
    return read_json_records(spark, out, CLEAN_SCHEMA)


def clean_acm_articles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean acm_raw and save the records as JSON lines; returns what was saved."""
    return _clean_job(spark, data_dir, "acm", out_dir)


def clean_sd_articles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean sd_raw and save the records as JSON lines; returns what was saved."""
    return _clean_job(spark, data_dir, "sd", out_dir)


def clean_ieee_articles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean ieee_raw and save the records as JSON lines; returns what was saved."""
    return _clean_job(spark, data_dir, "ieee", out_dir)


# -- loading into the article collection ----------------------------------------

def clean_all_sources(acm_raw: DataFrame, sd_raw: DataFrame, ieee_raw: DataFrame) -> DataFrame:
    """The three cleaned sources concatenated, repeats kept, with `source`."""
    parts = [
        clean_acm(acm_raw).withColumn("source", F.lit("acm")),
        clean_sd(sd_raw).withColumn("source", F.lit("sd")),
        clean_ieee(ieee_raw).withColumn("source", F.lit("ieee")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", *CLEAN_COLUMNS)


def append_to_collection(spark: SparkSession, batch: DataFrame, collection: str, schema: str = COLLECTION_SCHEMA) -> int:
    """Append rows whose id the collection does not hold yet.

    Rerunning a batch, whole or after a stop part way, adds only what is
    missing: a stopped Spark write commits no files, and ids present from an
    earlier run are filtered by an anti-join. Returns the appended row count.
    """
    rows = batch.select(*[c.split(" ")[0] for c in schema.split(", ")])
    shared_dir(spark)
    if parquet_exists(spark, collection, schema):
        have = spark.read.schema(schema).parquet(collection).select("id")
        rows = rows.join(have, "id", "left_anti")
    staged = rows.checkpoint(eager=True)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(collection)
    return n


def ingest_raw_articles(
    spark: SparkSession,
    data_dir: str,
    batch_id: str = "raw-articles",
    collection: str | None = None,
) -> DataFrame:
    """Clean all three raw sources and append them to the article collection
    with ids stable for the batch; returns the collection."""
    collection = collection or os.path.join(run_dir(spark, "collection"), "articles")
    batch = clean_all_sources(
        read_table(spark, data_dir, "acm_raw"),
        read_table(spark, data_dir, "sd_raw"),
        read_table(spark, data_dir, "ieee_raw"),
    )
    append_to_collection(spark, with_stable_ids(batch, batch_id), collection)
    return spark.read.schema(COLLECTION_SCHEMA).parquet(collection)


def ingest_raw_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_raw_articles(spark, data_dir)

