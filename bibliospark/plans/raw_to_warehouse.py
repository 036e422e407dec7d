"""New raw records of all three sources, taken through cleaning, validation,
the article collection and the article star in one run that can be repeated."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import is_blank
from bibliospark.operators.stable_ids import with_stable_ids
from bibliospark.plans import warehouse as wh
from bibliospark.plans.cleaning import CLEANERS, COLLECTION_SCHEMA, append_to_collection, clean_all_sources
from bibliospark.sources.tables import read_table, run_dir

FIRST_YEAR, LAST_YEAR = 1900, 2100


def record_reasons():
    """Why a cleaned record is left out of the collection, in alphabetical order; empty for a valid one."""
    reasons = {
        "bad_year": ~F.col("year").between(FIRST_YEAR, LAST_YEAR),
        "no_authors": F.size("authors") == 0,
        "no_title": is_blank("title"),
        "no_year": F.col("year").isNull(),
    }
    return F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in reasons.items()]))


def packed_articles(records: DataFrame) -> DataFrame:
    """Cleaned records in the layout from which the article star is loaded."""
    return records.select(
        F.col("id").alias("doc_id"), "title", F.col("year").cast("string").alias("year"), "type", "publisher", "doi", "access", "abstract",
        *[F.array_join(c, ";").alias(c) for c in ("authors", "universities")], "source")


def load_raw_to_warehouse(spark: SparkSession, acm_raw: DataFrame, sd_raw: DataFrame, ieee_raw: DataFrame, batch_id: str, out_dir: str) -> DataFrame:
    """Load one batch into the folders collection, quarantine and warehouse
    of `out_dir`, and report per source how many records came, were rejected
    and were loaded, and how many different facts they gave.

    Each record has an id that follows from the batch and its content, and
    every step adds only what its target lacks. So the same batch can be
    loaded again, whole or after a stop at any point."""
    records = with_stable_ids(clean_all_sources(acm_raw, sd_raw, ieee_raw), batch_id)
    records = records.withColumn("reasons", record_reasons()).checkpoint()
    valid = records.where(F.size("reasons") == 0)
    append_to_collection(spark, records.where(F.size("reasons") > 0), os.path.join(out_dir, "quarantine"),
                         COLLECTION_SCHEMA + ", reasons array<string>")
    append_to_collection(spark, valid, os.path.join(out_dir, "collection"))
    articles = packed_articles(valid)
    wh.load_star(spark, articles, os.path.join(out_dir, "warehouse"), wh.ARTICLE_DIMENSIONS, "articles")

    # records give the same fact if they have the same members
    members = F.struct(*[d.member().alias(d.name) for d in wh.ARTICLE_DIMENSIONS])
    fact = F.sha2(F.to_json(members, {"ignoreNullFields": "false"}), 256)
    facts = articles.select("source", fact.alias("fact")).distinct().groupBy("source").agg(F.count(F.lit(1)).alias("n_facts"))
    counts = records.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if(F.size("reasons") > 0).alias("n_rejected"), F.count_if(F.size("reasons") == 0).alias("n_loaded"))
    sources = spark.createDataFrame([(s,) for s in CLEANERS], "source string")
    return sources.join(counts, "source", "left").join(facts, "source", "left").fillna(0)


def load_raw_to_warehouse_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = [read_table(spark, data_dir, table) for table, _ in CLEANERS.values()]
    return load_raw_to_warehouse(spark, *raw, "raw-articles", out_dir or run_dir(spark, "raw_to_warehouse"))
