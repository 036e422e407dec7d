"""Graph jobs over the article collection: co-author groups and clusters of
documents that describe the same article.

Links are built as stars: every article row links each of its authors to
the row's smallest author, and every document sharing a key links to the
key's smallest document. That is one edge per (row, member) — linear in
the data — instead of all pairs of a group.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import collapse_ws, is_blank, sorted_set, token_set, ws_trim
from bibliospark.operators.components import connected_components, with_component_size
from bibliospark.plans.collection import normalize_articles
from bibliospark.sources.tables import read_table, run_dir, shared_dir

MIN_TITLE_KEY_LENGTH = 20


def coauthor_components(articles: DataFrame) -> DataFrame:
    """Every author with the smallest author name of its co-authorship
    component and the component's size; all rows count, titled or not."""
    names = articles.select(token_set("authors").alias("a")).where(F.size("a") > 0)
    edges = names.select(F.element_at("a", 1).alias("src"), F.explode("a").alias("dst"))
    labels = connected_components(edges)
    return with_component_size(labels).select(
        F.col("vertex").alias("author"), "component", "component_size"
    )


def coauthor_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return coauthor_components(read_table(spark, data_dir, "articles"))


def article_keys(articles: DataFrame) -> DataFrame:
    """(doc_id, key) for the DOI key and the long normalized title key."""
    doi = F.lower(ws_trim("doi"))
    title = collapse_ws(F.lower("title"))
    keys = F.array(
        F.when(doi != "", F.concat(F.lit("doi:"), doi)),
        F.when(F.length(title) >= MIN_TITLE_KEY_LENGTH, F.concat(F.lit("title:"), title)),
    )
    return articles.select("doc_id", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("key"))


def duplicate_article_clusters(articles: DataFrame) -> DataFrame:
    """Documents linked, transitively, through a shared DOI or a shared long
    normalized title; one row per document in a cluster of two or more."""
    keyed = article_keys(articles)
    # checkpointed, so that Spark can split the documents of a frequent key
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("src")).checkpoint()
    edges = keyed.join(first, "key").select("src", F.col("doc_id").alias("dst"))
    labels = with_component_size(connected_components(edges))
    return labels.where(F.col("component_size") >= 2).select(
        F.col("vertex").alias("doc_id"), F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


def duplicate_article_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return duplicate_article_clusters(read_table(spark, data_dir, "articles"))


DATE_FIELDS = ["date_text", "year", "month", "month_name", "day"]
NAME_LISTS = ["authors", "universities", "countries"]


def merge_article_records(articles: DataFrame) -> DataFrame:
    """One full record for each article, from all documents that describe it
    (see duplicate_article_clusters); article_id is the smallest of their ids.

    Each field comes from the smallest id where it isn't missing, that is NULL,
    blank or an empty list. The date fields come together from the smallest id
    with a year, and authors, universities and countries from all documents.
    One aggregate picks all fields. Only documents in a cluster take part in it;
    the others pass by."""
    typed = normalize_articles(articles)
    clusters = duplicate_article_clusters(articles).select(F.col("doc_id").alias("id"), F.col("cluster_id").alias("article_id")).checkpoint()
    labelled = typed.join(clusters, "id", "left")

    def first_with(present, field):
        return F.min(F.when(present, F.struct("id", field)))

    fields = [c for c in typed.columns if c not in ("id", *DATE_FIELDS, *NAME_LISTS)]
    present = {c: F.size(c) > 0 if c == "locations" else ~is_blank(c) for c in fields}
    dates = F.struct(F.isnull("year").alias("undated"), "id", *DATE_FIELDS)
    merged = labelled.where("article_id IS NOT NULL").groupBy("article_id").agg(
        F.count(F.lit(1)).alias("n_documents"), *[first_with(present[c], c)[c].alias(c) for c in fields], F.min(dates).alias("dates"),
        *[sorted_set(F.flatten(F.collect_set(c))).alias(c) for c in NAME_LISTS])
    no_list = F.array().cast("array<string>")
    merged = merged.select("*", "dates.*")
    alone = labelled.where("article_id IS NULL").select(
        F.col("id").alias("article_id"), F.lit(1).cast("long").alias("n_documents"), *DATE_FIELDS, *NAME_LISTS,
        *[F.when(present[c], F.col(c)).alias(c) for c in fields])
    columns = ["article_id", "n_documents", *typed.columns[1:]]
    return merged.select(columns).unionByName(alone.select(columns)).withColumn("locations", F.coalesce("locations", no_list))


def merge_article_records_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged collection and return it."""
    shared_dir(spark)
    out = out_dir or os.path.join(run_dir(spark, "merged_articles"), "articles")
    merged = merge_article_records(read_table(spark, data_dir, "articles"))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(merged.schema).parquet(out)
