"""The journal dimension with a version for every change of the best quartile,
and the load of rank records from JSON exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.functions.text import int_text
from bibliospark.operators.as_of import lookup_as_of
from bibliospark.operators.stable_ids import ID_HEX_DIGITS
from bibliospark.plans import sqltext as q
from bibliospark.plans.cleaning import append_to_collection
from bibliospark.plans.ranking_reports import journal_rank_history
from bibliospark.sources.files import read_json_array_records
from bibliospark.sources.tables import read_table, run_dir

FIRST_YEAR, LAST_YEAR = 1900, 2199
BEGINNING, END = "1900-01-01 00:00:00", "2199-12-31 23:59:59.999"
VERSIONS_SCHEMA = "source_id bigint, version int, best_quartile string, date_from timestamp_ntz, date_to timestamp_ntz"


def _new_year(year: str):
    return F.concat(F.col(year).cast("string"), F.lit("-01-01 00:00:00")).cast("timestamp_ntz")


def journal_versions(rankings: DataFrame) -> DataFrame:
    """One row per journal and stretch of years with the same best quartile.

    Records count if their year lies in FIRST_YEAR..LAST_YEAR; a missing
    quartile is a value too. The first version is valid from BEGINNING, the
    last one until END, without gaps between them."""
    by_year = Window.partitionBy("source_id").orderBy("year")  # a journal has at most a few hundred years
    history = journal_rank_history(rankings).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    number = F.row_number().over(by_year)
    changed = (number == 1) | ~F.col("best_quartile").eqNullSafe(F.lag("best_quartile").over(by_year))
    starts = history.select("source_id", "year", "best_quartile", changed.alias("changed")).where("changed")
    start = F.when(F.col("version") == 1, F.lit(BEGINNING).cast("timestamp_ntz")).otherwise(_new_year("year"))
    return (
        starts.withColumn("version", number)
        .withColumn("date_from", start)
        .withColumn("date_to", F.coalesce(F.lead("date_from").over(by_year), F.lit(END).cast("timestamp_ntz")))
        .select("source_id", "version", "best_quartile", "date_from", "date_to")
    )


def resolve_journal_versions(rankings: DataFrame, versions: DataFrame) -> DataFrame:
    """Every rank record with the version of its journal that is valid on the
    first day of its year; without a journal or a year, or with one out of
    range, it stays with NULLs."""
    year = int_text("year", signed=False)
    records = rankings.select("doc_id", "source_id", F.when(year.between(FIRST_YEAR, LAST_YEAR), year).alias("year"))
    return lookup_as_of(records, versions, "source_id", _new_year("year"))


def resolve_journal_versions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the journal dimension with its versions, then resolve all rank records against it."""
    out = out_dir or os.path.join(run_dir(spark, "journal_versions"), "dim_journal")
    rankings = read_table(spark, data_dir, "rankings")
    journal_versions(rankings).write.mode("overwrite").parquet(out)
    return resolve_journal_versions(rankings, spark.read.schema(VERSIONS_SCHEMA).parquet(out))


_YEAR = q.int_text("year", signed=False)
RESOLVE_JOURNAL_VERSIONS_SQL = f"""
WITH records AS (
  SELECT doc_id, source_id, CASE WHEN {_YEAR} BETWEEN 1900 AND 2199 THEN {_YEAR} END AS year, quartile FROM rankings),
history AS (
  SELECT source_id, year, min(CASE WHEN quartile IN ('Q1', 'Q2', 'Q3', 'Q4') THEN quartile END) AS best_quartile
  FROM records WHERE source_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2),
starts AS (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY year) AS version
  FROM (SELECT *, row_number() OVER w AS n, lag(best_quartile) OVER w AS before
        FROM history WINDOW w AS (PARTITION BY source_id ORDER BY year))
  WHERE n = 1 OR best_quartile IS DISTINCT FROM before),
versions AS (
  SELECT source_id, version::INTEGER AS version, best_quartile,
         CASE WHEN version = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE make_timestamp(year, 1, 1, 0, 0, 0) END AS date_from,
         coalesce(make_timestamp(lead(year) OVER (PARTITION BY source_id ORDER BY year), 1, 1, 0, 0, 0),
                  TIMESTAMP '2199-12-31 23:59:59.999') AS date_to
  FROM starts)
SELECT r.doc_id, r.source_id, r.year, v.version, v.best_quartile, v.date_from, v.date_to
FROM records r LEFT JOIN versions v ON r.source_id = v.source_id
  AND make_timestamp(r.year, 1, 1, 0, 0, 0) >= v.date_from AND make_timestamp(r.year, 1, 1, 0, 0, 0) < v.date_to
"""


# -- loading rank records -------------------------------------------------------------

#: Columns of the rank collection and their keys in the JSON export.
RANKING_JSON_FIELDS = {
    "source_id": "Sourceid", "title": "Title", "issn": "Issn", "sjr": "SJR", "quartile": "SJR Best Quartile",
    "year": "Year", "categories": "Categories",
}
RANK_COLLECTION_SCHEMA = ("id string, source_id bigint, title string, issn string, sjr string, quartile string, "
                          "year string, categories string")


def ingest_rankings_json(spark: SparkSession, path: str, load: str, collection: str) -> DataFrame:
    """Append the records of JSON array files to the rank collection and return it.

    Records have no key, and equal ones are all kept. An id is made of the name
    of the `load`, the file and the record's place in it, so a load that is
    repeated, whole or after a stop, adds only what is missing."""
    schema = ", ".join(f"`{key}` {'bigint' if c == 'source_id' else 'string'}" for c, key in RANKING_JSON_FIELDS.items())
    records = read_json_array_records(spark, path, schema)
    ident = F.sha2(F.to_json(F.struct(F.lit(load).alias("load"), "file", "place")), 256)
    batch = records.select(F.substring(ident, 1, ID_HEX_DIGITS).alias("id"),
                           *[F.col(f"`{key}`").alias(c) for c, key in RANKING_JSON_FIELDS.items()])
    append_to_collection(spark, batch, collection, RANK_COLLECTION_SCHEMA)
    return spark.read.schema(RANK_COLLECTION_SCHEMA).parquet(collection)
