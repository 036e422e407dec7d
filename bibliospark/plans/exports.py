"""Exporting the article collection as the flat CSV the warehouse loads read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bibliospark.plans import sqltext as q
from bibliospark.sources.csv import FLAT_LOCATION_COLUMNS, export_articles_csv, read_flat_article_csv
from bibliospark.sources.tables import read_table, run_dir


def export_articles_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat 27-column CSV (and the rejects that do not fit), then
    read it back typed."""
    out = out_dir or run_dir(spark, "articles_csv")
    csv_path, rejects = os.path.join(out, "articles_csv"), os.path.join(out, "rejects")
    export_articles_csv(read_table(spark, data_dir, "articles"), csv_path, rejects)
    return read_flat_article_csv(spark, csv_path)


EXPORT_ARTICLES_CSV_SQL = f"""
SELECT doc_id AS _id, nullif(title, '') AS title, nullif(abstract, '') AS abstract, nullif(type, '') AS type,
       nullif(access, '') AS access, nullif(date_text, '') AS date, {q.int_text('year', signed=False)} AS year,
       {q.int_text('month', signed=False)} AS month, nullif(month_name, '') AS month_name,
       {q.int_text('day', signed=False)} AS day, nullif(doi, '') AS doi, nullif(publisher, '') AS publisher,
       nullif(authors, '') AS authors,
       {", ".join(f"nullif(locations[{i + 1}], '') AS locations_{i}" for i in range(FLAT_LOCATION_COLUMNS))},
       nullif(universities, '') AS universities, nullif(countries, '') AS countries
FROM articles WHERE coalesce(len(locations), 0) <= {FLAT_LOCATION_COLUMNS}
"""
