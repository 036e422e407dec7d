"""Reading the stored tables and locating the job's shared output folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Stored layouts of the input tables, as the crawler and loaders keep them.
TABLE_SCHEMAS = {
    "articles": (
        "doc_id string, title string, abstract string, type string, access string, "
        "date_text string, year string, month string, month_name string, day string, "
        "doi string, publisher string, authors string, locations array<string>, "
        "universities string, countries string"
    ),
    "rankings": (
        "doc_id string, source_id bigint, title string, issn string, sjr string, "
        "quartile string, year string, categories string"
    ),
    "web_pages": (
        "page_id bigint, url string, site string, kind string, fetched_at timestamp, "
        "status int, html string"
    ),
    "url_lists": "list_name string, pos int, url string",
    "acm_raw": (
        "title string, abstract string, type string, access string, date string, "
        "doi string, publisher string, authors array<string>, locations array<string>"
    ),
    "sd_raw": (
        "title string, abstract string, type string, access string, date string, "
        "doi string, publisher string, authors array<string>, locations array<string>"
    ),
    "ieee_raw": (
        "title string, abstract string, type string, date array<string>, year string, "
        "month int, month_name string, day string, doi string, publisher string, "
        "authors array<string>, locations array<string>, countries array<string>"
    ),
    "country_codes": "iso_alpha3 string, name string, aliases array<string>",
}


def table_path(data_dir: str, name: str, format: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{format}")


def read_table(spark: SparkSession, data_dir: str, name: str, format: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one stored table with its fixed schema, from files of any format
    that Spark reads, named after it; Parquet projections and filters above
    this read are pushed into the scan by Catalyst."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.format(format).options(**(options or {}))
    return (reader.schema(schema) if schema else reader).load(table_path(data_dir, name, format))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the session's spark.checkpoint.dir; jobs refuse to run without it
    rather than fall back to a folder that only one machine can see.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, inside the shared folder."""
    return os.path.join(shared_dir(spark), "bibliospark-runs", f"{job}-{uuid.uuid4().hex[:12]}")
