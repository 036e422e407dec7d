"""File sources and sinks: JSON-lines datasets, JSON array files, Parquet
tables, and schema inference over records of differing shapes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a JSON-lines dataset (one record per line, so files split);
    NULL fields are omitted, empty lists are kept."""
    df.write.mode(mode).json(path)


def read_json_records(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read JSON lines or indented JSON array files with a fixed schema."""
    return spark.read.schema(schema).json(path)


def read_json_array_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files that each hold one JSON array of records, over any number of
    lines. Added are `file` and `place`, the record's place in its array from
    0, which together identify records that have no key.

    Such a file can't be split, so its records are read in order by one task.
    They are kept in the checkpoint folder with their running numbers, from
    which the places follow however the files are dealt to tasks.
    """
    names = spark.createDataFrame([], schema).columns
    rows = spark.read.schema(schema).option("multiLine", True).json(path).select(
        *names, F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("_at")).checkpoint()
    first = rows.groupBy("file").agg(F.min("_at").alias("_first"))
    return rows.join(first, "file").select(*names, "file", (F.col("_at") - F.col("_first")).alias("place"))


def read_url_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read saved link lists: files that each hold one JSON array of URL
    strings, in folders named list_name=<name>. One row per entry: list_name,
    pos (its place in the array, from 0) and url, unchanged. Repeats are kept;
    a list has to fit in a task's memory."""
    lists = spark.read.schema("value string, list_name string").text(path, wholetext=True)
    return lists.select("list_name", F.posexplode(F.from_json("value", "array<string>")).alias("pos", "url"))


def infer_json_schema(spark: SparkSession, path: str) -> DataFrame:
    """Infer one schema across all JSON records under `path` and report each
    top-level field with its type and whether some record lacks it.

    Spark's JSON inference runs distributed over every record and widens
    conflicting kinds (text in one file, a list in another) to string; its
    nullability is always true, so presence is counted in one more pass.
    """
    inferred = spark.read.option("samplingRatio", 1.0).json(path)
    fields = [f for f in inferred.schema.fields if f.name != "_corrupt_record"]
    if not fields:
        return spark.createDataFrame([], "field string, type string, nullable boolean")
    null_counts = inferred.agg(
        *[F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"n{i}") for i, f in enumerate(fields)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("field"),
                F.lit(f.dataType.simpleString()).alias("type"),
                (F.col(f"n{i}") > 0).alias("nullable"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return null_counts.select(F.explode(rows).alias("r")).select("r.*")


def parquet_exists(spark: SparkSession, path: str, schema: str) -> bool:
    """True when a Parquet table has been written at `path`."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at `path`, or an empty frame of `schema`."""
    if parquet_exists(spark, path, schema):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)


#: Fields of the article table, in its order, and their keys in document exports.
ARTICLE_DOCUMENT_KEYS = {
    "doc_id": "_id", "title": "Title", "abstract": "Abstract", "type": "Type", "access": "Access", "date_text": "Date",
    "year": "Year", "month": "Month", "month_name": "MonthName", "day": "Day", "doi": "DOI", "publisher": "Publisher",
    "authors": "Authors", "locations": "Locations", "universities": "Universities", "countries": "Countries",
}


def read_article_documents(spark: SparkSession, path: str, format: str = "json") -> DataFrame:
    """Read the article collection from a document export in any format that
    Spark reads and that has lists (JSON lines, ORC, Avro, Parquet), with the
    columns of the article table. A key that a document lacks, or that all
    lack, is NULL; text stays as it is."""
    schema = ", ".join(f"{key} {'array<string>' if c == 'locations' else 'string'}" for c, key in ARTICLE_DOCUMENT_KEYS.items())
    documents = spark.read.format(format).schema(schema).load(path)
    return documents.select(*[F.col(key).alias(c) for c, key in ARTICLE_DOCUMENT_KEYS.items()])
