"""Stable document ids for appended batches.

An id is 24 hex digits of SHA-256 over (batch id, row content, occurrence
number among identical rows). Identical rows cannot be told apart, so each
group of copies only needs the numbers 1..n; they are produced by counting
hashes (a partial aggregate, so a group holding a third of the batch is
collapsed map-side) and regenerating its rows in chunks spread over tasks.
The same batch therefore always gets the same multiset of ids, however it
is partitioned or retried.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliospark.sources.tables import run_dir

# Copies regenerated per task when a group of identical rows is large.
COPIES_PER_CHUNK = 100_000
ID_HEX_DIGITS = 24


def content_hash(df: DataFrame, cols: list[str] | None = None):
    """SHA-256 of a row's content as canonical JSON (NULL fields included)."""
    cols = cols or df.columns
    return F.sha2(
        F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256
    )


def with_stable_ids(df: DataFrame, batch_id: str, id_col: str = "id") -> DataFrame:
    """Add `id_col` to every row of `df`; copies keep their multiplicity.

    The rows are written with their hashes once, and the hashes counted without
    the rows. Only repeated rows need numbers and are shuffled; the others get
    their ids where they are."""
    spark, cols = df.sparkSession, df.columns
    folder = run_dir(spark, "stable_ids")
    hashed = df.select(content_hash(df, cols).alias("_h"), F.struct(*cols).alias("_row"))
    hashed.write.parquet(os.path.join(folder, "rows"))
    hashed = spark.read.schema(hashed.schema).parquet(os.path.join(folder, "rows"))
    counts = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    counts.write.parquet(os.path.join(folder, "repeated"))
    repeated = spark.read.schema(counts.schema).parquet(os.path.join(folder, "repeated"))

    single = hashed.join(repeated, "_h", "left_anti").select("_h", "_row", F.lit(1).cast("long").alias("_k"))
    groups = hashed.join(repeated.select("_h"), "_h", "left_semi").groupBy("_h").agg(F.first("_row").alias("_row"))
    n_chunks = F.ceil(F.col("_n") / COPIES_PER_CHUNK)
    chunks = groups.join(repeated, "_h").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("_chunk")).repartition("_h", "_chunk")
    start = F.col("_chunk") * COPIES_PER_CHUNK + 1
    stop = F.least(F.col("_n"), (F.col("_chunk") + 1) * COPIES_PER_CHUNK)
    copies = chunks.select("_h", "_row", F.explode(F.sequence(start, stop)).alias("_k"))
    ident = F.substring(
        F.sha2(F.concat_ws("\u0001", F.lit(batch_id), F.col("_h"), F.col("_k").cast("string")), 256),
        1,
        ID_HEX_DIGITS,
    )
    return single.unionByName(copies).select(ident.alias(id_col), "_row.*")
