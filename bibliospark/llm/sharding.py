"""Divide a table into shards of a limited size by extendible hashing.

Rows go to shards by the leading bits of their key's hash. One bit after
another is added only where a shard would be too large, so a shard is named
by its bits, and a growing table splits some shards and leaves the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.staging import staged
from bibliospark.sources.tables import read_table

#: Text bytes in a shard at most.
SHARD_BYTES = 4 << 20
#: The directory looks so many bits further than shards of even size would need.
SPARE_BITS = 5
#: The same for the few rows that these bits leave together.
MORE_SPARE_BITS = 20


def _bits(c: Column, n: int) -> Column:
    """The first n bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(c, 64 - n) if n else F.lit(0).cast("long")


def _directory(leaves: DataFrame, depth: int, limit: int) -> DataFrame:
    """(prefix, leaf, bits) of every leaf in a bucket that holds at most
    `limit` bytes or a single row, where bits names the first such bucket on
    the way down. Leaves in none are left out. `leaves` has bytes and n_rows
    of each leaf, which is a hash's first `depth` bits."""
    levels = F.array(*[F.struct(F.lit(d).alias("level"), F.shiftrightunsigned("leaf", depth - d).alias("bucket"))
                       for d in range(depth + 1)])
    down = leaves.select("prefix", "leaf", "bytes", "n_rows", F.inline(levels))
    fits = (down.groupBy("prefix", "level", "bucket").agg(F.sum("bytes").alias("bytes"), F.sum("n_rows").alias("n_rows"))
            .where((F.col("bytes") <= limit) | (F.col("n_rows") == 1)).select("prefix", "level", "bucket"))
    first = (down.select("prefix", "leaf", "level", "bucket").join(fits, ["prefix", "level", "bucket"])
             .groupBy("prefix", "leaf").agg(F.min("level").alias("level")))
    bits = F.lpad(F.bin("leaf"), depth, "0") if depth else F.lit("")
    return first.select("prefix", "leaf", F.substring(bits, F.lit(1), F.col("level")).alias("bits"))


def assign_shards(rows: DataFrame, key: str, size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Add `shard`, the bits that name it, to the key and size of each row.

    No shard exceeds `limit` bytes unless a single row does, which then has a
    shard of its own. Rows with equal keys (nulls too) stay together while
    they fit; a larger group is split by the rows' places in the table, and
    a point in the shard's name marks where those bits begin. A null size
    counts as 0. Returns the columns key, n_bytes, shard and row, which holds
    all columns of the input row, so select before what a shard needs.
    """
    place = F.monotonically_increasing_id()
    open_rows = staged(rows.select(rows[key].alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"),
                                   F.struct(*[rows[c] for c in rows.columns]).alias("row"))
                       .withColumn("place", place).withColumn("prefix", F.lit("")), "shard_rows")
    done, hashed = [], F.xxhash64("key")
    while True:
        total, = open_rows.groupBy("prefix").agg(F.sum("n_bytes").alias("b")).agg(F.max("b")).first()
        if total is None:
            break
        depth = math.ceil(math.log2(max(1, total / limit))) + (MORE_SPARE_BITS if done else SPARE_BITS)
        keyed = open_rows.withColumn("leaf", _bits(hashed, depth))
        leaves = staged(keyed.groupBy("prefix", "leaf").agg(
            F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("n_rows")), "shard_leaves")
        found = staged(keyed.join(_directory(leaves, depth, limit), ["prefix", "leaf"], "left"), "shards_found")
        done.append(found.where("bits IS NOT NULL").select("key", "n_bytes", "row", F.concat("prefix", "bits").alias("shard")))
        # what is left is large against the limit, which more bits of the keys divide, or shares one key
        name = F.concat("prefix", F.lpad(F.bin("leaf"), depth, "0"), F.lit("."))
        open_rows = found.where("bits IS NULL").select("key", "n_bytes", "row", "place", name.alias("prefix"))
        hashed = F.xxhash64("key", F.lit(1)) if len(done) == 1 else F.xxhash64("key", "place", F.lit(len(done)))
    out = done[0] if done else open_rows.select("key", "n_bytes", "row", F.lit("").alias("shard"))
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(F.col("key").alias(key), "n_bytes", "shard", "row")


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by its id and the bytes of its whole text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.octet_length("text").alias("size"))
    return assign_shards(docs, "doc_id", F.col("size")).drop("row")
