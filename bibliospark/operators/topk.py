"""Top-k per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def top_k_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    k: int,
    salt_col: str,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Keep the first k rows of every group by `order`, adding `rank` (1..k).

    The first pass ranks inside (keys, hash(salt_col) mod salt_buckets) and
    keeps k rows per sub-group, so a hot group is sorted by up to
    salt_buckets tasks; the second pass ranks the at most k * salt_buckets
    survivors of each group. `order` must be a total order within a group
    (end it with a unique column) for ranks to be deterministic.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
    first = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )
