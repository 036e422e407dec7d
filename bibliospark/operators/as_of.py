"""Look up the version of a dimension member that was valid at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_as_of(rows: DataFrame, versions: DataFrame, key: str, at: Column,
                 start: str = "date_from", end: str = "date_to") -> DataFrame:
    """Add the columns of the version of `key` with start <= at < end to every row.

    The versions of a member are packed into one list, so each row meets its
    member once, in an equi-join, and picks from the list; no row is paired with
    all versions. Rows without a key, a time or a valid version get NULLs. The
    lists are checkpointed, so that Spark can split the rows of a frequent key.
    """
    names = [c for c in versions.columns if c != key]
    packed = versions.groupBy(key).agg(F.collect_list(F.struct(*names)).alias("_versions")).checkpoint()
    valid = F.filter("_versions", lambda v: (v[start] <= F.col("_when")) & (F.col("_when") < v[end]))
    found = rows.withColumn("_when", at).join(packed, key, "left").withColumn("_version", F.get(valid, F.lit(0)))
    return found.select(*rows.columns, *[F.col(f"_version.{n}").alias(n) for n in names])
