"""Dense, ordered surrogate keys without a single-task global sort.

Rows are range-partitioned and sorted in key order and written as Parquet, with
their place in their partition, to the shared checkpoint folder once, so the
places are fixed even if a task reruns. Readers of one group skip the others. The ids are these places, shifted by the row
counts of the earlier partitions of the same group. Only the per
(partition, group) counts, one small row each, meet in a single window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibliospark.sources.tables import run_dir


def number_in_order(
    df: DataFrame,
    order: list[Column],
    group_col: str | None = None,
    base: DataFrame | None = None,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add `id_col` = base + 1, 2, ... in `order`, restarting per `group_col`.

    `base`, when given, holds (group_col, _base) with the largest id already
    used by each group (missing groups start from 0). `order` must be a
    total order within a group; the group itself leads the range order.
    """
    if group_col is None:
        df = df.withColumn("_g", F.lit(0))
        if base is not None:
            base = base.withColumn("_g", F.lit(0))
        return number_in_order(df, order, "_g", base, id_col, partitions).drop("_g")
    keys = [F.col(group_col), *order]
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    placed = df.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    path = run_dir(df.sparkSession, "numbered")
    placed.write.parquet(path)
    staged = df.sparkSession.read.schema(placed.schema).parquet(path).withColumn(
        "_pid", F.shiftright("_at", 33))  # the partition is in the upper bits
    counts = staged.groupBy("_pid", group_col).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_at").alias("_first"))
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", group_col, (F.coalesce(F.sum("_cnt").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_off"))
    if base is not None:
        offsets = (
            offsets.join(base, group_col, "left")
            .withColumn("_off", F.col("_off") + F.coalesce("_base", F.lit(0)))
            .drop("_base")
        )
    # offsets hold one row per (range partition, group): small by construction
    return (
        staged.join(F.broadcast(offsets), ["_pid", group_col])
        .withColumn(id_col, (F.col("_off") + F.col("_at")).cast("long"))
        .drop("_pid", "_at", "_off")
    )
