"""Bridge tables between the packed members of a star and single ones.

The stars hold an article's authors, its universities and a journal's
categories as one packed member each. A bridge leads from such a member to its
single authors, universities or categories, which have a dimension of their
own, so that reports can count them. Loads only insert, like those of the stars.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.plans import warehouse as wh
from bibliospark.sources.files import read_parquet_or_empty
from bibliospark.sources.tables import read_table, run_dir


@dataclass(frozen=True)
class Bridge:
    """From the packed dimension `name` to the dimension `single`."""

    name: str
    single: str
    packed: wh.Dimension

    def path(self, warehouse: str) -> str:
        return os.path.join(warehouse, f"bridge_{self.name}")

    def dimension(self) -> wh.Dimension:
        return wh.Dimension(self.single, "string", lambda: F.when(F.col("bridge") == self.name, F.col("member")))


def _bridge(name: str, single: str, dimensions: list[wh.Dimension]) -> Bridge:
    return Bridge(name, single, next(d for d in dimensions if d.name == name))


ARTICLE_BRIDGES = [_bridge("authors", "author", wh.ARTICLE_DIMENSIONS), _bridge("universities", "university", wh.ARTICLE_DIMENSIONS)]
RANKING_BRIDGES = [_bridge("categories", "category", wh.RANKING_DIMENSIONS)]
BRIDGE_SCHEMA = "id_group bigint, id_member bigint"


def load_bridges(spark: SparkSession, source: DataFrame, warehouse: str, bridges: list[Bridge]) -> int:
    """Load the packed dimensions from `source`, then the single members and
    the links of every packed member that has none; returns how many links.

    A load that stopped part way is completed by the next one: a packed member
    gets all its links in one write, after its single members."""
    wh.load_dimensions(spark, source, warehouse, [b.packed for b in bridges])
    linked = reduce(DataFrame.unionByName, [
        read_parquet_or_empty(spark, b.path(warehouse), BRIDGE_SCHEMA).select(F.lit(b.name).alias("bridge"), "id_group") for b in bridges])
    groups = wh.dimension_rows(spark, warehouse, [b.packed for b in bridges]).select(
        F.col("dimension").alias("bridge"), F.col("id").alias("id_group"), "member").join(linked, ["bridge", "id_group"], "left_anti")
    path = run_dir(spark, "bridge_members")
    groups.withColumn("member", F.explode(F.split("member", ";"))).write.parquet(path)
    members = spark.read.schema("bridge string, id_group bigint, member string").parquet(path)
    if members.isEmpty():
        return 0
    wh.load_dimensions(spark, members, warehouse, [b.dimension() for b in bridges])
    for b in bridges:
        single = b.dimension()
        ids = spark.read.schema(single.schema()).parquet(os.path.join(warehouse, single.table))
        members.where(F.col("bridge") == b.name).join(ids.withColumnRenamed(single.name, "member"), "member").select(
            "id_group", F.col(single.key).alias("id_member")).write.mode("append").parquet(b.path(warehouse))
    return members.count()


def bridge_rows(spark: SparkSession, warehouse: str, bridges: list[Bridge]) -> DataFrame:
    """All links as (bridge, id_group, id_member, member)."""
    parts = []
    for b in bridges:
        single = b.dimension()
        names = read_parquet_or_empty(spark, os.path.join(warehouse, single.table), single.schema())
        links = read_parquet_or_empty(spark, b.path(warehouse), BRIDGE_SCHEMA)
        parts.append(links.join(names, links.id_member == names[single.key]).select(
            F.lit(b.name).alias("bridge"), "id_group", "id_member", F.col(single.name).alias("member")))
    return reduce(DataFrame.unionByName, parts)


def load_star_bridges_job(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the bridges of both stars and return all their links."""
    warehouse = warehouse or run_dir(spark, "warehouse")
    load_bridges(spark, read_table(spark, data_dir, "articles").select("authors", "universities"), warehouse, ARTICLE_BRIDGES)
    load_bridges(spark, read_table(spark, data_dir, "rankings").select("categories"), warehouse, RANKING_BRIDGES)
    return bridge_rows(spark, warehouse, ARTICLE_BRIDGES + RANKING_BRIDGES)


LOAD_STAR_BRIDGES_SQL = f"""
WITH g AS (SELECT dimension AS bridge, id AS id_group, member FROM ({wh.LOAD_ARTICLE_DIMENSIONS_SQL})
           WHERE dimension IN ('authors', 'universities')
           UNION ALL
           SELECT dimension, id, member FROM ({wh.LOAD_RANKING_DIMENSIONS_SQL}) WHERE dimension = 'categories'),
m AS (SELECT bridge, id_group, unnest(string_split(member, ';')) AS member FROM g)
SELECT bridge, id_group, dense_rank() OVER (PARTITION BY bridge ORDER BY lower(member), member)::BIGINT AS id_member, member
FROM m
"""
