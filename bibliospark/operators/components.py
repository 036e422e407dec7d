"""Connected components of a large graph as DataFrame joins.

Alternates the large-star and small-star edge rewrites (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) until the edge
set stops changing; every component then forms a star around its smallest
vertex, reached in O(log n) rounds.

Minimums are checkpointed before they are joined back, so the join reads two
plain shuffles and adaptive execution can split the partition of a vertex
with a huge neighbourhood. Edges go to the shared checkpoint folder every
round, which keeps lineage short; with
spark.cleaner.referenceTracking.cleanCheckpoints Spark deletes the files of
earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliospark.operators.numbering import number_in_order


def _norm(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).where(F.col("a") != F.col("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the vertex's smallest neighbour."""
    both = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                   F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    mins = (edges.select(F.inline(both)).groupBy("u").agg(F.min("v").alias("v"))
            .select(F.col("u").alias("a"), F.least("u", "v").alias("m")).checkpoint())
    return _norm(edges.join(mins, "a"), "b", "m").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    mins = edges.groupBy("b").agg(F.min("a").alias("m")).checkpoint()
    rewired = edges.join(mins, "b").select("a", "m")
    return _norm(rewired.unionByName(mins.select(F.col("b").alias("a"), "m")), "a", "m").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: the number of edges and the xor of their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _components_of_longs(edges: DataFrame) -> DataFrame:
    """(vertex, component) of every vertex with an edge to another one."""
    e = _norm(edges, "src", "dst").distinct().checkpoint()
    seen, now = None, _fingerprint(e)
    while now != seen:
        e = _small_star(_large_star(e).checkpoint()).checkpoint()
        seen, now = now, _fingerprint(e)
    star = e.select(F.col("b").alias("vertex"), F.col("a").alias("component"))
    return star.unionByName(e.select(F.col("a").alias("vertex"), F.col("a").alias("component")).distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex that appears in `edges`, where
    component is the smallest vertex of its component. A self-loop (v, v)
    adds v as a vertex of its own. Vertices that aren't integers are numbered
    in their own order first, so that the rounds compare longs."""
    edges = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    if dict(edges.dtypes)["src"] in ("bigint", "int"):
        labels = _components_of_longs(edges)
        return vertices.join(labels, "vertex", "left").select(
            "vertex", F.coalesce("component", "vertex").alias("component"))
    numbered = number_in_order(vertices, [F.col("vertex")], id_col="n").checkpoint()
    ends = (edges.where("src != dst")
            .join(numbered.select(F.col("vertex").alias("src"), F.col("n").alias("s")), "src")
            .join(numbered.select(F.col("vertex").alias("dst"), F.col("n").alias("d")), "dst"))
    labels = _components_of_longs(ends.select(F.col("s").alias("src"), F.col("d").alias("dst")))
    found = numbered.join(labels.withColumnRenamed("vertex", "n"), "n", "left").select(
        "vertex", F.coalesce("component", "n").alias("n"))
    smallest = numbered.select("n", F.col("vertex").alias("component"))
    return found.join(smallest, "n").select("vertex", "component")


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add component_size, the number of vertices sharing the component. The
    sizes are checkpointed, so that the partition of a huge component can be split."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return labels.join(sizes, "component")
