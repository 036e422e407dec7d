"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is at least c lie within epsilon = sqrt(2 - 2 c) of
each other, and so do their projections on any directions at right angles.
The vectors are sorted by the cells of an epsilon-wide grid over their
leading principal directions. Intervals of this sequence are compared in
pairs, from the whole down to blocks; a pair of intervals whose bounding boxes
are over epsilon apart is dropped with all that is in it. The vectors of the
remaining pairs of blocks are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.staging import staged
from bibliospark.operators.components import connected_components
from bibliospark.operators.numbering import number_in_order
from bibliospark.sources.tables import read_table

LEAST_COSINE = 0.98
#: Principal directions that the grid and the bounding boxes span.
DIRECTIONS = 8
#: Vectors in a block.
BLOCK = 512


def _usable(vector: str) -> Column:
    """True for vectors that have a direction: not null, not zero, all components finite."""
    c = F.col(vector)
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(c, lambda x: x != 0), F.lit(False))


def _unit(lists: pa.Array, width: int) -> np.ndarray:
    """The vectors at length 1, in double precision, with zeros up to `width`."""
    sizes = np.diff(lists.offsets.to_numpy())
    x = np.zeros((len(lists), width))
    x[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def principal_directions(vectors: DataFrame, width: int, n: int) -> np.ndarray:
    """The n directions (width x n) in which the unit vectors spread most."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = np.hstack([_unit(batch.column("v"), width), np.ones((batch.num_rows, 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1), pa.int32()), pa.array(list(total))], ["row", "sums"])

    parts = vectors.select("v").mapInArrow(moments, "row int, sums array<double>")
    rows = parts.groupBy("row").agg(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).collect()  # width + 1 rows
    m = np.array([r[1:] for r in sorted(rows)])
    mean = m[-1, :-1] / m[-1, -1]
    return np.linalg.eigh(m[:-1, :-1] / m[-1, -1] - np.outer(mean, mean))[1][:, ::-1][:, :n]


def _near_blocks(boxes: DataFrame, epsilon: float) -> DataFrame:
    """(part, a, b), a <= b, of the blocks whose bounding boxes are at most
    epsilon apart, found by halving intervals of the sequence of blocks."""
    d = len(boxes.schema["low"].dataType.names)
    names = [f"_{i + 1}" for i in range(d)]
    height = int(boxes.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0]).bit_length()
    pairs = boxes.select("part", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    for level in range(height, -1, -1):
        interval = F.shiftrightunsigned("block", level).alias("interval")
        wide = boxes.groupBy("part", interval).agg(
            F.struct(*[F.min(f"low.{n}").alias(n) for n in names]).alias("low"),
            F.struct(*[F.max(f"high.{n}").alias(n) for n in names]).alias("high"))
        if level < height:
            halves = [F.struct((2 * F.col("a") + i).alias("a"), (2 * F.col("b") + j).alias("b")) for i in (0, 1) for j in (0, 1)]
            pairs = pairs.select("part", F.inline(F.array(*halves))).where("a <= b")
        side = lambda x: wide.select("part", F.col("interval").alias(x), F.col("low").alias(f"l{x}"), F.col("high").alias(f"h{x}"))
        gap = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"la.{n}") - F.col(f"hb.{n}"), F.col(f"lb.{n}") - F.col(f"ha.{n}")), 2)
                  for n in names)
        pairs = (pairs.join(side("a"), ["part", "a"]).join(side("b"), ["part", "b"])
                 .where(gap <= epsilon**2 * (1 + 1e-9)).select("part", "a", "b").checkpoint())
    return pairs


def _joined(a: pa.Array, b: pa.Array, same: bool, width: int, least: float) -> list[tuple[int, int, int]]:
    """(id, n_links, root) of the vectors in two blocks that have a link
    between these, where linked vectors lead to one root."""
    ids = np.concatenate([x.field("id").to_numpy() for x in (a, b)])
    copies = np.concatenate([x.field("n").to_numpy() for x in (a, b)])
    x, y = (_unit(s.field("v"), width) for s in (a, b))
    linked = x @ y.T >= least
    if same:
        linked = np.triu(linked, 1)
    if not linked.any():
        return []
    n, root = len(x), ids.copy()
    links = np.concatenate([linked @ copies[n:], linked.T @ copies[:n]])
    if same:  # both sides are the same vectors
        links[:n] += links[n:]
        linked, links[n:] = linked | linked.T, 0
    far = np.iinfo(np.int64).max
    while True:
        new = root.copy()
        new[:n] = np.minimum(root[:n], np.where(linked, root[n:], far).min(1))
        new[n:] = np.minimum(root[n:], np.where(linked, new[:n, None], far).min(0))
        if same:
            new[:n] = new[n:] = np.minimum(new[:n], new[n:])
        if (new == root).all():
            return [(int(i), int(k), int(r)) for i, k, r in zip(ids, links, root) if k]
        root = new


def similar_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """One row per row of `vectors` (vec_id, embedding, label): vec_id,
    n_links, component_id and kept.

    Vectors link if their labels are equal and their cosine is at least
    `least`. n_links counts the other rows linked with it, component_id is the
    smallest vec_id that links lead to, kept marks that one. Vectors that are
    null or zero or have null or non-finite components, and those without a
    label, link with nothing, as do vectors of different lengths. Equal
    vectors are compared with others once, however many they are.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    keyed = rows.withColumn("usable", _usable("embedding") & F.col("label").isNotNull()).select(
        "vec_id", "label", "embedding", *[F.when(F.col("usable"), F.xxhash64("label", "embedding", F.lit(i))).alias(k)
                                          for i, k in enumerate(("key_a", "key_b"))])
    classes = keyed.where("key_a IS NOT NULL").groupBy("key_a", "key_b").agg(
        F.first("label").alias("label"), F.first("embedding").alias("v"), F.count(F.lit(1)).alias("n"),
        F.min("vec_id").alias("first"))
    classes = staged(classes.withColumn("id", F.monotonically_increasing_id()), "equal_vectors")
    width = classes.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    axes, epsilon = principal_directions(classes, width, min(DIRECTIONS, width)), math.sqrt(max(0.0, 2 - 2 * least))
    axis_names = [f"_{i + 1}" for i in range(axes.shape[1])]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _unit(batch.column("v"), width) @ axes
            at = pa.StructArray.from_arrays([pa.array(c.copy()) for c in p.T], axis_names)
            yield pa.RecordBatch.from_arrays([*batch.columns, at], [*batch.schema.names, "at"])

    struct = ", ".join(f"{n}: double" for n in axis_names)
    placed = classes.select("id", "n", "v", F.struct("label", F.size("v").alias("size")).alias("part")).mapInArrow(
        project, f"id bigint, n bigint, v {classes.schema['v'].dataType.simpleString()}, "
                 f"part struct<label: {classes.schema['label'].dataType.simpleString()}, size: int>, at struct<{struct}>")
    cells = [F.floor(F.col(f"at.{n}") / (epsilon or 1e-9)) for n in axis_names]
    ordered = number_in_order(placed, [*cells, F.col("id")], "part", id_col="nth")
    blocks = staged(ordered.groupBy("part", F.floor((F.col("nth") - 1) / BLOCK).alias("block")).agg(
        F.collect_list(F.struct("id", "n", "v")).alias("vectors"),  # BLOCK at most
        F.struct(*[F.min(f"at.{n}").alias(n) for n in axis_names]).alias("low"),
        F.struct(*[F.max(f"at.{n}").alias(n) for n in axis_names]).alias("high")), "vector_blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (batch.column(c).slice(i, 1).flatten() for c in ("va", "vb"))
                found = _joined(a, b, batch.column("a")[i].as_py() == batch.column("b")[i].as_py(), width, least)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "links", "root"])

    near = _near_blocks(blocks.select("part", "block", "low", "high"), epsilon)
    side = lambda x: blocks.select("part", F.col("block").alias(x), F.col("vectors").alias(f"v{x}"))
    pairs = near.repartition(F.col("part"), F.col("a"), F.col("b")).join(side("a"), ["part", "a"]).join(side("b"), ["part", "b"])
    links = staged(pairs.select("a", "b", "va", "vb").mapInArrow(compare, "id bigint, links bigint, root bigint"), "vector_links", 32)
    components = connected_components(links, "id", "root").withColumnRenamed("vertex", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (classes.select("key_a", "key_b", "id", "n", "first").join(counts, "id", "left").join(components, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    found = staged(found, "vector_components")
    least_id = found.groupBy("component").agg(F.min("first").alias("component_id"))
    by_class = staged(found.join(least_id, "component").select(
        "key_a", "key_b", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")), "vector_classes")
    component = F.coalesce("component_id", "vec_id")
    return keyed.drop("embedding", "label").join(by_class, ["key_a", "key_b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point the same way."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
