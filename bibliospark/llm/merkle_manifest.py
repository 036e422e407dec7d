"""A manifest that proves for every row of a table that it is unchanged.

Each row is a leaf of a hash tree, each group of rows a tree, and the roots of
the groups are the leaves of one more tree. The witness of a row are the hashes
that lead from it to the root.

Leaves are appended one after another. Two finished subtrees of one height
become one, and the witness of every leaf below is extended by the sibling's
hash. Aligned blocks of leaves grow apart from each other in tasks of their
own. Their roots are then appended in the same way to the tree above, whose
witnesses extend those of the block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.staging import small_side, staged
from bibliospark.operators.numbering import number_in_order
from bibliospark.sources.tables import read_table

#: A block has two to the power of this many leaves.
BLOCK_LEVELS = 12


def _hash(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def append_all(nodes: list[str], levels: int = 0) -> tuple[str, list[list[str | None]]]:
    """Append `nodes` to an empty tree of at least `levels` levels: its root
    and each node's siblings from below, None where there is none."""
    witnesses: list[list[str | None]] = [[] for _ in nodes]
    unfinished: list[tuple[int, str, int]] = []  # height, root and first node of the subtrees, the highest first

    def extend(first: int, last: int, sibling: str | None) -> None:
        for witness in witnesses[first:last]:
            witness.append(sibling)

    def joined(height: int, node: str, first: int, last: int) -> tuple[int, str, int]:
        """The subtree of first..last-1 with all of its height to the left of it."""
        while unfinished and unfinished[-1][0] == height:
            _, left, start = unfinished.pop()
            extend(start, first, node)
            extend(first, last, left)
            height, node, first = height + 1, _hash(left, node), start
        return height, node, first

    for i, node in enumerate(nodes):
        unfinished.append(joined(0, node, i, i + 1))
    height, node, first = unfinished.pop()
    while unfinished or height < levels:  # nothing follows, so the last subtree goes up alone
        extend(first, len(nodes), None)
        height, node, first = joined(height + 1, _hash(node), first, len(nodes))
    return node, witnesses


def _grow_block(number: int, block: pa.Table, levels: int) -> pa.Table:
    """The first block may be the only one; every other is as high as a whole one."""
    block = block.sort_by("place")
    top, witnesses = append_all(block["node"].to_pylist(), levels if number else 0)
    return block.append_column("siblings", pa.array(witnesses, pa.list_(pa.string()))).append_column(
        "root", pa.array([top] * len(block), pa.string()))


def _grow_trees(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, place from 0, node and others) with their siblings and the root of their tree."""
    levels = BLOCK_LEVELS
    above = F.shiftright("place", levels)
    blocks = nodes.withColumn("block", above).groupBy("tree", "block")
    schema = ", ".join(f"{c} {t}" for c, t in nodes.dtypes)
    grown = staged(blocks.applyInArrow(lambda key, rows: _grow_block(key[1].as_py(), rows.drop_columns("block"), levels),
                                       f"{schema}, siblings array<string>, root string"), "subtrees")
    tops = grown.where(F.col("place") % (1 << levels) == 0).select("tree", above.alias("place"), F.col("root").alias("node"))
    if not tops.agg(F.max("place")).first()[0]:
        return grown
    upper = _grow_trees(tops).select("tree", F.col("place").alias("above"), F.col("siblings").alias("more"), F.col("root").alias("top"))
    return grown.withColumn("above", above).join(small_side(upper), ["tree", "above"]).select(
        *nodes.columns, F.concat("siblings", "more").alias("siblings"), F.col("top").alias("root"))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The tree over `leaves` (part, id, leaf and others), one row for each.

    The leaves of each part ascend by id; equal ids by leaf. Parts are in order
    of their text; a null part comes first, as does a null id. Added are subroot
    (the hash of the part), root, and the witness: place and siblings in the
    part, part_place and part_siblings above it. No rows give none.
    """
    part = F.when(F.col("part").isNull(), "").otherwise(F.concat(F.lit("="), F.col("part").cast("string")))
    rows = leaves.select(part.alias("tree"), F.col("leaf").alias("node"), F.col("id"), F.struct(*leaves.columns).alias("row"))
    placed = number_in_order(rows, [F.col("id"), F.col("node")], "tree", id_col="place")
    grown = _grow_trees(placed.select("tree", (F.col("place") - 1).alias("place"), "node", "row"))
    subroots = grown.where("place = 0").select("tree", F.col("root").alias("node"))
    in_order = number_in_order(subroots, [F.col("tree")], id_col="place")
    parts = _grow_trees(in_order.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "node", F.col("tree").alias("part")))
    above = parts.select(F.col("part").alias("tree"), F.col("place").alias("part_place"), F.col("siblings").alias("part_siblings"),
                         F.col("root").alias("top"))
    return grown.join(small_side(above), "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), "place", "siblings", "part_place", "part_siblings")


def folded(leaf: Column, siblings: Column, place: Column) -> Column:
    """The root to which a leaf and its witness lead."""
    steps = F.transform(siblings, lambda s, i: F.struct(s.alias("sibling"), i.alias("level")))
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(
        F.when(step["sibling"].isNull(), node)
        .when(F.getbit(place, step["level"]) == 1, F.concat(step["sibling"], node))
        .otherwise(F.concat(node, step["sibling"])), 256))


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it, so that none runs into the next."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def verify_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the documents by language, checked against documents of
    which about every seventh has a wrong number of characters."""
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if i == 3 else c for i, c in enumerate(fields)]
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), row_hash(*fields).alias("leaf"),
                         F.when(chosen, row_hash(*changed)).alias("changed"))
    manifest = build_manifest(leaves).withColumn("now", F.coalesce("changed", "leaf"))
    subroot = folded(F.col("now"), F.col("siblings"), F.col("place"))
    checked = manifest.withColumn("folded_root", folded(subroot, F.col("part_siblings"), F.col("part_place")))
    return checked.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join(F.concat("siblings", "part_siblings"), ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), "place", "siblings", "part_place", "part_siblings")
