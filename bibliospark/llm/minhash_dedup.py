"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's signature has SIGNATURE numbers. Two documents agree in each of
them with the chance of their similarity, so similar ones differ in few. The
signature is cut into chunks of CHUNK numbers. If two signatures differ in
fewer than 2 * SIGNATURE / CHUNK places, some chunk has at most one
difference (pigeonhole). One key for every place where that difference could
be, made of the other numbers of the chunk, therefore finds every such pair.

Links are confirmed on the documents' whole sets of shingles, which are brought
together in blocks, not pair by pair. Large groups of copies fill many blocks.
These are first compared with the block of the group's most typical document,
to which most copies are similar. After that, only documents that share a key
with one not yet connected with them are brought together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.staging import frees_memory, small_side, staged
from bibliospark.llm.text_arrays import NOT_SPACE, blocks, gram_hashes, mixed, words
from bibliospark.operators.components import connected_components
from bibliospark.sources.tables import read_table

SIGNATURE = 32
CHUNK = 4
#: Shingles in a block of sets, unless one set has more; each set counts as SET_SHINGLES more,
#: so that blocks of short texts don't have too many sets.
BLOCK_SHINGLES = 400_000
SET_SHINGLES = 200
#: How often groups are joined with the group of their most typical document.
JUMPS = 2
#: Two hashes that tell a document's row from those with another id or text.
MARKS = {"mark_a": ("doc_id", "text"), "mark_b": ("text", "doc_id")}

_SEEDS = mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingle hashes of each text of a block, ascending, one
    text after another, and how many each has. A text with fewer words than a
    shingle has one of all its words; one without words has none."""
    for block in blocks(texts):
        found, n = words(block, NOT_SPACE), len(block.starts) - 1
        counts = np.bincount(found.text, minlength=n)
        ends = np.cumsum(counts)
        hashes = gram_hashes(found.hash, shingle)
        inside = np.arange(len(hashes)) + shingle <= ends[found.text[:len(hashes)]]
        hashes, text = hashes[inside], found.text[:len(inside)][inside]
        short = np.flatnonzero((counts > 0) & (counts < shingle))
        whole = [gram_hashes(found.hash[ends[t] - counts[t]:ends[t]], int(counts[t]))[0] for t in short]
        hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
        text = np.concatenate([text, short])
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield hashes[new], np.bincount(text[new], minlength=n)


def _marked(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", *[F.xxhash64(*columns).alias(mark) for mark, columns in MARKS.items()])


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, MARKS, n_shingles, same_a and same_b (equal for equal sets) and
    signature of every document; the last three are null for an empty set."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *MARKS, "n_shingles", "same_a", "same_b", "signature"]

    @frees_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at_row = 0
            for hashes, counts in shingle_sets(batch.column("text"), shingle):
                full = counts > 0
                starts = (np.cumsum(counts) - counts)[full]
                columns = [np.add.reduceat(mixed(hashes ^ s), starts) if len(starts) else np.zeros(0, np.uint64)
                           for s in (np.uint64(1), np.uint64(2))]
                least = np.array([np.minimum.reduceat(mixed(hashes ^ s), starts) if len(starts) else np.zeros(0, np.uint64)
                                  for s in _SEEDS])
                at = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
                lists = pa.FixedSizeListArray.from_arrays((least >> np.uint64(32)).T.ravel().astype(np.uint32).view(np.int32), SIGNATURE)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at_row, len(counts)) for c in names[:3]), pa.array(counts.astype(np.int64)),
                     *(pa.array(c.view(np.int64)).take(at) for c in columns), lists.cast(pa.list_(pa.int32())).take(at)], names)
                at_row += len(counts)

    return _marked(docs).mapInArrow(
        sign, f"doc_id {doc_type}, mark_a bigint, mark_b bigint, n_shingles bigint, same_a bigint, same_b bigint, signature array<int>")


def bucket_keys(classes: DataFrame) -> DataFrame:
    """One row per document, chunk and place of a possible difference: the
    hash of the chunk's other numbers."""
    keys = [F.xxhash64(F.lit(chunk + out), *[F.col("signature")[chunk + i] for i in range(CHUNK) if i != out])
            for chunk in range(0, SIGNATURE, CHUNK) for out in range(CHUNK)]
    return classes.select("id", F.explode(F.array(*keys)).alias("key"))


def _sets_of(docs: DataFrame, placed: DataFrame, shingle: int) -> DataFrame:
    """id, block and shingles of each class, from the whole text of one of its documents."""
    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, counts in shingle_sets(batch.column("text"), shingle):
                ends = np.concatenate([[0], np.cumsum(counts)])
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, len(counts)) for c in ("id", "block")), lists],
                                                 ["id", "block", "shingles"])
                row += len(counts)

    texts = _marked(docs).join(small_side(placed.select(*MARKS, "id", "block")), [*MARKS]).select("id", "block", "text")
    sets = staged(texts.mapInArrow(cut, "id bigint, block bigint, shingles array<bigint>"), "shingle_sets")
    # rows with one id and one text have the same marks
    return sets if sets.count() == placed.count() else staged(sets.dropDuplicates(["id"]), "distinct_sets")


def _picked(rows: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The shingles of some rows, the place of each one's row among these, and how many each row has."""
    inside = np.repeat(rows, sizes)
    return shingles[inside], np.repeat(np.arange(rows.sum()), sizes[rows]), sizes[rows]


def _compared(sides: DataFrame, percent: int) -> DataFrame:
    """(id, root) for the sets (id, component, shingles) that come together in a
    `place` as part x or y of it and are similar; linked ones lead to one root.
    Sets of the most common component there aren't compared with each other."""
    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        part, ids, component = (rows[c].to_numpy() for c in ("part", "id", "component"))
        lists = rows["shingles"].combine_chunks()
        shingles, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        x, y = (part == k.as_py() for k in key[1:])
        labels, times = np.unique(component, return_counts=True)
        common = component == labels[times.argmax()]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for a, b in ((x & ~common, y), (x & common, y & ~common))[:1 if (x == y).all() else 2]:
            if a.any() and b.any():
                left, right = (_picked(side, shingles, sizes) for side in (a, b))
                both = _shared(left, right)
                root = linked_roots(ids[a], ids[b], 100 * both >= percent * (left[2][:, None] + right[2] - both))
                own = np.concatenate([ids[a], ids[b]])
                found.append((own[own != root], root[own != root]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["id", "root"])

    return sides.groupBy("place", "x", "y").applyInArrow(compare, "id bigint, root bigint")


def linked_roots(x: np.ndarray, y: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest id that each of the ids x and y reaches by links between the two."""
    a, b = x, y
    while True:
        far = np.iinfo(np.int64).max
        new_a = np.minimum(a, np.where(linked, b, far).min(1))
        new_b = np.minimum(b, np.where(linked, new_a[:, None], far).min(0))
        if (new_a == a).all() and (new_b == b).all():
            return np.concatenate([a, b])
        a, b = new_a, new_b


def _shared(x: tuple[np.ndarray, ...], y: tuple[np.ndarray, ...]) -> np.ndarray:
    """How many shingles each set of one block has in common with each of another."""
    common = np.intersect1d(x[0], y[0])
    total = np.zeros((len(x[2]), len(y[2])))
    for i in range(0, len(common), 4096):
        some, sides = common[i:i + 4096], []
        for shingles, owner, sizes in (x, y):
            at = np.minimum(np.searchsorted(some, shingles), len(some) - 1)
            has = some[at] == shingles
            matrix = np.zeros((len(sizes), len(some)), np.float32)
            matrix[owner[has], at[has]] = 1
            sides.append(matrix)
        total += sides[0] @ sides[1].T
    return total.round().astype(np.int64)


def _link_classes(docs: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(id, component) of every class that is similar to another one."""
    keys = bucket_keys(classes)
    shared = staged(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared_keys")
    members = staged(keys.join(small_side(shared), "key"), "bucket_members")
    typical = staged(members.groupBy("id").agg(F.sum("n").alias("typical")), "typical_members")
    centres = staged(members.join(typical, "id").groupBy("key").agg(
        F.max(F.struct("typical", "id")).alias("centre")).select("key", "centre.id").toDF("key", "centre"), "centres")
    groups = staged(members.join(centres, "key").groupBy("id").agg(F.mode("centre", True).alias("group")), "bucket_groups")
    for _ in range(JUMPS):  # the centre of a group may itself belong to one
        groups = groups.join(groups.toDF("group", "next"), "group").select("id", F.col("next").alias("group"))

    cost = (F.col("n_shingles") + SET_SHINGLES).alias("cost")
    own = staged(classes.join(groups, "id").select("id", *MARKS, cost, "group"), "bucket_classes")
    parts = staged(own.groupBy("group").agg(F.ceil(F.sum("cost") / BLOCK_SHINGLES).alias("parts")), "group_sizes")
    placed = staged(own.join(parts, "group").select(
        "id", *MARKS, "cost", "group", F.xxhash64("group", F.pmod(F.xxhash64("id"), "parts")).alias("block")), "set_blocks")
    sets = _sets_of(docs, placed, shingle)

    home = placed.select(F.col("id").alias("group"), F.col("block").alias("home"))
    pairs = placed.join(home, "group").select(F.lit(0).cast("long").alias("place"), F.least("block", "home").alias("x"),
                                              F.greatest("block", "home").alias("y")).distinct()
    first = staged(pairs.select("*", F.explode(F.array_distinct(F.array("x", "y"))).alias("block")), "first_blocks")
    sides = sets.join(small_side(first), "block").withColumnRenamed("block", "part").withColumn("component", F.col("id"))
    links = staged(_compared(sides, percent), "first_links")
    components = connected_components(links, "id", "root").withColumnRenamed("vertex", "id")

    # now the documents that share a key with one that is still apart from them
    labelled = staged(placed.join(components, "id", "left").select(
        "id", "cost", F.coalesce("component", "id").alias("component")), "labelled_classes")
    here = members.select("id", "key").join(labelled, "id")
    same = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"members_{i}") for i in (0, 1)]  # equal for keys of the same documents
    mixed_keys = here.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.ceil(F.sum("cost") / BLOCK_SHINGLES).alias("parts"), *same).where("low < high")
    mixed_keys = staged(mixed_keys.groupBy("members_0", "members_1").agg(
        F.min(F.struct("key", "parts")).alias("k")).select("k.*"), "mixed_buckets")
    part = F.pmod(F.xxhash64("id"), "parts")
    apart = here.join(small_side(mixed_keys), "key").select(
        "id", "component", F.col("key").alias("place"), part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    apart = staged(apart.select("id", "component", "place", "part", F.least("part", "other").alias("x"),
                                F.greatest("part", "other").alias("y")), "documents_apart")
    more = staged(_compared(sets.drop("block").join(small_side(apart), "id"), percent), "more_links")
    return connected_components(links.unionByName(more), "id", "root").withColumnRenamed("vertex", "id")


def _labelled(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """near_duplicates() with the MARKS of each row."""
    signed = staged(signatures(docs, shingle).withColumn("row", F.monotonically_increasing_id()), "signatures")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row", *MARKS))
    classes = signed.where("n_shingles > 0").groupBy("same_a", "same_b").agg(
        first.alias("first"), F.first("signature").alias("signature"), F.max("n_shingles").alias("n_shingles"))
    marks = [F.col(f"first.{mark}") for mark in MARKS]
    classes = staged(classes.select("*", *marks).withColumn("id", F.monotonically_increasing_id()), "equal_sets")
    labels = classes.select("id", "first", "same_a", "same_b").join(
        _link_classes(docs, classes, shingle, percent), "id", "left").withColumn("component", F.coalesce("component", "id"))
    labels = staged(labels, "class_labels")
    kept = labels.groupBy("component").agg(F.min("first").alias("kept"))
    by_class = staged(labels.join(kept, "component").select(
        "same_a", "same_b", F.col("kept.doc_id").alias("component_id"), F.col("kept.row").alias("kept_row")), "components")
    return signed.join(by_class, ["same_a", "same_b"], "left").select(
        *MARKS, "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("row") == F.col("kept_row"), F.lit(True)).alias("kept"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of `shingle`-word shingles have at least
    `percent` of their union in common. component_id is the smallest doc_id
    that links lead to, kept marks one document of that id. Words are what
    stands between ASCII white space, whatever the case of A-Z; a text with
    fewer words than a shingle is one shingle. Texts that are null or have no
    words link with nothing. Rows with equal or null doc_id are documents of
    their own; component_id is null if all linked ones have none. `docs` is
    read twice, so store it first if it takes long to compute.
    """
    return _labelled(docs, shingle, percent).drop(*MARKS)


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, without those that
    near_duplicates() doesn't keep. `docs` is read several times."""
    names = {}
    for mark in MARKS:
        names[mark] = mark
        while names[mark] in docs.columns:
            names[mark] += "_"
    counted = _labelled(docs, shingle, percent).groupBy(*MARKS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("kept").alias("kept"))
    dropped = staged(counted.where("n > kept").withColumnsRenamed(names), "dropped_duplicates")
    marked = docs.withColumns({names[mark]: F.xxhash64(*columns) for mark, columns in MARKS.items()})
    left = marked.join(small_side(dropped), [*names.values()], "left_anti")
    one_stays = dropped.where("kept > 0").drop("n", "kept")  # of rows with the same id and text
    if not one_stays.isEmpty():
        left = left.unionByName(marked.join(small_side(one_stays), [*names.values()], "left_semi").dropDuplicates([*names.values()]))
    return left.select(docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
