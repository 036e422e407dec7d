"""Find text that an earlier document has too, to the byte.

A string counts as repeated if its LENGTH bytes also start in a document with
a smaller id. The work goes in three steps:

1. Every text is cut into passages: all strings of LENGTH bytes in a row whose
   smallest GRAM-byte hash is the same one. Equal strings have the same
   smallest hash, so they are in passages of the same mark, and the marks
   divide the work over the cluster. Passages that are equal as a whole, as in
   copies, are settled by their hashes.
2. What is left are passages that share a mark but differ, where a repeated
   stretch begins or ends. Their bytes are brought together by mark, and a
   suffix array finds the equal strings in them.
3. Each document drops the bytes that either step found.

A line that many documents have stands between other neighbours in each, so
the different passages of its marks grow in number with the table. Such common
marks are known beforehand from a sample. Their passages are divided further,
in step 1 by the hash of the passage and in step 2 by each string of LENGTH
bytes, so equal ones still meet.

Where texts are mostly copies, the hashes of step 1 settle most bytes, and the
suffix array decides on the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bibliospark.llm.staging import frees_memory, staged
from bibliospark.llm.suffix_array import suffix_array
from bibliospark.llm.text_arrays import NOT_SPACE, Block, blocks, byte_gram_hashes, span_hashes
from bibliospark.operators.numbering import number_in_order
from bibliospark.sources.tables import read_table

LENGTH = 50
GRAM = 16
#: Text bytes whose passages one task compares.
BUCKET_BYTES = 8 << 20
#: Bytes in a suffix array, if no single mark has more. A mark with over 8 times as many is common.
ARRAY_BYTES = 1 << 16
#: Bytes of a common mark to expect in the sample at least.
SAMPLE_BYTES = 1 << 13
#: Passages that a task gathers before it sends them on. With fewer, large tables would get many short lists.
GATHERED = 1 << 19


def passages(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and mark of each passage of a block, in order."""
    size = len(block.data) - LENGTH + 1
    if size <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    least, reach, wanted = byte_gram_hashes(block.data, GRAM), 1, LENGTH - GRAM + 1
    while reach < wanted:  # the smallest hash of `reach` grams from each place on
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    new = np.ones(size + 1, bool)
    new[1:-1] = least[1:] != least[:-1]
    new[block.starts[:-1][block.starts[:-1] < size]] = True
    last = np.maximum(block.starts[1:] - LENGTH + 1, block.starts[:-1])  # no string begins here or later in a text
    new[last[last < size]] = True
    edges = np.flatnonzero(new)
    start, end = edges[:-1], edges[1:] + LENGTH - 1
    text = np.searchsorted(block.starts, start, "right") - 1
    inside = end <= block.starts[text + 1]
    return start[inside], end[inside], text[inside], least[start[inside]]


def _lists(keys: np.ndarray, key: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """The values that belong to each of the ascending keys, as lists."""
    at = np.searchsorted(keys, key)
    order = np.argsort(at, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(keys)))]).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, v[order]) for v in values]


def _bucket(mark: np.ndarray, buckets: int) -> np.ndarray:
    return (mark >> np.uint64(20)) % np.uint64(buckets)


def _numbered(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The passages of each block with their number within their text and the block's rows."""
    for block in blocks(batch.column("text")):
        start, end, text, mark = passages(block)
        first = np.searchsorted(text, np.arange(len(block.starts) - 1))
        rows = [batch.column(c).slice(block.first, len(block.starts) - 1).to_numpy(zero_copy_only=False) for c in ("doc", "row")]
        yield block, start, end, text, mark, np.arange(len(text)) - first[text], *rows


def _first_of(doc: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For each passage the smallest doc among those with the same keys."""
    order = np.lexsort((doc, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    least = np.empty(len(order), doc.dtype)
    least[order] = doc[order[new]][np.cumsum(new) - 1]
    return least


def _common_marks(docs: DataFrame, size: int) -> np.ndarray:
    """The marks whose passages are too many bytes to be compared at once, by a
    sample of the `size` bytes of text."""
    most = 8 * ARRAY_BYTES
    if size * LENGTH <= most:  # a byte is in fewer than LENGTH passages
        return np.zeros(0, np.uint64)
    share = min(1.0, SAMPLE_BYTES / most)

    @frees_memory
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                start, end, _, mark = passages(block)
                marks, at = np.unique(mark, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(np.bincount(
                    at, end - start, len(marks)).astype(np.int64))], ["mark", "bytes"])

    some = docs.select("text") if share == 1 else docs.select("text").sample(share, 0)
    found = some.mapInArrow(measure, "mark bigint, bytes bigint").groupBy("mark").agg(F.sum("bytes").alias("bytes"))
    # half of what is expected, as a sample may have less
    return np.sort(np.array([r.mark for r in found.where(F.col("bytes") > share * most / 2).select("mark").collect()], np.int64).view(np.uint64))


def _marked(docs: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """The passages by bucket of their marks, or of their own hashes if the mark
    is common. Of those that an earlier document gathered with them has as a
    whole, only row and number are sent on, by bucket of the row."""
    names = ["bucket", "mark", "same", "doc", "row", "number", "whole_row", "whole_number"]

    def by_bucket(mark: np.ndarray, same: np.ndarray, doc: np.ndarray, row: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
        again = doc > _first_of(doc, same, mark)
        bucket = _bucket(np.where(again, row.view(np.uint64), np.where(np.isin(mark, common), same, mark)), buckets).astype(np.int32)
        keys, new = np.unique(bucket), ~again
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), *_lists(keys, bucket[new], *(x[new] for x in (mark.view(np.int64), same.view(np.int64), doc, row, number))),
             *_lists(keys, bucket[again], row[again], number[again])], names)

    @frees_memory
    def mark_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for block, start, end, text, mark, number, doc, row in _numbered(batch):
                gathered.append((mark, span_hashes(block.data, start, end), doc[text], row[text], number.astype(np.int32)))
                size += len(mark)
                if size >= GATHERED:
                    yield by_bucket(*map(np.concatenate, zip(*gathered)))
                    gathered, size = [], 0
        if size:
            yield by_bucket(*map(np.concatenate, zip(*gathered)))

    return docs.mapInArrow(mark_passages, "bucket int, mark array<bigint>, same array<bigint>, doc array<bigint>, "
                           "row array<bigint>, number array<int>, whole_row array<bigint>, whole_number array<int>")


def _compare_marks(table: pa.Table, buckets: int, common: np.ndarray) -> pa.Table:
    """The passages of a bucket that an earlier document has as a whole, and
    those whose marks are common or also on other passages. Of equal passages, the latter
    are only those of their first document. They go out by groups of documents."""
    mark, same, doc, row, number, whole_row, whole_number = (
        np.concatenate([x.flatten().to_numpy() for x in table[c].chunks]) for c in table.column_names[1:])
    order = np.lexsort((doc, same, mark))
    mark, same, doc, row, number = (x[order] for x in (mark, same, doc, row, number))
    new_mark, new = np.ones((2, len(mark)), bool)
    new_mark[1:] = mark[1:] != mark[:-1]
    new[1:] = new_mark[1:] | (same[1:] != same[:-1])
    again = doc > doc[new][np.cumsum(new) - 1]
    first = np.flatnonzero(new_mark)
    part = np.zeros(len(mark), bool)
    if len(mark):
        several = (np.add.reduceat(new.astype(np.int64), first) > 1) & (
            np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first))
        part = ~again & (several[np.cumsum(new_mark) - 1] | np.isin(mark.view(np.uint64), common))
    whole_row, whole_number = np.concatenate([whole_row, row[again]]), np.concatenate([whole_number, number[again]])
    groups = [(x.view(np.uint64) % np.uint64(buckets)).astype(np.int32) for x in (whole_row, row[part])]
    keys = np.unique(np.concatenate(groups))
    return pa.table([pa.array(keys), *_lists(keys, groups[0], whole_row, whole_number), *_lists(keys, groups[1], row[part], number[part])],
                    _GROUPED)


_GROUPED = ["documents", "whole_row", "whole_number", "part_row", "part_number"]


def _by_document(table: pa.Table) -> pa.Table:
    """The numbers of the passages of each document of a group."""
    whole_row, whole_number, part_row, part_number = (
        np.concatenate([x.flatten().to_numpy() for x in table[c].chunks]) for c in _GROUPED[1:])
    keys = np.unique(np.concatenate([whole_row, part_row]))
    return pa.table([pa.array(keys), *_lists(keys, whole_row, whole_number), *_lists(keys, part_row, part_number)],
                    ["row", "whole", "part"])


def repeated_strings(texts: list[bytes], docs: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, start, end) of the stretches of each text made of strings of
    LENGTH bytes that are also in a text of a smaller doc, by a suffix array."""
    joined = np.zeros(sum(map(len, texts)) + len(texts), np.int64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    for t, end in zip(texts, ends):
        joined[end - len(t) - 1:end - 1] = np.frombuffer(t, np.uint8)
        joined[end - len(t) - 1:end - 1] += 1
    order = np.array(suffix_array(joined.tolist()), np.int64)
    text = np.searchsorted(ends, order, "right")
    full = order + LENGTH < ends[text]
    order, text = order[full], text[full]
    if not len(order):
        return []
    strings = np.lib.stride_tricks.sliding_window_view(joined.astype(np.uint16), LENGTH)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), 100_000):
        some = order[i - 1:i + 100_000]
        new[i:i + 100_000] = (strings[some[1:]] != strings[some[:-1]]).any(1)
    least = np.minimum.reduceat(docs[text], np.flatnonzero(new))[np.cumsum(new) - 1]
    again = np.sort(order[docs[text] > least])
    if not len(again):
        return []
    text = np.searchsorted(ends, again, "right")
    first = np.ones(len(again), bool)
    first[1:] = (np.diff(again) > 1) | (text[1:] != text[:-1])
    at = np.flatnonzero(first)
    start = again[at] - (ends[text[at]] - [len(texts[t]) + 1 for t in text[at]])
    return list(zip(text[at].tolist(), start.tolist(), (start + np.diff(np.append(at, len(again))) - 1 + LENGTH).tolist()))


def _may_repeat(texts: list[bytes], docs: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, start, end) of all stretches that may repeat, by the hashes of their strings."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    hashes = byte_gram_hashes(data, LENGTH)
    text = np.searchsorted(starts, np.arange(len(hashes)), "right") - 1
    full = np.flatnonzero(np.arange(len(hashes)) + LENGTH <= starts[text + 1])
    hashes, text = hashes[full], text[full]
    order = np.argsort(hashes, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]], [True]]))
    own = docs[text[order]]
    differ = np.minimum.reduceat(own, edges[:-1]) != np.maximum.reduceat(own, edges[:-1])
    chosen = np.sort(order[np.repeat(differ, np.diff(edges))])
    if not len(chosen):
        return []
    first = np.flatnonzero(np.concatenate([[True], (np.diff(full[chosen]) > 1) | (np.diff(text[chosen]) > 0)]))
    last = np.append(first[1:], len(chosen)) - 1
    t = text[chosen[first]]
    return list(zip(t.tolist(), (full[chosen[first]] - starts[t]).tolist(), (full[chosen[last]] + LENGTH - starts[t]).tolist()))


def _compare_strings(table: pa.Table) -> pa.Table:
    """row, number, start and end of the strings of common marks that an earlier
    document has, of which those without bytes are known to be such."""
    known, open_ = table.filter(pc.is_null(table["bytes"])), table.filter(pc.is_valid(table["bytes"]))
    doc = open_["doc"].to_numpy()
    string = open_["bytes"].combine_chunks().dictionary_encode()
    string = (string.combine_chunks() if isinstance(string, pa.ChunkedArray) else string).indices.to_numpy()
    again = open_.filter(pa.array(doc > _first_of(doc, string), pa.bool_()))
    return _joined(pa.concat_tables([known, again]).select(["row", "number", "start", "end"]))


def _joined(spans: pa.Table) -> pa.Table:
    """The same stretches of each passage, with those that overlap or touch made one."""
    row, number, start, end = (c.to_numpy() for c in spans.columns)
    if not len(row):
        return spans
    order = np.lexsort((start, number, row))
    row, number, start, end = (x[order] for x in (row, number, start, end))
    passage = np.cumsum(np.concatenate([[0], (row[1:] != row[:-1]) | (number[1:] != number[:-1])])) << 32
    reach = np.maximum.accumulate(passage | end)
    first = np.flatnonzero(np.concatenate([[True], (passage | start)[1:] > reach[:-1]]))
    last = np.append(first[1:], len(row)) - 1
    return pa.table([row[first], number[first], start[first], (reach - passage)[last].astype(np.int32)], spans.column_names)


def _compare_parts(table: pa.Table) -> pa.Table:
    """row, number, start and end of repeated stretches within the passages of a bucket."""
    divided = _compare_strings(table.filter(pc.is_null(table["mark"])))
    return pa.concat_tables([divided, _compare_passages(table.filter(pc.is_valid(table["mark"])))])


def _compare_passages(table: pa.Table) -> pa.Table:
    """The same for passages that are there as a whole, by their marks."""
    table = table.combine_chunks().sort_by("mark")
    mark, doc = table["mark"].to_numpy(), table["doc"].to_numpy()
    texts = table["bytes"].to_pylist()
    found: list[tuple[int, int, int]] = []
    stretches: dict[bytes, list[tuple[int, int]]] = {}
    size = 0

    def settle() -> None:
        """Sort the distinct stretches gathered; equal ones count for their first document."""
        names = list(stretches)
        first = np.array([min(doc[i] for i, _ in stretches[s]) for s in names])
        repeated: dict[int, list[tuple[int, int]]] = {}
        for name, start, end in repeated_strings(names, first) if len(names) > 1 else []:
            repeated.setdefault(name, []).append((start, end))
        for n, name in enumerate(names):
            for i, at in stretches[name]:
                spans = [(0, len(name))] if doc[i] > first[n] else repeated.get(n, [])
                found.extend((i, at + a, at + b) for a, b in spans)
        stretches.clear()

    edges = np.flatnonzero(np.concatenate([[True], mark[1:] != mark[:-1], [True]])) if len(mark) else np.zeros(1, np.int64)
    group = 0
    while group < len(edges) - 1:  # some marks at once, none divided
        a = edges[group]
        last = group + 1
        total = sum(map(len, texts[a:edges[last]]))
        while last < len(edges) - 1 and total < 8 * ARRAY_BYTES:
            total += sum(map(len, texts[edges[last]:edges[last + 1]]))
            last += 1
        before = None
        for i, start, end in _may_repeat(texts[a:edges[last]], doc[a:edges[last]]):
            if size > ARRAY_BYTES and mark[a + i] != before:
                settle()
                size = 0
            before = mark[a + i]
            string = texts[a + i][start:end]
            size += 0 if string in stretches else len(string)
            stretches.setdefault(string, []).append((a + i, start))
        settle()
        size, group = 0, last
    rows = np.array([i for i, _, _ in found], np.int64)
    return pa.table([table["row"].take(pa.array(rows)), table["number"].take(pa.array(rows)),
                     pa.array([a for _, a, _ in found], pa.int32()), pa.array([b for _, _, b in found], pa.int32())],
                    ["row", "number", "start", "end"])


def _strings(block: Block, start: np.ndarray, end: np.ndarray, mark: np.ndarray, doc: np.ndarray, row: np.ndarray,
             number: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The strings of LENGTH bytes of passages, by bucket of their hashes. Those
    that an earlier document of the block has are joined to stretches without
    bytes, by bucket of the row."""
    count = end - start - LENGTH + 1
    passage = np.repeat(np.arange(len(start)), count)
    at = np.arange(len(passage)) - np.repeat(np.cumsum(count) - count, count)
    first = start[passage] + at
    string = span_hashes(block.data, first, first + LENGTH)
    again = doc[passage] > _first_of(doc[passage], string, mark[passage])
    new, known = np.flatnonzero(~again), np.flatnonzero(again)
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(known) > 1) | (np.diff(passage[known]) > 0), [True]])) if len(known) else np.zeros(1, np.int64)
    head, tail = known[edges[:-1]], known[edges[1:] - 1] if len(known) else known
    chosen, data = np.concatenate([new, head]), block.data.tobytes()
    of = passage[chosen]
    bucket = _bucket(np.concatenate([string[new], row[passage[head]].view(np.uint64)]), buckets)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket.astype(np.int32)), pa.nulls(len(chosen), pa.int64()), pa.array(doc[of]), pa.array(row[of]),
         pa.array(number[of].astype(np.int32)), pa.array(at[chosen].astype(np.int32)),
         pa.array((at[np.concatenate([new, tail])] + LENGTH).astype(np.int32)),
         pa.array([data[a:a + LENGTH] for a in first[new].tolist()] + [None] * len(head), pa.binary())], _PARTS)


_PARTS = ["bucket", "mark", "doc", "row", "number", "start", "end", "bytes"]


def _parts(docs: DataFrame, chosen: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """The bytes of the chosen passages of each document, divided into strings
    and without a mark if that is common."""
    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("part")
            sizes = np.diff(wanted.offsets.to_numpy())
            pairs = np.repeat(np.arange(len(wanted)), sizes) << 32 | wanted.flatten().to_numpy().astype(np.int64)
            for block, start, end, text, mark, number, doc, row in _numbered(batch):
                wanted_here, divided = np.isin((text + block.first) << 32 | number, pairs), np.isin(mark, common)
                at = np.flatnonzero(wanted_here & divided)
                if len(at):
                    yield _strings(block, start[at], end[at], mark[at], doc[text[at]], row[text[at]], number[at], buckets)
                at = np.flatnonzero(wanted_here & ~divided)
                data = block.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_bucket(mark[at], buckets).astype(np.int32)), pa.array(mark[at].view(np.int64)),
                     pa.array(doc[text[at]]), pa.array(row[text[at]]), pa.array(number[at].astype(np.int32)),
                     pa.array(np.zeros(len(at), np.int32)), pa.array((end[at] - start[at]).astype(np.int32)),
                     pa.array([data[a:b] for a, b in zip(start[at], end[at])], pa.binary())], _PARTS)

    own = chosen.where(F.size("part") > 0).select("row", "part")
    return docs.join(own, "row").mapInArrow(  # with all columns, see find_repeats()
        cut, "bucket int, mark bigint, doc bigint, row bigint, number int, start int, end int, bytes binary")


def find_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with the columns row, whole (numbers of passages) and spans
    (number, start, end), which tell what earlier documents have too.

    Texts are needed twice after the passages are compared: for the bytes of
    those that differ, and for the result. Both joins take the same columns of
    the same distributed rows, and what they join is distributed alike, so Spark
    shuffles the texts only once.
    """
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        docs = docs.withColumn("doc", F.col("doc_id").cast("long"))
    else:
        ids = docs.where("doc_id IS NOT NULL").select("doc_id").distinct()
        docs = docs.join(number_in_order(ids, [F.col("doc_id")], id_col="doc"), "doc_id", "left")
    texts = docs.where("doc IS NOT NULL AND text IS NOT NULL").select("doc", "row", "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(size // BUCKET_BYTES) + 1
    common = _common_marks(texts, size)
    tasks = max(buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))  # no task gets more as texts grow
    compared = _marked(texts, buckets, common).repartition(tasks, "bucket").groupBy("bucket").applyInArrow(
        lambda table: _compare_marks(table, buckets, common), "documents int, whole_row array<bigint>, whole_number array<int>, "
        "part_row array<bigint>, part_number array<int>")
    found = staged(compared.repartition(tasks, "documents").groupBy("documents").applyInArrow(
        _by_document, "row bigint, whole array<int>, part array<int>"), "repeated_passages")
    docs = docs.repartition(tasks, "row")
    spans = _parts(docs, found, buckets, common).repartition(tasks, "bucket").groupBy("bucket").applyInArrow(
        _compare_parts, "row bigint, number int, start int, end int")
    spans = spans.repartition(tasks, "row").groupBy("row").agg(F.collect_list(F.struct("number", "start", "end")).alias("spans"))
    repeats = found.select("row", "whole").repartition(tasks, "row").join(spans, "row", "left")
    return docs.join(repeats, "row", "left")


def _repeated_bytes(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its bytes and which of them are repeated."""
    whole, spans = batch.column("whole").to_pylist(), batch.column("spans").to_pylist()
    for block, start, end, text, *_ in _numbered(batch):
        first = np.searchsorted(text, np.arange(len(block.starts)))
        for t in range(len(block.starts) - 1):
            a, b = block.starts[t], block.starts[t + 1]
            change = np.zeros(b - a + 1, np.int32)
            numbers = np.array(whole[block.first + t] or [], np.int64) + first[t]
            np.add.at(change, start[numbers] - a, 1)
            np.add.at(change, end[numbers] - a, -1)
            for s in spans[block.first + t] or []:
                at = start[first[t] + s["number"]] - a
                change[at + s["start"]] += 1
                change[at + s["end"]] -= 1
            yield block.data[a:b], np.cumsum(change[:-1]) > 0


def repeated_text(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed (bytes of strings of
    LENGTH bytes that also start in a document with a smaller id), n_spans
    (stretches that these make up) and kept_sha256, of the bytes left.

    A null text is empty. Rows with a null id neither lose text nor make
    others lose it; rows with equal ids don't make each other lose it. Ids that
    aren't integers are numbered in their order first, which shuffles the texts.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
                     hashlib.sha256(data[~gone]).hexdigest()) for data, gone in _repeated_bytes(batch)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return find_repeats(docs.select("doc_id", "text")).mapInArrow(
        measure, f"doc_id {doc_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def _long_runs(data: np.ndarray, gone: np.ndarray, words: int) -> np.ndarray:
    """`gone` without runs of at most `words` whole words, the others cut back
    to whole words. Words stand between ASCII white space; Chinese characters
    and kana are words of their own."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    wide = np.repeat((data[lead] >= 0xE3) & (data[lead] <= 0xE9), np.diff(np.append(lead, len(data))))
    space = NOT_SPACE[data] == 0
    begins = np.zeros(len(data) + 1, bool)
    begins[lead] = ~space[lead] & ((lead == 0) | space[lead - 1] | wide[lead] | wide[lead - 1])
    word = np.flatnonzero(begins)
    change = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
    left = np.zeros(len(data), bool)
    for start, end in zip(change[::2], change[1::2]):
        first, last = np.searchsorted(word, [start, end])
        if end < len(data) and not space[end] and not begins[end]:  # within a word
            last -= 1
            end = word[last]
        if last - first > words:
            left[word[first]:end] = True
    return left


def cut_repeated_text(docs: DataFrame, words: int | None = None) -> DataFrame:
    """The documents, with all their columns, without repeated text. A
    character goes only if all its bytes are repeated. If `words` is given,
    only whole words go, and only more than so many in a row."""
    names = docs.columns
    others = [(F.lit(None) if c == "text" else F.col(c)).alias(f"_{i}") for i, c in enumerate(names)]  # no text twice
    found = find_repeats(docs.select("doc_id", "text", F.struct(*others).alias("all")))

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, (data, gone) in zip(batch.column("text"), _repeated_bytes(batch)):
                if gone.any():
                    lead = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, lead), np.diff(np.append(lead, len(data))))
                    gone = gone if words is None else _long_runs(data, gone, words)
                texts.append(data[~gone].tobytes().decode() if text.is_valid else None)
            columns = list(batch.column("all").flatten())
            columns[names.index("text")] = pa.array(texts, batch.column("text").type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return found.mapInArrow(cut, docs.schema)


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one has too."""
    return repeated_text(read_table(spark, data_dir, "documents"))
