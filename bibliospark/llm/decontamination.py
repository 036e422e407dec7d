"""Find and cut benchmark passages in training documents.

Every block of documents gets a full-text index of its own, which is asked
for all windows of the benchmark items at once. The index leaves out words
that no item has: no window can reach across one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.fm_index import FMIndex
from bibliospark.llm.staging import frees_memory, staged
from bibliospark.llm.text_arrays import ALNUM, Block, Words, blocks, words
from bibliospark.sources.tables import read_table

#: Words in a row that an item and a document must share.
WINDOW = 10
#: Items are searched for in groups of about this many bytes, one after another. Their windows
#: take about 100 times as much memory on the driver and 12 times in each task.
ITEM_BYTES = 2 << 20
#: Stands where a passage was cut, so that the words around it don't read on as one.
CUT = " … "

_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
FOUND_SCHEMA = ("struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
                "spans: array<struct<start: bigint, end: bigint>>>")


class Windows(NamedTuple):
    """The distinct windows of a group of items, by length, as numbers in `vocabulary` from 2 on."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def item_windows(ids: list[str | None], texts: pa.Array, window: int = WINDOW) -> Windows:
    """All runs of `window` words of each item; an item with fewer is one window, one without any none."""
    rows: dict[int, dict[tuple[int, ...], set[str]]] = {}
    found = [(block.first + i, w.hash[w.text == i]) for block in blocks(texts)
             for w in [words(block, ALNUM)] for i in range(len(block.starts) - 1)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in found)]))
    for item, hashes in found:
        numbers = tuple((np.searchsorted(vocabulary, hashes) + 2).tolist())
        size = min(window, len(numbers))
        for i in range(len(numbers) - size + 1 if size else 0):
            rows.setdefault(size, {}).setdefault(numbers[i:i + size], set()).add(ids[item])
    return Windows(vocabulary, {n: np.array(list(x), np.int64) for n, x in rows.items()},
                   {n: [sorted(i for i in s if i is not None) for s in x.values()] for n, x in rows.items()})


def _find(found: Words, windows: Windows) -> Iterator[tuple[int, np.ndarray, list[list[str]], np.ndarray]]:
    """(length, first words, ids of all items, row in these) of the windows in a block, by length."""
    if not len(windows.vocabulary) or not len(found.hash):
        return
    number = np.minimum(np.searchsorted(windows.vocabulary, found.hash), len(windows.vocabulary) - 1)
    known = windows.vocabulary[number] == found.hash
    # runs of known words within a text, without those too short for any window
    new = np.ones(len(known) + 1, bool)
    new[1:-1] = (known[1:] != known[:-1]) | (found.text[1:] != found.text[:-1])
    edges = np.flatnonzero(new)
    start, end = edges[:-1], edges[1:]
    kept = known[start] & (end - start >= min(windows.by_length))
    start, size = start[kept], (end - start)[kept] + 1  # and a 1 after each run
    if not len(start):
        return
    place = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
    symbols = np.append(number + 2, 1)[place]
    symbols[np.cumsum(size) - 1] = 1
    index = FMIndex(symbols)
    for length, patterns in windows.by_length.items():
        row, at = index.occurrences(patterns)
        yield length, place[at], windows.items[length], row


def _search_block(block: Block, windows: Windows, before: list[dict]) -> list[dict]:
    """What is found in each text, with what earlier groups of items found."""
    found, n = words(block, ALNUM), len(block.starts) - 1
    hit, items = np.zeros(len(found.hash) + 1, np.int64), {}
    for length, first, ids, row in _find(found, windows):
        np.add.at(hit, first, 1)
        np.add.at(hit, first + length, -1)
        for pair in np.unique(found.text[first] * len(ids) + row).tolist():
            items.setdefault(pair // len(ids), set()).update(ids[pair % len(ids)])
    covered = np.cumsum(hit[:-1]) > 0
    for text, old in enumerate(before):
        for span in old["spans"]:
            covered |= (found.text == text) & np.isin(found.start - block.starts[text], np.arange(span["start"], span["end"]))
        items.setdefault(text, set()).update(old["item_ids"]) if old["item_ids"] else None
    spans: dict[int, list[dict]] = {}
    new = np.flatnonzero(covered & ~np.concatenate([[False], covered[:-1] & (found.text[1:] == found.text[:-1])])[:len(covered)])
    last = np.flatnonzero(covered & ~np.concatenate([covered[1:] & (found.text[1:] == found.text[:-1]), [False]])[:len(covered)])
    for a, b in zip(new, last):
        t = int(found.text[a])
        spans.setdefault(t, []).append({"start": int(found.start[a] - block.starts[t]), "end": int(found.end[b] - block.starts[t])})
    n_words, n_hit = np.bincount(found.text, minlength=n), np.bincount(found.text[covered], minlength=n)
    return [{"n_words": int(n_words[t]), "n_hit": int(n_hit[t]), "item_ids": sorted(items.get(t, ())), "spans": spans.get(t, [])}
            for t in range(n)]


def _without(text: str, spans: list[dict]) -> str:
    """A text without the bytes of the spans, with CUT in their places."""
    data, parts, end = text.encode(), [], 0
    for span in spans:
        parts.append(data[end:span["start"]])
        end = span["end"]
    return CUT.join(x.decode() for x in [*parts, data[end:]])


def _search(docs: DataFrame, items: DataFrame, window: int, column: str | None) -> DataFrame:
    """`docs` with what is found in `column`, or, without one, with texts that are cut."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // ITEM_BYTES + 1
    docs = docs.drop(column) if column else docs
    names, at, found_name = docs.columns, docs.columns.index("text"), column or "found"
    while found_name in names:
        found_name += "_"
    out = docs.withColumn(found_name, F.lit(None).cast(FOUND_SCHEMA))
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).toArrow()
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in own["text"].chunks] or [pa.array([], pa.large_string())])
        windows = item_windows(own["item_id"].to_pylist(), texts, window)
        cut = column is None and group == groups - 1

        @frees_memory
        def search(batches: Iterator[pa.RecordBatch], windows: Windows = windows, cut: bool = cut) -> Iterator[pa.RecordBatch]:
            nothing = {"spans": [], "item_ids": []}
            for batch in batches:
                before, found = batch.column(batch.num_columns - 1), []
                for block in blocks(batch.column("text")):
                    known = before.slice(block.first, len(block.starts) - 1)
                    found += _search_block(block, windows, [] if known.null_count == len(known) else [
                        x or nothing for x in known.to_pylist()])
                columns = batch.columns[:-1]
                if not cut:
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _FOUND)], [*names, found_name])
                    continue
                texts = columns[at].to_pylist()
                for row, f in enumerate(found):
                    if f["spans"]:
                        texts[row] = _without(texts[row], f["spans"])
                columns[at] = pa.array(texts, columns[at].type)
                yield pa.RecordBatch.from_arrays(columns, names)

        out = (staged(out, "passages") if group else out).mapInArrow(search, docs.schema if cut else out.schema)
    return out


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, column: str = "found") -> DataFrame:
    """Add `column` to `docs`: n_words, n_hit (words in any occurrence of a
    window), item_ids (of these windows, as sorted strings) and spans, the
    bytes of the text that the hit words take up, merged. It replaces a column
    of that name.

    Words are runs of letters and digits, whatever the case of A-Z. Null
    texts have none; a null item_id isn't reported, but its words are hit.
    `items` (item_id, text) go to all tasks in groups of bounded size.
    """
    return _search(docs, items, window, column)


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with their own columns, without the words that
    find_passages() hits. CUT stands in the place of each passage; texts
    without one stay as they are, to the byte."""
    return _search(docs, items, window, None)


def find_benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the items of the benchmark table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.item_ids", "found.spans")
