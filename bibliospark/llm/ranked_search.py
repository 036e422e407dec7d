"""Ranked full-text search with hashed sketches of the documents.

A word adds its weight times its impact to a document's score; the impact grows
with the word's occurrences and falls with the document's length. Every
document gets a sketch: words are hashed to a few hundred places, and each
place keeps the highest impact of its words. One product of all queries with
the sketches of a block of documents bounds every score from above. Documents
are then scored exactly from the highest bound down, until no bound reaches
the score of the k-th best document so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.staging import staged
from bibliospark.llm.text_arrays import ALNUM, Block, Words, blocks, counts_per_text, words
from bibliospark.operators.topk import top_k_per_group
from bibliospark.sources.tables import read_table

#: Places in a sketch.
SKETCH = 1024
#: Items are searched for in groups of about this many bytes, one after another.
ITEM_BYTES = 1 << 20


class Queries(NamedTuple):
    """The distinct words of a group of items: `terms` are numbers in
    `vocabulary`, those of item i are terms[starts[i]:starts[i + 1]]."""

    keys: np.ndarray
    vocabulary: np.ndarray
    terms: np.ndarray
    starts: np.ndarray


class Corpus(NamedTuple):
    """Documents that have words, all their words, and each term's weight."""

    documents: int
    words: int
    weights: np.ndarray


def item_terms(keys: np.ndarray, texts: pa.Array) -> Queries:
    """What the items ask for; an item without words asks for nothing."""
    found = [(block.first + w.text, w.hash) for block in blocks(texts) for w in [words(block, ALNUM)]]
    item, hashes = (np.concatenate([np.zeros(0, t), *x]) for t, x in zip((np.int64, np.uint64), list(zip(*found)) or [(), ()]))
    vocabulary, number = np.unique(hashes, return_inverse=True)
    pairs = np.unique(item * max(1, len(vocabulary)) + number)
    starts = np.searchsorted(pairs, np.arange(len(keys) + 1) * max(1, len(vocabulary)))
    return Queries(keys, vocabulary, pairs % max(1, len(vocabulary)), starts)


def _known_terms(found: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """text * len(vocabulary) + term of each term in each text, ascending, and how often it occurs there."""
    number = np.minimum(np.searchsorted(vocabulary, found.hash), len(vocabulary) - 1)
    known = vocabulary[number] == found.hash
    return np.unique(found.text[known] * len(vocabulary) + number[known], return_counts=True)


def count_corpus(docs: DataFrame, vocabulary: np.ndarray) -> Corpus:
    """Count all documents and words, and the documents that hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = words(block, ALNUM)
                total[:-2] += np.bincount(_known_terms(found, vocabulary)[0] % len(vocabulary), minlength=len(vocabulary))
                total[-2:] += np.count_nonzero(counts_per_text(found.text, len(block.starts) - 1)), len(found.text)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()  # the items' terms
    total = np.zeros(len(vocabulary) + 2, np.int64)
    for term, n in rows:
        total[term] = n
    weights = np.floor(1000 * np.log((2 * total[-2] + 2) / (2 * total[:-2] + 1))).astype(np.int64)
    return Corpus(int(total[-2]), int(total[-1]), weights)


def _search_block(block: Block, asked: Queries, corpus: Corpus, lookups: np.ndarray, best: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(item, texts, scores) of the texts that are among an item's best so far.
    `best` has the highest scores of each item, ascending, and is brought up to date."""
    found, n, size = words(block, ALNUM), len(block.starts) - 1, len(asked.vocabulary)
    keys, times = _known_terms(found, asked.vocabulary)
    places = lookups.shape[1]
    length = 50 + 50 * counts_per_text(found.text, n) * corpus.documents // max(1, corpus.words)
    impact = 1_000_000_000 * times // (1000 * times + 20 * length[keys // size])
    sketches = np.zeros(n * places)
    np.maximum.at(sketches, keys // size * places + (asked.vocabulary[keys % size] % np.uint64(places)).astype(np.int64), impact)
    bounds = lookups @ sketches.reshape(n, places).T
    k = best.shape[1]
    for item in np.flatnonzero(bounds.max(1) >= np.maximum(best[:, 0], 1)):
        terms = asked.terms[asked.starts[item]:asked.starts[item + 1]]
        texts = np.flatnonzero(bounds[item] >= max(best[item, 0], 1))
        texts, scored = texts[np.argsort(-bounds[item, texts])], []
        for first in range(0, len(texts), k):
            if bounds[item, texts[first]] < best[item, 0]:
                break
            wanted = texts[first:first + k, None] * size + terms
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            scored.append(np.where(keys[at] == wanted, corpus.weights[terms] * impact[at], 0).sum(1))
            best[item] = np.sort(np.concatenate([best[item], scored[-1]]))[-k:]
        scores = np.concatenate(scored)
        good = scores >= max(best[item, 0], 1)
        yield item, texts[:len(scores)][good], scores[good]


def _first(table: pa.Table, k: int) -> pa.Table:
    """The k best documents of each item, equal scores by id."""
    order = pc.sort_indices(table, [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")], null_placement="at_start")
    table = table.take(order)
    item = table["item"].to_numpy()
    return table.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _search(docs: DataFrame, asked: Queries, corpus: Corpus, k: int) -> DataFrame:
    """(item, doc_id, score): the k best documents of every item in each partition."""
    item_of = np.repeat(np.arange(len(asked.keys)), np.diff(asked.starts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = np.zeros((len(asked.keys), SKETCH))
        np.add.at(lookups, (item_of, (asked.vocabulary[asked.terms] % np.uint64(SKETCH)).astype(np.int64)), corpus.weights[asked.terms])
        best, kept = np.zeros((len(asked.keys), k), np.int64), None
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = list(_search_block(block, asked, corpus, lookups, best))
                if found:
                    items = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                    texts, scores = (np.concatenate([f[i] for f in found]) for i in (1, 2))
                    new = pa.table({"item": items, "doc_id": batch.column("doc_id").take(pa.array(block.first + texts)), "score": scores})
                    kept = _first(pa.concat_tables([kept, new]) if kept else new, k)
        if kept:
            yield from kept.set_column(0, "item", pa.array(asked.keys[kept["item"].to_numpy()])).to_batches()

    return docs.mapInArrow(search, f"item bigint, doc_id {dict(docs.dtypes)['doc_id']}, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k documents (doc_id, text) with the highest scores above 0 for each
    row of `items` (item_id, text): item_id, rank from 1, doc_id and score.

    Words are runs of letters and digits, whatever the case of A-Z, and an
    item's words count once. Equal scores go by ascending doc_id. Documents and
    items without words or text match nothing. Items with equal ids are ranked
    each on their own. Words are compared by 64-bit hashes. The items go to all
    tasks in groups of bounded size, equal texts once.
    """
    docs = docs.select("doc_id", "text")
    items = items.where("text IS NOT NULL").select("item_id", "text", F.xxhash64("text").alias("item"))
    texts = items.dropDuplicates(["item"]).select("item", "text")
    groups = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // ITEM_BYTES + 1
    found = []
    for group in range(groups):
        own = texts.where(F.pmod("item", F.lit(groups)) == group).toArrow()
        asked = item_terms(own["item"].to_numpy(), pa.concat_arrays([c.cast(pa.large_string()) for c in own["text"].chunks]
                                                                    or [pa.array([], pa.large_string())]))
        if len(asked.vocabulary):
            found.append(_search(docs, asked, count_corpus(docs, asked.vocabulary), k))
    if not found:
        return items.join(docs.where("false"), F.lit(False)).select(
            "item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    best = top_k_per_group(staged(reduce(DataFrame.unionByName, found), "search_results"), ["item"],
                           [F.desc("score"), F.asc("doc_id")], k, "doc_id")
    return items.join(best, "item").select("item_id", "rank", "doc_id", "score")


def best_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
