"""Pack tokenized documents into training sequences of a fixed capacity.

Only lengths matter for packing, and there are no more lengths than the
capacity has tokens. So Spark counts the pieces of each length, the driver
plans the sequences from these counts alone, and every piece finds its place
from its length and its number among the pieces of that length. The plan's
size depends on the capacity, not on the documents.

The plan first pairs the large pieces (over a third of the capacity, so at
most two fit a sequence): the longest takes the longest partner that fits.
Then the small ones go, longest first, to the fullest sequence with room.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.llm.staging import frees_memory, small_side, staged
from bibliospark.sources.tables import read_table

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
#: Stands after each document.
END_ID = 0
#: Symbols that may follow a word; an apostrophe isn't among them, as 's and others are tokens.
SYMBOLS = ".,;:!?%*&$#|()[]"
#: Words of these letters, of which none changes in Unicode's normal form, can go to the tokenizer's model directly.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Strings whose ids a process remembers, to encode each of them only once, and the characters that
#: such a string has at most. Longer ones seldom come again.
REMEMBERED = 250_000
REMEMBERED_LENGTH = 24


class Encoder(dict):
    """Token ids of whole texts by a tokenizer that drops white space and
    splits words from symbols, as those of the CLIP family do.

    No token of such a tokenizer reaches across a space or a line end, so a
    text's ids are those of the strings between them, one after another. This
    is a dictionary of the strings seen. Most of these are words of LETTERS
    with or without symbols after them. They need none of the tokenizer's
    normalizing and splitting, which takes most of its time, so the letters go
    to its model as they are.

    A full dictionary keeps the strings it has, as frequent ones come early. It
    starts anew after as many unknown strings again, as texts may then be of
    another kind.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.is_word = re.compile(f"[{LETTERS}]+").fullmatch
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.signs = {ord(c): split(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if self.is_word(c)}  # as the model writes them
        self.unknown = 0

    def __missing__(self, string: str) -> bytes:
        word = string.rstrip(SYMBOLS)
        if not self.is_word(word):
            ids = array("i", self.tokenizer.encode(string, add_special_tokens=False).ids).tobytes()
        elif len(word) < len(string):
            return self[word] + self[string[len(word):]]
        else:
            word = word.lower()
            ids = array("i", [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.signs))]).tobytes()
        if len(self) >= REMEMBERED:
            self.unknown += 1
        elif len(string) <= REMEMBERED_LENGTH:
            self[string] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        if self.unknown > REMEMBERED:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), np.int32)

    def clear(self) -> None:
        super().clear()
        self.unknown = 0


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """Loaded once by each Python process, which works on many tasks and keeps the strings of earlier ones."""
    return Encoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Encode every document, end it with END_ID and cut what is longer than
    the capacity into pieces of that length and a rest.

    Returns doc_id, piece (from 0), start, length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), ids if `keep_ids`, and task and
    number, which count the pieces of equal length within a task. A null
    text counts as empty; its one piece is the end id.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {doc_type}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, number bigint"
              + (", ids array<int>" if keep_ids else ""))

    @frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, task, seen = shared_encoder(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            rows, which, all_ids = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoder.ids(text or ""), np.int32(END_ID))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
                    which.append(row)
                all_ids.append(ids)
            columns = [batch.column("doc_id").take(pa.array(which, pa.int64()))]
            columns += [pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))]
            if keep_ids:
                ends = np.cumsum([0] + [r[2] for r in rows]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(all_ids)))
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, ...]], int]:
    """Where the pieces of each length go, from how many there are.

    Returns the number of sequences and places (length, first, n, per_sequence,
    sequence, offset): piece number first + j of that length, j < n, is in
    sequence + j // per_sequence, at offset + j % per_sequence * length.
    """
    left, placed, places, used = dict(counts), defaultdict(int), [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
    rooms: list[int] = []  # its keys, ascending

    def put(length: int, n: int, per_sequence: int, sequence: int, offset: int) -> None:
        places.append((length, placed[length], n, per_sequence, sequence, offset))
        placed[length] += n
        left[length] -= n

    def offer(free: int, sequence: int, n: int) -> None:
        if n and free:
            if not room[free]:
                insort(rooms, free)
            room[free].append((sequence, n))

    large = sorted(x for x, n in counts.items() if 3 * x > capacity and n)
    while large:
        a = large[-1]
        fits = bisect_right(large, capacity - a)
        b = large[fits - 1] if fits else 0
        if b == a and left[a] == 1:
            b = large[fits - 2] if fits > 1 else 0
        n = left[a] // 2 if a == b else min(left[a], left[b]) if b else left[a]
        if a == b:
            put(a, 2 * n, 2, used, 0)
        else:
            put(a, n, 1, used, 0)
            if b:
                put(b, n, 1, used, a)
        offer(capacity - a - b, used, n)
        used += n
        large = [x for x in large if left[x]] if not left[a] or b and not left[b] else large

    for s in sorted((x for x, n in counts.items() if 3 * x <= capacity and n), reverse=True):
        while left[s]:
            at = bisect_left(rooms, s)
            if at == len(rooms):  # a new sequence for as many as fit
                new = -(-left[s] // (capacity // s))
                offer(capacity, used, new)
                used += new
                continue
            free = rooms[at]
            sequence, n = room[free].pop()
            if not room[free]:
                rooms.pop(at)
            each = min(free // s, left[s])
            take = min(n, left[s] // each)
            put(s, take * each, each, sequence, capacity - free)
            offer(free, sequence + take, n - take)
            offer(free - each * s, sequence, take)
    return places, used


def with_places(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its sequence_id and its offset there. `pieces` must be
    a stored table, as it is read more than once."""
    spark = pieces.sparkSession
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = staged(by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece_numbers")
    counts = {r.length: r.n for r in first.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row a length
    places, _ = plan_sequences(counts, capacity)
    plan = spark.createDataFrame(
        places, "length bigint, first bigint, n bigint, per_sequence bigint, sequence bigint, at bigint")
    j = F.col("nth") - F.col("first")
    return (
        pieces.join(small_side(first.drop("n")), ["task", "length"])
        .withColumn("nth", F.col("number") + F.col("before"))
        .join(F.broadcast(plan), "length")  # its size is bounded by the capacity
        .where((F.col("nth") >= F.col("first")) & (j < F.col("n")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(j / F.col("per_sequence")).cast("long"))
        .withColumn("offset", F.col("at") + j % F.col("per_sequence") * F.col("length"))
        .drop("task", "number", "before", "nth", "first", "n", "per_sequence", "sequence", "at")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document with its place in the sequences; see
    token_pieces(). `tokenizer` is a tokenizer file that drops white space; by
    default it is TOKENIZER_FILE in the folder that TOKENIZER_DIR names. An
    empty table gives an empty result; equal rows are packed each for itself."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_places(staged(token_pieces(docs, tokenizer, capacity, keep_ids), "token_pieces"), capacity)


def training_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, n_tokens, the doc_ids in order
    and the token ids, from pieces that kept their ids. No sequence holds more
    pieces than the capacity has tokens."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole documents table and tell each piece's place and checksum."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
