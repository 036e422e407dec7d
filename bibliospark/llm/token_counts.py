"""Count the tokens of each section of a text, as the model will see them.

A text is encoded once, as a whole: encoding its sections one by one would
cut tokens at their borders and count more of them. The tokens' character
spans are then joined to the sections' spans.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bibliospark.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the rank file's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str):
    """The encoding of a rank file and the byte length of each of its tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def token_spans(text: str, ranks_file: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token of a text. Tokens that share a
    character, as parts of its bytes, all have it in their span."""
    encoding, sizes = _encoding(ranks_file)
    ends = np.cumsum(sizes[np.array(encoding.encode_ordinary(text), np.int64)])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
    data = np.frombuffer(text.encode(), np.uint8)
    if len(data) == len(text):
        return starts, ends - 1
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1]


def line_starts(text: str) -> np.ndarray:
    """Where the lines of a text begin; a line holds the line end after it."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 10)
    return np.concatenate([[0], ends + 1]).astype(np.int64)


def section_token_counts(docs: DataFrame, ranks_file: str | None = None, sections: str | None = None,
                         crossing: str = "first") -> DataFrame:
    """Tokens of each section of every whole text: doc_id, section (from 0),
    start and end (characters), n_tokens, and n_crossing, those of them that
    reach into another section.

    `sections` names an array column with the ascending characters at which
    sections begin; the first one begins at 0 in any case, and each lasts
    until the next. Without it, or where it is null, each line is a section.
    A token over a border counts in full for the section of its `crossing`
    ("first" or "last") character, so a text's counts add up to its tokens.
    A null or empty text has one empty section.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing must be 'first' or 'last'")
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, section int, start bigint, end bigint, n_tokens bigint, n_crossing bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            given = batch.column("sections").to_pylist() if sections else [None] * batch.num_rows
            parts = []
            for text, begins in zip(batch.column("text").to_pylist(), given):
                text = text or ""
                starts = line_starts(text) if begins is None else np.unique(np.clip([0, *begins], 0, len(text)))
                first, last = token_spans(text, path)
                a, b = (np.searchsorted(starts, x, "right") - 1 for x in (first, last))
                own, n = (a if crossing == "first" else b), len(starts)
                parts.append((np.arange(n), starts, np.append(starts[1:], len(text)), np.bincount(own, minlength=n),
                              np.bincount(own[a != b], minlength=n)))
            rows = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            columns = [pa.array(np.concatenate(c), t) for c, t in zip(zip(*parts), (pa.int32(), *[pa.int64()] * 4))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *columns],
                                             [c.split()[0] for c in schema.split(", ")])

    wanted = [docs["doc_id"], docs["text"]] + ([docs[sections].alias("sections")] if sections else [])
    return docs.select(*wanted).mapInArrow(count, schema)


def line_token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of every document."""
    return section_token_counts(read_table(spark, data_dir, "documents"))
