"""Whole texts as numpy arrays: words and their hashes for many texts at once.

Arrow hands a task its texts as one run of UTF-8 bytes. The functions here
find and hash the words of all these texts together, so no Python loop
touches a word. Hashes depend on the bytes alone and are the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)

_BYTES = np.arange(256)
#: Bytes as they are, but A-Z in lower case.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: 1 for digits, letters and every byte of a character beyond ASCII.
ALNUM = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)).astype(np.uint8)
#: 1 for every byte but ASCII white space.
NOT_SPACE = (~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])).astype(np.uint8)


class Block(NamedTuple):
    """The texts first..first+n-1 of a batch; text i is data[starts[i]:starts[i + 1]]."""

    first: int
    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """The words of a block in reading order, with the text each one is in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 places where
    they start and end. A null is an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, places, data = texts.buffers()
    starts = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0]:starts[-1]], starts - starts[0]


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a batch between texts into blocks of about `most` bytes."""
    data, starts = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield Block(first, data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
        first = last


def runs(data: np.ndarray, starts: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes of one kind other than 0;
    `kind` gives a kind for each byte value. No run crosses texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = kind[data]
    new = np.empty(len(data) + 1, bool)
    new[0] = new[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=new[1:-1])
    new[starts] = True
    edges = np.flatnonzero(new)
    full = kinds[edges[:-1]] > 0
    return edges[:-1][full], edges[1:][full]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number modulo 2**64 and those of its inverse."""
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(n, b, np.uint64)]))
                 for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any span of data follows, with the factors that make it the same anywhere."""
    size = BLOCK_BYTES
    while size < len(data):
        size *= 2
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return sums, down


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every span, whatever its length."""
    sums, down = _sums(data)
    return mixed((sums[end] - sums[start]) * down[start])


def byte_gram_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """The hash of the k bytes from each place on; its upper bits are the better ones."""
    sums, down = _sums(data)
    n = max(0, len(data) - k + 1)
    hashes = sums[k:k + n] - sums[:n]
    hashes *= down[:n]
    hashes *= _MIX
    return hashes


def words(block: Block, kind: np.ndarray) -> Words:
    """The words of a block, as runs() cuts them, in lower case (A-Z only)."""
    data = LOWER[block.data]
    start, end = runs(data, block.starts, kind)
    text = np.searchsorted(block.starts, start, "right") - 1
    return Words(start, end, text, span_hashes(data, start, end))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for each k words in a row, at the place of the first one; there
    are k - 1 fewer than words."""
    n = max(0, len(hashes) - k + 1)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = mixed(total + hashes[i:i + n])
    return total


def counts_per_text(text: np.ndarray, n: int) -> np.ndarray:
    """How many words each of the n texts of a block has."""
    return np.bincount(text, minlength=n).astype(np.int64)
