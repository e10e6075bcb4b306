"""Words and shingles of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than ASCII white space, with A-Z in lower case. Words are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower case for A-Z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: White space: the space and the bytes 9 to 13.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Everything but letters, digits and the bytes of non-ASCII characters.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of a word that are hashed for all words together; what is beyond is hashed word by word.
LONG = 256
BASE = np.uint64(0x9E3779B97F4A7C15)
SEED = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """`hashes` of all words in order; text i has those from `first[i]` up to `first[i + 1]`."""

    hashes: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most about `most` bytes of text, which bounds the memory of what follows."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(size, (size[begin - 1] if begin else 0) + most, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def by_slices(texts: pa.Array, rows_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """`rows_of` over the texts, a few megabytes at a time, so that memory doesn't grow with the batch."""
    parts = [rows_of(part["text"]) for part in slices(pa.record_batch({"text": texts}), "text")]
    return np.concatenate(parts) if parts else rows_of(texts)


def byte_column(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (and the last ends). Null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * SEED
    x = (x ^ (x >> np.uint64(29))) * BASE
    return x ^ (x >> np.uint64(32))


def words(texts: pa.Array | pa.ChunkedArray, blank: np.ndarray = BLANK, fold: np.ndarray = LOWER) -> Words:
    """Hash every word of every text. `blank` tells for each byte whether it ends a word, `fold` what it is read as."""
    data, bounds = byte_column(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = ~blank[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edge] |= inside[edge]
    starts = np.flatnonzero(begins)
    # Each word's hash is a polynomial in its bytes, whose last byte has the power 0: Horner's rule, a byte of every
    # word at a time, while it is long enough.
    length = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    low = fold[data]
    hashes = np.full(len(starts), SEED)
    order = np.argsort(-length, kind="stable")
    alive = np.searchsorted(-length[order], -np.arange(min(length.max(initial=0), LONG)), side="left")
    at, value = starts[order], hashes[order]
    for i, n in enumerate(alive):
        value[:n] = (value[:n] + low[at[:n] + i] + np.uint64(1)) * BASE
    hashes[order] = value
    for i in order[:np.searchsorted(-length[order], -LONG, side="left")]:
        rest = low[starts[i] + LONG:starts[i] + length[i]].tobytes()
        hashes[i] ^= np.uint64(int.from_bytes(blake2b(rest, digest_size=8).digest()))
    return Words(mixed(hashes), np.searchsorted(starts, bounds))


def shingles(found: Words, width: int = 5) -> Words:
    """Hash every run of `width` words of a text; a text with fewer words has one shingle of them all."""
    hashes, first = found
    count = np.diff(first)
    each = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(each)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], each)
    last = np.repeat(first[1:], each)
    value = np.full(len(at), SEED)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    for i in range(width):
        value = np.where(at + i < last, mixed(value * BASE + padded[at + i]), value)
    return Words(value, bounds)


def counts(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many entries of `mask` are true in each stretch between `bounds`."""
    total = np.zeros(len(bounds) - 1)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        total[full] = np.add.reduceat(mask, bounds[full], dtype=np.int64)
    return total
