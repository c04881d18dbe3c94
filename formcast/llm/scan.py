"""Vectorised scanning of text columns inside Arrow batches.

Texts are never turned into Python strings: a batch's byte buffer is cut into
chunks of whole documents, and words, their 64-bit hashes and hashes of word
shingles come out of array operations over each chunk. Two words (or shingles)
have equal hashes when they are equal, and otherwise with a chance of about
2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words parted by white space (tab to carriage return, and space).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of ASCII letters, digits and anything outside ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = True
ALNUM[128:] = True


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, _BASE), np.full(n, _UNBASE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Chunk:
    """Whole documents of a batch: bytes, and where each document begins."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of ``column`` (NULL counts as empty) in chunks of about ``limit``
    bytes; a document longer than that has a chunk of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield Chunk(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


class Words:
    """The words of a chunk: byte spans, and ``bounds[d]:bounds[d + 1]`` for document d.

    ``cuts`` marks bytes at which a word begins even if it would go on."""

    def __init__(self, chunk: Chunk, letters: np.ndarray, cuts: np.ndarray | None = None):
        n = len(chunk.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:n + 1] = letters[chunk.data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[chunk.offsets] = True
        if cuts is not None:
            edge[:-1] |= cuts
        before, after = inside[:-1], inside[1:]
        self.chunk = chunk
        self.starts = np.flatnonzero(after & (~before | edge))
        self.ends = np.flatnonzero(before & (~after | edge))
        self.bounds = np.searchsorted(self.starts, chunk.offsets)

    def hashes(self) -> np.ndarray:
        """One hash per word, A-Z lower-cased."""
        data = self.chunk.data
        up, down = _powers(max(20, int(len(data)).bit_length()))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[LOWER[data]] * up[:len(data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def combine(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive values."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for i in range(1, k):
        total *= _BASE
        total += hashes[i:i + n]
    return mix(total + np.uint64(k))


def shingle_sets(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct hashes of its k-word shingles)`` for every row.

    A text with fewer than ``k`` words has its whole word sequence as the only
    shingle; one without words has none. Words are parted by ASCII white space.
    """
    for chunk in chunks(column):
        words = Words(chunk, NOT_SPACE)
        hashes = words.hashes()
        runs = combine(hashes, k)
        for d in range(len(chunk)):
            a, b = words.bounds[d], words.bounds[d + 1]
            if b - a >= k:
                found = np.unique(runs[a:b - k + 1])
            else:
                found = combine(hashes[a:b], int(b - a)) if b > a else runs[:0]
            yield chunk.first + d, found
