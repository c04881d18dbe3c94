"""Benchmark passages in training documents, by SimHash over item-sized windows.

A benchmark item is looked for in windows of its own length in words. Each
window has a 64-bit SimHash of its words; eight blocks of eight bits index the
items' fingerprints, each entered with every value one bit away. A fingerprint
within 15 bits of an item's differs by at most one bit in one block at least,
so the index finds every one of them. Those windows are then compared exactly:
the letters in shared five-word shingles against the letters in all shingles of
both.

A window can only be similar if it shares a shingle with the item, so windows
without one get no fingerprint; that leaves out nearly all of a clean corpus
and no result. The benchmark is read in blocks of bounded size, each of which
makes one pass over the documents without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.scan import ALNUM, Words, chunks, combine, mix
from formcast.llm.storage import table

ITEMS_PER_BLOCK = 20_000
RADIUS = 15
SHINGLE_WORDS = 5
SIMILARITY = 0.8
_SEEN_BITS = 22
_BLOCK_SHIFTS = np.arange(0, 64, 8, dtype=np.uint64)
_NEAR = np.array([0, *(1 << b for b in range(8))], dtype=np.uint64)


def _votes(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the words' +1/-1 bits: (words + 1) x 64."""
    bits = np.unpackbits(mix(hashes).view(np.uint8).reshape(-1, 8), axis=1)
    out = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(bits.astype(np.int8) * 2 - 1, axis=0, dtype=np.int32, out=out[1:])
    return out


def fingerprints(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` words from each start."""
    votes = _votes(hashes)
    return np.packbits(votes[starts + length] > votes[starts], axis=1).view(np.uint64).ravel()


class _Length:
    """The items of one length in words, with the index of their fingerprints."""

    def __init__(self) -> None:
        self.items: list[int] = []

    def build(self, prints: np.ndarray) -> None:
        self.prints = prints
        blocks = (prints[:, None] >> _BLOCK_SHIFTS) & np.uint64(255)
        self.index = []
        for b in range(8):
            values = (blocks[:, b, None] ^ _NEAR).ravel()
            owners = np.repeat(np.arange(len(prints)), len(_NEAR))
            order = np.argsort(values, kind="stable")
            self.index.append((np.searchsorted(values[order], np.arange(257)), owners[order]))

    def near(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) pairs whose fingerprints are within the radius."""
        pairs = []
        for b, (bounds, owners) in enumerate(self.index):
            value = ((windows >> _BLOCK_SHIFTS[b]) & np.uint64(255)).astype(np.int64)
            count = bounds[value + 1] - bounds[value]
            window = np.repeat(np.arange(len(windows)), count)
            turn = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
            item = owners[np.repeat(bounds[value], count) + turn]
            close = np.bitwise_count(windows[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[close] * len(self.prints) + item[close])
        found = np.unique(np.concatenate(pairs))
        return found // len(self.prints), found % len(self.prints)


def _weighted(hashes: np.ndarray, letters: np.ndarray, k: int) -> dict[int, int]:
    """Shingles of ``k`` words with their number of letters."""
    total = np.concatenate(([0], np.cumsum(letters)))
    return dict(zip(combine(hashes, k).tolist(), (total[k:] - total[:-k]).tolist(), strict=True))


def similarity(a: dict[int, int], b: dict[int, int]) -> float:
    """Letters in shared shingles over letters in the shingles of either side."""
    shared = sum(w for s, w in a.items() if s in b)
    whole = sum(a.values()) + sum(b.values()) - shared
    return shared / whole if whole else 0.0


class Benchmark:
    """A block of items, ready to be looked for in documents."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.shingles, self.lengths = ids, [], {}
        self.sizes = sorted({SHINGLE_WORDS})
        owners: dict[int, dict[int, set[int]]] = {}
        column = pa.array(texts, pa.string())
        prints: dict[int, list[int]] = {}
        for chunk in chunks(column):
            words = Words(chunk, ALNUM)
            hashes, letters = words.hashes(), words.ends - words.starts
            for d in range(len(chunk)):
                own = slice(words.bounds[d], words.bounds[d + 1])
                n, item = int(words.bounds[d + 1] - words.bounds[d]), len(self.shingles)
                k = min(SHINGLE_WORDS, n)
                self.shingles.append(_weighted(hashes[own], letters[own], k) if n else {})
                if n:
                    self.lengths.setdefault(n, _Length()).items.append(item)
                    prints.setdefault(n, []).append(fingerprints(hashes[own], np.array([0]), n)[0])
                    for s in self.shingles[-1]:
                        owners.setdefault(k, {}).setdefault(s, set()).add(n)
        for n, found in prints.items():
            self.lengths[n].build(np.array(found, dtype=np.uint64))
        self.owners = owners
        self.known = {}
        for k, by_shingle in owners.items():
            seen = np.zeros(1 << _SEEN_BITS, dtype=bool)
            seen[np.array(list(by_shingle), dtype=np.uint64) >> np.uint64(64 - _SEEN_BITS)] = True
            self.known[k] = seen

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, float]]:
        """``(row, item, first word, words, similarity)`` of each item's best window."""
        for chunk in chunks(column):
            words = Words(chunk, ALNUM)
            hashes, letters = words.hashes(), words.ends - words.starts
            for k, seen in self.known.items():
                runs = combine(hashes, k)
                maybe = np.flatnonzero(seen[runs >> np.uint64(64 - _SEEN_BITS)])
                owner = np.searchsorted(words.bounds, maybe, side="right") - 1
                inside = maybe + k <= words.bounds[owner + 1]
                hits: dict[tuple[int, int], list[int]] = {}
                for at, d in zip(maybe[inside].tolist(), owner[inside].tolist(), strict=True):
                    for n in self.owners[k].get(int(runs[at]), ()):
                        hits.setdefault((d, n), []).append(at)
                for (d, n), places in hits.items():
                    own = slice(words.bounds[d], words.bounds[d + 1])
                    places = np.array(places) - words.bounds[d]
                    for item, best in self._best(hashes[own], letters[own], k, n, places).items():
                        yield chunk.first + d, item, -best[1], min(n, own.stop - own.start), best[0]

    def _best(self, hashes, letters, k: int, n: int, places: np.ndarray) -> dict[int, tuple[float, int]]:
        size, best = min(n, len(hashes)), {}
        starts = np.unique((places[:, None] - np.arange(size - k + 1)).ravel())
        starts = starts[(starts >= 0) & (starts + size <= len(hashes))]
        parts = np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1)
        group = self.lengths[n]
        for part in parts:
            for at in range(0, len(part), 4096):
                own = part[at:at + 4096]
                low, high = own[0], own[-1] + size
                windows = fingerprints(hashes[low:high], own - low, size)
                for w, i in zip(*group.near(windows), strict=True):
                    start, item = int(own[w]), group.items[i]
                    alike = similarity(_weighted(hashes[start:start + size], letters[start:start + size], k), self.shingles[item])
                    if alike >= SIMILARITY:
                        best[item] = max(best.get(item, (0.0, 0)), (alike, -start))
        return best


def _search(block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = block.value
        for batch in batches:
            ids, rows = batch.column("doc_id"), list(benchmark.find(batch.column("text")))
            if rows:
                row, item, start, size, alike = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), pa.array([benchmark.ids[i] for i in item], pa.int64()),
                     pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(alike, pa.float64())],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) in the texts of
    ``docs`` (``doc_id``, ``text``); other columns are ignored.

    Returns a row for each document and item that it holds at a similarity of
    0.8 or more: ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of the
    best window (the first of equals), ``similarity``. Clean documents have no
    row. Words are runs of letters and digits, A-Z lower-cased. NULL or empty
    texts match nothing on either side; items with NULL ids are reported with
    NULL; items under five words must occur whole.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    blocks = -(-items.count() // items_per_block)
    found = spark.createDataFrame([], schema)
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        block = spark.sparkContext.broadcast(Benchmark([r.item_id for r in part], [r.text for r in part]))
        matches = texts.mapInArrow(_search(block), schema)
        found = matches if b == 0 else found.unionByName(matches)
    return found


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of the benchmark."""
    return benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
