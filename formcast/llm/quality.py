"""Document quality from statistics of the whole text, by boosted trees.

One pass over the texts turns each document into a fixed row of statistics:
shares of byte classes, word lengths, and how much of it repeats as words, word
pairs or lines. Histogram gradient boosting learns from a bounded, documented
number of labelled rows; the fitted trees are complete binary trees held in flat
arrays, so scoring a batch is a few array lookups per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.scan import NOT_SPACE, Words, chunks, combine
from formcast.llm.storage import saved, table

#: Most labelled rows that a fit reads; beyond it, those with the smallest hash of their id.
TRAINING_ROWS = 40_000
ACCEPTED = 0.3

_NOT_BREAK = np.ones(256, dtype=bool)
_NOT_BREAK[10] = False
_CLASSES = np.full(256, 5)  # control characters and everything unlisted below
_CLASSES[[9, 11, 12, 13, 32]] = 0
_CLASSES[10] = 1
_CLASSES[33:127] = 2  # symbols
_CLASSES[48:58] = 3
_CLASSES[65:91] = 4
_CLASSES[97:123] = 6
_CLASSES[128:] = 7
_CLASSES[[33, 63]] = 8
_CLASSES[[44, 46, 58, 59, 39, 34, 40, 41, 45]] = 9  # usual punctuation
_N_CLASSES = 10

FEATURES = [*(f"share_{c}" for c in ("blank", "break", "symbol", "digit", "upper", "control", "lower", "other",
                                     "mark", "punctuation")),
            "log_bytes", "log_words", "word_bytes", "word_bytes_deviation", "odd_endings", "single_symbols",
            "distinct_words", "top_word", "repeated_next", "distinct_pairs", "distinct_lines", "words_per_line"]


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros throughout."""
    out = np.zeros((len(column), len(FEATURES)), dtype=np.float32)
    for chunk in chunks(column):
        n = len(chunk)
        rows = out[chunk.first:chunk.first + n]
        size = np.maximum(np.diff(chunk.offsets), 1)
        kinds = _CLASSES[chunk.data]
        owner = np.repeat(np.arange(n), np.diff(chunk.offsets))
        rows[:, :_N_CLASSES] = np.bincount(owner * _N_CLASSES + kinds, minlength=n * _N_CLASSES).reshape(n, -1) / size[:, None]
        words, lines = Words(chunk, NOT_SPACE), Words(chunk, _NOT_BREAK)
        hashes, line_hashes = words.hashes(), lines.hashes()
        pairs = combine(hashes, 2)
        length = (words.ends - words.starts).astype(float)
        last = kinds[words.ends - 1]
        odd = np.isin(last, (2, 8))
        single = (length == 1) & (last == 2)
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = hashes[1:] == hashes[:-1]
        total = np.zeros((5, len(hashes) + 1))
        np.cumsum([length, length ** 2, odd, single, again], axis=1, out=total[:, 1:])
        a, b = words.bounds[:-1], words.bounds[1:]
        count = np.maximum(b - a, 1)
        mean, square, odd_share, single_share, next_share = (total[:, b] - total[:, a]) / count
        rows[:, 10] = np.log1p(np.diff(chunk.offsets))
        rows[:, 11] = np.log1p(b - a)
        rows[:, 12], rows[:, 13] = mean, np.sqrt(np.maximum(square - mean ** 2, 0))
        rows[:, 14], rows[:, 15], rows[:, 18] = odd_share, single_share, next_share
        for d in range(n):
            i, j = a[d], b[d]
            if j > i:
                ordered = np.sort(hashes[i:j])
                edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
                rows[d, 16] = (len(edges) - 1) / (j - i)
                rows[d, 17] = np.diff(edges).max() / (j - i)
                if j - i > 1:
                    rows[d, 19] = len(np.unique(pairs[i:j - 1])) / (j - i - 1)
                own = line_hashes[lines.bounds[d]:lines.bounds[d + 1]]
                rows[d, 20] = len(np.unique(own)) / len(own)
                rows[d, 21] = (j - i) / len(own)
    return out


@dataclass(frozen=True)
class Trees:
    """Complete binary trees in flat arrays: node i has children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # the same; a row goes right where its value is greater
    leaf: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        total = np.full(len(rows), self.base)
        each, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 1.0) -> Trees:
    """Gradient boosting of the logistic loss on histograms of binned features."""
    n, width = rows.shape
    inner = 2 ** depth - 1
    feature, threshold, leaf = (np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                                np.zeros((trees, inner + 1)))
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        return Trees(base, feature[:0], threshold[:0], leaf[:0])
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1]).astype(np.float32)) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width * bins + cell).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                    for v in (slope, weight))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all ** 2 / (h_all + penalty)
            gain[(h < 1) | (h_all - h < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for k, b in enumerate(best):
                f, c = divmod(int(b), bins)
                if gain[k, f, c] > 1e-6 and c < len(cuts[f]):
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][c]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, weight))
        leaf[t] = rate * g / (h + penalty)
        total += leaf[t][node - inner]
    return Trees(base, feature, threshold, leaf)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = statistics(batch.column("text"))
        offsets = np.arange(0, found.size + 1, len(FEATURES), dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))],
            names=["doc_id", "stats"])


def _scorer(trees: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("stats").flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.score(rows))], names=["doc_id", "score"])

    return run


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents that the fit never learns from: a fifth, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``) as ``labels``
    (``doc_id``, ``quality`` 0 or 1) marks quality.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1,
    higher: likelier of quality 1) and ``predicted`` (1 from a score of 0.3 on).
    Only the text's statistics enter a score. NULL and empty texts are scored
    from all-zero statistics; labels that are NULL or neither 0 nor 1 are not
    learned from, and repeated labels count once, with the higher value. Without
    labels of both kinds every score is the smoothed share of label 1.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    stats = saved(texts.mapInArrow(_measure, "doc_id long, stats array<float>"), "statistics")
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality")))
    share = min(1.0, 1.2 * training_rows / max(known.count(), 1))  # leaves few rows to rank
    known = known.where(F.xxhash64("doc_id") <= F.lit(min(2 ** 63 - 1, int(-2 ** 63 + 2 ** 64 * share))))
    sample = (stats.join(known, "doc_id").select("stats", F.col("quality").cast("double"), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).toPandas())
    rows = np.array(sample["stats"].tolist(), dtype=np.float32).reshape(-1, len(FEATURES))
    trees = fit_trees(rows, sample["quality"].to_numpy(dtype=float))
    return (stats.mapInArrow(_scorer(trees), "doc_id long, score double")
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))
