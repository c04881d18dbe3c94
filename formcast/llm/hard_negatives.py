"""Hard negatives: rows of other labels that score nearly as high as true matches.

Candidates get one more component that brings them all to the same length, so the
nearest ones to an anchor are those with the largest inner product. Cover trees over
these points are built once and stored. A node's centre and covering radius bound the
scores of everything below it from both sides. The search takes the node with the
highest bound first and leaves out those whose scores all lie outside the range that
an anchor's positives allow, or below its best finds; what remains is scored exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.storage import new_run_folder, saved
from formcast.llm.vector_search import products

SCALE = 256
ANCHORS_PER_BLOCK = 8192
LEAF = 128
CHILDREN = 16
NOTHING = -(1 << 62)
_FOUND = "anchor_id long, slot int, vec_id long, score long"


class CoverTree:
    """Nodes level by level; node i holds the rows ``start[i]:stop[i]`` and its
    children are ``first[i]:first[i] + count[i]``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        squares = (points ** 2).sum(axis=1)
        self.square = float(squares.max())  # of every point's length, once lengthened
        long = np.column_stack((points, np.sqrt(self.square - squares)))
        order, spans, centers, radii, first, count = np.arange(len(ids)), [(0, len(ids))], [], [], [], []
        for start, stop in spans:
            own = long[order[start:stop]]
            centers.append(own.mean(axis=0))
            away = np.linalg.norm(own - centers[-1], axis=1)
            radii.append(away.max())
            first.append(len(spans))
            if stop - start > LEAF and radii[-1] > 0:
                owner = self._cover(own, away)
                order[start:stop] = order[start:stop][np.argsort(owner, kind="stable")]
                edges = start + np.concatenate(([0], np.cumsum(np.bincount(owner))))
                spans += [(a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a]
            count.append(len(spans) - first[-1])
        self.center, self.radius = np.array(centers), np.array(radii)
        self.first, self.count = np.array(first), np.array(count)
        self.start, self.stop = np.array(spans).T
        self.ids, self.labels = ids[order], labels[order]
        self.labels_within = np.array([(self.labels[a:b].min(), self.labels[a:b].max()) for a, b in spans])
        self.points = points[order].astype(np.result_type(np.min_scalar_type(int(points.min())), np.min_scalar_type(int(points.max()))))

    @staticmethod
    def _cover(own: np.ndarray, away: np.ndarray) -> np.ndarray:
        """The child of each point. The point farthest from all children opens the
        next one, until they cover the node within half its radius."""
        near, owner, pick = np.full(len(own), np.inf), np.zeros(len(own), np.int64), int(away.argmax())
        for child in range(CHILDREN):
            distance = np.linalg.norm(own - own[pick], axis=1)
            closer = distance < near
            near[closer], owner[closer] = distance[closer], child
            pick = int(near.argmax())
            if near[pick] <= away.max() / 2:
                break
        return owner


class Anchors:
    """A block of anchors with one or more score ranges each and the ``k`` best
    rows found in every range; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        self.ids, self.labels, self.points, self.low, self.high, self.same = ids, labels, points, low, high, same
        self.score = np.full((*low.shape, k), NOTHING)
        self.id = np.full((*low.shape, k), np.iinfo(np.int64).max)

    def _open(self, rows: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        least = np.maximum(self.low[rows], self.score[rows, :, -1])
        return ((upper[:, None] >= least) & (lower[:, None] <= self.high[rows])).any(axis=1)

    def _holds(self, rows: np.ndarray, first: int, last: int) -> np.ndarray:
        """Whether a node with labels from ``first`` to ``last`` can hold a row that counts."""
        own = self.labels[rows]
        return (first <= own) & (own <= last) if self.same else (first != own) | (own != last)

    def search(self, tree: CoverTree) -> int:
        """Find the best rows of ``tree``; returns how many scores it took."""
        squares = (self.points ** 2).sum(axis=1)
        everyone, wide = np.arange(len(self.ids)), np.full(len(self.ids), np.inf)
        waiting, scored = [(0.0, 0, everyone, -wide, wide)], 0
        while waiting:
            _, node, rows, lower, upper = heappop(waiting)
            rows = rows[self._open(rows, lower, upper) & self._holds(rows, *tree.labels_within[node])]
            if not len(rows):
                continue
            if not tree.count[node]:
                own = slice(tree.start[node], tree.stop[node])
                self._offer(rows, tree.ids[own], tree.labels[own], tree.points[own].astype(float))
                scored += len(rows) * (own.stop - own.start)
                continue
            children = np.arange(tree.first[node], tree.first[node] + tree.count[node])
            center, both = tree.center[children], squares[rows, None] + tree.square
            apart = np.sqrt(np.maximum(squares[rows, None] + (center ** 2).sum(axis=1) - 2 * self.points[rows] @ center[:, :-1].T, 0))
            margin = 1 + 1e-7 * both  # rounding
            most = (both - np.maximum(apart - tree.radius[children], 0) ** 2) / 2 + margin
            least = (both - (apart + tree.radius[children]) ** 2) / 2 - margin
            for c, child in enumerate(children):
                fits = self._open(rows, least[:, c], most[:, c])
                if fits.any():
                    heappush(waiting, (-most[fits, c].max(), int(child), rows[fits], least[fits, c], most[fits, c]))
        return scored

    def _offer(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        scores, k = products(self.points[rows], points), self.id.shape[2]
        fits = ((labels == self.labels[rows, None]) == self.same) & (ids != self.ids[rows, None])
        for slot in range(self.low.shape[1]):
            least = np.maximum(self.low[rows, slot], self.score[rows, slot, -1])
            row, column = np.nonzero(fits & (scores >= least[:, None]) & (scores <= self.high[rows, slot, None]))
            if not len(row):
                continue
            changed = np.unique(rows[row])
            owner = np.concatenate((np.repeat(changed, k), rows[row]))
            score = np.concatenate((self.score[changed, slot].ravel(), scores[row, column]))
            found = np.concatenate((self.id[changed, slot].ravel(), ids[column]))
            turn = np.lexsort((found, -score, owner))
            best = turn[np.searchsorted(owner[turn], changed)[:, None] + np.arange(k)]
            self.score[changed, slot], self.id[changed, slot] = score[best], found[best]

    def rows(self) -> pa.RecordBatch:
        row, slot, rank = np.nonzero(self.score > NOTHING)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[row]), pa.array(slot.astype(np.int32)), pa.array(self.id[row, slot, rank]),
                                           pa.array(self.score[row, slot, rank])], names=["anchor_id", "slot", "vec_id", "score"])


def _usable(batch: pa.RecordBatch | pa.Table, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and whole-numbered vectors of the rows that take part, by length."""
    vectors = batch.column("embedding")
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a NULL component becomes NaN
    at, ids, labels = np.cumsum(sizes) - sizes, batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        own = flat[at[rows, None] + np.arange(size)]
        good = np.isfinite(own).all(axis=1)
        if good.any():
            yield ids[rows[good]], labels[rows[good]], np.floor(own[good] * scale)


def _grow(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, points in _usable(batch, scale):
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(CoverTree(ids, labels, points))], pa.binary())], names=["tree"])

    return run


def _best(trees: DataFrame, block: list[Anchors], k: int) -> DataFrame:
    """The ``k`` best rows of all ``trees`` in each range of the block, ranked."""
    sent = trees.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pickle.loads(pickle.dumps(sent.value))
        for batch in batches:
            for packed in batch.column("tree"):
                tree = pickle.loads(packed.as_buffer())
                for anchors in own:
                    if anchors.points.shape[1] == tree.points.shape[1]:
                        anchors.search(tree)
        yield from (anchors.rows() for anchors in own)

    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return trees.mapInArrow(run, _FOUND).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def _ranges(ids: np.ndarray, found: pd.DataFrame, slots: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that a negative may have, by anchor and positive."""
    turn = np.argsort(ids)
    found = found[np.isin(found.anchor_id, ids)]
    row, slot, score = turn[np.searchsorted(ids[turn], found.anchor_id)], found["rank"].to_numpy() - 1, found.score.to_numpy()
    least, most = np.full((len(ids), slots), -NOTHING), np.full((len(ids), slots), NOTHING)
    least[row, slot], most[row, slot] = -(-low * score // 100), high * score // 100
    return least, most


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = SCALE, block: int = ANCHORS_PER_BLOCK) -> DataFrame:
    """Negatives for the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``)
    where ``is_anchor`` holds.

    A row's score is its inner product with the anchor; components count as
    floor(scale * x). An anchor's positives are its ``positives`` best other rows of
    the same label. For each of them, the ``negatives`` best rows of other labels are
    returned whose score lies between ``low`` and ``high`` percent of the positive's:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. Ties go to the smaller vec_id; fewer rows
    are returned where fewer exist, and none for a positive below zero.

    Rows with a NULL id, label or vector, an empty vector, or a NULL or non-finite
    component take no part. Only vectors of equal length are compared. Of anchors
    that repeat an id one is used; repeated candidates each count. Anchors are taken
    ``block`` at a time, one pass over the stored trees for their positives and one
    for their negatives.
    """
    spark = vectors.sparkSession
    rows = (vectors.where("vec_id is not null and embedding is not null and label is not null")
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("anchor")))
    trees = saved(rows.drop("anchor").mapInArrow(_grow(scale), "tree binary"), "trees")
    anchors = saved(rows.where("anchor").drop("anchor").dropDuplicates(["vec_id"]), "anchors")
    blocks, path = max(1, -(-anchors.count() // block)), new_run_folder(spark, "negatives")
    for b in range(blocks):
        batches = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow().combine_chunks().to_batches()
        own = [group for batch in batches for group in _usable(batch, scale)]
        whole = [(np.full((len(ids), 1), NOTHING), np.full((len(ids), 1), -NOTHING)) for ids, _, _ in own]
        found = _best(trees, [Anchors(*a, *limits, True, positives) for a, limits in zip(own, whole, strict=True)], positives).toPandas()
        ranges = [Anchors(*a, *_ranges(a[0], found, positives, low, high), False, negatives) for a in own]
        matched = spark.createDataFrame(found, f"{_FOUND}, rank int").select(
            "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        (_best(trees, ranges, negatives).join(F.broadcast(matched), ["anchor_id", "slot"])  # at most ``positives`` rows for each anchor of the block
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return spark.read.schema("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long").parquet(path)
