"""Exact top-k search by inner product with cover trees over both sides.

Queries are taken in blocks of bounded size. A block's cover tree goes to every
task; each task builds a cover tree over each batch of its vectors and walks
both trees together. For two nodes with centres q and p and covering radii r and
s, no pair below them scores above <q,p> + r|p| + s|q| + rs; the pair is dropped
if that is under the worst k-th score of the query node's group. The k-th scores
start from the block's own vectors and rise as a task goes on, so tasks return
few rows, which a ranked limit reduces to the k best of each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.storage import table

QUERIES_PER_BLOCK = 8192
LEAF = 64
CHILDREN = 16
SCALE = 1024


class CoverTree:
    """Nodes in flat arrays; node i holds the points ``start[i]:stop[i]``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.order = np.arange(len(points))
        self.center, self.radius, self.start, self.stop, self.children = [], [], [], [], []
        self._add(points, 0, len(points))
        self.ids, self.points = ids[self.order], points[self.order]
        self.center = np.array(self.center)
        self.radius, self.norm = np.array(self.radius), np.linalg.norm(self.center, axis=1)
        self.start, self.stop = np.array(self.start), np.array(self.stop)

    def _add(self, points: np.ndarray, start: int, stop: int) -> int:
        node, own = len(self.center), points[self.order[start:stop]]
        center = own.mean(axis=0)
        away = np.linalg.norm(own - center, axis=1)
        self.center.append(center)
        self.radius.append(away.max())
        self.start.append(start)
        self.stop.append(stop)
        self.children.append(np.zeros(0, np.int64))
        if stop - start > LEAF and away.max() > 0:
            near, owner = np.full(len(own), np.inf), np.zeros(len(own), np.int64)
            pick = int(away.argmax())
            for c in range(CHILDREN):  # the farthest point opens the next child until all are covered
                distance = np.linalg.norm(own - own[pick], axis=1)
                closer = distance < near
                near[closer], owner[closer] = distance[closer], c
                pick = int(near.argmax())
                if near[pick] <= away.max() / 2:
                    break
            turn = np.argsort(owner, kind="stable")
            self.order[start:stop] = self.order[start:stop][turn]
            edges = start + np.concatenate(([0], np.cumsum(np.bincount(owner))))
            self.children[node] = np.array([self._add(points, a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a])
        return node


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, queries: CoverTree, k: int, floor: np.ndarray | None = None):
        n = len(queries.ids)
        self.queries, self.k = queries, k
        self.score = np.full((n, k), np.iinfo(np.int64).min)
        self.id = np.full((n, k), np.iinfo(np.int64).max)
        self.floor = np.full(n, np.iinfo(np.int64).min) if floor is None else floor

    def worst(self) -> np.ndarray:
        return np.maximum(self.score[:, -1], self.floor)

    def offer(self, start: int, stop: int, ids: np.ndarray, points: np.ndarray) -> None:
        scores = products(self.queries.points[start:stop], points)
        own = self.queries.ids[start:stop]
        scores[own[:, None] == ids[None, :]] = np.iinfo(np.int64).min
        rows = np.flatnonzero(scores.max(axis=1) >= self.worst()[start:stop])
        for r in rows:
            q = start + r
            good = np.flatnonzero((scores[r] >= max(self.score[q, -1], self.floor[q])) & (scores[r] > np.iinfo(np.int64).min))
            score, id_ = np.concatenate([self.score[q], scores[r, good]]), np.concatenate([self.id[q], ids[good]])
            first = np.lexsort((id_, ~score))[:self.k]
            self.score[q], self.id[q] = score[first], id_[first]

    def search(self, data: CoverTree) -> None:
        """Walk the query tree and ``data`` together."""
        self._visit(data, 0, np.array([0]))

    def _visit(self, data: CoverTree, q: int, nodes: np.ndarray) -> None:
        queries = self.queries
        start, stop = queries.start[q], queries.stop[q]
        radius, norm = queries.radius[q], queries.norm[q]
        bound = data.center[nodes] @ queries.center[q] + radius * data.norm[nodes] + data.radius[nodes] * (norm + radius)
        bound += 1 + 1e-9 * np.abs(bound)  # rounding
        turn = np.argsort(-bound)
        nodes, bound = nodes[turn], bound[turn]
        if len(queries.children[q]):
            nodes = nodes[bound >= self.worst()[start:stop].min()]
            wide = [data.children[d] if len(data.children[d]) and data.radius[d] >= radius else [d] for d in nodes]
            if wide:
                for child in queries.children[q]:
                    self._visit(data, int(child), np.concatenate(wide).astype(np.int64))
            return
        for d, most in zip(nodes, bound, strict=True):
            if most < self.worst()[start:stop].min():
                break
            if len(data.children[d]):
                self._visit(data, q, data.children[d])
            else:
                self.offer(start, stop, data.ids[data.start[d]:data.stop[d]], data.points[data.start[d]:data.stop[d]])


def _vectors(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-numbered vectors by length; unusable rows are left out."""
    found: dict[int, tuple[list, list]] = {}
    ids = ids.to_numpy(zero_copy_only=False)
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    at = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        own = flat[at[rows, None] + np.arange(size)]
        good = np.isfinite(own).all(axis=1)
        found[int(size)] = ids[rows[good]].astype(np.int64), np.floor(own[good] * SCALE)
    return {n: v for n, v in found.items() if len(v[0])}


def _search(block, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: Best(tree, k, floor) for n, (tree, floor) in block.value.items()}
        for batch in batches:
            for n, (ids, points) in _vectors(batch.column("vec_id"), batch.column("vector")).items():
                if n in best:
                    best[n].search(CoverTree(ids, points))
        for b in best.values():
            row, rank = np.nonzero(b.id < np.iinfo(np.int64).max)
            yield pa.RecordBatch.from_arrays(
                [pa.array(b.queries.ids[row]), pa.array(b.id[row, rank]), pa.array(b.score[row, rank])],
                names=["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 10, block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``k`` best other vectors for each row of ``vectors`` (``vec_id``,
    ``embedding``) where ``is_query`` holds, by inner product.

    Components count as floor(1024 * x). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by the smaller vec_id; fewer than
    ``k`` rows if there are fewer vectors. Rows without an id, with a NULL or
    empty vector, or with a NULL or non-finite component take no part. Only
    vectors of equal length are compared.
    """
    spark = vectors.sparkSession
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
              .where(~F.exists("embedding", lambda x: x.isNull()))
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query")))
    queries, rows = usable.where("query").select("vec_id", "vector").dropDuplicates(["vec_id"]), usable.select("vec_id", "vector")
    blocks = -(-queries.count() // block)
    schema = "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for b in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow().combine_chunks()
        trees = {}
        if own.num_rows:
            for n, (ids, points) in _vectors(own.column("vec_id").combine_chunks(), own.column("vector").combine_chunks()).items():
                tree = CoverTree(ids, points)
                among = Best(tree, k)
                among.search(tree)
                trees[n] = tree, among.score[:, -1]
        part = rows.mapInArrow(_search(spark.sparkContext.broadcast(trees), k), schema)
        found = part if b == 0 else found.unionByName(part)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
