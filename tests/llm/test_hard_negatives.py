"""Hard negatives against scoring every pair, on clustered, repeated and odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.llm.hard_negatives import NOTHING, Anchors, CoverTree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, slot int, rank int, tree string"


def brute_force(rows, is_anchor):
    usable = [(i, np.floor(np.array(v, float) * 256).astype(int), label) for i, v, label in rows
              if v and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for i, q, own in filter(lambda r: is_anchor(r[0]), usable):
        scores = sorted((-int(q @ v), j, label) for j, v, label in usable if j != i and len(v) == len(q))
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            good = [(n, j) for n, j, label in scores if label != own and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found |= {(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(good, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, many copies of one, opposite ones, and rows that take no part."""
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(12, 8))
    found = [(i, (centers[i % 12] + draw.normal(size=8) * 0.2).astype(np.float32).tolist(), int(draw.integers(4))) for i in range(900)]
    found += [(1000 + i, found[0][1], i % 3) for i in range(300)]
    found += [(2000, None, 1), (2010, [], 1), (2020, [1.0, None] * 4, 1), (2030, [float("nan")] * 8, 1), (2040, [float("inf")] * 8, 1),
              (2050, [0.0] * 8, 1), (2060, [1.0] * 8, None), (2070, [0.5] * 3, 1), (2080, [0.5] * 3, 1), (2090, [0.4] * 3, 2), (2091, [0.3] * 8, 99)]
    return found


def test_negatives_equal_scoring_all_pairs(spark, rows):
    frame = spark.createDataFrame([(*r, 1, 2, "t") for r in rows], SCHEMA).repartition(3)
    for block in (8192, 40):
        found = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0, block=block).collect()]
        assert len(found) == len(set(found))
        assert set(found) == brute_force(rows, lambda i: i % 10 == 0)


def test_bounds_leave_out_most_of_clustered_vectors():
    draw = np.random.default_rng(4)
    labels = np.repeat(np.arange(50), 100)
    points = np.floor(256 * (draw.normal(size=(50, 16))[labels] + draw.normal(size=(5000, 16)) * 0.05))
    tree = CoverTree(np.arange(5000), labels, points)
    everything = np.full((50, 1), NOTHING)
    anchors = Anchors(np.arange(0, 5000, 100), labels[::100], points[::100], everything, -everything, True, 5)
    assert anchors.search(tree) < 0.2 * 50 * 5000
    scores = points[::100] @ points.T
    scores[labels[::100, None] != labels] = -np.inf
    scores[np.arange(50), np.arange(0, 5000, 100)] = -np.inf
    assert (anchors.score[:, 0] == -np.sort(-scores, axis=1)[:, :5]).all()


def test_tables_without_anchors_or_rows(spark, rows):
    frame = spark.createDataFrame([(*r, 1, 2, "t") for r in rows[:50]], SCHEMA)
    assert hard_negatives(frame, F.col("vec_id") < 0).count() == 0
    assert hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
