"""Packing documents into training sequences of a fixed token length.

Only the histogram of piece lengths decides how sequences are filled, so the
packing plan is made once from at most ``capacity`` counts, whatever the corpus
size:

1. enumerate patterns of two or three lengths that fill a sequence exactly;
2. fit how often each pattern is used to the histogram by non-negative least
   squares (coordinate descent), and round down to what is available;
3. pack the remaining lengths best-fit, longest first, on counts.

Spark then ranks the pieces of each length and looks every rank up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.scan import chunks
from formcast.llm.storage import saved, table
from formcast.llm.tokens import encoder, vocabulary

Filled = tuple[list[tuple[int, int]], int]  # [(length, times in the sequence)], number of sequences


def exact_patterns(lengths: np.ndarray, capacity: int, per_length: int = 6) -> np.ndarray:
    """Rows of three lengths (0: none) that add up to ``capacity``, all of them
    among ``lengths``: every pair, and for each length up to ``per_length``
    triples spread over its possible partners."""
    have = np.zeros(capacity + 1, dtype=bool)
    have[lengths] = True
    have[0] = True
    rows = []
    for a in lengths[::-1]:
        rest = capacity - a
        b = np.arange((rest + 1) // 2, min(a, rest) + 1)
        b = b[have[b] & have[rest - b] & (b > 0)]
        if len(b) > per_length:
            pair = b[b == rest]
            b = np.union1d(b[np.linspace(0, len(b) - 1, per_length).astype(int)], pair)
        rows += [(a, x, rest - x) for x in b]
    return np.array(rows, dtype=np.int64).reshape(-1, 3)


def fit_patterns(patterns: np.ndarray, counts: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Non-negative uses of each pattern whose lengths best match ``counts``
    in least squares, by cyclic coordinate descent."""
    left = counts.astype(float).tolist()
    left[0] = 0.0
    columns = []
    for row in patterns.tolist():
        uses: dict[int, int] = {}
        for x in row:
            if x:
                uses[x] = uses.get(x, 0) + 1
        columns.append((list(uses.items()), sum(n * n for n in uses.values())))
    x = [0.0] * len(columns)
    for _ in range(sweeps):
        moved = 0.0
        for j, (uses, norm) in enumerate(columns):
            step = sum(n * left[k] for k, n in uses) / norm
            step = max(step, -x[j])
            if step:
                x[j] += step
                moved += abs(step)
                for k, n in uses:
                    left[k] -= n * step
        if moved < 0.5:
            break
    return np.array(x)


def best_fit(counts: np.ndarray, capacity: int) -> list[Filled]:
    """Best-fit decreasing on counts: equal sequences are handled as one group."""
    room: dict[int, list[Filled]] = {}
    free = np.zeros(capacity + 1, dtype=bool)

    def put(pattern: list, times: int, space: int) -> None:
        if times:
            room.setdefault(space, []).append((pattern, times))
            free[space] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fits = np.flatnonzero(free[length:])
            space = length + int(fits[0]) if len(fits) else capacity
            each = space // length
            if len(fits):
                pattern, times = room[space].pop()
                free[space] = bool(room[space])
            else:
                pattern, times = [], -(-left // each)
            whole = min(times, left // each)
            put([*pattern, (length, each)], whole, space - each * length)
            left -= whole * each
            if whole < times:
                if left:
                    put([*pattern, (length, left)], 1, space - left * length)
                put(pattern, times - whole - bool(left), space)
                left = 0
    return [g for groups in room.values() for g in groups]


def pack_lengths(counts: np.ndarray, capacity: int) -> list[Filled]:
    """Fill sequences of ``capacity`` with ``counts[length]`` pieces of each length."""
    counts = counts.copy()
    plan: list[Filled] = []
    if counts[capacity]:
        plan.append(([(capacity, 1)], int(counts[capacity])))
        counts[capacity] = 0
    # Where long pieces fill most sequences, they need the short ones as partners.
    crowded = 2 * counts[capacity // 2 + 1:].sum() * capacity >= (counts * np.arange(capacity + 1)).sum()
    patterns = exact_patterns(np.flatnonzero(counts), capacity, 0 if crowded else 6)
    uses = fit_patterns(patterns, counts)
    for j in np.argsort(-uses, kind="stable"):
        lengths, times = np.unique(patterns[j][patterns[j] > 0], return_counts=True)
        n = min(int(uses[j]), *(counts[lengths] // times).tolist())
        if n > 0:
            counts[lengths] -= n * times
            plan.append((list(zip(lengths.tolist(), times.tolist(), strict=True)), n))
    return plan + best_fit(counts, capacity)


def _slots(plan: list[Filled], capacity: int) -> dict[str, np.ndarray]:
    """One row per (length, group of equal sequences): the ranks it takes and
    where they go, ordered by length and rank."""
    rows, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, times in plan:
        offset = 0
        for length, each in pattern:
            rows.append((length, taken[length], sequence, each, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    table_ = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "sequence", "each", "offset"), table_.T, strict=True))


def _pieces(contents: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(contents).encode
        task, ranks = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64).tolist()
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for chunk in chunks(batch.column("text")):
                rows = []
                for row, tokens in enumerate(encode(chunk), chunk.first):
                    tokens = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(tokens), capacity)):
                        part = tokens[start:start + capacity]
                        length = len(part)
                        rows.append((ids[row], piece, start, length, zlib.crc32(part), task, ranks[length]))
                        ranks[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)], names=_PIECE_NAMES)

    return run


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def _placed(slots: dict[str, np.ndarray], span: int):
    keys = slots["length"] * span + slots["first"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, length * span + rank, side="right") - 1
            turn, place = np.divmod(rank - slots["first"][at], slots["each"][at])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in _PIECE_NAMES[:5]), pa.array(slots["sequence"][at] + turn),
                 pa.array(slots["offset"][at] + place * length)],
                names=[*_PIECE_NAMES[:5], "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``; other columns are
    ignored) into sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``, so NULL and empty texts are
    one token long. Documents longer than a sequence are cut every ``capacity``
    tokens; no other document is cut. Returns one row per piece: ``doc_id``,
    ``piece``, ``start`` and ``length`` in the document's ids, ``ids_crc32`` of
    the ids as little-endian 32-bit integers, ``sequence_id`` and ``offset`` in
    the sequence. Repeated rows are packed once each; an empty table gives no
    rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
    pieces = saved(texts.mapInArrow(_pieces(vocabulary(tokenizer), capacity, end_id), schema), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "ranks")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in before.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots = _slots(pack_lengths(counts, capacity), capacity)
    ranked = (pieces.join(before.drop("n"), ["task", "length"])
              .withColumn("rank", F.col("before") + F.col("task_rank")).select(*_PIECE_NAMES[:5], "rank"))
    return ranked.mapInArrow(
        _placed(slots, int(counts.max()) + 1),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, root, "documents"))
