"""Near-duplicate documents by min-max hashing.

Every document becomes the set of its word shingles. Each of 224 permutations
of the hash space gives two signature values, the smallest and the largest
permuted shingle, so 448 values cost half the hash evaluations. Two sets agree
in either value with a chance equal to their Jaccard similarity; 56 bands of 8
values therefore miss a pair at similarity 0.8 with a chance of 3e-5, and less
above it.

Documents that share a band only become *candidates*. Links are decided on the
full shingle sets:

* copies (equal sets) collapse into one representative first, so a text that
  makes up a third of the corpus costs one row from then on;
* representatives that share bands form rough groups; each group is split into
  tiles of bounded size, and every two tiles of a group meet in one task, which
  counts the intersections of their sets and returns a spanning forest of the
  links, never the pairs themselves.

The work on one group of differing near copies grows with the square of its
size, spread over its tiles; no group, bucket or candidate is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.components import connected_components
from formcast.llm.scan import mix, shingle_sets
from formcast.llm.storage import broadcast_if_small, saved, table

PERMUTATIONS = 224
BAND_VALUES = 8
BANDS = 2 * PERMUTATIONS // BAND_VALUES
TILE_DOCUMENTS = 128
TILE_SHINGLES = 1 << 20

_FACTORS = (mix(np.arange(PERMUTATIONS, dtype=np.uint64) + np.uint64(17)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BAND_FACTORS = mix(np.arange(BAND_VALUES, dtype=np.uint64) + np.uint64(99)) | np.uint64(1)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Minima, then maxima, of the shingles under every permutation. A band holds one
    kind only: in small sets both of a permutation rarely agree together."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((2, PERMUTATIONS), dtype=np.uint32)
    out[0], out[1] = 0xFFFFFFFF, 0
    for at in range(0, len(low), 2048):
        permuted = _FACTORS[:, None] * low[None, at:at + 2048]
        np.minimum(out[0], permuted.min(axis=1), out=out[0])
        np.maximum(out[1], permuted.max(axis=1), out=out[1])
    return out.ravel()


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of every signature row."""
    parts = signatures.reshape(len(signatures), BANDS, BAND_VALUES).astype(np.uint64)
    return mix((parts * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.num_rows
            sizes, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            signatures = np.zeros((n, 2 * PERMUTATIONS), np.uint32)
            for row, shingles in shingle_sets(batch.column("text"), shingle_words):
                sizes[row] = len(shingles)
                if len(shingles):
                    sums[0, row] = shingles.sum(dtype=np.uint64)
                    sums[1, row] = mix(shingles).sum(dtype=np.uint64)
                    signatures[row] = min_max_signature(shingles)
            keys = band_keys(signatures).view(np.int64)
            offsets = np.zeros(n + 1, np.int32)
            np.cumsum(np.where(sizes > 0, BANDS, 0), out=offsets[1:])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(sizes),
                pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[sizes > 0].ravel())),
            ], names=["id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Smallest index that each set reaches over links, where two sets are linked
    if ``100 * intersection >= percent * union``."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owners, column = owners[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    common = np.zeros((m, m), dtype=np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 2048):
        lo, hi = np.searchsorted(column, [at, at + 2048])
        present = np.zeros((m, 2048), dtype=np.float32)
        present[owners[lo:hi], column[lo:hi] - at] = 1
        common += present @ present.T
    link = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    np.fill_diagonal(link, True)
    label = np.arange(m)
    while True:
        lower = np.where(link, label[None, :], m).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def _tile_links(shingle_words: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group.column("id").to_numpy()
        label = linked([s for _, s in shingle_sets(group.column("text"), shingle_words)], percent)
        other = label != np.arange(len(label))
        return pa.table({"a": ids[other], "b": ids[label[other]]})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id`` long, ``text`` string; other
    columns are ignored) whose shingle sets are linked, directly or over others.

    Two documents are linked when ``100 * intersection >= percent * union`` of
    their distinct ``shingle_words``-word shingles (A-Z lower-cased, words parted
    by ASCII white space). Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest linked doc_id, itself included)
    and ``kept`` (whether it is that smallest one). A text without words (NULL
    too) is linked with nothing; a row without doc_id keeps NULL results; an
    empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = saved(texts.mapInArrow(
        _signatures(shingle_words),
        "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = saved(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("rep"))
                    .where("rep is not null"), "classes")
    bands = (signed.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
             .select("id", F.explode("bands").alias("band")))
    first = (bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where(F.col("first") != F.col("last")).select("band", "first"))
    rough = saved(connected_components(
        bands.join(first, "band").where(F.col("id") != F.col("first")).select("id", "first").distinct()), "rough")
    members = rough.unionByName(rough.select(F.col("component").alias("node"), "component").distinct())
    members = members.join(classes.select(F.col("rep").alias("node"), "n_shingles"), "node")
    tiles = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / TILE_DOCUMENTS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("tiles"))
    members = saved(members.join(tiles, "component")
                    .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")), "members")
    other = F.explode(F.expr("if(tiles = 1, array(0), filter(sequence(0, tiles - 1), t -> t != tile))"))
    grouped = (texts.join(broadcast_if_small(members.select(F.col("node").alias("id"), "component", "tile", "tiles")), "id")
               .select("id", "text", "component", "tile", other.alias("other"))
               .select("id", "text", "component", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")))
    links = grouped.groupBy("component", "i", "j").applyInArrow(_tile_links(shingle_words, percent), "a long, b long")
    found = connected_components(links)
    groups = classes.join(found.withColumnRenamed("node", "rep"), "rep", "left")
    groups = groups.select(*same, F.coalesce("component", "rep").alias("component_id"))
    return (signed.drop("bands").join(groups, same, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents, on four-word shingles."""
    return near_duplicates(table(spark, root, "documents"), shingle_words=4)
