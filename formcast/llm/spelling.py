"""Spelling variants of words: which words are one edit apart, and which is the usual form.

The vocabulary's words form a trie, and read backwards a second one. A word cut at
any place is a node of the first trie and a node of the second, so a pair of node
numbers stands for the whole word. Leaving out the character at a place gives a
pair as well: words that share such a pair differ in that character alone, and a
word whose own pair equals it lacks the character. One join on pairs of integers
finds every neighbour this way, and no group of it is larger than the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.storage import saved

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5

_FORWARD, _BACKWARD = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_ROWS = 1 << 20
_CUTS = "prefix long, suffix long, word_id long, skips boolean, opens boolean"


def _numbers(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, factor: int) -> np.ndarray:
    """Node numbers along each word's path, the root's first. A number depends on
    the path alone, so tasks number the trie alike without meeting."""
    powers = np.full(int(sizes.max(initial=0)) + 1, factor, np.uint64)
    powers[0] = 1
    along = np.arange(len(letters)) - np.repeat(starts, sizes)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters * np.cumprod(powers)[along])))
    nodes = np.repeat(starts, sizes + 1) + np.arange(len(letters) + len(sizes)) - np.repeat(starts + np.arange(len(sizes)), sizes + 1)
    return sums[nodes] - np.repeat(sums[starts], sizes + 1)


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All cuts of each word as node pairs, whole and with one character skipped."""
    for batch in batches:
        words, ids = batch.column("word").to_pylist(), batch.column("word_id").to_numpy()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(sizes) - sizes
        prefix = _numbers(letters, starts, sizes, _FORWARD)
        suffix = _numbers(letters[::-1], (len(letters) - starts - sizes)[::-1], sizes[::-1], _BACKWARD)[::-1]
        owner = np.repeat(ids, sizes + 1)
        last = np.cumsum(sizes + 1) - 1
        skips = np.delete(np.arange(len(owner)), last)  # a word's last cut has no character after it
        opens = np.ones(len(letters), bool)  # of equal characters in a row, one is enough to leave out
        opens[1:] = letters[1:] != letters[:-1]
        opens[starts[sizes > 0]] = True
        whole = np.zeros(len(owner), bool)
        columns = [np.concatenate((prefix, prefix[skips])).view(np.int64), np.concatenate((suffix, suffix[skips + 1])).view(np.int64),
                   np.concatenate((owner, owner[skips])), np.concatenate((whole, np.ones(len(skips), bool))), np.concatenate((whole, opens))]
        for at in range(0, len(columns[0]), _ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c[at:at + _ROWS]) for c in columns], names=["prefix", "suffix", "word_id", "skips", "opens"])


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct values of ``word_id`` (long) and of ``word``. Returns
    ``word_id`` and ``near_id``, a row for each direction of each pair. NULL words
    have no neighbours; the empty word is next to every single character.
    """
    cuts = saved(words.where("word is not null").select("word_id", "word").mapInArrow(_cuts, _CUTS), "cuts")
    a, b = cuts.where("skips").alias("a"), cuts.alias("b")
    meet = ((F.col("a.prefix") == F.col("b.prefix")) & (F.col("a.suffix") == F.col("b.suffix"))
            & F.when(F.col("b.skips"), F.col("a.word_id") < F.col("b.word_id")).otherwise(F.col("a.opens")))
    pairs = a.join(b, meet).select(F.col("a.word_id").alias("word_id"), F.col("b.word_id").alias("near_id"))
    one, other = words.select("word_id", F.col("word").alias("_one")), words.select(F.col("word_id").alias("near_id"), F.col("word").alias("_other"))
    exact = pairs.join(one, "word_id").join(other, "near_id").where(F.levenshtein("_one", "_other", 1) == 1)  # numbers of two paths may coincide
    return exact.select(F.inline(F.array(F.struct("word_id", "near_id"), F.struct(F.col("near_id").alias("word_id"), F.col("word_id").alias("near_id")))))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of each chain of ``word_id`` to ``root_id``. Links double in
    length each round; forms are ever more frequent, so chains are short."""
    while True:
        on = forms.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("_next"))
        step = saved(forms.join(on, "root_id", "left").select("word_id", F.coalesce("_next", "root_id").alias("root_id"), F.col("_next").isNotNull().alias("moved")), "forms")
        forms = step.select("word_id", "root_id")
        if step.where("moved").isEmpty():
            return forms


def count_words(docs: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, of the words in the column ``text``:
    runs of ``letters``, A-Z in lower case. NULL and empty texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text"), F.lit(letters), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return runs.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(docs: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """The words of ``docs`` (``text``) with the usual form of each rare variant.

    Returns a row per word of at least ``min_length`` characters and ``min_count``
    occurrences: ``word``; ``n``; ``n_near``, the number of words one edit away;
    ``form``, the most frequent of these (the first in code-point order if tied) if
    it is at least ``ratio`` times as frequent, and ``form_n``; ``root``, the end of
    the chain of forms, which is the word itself where it has no form. ``ratio``
    must be above 1. Repeated documents count each time.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = saved(saved(count_words(docs, letters, min_length, min_count), "words")
                  .select(F.monotonically_increasing_id().alias("word_id"), "word", "n"), "vocabulary")
    near = words.select(F.col("word_id").alias("near_id"), "word", "n")
    found = saved(neighbours(words).join(near, "near_id").groupBy("word_id")
                  .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"), F.col("near_id").alias("form_id"))).alias("best"))
                  .join(words.select("word_id", "n"), "word_id")
                  .select("word_id", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best")), "near")
    roots = _roots(found.where("best is not null").select("word_id", F.col("best.form_id").alias("root_id")))
    named = roots.join(words.select(F.col("word_id").alias("root_id"), F.col("word").alias("root")), "root_id").select("word_id", "root")
    return (words.join(found, "word_id", "left").join(named, "word_id", "left")
            .select("word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("best.less")).alias("form_n")))
