"""Spelling variants against comparing every word with every other."""

import random
import re
from collections import Counter

import pytest

from formcast.llm.spelling import neighbours, spelling_variants

SCHEMA = "doc_id long, text string, word string, n long, word_id long, form string"


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def texts():
    """Made-up words over few letters, so that many are one edit apart, with odd texts."""
    draw = random.Random(11)
    words = ["".join(draw.choices("aabéÀ", k=draw.randint(5, 7))) for _ in range(400)]
    weights = [draw.choice((1, 1, 2, 8, 60, 500)) for _ in words]
    found = [" ".join(w.upper() if draw.random() < 0.1 else w for w in draw.choices(words, weights, k=200)) for _ in range(200)]
    return found + [None, "", "12 34", "aaaaaaab" * 400, *["x" * 3000, "x" * 3001] * 30, "one-two_aaaaaa×bbbbbb"]


def test_variants_equal_comparing_all_words(spark, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 5 * counts[w]}
    found = spelling_variants(spark.createDataFrame([(1, t, "w", 2, 3, "f") for t in texts], SCHEMA)).collect()
    assert len(found) == len(counts) and len(form) > 10 and any(form.get(v) for v in form.values())
    for r in found:
        root = r.word
        while root in form:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.root) == (counts[r.word], len(around[r.word]), form.get(r.word), root)
        assert r.form_n == counts.get(r.form)


def test_neighbours_of_short_and_repeated_letters(spark):
    words = ["", "a", "b", "aa", "aaa", "aab", "ab", "ba", "é😀", "é", None]
    found = neighbours(spark.createDataFrame(list(enumerate(words)), "word_id long, word string")).collect()
    pairs = [(words[r.word_id], words[r.near_id]) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in words[:-1] for b in words[:-1] if near(a, b)}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], SCHEMA), ratio=1)
