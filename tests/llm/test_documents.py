"""Document operators against brute force on small tables with odd rows."""

import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from formcast.llm.decontamination import benchmark_passages
from formcast.llm.licenses import license_labels
from formcast.llm.near_duplicates import BAND_VALUES, min_max_signature, near_duplicates
from formcast.llm.packing import pack_documents, pack_lengths
from formcast.llm.quality import quality_scores
from formcast.llm.tokens import Encoder, vocabulary

SCHEMA = "doc_id long, text string, id long, rep string, component int, row int, word string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", lower(text)) if w]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of one base, exact copies, short, empty and long ones."""
    draw = random.Random(3)
    pool = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    base = draw.choices(pool, k=80)
    rows = []
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randint(0, 9)):
            copy[draw.randrange(80)] = draw.choice(pool)
        rows.append(" ".join(copy))
    rows += [" ".join(draw.choices(pool, k=draw.randint(1, 120))) for _ in range(60)]
    rows += [rows[0]] * 8 + [rows[1].upper()] + [None, "", " \n\t", "one", "ONE", "one two", "x y <|endoftext|> z", "word, " * 9000]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids from 100 on and further columns whose names the operators use themselves."""
    return spark.createDataFrame([(100 + i, t, 1, "r", 2, 3, "w") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("k", [4, 5])
def test_near_duplicates_equal_brute_force(docs, texts, k):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    found = {r.doc_id: r for r in near_duplicates(docs, shingle_words=k).collect()}
    assert [found[100 + i].component_id - 100 for i in range(len(sets))] == label
    assert [found[100 + i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [found[100 + i].kept for i in range(len(sets))] == [x == i for i, x in enumerate(label)]


def test_bands_hold_only_minima_or_only_maxima():
    """Further shingles lower minima and raise maxima."""
    shingles = np.random.default_rng(5).integers(0, 1 << 63, 400).astype(np.uint64)
    few, many = (min_max_signature(s).astype(np.int64).reshape(-1, BAND_VALUES) for s in (shingles[:4], shingles))
    assert ((many <= few).all(axis=1) | (many >= few).all(axis=1)).all()


def test_packing_keeps_every_token_once(docs, texts):
    encoder = Encoder(vocabulary(None))
    rows = pack_documents(docs, capacity=64).toPandas()
    for i, text in enumerate(texts):
        ids = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = rows[rows.doc_id == 100 + i].sort_values("piece")
        parts = [np.array(ids[a:a + 64], "<u4") for a in range(0, len(ids), 64)]
        assert list(own.ids_crc32) == [zlib.crc32(p.tobytes()) for p in parts]
        assert list(own.length) == [len(p) for p in parts]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64


def test_packing_is_close_to_the_least_number_of_sequences():
    counts = np.zeros(2049, np.int64)
    for n in np.random.default_rng(1).integers(1, 2049, 5000):
        counts[n] += 1
    plan = pack_lengths(counts, 2048)
    packed = np.zeros(2049, np.int64)
    for pattern, times in plan:
        assert sum(length * n for length, n in pattern) <= 2048
        for length, n in pattern:
            packed[length] += n * times
    assert (packed == counts).all()
    assert sum(times for _, times in plan) <= 1.01 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_license_phrases_and_templates(spark):
    rows = [(1, "x Released under the MIT License."), (2, "MIT\tlicense, Apache-License; general public é license"), (3, None), (4, ""),
            (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this very software and associated "
                "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
                "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"),
            (6, "a mit"), (7, "license")]
    found = {r.doc_id: r for r in license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].labels, found[1].score) == (6, 1, 4, "mit", 1.0)
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].base_labels) == (2, 0, 2, "apache,mit")
    assert (found[3].n_words, found[3].n_base, found[3].first_word, found[3].labels, found[3].score) == (0, 0, None, "", 0.0)
    assert found[5].base_labels == "" and found[5].labels == "mit" and found[5].score < 1  # a word put in
    assert all(found[i].n_base == 0 and found[i].labels == "" for i in (4, 6, 7))


def test_benchmark_passages_are_found_and_clean_texts_are_not(spark, texts):
    item = "The quick brown fox jumps over the lazy dog while nine grey geese watch from a wall beside the old mill"
    edited = item.replace("The quick", "A quick")
    rows = [(1, f"{texts[70]} {item.upper()}! {texts[71]}"), (2, f"{texts[72]} {edited}"), (3, texts[73]), (4, None), (5, item), (6, item[:50])]
    items = [(7, item), (8, None), (9, ""), (10, "two words")]
    found = benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7), (5, 7)}


def test_quality_on_held_out_documents(spark, texts):
    draw = random.Random(5)
    good = [(i, " ".join(draw.choices(texts[0].split(), k=50)) + ".", 1) for i in range(300)]
    bad = [(i, " ".join(w + "%%%" for w in draw.choices(texts[0].split(), k=50)), 0) for i in range(300, 400)]
    frame = spark.createDataFrame([*good, *bad], "doc_id long, text string, quality int")
    wrong = frame.select("doc_id", "quality").join(quality_scores(frame.drop("quality"), frame), "doc_id").where("held_out and predicted != quality")
    assert wrong.count() == 0
