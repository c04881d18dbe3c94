"""Round trips of record files and web archives, page texts and vector search."""

import hashlib
import re
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.llm.pages import extract_text, main_text
from formcast.llm.token_records import read_token_records, write_offset_index, write_token_records
from formcast.llm.tokens import Encoder, vocabulary
from formcast.llm.vector_search import top_k
from formcast.llm.warc import read_archives, write_archives


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_token_records_come_back(spark):
    rows = [(3, "some words, and MORE"), (1, None), (2, ""), (9, "é" * 500), (4, "a\nb")]
    at = folder()
    write_token_records(spark.createDataFrame(rows, "doc_id long, text string"), at)
    index = write_offset_index(spark, at, at + "-index")
    encode = Encoder(vocabulary(None))._tokenizer.encode
    want = {i: encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    assert {r.doc_id: r.ids for r in read_token_records(index).collect()} == want
    assert {r.doc_id: r.ids for r in read_token_records(index.where("doc_id = 9")).collect()} == {9: want[9]}


def test_damaged_records_are_noticed():
    from formcast.llm.token_records import frame, records

    data = bytearray(frame(5, np.arange(9, dtype=np.uint32)) + b"\n")
    assert [(r[2], list(r[3])) for r in records(bytes(data))] == [(5, list(range(9)))]
    data[20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(records(bytes(data)))


def test_archives_with_magic_inside_payloads(spark):
    """The pages hold made-up records of their own, which must not be taken for real ones."""
    inner = "x" * 50 + "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0 tail"
    rows = [(i, f"u{i}\r\nX: y", inner * (i % 4) + str(i) if i % 3 else "é" * 600) for i in range(40)] + [(50, None, None)]
    at = folder()
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), at)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # many tasks a file
    try:
        found = {int(re.search(r"Record-ID: <urn:page:(\d+)", r.header)[1]): r for r in read_archives(spark, at).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        if len(payload) >= 1000 and i != 39:
            assert "WARC-Type: revisit" in found[i].header and "Refers-To: <urn:page:39>" in found[i].header
        else:
            assert (found[i].size, found[i].digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_archives_of_repeated_page_ids(spark):
    """Only the row whose payload occurs elsewhere refers to another page."""
    rows = [(1, "u", "a" * 1000), (1, "u", "b" * 1000), (2, "v", "a" * 1000), (None, "w", "a" * 1000)]
    at = folder()
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), at)
    setting = spark.conf.get("spark.sql.files.minPartitionNum", None)
    found = [(re.search(r"page:(\d*)>", r.header)[1], "revisit\r" in r.header, r.size) for r in read_archives(spark, at).collect()]
    assert sorted(found) == [("", False, 1000), ("1", False, 1000), ("1", True, 0), ("2", False, 1000)]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == setting


def test_main_text_leaves_out_everything_else():
    body = """<nav><a href=1>Home</a></nav><header>Site</header><div class="cookie-notice">We use cookies</div>
      {}<aside>More</aside><section id="comments"><p>First!</p></section><form>Name <input></form><footer>&copy; Site</footer>"""
    content = "<h1>A &amp; B</h1><p>Some <b>bo</b>ld   text<br>goes on.<p>Short.</p><div class='ad'>Buy</div><script>var x='</p>'</script>"
    want = "A & B Some bold text goes on. Short."
    assert main_text(f"<html><head><title>T</title></head><body>{body.format(f'<article>{content}</article>')}</body></html>") == want
    assert main_text(f"<body>{body.format(f'<div>{content}</div>')}</body>") == want
    assert main_text("") == "" and main_text("<nav>x</nav>") == "" and main_text("<article><p>only") == "only"


def test_layout_names_and_omitted_end_tags_hide_no_text():
    long = "Words of the article that go on for a while. " * 5
    for name in ("content has-sidebar", "no-sidebar", "widget"):
        assert main_text(f"<body><div class='{name}'><p>{long}</p><p>End.</p></div></body>") == f"{long}End."
    assert main_text(f"<body><div><p class='notice'>Old.<p>{long}<p>End.</div></body>") == f"{long}End."
    assert main_text(f"<body><div><ul><li class='ad'>Buy<li>{long}</ul></div></body>") == long.strip()


def test_short_paragraphs_at_both_ends_stay_without_an_article_element():
    parts = ["Title", "Short.", "a" * 400, "b" * 380, "c" * 8, "d" * 12]
    body = "".join(f"<p>{p}</p>" for p in parts)
    assert main_text(f"<body><nav>Home</nav><div>{body}</div><footer>Site</footer></body>") == " ".join(parts)


@pytest.mark.parametrize("element", ["article", "div", "section"])
def test_long_adverts_notices_and_comments_stay_out(element):
    long = "Words that go on for a good while. " * 20
    for name in ("ad", "cookie-notice", "comments"):
        inside = f"<p>{long}</p><div class='{name}'><p>{long * 4}</p></div><p>End.</p>"
        after = f"<{element}><h1>Title</h1><p>{long}</p><p>End.</p></{element}><div id='{name}'><p>{long * 4}</p></div>"
        assert main_text(f"<body><{element}>{inside}</{element}></body>") == f"{long}End."
        assert main_text(f"<body>{after}</body>") == f"Title {long}End."


def test_broken_pages_take_linear_time():
    times = []
    for n in (20_000, 80_000):
        start = time.process_time()
        assert main_text("<div>" * n + "</section>" * n + "text") == "text"
        times.append(time.process_time() - start)
    assert times[1] < 10 * times[0]


def test_pages_without_html(spark):
    rows = extract_text(spark.createDataFrame([(1, None, None), (2, "u", "<p>ü x</p>")], "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in sorted(rows)] == [(1, "", 0), (2, "ü x", 3)]


def test_vector_search_equals_brute_force(spark):
    random = np.random.default_rng(2)
    points = np.concatenate([random.normal(c, 0.2, (150, 8)) for c in (-1, 0, 1)]).round(2)
    points[7] = points[300] = points[11]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [1.0] * 7 + [float("nan")]), (903, [1.0] * 7 + [None]), (None, [9.0] * 8), (910, [9.0] * 3)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(frame, F.col("vec_id") % 10 == 0, block=20).collect()}
    whole = np.floor(points * 1024).astype(np.int64)
    want = {}
    for q in range(0, 450, 10):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(450), -score)) if i != q][:10]
        want |= {(q, k): (i, score[i]) for k, i in enumerate(order, 1)}
    assert found == want
    assert top_k(frame.limit(0), F.lit(True)).count() == 0
