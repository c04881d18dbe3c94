"""Web archives: writing pages as WARC records and reading any WARC files back.

Spark's text writer puts the blank lines that close a record between rows, so
archives are written with Spark's own commits to any file system.

The reader splits files at the record magic wherever it occurs, also within
payloads, and so can read one large file in many tasks. Each piece is a
*candidate* record whose header claims where its successor starts. Candidates
that follow each other as claimed form runs; jumps between runs are followed
from the start of the file by pointer jumping, in as many rounds as the
logarithm of their number. Only candidates on that chain are records; the others
are magic inside payloads, whose pieces are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.storage import broadcast_if_small, saved, table
from formcast.sources.tables import new_run_folder

MAGIC = "WARC/1."
VERSION = MAGIC + "1\r\n"
END = "\r\n\r\n"
#: Payloads from this size on are stored once; later copies refer to the stored one.
REVISIT_BYTES = 1000


def _digest(column: str) -> F.Column:
    return F.sha1(F.col(column).cast("binary"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to
    WARC files in the new folder ``folder``.

    The payload is the html in UTF-8 (NULL counts as empty). Of equal payloads of
    at least 1000 bytes, the row with the largest page_id is written in full and
    the others as revisits of it. Line breaks in a URL are written as spaces.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    size = F.octet_length("html")
    pages = pages.withColumn("digest", _digest("html"))
    large = saved(pages.where(size >= REVISIT_BYTES).select("page_id", "digest"), "digests")
    first = (large.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
             .where("least < original").drop("least"))
    revisits = saved(large.join(first, "digest").where("page_id < original").select("page_id", "digest", "original").distinct(), "revisits")
    joined = pages.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")  # an id can stand for several pages
    revisit = F.col("original").isNotNull()

    def line(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    body = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.translate("url", "\r\n", "  ")),
        F.when(revisit, F.concat(line("WARC-Refers-To", page("original")),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")), line("X-Payload-Length", size.cast("string")),
        line("Content-Type", F.lit("text/html")), line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    joined.select(record.alias("value")).write.option("lineSep", END).text(folder)


@contextmanager
def _steady_splits(spark: SparkSession) -> Iterator[None]:
    """Make Spark cut files into the same tasks in every scan within the block, also
    when executors are lost or join in between."""
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes after each magic (and before the first) with their place in the
    scan, which holds for other scans with steady splits."""
    return (spark.read.option("lineSep", MAGIC).text(folder)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
            .withColumn("row", F.monotonically_increasing_id()))


def reachable(jumps: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes that ``roots`` (``file, node``) lead to over ``jumps`` (``file, node,
    next``), each node having one jump at most; roots included. Every round
    doubles the length of the jumps."""
    found, before = saved(roots.distinct(), "reached"), 0
    while (count := found.count()) != before:
        before = count
        step = found.join(jumps, ["file", "node"]).select("file", F.col("next").alias("node"))
        found = saved(found.unionByName(step).distinct(), "reached")
        onward = jumps.select("file", F.col("node").alias("next"), F.col("next").alias("after"))
        jumps = saved(jumps.join(onward, ["file", "next"]).select("file", "node", F.col("after").alias("next")), "jumps")
    return found


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in ``folder``: ``file``, ``start`` (byte offset),
    ``header`` (its text), ``size`` and ``digest`` (hexadecimal SHA-1) of the
    block that follows it. Bytes that no record claims are left out."""
    with _steady_splits(spark):
        return _records(spark, folder)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    split = F.expr(f"instr(value, '{END}')")
    header = F.when(split > 0, F.substring_index("value", END, 1))
    length = F.regexp_extract(header, r"(?i)\r\nContent-Length:[ \t]*(\d+)", 1).try_cast("long")
    pieces = _pieces(spark, folder).select(
        "file", "block", "row", F.octet_length("value").cast("long").alias("bytes"), header.alias("header"), length.alias("length"),
        F.substring_index("value", END, 1).alias("_head"), F.col("value").cast("binary").alias("_raw"))
    begin = F.octet_length("_head") + len(END)
    whole = F.col("length").isNotNull() & (F.col("bytes") - begin >= F.col("length"))
    pieces = saved(pieces.select("file", "block", "row", "bytes", "header", "length", begin.cast("long").alias("begin"), F.when(
        whole, F.sha1(F.expr(f"substring(_raw, octet_length(_head) + {len(END) + 1}, cast(length as int))"))).alias("digest")), "pieces")

    in_block = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("bytes") + len(MAGIC)
    blocks = (pieces.groupBy("file", "block").agg(F.sum(size).alias("n"))
              .select("file", "block", F.coalesce(F.sum("n").over(in_file), F.lit(0)).alias("before")))
    placed = (pieces.withColumn("within", F.coalesce(F.sum(size).over(in_block), F.lit(0))).join(blocks, ["file", "block"])
              .withColumn("start", F.col("before") + F.col("within") - len(MAGIC)).drop("before", "within"))
    order = Window.partitionBy("file").orderBy("start")
    claimed = F.col("start") + len(MAGIC) + F.col("begin") + F.col("length") + len(END)
    chain = saved(placed.withColumn("successor", claimed).withColumn("next_start", F.lead("start").over(order)), "candidates")
    candidates = chain.where("start >= 0")

    leaps = candidates.where("successor != next_start").select("file", F.col("successor").alias("start")).distinct()
    follows = F.coalesce(F.lag("successor").over(order) == F.col("start"), F.lit(False))
    runs = (candidates.join(leaps.withColumn("landed", F.lit(True)), ["file", "start"], "left")
            .withColumn("new", (~follows | F.col("landed").isNotNull()).cast("int")).withColumn("node", F.sum("new").over(order)))
    runs = saved(runs.drop("new", "landed"), "runs")
    heads = runs.groupBy("file", "node").agg(F.min("start").alias("start"), F.max_by("successor", "start").alias("successor"))
    heads = saved(heads, "heads")
    jumps = heads.select("file", "node", F.col("successor").alias("start")).join(
        heads.select("file", F.col("node").alias("next"), "start"), ["file", "start"]).select("file", "node", "next")
    valid = reachable(jumps, heads.where("start = 0").select("file", "node"))
    real = runs.join(broadcast_if_small(valid), ["file", "node"], "left_semi").where("successor is not null")

    records = real.where("digest is not null").select("file", "start", "header", F.col("length").alias("size"), "digest")
    broken = saved(real.where("digest is null").select("file", F.col("start").alias("record"), "header", "length", "begin", "successor"), "broken")
    if broken.isEmpty():
        return records
    parts = (candidates.select("file", "row", "start").join(broken, "file")
             .where("start >= record and start < successor").select("file", "row", "start", "record"))
    bodies = (_pieces(spark, folder).join(broadcast_if_small(saved(parts, "parts")), ["file", "row"])
              .groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
              .select("file", "record", F.array_join("parts.value", MAGIC).cast("binary").alias("raw")))
    mended = saved(broken.join(bodies, ["file", "record"]).select(
        "file", F.col("record").alias("start"), "header", F.col("length").alias("size"),
        F.sha1(F.expr("substring(raw, cast(begin as int) + 1, cast(length as int))")).alias("digest")), "mended")
    return records.unionByName(mended)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read the archives back, and report every
    page's payload and whether it is stored or refers to another page's record."""
    folder = new_run_folder(spark, "archives")
    write_archives(table(spark, root, "pages"), folder)
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}", 1)
    kind = field("WARC-Type", r"(\w+)")
    return read_archives(spark, folder).select(
        field("WARC-Record-ID", r"<urn:page:(-?\d*)>").try_cast("long").alias("page_id"),
        F.when(kind == "revisit", field("X-Payload-Length", r"(\d+)").try_cast("long")).otherwise(F.col("size")).alias("payload_bytes"),
        F.when(kind == "revisit", field("WARC-Payload-Digest", r"sha1:(\w+)")).otherwise(F.col("digest")).alias("payload_digest"),
        kind.alias("record_type"), field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long").alias("refers_to"))
